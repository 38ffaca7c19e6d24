"""A lexicon of frequent words and their token ids: a minimal automaton in one memory-mapped file.

The automaton reads a word byte by byte. Words share states wherever they go on alike, at
their starts and at their ends. The numbers on a word's transitions add up to its place
in the list of words, and with it to its ids. All workers of a machine map the same file.
"""

from __future__ import annotations

import io
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

#: Arrays of a file, in order; each starts with its number of items.
PARTS = (("symbols", np.uint8), ("target", np.int32), ("skipped", np.int32), ("final", np.bool_), ("ids", np.uint32), ("ends", np.int64))


def _states(words: Sequence[bytes]) -> tuple[list[tuple], int]:
    """The states of the minimal automaton of ascending words, as (final, transitions), and the first one."""
    numbers: dict[tuple, int] = {}
    open_states: list[list] = [[False, []]]
    last = b""

    def close(depth: int) -> None:
        while len(open_states) > depth + 1:
            final, arcs = open_states.pop()
            state = numbers.setdefault((final, tuple(arcs)), len(numbers))
            open_states[-1][1].append((last[len(open_states) - 1], state))

    for word in words:
        if word <= last and last:
            raise ValueError("words must be distinct and ascend by their bytes")
        shared = next((i for i, (a, b) in enumerate(zip(word, last, strict=False)) if a != b), min(len(word), len(last)))
        close(shared)
        open_states.extend([False, []] for _ in word[shared:])
        open_states[-1][0] = True
        last = word
    close(0)
    final, arcs = open_states[0]
    start = numbers.setdefault((final, tuple(arcs)), len(numbers))
    return list(numbers), start


def compiled(words: Sequence[bytes], ids: Sequence[Sequence[int]]) -> bytes:
    """The file for words in ascending order of their bytes, each with its ids."""
    states, start = _states(words)
    symbols = np.zeros(256, np.uint8)
    used = sorted({b for _, arcs in states for b, _ in arcs})
    symbols[used] = np.arange(1, len(used) + 1)
    # State 0 takes in all that is no word; a state's targets always have smaller numbers than itself.
    target = np.zeros((len(states) + 1, len(used) + 1), np.int32)
    skipped, held = np.zeros_like(target), np.zeros(len(states) + 1, np.int64)
    for number, (final, arcs) in enumerate(states, 1):
        held[number] = final
        for byte, to in arcs:
            target[number, symbols[byte]] = to + 1
            skipped[number, symbols[byte]] = held[number]
            held[number] += held[to + 1]
    parts = {
        "symbols": symbols,
        "target": np.append(start + 1, target.ravel()),
        "skipped": skipped.ravel(),
        "final": np.array([False, *(final for final, _ in states)]),
        "ids": np.array([i for x in ids for i in x], np.uint32),
        "ends": np.cumsum([0, *map(len, ids)]),
    }
    out = io.BytesIO()
    for name, kind in PARTS:
        part = parts[name].astype(kind)
        out.write(np.int64(len(part)).tobytes())
        out.write(part.tobytes() + bytes(-part.nbytes % 8))
    return out.getvalue()


class Lexicon:
    """A compiled file, mapped into memory."""

    def __init__(self, path: str):
        data, at = np.memmap(path, np.uint8, "r"), 0
        for name, kind in PARTS:
            size = int(data[at : at + 8].view(np.int64)[0]) * np.dtype(kind).itemsize
            setattr(self, name, data[at + 8 : at + 8 + size].view(kind))
            at += 8 + size + -size % 8
        self.start, self.width = int(self.target[0]), int(self.symbols.max()) + 1
        self.target = self.target[1:]

    def find(self, words: pa.Array) -> np.ndarray:
        """The place of each word in the lexicon, or -1; all words take a step at a time."""
        _, offsets, data = words.cast(pa.binary()).buffers()
        offsets = np.frombuffer(offsets, np.int32)[words.offset :][: len(words) + 1].astype(np.int64)
        data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
        state, place = np.full(len(words), self.start), np.zeros(len(words), np.int64)
        on, depth = np.arange(len(words)), 0
        while len(on := on[(offsets[on] + depth < offsets[on + 1]) & (state[on] > 0)]):
            arc = state[on] * self.width + self.symbols[data[offsets[on] + depth]]
            place[on] += self.skipped[arc]
            state[on] = self.target[arc]
            depth += 1
        return np.where(self.final[state], place, -1)

    def ids_of(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of some words in a row, and how many each has."""
        first, size = self.ends[places], self.ends[places + 1] - self.ends[places]
        total = np.cumsum(size)
        return self.ids[np.repeat(first - total + size, size) + np.arange(total[-1] if len(total) else 0)], size
