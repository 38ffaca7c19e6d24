"""Tokenizers inside tasks: texts are cut into pieces and each distinct piece is tokenized once.

The tokenizers used here never merge across a gap between words, so a text's tokens are
those of its pieces. Words repeat far more often than they are new. A batch of texts is
cut, and its distinct pieces are found, with Arrow. Those of Latin letters go through the merges in
one call; the tokenizers library takes the others.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

#: Pieces whose ids are put together at once.
AT_ONCE = 1 << 20
#: A space belongs to the word after it; other white space stands alone.
PIECES = re.compile(r" ?\S+|\s+(?!\S)|\s+")
#: White space to Python, but not to the tokenizers' patterns.
SEPARATORS = "\x1c\x1d\x1e\x1f"
#: White space beyond ASCII, where cutting by bytes could split a run of white space.
WIDE_SPACES = "\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Kinds of bytes: letter or digit, mark, space, other white space; 0 for all others.
WORD, MARK, SPACE, GAP = 1, 2, 3, 4
KINDS = np.array(
    [SPACE if b == 0x20 else GAP if 9 <= b <= 13 else 0 if b < 33 or b > 126 else WORD if chr(b).isalnum() else MARK for b in range(256)], np.uint8
)


def _byte_letters() -> dict[int, int]:
    """Byte-level models write each byte as one character: printable ones as they are, the others from U+0100 on."""
    others = [b for b in range(256) if not (0x21 <= b <= 0x7E or 0xA1 <= b <= 0xAC or b >= 0xAE)]
    return {b: 0x100 + i for i, b in enumerate(others)}


BYTE_LETTERS = _byte_letters()
#: Marks that tokenizers cut from the word before them, as one run.
MARKS = ".,;:!?%$#&*"


#: Letters that no tokenizer pattern cuts and that change only their case when normalized.
LETTERS = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u024f"
#: What stands for the end of a word while it is merged; no word of letters holds it.
END = "\x01"


def load(definition: str):
    """A tokenizer from the text of its .json file, without truncation or padding."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def read_definition(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()


def cut(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Cut texts where every tokenizer used here starts a new token.

    That is before white space, after a single line end, and between an ASCII letter or
    digit and the mark after it. Returns the number of each piece's string, the distinct strings, and
    how many pieces there are up to each text's end.
    """
    texts = texts.fill_null("").cast(pa.string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1] if offsets else np.zeros(1, np.int32)
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    kind = KINDS[data]
    white = kind >= SPACE
    starts = np.zeros(len(data) + 1, bool)
    starts[1:-1] = (white[1:] & ~white[:-1]) | ((kind[:-1] == WORD) & (kind[1:] == MARK))
    single = (kind[:-1] == GAP) & ~white[1:]
    single[1:] &= ~white[:-2]
    starts[1:-1] |= single
    starts[offsets] = True
    starts = np.flatnonzero(starts[:-1]).astype(np.int32)
    bounds = pa.py_buffer(np.append(starts, np.int32(len(data))))
    pieces = pa.Array.from_buffers(pa.binary(), len(starts), [None, bounds, pa.py_buffer(data)]).dictionary_encode()
    return pieces.indices.to_numpy(), pieces.dictionary.cast(pa.string()), np.searchsorted(starts, offsets[1:])


class Merges:
    """Byte-pair merges of many words in one call, for words of Latin letters and marks after them."""

    def __init__(self, definition: str):
        model = json.loads(definition)
        vocab, suffix = model["model"]["vocab"], model["model"].get("end_of_word_suffix") or ""
        special = {t["content"] for t in model.get("added_tokens", [])}
        merged = ["".join(m.split(" ") if isinstance(m, str) else m) for m in model["model"]["merges"]]
        if any(vocab[a] >= vocab[b] for a, b in zip(merged, merged[1:], strict=False)):
            raise ValueError("merging in one call needs a vocabulary in the order of its merges")
        byte = {chr(letter): b for b, letter in BYTE_LETTERS.items()}
        ranks = {}
        for word, i in vocab.items():
            if word not in special:
                end = END.encode() if suffix and word.endswith(suffix) else b""
                ranks[bytes(byte.get(c, ord(c) & 255) for c in (word.removesuffix(suffix) if end else word)) + end] = i
        self.ends_words, self.line_end = bool(suffix), ranks[b"\n"]
        pattern = f"[^{END}\n]+{END}|\n" if suffix else rf" ?[^\s{re.escape(MARKS)}]+|[{re.escape(MARKS)}]+|\n"
        encoding = tiktoken.Encoding("merges", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self.encode = encoding.encode_to_numpy

    def __call__(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and how many each word has."""
        if not len(words):
            return np.zeros(0, "<u4"), np.zeros(0, np.int64)
        if self.ends_words:
            words = pc.replace_substring_regex(words, f"([^{re.escape(MARKS)}]+|[{re.escape(MARKS)}]+)", rf"\1{END}")
        lines = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), "\n")[0].as_py()
        ids = self.encode(lines, disallowed_special=()).astype("<u4")
        line_ends = np.flatnonzero(ids == self.line_end)
        return ids[ids != self.line_end], np.diff(line_ends, prepend=-1, append=len(ids)) - 1


class Ids(NamedTuple):
    """Ids of many pieces: all in a row, the place of each piece's first one, and how many it has."""

    flat: np.ndarray
    first: np.ndarray
    length: np.ndarray

    @classmethod
    def put_together(cls, count: int, parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> Ids:
        """From (places of the pieces, their ids in a row, how many each has)."""
        first, length, held = np.zeros(count, np.int64), np.zeros(count, np.int64), 0
        for places, ids, sizes in parts:
            length[places] = sizes
            first[places] = held + np.cumsum(sizes) - sizes
            held += len(ids)
        return cls(np.concatenate([ids for _, ids, _ in parts]), first, length)


class Encoder:
    """Ids of whole texts, as the tokenizers library gives them without added special tokens."""

    def __init__(self, definition: str):
        self.tokenizer, self.merges = load(definition), Merges(definition)
        self.special = [t["content"] for t in json.loads(definition).get("added_tokens", [])]
        # A tokenizer that marks the ends of words drops white space; for others a space belongs to its word.
        self.keeps_white = not self.merges.ends_words
        a, b, both = (self._library(x) for x in ("a", "\n" * self.keeps_white + " b", "a" + "\n" * self.keeps_white + " b"))
        if a + b != both:
            raise ValueError("encoding by words needs a tokenizer that never merges across a gap")
        self.plain = f"^{' ?' * self.keeps_white}[{LETTERS}]+[{re.escape(MARKS)}]*$|^[{re.escape(MARKS)}]+$"

    def _library(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _others(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [self._library(p) for p in pieces]
        return np.array([i for x in ids for i in x], "<u4"), np.array([len(x) for x in ids], np.int64)

    def plain_words(self, pieces: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Places of the pieces that are plain words, and the words as they enter the merges."""
        words = pieces if self.keeps_white else pc.utf8_trim(pieces, " \t\n\r\x0b\x0c")
        plain = pc.match_substring_regex(words, self.plain)
        words = words.filter(plain)
        return np.flatnonzero(plain.to_numpy(zero_copy_only=False)), words if self.keeps_white else pc.utf8_lower(words)

    def word_ids(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of plain words in a row, and how many each has."""
        return self.merges(words)

    def piece_ids(self, pieces: pa.Array) -> Ids:
        """Ids of distinct pieces."""
        places, words = self.plain_words(pieces)
        others = np.setdiff1d(np.arange(len(pieces)), places)
        return Ids.put_together(
            len(pieces), [(places, *self.word_ids(words)), (others, *self._others(pieces.take(pa.array(others)).to_pylist()))]
        )

    def _odd(self, texts: pa.Array) -> dict[int, np.ndarray]:
        """Ids of texts with special strings, or with white space that cutting by bytes doesn't know."""
        pattern = "|".join([*map(re.escape, self.special), f"[{SEPARATORS}{WIDE_SPACES if self.keeps_white else ''}]"])
        odd = np.flatnonzero(pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)).tolist()
        return {i: self._by_characters(texts[i].as_py()) for i in odd}

    def _by_characters(self, text: str) -> np.ndarray:
        if not self.keeps_white or any(s in text for s in (*self.special, *SEPARATORS)):
            return np.array(self._library(text), "<u4")
        pieces = pa.array(PIECES.findall(text)).dictionary_encode()
        return next(gathered(pieces.indices.to_numpy(), np.array([len(pieces)]), self.piece_ids(pieces.dictionary)))

    def encode_all(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Ids of each text, in order; a null text has none."""
        texts = texts.fill_null("")
        codes, distinct, ends = cut(texts)
        odd = self._odd(texts)
        for i, ids in enumerate(gathered(codes, ends, self.piece_ids(distinct))):
            yield odd.get(i, ids)


def gathered(codes: np.ndarray, ends: np.ndarray, ids: Ids) -> Iterator[np.ndarray]:
    """The ids of each text, from those of its pieces."""
    row, begin = 0, 0
    while row < len(ends):
        upto = max(row + 1, int(np.searchsorted(ends, begin + AT_ONCE, "right")))
        part = codes[begin : ends[upto - 1]]
        size = ids.length[part]
        total = np.cumsum(size)
        found = ids.flat[np.repeat(ids.first[part] - total + size, size) + np.arange(total[-1] if len(part) else 0)]
        bounds = np.append(0, total)[ends[row:upto] - begin]
        for a, b in zip(np.append(0, bounds[:-1]).tolist(), bounds.tolist(), strict=True):
            yield found[a:b]
        row, begin = upto, int(ends[upto - 1])


class Counter(Encoder):
    """Numbers of tokens, with a shortcut for words that are a single token.

    When it starts, it proves for each vocabulary string that ends a word whether the
    string alone encodes as one token. Words of a text that are such strings count as
    one; only the others go through the merges.
    """

    def __init__(self, definition: str):
        super().__init__(definition)
        if self.keeps_white:
            raise ValueError("counting by words needs a tokenizer that drops white space")
        suffix = json.loads(definition)["model"]["end_of_word_suffix"]
        words = pa.array([w.removesuffix(suffix) for w in json.loads(definition)["model"]["vocab"] if w.endswith(suffix) and w.isascii()])
        words = words.filter(pc.match_substring_regex(words, self.plain))
        self.whole = words.filter(pa.array(self.merges(words)[1] == 1))

    def _sizes(self, pieces: pa.Array) -> np.ndarray:
        places, words = self.plain_words(pieces)
        sizes = np.zeros(len(pieces), np.int64)
        sizes[places] = pc.is_in(words, self.whole).to_numpy(zero_copy_only=False)
        rest = np.flatnonzero(sizes == 0)
        sizes[rest] = self.piece_ids(pieces.take(pa.array(rest))).length
        return sizes

    def count_all(self, texts: pa.Array) -> np.ndarray:
        """The number of tokens of each text."""
        texts = texts.fill_null("")
        codes, distinct, ends = cut(texts)
        counts = np.diff(np.append(0, np.cumsum(self._sizes(distinct)[codes]))[np.append(0, ends)])
        for i, ids in self._odd(texts).items():
            counts[i] = len(ids)
        return counts


@lru_cache(maxsize=2)
def _worker_tool(kind: type, digest: str, definition: str):
    return kind(definition)


def worker_tool(kind: type, definition: str):
    """The Encoder or Counter of this Python worker, kept between its tasks."""
    return _worker_tool(kind, hashlib.sha1(definition.encode()).hexdigest(), definition)
