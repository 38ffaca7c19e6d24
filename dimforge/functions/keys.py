"""Deterministic surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dimforge.functions.util import as_column


def surrogate_key(*parts: Column | str, separator: str = "|") -> Column:
    """Lower-case hex MD5 of the parts' text joined by ``separator``.

    Integers print in decimal and dates as yyyy-MM-dd. A NULL part makes the
    whole key NULL, so a missing component never collides with a present one.
    """
    pieces: list[Column] = []
    for i, part in enumerate(parts):
        if i:
            pieces.append(F.lit(separator))
        pieces.append(as_column(part).cast("string"))
    return F.md5(F.concat(*pieces))


def key_bytes(key: Column | str) -> Column:
    """The 16 bytes that a surrogate key spells out: as distinct as the keys, in half the space."""
    return F.unhex(as_column(key))
