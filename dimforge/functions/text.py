"""Text standardisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dimforge.functions.util import as_column

# Characters stripped from both ends of text: U+0020 and the other Unicode space
# separators (general category Zs): U+00A0, U+1680, U+2000-U+200A, U+202F, U+205F
# and U+3000. Tabs and line breaks are not space separators and are kept.
SPACE_SEPARATORS = (
    "\u0020\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u202f\u205f\u3000"
)


def trim_spaces(col: Column | str) -> Column:
    """Strip leading and trailing space separators; NULL stays NULL, '' stays ''."""
    return F.btrim(as_column(col), F.lit(SPACE_SEPARATORS))


def blank_to_null(col: Column | str) -> Column:
    """Trim, then turn an empty result into NULL."""
    return F.nullif(trim_spaces(col), F.lit(""))


def _expanding() -> tuple[str, str]:
    """Characters whose full upper case is longer than one character, and the single one that stands for it.

    That is the title-case letter where there is one (as for Greek letters with iota
    below), the capital sharp s, or the character itself.
    """
    found = "".join(c for c in map(chr, range(0x10000)) if len(c.upper()) > 1)
    return found, "".join("\u1e9e" if c == "ß" else c.title() if len(c.title()) == 1 else c for c in found)


EXPANDING, SINGLE_UPPER = _expanding()
# Stand-ins from a private-use plane, which upper-casing leaves alone.
_STAND_INS = "".join(chr(0xF0000 + i) for i in range(len(EXPANDING)))


def upper_text(col: Column | str) -> Column:
    """Upper-case one character to one character, so that text keeps its length."""
    return F.translate(F.upper(F.translate(as_column(col), EXPANDING, _STAND_INS)), _STAND_INS, SINGLE_UPPER)
