"""Date parsing and calendar periods."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from dimforge.functions.util import as_column

# The extract-date spellings the sources use, tried in this order; the first
# spelling that matches the whole text wins: 05/08/2024, 5/8/24 and 8-May-24.
EXTRACT_DATE_FORMATS: tuple[str, ...] = ("M/d/yyyy", "M/d/yy", "d-MMM-yy")

# Two-digit years below the pivot belong to the 2000s, the rest to the 1900s.
TWO_DIGIT_YEAR_PIVOT = 69

# Exact shapes of the known spellings. A pattern is only applied to text of its
# own shape, so a four-digit-year pattern never reads 24 as year 24 and no
# parser leniency depends on session settings.
_SHAPES = {
    "M/d/yyyy": r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$",
    "M/d/yy": r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}$",
    "d-MMM-yy": r"^[0-9]{1,2}-[A-Za-z]{3}-[0-9]{2}$",
    "yyyy-MM-dd": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$",
}


def _two_digit_year(fmt: str) -> bool:
    return "yy" in fmt and "yyy" not in fmt


def _parse_one(text: Column, fmt: str, pivot: int) -> Column:
    parsed = F.try_to_date(text, fmt)
    if _two_digit_year(fmt):
        # Spark reads yy as 2000-2099; move pivot..99 back a century.
        parsed = F.when(F.year(parsed) >= 2000 + pivot, F.add_months(parsed, -1200)).otherwise(parsed)
    shape = _SHAPES.get(fmt)
    if shape is None:
        return parsed
    return F.when(text.rlike(shape), parsed)


def parse_date_text(
    col: Column | str,
    formats: Sequence[str] = EXTRACT_DATE_FORMATS,
    pivot: int = TWO_DIGIT_YEAR_PIVOT,
) -> Column:
    """Parse text by the first of ``formats`` that matches the whole value.

    Text that no format matches -- ``n/a``, empty text, surrounding spaces,
    impossible days such as 2/30/2024 -- gives NULL rather than an error.
    Formats are Spark datetime patterns, so month names are English and
    matched in any case.
    """
    text = as_column(col)
    return F.coalesce(*[_parse_one(text, fmt, pivot) for fmt in formats])


def period_columns(date_col: Column | str, prefix: str) -> dict[str, Column]:
    """Year, quarter and a ``2024-Q2`` style label of a date; NULL for a NULL date."""
    d = as_column(date_col)
    year = F.year(d)
    quarter = F.quarter(d)
    return {
        f"{prefix}_year": year,
        f"{prefix}_quarter": quarter,
        f"{prefix}_year_quarter": F.concat(year.cast("string"), F.lit("-Q"), quarter.cast("string")),
    }
