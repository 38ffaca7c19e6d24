"""Standardise a raw table in one projection: rename, trim, upper-case, blank to NULL, cast, parse dates."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, TimestampNTZType, TimestampType

from dimforge.functions.dates import EXTRACT_DATE_FORMATS, parse_date_text
from dimforge.functions.text import blank_to_null, trim_spaces, upper_text


@dataclass(frozen=True)
class ColumnSpec:
    """How one output column is derived from one input column.

    ``kind`` is one of:

    * ``copy``   -- the value as is (then cast to ``dtype`` if given)
    * ``trim``   -- text trimmed of outer space separators
    * ``upper``  -- trimmed, then upper-cased character by character
    * ``blank``  -- trimmed, with empty text turned into NULL
    * ``date``   -- text parsed by the first matching date format; date values pass through
    """

    name: str
    source: str | None = None
    kind: str = "copy"
    dtype: str | None = None

    @property
    def input(self) -> str:
        return self.source or self.name


def copy(name: str, source: str | None = None, dtype: str | None = None) -> ColumnSpec:
    return ColumnSpec(name, source, "copy", dtype)


def trimmed(name: str, source: str | None = None) -> ColumnSpec:
    return ColumnSpec(name, source, "trim", "string")


def upper_trimmed(name: str, source: str | None = None) -> ColumnSpec:
    return ColumnSpec(name, source, "upper", "string")


def blank_as_null(name: str, source: str | None = None) -> ColumnSpec:
    return ColumnSpec(name, source, "blank", "string")


def parsed_date(name: str, source: str | None = None) -> ColumnSpec:
    return ColumnSpec(name, source, "date", "date")


def _expression(df: DataFrame, spec: ColumnSpec, date_formats: Sequence[str]) -> Column:
    col = F.col(spec.input)
    if spec.kind == "trim":
        col = trim_spaces(col)
    elif spec.kind == "upper":
        col = upper_text(trim_spaces(col))
    elif spec.kind == "blank":
        col = blank_to_null(col)
    elif spec.kind == "date":
        dtype = df.schema[spec.input].dataType
        if isinstance(dtype, DateType):
            pass
        elif isinstance(dtype, (TimestampType, TimestampNTZType)):
            col = F.to_date(col)
        elif isinstance(dtype, StringType):
            col = parse_date_text(col, date_formats)
        else:
            raise TypeError(f"column {spec.input} of type {dtype.simpleString()} is not a date or text")
    elif spec.kind != "copy":
        raise ValueError(f"unknown column kind {spec.kind!r}")
    if spec.dtype is not None:
        col = col.cast(spec.dtype)
    return col.alias(spec.name)


def standardize(
    df: DataFrame,
    specs: Sequence[ColumnSpec],
    date_formats: Sequence[str] = EXTRACT_DATE_FORMATS,
) -> DataFrame:
    """Project ``df`` onto ``specs``; every input row gives exactly one output row.

    Casts are Spark's strict casts, so with ANSI mode a value that does not fit
    its type fails the job instead of turning silently into NULL.
    """
    return df.select(*[_expression(df, spec, date_formats) for spec in specs])
