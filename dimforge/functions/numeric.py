"""Numeric expressions: rounding and exact money arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dimforge.functions.util import as_column


# Doubles at or above 2**52 hold no fraction.
_WHOLE = float(2**52)


def round_whole(col: Column | str) -> Column:
    """Round a double to a whole number, half away from zero, as a double.

    ``a - floor(a)`` is exact for a double ``a``, so the half-way decision is
    made on the double's exact value -- the same result as rounding it through
    a decimal, without a decimal object per row. Zero comes out as 0.0, never
    -0.0; NULL stays NULL.
    """
    x = as_column(col)
    a = F.abs(x)
    whole = F.floor(a).cast("double")
    n = whole + F.when(a - whole >= F.lit(0.5), F.lit(1.0)).otherwise(F.lit(0.0))
    return F.when(a >= F.lit(_WHOLE), x).when(n == F.lit(0.0), F.lit(0.0)).otherwise(F.signum(x) * n)


def round_half_away(col: Column | str, scale: int) -> Column:
    """Round a double to ``scale`` decimals, half away from zero.

    The double is scaled by 10**scale and rounded to a whole number before
    scaling back, so the decision is made on the scaled double itself:
    1.005 -> 1.0, 0.285 -> 0.28 and 2.675 -> 2.68 at two decimals.
    """
    factor = float(10**scale)
    return round_whole(as_column(col) * F.lit(factor)) / F.lit(factor)


def to_cents(col: Column | str) -> Column:
    """A money amount as a whole number of cents (bigint)."""
    return round_whole(as_column(col) * F.lit(100.0)).cast("bigint")


def exact_money_sum(col: Column | str) -> Column:
    """Sum money amounts exactly, as whole cents, and return dollars as a double.

    Summing doubles depends on the order rows arrive in; integer cents do not,
    so the total is the same on any partitioning. NULLs are ignored and a group
    without any amount gives NULL.
    """
    return (F.sum(to_cents(col)) / F.lit(100.0)).cast("double")
