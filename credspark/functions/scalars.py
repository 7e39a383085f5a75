"""Null-aware scalar column expressions shared by the loan operators.

Spark 4 runs in ANSI mode, so plain division by zero raises; every ratio here goes through
``try_divide`` or a guard. ``greatest``/``least`` skip nulls, so clipping is written with
``when`` to keep a null input null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAYS_PER_YEAR = 365.25
# Day offset that the loan files use for "not employed".
EMPLOYED_SENTINEL = 365243


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_ratio(a, b) -> Column:
    """a / b, null when the divisor is zero or null (or the numerator is null)."""
    return F.try_divide(col(a).cast("double"), col(b).cast("double"))


def guarded_ratio(a, b) -> Column:
    """a / b when b > 0; 0 when b is null or not positive; null when only a is null."""
    b = col(b).cast("double")
    return F.when(b > 0, F.try_divide(col(a).cast("double"), b)).otherwise(F.lit(0.0))


def clip(x, lo=None, hi=None) -> Column:
    """Bound x to [lo, hi]; a null x stays null."""
    x = col(x)
    out = x
    if hi is not None:
        out = F.when(x > F.lit(hi), F.lit(hi)).otherwise(out)
    if lo is not None:
        out = F.when(x < F.lit(lo), F.lit(lo)).otherwise(out)
    return out


def floor_at_zero(x) -> Column:
    """max(x, 0) with null kept null."""
    return clip(x, lo=0.0)


def days_to_years(x) -> Column:
    """abs(days) / 365.25, the only date arithmetic on the loan data."""
    return F.abs(col(x).cast("double")) / F.lit(DAYS_PER_YEAR)


def below_sentinel(x, sentinel=EMPLOYED_SENTINEL) -> Column:
    """x when x < sentinel, else null."""
    x = col(x)
    return F.when(x < F.lit(sentinel), x)


def null_if_equal(x, value) -> Column:
    """Null when x equals ``value`` exactly (case and blanks matter)."""
    x = col(x)
    return F.when(~x.eqNullSafe(F.lit(value)), x)


def state_key(a, b, sep: str = " | ") -> Column:
    """Cross two states into one text state; null when either side is null."""
    return F.concat(col(a).cast("string"), F.lit(sep), col(b).cast("string"))


def is_true(pred: Column) -> Column:
    """Two-valued logic: a null predicate counts as false."""
    return F.coalesce(pred, F.lit(False))
