"""Type conversions used by staging: strict casts, tolerant casts, money."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,3)"


def strict_cast(col: Column | str, to: str) -> Column:
    """Cast that fails the job on a value that cannot convert (ANSI)."""
    return F.col(col).cast(to) if isinstance(col, str) else col.cast(to)


def safe_cast(col: Column | str, to: str) -> Column:
    """Cast that gives NULL instead of failing."""
    c = F.col(col) if isinstance(col, str) else col
    return c.try_cast(to)


def whole_int(col: Column | str) -> Column:
    """Integer from a numeric column, NULL unless the value is a whole
    number inside the 32-bit range (so 2.5, NaN and 1e12 become NULL)."""
    c = F.col(col) if isinstance(col, str) else col
    as_int = c.try_cast("int")
    return F.when(as_int.cast("double") == c.cast("double"), as_int)


def money(col: Column | str) -> Column:
    """A dollar amount as ``decimal(18,3)``, rounded half up."""
    return strict_cast(col, MONEY)


def fill_null(col: Column | str, default) -> Column:
    """First non-NULL of the column and a default."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c, default if isinstance(default, Column) else F.lit(default))


def money_total(col: Column | str) -> Column:
    """Exact sum of a dollar column as ``decimal(28,3)`` (values carry at
    most three decimals), independent of summation order."""
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c.cast(MONEY))


def money_sum(col: Column | str) -> Column:
    """Exact sum of a dollar column, returned as double."""
    return money_total(col).cast("double")


def money_mean(col: Column | str) -> Column:
    """Mean of a dollar column: the exact sum over the non-NULL count, as
    double; NULL when there are no values."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_divide(money_total(c).cast("double"), F.count(c).cast("double"))
