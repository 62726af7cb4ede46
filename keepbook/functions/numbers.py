"""Clipping, safe division and exact rounding of monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    call_function,
    coalesce,
    col,
    greatest,
    lit,
    try_divide,
    when,
)

ColumnOrName = Column | str

# Wide enough for any portfolio's revenue, and narrow enough that a quotient keeps 12 decimals.
_EXACT_DECIMAL_TYPE = "decimal(26,4)"


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def clip(value: Column, lower: float, upper: float) -> Column:
    """Clip ``value`` to ``[lower, upper]``, preserving nulls."""
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)


def at_least_one(value: ColumnOrName) -> Column:
    """Return a safe divisor: ``value``, or 1 if it is null or less than 1."""
    return greatest(value, lit(1))


def zero_if_null(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles without rounding, returning null if the denominator is 0."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def exact_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as decimals so rounding ties are exact, returning null if the denominator is 0."""
    return try_divide(
        as_column(numerator).cast(_EXACT_DECIMAL_TYPE),
        as_column(denominator).cast(_EXACT_DECIMAL_TYPE),
    )


def floor_div(numerator: Column, denominator: Column | int) -> Column:
    """Floor-divide two non-negative integers without casting to double."""
    return call_function("div", numerator, lit(denominator))


def round_to_integer(amount: ColumnOrName, half_even: bool = False) -> Column:
    """Round a decimal to an integer. Ties round away from zero, or to even if ``half_even``."""
    return (bround if half_even else F.round)(amount, 0).cast("bigint")


def percent(
    part: ColumnOrName, total: ColumnOrName, scale: int, half_even: bool = False
) -> Column:
    """Return ``100 * part / total`` rounded to ``scale`` decimals, or null if the total is 0.

    Ties are rounded as in :func:`round_to_integer`.
    """
    exact_pct = exact_ratio(as_column(part).cast(_EXACT_DECIMAL_TYPE) * 100, total)
    return (bround if half_even else F.round)(exact_pct, scale).cast("double")
