"""Column expressions for annualised churn risk and revenue, risk bands and histogram buckets."""

from decimal import ROUND_CEILING, Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    date_add,
    format_string,
    greatest,
    lit,
    when,
)

from keepbook.functions.numbers import ColumnOrName, as_column, floor_div
from keepbook.settings import AT_RISK_THRESHOLD, HORIZON_DAYS

PROBABILITY_TYPE = "decimal(6,4)"
MONEY_TYPE = "decimal(14,2)"
MONEY_SUM_TYPE = "decimal(24,2)"

# Inclusive upper bound on the 90-day churn probability for each risk band.
BAND_UPPER_BOUNDS = {"Low": 0.05, "Watch": 0.15, "High": 0.35, "Critical": 1.0}
BANDS = tuple(BAND_UPPER_BOUNDS)


def annual_probability(quarterly_probability: ColumnOrName) -> Column:
    """Annualise a quarterly churn probability, assuming the same risk every quarter."""
    return 1 - F.pow(1 - as_column(quarterly_probability).cast("double"), 4)


def annual_revenue(mrr: ColumnOrName) -> Column:
    """Convert monthly recurring revenue (MRR) to annual recurring revenue (ARR)."""
    return (as_column(mrr) * 12).cast(MONEY_TYPE)


def risk_band(probability: ColumnOrName) -> Column:
    """Map a 90-day churn probability to its risk band, preserving nulls."""
    probability = as_column(probability).cast("double")
    return coalesce(
        *[when(probability <= upper, band) for band, upper in BAND_UPPER_BOUNDS.items()]
    )


def is_at_risk(
    threshold: Decimal | float = AT_RISK_THRESHOLD,
    probability: ColumnOrName = "churn_probability_90d",
) -> Column:
    """Check ``probability >= threshold``. Exactly 0.15 is at risk but still in the 'Watch' band."""
    # Compare in the stored probability type to allow Parquet predicate pushdown.
    min_probability = Decimal(str(threshold)).quantize(Decimal("0.0001"), ROUND_CEILING)
    return as_column(probability) >= lit(min_probability).cast(PROBABILITY_TYPE)


def bucket_index(probability: ColumnOrName, bins: Column | int) -> Column:
    """Assign a decimal probability to one of ``bins`` equal-width, right-inclusive buckets."""
    return greatest(ceil(as_column(probability) * bins) - 1, lit(0)).cast("int")


def bucket_label(index: ColumnOrName, bins: Column | int) -> Column:
    """Format a bucket's bounds as integer percentages, e.g. '5-10%'."""
    index = as_column(index)
    lower = floor_div(index * 100, bins)
    upper = floor_div((index + 1) * 100, bins)
    return format_string("%d-%d%%", lower, upper)


def is_active_on(as_of: ColumnOrName) -> Column:
    """Check whether ``churn_date`` is null or later than ``as_of``."""
    return col("churn_date").isNull() | (col("churn_date") > as_column(as_of))


def churns_within_horizon(as_of: ColumnOrName) -> Column:
    """Return 1 if an account churns within the horizon, else 0. Assumes it is active on ``as_of``."""
    return when(col("churn_date") <= date_add(as_of, HORIZON_DAYS), 1).otherwise(0)
