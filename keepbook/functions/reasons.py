"""Derive churn reasons and price sensitivity from an account's risk contributions.

Contributions are an array of ``(driver_order, contribution)`` with at most one entry per driver,
so every expression here operates on a single row.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bround,
    coalesce,
    element_at,
    get,
    lit,
    sort_array,
    struct,
    transform,
    try_divide,
)

from keepbook.drivers import DRIVER_FEATURES, DRIVER_ORDERS, DRIVERS, PRICE_FEATURES

MAX_REASONS = 3
MIN_CONTRIBUTION = Decimal("0.004")
NO_REASON = "No clear signal"
DEFAULT_PRICE_SENSITIVITY = Decimal("0.2")


def driver_feature(driver_order: Column) -> Column:
    """Return the feature name for a 1-based driver index."""
    return element_at(lit(list(DRIVER_FEATURES)), driver_order)


def driver_label(driver_order: Column) -> Column:
    """Return the display label for a 1-based driver index."""
    return element_at(lit([driver.label for driver in DRIVERS]), driver_order)


def top_reasons(contributions: Column) -> Column:
    """Return the largest contributions above ``MIN_CONTRIBUTION``, in percentage points."""
    above_threshold = F.filter(
        contributions, lambda entry: entry.contribution > lit(MIN_CONTRIBUTION)
    )
    sort_keys = transform(
        above_threshold,
        lambda entry: struct(
            (-entry.contribution).alias("negated"),
            entry.driver_order.alias("driver_order"),
        ),
    )
    return transform(
        F.slice(sort_array(sort_keys), 1, MAX_REASONS),
        lambda entry: struct(
            driver_feature(entry.driver_order).alias("feature"),
            driver_label(entry.driver_order).alias("label"),
            bround(entry.negated * -100, 1).cast("double").alias("impact_pp"),
        ),
    )


def primary_reason(reasons: Column) -> Column:
    """Return the label of the first reason, or ``NO_REASON`` if there is none."""
    return coalesce(get(reasons, 0).label, lit(NO_REASON))


def price_sensitivity(contributions: Column, sum_type: str) -> Column:
    """Return the share of positive risk contributions that comes from price-related drivers."""
    price_driver_orders = [DRIVER_ORDERS[feature] for feature in PRICE_FEATURES]

    def sum_contributions(entries: Column) -> Column:
        zero = lit(0).cast(sum_type)
        return aggregate(
            entries, zero, lambda acc, entry: (acc + entry.contribution).cast(sum_type)
        )

    positive_entries = F.filter(contributions, lambda entry: entry.contribution > 0)
    price_entries = F.filter(
        positive_entries, lambda entry: entry.driver_order.isin(price_driver_orders)
    )
    share = bround(
        try_divide(
            sum_contributions(price_entries), sum_contributions(positive_entries)
        ),
        3,
    )
    return coalesce(share, lit(DEFAULT_PRICE_SENSITIVITY)).cast("decimal(5,3)")
