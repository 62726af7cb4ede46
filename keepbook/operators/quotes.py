"""Validation and pricing of account discount quote requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    pmod,
    timestamp_seconds,
    unix_seconds,
    when,
)

from keepbook.functions.lookups import first_matching_case
from keepbook.functions.numbers import zero_if_null
from keepbook.functions.offers import MAX_DISCOUNT
from keepbook.operators import offers
from keepbook.operators.skew import salted_left_join
from keepbook.sources.workspace import materialize

MAX_HORIZON_MONTHS = 36
SECONDS_PER_HOUR = 3600

REQUEST_COLUMNS = [
    "request_id",
    "requested_at",
    "customer_id",
    "discount_pct",
    "horizon_months",
    "outcome",
]
ACCOUNT_COLUMNS = [
    "customer_id",
    "mrr",
    "churn_probability_90d",
    *offers.OFFER_INPUT_COLUMNS,
    "reasons",
]


def validate_requests(requests: DataFrame, book: DataFrame) -> DataFrame:
    """Fill defaults in stored, deduplicated requests, join their accounts and add ``outcome``.

    The outcome is 'invalid', 'not_found' or 'ok'. Requests may be heavily skewed toward one
    account, so the annual benefit curve is computed once per account and the join is salted.
    """
    discount = coalesce("discount_pct", lit(offers.DEFAULT_DISCOUNT))
    horizon = coalesce("horizon_months", lit(offers.DEFAULT_HORIZON_MONTHS))
    is_valid = (
        col("customer_id").isNotNull()
        & discount.between(0, MAX_DISCOUNT)
        & horizon.between(1, MAX_HORIZON_MONTHS)
    )
    rejection_rules = {
        "invalid": ~is_valid,
        "not_found": col("churn_probability_90d").isNull(),
    }
    requested_ids = requests.select("customer_id").distinct()
    accounts = materialize(
        offers.with_benefit_curve(
            requested_ids.join(book.select(*ACCOUNT_COLUMNS), "customer_id")
        )
    )
    return salted_left_join(
        requests, accounts, ["customer_id"], ["request_id"]
    ).withColumns(
        {
            "discount_pct": discount,
            "horizon_months": horizon,
            "outcome": first_matching_case(rejection_rules, "ok"),
        }
    )


def answers(screened: DataFrame) -> DataFrame:
    """Return the accepted requests with their discount economics and recommendation."""
    accepted = screened.filter(col("outcome") == "ok")
    return offers.evaluate_discount(
        accepted, col("discount_pct"), col("horizon_months")
    )


def refusals(screened: DataFrame) -> DataFrame:
    """Return the rejected requests, with the rejection reason in ``outcome``."""
    return screened.filter(col("outcome") != "ok").select(*REQUEST_COLUMNS)


def aggregate_hourly_totals(quotes: DataFrame) -> DataFrame:
    """Count requests and sum the net benefit of profitable offers per UTC hour and outcome."""
    seconds = unix_seconds("requested_at")
    benefit = col("expected_benefit")
    hour = timestamp_seconds(seconds - pmod(seconds, lit(SECONDS_PER_HOUR)))
    return quotes.groupBy(hour.alias("hour_start"), "outcome").agg(
        count("*").alias("requests"),
        count_if(benefit > 0).alias("worthwhile"),
        zero_if_null(F.sum(when(benefit > 0, benefit))).alias("worthwhile_benefit"),
    )
