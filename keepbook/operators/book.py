"""Build the scored customer book: churn scores with revenue at risk and churn reasons."""

from collections.abc import Iterable
from datetime import date
from decimal import Decimal
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    bround,
    coalesce,
    col,
    get,
    inline_outer,
    lit,
    sort_array,
    struct,
    transform,
)

from keepbook.drivers import DRIVER_ORDERS
from keepbook.functions import reasons, risk
from keepbook.functions.lookups import map_lookup
from keepbook.operators import features
from keepbook.operators.skew import MAX_BROADCAST_KEYS
from keepbook.settings import GROSS_MARGIN
from keepbook.sources.schemas import SCORED_CUSTOMERS
from keepbook.sources.tables import Catalog

# Columns of the scored table that are derived from only the score and the subscription.
PRICED_COLUMNS = (
    "customer_id",
    "mrr",
    "arr",
    "churn_probability_90d",
    "churn_probability_12m",
    "risk_band",
    "gross_margin_arr",
    "revenue_at_risk",
    "scored_at",
)


def get_scoring_run(model_scores: DataFrame, scored_at: date) -> DataFrame:
    """Return the external model's scores for the given date."""
    return model_scores.filter(col("scored_at") == scored_at)


def with_economics(
    accounts: DataFrame,
    probability_col: str,
    gross_margin: Decimal | float = GROSS_MARGIN,
) -> DataFrame:
    """Add revenue and risk columns derived from ``mrr`` and the 90-day churn probability.

    The risk band uses the unrounded ``probability_col``. Revenue at risk uses the rounded annual
    probability, so that it can be reproduced by multiplying the published columns.
    """
    arr = risk.annual_revenue("mrr")
    annual_prob = bround(risk.annual_probability(probability_col), 4).cast(
        risk.PROBABILITY_TYPE
    )
    margin = lit(Decimal(str(gross_margin)))
    return accounts.withColumns(
        {
            "arr": arr,
            "churn_probability_90d": bround(probability_col, 4).cast(
                risk.PROBABILITY_TYPE
            ),
            "churn_probability_12m": annual_prob,
            "risk_band": risk.risk_band(probability_col),
            "gross_margin_arr": bround(arr * margin, 0).cast(risk.MONEY_TYPE),
            "revenue_at_risk": bround(arr * annual_prob, 0).cast(risk.MONEY_TYPE),
        }
    )


def with_contributions(scores: DataFrame) -> DataFrame:
    """Add a ``contributions`` array derived from the external model's counterfactual scores.

    Unknown features and null scores are dropped. Duplicate features keep only the lowest score.
    """
    entries = transform(
        coalesce("driver_scores", array()),
        lambda entry: struct(
            map_lookup(entry.feature, DRIVER_ORDERS).alias("driver_order"),
            (col("churn_score") - entry.score)
            .cast(risk.PROBABILITY_TYPE)
            .alias("contribution"),
        ),
    )
    valid_entries = F.filter(
        entries,
        lambda entry: entry.driver_order.isNotNull() & entry.contribution.isNotNull(),
    )
    deduplicated = F.filter(
        "contributions",
        lambda entry, i: ~entry.driver_order.eqNullSafe(
            get("contributions", i - 1).driver_order
        ),
    )
    contributions_df = scores.withColumn(
        "contributions", sort_array(valid_entries, asc=False)
    )
    return contributions_df.withColumn("contributions", deduplicated)


def contribution_rows(scores: DataFrame) -> DataFrame:
    """Explode contributions into one labelled row per scored account and driver."""
    driver_order = col("driver_order")
    return (
        with_contributions(scores)
        .select("customer_id", inline_outer("contributions"))
        .filter(driver_order.isNotNull())
        .select(
            "customer_id",
            reasons.driver_feature(driver_order).alias("feature"),
            driver_order,
            reasons.driver_label(driver_order).alias("label"),
            "contribution",
        )
    )


def with_reasons(accounts: DataFrame) -> DataFrame:
    """Replace ``contributions`` with ``reasons``, ``primary_reason`` and ``price_sensitivity``."""
    contributions = col("contributions")
    dtype = (
        accounts.schema["contributions"].dataType.elementType["contribution"].dataType
    )
    sum_type = (
        "double" if dtype.typeName() == "double" else f"decimal(12,{dtype.scale})"
    )
    reasons_df = accounts.withColumns(
        {
            "reasons": reasons.top_reasons(contributions),
            "price_sensitivity": reasons.price_sensitivity(contributions, sum_type),
        }
    )
    primary_reason = reasons.primary_reason(col("reasons"))
    return reasons_df.withColumn("primary_reason", primary_reason).drop("contributions")


def priced_scores(
    scores: DataFrame, subscriptions: DataFrame, gross_margin: Decimal = GROSS_MARGIN
) -> DataFrame:
    """Inner join scores to subscriptions and add the revenue and risk columns."""
    return with_economics(
        scores.join(subscriptions, "customer_id"), "churn_score", gross_margin
    )


def build_external_book(
    tables: Catalog,
    as_of: date,
    columns: Iterable[str] = tuple(SCORED_CUSTOMERS.columns),
    gross_margin: Decimal = GROSS_MARGIN,
    only: Column | None = None,
) -> DataFrame:
    """Build the scored table from the external model's ``as_of`` run, including churned accounts.

    The result contains ``PRICED_COLUMNS`` and ``columns``, and only the tables they require are
    joined. ``only`` is a filter on the scores. If the matching ids are few enough to broadcast,
    the activity tables are filtered with a semi join before they are shuffled.
    """
    output_cols = {*PRICED_COLUMNS, *columns}
    dates = [as_of]
    scores = get_scoring_run(tables["model_scores"], as_of)
    scores = scores if only is None else scores.filter(only)
    ids = scores.select("customer_id")
    can_broadcast = cache(
        lambda: only is not None and ids.count() <= MAX_BROADCAST_KEYS
    )

    def read_activity(table_name: str) -> DataFrame:
        df = tables[table_name]
        return (
            df.join(broadcast(ids), "customer_id", "left_semi")
            if can_broadcast()
            else df
        )

    if output_cols & {"reasons", "primary_reason", "price_sensitivity"}:
        scores = with_reasons(with_contributions(scores))
    accounts = priced_scores(scores, tables["subscriptions"], gross_margin)
    accounts = accounts.withColumn("snapshot_date", lit(as_of))
    if output_cols & {"segment", "industry", "state", "tenure_months"}:
        accounts = features.with_profile_features(accounts, tables["customers"])
    if output_cols & {"tier", *features.ENGAGEMENT_SCHEMA, *features.MOMENTUM_SCHEMA}:
        accounts = features.with_plan_features(accounts, tables["price_plans"])
    if output_cols & features.MOMENTUM_SCHEMA.keys():
        accounts = features.with_usage_features(
            accounts, read_activity("usage_monthly"), dates
        )
    elif output_cols & features.ENGAGEMENT_SCHEMA.keys():
        accounts = features.with_engagement_features(
            accounts, read_activity("usage_monthly"), dates
        )
    if output_cols & features.SUPPORT_SCHEMA.keys():
        accounts = features.with_recent_support_features(
            accounts, read_activity("support_tickets"), dates
        )
    if output_cols & features.BILLING_FEATURES.keys():
        accounts = features.with_billing_features(
            accounts, read_activity("invoices"), dates
        )
    return accounts.select(
        [name for name in SCORED_CUSTOMERS.columns if name in output_cols]
    )


def with_customer(df: DataFrame, customers: DataFrame, *columns: str) -> DataFrame:
    """Left join the given customer columns, leaving them null for unmatched customers."""
    return df.join(customers.select("customer_id", *columns), "customer_id", "left")


def join_company_names(df: DataFrame, customers: DataFrame) -> DataFrame:
    """Add ``company_name``, dropping rows that have no matching customer."""
    return df.join(customers.select("customer_id", "company_name"), "customer_id")
