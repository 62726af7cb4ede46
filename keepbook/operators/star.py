"""The star schema for BI tools, and the measures that reports compute over it."""

from collections.abc import Mapping, Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, get, grouping_id, lit, when

from keepbook.functions.dates import month_start
from keepbook.functions.numbers import zero_if_null, ratio, round_to_integer
from keepbook.functions.reasons import MAX_REASONS
from keepbook.functions.risk import (
    MONEY_SUM_TYPE,
    bucket_index,
    bucket_label,
    is_at_risk,
)
from keepbook.operators import cohorts, history
from keepbook.operators.frames import union_all
from keepbook.settings import AT_RISK_THRESHOLD
from keepbook.sources.tables import Catalog

RISK_BUCKETS = 20
SLICERS = ("segment", "tier", "state")
MATRIX_TIERS = ("Basic", "Team", "Scale", "Premier", "Dedicated")
HIGH_RISK_BANDS = ("High", "Critical")

# Relationship name -> (fact table, dimension table, join key).
RELATIONSHIPS = {
    "scored_customer": ("fact_scored", "dim_customer", "customer_id"),
    "scored_tier": ("fact_scored", "dim_plan", "tier"),
    "scored_date": ("fact_scored", "dim_date", "date_key"),
    "monthly_date": ("fact_monthly", "dim_date", "date_key"),
}


def build_star_schema(
    scored: DataFrame, tables: Catalog, as_of: date
) -> dict[str, DataFrame]:
    """Build the three dimension tables and three fact tables, keyed by table name."""
    subscriptions = tables["subscriptions"]
    return {
        "dim_date": history.build_month_dimension(subscriptions, as_of),
        "dim_customer": build_customer_dimension(tables["customers"], subscriptions),
        "dim_plan": tables["price_plans"],
        "fact_scored": build_scored_fact(scored),
        "fact_monthly": history.build_monthly_fact(subscriptions, as_of),
        "fact_cohort": cohorts.retention_fact(subscriptions, as_of),
    }


def build_customer_dimension(
    customers: DataFrame, subscriptions: DataFrame
) -> DataFrame:
    """Return all customers, active or churned, with signup month and subscription attributes."""
    return customers.join(subscriptions, "customer_id", "left").select(
        "customer_id",
        "company_name",
        "signup_date",
        month_start("signup_date").alias("signup_month"),
        "segment",
        "industry",
        "acquisition_channel",
        "city",
        "state",
        "billing_cycle",
        "seats_licensed",
        "status",
    )


def build_scored_fact(scored: DataFrame) -> DataFrame:
    """Flatten the scored table's reasons into columns and add a month key and risk bucket.

    The bucket label and sort key derive from the same index, so they agree at bucket boundaries.
    """
    columns = {}
    for rank in range(1, MAX_REASONS + 1):
        reason = get("reasons", rank - 1)
        columns[f"reason_{rank}"] = reason.label
        columns[f"reason_{rank}_impact_pp"] = reason.impact_pp
    bucket = bucket_index("churn_probability_90d", RISK_BUCKETS)
    columns["date_key"] = month_start("scored_at")
    columns["risk_bucket"] = bucket_label(bucket, RISK_BUCKETS)
    columns["risk_bucket_sort"] = bucket
    return scored.withColumns(columns).drop("reasons")


def check_relationships(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Check each relationship for many-to-one cardinality and referential integrity.

    Both sides are pre-aggregated by key because a fact table has only a few tiers and one date.
    """
    fact_rows = col("rows")
    dim_rows = col("matches")
    unmatched = zero_if_null(
        F.sum(when(col("key").isNull() | (dim_rows == 0), fact_rows))
    )
    is_duplicate = col("key").isNotNull() & (dim_rows > 1)
    reports = []
    for name, (fact, dimension, key) in RELATIONSHIPS.items():
        tagged_keys = union_all(
            tables[table].select(
                col(key).alias("key"), lit(table == fact).alias("is_fact")
            )
            for table in (fact, dimension)
        )
        key_counts = tagged_keys.groupBy("key").agg(
            count_if("is_fact").alias("rows"),
            count_if(~col("is_fact")).alias("matches"),
        )
        reports.append(
            key_counts.agg(
                lit(name).alias("relationship"),
                zero_if_null(F.sum(fact_rows)).alias("fact_rows"),
                unmatched.alias("unmatched_rows"),
                zero_if_null(F.sum(when(is_duplicate, fact_rows))).alias(
                    "ambiguous_rows"
                ),
                count_if(is_duplicate).alias("repeated_keys"),
                (unmatched + count_if(is_duplicate) == 0).alias("is_valid"),
            )
        )
    return union_all(reports)


def compute_measures(
    book: DataFrame, by: Sequence[str] = (), threshold: Decimal = AT_RISK_THRESHOLD
) -> DataFrame:
    """Compute the count, revenue and risk measures, grouped by the given slicer columns."""
    return _aggregate_base_measures(book, by, threshold).select(
        *by, *_measure_columns()
    )


def build_measures_cube(
    book: DataFrame,
    slicers: Sequence[str] = SLICERS,
    threshold: Decimal = AT_RISK_THRESHOLD,
) -> DataFrame:
    """Compute the measures for every combination of slicers, rolled up from the finest grain.

    ``grouping_level`` has one bit per slicer, set when it is rolled up rather than actually null.
    """
    base_measures = _aggregate_base_measures(book, slicers, threshold)
    sums = [
        F.sum(name).alias(name) for name in base_measures.columns if name not in slicers
    ]
    cube = base_measures.cube(*slicers).agg(
        grouping_id().cast("int").alias("grouping_level"), *sums
    )
    return cube.select("grouping_level", *slicers, *_measure_columns())


def build_tier_matrix(
    book: DataFrame, tiers: Sequence[str] = MATRIX_TIERS
) -> DataFrame:
    """Pivot predicted churn and revenue at risk, with segments as rows and tiers as columns."""
    tier = col("tier")
    tier_conditions = {name.lower(): tier == name for name in tiers}
    tier_conditions["other"] = tier.isNull() | ~tier.isin(*tiers)
    tier_conditions["total"] = lit(True)
    agg_exprs = []
    for prefix, condition in tier_conditions.items():
        probability_sum = F.sum(when(condition, col("churn_probability_90d")))
        revenue_at_risk = F.sum(when(condition, col("revenue_at_risk")))
        agg_exprs.append(
            ratio(probability_sum, count_if(condition)).alias(f"{prefix}_churn")
        )
        agg_exprs.append(round_to_integer(revenue_at_risk).alias(f"{prefix}_at_risk"))
    return book.groupBy("segment").agg(*agg_exprs)


def _aggregate_base_measures(
    book: DataFrame, by: Sequence[str], threshold: Decimal
) -> DataFrame:
    """Compute the additive totals that all measures derive from. Expects one row per account."""
    at_risk = is_at_risk(threshold)
    is_high_risk = col("risk_band").isin(*HIGH_RISK_BANDS)
    return book.groupBy(*by).agg(
        count("*").alias("active_customers"),
        count_if(at_risk).alias("at_risk_customers"),
        F.sum("arr").alias("arr"),
        F.sum("mrr").alias("mrr"),
        F.sum("revenue_at_risk").alias("revenue_at_risk"),
        F.sum(when(at_risk, col("arr"))).alias("arr_in_at_risk_accounts"),
        F.sum("churn_probability_90d").alias("expected_leavers"),
        F.sum(when(is_high_risk, col("revenue_at_risk"))).alias(
            "severe_revenue_at_risk"
        ),
    )


def _measure_columns() -> list[Column]:
    def cast_to_money(name: str) -> Column:
        return col(name).cast(MONEY_SUM_TYPE)

    return [
        col("active_customers"),
        col("at_risk_customers"),
        ratio("at_risk_customers", "active_customers").alias("at_risk_share"),
        cast_to_money("arr"),
        cast_to_money("mrr"),
        ratio("mrr", "active_customers").alias("avg_mrr"),
        cast_to_money("revenue_at_risk"),
        cast_to_money("arr_in_at_risk_accounts"),
        ratio("revenue_at_risk", "arr").alias("risk_share_of_arr"),
        ratio("expected_leavers", "active_customers").alias("predicted_churn"),
        ratio("severe_revenue_at_risk", "revenue_at_risk").alias("risk_concentration"),
    ]
