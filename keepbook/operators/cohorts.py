"""Cohort retention, net revenue retention and survival analysis."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_if,
    datediff,
    desc,
    explode,
    format_string,
    least,
    lit,
    product,
    sequence,
    when,
)

from keepbook.functions.dates import month_index, month_start
from keepbook.functions.numbers import percent, ratio, round_to_integer
from keepbook.operators.book import with_customer

# Maximum months since signup shown in the dashboard and the BI tables.
DASHBOARD_LAST_OFFSET = 23
BI_LAST_OFFSET = 24


def retention_triangle(
    subscriptions: DataFrame, as_of: date, last_offset: int
) -> DataFrame:
    """Count retained accounts per signup cohort and elapsed month since signup.

    Subscriptions are pre-aggregated by start and end month, so the explode over month offsets
    runs on a small table.
    """
    span_counts = (
        subscriptions.groupBy(
            month_start("start_date").alias("cohort_month"),
            month_start("end_date").alias("last_month"),
        )
        .agg(count("*").alias("accounts"))
        .filter(col("cohort_month") <= as_of)
    )
    max_observed_offset = least(
        month_index(lit(as_of)) - month_index("cohort_month"), lit(last_offset)
    )
    has_churned = col("last_month") < add_months("cohort_month", "months_since_signup")
    return (
        span_counts.withColumn(
            "months_since_signup", explode(sequence(lit(0), max_observed_offset))
        )
        .groupBy("cohort_month", "months_since_signup")
        .agg(
            F.sum("accounts").alias("cohort_size"),
            F.sum(when(has_churned, 0).otherwise(col("accounts"))).alias("retained"),
        )
    )


def retention_view(subscriptions: DataFrame, as_of: date) -> DataFrame:
    """Build the dashboard retention triangle, with percentages rounded half up."""
    triangle = retention_triangle(subscriptions, as_of, DASHBOARD_LAST_OFFSET)
    return triangle.withColumn("retention_pct", percent("retained", "cohort_size", 1))


def retention_fact(subscriptions: DataFrame, as_of: date) -> DataFrame:
    """Build the BI retention triangle, with one extra month and percentages rounded half to even."""
    triangle = retention_triangle(subscriptions, as_of, BI_LAST_OFFSET)
    retention_pct = percent("retained", "cohort_size", 1, half_even=True)
    return triangle.withColumn("retention_pct", retention_pct)


def heatmap(
    subscriptions: DataFrame, as_of: date, last_offset: int = BI_LAST_OFFSET
) -> DataFrame:
    """Pivot retention rates to one row per cohort and one column per month offset, from ``m0``."""
    retention_rate = ratio("retained", "cohort_size")
    return (
        retention_triangle(subscriptions, as_of, last_offset)
        .withColumn("offset", format_string("m%d", "months_since_signup"))
        .groupBy("cohort_month", "cohort_size")
        .pivot("offset", [f"m{offset}" for offset in range(last_offset + 1)])
        .agg(F.max(retention_rate))
    )


def weighted_curve(
    subscriptions: DataFrame, as_of: date, last_offset: int = BI_LAST_OFFSET
) -> DataFrame:
    """Compute size-weighted retention across the cohorts that have reached each month offset."""
    curve = (
        retention_triangle(subscriptions, as_of, last_offset)
        .groupBy("months_since_signup")
        .agg(
            count("*").alias("cohorts"),
            F.sum("cohort_size").alias("accounts"),
            F.sum("retained").alias("retained"),
        )
        .withColumn("retention_rate", ratio("retained", "accounts"))
    )
    month_12_retention = F.max(
        when(col("months_since_signup") == 12, col("retention_rate"))
    )
    return curve.withColumn(
        "month_12_retention", month_12_retention.over(Window.partitionBy())
    )


def net_revenue_retention(subscriptions: DataFrame, usage: DataFrame) -> DataFrame:
    """Compare each cohort's MRR at months 12 and 0, counting accounts with usage in that month."""
    account_months = (
        subscriptions.withColumn("cohort_month", month_start("start_date"))
        .withColumn("offset", explode(lit([0, 12])))
        .withColumn("month_start", add_months("cohort_month", "offset"))
        .filter(col("end_date").isNull() | (col("end_date") >= col("month_start")))
    )
    join_keys = ["customer_id", "month_start"]
    starting_mrr, ending_mrr = (
        F.sum(when(col("offset") == n, col("mrr"))) for n in (0, 12)
    )
    return (
        account_months.join(usage.select(*join_keys).distinct(), join_keys)
        .groupBy("cohort_month")
        .agg(
            round_to_integer(starting_mrr).alias("starting_mrr"),
            round_to_integer(ending_mrr).alias("mrr_12m_later"),
            percent(ending_mrr, starting_mrr, 1).alias("nrr_pct"),
        )
        .dropna(subset=["starting_mrr", "mrr_12m_later"])
    )


def kaplan_meier(
    subscriptions: DataFrame, customers: DataFrame, as_of: date
) -> DataFrame:
    """Estimate survival by segment at each tenure day with churn, right-censoring active accounts.

    The windows run over one row per segment and tenure day, regardless of segment size.
    """
    start = col("start_date")
    end = col("end_date")
    observed_df = subscriptions.filter(
        (start <= as_of) & (end.isNull() | (end >= start))
    )
    tenure = datediff(least(end, lit(as_of)), start).alias("tenure_days")
    tenure_counts = (
        with_customer(observed_df, customers, "segment")
        .groupBy("segment", tenure)
        .agg(count("*").alias("last_seen"), count_if(end <= as_of).alias("exits"))
    )
    segment_window = Window.partitionBy("segment")
    conditional_survival = 1 - col("exits") / col("at_risk")
    return (
        tenure_counts.withColumn(
            "at_risk",
            F.sum("last_seen").over(segment_window.orderBy(desc("tenure_days"))),
        )
        .filter(col("exits") > 0)
        .withColumn(
            "survival",
            product(conditional_survival).over(segment_window.orderBy("tenure_days")),
        )
        .select("segment", "tenure_days", "at_risk", "exits", "survival")
    )
