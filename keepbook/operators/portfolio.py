"""Aggregates of the scored book. Each is one aggregation; windows only run on its small result."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    lit,
    map_from_entries,
    posexplode,
    row_number,
    struct,
    try_element_at,
    when,
)

from keepbook.functions.numbers import (
    at_least_one,
    exact_ratio,
    zero_if_null,
    percent,
    ratio,
    round_to_integer,
)
from keepbook.functions.risk import (
    BANDS,
    MONEY_SUM_TYPE,
    PROBABILITY_TYPE,
    bucket_index,
    bucket_label,
    is_at_risk,
)
from keepbook.operators.frames import create_small_df
from keepbook.operators.offers import compute_recoverable_total
from keepbook.settings import AT_RISK_THRESHOLD

HISTOGRAM_BINS = range(5, 51)
BAND_PROFILE_COLUMNS = (
    "seat_utilisation",
    "feature_adoption",
    "t90_tickets",
    "t90_avg_csat",
    "late_payment_rate_180d",
    "discount_pct",
    "tenure_months",
)


def compute_kpis(book: DataFrame, threshold: Decimal = AT_RISK_THRESHOLD) -> DataFrame:
    """Return one row of KPIs. Revenue at risk is expected loss, not at-risk accounts' revenue."""
    account_count = count("*")
    at_risk = is_at_risk(threshold)
    return book.agg(
        account_count.alias("active_customers"),
        count_if(at_risk).alias("at_risk_customers"),
        percent(count_if(at_risk), account_count, 1).alias("at_risk_pct"),
        _mean_risk_pct(2).alias("predicted_churn_pct"),
        round_to_integer(F.sum("arr")).alias("active_arr"),
        _rounded_sum("revenue_at_risk"),
        round_to_integer(F.sum(when(at_risk, col("arr")))).alias(
            "arr_in_at_risk_accounts"
        ),
        _mean_mrr(),
        F.max("scored_at").alias("scored_at"),
    )


def compute_headline_kpis(
    book: DataFrame, threshold: Decimal = AT_RISK_THRESHOLD
) -> DataFrame:
    """Extend :func:`compute_kpis` with the threshold and the net gain of profitable best offers."""
    recoverable = compute_recoverable_total(book, threshold).select("recoverable_value")
    return compute_kpis(book, threshold).withColumns(
        {
            "risk_threshold": lit(threshold).cast(PROBABILITY_TYPE),
            "recoverable_value": recoverable.scalar(),
        }
    )


def summarize_by_band(book: DataFrame) -> DataFrame:
    """Return the account count, revenue and share of the book for each non-empty risk band."""
    band_totals = book.groupBy("risk_band").agg(
        count("*").alias("accounts"),
        F.sum("arr").alias("exact_arr"),
        _rounded_sum("revenue_at_risk"),
        _mean_risk_pct(1).alias("avg_risk_pct"),
    )
    global_window = Window.partitionBy()
    return band_totals.coalesce(1).select(
        "risk_band",
        "accounts",
        round_to_integer("exact_arr").alias("arr"),
        "revenue_at_risk",
        "avg_risk_pct",
        percent("accounts", F.sum("accounts").over(global_window), 1).alias(
            "pct_of_accounts"
        ),
        percent("exact_arr", F.sum("exact_arr").over(global_window), 1).alias(
            "pct_of_arr"
        ),
    )


def summarize_bands_by_run(history: DataFrame) -> DataFrame:
    """Summarize all four risk bands per scoring run, in order, zero-filling empty bands."""
    band_totals = history.groupBy("scored_at", "risk_band").agg(
        struct(
            count("*").alias("accounts"),
            F.sum("arr").alias("arr"),
            F.sum("revenue_at_risk").alias("revenue_at_risk"),
            _mean_risk_pct(1, half_even=True).alias("avg_risk_pct"),
        ).alias("totals")
    )
    runs = band_totals.groupBy("scored_at").agg(
        map_from_entries(collect_list(struct("risk_band", "totals"))).alias("by_band"),
        F.sum("totals.arr").alias("run_arr"),
    )
    band = try_element_at("by_band", col("risk_band"))
    arr = zero_if_null(band.arr)
    return runs.select(
        "*", posexplode(lit(list(BANDS))).alias("rung", "risk_band")
    ).select(
        "scored_at",
        "risk_band",
        (col("rung") + 1).alias("band_order"),
        zero_if_null(band.accounts).alias("accounts"),
        arr.cast(MONEY_SUM_TYPE).alias("arr"),
        zero_if_null(band.revenue_at_risk)
        .cast(MONEY_SUM_TYPE)
        .alias("revenue_at_risk"),
        zero_if_null(band.avg_risk_pct).alias("avg_risk_pct"),
        percent(arr, at_least_one("run_arr"), 1, half_even=True).alias("pct_of_arr"),
    )


def summarize_by_reason(
    book: DataFrame, threshold: Decimal = AT_RISK_THRESHOLD
) -> DataFrame:
    """Aggregate at-risk accounts by primary reason and rank the reasons by revenue at risk."""
    by_reason = (
        book.filter(is_at_risk(threshold))
        .groupBy("primary_reason")
        .agg(
            count("*").alias("accounts"),
            _rounded_sum("revenue_at_risk"),
            _mean_risk_pct(1).alias("avg_risk_pct"),
            _mean_mrr(),
        )
    )
    rank_window = Window.orderBy(desc("revenue_at_risk"), "primary_reason")
    return by_reason.coalesce(1).withColumn(
        "reason_rank", row_number().over(rank_window)
    )


def summarize_by_segment(book: DataFrame) -> DataFrame:
    """Aggregate risk, revenue, seat utilisation and support tickets by segment and plan tier."""
    return book.groupBy("segment", "tier").agg(
        count("*").alias("accounts"),
        _mean_risk_pct(1).alias("predicted_churn_pct"),
        _rounded_sum("arr"),
        _rounded_sum("revenue_at_risk"),
        (100 * avg("seat_utilisation")).alias("avg_seat_util_pct"),
        avg("t90_tickets").alias("avg_tickets_90d"),
    )


def compute_risk_histogram(book: DataFrame, bin_counts: Sequence[int]) -> DataFrame:
    """Return account counts and ARR per equal-width probability bucket, for each bin count."""
    if not bin_counts or any(bins not in HISTOGRAM_BINS for bins in bin_counts):
        raise ValueError(f"A histogram has 5 to 50 bins, not {list(bin_counts)}.")
    bins = col("bins")
    return (
        book.withColumn("bins", explode(lit(sorted(set(bin_counts)))))
        .groupBy(bins, bucket_index("churn_probability_90d", bins).alias("bucket_sort"))
        .agg(
            count("*").alias("accounts"), F.sum("arr").cast(MONEY_SUM_TYPE).alias("arr")
        )
        .withColumn("bucket", bucket_label("bucket_sort", bins))
        .select("bins", "bucket_sort", "bucket", "accounts", "arr")
    )


def compute_band_profile(book: DataFrame) -> DataFrame:
    """Average the usage, support and billing metrics per band. Riskier bands should look worse."""
    bands = book.groupBy("risk_band").agg(
        count("*").alias("accounts"),
        avg(col("churn_probability_90d").cast("double")).alias("mean_risk"),
        (100 * avg("seat_utilisation")).alias("seat_util_pct"),
        (100 * avg("feature_adoption")).alias("feature_adoption_pct"),
        avg("t90_tickets").alias("tickets_90d"),
        avg("t90_avg_csat").alias("csat"),
        (100 * avg("late_payment_rate_180d")).alias("late_payment_pct"),
        ratio(F.sum("discount_pct"), count("discount_pct")).alias("discount_pct"),
        avg("tenure_months").alias("tenure_months"),
    )
    rank = (
        row_number()
        .over(Window.orderBy(desc("mean_risk"), "risk_band"))
        .alias("risk_rank")
    )
    return bands.coalesce(1).select(
        [rank if c == "mean_risk" else c for c in bands.columns]
    )


def get_filter_options(book: DataFrame) -> DataFrame:
    """Return the distinct segments and reasons alphabetically, and all bands by descending risk."""
    options = (
        book.select("segment", col("primary_reason").alias("reason"))
        .unpivot([], ["segment", "reason"], "kind", "option_value")
        .filter(col("option_value").isNotNull())
        .distinct()
    )
    sort_window = Window.partitionBy("kind").orderBy("option_value")
    bands = create_small_df(
        book.sparkSession,
        [("band", band, order) for order, band in enumerate(reversed(BANDS), start=1)],
        "kind string, option_value string, sort_order int",
    )
    return options.withColumn("sort_order", row_number().over(sort_window)).union(bands)


def _rounded_sum(col_name: str) -> Column:
    return round_to_integer(F.sum(col_name)).alias(col_name)


def _mean_mrr() -> Column:
    return round_to_integer(exact_ratio(F.sum("mrr"), count("mrr"))).alias("avg_mrr")


def _mean_risk_pct(scale: int, half_even: bool = False) -> Column:
    return percent(F.sum("churn_probability_90d"), count("*"), scale, half_even)
