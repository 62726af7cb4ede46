"""Evaluate churn scores against observed outcomes.

Cases have a ``customer_id``, a ``score`` and the label ``churned_90d``. All metrics are exact:
cases are counted per distinct score, never binned or sampled.
"""

import math
from collections.abc import Sequence
from datetime import date, timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    desc,
    floor,
    greatest,
    lit,
    row_number,
    when,
)
from pyspark.sql.types import DecimalType

from keepbook.functions.numbers import floor_div, zero_if_null, ratio
from keepbook.functions.risk import MONEY_SUM_TYPE, churns_within_horizon, is_active_on
from keepbook.operators.features import LABEL
from keepbook.operators.ranking import (
    with_global_rank,
    with_running_sums,
    with_windowed_sums,
)
from keepbook.settings import HORIZON_DAYS

# Groups with at most this many distinct scores are aggregated in a single task.
SCORES_PER_TASK = 500_000

# Partial counts for one score band: total and churned accounts at each score.
TALLY_SCHEMA = (
    "band bigint, scores array<double>, accounts array<bigint>, leavers array<bigint>"
)


def with_churn_label(df: DataFrame, date_col: str) -> DataFrame:
    """Filter to accounts active on ``date_col`` and derive the churn label from ``churn_date``."""
    return df.filter(is_active_on(date_col)).withColumn(
        LABEL, churns_within_horizon(date_col)
    )


def scored_cases(model_scores: DataFrame, churn_events: DataFrame) -> DataFrame:
    """Build labelled evaluation cases from the external model's scores."""
    cases = with_churn_label(
        model_scores.join(churn_events, "customer_id", "left"), "scored_at"
    )
    return cases.withColumn("score", col("churn_score"))


def count_by_score(cases: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count total ``accounts`` and churned accounts (``leavers``) per distinct score."""
    return cases.groupBy(*by, "score").agg(
        count("*").alias("accounts"), F.sum(LABEL).alias("leavers")
    )


def ranking_metrics(
    cases: DataFrame, by: Sequence[str] = (), group_size: float = math.inf
) -> DataFrame:
    """Compute ROC AUC (ties count as half), average precision, Brier score and base rate.

    Spark's evaluator is not used because it bins scores and interpolates the precision curve.
    ``group_size`` is the maximum number of cases per group; a small value allows a simpler plan.
    """
    score_counts = _accumulated(
        count_by_score(cases, by), by, desc("score"), group_size
    )
    score = col("score").cast("double")
    positives = col("leavers")
    negatives = col("accounts") - positives
    concordant_pairs = negatives * (col("running_leavers") - positives / 2)
    precision = col("running_leavers") / col("running_accounts")
    squared_error = positives * (1 - score) ** 2 + negatives * score**2
    return score_counts.groupBy(*by).agg(
        zero_if_null(F.sum("accounts")).alias("accounts"),
        zero_if_null(F.sum(positives)).alias("leavers"),
        ratio(F.sum(positives), F.sum("accounts")).alias("base_rate"),
        ratio(
            F.sum(concordant_pairs), F.sum(positives).cast("double") * F.sum(negatives)
        ).alias("roc_auc"),
        ratio(F.sum(positives * precision), F.sum(positives)).alias("pr_auc"),
        ratio(F.sum(squared_error), F.sum("accounts")).alias("brier"),
    )


def band_edges(cases: DataFrame, score_col: str, num_cases: int) -> np.ndarray:
    """Return approximate score quantiles that split the cases into task-sized bands.

    The edges affect only partitioning, not the resulting metrics.
    """
    num_bands = math.ceil(num_cases / SCORES_PER_TASK)
    levels = [band / num_bands for band in range(1, num_bands)]
    return np.unique(
        cases.approxQuantile(score_col, levels, 0.1 / num_bands) if levels else []
    )


def auc_from_tallies(tallies: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the exact ``roc_auc`` of :func:`ranking_metrics` from ``TALLY_SCHEMA`` rows.

    Concordant pairs are counted per score within each band. Each positive also forms a concordant
    pair with every negative in the lower bands.
    """
    group_cols = [*by, "band"]

    def aggregate_band(table: pa.Table) -> pa.Table:
        scores, *counts = (
            table[name].combine_chunks().flatten().to_numpy()
            for name in ("scores", "accounts", "leavers")
        )
        score_indices = np.unique(scores, return_inverse=True)[1]
        accounts, positives = (
            np.bincount(score_indices, weights) for weights in counts
        )
        negatives = accounts - positives
        concordant = positives * (negatives.cumsum() - negatives / 2)
        sums = {
            "leavers": [positives.sum()],
            "stayers": [negatives.sum()],
            "won": [concordant.sum()],
        }
        return pa.table({name: table[name][:1] for name in group_cols} | sums)

    schema = f"{tallies.select(*group_cols).schema.toDDL()}, leavers double, stayers double, won double"
    bands = tallies.groupBy(*group_cols).applyInArrow(aggregate_band, schema)
    concordant_pairs = col("won") + col("leavers") * (
        col("running_stayers") - col("stayers")
    )
    return (
        with_windowed_sums(bands, by, ["band"], ["stayers"])
        .groupBy(*by)
        .agg(
            ratio(F.sum(concordant_pairs), F.sum("leavers") * F.sum("stayers")).alias(
                "roc_auc"
            )
        )
    )


def lift_by_decile(cases: DataFrame, deciles: int = 10) -> DataFrame:
    """Compute lift and share of total churn per score decile, with the highest scores in decile 1."""
    projected_df = cases.select("customer_id", "score", LABEL)
    ranked_df = with_global_rank(
        projected_df, [desc("score"), "customer_id"], "rank", "count"
    )
    decile = floor_div(col("rank") * deciles - 1, col("count")) + 1
    decile_stats = ranked_df.groupBy(decile.cast("int").alias("decile")).agg(
        count("*").alias("accounts"),
        ratio(F.sum("score"), count("*")).alias("avg_score"),
        F.sum(LABEL).alias("leavers"),
    )
    total_positives, total_accounts = (
        F.sum(n).over(Window.partitionBy()) for n in ("leavers", "accounts")
    )
    running_positives = F.sum("leavers").over(Window.orderBy("decile"))
    churn_rate = ratio("leavers", "accounts")
    return decile_stats.coalesce(1).select(
        "decile",
        "accounts",
        "avg_score",
        churn_rate.alias("actual_churn"),
        zero_if_null(ratio(churn_rate, total_positives / total_accounts)).alias("lift"),
        zero_if_null(ratio("leavers", total_positives)).alias("share_of_all_churn"),
        zero_if_null(ratio(running_positives, total_positives)).alias(
            "cumulative_share"
        ),
    )


def reliability_bins(cases: DataFrame, bins: int = 10) -> DataFrame:
    """Compare predicted and actual churn per score quantile bin; tied scores share a bin.

    A quantile is below a score if and only if its position precedes that score's first case, so
    bins are assigned from the running count without interpolating edges.
    """
    score_counts = _accumulated(count_by_score(cases), [], asc("score"))
    last_index = greatest(col("total_accounts") - 1, lit(1))
    running_count = col("running_accounts")
    preceding_count = running_count - col("accounts")
    edges_below = floor_div(preceding_count * bins + last_index - 1, last_index)
    edges_on_lowest = when(
        preceding_count == 0, floor_div((running_count - 1) * bins, last_index) + 1
    )
    partial_bins = score_counts.groupBy(edges_below.alias("edges_below")).agg(
        F.max(edges_on_lowest).alias("edges_on_lowest"),
        F.sum("accounts").alias("accounts"),
        F.sum("leavers").alias("leavers"),
        F.sum(col("score") * col("accounts")).alias("expected"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
    )
    # The minimum score equals the lowest edge, so merge it into the bin that starts there.
    grouped_bins = partial_bins.coalesce(1).groupBy(
        coalesce("edges_on_lowest", "edges_below").alias("edge")
    )
    return grouped_bins.agg(
        F.sum("accounts").alias("accounts"),
        F.min("min_score").alias("min_score"),
        F.max("max_score").alias("max_score"),
        ratio(F.sum("expected"), F.sum("accounts")).alias("predicted"),
        ratio(F.sum("leavers"), F.sum("accounts")).alias("actual"),
    ).select(
        row_number().over(Window.orderBy("edge")).alias("bin_no"),
        "accounts",
        "min_score",
        "max_score",
        "predicted",
        "actual",
    )


def sweep_thresholds(cases: DataFrame) -> DataFrame:
    """Compute flagged accounts, precision and recall at each whole-percent threshold from 1 to 99."""
    counts_by_pct = cases.groupBy(
        floor(col("score") * 100).cast("int").alias("threshold_pct")
    ).agg(count("*").alias("accounts"), F.sum(LABEL).alias("leavers"))
    thresholds = cases.sparkSession.range(1, 100, numPartitions=1).select(
        col("id").cast("int").alias("threshold_pct")
    )
    highest_first = Window.orderBy(desc("threshold_pct"))
    global_window = Window.partitionBy()
    flagged, true_positives = (
        zero_if_null(F.sum(n).over(highest_first)) for n in ("accounts", "leavers")
    )
    return (
        counts_by_pct.unionByName(thresholds, allowMissingColumns=True)
        .select(
            "threshold_pct",
            flagged.alias("flagged"),
            true_positives.alias("leavers_caught"),
            ratio(flagged, F.sum("accounts").over(global_window)).alias(
                "flagged_share"
            ),
            ratio(true_positives, flagged).alias("hit_rate"),
            ratio(true_positives, F.sum("leavers").over(global_window)).alias(
                "coverage"
            ),
            col("accounts").isNull().alias("is_threshold"),
        )
        .filter("is_threshold")
        .drop("is_threshold")
    )


def expected_vs_actual_loss(priced_cases: DataFrame) -> DataFrame:
    """Compare expected and actual ARR lost within the horizon, per scoring run and risk band."""
    arr = col("arr")
    bands = priced_cases.groupBy("scored_at", "risk_band").agg(
        count("*").alias("accounts"),
        F.sum(LABEL).alias("leavers"),
        F.sum(arr).cast(MONEY_SUM_TYPE).alias("arr"),
        F.sum(arr * col("score")).cast(MONEY_SUM_TYPE).alias("expected_loss"),
        F.sum(arr * col(LABEL)).cast(MONEY_SUM_TYPE).alias("actual_loss"),
    )
    return bands.withColumn("actual_to_expected", ratio("actual_loss", "expected_loss"))


def get_churned_accounts(
    scores: DataFrame, churn_events: DataFrame, scored_at: date
) -> DataFrame:
    """Join one scoring run to churn events, keeping accounts that churned within the horizon."""
    start, end = (scored_at + timedelta(days=days) for days in (1, HORIZON_DAYS))
    return scores.join(
        churn_events.filter(col("churn_date").between(start, end)), "customer_id"
    )


def compare_churn_reasons(churned_df: DataFrame) -> DataFrame:
    """Count churned accounts by recorded and predicted reason, with shares per recorded reason."""
    reason_counts = churned_df.groupBy("churn_reason", "primary_reason").agg(
        count("*").alias("accounts")
    )
    reason_total = F.sum("accounts").over(Window.partitionBy("churn_reason"))
    return reason_counts.withColumn(
        "share_of_exit_reason", col("accounts") / reason_total
    )


def _accumulated(
    score_counts: DataFrame,
    by: Sequence[str],
    order: Column,
    group_size: float = math.inf,
) -> DataFrame:
    """Add running counts over distinct scores, using a window when cardinality is low.

    Scores with up to four decimal places have at most 10,001 distinct values per group.
    """
    dtype = score_counts.schema["score"].dataType
    fits_one_task = group_size <= SCORES_PER_TASK or (
        isinstance(dtype, DecimalType) and dtype.scale <= 4
    )
    accumulate = with_windowed_sums if fits_one_task else with_running_sums
    return accumulate(score_counts, by, [order], ["accounts", "leavers"])
