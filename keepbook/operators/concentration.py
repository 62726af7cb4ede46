"""Measure concentration of revenue at risk, to choose between campaigns and targeted outreach."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    floor,
    grouping,
    lit,
    log2,
    row_number,
    struct,
    when,
)

from keepbook.functions.numbers import floor_div, percent, ratio, round_to_integer
from keepbook.operators.frames import union_all
from keepbook.operators.ranking import with_running_sums, with_windowed_sums
from keepbook.sources.workspace import materialize

PARETO_SHARE = Decimal("0.8")

# The initial log-scale histogram has this many buckets per doubling of the loss. Each refinement
# splits one bucket into REFINED_BUCKETS equal-width buckets.
BUCKETS_PER_DOUBLING = 256
REFINED_BUCKETS = 4096


def pareto_accounts(book: DataFrame, share: Decimal = PARETO_SHARE) -> DataFrame:
    """Return the top accounts by expected loss, up to a cumulative ``share`` of the total."""
    losses = book.select(
        "customer_id",
        "company_name",
        col("revenue_at_risk").alias("loss"),
        lit(1).alias("accounts"),
    )
    cumulative_df = with_running_sums(
        losses, [], [desc("loss"), "customer_id"], ["accounts", "loss"]
    )
    return cumulative_df.filter(
        col("running_loss") <= col("total_loss") * lit(share)
    ).select(
        col("running_accounts").alias("risk_rank"),
        "customer_id",
        "company_name",
        round_to_integer("loss").alias("revenue_at_risk"),
        round_to_integer("running_loss").alias("cumulative_at_risk"),
        percent("running_loss", "total_loss", 1).alias("cumulative_pct_of_risk"),
    )


def top_share(book: DataFrame, top_n: int) -> DataFrame:
    """Compute the ``top_n`` accounts' share of revenue at risk, overall and per segment.

    Ties at the cutoff are included. Equal losses are pre-aggregated and each task emits only its
    ``top_n`` largest, which avoids sorting a large segment or a large tie in a single partition.
    """
    group_cols = ["selection", "segment"]
    losses = (
        book.groupingSets(
            [["segment", "revenue_at_risk"], ["revenue_at_risk"]],
            "segment",
            "revenue_at_risk",
        )
        .agg(
            when(grouping("segment") == 1, "all")
            .otherwise("segment")
            .alias("selection"),
            count("*").alias("accounts"),
        )
        .withColumn("loss", col("revenue_at_risk") * col("accounts"))
    )
    largest_first = Window.partitionBy(*group_cols).orderBy(desc("revenue_at_risk"))
    top_losses = (
        losses.withColumn("place", row_number().over(largest_first))
        .filter(col("place") <= top_n)
        .withColumn("ahead", F.sum("accounts").over(largest_first) - col("accounts"))
        .filter(col("ahead") < top_n)
        .select(*group_cols, "accounts", col("loss").alias("top_loss"))
    )
    return (
        losses.select(*group_cols, "loss")
        .unionByName(top_losses, allowMissingColumns=True)
        .groupBy(*group_cols)
        .agg(
            F.sum("accounts").alias("top_accounts"),
            round_to_integer(F.sum("top_loss")).alias("top_revenue_at_risk"),
            round_to_integer(F.sum("loss")).alias("revenue_at_risk"),
            ratio(F.sum("top_loss"), F.sum("loss")).alias("top_share"),
        )
    )


def pareto_cutoffs(
    history: DataFrame,
    share: Decimal = PARETO_SHARE,
    tolerance: Decimal = Decimal("0.005"),
) -> DataFrame:
    """Find each run's loss cutoff, at or above which accounts cover ``share`` of revenue at risk.

    Uses a histogram instead of ranking accounts. The cutoff is the minimum loss in the bucket where
    the cumulative share reaches the target. That bucket is rescanned and subdivided only if it
    overshoots by more than ``tolerance``, so the error is bounded for any distribution.
    """
    losses = history.filter(col("revenue_at_risk") > 0).select(
        "scored_at",
        "revenue_at_risk",
        col("revenue_at_risk").cast("bigint").alias("loss"),
    )
    log_bucket = floor(log2("loss") * BUCKETS_PER_DOUBLING)
    cutoff_buckets = materialize(
        _find_cutoff_bucket(_loss_histogram(losses, log_bucket), share)
    )
    has_converged = (col("low") == col("high")) | (
        col("running_held") <= col("total_held") * lit(share + tolerance)
    )
    converged_dfs = [cutoff_buckets.filter(has_converged)]
    while not (pending_df := cutoff_buckets.filter(~has_converged)).isEmpty():
        cutoff_buckets = materialize(
            _find_cutoff_bucket(_refined_histogram(losses, pending_df), share)
        )
        converged_dfs.append(cutoff_buckets.filter(has_converged))
    return union_all(converged_dfs).select(
        "scored_at",
        col("total_accounts").alias("accounts"),
        round_to_integer("total_held").alias("total_at_risk"),
        col("low").cast("double").alias("cutoff"),
    )


def _loss_histogram(losses: DataFrame, bucket_expr) -> DataFrame:
    buckets = losses.groupBy("scored_at", bucket_expr.alias("bucket")).agg(
        F.min("loss").alias("low"),
        F.max("loss").alias("high"),
        count("*").alias("accounts"),
        F.sum("revenue_at_risk").alias("held"),
    )
    return with_windowed_sums(
        buckets, ["scored_at"], [desc("bucket")], ["accounts", "held"]
    )


def _refined_histogram(losses: DataFrame, cutoff_buckets: DataFrame) -> DataFrame:
    """Subdivide each run's cutoff bucket, keeping running loss and totals relative to the full run."""
    parent_buckets = broadcast(
        cutoff_buckets.select("scored_at", struct("*").alias("outer"))
    )
    low = col("outer.low")
    high = col("outer.high")
    bucket_losses = losses.join(parent_buckets, "scored_at").filter(
        col("loss").between(low, high)
    )
    sub_bucket = floor_div((col("loss") - low) * REFINED_BUCKETS, high - low + 1)
    loss_above_bucket = col("outer.running_held") - col("outer.held")
    return (
        _loss_histogram(bucket_losses, sub_bucket)
        .join(parent_buckets, "scored_at")
        .withColumns(
            {
                "running_held": col("running_held") + loss_above_bucket,
                "total_held": col("outer.total_held"),
                "total_accounts": col("outer.total_accounts"),
            }
        )
        .drop("outer")
    )


def _find_cutoff_bucket(buckets: DataFrame, share: Decimal) -> DataFrame:
    """Return the bucket where cumulative loss reaches ``share`` of the total.

    The result has exactly one row per run, so it is safe to broadcast.
    """
    threshold = col("total_held") * lit(share)
    running_loss = col("running_held")
    return buckets.filter(
        (running_loss >= threshold) & (running_loss - col("held") < threshold)
    )
