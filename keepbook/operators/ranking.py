"""Global ranks, running sums and quantiles that avoid moving all rows to a single partition.

Rows are range-partitioned by the sort order and materialized, so downstream stages and retried
tasks see the same partition boundaries. Each partition, identified by ``_slice``, is ranked or
summed independently, then adjusted using an offset table with one or two rows per partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    floor,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from keepbook.functions.numbers import zero_if_null
from keepbook.sources.workspace import materialize


def with_global_rank(
    rows: DataFrame,
    order: Sequence[Column | str],
    rank_col: str,
    count: str | None = None,
) -> DataFrame:
    """Add a 1-based global row number as ``rank_col`` and, optionally, the row count as ``count``.

    ``order`` must end in a unique column. This tiebreaker makes the result deterministic and lets
    rows with otherwise equal sort values span several partitions.
    """
    sorted_df = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    partitioned = materialize(
        sorted_df.withColumns(
            {"_slice": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    partition_sizes = partitioned.groupBy("_slice").agg(
        F.count("*").alias("size"), F.max("_serial").alias("last_serial")
    )
    cumulative_size = F.sum("size").over(Window.orderBy("_slice"))
    offsets = partition_sizes.coalesce(1).select(
        "_slice",
        (cumulative_size - col("last_serial")).alias("_offset"),
        F.sum("size").over(Window.partitionBy()).alias("_count"),
    )
    return partitioned.join(broadcast(offsets), "_slice").select(
        *rows.columns,
        (col("_serial") + col("_offset")).alias(rank_col),
        *([col("_count").alias(count)] if count else []),
    )


def with_running_sums(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    amounts: Sequence[str],
) -> DataFrame:
    """Add ``running_<amount>`` and ``total_<amount>`` per ``by`` group, for groups of any size.

    ``order`` must be unique within a group, and the ``amounts`` columns must not contain nulls.
    """
    partitioned = materialize(
        rows.repartitionByRange(*by, *order).withColumn("_slice", spark_partition_id())
    )
    join_key = struct("_slice", *by).alias("_part")
    subtotals = partitioned.groupBy("_slice", *by).agg(
        *[F.sum(c).alias(c) for c in amounts]
    )
    # Only a partition's first and last groups can span partitions, so each keeps at most two rows.
    offsets = (
        with_windowed_sums(subtotals, by, ["_slice"], amounts)
        .withColumn("slices", F.count("*").over(Window.partitionBy(*by)))
        .filter(col("slices") > 1)
        .select(
            join_key,
            *[
                (col(f"{kind}_{c}") - col(c)).alias(f"_carried_{kind}_{c}")
                for c in amounts
                for kind in ("running", "total")
            ],
        )
    )
    # Without this, the window would hash-partition the ranges and some tasks would get several.
    repartitioned = partitioned.repartitionById(
        max(partitioned.rdd.getNumPartitions(), 1), "_slice"
    )
    local_sums = with_windowed_sums(repartitioned, ["_slice", *by], order, amounts)
    sum_cols = [c for c in local_sums.columns if c not in partitioned.columns]
    return (
        local_sums.select("*", join_key)
        .join(broadcast(offsets), "_part", "left")
        .select(
            *rows.columns,
            *[(col(c) + zero_if_null(f"_carried_{c}")).alias(c) for c in sum_cols],
        )
    )


def with_windowed_sums(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    amounts: Sequence[str],
) -> DataFrame:
    """Add the columns of :func:`with_running_sums` using a plain window. For small groups only."""
    window = Window.partitionBy(*by).orderBy(*order)
    frames = {
        "running": window.rowsBetween(Window.unboundedPreceding, Window.currentRow),
        "total": window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }
    return rows.withColumns(
        {
            f"{kind}_{c}": F.sum(c).over(frame)
            for c in amounts
            for kind, frame in frames.items()
        }
    )


def exact_quantiles(
    rows: DataFrame, by: Sequence[str], column: str, level: Column
) -> DataFrame:
    """Return the ``count`` of non-null values and their interpolated ``quantile`` per group.

    ``level`` may vary by group. Spark's exact percentile collects all of a group's values in one
    task; this instead finds the quantile position from cumulative counts of distinct values.
    """
    counts = (
        rows.filter(col(column).isNotNull())
        .groupBy(*by, column)
        .agg(F.count("*").alias("n"))
    )
    position = level.cast("decimal(10,9)") * (col("total_n") - 1)
    cumulative = with_running_sums(counts, by, [column], ["n"]).withColumn(
        "position", position
    )
    lower, upper = (
        F.min(when(col("running_n") > round_fn("position"), col(column)))
        for round_fn in (floor, ceil)
    )
    weight = F.max(col("position") % 1).cast("double")
    return cumulative.groupBy(*by).agg(
        F.sum("n").alias("count"), (lower + (upper - lower) * weight).alias("quantile")
    )
