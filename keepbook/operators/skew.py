"""Broadcast and salted joins for tables with skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from keepbook.functions.numbers import at_least_one
from keepbook.sources.workspace import materialize

# Keys outside the top MAX_HOT_KEYS are not salted; each holds at most 1/MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 10_000
ROWS_PER_SALT_BUCKET = 2_000
MAX_SALT_BUCKETS = 10_000

# Broadcast thresholds: the number of fixed-width keys, or the file size in bytes.
MAX_BROADCAST_KEYS = 2_000_000
MAX_BROADCAST_BYTES = 4 * 2**20


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if ``row_count`` is within the threshold. Assumes fixed-width rows."""
    return broadcast(df) if row_count <= MAX_BROADCAST_KEYS else df


def salted_left_join(
    facts: DataFrame,
    dimension: DataFrame,
    join_keys: Sequence[str],
    spread_by: Sequence[str],
    rows_per_split: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Left join with salting, spreading the fact rows of hot keys (including null) across tasks.

    The salt is a hash of ``spread_by``, so it is deterministic across task retries. Only the
    dimension rows of hot keys are replicated.
    """
    buckets_per_key = least(ceil(col("count") / rows_per_split), lit(MAX_SALT_BUCKETS))
    hot_keys = broadcast(
        facts.groupBy(*join_keys)
        .count()
        .filter(col("count") > rows_per_split)
        .orderBy(desc("count"), *join_keys)
        .limit(MAX_HOT_KEYS)
        .select(struct(*join_keys).alias("_key"), buckets_per_key.alias("_splits"))
    )
    num_buckets = at_least_one("_splits")
    salts = (
        pmod(xxhash64(*spread_by), num_buckets),
        explode(sequence(lit(0), num_buckets - 1)),
    )
    left, right = (
        df.withColumn("_key", struct(*join_keys))
        .join(hot_keys, "_key", "left")
        .select(*df.columns, salt.alias("_salt"))
        for df, salt in zip((facts, dimension), salts)
    )
    return left.join(right, [*join_keys, "_salt"], "left").drop("_salt")


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    spread_by: Sequence[str],
    broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Left join a low-cardinality lookup: broadcast if its files are small, otherwise salted."""
    size_bytes = lookup._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    if size_bytes <= broadcast_bytes:
        return facts.join(broadcast(lookup), list(join_keys), "left")
    return salted_left_join(facts, lookup, join_keys, spread_by)


def flag_matching_keys(
    df: DataFrame,
    keys_df: DataFrame,
    flag_col: str,
    broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Add a boolean ``flag_col`` marking rows whose key is in ``keys_df``, which must be distinct.

    Intended for keys that violate a rule. There are usually few enough to broadcast, which avoids
    shuffling ``df``. Larger key sets fall back to a salted join.
    """
    join_keys = keys_df.columns
    keys_df = materialize(keys_df).withColumn(flag_col, lit(True))
    key_count = keys_df.count()
    if key_count == 0:
        return df.withColumn(flag_col, lit(False))
    if key_count <= broadcast_keys:
        joined = df.join(broadcast(keys_df), join_keys, "left")
    else:
        joined = salted_left_join(df, keys_df, join_keys, spread_by=df.columns)
    return joined.select(*df.columns, col(flag_col).isNotNull().alias(flag_col))
