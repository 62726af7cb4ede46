"""Idempotent per-batch partition writes and deduplication across micro-batches.

Streaming ``dropDuplicates`` is unsuitable: duplicates can arrive arbitrarily late, so no watermark
could evict a key from its state, and it sends every copy of a row to the same task. Instead, rows
are deduplicated before the shuffle, and previously seen keys are stored in a sorted Parquet table.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, floor, lit, log2

from keepbook.functions.lookups import any_of
from keepbook.operators.frames import deduplicate_by_key
from keepbook.operators.skew import MAX_BROADCAST_KEYS
from keepbook.sources.ledger import Ledger
from keepbook.sources.stored import StoredTable
from keepbook.sources.workspace import materialize

BATCH_COLUMN = "batch"


def write_batch(
    df: DataFrame, output_dir: str, table_name: str, batch_id: int
) -> DataFrame:
    """Write a micro-batch to its own table partition; a replay overwrites that partition."""
    table = StoredTable(
        df.sparkSession, output_dir, table_name, partition_by=BATCH_COLUMN
    )
    batch_df = df.withColumn(BATCH_COLUMN, lit(batch_id).cast("bigint"))
    return table.replace_partitions(batch_df, [batch_id]).drop(BATCH_COLUMN)


def deduplicate_across_batches(
    df: DataFrame,
    key: Sequence[str],
    store: Ledger,
    state_table: str,
    max_broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Return one row per ``key`` not yet in ``state_table``, and append those keys to it.

    The first key column must be numeric and should generally increase over time.
    """
    new_df = materialize(deduplicate_by_key(df, key))
    if state_table in store:
        keys_df = new_df.select(*key)
        key_count, max_key = keys_df.agg(count("*"), F.max(key[0])).first()
        seen_df = store.read(state_table, keys_df.schema).filter(
            _key_range_filter(keys_df, key[0], max_key or 0)
        )
        if key_count <= max_broadcast_keys:
            seen_df = broadcast(
                seen_df.join(broadcast(keys_df), list(key), "left_semi")
            )
        new_df = materialize(new_df.join(seen_df, list(key), "left_anti"))
    store.append(state_table, new_df.select(*key), key)
    return new_df


def _key_range_filter(keys_df: DataFrame, column: str, max_key: int) -> Column:
    """Build a scan predicate covering the keys with at most 65 ranges, narrowest near ``max_key``.

    File statistics then let the scan skip most of a sorted table, even if an old key was resent.
    """
    age_bucket = floor(log2(float(max_key) - col(column) + 1))
    bounds = keys_df.groupBy(age_bucket).agg(F.min(column), F.max(column)).collect()
    return any_of(col(column).between(low, high) for _, low, high in bounds)
