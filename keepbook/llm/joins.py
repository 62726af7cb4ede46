"""Helpers for lookup joins and for tiling pairwise comparisons within large groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    greatest,
    inline,
    least,
    sequence,
    struct,
    transform,
)

from keepbook.operators.skew import salted_left_join
from keepbook.sources.workspace import materialize

MAX_BROADCAST_ROWS = 500_000


def join_lookup(
    facts_df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_columns: Sequence[str],
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Left join a lookup table of fixed-width rows, broadcasting it if small and salting otherwise."""
    lookup_df = materialize(lookup_df)
    if lookup_df.count() <= max_broadcast_rows:
        return facts_df.join(broadcast(lookup_df), list(join_keys), "left")
    return salted_left_join(facts_df, lookup_df, join_keys, salt_columns)


def explode_tiles(block: Column, first_partner: Column, last_partner: Column) -> Column:
    """Emit one row per tile (``low <= high``) that pairs ``block`` with a block in the partner range."""
    return inline(
        transform(
            sequence(first_partner, last_partner),
            lambda partner: struct(
                least(block, partner).alias("low"),
                greatest(block, partner).alias("high"),
            ),
        )
    )
