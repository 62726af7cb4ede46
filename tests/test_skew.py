"""Test that skew-aware joins match regular joins and distribute hot keys across partitions."""

import pytest
from pyspark.sql.functions import col

from keepbook.operators import skew
from tests.comparing import (
    assert_same_rows,
    max_partition_share,
    physical_plan,
    records,
)

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def facts(spark):
    """Return a fact table where half the rows share a hot key and a quarter have a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 7 WHEN id % 4 = 1 THEN id % 101 END AS key"
    return spark.range(4000, numPartitions=4).selectExpr(key_expr, "id")


@pytest.fixture
def dimension(spark):
    return spark.range(60).selectExpr("id AS key", "id * 10 AS attribute")


def test_salted_join_distributes_hot_and_null_keys(facts, dimension):
    salted_df = skew.salted_left_join(
        facts, dimension, ["key"], ["id"], rows_per_split=20
    )
    unsalted_df = facts.join(dimension, "key", "left")
    assert_same_rows(records(salted_df), records(unsalted_df))
    assert (
        max_partition_share(salted_df) < 0.25 < 0.5 <= max_partition_share(unsalted_df)
    )


@pytest.mark.parametrize("allowed_bytes, is_shuffled", [(0, True), (10_000, False)])
def test_lookup_is_broadcast_only_within_size_limit(
    facts, dimension, allowed_bytes, is_shuffled
):
    joined_df = skew.lookup_join(facts, dimension, ["key"], ["id"], allowed_bytes)
    assert_same_rows(records(joined_df), records(facts.join(dimension, "key", "left")))
    assert ("SortMergeJoin" in physical_plan(joined_df)) == is_shuffled


@pytest.mark.parametrize("allowed_keys", [0, 100])
@pytest.mark.parametrize("flagged_below", [0, 60])
def test_flags_matching_keys_regardless_of_key_count(
    facts, dimension, allowed_keys, flagged_below
):
    keys_df = dimension.filter(col("key") < flagged_below).select("key")
    expected_df = facts.withColumn(
        "flag", (col("key") < flagged_below).eqNullSafe(True)
    )
    assert_same_rows(
        records(skew.flag_matching_keys(facts, keys_df, "flag", allowed_keys)),
        records(expected_df),
    )
