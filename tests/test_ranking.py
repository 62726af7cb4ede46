"""Compare distributed ranks, running sums and quantiles with single-partition equivalents."""

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, row_number

from keepbook.operators import evaluation, ranking
from keepbook.operators.analyst import ntile_from_rank
from keepbook.operators.frames import create_small_df
from tests.comparing import (
    assert_same_rows,
    collect_by_key,
    max_partition_share,
    records,
)

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def lopsided(spark):
    """Return skewed data with one dominant group, a third of the values tied, and some nulls."""
    return spark.range(3000, numPartitions=5).selectExpr(
        "id",
        "CASE WHEN id % 10 < 7 THEN 'large' WHEN id % 10 < 9 THEN string(id % 97) END AS group",
        "CASE WHEN id % 3 = 0 THEN 500 WHEN id % 50 > 1 THEN pmod(hash(id), 1000) END AS value",
        "pmod(hash(id, 1), 20) - 5 AS amount",
    )


def test_global_rank_matches_row_number_without_skew_from_ties(lopsided):
    order_by = [desc("value"), "id"]
    ranked_df = ranking.with_global_rank(lopsided, order_by, "rank", "count")
    expected_df = lopsided.withColumns(
        {"rank": row_number().over(Window.orderBy(*order_by)), "count": lit(3000)}
    )
    assert_same_rows(records(ranked_df), records(expected_df))
    assert max_partition_share(ranked_df) < 0.25


@pytest.mark.parametrize("by", [[], ["group"]])
def test_running_sums_match_window_sums(lopsided, by):
    args = by, [desc("value"), "id"], ["amount", "id"]
    sums_df = ranking.with_running_sums(lopsided, *args)
    assert_same_rows(
        records(sums_df), records(ranking.with_windowed_sums(lopsided, *args))
    )
    assert max_partition_share(sums_df) < 0.25


@pytest.mark.parametrize("level", [0.0, 0.1, 0.75, 1.0])
def test_exact_quantiles_use_linear_interpolation(lopsided, level):
    actual = collect_by_key(
        ranking.exact_quantiles(lopsided, ["group"], "value", lit(level)), "group"
    )
    non_null_rows = records(lopsided.dropna(subset="value"))
    assert set(actual) == {row["group"] for row in non_null_rows}
    for group, result in actual.items():
        values = [row["value"] for row in non_null_rows if row["group"] == group]
        assert result["count"] == len(values)
        assert result["quantile"] == pytest.approx(np.quantile(values, level))


def test_ntile_from_rank_matches_builtin_for_any_row_count(spark):
    ranks_df = spark.range(1, 24).selectExpr(
        "id AS count", "explode(sequence(1, id)) AS rank"
    )
    ntile = F.ntile(5).over(Window.partitionBy("count").orderBy("rank"))
    pairs = ranks_df.select(
        ntile_from_rank(col("rank"), col("count"), 5), ntile
    ).collect()
    assert all(actual == expected for actual, expected in pairs)


def test_ranking_metrics_match_definitions_for_unrounded_scores(spark):
    rng = np.random.default_rng(0)
    scores = np.where(rng.random(900) < 0.3, 0.25, rng.random(900))
    churned = rng.random(900) < scores
    df = create_small_df(
        spark, zip(scores, map(int, churned)), "score double, churned_90d int"
    )
    concordance = np.sign(scores[churned, None] - scores[~churned])
    assert records(evaluation.ranking_metrics(df))[0] == pytest.approx(
        {
            "accounts": 900,
            "leavers": churned.sum(),
            "base_rate": churned.mean(),
            "roc_auc": (concordance.mean() + 1) / 2,
            "pr_auc": np.mean(
                [churned[scores >= score].mean() for score in scores[churned]]
            ),
            "brier": np.mean((scores - churned) ** 2),
        }
    )


@pytest.mark.parametrize(
    "scores, sizes",
    [
        ([0.5], [1]),
        ([0.5] * 7, [7]),
        ([0.0] * 8 + [0.25, 0.5, 0.75], [9, 1, 1]),
        ([0.0, 0.25, 0.5] + [1.0] * 8, [2, 1, 8]),
        ([0.25, 0.75], [1, 1]),
    ],
)
def test_reliability_bins_never_split_tied_scores(spark, scores, sizes):
    df = create_small_df(
        spark, [(score, 0) for score in scores], "score double, churned_90d int"
    )
    bins = collect_by_key(evaluation.reliability_bins(df), "bin_no")
    assert [bins[bin_no]["accounts"] for bin_no in sorted(bins)] == sizes
