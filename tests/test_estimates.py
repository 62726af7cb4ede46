"""Test that approximate results stay within their documented error bounds."""

from collections import defaultdict
from datetime import date
from decimal import Decimal

import numpy as np
import pytest

from keepbook.operators.concentration import pareto_cutoffs
from keepbook.operators.frames import create_small_df
from keepbook.plans import scores, snapshots
from keepbook.settings import REPORTING_DATE, TRAIN_DATE
from tests.comparing import collect_by_key, run_duckdb_query, run_named_query

PARAMETRIZE_DATASETS = pytest.mark.parametrize(
    "tables", ["medium_dir", "odd_dir", "empty_dir"]
)

EXACT_REACH_SQL = """
    SELECT grouping(segment, quarter_start) AS grouping_level, segment, quarter_start,
           count(*) AS score_rows, count(DISTINCT customer_id) AS scored_customers,
           count(DISTINCT customer_id) FILTER (churn_score >= 0.15) AS at_risk_customers
    FROM (SELECT *, date_trunc('quarter', scored_at)::DATE AS quarter_start
          FROM model_scores LEFT JOIN customers USING (customer_id))
    GROUP BY CUBE (segment, quarter_start) HAVING count(*) > 0
"""


def assert_cutoff_at_80th_percentile(runs: dict, losses_by_run: dict) -> None:
    assert set(runs) == set(losses_by_run)
    for scored_at, run in runs.items():
        losses = np.array(losses_by_run[scored_at])
        cutoff = run["cutoff"]
        assert (run["accounts"], run["total_at_risk"]) == (len(losses), losses.sum())
        assert losses.min() <= cutoff <= losses.max()
        assert losses[losses > cutoff].sum() <= 0.805 * losses.sum()
        assert losses[losses >= cutoff].sum() >= 0.8 * losses.sum()


@PARAMETRIZE_DATASETS
def test_approx_healthy_values_are_within_rank_error_bound(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    estimates = collect_by_key(
        snapshots.approx_healthy_values(spark, data_dir), "feature"
    )
    accounts = snapshots.feature_snapshots(
        spark, data_dir, dates=[TRAIN_DATE]
    ).toPandas()
    assert len(estimates) == 13
    for feature, estimate in estimates.items():
        values = accounts[feature].dropna().astype(float)
        quantile_level = estimate["quantile_level"]
        value = estimate["healthy_value"]
        assert estimate["accounts"] == len(values)
        assert (value is None) == values.empty
        assert (values < value).sum() <= (quantile_level + 0.001) * len(values) + 1
        assert (values <= value).sum() >= (quantile_level - 0.001) * len(values) - 1


@PARAMETRIZE_DATASETS
def test_approx_reach_is_within_five_percent_of_exact_counts(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    group_cols = ["grouping_level", "segment", "quarter_start"]
    estimates = collect_by_key(
        scores.approx_at_risk_reach(spark, data_dir), *group_cols
    )
    exact = {
        tuple(row[name] for name in group_cols): row
        for row in run_duckdb_query(data_dir, EXACT_REACH_SQL)
    }
    assert set(estimates) == set(exact)
    for group, expected in exact.items():
        assert estimates[group]["score_rows"] == expected["score_rows"]
        for count_col in ("scored_customers", "at_risk_customers"):
            tolerance = max(0.05 * expected[count_col], 2) if expected[count_col] else 0
            assert abs(estimates[group][count_col] - expected[count_col]) <= tolerance


@PARAMETRIZE_DATASETS
def test_pareto_cutoff_covers_80_percent_of_revenue_at_risk(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    losses = defaultdict(list)
    for row in run_named_query(data_dir, "priced_scores"):
        if row["revenue_at_risk"] > 0:
            losses[row["scored_at"]].append(int(row["revenue_at_risk"]))
    runs = collect_by_key(scores.approx_pareto_cutoff(spark, data_dir), "scored_at")
    assert_cutoff_at_80th_percentile(runs, losses)


def test_pareto_cutoff_is_refined_for_nearly_equal_losses(spark):
    losses = {
        TRAIN_DATE: [10**11 + n for n in range(999)] + [10**11 + 10**7],
        REPORTING_DATE: [5] * 1000,
        date(2026, 1, 31): [10**9] + [1] * 50,
    }
    history_df = create_small_df(
        spark,
        [
            (day, Decimal(loss))
            for day, run_losses in losses.items()
            for loss in run_losses
        ],
        "scored_at date, revenue_at_risk decimal(14,2)",
    )
    assert_cutoff_at_80th_percentile(
        collect_by_key(pareto_cutoffs(history_df), "scored_at"), losses
    )
