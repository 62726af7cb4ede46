"""Test that jobs which first train a model reuse the training results instead of recomputing."""

from unittest.mock import patch

import pytest

from keepbook.models import importance
from keepbook.plans import modelling, nightly
from tests import rows
from tests.comparing import assert_same_rows, run_job


@pytest.fixture
def data_dir(spark, tmp_path) -> str:
    return rows.write_tables(
        tmp_path, subscriptions=[*map(rows.subscription, range(3))]
    )


def test_feature_importance_is_computed_once_for_new_model(spark, data_dir):
    with patch.object(
        importance, "rank_features", wraps=importance.rank_features
    ) as rank_spy:
        first_run = run_job(modelling.permutation_importance, spark, data_dir)
    assert rank_spy.call_count == 1
    assert first_run == run_job(modelling.permutation_importance, spark, data_dir)


def test_calibration_folds_reuse_training_snapshot_for_new_model(spark, data_dir):
    with patch.object(
        modelling, "build_snapshots", wraps=modelling.build_snapshots
    ) as build_spy:
        first_run = run_job(modelling.calibration_folds, spark, data_dir)
    assert build_spy.call_count == 1 and len(first_run) == 3
    assert_same_rows(first_run, run_job(modelling.calibration_folds, spark, data_dir))


def test_nightly_scoring_uses_all_cores_for_small_input_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(nightly, "MIN_ACCOUNTS_PER_TASK", 10, raising=False)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 3)
    input_dir = rows.write_tables(
        tmp_path / "in", subscriptions=[*map(rows.subscription, range(90))]
    )
    with (
        patch.object(
            importance, "predicted_cases", wraps=importance.predicted_cases
        ) as predict_spy,
        patch.object(
            nightly, "score_and_explain", wraps=nightly.score_and_explain
        ) as score_spy,
    ):
        nightly.NightlyRefresh(spark, input_dir, str(tmp_path / "out")).run(
            stop_after="scores"
        )
    for spy in (predict_spy, score_spy):
        partitions = (
            spy.call_args.args[1]
            .selectExpr("spark_partition_id() AS task")
            .groupBy("task")
        )
        sizes = [size for _, size in partitions.count().collect()]
        assert len(sizes) == 3 and sum(sizes) == 90 and max(sizes) < 45
