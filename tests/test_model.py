"""Test the default churn model's out-of-time performance and output invariants."""

from decimal import Decimal
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd
import pytest

from keepbook.drivers import DRIVERS, PRICE_FEATURES
from keepbook.operators.features import FEATURES, build_snapshots
from keepbook.plans import modelling
from keepbook.settings import REPORTING_DATE, TRAIN_DATE, VALID_DATE
from tests.comparing import validate_and_collect, run_job, run_named_query


class TrainingResult(NamedTuple):
    model_dir: str
    validation: pd.DataFrame


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    n_pos, n_neg = labels.sum(), (1 - labels).sum()
    return (scores.rank()[labels == 1].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )


@pytest.fixture(scope="module")
def training(spark, medium_dir, tmp_path_factory) -> TrainingResult:
    model_dir = str(tmp_path_factory.mktemp("model"))
    predictions = pd.DataFrame(
        run_job(modelling.train_churn_model, spark, medium_dir, model_dir)
    )
    return TrainingResult(model_dir, predictions.set_index("customer_id").sort_index())


@pytest.fixture(scope="module")
def snapshots(medium_dir) -> dict:
    snapshots_df = pd.DataFrame(
        run_named_query(medium_dir, "feature_snapshots")
    ).set_index("customer_id")
    return dict(list(snapshots_df.sort_index().groupby("snapshot_date")))


@pytest.fixture(scope="module")
def swaps(spark, medium_dir, training) -> pd.DataFrame:
    return pd.DataFrame(
        run_job(
            modelling.counterfactual_contributions,
            spark,
            medium_dir,
            training.model_dir,
        )
    )


def test_model_meets_auc_and_calibration_targets_out_of_time(training, snapshots):
    scores = training.validation.churn_probability
    labels = training.validation.churned_90d
    assert labels.to_dict() == snapshots[VALID_DATE].churned_90d.to_dict()
    assert scores.between(0, 1).all()
    assert roc_auc(scores, labels) >= 0.73
    assert ((scores - labels) ** 2).mean() < labels.mean() * (1 - labels.mean())
    assert 0.65 < scores.mean() / labels.mean() < 1.35


def test_saved_metrics_match_validation_predictions(spark, training, snapshots):
    report = modelling.read_metrics(spark, training.model_dir)
    metrics = report["metrics"]
    cases = training.validation
    assert metrics["roc_auc"] == pytest.approx(
        roc_auc(cases.churn_probability, cases.churned_90d)
    )
    assert (metrics["n_train"], metrics["n_valid"]) == (
        len(snapshots[TRAIN_DATE]),
        len(cases),
    )
    assert (metrics["train_snapshot"], metrics["valid_snapshot"]) == (
        "2025-09-30",
        "2025-12-31",
    )
    for table in ("lift", "reliability"):
        assert sum(row["accounts"] for row in report[table]) == len(cases)


def test_counterfactuals_clip_drivers_to_healthy_training_quantiles(swaps, snapshots):
    for driver in DRIVERS:
        train_values = snapshots[TRAIN_DATE][driver.feature].astype(float)
        healthy_value = train_values.quantile(driver.healthy_quantile)
        current = snapshots[REPORTING_DATE][driver.feature].astype(float)
        clipped = current.clip(
            **{"upper" if driver.higher_is_worse else "lower": healthy_value}
        )
        actual = swaps[swaps.feature == driver.feature].sort_values("customer_id")
        np.testing.assert_allclose(actual.current_value, current, atol=1e-12)
        np.testing.assert_allclose(actual.swapped_value, clipped, atol=1e-12)


def test_only_changed_drivers_contribute(swaps):
    unchanged = (
        swaps.swapped_value == swaps.current_value
    ) | swaps.current_value.isna()
    assert (swaps.contribution[unchanged] == 0).all()
    assert (swaps.contribution == swaps.probability - swaps.swapped_probability).all()
    assert swaps.swapped_probability.between(0, 1).all()
    assert swaps.contribution.sum() > 0


def test_scoring_derives_revenue_and_counterfactual_reasons(
    spark, medium_dir, training, swaps, tmp_path
):
    scored_df = modelling.score_customers(
        spark,
        medium_dir,
        str(tmp_path),
        training.model_dir,
        gross_margin=Decimal("0.5"),
    )
    scored = {
        row["customer_id"]: row
        for row in validate_and_collect("score_customers", scored_df)
    }
    risks = swaps.groupby("customer_id").probability.max().to_dict()
    contributions_df = swaps.pivot(
        index="customer_id", columns="feature", values="contribution"
    )
    assert set(scored) == set(risks)
    for customer_id, contributions in (
        contributions_df.clip(lower=0).to_dict("index").items()
    ):
        account, risk = scored[customer_id], risks[customer_id]
        top_drivers = sorted(
            DRIVERS, key=lambda driver: -contributions[driver.feature]
        )[:3]
        reasons = [
            driver for driver in top_drivers if contributions[driver.feature] > 0.004
        ]
        price_total = sum(map(contributions.get, PRICE_FEATURES))
        total = sum(contributions.values())
        band = ["Low", "Watch", "High", "Critical"][
            sum(risk > bound for bound in (0.05, 0.15, 0.35))
        ]
        assert [reason["label"] for reason in account["reasons"]] == [
            r.label for r in reasons
        ]
        assert account["primary_reason"] == (
            reasons[0].label if reasons else "No clear signal"
        )
        assert account["risk_band"] == band
        assert float(account["price_sensitivity"]) == pytest.approx(
            price_total / total if total else 0.2, abs=0.000501
        )
        assert float(account["churn_probability_90d"]) == pytest.approx(
            risk, abs=0.0000501
        )
        arr = account["arr"]
        assert account["revenue_at_risk"] == round(
            arr * account["churn_probability_12m"]
        )
        assert account["gross_margin_arr"] == round(arr / 2)


def test_shapley_values_sum_to_prediction(spark, small_dir, training):
    values = pd.DataFrame(
        run_job(modelling.shapley_reasons, spark, small_dir, training.model_dir)
    )
    accounts = values.sort_values("reason_rank").groupby("customer_id")
    reconstructed = accounts.baseline_probability.first() + accounts.shapley_value.sum()
    np.testing.assert_allclose(reconstructed, accounts.probability.first(), atol=1e-9)
    assert (accounts.feature.nunique() == 40).all()
    assert accounts.shapley_value.is_monotonic_decreasing.all()


def test_permutation_importance_ranks_drivers_and_is_saved_with_model(
    spark, medium_dir, training
):
    ranking = run_job(
        modelling.permutation_importance, spark, medium_dir, training.model_dir
    )
    report = modelling.read_metrics(spark, training.model_dir)
    assert ranking == sorted(
        ranking, key=lambda row: (-row["importance"], row["feature"])
    )
    assert [row["importance_rank"] for row in ranking] == list(range(1, 41))
    assert ranking[0]["baseline_auc"] == pytest.approx(report["metrics"]["roc_auc"])
    assert ranking[0]["importance"] > 0.005 and ranking[0]["feature"] not in (
        "industry",
        "state",
    )
    feature_names = [row["feature"] for row in ranking]
    assert sorted(feature_names) == sorted(FEATURES)
    assert [row["feature"] for row in report["importance"]] == feature_names[:20]
    [csv_path] = Path(training.model_dir).glob("version-*/feature_importance.csv/*.csv")
    assert pd.read_csv(csv_path).feature.tolist() == feature_names


def test_model_metrics_reads_saved_report_without_source_tables(
    spark, training, tmp_path
):
    metrics_df = modelling.model_metrics(
        spark, str(tmp_path / "no tables"), training.model_dir
    )
    assert len(validate_and_collect("model_metrics", metrics_df)) == 1
    published = metrics_df.first()
    scores = training.validation.churn_probability
    labels = training.validation.churned_90d
    assert (published.train_snapshot, published.valid_snapshot) == (
        TRAIN_DATE,
        VALID_DATE,
    )
    assert published.roc_auc == round(roc_auc(scores, labels), 4)
    assert published.brier == round(((scores - labels) ** 2).mean(), 5)
    assert published.pr_auc > 2 * published.base_rate and published.lift[0].lift > 2
    assert [row.decile for row in published.lift] == list(range(1, 11))
    assert sum(row.accounts for row in published.calibration) == published.n_valid
    assert len(published.importance) == 20


def test_folds_are_stratified_and_calibrated_independently(
    spark, medium_dir, training, snapshots
):
    accounts = pd.DataFrame(
        run_job(modelling.calibration_folds, spark, medium_dir, training.model_dir)
    )
    assert sorted(accounts.customer_id) == list(snapshots[TRAIN_DATE].index)
    sizes = pd.crosstab(accounts.fold, accounts.churned_90d)
    assert list(sizes.index) == [1, 2, 3, 4] and (sizes.max() - sizes.min() <= 1).all()
    folds = [
        fold for _, fold in accounts.sort_values("raw_probability").groupby("fold")
    ]
    assert (
        np.mean([roc_auc(fold.raw_probability, fold.churned_90d) for fold in folds])
        >= 0.69
    )
    for fold in folds:
        # In an isotonic fit, cumulative residuals are non-negative, and zero at each step boundary.
        residuals = (
            (fold.churned_90d - fold.calibrated_probability)
            .groupby(fold.raw_probability)
            .sum()
        )
        observed_rates = fold.groupby(
            fold.calibrated_probability.round(9)
        ).churned_90d.mean()
        assert fold.calibrated_probability.round(9).is_monotonic_increasing
        assert residuals.cumsum().min() > -1e-6
        np.testing.assert_allclose(observed_rates, observed_rates.index, atol=1e-8)


def test_rolling_backtest_meets_targets_in_every_quarter(
    spark, medium_dir, training, snapshots
):
    backtest = run_job(modelling.rolling_retrain_backtest, spark, medium_dir)
    quarters = {row["train_date"]: row for row in backtest}
    assert len(quarters) == 3
    for quarter in quarters.values():
        base_rate = quarter["valid_rate"]
        assert quarter["roc_auc"] >= 0.72
        assert quarter["pr_auc"] > 2 * base_rate and quarter["brier"] < base_rate * (
            1 - base_rate
        )
    default_split = quarters[TRAIN_DATE]
    report = modelling.read_metrics(spark, training.model_dir)
    assert default_split["train_rate"] == pytest.approx(
        snapshots[TRAIN_DATE].churned_90d.mean()
    )
    for metric in ("n_train", "n_valid", "roc_auc", "pr_auc", "brier"):
        assert default_split[metric] == pytest.approx(
            report["metrics"][metric], rel=1e-9
        )
