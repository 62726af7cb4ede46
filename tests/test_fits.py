"""Verify model fits that have a unique solution against their row-level definitions."""

import json
import math
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import IsotonicRegressionModel

from keepbook.drivers import DRIVER_FEATURES
from keepbook.plans import evaluation, modelling
from keepbook.settings import REPORTING_DATE, TRAIN_DATE, VALID_DATE
from tests import rows
from tests.comparing import assert_same_rows, run_job, run_named_query

PARAMETRIZE_DATASETS = pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])


def training_accounts(data_dir: str) -> tuple[pd.DataFrame, np.ndarray]:
    """Return the training snapshot and its standardised driver features."""
    snapshots = pd.DataFrame(run_named_query(data_dir, "feature_snapshots"))
    accounts = snapshots[snapshots.snapshot_date == TRAIN_DATE]
    drivers = accounts[list(DRIVER_FEATURES)].astype(float)
    return (
        accounts,
        ((drivers - drivers.mean()) / drivers.std(ddof=0)).fillna(0).to_numpy(),
    )


def load_churn_dates(data_dir: str) -> dict:
    events = rows.read_rows(data_dir, "churn_events")
    return {event["customer_id"]: event["churn_date"] for event in events}


@PARAMETRIZE_DATASETS
def test_logistic_loss_gradient_is_zero_at_fitted_odds_ratios(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    ratios = dict(modelling.logistic_baseline(spark, data_dir).collect())
    accounts, features = training_accounts(data_dir)
    coefficients = np.log([ratios[name] for name in DRIVER_FEATURES])
    odds = ratios["intercept"] * np.exp(features @ coefficients)
    errors = odds / (1 + odds) - accounts.churned_90d.to_numpy()
    assert abs(errors.mean()) < 1e-7
    assert np.abs(errors @ features / len(features) + 0.01 * coefficients).max() < 1e-7


@PARAMETRIZE_DATASETS
def test_partial_likelihood_gradient_is_zero_at_fitted_hazard_ratios(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    ratios = dict(modelling.time_to_churn_hazards(spark, data_dir).collect())
    accounts, features = training_accounts(data_dir)
    coefficients = np.log([ratios[name] for name in DRIVER_FEATURES])
    churn_dates = load_churn_dates(data_dir)
    censor_date = REPORTING_DATE + timedelta(days=1)
    end_dates = np.array(
        [
            churn_dates.get(customer_id, censor_date)
            for customer_id in accounts.customer_id
        ]
    )
    hazards = np.exp(features @ coefficients)
    gradient = 0.01 * coefficients
    for event_idx in np.flatnonzero(end_dates <= REPORTING_DATE):
        risk_set_mean = np.average(
            features, axis=0, weights=hazards * (end_dates >= end_dates[event_idx])
        )
        gradient += (risk_set_mean - features[event_idx]) / len(features)
    assert np.abs(gradient).max() < 1e-10


def test_timing_forecast_matches_breslow_estimator(spark, odd_dir):
    ratios = dict(modelling.time_to_churn_hazards(spark, odd_dir).collect())
    coefficients = np.log([ratios[name] for name in DRIVER_FEATURES])
    train_df, features = training_accounts(odd_dir)
    churn_dates = load_churn_dates(odd_dir)
    durations = np.array(
        [
            (churn_dates[n] - TRAIN_DATE).days if n in churn_dates else 999
            for n in train_df.customer_id
        ]
    )
    hazard_increments = 1 / (
        (durations >= durations[:, None]) @ np.exp(features @ coefficients)
    )

    snapshots = pd.DataFrame(run_named_query(odd_dir, "feature_snapshots"))
    current_df = snapshots[snapshots.snapshot_date == REPORTING_DATE]
    x_train, x_current = (
        df[list(DRIVER_FEATURES)].astype(float) for df in (train_df, current_df)
    )
    weights = np.exp(
        ((x_current - x_train.mean()) / x_train.std(ddof=0)).fillna(0) @ coefficients
    )
    expected = [
        {
            "customer_id": customer_id,
            "horizon_days": t,
            "churn_probability": p,
            "expected_mrr_lost": float(mrr) * p,
        }
        for t in range(30, 271, 30)
        for customer_id, mrr, p in zip(
            current_df.customer_id,
            current_df.mrr,
            -np.expm1(-hazard_increments[durations <= t].sum() * weights),
        )
    ]
    assert_same_rows(run_job(modelling.churn_timing_forecast, spark, odd_dir), expected)


@pytest.mark.parametrize("accounts", [0, 3])
def test_no_churn_events_yields_null_odds_and_unit_hazard_ratios(
    spark, tmp_path, accounts
):
    data_dir = rows.write_tables(
        tmp_path, subscriptions=[*map(rows.subscription, range(accounts))]
    )
    odds = dict(
        row.values() for row in run_job(modelling.logistic_baseline, spark, data_dir)
    )
    assert odds == dict.fromkeys([*DRIVER_FEATURES, "intercept"])
    hazard_ratios = dict(
        row.values()
        for row in run_job(modelling.time_to_churn_hazards, spark, data_dir)
    )
    assert hazard_ratios == dict.fromkeys(DRIVER_FEATURES, 1)
    forecast = modelling.churn_timing_forecast(spark, data_dir).collect()
    assert [row.churn_probability for row in forecast] == [0] * 9 * accounts


@PARAMETRIZE_DATASETS
def test_calibration_matches_isotonic_regression(
    spark, request, tables, tmp_path, as_if_large
):
    data_dir = request.getfixturevalue(tables)
    calibrated_df = evaluation.isotonic_calibration(
        spark, data_dir, str(tmp_path)
    ).toPandas()
    cases = pd.DataFrame(run_named_query(data_dir, "scored_cases"))
    by_score = cases[cases.scored_at == VALID_DATE].groupby("p").y
    cum_churned, cum_total = (
        np.cumsum([0, *counts]) for counts in (by_score.sum(), by_score.size())
    )
    # Max-min formula: over intervals containing a score, take the min mean by end, then max by start.
    fitted = np.zeros(by_score.ngroups)
    for start in range(by_score.ngroups):
        means = (cum_churned[start + 1 :] - cum_churned[start]) / (
            cum_total[start + 1 :] - cum_total[start]
        )
        fitted[start:] = np.maximum(
            fitted[start:], np.minimum.accumulate(means[::-1])[::-1]
        )
    scores = by_score.size().index.astype(float)
    expected = np.interp(calibrated_df.churn_score.astype(float), scores, fitted)
    np.testing.assert_allclose(calibrated_df.calibrated_score, expected, atol=1e-12)
    assert len(calibrated_df) == len(run_named_query(data_dir, "reason_codes"))
    saved_model = IsotonicRegressionModel.load(str(tmp_path / "score_calibration"))
    assert saved_model.predict(0.123) == pytest.approx(np.interp(0.123, scores, fitted))


def test_calibrated_score_is_null_without_matured_labels(spark, tmp_path):
    data_dir = rows.write_tables(tmp_path, model_scores=[rows.score(1, "0.2")])
    [row] = run_job(evaluation.isotonic_calibration, spark, data_dir)
    assert row["calibrated_score"] is None


def test_validation_metrics_are_written_to_json(spark, odd_dir, tmp_path):
    runs = sorted(
        evaluation.validation_metrics(spark, odd_dir, str(tmp_path)).collect()
    )
    saved_metrics = json.loads((tmp_path / "validation_metrics.json").read_text())
    assert saved_metrics == [
        run.asDict() | {"scored_at": str(run.scored_at)} for run in runs
    ]
