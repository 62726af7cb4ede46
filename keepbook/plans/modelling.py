"""Training, validating, applying and explaining the churn model.

Jobs that need the model load it from ``model_dir`` and train it first if none is saved there. The
default directory is in the application's workspace and is keyed by a fingerprint of the source
tables, dates and settings, so a model trained on different inputs is never reused.
"""

from collections.abc import Sequence
from dataclasses import asdict
from datetime import date, timedelta
from decimal import ROUND_HALF_EVEN, Decimal
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline_outer, least, lit, struct

from keepbook.drivers import DRIVER_FEATURES
from keepbook.models import counterfactuals, importance, linear, shapley
from keepbook.models.churn import (
    ChurnModel,
    TrainingSettings,
    current_version_dir,
    deal_folds,
)
from keepbook.operators import evaluation
from keepbook.operators.features import LABEL, SNAPSHOT_KEY, build_snapshots
from keepbook.operators.frames import as_schema, create_small_df, union_all
from keepbook.session import run_concurrently, run_steps_concurrently
from keepbook.settings import (
    GROSS_MARGIN,
    HORIZON_DAYS,
    REPORTING_DATE,
    TRAIN_DATE,
    VALID_DATE,
)
from keepbook.sources import files
from keepbook.sources.csv_files import write_csv
from keepbook.sources.schemas import WAREHOUSE_TABLES
from keepbook.sources.scored import write_scored
from keepbook.sources.tables import SourceTables, compute_fingerprint
from keepbook.sources.workspace import materialize, resolve_output_dir, work_root

METRICS_FILENAME = "metrics.json"
MAX_REPORTED_FEATURES = 20
VALIDATION_REPORTS = (
    evaluation.ranking_metrics,
    evaluation.lift_by_decile,
    evaluation.reliability_bins,
)
BACKTEST_DATES = (
    date(2025, 6, 30),
    date(2025, 9, 30),
    date(2025, 12, 31),
    date(2026, 3, 31),
)

PUBLISHED_METRICS_DDL = (
    "train_snapshot date, valid_snapshot date, n_train bigint, n_valid bigint, base_rate double, "
    "roc_auc double, pr_auc double, brier double, lift array<struct<decile:int, accounts:bigint, "
    "avg_score:double, actual_churn:double, lift:double, share_of_all_churn:double>>, "
    "calibration array<struct<bin_no:int, accounts:bigint, predicted:double, actual:double>>, "
    "importance array<struct<feature:string, importance:double>>"
)
# Published metrics are rounded to four decimal places unless overridden here.
METRIC_DECIMAL_PLACES = {"lift": 2, "share_of_all_churn": 3, "brier": 5}


class TrainingResult(NamedTuple):
    """A published model with its predictions and feature importance on the validation set."""

    model: ChurnModel
    cases: DataFrame
    ranking: DataFrame


def train_churn_model(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    train_date: date = TRAIN_DATE,
    valid_date: date = VALID_DATE,
    as_of: date = REPORTING_DATE,
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Train on one snapshot, save model and metrics, and return the predictions for a later one.

    The split is time-based: a random split would leak near-duplicate rows into the validation set.
    """
    require_mature_labels([train_date, valid_date], as_of)
    snapshots = _snapshots(spark, data_dir, [train_date, valid_date], as_of)
    model_dir = model_dir or _default_model_dir(
        spark, data_dir, train_date, valid_date, settings
    )
    result = train_and_validate(snapshots, model_dir, train_date, valid_date, settings)
    return result.cases.withColumnRenamed("score", "churn_probability")


def train_and_validate(
    snapshots: DataFrame,
    model_dir: str,
    train_date: date,
    valid_date: date,
    settings: TrainingSettings = TrainingSettings(),
) -> TrainingResult:
    """Fit a model from stored snapshots and publish it with its metrics and feature ranking.

    The previous model version and its metrics remain current until all artifacts are written.
    """
    assert_no_lookahead(train_date, valid_date)
    spark = snapshots.sparkSession
    fitted_model = ChurnModel.fit(_filter_snapshot(snapshots, train_date), settings)
    model, predictions = run_steps_concurrently(
        spark,
        lambda: fitted_model.write(spark, model_dir),
        lambda: importance.predicted_cases(
            fitted_model, _filter_snapshot(snapshots, valid_date)
        ),
    )
    valid_scores = predictions.select(
        *SNAPSHOT_KEY, LABEL, col("probability").alias("score")
    )

    def write_feature_importance() -> DataFrame:
        importance_df = importance.rank_features(model, predictions)
        write_csv(
            importance_df.coalesce(1),
            files.join(model.version_dir, "feature_importance.csv"),
        )
        return importance_df

    def collect_validation_reports() -> list[list[dict]]:
        return run_concurrently(
            spark,
            lambda report_fn: _collect_records(report_fn(valid_scores)),
            VALIDATION_REPORTS,
        )

    importance_df, ([metrics], lift, reliability) = run_steps_concurrently(
        spark, write_feature_importance, collect_validation_reports
    )
    importance_records = _collect_records(
        importance_df.select("importance_rank", "feature", "importance")
    )
    metrics |= {
        "train_snapshot": train_date,
        "valid_snapshot": valid_date,
        "n_train": model.training_accounts,
        "n_valid": metrics.pop("accounts"),
    }
    metrics_doc = {
        "settings": asdict(settings),
        "metrics": metrics,
        "lift": lift,
        "reliability": reliability,
        "importance": importance_records[:MAX_REPORTED_FEATURES],
    }
    files.write_json(
        spark, files.join(model.version_dir, METRICS_FILENAME), metrics_doc
    )
    model.publish(spark)
    return TrainingResult(model, valid_scores, importance_df)


def require_mature_labels(dates: Sequence[date], as_of: date) -> None:
    """Raise if the label window of any snapshot in ``dates`` ends after ``as_of``."""
    if max(dates) + timedelta(days=HORIZON_DAYS) > as_of:
        raise ValueError(
            f"The snapshot of {max(dates)} has no labels yet; choose an earlier date."
        )


def assert_no_lookahead(train_date: date, day: date) -> None:
    """Raise if the label window for ``train_date`` ends after ``day``, leaking future churn."""
    if (label_end_date := train_date + timedelta(days=HORIZON_DAYS)) > day:
        raise ValueError(
            f"A model that learns from exits up to {label_end_date} cannot judge {day}."
        )


def model_metrics(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    train_date: date = TRAIN_DATE,
    valid_date: date = VALID_DATE,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Return the saved model's validation metrics, lift, calibration and top features.

    The dates only matter if no model exists yet, in which case one is trained first.
    """
    model_dir = model_dir or _default_model_dir(spark, data_dir, train_date, valid_date)
    if not current_version_dir(spark, model_dir):
        train_churn_model(spark, data_dir, model_dir, train_date, valid_date, as_of)
    metrics_doc = read_metrics(spark, model_dir)
    metrics = metrics_doc["metrics"]
    published_metrics = {
        **_round_metrics(metrics),
        **{
            key: date.fromisoformat(metrics[key])
            for key in ("train_snapshot", "valid_snapshot")
        },
        "lift": [*map(_round_metrics, metrics_doc["lift"])],
        "calibration": [*map(_round_metrics, metrics_doc["reliability"])],
        "importance": metrics_doc["importance"],
    }
    row = [published_metrics[name] for name in as_schema(PUBLISHED_METRICS_DDL).names]
    return create_small_df(spark, [row], PUBLISHED_METRICS_DDL)


def read_metrics(spark: SparkSession, model_dir: str) -> dict:
    """Read the metrics JSON for the current model version."""
    version_dir = current_version_dir(spark, model_dir)
    if not version_dir:
        raise FileNotFoundError(f"No metrics at {model_dir}; train the model first.")
    return files.read_json(spark, files.join(version_dir, METRICS_FILENAME))


def calibration_folds(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return each training account's fold and its raw and calibrated out-of-fold predictions."""
    model_dir = model_dir or _default_model_dir(spark, data_dir)
    if current_version_dir(spark, model_dir):
        metrics_doc = read_metrics(spark, model_dir)
        train_date = date.fromisoformat(metrics_doc["metrics"]["train_snapshot"])
        snapshot = _snapshots(spark, data_dir, [train_date], date.max)
        model = ChurnModel.load(spark, model_dir)
        settings = metrics_doc["settings"]
    else:
        snapshots = _snapshots(
            spark, data_dir, [TRAIN_DATE, VALID_DATE], REPORTING_DATE
        )
        model = train_and_validate(snapshots, model_dir, TRAIN_DATE, VALID_DATE).model
        snapshot = _filter_snapshot(snapshots, TRAIN_DATE)
        settings = {}
    return (
        model.predict_out_of_fold(deal_folds(snapshot, TrainingSettings(**settings)))
        .withColumn("fold", col("fold") + 1)
        .select(
            "customer_id", LABEL, "fold", "raw_probability", "calibrated_probability"
        )
    )


def score_customers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    as_of: date = REPORTING_DATE,
    gross_margin: Decimal = GROSS_MARGIN,
) -> DataFrame:
    """Compute scores, reason codes and revenue at risk, and write the scoring run for ``as_of``."""
    model, snapshot = _get_model_and_snapshot(spark, data_dir, model_dir, as_of)
    scored_df = counterfactuals.score_and_explain(model, snapshot, gross_margin)
    return write_scored(
        scored_df, resolve_output_dir(spark, output_dir, "scored"), as_of
    )


def counterfactual_contributions(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Return each account's risk reduction from setting one driver at a time to a healthy value."""
    return counterfactuals.score_driver_counterfactuals(
        *_get_model_and_snapshot(spark, data_dir, model_dir, as_of)
    )


def shapley_reasons(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Decompose each account's risk, minus a shared baseline, into per-feature Shapley values."""
    return shapley.shapley_values(
        *_get_model_and_snapshot(spark, data_dir, model_dir, as_of)
    )


def permutation_importance(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    valid_date: date = VALID_DATE,
) -> DataFrame:
    """Rank features by the drop in AUC when each is permuted within the ``valid_date`` snapshot.

    Every training run also saves this ranking for its own validation date, as CSV and in the
    metrics JSON.
    """
    model_dir = model_dir or _default_model_dir(spark, data_dir)
    if valid_date == VALID_DATE and not current_version_dir(spark, model_dir):
        snapshots = _snapshots(spark, data_dir, [TRAIN_DATE, VALID_DATE], date.max)
        return train_and_validate(snapshots, model_dir, TRAIN_DATE, VALID_DATE).ranking
    model, snapshot = _get_model_and_snapshot(spark, data_dir, model_dir, valid_date)
    return importance.rank_features(model, importance.predicted_cases(model, snapshot))


def rolling_retrain_backtest(
    spark: SparkSession,
    data_dir: str,
    dates: Sequence[date] = BACKTEST_DATES,
    as_of: date = REPORTING_DATE,
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Backtest scheduled retraining by training on each date and evaluating on the next."""
    snapshots = _snapshots(spark, data_dir, dates, as_of)

    def evaluate_split(split_dates: tuple[date, date]) -> DataFrame:
        train_date, valid_date = split_dates
        model = ChurnModel.fit(
            _filter_snapshot(snapshots, train_date), settings, explainable=False
        )
        train_rate = model.base_rate if model.training_accounts else None
        predictions = model.predict(_filter_snapshot(snapshots, valid_date), "score")
        return evaluation.ranking_metrics(predictions).select(
            lit(train_date).alias("train_date"),
            lit(valid_date).alias("valid_date"),
            lit(model.training_accounts).cast("bigint").alias("n_train"),
            col("accounts").alias("n_valid"),
            lit(train_rate).cast("double").alias("train_rate"),
            col("base_rate").alias("valid_rate"),
            "roc_auc",
            "pr_auc",
            "brier",
        )

    return union_all(run_concurrently(spark, evaluate_split, pairwise(sorted(dates))))


def logistic_baseline(
    spark: SparkSession,
    data_dir: str,
    train_date: date = TRAIN_DATE,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Return the churn drivers' odds ratios as an interpretable baseline for the boosted model."""
    snapshot = build_snapshots(SourceTables(spark, data_dir), [train_date], as_of)
    train_df = materialize(snapshot.select(*DRIVER_FEATURES, LABEL))
    ratios = linear.odds_ratios(train_df, DRIVER_FEATURES)
    return create_small_df(spark, ratios.items(), "term string, odds_ratio double")


def time_to_churn_hazards(
    spark: SparkSession,
    data_dir: str,
    train_date: date = TRAIN_DATE,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Return each driver's hazard ratio for churn between ``train_date`` and ``as_of``."""
    ratios = _fit_hazard_model(SourceTables(spark, data_dir), train_date, as_of).ratios
    return create_small_df(spark, ratios.items(), "feature string, hazard_ratio double")


def churn_timing_forecast(
    spark: SparkSession,
    data_dir: str,
    train_date: date = TRAIN_DATE,
    as_of: date = REPORTING_DATE,
    step_days: int = 30,
) -> DataFrame:
    """Forecast each active account's cumulative churn probability and expected MRR loss by horizon.

    Horizons are multiples of ``step_days``, up to the days between ``train_date`` and ``as_of``.
    """
    horizons = range(step_days, (as_of - train_date).days + 1, step_days)
    if not horizons:
        raise ValueError(
            f"{train_date} lies less than {step_days} days before {as_of}."
        )
    tables = SourceTables(spark, data_dir)
    hazard_model = _fit_hazard_model(tables, train_date, as_of)
    weighted_df = build_snapshots(tables, [as_of], as_of).withColumn(
        "weight", hazard_model.weight
    )
    forecast_model = hazard_model._replace(weight=col("weight"))
    forecasts = [
        struct(
            lit(days).alias("horizon_days"),
            forecast_model.chance_by(train_date + timedelta(days=days)).alias(
                "churn_probability"
            ),
        )
        for days in horizons
    ]
    return (
        weighted_df.select("customer_id", "mrr", inline_outer(array(*forecasts)))
        .withColumn("expected_mrr_lost", col("mrr") * col("churn_probability"))
        .drop("mrr")
    )


def _fit_hazard_model(
    tables: SourceTables, train_date: date, as_of: date
) -> linear.CoxFit:
    survival_df = (
        build_snapshots(tables, [train_date], as_of)
        .join(tables["churn_events"], "customer_id", "left")
        .select(
            *DRIVER_FEATURES,
            least("churn_date", lit(as_of)).alias("last_day"),
            (col("churn_date") <= as_of).eqNullSafe(True).alias("exited"),
        )
    )
    return linear.fit_hazards(materialize(survival_df), DRIVER_FEATURES)


def _round_metrics(figures: dict) -> dict:
    """Round float metrics to their published precision using half-even rounding."""

    def round_metric(name: str, value: float) -> float:
        precision = Decimal(10) ** -METRIC_DECIMAL_PLACES.get(name, 4)
        return float(Decimal(f"{value:.14g}").quantize(precision, ROUND_HALF_EVEN))

    return {
        name: round_metric(name, value) if isinstance(value, float) else value
        for name, value in figures.items()
    }


def _collect_records(df: DataFrame) -> list[dict]:
    """Collect a small DataFrame as a list of dicts, sorted by its first column."""
    return [row.asDict() for row in sorted(df.collect())]


def _snapshots(
    spark: SparkSession, data_dir: str, dates: Sequence[date], as_of: date
) -> DataFrame:
    return materialize(build_snapshots(SourceTables(spark, data_dir), dates, as_of))


def _filter_snapshot(snapshots: DataFrame, day: date) -> DataFrame:
    return snapshots.filter(col("snapshot_date") == day)


def _default_model_dir(
    spark: SparkSession,
    data_dir: str,
    train_date: date = TRAIN_DATE,
    valid_date: date = VALID_DATE,
    settings: TrainingSettings = TrainingSettings(),
) -> str:
    fingerprint = compute_fingerprint(
        spark, data_dir, WAREHOUSE_TABLES, (train_date, valid_date, settings)
    )
    return files.join(work_root(spark), f"model-{fingerprint}")


def _get_model_and_snapshot(
    spark: SparkSession, data_dir: str, model_dir: str | None, day: date
) -> tuple[ChurnModel, DataFrame]:
    """Load or train the model, and return it with the feature snapshot for ``day``."""
    model_dir = model_dir or _default_model_dir(spark, data_dir)
    if current_version_dir(spark, model_dir):
        train_date = read_metrics(spark, model_dir)["metrics"]["train_snapshot"]
        assert_no_lookahead(date.fromisoformat(train_date), day)
        return run_steps_concurrently(
            spark,
            lambda: ChurnModel.load(spark, model_dir),
            lambda: _snapshots(spark, data_dir, [day], date.max),
        )
    assert_no_lookahead(TRAIN_DATE, day)
    snapshots = _snapshots(spark, data_dir, [TRAIN_DATE, VALID_DATE, day], date.max)
    model = train_and_validate(snapshots, model_dir, TRAIN_DATE, VALID_DATE).model
    return model, _filter_snapshot(snapshots, day)
