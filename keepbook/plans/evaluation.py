"""Evaluate the external model's past scoring runs against observed churn outcomes."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from keepbook.models.calibration import calibrate, fit_calibration
from keepbook.operators import book, evaluation
from keepbook.settings import HORIZON_DAYS, REPORTING_DATE, VALID_DATE
from keepbook.sources import files
from keepbook.sources.tables import Catalog, SourceTables
from keepbook.sources.workspace import materialize, resolve_output_dir


def validation_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Compute ROC AUC, average precision and Brier score for each run past its 90-day horizon."""
    labeled_df = _load_matured_scores(SourceTables(spark, data_dir), as_of)
    metrics_df = materialize(evaluation.ranking_metrics(labeled_df, ["scored_at"]))
    path = files.join(
        resolve_output_dir(spark, output_dir, "validation"), "validation_metrics.json"
    )
    files.write_json(
        spark, path, [row.asDict() for row in sorted(metrics_df.collect())]
    )
    return metrics_df


def revenue_loss_backtest(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Compare expected and actual revenue loss, which can differ even when churn counts match."""
    tables = SourceTables(spark, data_dir)
    priced_df = book.priced_scores(
        _load_matured_scores(tables, as_of), tables["subscriptions"]
    )
    return evaluation.expected_vs_actual_loss(priced_df)


def lift_table(
    spark: SparkSession, data_dir: str, scored_at: date = VALID_DATE
) -> DataFrame:
    """Compute churn, lift over the base rate and share of churned accounts per risk decile."""
    return evaluation.lift_by_decile(
        _load_labeled_scores(SourceTables(spark, data_dir), scored_at)
    )


def reliability_table(
    spark: SparkSession, data_dir: str, scored_at: date = VALID_DATE
) -> DataFrame:
    """Compare predicted and actual churn by score quantile; loss estimates rely on calibration."""
    return evaluation.reliability_bins(
        _load_labeled_scores(SourceTables(spark, data_dir), scored_at)
    )


def threshold_sweep(
    spark: SparkSession, data_dir: str, scored_at: date = VALID_DATE
) -> DataFrame:
    """Count flagged accounts and true positives per threshold to help match team capacity."""
    return evaluation.sweep_thresholds(
        _load_labeled_scores(SourceTables(spark, data_dir), scored_at)
    )


def reason_vs_exit_reason(
    spark: SparkSession, data_dir: str, scored_at: date = VALID_DATE
) -> DataFrame:
    """Compare a run's predicted primary reasons with the recorded churn reasons."""
    tables = SourceTables(spark, data_dir)
    scores_df = book.get_scoring_run(tables["model_scores"], scored_at)
    churned_df = evaluation.get_churned_accounts(
        scores_df, tables["churn_events"], scored_at
    )
    return evaluation.compare_churn_reasons(
        book.with_reasons(book.with_contributions(churned_df))
    )


def isotonic_calibration(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scored_at: date = VALID_DATE,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Fit an isotonic calibration on a matured run, save it and apply it to the ``as_of`` scores."""
    tables = SourceTables(spark, data_dir)
    calibration = fit_calibration(_load_labeled_scores(tables, scored_at))
    path = files.join(
        resolve_output_dir(spark, output_dir, "calibration"), "score_calibration"
    )
    calibration.write().overwrite().save(path)
    current_scores_df = book.get_scoring_run(tables["model_scores"], as_of).select(
        "customer_id", "churn_score"
    )
    return calibrate(
        current_scores_df, calibration, col("churn_score"), "calibrated_score"
    )


def _load_labeled_scores(tables: Catalog, scored_at: date) -> DataFrame:
    scores_df = book.get_scoring_run(tables["model_scores"], scored_at)
    return evaluation.scored_cases(scores_df, tables["churn_events"])


def _load_matured_scores(tables: Catalog, as_of: date) -> DataFrame:
    has_matured = col("scored_at") <= as_of - timedelta(days=HORIZON_DAYS)
    scores_df = tables["model_scores"].filter(has_matured)
    return evaluation.scored_cases(scores_df, tables["churn_events"])
