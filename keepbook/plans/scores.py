"""Enrich the external model's raw scores with revenue at risk and reason codes, and publish."""

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from keepbook.functions.risk import is_at_risk
from keepbook.operators import book, concentration, portfolio, quality, score_history
from keepbook.operators.frames import compute_group_checksums
from keepbook.session import run_steps_concurrently
from keepbook.settings import AT_RISK_THRESHOLD, GROSS_MARGIN, REPORTING_DATE
from keepbook.sources import files, scored
from keepbook.sources.progress import Progress
from keepbook.sources.stored import StoredTable
from keepbook.sources.tables import SourceTables
from keepbook.sources.workspace import materialize, resolve_output_dir


def score_economics(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORTING_DATE,
    threshold: Decimal = AT_RISK_THRESHOLD,
    gross_margin: Decimal = GROSS_MARGIN,
) -> DataFrame:
    """Derive annual churn probability, risk band and revenue at risk from each 90-day score."""
    return book.build_external_book(
        SourceTables(spark, data_dir), as_of, (), gross_margin
    ).select(
        "customer_id",
        "mrr",
        "arr",
        "churn_probability_90d",
        "churn_probability_12m",
        "risk_band",
        is_at_risk(threshold).alias("is_at_risk"),
        "gross_margin_arr",
        "revenue_at_risk",
    )


def driver_contributions(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return one labelled risk contribution per account and driver from counterfactual scores."""
    return book.contribution_rows(
        book.get_scoring_run(SourceTables(spark, data_dir)["model_scores"], as_of)
    )


def reason_codes(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return each account's top three reason codes, primary reason and price sensitivity."""
    run_scores = book.get_scoring_run(
        SourceTables(spark, data_dir)["model_scores"], as_of
    )
    reasons_df = book.with_reasons(book.with_contributions(run_scores))
    return reasons_df.select(
        "customer_id", "reasons", "primary_reason", "price_sensitivity"
    )


def publish_scored_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Validate a scoring run and publish it as the table that dashboards, offers and BI read.

    Scores without a matching subscription are quarantined in ``unmatched_scores``.
    """
    output_dir = resolve_output_dir(spark, output_dir, "scored")
    tables = SourceTables(spark, data_dir)
    quality.check_scores(book.build_external_book(tables, as_of, columns=()))
    run_scores = book.get_scoring_run(tables["model_scores"], as_of)
    unmatched_df = run_scores.join(tables["subscriptions"], "customer_id", "left_anti")
    quarantine_table = StoredTable(
        spark, output_dir, "unmatched_scores", partition_by="scored_at"
    )
    published_df, _ = run_steps_concurrently(
        spark,
        lambda: scored.write_scored(
            book.build_external_book(tables, as_of), output_dir, as_of
        ),
        lambda: quarantine_table.replace_partitions(unmatched_df, [as_of]),
    )
    return published_df


def scored_csv_reload(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Export the scored table to CSV, and read it back the way the serving layer does."""
    path = files.join(
        resolve_output_dir(spark, output_dir, "handover"), scored.CSV_FOLDER
    )
    # Materialize first: the sort samples its input, which would otherwise compute the table twice.
    scored_df = materialize(
        book.build_external_book(SourceTables(spark, data_dir), as_of)
    )
    scored.write_scored_csv(scored_df, path)
    return scored.read_scored_csv(spark, path).select(
        "customer_id",
        "company_name",
        "segment",
        "mrr",
        "seat_utilisation",
        "churn_probability_90d",
        "revenue_at_risk",
        "reasons",
        "primary_reason",
        "scored_at",
    )


def score_history_publish(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dates: Sequence[date] = (),
) -> DataFrame:
    """Publish runs to the date-partitioned history and return a risk band summary for every run.

    Overwrites the partitions for ``dates`` if given. Otherwise, incrementally publishes runs that
    are missing or whose scores or subscriptions have changed since they were last published.
    """
    output_dir = resolve_output_dir(spark, output_dir, "history")
    tables = SourceTables(spark, data_dir)
    history_table = StoredTable(
        spark, output_dir, "score_history", partition_by="scored_at"
    )
    progress = Progress(spark, output_dir, history_table.name)
    scores_df = book.priced_scores(tables["model_scores"], tables["subscriptions"])
    scores_df = scores_df.select(*book.PRICED_COLUMNS)

    def filter_by_dates(run_dates: Sequence[date]) -> DataFrame:
        return scores_df.filter(col("scored_at").isin(list(run_dates)))

    selected_df = filter_by_dates(dates) if dates else scores_df
    checksums = compute_group_checksums(
        selected_df.select("scored_at", "customer_id", "mrr", "churn_probability_90d"),
        "scored_at",
    )

    def get_partition_state(run_date: date) -> list:
        return [checksums.get(run_date), history_table.partition_version(run_date)]

    if not dates:
        published_dates = map(date.fromisoformat, history_table.partition_values())
        dates = [
            d
            for d in sorted({*checksums, *published_dates})
            if not progress.is_done(str(d), get_partition_state(d))
        ]
    history_table.replace_partitions(filter_by_dates(dates), dates)
    for run_date in dates:
        progress.mark_done(str(run_date), get_partition_state(run_date))
    return portfolio.summarize_bands_by_run(history_table.read(scores_df.schema))


def band_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each run's change in revenue at risk by band transition, with account counts."""
    tables = SourceTables(spark, data_dir)
    history_df = book.priced_scores(tables["model_scores"], tables["subscriptions"])
    return score_history.compute_band_transitions(
        history_df, score_history.get_run_dates(tables["model_scores"])
    )


def approx_at_risk_reach(
    spark: SparkSession, data_dir: str, threshold: Decimal = AT_RISK_THRESHOLD
) -> DataFrame:
    """Estimate distinct counts of accounts scored and ever at risk, by segment and quarter."""
    tables = SourceTables(spark, data_dir)
    return score_history.approx_distinct_accounts(
        tables["model_scores"], tables["customers"], threshold
    )


def approx_pareto_cutoff(
    spark: SparkSession, data_dir: str, share: Decimal = concentration.PARETO_SHARE
) -> DataFrame:
    """Estimate each run's per-account loss cutoff for the top ``share`` of revenue at risk."""
    tables = SourceTables(spark, data_dir)
    history_df = book.priced_scores(tables["model_scores"], tables["subscriptions"])
    return concentration.pareto_cutoffs(history_df, share)
