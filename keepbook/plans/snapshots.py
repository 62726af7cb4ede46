"""Build, backfill, audit and profile point-in-time feature snapshots."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from keepbook.functions.dates import month_ends
from keepbook.operators import features, leakage, profiles
from keepbook.operators.features import SNAPSHOT_DDL, SNAPSHOT_KEY
from keepbook.settings import REPORTING_DATE, SNAPSHOT_DATES, TRAIN_DATE
from keepbook.sources.progress import Progress
from keepbook.sources.stored import StoredTable
from keepbook.sources.tables import Catalog, SourceTables
from keepbook.sources.workspace import materialize, resolve_output_dir

log = logging.getLogger(__name__)


def snapshot_table(spark: SparkSession, output_dir: str) -> StoredTable:
    """Return the feature snapshot table in ``output_dir``, partitioned by snapshot date."""
    return StoredTable(
        spark, output_dir, "feature_snapshots", partition_by="snapshot_date"
    )


def feature_snapshots(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dates: Sequence[date] = SNAPSHOT_DATES,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Write the 40 features and the churn label for every active account on the given dates.

    Partitions for other dates are preserved. A snapshot is unlabelled if its 90-day horizon has
    not elapsed by ``as_of``.
    """
    table = snapshot_table(spark, resolve_output_dir(spark, output_dir, "snapshots"))
    snapshots_df = features.build_snapshots(SourceTables(spark, data_dir), dates, as_of)
    written_df = table.replace_partitions(snapshots_df, dates)
    summary_df = features.summarize_snapshots(written_df).select(
        "snapshot_date", "accounts", "base_rate"
    )
    for row in sorted(summary_df.collect()):
        log.info("Snapshot %s: %d accounts, churn rate %s", *row)
    return written_df


def snapshot_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = REPORTING_DATE,
    months: int = 12,
    dates_per_pass: int = 12,
) -> DataFrame:
    """Backfill missing or stale month-end snapshots and return a summary of the full range.

    A snapshot is rebuilt when the source rows visible to it change, e.g. late-arriving tickets.
    Each pass scans the sources once; a smaller ``dates_per_pass`` loses less work if interrupted.
    """
    output_dir = resolve_output_dir(spark, output_dir, "backfill")
    tables = SourceTables(spark, data_dir)
    target_table = snapshot_table(spark, output_dir)
    progress = Progress(spark, output_dir, "backfill")
    dates = month_ends(as_of, months)
    input_checksums = features.compute_input_checksums(tables, dates, as_of)

    def get_state(day: date) -> list:
        return [input_checksums[day], target_table.partition_version(day)]

    pending_dates = [
        day for day in dates if not progress.is_done(str(day), get_state(day))
    ]
    for start in range(0, len(pending_dates), dates_per_pass):
        batch = pending_dates[start : start + dates_per_pass]
        target_table.replace_partitions(
            features.build_snapshots(tables, batch, as_of), batch
        )
        for day in batch:
            progress.mark_done(str(day), get_state(day))
    written_df = target_table.read(SNAPSHOT_DDL).filter(
        col("snapshot_date").isin(dates)
    )
    return features.summarize_snapshots(written_df)


def contract_features(
    spark: SparkSession, data_dir: str, dates: Sequence[date] = SNAPSHOT_DATES
) -> DataFrame:
    """Return the profile, contract terms, plan and tenure of the accounts active on each date."""
    tables = SourceTables(spark, data_dir)
    df = features.with_contract_features(
        _load_active_accounts(tables, dates), tables["customers"], tables["price_plans"]
    )
    return df.select(*SNAPSHOT_KEY, *features.CONTRACT_SCHEMA)


def usage_features(
    spark: SparkSession, data_dir: str, dates: Sequence[date] = SNAPSHOT_DATES
) -> DataFrame:
    """Return each active account's usage over the last quarter and month.

    Includes usage normalised by seats and by the features available in the plan.
    """
    tables = SourceTables(spark, data_dir)
    accounts_df = features.with_plan_features(
        _load_active_accounts(tables, dates), tables["price_plans"]
    )
    df = features.with_engagement_features(accounts_df, tables["usage_monthly"], dates)
    return df.select(*SNAPSHOT_KEY, *features.ENGAGEMENT_SCHEMA)


def momentum_features(
    spark: SparkSession, data_dir: str, dates: Sequence[date] = SNAPSHOT_DATES
) -> DataFrame:
    """Return each active account's quarter-over-quarter usage trend and time since last login."""
    tables = SourceTables(spark, data_dir)
    df = features.with_momentum_features(
        _load_active_accounts(tables, dates), tables["usage_monthly"], dates
    )
    return df.select(*SNAPSHOT_KEY, *features.MOMENTUM_SCHEMA)


def support_features(
    spark: SparkSession, data_dir: str, dates: Sequence[date] = SNAPSHOT_DATES
) -> DataFrame:
    """Return each active account's ticket volume, severity and CSAT over 90 and 365 days."""
    tables = SourceTables(spark, data_dir)
    df = features.with_support_features(
        _load_active_accounts(tables, dates), tables["support_tickets"], dates
    )
    return df.select(*SNAPSHOT_KEY, *features.SUPPORT_SCHEMA)


def billing_features(
    spark: SparkSession, data_dir: str, dates: Sequence[date] = SNAPSHOT_DATES
) -> DataFrame:
    """Return each active account's late and failed payment metrics over 180 days."""
    tables = SourceTables(spark, data_dir)
    df = features.with_billing_features(
        _load_active_accounts(tables, dates), tables["invoices"], dates
    )
    return df.select(*SNAPSHOT_KEY, *features.BILLING_FEATURES)


def leakage_audit(
    spark: SparkSession, data_dir: str, dates: Sequence[date] = SNAPSHOT_DATES
) -> DataFrame:
    """Fail if future data leaks into a snapshot; otherwise count used and late-arriving rows."""
    tables = SourceTables(spark, data_dir)
    leakage.assert_no_leakage(tables, dates)
    return leakage.audit_source_rows(tables, dates)


def healthy_reference_values(
    spark: SparkSession, data_dir: str, train_date: date = TRAIN_DATE
) -> DataFrame:
    """Compute each churn driver's healthy reference value as an exact training-set quantile."""
    snapshot_df = features.build_snapshots(
        SourceTables(spark, data_dir), [train_date], train_date
    )
    return profiles.healthy_values(snapshot_df)


def approx_healthy_values(
    spark: SparkSession, data_dir: str, train_date: date = TRAIN_DATE
) -> DataFrame:
    """Approximate the healthy reference values in a single pass, with at most 0.01% rank error."""
    snapshot_df = features.build_snapshots(
        SourceTables(spark, data_dir), [train_date], train_date
    )
    return profiles.sketched_healthy_values(snapshot_df)


def feature_drift_psi(
    spark: SparkSession,
    data_dir: str,
    train_date: date = TRAIN_DATE,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Compute each feature's drift (PSI) since training and whether it warrants retraining."""
    snapshots_df = features.build_snapshots(
        SourceTables(spark, data_dir), [train_date, as_of], as_of
    )
    return profiles.compute_psi(materialize(snapshots_df), train_date, as_of)


def _load_active_accounts(tables: Catalog, dates: Sequence[date]) -> DataFrame:
    return features.get_active_accounts(
        tables["subscriptions"], tables["churn_events"], dates
    )
