"""Retention dashboard metrics and views over the scored accounts."""

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from keepbook.functions.numbers import zero_if_null
from keepbook.operators import cohorts, history, portfolio, worklists
from keepbook.operators.frames import union_all
from keepbook.operators.offers import OFFER_INPUT_COLUMNS
from keepbook.plans.books import load_scored_accounts
from keepbook.session import run_concurrently
from keepbook.settings import AT_RISK_THRESHOLD, REPORTING_DATE
from keepbook.sources import files
from keepbook.sources.catalog import DEFAULT_DATABASE, register_folder
from keepbook.sources.stored import StoredTable
from keepbook.sources.tables import Catalog, SourceTables
from keepbook.sources.workspace import materialize, resolve_output_dir

# Maps each materialized view to the column summed for its control total.
CONTROL_COLUMNS = {
    "v_portfolio_kpis": "active_customers",
    "v_risk_bands": "accounts",
    "v_churn_reasons": "accounts",
    "v_segment_risk": "accounts",
    "v_monthly_churn": "churned_accounts",
    "v_cohort_retention": "retained",
    "v_action_list": "revenue_at_risk",
}


def portfolio_kpis(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORTING_DATE,
    threshold: Decimal = AT_RISK_THRESHOLD,
    scored_source: str | None = None,
) -> DataFrame:
    """Compute one row of KPIs: total and at-risk accounts, predicted churn and revenue at risk."""
    return portfolio.compute_kpis(
        load_scored_accounts(SourceTables(spark, data_dir), as_of, scored_source),
        threshold,
    )


def dashboard_headline(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORTING_DATE,
    threshold: Decimal = AT_RISK_THRESHOLD,
    scored_source: str | None = None,
) -> DataFrame:
    """Compute the KPI row with its threshold and the revenue recoverable by the best offers."""
    scored_df = load_scored_accounts(
        SourceTables(spark, data_dir), as_of, scored_source, OFFER_INPUT_COLUMNS
    )
    return portfolio.compute_headline_kpis(scored_df, threshold)


def risk_bands(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORTING_DATE,
    scored_source: str | None = None,
) -> DataFrame:
    """Aggregate accounts and revenue by risk band, with each band's share of the portfolio."""
    return portfolio.summarize_by_band(
        load_scored_accounts(SourceTables(spark, data_dir), as_of, scored_source)
    )


def churn_reasons(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORTING_DATE,
    threshold: Decimal = AT_RISK_THRESHOLD,
    scored_source: str | None = None,
) -> DataFrame:
    """Rank the primary churn reasons of at-risk accounts by revenue at risk."""
    scored_df = load_scored_accounts(
        SourceTables(spark, data_dir),
        as_of,
        scored_source,
        ["primary_reason"],
        threshold,
    )
    return portfolio.summarize_by_reason(scored_df, threshold)


def segment_risk(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORTING_DATE,
    scored_source: str | None = None,
) -> DataFrame:
    """Aggregate risk, revenue, seat utilisation and ticket volume by segment and plan tier."""
    columns = ["segment", "tier", "seat_utilisation", "t90_tickets"]
    scored_df = load_scored_accounts(
        SourceTables(spark, data_dir), as_of, scored_source, columns
    )
    return portfolio.summarize_by_segment(scored_df)


def risk_histogram(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORTING_DATE,
    bins: Sequence[int] = (5, 20, 50),
    scored_source: str | None = None,
) -> DataFrame:
    """Aggregate accounts and annual revenue by equal-width probability bin, for each bin count."""
    return portfolio.compute_risk_histogram(
        load_scored_accounts(SourceTables(spark, data_dir), as_of, scored_source), bins
    )


def band_profile(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORTING_DATE,
    scored_source: str | None = None,
) -> DataFrame:
    """Summarize raw usage, support and billing metrics by risk band to sanity-check the scores."""
    scored_df = load_scored_accounts(
        SourceTables(spark, data_dir),
        as_of,
        scored_source,
        portfolio.BAND_PROFILE_COLUMNS,
    )
    return portfolio.compute_band_profile(scored_df)


def filter_options(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORTING_DATE,
    scored_source: str | None = None,
) -> DataFrame:
    """Return the segment, risk band and reason filter values in display order."""
    scored_df = load_scored_accounts(
        SourceTables(spark, data_dir),
        as_of,
        scored_source,
        ["segment", "primary_reason"],
    )
    return portfolio.get_filter_options(scored_df)


def dashboard_views_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = REPORTING_DATE,
    threshold: Decimal = AT_RISK_THRESHOLD,
    scored_source: str | None = None,
    database: str = DEFAULT_DATABASE,
) -> DataFrame:
    """Materialize the seven dashboard views for one scoring run and return their control totals.

    Any session that shares the catalog can then query the views by name in ``database``.
    """
    tables = SourceTables(spark, data_dir)
    scored_df = materialize(
        load_scored_accounts(
            tables, as_of, scored_source, worklists.ACCOUNT_DETAIL_COLUMNS
        )
    )
    output_dir = resolve_output_dir(spark, output_dir, "views")
    control_totals_df = store_views(scored_df, tables, output_dir, as_of, threshold)
    register_views(spark, output_dir, database)
    return control_totals_df


def register_views(spark: SparkSession, views_dir: str, database: str) -> None:
    """Register the materialized views under ``views_dir`` in the catalog."""

    def register_view(name: str) -> None:
        register_folder(spark, database, name, files.join(views_dir, name))

    run_concurrently(spark, register_view, CONTROL_COLUMNS)


def store_views(
    scored_df: DataFrame,
    tables: Catalog,
    output_dir: str,
    as_of: date,
    threshold: Decimal,
) -> DataFrame:
    """Write the views for a materialized scored table and return their control totals."""
    spark = scored_df.sparkSession
    subscriptions_df = tables["subscriptions"]
    builders = {
        "v_portfolio_kpis": lambda: portfolio.compute_kpis(scored_df, threshold),
        "v_risk_bands": lambda: portfolio.summarize_by_band(scored_df),
        "v_churn_reasons": lambda: portfolio.summarize_by_reason(scored_df, threshold),
        "v_segment_risk": lambda: portfolio.summarize_by_segment(scored_df),
        "v_monthly_churn": lambda: history.compute_churn_rates(subscriptions_df, as_of),
        "v_cohort_retention": lambda: cohorts.retention_view(subscriptions_df, as_of),
        "v_action_list": lambda: worklists.rank_at_risk_accounts(
            scored_df, tables["customers"], threshold
        ),
    }

    def write_view(name: str) -> DataFrame:
        written_df = StoredTable(spark, output_dir, name).replace(builders[name]())
        return written_df.agg(
            lit(name).alias("view_name"),
            count("*").alias("row_count"),
            zero_if_null(F.sum(CONTROL_COLUMNS[name]))
            .cast("bigint")
            .alias("control_total"),
        )

    return union_all(run_concurrently(spark, write_view, builders))
