"""Star schema tables and report measures for BI tools."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from keepbook.operators import cohorts, concentration, history, star
from keepbook.operators.frames import create_small_df
from keepbook.plans.books import load_scored_accounts
from keepbook.session import run_concurrently
from keepbook.settings import AT_RISK_THRESHOLD, REPORTING_DATE
from keepbook.sources import files
from keepbook.sources.csv_files import read_csv, write_csv
from keepbook.sources.schemas import SCORED_CUSTOMERS
from keepbook.sources.tables import Catalog, SourceTables
from keepbook.sources.workspace import resolve_output_dir


def dim_date(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Build a contiguous month dimension with calendar and financial-year attributes."""
    return history.build_month_dimension(
        SourceTables(spark, data_dir)["subscriptions"], as_of
    )


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension with signup month and subscription attributes."""
    tables = SourceTables(spark, data_dir)
    return star.build_customer_dimension(tables["customers"], tables["subscriptions"])


def fact_scored(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORTING_DATE,
    scored_source: str | None = None,
) -> DataFrame:
    """Build the main fact table: scores with flattened reasons, a month key and a risk bucket."""
    scored_df = load_scored_accounts(
        SourceTables(spark, data_dir), as_of, scored_source, SCORED_CUSTOMERS.columns
    )
    return star.build_scored_fact(scored_df)


def fact_monthly(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Build the monthly churn fact table, including months with no accounts."""
    return history.build_monthly_fact(
        SourceTables(spark, data_dir)["subscriptions"], as_of
    )


def fact_cohort(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Build the cohort fact table: accounts retained per signup month after 0 to 24 months."""
    return cohorts.retention_fact(SourceTables(spark, data_dir)["subscriptions"], as_of)


def bi_star_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = REPORTING_DATE,
    scored_source: str | None = None,
) -> DataFrame:
    """Export the star schema for one scoring run as six CSV directories."""
    tables = SourceTables(spark, data_dir)
    scored_df = load_scored_accounts(
        tables, as_of, scored_source, SCORED_CUSTOMERS.columns
    )
    return export_star(
        scored_df, tables, resolve_output_dir(spark, output_dir, "star"), as_of
    )


def export_star(
    scored_df: DataFrame, tables: Catalog, output_dir: str, as_of: date
) -> DataFrame:
    """Write each table to a CSV directory, read it back and return its row and column counts."""
    spark = scored_df.sparkSession
    star_tables = star.build_star_schema(scored_df, tables, as_of)

    def export_table(name: str) -> tuple[str, int, int]:
        path = files.join(output_dir, name)
        write_csv(star_tables[name], path)
        written_df = read_csv(spark, path)
        return name, written_df.count(), len(written_df.columns)

    counts = run_concurrently(spark, export_table, star_tables)
    return create_small_df(
        spark, counts, "table_name string, row_count bigint, column_count int"
    )


def star_relationship_check(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORTING_DATE,
    scored_source: str | None = None,
) -> DataFrame:
    """Check referential integrity: each fact row must match exactly one row per dimension."""
    tables = SourceTables(spark, data_dir)
    scored_df = load_scored_accounts(tables, as_of, scored_source, ["tier", "reasons"])
    return star.check_relationships(star.build_star_schema(scored_df, tables, as_of))


def portfolio_measures_cube(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORTING_DATE,
    threshold: Decimal = AT_RISK_THRESHOLD,
    scored_source: str | None = None,
) -> DataFrame:
    """Build a cube of count, revenue and risk measures over segment, tier and state."""
    scored_df = load_scored_accounts(
        SourceTables(spark, data_dir), as_of, scored_source, star.SLICERS
    )
    return star.build_measures_cube(scored_df, threshold=threshold)


def top_accounts_risk_share(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORTING_DATE,
    top: int = 20,
    scored_source: str | None = None,
) -> DataFrame:
    """Compute the top accounts' share of revenue at risk, overall and per segment."""
    scored_df = load_scored_accounts(
        SourceTables(spark, data_dir), as_of, scored_source, ["segment"]
    )
    return concentration.top_share(scored_df, top)


def segment_tier_matrix(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORTING_DATE,
    scored_source: str | None = None,
) -> DataFrame:
    """Pivot predicted churn and revenue at risk into segment rows and plan tier columns."""
    scored_df = load_scored_accounts(
        SourceTables(spark, data_dir), as_of, scored_source, ["segment", "tier"]
    )
    return star.build_tier_matrix(scored_df)
