"""Historical analysis of churn trends, cohort retention and factors correlated with churn."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from keepbook.operators import analyst, cohorts, history
from keepbook.settings import REPORTING_DATE
from keepbook.sources.tables import SourceTables


def monthly_churn(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Compute monthly active totals, churned totals and churn rates for accounts and revenue."""
    return history.compute_churn_rates(_subscriptions(spark, data_dir), as_of)


def churn_by_period(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Compute account and revenue churn by quarter, calendar year, financial year and overall."""
    return history.compute_period_churn_rates(
        history.build_monthly_fact(_subscriptions(spark, data_dir), as_of)
    )


def churn_trend(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Compute the account churn rate's three-month moving average and month-over-month change."""
    return history.compute_churn_trend(
        history.build_monthly_fact(_subscriptions(spark, data_dir), as_of)
    )


def cohort_retention(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Count the accounts retained in each monthly signup cohort after 0 to 23 months."""
    return cohorts.retention_view(_subscriptions(spark, data_dir), as_of)


def cohort_heatmap(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Pivot cohort retention into a matrix with one column per month since signup."""
    return cohorts.heatmap(_subscriptions(spark, data_dir), as_of)


def retention_curve(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Compute retention by month since signup across all cohorts, with the twelve-month KPI."""
    return cohorts.weighted_curve(_subscriptions(spark, data_dir), as_of)


def nrr_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute twelve-month net revenue retention for each signup cohort."""
    tables = SourceTables(spark, data_dir)
    return cohorts.net_revenue_retention(
        tables["subscriptions"], tables["usage_monthly"]
    )


def survival_curves(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Estimate Kaplan-Meier subscription survival curves for each segment."""
    tables = SourceTables(spark, data_dir)
    return cohorts.kaplan_meier(tables["subscriptions"], tables["customers"], as_of)


def support_vs_churn(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Compute churn by support ticket volume in each account's last quarter."""
    tables = SourceTables(spark, data_dir)
    return analyst.churn_by_ticket_load(
        tables["subscriptions"], tables["support_tickets"], as_of
    )


def discount_quintiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute account and revenue churn by discount quintile."""
    return analyst.churn_by_discount(_subscriptions(spark, data_dir))


def silent_decliners(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE, top: int = 50
) -> DataFrame:
    """Return the largest active accounts with a sharp usage drop and no recent support tickets."""
    tables = SourceTables(spark, data_dir)
    return analyst.largest_silent_decliners(
        tables["usage_monthly"],
        tables["subscriptions"],
        tables["customers"],
        tables["support_tickets"],
        as_of,
        top,
    )


def _subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return SourceTables(spark, data_dir)["subscriptions"]
