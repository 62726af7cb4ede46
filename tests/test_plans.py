"""Test the physical plans Spark generates for tables too large to broadcast."""

import re

import pytest
from pyspark.sql import DataFrame

from keepbook.functions.dates import month_ends
from keepbook.operators import book, features, worklists
from keepbook.plans import dashboard, history, offers, scores
from keepbook.plans.books import load_scored_accounts
from keepbook.settings import AT_RISK_THRESHOLD, REPORTING_DATE
from keepbook.sources.tables import SourceTables
from tests.comparing import physical_plan

pytestmark = pytest.mark.usefixtures("as_if_large")


def get_shuffle_keys(df: DataFrame) -> list[str]:
    """Return the first partitioning key of each hash shuffle."""
    return re.findall(r"Exchange hashpartitioning\((\w+)", physical_plan(df))


def get_scan_details(df: DataFrame, table: str, capsys) -> str:
    """Return the formatted scan node for ``table``, which must be scanned exactly once."""
    df.explain("formatted")
    nodes = capsys.readouterr().out.split("\n\n")
    [scan] = [node for node in nodes if f"/{table}.parquet" in node]
    return scan


def test_portfolio_kpis_prunes_columns_and_pushes_down_date_filter(
    spark, tiny_dir, capsys
):
    scan = get_scan_details(
        dashboard.portfolio_kpis(spark, tiny_dir), "model_scores", capsys
    )
    assert "EqualTo(scored_at,2026-06-30)" in scan
    assert "struct<customer_id:bigint,scored_at:date,churn_score:decimal(6,4)>" in scan


@pytest.mark.parametrize(
    "table, pushed, unread",
    [
        ("usage_monthly", "LessThanOrEqual(month_start,2026-06-30)", "loaded_on"),
        ("support_tickets", "GreaterThan(created_at,2024-07-31)", "category"),
        ("invoices", "GreaterThan(invoice_date,2025-02-01)", "amount"),
        ("churn_events", "customer_id", "churn_reason"),
    ],
)
def test_twelve_snapshots_scan_each_table_once(
    spark, tiny_dir, capsys, table, pushed, unread
):
    dates = month_ends(REPORTING_DATE, 12)
    snapshots_df = features.build_snapshots(
        SourceTables(spark, tiny_dir), dates, REPORTING_DATE
    )
    scan = get_scan_details(snapshots_df, table, capsys)
    assert pushed in scan and unread not in scan


def test_scored_table_shuffles_each_source_by_customer_id_once(spark, tiny_dir):
    keys = get_shuffle_keys(
        book.build_external_book(SourceTables(spark, tiny_dir), REPORTING_DATE)
    )
    assert sorted(keys) == ["customer_id"] * 6 + ["invoice_id", "ticket_id"]


@pytest.mark.parametrize(
    "job", [offers.best_offer, offers.benefit_curve, offers.breakeven_discount]
)
def test_discount_levels_are_never_shuffled(spark, tiny_dir, job):
    assert get_shuffle_keys(job(spark, tiny_dir)) == ["customer_id"] * 3


@pytest.mark.parametrize("job", [scores.reason_codes, scores.driver_contributions])
def test_reason_jobs_do_not_shuffle(spark, tiny_dir, job):
    assert "Exchange" not in physical_plan(job(spark, tiny_dir))


@pytest.mark.parametrize("job", [history.monthly_churn, history.cohort_retention])
def test_monthly_history_jobs_use_no_joins(spark, tiny_dir, job):
    assert "Join" not in physical_plan(job(spark, tiny_dir))


def test_action_list_reads_and_aggregates_only_at_risk_accounts(
    spark, tiny_dir, capsys
):
    tables = SourceTables(spark, tiny_dir)
    at_risk_df = load_scored_accounts(
        tables,
        REPORTING_DATE,
        None,
        worklists.ACCOUNT_DETAIL_COLUMNS,
        AT_RISK_THRESHOLD,
    )
    at_risk_df.explain("formatted")
    scans = [
        node
        for node in capsys.readouterr().out.split("\n\n")
        if "/model_scores." in node
    ]
    assert scans and all(
        "GreaterThanOrEqual(churn_score,0.1500)" in scan for scan in scans
    )
    assert (
        len(re.findall(r"BroadcastHashJoin .*LeftSemi", physical_plan(at_risk_df))) == 2
    )
