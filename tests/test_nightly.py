"""End-to-end tests for the nightly refresh, including stopping and resuming."""

import logging
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from keepbook.plans import serving
from keepbook.plans.nightly import NightlyRefresh, nightly_refresh
from tests import rows
from tests.comparing import collect_by_key, records, run_job


def test_refresh_restarts_when_inputs_change(spark, tmp_path):
    data_dir = rows.write_tables(tmp_path / "in")

    def builds_snapshots(threshold: str) -> bool:
        refresh = NightlyRefresh(
            spark, data_dir, str(tmp_path / "out"), threshold=Decimal(threshold)
        )
        return refresh.run(stop_after="snapshots") == ["snapshots"]

    assert [*map(builds_snapshots, ["0.1", "0.1", "0.2", "0.1"])] == [
        True,
        False,
        True,
        True,
    ]
    rows.append_rows(data_dir, "subscriptions", [rows.subscription()])
    assert builds_snapshots("0.1")


def test_rerunning_a_date_restores_shared_outputs(spark, tmp_path):
    subscriptions = [
        rows.subscription(1),
        rows.subscription(2, start_date=date(2026, 5, 5)),
    ]
    data_dir = rows.write_tables(tmp_path / "in", subscriptions=subscriptions)
    june, april = (
        NightlyRefresh(spark, data_dir, str(tmp_path), date(2026, month, 30))
        for month in (6, 4)
    )
    june.run()
    april.run()
    with pytest.raises(RuntimeError, match="disagree"):
        june.control_totals()
    june.run()
    assert [row.accounts for row in june.control_totals().collect()] == [
        1,
        1,
        2,
        2,
        2,
        2,
    ]


def test_ingested_records_appear_in_action_list_across_sessions(spark, tmp_path):
    data_dir = rows.write_tables(
        tmp_path / "in",
        price_plans=[rows.plan()],
        customers=[*map(rows.customer, (1, 2, 3))],
        subscriptions=[*map(rows.subscription, (1, 2, 3, 404))],
        churn_events=[rows.churn_event(3, date(2025, 11, 1))],
    )

    def refresh_and_get_ranks() -> dict:
        action_list = run_job(
            serving.delivery_to_dashboard,
            spark,
            data_dir,
            str(tmp_path / "out"),
            "served",
        )
        return {row["customer_id"]: row["priority_rank"] for row in action_list}

    assert refresh_and_get_ranks() == {1: 1, 2: 2}
    new_records = [
        rows.record(1, "subscriptions", "77,2,1,2024-01-01,,Active,5000,0,Annual,9"),
        rows.record(2, "customers", "2,Renamed,2024-01-01,SMB,,,,"),
    ]
    rows.append_rows(data_dir, "csv_records", new_records)
    assert refresh_and_get_ranks() == {1: 2, 2: 1}

    assert serving.register_tables(spark, str(tmp_path / "out"), "again").count() == 15
    new_session = spark.newSession()
    top_df = new_session.sql(
        "SELECT company_name, mrr FROM again.v_action_list WHERE priority_rank = 1"
    )
    assert top_df.collect() == [("Renamed", 5000)]
    assert set(
        collect_by_key(new_session.table("served.subscriptions"), "subscription_id")
    ) == {1001, 77, 1003}


def test_rejects_unknown_stage(spark, empty_dir, tmp_path):
    with pytest.raises(ValueError, match="Unknown stage"):
        NightlyRefresh(spark, empty_dir, str(tmp_path)).run(stop_after="breakfast")
