"""Tests for point-in-time features: window boundaries, defaults and data that must be ignored."""

import logging
from datetime import date, timedelta
from decimal import Decimal

import pytest

from keepbook.functions.dates import month_ends
from keepbook.operators import features, leakage
from keepbook.operators.features import (
    FEATURES,
    SNAPSHOT_COLUMNS,
    SNAPSHOT_DDL,
    build_snapshots,
)
from keepbook.operators.frames import create_small_df
from keepbook.plans import snapshots
from keepbook.settings import REPORTING_DATE, SNAPSHOT_DATES, TRAIN_DATE, VALID_DATE
from keepbook.sources.progress import Progress
from keepbook.sources.tables import SourceTables
from tests import rows
from tests.comparing import assert_same_rows, collect_by_key, records, run_named_query
from tests.faults import stopped_at

SNAPSHOT_DATE = VALID_DATE


def days_ago(days: int) -> date:
    return SNAPSHOT_DATE - timedelta(days=days)


@pytest.fixture(scope="module")
def accounts(spark, tmp_path_factory) -> dict[int, dict]:
    """Return snapshot rows keyed by customer ID, with one test scenario per account."""
    data_dir = rows.write_tables(
        tmp_path_factory.mktemp("edges"),
        price_plans=[rows.plan()],
        customers=[rows.customer(1)],
        subscriptions=[
            *map(rows.subscription, [1, 3, 4, 5, 6]),
            rows.subscription(2, plan_id=404, seats_licensed=0),
            rows.subscription(
                7, start_date=SNAPSHOT_DATE, status="Churned", end_date=days_ago(5)
            ),
            rows.subscription(8, start_date=days_ago(-1)),
        ],
        churn_events=[
            rows.churn_event(n, days_ago(days))
            for n, days in ((4, 0), (5, -90), (6, -91))
        ],
        usage_monthly=[
            rows.usage(1, date(2025, 6, 1), logins=9999),
            rows.usage(1, date(2025, 7, 1), logins=400, seats_active=8),
            rows.usage(1, date(2025, 10, 1), logins=70, seats_active=6),
            *[rows.usage(1, date(2025, 12, 1), logins=30, seats_active=2)] * 3,
            rows.usage(1, date(2026, 1, 1), logins=9999),
            rows.usage(3, date(2022, 1, 1)),
            rows.usage(3, date(2023, 1, 1)),
            rows.usage(3, date(2024, 1, 1), logins=0),
            rows.usage(3, date(2025, 12, 1), logins=0),
        ],
        support_tickets=[
            *[
                rows.ticket(
                    1,
                    1,
                    SNAPSHOT_DATE,
                    severity="High",
                    csat_score=None,
                    is_escalated=1,
                )
            ]
            * 2,
            rows.ticket(
                2,
                1,
                days_ago(89),
                severity="high",
                csat_score=1,
                resolution_hours=Decimal(5),
            ),
            *[
                rows.ticket(10 + days, 1, days_ago(days), csat_score=4)
                for days in (-1, 90, 364, 365)
            ],
        ],
        invoices=[
            *[rows.invoice(1, 1, SNAPSHOT_DATE, days_late=10, status="Failed")] * 2,
            rows.invoice(2, 1, days_ago(179), days_late=-4),
            *[
                rows.invoice(10 + days, 1, days_ago(days), days_late=99)
                for days in (-1, 180)
            ],
        ],
    )
    return collect_by_key(
        build_snapshots(SourceTables(spark, data_dir), [SNAPSHOT_DATE], REPORTING_DATE),
        "customer_id",
    )


def assert_features_match(account: dict, **expected) -> None:
    assert {name: account[name] for name in expected} == pytest.approx(expected)


def test_snapshot_selects_active_accounts_and_assigns_churn_labels(accounts):
    labels = {
        customer_id: account["churned_90d"] for customer_id, account in accounts.items()
    }
    assert labels == {1: 0, 2: 0, 3: 0, 5: 1, 6: 0, 7: 0}


def test_usage_windows(accounts):
    assert_features_match(
        accounts[1],
        u3m_logins=100,
        u1m_logins=30,
        seat_utilisation=0.4,
        feature_adoption=0.4,
        active_day_rate_3m=22 / 66,
        login_trend_pct=-0.75,
        seat_trend_pct=-0.5,
        months_since_activity=1.0,
        tenure_months=24.0,
    )


def test_months_since_activity_has_unbounded_lookback(accounts):
    assert_features_match(
        accounts[3], months_since_activity=36.0, u3m_logins=0, login_trend_pct=0
    )


def test_ticket_and_invoice_windows_exclude_start_and_include_end(accounts):
    assert_features_match(
        accounts[1],
        t90_tickets=2,
        t90_high_sev=1,
        t90_escalations=1,
        t90_avg_csat=1,
        t90_avg_resolution_h=3.5,
        t365_tickets=4,
        t365_avg_csat=3,
        p180_invoices=2,
        p180_failed=1,
        p180_avg_days_late=3,
        p180_max_days_late=10,
        late_payment_rate_180d=0.5,
    )


def test_account_with_missing_data_gets_default_values(accounts):
    assert_features_match(
        accounts[2],
        segment=None,
        tenure_months=None,
        feature_adoption=None,
        seat_utilisation=0,
        months_since_activity=99,
        t90_avg_csat=4,
        tickets_per_seat_90d=0,
        late_payment_rate_180d=0,
    )


def test_snapshots_match_declared_schema(spark, empty_dir):
    snapshots_df = build_snapshots(
        SourceTables(spark, empty_dir), SNAPSHOT_DATES, REPORTING_DATE
    )
    assert len(FEATURES) == 40
    assert snapshots_df.dtypes == list(SNAPSHOT_COLUMNS.items())


def test_leakage_check_detects_feature_using_future_data(spark, odd_dir):
    def build_leaky_snapshots(tables, dates, observed_through):
        all_time_counts_df = tables["support_tickets"].groupBy("customer_id").count()
        snapshots_df = build_snapshots(tables, dates, observed_through).drop(
            "t90_tickets"
        )
        return snapshots_df.join(
            all_time_counts_df.toDF("customer_id", "t90_tickets"), "customer_id", "left"
        )

    with pytest.raises(leakage.LeakageError, match=str(TRAIN_DATE)):
        leakage.assert_no_leakage(
            SourceTables(spark, odd_dir), [TRAIN_DATE], build_leaky_snapshots
        )


def test_rerun_overwrites_and_logs_only_requested_partitions(
    spark, odd_dir, tmp_path, caplog
):
    snapshots.feature_snapshots(spark, odd_dir, str(tmp_path), [TRAIN_DATE, VALID_DATE])
    caplog.clear()
    with caplog.at_level(logging.INFO, "keepbook"):
        snapshots.feature_snapshots(
            spark, odd_dir, str(tmp_path), [VALID_DATE, REPORTING_DATE]
        )
    stored_df = snapshots.snapshot_table(spark, str(tmp_path)).read(SNAPSHOT_DDL)
    assert_same_rows(records(stored_df), run_named_query(odd_dir, "feature_snapshots"))
    assert [log_record.args[0] for log_record in caplog.records] == [
        VALID_DATE,
        REPORTING_DATE,
    ]


def test_resumed_backfill_builds_only_missing_partitions(spark, odd_dir, tmp_path):
    with stopped_at(
        Progress, "mark_done", lambda _, step, *state: step == "2026-01-31"
    ):
        snapshots.snapshot_backfill(spark, odd_dir, str(tmp_path), dates_per_pass=5)
    completed_files = set(
        tmp_path.glob("feature_snapshots/snapshot_date=2025*/*.parquet")
    )
    summary_df = snapshots.snapshot_backfill(spark, odd_dir, str(tmp_path))
    assert_same_rows(records(summary_df), run_named_query(odd_dir, "snapshot_backfill"))
    assert completed_files and all(path.exists() for path in completed_files)


def test_late_arriving_ticket_rebuilds_only_affected_partitions(spark, tmp_path):
    data_dir = rows.write_tables(tmp_path / "in", subscriptions=[rows.subscription()])
    snapshots.snapshot_backfill(spark, data_dir, str(tmp_path), months=3)
    april_files = set(
        tmp_path.glob("feature_snapshots/snapshot_date=2026-04-30/*.parquet")
    )
    rows.append_rows(data_dir, "support_tickets", [rows.ticket(1, 1, date(2026, 5, 2))])
    summary_df = snapshots.snapshot_backfill(spark, data_dir, str(tmp_path), months=3)
    assert [row.t90_tickets for row in sorted(summary_df.collect())] == [0, 1, 1]
    assert april_files and all(path.exists() for path in april_files)


def test_snapshots_for_selected_keys_match_full_snapshots(spark, odd_dir):
    sampled_rows = run_named_query(odd_dir, "month_end_snapshots")[::7]
    keys = [(row["customer_id"], row["snapshot_date"]) for row in sampled_rows] * 2
    keys_df = create_small_df(
        spark, [*keys, (-404, date(2026, 1, 1))], "customer_id long, snapshot_date date"
    )
    actual = records(
        features.build_labeled_snapshots(SourceTables(spark, odd_dir), keys_df).drop(
            features.LABEL
        )
    )
    assert_same_rows(
        actual, [{name: row[name] for name in actual[0]} for row in sampled_rows]
    )


def test_month_ends_are_on_or_before_reference_date():
    assert month_ends(date(2024, 3, 31), 2) == [date(2024, 2, 29), date(2024, 3, 31)]
    assert month_ends(date(2024, 1, 30), 2) == [date(2023, 11, 30), date(2023, 12, 31)]


def test_snapshot_partition_count_scales_with_row_count(spark, odd_dir, monkeypatch):
    tables = SourceTables(spark, odd_dir)
    dates = month_ends(REPORTING_DATE, 12)
    expected = records(build_snapshots(tables, dates, REPORTING_DATE))
    monkeypatch.setattr(features, "CASES_PER_TASK", tables["subscriptions"].count())
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "20")
    partitioned_df = build_snapshots(
        SourceTables(session, odd_dir), dates, REPORTING_DATE
    )
    assert_same_rows(records(partitioned_df), expected)
    assert partitioned_df.rdd.getNumPartitions() == len(dates)
