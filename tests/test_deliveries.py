"""Test change record validation and merges against a record-by-record replay."""

from collections import Counter, defaultdict
from datetime import date
from operator import itemgetter
from pathlib import Path
from random import Random
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from keepbook.plans import deliveries
from keepbook.sources.ledger import Ledger
from keepbook.sources.schemas import CHANGE_TARGETS, TABLE_SPECS
from keepbook.sources.tables import SourceTables
from tests import rows
from tests.change_rules import validate_records, merged_rows, get_valid_records
from tests.comparing import assert_same_rows, collect_by_key, records, run_job
from tests.faults import stopped_at

# Synthetic test data: deliberately invalid records and valid edge cases.
VALIDATION_CASES = [
    ("ok", "invoices", "1,1,2026-07-01,10.5,-3,Paid"),
    ("ok", "invoices", '"01","1","2024-02-29","-0000000000000.50","0","Paid Late"'),
    (
        "ok",
        "invoices",
        "9223372036854775807,1,0001-01-01,9999999999.99,-2147483648,Failed",
    ),
    ("ok", "customers", '7,"A, ""B""\nC\\",2026-07-01, SMB ,,"",,'),
    ("ok", "customers", '8,"' + 'very ""long"", ' * 20_000 + '",2026-07-01,SMB,,,,'),
    ("ok", "support_tickets", "1,1,2026-07-01,,,,,0"),
    ("unknown_table", "Invoices", "1,1,2026-07-01,10.5,0,Paid"),
    ("unknown_table", "churn_events", None),
    (
        "header",
        "invoices",
        "invoice_id,customer_id,invoice_date,amount,days_late,status",
    ),
    ("malformed", "invoices", None),
    ("malformed", "invoices", ""),
    ("malformed", "invoices", "1,1,2026-07-01,10.5,0"),
    ("malformed", "invoices", "1,1,2026-07-01,10.5,0,Paid,"),
    ("malformed", "invoices", '1,1,2026-07-01,10.5,0,"Paid'),
    ("malformed", "invoices", '1,1,2026-07-01,10.5,0,Pa"id'),
    ("malformed", "invoices", '1,1,2026-07-01,10.5,0,"Paid" '),
    ("bad_type", "invoices", " 1,1,2026-07-01,10.5,0,Paid"),
    ("bad_type", "invoices", '"1\n",1,2026-07-01,10.5,0,Paid'),
    ("bad_type", "invoices", "+1,1,2026-07-01,10.5,0,Paid"),
    ("bad_type", "invoices", "١,1,2026-07-01,10.5,0,Paid"),
    ("bad_type", "invoices", "9223372036854775808,1,2026-07-01,10.5,0,Paid"),
    ("bad_type", "invoices", "1,1,2026-02-29,10.5,0,Paid"),
    ("bad_type", "invoices", "1,1,2026-7-1,10.5,0,Paid"),
    ("bad_type", "invoices", "1,1,2026-07-01,10.505,0,Paid"),
    ("bad_type", "invoices", "1,1,2026-07-01,10000000000,0,Paid"),
    ("bad_type", "invoices", "1,1,2026-07-01,1e2,0,Paid"),
    ("bad_type", "invoices", ",1,2026-07-01,10.5,1.0,Unheard of"),
    ("bad_type", "usage_monthly", "1,2026-07-01,1,32768,1,1,1,1"),
    ("missing_value", "invoices", '1,1,2026-07-01,"",0,Unheard of'),
    ("not_allowed", "invoices", "1,404,2026-07-01,10.5,0,paid"),
    ("not_allowed", "support_tickets", "1,1,2026-07-01,,Low,,0,0"),
    ("unknown_reference", "invoices", "1,7,2026-07-01,10.5,0,Paid"),
    ("unknown_reference", "subscriptions", "1,1,404,2026-07-01,,Active,1,0,Annual,1"),
]


def terms(mrr: int) -> str:
    return f"1001,1,1,2024-01-01,,Active,{mrr},0,Monthly,10"


# Record IDs do not increase monotonically with delivery date.
CHANGE_RECORDS = [
    rows.record(90, "customers", "1,First,2024-01-01,SMB,Retail,,,", day=6),
    rows.record(10, "customers", '1," Second, ""Ltd""",2024-01-01,SMB,,,,', day=8),
    rows.record(9, "customers", "1,Outranked,2024-01-01,SMB,,,,", day=8),
    rows.record(50, "customers", "90000000000,New,2026-07-07,SMB,,,,", day=7),
    rows.record(51, "customers", "2,Broken,never,SMB,,,,", day=7),
    rows.record(91, "usage_monthly", "1,2026-06-01,1,1,1,1,1,1", day=6),
    rows.record(11, "usage_monthly", "1,2026-06-01,2,2,2,2,2,2", day=8),
    rows.record(52, "usage_monthly", "2,2026-07-01,3,3,3,3,3,3", day=7),
    rows.record(12, "usage_monthly", "2,2026-07-01,4,4,4,4,4,4", day=8),
    rows.record(92, "subscriptions", terms(1000), day=6),
    rows.record(53, "subscriptions", terms(500), day=7),
    rows.record(54, "subscriptions", terms(800), day=7),
    rows.record(13, "subscriptions", terms(1000), day=8),
]
EXISTING_TABLES = {
    "price_plans": [rows.plan()],
    "customers": [rows.customer(1), rows.customer(2)],
    "subscriptions": [rows.subscription(1), rows.subscription(2)],
    "usage_monthly": [
        rows.usage(n, date(2026, month, 1)) for n in (1, 1, 2) for month in (5, 6)
    ],
}


def expected_customers(data_dir: str) -> list[dict]:
    return merged_rows(data_dir, "customers")


def expected_usage(data_dir: str) -> list[dict]:
    get_key = itemgetter("customer_id", "month_start")
    existing_keys = set(map(get_key, rows.read_rows(data_dir, "usage_monthly")))
    merged = merged_rows(data_dir, "usage_monthly")
    for row in merged:
        change_kind = "updated" if get_key(row) in existing_keys else "inserted"
        row["change_kind"] = (
            "kept" if row.pop("source_record_id") is None else change_kind
        )
    return merged


def expected_history(data_dir: str) -> list[dict]:
    history = defaultdict(list)
    for row in rows.read_rows(data_dir, "subscriptions"):
        history[row["subscription_id"]].append((row["start_date"], row))
    latest_per_day = {
        (record["row"]["subscription_id"], record["delivered_on"]): record["row"]
        for record in get_valid_records(data_dir, "subscriptions")
    }
    for (key, day), row in latest_per_day.items():
        if not history[key] or history[key][-1][1] != row:
            history[key].append((day, row))
    return [
        {
            "subscription_id": key,
            "version_no": version_no,
            **row,
            "valid_from": day,
            "valid_to": valid_to,
        }
        for key, versions in history.items()
        for version_no, (day, row) in enumerate(versions, start=1)
        for valid_to in [
            versions[version_no][0] if version_no < len(versions) else None
        ]
    ]


PARAMETRIZE_UPSERT_JOBS = pytest.mark.parametrize(
    "job, expected",
    [
        (deliveries.upsert_customers, expected_customers),
        (deliveries.upsert_usage_monthly, expected_usage),
        (deliveries.subscription_history_merge, expected_history),
    ],
)


def test_validation_assigns_first_matching_verdict(spark, tmp_path):
    csv_records = [
        rows.record(n, table, text)
        for n, (_, table, text) in enumerate(VALIDATION_CASES)
    ]
    data_dir = rows.write_tables(tmp_path, **EXISTING_TABLES, csv_records=csv_records)
    validated = collect_by_key(
        deliveries.csv_record_validation(spark, data_dir), "record_id"
    )
    expected = [verdict for verdict, _, _ in VALIDATION_CASES]
    assert [validated[n]["verdict"] for n in range(len(VALIDATION_CASES))] == expected
    assert [record["verdict"] for record in validate_records(data_dir)] == expected


def test_fuzzed_records_are_accepted_or_quarantined_by_validation_rules(
    spark, tmp_path
):
    rng, fuzzed_records = Random(3), []
    originals = [
        (table, text) for _, table, text in VALIDATION_CASES if text and len(text) < 100
    ]
    for record_id in range(3000):
        table, text = rng.choice(originals)
        pos = rng.randrange(len(text))
        text = (
            text[:pos]
            + rng.choice(["", '""', *'",.-0 \n\\'])
            + text[pos + record_id % 2 :]
        )
        fuzzed_records.append(rows.record(record_id, table, text))
    data_dir = rows.write_tables(
        tmp_path / "in", **EXISTING_TABLES, csv_records=fuzzed_records
    )
    output_dir = tmp_path / "out"
    validated = collect_by_key(
        deliveries.csv_record_validation(spark, data_dir, str(output_dir)), "record_id"
    )

    expected = {record["record_id"]: record for record in validate_records(data_dir)}
    assert {n: r["verdict"] for n, r in validated.items()} == {
        n: r["verdict"] for n, r in expected.items()
    }
    quarantined = records(
        spark.read.parquet(str(output_dir / "quarantine" / "csv_records"))
    )
    assert Counter((r["record_text"], r["verdict"]) for r in quarantined) == Counter(
        (r["record_text"], r["verdict"])
        for r in expected.values()
        if r["verdict"] != "ok"
    )
    for table in ("customers", "invoices"):
        accepted_df = spark.read.parquet(str(output_dir / "accepted" / table))
        expected_rows = [record["row"] for record in get_valid_records(data_dir, table)]
        assert_same_rows(
            records(accepted_df.select(*TABLE_SPECS[table].as_delivered().columns)),
            expected_rows,
        )


def test_validation_matches_reference_on_sample_data(spark, small_dir):
    columns = ["record_id", "target_table", "verdict"]
    expected = [
        {name: record[name] for name in columns}
        for record in validate_records(small_dir)
    ]
    assert_same_rows(
        run_job(deliveries.csv_record_validation, spark, small_dir), expected
    )


@PARAMETRIZE_UPSERT_JOBS
@pytest.mark.parametrize("tables", ["small_dir", "empty_dir"])
def test_upsert_matches_sequential_replay(spark, request, job, expected, tables):
    data_dir = request.getfixturevalue(tables)
    assert_same_rows(run_job(job, spark, data_dir), expected(data_dir))


@PARAMETRIZE_UPSERT_JOBS
def test_upsert_is_order_independent_and_idempotent(spark, tmp_path, job, expected):
    for batch_id, day in enumerate([8, 6, 7, 6]):
        batch = [
            record for record in CHANGE_RECORDS if record["delivered_on"].day == day
        ]
        data_dir = rows.write_tables(
            tmp_path / str(batch_id), **EXISTING_TABLES, csv_records=batch
        )
        merged = records(job(spark, data_dir, str(tmp_path / "out")))
    full_data_dir = rows.write_tables(
        tmp_path / "all", **EXISTING_TABLES, csv_records=CHANGE_RECORDS
    )
    assert_same_rows(merged, expected(full_data_dir))


def test_mrr_movements_are_classified_by_type(spark, tmp_path):
    changes = {
        1: ("Active", 1500),
        2: ("Active", 400),
        3: ("Churned", 1000),
        4: ("Active", 1000),
    }
    changes |= {5: ("Active", 70), 6: ("Active", 30), 7: ("Churned", 99)}
    active_subscriptions = [rows.subscription(n) for n in (1, 2, 3, 4)]
    data_dir = rows.write_tables(
        tmp_path,
        price_plans=[rows.plan()],
        customers=[rows.customer(n) for n in changes],
        subscriptions=[*active_subscriptions, rows.subscription(5, status="Churned")],
        csv_records=[
            rows.record(
                n,
                "subscriptions",
                f"100{n},{n},1,2024-01-01,,{status},{mrr},0,Annual,8",
            )
            for n, (status, mrr) in changes.items()
        ],
    )
    assert sorted(map(tuple, deliveries.mrr_movements(spark, data_dir).collect())) == [
        ("churn", 1, -1000, -10),
        ("contraction", 1, -600, -2),
        ("expansion", 1, 500, -2),
        ("new", 1, 30, 8),
        ("reactivation", 1, 70, 8),
        ("unchanged", 2, 0, -2),
    ]


def test_mrr_movements_reconcile_totals_before_and_after_merge(spark, small_dir):
    mrr_before, mrr_after = (
        sum(
            row["mrr"]
            for row in read(small_dir, "subscriptions")
            if row["status"] == "Active"
        )
        for read in (rows.read_rows, merged_rows)
    )
    movements = run_job(deliveries.mrr_movements, spark, small_dir)
    assert (
        mrr_before + sum(movement["mrr_change"] for movement in movements)
        == mrr_after
        != mrr_before
    )


def test_usage_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    def upsert_and_list_files(subdir: str, batch: list[dict]) -> dict[int, set[Path]]:
        data_dir = rows.write_tables(
            tmp_path / subdir, **EXISTING_TABLES, csv_records=batch
        )
        deliveries.upsert_usage_monthly(spark, data_dir, str(tmp_path / "out"))
        table_dir = tmp_path / "out" / "usage_monthly"
        return {
            n: set(table_dir.glob(f"month_start=2026-0{n}-01/*.parquet"))
            for n in (5, 6, 7)
        }

    before = upsert_and_list_files("quiet", [])
    after = upsert_and_list_files("busy", CHANGE_RECORDS)
    assert before[5] and after[5] == before[5]
    assert after[6].isdisjoint(before[6])
    assert after[7] and not before[7]


@pytest.mark.parametrize(
    "job, target, table, written",
    [
        (deliveries.upsert_customers, "customers", "customers", 2),
        (
            deliveries.subscription_history_merge,
            "subscriptions",
            "subscription_history",
            3,
        ),
    ],
)
def test_incremental_merge_writes_only_changed_rows_and_preserves_quarantine(
    spark, tmp_path, job, target, table, written
):
    base_tables = EXISTING_TABLES | {
        "customers": [*map(rows.customer, range(50))],
        "subscriptions": [*map(rows.subscription, range(50))],
    }
    for batch_id, batch in enumerate([[], CHANGE_RECORDS]):
        batch = [*batch, rows.record(500 + batch_id, target, "broken", day=7)]
        job(
            spark,
            rows.write_tables(
                tmp_path / str(batch_id), **base_tables, csv_records=batch
            ),
            str(tmp_path),
        )
    store = Ledger(spark, str(tmp_path))
    assert [len(pq.read_table(path)) for path in store.folders(table)] == [50, written]
    quarantined = collect_by_key(
        store.read(f"quarantine/{target}_records", "record_id bigint"), "record_id"
    )
    assert {500, 501} <= set(quarantined)


def build_expected_warehouse(data_dir: str) -> tuple[list[dict], dict[str, dict]]:
    """Return the reconciliation rows and tables after an initial load and sequential replay."""
    reference_keys = {
        "customer_id": {
            row["customer_id"] for row in rows.read_rows(data_dir, "customers")
        },
        "plan_id": {row["plan_id"] for row in rows.read_rows(data_dir, "price_plans")},
    }
    validated = validate_records(data_dir)
    reconciliation = []
    tables = {}
    for spec in CHANGE_TARGETS:
        get_key = itemgetter(*deliveries.WAREHOUSE_KEYS[spec.name])
        control_column = deliveries.CONTROL_COLUMNS.get(spec.name)
        target_rows = tables[spec.name] = {
            get_key(row): row
            for row in rows.read_rows(data_dir, spec.name)
            if all(row[column] in reference_keys[column] for column in spec.references)
            and all(row[f.name] in (None, *f.allowed) for f in spec.fields if f.allowed)
        }
        for day in sorted({record["delivered_on"] for record in validated}):
            batch = [
                r
                for r in validated
                if (r["delivered_on"], r["target_table"]) == (day, spec.name)
            ]
            valid_rows = [
                r["row"] | {"loaded_on": day} for r in batch if r["verdict"] == "ok"
            ]
            latest_rows = {
                get_key(row): {name: row[name] for name in spec.columns}
                for row in valid_rows
            }
            num_updated = len(latest_rows.keys() & target_rows.keys())
            target_rows |= latest_rows
            reconciliation.append(
                {
                    "delivered_on": day,
                    "table_name": spec.name,
                    "rejected": len(batch) - len(valid_rows),
                    "superseded": len(valid_rows) - len(latest_rows),
                    "inserted": len(latest_rows) - num_updated,
                    "updated": num_updated,
                    "row_count": len(target_rows),
                    "control_total": sum(
                        row.get(control_column) or 0 for row in target_rows.values()
                    ),
                }
            )
    return reconciliation, tables


def test_warehouse_merge_matches_replay_after_interruption(spark, tiny_dir, tmp_path):
    def should_interrupt(_warehouse, _records, day, spec) -> bool:
        return (day.day, spec.name) == (8, "invoices")

    reconciliation, expected_tables = build_expected_warehouse(tiny_dir)
    with stopped_at(deliveries, "_merge_day", should_interrupt):
        deliveries.warehouse_delivery_merge(spark, tiny_dir, str(tmp_path))
    committed_tables = SourceTables(spark, str(tmp_path))
    for row in (row for row in reconciliation if row["delivered_on"].day == 7):
        assert committed_tables[row["table_name"]].count() == row["row_count"]

    for _ in range(2):
        actual = run_job(
            deliveries.warehouse_delivery_merge, spark, tiny_dir, str(tmp_path)
        )
        assert_same_rows(actual, reconciliation)
    for name, expected in expected_tables.items():
        assert_same_rows(
            records(SourceTables(spark, str(tmp_path))[name]), expected.values()
        )


def test_warehouse_merge_handles_one_day_split_across_batches(spark, tmp_path):
    day_records = [
        record | {"delivered_on": date(2026, 7, 7)} for record in CHANGE_RECORDS
    ]
    day_records += [rows.record(1, "nowhere", None, day=7)]
    rows.write_tables(
        tmp_path / "with tables", **EXISTING_TABLES, csv_records=day_records[::2]
    )
    rows.append_rows(tmp_path / "records only", "csv_records", day_records[1::2])
    for subdir in ("with tables", "records only"):
        paths = str(tmp_path / subdir), str(tmp_path / "out")
        actual = records(deliveries.warehouse_delivery_merge(spark, *paths))
    full_data_dir = rows.write_tables(
        tmp_path / "all", **EXISTING_TABLES, csv_records=day_records
    )
    assert_same_rows(actual, build_expected_warehouse(full_data_dir)[0])
    quarantined_df = Ledger(spark, str(tmp_path / "out")).read(
        "quarantine/csv_records", "record_id bigint, verdict string"
    )
    assert sorted(quarantined_df.collect()) == [(1, "unknown_table"), (51, "bad_type")]


@pytest.mark.parametrize("stored, whole_reads", [(40, 1), (8, 3)])
def test_warehouse_merge_avoids_full_table_scan_per_day(
    spark, tmp_path, stored, whole_reads
):
    """The smaller table is compacted into a new base mid-run, so its totals are recomputed."""
    # Synthetic test data: invoices that are updated, inserted, and updated again.
    invoices_by_day = [(1, 0), (2, 1), (2, 100), (3, 100), (3, 2), (4, 1), (4, 101)]
    csv_records = [
        rows.record(
            record_id,
            "invoices",
            f"{invoice_id},1,2026-07-01,{record_id}.25,0,Paid",
            day=day,
        )
        for record_id, (day, invoice_id) in enumerate(invoices_by_day, start=1)
    ]
    invoices = [
        rows.invoice(invoice_id, 1, date(2026, 6, 1)) for invoice_id in range(stored)
    ]
    tables = {"customers": [rows.customer(1)], "invoices": invoices}
    initial_data_dir = rows.write_tables(
        tmp_path / "first", **tables, csv_records=csv_records[:1]
    )
    full_data_dir = rows.write_tables(
        tmp_path / "later", **tables, csv_records=csv_records
    )
    output_dir = str(tmp_path / "out")
    deliveries.warehouse_delivery_merge(spark, initial_data_dir, output_dir)
    with patch.object(
        Ledger, "read", autospec=True, side_effect=Ledger.read
    ) as read_spy:
        actual = records(
            deliveries.warehouse_delivery_merge(spark, full_data_dir, output_dir)
        )

    reconciliation, expected = build_expected_warehouse(full_data_dir)
    assert_same_rows(actual, reconciliation)
    assert_same_rows(
        records(SourceTables(spark, output_dir)["invoices"]),
        expected["invoices"].values(),
    )
    assert [call.args[1] for call in read_spy.call_args_list].count(
        "invoices"
    ) == whole_reads
