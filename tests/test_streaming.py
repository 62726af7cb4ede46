"""Tests that streaming results match batch results regardless of batching, order, or crashes."""

from datetime import date
from pathlib import Path
from random import Random

import pytest

from keepbook.operators.frames import create_small_df
from keepbook.sources.ledger import Ledger
from keepbook.sources.schemas import TABLE_SPECS
from keepbook.streaming.batches import deduplicate_across_batches
from keepbook.streaming.invoices import stream_rolling_late_payments
from keepbook.streaming.quotes import stream_offer_quotes
from keepbook.streaming.scores import stream_account_risk_state
from keepbook.streaming.tickets import stream_support_load, stream_ticket_upsert
from tests import rows
from tests.change_rules import validate_records, merged_rows
from tests.comparing import (
    validate_and_collect,
    assert_same_rows,
    records,
    run_named_query,
)
from tests.faults import stopped_at


def run_incrementally_with_crash(
    spark, job, source_dir: str, table: str, work_dir: Path, crash
) -> list[dict]:
    """Stream a shuffled table as overlapping files, crash on the second file, then restart."""
    input_rows = rows.read_rows(source_dir, table)
    Random(5).shuffle(input_rows)
    static_tables = {
        name: rows.read_rows(source_dir, name) for name in TABLE_SPECS if name != table
    }
    data_dir = rows.write_tables(
        work_dir / "in", **static_tables, **{table: input_rows[0::3]}
    )
    output_dir = str(work_dir / "out")
    job(spark, data_dir, output_dir)
    rows.append_rows(data_dir, table, input_rows[1::3] + input_rows[:90])
    rows.append_rows(data_dir, table, input_rows[2::3] + input_rows[:90])
    with crash:
        job(spark, data_dir, output_dir, files_per_batch=1)
    return validate_and_collect(
        job.__name__, job(spark, data_dir, output_dir, files_per_batch=1)
    )


@pytest.mark.parametrize(
    "job, table",
    [
        (stream_support_load, "support_tickets"),
        (stream_rolling_late_payments, "invoices"),
        (stream_account_risk_state, "model_scores"),
    ],
)
def test_streaming_merge_processes_rows_exactly_once(
    spark, odd_dir, tmp_path, job, table
):
    result = run_incrementally_with_crash(
        spark, job, odd_dir, table, tmp_path, stopped_at(Ledger, "commit")
    )
    assert_same_rows(result, run_named_query(odd_dir, job.__name__))


def test_ticket_upsert_keeps_latest_record_regardless_of_arrival_order(
    spark, small_dir, tmp_path
):
    crash = stopped_at(Ledger, "commit")
    result = run_incrementally_with_crash(
        spark, stream_ticket_upsert, small_dir, "csv_records", tmp_path, crash
    )
    assert_same_rows(result, merged_rows(small_dir, "support_tickets"))
    quarantine_df = Ledger(spark, str(tmp_path / "out")).read(
        "quarantine/support_tickets_records", "record_id bigint"
    )
    assert {row.record_id for row in quarantine_df.collect()} == {
        record["record_id"]
        for record in validate_records(small_dir)
        if record["target_table"] == "support_tickets" and record["verdict"] != "ok"
    }


def test_rerun_without_new_files_is_idempotent(spark, tmp_path):
    data_dir = rows.write_tables(
        tmp_path / "in", support_tickets=[rows.ticket(1, 1, date(2026, 6, 30))] * 2
    )
    first_result, rerun_result = (
        records(stream_support_load(spark, data_dir, str(tmp_path / "out")))
        for _ in range(2)
    )
    assert rerun_result == first_result and [
        row["tickets"] for row in first_result
    ] == [1]


def test_quote_hours_use_utc_regardless_of_session_time_zone(spark, odd_dir):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    try:
        result = records(stream_offer_quotes(spark, odd_dir))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert_same_rows(result, run_named_query(odd_dir, "stream_offer_quotes"))


@pytest.mark.parametrize("broadcast_keys", [0, 100])
def test_deduplicates_across_batches_with_and_without_broadcast(
    spark, tmp_path, broadcast_keys
):
    def process_batch(ids: list[int], commit: bool = True) -> list[int]:
        store = Ledger(spark, str(tmp_path))
        batch_df = create_small_df(
            spark, [(n, n % 2) for n in ids], "id bigint, parity int"
        )
        deduplicated_df = deduplicate_across_batches(
            batch_df, ["id"], store, "seen", broadcast_keys
        )
        if commit:
            store.commit()
        return sorted(row.id for row in deduplicated_df.collect())

    assert process_batch([1, 1, 5, 9]) == [1, 5, 9]
    assert process_batch([1, 2, 2, 9], commit=False) == [2]
    assert process_batch([1, 2, 2, 9]) == [2]
    assert process_batch([]) == []
    assert process_batch([2, 3, 5, 2**62]) == [3, 2**62]
    assert len(Ledger(spark, str(tmp_path)).folders("seen")) == 1
