"""Tests for versioned tables, scored table publishing, and the shared work directory."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql.functions import lit

from keepbook.operators.changes import add_up
from keepbook.operators.frames import create_small_df
from keepbook.plans import bi, dashboard, scores
from keepbook.settings import REPORTING_DATE, VALID_DATE
from keepbook.sources import files, ledger, scored, workspace
from keepbook.sources.csv_files import read_csv
from keepbook.sources.ledger import Ledger
from keepbook.sources.progress import Progress
from keepbook.sources.schemas import SCORED_CUSTOMERS
from tests import rows
from tests.comparing import assert_same_rows, collect_by_key, records, run_named_query
from tests.faults import stopped_at

COUNTS_SCHEMA = "id int, part int, n bigint"


def test_merge_writes_only_changed_rows_until_deltas_are_compacted(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(ledger, "MAX_DELTAS", 2)
    store, expected = Ledger(spark, str(tmp_path)), dict.fromkeys([None, *range(20)], 1)
    store.replace(
        "counts", create_small_df(spark, expected.items(), "id int, n bigint")
    )
    row_counts = []
    for ids in ([3, None], [3, 99], [17], range(10)):
        changes_df = create_small_df(spark, [(n, 10) for n in ids], "id int, n bigint")
        store.merge("counts", changes_df, ["id"], add_up)
        expected |= {n: expected.get(n, 0) + 10 for n in ids}
        view_df = spark.sql(store.statement("counts", ["id", "n"]))
        for stored_df in (store.read("counts", changes_df.schema), view_df):
            assert {
                n: row["n"] for n, row in collect_by_key(stored_df, "id").items()
            } == expected
        row_counts.append(
            [len(pq.read_table(path)) for path in store.folders("counts")]
        )
    assert row_counts == [[21, 2], [21, 2, 2], [21, 4], [22]]
    assert "counts" not in Ledger(spark, str(tmp_path))


def test_concurrent_writers_conflict_only_on_same_table(spark, tmp_path):
    first, second, third = (Ledger(spark, str(tmp_path)) for _ in range(3))
    for writer, name in ((first, "a"), (second, "b"), (third, "a")):
        writer.replace(name, spark.range(1))
    first.commit()
    second.commit()
    with pytest.raises(RuntimeError, match="Another job has changed a"):
        third.commit()
    reader = Ledger(spark, str(tmp_path))
    assert [reader.folders("a"), reader.folders("b")] == [
        first.folders("a"),
        second.folders("b"),
    ]


def test_readers_see_consistent_snapshot_across_crash_and_republish(spark, tmp_path):
    def publish(num_accounts: int) -> None:
        scored_df = spark.range(num_accounts, numPartitions=3).toDF("customer_id")
        scored.write_scored(scored_df, str(tmp_path), REPORTING_DATE)

    def read_snapshot():
        return scored.read_scored(spark, str(tmp_path), REPORTING_DATE)

    publish(10)
    initial_snapshot_df = read_snapshot()
    with stopped_at(files, "rename"):
        publish(20)
    assert read_snapshot().count() == 10
    publish(30)
    assert (len(initial_snapshot_df.collect()), read_snapshot().count()) == (10, 30)


def test_late_scores_are_published_without_rewriting_unchanged_partitions(
    spark, tmp_path
):
    first_batch = [rows.score(1, "0.2"), rows.score(1, "0.1", VALID_DATE)]
    subscriptions = [rows.subscription(1), rows.subscription(2)]
    data_dir = rows.write_tables(
        tmp_path / "in", subscriptions=subscriptions, model_scores=first_batch
    )
    scores.score_history_publish(spark, data_dir, str(tmp_path))
    unchanged_files = set(
        tmp_path.glob(f"score_history/scored_at={VALID_DATE}/*.parquet")
    )
    rows.append_rows(data_dir, "model_scores", [rows.score(2, "0.9")])
    result = records(scores.score_history_publish(spark, data_dir, str(tmp_path)))
    assert_same_rows(result, run_named_query(data_dir, "score_history_publish"))
    assert unchanged_files and all(path.exists() for path in unchanged_files)


def test_publish_overwrites_only_target_date_and_quarantines_unmatched_scores(
    spark, tmp_path
):
    score_rows = [
        rows.score(1, "0.2"),
        rows.score(404, "0.3"),
        rows.score(1, "0.1", VALID_DATE),
    ]
    data_dir = rows.write_tables(
        tmp_path / "in", subscriptions=[rows.subscription(1)], model_scores=score_rows
    )
    for day in (REPORTING_DATE, VALID_DATE, REPORTING_DATE):
        scores.publish_scored_table(spark, data_dir, str(tmp_path), day)
    for day in (VALID_DATE, REPORTING_DATE):
        published_df = spark.read.parquet(
            *Ledger(spark, str(tmp_path)).folders(scored.run_name(day))
        )
        assert set(collect_by_key(published_df, "scored_at")) == {day}
        assert [
            (name, dtype) for name, dtype, *_ in SCORED_CUSTOMERS.fields
        ] == published_df.dtypes
    unmatched_df = spark.read.parquet(str(tmp_path / "unmatched_scores"))
    assert set(collect_by_key(unmatched_df, "customer_id")) == {404}


def test_score_history_is_idempotent_across_crashes_and_reruns(
    spark, odd_dir, tmp_path
):
    output_dir = str(tmp_path)
    scores.score_history_publish(spark, odd_dir, output_dir, [VALID_DATE])
    initial_files = set(tmp_path.glob("score_history/*/*.parquet"))
    with stopped_at(
        Progress, "mark_done", lambda _, step, *state: step == "2026-03-31"
    ):
        scores.score_history_publish(spark, odd_dir, output_dir)
    scores.score_history_publish(spark, odd_dir, output_dir, [REPORTING_DATE])
    for _ in range(2):
        result = records(scores.score_history_publish(spark, odd_dir, output_dir))
        assert_same_rows(result, run_named_query(odd_dir, "score_history_publish"))
    assert initial_files <= set(tmp_path.glob("score_history/*/*.parquet"))


def test_csv_export_preserves_columns_and_sorts_by_revenue_at_risk(
    spark, odd_dir, tmp_path, as_if_large
):
    scores.scored_csv_reload(spark, odd_dir, str(tmp_path))
    reloaded_df = scored.read_scored_source(
        spark, str(tmp_path / scored.CSV_FOLDER), REPORTING_DATE
    )
    assert_same_rows(
        records(reloaded_df), run_named_query(odd_dir, "publish_scored_table")
    )
    part_files = sorted((tmp_path / scored.CSV_FOLDER).glob("*.csv"))
    revenue_at_risk = [
        float(r.revenue_at_risk)
        for p in part_files
        for r in read_csv(spark, str(p)).collect()
    ]
    assert len(part_files) > 1 and revenue_at_risk == sorted(
        revenue_at_risk, reverse=True
    )


def test_missing_scored_files_raise_descriptive_errors(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="score and export the accounts first"):
        scored.read_scored_csv(spark, str(tmp_path / scored.CSV_FOLDER))
    with pytest.raises(FileNotFoundError, match="no accounts scored on 2026-06-30"):
        scored.read_scored_source(spark, str(tmp_path), REPORTING_DATE)


def test_jdbc_partitions_read_each_id_exactly_once(spark, monkeypatch):
    ids = [-5, 0, 2**40, *range(100, 4100, 4)]
    partitions = []

    def fake_jdbc(_reader, _url, _table, predicates, properties):
        with duckdb.connect() as connection:
            query = f"SELECT customer_id FROM (SELECT unnest({ids}) AS customer_id)"
            partitions.extend(
                connection.execute(f"{query} WHERE {p}").fetchall() for p in predicates
            )
        null_columns = {
            name: lit(None).cast("string") for name in SCORED_CUSTOMERS.columns[1:]
        }
        return create_small_df(
            spark, sum(partitions, []), "customer_id bigint"
        ).withColumns(null_columns)

    monkeypatch.setattr(DataFrameReader, "jdbc", fake_jdbc)
    rows_by_id = collect_by_key(
        scored.read_scored_jdbc(spark, "jdbc:unused", connections=4), "customer_id"
    )
    assert set(rows_by_id) == set(ids)
    assert min(map(len, partitions)) > len(ids) / 8
    assert (rows_by_id[100]["company_name"], rows_by_id[100]["reasons"]) == (
        "Account-000100",
        [],
    )


def test_refreshed_views_can_be_queried_by_name_from_another_session(
    spark, odd_dir, tmp_path
):
    other_session = spark.newSession()
    for threshold in ("0.5", "0.15"):
        dashboard.dashboard_views_refresh(
            spark, odd_dir, str(tmp_path), threshold=threshold, database="refreshed"
        )
        assert other_session.table("refreshed.v_action_list").count()
    for view in dashboard.CONTROL_COLUMNS:
        view_rows = records(other_session.sql(f"SELECT * FROM refreshed.{view}"))
        assert_same_rows(view_rows, run_named_query(odd_dir, view.removeprefix("v_")))


def test_star_export_overwrites_previous_export_and_preserves_values(
    spark, odd_dir, tmp_path
):
    for as_of in (date(2026, 3, 31), REPORTING_DATE):
        bi.bi_star_export(spark, odd_dir, str(tmp_path), as_of)
    for job in (
        bi.dim_date,
        bi.dim_customer,
        bi.fact_scored,
        bi.fact_monthly,
        bi.fact_cohort,
    ):
        exported_df = read_csv(
            spark, str(tmp_path / job.__name__), job(spark, odd_dir).schema
        )
        assert_same_rows(records(exported_df), run_named_query(odd_dir, job.__name__))


def test_work_root_is_under_checkpoint_dir(spark):
    root = workspace.work_root(spark)
    checkpoint_dir = spark.conf.get(
        workspace.CHECKPOINT_DIR_KEY, spark.sparkContext.getCheckpointDir()
    )
    assert Path(root).is_relative_to(checkpoint_dir)


def test_work_root_raises_on_cluster_without_checkpoint_dir():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.work_root(SimpleNamespace(sparkContext=cluster_context, conf={}))
