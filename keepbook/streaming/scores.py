"""Streaming job that updates account risk state from scoring runs."""

from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_date

from keepbook.operators.score_history import (
    RECENT_RUNS_DDL,
    compute_account_states,
    recent_runs,
    to_single_run_histories,
)
from keepbook.settings import AT_RISK_THRESHOLD
from keepbook.sources.ledger import Ledger
from keepbook.sources.schemas import MODEL_SCORES
from keepbook.sources.tables import stream_table
from keepbook.sources.workspace import materialize, resolve_output_dir
from keepbook.streaming.batches import deduplicate_across_batches
from keepbook.streaming.runner import run_available_now


def stream_account_risk_state(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: Decimal = AT_RISK_THRESHOLD,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track each account's current risk and band change, and flag newly at-risk accounts.

    Each account's state retains only the runs relevant to ``threshold``, so the threshold must
    not change for a given ``output_dir``.
    """
    store = Ledger(spark, resolve_output_dir(spark, output_dir, "risk-state"))
    table, key = "account_risk_state", ["customer_id"]
    merge_histories = partial(recent_runs, threshold=threshold)
    stored_threshold = store.notes.setdefault(f"threshold of {table}", float(threshold))
    if stored_threshold != float(threshold):
        raise ValueError(
            f"{store.folder} keeps states for the threshold {stored_threshold}; use a new folder."
        )

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        keyed_df = batch_df.withColumn("run", unix_date("scored_at"))
        scores = deduplicate_across_batches(
            keyed_df, ["run", *key], store, "counted_scores"
        )
        store.merge(
            table,
            materialize(merge_histories(to_single_run_histories(scores), key)),
            key,
            merge_histories,
        )

    scores = stream_table(spark, data_dir, MODEL_SCORES, files_per_batch)
    run_available_now(scores.drop("driver_scores"), store, table, upsert_batch)
    return compute_account_states(store.read(table, RECENT_RUNS_DDL), threshold)
