"""Streaming job that prices discount requests."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from keepbook.operators import quotes
from keepbook.operators.changes import add_up
from keepbook.plans.books import load_scored_accounts
from keepbook.settings import REPORTING_DATE
from keepbook.sources.ledger import Ledger
from keepbook.sources.schemas import OFFER_REQUESTS
from keepbook.sources.stored import StoredTable
from keepbook.sources.tables import SourceTables, stream_table
from keepbook.sources.workspace import materialize, resolve_output_dir
from keepbook.streaming.batches import (
    BATCH_COLUMN,
    deduplicate_across_batches,
    write_batch,
)
from keepbook.streaming.runner import run_available_now

HOURLY_TOTALS_DDL = (
    "hour_start timestamp, outcome string, requests bigint, worthwhile bigint, "
    "worthwhile_benefit bigint"
)


def stream_offer_quotes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = REPORTING_DATE,
    files_per_batch: int | None = None,
    scored_source: str | None = None,
) -> DataFrame:
    """Price each discount request once and track hourly totals of requests and profitable offers.

    Each micro-batch writes its own partition of ``answered_requests``, ``rejected_requests`` and
    ``hourly_quotes``, so replaying a batch after a failure is idempotent.
    """
    output_dir = resolve_output_dir(spark, output_dir, "quote-stream")
    store = Ledger(spark, output_dir)
    scored_df = load_scored_accounts(
        SourceTables(spark, data_dir), as_of, scored_source, quotes.ACCOUNT_COLUMNS
    )
    accounts = materialize(scored_df) if files_per_batch else scored_df

    def price_requests(batch_df: DataFrame, batch_id: int) -> None:
        requests = deduplicate_across_batches(
            batch_df, OFFER_REQUESTS.key, store, "received_requests"
        )
        validated_df = quotes.validate_requests(requests, accounts)
        answered_df = write_batch(
            quotes.answers(validated_df), output_dir, "answered_requests", batch_id
        )
        rejected_df = write_batch(
            quotes.refusals(validated_df), output_dir, "rejected_requests", batch_id
        )
        outcomes_df = answered_df.unionByName(rejected_df, allowMissingColumns=True)
        write_batch(
            quotes.aggregate_hourly_totals(outcomes_df),
            output_dir,
            "hourly_quotes",
            batch_id,
        )

    stream = stream_table(spark, data_dir, OFFER_REQUESTS, files_per_batch)
    run_available_now(stream, store, "offer_quotes", price_requests)
    batch_totals = StoredTable(
        spark, output_dir, "hourly_quotes", BATCH_COLUMN
    ).read_or_empty(HOURLY_TOTALS_DDL)
    return add_up(batch_totals, ["hour_start", "outcome"])
