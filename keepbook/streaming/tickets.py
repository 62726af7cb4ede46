"""Streaming upserts and monthly aggregates for support tickets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from keepbook.functions.dates import month_start
from keepbook.functions.numbers import ratio
from keepbook.operators import changes
from keepbook.operators.features import select_ticket_facts
from keepbook.sources.ledger import Ledger
from keepbook.sources.schemas import CSV_RECORDS, SUPPORT_TICKETS
from keepbook.sources.tables import SourceTables, stream_table
from keepbook.sources.workspace import materialize, resolve_output_dir
from keepbook.streaming.batches import deduplicate_across_batches
from keepbook.streaming.runner import run_available_now

# Averages are stored as sums and counts so that batches can be merged incrementally.
MONTHLY_TICKETS_DDL = (
    "customer_id bigint, month_start date, tickets bigint, high_sev bigint, escalations bigint, "
    "csat_sum bigint, ratings bigint, resolution_hours decimal(18,1), resolved bigint"
)


def stream_ticket_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert a stream of change records into the ticket table.

    Each row tracks its source record, so late-arriving older records are ignored and the stream
    itself is stateless.
    """
    store = Ledger(spark, resolve_output_dir(spark, output_dir, "tickets"))
    tables = SourceTables(spark, data_dir)
    spec = SUPPORT_TICKETS
    if spec.name not in store:
        store.replace(
            spec.name, tables[spec.name].distinct().sortWithinPartitions(spec.dated_by)
        )
        store.commit()

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        validated_df = changes.validate_records(batch_df, tables, [spec])
        rejected_df = changes.rejected_records(validated_df)
        store.upsert(f"quarantine/{spec.name}_records", rejected_df, CSV_RECORDS.key)
        latest_df = changes.latest_versions(
            changes.accepted_rows(validated_df, spec), spec.key
        )
        updates_df = latest_df.withColumn("loaded_on", col("source_delivered_on"))
        store.merge(spec.name, materialize(updates_df), spec.key, changes.keep_latest)

    records = stream_table(spark, data_dir, CSV_RECORDS, files_per_batch)
    run_available_now(
        records.filter(col("target_table") == spec.name), store, spec.name, upsert_batch
    )
    return store.read(spec.name, f"{spec.ddl}, source_record_id bigint")


def stream_support_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track monthly support load per account, counting late or duplicated tickets exactly once."""
    store = Ledger(spark, resolve_output_dir(spark, output_dir, "support-load"))
    table = "support_load"
    key = ["customer_id", "month_start"]

    def update_counts(batch_df: DataFrame, _batch_id: int) -> None:
        tickets = deduplicate_across_batches(
            batch_df, SUPPORT_TICKETS.key, store, "counted_tickets"
        )
        store.merge(
            table, materialize(aggregate_monthly_tickets(tickets)), key, changes.add_up
        )

    stream = select_ticket_facts(
        stream_table(spark, data_dir, SUPPORT_TICKETS, files_per_batch)
    )
    run_available_now(stream, store, table, update_counts)
    return store.read(table, MONTHLY_TICKETS_DDL).select(
        *key,
        "tickets",
        "high_sev",
        "escalations",
        ratio("csat_sum", "ratings").alias("avg_csat"),
        ratio("resolution_hours", "resolved").alias("avg_resolution_h"),
    )


def aggregate_monthly_tickets(tickets: DataFrame) -> DataFrame:
    """Aggregate deduplicated tickets into sums and counts per account and month."""
    return tickets.groupBy(
        "customer_id", month_start("created_at").alias("month_start")
    ).agg(
        count("*").alias("tickets"),
        count_if("is_serious").alias("high_sev"),
        F.sum("is_escalated").alias("escalations"),
        F.sum("csat_score").alias("csat_sum"),
        count("csat_score").alias("ratings"),
        F.sum("resolution_hours").alias("resolution_hours"),
        count("resolution_hours").alias("resolved"),
    )
