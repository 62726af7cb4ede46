"""Streaming aggregation of late and failed invoice payments."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    lit,
    pmod,
)

from keepbook.operators.book import with_customer
from keepbook.operators.changes import add_up
from keepbook.operators.features import BILLING_LOOKBACK_DAYS, select_invoice_facts
from keepbook.settings import REPORTING_DATE
from keepbook.sources.ledger import Ledger
from keepbook.sources.schemas import INVOICES
from keepbook.sources.tables import SourceTables, stream_table
from keepbook.sources.workspace import materialize, resolve_output_dir
from keepbook.streaming.batches import deduplicate_across_batches
from keepbook.streaming.runner import run_available_now

WINDOW_SLIDE_DAYS = 30
COUNT_COLUMNS = ["invoices", "late_invoices", "failed_invoices"]
WINDOW_COUNTS_DDL = (
    "segment string, window_end date, invoices bigint, late_invoices bigint, "
    "failed_invoices bigint"
)


def stream_rolling_late_payments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = REPORTING_DATE,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track late and failed payments per segment over 180-day windows that slide by 30 days.

    Window ends are aligned to ``as_of``, so it must not change for a given ``output_dir``.
    """
    store = Ledger(spark, resolve_output_dir(spark, output_dir, "late-payments"))
    customers = SourceTables(spark, data_dir)["customers"]
    table = "rolling_late_payments"
    key = ["segment", "window_end"]

    def update_counts(batch_df: DataFrame, _batch_id: int) -> None:
        invoices = deduplicate_across_batches(
            batch_df, INVOICES.key, store, "counted_invoices"
        )
        store.merge(
            table,
            materialize(count_invoices_by_window(invoices, customers, as_of)),
            key,
            add_up,
        )

    stream = select_invoice_facts(
        stream_table(spark, data_dir, INVOICES, files_per_batch)
    )
    run_available_now(stream, store, table, update_counts)
    rate = (col("late_invoices") / col("invoices")).alias("late_payment_rate")
    return store.read(table, WINDOW_COUNTS_DDL).select(*key, *COUNT_COLUMNS, rate)


def count_invoices_by_window(
    invoices: DataFrame, customers: DataFrame, anchor: date
) -> DataFrame:
    """Count deduplicated invoices per segment and sliding window.

    Invoices are pre-aggregated by customer and 30-day bucket before the customer join, so
    high-volume customers do not skew the join and only counts are exploded across windows.
    """
    days_to_bucket_end = pmod(
        datediff(lit(anchor), "invoice_date"), lit(WINDOW_SLIDE_DAYS)
    )
    bucket_counts = invoices.groupBy(
        "customer_id", date_add("invoice_date", days_to_bucket_end).alias("step_end")
    ).agg(
        count("*").alias("invoices"),
        count_if(col("days_late") > 0).alias("late_invoices"),
        count_if("has_failed").alias("failed_invoices"),
    )
    return (
        with_customer(bucket_counts, customers, "segment")
        .withColumn(
            "later",
            explode(lit(list(range(0, BILLING_LOOKBACK_DAYS, WINDOW_SLIDE_DAYS)))),
        )
        .groupBy("segment", date_add("step_end", "later").alias("window_end"))
        .agg(*[F.sum(name).alias(name) for name in COUNT_COLUMNS])
    )
