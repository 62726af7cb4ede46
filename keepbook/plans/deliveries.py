"""Incrementally merge delivered change records into persisted tables.

The first run initializes each table from its source table. Later runs with the same ``output_dir``
merge into it. Merges are idempotent and independent of delivery order.
"""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit, when

from keepbook.functions.lookups import first_matching_case
from keepbook.functions.numbers import zero_if_null
from keepbook.operators import changes
from keepbook.operators.changes import keep_latest
from keepbook.operators.frames import create_small_df
from keepbook.plans.warehouse import DELIVERY_LOG, RECONCILIATION, load_tables
from keepbook.session import run_concurrently
from keepbook.sources import files
from keepbook.sources.ledger import TableSubset, Ledger
from keepbook.sources.merging import UpsertTable
from keepbook.sources.schemas import (
    CHANGE_TARGETS,
    CUSTOMERS,
    SUBSCRIPTIONS,
    USAGE_MONTHLY,
    TableSpec,
)
from keepbook.sources.stored import StoredTable
from keepbook.sources.tables import Catalog, SourceTables
from keepbook.sources.workspace import materialize, resolve_output_dir

# Maps each table to the column summed for its control total.
CONTROL_COLUMNS = {
    "subscriptions": "mrr",
    "usage_monthly": "logins",
    "support_tickets": "resolution_hours",
    "invoices": "amount",
}

# Merge keys by table. The warehouse stores one subscription per customer.
WAREHOUSE_KEYS = {
    **{spec.name: spec.key for spec in CHANGE_TARGETS},
    "subscriptions": ("customer_id",),
}

RECONCILIATION_DDL = (
    "delivered_on date, table_name string, rejected bigint, superseded bigint, inserted bigint, "
    "updated bigint, row_count bigint, control_total decimal(28,2)"
)


def warehouse_delivery_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge change records into the reporting warehouse by day and return the reconciliation.

    A warehouse that has not been loaded is initialized from the tables in ``data_dir``. Each day is
    committed atomically across all tables. Rejected records go to ``quarantine/csv_records``. A day
    is reprocessed only if more records arrive for it, and an older record never overwrites a newer
    row. Foreign keys are validated against the customers and plans in ``data_dir``, or against those
    in the warehouse if the delivery contains only ``csv_records``.
    """
    tables = SourceTables(spark, data_dir)
    warehouse = Ledger(spark, resolve_output_dir(spark, output_dir, "warehouse"))
    if not warehouse.notes.get("loaded"):
        if files.qualify_path(spark, data_dir) == files.qualify_path(
            spark, warehouse.folder
        ):
            raise ValueError(
                f"{data_dir} is no loaded warehouse; name another output folder."
            )
        null_string = lit(None).cast("string")
        load_tables(
            warehouse,
            lambda spec: tables[spec.name].withColumn("unparsed", null_string),
        )

    reference_tables = (
        tables if tables.holds("customers") else SourceTables(spark, warehouse.folder)
    )
    log_df = _validate_and_log_records(
        warehouse, tables["csv_records"], reference_tables
    )
    pending_days = _get_pending_days(warehouse, log_df)
    subsets = (
        _open_table_subsets(
            warehouse, log_df.filter(col("delivered_on").isin(pending_days))
        )
        if pending_days
        else {}
    )
    for day in pending_days:
        merge_table = partial(
            _merge_day, subsets, log_df.filter(col("delivered_on") == day), day
        )
        merge_stats = run_concurrently(spark, merge_table, CHANGE_TARGETS)
        day_stats_df = create_small_df(spark, merge_stats, RECONCILIATION_DDL)
        other_days_df = _read_reconciliation(warehouse).filter(
            col("delivered_on") != day
        )
        warehouse.replace(
            RECONCILIATION, other_days_df.unionByName(day_stats_df).coalesce(1)
        )
        warehouse.commit()
    return _read_reconciliation(warehouse)


def csv_record_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate change records, write the valid ones as typed rows and quarantine the rest."""
    output_dir = resolve_output_dir(spark, output_dir, "records")
    tables = SourceTables(spark, data_dir)
    validated_df = changes.validate_records(tables["csv_records"], tables)
    outputs = {
        f"accepted/{spec.name}": changes.accepted_rows(validated_df, spec)
        for spec in CHANGE_TARGETS
    }
    outputs["quarantine/csv_records"] = changes.rejected_records(validated_df)

    def write_output(name: str) -> None:
        StoredTable(spark, output_dir, name).replace(outputs[name])

    run_concurrently(spark, write_output, outputs)
    return validated_df.select("record_id", "target_table", "verdict")


def upsert_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest change record for each customer.

    Only changed rows are written. They are visible to other jobs that read ``output_dir``.
    """
    store = Ledger(spark, resolve_output_dir(spark, output_dir, "customers"))
    tables = SourceTables(spark, data_dir)
    spec = CUSTOMERS
    if spec.name not in store:
        store.replace(spec.name, tables[spec.name])
    latest_df = materialize(_quarantine_and_deduplicate(spec, spec.key, tables, store))
    store.merge(spec.name, latest_df, spec.key, keep_latest)
    store.commit()
    return store.read(spec.name, latest_df.schema).select(
        *spec.columns, "source_record_id"
    )


def upsert_usage_monthly(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new and restated usage, rewriting only the month partitions with accepted records.

    ``change_kind`` classifies each row against the source table: 'kept', 'updated' or 'inserted'.
    """
    output_dir = resolve_output_dir(spark, output_dir, "usage")
    tables = SourceTables(spark, data_dir)
    spec = USAGE_MONTHLY
    table = UpsertTable(
        spark,
        output_dir,
        spec.name,
        "month_start",
        key=spec.key,
        combine=_merge_restatements,
    )
    initial_df = changes.with_initial_version(tables[spec.name].distinct())
    table.fill_once(initial_df.withColumn("in_source", lit(True)))
    store = Ledger(spark, output_dir)
    latest_df = _quarantine_and_deduplicate(spec, spec.key, tables, store).withColumns(
        {"loaded_on": col("source_delivered_on"), "in_source": lit(False)}
    )
    store.commit()
    table.merge(materialize(latest_df))
    change_conditions = {
        "kept": col("source_record_id").isNull(),
        "updated": col("in_source"),
    }
    change_kind = first_matching_case(change_conditions, "inserted").alias(
        "change_kind"
    )
    return table.read(latest_df.schema).select(*spec.columns, change_kind)


def subscription_history_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain SCD Type 2 subscription history, closing each version when the next one arrives.

    Each day's latest changes are retained in a change log, because a late-arriving record can turn
    a no-op change into one that restores earlier terms. Versions are rebuilt and written only for
    the subscriptions present in the delivery.
    """
    store = Ledger(spark, resolve_output_dir(spark, output_dir, "subscriptions"))
    tables = SourceTables(spark, data_dir)
    key = [*SUBSCRIPTIONS.key, "source_delivered_on"]
    latest_df = materialize(
        _quarantine_and_deduplicate(SUBSCRIPTIONS, key, tables, store)
    )
    log_table = "subscription_changes"
    history_table = "subscription_history"
    if log_table in store:
        store.merge(log_table, latest_df, key, keep_latest)
        affected_df = store.matching(
            log_table, latest_df.schema, latest_df.select(*SUBSCRIPTIONS.key)
        )
    else:
        store.replace(
            log_table,
            changes.with_initial_version(tables["subscriptions"]).unionByName(
                latest_df
            ),
        )
        affected_df = store.read(log_table, latest_df.schema)
    versions_df = changes.subscription_versions(affected_df)
    store.upsert(history_table, versions_df, SUBSCRIPTIONS.key)
    store.commit()
    return store.read(history_table, versions_df.schema)


def mrr_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MRR movements from the delivered subscription changes, including downgrades.

    Churn reports capture only full cancellations, but revenue often contracts much earlier.
    """
    tables = SourceTables(spark, data_dir)
    spec = SUBSCRIPTIONS
    validated_df = changes.validate_table_records(spec, tables["csv_records"], tables)
    latest_df = changes.latest_versions(
        changes.accepted_rows(validated_df, spec), spec.key
    )
    return changes.revenue_movements(tables[spec.name], latest_df)


def _quarantine_and_deduplicate(
    spec: TableSpec, key: Sequence[str], tables: Catalog, store: Ledger
) -> DataFrame:
    """Quarantine a table's invalid records and return the latest valid record per key."""
    validated_df = changes.validate_table_records(spec, tables["csv_records"], tables)
    store.upsert(
        f"quarantine/{spec.name}_records",
        changes.rejected_records(validated_df),
        ["record_id"],
    )
    return changes.latest_versions(changes.accepted_rows(validated_df, spec), key)


def _validate_and_log_records(
    warehouse: Ledger, records: DataFrame, tables: Catalog
) -> DataFrame:
    """Validate and log new records, then return the full delivery log."""
    existing_ids_df = warehouse.matching(
        DELIVERY_LOG, "record_id bigint", records.select("record_id")
    )
    validated_df = changes.validate_records(
        records.join(existing_ids_df, "record_id", "left_anti"), tables
    )
    if not validated_df.isEmpty():
        warehouse.append(DELIVERY_LOG, validated_df, ["delivered_on", "target_table"])
        warehouse.upsert(
            "quarantine/csv_records",
            changes.rejected_records(validated_df),
            ["record_id"],
        )
        warehouse.commit()
    return warehouse.read(DELIVERY_LOG, validated_df.schema)


def _read_reconciliation(warehouse: Ledger) -> DataFrame:
    return warehouse.read(RECONCILIATION, RECONCILIATION_DDL)


def _get_pending_days(warehouse: Ledger, log: DataFrame) -> list[date]:
    """Return the delivery dates whose logged records are not yet fully reconciled."""
    target_record_count = count_if(col("target_table").isin(list(WAREHOUSE_KEYS)))
    logged_counts = log.groupBy("delivered_on").agg(target_record_count).collect()
    reconciled_count = F.sum(
        sum(map(col, ("rejected", "superseded", "inserted", "updated")))
    )
    reconciled_df = (
        _read_reconciliation(warehouse).groupBy("delivered_on").agg(reconciled_count)
    )
    return sorted(day for day, _ in set(logged_counts) - set(reconciled_df.collect()))


def _open_table_subsets(
    warehouse: Ledger, records: DataFrame
) -> dict[str, TableSubset]:
    """Open each table filtered to the keys in ``records`` to avoid a full scan per day."""

    def open_subset(spec: TableSpec) -> tuple[str, TableSubset]:
        accepted_df = _to_stored_schema(changes.accepted_rows(records, spec), spec)
        keys_df = materialize(accepted_df.select(*WAREHOUSE_KEYS[spec.name]).distinct())
        control_total = (
            F.sum(CONTROL_COLUMNS[spec.name])
            if spec.name in CONTROL_COLUMNS
            else lit(0)
        )
        aggregates = count("*"), zero_if_null(control_total).cast("decimal(28,2)")
        return spec.name, TableSubset(
            warehouse, spec.name, accepted_df.schema, keys_df, aggregates
        )

    return dict(run_concurrently(warehouse.spark, open_subset, CHANGE_TARGETS))


def _to_stored_schema(accepted_df: DataFrame, spec: TableSpec) -> DataFrame:
    delivered_on = col("source_delivered_on")
    return accepted_df.withColumn("loaded_on", delivered_on).select(
        *spec.columns, *changes.VERSION_SCHEMA, delivered_on.alias("inserted_on")
    )


def _merge_day(
    excerpts: Mapping[str, TableSubset], records: DataFrame, day: date, spec: TableSpec
) -> tuple:
    """Merge one day's records into one table and return its reconciliation row."""
    table = excerpts[spec.name]
    key = WAREHOUSE_KEYS[spec.name]
    latest_df = changes.latest_versions(changes.accepted_rows(records, spec), key)
    latest_df = materialize(_to_stored_schema(latest_df, spec))
    table.merge(latest_df, _merge_redeliveries)

    is_valid = col("verdict") == "ok"
    table_records_df = records.filter(col("target_table") == spec.name)
    rejected, accepted = table_records_df.agg(
        count_if(~is_valid), count_if(is_valid)
    ).first()
    *totals, inserted = table.measure(count_if(col("inserted_on") == day))
    upserted = latest_df.count()
    return (
        day,
        spec.name,
        rejected,
        accepted - upserted,
        inserted,
        upserted - inserted,
        *totals,
    )


def _merge_redeliveries(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep the latest row per key with the earliest ``inserted_on`` (null for initial-load keys)."""
    key_window = Window.partitionBy(*key)
    in_initial_load = bool_or(col("inserted_on").isNull()).over(key_window)
    first_inserted_on = when(~in_initial_load, F.min("inserted_on").over(key_window))
    return keep_latest(rows.withColumn("inserted_on", first_inserted_on), key)


def _merge_restatements(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep the latest row per key, flagging whether the key existed in the source table."""
    in_source = F.max("in_source").over(Window.partitionBy(*key))
    return keep_latest(rows.withColumn("in_source", in_source), key)
