"""Data leakage checks for point-in-time feature snapshots."""

from collections import ChainMap
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    datediff,
    lit,
    when,
    xxhash64,
)

from keepbook.functions.dates import explode_dates
from keepbook.operators import features
from keepbook.operators.features import FEATURES, SNAPSHOT_KEY
from keepbook.operators.frames import create_small_df, union_all, deduplicate_by_key
from keepbook.sources.schemas import TABLE_SPECS
from keepbook.sources.tables import Catalog

SnapshotBuilder = Callable[[Catalog, Sequence[date], date], DataFrame]

# Feature lookback window in days for each activity table (None: unbounded).
LOOKBACK_DAYS = {
    "usage_monthly": None,
    "support_tickets": features.SUPPORT_LOOKBACK_DAYS,
    "invoices": features.BILLING_LOOKBACK_DAYS,
}


class LeakageError(AssertionError):
    """Raised when a feature depends on rows dated after its snapshot."""


def assert_no_leakage(
    tables: Catalog,
    dates: Sequence[date],
    builder: SnapshotBuilder = features.build_snapshots,
) -> None:
    """Rebuild each snapshot from tables filtered as of its date and raise if the features differ.

    The two builds are compared by summing 64-bit row hashes, which avoids shuffling the rows.
    """
    row_hash = xxhash64("customer_id", *FEATURES).cast("decimal(20,0)")

    def compute_signed_hashes(
        catalog: Catalog, snapshot_dates: Sequence[date], sign: int
    ) -> DataFrame:
        snapshots = builder(catalog, snapshot_dates, max(snapshot_dates))
        return snapshots.select("snapshot_date", (row_hash * sign).alias("hash"))

    rebuilt_hashes = [
        compute_signed_hashes(_filter_tables_as_of(tables, day), [day], -1)
        for day in set(dates)
    ]
    checksum_diffs = (
        union_all([compute_signed_hashes(tables, dates, 1), *rebuilt_hashes])
        .groupBy("snapshot_date")
        .sum("hash")
    )
    if leaking_dates := sorted(
        str(day) for day, diff in checksum_diffs.collect() if diff != 0
    ):
        raise LeakageError(
            f"Later rows change the features of {', '.join(leaking_dates)}."
        )


def audit_source_rows(tables: Catalog, dates: Sequence[date]) -> DataFrame:
    """Count used, future-dated and late-arriving source rows per snapshot and table.

    Late-arriving rows are used by a snapshot but were loaded after its date. They are not leakage
    by event date, but a live run on that day would not have seen them.
    """
    active_accounts = features.get_active_accounts(
        tables["subscriptions"], tables["churn_events"], dates
    )
    account_audits = union_all(
        _audit_accounts(tables, name, dates) for name in LOOKBACK_DAYS
    )
    key_columns = ["snapshot_date", "source_table"]
    totals = (
        account_audits.join(active_accounts, SNAPSHOT_KEY, "left_semi")
        .groupBy(*key_columns)
        .agg(
            F.sum("rows_used").alias("rows_used"),
            F.max("max_date_used").alias("max_date_used"),
            F.sum("rows_after").alias("rows_after"),
            F.sum("rows_loaded_late").alias("rows_loaded_late"),
            count_if(col("rows_loaded_late") > 0).alias("accounts_loaded_late"),
        )
    )
    date_table_pairs = create_small_df(
        active_accounts.sparkSession,
        [(day, name) for day in sorted(set(dates)) for name in LOOKBACK_DAYS],
        "snapshot_date date, source_table string",
    )
    return date_table_pairs.join(broadcast(totals), key_columns, "left").fillna(0)


def _filter_tables_as_of(tables: Catalog, as_of: date) -> Catalog:
    filtered_tables = {
        name: tables[name].filter(col(TABLE_SPECS[name].dated_by) <= as_of)
        for name in LOOKBACK_DAYS
    }
    return ChainMap(filtered_tables, tables)


def _audit_accounts(
    tables: Catalog, table_name: str, dates: Sequence[date]
) -> DataFrame:
    spec = TABLE_SPECS[table_name]
    lookback_days = LOOKBACK_DAYS[table_name]
    age = datediff("snapshot_date", spec.dated_by)
    in_lookback = (
        age >= 0 if lookback_days is None else age.between(0, lookback_days - 1)
    )
    return (
        deduplicate_by_key(tables[table_name], spec.key)
        .withColumn("snapshot_date", explode_dates(dates))
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            lit(table_name).alias("source_table"),
            count_if(in_lookback).alias("rows_used"),
            F.max(when(in_lookback, col(spec.dated_by))).alias("max_date_used"),
            count_if(age < 0).alias("rows_after"),
            count_if(in_lookback & (col("loaded_on") > col("snapshot_date"))).alias(
                "rows_loaded_late"
            ),
        )
    )
