"""Validate incoming change records, cast them to the target schema and merge them with stored rows."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    desc,
    get,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from keepbook.functions.csv_text import parse_field, split_fields
from keepbook.functions.lookups import any_of, first_matching_case
from keepbook.functions.numbers import zero_if_null
from keepbook.functions.risk import MONEY_SUM_TYPE
from keepbook.operators import quality
from keepbook.operators.skew import flag_matching_keys
from keepbook.sources.schemas import CHANGE_TARGETS, SUBSCRIPTIONS, TableSpec
from keepbook.sources.tables import Catalog
from keepbook.sources.workspace import materialize

# Each merged row is versioned by its source record, and the latest version wins. Initial load rows
# have a null version. This makes merges idempotent and independent of arrival order.
VERSION_SCHEMA = {"source_delivered_on": "date", "source_record_id": "bigint"}


def validate_records(
    records: DataFrame, tables: Catalog, specs: Sequence[TableSpec] = CHANGE_TARGETS
) -> DataFrame:
    """Add each record's parsed ``fields`` and its ``verdict``: 'ok' or the first failed check.

    The text is parsed once and materialized, so the result is cheap to reuse.
    """
    record_verdict = coalesce(
        _by_target_table(specs, _record_verdict), lit("unknown_table")
    )
    split_df = records.withColumn("fields", split_fields(col("record_text")))
    parsed_df = flagged_df = materialize(split_df.withColumn("verdict", record_verdict))
    foreign_keys = {
        column: target for spec in specs for column, target in spec.references.items()
    }
    for column, target in foreign_keys.items():
        child_specs = [spec for spec in specs if column in spec.references]
        fk_value = _by_target_table(
            child_specs, partial(_validated_field, column=column)
        ).alias(column)
        orphans = quality.dangling_references(
            parsed_df.select(fk_value), column, tables[target]
        )
        flagged_df = flag_matching_keys(
            flagged_df.select("*", fk_value), orphans.select(column), f"_no_{column}"
        )
    is_orphan = any_of(col(f"_no_{column}") for column in foreign_keys)
    verdict = when(is_orphan, "unknown_reference").otherwise(col("verdict"))
    return flagged_df.select(*records.columns, "fields", verdict.alias("verdict"))


def validate_table_records(
    spec: TableSpec, records: DataFrame, tables: Catalog
) -> DataFrame:
    """Validate only the records that target the given table."""
    return validate_records(
        records.filter(col("target_table") == spec.name), tables, [spec]
    )


def accepted_rows(validated_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the valid records for one table as typed rows with version columns."""
    accepted_df = validated_df.filter(
        (col("target_table") == spec.name) & (col("verdict") == "ok")
    )
    return accepted_df.select(
        *[
            _validated_field(spec, column).alias(column)
            for column in spec.as_delivered().columns
        ],
        col("delivered_on").alias("source_delivered_on"),
        col("record_id").alias("source_record_id"),
    )


def rejected_records(validated_df: DataFrame) -> DataFrame:
    """Return the raw records that failed validation, with their verdict."""
    return validated_df.filter(col("verdict") != "ok").drop("fields")


def with_initial_version(rows: DataFrame) -> DataFrame:
    """Add null version columns to initial load rows, so any change record supersedes them."""
    return rows.withColumns(
        {name: lit(None).cast(dtype) for name, dtype in VERSION_SCHEMA.items()}
    )


def latest_versions(changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the latest change per key, using partial aggregation to reduce the shuffle."""
    latest = max_by(struct(*changes.columns), struct(*VERSION_SCHEMA)).alias("winner")
    return changes.groupBy(*key).agg(latest).select("winner.*")


def keep_latest(
    rows: DataFrame, key: Sequence[str], version: Sequence[str] = tuple(VERSION_SCHEMA)
) -> DataFrame:
    """Deduplicate stored and changed rows by key, keeping the latest ``version``."""
    latest_first = Window.partitionBy(*key).orderBy(*map(desc, version))
    ranked_df = rows.withColumn("_place", row_number().over(latest_first))
    return ranked_df.filter(col("_place") == 1).drop("_place")


def add_up(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Sum all non-key columns per key, preserving their data types."""
    sums = [
        F.sum(name).cast(dtype).alias(name)
        for name, dtype in rows.dtypes
        if name not in key
    ]
    return rows.groupBy(*key).agg(*sums)


def subscription_versions(candidates: DataFrame) -> DataFrame:
    """Build SCD Type 2 subscription history from initial load rows and changes.

    Expects at most one change per subscription per day. A change that matches the current terms
    does not create a new version.
    """
    terms = struct(*SUBSCRIPTIONS.columns).alias("terms")
    delivered_on = col("source_delivered_on")
    valid_from = coalesce(delivered_on, "start_date").alias("valid_from")
    version_window = Window.partitionBy("subscription_id").orderBy(
        delivered_on.asc_nulls_first()
    )
    return (
        candidates.select("subscription_id", terms, delivered_on, valid_from)
        .withColumn("earlier_terms", lag("terms").over(version_window))
        .filter(~col("terms").eqNullSafe(col("earlier_terms")))
        .select(
            "subscription_id",
            row_number().over(version_window).alias("version_no"),
            *[col("terms")[name].alias(name) for name in SUBSCRIPTIONS.columns[1:]],
            "valid_from",
            lead("valid_from").over(version_window).alias("valid_to"),
        )
    )


def revenue_movements(subscriptions: DataFrame, changes: DataFrame) -> DataFrame:
    """Aggregate MRR and seat changes by movement type, given one change per subscription.

    Only active subscriptions generate revenue. Those with no stored row have no prior revenue.
    """

    def select_active_terms(rows: DataFrame, alias: str) -> DataFrame:
        terms = struct("mrr", col("seats_licensed").cast("bigint").alias("seats"))
        is_active = col("status") == "Active"
        return rows.select("subscription_id", when(is_active, terms).alias(alias))

    before, after = col("before"), col("after")
    movement_conditions = {
        "new": col("is_stored").isNull() & after.isNotNull(),
        "reactivation": before.isNull() & after.isNotNull(),
        "churn": before.isNotNull() & after.isNull(),
        "expansion": after.mrr > before.mrr,
        "contraction": after.mrr < before.mrr,
    }
    mrr_change, seat_change = (
        F.sum(zero_if_null(after[name]) - zero_if_null(before[name]))
        for name in ("mrr", "seats")
    )
    existing_df = select_active_terms(subscriptions, "before").withColumn(
        "is_stored", lit(True)
    )
    return (
        select_active_terms(changes, "after")
        .join(existing_df, "subscription_id", "left")
        .groupBy(
            first_matching_case(movement_conditions, "unchanged").alias("movement")
        )
        .agg(
            count("*").alias("subscriptions"),
            mrr_change.cast(MONEY_SUM_TYPE).alias("mrr_change"),
            seat_change.alias("seat_change"),
        )
    )


def _by_target_table(
    specs: Sequence[TableSpec], build_expr: Callable[[TableSpec], Column]
) -> Column:
    """Evaluate ``build_expr`` for each record's target table; null if it is not in ``specs``."""
    return coalesce(
        *[when(col("target_table") == spec.name, build_expr(spec)) for spec in specs]
    )


def _record_verdict(spec: TableSpec) -> Column:
    """Return the first failed row-level check, or 'ok'. Foreign keys are not checked here."""
    source_spec = spec.as_delivered()
    raw_values = {name: get("fields", i) for i, name in enumerate(source_spec.columns)}
    values = {
        field.name: parse_field(raw_values[field.name], field.type)
        for field in source_spec.fields
    }
    non_string_cols = [
        field.name for field in source_spec.fields if field.type != "string"
    ]
    error_conditions = {
        "header": col("record_text") == ",".join(source_spec.columns),
        "malformed": ~array_size("fields").eqNullSafe(len(source_spec.fields)),
        "bad_type": any_of(
            raw_values[name].isNotNull() & values[name].isNull()
            for name in non_string_cols
        ),
        "missing_value": quality.lacks_value(source_spec, raw_values.get),
        "not_allowed": any_of(
            quality.disallowed_values(source_spec, values.get).values()
        ),
    }
    return first_matching_case(error_conditions, "ok")


def _validated_field(spec: TableSpec, column: str) -> Column:
    """Return one field cast to its declared type, or null if the record failed validation."""
    index = spec.columns.index(column)
    return when(
        col("verdict") == "ok", get("fields", index).try_cast(spec.fields[index].type)
    )
