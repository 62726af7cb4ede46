"""Versioned Parquet tables with atomic multi-table commits and incremental writes.

Data files are immutable. A job writes new directories, then publishes a small versioned manifest
listing each table's directories. Existing readers keep a consistent snapshot, and a job that fails
before committing has no visible effect. Changed rows are written as deltas alongside the table's
base and compacted once the deltas grow too many or too large. Each table supports one writer at a
time.
"""

import re
import uuid
from collections.abc import Callable, Sequence
from copy import deepcopy
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from keepbook.operators.frames import as_schema, create_empty_df
from keepbook.operators.skew import broadcast_if_small
from keepbook.sources import files
from keepbook.sources.workspace import materialize

MAX_DELTAS = 8
MAX_DELTA_SHARE = 0.5

# Takes the union of existing and changed rows plus the key columns, and returns one row per key.
MergeFunction = Callable[[DataFrame, Sequence[str]], DataFrame]


def read_current_version(spark: SparkSession, folder: str) -> dict | None:
    """Return the latest document published in ``folder``, or ``None`` if there is none."""
    version = _latest_version_number(spark, folder)
    return files.read_json(spark, _version_path(folder, version)) if version else None


def publish_version(spark: SparkSession, folder: str, document: dict) -> None:
    """Publish ``document`` as the next version, renaming a temp file to prevent partial reads."""
    temp_path = files.join(folder, f"draft-{uuid.uuid4().hex}")
    files.write_json(spark, temp_path, document)
    files.rename(
        spark,
        temp_path,
        _version_path(folder, _latest_version_number(spark, folder) + 1),
    )


def _latest_version_number(spark: SparkSession, folder: str) -> int:
    names = files.list_entry_names(spark, folder)
    return max(
        (int(name[:10]) for name in names if re.fullmatch(r"\d{10}\.json", name)),
        default=0,
    )


def _version_path(folder: str, version: int) -> str:
    return files.join(folder, f"{version:010d}.json")


class Ledger:
    """A snapshot of a directory's tables taken at open time, plus this instance's own changes.

    Changes become visible to other readers on :meth:`commit`, together with ``notes``, which jobs
    can use to store progress metadata.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self._versions = files.join(folder, "_ledger")
        self._committed = self._published()
        self._tables: dict[str, dict] = deepcopy(self._committed["tables"])
        self.notes: dict[str, Any] = deepcopy(self._committed["notes"])

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def folders(self, name: str) -> list[str]:
        """Return a table's data directories: the base, then the deltas from oldest to newest."""
        return [
            files.join(self.folder, layer["path"])
            for layer in self._tables[name]["layers"]
        ]

    def read(self, name: str, schema: StructType | str) -> DataFrame:
        """Read a table using ``schema``, which must include the key columns.

        Returns an empty DataFrame if the table does not exist.
        """
        schema = as_schema(schema)
        if name not in self:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema)
        key = self._tables[name]["key"]
        base_path, *delta_paths = self.folders(name)
        if not (delta_paths and key):
            return reader.parquet(base_path, *delta_paths)
        return self.with_deltas(name, reader.parquet(base_path))

    def with_deltas(self, name: str, base: DataFrame) -> DataFrame:
        """Apply a table's deltas to ``base``, keeping the latest rows per key (merge-on-read)."""
        key = self._tables[name]["key"]
        delta_paths = self.folders(name)[1:]
        if not delta_paths:
            return base
        changed_keys_df = (
            self.spark.read.schema(base.schema).parquet(*delta_paths).select(*key)
        )
        unchanged_df = _null_safe_join(
            base,
            broadcast_if_small(changed_keys_df, self._delta_rows(name)),
            "left_anti",
        )
        return unchanged_df.unionByName(self._newest(name, base.schema))

    def statement(self, name: str, columns: Sequence[str]) -> str:
        """Build the Spark SQL equivalent of :meth:`read`, for use in a catalog view."""
        select_list = ", ".join(columns)
        key = self._tables[name]["key"]
        base, *deltas = (
            files.sql_source(self.spark, path) for path in self.folders(name)
        )
        if not (deltas and key):
            return " UNION ALL ".join(
                f"SELECT {select_list} FROM {layer}" for layer in (base, *deltas)
            )
        changes_sql = " UNION ALL ".join(
            f"SELECT {select_list}, _layer FROM {delta}" for delta in deltas
        )
        return f"""
            WITH changes AS ({changes_sql})
            SELECT {select_list} FROM {base} AS base LEFT ANTI JOIN changes
            ON {" AND ".join(f"base.{column} <=> changes.{column}" for column in key)}
            UNION ALL
            SELECT {select_list}
            FROM (SELECT *, max(_layer) OVER (PARTITION BY {", ".join(key)}) AS _last FROM changes)
            WHERE _layer = _last
        """

    def matching(
        self, name: str, schema: StructType | str, keys_df: DataFrame
    ) -> DataFrame:
        """Return the rows that match a key in ``keys_df``, which is evaluated twice."""
        return _filter_by_keys(self.read(name, schema), keys_df)

    def replace(self, name: str, rows: DataFrame) -> None:
        """Replace the table's contents with ``rows``."""
        self._tables[name] = {"key": [], "layers": [self._write(name, rows)]}

    def adopt(self, name: str, path: str, rows: int) -> None:
        """Point the table at an existing Parquet directory, given relative to the store's root."""
        self._tables[name] = {"key": [], "layers": [{"path": path, "rows": rows}]}

    def forget(self, name: str) -> None:
        """Remove a table from the manifest without deleting its data files."""
        self._tables.pop(name, None)

    def upsert(self, name: str, rows: DataFrame, key: Sequence[str]) -> None:
        """Upsert ``rows``, replacing all existing rows with the same ``key``."""
        if name not in self:
            return self.replace(name, rows)
        base, *deltas = self._tables[name]["layers"]
        delta = self._write(name, rows.withColumn("_layer", lit(len(deltas) + 1)))
        if delta["rows"] == 0:
            return
        self._tables[name] = {"key": list(key), "layers": [base, *deltas, delta]}
        if self._delta_rows(name) > MAX_DELTA_SHARE * base["rows"]:
            self.replace(name, self.read(name, rows.schema).hint("rebalance"))
        elif len(deltas) >= MAX_DELTAS:
            compacted_df = self._newest(name, rows.schema).withColumn("_layer", lit(1))
            self._tables[name]["layers"] = [base, self._write(name, compacted_df)]

    def merge(
        self,
        name: str,
        changes_df: DataFrame,
        key: Sequence[str],
        combine: MergeFunction,
    ) -> None:
        """Combine ``changes_df`` with the existing rows for its keys and upsert the result.

        ``changes_df`` must be materialized and have one row per key.
        """
        if name in self:
            existing_df = self.matching(
                name, changes_df.schema, changes_df.select(*key)
            )
            changes_df = combine(existing_df.unionByName(changes_df), key)
        self.upsert(name, changes_df, key)

    def append(self, name: str, rows: DataFrame, sort_cols: Sequence[str]) -> None:
        """Add rows to an append-only table.

        The newest layers are compacted with the preceding layer, sorted by ``sort_cols``, as long
        as they total at least half its row count. This keeps both the number of layers and the
        write amplification logarithmic.
        """
        layers = self._tables.setdefault(name, {"key": [], "layers": []})["layers"]
        recent_layers = [self._write(name, rows.sortWithinPartitions(*sort_cols))]
        while (
            layers
            and 2 * sum(layer["rows"] for layer in recent_layers) >= layers[-1]["rows"]
        ):
            recent_layers.append(layers.pop())
        if len(recent_layers) > 1:
            paths = [files.join(self.folder, layer["path"]) for layer in recent_layers]
            combined_df = self.spark.read.schema(rows.schema).parquet(*paths)
            recent_layers = [self._write(name, combined_df.orderBy(*sort_cols))]
        layers += recent_layers

    def commit(self) -> None:
        """Commit pending changes atomically; fail if another job changed the same table or note."""
        latest = self._published()
        staged = {"tables": self._tables, "notes": self.notes}
        for section, after in staged.items():
            before, published = self._committed[section], latest[section]
            changed = {
                name
                for name in (*before, *after)
                if after.get(name) != before.get(name)
            }
            if conflicts := sorted(
                name for name in changed if published.get(name) != before.get(name)
            ):
                raise RuntimeError(
                    f"Another job has changed {', '.join(conflicts)} in {self.folder}."
                )
            latest[section] = {
                name: entry for name, entry in published.items() if name not in changed
            }
            latest[section] |= {
                name: entry for name, entry in after.items() if name in changed
            }
        publish_version(self.spark, self._versions, latest)
        self._committed = deepcopy(staged)

    def _published(self) -> dict:
        return read_current_version(self.spark, self._versions) or {
            "tables": {},
            "notes": {},
        }

    def _write(self, name: str, rows: DataFrame) -> dict:
        path = f"{name}/{uuid.uuid4().hex[:12]}"
        rows.write.parquet(files.join(self.folder, path))
        written_df = self.spark.read.schema(rows.schema).parquet(
            files.join(self.folder, path)
        )
        return {"path": path, "rows": written_df.count()}

    def _delta_rows(self, name: str) -> int:
        return sum(layer["rows"] for layer in self._tables[name]["layers"][1:])

    def _newest(self, name: str, schema: StructType) -> DataFrame:
        """Return each key's rows from the latest delta that contains the key."""
        delta_paths = self.folders(name)[1:]
        delta_schema = StructType(schema.fields + as_schema("_layer int").fields)
        df = self.spark.read.schema(delta_schema).parquet(*delta_paths)
        if len(delta_paths) > 1:
            latest_layer = F.max("_layer").over(
                Window.partitionBy(*self._tables[name]["key"])
            )
            df = df.withColumn("_last", latest_layer).filter(
                col("_layer") == col("_last")
            )
        return df.select(*schema.names)


class TableSubset:
    """A subset of a table for repeated merges that only affect the keys in ``keys_df``.

    The base is immutable, so it is filtered by key and aggregated once, and rescanned only when
    compaction creates a new base. Merged rows are read back from the written files. ``keys_df``
    must be materialized, and ``totals`` must be exact, non-null counts or sums.
    """

    def __init__(
        self,
        store: Ledger,
        name: str,
        schema: StructType,
        keys_df: DataFrame,
        totals: Sequence[Column],
    ):
        self._ledger = store
        self._name = name
        self._schema = schema
        self._keys, self._totals = keys_df, totals
        self._search_base()

    def merge(self, changes_df: DataFrame, combine: MergeFunction) -> None:
        """Merge as in :meth:`Ledger.merge`; all changed keys must be in the subset."""
        key = self._keys.columns
        existing_df = _filter_by_keys(self._rows(), changes_df.select(*key))
        self._ledger.upsert(
            self._name, combine(existing_df.unionByName(changes_df), key), key
        )

    def measure(self, *subset_aggs: Column) -> list:
        """Return the current full-table totals, followed by ``subset_aggs`` over the subset."""
        subset_metrics = self._rows().agg(*self._totals, *subset_aggs).first()
        totals = [
            subtotal + remainder
            for subtotal, remainder in zip(subset_metrics, self._outside)
        ]
        return [*totals, *subset_metrics[len(totals) :]]

    def _rows(self) -> DataFrame:
        if self._base != self._ledger.folders(self._name)[0]:
            self._search_base()
        return self._ledger.with_deltas(self._name, self._found)

    def _search_base(self) -> None:
        self._base = self._ledger.folders(self._name)[0]
        base_df = self._ledger.spark.read.schema(self._schema).parquet(self._base)
        self._found = materialize(
            _filter_by_keys(base_df, self._keys).hint("rebalance")
        )
        table_totals, subset_totals = (
            df.agg(*self._totals).first()
            for df in (self._ledger.read(self._name, self._schema), self._rows())
        )
        self._outside = [
            total - subtotal for total, subtotal in zip(table_totals, subset_totals)
        ]


def _filter_by_keys(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    return _null_safe_join(
        rows, broadcast_if_small(keys_df, keys_df.count()), "left_semi"
    )


def _null_safe_join(rows: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    """Perform a null-safe semi or anti join on all columns of ``keys_df``."""
    renamed_df = keys_df.toDF(*[f"_key_{name}" for name in keys_df.columns])
    join_conditions = [
        col(name).eqNullSafe(col(f"_key_{name}")) for name in keys_df.columns
    ]
    return rows.join(renamed_df, join_conditions, how)
