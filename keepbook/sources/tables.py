"""Batch and streaming readers that apply each source table's declared schema."""

import hashlib
import re
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from keepbook.sources import files
from keepbook.sources.ledger import Ledger
from keepbook.sources.schemas import TABLE_SPECS, TableSpec

Catalog = Mapping[str, DataFrame]


def table_path(data_dir: str, name: str) -> str:
    """Return a source table's path, which may be a single Parquet file or a directory."""
    return files.join(data_dir, f"{name}.parquet")


class SourceTables(dict):
    """Lazily loaded source tables of a data directory, keyed by name.

    In a warehouse, tables include the deliveries merged before this object was created.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        super().__init__()
        self.spark = spark
        self._data_dir = data_dir
        self._ledger = Ledger(spark, data_dir)

    def __missing__(self, name: str) -> DataFrame:
        if name in self._ledger:
            self[name] = self._ledger.read(name, TABLE_SPECS[name].ddl)
        else:
            self[name] = self.spark.read.schema(TABLE_SPECS[name].ddl).parquet(
                *self.folders(name)
            )
        return self[name]

    def holds(self, name: str) -> bool:
        """Return whether the table exists in the data directory."""
        return files.exists(self.spark, self.folders(name)[0])

    def folders(self, name: str) -> list[str]:
        """Return the paths that contain the table's data."""
        is_versioned = name in self._ledger
        return (
            self._ledger.folders(name)
            if is_versioned
            else [table_path(self._data_dir, name)]
        )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    spec: TableSpec,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a source table as a Parquet file stream."""
    reader = spark.readStream.schema(spec.ddl)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source only accepts a single file through a glob; this one also matches a directory.
    escaped_dir = re.sub(r"([\\*?\[\]{}])", r"\\\1", str(data_dir))
    return reader.parquet(table_path(escaped_dir, "{" + spec.name + "}"))


def compute_fingerprint(
    spark: SparkSession,
    data_dir: str,
    specs: Iterable[TableSpec],
    settings: object = None,
) -> str:
    """Return a short hash that changes with ``settings`` and on any table rewrite or append."""
    tables = SourceTables(spark, data_dir)
    paths = [path for spec in specs for path in tables.folders(spec.name)]
    versions = [(path, files.get_size_and_mtime(spark, path)) for path in paths]
    return hashlib.sha256(repr((versions, settings)).encode()).hexdigest()[:16]
