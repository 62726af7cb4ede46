"""Exactly-once upserts into a partitioned Parquet table, with recovery from interrupted jobs."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from keepbook.sources import files
from keepbook.sources.ledger import MergeFunction
from keepbook.sources.progress import Progress
from keepbook.sources.stored import StoredTable


@dataclass(frozen=True, kw_only=True)
class UpsertTable(StoredTable):
    """A table with one row per ``key``, partitioned by a column derived from the key."""

    key: Sequence[str]
    combine: MergeFunction

    def fill_once(self, df: DataFrame, step: str = "initial-load") -> None:
        """Write ``df`` as the initial load, unless a previous run already completed it."""
        if not self._progress.has_begun():
            self.replace(self._by_range(df))
            self._progress.mark_done(step)

    def merge(self, changes_df: DataFrame, step: str | None = None) -> None:
        """Merge changes by rewriting the affected partitions. A named ``step`` is applied once.

        ``changes_df`` must have the table's columns and one row per key. It is evaluated several
        times, so materialize it first. Merged rows are staged in a write-ahead journal: if the job
        fails while Spark is committing partitions, the next merge replays it to repair the table.
        """
        step = step or uuid.uuid4().hex
        self.fill_once(changes_df, step)
        for pending_journal in files.list_entry_names(self.spark, self._journals):
            self._apply_journal(pending_journal, changes_df.schema)
        if self._progress.is_done(step):
            return
        affected_partitions = [
            row[0] for row in changes_df.select(self.partition_by).distinct().collect()
        ]
        existing_df = self.read(changes_df.schema).filter(
            col(self.partition_by).isin(affected_partitions)
        )
        merged_df = self.combine(
            self._by_range(existing_df.unionByName(changes_df)), self._full_key
        )
        journal = f"{step}@{uuid.uuid4().hex}"
        path = files.join(self._journals, journal)
        merged_df.write.parquet(path)
        files.write_json(
            self.spark,
            files.join(path, "_complete.json"),
            {"partitions": affected_partitions},
        )
        self._apply_journal(journal, changes_df.schema)
        fs, hadoop_path = files.resolve_hadoop_path(self.spark, path)
        fs.delete(hadoop_path, True)

    def _apply_journal(self, journal: str, schema: StructType) -> None:
        step = journal.rpartition("@")[0]
        path = files.join(self._journals, journal)
        is_complete = files.exists(self.spark, files.join(path, "_complete.json"))
        if is_complete and not self._progress.is_done(step):
            self.write_partitions(self.spark.read.schema(schema).parquet(path))
            self._progress.mark_done(step)

    def _by_range(self, df: DataFrame) -> DataFrame:
        """Range-partition by the partition column and key.

        A single shuffle co-locates equal keys, splits large partitions and combines small ones.
        """
        return df.repartitionByRange(*self._full_key)

    @property
    def _full_key(self) -> list[str]:
        return list(dict.fromkeys([self.partition_by, *self.key]))

    @property
    def _journals(self) -> str:
        return files.join(self.folder, "_journal", self.name)

    @property
    def _progress(self) -> Progress:
        return Progress(self.spark, self.path, "merges")
