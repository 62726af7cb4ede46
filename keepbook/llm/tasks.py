"""Helpers for Python tasks: ship this package to executors and split input into bounded batches."""

import io
import zipfile
from collections.abc import Iterable, Iterator
from importlib import resources

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from keepbook.llm.arrays import slices
from keepbook.operators.frames import as_schema
from keepbook.sources import files
from keepbook.sources.workspace import work_root

_PACKAGE = "keepbook"

# Per-row overhead added to the text size, so that batches of empty texts are bounded too.
_ROW_BYTES = 256


def ship_package(spark: SparkSession) -> None:
    """Distribute the package as a zip file so executors can import it without installing it."""
    archive_name = f"{_PACKAGE}-code.zip"
    if any(path.endswith(archive_name) for path in spark.sparkContext.listFiles):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, source in _iter_module_sources(resources.files(_PACKAGE), _PACKAGE):
            archive.writestr(name, source)
    path = files.join(work_root(spark), archive_name)
    files.write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(files.qualify_path(spark, path))


def _iter_module_sources(directory, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_module_sources(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


def blocks(
    batches: Iterable[pa.RecordBatch], target_bytes: int, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries so each holds about ``target_bytes`` of ``column`` data."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
        for chunk in slices(sizes + _ROW_BYTES, target_bytes):
            yield batch[chunk]


def with_columns(rows: pa.RecordBatch | pa.Table, **columns: pa.Array):
    """Return ``rows`` with the given columns replaced or appended."""
    return type(rows).from_pydict(
        {**dict(zip(rows.column_names, rows.columns)), **columns}
    )


def arrow_schema(spark: SparkSession, schema: StructType | str) -> pa.Schema:
    """Return the Arrow schema Spark expects from a grouped UDF.

    Its timestamp types differ from those Spark passes in.
    """
    use_large_types = (
        spark.conf.get("spark.sql.execution.arrow.useLargeVarTypes") == "true"
    )
    return to_arrow_schema(as_schema(schema), prefers_large_types=use_large_types)
