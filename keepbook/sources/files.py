"""File utilities built on the Hadoop FileSystem API, so they work on any storage Spark supports."""

import json
import zlib
from typing import Any

from pyspark.sql import SparkSession


def join(folder: str, *parts: str) -> str:
    """Join path components onto ``folder``, which may be a path or a URI."""
    return "/".join([str(folder).rstrip("/"), *parts])


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def sql_source(spark: SparkSession, path: str) -> str:
    """Return the Spark SQL table reference for a Parquet file or directory."""
    return "parquet.`" + qualify_path(spark, path).replace("`", "``") + "`"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_entry_names(spark: SparkSession, folder: str) -> set[str]:
    """Return the names of a directory's entries, or an empty set if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return set()
    return {entry.getPath().getName() for entry in fs.listStatus(hadoop_path)}


def compute_listing_checksum(spark: SparkSession, folder: str) -> int:
    """Checksum a directory listing to detect rewrites, as each Spark write uses new file names."""
    return zlib.crc32(repr(sorted(list_entry_names(spark, folder))).encode())


def get_size_and_mtime(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the total size in bytes and the modification time of a file or directory."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    size = fs.getContentSummary(hadoop_path).getLength()
    return size, fs.getFileStatus(hadoop_path).getModificationTime()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, overwriting it if it exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file, raising ``FileExistsError`` if the target exists or the rename fails."""
    fs, target = resolve_hadoop_path(spark, new_path)
    if fs.exists(target) or not fs.rename(resolve_hadoop_path(spark, path)[1], target):
        raise FileExistsError(
            f"Could not publish {new_path}; is another job writing there?"
        )


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a small JSON document, serializing dates and decimals as strings."""
    write_bytes(spark, path, json.dumps(document, indent=2, default=str).encode())


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a document written by :func:`write_json`."""
    return json.loads(read_bytes(spark, path))
