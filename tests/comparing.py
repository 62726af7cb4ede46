"""Helpers for running reference SQL queries and comparing results regardless of row order."""

import math
import re
from collections import Counter
from collections.abc import Callable, Iterable, Mapping
from decimal import Decimal
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from keepbook import plain_sql

# Simulate large-table query plans by disabling auto-broadcast joins and partition coalescing.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def records(df: DataFrame) -> list[dict]:
    """Collect a small DataFrame as a list of dicts."""
    return [row.asDict(recursive=True) for row in df.collect()]


def collect_by_key(df: DataFrame, *key: str) -> dict:
    """Collect a small DataFrame into a dict indexed by ``key``, which must be unique."""
    rows = records(df)
    rows_by_key = {
        row[key[0]] if len(key) == 1 else tuple(row[k] for k in key): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{key} is not unique"
    return rows_by_key


def validate_and_collect(job_name: str, df: DataFrame) -> list[dict]:
    """Collect a job's result as dicts, checking its documented schema and unique key."""
    results_doc = (Path(__file__).parents[1] / "docs" / "RESULTS.md").read_text()
    key, schema = re.search(
        rf"^\| `{job_name}` \| (.*) \| `(.*)` \|$", results_doc, re.MULTILINE
    ).groups()
    assert ", ".join(map(" ".join, df.dtypes)) == schema
    rows = records(df)
    key_columns = re.findall(r"\w+", key)
    assert len({tuple(map(row.get, key_columns)) for row in rows}) == len(
        rows
    ), f"{key} repeats"
    return rows


def run_job(job: Callable[..., DataFrame], *args) -> list[dict]:
    """Run a job and collect its result with :func:`validate_and_collect`."""
    return validate_and_collect(job.__name__, job(*args))


def physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def max_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_sizes = Counter(
        row[0] for row in df.select(spark_partition_id(), "*").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def run_duckdb_query(data_dir: str, query: str) -> list[dict]:
    """Run a DuckDB query against the source tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if (name := path.stem) in query:
                source = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{source}'")
        result = connection.execute(query)
        columns = [column[0] for column in result.description]
        return [dict(zip(columns, row)) for row in result.fetchall()]


def run_named_query(data_dir: str, name: str) -> list[dict]:
    """Run one of the library's plain SQL statements in DuckDB."""
    return run_duckdb_query(data_dir, plain_sql.statement(name))


def assert_same_rows(actual: Iterable[Mapping], expected: Iterable[Mapping]) -> None:
    """Assert equal columns and values, ignoring row order and floating-point rounding error."""
    actual, expected = (sorted(rows, key=_sort_key) for rows in (actual, expected))
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(actual, expected):
        assert list(row) == list(
            expected_row
        ), f"columns {list(row)} instead of {list(expected_row)}"
        mismatches = {
            name: expected_row[name]
            for name in row
            if not _same(row[name], expected_row[name])
        }
        assert not mismatches, f"expected {mismatches} in {row}"


def _same(left, right) -> bool:
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_same, left, right))
    if isinstance(left, dict) and isinstance(right, dict):
        return list(left) == list(right) and all(
            map(_same, left.values(), right.values())
        )
    if isinstance(left, float) and right is not None:
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def _sort_key(row: Mapping) -> list:
    return [
        (
            (1, round(float(value), 6))
            if isinstance(value, int | float | Decimal)
            else (0, str(value))
        )
        for value in row.values()
    ]
