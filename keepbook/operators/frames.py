"""General-purpose DataFrame utilities."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All inputs must have the same columns."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def deduplicate_by_key(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Deduplicate on ``key_columns``, assuming rows with the same key are identical.

    Partial aggregation removes duplicates before the shuffle. Unlike ``distinct``, this lets Spark
    prune unused columns from the scan; ``distinct`` is faster when string columns are used.
    """
    agg_exprs = [
        F.max(name).alias(name) for name in df.columns if name not in key_columns
    ]
    return df.groupBy(*key_columns).agg(*agg_exprs).select(*df.columns)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a DataFrame from a few rows, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def as_schema(schema: StructType | str) -> StructType:
    """Return the schema as a ``StructType``, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in as_schema(schema)
    ]
    return spark.range(0).select(*null_columns)


def compute_group_checksums(df: DataFrame, group_by: Column | str) -> dict:
    """Collect a checksum of the rows in each group. ``group_by`` must have low cardinality."""
    # The hash function skips nulls, so include a null indicator for each column.
    hash_inputs = [expr for name in df.columns for expr in (isnull(name), col(name))]
    hash_sum = F.sum(xxhash64(*hash_inputs).cast("decimal(20,0)"))
    return {
        key: int(checksum)
        for key, checksum in df.groupBy(group_by).agg(hash_sum).collect()
    }


def unpivot_features(
    df: DataFrame, features: Sequence[str], dtype: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot feature columns into ``feature`` and ``value`` rows, casting values to ``dtype``."""
    cast_df = df.select(*keep, *[col(name).cast(dtype) for name in features])
    return cast_df.unpivot(list(keep), list(features), "feature", "value")
