"""Read and write the scored table: Parquet by scoring date, CSV exports, and JDBC reads."""

from collections.abc import Mapping
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    format_string,
    from_json,
    to_json,
)

from keepbook.sources import files
from keepbook.sources.csv_files import read_csv, write_csv
from keepbook.sources.ledger import Ledger
from keepbook.sources.schemas import REASONS_TYPE, SCORED_CUSTOMERS

CSV_FOLDER = "scored_customers.csv"

# Multiplicative hash constants: a prime modulus and that prime divided by the golden ratio.
# They are small enough for any database to compute the hash with 32-bit integers.
HASH_MODULUS = 46_337
HASH_MULTIPLIER = 28_638


def read_scored_source(spark: SparkSession, source: str, scored_at: date) -> DataFrame:
    """Read one date's scoring run from a JDBC URL, a ``.csv`` path, or an output directory."""
    if source.startswith("jdbc:"):
        scored_df = read_scored_jdbc(spark, source)
    elif source.endswith(".csv"):
        scored_df = read_scored_csv(spark, source)
    else:
        scored_df = read_scored(spark, source, scored_at)
    return scored_df.filter(col("scored_at") == scored_at).select(
        *SCORED_CUSTOMERS.columns
    )


def run_name(scored_at: date) -> str:
    """Return the table name under which a date's scoring run is stored."""
    return f"{SCORED_CUSTOMERS.name}/{scored_at}"


def write_scored(scored_df: DataFrame, output_dir: str, scored_at: date) -> DataFrame:
    """Atomically overwrite the scoring run for a date and read it back.

    The previous version's files are retained so that in-progress reads can finish.
    """
    store = Ledger(scored_df.sparkSession, output_dir)
    store.replace(run_name(scored_at), scored_df)
    store.commit()
    return store.read(run_name(scored_at), SCORED_CUSTOMERS.ddl)


def read_scored(spark: SparkSession, output_dir: str, scored_at: date) -> DataFrame:
    """Read the stored scoring run for a date."""
    store = Ledger(spark, output_dir)
    if run_name(scored_at) not in store:
        raise FileNotFoundError(
            f"{output_dir} holds no accounts scored on {scored_at}."
        )
    return store.read(run_name(scored_at), SCORED_CUSTOMERS.ddl)


def write_scored_csv(scored_df: DataFrame, path: str) -> None:
    """Write CSV with reasons as JSON, sorted by descending revenue at risk in file name order."""
    sorted_df = scored_df.orderBy(desc("revenue_at_risk"), "customer_id")
    write_csv(sorted_df.withColumn("reasons", to_json("reasons")), path)


def read_scored_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the CSV export and prepare it for the serving layer."""
    if not files.exists(spark, path):
        raise FileNotFoundError(
            f"No scored files at {path}; score and export the accounts first."
        )
    return prepare_for_serving(
        read_csv(spark, path, SCORED_CUSTOMERS.ddl.replace(REASONS_TYPE, "string"))
    )


def read_scored_jdbc(
    spark: SparkSession,
    url: str,
    table: str = SCORED_CUSTOMERS.name,
    connections: int = 16,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read the scored table over parallel JDBC connections and prepare it for the serving layer.

    The read is partitioned by hash ranges of the customer ID, so partitions stay balanced even
    when IDs are clustered or evenly spaced.
    """
    hash_expr = f"MOD(MOD(ABS(customer_id), {HASH_MODULUS}) * {HASH_MULTIPLIER}, {HASH_MODULUS})"
    bounds = [HASH_MODULUS * i // connections for i in range(connections + 1)]
    predicates = [
        f"{hash_expr} BETWEEN {low} AND {high - 1}" for low, high in pairwise(bounds)
    ]
    raw_df = spark.read.jdbc(
        url, table, predicates=predicates, properties=dict(properties or {})
    )
    return prepare_for_serving(raw_df)


def prepare_for_serving(raw_df: DataFrame) -> DataFrame:
    """Parse the JSON reasons, cast to the scored schema, and add a placeholder company name."""
    reasons = coalesce(from_json("reasons", REASONS_TYPE), array())
    return raw_df.withColumn("reasons", reasons).select(
        *[col(field.name).cast(field.type) for field in SCORED_CUSTOMERS.fields],
        format_string("Account-%06d", col("customer_id").cast("bigint")).alias(
            "company_name"
        ),
    )
