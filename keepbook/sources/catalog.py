"""Register stored tables as views in the Spark catalog so other sessions can query them."""

from pyspark.sql import SparkSession

from keepbook.sources import files

DEFAULT_DATABASE = "default"


def register_view(spark: SparkSession, database: str, name: str, query: str) -> None:
    """Create the view ``database.name``, or alter it in place so it stays available to readers."""
    quoted_database = "`" + database.replace("`", "``") + "`"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted_database}")
    view_exists = spark.catalog.tableExists(f"{quoted_database}.{name}")
    command = "ALTER VIEW" if view_exists else "CREATE VIEW IF NOT EXISTS"
    spark.sql(f"{command} {quoted_database}.{name} AS {query}")


def register_folder(spark: SparkSession, database: str, name: str, path: str) -> None:
    """Register a Parquet directory as a view, since a table could cache a stale file listing."""
    register_view(
        spark, database, name, f"SELECT * FROM {files.sql_source(spark, path)}"
    )
