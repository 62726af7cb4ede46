"""Explode a corpus into a narrow table of lines, and join line-level results back to documents."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    length,
    lit,
    posexplode_outer,
    split,
    struct,
    when,
    xxhash64,
)

from keepbook.llm.columns import fingerprint
from keepbook.llm.joins import join_lookup
from keepbook.sources.workspace import materialize


def hashed_lines(
    docs_df: DataFrame, site: Column, normalise: Callable[[Column], Column]
) -> DataFrame:
    """Materialize one row per line that is non-empty after normalisation, omitting its text.

    ``document`` distinguishes input rows even when ids are null or shared; duplicate rows get the
    same key. ``line`` is a 128-bit hash, and ``site`` is a 64-bit hash or null.
    """
    lines_df = docs_df.select(
        _document_key(site).alias("document"),
        when(site.isNotNull(), xxhash64(site)).alias("site"),
        split("text", "\n").alias("lines"),
    ).select("document", "site", posexplode_outer("lines").alias("number", "raw"))
    # Explode a single-element array so normalisation is evaluated once, not once per reference.
    normalised_df = lines_df.select(
        "*", explode(array(normalise(col("raw")))).alias("normal")
    )
    return materialize(
        normalised_df.filter(col("normal") != "").select(
            "document",
            "site",
            "number",
            fingerprint("normal").alias("line"),
            length("normal").alias("characters"),
        )
    )


def flagged(lines_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Add a boolean ``flag`` marking the lines that match ``keys_df``, whose rows must be distinct."""
    joined_df = join_lookup(
        lines_df,
        keys_df.withColumn("flag", lit(True)),
        keys_df.columns,
        ["document", "number"],
    )
    return joined_df.withColumn("flag", col("flag").isNotNull())


def join_document_facts(
    docs_df: DataFrame, site: Column, facts_df: DataFrame
) -> DataFrame:
    """Left join ``docs_df`` to ``facts_df``, which must have at most one row per ``document``."""
    return docs_df.withColumn("document", _document_key(site)).join(
        facts_df, "document", "left"
    )


def _document_key(site: Column) -> Column:
    return struct(col("doc_id"), xxhash64("text", site).alias("content"))
