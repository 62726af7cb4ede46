"""Five-stage pipeline that converts raw documents into packed training sequences.

Run it as ``spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA OUTPUT``.

Each stage takes ``(spark, docs, sf_dir)`` and reads the previous stage's output. All but the last
preserve the columns of ``docs``. See each operator for its handling of null texts, null or
duplicate ids, duplicate rows and extra columns. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, when

from keepbook.llm import queries
from keepbook.llm.columns import (
    WORD,
    alias_passthrough_columns,
    passthrough_alias,
    restore_passthrough_columns,
)
from keepbook.llm.near_dedup import drop_near_duplicates
from keepbook.llm.packing import pack_mixture
from keepbook.llm.site_boilerplate import remove_cross_site_lines
from keepbook.llm.substring_dedup import remove_repeated_windows
from keepbook.llm.toxicity import drop_toxic
from keepbook.session import build_session
from keepbook.sources import files
from keepbook.sources.workspace import resolve_output_dir


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the ``labels`` table in ``sf_dir``."""
    model = queries.toxicity_model(docs, queries.read_table(spark, sf_dir, "labels"))
    return drop_toxic(docs, model, queries.TOXICITY_THRESHOLD)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources, and drop documents left empty as a result."""
    cleaned_df = remove_cross_site_lines(
        alias_passthrough_columns(docs), site=passthrough_alias(docs, "source")
    )
    return _drop_emptied_docs(cleaned_df, "n_lines_removed", docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove substrings seen in earlier documents, and drop documents left empty as a result."""
    return _drop_emptied_docs(
        remove_repeated_windows(alias_passthrough_columns(docs)), "n_removed", docs
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack documents into one row per chunk, with window position and token ids."""
    return pack_mixture(docs).withColumn("ids_crc32", crc32("ids"))


def _drop_emptied_docs(
    cleaned_df: DataFrame, removed_count_col: str, docs: DataFrame
) -> DataFrame:
    """Drop rows emptied by cleaning, update ``n_chars`` and restore the columns of ``docs``."""
    filtered_df = cleaned_df.filter(
        (col(removed_count_col) == 0) | col("text").rlike(WORD)
    )
    if "n_chars" in docs.columns:
        n_chars_col = passthrough_alias(docs, "n_chars")
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        filtered_df = filtered_df.withColumn(
            n_chars_col,
            when(col(removed_count_col) > 0, length).otherwise(col(n_chars_col)),
        )
    return restore_passthrough_columns(filtered_df, docs)


STAGES = [
    ("toxicity", toxicity),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("substring_dedup", substring_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed chunks.

    Each stage is written as Parquet under ``output_dir``, which must not already contain stage
    output. It defaults to a new directory in shared storage.
    """
    output_root = resolve_output_dir(spark, output_dir, "corpus")
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(files.join(output_root, name))
        docs = spark.read.parquet(files.join(output_root, name))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the result of every stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, arguments.output_dir)
