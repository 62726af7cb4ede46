"""Queries that run each operator with production settings on a full table in a data directory.

The directory contains ``documents``, ``labels``, ``embeddings`` and ``conversations`` as Parquet.
For operators that return token ids or text in bulk, the query reports sizes and digests instead.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    regexp_extract_all,
    sha2,
    size,
)

from keepbook.llm import bpe, toxicity
from keepbook.llm.chat import render_maximal_conversations
from keepbook.llm.columns import WORD, text_or_empty
from keepbook.llm.embedding_dedup import near_duplicate_vectors
from keepbook.llm.near_dedup import near_duplicate_classes
from keepbook.llm.packing import pack_mixture
from keepbook.llm.quality import apply_quality_rules
from keepbook.llm.site_boilerplate import remove_cross_site_lines
from keepbook.llm.substring_dedup import remove_repeated_windows
from keepbook.llm.suffix_dedup import remove_repeated_bytes
from keepbook.sources.tables import table_path

TOXICITY_THRESHOLD = 0.3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def _read_documents(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    return read_table(spark, data_dir, "documents").select(
        "doc_id", "text", *extra_columns
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into mixed-source 2,048-token windows and return each piece's position."""
    return piece_digests(pack_mixture(_read_documents(spark, data_dir, "source")))


def piece_digests(pieces: DataFrame) -> DataFrame:
    """Replace the token ids of each packed piece with their CRC32 checksum."""
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all documents after removing lines that occur in ten or more sources."""
    return remove_cross_site_lines(_read_documents(spark, data_dir, "source"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and whether it passes the base and line-frequency rules."""
    return apply_quality_rules(_read_documents(spark, data_dir, "source")).drop(
        "text", "source"
    )


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's edges and component at cosine similarity >= 0.98 within its label."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the 25% holdout set."""
    docs = _read_documents(spark, data_dir)
    model = toxicity_model(docs, read_table(spark, data_dir, "labels"))
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Train on documents labelled toxic. Other labels are only used to estimate the class prior."""
    train_labels_df = labels.filter(~_is_held_out() & col("doc_id").isNotNull())
    is_toxic = col("toxic") == 1
    prior = train_labels_df.agg(avg(is_toxic.cast("int"))).first()[0] or 0.0
    return toxicity.train_toxicity_model(
        docs.filter(~_is_held_out()), train_labels_df.filter(is_toxic), prior
    )


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return bpe.encode(_read_documents(spark, data_dir), decoded=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def rendered_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render conversations that are not a prefix of another as ChatML, with training spans."""
    return render_maximal_conversations(read_table(spark, data_dir, "conversations"))


def repeated_byte_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document removal counts and output digests for 50-byte substring deduplication."""
    return remove_repeated_bytes(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the kept representative."""
    return near_duplicate_classes(_read_documents(spark, data_dir)).select(
        "doc_id", "class_id", col("doc_id").eqNullSafe(col("class_id")).alias("kept")
    )


def repeated_window_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document removal counts and output digests for 13-word window deduplication."""
    kept_words = concat_ws(" ", regexp_extract_all(text_or_empty(), lit(WORD), 0))
    return remove_repeated_windows(_read_documents(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", sha2(kept_words, 256).alias("kept_sha256")
    )
