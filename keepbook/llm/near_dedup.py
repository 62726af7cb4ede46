"""Near-duplicate document clustering with DartMinHash LSH banding and exact verification.

Documents that match in a signature band share a bucket, and all buckets with the same minimum id
(the pivot) form one candidate group. Candidate pairs are never materialized: a task receives a
group's texts, compares them exactly and returns spanning edges. A large group is first split into
blocks that each include the pivot, which connects large numbers of duplicates in linear time.
Blocks are then compared with each other wherever that could still add an edge, so no match within
a bucket is missed.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    octet_length,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from keepbook.llm import count_min, darts
from keepbook.llm.arrays import GOLDEN_RATIO_64, run_start_mask, mix64
from keepbook.llm.chunks import ChunkedCorpus
from keepbook.llm.columns import (
    alias_passthrough_columns,
    text_or_empty,
    restore_passthrough_columns,
)
from keepbook.llm.components import EDGE_SCHEMA, connected_components, spanning_edges
from keepbook.llm.joins import join_lookup, explode_tiles
from keepbook.llm.tasks import blocks, ship_package
from keepbook.operators.skew import salted_left_join
from keepbook.sources.workspace import materialize

_SKETCH_SCHEMA = "doc_id long, version long, content long, bands array<long>"
_SKETCH_BATCH_BYTES = 2**18
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Similarity criteria and search settings for near-duplicate detection.

    A pair of similarity s shares a bucket with probability ``1 - (1 - s**band_size)**bands``: by
    default 0.99994 at 0.8, and 0.02 at 0.3. ``weighting`` is a key of ``darts.WEIGHTINGS``.
    ``block_documents`` and ``block_bytes`` bound per-task memory.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    weighting: str = "count"
    bands: int = 32
    band_size: int = 6
    block_documents: int = 512
    block_bytes: int = 2**21

    def regions(self, rows: pa.RecordBatch | pa.Table) -> darts.Regions:
        """Return the weighted shingles of the ``text`` column."""
        return darts.shingle_regions(rows["text"], self.shingle_words, self.weighting)


def near_duplicate_classes(
    docs_df: DataFrame, search: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Add ``class_id``, the smallest ``doc_id`` in each connected component of near duplicates.

    Similarity is the weighted Jaccard index of lowercase word shingles. A text shorter than one
    shingle only matches the same words, and null, empty and blank texts form one class. Rows with
    the same id count as one document. Rows with a null id are not compared and get a null class.
    """
    aliased_df = alias_passthrough_columns(docs_df)
    components_df = _find_duplicate_components(aliased_df, search).toDF(
        "doc_id", "parent"
    )
    class_id = coalesce("parent", "doc_id").alias("class_id")
    return restore_passthrough_columns(
        aliased_df.join(components_df, "doc_id", "left").select("*", class_id),
        docs_df,
        "class_id",
    )


def drop_near_duplicates(
    docs_df: DataFrame, search: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Keep one row per class from :func:`near_duplicate_classes`, plus all rows with a null id."""
    aliased_df = alias_passthrough_columns(docs_df)
    id_window = Window.partitionBy("doc_id").orderBy(xxhash64("text"))
    unique_by_id_df = (
        aliased_df.filter(col("doc_id").isNotNull())
        .withColumn("copy", row_number().over(id_window))
        .filter(col("copy") == 1)
        .drop("copy")
    )
    deduplicated_df = unique_by_id_df.join(
        _find_duplicate_components(aliased_df, search).toDF("doc_id", "parent"),
        "doc_id",
        "left_anti",
    )
    return restore_passthrough_columns(
        deduplicated_df.unionByName(aliased_df.filter(col("doc_id").isNull())), docs_df
    )


def _find_duplicate_components(
    rows: DataFrame, search: NearDuplicateConfig
) -> DataFrame:
    ship_package(rows.sparkSession)
    texts = rows.select(col("doc_id").cast("long"), "text").filter(
        col("doc_id").isNotNull()
    )
    texts = texts.withColumn("version", xxhash64("text"))
    members_df = materialize(
        _find_candidate_groups(texts, search)
        .join(texts, ["doc_id", "version"])
        .distinct()
    )
    group_sizes_df = members_df.groupBy("pivot").agg(
        ceil(_block_count(search)).alias("blocks")
    )
    members_df = join_lookup(
        members_df, group_sizes_df.filter(col("blocks") > 1), ["pivot"], ["doc_id"]
    )

    num_blocks = coalesce("blocks", lit(1))
    block_ids = when(col("doc_id") == col("pivot"), sequence(lit(0), num_blocks - 1))
    block_ids = block_ids.otherwise(array(pmod(xxhash64("doc_id"), num_blocks)))
    diagonal_tiles_df = members_df.withColumn("low", explode(block_ids)).withColumn(
        "high", col("low")
    )
    components_df = connected_components(_verified(diagonal_tiles_df, search))

    large_groups_df = members_df.filter(col("blocks") > 1).drop("blocks")
    if large_groups_df.isEmpty():
        return components_df
    extra_edges_df = _verified(
        _remaining_tiles(large_groups_df, components_df, search), search
    )
    return connected_components(components_df.unionByName(extra_edges_df))


def _find_candidate_groups(texts: DataFrame, search: NearDuplicateConfig) -> DataFrame:
    """Pair each document with the ``pivot`` of every LSH bucket it shares with another document."""
    sketches_df = materialize(
        texts.mapInArrow(
            lambda batches: _compute_sketches(batches, search), _SKETCH_SCHEMA
        )
    )
    # Also bucket by content hash, so exact duplicates are linked no matter what shares their bands.
    bucket_keys = explode(array_append("bands", col("content")))
    bucketed_df = sketches_df.select("doc_id", bucket_keys.alias("bucket"))
    shared_buckets_df = (
        bucketed_df.groupBy("bucket")
        .agg(F.min("doc_id").alias("pivot"), F.max("doc_id").alias("last"))
        .filter(col("pivot") < col("last"))
        .drop("last")
    )
    members_df = (
        salted_left_join(bucketed_df, shared_buckets_df, ["bucket"], ["doc_id"])
        .filter(col("pivot").isNotNull())
        .select("pivot", "doc_id")
        .distinct()
    )
    return members_df.join(sketches_df.drop("bands").distinct(), "doc_id")


def _compute_sketches(
    batches: Iterable[pa.RecordBatch], search: NearDuplicateConfig
) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, _SKETCH_BATCH_BYTES):
        regions = search.regions(block)
        signatures = darts.signatures(regions, search.bands * search.band_size)
        band_hashes = np.arange(search.bands, dtype=np.uint64) * GOLDEN_RATIO_64
        for coordinates in np.split(signatures, search.band_size, axis=1):
            band_hashes = mix64(band_hashes ^ coordinates)
        content_hashes = np.add.reduceat(
            regions.cell, np.flatnonzero(run_start_mask(regions.text))
        )
        offsets = np.arange(len(block) + 1, dtype=np.int32) * search.bands
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "version": block["version"],
                "content": content_hashes.view(np.int64),
                "bands": pa.ListArray.from_arrays(
                    offsets, band_hashes.ravel().view(np.int64)
                ),
            }
        )


def _block_count(search: NearDuplicateConfig) -> Column:
    """Return an aggregate expression for the fractional number of blocks that a group fills."""
    size_fraction = least(octet_length(text_or_empty()) / search.block_bytes, lit(1.0))
    return F.sum(greatest(size_fraction, lit(1 / search.block_documents)))


def _remaining_tiles(
    members_df: DataFrame, found: DataFrame, search: NearDuplicateConfig
) -> DataFrame:
    """Build tiles covering every pair in a large group that could still add an edge.

    Exact duplicates already share a class, so one representative is enough. Comparisons within the
    group's main class are skipped, as are those between its "loose" members: documents with too
    much unique text to match each other, such as pages generated from one template. Blocks are
    numbered in the order main, other, loose.
    """
    distinct_df = members_df.groupBy("pivot", "content").agg(
        F.min("doc_id").alias("doc_id"), min_by("text", "doc_id").alias("text")
    )
    max_novelty = (1 - search.threshold) / search.threshold + 1e-9
    class_id = when(col("novelty") <= max_novelty / 2, coalesce("parent", "doc_id"))
    labelled_df = materialize(
        distinct_df.join(
            _novelty_bounds(distinct_df, search).filter(col("novelty") <= max_novelty),
            "content",
        )
        .join(found.toDF("doc_id", "parent"), "doc_id", "left")
        .select("pivot", "doc_id", "text", class_id.alias("class_id"))
    )

    is_loose = col("class_id").isNull()
    load = col("load")
    class_load = when(is_loose, 0.0).otherwise(load)
    layouts_df = (
        labelled_df.groupBy("pivot", "class_id")
        .agg(_block_count(search).alias("load"))
        .groupBy("pivot")
        .agg(
            max_by("class_id", struct(class_load, "class_id")).alias("main_class"),
            ceil(F.max(class_load)).alias("main"),
            ceil(F.sum(class_load) - F.max(class_load)).alias("other"),
            ceil(F.sum(load - class_load)).alias("loose"),
        )
    )
    main_blocks = col("main")
    other_blocks = col("other")
    loose_blocks = col("loose")
    id_hash = xxhash64("doc_id")
    is_main = col("class_id") == col("main_class")
    block_id = (
        when(is_main, pmod(id_hash, main_blocks))
        .when(is_loose, main_blocks + other_blocks + pmod(id_hash, loose_blocks))
        .otherwise(main_blocks + pmod(id_hash, other_blocks))
    )
    first_partner = when(is_main, main_blocks).otherwise(0)
    last_partner = (
        main_blocks + other_blocks + when(is_loose, 0).otherwise(loose_blocks) - 1
    )
    return (
        join_lookup(labelled_df, layouts_df, ["pivot"], ["doc_id"])
        .filter(first_partner <= last_partner)
        .select("*", explode_tiles(block_id, first_partner, last_partner))
    )


def _novelty_bounds(members_df: DataFrame, search: NearDuplicateConfig) -> DataFrame:
    """Return a lower bound on the novelty (unique weight / shared weight) of each ``content``.

    The similarity of two texts cannot exceed ``1 / (1 + their summed novelty)``.
    """
    texts = members_df.select("content", "text").dropDuplicates(["content"])
    corpus = ChunkedCorpus(texts, search.block_bytes)
    estimates = count_min.estimate_counts(
        corpus, lambda chunk: search.regions(chunk).cell, search.block_bytes
    )

    def compute_novelty(chunk: pa.Table, counts: np.ndarray) -> pa.Table:
        regions = search.regions(chunk)
        is_unique = count_min.lookup_estimates(regions.cell, counts) < 2
        unique_weight = np.bincount(regions.text, regions.width * is_unique)
        shared_weight = np.maximum(
            regions.weights() - unique_weight, _ROUNDING_TOLERANCE
        )
        return pa.table(
            {"content": chunk["content"], "novelty": unique_weight / shared_weight}
        )

    return corpus.rewrite(compute_novelty, "content long, novelty double", estimates)


def _verified(tiles: DataFrame, search: NearDuplicateConfig) -> DataFrame:
    """Compute exact similarities within each tile and return edges spanning its near duplicates."""

    def find_edges(tile: pa.Table) -> pa.Table:
        is_similar = (
            darts.pairwise_jaccard(search.regions(tile))
            >= search.threshold - _ROUNDING_TOLERANCE
        )
        return spanning_edges(
            tile["doc_id"].to_numpy(), *np.nonzero(np.triu(is_similar, 1))
        )

    tile_key = ["pivot", "low", "high"]
    return (
        tiles.select(*tile_key, "doc_id", "text")
        .groupBy(*tile_key)
        .applyInArrow(find_edges, EDGE_SCHEMA)
    )
