"""Near-duplicate vector detection by collision counting on sorted projections (Huang et al., 2015).

Vectors are sorted along many random projections. A pair collides on a projection if one vector lies
in the window centred on the other. Pairs that reach a collision count calibrated for the target
recall have their cosine similarity verified in double precision.

A window holds a fixed fraction of all vectors, so counting within a large group would be quadratic.
Large groups are first partitioned into cells by several rounds of random-hyperplane LSH, and a pair
is counted only in the first cell it shares. Oversized cells (dense clusters) are processed in
tiles. Identical vectors are deduplicated before comparison. Tasks return neighbour counts and
spanning edges, never all pairs.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    exists,
    forall,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    size,
    xxhash64,
)

from keepbook.llm.arrays import slices
from keepbook.llm.columns import fingerprint
from keepbook.llm.components import connected_components, spanning_edges
from keepbook.llm.joins import join_lookup, explode_tiles
from keepbook.llm.tasks import ship_package, with_columns
from keepbook.operators.skew import salted_left_join
from keepbook.sources.workspace import materialize

_CELL_KEY = ["space", "cut", "cell"]
_TILE_RESULT_SCHEMA = "serial long, neighbours long, node long, parent long"
_VALUES_PER_BATCH = 2**18


@dataclass(frozen=True)
class CollisionSearch:
    """Search settings, including the cosine similarity threshold and target recall.

    ``recall`` applies to a pair exactly at the threshold, and is higher for more similar pairs.
    ``window`` is the window half-width, in standard deviations of that pair's projected distance.
    """

    threshold: float = 0.98
    recall: float = 0.9999
    projections: int = 48
    window: float = 2.0
    cell_vectors: int = 1024
    seed: int = 42

    @property
    def half_width(self) -> float:
        """Window half-width. Two unit vectors' projected gap is normal, with their distance as scale."""
        return self.window * math.sqrt(2 - 2 * self.threshold) + 1e-9

    @property
    def min_collisions(self) -> int:
        """The highest collision threshold that uses at most half of the false-negative budget."""
        num_trials = self.projections
        collision_prob = math.erf(self.window / math.sqrt(2))
        pmf = [
            math.comb(num_trials, n)
            * collision_prob**n
            * (1 - collision_prob) ** (num_trials - n)
            for n in range(num_trials)
        ]
        return int(np.searchsorted(np.cumsum(pmf), (1 - self.recall) / 2, "right"))

    def cuts(self, num_planes: int) -> int:
        """Return the LSH rounds needed to stay within the other half of the false-negative budget."""
        same_cell_prob = (1 - math.acos(self.threshold) / math.pi) ** num_planes
        if same_cell_prob == 1:
            return 1
        return math.ceil(math.log((1 - self.recall) / 2) / math.log1p(-same_cell_prob))


def near_duplicate_vectors(
    vectors_df: DataFrame,
    search: CollisionSearch = CollisionSearch(),
    vector_col: str = "embedding",
    group_col: str | None = "label",
) -> DataFrame:
    """Return one row per ``vec_id`` with its ``n_links``, ``component_id`` and ``kept`` flag.

    Vectors are compared if they have the same length and the same non-null ``group_col`` value.
    ``component_id`` is the smallest id in the connected component; the vector with that id is kept.
    Null, empty and zero vectors, and those with null or non-finite elements, never match.

    Duplicate rows count once. An id with several vectors merges their components and takes their
    maximum ``n_links``. Rows with a null id never match, and produce one row that is not kept.
    """
    ship_package(vectors_df.sparkSession)
    values = col(vector_col)
    label = col(group_col) if group_col else lit(0)
    hashed_df = vectors_df.select(
        col("vec_id").cast("long"),
        values.alias("values"),
        fingerprint(label, size(values)).alias("space"),
        fingerprint(label, values).alias("content"),
        (
            col("vec_id").isNotNull() & label.isNotNull() & _is_finite_nonzero(values)
        ).alias("usable"),
    )
    valid_df = hashed_df.filter("usable")
    ids_df = valid_df.select("vec_id", "content").distinct()
    copy_counts_df = ids_df.groupBy("content").agg(
        F.min("vec_id").alias("first"), count("*").alias("copies")
    )
    distinct_df = materialize(
        valid_df.select("content", "space", "values")
        .dropDuplicates(["content"])
        .join(copy_counts_df, "content")
        .withColumn("serial", monotonically_increasing_id())
    )
    tile_results_df = materialize(
        _assign_tiles(distinct_df.drop("content"), search)
        .groupBy(*_CELL_KEY, "low", "high")
        .applyInArrow(
            lambda tile: _find_tile_neighbours(tile, search), _TILE_RESULT_SCHEMA
        )
    )

    neighbour_counts_df = (
        tile_results_df.filter(col("serial").isNotNull())
        .groupBy("serial")
        .agg(F.sum("neighbours").alias("neighbours"))
    )
    n_links = coalesce("neighbours", lit(0)) + col("copies") - 1
    content_degrees_df = distinct_df.join(neighbour_counts_df, "serial", "left").select(
        "content", "first", n_links.alias("n_links")
    )
    members_df = materialize(
        salted_left_join(ids_df, content_degrees_df, ["content"], ["vec_id"])
    )
    edges_df = tile_results_df.select("node", "parent").union(
        members_df.select("vec_id", "first")
    )
    id_degrees_df = (
        members_df.select("vec_id", "n_links")
        .union(hashed_df.select("vec_id", lit(0)))
        .groupBy("vec_id")
        .agg(F.max("n_links").alias("n_links"))
    )
    components_df = connected_components(edges_df).toDF("vec_id", "parent")
    return id_degrees_df.join(components_df, "vec_id", "left").select(
        "vec_id",
        "n_links",
        coalesce("parent", "vec_id").alias("component_id"),
        (col("vec_id").isNotNull() & col("parent").isNull()).alias("kept"),
    )


def _is_finite_nonzero(values: Column) -> Column:
    # Spark orders NaN above infinity.
    is_finite = forall(values, lambda value: F.abs(value) < math.inf)
    return coalesce(is_finite & exists(values, lambda value: value != 0), lit(False))


def _assign_tiles(distinct_df: DataFrame, search: CollisionSearch) -> DataFrame:
    """Replicate each vector to every tile it belongs to in each of its cells."""
    num_planes = ceil(log2(count("*") / search.cell_vectors)).alias("planes")
    large_spaces_df = (
        distinct_df.groupBy("space").agg(num_planes).filter(col("planes") > 0)
    )
    with_planes_df = join_lookup(
        distinct_df, large_spaces_df, ["space"], ["serial"]
    ).fillna({"planes": 0})
    schema = with_planes_df.withColumns(
        dict.fromkeys(["cut", "cell"], lit(0).cast("long"))
    ).schema
    with_cells_df = with_planes_df.mapInArrow(
        lambda batches: _assign_cells(batches, search), schema
    )

    num_blocks = ceil(count("*") / search.cell_vectors).alias("blocks")
    large_cells_df = (
        with_cells_df.groupBy(*_CELL_KEY).agg(num_blocks).filter(col("blocks") > 2)
    )
    return (
        join_lookup(with_cells_df, large_cells_df, _CELL_KEY, ["serial"])
        .fillna({"blocks": 1})
        .withColumn("block", pmod(xxhash64("serial"), col("blocks")))
        .select("*", explode_tiles(col("block"), lit(0), col("blocks") - 1))
    )


def _assign_cells(
    batches: Iterable[pa.RecordBatch], search: CollisionSearch
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = pc.list_value_length(batch["values"]).to_numpy()
        shapes = np.column_stack([lengths, batch["planes"].to_numpy()])
        for row_slice in slices(lengths, _VALUES_PER_BATCH):
            for shape in np.unique(shapes[row_slice], axis=0):
                shape_batch = batch[row_slice].filter(
                    (shapes[row_slice] == shape).all(axis=1)
                )
                for round_index, cell_ids in enumerate(
                    _hash_to_cells(
                        _to_scaled_matrix(shape_batch), int(shape[1]), search
                    )
                ):
                    yield with_columns(
                        shape_batch,
                        cut=np.full(len(shape_batch), round_index),
                        cell=cell_ids,
                    )


def _to_scaled_matrix(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Stack equal-length vectors as doubles, scaled by powers of two so squaring cannot overflow."""
    matrix = (
        pc.list_flatten(rows["values"]).to_numpy().astype(float).reshape(len(rows), -1)
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _hash_to_cells(
    matrix: np.ndarray, num_planes: int, search: CollisionSearch
) -> Iterator[np.ndarray]:
    """Yield the vectors' cell ids for each LSH round, with one sign bit per hyperplane."""
    rng = np.random.default_rng([search.seed, 1])
    for _ in range(search.cuts(num_planes)):
        sign_bits = matrix @ rng.standard_normal((matrix.shape[1], num_planes)) > 0
        yield sign_bits @ (1 << np.arange(num_planes))


def collision_counts(
    queries: np.ndarray, candidates: np.ndarray, search: CollisionSearch
) -> np.ndarray:
    """For unit vectors, count the projections on which each candidate is in each query's window."""
    directions = np.random.default_rng([search.seed, 2]).standard_normal(
        (search.projections, queries.shape[1])
    )
    counts = np.zeros(
        (len(queries), len(candidates)), np.min_scalar_type(search.projections)
    )
    rank = np.empty(len(candidates), np.min_scalar_type(2 * len(candidates)))
    for centres, positions in zip(directions @ queries.T, directions @ candidates.T):
        order = np.argsort(positions)
        rank[order] = np.arange(len(candidates))
        start = np.searchsorted(positions[order], centres - search.half_width).astype(
            rank.dtype
        )
        end = np.searchsorted(positions[order], centres + search.half_width).astype(
            rank.dtype
        )
        # Ranks below the window start wrap around to large unsigned values.
        counts += (rank - start[:, None] < (end - start)[:, None]).view(np.uint8)
    return counts


def _find_tile_neighbours(tile: pa.Table, search: CollisionSearch) -> pa.Table:
    """Return the per-vector ``neighbours`` counts and spanning edges for one tile."""
    num_planes, round_index, low, high = (
        tile[name][0].as_py() for name in ("planes", "cut", "low", "high")
    )
    matrix = _to_scaled_matrix(tile)
    block_ids = tile["block"].to_numpy()
    copy_counts = tile["copies"].to_numpy()
    norms = np.linalg.norm(matrix, axis=1)
    left = np.flatnonzero(block_ids == low)
    right = np.flatnonzero(block_ids == high)

    unit_vectors = matrix / norms[:, None]
    is_candidate = (
        collision_counts(unit_vectors[left], unit_vectors[right], search)
        >= search.min_collisions
    )
    if low == high:
        is_candidate = np.triu(is_candidate, 1)
    row_mask = is_candidate.any(axis=1)
    column_mask = is_candidate.any(axis=0)
    left = left[row_mask]
    right = right[column_mask]
    is_candidate = is_candidate[row_mask][:, column_mask]
    for _, prior_cell_ids in zip(
        range(round_index), _hash_to_cells(matrix, num_planes, search)
    ):
        is_candidate &= prior_cell_ids[left, None] != prior_cell_ids[right]
    similarities = matrix[left] @ matrix[right].T / np.outer(norms[left], norms[right])
    left_matches, right_matches = np.nonzero(
        is_candidate & (similarities >= search.threshold)
    )
    left = left[left_matches]
    right = right[right_matches]

    neighbour_counts = np.zeros(len(tile), np.int64)
    np.add.at(neighbour_counts, left, copy_counts[right])
    np.add.at(neighbour_counts, right, copy_counts[left])
    counts = pa.table(
        {"serial": tile["serial"], "neighbours": neighbour_counts}
    ).filter(neighbour_counts > 0)
    edges = spanning_edges(tile["first"].to_numpy(), left, right)
    return pa.concat_tables([counts, edges], promote_options="default")
