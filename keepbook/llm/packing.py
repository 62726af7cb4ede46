"""Pack documents into training windows that each follow the target source mixture.

Each source is a token queue scheduled by deficit round-robin (Shreedhar and Varghese, 1996). In
each cycle, a queue is credited its quantum (its share of one window), emits as many whole tokens as
its credit allows, and carries the remainder over as its deficit. The emitted tokens form a single
stream, which is split into windows.

The number of tokens a queue has emitted after any cycle depends only on its quantum and length. A
task that knows the queue offsets of its documents can therefore resume the schedule there, with the
deficits left by all earlier partitions. This requires one offset per task and source, and tokens
are shuffled only if the offset table is too large to broadcast.
"""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    desc,
    lit,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)

from keepbook.llm.arrays import sizes_to_offsets, run_indices, concat_ranges, slices
from keepbook.llm.bpe import ENCODE_BATCH_SIZE
from keepbook.llm.joins import join_lookup
from keepbook.llm.tasks import blocks, with_columns
from keepbook.llm.texts import Texts
from keepbook.llm.word_bpe import Encoder, shared_encoder
from keepbook.operators.frames import create_small_df
from keepbook.operators.ranking import with_running_sums
from keepbook.sources.workspace import materialize

# Fixed-point scale: quanta and deficits are integers in units of 1 / _UNITS tokens.
_UNITS = 2**16

_TOKENISED_SCHEMA = (
    "doc_id long, source string, doc_tokens long, ahead long, ids binary"
)
_PIECE_SCHEMA = (
    "doc_id long, source string, doc_tokens long, start long, length long, "
    "sequence_id long, offset long, ids binary"
)
_SPLIT_BATCH_BYTES = 2**20


def pack_mixture(
    docs: DataFrame,
    vocabulary: str | None = None,
    window: int = 2048,
    end_id: int = 1,
    source: str = "source",
    weights: Mapping[str | None, float] | None = None,
    max_queues: int = 256,
) -> DataFrame:
    """Split documents into pieces and pack them into windows of ``window`` tokens.

    Every window except the last is full. Each document is encoded as the token ids of its text
    (none if the text is null) followed by ``end_id``. Each piece has its document's ``doc_id``,
    ``source`` and ``doc_tokens``, its ``start`` and ``length`` within the document, its window's
    ``sequence_id``, its ``offset`` within that window, and its ``ids`` as little-endian 32-bit
    integers. All rows are packed, including duplicates and rows with a null id.

    A source's target proportion is its share of all tokens, or its share of ``weights`` if given.
    Weights must be positive and cover every source; null counts as a source. With weights, some
    queues are exhausted early and the rest keep their relative proportions. Without weights, only
    the ``max_queues`` largest sources get their own queue, and the rest share one. Queues preserve
    input order, so shuffle the input first if a random order is needed.
    """
    if window < 1 or any(weight <= 0 for weight in (weights or {}).values()):
        raise ValueError("The window and all weights must be positive.")
    encoder = shared_encoder(docs.sparkSession, vocabulary)
    input_df = docs.select(
        col("doc_id").cast("long"), col(source).cast("string").alias("source"), "text"
    ).toDF("doc_id", "source", "text")
    tokenised_df = materialize(
        input_df.mapInArrow(
            partial(_tokenise_batches, encoder, end_id), _TOKENISED_SCHEMA
        ).withColumn(
            "run",
            struct(spark_partition_id().alias("task"), xxhash64("source").alias("of")),
        )
    )
    runs_df = materialize(
        tokenised_df.groupBy("run", "source").agg(F.sum("doc_tokens").alias("tokens"))
    )
    queued_df, schedule = _assign_queues(runs_df, window, weights, max_queues)
    run_starts_df = with_running_sums(queued_df, ["queue"], ["run"], ["tokens"]).select(
        "run", "queue", (col("running_tokens") - col("tokens")).alias("run_start")
    )
    joined_df = join_lookup(tokenised_df, run_starts_df, ["run"], ["ahead"])
    return joined_df.drop("run").mapInArrow(
        partial(_split_into_pieces, schedule, window), _PIECE_SCHEMA
    )


def assemble_windows(pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with concatenated ``ids`` and piece start ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
    windows_df = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return windows_df.select(
        "sequence_id",
        concatenated_ids.alias("ids"),
        col("pieces.offset").alias("offsets"),
    )


@dataclass(frozen=True)
class Schedule:
    """Deficit round-robin schedule defined by queue ``lengths`` and per-cycle ``quanta``."""

    lengths: np.ndarray
    quanta: np.ndarray

    def sent(self, cycles: np.ndarray, queue: np.ndarray) -> np.ndarray:
        """Count the tokens a queue emits in its first ``cycles``: total credit minus deficit."""
        length = self.lengths[queue]
        quantum = self.quanta[queue]
        credit = np.minimum(cycles, self.cycle_of(length, queue) + 1) * quantum
        return np.minimum(credit // _UNITS, length)

    def cycle_of(self, token_idx: np.ndarray, queue: np.ndarray) -> np.ndarray:
        """Return the cycle in which a queue emits the token at ``token_idx`` (both zero-based)."""
        return ((token_idx + 1) * _UNITS - 1) // self.quanta[queue]

    def stream_position(self, cycle: np.ndarray, queue: np.ndarray) -> np.ndarray:
        """Count the tokens emitted by all queues before the turn of ``queue`` in ``cycle``."""
        all_queues = np.arange(len(self.lengths))
        positions = np.empty(len(cycle), np.int64)
        for batch in slices(np.full(len(cycle), len(all_queues)), _SPLIT_BATCH_BYTES):
            completed_turns = cycle[batch, None] + (all_queues < queue[batch, None])
            positions[batch] = self.sent(completed_turns, all_queues).sum(axis=1)
        return positions


def _tokenise_batches(
    encoder: Callable[[], Encoder], end_id: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Tokenise documents, storing token ids in the narrowest dtype that fits.

    ``ahead`` is the number of preceding tokens from the same source in this partition.
    """
    id_dtype = np.min_scalar_type(max(encoder().size, end_id))
    tokens_by_source = Counter()
    for block in blocks(batches, ENCODE_BATCH_SIZE):
        encoded = encoder().encode(block["text"])
        offsets = encoded.offsets.to_numpy().astype(np.int64)
        ids = np.insert(encoded.values.to_numpy().astype(id_dtype), offsets[1:], end_id)
        token_counts = np.diff(offsets) + 1
        source_offsets = []
        for source, count in zip(block["source"].to_pylist(), token_counts.tolist()):
            source_offsets.append(tokens_by_source[source])
            tokens_by_source[source] += count
        id_bytes = Texts(
            ids.view(np.uint8), sizes_to_offsets(token_counts) * id_dtype.itemsize
        ).to_arrow()
        yield with_columns(
            block.drop_columns("text"),
            doc_tokens=token_counts,
            ahead=source_offsets,
            ids=id_bytes,
        )


def _assign_queues(
    runs_df: DataFrame,
    window: int,
    weights: Mapping[str | None, float] | None,
    max_queues: int,
) -> tuple[DataFrame, Schedule]:
    """Assign each run (one source's documents in one task) a ``queue`` and build the schedule."""
    source_totals_df = runs_df.groupBy("source").agg(F.sum("tokens").alias("tokens"))
    limit = len(weights) + 1 if weights else max_queues
    top_sources = source_totals_df.orderBy(desc("tokens"), "source").take(limit)
    lengths = [row.tokens for row in top_sources]
    if weights and (
        missing_sources := [
            row.source for row in top_sources if row.source not in weights
        ]
    ):
        raise ValueError(f"The weights lack the source {missing_sources[0]!r}.")
    if remaining_tokens := (runs_df.agg(F.sum("tokens")).first()[0] or 0) - sum(
        lengths
    ):
        lengths.append(remaining_tokens)

    shares = np.array(
        [weights[row.source] for row in top_sources] if weights else lengths, float
    )
    quanta = np.maximum(np.round(shares / shares.sum() * window * _UNITS), 1).astype(
        np.int64
    )
    assignments = [(row.source, queue_id) for queue_id, row in enumerate(top_sources)]
    lookup_df = broadcast(
        create_small_df(runs_df.sparkSession, assignments, "name string, queue long")
    )
    queued_df = runs_df.join(lookup_df, col("source").eqNullSafe(col("name")), "left")
    schedule = Schedule(np.array(lengths, np.int64), quanta)
    return (
        queued_df.fillna({"queue": len(top_sources)}).select("run", "queue", "tokens"),
        schedule,
    )


def _split_into_pieces(
    schedule: Schedule, window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, _SPLIT_BATCH_BYTES, "ids"):
        queue = block["queue"].to_numpy()
        token_counts = block["doc_tokens"].to_numpy()
        queue_offset = block["run_start"].to_numpy() + block["ahead"].to_numpy()

        # A document takes one turn per cycle, or one per token if the quantum is below one token.
        first_cycle = schedule.cycle_of(queue_offset, queue)
        turn_counts = np.minimum(
            schedule.cycle_of(queue_offset + token_counts - 1, queue) - first_cycle + 1,
            token_counts,
        )
        doc_idx = run_indices(turn_counts)
        turn = concat_ranges(0, turn_counts)
        queue = queue[doc_idx]
        queue_offset = queue_offset[doc_idx]
        cycle = np.maximum(
            first_cycle[doc_idx] + turn, schedule.cycle_of(queue_offset + turn, queue)
        )
        sent = schedule.sent(cycle, queue)
        doc_origin = schedule.stream_position(cycle, queue) - sent + queue_offset
        stream_start = doc_origin + np.maximum(sent - queue_offset, 0)
        stream_end = doc_origin + np.minimum(
            schedule.sent(cycle + 1, queue) - queue_offset, token_counts[doc_idx]
        )

        # Split turns that cross a window boundary into one piece per window.
        window_counts = (stream_end - 1) // window - stream_start // window + 1
        turn_idx = run_indices(window_counts)
        sequence_id = concat_ranges(stream_start // window, window_counts)
        stream_start = np.maximum(stream_start[turn_idx], sequence_id * window)
        length = (
            np.minimum(stream_end[turn_idx], (sequence_id + 1) * window) - stream_start
        )

        id_bytes = Texts.of(block["ids"]).data
        ids = id_bytes.view(f"u{len(id_bytes) // token_counts.sum()}").astype("<u4")
        yield with_columns(
            block.select(["doc_id", "source", "doc_tokens"]).take(doc_idx[turn_idx]),
            start=stream_start - doc_origin[turn_idx],
            length=length,
            sequence_id=sequence_id,
            offset=stream_start % window,
            ids=Texts(
                ids.view(np.uint8), sizes_to_offsets(length) * ids.itemsize
            ).to_arrow(),
        )
