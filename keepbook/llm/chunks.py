"""Multi-pass corpus processing, with corpus-wide aggregations between passes.

Span deduplication emits a record per word, or per few bytes. One Spark row per record would shuffle
many times the corpus size. Instead, documents are stored in chunks of a few megabytes, and a
chunk's records for one shard (a key range) are compressed into a single message row. Spark groups
the messages by shard and cogroups the responses with the chunks. A chunk sends each key only once,
so even a hot key present in every document adds at most one record per chunk to its shard.

In a very large corpus, a chunk has very few records per shard. Records are then routed to regions
of many shards, where relays merge and forward records from many chunks to avoid tiny messages.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id, pmod, xxhash64
from pyspark.sql.types import StructType

from keepbook.llm.arrays import run_start_mask, sizes_to_offsets, scale_hashes
from keepbook.llm.tasks import arrow_schema, blocks, ship_package
from keepbook.operators.frames import union_all
from keepbook.sources.workspace import materialize

MAX_DIRECT_SHARDS = 20_000

_MESSAGE_SCHEMA = "chunk long, shard long, records binary"
_ZSTD_WRITE_OPTIONS = pa.ipc.IpcWriteOptions(
    compression=pa.Codec("zstd", 2), use_threads=False
)


class ShardResponses(NamedTuple):
    """The shards' response messages for every chunk, and the NumPy dtype of one response."""

    parcels: DataFrame
    kind: np.dtype


class ChunkedCorpus:
    """Rows with a ``text`` column, materialized so every pass and retry sees the same chunks."""

    def __init__(self, rows: DataFrame, chunk_bytes: int):
        ship_package(rows.sparkSession)
        serialized_df = rows.mapInArrow(
            lambda batches: _serialize_chunks(batches, chunk_bytes),
            "text_bytes long, rows binary",
        )
        self._chunks = materialize(
            serialized_df.withColumn("chunk", monotonically_increasing_id())
        )
        self._text_bytes = self._chunks.agg(F.sum("text_bytes")).first()[0] or 0

    def ask(
        self,
        request_fn: Callable[..., tuple[np.ndarray, np.ndarray]],
        response_fn: Callable[[np.ndarray], np.ndarray],
        dtypes: tuple[np.dtype, np.dtype],
        shard_bytes: int,
        *prior_responses: ShardResponses,
    ) -> ShardResponses:
        """Shuffle records to shards by key and return one response per record.

        ``request_fn(rows, *prior_responses)`` returns a chunk's 64-bit keys in ascending order and
        one record per key. ``response_fn(records)`` receives all records in a shard; there is one
        shard per ``shard_bytes`` of text. ``dtypes`` holds the record and response dtypes.
        """
        num_shards = max(math.ceil(self._text_bytes / shard_bytes), 1)
        region_size = 1 if num_shards <= MAX_DIRECT_SHARDS else math.isqrt(num_shards)
        record_dtype, response_dtype = dtypes

        def build_requests(chunk_id: int, *inputs) -> pa.Table:
            keys, records = request_fn(*inputs)
            region, shard_index = np.divmod(scale_hashes(keys, num_shards), region_size)
            if region_size > 1:
                records = np.rec.fromarrays(
                    [shard_index, records], dtype=_with_shard_index(record_dtype)
                )
            return _build_shard_messages(chunk_id, region, records)

        def build_responses(messages: pa.Table) -> pa.Table:
            records, offsets = _deserialize_records(messages, record_dtype)
            return messages.set_column(
                2, "records", _serialize_records(response_fn(records), offsets)
            )

        def process_shards(messages_df: DataFrame) -> DataFrame:
            return messages_df.groupBy("shard").applyInArrow(
                build_responses, _MESSAGE_SCHEMA
            )

        requests_df = self._each_chunk(build_requests, _MESSAGE_SCHEMA, prior_responses)
        if region_size == 1:
            return ShardResponses(process_shards(requests_df), response_dtype)
        return ShardResponses(
            _relay_messages(requests_df, process_shards, region_size, dtypes),
            response_dtype,
        )

    def rewrite(
        self,
        transform_fn: Callable[..., pa.Table],
        schema: StructType | str,
        *prior_responses: ShardResponses,
    ) -> DataFrame:
        """Apply ``transform_fn(rows, *prior_responses)`` per chunk, with responses in request order."""
        output_schema = arrow_schema(self._chunks.sparkSession, schema)
        return self._each_chunk(
            lambda _, *inputs: transform_fn(*inputs).cast(output_schema),
            schema,
            prior_responses,
        )

    def _each_chunk(
        self,
        chunk_fn,
        schema: StructType | str,
        prior_responses: tuple[ShardResponses, ...],
    ) -> DataFrame:
        dtypes = [responses.kind for responses in prior_responses]

        def process_chunk(chunk: pa.Table, messages: pa.Table | None) -> pa.Table:
            rows = pa.ipc.open_stream(chunk["rows"][0].as_buffer()).read_all()
            chunk_responses = [
                _read_responses(messages, topic, dtype)
                for topic, dtype in enumerate(dtypes)
            ]
            return chunk_fn(chunk["chunk"][0].as_py(), rows, *chunk_responses)

        grouped_chunks = self._chunks.groupBy("chunk")
        if not prior_responses:
            return grouped_chunks.applyInArrow(
                lambda chunk: process_chunk(chunk, None), schema
            )
        responses_df = union_all(
            responses.parcels.withColumn("topic", lit(topic))
            for topic, responses in enumerate(prior_responses)
        )
        return grouped_chunks.cogroup(responses_df.groupBy("chunk")).applyInArrow(
            process_chunk, schema
        )


def precedence_ids(rows: pa.Table) -> np.ndarray:
    """Return the ids that determine document precedence, with null ids ordered last."""
    return rows["doc_id"].cast(pa.int64()).fill_null(np.iinfo(np.int64).max).to_numpy()


def _serialize_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, chunk_bytes):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(
            sink, block.schema, options=_ZSTD_WRITE_OPTIONS
        ) as writer:
            writer.write_batch(block)
        text_bytes = pc.sum(pc.binary_length(block["text"]), min_count=0).as_py()
        yield pa.record_batch(
            {"text_bytes": [text_bytes], "rows": [sink.getvalue().to_pybytes()]}
        )


def _relay_messages(
    requests_df: DataFrame,
    process_shards: Callable[[DataFrame], DataFrame],
    region_size: int,
    dtypes: tuple[np.dtype, np.dtype],
) -> DataFrame:
    """Get responses to region-level requests via shard-sized relays that query shards as chunks do."""
    record_dtype = _with_shard_index(dtypes[0])
    response_dtype = dtypes[1]

    def merge_requests(requests: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        records, offsets = _deserialize_records(requests.sort_by("chunk"), record_dtype)
        return records, offsets, np.argsort(records["place"], kind="stable")

    def forward_requests(requests: pa.Table) -> pa.Table:
        records, _, order = merge_requests(requests)
        shard = requests["shard"][0].as_py() * region_size + records["place"][
            order
        ].astype(np.int64)
        return _build_shard_messages(
            requests["relay"][0].as_py(), shard, records["record"][order]
        )

    def route_responses(requests: pa.Table, responses: pa.Table) -> pa.Table:
        _, offsets, order = merge_requests(requests)
        ordered_responses = np.empty(len(order), response_dtype)
        ordered_responses[order] = _deserialize_records(
            responses.sort_by("shard"), response_dtype
        )[0]
        senders = requests.select(["chunk", "shard"]).sort_by("chunk")
        return senders.append_column(
            "records", _serialize_records(ordered_responses, offsets)
        )

    relay_id = col("shard") * region_size + pmod(xxhash64("chunk"), lit(region_size))
    requests_by_relay = requests_df.withColumn("relay", relay_id).groupBy("relay")
    responses_df = process_shards(
        requests_by_relay.applyInArrow(forward_requests, _MESSAGE_SCHEMA)
    )
    return requests_by_relay.cogroup(responses_df.groupBy("chunk")).applyInArrow(
        route_responses, _MESSAGE_SCHEMA
    )


def _with_shard_index(record_dtype: np.dtype) -> np.dtype:
    """Extend a record dtype with the index of the target shard within its region."""
    return np.dtype([("place", "<u2"), ("record", record_dtype)])


def _build_shard_messages(
    sender_id: int, shard: np.ndarray, records: np.ndarray
) -> pa.Table:
    """Build one message per shard from records sorted by shard."""
    run_starts = np.flatnonzero(run_start_mask(shard))
    payloads = _serialize_records(records, np.append(run_starts, len(shard)))
    sender_ids = np.full(len(run_starts), sender_id)
    return pa.table(
        {"chunk": sender_ids, "shard": shard[run_starts], "records": payloads}
    )


def _serialize_records(records: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialize each run of records in a columnar layout, which compresses much better."""
    compress = zstandard.ZstdCompressor(level=1).compress
    fields = _field_arrays(records)
    payloads = (
        b"".join(field[start:end].tobytes() for field in fields)
        for start, end in pairwise(offsets)
    )
    return pa.array(map(compress, payloads), pa.binary())


def _deserialize_records(
    messages: pa.Table, kind: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated records of all messages and the offset of each message."""
    payloads = list(
        map(zstandard.ZstdDecompressor().decompress, messages["records"].to_pylist())
    )
    sizes = np.array([len(payload) // kind.itemsize for payload in payloads], np.int64)
    records, start = np.empty(sizes.sum(), kind), 0
    for field in _field_arrays(records):
        end = start + field[:1].nbytes
        field_bytes = b"".join(
            payload[n * start : n * end] for payload, n in zip(payloads, sizes)
        )
        field[:], start = (
            np.frombuffer(field_bytes, field.dtype).reshape(field.shape),
            end,
        )
    return records, sizes_to_offsets(sizes)


def _field_arrays(records: np.ndarray) -> list[np.ndarray]:
    return (
        [records[name] for name in records.dtype.names]
        if records.dtype.names
        else [records]
    )


def _read_responses(messages: pa.Table, topic: int, kind: np.dtype) -> np.ndarray:
    return _deserialize_records(
        messages.filter(pc.equal(messages["topic"], topic)).sort_by("shard"), kind
    )[0]
