"""Deduplicate logged conversations by prefix and render them as training text.

Services often log a full snapshot of the conversation after every turn. Each turn gets a rolling
hash of the conversation so far, and an anti-join drops every conversation whose final hash matches
a non-final turn of another. Only hashes are compared; text is shuffled once, for rendering.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    floor,
    length,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from keepbook.llm.columns import fingerprint, text_or_empty
from keepbook.llm.joins import join_lookup
from keepbook.operators.ranking import with_running_sums, with_windowed_sums
from keepbook.operators.skew import flag_matching_keys
from keepbook.sources.workspace import materialize

UNKNOWN_ROLE = "unknown"

_TURN_COLUMNS = ["conv_id", "turn", "message"]
_MAX_LONG = 2**63 - 1


@dataclass(frozen=True)
class ChatTemplate:
    """Delimiters around each turn's role and text, and the roles to train on. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    separator: str = "\n"
    closing: str = "<|im_end|>\n"
    trained_roles: tuple[str, ...] = ("assistant",)


def render_maximal_conversations(
    turns_df: DataFrame, template: ChatTemplate = ChatTemplate(), part_turns: int = 1000
) -> DataFrame:
    """Render the conversations that are not a prefix of a longer one.

    ``turns_df`` has ``conv_id``, ``turn``, ``role`` and ``text``. Conversations are compared by
    their ordered roles and texts, not by turn numbers. Among duplicates, the smallest id is kept
    and ``n_copies`` holds the count. The result has the rendered ``text``, ``n_turns`` and
    ``loss_spans``: half-open character ranges covering the trained roles' text and closing
    delimiter. Each conversation yields one row per ``part_turns`` turns, with a 0-based ``part``.

    Duplicate rows count once. Distinct turns with the same number are all kept, ordered
    deterministically by content, and null turn numbers sort last. A null text is treated as empty,
    a null role becomes ``UNKNOWN_ROLE``, and rows with a null ``conv_id`` are dropped.
    """
    role = coalesce("role", lit(UNKNOWN_ROLE))
    cleaned_df = turns_df.filter(col("conv_id").isNotNull()).select(
        "conv_id",
        coalesce(col("turn").cast("long"), lit(_MAX_LONG)).alias("turn"),
        fingerprint(role, text_or_empty()).alias("message"),
        role.alias("role"),
        text_or_empty().alias("text"),
    )
    short_df, long_df = _prefixes_by_length(
        cleaned_df.select(*_TURN_COLUMNS), part_turns
    )
    prefixes_df = materialize(short_df.unionByName(long_df).drop("turn", "message"))
    part_lookup_df = long_df.filter(col("place") > part_turns).select(
        *_TURN_COLUMNS, floor((col("place") - 1) / part_turns).alias("part")
    )
    sorted_turns = _sort_turns(collect_set(struct("turn", "role", "text")))
    parts_df = (
        join_lookup(cleaned_df, part_lookup_df, _TURN_COLUMNS, _TURN_COLUMNS)
        .groupBy("conv_id", coalesce("part", lit(0)).alias("part"))
        .agg(sorted_turns.alias("turns"))
    )
    last_part = floor((col("place") - 1) / part_turns)
    maximal_parts_df = _filter_maximal_conversations(prefixes_df).select(
        "conv_id", "n_copies", explode(sequence(lit(0), last_part)).alias("part")
    )
    return parts_df.join(maximal_parts_df, ["conv_id", "part"]).select(
        "conv_id",
        "part",
        size("turns").cast("long").alias("n_turns"),
        "n_copies",
        _render_turns(col("turns"), template).alias("text"),
        _loss_spans(col("turns"), template).alias("loss_spans"),
    )


def _prefixes_by_length(
    turns_df: DataFrame, max_short_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Compute :func:`prefix_hashes` separately for short and long conversations.

    A conversation with at most ``max_short_rows`` rows is hashed in one task after a single
    shuffle. Both paths produce the same hashes, so a short snapshot is still recognised as a
    prefix of a long conversation.
    """
    long_ids_df = (
        turns_df.groupBy("conv_id")
        .count()
        .filter(col("count") > max_short_rows)
        .drop("count")
    )
    flagged_df = flag_matching_keys(turns_df, long_ids_df, "is_long")
    short_df = (
        flagged_df.filter(~col("is_long"))
        .select(*_TURN_COLUMNS)
        .repartition("conv_id")
        .distinct()
    )
    long_df = flagged_df.filter("is_long").select(*_TURN_COLUMNS).distinct()
    return prefix_hashes(short_df, with_windowed_sums), materialize(
        prefix_hashes(long_df)
    )


def prefix_hashes(
    turns_df: DataFrame, with_sums: Callable[..., DataFrame] = with_running_sums
) -> DataFrame:
    """Add each turn's 1-based position (``place``), ``is_last`` flag and ``prefix`` hash.

    The prefix hash sums two 64-bit hashes of each message and its position. A running sum can be
    computed across tasks, so this tolerates any skew in conversation size.
    """
    unit_counts_df = turns_df.withColumn("turns", lit(1))
    numbered_df = with_sums(unit_counts_df, ["conv_id"], ["turn", "message"], ["turns"])
    turn_hash = fingerprint("running_turns", "message")
    hashes_df = numbered_df.select(
        *_TURN_COLUMNS,
        col("running_turns").alias("place"),
        (col("running_turns") == col("total_turns")).alias("is_last"),
        *[
            turn_hash[field].cast("decimal(20,0)").alias(field)
            for field in ("high", "low")
        ],
    )
    return with_sums(hashes_df, ["conv_id"], ["place"], ["high", "low"]).select(
        *_TURN_COLUMNS,
        "place",
        "is_last",
        fingerprint("running_high", "running_low").alias("prefix"),
    )


def _filter_maximal_conversations(prefixes_df: DataFrame) -> DataFrame:
    grouped_last_turns = prefixes_df.filter("is_last").groupBy("prefix", "place")
    deduplicated_df = grouped_last_turns.agg(
        F.min("conv_id").alias("conv_id"), count("*").alias("n_copies")
    )
    proper_prefixes_df = (
        prefixes_df.filter(~col("is_last")).select("prefix", "place").distinct()
    )
    return deduplicated_df.join(proper_prefixes_df, ["prefix", "place"], "left_anti")


def _sort_turns(turns: Column) -> Column:
    """Sort turns in the order used for prefix hashing. Rehashing is cheaper than shuffling hashes."""

    def add_sort_key(turn: Column) -> Column:
        turn_number, role, text = (
            turn[name].alias(name) for name in ("turn", "role", "text")
        )
        return struct(turn_number, fingerprint(role, text).alias("message"), role, text)

    return sort_array(transform(turns, add_sort_key))


def _render_header(turn: Column, template: ChatTemplate) -> Column:
    return concat(lit(template.opening), turn["role"], lit(template.separator))


def _render_body(turn: Column, template: ChatTemplate) -> Column:
    return concat(turn["text"], lit(template.closing))


def _render_turns(turns: Column, template: ChatTemplate) -> Column:
    rendered_turns = transform(
        turns,
        lambda turn: concat(
            _render_header(turn, template), _render_body(turn, template)
        ),
    )
    return array_join(rendered_turns, "")


def _loss_spans(turns: Column, template: ChatTemplate) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["length"] + length(_render_header(turn, template))
        end = start + length(_render_body(turn, template))
        extended_spans = array_append(
            acc["spans"], struct(start.alias("start"), end.alias("end"))
        )
        is_trained_role = turn["role"].isin(*template.trained_roles)
        spans = when(is_trained_role, extended_spans).otherwise(acc["spans"])
        return struct(end.alias("length"), spans.alias("spans"))

    empty_spans = array().cast("array<struct<start:long,end:long>>")
    initial_state = struct(
        lit(0).cast("long").alias("length"), empty_spans.alias("spans")
    )
    return aggregate(turns, initial_state, accumulate_spans)["spans"]
