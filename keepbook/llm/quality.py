"""Quality rules for text repetition and per-host line frequency, using built-in Spark functions."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_distinct,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from keepbook.llm.columns import (
    WORD,
    let,
    alias_passthrough_columns,
    passthrough_alias,
    text_or_empty,
    trimmed,
    restore_passthrough_columns,
    remove_lines,
)
from keepbook.llm.lines import flagged, hashed_lines, join_document_facts

SYMBOL = r"[#*$%&|<>]"
REPEAT_WINDOW_WORDS = 5


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the base rules and the line-frequency rule."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_host_documents: int = 20
    min_remaining_share: float = 0.5


def apply_quality_rules(
    docs: DataFrame, host: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute text metrics, remove each host's frequent lines, and flag documents as ``kept``.

    The :func:`text_metrics` columns describe the original text. ``base_failed`` is true if a
    document has too few words or too many repeated words. A line is removed from ``text`` if its
    :func:`normalised_line` form occurs in more than ``max_host_documents`` distinct documents of
    the same ``host``; ``n_lines_removed`` counts these lines. A document is ``depleted`` if less
    than ``min_remaining_share`` of its characters remain, and ``kept`` if it is neither
    ``depleted`` nor ``base_failed``.

    All rows are returned, and the new columns overwrite any with the same names. Null text stays
    null, has no words and fails the base rules. Null hosts are grouped as a single host. Rows with
    the same id, text and host count as one document; ids may be null.
    """
    input_df = alias_passthrough_columns(docs)
    host_col = col(passthrough_alias(docs, host))
    lines_df = hashed_lines(input_df, host_col, normalised_line).fillna({"site": 0})
    frequent_lines_df = (
        lines_df.groupBy("site", "line")
        .agg(count_distinct("document").alias("documents"))
        .filter(col("documents") > rules.max_host_documents)
        .drop("documents")
    )
    remaining_chars = F.sum(when(col("flag"), 0).otherwise(col("characters")))
    removals_df = (
        flagged(lines_df, frequent_lines_df)
        .groupBy("document")
        .agg(
            collect_set(when(col("flag"), col("number"))).alias("numbers"),
            (remaining_chars < rules.min_remaining_share * F.sum("characters")).alias(
                "depleted"
            ),
        )
        .filter(F.size("numbers") > 0)
    )

    metrics = text_metrics(text_or_empty())
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    base_failed = (col("n_words") < rules.min_words) | too_repetitive
    depleted = coalesce("depleted", lit(False))
    result_columns = {
        "base_failed": base_failed,
        "kept": ~base_failed & ~depleted,
        "n_lines_removed": coalesce(array_size("numbers"), lit(0)).cast("long"),
        "depleted": depleted,
    }
    metrics_df = input_df.select("*", inline(array(metrics)))
    result_df = join_document_facts(metrics_df, host_col, removals_df).withColumns(
        {"text": remove_lines(col("text"), col("numbers")), **result_columns}
    )
    return restore_passthrough_columns(
        result_df, docs, *metrics_df.columns[len(input_df.columns) :], *result_columns
    )


def normalised_line(line: Column) -> Column:
    """Lowercase a line, trim and collapse its whitespace, and replace each run of digits with 0."""
    words = array_join(regexp_extract_all(line, lit(WORD), 0), " ")
    return regexp_replace(lower(words), "[0-9]+", "0")


def text_metrics(text: Column) -> Column:
    """Return a struct of quality metrics for non-null text.

    ``n_words`` counts runs of characters other than ASCII whitespace, and ``word_chars`` counts
    their code points. ``n_symbols`` counts characters matching ``SYMBOL``. ``n_dup_lines`` counts
    non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts words covered by
    5-grams that occur more than once in the text.
    """
    lines = F.filter(split(text, "\n"), lambda line: trimmed(line) != "")

    def build_metrics(words: Column) -> Column:
        metrics = {
            "n_words": F.size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL)),
            "n_dup_lines": let(lines, _count_duplicates),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *[count.cast("long").alias(name) for name, count in metrics.items()]
        )

    return let(regexp_extract_all(text, lit(WORD), 0), build_metrics)


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(array_distinct(values))


def _count_repeated_words(words: Column) -> Column:
    size = REPEAT_WINDOW_WORDS
    first_words = F.slice(words, 1, greatest(F.size(words) - size + 1, lit(0)))
    windows = transform(
        first_words,
        lambda word, pos: concat_ws(
            " ", word, *[words[pos + i] for i in range(1, size)]
        ),
    )
    return let(
        windows,
        lambda ngrams: when(_count_duplicates(ngrams) == 0, 0).otherwise(
            _count_covered_words(ngrams)
        ),
    )


def _count_covered_words(ngrams: Column) -> Column:
    """Count the words covered by duplicate n-grams, sorting to make duplicates adjacent."""
    size = REPEAT_WINDOW_WORDS
    indexed_ngrams = transform(
        ngrams, lambda ngram, pos: struct(ngram.alias("words"), pos.alias("at"))
    )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            prev_words, next_words = (
                get(sorted_ngrams, i + offset)["words"] for offset in (-1, 1)
            )
            return (prev_words == ngram["words"]) | (next_words == ngram["words"])

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["at"])

    def sum_coverage(starts: Column) -> Column:
        # The lookup past the last start returns null, which least() ignores.
        word_counts = transform(
            starts, lambda pos, i: least(get(starts, i + 1) - pos, lit(size))
        )
        return aggregate(word_counts, lit(0), lambda total, count: total + count)

    return let(let(sort_array(indexed_ngrams), find_duplicate_starts), sum_coverage)
