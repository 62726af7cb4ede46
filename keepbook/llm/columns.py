"""Shared column expressions, and helpers that protect passthrough columns from name collisions."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    lit,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

WORD = r"[^\x20\x09-\x0D]+"

_CORE_COLUMNS = ("doc_id", "text")


def passthrough_alias(docs_df: DataFrame, name: str) -> str:
    """Return the alias that :func:`alias_passthrough_columns` gives a column of ``docs_df``."""
    return _passthrough_aliases(docs_df)[
        [column.lower() for column in docs_df.columns].index(name.lower())
    ]


def alias_passthrough_columns(docs_df: DataFrame) -> DataFrame:
    """Alias all columns but ``doc_id`` and ``text`` to avoid collisions with intermediate columns."""
    return docs_df.toDF(*_passthrough_aliases(docs_df))


def restore_passthrough_columns(
    df: DataFrame, docs_df: DataFrame, *added_columns: str
) -> DataFrame:
    """Restore the ``docs_df`` columns and append ``added_columns``, replacing any of the same name."""
    restored_columns = [
        col(alias).alias(name)
        for alias, name in zip(_passthrough_aliases(docs_df), docs_df.columns)
        if name.lower() not in added_columns
    ]
    return df.select(*restored_columns, *added_columns)


def _passthrough_aliases(docs_df: DataFrame) -> list[str]:
    return [
        name.lower() if name.lower() in _CORE_COLUMNS else f"_shelved_{index}"
        for index, name in enumerate(docs_df.columns)
    ]


def fingerprint(*values: Column | str) -> Column:
    """Return a 128-bit hash as a non-null struct of two longs."""
    return struct(
        xxhash64(lit(1), *values).alias("high"), xxhash64(lit(2), *values).alias("low")
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def trimmed(line: Column) -> Column:
    """Strip leading and trailing ASCII whitespace from ``line``."""
    return btrim(line, lit(string.whitespace))


def remove_lines(text: Column, line_numbers: Column) -> Column:
    """Remove lines by zero-based index. If ``line_numbers`` is null, return ``text`` unchanged."""

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), line_numbers
        )
        return array_join(
            transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    return when(line_numbers.isNull(), text).otherwise(
        let(split(text, "\n"), join_remaining_lines)
    )
