"""Small test corpora. All text is synthetic."""

import random
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from keepbook.operators.frames import create_small_df

DOCUMENTS_DDL = "doc_id long, text string, source string"

# Names that collide with the operators' internal columns, plus some that need quoting.
CLASHING_COLUMNS = [
    "chunk",
    "rows",
    "document",
    "line",
    "numbers",
    "flag",
    "parent",
    "pivot",
    "copy",
    "tree",
    "run",
    "queue",
    "site",
    "values",
    "first",
    "count",
    "_salt",
    "_shelved_2",
    "a.b",
    "`c` d",
]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame from ``(doc_id, text[, source])`` tuples."""
    rows_with_source = [(*row, "web")[:3] for row in rows]
    return create_small_df(spark, rows_with_source, DOCUMENTS_DDL).repartition(3)


def with_clashing_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add the clashing columns, each with its own name as its value, and a nested struct column."""
    nested = expr(
        "struct(timestamp '2026-01-02 03:04:05' AS at, map('k', array(1.5)) AS tags)"
    )
    literal_columns = [
        lit(name).alias(name) for name in (*CLASHING_COLUMNS, *extra_names)
    ]
    return df.select("*", *literal_columns, nested.alias("nested"))


def assert_clashing_columns_survive(rows: list) -> None:
    assert rows and all(row[name] == name for row in rows for name in CLASHING_COLUMNS)


def make_random_text(seed: int, num_words: int) -> str:
    """Generate random words, so that texts with different seeds have almost no overlap."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghiéß", k=rng.randint(2, 9)))
        for _ in range(num_words)
    )


def make_edge_case_documents() -> list[tuple]:
    """Build rows with nulls in each column, empty/blank/very long text, and duplicate IDs/rows."""
    passage = make_random_text(900, 60)
    return [
        (900, passage, "web"),
        (901, None, "web"),
        (902, "", None),
        (903, " \t\r\n\x0b\x0c ", "web"),
        (904, f"{make_random_text(904, 30_000)}\n{passage}", None),
        (905, "x" * 70_000, "web"),
        (906, "x" * 60 + " é😀 \x00 end", "web"),
        (907, make_random_text(907, 40), "web"),
        (907, make_random_text(907, 40), "web"),
        (908, make_random_text(908, 40), "web"),
        (908, make_random_text(909, 40), "news"),
        (None, passage, "web"),
        (None, make_random_text(910, 40), None),
        (None, None, None),
    ]


def count_values(rows: DataFrame | list, *columns: str) -> Counter:
    """Count the occurrences of each combination of values in ``columns``."""
    collected = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(tuple(row[column] for column in columns) for row in collected)
