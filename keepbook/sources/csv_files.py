"""Lossless reading and writing of CSV files with a header row.

Quotes are escaped by doubling, as in RFC 4180. Backslashes and leading or trailing whitespace are
preserved. An empty field is null, and a quoted empty field is the empty string.
"""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    get,
    lag,
    last,
    left,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from keepbook.functions.csv_text import ends_inside_quotes, parse_field, split_fields
from keepbook.functions.lookups import any_of
from keepbook.operators.ranking import with_running_sums
from keepbook.operators.skew import flag_matching_keys
from keepbook.sources.schemas import TableSpec
from keepbook.sources.workspace import materialize

_CSV_OPTIONS = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write a DataFrame with a flat schema to a CSV directory, overwriting existing output."""
    df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, ddl: str | None = None) -> DataFrame:
    """Read CSV files, applying the ``ddl`` schema by column position.

    Without a schema, columns are strings named from the header. A malformed record fails the job.
    """
    # Spark reads empty strings as null unless nullValue is set to a different sentinel.
    reader = spark.read.options(
        **_CSV_OPTIONS,
        multiLine=True,
        nullValue=uuid.uuid4().hex,
        emptyValue="",
        mode="FAILFAST",
    )
    return (reader.schema(ddl) if ddl else reader).csv(path)


def read_delivery(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Read a source table by column position, keeping malformed records' raw text in ``unparsed``.

    Supports LF and CRLF line endings. Even a single file can be read in parallel.
    """
    fields_col = explode(array(split_fields(col("record"), keep_quoted_empty=True)))
    records_df = read_records(spark, path).select("record", fields_col.alias("fields"))
    raw_values = [get("fields", i) for i in range(len(spec.fields))]
    values = [
        (
            parse_field(raw, field.type)
            if field.type == "date"
            else raw.try_cast(field.type)
        )
        for raw, field in zip(raw_values, spec.fields)
    ]
    cast_failures = [
        raw.isNotNull() & value.isNull() for raw, value in zip(raw_values, values)
    ]
    is_malformed = any_of(
        [~array_size("fields").eqNullSafe(len(raw_values)), *cast_failures]
    )
    unparsed = when(is_malformed, col("record"))
    return records_df.select(*values, unparsed).toDF(*spec.columns, "unparsed")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read raw CSV records into a ``record`` column, skipping headers and keeping quoted newlines.

    Spark's ``multiLine`` mode would read each file in a single task and alter those newlines.
    If an initial scan finds none, each line is a record and no shuffle is needed.
    """
    line = col("value")
    lines_df = spark.read.text(path, lineSep="\n")
    if lines_df.filter(ends_inside_quotes(line)).isEmpty():
        sentinel = uuid.uuid4().hex
        options = {
            **_CSV_OPTIONS,
            "quote": "",
            "sep": sentinel,
            "nullValue": sentinel,
            "lineSep": "\n",
        }
        records_df = spark.read.options(**options).schema("value string").csv(path)
    else:
        records_df = _merge_multiline_records(lines_df)
    stripped_line = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(
        line
    )
    return records_df.filter(line.rlike(r"[^\x00-\x20]")).select(
        stripped_line.alias("record")
    )


def _merge_multiline_records(text_df: DataFrame) -> DataFrame:
    """Reassemble physical lines into CSV records and drop each file's header.

    For each line, compute whether it ends inside quotes for both possible starting states.
    Propagating that state within each file split, then across splits, gives the record boundaries.
    """
    line = col("value")
    lines_df = text_df.select(
        xxhash64("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        pmod(monotonically_increasing_id(), lit(2**33)).alias("place"),
        line,
        ends_inside_quotes(line).alias("if_outside"),
        (~line.contains('"') | ends_inside_quotes(concat(lit('"'), line))).alias(
            "if_inside"
        ),
    )
    lines_df = materialize(
        _propagate_quote_state(
            lines_df, Window.partitionBy("file", "split").orderBy("place")
        )
    )
    splits_df = lines_df.groupBy("file", "split").agg(
        *[max_by(name, "place").alias(name) for name in ("if_outside", "if_inside")]
    )
    splits_df = _propagate_quote_state(
        splits_df, Window.partitionBy("file").orderBy("split")
    )
    flagged_df = flag_matching_keys(
        lines_df,
        splits_df.filter("before_if_outside").select("file", "split"),
        "carried",
    )

    def is_inside_quotes(prefix: str) -> Column:
        inside = col(f"{prefix}if_inside")
        outside = col(f"{prefix}if_outside")
        return when(col("carried"), inside).otherwise(outside)

    is_complete_record = ~is_inside_quotes("before_") & ~is_inside_quotes("")
    is_header = col("is_first") & (col("split") == 0)
    fragments_df = flagged_df.filter(~is_complete_record).select(
        "file",
        "split",
        "place",
        "value",
        is_header.alias("is_header"),
        (~is_inside_quotes("before_")).cast("int").alias("starts"),
    )
    sorted_lines = sort_array(collect_list(struct("split", "place", "value")))
    multiline_df = (
        with_running_sums(fragments_df, ["file"], ["split", "place"], ["starts"])
        .groupBy("file", "running_starts")
        .agg(
            array_join(sorted_lines.value, "\n").alias("value"),
            F.max("is_header").alias("is_header"),
        )
        .filter(~col("is_header"))
    )
    return (
        flagged_df.filter(is_complete_record & ~is_header)
        .select(line)
        .union(multiline_df.select(line))
    )


def _propagate_quote_state(segments_df: DataFrame, window: WindowSpec) -> DataFrame:
    """Make ``if_outside`` and ``if_inside`` cumulative through each segment (a line or a split).

    A segment preserves the quote state, toggles it, or sets it unconditionally. The cumulative
    state is therefore the last value set, with any later toggles applied. The ``before_`` columns
    hold the state at the start of each segment.
    """
    outside = col("if_outside")
    inside = col("if_inside")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    flipped = count_if(outside & ~inside).over(running_window) % 2 == 1
    last_set = last(when(outside == inside, outside != col("flipped")), True).over(
        running_window
    )
    initial_states = {"if_outside": False, "if_inside": True}
    return (
        segments_df.withColumns(
            {"flipped": flipped, "is_first": row_number().over(window) == 1}
        )
        .withColumn("last_set", last_set)
        .withColumns(
            {
                n: coalesce("last_set", lit(s)) != col("flipped")
                for n, s in initial_states.items()
            }
        )
        .withColumns(
            {
                f"before_{n}": lag(n, default=s).over(window)
                for n, s in initial_states.items()
            }
        )
        .drop("flipped", "last_set")
    )
