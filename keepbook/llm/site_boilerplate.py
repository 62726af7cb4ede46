"""Remove boilerplate lines that occur on many distinct sites.

Distinct sites per line are estimated with HyperLogLog sketches. Tasks build partial sketches and
the aggregation merges them, so a line that appears on every page costs one small sketch per task.
Estimates far from the threshold are used directly; only lines near it get an exact distinct count.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_set,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
)

from keepbook.llm.columns import (
    alias_passthrough_columns,
    passthrough_alias,
    trimmed,
    restore_passthrough_columns,
    remove_lines,
)
from keepbook.llm.lines import flagged, hashed_lines, join_document_facts
from keepbook.sources.workspace import materialize

# Estimates within this many standard errors of the threshold are verified with an exact count.
STANDARD_ERRORS = 6


def remove_cross_site_lines(
    docs: DataFrame, site: str = "source", min_sites: int = 10, sketch_bits: int = 10
) -> DataFrame:
    """Remove every line that occurs on at least ``min_sites`` distinct values of ``site``.

    Lines are split on line feeds and compared after trimming whitespace. Blank lines are kept.
    All rows are returned with the cleaned ``text`` and ``n_lines_removed``, which overwrites any
    column of that name. Null text stays null. Null sites are not counted, but their documents are
    still cleaned. Duplicate rows and null or duplicate ids do not affect which lines are removed.
    """
    input_df = alias_passthrough_columns(docs)
    site_col = col(passthrough_alias(docs, site))
    lines_df = hashed_lines(input_df, site_col, trimmed)
    removals_df = (
        flagged(lines_df, find_cross_site_lines(lines_df, min_sites, sketch_bits))
        .filter("flag")
        .groupBy("document")
        .agg(collect_set("number").alias("numbers"))
    )
    cleaned_df = join_document_facts(input_df, site_col, removals_df).withColumns(
        {
            "text": remove_lines(col("text"), col("numbers")),
            "n_lines_removed": coalesce(array_size("numbers"), lit(0)).cast("long"),
        }
    )
    return restore_passthrough_columns(cleaned_df, docs, "n_lines_removed")


def find_cross_site_lines(
    lines_df: DataFrame, min_sites: int, sketch_bits: int
) -> DataFrame:
    """Return each ``line`` with at least ``min_sites`` distinct values of ``site``.

    Each sketch has ``2**sketch_bits`` registers; fewer registers mean more exact counting.
    """
    margin = max(STANDARD_ERRORS * 1.04 / math.sqrt(2**sketch_bits) * min_sites, 1)
    estimate = hll_sketch_estimate(hll_sketch_agg("site", sketch_bits))
    estimates_df = lines_df.groupBy("line").agg(estimate.alias("sites"))
    candidates_df = materialize(estimates_df.filter(col("sites") >= min_sites - margin))
    is_above_margin = col("sites") > min_sites + margin
    verified_df = (
        flagged(lines_df, candidates_df.filter(~is_above_margin).select("line"))
        .filter("flag")
        .groupBy("line")
        .agg(count_distinct("site").alias("sites"))
        .filter(col("sites") >= min_sites)
    )
    return candidates_df.filter(is_above_margin).unionByName(verified_df).select("line")
