"""Tests for cross-site boilerplate removal and quality rules, using hand-computed cases."""

from collections import Counter

import pytest
from pyspark.sql.functions import (
    col,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    least,
    lit,
    sequence,
    xxhash64,
)

from keepbook.llm.columns import fingerprint
from keepbook.llm.joins import join_lookup
from keepbook.llm.quality import QualityRules, apply_quality_rules
from keepbook.llm.site_boilerplate import remove_cross_site_lines, find_cross_site_lines
from tests.llm import corpora
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    make_random_text,
    count_values,
)


def test_removes_lines_by_distinct_site_count_not_frequency(spark):
    rows = [
        (n, f"own {n}\n \n  Log in\r\nrare\n" if n < 2 else "Log in", f"s{n}")
        for n in range(3)
    ]
    rows += [(n, "rare\nrare", "s0") for n in range(3, 40)] + [
        (40, "rare\nLog in", None)
    ]
    result = {
        r.doc_id: r
        for r in remove_cross_site_lines(documents(spark, rows), min_sites=3).collect()
    }
    assert [(result[n].text, result[n].n_lines_removed) for n in (0, 2, 3, 40)] == [
        ("own 0\n \nrare\n", 1),
        ("", 1),
        ("rare\nrare", 0),
        ("rare", 1),
    ]


def test_site_threshold_is_exact_despite_hll_estimation_error(spark):
    sites = explode(sequence(lit(1), col("id"))).alias("number")
    lines = (
        spark.range(200, 900, 3)
        .select(col("id").alias("document"), fingerprint("id").alias("line"), sites)
        .withColumn("site", xxhash64("document", "number"))
    )
    estimates = lines.groupBy("document").agg(
        hll_sketch_estimate(hll_sketch_agg("site", 7)).alias("sites")
    )
    assert (
        estimates.where((col("sites") >= 500) != (col("document") >= 500)).count() > 0
    )
    actual = (
        lines.join(find_cross_site_lines(lines, 500, 7), "line")
        .select("document")
        .distinct()
    )
    assert sorted(row.document for row in actual.collect()) == list(range(500, 900, 3))


def test_boilerplate_removal_handles_edge_case_documents(spark):
    rows = make_edge_case_documents() + [(1, make_random_text(900, 60), "news")]
    docs = corpora.with_clashing_columns(documents(spark, rows), "n_lines_removed")
    result = remove_cross_site_lines(docs, min_sites=2).collect()
    assert count_values(result, "doc_id", "text") == Counter(
        (
            n,
            text
            and "\n".join(
                line for line in text.split("\n") if line != make_random_text(900, 60)
            ),
        )
        for n, text, _ in rows
    )
    corpora.assert_clashing_columns_survive(result)


def test_computes_text_quality_metrics(spark):
    cases = {
        None: (0, 0, 0, 0, 0, True),
        " \n\t\n \n": (0, 0, 0, 0, 0, True),
        "é😀 #a| b\n<>\n<>\n <>": (5, 13, 8, 1, 0, True),
        "a a a a a a": (6, 6, 0, 0, 6, True),
        "a b c d e f X a b c d e\nf Y": (14, 14, 0, 0, 12, True),
        "a b c d e " * 2 + " ".join(map(str, range(10, 50))): (50, 90, 0, 0, 10, False),
        "a b c d e " * 2 + " ".join(map(str, range(10, 49))): (49, 88, 0, 0, 10, True),
        "0 1 2 3 4 5 6 7 8 9": (10, 10, 0, 0, 0, False),
    }
    metric_cols = (
        "n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
    )
    result = apply_quality_rules(documents(spark, list(enumerate(cases))))
    assert count_values(result, "text", *metric_cols) == Counter(
        (text, *expected) for text, expected in cases.items()
    )


def test_removes_frequent_lines_per_host_and_rejects_documents_left_too_short(spark):
    footer = "Page {} of this site is brought to you by our kind and generous sponsors"
    rows = [
        (n, f"{make_random_text(n, 40)}\n{footer.format(n * 7)}", "shop")
        for n in range(2)
    ]
    rows += [
        (2, f" {footer.format(5).upper()}\nshort", "shop"),
        (3, footer.format(1), "blog"),
    ]
    rows += [(4, footer.format(1), "wiki")] * 5 + [
        (5 + n, footer.format(n), None) for n in range(3)
    ]
    result = apply_quality_rules(
        documents(spark, rows), rules=QualityRules(max_host_documents=2)
    )
    by_id = {row.doc_id: row for row in result.collect()}
    assert [
        (by_id[n].text, by_id[n].n_lines_removed, by_id[n].kept)
        for n in (0, 2, 3, 4, 5)
    ] == [
        (make_random_text(0, 40), 1, True),
        ("short", 1, False),
        (footer.format(1), 0, True),
        (footer.format(1), 0, True),
        ("", 1, False),
    ]


def test_quality_rules_handle_edge_cases_without_python_udfs(spark):
    docs = corpora.with_clashing_columns(
        documents(spark, make_edge_case_documents()), "kept", "n_words"
    )
    quality_df = apply_quality_rules(docs)
    result = quality_df.collect()
    assert count_values(result, "doc_id", "text", "kept") == Counter(
        (n, text, len((text or "").split()) >= 10)
        for n, text, _ in make_edge_case_documents()
    )
    corpora.assert_clashing_columns_survive(result)
    plan = quality_df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("Python", "Arrow", "Pandas"))


@pytest.mark.parametrize("operator", [remove_cross_site_lines, apply_quality_rules])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(documents(spark, [])).collect() == []


def test_salted_join_fallback_matches_broadcast_join(spark):
    facts = spark.range(9_000).select(
        "id", fingerprint(least("id", lit(50))).alias("key")
    )
    lookup = spark.range(0, 60, 2).select(
        fingerprint("id").alias("key"), col("id").alias("value")
    )
    broadcast, salted = (
        join_lookup(facts, lookup, ["key"], ["id"], limit) for limit in (100, 0)
    )
    assert count_values(salted, "id", "value") == count_values(broadcast, "id", "value")
