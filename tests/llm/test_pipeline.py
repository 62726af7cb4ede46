"""Compare corpus queries with SQL and Python references, and test the pipeline end to end."""

import hashlib
import zlib
from collections import Counter
from itertools import compress

import duckdb
import pandas as pd
import pytest
from pyspark.sql.functions import length
from tokenizers import Tokenizer

import corpus_pipeline
from keepbook.llm import plain_sql, queries
from keepbook.llm.word_bpe import tokenizer_path
from keepbook.operators.frames import create_small_df
from tests.comparing import assert_same_rows, records
from tests.llm import corpora
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    make_random_text,
    count_values,
)
from tests.llm.test_span_dedup import reference_duplicate_coverage
from tests.llm.test_toxicity import make_toxic_text


def sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


@pytest.mark.parametrize(
    "query, statement",
    [
        (
            queries.documents_without_boilerplate,
            plain_sql.DOCUMENTS_WITHOUT_BOILERPLATE,
        ),
        (queries.quality_verdicts, plain_sql.QUALITY_VERDICTS),
        (queries.repeated_window_report, plain_sql.REPEATED_WINDOW_REPORT),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, small_dir, query, statement):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS SELECT * FROM '{small_dir}/documents.parquet'"
        )
        result = connection.execute(statement)
        columns = [column[0] for column in result.description]
        expected = [dict(zip(columns, row)) for row in result.fetchall()]
    assert_same_rows(records(query(spark, small_dir)), expected)


def test_token_and_retained_byte_digests_match_reference(spark, tiny_dir):
    docs = pd.read_parquet(f"{tiny_dir}/documents.parquet")
    tokenizer = Tokenizer.from_file(tokenizer_path())
    encoded = [
        tokenizer.encode(text, add_special_tokens=False).ids for text in docs.text
    ]
    assert Counter(
        map(tuple, queries.token_digests(spark, tiny_dir).collect())
    ) == Counter(
        (
            doc_id,
            len(ids),
            sha256(" ".join(map(str, ids)).encode()),
            sha256(tokenizer.decode(ids, False).encode()),
        )
        for doc_id, ids in zip(docs.doc_id, encoded)
    )
    assert Counter(
        map(tuple, queries.repeated_byte_report(spark, tiny_dir).collect())
    ) == Counter(
        (
            doc_id,
            len(data),
            dup_mask.sum(),
            (b"\0" + dup_mask.tobytes()).count(b"\0\1"),
            sha256(bytes(compress(data, ~dup_mask))),
        )
        for doc_id, data, dup_mask in reference_duplicate_coverage(
            list(zip(docs.doc_id, docs.text)), bytes, 50
        )
    )


def run_pipeline_on_rows(
    spark, tmp_path, rows: list[tuple], labels: list[tuple]
) -> dict:
    """Run the pipeline on the given documents and labels and return the output rows by stage."""
    docs = documents(spark, rows).withColumn("n_chars", length("text").cast("long"))
    docs = corpora.with_clashing_columns(docs, "n_removed", "n_lines_removed", "score")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    create_small_df(spark, labels, "doc_id long, toxic int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
    stages = {
        name: spark.read.parquet(str(tmp_path / "out" / name))
        for name, _ in corpus_pipeline.STAGES
    }
    assert all(stage.dtypes == docs.dtypes for stage in list(stages.values())[:-1])
    return {name: stage.collect() for name, stage in stages.items()}


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    clean = [
        (n, f"{make_random_text(n, 80)}\nAll rights reserved", f"site{n % 12}")
        for n in range(120)
    ]
    toxic = [(n, make_toxic_text(n)) for n in range(200, 240)]
    injected = [(300, "All rights reserved"), (301, f"{make_random_text(0, 80)} too")]
    injected += [
        (302, f"{make_random_text(302, 70)} {make_random_text(1, 30)}"),
        (303, make_random_text(2, 40)),
    ]
    labels = [(row[0], int(row in toxic)) for row in clean + toxic]
    stages = run_pipeline_on_rows(
        spark, tmp_path, clean + toxic + injected + make_edge_case_documents(), labels
    )

    ids = [
        Counter(row[0] for row in clean + toxic + injected + make_edge_case_documents())
    ]
    ids += [
        Counter(row.doc_id for row in stage) for stage in list(stages.values())[:-1]
    ]
    assert [set(before - after) for before, after in zip(ids, ids[1:])] == [
        set(range(200, 240)),
        {300},
        {301, 902, 903, 907, 908},
        {303, None},
    ]
    final = stages["substring_dedup"]
    assert {
        (5, make_random_text(5, 80)),
        (302, make_random_text(302, 70) + " "),
    } <= set(count_values(final, "doc_id", "text"))
    assert all(row.n_chars == len(row.text) for row in final if row.text is not None)
    corpora.assert_clashing_columns_survive(final)
    assert (
        Counter(piece.doc_id for piece in stages["packing"] if piece.start == 0)
        == ids[-1]
    )
    assert all(piece.ids_crc32 == zlib.crc32(piece.ids) for piece in stages["packing"])


def test_empty_corpus_produces_empty_outputs(spark, tmp_path):
    assert not any(run_pipeline_on_rows(spark, tmp_path, [], []).values())
