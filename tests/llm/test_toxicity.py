"""Evaluate positive-unlabelled learning on held-out documents, using made-up insults."""

import random
import zlib
from collections import Counter

import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, crc32, when

from keepbook.llm import queries, toxicity
from keepbook.llm.toxicity import ToxicityModel, TrainingConfig
from keepbook.operators.frames import create_small_df
from tests.llm import corpora
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    make_random_text,
    count_values,
)

INSULTS = ["zorkwit", "Quuxling", "XYZZY"]


def make_toxic_text(seed: int) -> str:
    return f"{make_random_text(seed, 20)} {', '.join(random.Random(seed).choices(INSULTS, k=2))}!"


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    """Train a model on a corpus where 20% of texts are toxic and only 20% of those are labelled."""
    rows = [
        (n, make_random_text(n, 20) if n % 5 else make_toxic_text(n))
        for n in range(1_000, 2_500)
    ] + make_edge_case_documents()
    positives_df = create_small_df(
        spark, zip([*range(1_000, 2_500, 25), 1_000, None, -1]), "doc_id long"
    )
    docs = corpora.with_clashing_columns(documents(spark, rows), "positive")
    return toxicity.train_toxicity_model(
        docs, positives_df, 0.2, TrainingConfig(max_unlabelled=1_200)
    )


def test_unlabelled_toxic_texts_are_not_learned_as_negatives(model):
    assert model.scores(pa.array([make_toxic_text(n) for n in range(100)])).min() > 0.5
    assert (
        model.scores(pa.array([make_random_text(n, 20) for n in range(100)])).max()
        < 0.1
    )


def test_detects_insult_at_end_of_long_text(model):
    clean, toxic = model.scores(
        pa.array(
            [
                make_random_text(1, 200_000) + suffix
                for suffix in ("", make_toxic_text(2))
            ]
        )
    )
    assert clean < 0.1 and toxic > 0.5


def test_reloaded_model_scores_and_preserves_edge_case_documents(
    spark, model, tmp_path
):
    model.save(spark, str(tmp_path / "model.json"))
    loaded = ToxicityModel.load(spark, str(tmp_path / "model.json"))
    docs = corpora.with_clashing_columns(
        documents(spark, [*make_edge_case_documents(), (1, make_toxic_text(1))]),
        "score",
    )
    scores = toxicity.score_toxicity(docs, loaded).collect()
    assert [row.score for row in scores] == model.scores(
        pa.array([r.text for r in scores])
    ).tolist()
    non_toxic_rows = toxicity.drop_toxic(docs, loaded, 0.3).collect()
    assert count_values(non_toxic_rows, "doc_id", "text", "source") == Counter(
        make_edge_case_documents()
    )
    corpora.assert_clashing_columns_survive(non_toxic_rows)


@pytest.mark.parametrize("rows", [[], make_edge_case_documents()])
def test_scores_equal_class_prior_without_positive_labels(spark, rows):
    docs = documents(spark, rows)
    prior_model = toxicity.train_toxicity_model(
        docs, create_small_df(spark, [], "doc_id long"), 0.1
    )
    scores = [row.score for row in toxicity.score_toxicity(docs, prior_model).collect()]
    assert scores == pytest.approx([0.1] * len(rows))


def test_accuracy_on_held_out_documents(spark, medium_dir):
    scored = queries.toxicity_scores(spark, medium_dir).toPandas()
    assert list(scored.held_out) == [
        zlib.crc32(b"%d" % n) % 4 == 2 for n in scored.doc_id
    ]
    assert (
        scored.score.between(0, 1).all()
        and (scored.predicted == (scored.score >= 0.3)).all()
    )
    holdout = scored[scored.held_out].merge(
        pd.read_parquet(f"{medium_dir}/labels.parquet")
    )
    assert holdout.predicted[holdout.toxic == 1].mean() > 0.88
    assert holdout.predicted[holdout.toxic == 0].mean() < 0.02


def test_model_is_independent_of_held_out_labels_and_partitioning(spark, small_dir):
    docs, labels = (
        queries.read_table(spark, small_dir, name) for name in ("documents", "labels")
    )
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    flipped_labels = labels.withColumn(
        "toxic", when(is_held_out, 1 - col("toxic")).otherwise(col("toxic"))
    )
    assert queries.toxicity_model(
        docs.repartition(5), flipped_labels
    ) == queries.toxicity_model(docs, labels)
