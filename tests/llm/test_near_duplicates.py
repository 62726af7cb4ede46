"""Compare text and vector near-deduplication and connected components with brute force."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from keepbook.llm import darts, near_dedup
from keepbook.llm.components import EDGE_SCHEMA, connected_components
from keepbook.llm.embedding_dedup import (
    CollisionSearch,
    collision_counts,
    near_duplicate_vectors,
)
from keepbook.llm.near_dedup import (
    NearDuplicateConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)
from keepbook.operators.frames import create_small_df
from tests.llm import corpora
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    make_random_text,
    count_values,
)

VECTORS_DDL = "vec_id long, embedding array<double>, label int"


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(component) for node, component in components.items()}


def shingle_weights(text: str, weighting: str = "count") -> Counter:
    words = text.lower().encode().split()
    counts = Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))
    return Counter(
        dict(zip(counts, darts.WEIGHTINGS[weighting](np.array(list(counts.values())))))
    )


def weighted_jaccard(left: Counter, right: Counter) -> float:
    intersection = sum(
        min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
    )
    return intersection / (left.total() + right.total() - intersection)


def apply_word_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{seed}"
    return " ".join(words)


def test_connected_components_handles_chains_large_stars_and_degenerate_edges(spark):
    rng = random.Random(0)
    chain = rng.sample(range(5_000, 6_000), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((4_500, n) for n in range(4_400)),
        (7_000, 7_000),
        (-1, -2),
    ]
    actual = connected_components(
        create_small_df(spark, [*edges, *edges[:9], (None, 3)], EDGE_SCHEMA)
    )
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert count_values(actual, "node", "parent") == Counter(
        p for p in expected.items() if p[0] != p[1]
    )


@pytest.mark.parametrize("weighting", darts.WEIGHTINGS)
def test_signature_match_rate_approximates_weighted_jaccard(weighting):
    base = make_random_text(1, 300)
    phrase = " la li lu le lo"
    texts = [
        base,
        apply_word_edits(base, 1, 9),
        base + phrase * 3,
        base + phrase * 60,
        "a b",
        "A\nb",
        "",
    ]
    regions = darts.shingle_regions(pa.array(texts), 5, weighting)
    signatures = darts.signatures(regions, 4_096)
    exact = darts.pairwise_jaccard(regions)
    for i, j in combinations(range(len(texts)), 2):
        expected = weighted_jaccard(
            *(shingle_weights(texts[n], weighting) for n in (i, j))
        )
        assert exact[i, j] == pytest.approx(expected)
        assert (signatures[i] == signatures[j]).mean() == pytest.approx(
            expected, abs=0.03
        )
    unbatched = darts.signatures(
        darts.shingle_regions(pa.array(texts[3:4]), 5, weighting), 4_096
    )
    assert np.array_equal(unbatched[0], signatures[3])


@pytest.mark.parametrize("block_documents", [512, 6])
def test_near_duplicate_classes_match_brute_force(spark, block_documents):
    texts = [make_random_text(n, 60) for n in range(30)] + [
        make_random_text(40, 80)
    ] * 30
    texts += [
        apply_word_edits(make_random_text(50 + n % 2, 100), n, 1 + n % 3)
        for n in range(70)
    ]
    texts += [
        f"{make_random_text(60, 75)} {make_random_text(100 + n // 2, 14)}{' end' * (n % 2)}"
        for n in range(30)
    ]
    # This pair shares four of five shingles, so its similarity is exactly at the threshold.
    texts += ["a b c d e f g h", "a b c d e f g h i"]
    rows = list(zip(random.Random(1).sample(range(1_000), len(texts)), texts))
    weights = {doc_id: shingle_weights(text) for doc_id, text in rows}
    pairs = [
        (a, b)
        for a, b in combinations(weights, 2)
        if weighted_jaccard(weights[a], weights[b]) >= 0.8
    ]

    config = NearDuplicateConfig(block_documents=block_documents)
    actual = near_duplicate_classes(documents(spark, rows), config)
    assert count_values(actual, "doc_id", "class_id") == Counter(
        reference_connected_components(weights, pairs).items()
    )


def test_comparison_count_is_linear_for_many_duplicate_and_templated_documents(
    spark, monkeypatch
):
    texts = [make_random_text(1, 60)] * 400 + [
        f"{make_random_text(2, 200)} {n}" for n in range(400)
    ]
    texts += [
        f"{make_random_text(3, 100)} {make_random_text(10 + n, 20)}" for n in range(400)
    ]
    texts.append(f"{texts[-1]} again")
    original_verify = near_dedup._verified
    candidate_counts = []
    monkeypatch.setattr(
        near_dedup,
        "_verified",
        lambda *args: candidate_counts.append(args[0].count())
        or original_verify(*args),
    )
    docs = documents(spark, list(enumerate(texts)))
    actual = near_duplicate_classes(docs, NearDuplicateConfig(block_documents=20))
    assert count_values(actual, "class_id") == Counter(
        zip([*[0, 400] * 400, *range(800, 1_200), 1_199])
    )
    assert candidate_counts[1] < 3 * len(texts)


def test_assigns_classes_to_edge_case_documents_and_keeps_one_per_class(spark):
    rows = make_edge_case_documents() + [
        (950, apply_word_edits(make_random_text(904, 30_000), 1, 100), "web")
    ]
    docs = corpora.with_clashing_columns(documents(spark, rows), "class_id")
    classes = near_duplicate_classes(docs).collect()
    canonical_ids = {902: 901, 903: 901, 950: 904}
    assert count_values(classes, "doc_id", "class_id") == Counter(
        (n, canonical_ids.get(n, n)) for n, *_ in rows
    )
    corpora.assert_clashing_columns_survive(classes)

    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert count_values(deduped_df, "doc_id") == Counter(
        zip([900, 901, 904, 905, 906, 907, 908, *[None] * 3])
    )


def test_collision_filter_meets_recall_at_threshold_with_few_false_positives():
    rng = np.random.default_rng(0)
    search = CollisionSearch(recall=0.98)
    bases = np.linalg.qr(rng.standard_normal((1_500, 64, 2)))[0]
    neighbors = 0.98 * bases[..., 0] + np.sqrt(1 - 0.98**2) * bases[..., 1]
    is_candidate = (
        collision_counts(bases[..., 0], neighbors, search) >= search.min_collisions
    )
    assert (
        is_candidate.diagonal().mean() >= 0.98
        and is_candidate.sum() - is_candidate.trace() < 10
    )


@pytest.mark.parametrize("cell_vectors", [1_024, 24])
def test_near_duplicate_vectors_match_brute_force(spark, cell_vectors):
    rng = np.random.default_rng(1)
    centroids = rng.standard_normal((40, 32))[np.minimum(rng.integers(0, 70, 400), 39)]
    embeddings = centroids + rng.choice([0, 0.1, 0.15], (400, 1)) * rng.standard_normal(
        (400, 32)
    )
    labels = rng.integers(0, 2, 400)
    ids = rng.permutation(400)
    unit_vectors = embeddings / np.linalg.norm(embeddings, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    components = reference_connected_components(ids, ids[np.argwhere(adjacency)])

    vectors_df = create_small_df(
        spark, zip(ids.tolist(), embeddings.tolist(), labels.tolist()), VECTORS_DDL
    )
    actual = near_duplicate_vectors(
        vectors_df, CollisionSearch(recall=1 - 1e-7, cell_vectors=cell_vectors)
    )
    assert count_values(actual, "vec_id", "n_links", "component_id", "kept") == Counter(
        (n, degree - 1, components[n], components[n] == n)
        for n, degree in zip(ids, adjacency.sum(axis=1))
    )


def test_vector_deduplication_handles_edge_cases(spark):
    nan, inf = float("nan"), float("inf")
    singletons = [None, [], [0.0, 0.0], [1.0, None], [1.0, nan], [inf, 1.0]] * 2 + [
        [1.0, 2.0, 0.0]
    ]
    rows = [(n, vector, 0) for n, vector in enumerate(singletons)]
    rows += [(20, [1.0, 2.0], None), (21, [1.0, 2.0], None), (22, [1.0, 2.0], 1)]
    rows += [(30, [1.0, 2.0], 0)] * 2 + [
        (31, [1e300, 2e300], 0),
        (32, [1e-300, 2e-300], 0),
    ]
    rows += [(None, [1.0, 2.0], 0)] * 2
    actual = near_duplicate_vectors(
        corpora.with_clashing_columns(create_small_df(spark, rows, VECTORS_DDL))
    )
    assert count_values(actual, "vec_id", "n_links", "component_id", "kept") == Counter(
        [(n, 0, n, True) for n in (*range(len(singletons)), 20, 21, 22)]
        + [(n, 2, 30, n == 30) for n in (30, 31, 32)]
        + [(None, 0, None, False)]
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_classes(documents(spark, [])).collect() == []
    assert (
        near_duplicate_vectors(create_small_df(spark, [], VECTORS_DDL)).collect() == []
    )
