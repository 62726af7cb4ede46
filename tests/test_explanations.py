"""Test what-if scores against the Spark model, and Shapley values against their definition."""

import math
import subprocess
import sys
from itertools import permutations
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when

from keepbook.models import encoding, importance
from keepbook.models.forest import Forest
from keepbook.operators.features import LABEL, build_snapshots
from keepbook.plans import modelling
from keepbook.settings import REPORTING_DATE, TRAIN_DATE
from keepbook.sources.tables import SourceTables
from keepbook.sources.workspace import materialize
from tests import rows
from tests.comparing import collect_by_key, records


@pytest.fixture(scope="module")
def snapshot(spark, small_dir):
    """Return a snapshot whose label is a noisy function of segment and missing tenure."""
    accounts_df = build_snapshots(
        SourceTables(spark, small_dir), [TRAIN_DATE], REPORTING_DATE
    )
    hash_bucket = pmod(F.hash("customer_id"), lit(20))
    is_churned = (hash_bucket < 4) | (col("segment") == "Mid-Market").eqNullSafe(True)
    overrides = {
        "tenure_months": when(hash_bucket >= 3, col("tenure_months")),
        "p180_late": lit(7),
        LABEL: is_churned.cast("int"),
    }
    return materialize(accounts_df.withColumns(overrides))


def test_permutation_uses_every_value_exactly_once(spark):
    accounts_df = spark.range(1200).selectExpr(
        "id AS customer_id", "array(double(id)) AS inputs"
    )
    permuted_df = importance.with_permuted_inputs(accounts_df, 1200, shuffles=2, seed=1)
    donors = collect_by_key(permuted_df, "shuffle", "customer_id")
    first, second = (
        [donors[repeat, n]["donor"][0] for n in range(1200)] for repeat in (1, 2)
    )
    assert sorted(first) == sorted(second) == list(range(1200))
    assert first != second and abs(np.corrcoef(first, range(1200))[0, 1]) < 0.1


def test_training_rejects_snapshot_with_incomplete_label_window(spark, tiny_dir):
    with pytest.raises(ValueError, match="no labels yet"):
        modelling.train_churn_model(spark, tiny_dir, as_of=TRAIN_DATE)


@pytest.mark.parametrize("accounts", [0, 3])
def test_no_churn_yields_constant_model_with_zero_attributions(
    spark, tmp_path, accounts
):
    data_dir = rows.write_tables(
        tmp_path, subscriptions=[*map(rows.subscription, range(accounts))]
    )
    scored = records(modelling.score_customers(spark, data_dir))
    assert [row["churn_probability_90d"] for row in scored] == [0] * accounts
    assert [row["reasons"] for row in scored] == [[]] * accounts
    shapley_rows = records(modelling.shapley_reasons(spark, data_dir))
    assert [row["shapley_value"] for row in shapley_rows] == [0] * 40 * accounts
    ranking = records(modelling.permutation_importance(spark, data_dir))
    assert [(row["accounts"], row["importance"]) for row in ranking] == [
        (accounts, None)
    ] * 40


def random_tree(
    rng: np.random.Generator, depth: int, node_id: int = 0, count: int = 5000
) -> dict:
    """Build a random tree in Spark's saved format with one categorical and three numeric features."""
    if depth == 0 or (node_id > 2 and rng.random() < 0.2):
        return {
            node_id: {"leftChild": -1, "prediction": rng.normal(), "rawCount": count}
        }
    feature = int(rng.integers(4))
    left_count = int(count * rng.uniform(0.3, 0.7))
    split = {
        "featureIndex": feature,
        "numCategories": -1 if feature else 4,
        "leftCategoriesOrThreshold": rng.choice(
            4, 1 if feature else 2, replace=False
        ).tolist(),
    }
    left, right = 2 * node_id + 1, 2 * node_id + 2
    return {
        node_id: {
            "leftChild": left,
            "rightChild": right,
            "split": split,
            "rawCount": count,
        },
        **random_tree(rng, depth - 1, left, left_count),
        **random_tree(rng, depth - 1, right, count - left_count),
    }


def expected_tree_output(
    tree: dict, observed: dict[int, float], node_id: int = 0
) -> float:
    """Predict from the observed features, marginalizing the rest by training row counts."""
    node = tree[node_id]
    if node["leftChild"] < 0:
        return node["prediction"]
    children = (node["leftChild"], node["rightChild"])
    feature = node["split"]["featureIndex"]
    if feature not in observed:
        total = sum(
            tree[n]["rawCount"] * expected_tree_output(tree, observed, n)
            for n in children
        )
        return total / node["rawCount"]
    split_values = node["split"]["leftCategoriesOrThreshold"]
    goes_left = (
        observed[feature] <= split_values[0]
        if feature
        else observed[feature] in split_values
    )
    return expected_tree_output(tree, observed, children[not goes_left])


def test_shapley_values_are_mean_marginal_contributions():
    rng = np.random.default_rng(4)
    trees = [random_tree(rng, depth) for depth in (0, 1, 3, 6)]
    weights = [1, 0.5, 0.5, 0.1]
    forest = Forest(trees, weights, (np.array([0, 1]), np.array([0, 1])), features=4)
    accounts = rng.integers(4, size=(25, 4)).astype(float)

    def compute_margin(account: np.ndarray, features: tuple) -> float:
        observed = {feature: account[feature] for feature in features}
        return sum(
            weight * expected_tree_output(tree, observed)
            for tree, weight in zip(trees, weights)
        )

    expected = np.zeros_like(accounts)
    for account, shapley_values in zip(accounts, expected):
        for order in permutations(range(4)):
            contributions = np.diff(
                [compute_margin(account, order[:size]) for size in range(5)]
            )
            shapley_values[list(order)] += contributions / math.factorial(4)
    np.testing.assert_allclose(forest.shapley(accounts.T).T, expected, atol=1e-12)
    assert forest.mean_margin == pytest.approx(compute_margin(accounts[0], ()))


def test_rescoring_exactly_matches_scoring_modified_inputs():
    rng = np.random.default_rng(5)
    trees = [random_tree(rng, depth) for depth in (0, 1, 3, 6) * 5]
    forest = Forest(
        trees, rng.random(20) / 4, (np.array([0, 1]), np.array([0, 1])), features=4
    )
    inputs, replacements = rng.integers(4, size=(2, 4, 700)).astype(float)
    for feature_index, scores in enumerate(
        forest.rescore(inputs, range(4), replacements)[1:]
    ):
        modified_inputs = np.where(
            np.arange(4)[:, None] == feature_index, replacements, inputs
        )
        assert (
            scores.tolist()
            == forest.rescore(modified_inputs, [], replacements[:0])[0].tolist()
        )


def test_rescoring_looks_up_only_trees_whose_leaf_changes():
    def build_stump(feature: int) -> dict:
        split = {
            "featureIndex": feature,
            "numCategories": -1,
            "leftCategoriesOrThreshold": [0.5],
        }
        return {
            0: {"leftChild": 1, "rightChild": 2, "split": split, "rawCount": 2},
            1: {"leftChild": -1, "prediction": 0.0, "rawCount": 1},
            2: {"leftChild": -1, "prediction": 1.0, "rawCount": 1},
        }

    forest = Forest(
        [*map(build_stump, range(40))], [1] * 40, (np.array([0, 1]),) * 2, features=40
    )
    with patch.object(np, "bitwise_count", wraps=np.bitwise_count) as leaf_lookup_spy:
        scores = forest.rescore(np.zeros((40, 1)), range(40), np.ones((40, 1)))
    np.testing.assert_allclose(
        scores[:, 0], forest.probability(np.array([0] + [1] * 40))
    )
    assert sum(call.args[0].size for call in leaf_lookup_spy.call_args_list) == 40 + 40


def build_stump_forest(num_trees: int) -> Forest:
    """Build a single-feature forest in which stump i adds 1/512 for values above i."""
    split = {"featureIndex": 0, "numCategories": -1}
    root = {"leftChild": 1, "rightChild": 2, "rawCount": 2}
    leaves = {
        n: {"leftChild": -1, "prediction": (n - 1) / 512, "rawCount": 1} for n in (1, 2)
    }
    trees = [
        {
            0: root | {"split": split | {"leftCategoriesOrThreshold": [threshold]}},
            **leaves,
        }
        for threshold in range(num_trees)
    ]
    return Forest(trees, [1] * num_trees, (np.array([0, 1]),) * 2, features=1)


@pytest.mark.parametrize("trees, pieces", [(10, 1), (60, 3), (400, 17)])
def test_rescoring_chunk_count_scales_with_tree_count(trees, pieces):
    forest = build_stump_forest(trees)
    accounts = np.zeros((1, 5_000))
    with patch.object(forest, "_rescore", wraps=forest._rescore) as rescore_spy:
        assert forest.rescore(accounts, [0], accounts).shape == (2, 5_000)
    assert rescore_spy.call_count == pieces


@pytest.mark.parametrize("steps", [1, 31, 255, 300])
def test_rescoring_handles_values_at_between_and_beyond_split_thresholds(steps):
    forest = build_stump_forest(steps)
    values = np.array([-np.inf, *np.arange(-1, steps + 1, 0.5), np.inf])
    expected = forest.probability(np.ceil(values).clip(0, steps) / 512).tolist()
    scores = forest.rescore(values[None], [0], values[None, ::-1])
    assert scores.tolist() == [expected, expected[::-1]]


def test_offsetting_contributions_keep_signs_and_stay_within_calibration_range():
    calibration = np.array([0.5, 0.500001]), np.array([0.1, 0.3])
    forest = Forest(
        [{0: {"leftChild": -1, "prediction": 0.0}}], [1], calibration, features=3
    )
    contributions = np.array([[0.75, 0.25, -1], [1, 0, -0.999], [0, 0, 0]])
    expected = [[0.075, 0.025, -0.1], [0.2, 0, 0], [0, 0, 0]]
    np.testing.assert_allclose(
        forest.as_probability(contributions.T).T, expected, atol=1e-12
    )
