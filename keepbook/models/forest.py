"""Lookup-table representation of one fold's trees, for batch explanations on executors.

Explanations score every account dozens of times with one feature changed, and Spark's model would
traverse every tree from the root each time. Here each feature value maps to a bitmask of the leaves
it excludes, and an account's exit leaf is the first one that none of its values excludes (Lucchese
et al., "QuickScorer", 2015). Changing one feature is then a single lookup per tree.

``inputs`` always has shape (features, accounts).
"""

import sys
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark import cloudpickle

# A tree maps node IDs to nodes in Spark's saved format. Its leaf bitmask must fit in 64 bits.
Tree = Mapping[int, Mapping]
MAX_DEPTH = 6

# Rescoring is fastest when a chunk's bitmasks (one per account and tree) just fill the CPU cache.
BIT_SETS_IN_CACHE = 120_000


class Forest:
    """A calibrated tree ensemble whose size depends on hyperparameters, not on data volume."""

    def __init__(
        self,
        trees: Sequence[Tree],
        weights: Sequence[float],
        calibration: tuple[np.ndarray, np.ndarray],
        features: int,
    ):
        self.calibration = calibration
        cuts = [set() for _ in range(features)]
        for split in (
            n["split"] for tree in trees for n in tree.values() if n["leftChild"] >= 0
        ):
            # Use one cut per category code; ``numCategories`` is negative for continuous features.
            split_values = (
                range(split["numCategories"]) or split["leftCategoriesOrThreshold"]
            )
            cuts[split["featureIndex"]].update(split_values)
        self.cuts = [np.array([*sorted(values), np.inf]) for values in cuts]

        max_leaves = (max(map(len, trees)) + 1) // 2
        mask_dtype = np.min_scalar_type(2**max_leaves - 1)
        self.barred = [
            np.zeros((len(values), len(trees)), mask_dtype) for values in self.cuts
        ]
        self.payouts = np.zeros((len(trees), max_leaves))
        # Per leaf and feature, the fraction of training rows that satisfy that feature's splits.
        self.shares = np.ones((len(trees), max_leaves, features))
        for tree_idx, nodes in enumerate(trees):
            self._enter(tree_idx, nodes, nodes[0], first=0)
        self.payouts *= np.array(weights)[:, None]
        self.mean_margin = float((self.payouts * self.shares.prod(axis=2)).sum())

    def probability(self, margin: np.ndarray | float) -> np.ndarray:
        """Convert a margin (the sum of weighted leaf values) to a calibrated probability."""
        return np.interp(1 / (1 + np.exp(-2 * margin)), *self.calibration)

    def rescore(
        self, inputs: np.ndarray, slots: Sequence[int], values: np.ndarray
    ) -> np.ndarray:
        """Score ``inputs`` unchanged, then with each of ``slots`` alone set to its ``values``."""
        n = 1 + inputs.shape[1] * len(self.payouts) // BIT_SETS_IN_CACHE
        chunks = zip(
            np.array_split(inputs, n, axis=1), np.array_split(values, n, axis=1)
        )
        return np.hstack(
            [self._rescore(original, slots, new) for original, new in chunks]
        )

    def shapley(self, inputs: np.ndarray) -> np.ndarray:
        """Compute exact Shapley values of the margin, using the training rows as background.

        The probability of reaching a leaf is a product with one factor per feature on its path:
        whether the account satisfies its splits if the feature is known, otherwise the fraction of
        training rows that do. A leaf's contributions therefore depend only on which features
        satisfy their splits (Yang, "Fast TreeSHAP", 2021).
        """
        bins = list(map(np.searchsorted, self.cuts, inputs))
        values = np.zeros(inputs.shape)
        for tree, fractions in enumerate(self.shares):
            reachable = ~np.array(
                [masks[:, tree].take(i) for masks, i in zip(self.barred, bins)]
            )
            slots = np.argsort(fractions, axis=1)[
                :, : max((fractions < 1).sum(axis=1).max(), 1)
            ]
            tables = _leaf_shapley_values(np.take_along_axis(fractions, slots, axis=1))
            shifts = np.arange(slots.shape[1], dtype=reachable.dtype)[:, None]
            for leaf in map(int, np.flatnonzero(self.payouts[tree])):
                pattern = np.bitwise_or.reduce(
                    (reachable[slots[leaf]] >> leaf & 1) << shifts
                )
                values[slots[leaf]] += (self.payouts[tree, leaf] * tables[leaf]).take(
                    pattern, 1
                )
        return values

    def as_probability(self, contributions: np.ndarray) -> np.ndarray:
        """Rescale margin contributions to the calibrated probability scale, preserving signs.

        Positive and negative contributions are treated as two Shapley players (Shrikumar et al.,
        "Learning important features through propagating activation differences", 2017). A single
        scale factor would make an account's contributions vanish or explode if they nearly cancel.
        """
        positive = contributions.clip(min=0)
        negative = contributions.clip(max=0)
        values = np.zeros(contributions.shape)
        for current, opposite in ((positive, negative), (negative, positive)):
            margin_delta = current.sum(axis=0)
            for start in (self.mean_margin, self.mean_margin + opposite.sum(axis=0)):
                prob_delta = self.probability(start + margin_delta) - self.probability(
                    start
                )
                values += (
                    current
                    * prob_delta
                    / np.where(margin_delta == 0, 1, 2 * margin_delta)
                )
        return values

    def _rescore(
        self, inputs: np.ndarray, slots: Sequence[int], values: np.ndarray
    ) -> np.ndarray:
        """Rescore one chunk, looking up only trees where the new value excludes the exit leaf."""
        bins = list(map(_bin_indices, self.cuts, inputs))
        num_trees = len(self.payouts)
        any_mask, multi_mask = np.zeros(
            (2, inputs.shape[1], num_trees), self.barred[0].dtype
        )
        for table, bin_idx in zip(self.barred, bins):
            mask = table.take(bin_idx, axis=0)
            multi_mask |= any_mask & mask
            any_mask |= mask
        exit_bits = ~any_mask & (any_mask + 1)
        preds = self._payouts(np.arange(num_trees), any_mask)
        scores = np.tile(self.probability(preds.sum(axis=1)), (1 + len(slots), 1))
        for scenario_scores, slot, new_values in zip(scores[1:], slots, values):
            table = self.barred[slot]
            mask = table.take(_bin_indices(self.cuts[slot], new_values), axis=0)
            changed = np.flatnonzero((mask & exit_bits) != 0)
            account_idx = changed // num_trees
            tree_idx = changed - account_idx * num_trees
            is_first = np.ones(len(changed), bool)
            is_first[1:] = account_idx[1:] != account_idx[:-1]
            old_mask = table.take(bins[slot].take(account_idx) * num_trees + tree_idx)
            other_mask = multi_mask.take(changed) | (any_mask.take(changed) & ~old_mask)
            changed_accounts = account_idx.compress(is_first)
            # Re-sum all trees in the same order so accounts with identical leaves stay tied.
            new_preds = preds.take(changed_accounts, axis=0)
            flat_idx = (is_first.cumsum() - 1) * num_trees + tree_idx
            new_preds.put(
                flat_idx, self._payouts(tree_idx, other_mask | mask.take(changed))
            )
            scenario_scores[changed_accounts] = self.probability(new_preds.sum(axis=1))
        return scores

    def _payouts(self, tree_idx: np.ndarray, mask: np.ndarray) -> np.ndarray:
        exit_leaf = np.bitwise_count(mask & ~(mask + 1))
        return self.payouts.take(tree_idx * self.payouts.shape[1] + exit_leaf)

    def _enter(self, tree_idx: int, nodes: Tree, node: Mapping, first: int) -> int:
        """Index the subtree's leaves from ``first``, fill the tables and return the next index."""
        if node["leftChild"] < 0:
            self.payouts[tree_idx, first] = node["prediction"]
            return first + 1
        left = nodes[node["leftChild"]]
        right = nodes[node["rightChild"]]
        middle = self._enter(tree_idx, nodes, left, first)
        end = self._enter(tree_idx, nodes, right, middle)
        slot = node["split"]["featureIndex"]
        goes_left = _goes_left(node["split"], self.cuts[slot])
        branches = (left, first, middle, goes_left), (right, middle, end, ~goes_left)
        for child, low, high, taken in branches:
            self.barred[slot][~taken, tree_idx] |= 2**high - 2**low
            self.shares[tree_idx, low:high, slot] *= (
                child["rawCount"] / node["rawCount"]
            )
        return end


def _bin_indices(cuts: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Find the index of the first cut >= each value. For few cuts, counting beats binary search."""
    at_or_below = np.ascontiguousarray(values) <= cuts[:-1, None]
    return (
        len(cuts)
        - 1
        - at_or_below.sum(axis=0, dtype=np.min_scalar_type(len(cuts))).astype(np.intp)
    )


def _goes_left(split: Mapping, values: np.ndarray) -> np.ndarray:
    criteria = split["leftCategoriesOrThreshold"]
    return (
        np.isin(values, criteria)
        if split["numCategories"] > 0
        else values <= criteria[0]
    )


def _leaf_shapley_values(fractions: np.ndarray) -> np.ndarray:
    """Compute Shapley values of leaf membership by leaf, feature and bitmask of satisfied splits.

    For a product, these are the integral of its gradient from 'all unknown' to 'all known' (Owen,
    "Multilinear extensions of games", 1972). The integrand is a polynomial, so Gauss-Legendre
    quadrature is exact.
    """
    depth = fractions.shape[1]
    satisfied = np.arange(2**depth) >> np.arange(depth)[:, None] & 1
    deltas = satisfied - fractions[:, :, None]
    points, weights = np.polynomial.legendre.leggauss(depth)
    factors = fractions[:, :, None, None] + deltas[..., None] * (points + 1) / 2
    return deltas * ((factors.prod(axis=1, keepdims=True) / factors) @ weights / 2)


# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
