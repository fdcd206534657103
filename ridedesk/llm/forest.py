"""A random forest that is fitted on a bounded sample and applied as a column expression."""

import json
import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_NODE_TYPE = "struct<feature: int, bound: double, below: int, above: int, vote: double>"


@dataclass(frozen=True)
class Forest:
    """Decision trees stored as node lists (root first), along with their maximum depth.

    A node branches to ``below`` if its ``feature`` is at most the threshold ``bound``, otherwise to
    ``above``. A leaf points to itself, and its ``vote`` is its fraction of positive examples.
    """

    trees: list[list[dict[str, float]]]
    depth: int

    def score(self, features: Column) -> Column:
        """Return the mean prediction for a feature array. The trees are embedded as one literal."""

        def predict_tree(tree: Column) -> Column:
            def descend(node: Column, _: Column) -> Column:
                is_below = features[node["feature"]] <= node["bound"]
                return tree[F.when(is_below, node["below"]).otherwise(node["above"])]

            return F.aggregate(F.array_repeat(F.lit(0), self.depth), tree[0], descend)[
                "vote"
            ]

        trees = F.from_json(
            F.lit(json.dumps(self.trees)), f"array<array<{_NODE_TYPE}>>"
        )
        vote_sum = F.aggregate(
            trees, F.lit(0.0), lambda acc, tree: acc + predict_tree(tree)
        )
        return vote_sum / len(self.trees)


def fit_forest(
    features: np.ndarray, labels: np.ndarray, num_trees: int, max_depth: int
) -> Forest:
    """Fit each tree on a bootstrap sample, using a random feature subset for every split.

    If the training set is empty, every tree predicts 1.
    """
    rng = np.random.default_rng(0)

    def build_subtree(nodes: list, row_idx: np.ndarray, remaining_depth: int) -> int:
        node_id = len(nodes)
        vote = labels[row_idx].mean() if len(row_idx) else 1.0
        nodes.append(
            {
                "feature": 0,
                "bound": 0.0,
                "below": node_id,
                "above": node_id,
                "vote": vote,
            }
        )
        if not remaining_depth or vote in (0, 1):
            return node_id
        values = features[row_idx]
        non_constant = rng.permutation(np.flatnonzero(np.ptp(values, axis=0)))
        candidates = non_constant[: math.ceil(math.sqrt(values.shape[1]))].tolist()
        if candidates:
            _, threshold, feature = min(
                (*_find_best_split(values[:, f], labels[row_idx]), f)
                for f in candidates
            )
            is_below = values[:, feature] <= threshold
            left, right = (
                build_subtree(nodes, row_idx[mask], remaining_depth - 1)
                for mask in (is_below, ~is_below)
            )
            nodes[node_id] |= {
                "feature": feature,
                "bound": threshold,
                "below": left,
                "above": right,
            }
        return node_id

    forest = Forest([[] for _ in range(num_trees)], max_depth)
    for nodes in forest.trees:
        build_subtree(nodes, rng.integers(len(labels), size=len(labels)), max_depth)
    return forest


def _find_best_split(values: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Return the weighted Gini impurity and threshold of the best split on one feature."""
    unique_values, inverse = np.unique(values, return_inverse=True)
    counts = np.cumsum(np.bincount(inverse))
    positives = np.cumsum(np.bincount(inverse, labels))
    child_counts = (counts[:-1], positives[:-1]), (
        counts[-1] - counts[:-1],
        positives[-1] - positives[:-1],
    )
    impurity = sum(k * (n - k) / n for n, k in child_counts)
    best = impurity.argmin()
    return impurity[best], unique_values[best : best + 2].mean()
