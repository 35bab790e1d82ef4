"""Tests that array-based tree evaluation matches node traversal."""

import math
import random
from itertools import product

import pyarrow as pa
import pytest

from riskloom.trees.batch import FeatureBatch, Node
from riskloom.trees.ensemble import Ensemble
from riskloom.trees.flat import FlatTrees
from tests.support import make_dataframe

EXTREME_VALUES = [math.nan, -math.inf, -1.0, 0.0, math.inf]


@pytest.mark.parametrize("missing_left", [True, False])
def test_flat_trees_match_node_traversal_for_extreme_values_and_unseen_levels(
    missing_left,
):
    numbers, categories = zip(
        *product([None, *EXTREME_VALUES], [None, "x", "y", "unnamed"])
    )
    batch = FeatureBatch(["a", "kind"], [pa.array(numbers), pa.array(categories)])
    splits = [{"feature": "a", "threshold": threshold} for threshold in EXTREME_VALUES]
    splits += [
        {"feature": "kind", "left_levels": levels}
        for levels in [(), ("x",), ("y", "absent")]
    ]
    splits += [{"feature": "a", "left_levels": ("-1.0",)}]
    trees = [
        Node(**split, missing_left=missing_left, children=(Node(0.0), Node(1.0)))
        for split in splits
    ]
    for tree, leaves in zip(trees, FlatTrees(trees).leaves(batch), strict=True):
        assert leaves.tolist() == batch.leaf_values(tree).tolist()


def test_scoring_does_not_pickle_nodes(spark, monkeypatch):
    rng, tree = random.Random(3), Node(value=-1.0)
    for threshold in range(12):
        tree = Node(
            feature="a", threshold=threshold, children=(tree, Node(value=threshold))
        )
    monkeypatch.setattr(
        Node, "__getstate__", lambda node: pytest.fail("A node was pickled")
    )
    scored_df = Ensemble((tree,)).score(
        make_dataframe(spark, "a double", [(rng.uniform(-1, 12),) for _ in range(50)])
    )
    assert [row.margin - math.floor(row.a) for row in scored_df.collect()] == [0] * 50
