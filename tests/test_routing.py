"""Tests for routing training examples through the trees of a boosting stage."""

import numpy as np
import pytest
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F

from riskloom.learning import boosting
from riskloom.learning.examples import VECTOR, Examples
from riskloom.learning.routing import (
    StageTrees,
    feature_matrix,
    compute_packed_leaves,
    stored_vectors,
    with_updated_margins,
)
from riskloom.learning.settings import BoostingSettings
from riskloom.operators.encoding import Encoder, FeatureRoles
from riskloom.runtime import checkpoint
from riskloom.trees.batch import Node
from riskloom.trees.flat import FlatTrees


@pytest.fixture(scope="module")
def examples(spark):
    columns = [
        "if(id % 9 = 0, NULL, sin(id)) AS x",
        "string(nullif(id % 7, 0)) AS kind",
    ]
    raw_df = spark.range(600).selectExpr(
        "id AS row_id", *columns, "int(sin(id) > cos(id % 7)) AS label"
    )
    encoder = Encoder.learn(raw_df, FeatureRoles(categorical=("kind",), numeric=("x",)))
    encoded_df = encoder.encode(raw_df, keep=["row_id", "label"])
    encoded_df = encoded_df.withColumn("margin", F.when(F.col("row_id") % 4 > 0, 0.5))
    return Examples.assemble(encoded_df, encoder.features, keep=["margin"])


def test_margin_update_adds_tree_predictions_and_preserves_nulls(examples):
    forest = RandomForestRegressor(
        featuresCol=VECTOR, numTrees=3, maxDepth=6, seed=1
    ).fit(examples.rows)
    trees = FlatTrees(examples.read_trees(forest))
    updated_df = with_updated_margins(
        examples, [StageTrees("margin", "leaves", trees, trees.values)]
    )
    train_df = (
        forest.transform(updated_df)
        .filter("margin IS NOT NULL")
        .select("margin", "prediction")
    )
    margins, predictions = np.array(train_df.collect()).T
    assert len(margins) == 450 and margins == pytest.approx(
        0.5 + 3 * predictions, abs=1e-12
    )


def test_checkpoints_only_between_stages_and_excludes_leaf_columns(
    examples, monkeypatch
):
    saved_cols = []
    monkeypatch.setattr(
        boosting,
        "checkpoint",
        lambda df: saved_cols.append(df.columns) or checkpoint(df),
    )
    boosting.fit_ensemble(examples, BoostingSettings(trees=3, depth=2, rate=0.5))
    assert saved_cols == [["label", VECTOR, "margin_0"]]


def test_sparse_and_dense_vectors_are_routed_without_conversion(spark):
    names = [f"x{i}" for i in range(12)]
    columns = [
        f"if(id % 14 IN ({i}, 12), 1, 0) AS {name}" for i, name in enumerate(names)
    ]
    df = spark.range(140).selectExpr(
        "id AS row_id", "double(id % 14) AS label", "0D AS margin", *columns
    )
    examples = Examples.assemble(df, names, keep=["margin"])
    leaf_pairs = [(Node(0.0), Node(2.0**i)) for i in range(12)]
    trees = FlatTrees(
        [
            Node(feature=name, threshold=0.5, children=pair)
            for name, pair in zip(names, leaf_pairs)
        ]
    )
    stages = [StageTrees("margin", "leaves", trees, trees.values)]
    updated_df = with_updated_margins(examples, stages)
    actual = {
        (label, type(vector).__name__, margin)
        for label, vector, margin in updated_df.collect()
    }
    expected_one_hot = {(i, "SparseVector", 2.0**i) for i in range(12)}
    assert actual == expected_one_hot | {
        (12, "DenseVector", 2.0**12 - 1),
        (13, "SparseVector", 0.0),
    }
    for routed_df in (updated_df, compute_packed_leaves(examples, stages)):
        assert (
            "unwrap_udt" in routed_df._jdf.queryExecution().optimizedPlan().toString()
        )


def test_dense_vectors_convert_to_arrow_without_null_lists(spark):
    df = spark.range(1, 51).selectExpr(
        "id AS row_id", "id AS label", "id AS x", "-id AS z"
    )
    vectors_df = (
        Examples.assemble(df, ["x", "z"]).rows.orderBy("label").select(stored_vectors())
    )
    vectors = vectors_df.toArrow()[0].combine_chunks()
    assert vectors.field("indices").null_count == 0
    assert feature_matrix(vectors, 2).T.tolist() == [[x, -x] for x in range(1, 51)]
