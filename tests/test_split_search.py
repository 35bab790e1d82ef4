"""Tests for histogram-based split search on synthetic data, including parity with MLlib."""

from dataclasses import replace
from unittest.mock import patch

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F

from riskloom.learning.binning import binned_batches
from riskloom.learning.boosting import FitSpec, boost_many, fit_ensemble
from riskloom.learning.examples import Examples
from riskloom.learning.settings import SQUARED, BoostingSettings
from riskloom.operators.encoding import Encoder, FeatureRoles
from riskloom.runtime import checkpoint

NO_SAMPLING_SETTINGS = BoostingSettings(
    trees=2, depth=4, rate=1.0, row_share=1, column_share=1, min_child=0
)


def fit_in_blocks(examples: Examples, settings: BoostingSettings):
    with patch("riskloom.learning.boosting._MANY_ROWS", 0):
        return fit_ensemble(examples, settings)


def make_encoded_examples(spark, roles: FeatureRoles):
    columns = [
        "if(id % 9 = 0, NULL, sin(id)) AS x",
        "string(nullif(id % 7, 0)) AS kind",
        "cos(3 * id) AS z",
    ]
    label_expr = "int(sin(id) + cos(3 * id) / 2 + sin(id * id) > cos(id % 7)) AS label"
    raw_df = spark.range(0, 3001, 1, 2).selectExpr("id AS row_id", *columns, label_expr)
    encoder = Encoder.learn(raw_df, roles)
    encoded_df = checkpoint(encoder.encode(raw_df, keep=["row_id", "label"]))
    return encoded_df, Examples.assemble(encoded_df, encoder.features)


def assert_matches_mllib(df, examples: Examples, settings: BoostingSettings) -> None:
    models = fit_in_blocks(examples, settings), fit_ensemble(examples, settings)
    actual, expected = np.array(
        df.select(*(model.margin(df) for model in models)).collect()
    ).T
    assert len(set(expected)) > 8 and actual == pytest.approx(expected, abs=1e-9)


@pytest.fixture(scope="module")
def with_levels(spark):
    return make_encoded_examples(
        spark, FeatureRoles(categorical=("kind",), numeric=("x", "z"))
    )


def test_large_fit_uses_all_rows_and_bypasses_mllib(spark):
    df = spark.range(120_000).selectExpr(
        "id AS row_id", "id % 7 AS x", "int(id % 7 > 2) AS label"
    )
    settings = replace(NO_SAMPLING_SETTINGS, trees=1, loss=SQUARED, min_child=51_429)
    with patch.object(RandomForestRegressor, "fit", side_effect=AssertionError):
        (tree,) = fit_ensemble(Examples.assemble(df, ["x"]), settings).trees
    assert [leaf.cover for leaf in tree.leaves()] == [51_429, 68_571]


def test_categorical_and_missing_value_splits_match_mllib(with_levels):
    assert_matches_mllib(*with_levels, NO_SAMPLING_SETTINGS)


def test_weighted_splits_on_bundled_one_hot_features_match_mllib(spark):
    one_hot_data = make_encoded_examples(
        spark, FeatureRoles(one_hot=("kind",), numeric=("x", "z"))
    )
    assert_matches_mllib(
        *one_hot_data, replace(NO_SAMPLING_SETTINGS, default_weight=1.5)
    )


def test_wide_tree_levels_with_many_bins_and_split_constraints_match_mllib(
    with_levels, monkeypatch
):
    """Use squared loss because MLlib's ``min_child`` is exact only when the Hessian sum is constant."""
    monkeypatch.setattr("riskloom.learning.split_search._MOST_BINS_PER_GROUP", 2000)
    assert_matches_mllib(
        *with_levels,
        replace(
            NO_SAMPLING_SETTINGS, loss=SQUARED, bins=301, min_child=60.5, min_gain=9
        ),
    )


def test_trees_depend_on_seed_but_not_on_parallelism(with_levels, monkeypatch):
    examples = with_levels[1]
    settings = BoostingSettings(trees=4, depth=2)
    baseline = fit_in_blocks(examples, settings)
    monkeypatch.setattr(SparkContext, "defaultParallelism", 1)
    assert (
        baseline
        == fit_in_blocks(examples, settings)
        != fit_in_blocks(examples, replace(settings, seed=1))
    )


@pytest.mark.parametrize(
    "changes", [{"row_share": 0.5, "min_child": 50.5}, {"column_share": 0.5}]
)
def test_rows_and_features_are_subsampled_per_tree(spark, changes):
    columns = ["int(id < 101) AS x", "0 AS z", "int(id < 101) AS label"]
    examples = Examples.assemble(
        spark.range(1000).selectExpr("id AS row_id", *columns), ["x", "z"]
    )
    model = fit_in_blocks(
        examples,
        replace(NO_SAMPLING_SETTINGS, trees=50, rate=0.01, loss=SQUARED, **changes),
    )
    assert 13 <= sum(bool(tree.children) for tree in model.trees) <= 37


def test_fits_share_one_binning_pass_and_train_only_on_their_own_rows(
    spark, monkeypatch
):
    monkeypatch.setattr("riskloom.learning.boosting._MANY_ROWS", 0)
    columns = [
        "id % 2 AS x",
        "id % 3 AS z",
        "int(id < 60) AS fold",
        "int(id % (2 + fold) = 0) AS label",
    ]
    examples = Examples.assemble(
        spark.range(600).selectExpr("id AS row_id", *columns), ["x", "z"], ["fold"]
    )
    fit_specs = [
        FitSpec(replace(NO_SAMPLING_SETTINGS, trees=1, depth=1), F.col("fold") == fold)
        for fold in (0, 1)
    ]
    with patch(
        "riskloom.learning.boosting.binned_batches", wraps=binned_batches
    ) as binning_spy:
        assert [tree.feature for _, tree in boost_many(examples, fit_specs)] == [
            "x",
            "z",
        ]
    assert binning_spy.call_count == 1


def test_exceeding_max_nodes_raises_and_unpersists_cached_data(
    spark, with_levels, monkeypatch
):
    spark.catalog.clearCache()
    monkeypatch.setattr("riskloom.learning.boosting.MAX_NODES", 5)
    with pytest.raises(ValueError, match="over 5 nodes"):
        fit_in_blocks(with_levels[1], NO_SAMPLING_SETTINGS)
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()
