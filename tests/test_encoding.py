"""Tests for ordinal, one-hot and target encoding of categorical features."""

import math

import pytest
from pyspark.sql import functions as F

from riskloom.operators.encoding import Encoder, FeatureRoles
from riskloom.operators.level_map import MAX_INLINE_LEVELS, MAX_LISTED_LEVELS
from riskloom.operators.level_rates import LevelRates
from tests.support import assert_same_rows, make_dataframe

SCHEMA = "id int, code double, kind string"
TRAINING_ROWS = [
    (1, 10.0, "a.b"),
    (2, 2.0, "A.B"),
    (3, math.nan, "a b"),
    (4, 1.0, None),
]


def test_ordinal_codes_sort_by_value_then_missing_then_unseen(spark):
    encoder = Encoder.learn(
        make_dataframe(spark, SCHEMA, TRAINING_ROWS),
        FeatureRoles(ordinal=("code", "kind")),
    )
    encoded_df = encoder.encode(
        make_dataframe(spark, SCHEMA, [*TRAINING_ROWS, (5, 7.0, "new")]), keep=["id"]
    )
    assert_same_rows(
        encoded_df, [(1, 2, 2), (2, 1, 0), (3, 3, 1), (4, 0, 3), (5, 4, 4)]
    )


def test_one_hot_distinguishes_levels_by_case_and_punctuation(spark):
    df = make_dataframe(spark, SCHEMA, TRAINING_ROWS)
    encoded_df = Encoder.learn(df, FeatureRoles(one_hot=("kind",))).encode(
        df, keep=["id"]
    )
    assert len({name.lower() for name in encoded_df.columns}) == 4
    assert_same_rows(
        encoded_df, [(1, 0, 0, 1), (2, 1, 0, 0), (3, 0, 1, 0), (4, 0, 0, 0)]
    )


def test_one_hot_with_drop_first_applies_training_columns_to_new_rows(spark):
    train_df = make_dataframe(spark, SCHEMA, TRAINING_ROWS)
    new_rows = [(7, 10.0, ""), (8, 1.0, ""), (9, 5.0, "")]
    encoder = Encoder.learn(train_df, FeatureRoles(one_hot=("code",)), drop_first=True)
    encoded_df = encoder.encode(make_dataframe(spark, SCHEMA, new_rows), keep=["id"])
    assert [indicator.name for indicator in encoder.indicators] == [
        "code_2.0",
        "code_10.0",
    ]
    assert encoded_df.columns == encoder.encode(train_df, keep=["id"]).columns
    assert_same_rows(encoded_df, [(7, 0, 1), (8, 0, 0), (9, 0, 0)])


def test_encoder_supports_numeric_only_features(spark):
    df = make_dataframe(spark, SCHEMA, TRAINING_ROWS)
    encoder = Encoder.learn(df, FeatureRoles(numeric=("code",)))
    assert_same_rows(encoder.encode(df), [(10.0,), (2.0,), (None,), (1.0,)])


@pytest.mark.parametrize("n_levels", [MAX_INLINE_LEVELS + 1, MAX_LISTED_LEVELS + 1])
def test_ordinal_encoding_supports_high_cardinality(spark, n_levels):
    df = spark.range(n_levels + 2).selectExpr(
        "id", "double(nullif(id, 0)) AS code", "'x' AS kind"
    )
    encoder = Encoder.learn(
        df.filter(f"id <= {n_levels}"), FeatureRoles(ordinal=("code", "kind"))
    )
    known_level_rows = [(level, level - 1, 0) for level in range(1, n_levels + 1)]
    expected = [(0, n_levels, 0), *known_level_rows, (n_levels + 1, n_levels + 1, 0)]
    assert_same_rows(encoder.encode(df, keep=["id"]), expected)


def test_one_hot_rejects_high_cardinality_column(spark):
    df = spark.range(MAX_LISTED_LEVELS + 1)
    with pytest.raises(ValueError, match="id has over"):
        Encoder.learn(df, FeatureRoles(one_hot=("id",))).encode(df)


@pytest.fixture
def labelled(spark):
    rows = [
        (1, 0, "a", 1),
        (2, 0, None, 0),
        (3, 1, "a", 0),
        (4, 1, "a", 1),
        (5, 1, "b", 0),
    ]
    return make_dataframe(
        spark, "id int, fold int, kind string, label int", [*rows, (6, 1, None, 0)]
    )


def test_target_encoding_uses_out_of_fold_rates(labelled):
    encoded_df = LevelRates.learn(labelled, ["kind"], folds=2).out_of_fold(labelled)
    expected = [(1, 1.25 / 3), (2, 0.25 / 2), (3, 0.75), (4, 0.75), (5, 0.5), (6, 0.25)]
    assert_same_rows(encoded_df.select("id", "kind"), expected)


def test_target_encoding_does_not_leak_in_fold_labels(labelled):
    flipped_df = labelled.withColumn("label", F.expr("if(fold = 1, 1 - label, label)"))
    before_df, after_df = (
        LevelRates.learn(df, ["kind"], folds=2)
        .out_of_fold(df)
        .filter("fold = 1")
        .drop("label")
        for df in (labelled, flipped_df)
    )
    assert_same_rows(before_df, after_df)


def test_target_encoding_uses_global_rate_for_unseen_levels(spark, labelled):
    new_df = make_dataframe(
        spark, "id int, kind string", [(1, "a"), (2, "new"), (3, None)]
    )
    encoded_df = LevelRates.learn(labelled, ["kind"], folds=2).apply(new_df)
    assert_same_rows(encoded_df, [(1, (2 + 1 / 3) / 4), (2, 1 / 3), (3, (1 / 3) / 3)])


def test_target_encoding_joins_rates_for_high_cardinality_column(spark):
    df = spark.range(4 * MAX_INLINE_LEVELS).selectExpr(
        "string(nullif(id DIV 2, 0)) AS kind",
        "int(id % 2) AS fold",
        "int(id % 2) AS label",
    )
    encoded_df = LevelRates.learn(df, ["kind"], folds=2).out_of_fold(df)
    rows_per_fold = 2 * MAX_INLINE_LEVELS
    assert_same_rows(
        encoded_df.groupBy("fold", "kind").count(),
        [(0, 1.0, rows_per_fold), (1, 0.0, rows_per_fold)],
    )
