"""Tests for column expressions against hand-computed values."""

import math
import random
from datetime import date, datetime, timedelta
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from riskloom.functions.days import is_before_day, julian_to_timestamp, is_on_day
from riskloom.functions.scores import (
    any_default_probability,
    predicted_class,
    row_log_loss,
    snapped,
)
from riskloom.functions.values import cross_categories, positive_log1p
from tests.support import assert_same_rows, make_dataframe


def evaluate_expression(spark, expression, values):
    result_df = make_dataframe(spark, "place int, x double", enumerate(values)).select(
        "place", expression
    )
    return [value for _, value in sorted(result_df.collect())]


def test_integer_julian_day_converts_to_noon(spark):
    timestamps = evaluate_expression(
        spark, julian_to_timestamp("x"), [2457029.0, 2457028.75, None, math.nan]
    )
    assert timestamps == [datetime(2015, 1, 6, 12), datetime(2015, 1, 6, 6), None, None]


def test_julian_days_round_to_nearest_microsecond_across_centuries(spark):
    rng = random.Random(1)
    julian_days = [rng.uniform(2_334_000, 2_547_000) for _ in range(2000)]
    epoch_micros = [
        round((Fraction(day) - Fraction("2440587.5")) * 86_400_000_000)
        for day in julian_days
    ]
    expected = [
        datetime(1970, 1, 1) + timedelta(microseconds=micros) for micros in epoch_micros
    ]
    assert evaluate_expression(spark, julian_to_timestamp("x"), julian_days) == expected


def test_day_filters_use_midnight_boundaries_and_exclude_missing_values(spark):
    julian_days = [2457028.499, 2457028.5, 2457029.499, 2457029.5, math.nan]
    target_date = date(2015, 1, 6)
    assert evaluate_expression(spark, is_on_day("x", target_date), julian_days) == [
        False,
        True,
        True,
        False,
        False,
    ]
    assert evaluate_expression(spark, is_before_day("x", target_date), julian_days) == [
        True,
        False,
        False,
        False,
        False,
    ]


def test_positive_log1p_returns_zero_for_non_positive_or_missing_values(spark):
    log_values = evaluate_expression(
        spark, positive_log1p("x"), [100.0, 0.0, -5.0, None, math.nan]
    )
    assert log_values == pytest.approx([math.log(101), 0, 0, 0, 0])


def test_cross_categories_formats_missing_values_as_nan(spark):
    df = make_dataframe(
        spark, "a double, b string", [(1.0, "x"), (math.nan, ""), (-0.0, None)]
    )
    crossed_df = df.select(cross_categories(df, ["a", "b"]))
    assert_same_rows(crossed_df, [("1.0_x",), ("nan_",), ("0.0_nan",)])


def test_thresholds_are_strict(spark):
    preds = [0.009, 0.01, 0.5, 0.95, 0.951, None]
    assert evaluate_expression(spark, snapped(F.col("x")), preds) == [
        0.0,
        0.01,
        0.5,
        0.95,
        1.0,
        None,
    ]
    assert evaluate_expression(spark, predicted_class(F.col("x")), preds) == [
        0,
        0,
        0,
        1,
        1,
        0,
    ]


def test_log_loss_is_finite_when_true_class_has_zero_probability(spark):
    losses = evaluate_expression(
        spark, row_log_loss(F.lit(1), F.col("x")), [0.0, 0.5, None]
    )
    assert losses == [pytest.approx(52 * math.log(2)), pytest.approx(math.log(2)), None]


def test_any_default_probability_is_one_for_certain_default_and_zero_for_null_scores(
    spark,
):
    scores = [("a", 0.1), ("a", 0.2), ("b", 1.0), ("b", 0.3), ("c", None)]
    risk_df = (
        make_dataframe(spark, "id string, p double", scores)
        .groupBy("id")
        .agg(any_default_probability(F.col("p")))
    )
    assert dict(risk_df.collect()) == {"a": pytest.approx(0.28), "b": 1.0, "c": 0.0}
