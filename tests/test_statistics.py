"""Tests for metrics, profiles and correlations against hand-computed and brute-force results."""

import math

import numpy as np
import pandas as pd
import pytest

from riskloom.operators import association, profiling
from tests.support import assert_same_rows, make_dataframe, settings_of

SCORED_ROWS = [(1, 0.9), (0, 0.6), (1, 0.6), (0, 0.2), (0, 0.1), (1, 0.5)]


@pytest.mark.parametrize(
    "values", [[3.0], [1.0, 4.0], [2.0, 2.0, 9.0, 1.0], [5.0, 1.0, 1.0, 8.0, 9.0]]
)
def test_medians(spark, values):
    df = make_dataframe(
        spark, "x double", [(value,) for value in [*values, None, math.nan]]
    )
    expected = ("x", len(values), max(values), float(np.median(values)))
    assert_same_rows(profiling.compute_medians(df, ["x"]), [expected])


def test_histogram_includes_max_in_last_bin_and_widens_zero_width_range(spark):
    values = [
        ("wide", 0.0),
        ("wide", 1.0),
        ("wide", 6.0),
        ("flat", 2.0),
        ("none", math.nan),
    ]
    bins = profiling.compute_histogram(
        make_dataframe(spark, "name string, x double", values), "x", ["name"], bins=2
    )
    expected_wide = [("wide", 0, 0.0, 3.0, 2), ("wide", 1, 3.0, 6.0, 1)]
    assert_same_rows(
        bins, [*expected_wide, ("flat", 0, 1.5, 2.0, 0), ("flat", 1, 2.0, 2.5, 1)]
    )


def test_pairwise_correlations_are_stable_across_batches_with_nulls_and_large_offset(
    spark,
):
    rng = np.random.default_rng(5)
    pdf = pd.DataFrame(
        rng.integers(0, 50, (600, 3)).cumsum(axis=1), columns=["a", "b", "c"]
    )
    pdf = pdf.mask(rng.random(pdf.shape) < 0.3)
    pdf["flat_beside_a"] = np.where(pdf["a"].isna(), rng.random(600), 0.1)
    df = spark.createDataFrame(pdf.assign(b=pdf["b"] + 1e9))
    with settings_of(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "16"}):
        matrix = association.pairwise_correlations(df, list(pdf)).collect()
    expected = pdf.corr()
    expected.loc["a", "flat_beside_a"] = expected.loc["flat_beside_a", "a"] = math.nan
    assert len(matrix) == 16
    for a, b, n_rows, r in matrix:
        assert n_rows == (pdf[a].notna() & pdf[b].notna()).sum()
        assert r == (
            None
            if math.isnan(expected[a][b])
            else pytest.approx(expected[a][b], abs=1e-9)
        )
