"""Tests that approximate aggregations stay within their documented error bounds."""

from collections import Counter

import numpy as np
import pytest

from riskloom.operators import sketches
from riskloom.plans import evaluation, profiling
from riskloom.plans.evaluation_sql import ROC_AUC
from riskloom.schema import LOAN_COLUMNS
from tests.support import assert_same_rows, make_dataframe, load, run_sql


@pytest.fixture(scope="module")
def book(sample_dir):
    return load(sample_dir, "loan_records").to_pandas()


def test_approx_distinct_counts_are_within_five_percent(spark, sample_dir, book):
    estimates = profiling.approx_distinct_counts(spark, sample_dir).collect()
    assert sorted(row.column_name for row in estimates) == sorted(LOAN_COLUMNS)
    for name, n_present, n_distinct in estimates:
        assert n_present == book[name].count()
        assert abs(n_distinct - book[name].nunique()) <= max(
            2, 0.05 * book[name].nunique()
        )


def test_duplicate_rows_do_not_change_approx_distinct_count(spark):
    df = spark.range(300_000, numPartitions=1).selectExpr("string(id) AS x")
    baseline_count, count_with_duplicates = (
        sketches.estimate_distinct_counts(input_df, ["x"]).first().n_distinct
        for input_df in (df, df.union(df).repartition(7))
    )
    assert baseline_count == count_with_duplicates == pytest.approx(300_000, rel=0.05)


def test_approx_quantiles_are_within_rank_error_bound(spark, sample_dir, book):
    estimates = profiling.approx_column_quantiles(spark, sample_dir).collect()
    assert len(estimates) == 70
    for name, percentile, n_present, estimate in estimates:
        values = np.sort(book[name].dropna())
        ranks = np.flatnonzero(values == estimate) + 1
        assert n_present == len(values)
        assert (
            np.abs(ranks - n_present * percentile / 100).min() <= n_present / 1000 + 1
        )


def test_sketches_handle_columns_with_only_missing_values(spark):
    df = make_dataframe(
        spark, "x double, id string", [(None, None), (float("nan"), None)]
    )
    assert_same_rows(
        sketches.estimate_distinct_counts(df, ["x", "id"]), [("x", 0, 0), ("id", 0, 0)]
    )
    assert_same_rows(sketches.estimate_quantiles(df, ["x"], [50]), [("x", 50, 0, None)])
    assert sketches.find_frequent_values(df, "id").isEmpty()


def assert_frequency_estimates(estimates, exact_counts: Counter) -> None:
    total = exact_counts.total()
    assert {value for value, count in exact_counts.items() if count > total / 1000} <= {
        row[0] for row in estimates
    }
    for value, estimated_count, n_total in estimates:
        assert n_total == total
        assert (
            exact_counts[value]
            >= total / 2000
            >= abs(estimated_count - exact_counts[value])
        )


def test_approx_frequent_borrowers_are_within_error_bounds(spark, sample_dir, book):
    estimates = profiling.approx_frequent_borrowers(spark, sample_dir).collect()
    assert_frequency_estimates(estimates, Counter(book["borrower_id"].dropna()))


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    df = spark.range(400_000, numPartitions=16).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 'hot 😀' WHEN id % 601 < 40 THEN concat('é', id % 601) "
        "ELSE string(id) END AS name"
    )
    estimates = sketches.find_frequent_values(df, "name").collect()
    assert len(estimates) == 41
    assert_frequency_estimates(estimates, Counter(df.toArrow()["name"].to_pylist()))


def assert_auc_within_bounds(estimate, exact: float) -> None:
    assert abs(estimate.auc - exact) <= 0.002
    assert (
        0
        <= estimate.auc_low
        <= min(estimate.auc, exact)
        <= max(estimate.auc, exact)
        <= estimate.auc_high
        <= 1
    )
    assert estimate.auc_high - estimate.auc_low <= 0.02


def test_approx_auc_bounds_contain_exact_auc(spark, sample_dir):
    (exact,) = run_sql(ROC_AUC, sample_dir).to_pylist()
    estimate = evaluation.approx_roc_auc(spark, sample_dir).first()
    assert (estimate.n_defaults, estimate.n_prepaid) == (
        exact["n_defaults"],
        exact["n_prepaid"],
    )
    assert_auc_within_bounds(estimate, exact["auc"])
