"""Tests for holdout splits and stratified fold assignment."""

import math

import pytest

from riskloom.operators.splits import with_holdout_split, with_stratified_fold
from riskloom.plans.inputs import Inputs
from riskloom.plans.inputs_sql import TRAINING
from riskloom.plans.populations import holdout_split, stratified_folds
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    settings_of,
)


@pytest.mark.parametrize("job", [holdout_split, stratified_folds])
def test_every_training_record_is_assigned_exactly_once(spark, sample_dir, job):
    assigned_df = job(spark, sample_dir).select("row_id", "label")
    assert_matches_sql(assigned_df, f"SELECT row_id, label FROM {TRAINING}", sample_dir)


def test_holdout_is_about_ten_percent_of_each_subset(spark, sample_dir):
    pdf = holdout_split(spark, sample_dir).toPandas().sort_values("row_id")
    midpoint = len(pdf) // 2
    for subset in (
        pdf,
        pdf[pdf.label == 0],
        pdf[pdf.label == 1],
        pdf[:midpoint],
        pdf[midpoint:],
    ):
        assert (
            abs((subset.side == "holdout").sum() - len(subset) / 10)
            <= 1.2 * math.sqrt(len(subset)) + 1
        )


def test_folds_are_balanced_per_label_and_randomized(spark, sample_dir):
    baseline, reseeded = (
        stratified_folds(spark, sample_dir, seed=seed)
        .toPandas()
        .set_index("row_id")
        .sort_index()
        for seed in (42, 43)
    )
    assert (baseline.fold == reseeded.fold).mean() == pytest.approx(0.2, abs=0.05)
    for _, folds in baseline.groupby("label").fold:
        sizes = folds.value_counts()
        assert sorted(sizes.index) == [0, 1, 2, 3, 4] and sizes.max() - sizes.min() <= 1
        for lag in (1, 5):
            assert (folds == folds.shift(lag)).mean() == pytest.approx(0.2, abs=0.08)


def test_holdout_and_folds_are_independent_of_input_partitioning(spark, sample_dir):
    train_df = Inputs(spark, sample_dir).training.select("row_id", "label")
    baseline_df = with_stratified_fold(with_holdout_split(train_df))
    with settings_of(spark, {"spark.riskloom.minSliceRows": "50"}):
        repartitioned_df = with_stratified_fold(
            with_holdout_split(train_df.repartition(13))
        )
    assert_same_rows(baseline_df, repartitioned_df)


def test_holdout_by_borrower_keeps_each_borrower_in_one_split(spark, sample_dir):
    split_pdf = with_holdout_split(
        Inputs(spark, sample_dir).training, key="borrower_id"
    ).toPandas()
    assert split_pdf.groupby("borrower_id").side.nunique().max() == 1
    assert split_pdf.side.nunique() == 2


def test_fold_assignment_avoids_shuffle_and_balances_small_strata(spark):
    label_expr = "CASE WHEN id < 2 THEN 1 WHEN id > 2 THEN 0 END AS label"
    folds_df = with_stratified_fold(
        spark.range(103).selectExpr("id AS row_id", label_expr)
    )
    assert "Exchange" not in get_physical_plan(folds_df)
    assert (
        sorted(n for *_, n in folds_df.groupBy("label", "fold").count().collect())
        == [1] * 3 + [20] * 5
    )
