"""Tests for the physical plan properties that keep jobs efficient on large loan datasets."""

import re

import pytest

from riskloom.operators.history import with_history
from riskloom.operators.ordering import with_row_number
from riskloom.operators.populations import listed_borrowers
from riskloom.plans import explanation, features, populations, predictions, scoring
from riskloom.plans.inputs import Inputs
from tests.support import get_physical_plan, settings_of


@pytest.fixture(autouse=True)
def unabridged_plans(spark):
    with settings_of(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
        yield


def count_shuffles(df) -> int:
    return len(re.findall(r"- Exchange ", get_physical_plan(df)))


def test_date_filters_are_pushed_down_to_scan(spark, tiny_dir):
    agreed_plan = get_physical_plan(
        populations.loans_agreed_before_cutoff(spark, tiny_dir)
    )
    maturing_plan = get_physical_plan(
        populations.active_loans_maturing_on_day(spark, tiny_dir)
    )
    assert "LessThan(contract_date_of_loan_agreement,2457388.5)" in agreed_plan
    assert "GreaterThanOrEqual(contract_maturity_date,2457028.5)" in maturing_plan
    assert "EqualTo(target_event,-)" in maturing_plan


def test_unused_running_total_columns_are_pruned(spark, tiny_dir):
    assert "contract_loan_amount" not in get_physical_plan(
        features.loan_types_so_far(spark, tiny_dir)
    )


@pytest.mark.parametrize("job", [features.history_features, features.exposure_features])
def test_feature_jobs_shuffle_once_by_contract_and_once_by_borrower(
    spark, tiny_dir, job
):
    assert count_shuffles(job(spark, tiny_dir)) == 2


@pytest.mark.parametrize(
    "job", [features.first_loan_per_type, predictions.borrower_any_default]
)
def test_groups_are_partially_aggregated_before_single_shuffle(spark, tiny_dir, job):
    result = job(spark, tiny_dir)
    assert count_shuffles(result) == 1 and "partial_" in get_physical_plan(result)


def test_scoring_does_not_shuffle(spark, tiny_dir):
    assert count_shuffles(scoring.score_records(spark, tiny_dir)) == 0


@pytest.mark.parametrize(
    "job", [scoring.score_records, explanation.feature_attributions]
)
def test_tree_traversal_udf_is_evaluated_once_for_all_output_columns(
    spark, tiny_dir, job
):
    assert get_physical_plan(job(spark, tiny_dir)).count("walk_trees(") == 1


def test_salted_join_preserves_column_pruning_and_predicate_pushdown(
    spark, tiny_dir, as_if_large
):
    plan = get_physical_plan(populations.holdout_split(spark, tiny_dir))
    assert "_salt" in plan and "In(target_event, [E,K])" in plan
    assert "contract_loan_amount" not in plan


def test_slice_assignment_uses_codegen_compatible_expressions(spark, as_if_large):
    numbered = with_row_number(spark.range(1000), "position", ["id"])
    assert "_slice" in get_physical_plan(
        numbered
    ) and "lambdafunction" not in get_physical_plan(numbered)
    assert sorted(numbered.collect()) == [(n, n + 1) for n in range(1000)]


def test_unlisted_borrowers_are_filtered_before_history_sort(spark, tiny_dir):
    inputs = Inputs(spark, tiny_dir)
    plan = get_physical_plan(
        with_history(inputs.records, only=listed_borrowers(inputs.template))
    )
    expected_order = [
        "Exchange hashpartitioning(borrower_id",
        "LeftSemi",
        "hashpartitioning(contract_id",
    ]
    assert sorted(expected_order, key=plan.index) == expected_order
