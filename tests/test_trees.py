"""Tests for tree scoring and SHAP values against a reference traversal and the exact Shapley formula."""

import math
import random
import tracemalloc
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from riskloom.functions.values import format_level
from riskloom.plans import explanation, scoring
from riskloom.plans.inputs import Inputs
from riskloom.sources.outputs import JobOutput
from riskloom.sources.prediction_files import read_predictions
from riskloom.trees.batch import FeatureBatch, Node
from riskloom.trees.ensemble import Ensemble
from riskloom.trees.explanation import compute_shap_values
from tests.support import (
    assert_same_rows,
    make_dataframe,
    load,
    copy_with_replaced_tables,
)

SCHEMA = (
    "row_id int, label double, a double, b double, c double, code double, kind string"
)


def make_random_tree(rng: random.Random, depth: int) -> Node:
    if depth == 0:
        return Node(value=rng.uniform(-1, 1), cover=rng.uniform(1, 50))
    children = [
        make_random_tree(rng, depth - 1),
        make_random_tree(rng, rng.randrange(min(depth, 5))),
    ]
    rng.shuffle(children)
    feature = rng.choice(["a", "b", "c", "code", "kind"])
    levels = {"code": ["0.0", "3.0", "105.0"], "kind": ["x", "X", "nan"]}.get(feature)
    return Node(
        cover=sum(child.cover for child in children),
        gain=rng.random(),
        feature=feature,
        threshold=0.0 if levels else float(rng.randrange(4)),
        left_levels=levels and tuple(rng.sample(levels, 2)),
        missing_left=rng.random() < 0.5,
        children=tuple(children),
    )


def compute_conditional_expectation(node: Node, row: dict, subset) -> float:
    """Return the expected leaf value given the row's values for the features in ``subset``."""
    if not node.children:
        return node.value
    if node.feature not in subset:
        return (
            sum(
                child.cover * compute_conditional_expectation(child, row, subset)
                for child in node.children
            )
            / node.cover
        )
    value = row[node.feature]
    if value is None or value != value:
        goes_left = node.missing_left
    elif node.left_levels is None:
        goes_left = value < node.threshold
    else:
        goes_left = str(value) in node.left_levels
    return compute_conditional_expectation(
        node.children[0 if goes_left else 1], row, subset
    )


def brute_force_shapley_values(model: Ensemble, row: dict) -> dict[str, float]:
    """Compute exact Shapley values by enumerating every subset of each tree's features."""
    values = dict.fromkeys(model.features, 0.0)
    for tree in model.trees:
        features = Ensemble((tree,)).features
        n = len(features)
        for size in range(n + 1):
            for subset in combinations(features, size):
                value = compute_conditional_expectation(tree, row, subset)
                for feature in features:
                    if feature in subset:
                        values[feature] += value / (n * math.comb(n - 1, size - 1))
                    else:
                        values[feature] -= value / (n * math.comb(n - 1, size))
    return values


@pytest.fixture(scope="module")
def model():
    rng = random.Random(11)
    return Ensemble(
        tuple(make_random_tree(rng, depth) for depth in (0, 1, 3, 4, 7, 10))
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(12)
    numeric_values = [None, math.nan, -1.0, 0.0, 1.0, 2.0, 2.5, 9.0]
    return [
        {name: rng.choice(numeric_values) for name in "abc"}
        | {"row_id": row_id, "label": rng.choice([0.0, 0.0, 0.25, 1.0])}
        | {"code": rng.choice([None, math.nan, 0.0, 3.0, 105.0, 7.0])}
        | {"kind": rng.choice([None, "x", "X", "x ", "nan"])}
        for row_id in range(120)
    ]


def test_margins_match_reference_traversal(spark, model, rows):
    margins = model.score(make_dataframe(spark, SCHEMA, rows)).select(
        "row_id", "margin"
    )
    expected = [
        (
            row["row_id"],
            sum(
                compute_conditional_expectation(tree, row, row) for tree in model.trees
            ),
        )
        for row in rows
    ]
    assert_same_rows(margins, expected)


def test_shap_values_match_brute_force(spark, model, rows):
    base_value = sum(
        compute_conditional_expectation(tree, {}, ()) for tree in model.trees
    )
    expected = [
        (row["row_id"], feature, value, base_value)
        for row in rows
        for feature, value in (
            brute_force_shapley_values(model, row) | {"unused": 0.0}
        ).items()
    ]
    assert_same_rows(
        compute_shap_values(make_dataframe(spark, SCHEMA, rows), model, ["unused"]),
        expected,
    )


def test_shap_peak_memory_is_bounded_for_deep_tree():
    names = list("abcdefghij")
    rng = np.random.default_rng(5)
    n_rows = 20_000
    tree = Node(value=1.0, cover=1.0)
    for name in names * 2:
        children = (tree, Node(value=rng.normal(), cover=1.0))
        tree = Node(
            cover=tree.cover + 1,
            feature=name,
            threshold=rng.uniform(0.9, 1),
            children=children,
        )
    batch = FeatureBatch(
        names, [pa.array(values) for values in rng.random((len(names), n_rows))]
    )
    tracemalloc.start()
    shap_values = batch.contributions([tree], names)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert shap_values.sum(axis=1) + Ensemble((tree,)).base_value == pytest.approx(
        batch.leaf_values(tree)
    )
    assert peak_bytes < 8 * shap_values.nbytes


def test_shap_deduplicates_rows_with_same_subtree_decisions_in_large_tree(
    model, rows, monkeypatch
):
    original_bincount, sizes = np.bincount, []
    table = pa.Table.from_pylist(rows * 50).select(model.features)
    tree = model.trees[-1]
    batch = FeatureBatch(
        model.features, [column.combine_chunks() for column in table.columns]
    )
    monkeypatch.setattr(
        np, "bincount", lambda x: sizes.append(len(x)) or original_bincount(x)
    )
    shap_values = batch.contributions([tree], model.features)
    for row, row_shap in zip(rows[-10:], shap_values[-10:]):
        assert dict(zip(model.features, row_shap)) == pytest.approx(
            brute_force_shapley_values(Ensemble((tree,)), row)
        )
    assert len(sizes) > 16 and sum(sizes) < len(sizes) * batch.size / 2


def test_model_without_splits_predicts_base_value(spark, rows):
    constant_model = Ensemble((Node(0.5, 10.0), Node(-2.0, 10.0)))
    df = make_dataframe(spark, SCHEMA, rows[:1])
    assert constant_model.score(df).first().margin == -1.5
    assert_same_rows(
        compute_shap_values(df, constant_model, ["a"]), [(0, "a", 0.0, -1.5)]
    )


def test_model_round_trips_through_node_table(spark, model):
    assert Ensemble.from_table(model.to_table(spark, "mine"), "mine") == model


@pytest.mark.parametrize(
    "code", [3.0, -0.0, 2.5, 1e7, -123456789.0, 1e16, 1.5e-7, 12345678.5]
)
def test_numeric_category_is_formatted_consistently_in_levels_and_splits(spark, code):
    df = make_dataframe(spark, "a double", [(code,)])
    levels = tuple(df.select(format_level(df, "a")).first())
    split = Node(feature="a", left_levels=levels, children=(Node(1.0), Node()))
    assert Ensemble((split,)).score(df).first().margin == 1.0


def test_saved_model_attributions_match_brute_force(spark, tiny_dir):
    record = load(tiny_dir, "loan_records").to_pylist()[3]
    shap_df = explanation.feature_attributions(spark, tiny_dir).where(
        f"row_id = {record['row_id']}"
    )
    expected = brute_force_shapley_values(
        Inputs(spark, tiny_dir).saved_model("basic"), record
    )
    assert_same_rows(shap_df.select("feature", "contribution"), expected.items())


def test_attributions_sum_to_margins_and_match_summary(spark, tiny_dir):
    shap_pdf = explanation.feature_attributions(spark, tiny_dir, "history").toPandas()
    totals = shap_pdf.groupby("row_id").contribution.sum() + shap_pdf.base_value[0]
    margins = scoring.score_records(spark, tiny_dir, "history").select(
        "row_id", "margin"
    )
    assert_same_rows(margins, totals.items())
    mean_abs_shap = (
        shap_pdf.contribution.abs().groupby(shap_pdf.feature).mean().nlargest(20)
    )
    expected = [
        (*item, rank) for rank, item in enumerate(mean_abs_shap.items(), start=1)
    ]
    assert_same_rows(explanation.attribution_summary(spark, tiny_dir), expected)


def test_published_predictions_match_returned_scores(spark, tiny_dir, tmp_path):
    scores_df = scoring.score_listed_borrowers(spark, tiny_dir, str(tmp_path))
    assert_same_rows(
        read_predictions(spark, f"{tmp_path}/predictions"), scores_df.drop("n_records")
    )


def test_scoring_rejects_unknown_model_and_missing_columns(spark, tiny_dir, tmp_path):
    with pytest.raises(ValueError, match="no saved model named 'newest'"):
        scoring.score_listed_borrowers(spark, tiny_dir, model_name="newest")
    loans = load(tiny_dir, "loan_records").drop_columns(
        ["contract_income", "borrower_county"]
    )
    with pytest.raises(ValueError, match="borrower_county, log_contract_income"):
        scoring.score_listed_borrowers(
            spark, copy_with_replaced_tables(tiny_dir, tmp_path, loan_records=loans)
        )


def test_model_report_publishes_detail_tables(spark, tiny_dir, tmp_path):
    report = scoring.saved_model_report(spark, tiny_dir, str(tmp_path)).toPandas()
    output = JobOutput(spark, str(tmp_path))
    assert output.read_table("class_report").count() == 2 * 5
    assert output.read_table("borrower_histogram").count() == 2 * 100
    roc_points = output.read_table("roc_points").toPandas().sort_values("point_no")
    for name, auc in zip(report.model_name, report.auc):
        curve = roc_points[roc_points.model_name == name]
        assert np.trapezoid(curve.tpr, curve.fpr) == pytest.approx(auc)
