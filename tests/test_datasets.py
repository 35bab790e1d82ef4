"""Tests for building, saving and restoring datasets."""

import re
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from riskloom.learning.datasets import Dataset
from riskloom.learning.feature_sets import BASIC, CATEGORICAL, EXPOSURE, HISTORY
from riskloom.operators.encoding import FeatureRoles
from riskloom.operators.history import HISTORY_COLUMNS
from riskloom.operators.level_map import MAX_LISTED_LEVELS
from riskloom.operators.reshape import count_levels
from riskloom.plans.datasets import restore_dataset_snapshot
from riskloom.plans.datasets_sql import HISTORY_DATASET_CONTROL_TOTALS
from riskloom.plans.inputs import Inputs
from riskloom.schema import DAYS, LOAN_COLUMNS
from riskloom.sources.snapshots import Snapshot
from riskloom.trees.inputs import with_model_inputs
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    interrupted,
    get_physical_plan,
)

SINGLE_NUMERIC_FEATURE = replace(BASIC, roles=FeatureRoles(numeric=("contract_lgd",)))


@pytest.fixture(scope="module")
def inputs(spark, tiny_dir):
    return Inputs(spark, tiny_dir)


@pytest.fixture(scope="module")
def root(tmp_path_factory):
    return tmp_path_factory.mktemp("output") / "datasets"


@pytest.fixture(scope="module")
def dataset(spark, inputs, root):
    saved = Dataset.build(inputs.records, inputs.template, HISTORY, str(root))
    return Dataset.restore(spark, str(root), saved.save_id)


def test_dataset_is_saved_under_feature_set_and_save_id(dataset, root):
    assert re.fullmatch(r"\d{4}(-\d\d){4}-[0-9a-f]{5}", dataset.save_id)
    assert (root / "history" / dataset.save_id / "manifest.json").is_file()
    assert dataset.manifest["save_id"] == dataset.save_id
    assert dataset.roles == HISTORY.roles


def test_raw_tables_preserve_schema(dataset):
    for raw_df in (dataset.raw_train, dataset.raw_score):
        assert raw_df.columns == ["row_id", *LOAN_COLUMNS, *HISTORY_COLUMNS, "label"]
        assert {dict(raw_df.dtypes)[date_column] for date_column in DAYS} == {
            "timestamp_ntz"
        }


def test_encoded_tables_share_features_but_not_borrower_id_or_label(dataset):
    features = dataset.encoder.features
    assert dataset.encoded_train.columns == ["row_id", "label", *features]
    assert dataset.encoded_score.columns == ["row_id", "borrower_id", *features]


def test_restored_encoder_reproduces_encoded_tables(dataset):
    encode = dataset.encoder.encode
    assert_same_rows(
        encode(dataset.raw_train, ["row_id", "label"]), dataset.encoded_train
    )
    assert_same_rows(
        encode(dataset.raw_score, ["row_id", "borrower_id"]), dataset.encoded_score
    )


def test_unsaved_training_table_matches_saved_table(dataset, inputs):
    train_df, features = HISTORY.training_table(inputs.records, inputs.template)
    assert features == dataset.features
    assert_same_rows(train_df, dataset.labelled)


def test_restore_does_not_read_source_tables(spark, dataset, root, tiny_dir, tmp_path):
    restored_df = restore_dataset_snapshot(
        spark, str(tmp_path), str(root.parent), dataset.save_id
    )
    assert_matches_sql(restored_df, HISTORY_DATASET_CONTROL_TOTALS, tiny_dir)


def test_restore_rejects_unknown_save_id(spark, dataset, root):
    with pytest.raises(ValueError, match="2020-01-01-00-00-abcde"):
        Dataset.restore(spark, str(root), "2020-01-01-00-00-abcde")


def test_restore_rejects_incomplete_snapshot(spark, inputs, tmp_path):
    with interrupted(Snapshot, "complete"):
        Dataset.build(
            inputs.records, inputs.template, SINGLE_NUMERIC_FEATURE, str(tmp_path)
        )
    (incomplete_dir,) = (tmp_path / "basic").iterdir()
    assert (incomplete_dir / "encoded_train").is_dir()
    with pytest.raises(ValueError, match="No completed save"):
        Dataset.restore(spark, str(tmp_path), incomplete_dir.name)


def test_encoded_tables_share_nominal_attribute_metadata(inputs, tmp_path):
    dataset = Dataset.build(inputs.records, inputs.template, CATEGORICAL, str(tmp_path))
    combined_df = dataset.encoded_train.drop("label").union(
        dataset.encoded_score.drop("borrower_id")
    )
    combined_pdf = combined_df.toPandas()
    for name in CATEGORICAL.roles.categorical:
        ml_attr = dataset.encoded_train.schema[name].metadata["ml_attr"]
        assert ml_attr == dataset.encoded_score.schema[name].metadata["ml_attr"]
        assert (ml_attr["type"], ml_attr["ord"]) == ("nominal", False)
        assert set(combined_pdf[name]) <= set(ml_attr["vals"])


def test_train_on_all_preserves_scoring_table(inputs, dataset, tmp_path):
    full_dataset = Dataset.build(
        inputs.records,
        inputs.template,
        SINGLE_NUMERIC_FEATURE,
        str(tmp_path),
        train_on_all=True,
    )
    assert full_dataset.encoded_train.count() == inputs.records.count()
    assert full_dataset.encoded_score.count() == dataset.encoded_score.count()


def test_build_rejects_missing_column_before_writing(inputs, tmp_path):
    with pytest.raises(ValueError, match="contract_income"):
        Dataset.build(
            inputs.records.drop("contract_income"),
            inputs.template,
            BASIC,
            str(tmp_path),
        )
    assert not list(tmp_path.iterdir())


def test_build_rejects_high_cardinality_categorical_before_writing(inputs, tmp_path):
    sequential_id = F.explode(F.sequence(F.lit(0), F.lit(MAX_LISTED_LEVELS)))
    loans_df = (
        inputs.records.limit(1)
        .withColumn("row_id", sequential_id)
        .withColumn("branch", F.col("row_id"))
    )
    branch_feature_set = replace(BASIC, roles=FeatureRoles(categorical=("branch",)))
    with pytest.raises(ValueError, match="branch has over"):
        Dataset.build(loans_df, inputs.template, branch_feature_set, str(tmp_path))
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    "feature_set", [HISTORY, EXPOSURE], ids=lambda feature_set: feature_set.name
)
def test_count_levels_does_not_shuffle_loan_records(inputs, feature_set):
    source_df = feature_set.level_source(
        inputs.records, feature_set.prepare(inputs.records)
    )
    plan = get_physical_plan(count_levels(source_df, feature_set.roles.categories))
    assert plan.count("Exchange") == 1 and "hashpartitioning(column_name" in plan


def test_totals_follow_log_role_in_datasets_and_model_inputs(inputs):
    derived_columns = (
        "sum_contract_interest_rate",
        "num_contracts",
        "contract_instalment_amount_sum",
    )
    roles = FeatureRoles(
        log=("contract_interest_rate", "contract_lgd"), numeric=derived_columns[:2]
    )
    prepared_df = replace(EXPOSURE, roles=roles).prepare(inputs.records)
    sum_columns = [name for name in prepared_df.columns if name.startswith("sum_")]
    assert len(sum_columns) == 5 and "sum_contract_loan_amount" not in sum_columns
    expected_df = prepared_df.join(
        HISTORY.prepare(inputs.records).select("row_id", derived_columns[2]), "row_id"
    )
    actual_df = with_model_inputs(inputs.records, derived_columns)
    assert_same_rows(
        actual_df.select("row_id", *derived_columns),
        expected_df.select("row_id", *derived_columns),
    )
