"""Jobs that build, save and restore the standard datasets.

Each build saves four tables and returns a compact view with one row per training or scoring record.
One-hot indicators are summarised as ``n_indicators`` and ``hot``, the names of the active ones.
"""

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.learning import feature_sets
from riskloom.learning.datasets import Dataset, FeatureSet
from riskloom.learning.workspace import Workspace
from riskloom.operators.encoding import FeatureRoles
from riskloom.operators.history import (
    TOTAL_CONTRACT_COUNT,
    PRIOR_LOAN_COUNT,
    PRIOR_LOAN_TYPE_COUNT,
)
from riskloom.operators.populations import POPULATION, TRAIN
from riskloom.plans.inputs import Inputs
from riskloom.schema import AGREEMENT_DAY, BORROWER, LABEL, LOAN_AMOUNT, ROW_ID


def _build_and_save_dataset(
    inputs: Inputs, feature_set: FeatureSet, output_dir: str | None
) -> Dataset:
    return Workspace(inputs.spark, output_dir).build_dataset(
        inputs.records, inputs.template, feature_set
    )


def _compact_view(dataset: Dataset, beside: Sequence[str] = ()) -> DataFrame:
    encoder = dataset.encoder
    id_columns = [ROW_ID, BORROWER, POPULATION]
    # Re-encoding the saved raw rows is cheaper than joining their ids to the encoded tables.
    return encoder.encode(dataset.raw, keep=[*id_columns, LABEL, *beside]).select(
        *id_columns,
        F.when(F.col(POPULATION) == TRAIN, F.col(LABEL)).alias(LABEL),
        *(encoder.indicator_summary() if dataset.roles.one_hot else ()),
        *encoder.value_features,
        *beside,
    )


def build_basic_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and save the basic dataset: one-hot indicators, ordinal codes and log amounts."""
    return _compact_view(
        _build_and_save_dataset(Inputs(spark, data_dir), feature_sets.BASIC, output_dir)
    )


def build_history_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and save the dataset that adds point-in-time borrower history to the basic features."""
    return _compact_view(
        _build_and_save_dataset(
            Inputs(spark, data_dir), feature_sets.HISTORY, output_dir
        )
    )


def build_exposure_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and save the dataset that adds the raw measures, with borrower totals in its raw tables."""
    total_columns = [TOTAL_CONTRACT_COUNT, f"sum_{LOAN_AMOUNT}"]
    return _compact_view(
        _build_and_save_dataset(
            Inputs(spark, data_dir), feature_sets.EXPOSURE, output_dir
        ),
        beside=total_columns,
    )


def build_categorical_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and save the history dataset with categorical columns kept as unordered levels."""
    return _compact_view(
        _build_and_save_dataset(
            Inputs(spark, data_dir), feature_sets.CATEGORICAL, output_dir
        )
    )


def build_custom_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    roles: FeatureRoles = feature_sets.BURDEN_ROLES,
) -> DataFrame:
    """Build and save an exposure dataset with custom feature roles, which may use derived columns.

    Every column in the log role gets a borrower total. ``totalled`` lists all ``sum_*`` columns
    in the raw tables.
    """
    feature_set = replace(feature_sets.EXPOSURE, name="custom", roles=roles)
    dataset = _build_and_save_dataset(Inputs(spark, data_dir), feature_set, output_dir)
    total_columns = sorted(
        name for name in dataset.raw.columns if name.startswith("sum_")
    )
    return _compact_view(dataset).withColumn("totalled", F.lit("|".join(total_columns)))


def restore_dataset_snapshot(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dataset_id: str | None = None,
) -> DataFrame:
    """Restore a dataset by id and return control totals for each of its four tables.

    If ``dataset_id`` is omitted, the history dataset is built and saved first. A control total is
    null when the table lacks its source column.
    """
    inputs = Inputs(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    if not dataset_id:
        dataset = workspace.build_dataset(
            inputs.records, inputs.template, feature_sets.HISTORY
        )
        dataset_id = dataset.save_id
    tables = workspace.dataset(dataset_id).tables
    return reduce(
        DataFrame.union, (_summarise_table(name, df) for name, df in tables.items())
    )


def _summarise_table(name: str, rows: DataFrame) -> DataFrame:
    def agg_or_null(column: str, agg_expr: Column, data_type: str = "bigint") -> Column:
        return (agg_expr if column in rows.columns else F.lit(None)).cast(data_type)

    total_prior_loans = F.coalesce(
        F.sum(F.col(PRIOR_LOAN_COUNT).cast("bigint")), F.lit(0)
    )
    return rows.agg(
        F.lit(name).alias("table_name"),
        F.count("*").alias("n_rows"),
        agg_or_null(LABEL, F.count_if(F.col(LABEL) == 1)).alias("n_defaults"),
        agg_or_null(BORROWER, F.count_distinct(BORROWER)).alias("n_borrowers"),
        agg_or_null(PRIOR_LOAN_COUNT, total_prior_loans).alias("contract_count_total"),
        agg_or_null(
            PRIOR_LOAN_TYPE_COUNT, F.count_if(F.col(PRIOR_LOAN_TYPE_COUNT).isNull())
        ).alias("n_type_gaps"),
        agg_or_null(AGREEMENT_DAY, F.max(AGREEMENT_DAY), "timestamp_ntz").alias(
            "last_agreement"
        ),
    )
