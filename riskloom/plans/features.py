"""Jobs that derive features from the loan book."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.values import nan_to_null
from riskloom.operators import history
from riskloom.operators.ordering import deduplicate_by_key, with_row_number
from riskloom.plans.inputs import Inputs
from riskloom.runtime import checkpoint
from riskloom.schema import (
    AGREEMENT_DAY,
    BORROWER,
    CONTRACT,
    DAYS,
    LABEL,
    LOAN_AMOUNT,
    LOAN_TYPE,
    ROW_ID,
)


def basic_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's three Julian day columns as timestamps, along with its default label."""
    features_df = history.with_timestamps_and_label(Inputs(spark, data_dir).records)
    return features_df.select(ROW_ID, BORROWER, *DAYS, LABEL)


def history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each record's point-in-time borrower history: loans, amounts, instalments and loan types."""
    features_df = history.with_history(Inputs(spark, data_dir).records)
    return features_df.select(ROW_ID, BORROWER, *history.HISTORY_COLUMNS)


def exposure_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record with its borrower's all-time contract count and totals."""
    features_df = history.with_exposure(Inputs(spark, data_dir).records)
    return features_df.select(ROW_ID, BORROWER, *history.EXPOSURE_COLUMNS)


def loan_types_so_far(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the borrower's distinct loan types as of each record, excluding the first type."""
    features_df = history.with_additional_loan_type_count(
        Inputs(spark, data_dir).records
    )
    return features_df.select(ROW_ID, BORROWER, history.FURTHER_TYPES)


def first_loan_per_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest record per borrower and loan type. Null is a regular value in both keys."""
    columns = [ROW_ID, BORROWER, LOAN_TYPE, CONTRACT, AGREEMENT_DAY, LOAN_AMOUNT]
    records_df = nan_to_null(Inputs(spark, data_dir).records.select(columns))
    return deduplicate_by_key(
        records_df, [BORROWER, LOAN_TYPE], history.agreement_order()
    )


def records_in_agreement_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the training records by agreement date, both globally and within each borrower id."""
    train_df = checkpoint(
        Inputs(spark, data_dir).training.select(ROW_ID, BORROWER, AGREEMENT_DAY)
    )
    order_by = history.agreement_order()
    numbered_df = with_row_number(
        with_row_number(train_df, "own_no", order_by, [BORROWER]),
        "overall_no",
        order_by,
    )
    prior_row_count = F.when(F.col(BORROWER).isNotNull(), F.col("own_no") - 1)
    return numbered_df.select(
        ROW_ID, BORROWER, "overall_no", prior_row_count.alias("earlier_rows")
    )


def prior_loan_count_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count training records by the number of prior training records for the same borrower."""
    train_df = Inputs(spark, data_dir).training.filter(F.col(BORROWER).isNotNull())
    # The distribution does not depend on the order within a borrower, so use the cheapest sort key.
    numbered_df = with_row_number(
        checkpoint(train_df[[ROW_ID, BORROWER]]), "own_no", [ROW_ID], [BORROWER]
    )
    prior_loan_count = history.mask_unknown_borrower(F.col("own_no") - 1).alias(
        history.PRIOR_LOAN_COUNT
    )
    return numbered_df.groupBy(prior_loan_count).agg(F.count("*").alias("n_rows"))


def contract_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contract's dates, its term, and how much of the term had elapsed at its outcome."""
    return history.contract_timelines(Inputs(spark, data_dir).records)
