"""Jobs that profile the loan book with exact or approximate statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import profiling, sketches
from riskloom.plans.inputs import Inputs
from riskloom.schema import (
    ACTIVE,
    AMOUNTS,
    BORROWER,
    CATEGORIES,
    LOAN_COLUMNS,
    MATURITY_DAY,
    MEASURES,
    OUTCOME,
    ROW_ID,
)


def preview_records(
    spark: SparkSession, data_dir: str, n_records: int = 5
) -> DataFrame:
    """Return the first ``n_records`` loan records, unpivoted to one row per record and column."""
    return profiling.preview(
        Inputs(spark, data_dir).records, LOAN_COLUMNS, ROW_ID, n_records
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each loan column: type, range, and exact non-null, distinct and negative counts."""
    return profiling.profile_columns(Inputs(spark, data_dir).records, LOAN_COLUMNS)


def category_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each categorical column's cardinality and concentration to help choose an encoding."""
    return profiling.profile_levels(
        Inputs(spark, data_dir).records, [*CATEGORIES, OUTCOME]
    )


def category_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts for each categorical column, ranked by frequency."""
    return profiling.value_counts(Inputs(spark, data_dir).records, CATEGORIES)


def active_maturity_histogram(
    spark: SparkSession, data_dir: str, bins: int = 100
) -> DataFrame:
    """Compute an equal-width histogram of active loans' maturity dates, in Julian days."""
    active = Inputs(spark, data_dir).records.filter(F.col(OUTCOME) == ACTIVE)
    return profiling.compute_histogram(active, MATURITY_DAY, bins=bins)


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each loan column's cardinality to about 1% error without shuffling raw values."""
    return sketches.estimate_distinct_counts(
        Inputs(spark, data_dir).records, LOAN_COLUMNS
    )


def approx_column_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and tail percentiles of each amount and measure without sorting."""
    records = Inputs(spark, data_dir).records
    return sketches.estimate_quantiles(
        records, [*AMOUNTS, *MEASURES], [1, 25, 50, 75, 99]
    )


def approx_frequent_borrowers(
    spark: SparkSession, data_dir: str, min_share: float = 0.001
) -> DataFrame:
    """Find frequent borrower IDs (heavy hitters) without counting every borrower."""
    return sketches.find_frequent_values(
        Inputs(spark, data_dir).records, BORROWER, min_share
    )
