"""Jobs that measure correlations between features and their relevance to the default label."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import association
from riskloom.operators.history import CROSS, with_crossed_category
from riskloom.operators.ordering import get_top_k
from riskloom.operators.reshape import COLUMN
from riskloom.plans.inputs import Inputs
from riskloom.schema import (
    CATEGORIES,
    DAYS,
    INTERMEDIARY,
    LABEL,
    NUMBER_COLUMNS,
    REFINANCED,
    without,
)

NUMERIC_VARIABLES = (LABEL, *without(NUMBER_COLUMNS, *DAYS))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the numeric columns and the label on the training set."""
    return association.pairwise_correlations(
        Inputs(spark, data_dir).training, NUMERIC_VARIABLES
    )


def top_label_correlations(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """Return the top numeric columns by signed label correlation, including the label itself."""
    correlations = association.label_correlations(
        Inputs(spark, data_dir).training, NUMERIC_VARIABLES
    )
    return get_top_k(correlations, "column_rank", [F.desc("r"), COLUMN], top)


def birth_year_indicator_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the label and the one-hot birth year indicators."""
    training = Inputs(spark, data_dir).training
    return association.indicator_correlations(training, "borrower_birth_year")


def cross_feature_label_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the label with each level of intermediary, refinancing and their feature cross."""
    training = with_crossed_category(Inputs(spark, data_dir).training)
    correlations = association.level_label_correlations(
        training, [INTERMEDIARY, REFINANCED, CROSS]
    )
    return correlations.withColumnRenamed(COLUMN, "feature")


def category_information_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the categorical columns by mutual information with the label."""
    gains = association.mutual_information(Inputs(spark, data_dir).training, CATEGORIES)
    # Round so that floating-point error from summation order does not break ties between columns.
    sort_keys = [F.round("information", 12).desc(), COLUMN]
    return get_top_k(gains, "column_rank", sort_keys, len(CATEGORIES))
