"""Aggregate record-level probabilities by borrower, and blend and compare predictions."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.scores import any_default_probability
from riskloom.operators.populations import LISTED, listed_borrowers
from riskloom.operators.skew import lookup_join
from riskloom.runtime import checkpoint
from riskloom.schema import BORROWER, PRED


def aggregate_borrower_risk(scored_df: DataFrame, *by: str) -> DataFrame:
    """Return each borrower's scored record count and probability of at least one default."""
    return (
        scored_df.filter(F.col(BORROWER).isNotNull())
        .groupBy(*by, BORROWER)
        .agg(
            F.count(PRED).alias("n_records"),
            any_default_probability(F.col(PRED)).alias(PRED),
        )
    )


def aggregate_borrower_mean_scores(scored_df: DataFrame) -> DataFrame:
    """Return each borrower's scored record count and mean score."""
    return (
        scored_df.filter(F.col(BORROWER).isNotNull())
        .groupBy(BORROWER)
        .agg(F.count(PRED).alias("n_records"), F.avg(PRED).alias(PRED))
    )


def fill_template(template_df: DataFrame, predictions_df: DataFrame) -> DataFrame:
    """Left join predictions to the template, keeping duplicate rows and filling nulls with 0."""
    return lookup_join(template_df.select(BORROWER), predictions_df, [BORROWER]).fillna(
        0
    )


def blend_predictions(
    prediction_dfs: Mapping[str, DataFrame], weights: Mapping[str, float] | None = None
) -> tuple[DataFrame, DataFrame]:
    """Compute a weighted sum of named prediction tables by borrower, with equal weights by default.

    Returns two DataFrames: the blend for borrowers present in every table, with each input as
    ``pred_<name>``, and the unmatched borrowers, with their source tables listed in ``found_in``.
    """
    weights = weights or dict.fromkeys(prediction_dfs, 1 / len(prediction_dfs))
    if set(weights) != set(prediction_dfs):
        raise ValueError("Give one weight for each prediction table")
    union_df = reduce(
        DataFrame.unionByName,
        (
            df.select(BORROWER, PRED, F.lit(name).alias("file"))
            for name, df in prediction_dfs.items()
        ),
    )
    pred_exprs, found_in_exprs = [], []
    for name in prediction_dfs:
        in_file = F.col("file") == name
        pred_exprs.append(F.max(F.when(in_file, F.col(PRED))).alias(f"pred_{name}"))
        found_in_exprs.append(F.when(F.bool_or(in_file), name))
    per_borrower_df = checkpoint(
        union_df.filter(F.col(BORROWER).isNotNull())
        .groupBy(BORROWER)
        .agg(*pred_exprs, F.array_compact(F.array(*found_in_exprs)).alias("found_in"))
    )
    in_all_files = F.size("found_in") == len(prediction_dfs)
    blended_pred = sum(
        weight * F.col(f"pred_{name}") for name, weight in weights.items()
    )
    return (
        per_borrower_df.filter(in_all_files)
        .drop("found_in")
        .withColumn(PRED, blended_pred),
        per_borrower_df.filter(~in_all_files).select(BORROWER, "found_in"),
    )


def compare_files(
    predictions_df: DataFrame, template_df: DataFrame, best_file: str
) -> DataFrame:
    """Compare each file's borrower ids with the template and its row count with ``best_file``."""
    has_id = F.col(BORROWER).isNotNull()
    listed_df = listed_borrowers(template_df.filter(has_id)).withColumn(
        LISTED, F.lit(True)
    )
    n_listed = listed_df.agg(F.count("*")).scalar()
    n_best_rows = (
        predictions_df.filter(F.col("file_name") == best_file)
        .agg(F.count("*"))
        .scalar()
    )
    return (
        predictions_df.groupBy("file_name", BORROWER)
        .agg(
            F.count("*").alias("copies"),
            F.count_if(F.col(PRED).isNull()).alias("blanks"),
        )
        .join(listed_df, BORROWER, "left")
        .groupBy("file_name")
        .agg(
            F.sum("copies").alias("n_rows"),
            F.sum("blanks").alias("n_null_pred"),
            F.count(BORROWER).alias("n_borrowers"),
            F.count(LISTED).alias("n_matched"),
        )
        .withColumns(
            {
                "n_absent": n_listed - F.col("n_matched"),
                "n_unlisted": F.col("n_borrowers") - F.col("n_matched"),
                "rows_over_best": F.col("n_rows") - n_best_rows,
            }
        )
        .drop("n_matched")
    )


def flagged_shares(
    predictions_df: DataFrame, by: str, thresholds: Mapping[str, float]
) -> DataFrame:
    """Return the count and share of rows strictly above each named threshold, per group."""
    flagged_counts = {
        name: F.count_if(F.col(PRED) > threshold)
        for name, threshold in thresholds.items()
    }
    return predictions_df.groupBy(by).agg(
        F.count("*").alias("n_rows"),
        *(count.alias(f"n_over_{name}") for name, count in flagged_counts.items()),
        *(
            (count / F.count("*")).alias(f"share_over_{name}")
            for name, count in flagged_counts.items()
        ),
    )
