"""Select the training and scoring populations and derive their labels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.values import flag
from riskloom.operators.skew import lookup_join
from riskloom.schema import (
    ACTIVE,
    BORROWER,
    DEFAULTED,
    LABEL,
    OUTCOME,
    PRED,
    PREPAID,
    ROW_ID,
)

LISTED = "is_listed"
POPULATION = "population"
TRAIN = "train"
SCORE = "score"


def is_default() -> Column:
    """Return whether the loan defaulted."""
    return F.col(OUTCOME) == DEFAULTED


def is_settled() -> Column:
    """Return whether the loan is known to have defaulted or been prepaid."""
    return F.col(OUTCOME).isin(DEFAULTED, PREPAID)


def with_label(records: DataFrame) -> DataFrame:
    """Add ``label``: 1 for a defaulted loan, 0 for any other outcome, including null."""
    return records.withColumn(LABEL, flag(is_default()))


def listed_borrowers(template_df: DataFrame) -> DataFrame:
    """Return the distinct borrower ids in the prediction template."""
    return template_df.select(BORROWER).distinct()


def with_listed(
    df: DataFrame, template_df: DataFrame, source: DataFrame | None = None
) -> DataFrame:
    """Add ``is_listed`` using a null-safe join. ``source`` is passed to ``lookup_join``."""
    listed_df = listed_borrowers(template_df).withColumn(LISTED, F.lit(True))
    return lookup_join(df, listed_df, [BORROWER], source=source).fillna(False, [LISTED])


def scoring_rows(df: DataFrame, template_df: DataFrame) -> DataFrame:
    """Return all rows for borrowers in the template."""
    return lookup_join(df, listed_borrowers(template_df), [BORROWER], "left_semi")


def training_rows(records: DataFrame, template_df: DataFrame) -> DataFrame:
    """Return the labelled, settled loans of borrowers not in the template."""
    settled_df = with_label(records.filter(is_settled()))
    return lookup_join(
        settled_df, listed_borrowers(template_df), [BORROWER], "left_anti"
    )


def with_population(
    df: DataFrame, template_df: DataFrame, source: DataFrame | None = None
) -> DataFrame:
    """Add ``population``: ``score`` for scoring rows, ``train`` for training rows, else null."""
    population = F.when(F.col(LISTED), SCORE).when(is_settled(), TRAIN)
    return (
        with_listed(df, template_df, source)
        .withColumn(POPULATION, population)
        .drop(LISTED)
    )


def known_labels(records: DataFrame) -> DataFrame:
    """Return ``row_id`` and ``label`` for every settled loan."""
    return with_label(records.filter(is_settled())).select(ROW_ID, LABEL)


def labelled_scores(predictions_df: DataFrame, records: DataFrame) -> DataFrame:
    """Return ``row_id``, ``pred`` and ``label`` for scored records with a known outcome."""
    scored_df = predictions_df.filter(F.col(PRED).isNotNull()).select(ROW_ID, PRED)
    return scored_df.join(known_labels(records), ROW_ID)


def soft_labels(records: DataFrame) -> DataFrame:
    """Return a soft label for each borrower with at least one loan not marked active.

    ``label`` is the default rate over the borrower's ``n_outcomes`` non-null outcomes. Null ids
    form a single group, labelled 0 because it does not represent a real borrower.
    """
    default_rate = F.try_divide(F.count_if(is_default()), F.count(OUTCOME))
    return (
        records.groupBy(BORROWER)
        .agg(
            F.count("*").alias("n_rows"),
            F.count(OUTCOME).alias("n_outcomes"),
            F.coalesce(
                F.when(F.col(BORROWER).isNotNull(), default_rate), F.lit(0.0)
            ).alias(LABEL),
            F.bool_and(F.col(OUTCOME).eqNullSafe(ACTIVE)).alias("_all_active"),
        )
        .filter(~F.col("_all_active"))
        .drop("_all_active")
    )


def with_soft_label(records: DataFrame) -> DataFrame:
    """Join each record to its borrower's label, dropping borrowers absent from ``soft_labels``."""
    return lookup_join(
        records, soft_labels(records).select(BORROWER, LABEL), [BORROWER], "inner"
    )
