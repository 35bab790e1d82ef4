"""Jobs that select, label, split and count the populations of the loan book."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.days import is_before_day, julian_to_timestamp, is_on_day
from riskloom.functions.scores import class_weight
from riskloom.functions.values import nan_to_null
from riskloom.operators.ordering import with_row_number
from riskloom.operators.populations import (
    LISTED,
    POPULATION,
    SCORE,
    TRAIN,
    is_default,
    is_settled,
    scoring_rows,
    soft_labels,
    with_listed,
    with_soft_label,
)
from riskloom.operators.reshape import reindex_by_names
from riskloom.operators.skew import lookup_join
from riskloom.operators.splits import with_holdout_split, with_stratified_fold
from riskloom.plans.inputs import Inputs
from riskloom.runtime import checkpoint
from riskloom.schema import (
    ACTIVE,
    AGREEMENT_DAY,
    BORROWER,
    CONTRACT,
    LABEL,
    MATURITY_DAY,
    OUTCOME,
    OUTCOME_DAY,
    ROW_ID,
    UNKNOWN_BORROWER,
)


def _explode_populations(conditions: dict[str, Column]) -> Column:
    """Explode each row into one row per population whose condition it matches."""
    names = F.array(
        *(F.when(condition, name) for name, condition in conditions.items())
    )
    return F.explode(F.array_compact(names)).alias(POPULATION)


def loans_agreed_before_cutoff(
    spark: SparkSession, data_dir: str, cutoff: date = date(2016, 1, 1)
) -> DataFrame:
    """Return records with an agreement date strictly before ``cutoff``."""
    records = Inputs(spark, data_dir).records.filter(
        is_before_day(AGREEMENT_DAY, cutoff)
    )
    agreed_at = julian_to_timestamp(AGREEMENT_DAY).alias("agreed_at")
    return records.select(ROW_ID, CONTRACT, BORROWER, OUTCOME, agreed_at)


def active_loans_maturing_on_day(
    spark: SparkSession, data_dir: str, day: date = date(2015, 1, 6)
) -> DataFrame:
    """Return active loans maturing on ``day``, by default a placeholder date used by banks."""
    active = Inputs(spark, data_dir).records.filter(F.col(OUTCOME) == ACTIVE)
    matures_at = julian_to_timestamp(MATURITY_DAY).alias("matures_at")
    maturing = active.filter(is_on_day(MATURITY_DAY, day))
    return maturing.select(ROW_ID, CONTRACT, BORROWER, "contract_bank_id", matures_at)


def unknown_borrower_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records with the unknown-borrower placeholder ID, for inspection."""
    return nan_to_null(
        Inputs(spark, data_dir).records.filter(F.col(BORROWER) == UNKNOWN_BORROWER)
    )


def listed_borrower_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all records of listed borrowers, dropping the outcome columns for external scoring."""
    inputs = Inputs(spark, data_dir)
    return nan_to_null(
        scoring_rows(inputs.records, inputs.template).drop(OUTCOME, OUTCOME_DAY)
    )


def weighted_training_rows(
    spark: SparkSession, data_dir: str, default_weight: float = 1.5
) -> DataFrame:
    """Return the training records with their labels and class weights."""
    weight = class_weight(F.col(LABEL), default_weight).alias("weight")
    return Inputs(spark, data_dir).training.select(ROW_ID, BORROWER, LABEL, weight)


def holdout_split(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 42
) -> DataFrame:
    """Assign a reproducible random fraction of the training records to a holdout set."""
    return with_holdout_split(
        Inputs(spark, data_dir).training.select(ROW_ID, LABEL), fraction, seed
    )


def stratified_folds(
    spark: SparkSession, data_dir: str, folds: int = 5, seed: int = 42
) -> DataFrame:
    """Assign the training records to reproducible shuffled folds, stratified by label."""
    training = checkpoint(Inputs(spark, data_dir).training.select(ROW_ID, LABEL))
    return with_stratified_fold(training, folds, seed)


def soft_labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all records of borrowers with a non-active loan, labelled by borrower default rate."""
    return with_soft_label(
        Inputs(spark, data_dir).records.select(ROW_ID, BORROWER, OUTCOME)
    )


def soft_label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per soft label value, ranked by ascending label."""
    borrowers = soft_labels(Inputs(spark, data_dir).records)
    counts = checkpoint(borrowers.groupBy(LABEL).agg(F.sum("n_rows").alias("n_rows")))
    return with_row_number(counts, "label_rank", [LABEL]).select(
        "label_rank", LABEL, "n_rows"
    )


def borrower_outcome_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the outcome distribution for each borrower with a non-active loan."""
    records = Inputs(spark, data_dir).records.filter(F.col(BORROWER).isNotNull())
    with_outcome = records.filter(F.col(OUTCOME).isNotNull())
    counts = with_outcome.groupBy(BORROWER, OUTCOME).agg(F.count("*").alias("n_rows"))
    with_totals = counts.join(
        soft_labels(records).select(BORROWER, "n_outcomes"), BORROWER
    )
    return with_totals.withColumn("share", F.col("n_rows") / F.col("n_outcomes"))


def borrower_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank borrower IDs by record count to help identify placeholder IDs."""
    records = Inputs(spark, data_dir).records.filter(F.col(BORROWER).isNotNull())
    counts = records.groupBy(BORROWER).agg(
        F.count("*").alias("n_rows"), F.count(OUTCOME).alias("n_outcomes")
    )
    return with_row_number(
        checkpoint(counts), "borrower_rank", [-F.col("n_rows"), BORROWER]
    )


def outcome_mix_by_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the outcome distribution overall, for unknown borrowers and for unlisted borrowers."""
    inputs = Inputs(spark, data_dir)
    conditions = {
        "all": F.lit(True),
        "unknown": F.col(BORROWER) == UNKNOWN_BORROWER,
        "unlisted": ~F.col(LISTED),
    }
    records = with_listed(inputs.records, inputs.template).select(
        _explode_populations(conditions), OUTCOME
    )
    counts = checkpoint(
        records.groupBy(POPULATION, OUTCOME).agg(F.count("*").alias("n_rows"))
    )
    population_totals = counts.groupBy(POPULATION).agg(F.sum("n_rows").alias("n_all"))
    return (
        counts.filter(F.col(OUTCOME).isNotNull())
        .join(F.broadcast(population_totals), POPULATION)
        .select(
            POPULATION,
            OUTCOME,
            "n_rows",
            (F.col("n_rows") / F.col("n_all")).alias("share"),
        )
    )


def population_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records, borrowers, contracts and defaults, overall and per population."""
    inputs = Inputs(spark, data_dir)
    conditions = {
        "all": F.lit(True),
        SCORE: F.col(LISTED),
        TRAIN: ~F.col(LISTED) & is_settled(),
        "soft_label": F.col(LABEL).isNotNull(),
    }
    labels = soft_labels(inputs.records).select(BORROWER, LABEL)
    sizes = (
        lookup_join(with_listed(inputs.records, inputs.template), labels, [BORROWER])
        .select(_explode_populations(conditions), BORROWER, CONTRACT, OUTCOME)
        .groupBy(POPULATION)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct(BORROWER).alias("n_borrowers"),
            F.count_distinct(CONTRACT).alias("n_contracts"),
            F.count_if(is_default()).alias("n_defaults"),
        )
    )
    return reindex_by_names(sizes, list(conditions), key=POPULATION).fillna(0)
