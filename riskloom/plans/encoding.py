"""Jobs that fit categorical vocabularies and use them to encode records."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.learning.feature_sets import BASIC, CATEGORICAL, SOFT_LABEL_ROLES
from riskloom.operators.encoding import Encoder, FeatureRoles, Vocabulary, learn_levels
from riskloom.operators.level_rates import LevelRates
from riskloom.operators.populations import with_soft_label
from riskloom.operators.reshape import COLUMN
from riskloom.operators.splits import FOLD, modulo_fold
from riskloom.plans.inputs import Inputs
from riskloom.runtime import checkpoint_to_parquet
from riskloom.schema import CATEGORIES, LABEL, ROW_ID
from riskloom.sources.outputs import JobOutput


def category_vocabularies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Learn each categorical column's levels and codes, and write them to the ``levels`` table."""
    levels_df = learn_levels(Inputs(spark, data_dir).records, CATEGORIES)
    return JobOutput(spark, output_dir).write_table("levels", levels_df)


def encode_new_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode each record update with the loan book's saved vocabulary, and count unseen values."""
    roles = BASIC.roles
    encoder = Encoder(
        roles, Vocabulary(category_vocabularies(spark, data_dir, output_dir))
    )
    passthrough_columns = [
        "update_id",
        ROW_ID,
        encoder.unseen_count().alias("n_unseen"),
    ]
    summary_df = encoder.encode(
        Inputs(spark, data_dir).updates, passthrough_columns
    ).select(
        "update_id",
        ROW_ID,
        *encoder.indicator_summary(),
        *(f"{column}_code" for column in roles.ordinal),
        "n_unseen",
        *(f"log_{column}" for column in roles.log),
    )
    return summary_df.dropDuplicates(["update_id"])


def aligned_drop_first_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a drop-first one-hot encoder on the soft-labelled records and apply it to all records."""
    records_df = Inputs(spark, data_dir).records
    roles = FeatureRoles(SOFT_LABEL_ROLES.one_hot)
    encoder = Encoder.learn(with_soft_label(records_df), roles, drop_first=True)
    return encoder.encode(records_df, keep=[ROW_ID]).select(
        ROW_ID, *encoder.indicator_summary()
    )


def out_of_fold_target_statistics(
    spark: SparkSession, data_dir: str, folds: int = 5
) -> DataFrame:
    """Target-encode each training record's categorical values as smoothed out-of-fold default rates."""
    columns = list(CATEGORICAL.roles.categorical)
    train_df = checkpoint_to_parquet(
        Inputs(spark, data_dir).training.select(ROW_ID, LABEL, *columns)
    )
    train_df = train_df.withColumn(FOLD, modulo_fold(folds))
    rates_df = LevelRates.learn(train_df, columns, folds).out_of_fold(train_df)
    return rates_df.unpivot([ROW_ID, FOLD], columns, COLUMN, "rate").select(
        ROW_ID, COLUMN, FOLD, "rate"
    )
