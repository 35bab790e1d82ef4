"""Jobs that combine, inspect and publish predictions from external models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.functions.scores import predicted_class, snapped
from riskloom.operators import predictions
from riskloom.operators.profiling import compute_histogram
from riskloom.plans.inputs import Inputs
from riskloom.schema import BORROWER, PRED, TABLE_SCHEMAS
from riskloom.sources.outputs import JobOutput

FLAG_THRESHOLDS = {"half": 0.5, "tenth": 0.1}


def _read_prediction_files(spark: SparkSession, data_dir: str) -> DataFrame:
    schema = StructType.fromDDL(TABLE_SCHEMAS["prediction_files"])
    return (
        Inputs(spark, data_dir)
        .table("prediction_files")
        .select(schema.names)
        .to(schema)
    )


def borrower_any_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate record scores into each borrower's probability of at least one default."""
    risk = predictions.aggregate_borrower_risk(
        Inputs(spark, data_dir).table("record_scores")
    )
    return risk.withColumnRenamed("n_records", "n_scores")


def publish_mean_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the borrower's mean record score for each template row, or 0 if there is none."""
    inputs = Inputs(spark, data_dir)
    means = predictions.aggregate_borrower_mean_scores(
        inputs.table("record_scores")
    ).select(BORROWER, PRED)
    filled = predictions.fill_template(inputs.template, means)
    return JobOutput(spark, output_dir).write_predictions(filled, ordered=False)


def blend_prediction_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    names: tuple[str, ...] = ("run_a", "run_b"),
) -> DataFrame:
    """Join prediction files on borrower ID and publish the mean prediction.

    Borrowers missing from any file are written to ``unmatched_borrowers`` rather than imputed.
    """
    files = _read_prediction_files(spark, data_dir)
    output = JobOutput(spark, output_dir)
    blended, unmatched = predictions.blend_predictions(
        {name: files.filter(F.col("file_name") == name) for name in names}
    )
    unmatched = output.write_table("unmatched_borrowers", unmatched)
    output.report("blend", {"files": names, "unmatched_borrowers": unmatched.count()})
    return output.write_predictions(blended.select(BORROWER, PRED))


def snap_predictions(
    spark: SparkSession, data_dir: str, low: float = 0.01, high: float = 0.95
) -> DataFrame:
    """Snap predictions below ``low`` to 0 and above ``high`` to 1, and flag likely defaults."""
    pred = F.col(PRED)
    return _read_prediction_files(spark, data_dir).withColumns(
        {"snapped": snapped(pred, low, high), "flagged": predicted_class(pred)}
    )


def compare_prediction_files(
    spark: SparkSession, data_dir: str, best: str = "best"
) -> DataFrame:
    """Check each file's borrowers against the scoring template and its row count against ``best``."""
    template = Inputs(spark, data_dir).template
    return predictions.compare_files(
        _read_prediction_files(spark, data_dir), template, best
    )


def prediction_histogram(
    spark: SparkSession, data_dir: str, bins: int = 100
) -> DataFrame:
    """Compute an equal-width histogram of each file's predictions."""
    return compute_histogram(
        _read_prediction_files(spark, data_dir), PRED, by=["file_name"], bins=bins
    )


def flagged_borrower_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each file's rows flagged at thresholds of 0.5 and 0.1."""
    return predictions.flagged_shares(
        _read_prediction_files(spark, data_dir), "file_name", FLAG_THRESHOLDS
    )
