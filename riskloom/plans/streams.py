"""Streaming jobs that process all available files and return the resulting table.

Rerunning with the same ``output_dir`` resumes the stream and processes only new files. To run
continuously, call ``start`` on the ``StreamingTable`` returned by ``riskloom.streaming``.
"""

from pyspark.sql import DataFrame, SparkSession

from riskloom.plans.inputs import Inputs
from riskloom.sources.outputs import JobOutput
from riskloom.sources.tables import stream_table
from riskloom.streaming.scores import streaming_borrower_risk, streaming_daily_quality
from riskloom.streaming.updates import (
    streaming_borrower_exposure,
    streaming_update_scores,
)


def stream_score_updates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    model_name: str = "basic",
) -> DataFrame:
    """Score incoming loan records with a saved model."""
    updates = stream_table(spark, data_dir, "loan_updates", files_per_batch)
    model = Inputs(spark, data_dir).saved_model(model_name)
    path = JobOutput(spark, output_dir).path("update_scores")
    return streaming_update_scores(updates, model, path).catch_up()


def stream_borrower_exposure(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update each borrower's contracts and exposure as new and corrected records arrive."""
    updates = stream_table(spark, data_dir, "loan_updates", files_per_batch)
    path = JobOutput(spark, output_dir).path("borrower_exposure")
    return streaming_borrower_exposure(
        updates, Inputs(spark, data_dir).records, path
    ).catch_up()


def stream_borrower_risk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update each listed borrower's probability of at least one default as record scores arrive."""
    scores = stream_table(spark, data_dir, "record_scores", files_per_batch)
    path = JobOutput(spark, output_dir).path("borrower_risk")
    return streaming_borrower_risk(
        scores, Inputs(spark, data_dir).template, path
    ).catch_up()


def stream_daily_score_quality(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Monitor daily confusion matrix counts and log loss for incoming record scores."""
    scores = stream_table(spark, data_dir, "record_scores", files_per_batch)
    path = JobOutput(spark, output_dir).path("daily_score_quality")
    return streaming_daily_quality(
        scores, Inputs(spark, data_dir).records, path
    ).catch_up()
