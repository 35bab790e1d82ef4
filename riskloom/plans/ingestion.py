"""Jobs that validate, ingest and score incoming CSV extracts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.scores import any_default_probability
from riskloom.plans.inputs import Inputs
from riskloom.runtime import checkpoint_to_parquet
from riskloom.schema import BORROWER, PRED, ROW_ID
from riskloom.sources.loan_files import (
    FILE,
    LINE,
    LoanIngestor,
    validate_headers,
    count_lines_by_status,
    read_lines,
)
from riskloom.sources.outputs import JobOutput


def _read_input_lines(
    spark: SparkSession, data_dir: str, csv_path: str | None
) -> DataFrame:
    if csv_path:
        return read_lines(spark, csv_path)
    return Inputs(spark, data_dir).table("loan_file_lines")


def ingest_loan_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_path: str | None = None,
) -> DataFrame:
    """Ingest CSV extracts into one typed table and quarantine invalid lines.

    Lines are read from ``csv_path`` if given, otherwise from the ``loan_file_lines`` table.
    Ingestion is incremental: rerunning with the same ``output_dir`` appends only new lines.
    """
    ingestor = LoanIngestor(spark, JobOutput(spark, output_dir).path("loans"))
    ingestor.load(_read_input_lines(spark, data_dir, csv_path))
    return ingestor.accepted().drop(ROW_ID)


def validate_loan_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_path: str | None = None,
) -> DataFrame:
    """Validate each file's header and count its lines by validation status, without ingesting it.

    The ``bad_headers`` output table lists the missing, unknown and duplicate columns of each file
    with an invalid header.
    """
    lines_df = _read_input_lines(spark, data_dir, csv_path)
    headers_df = checkpoint_to_parquet(validate_headers(lines_df))
    error_columns = [FILE, "absent_columns", "unknown_columns", "repeated_columns"]
    JobOutput(spark, output_dir).write_table(
        "bad_headers", headers_df.filter("NOT header_ok")[error_columns]
    )
    return count_lines_by_status(lines_df, headers_df)


def score_loan_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_path: str | None = None,
    model_name: str = "history",
    model_id: str | None = None,
) -> DataFrame:
    """Ingest CSV extracts, derive history features, score the records and write a prediction file.

    All lines accepted into ``output_dir`` so far are treated as one loan book, and every borrower
    in it gets a prediction.
    """
    model = Inputs(spark, data_dir).chosen_model(model_name, output_dir, model_id)
    output = JobOutput(spark, output_dir)
    accepted_df = ingest_loan_files(spark, data_dir, output.folder, csv_path)
    # Break ties between same-day loans by file and line, so results don't depend on arrival order.
    records_df = accepted_df.withColumn(ROW_ID, F.struct(FILE, LINE))
    scored_df = model.score(model.encode(records_df, keep=[BORROWER, FILE])).dropna(
        subset=BORROWER
    )
    default_probability = any_default_probability(F.col(PRED)).alias(PRED)
    per_file_df = scored_df.groupBy(BORROWER, FILE).agg(
        F.count("*").alias("n_records"), default_probability
    )
    count_aggs = [F.sum("n_records").alias("n_records"), F.count("*").alias("n_files")]
    return output.write_predictions(
        per_file_df.groupBy(BORROWER).agg(*count_aggs, default_probability)
    )
