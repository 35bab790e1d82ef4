"""Read input tables, each stored as a ``<name>.parquet`` file or directory in the data directory."""

import re

from pyspark.sql import DataFrame, SparkSession

from riskloom.schema import TABLE_SCHEMAS
from riskloom.sources.files import exists
from riskloom.sources.loan_files import read_loan_csv
from riskloom.sources.prediction_files import read_named_predictions, read_predictions

# Fallback readers for tables that can also be provided as ``<name>.csv``.
_CSV_READERS = {
    "loan_records": read_loan_csv,
    "scoring_template": read_predictions,
    "prediction_files": read_named_predictions,
}


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters so Spark treats the path literally."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", str(path))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its stored schema, so missing columns can be detected."""
    if name in _CSV_READERS and not exists(spark, f"{data_dir}/{name}.parquet"):
        if exists(spark, f"{data_dir}/{name}.csv"):
            return _CSV_READERS[name](spark, f"{_escape_glob(data_dir)}/{name}.csv")
    return spark.read.parquet(f"{_escape_glob(data_dir)}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a file stream using its declared schema."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file stream source rejects a single file path but accepts a glob that matches one.
    return reader.parquet(f"{_escape_glob(data_dir)}/{{{name}.parquet}}")
