"""Read and write prediction CSV files with the header ``BORROWER_ID,PRED``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.schema import BORROWER, PRED
from riskloom.sources.versions import VersionedFolder

# Use standard CSV quoting and disable trimming, since whitespace is significant in IDs.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_predictions(predictions: DataFrame, path: str, ordered: bool = True) -> str:
    """Publish predictions as a new version at ``path`` and return the directory of CSV part files.

    Each part file has a header. If ``ordered``, rows are sorted by borrower across files in name order.
    """
    output_df = predictions.orderBy(BORROWER) if ordered else predictions
    output_df = output_df.select(
        F.col(BORROWER).alias("BORROWER_ID"), F.col(PRED).alias("PRED")
    )
    folder = VersionedFolder(predictions.sparkSession, path)
    return folder.data_path(folder.publish(output_df.write.options(**_CSV_OPTIONS).csv))


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest ``write_predictions`` output at ``path``, or any CSV with the same header.

    Scoring templates use the same format. An invalid header or malformed line raises an error.
    """
    folder = VersionedFolder(spark, path)
    csv_path = folder.data_path() if folder.numbers() else path
    # Override nullValue to distinguish an empty ID, written as "", from a null ID.
    return spark.read.options(**_CSV_OPTIONS).csv(
        csv_path,
        schema=f"{BORROWER} string, {PRED} double",
        enforceSchema=False,
        multiLine=True,
        mode="FAILFAST",
        nullValue="\0",
    )


def read_named_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Read all prediction files in ``folder``, adding a ``file_name`` column without the extension."""
    file_name = F.regexp_replace("_metadata.file_name", r"\.csv$", "").alias(
        "file_name"
    )
    return read_predictions(spark, folder).select(file_name, BORROWER, PRED)
