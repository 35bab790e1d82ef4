"""Manage a job's output directory of reports, tables and prediction files."""

import json
import logging

from pyspark.sql import DataFrame, SparkSession

from riskloom.runtime import checkpoint, new_temp_path
from riskloom.sources.prediction_files import write_predictions
from riskloom.sources.versions import VersionedFolder

log = logging.getLogger("riskloom")


class JobOutput:
    """Named outputs in one directory. Rerunning a job with the same directory replaces each output."""

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        """Use ``output_dir``, or a new path in the cluster's shared directory if it is omitted."""
        self.spark = spark
        self.folder = str(output_dir or new_temp_path(spark, "output"))
        if not output_dir:
            log.info("Output goes to %s", self.folder)

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.folder}/{name}"

    def report(self, name: str, metrics: dict) -> None:
        """Log metrics and save them as JSON."""
        log.info("%s: %s", name, json.dumps(metrics))
        VersionedFolder(self.spark, self.path(f"reports/{name}")).publish(
            values=metrics
        )

    def read_report(self, name: str) -> dict:
        """Read the latest metrics reported under ``name``."""
        return VersionedFolder(self.spark, self.path(f"reports/{name}")).record()[
            "values"
        ]

    def write_table(self, name: str, df: DataFrame, **metadata) -> DataFrame:
        """Publish a table with optional metadata and return a DataFrame that reads from it."""
        folder = VersionedFolder(self.spark, self.path(name))
        return folder.read_table(folder.publish_table(df, **metadata))

    def read_table(self, name: str) -> DataFrame:
        """Read the latest table published under ``name``."""
        return VersionedFolder(self.spark, self.path(name)).read_table()

    def write_predictions(
        self, predictions: DataFrame, name: str = "predictions", ordered: bool = True
    ) -> DataFrame:
        """Publish a prediction file and return the predictions, checkpointed to avoid recomputation."""
        predictions = checkpoint(predictions)
        log.info(
            "%s: %s", name, write_predictions(predictions, self.path(name), ordered)
        )
        return predictions
