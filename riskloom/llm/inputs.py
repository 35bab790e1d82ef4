"""Readers for the corpus tables in a data directory and the classifiers' training labels."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.columns import DOC_ID
from riskloom.runtime import apply_query_defaults, repartition_if_small
from riskloom.schema import LABEL
from riskloom.sources.tables import read_table


class Holdout(NamedTuple):
    """A test split, selected by the CRC-32 of the document id cast to a string."""

    modulus: int
    remainder: int

    def holds(self) -> Column:
        """Return whether a row's document is held out; always false for a null id."""
        checksum = F.crc32(F.col(DOC_ID).cast("string").cast("binary"))
        return (checksum % self.modulus).eqNullSafe(self.remainder)


QUALITY_HOLDOUT = Holdout(modulus=4, remainder=2)
TOXICITY_HOLDOUT = Holdout(modulus=5, remainder=0)


class CorpusInputs:
    """Lazy reader for the corpus tables."""

    def __init__(self, spark: SparkSession, data_dir: str):
        apply_query_defaults(spark)
        self._spark, self._data_dir = spark, data_dir

    def table(self, name: str) -> DataFrame:
        """Read a table without transforming it."""
        return read_table(self._spark, self._data_dir, name)

    @property
    def documents(self) -> DataFrame:
        """All documents, repartitioned if needed to use every core."""
        return repartition_if_small(self.table("documents"))

    @property
    def trusted(self) -> DataFrame:
        """The ids of documents with a positive quality label, excluding the holdout set."""
        is_positive = F.col("quality") == 1
        return (
            self.table("labels")
            .filter(is_positive & ~QUALITY_HOLDOUT.holds())
            .select(DOC_ID)
        )

    @property
    def toxicity_labels(self) -> DataFrame:
        """``doc_id`` and ``label`` for toxicity training, excluding the holdout set."""
        train_labels = self.table("labels").filter(~TOXICITY_HOLDOUT.holds())
        return train_labels.select(DOC_ID, F.col("toxic").alias(LABEL))
