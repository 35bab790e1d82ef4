"""Input tables that jobs read from a data directory."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from riskloom.learning.models import Model
from riskloom.learning.workspace import Workspace
from riskloom.operators.populations import labelled_scores, training_rows
from riskloom.runtime import apply_query_defaults
from riskloom.sources.tables import read_table
from riskloom.trees.ensemble import Ensemble


@dataclass(frozen=True)
class Inputs:
    """The tables in a data directory, each loaded lazily on first access."""

    spark: SparkSession
    data_dir: str

    def __post_init__(self):
        apply_query_defaults(self.spark)

    def table(self, name: str) -> DataFrame:
        """Read a table from the data directory by name."""
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def records(self) -> DataFrame:
        """The loan book."""
        return self.table("loan_records")

    @cached_property
    def template(self) -> DataFrame:
        """The scoring template, which lists the borrowers to score."""
        return self.table("scoring_template")

    @cached_property
    def updates(self) -> DataFrame:
        """New and corrected records that arrived after the loan book snapshot."""
        return self.table("loan_updates")

    @cached_property
    def training(self) -> DataFrame:
        """Labelled settled loans of borrowers who are not in the scoring template."""
        return training_rows(self.records, self.template)

    @cached_property
    def labelled_scores(self) -> DataFrame:
        """Record scores and labels for loans with a known outcome."""
        return labelled_scores(self.table("record_scores"), self.records)

    def saved_model(self, name: str) -> Ensemble:
        """Load a model from ``tree_nodes``, raising an error if the name is unknown."""
        return Ensemble.from_table(self.table("tree_nodes"), name)

    def chosen_model(
        self, name: str, output_dir: str | None, model_id: str | None
    ) -> Model:
        """Load ``model_id`` from ``output_dir`` if given, otherwise the saved model ``name``."""
        if model_id:
            return Workspace(self.spark, output_dir).model(model_id)
        return Model(self.saved_model(name))
