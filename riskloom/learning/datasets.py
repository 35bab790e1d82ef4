"""Versioned datasets holding the raw and encoded training and scoring tables for a feature set."""

from collections.abc import Callable
from dataclasses import asdict, dataclass
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.functions.values import nan_to_null
from riskloom.operators.encoding import Encoder, FeatureRoles, Vocabulary
from riskloom.operators.history import (
    BASE_SUM_COLUMNS,
    with_crossed_category,
    with_exposure,
    with_history,
    with_timestamps_and_label,
)
from riskloom.operators.populations import POPULATION, SCORE, TRAIN, with_population
from riskloom.runtime import parallel_map, checkpoint_to_parquet
from riskloom.schema import BORROWER, DAYS, LABEL, OUTCOME, ROW_ID, require_columns
from riskloom.sources.files import read_json, write_json
from riskloom.sources.snapshots import Snapshot


@dataclass(frozen=True)
class FeatureSet:
    """A named definition of how to derive features from the full loan book and encode them.

    When ``derive`` is ``with_exposure``, each loan column in the ``log`` role is also summed per borrower.
    """

    name: str
    roles: FeatureRoles
    derive: Callable[[DataFrame], DataFrame] | None = None

    def prepare(self, loans_df: DataFrame) -> DataFrame:
        """Add the derived columns and the label, and convert day columns to timestamps."""
        require_columns(loans_df, [ROW_ID, BORROWER, OUTCOME, *DAYS], "loan book")
        prepared_df = with_timestamps_and_label(self._derived(nan_to_null(loans_df)))
        require_columns(
            prepared_df, [*self.roles.inputs, self.roles.target], "loan book"
        )
        return prepared_df

    def level_source(self, loans_df: DataFrame, prepared_df: DataFrame) -> DataFrame:
        """Return the cheapest DataFrame to compute that has all categorical columns.

        The only categorical column added by the built-in derivations is the feature cross.
        """
        if self.derive in (with_history, with_exposure):
            crossed_df = with_timestamps_and_label(with_crossed_category(loans_df))
            if set(self.roles.categories) <= set(crossed_df.columns):
                return crossed_df
        return prepared_df

    def training_table(
        self, loans_df: DataFrame, template_df: DataFrame
    ) -> tuple[DataFrame, list[str]]:
        """Return the encoded training table and its feature names without saving a dataset."""
        prepared_df = self.prepare(loans_df)
        encoder = Encoder.learn(self.level_source(loans_df, prepared_df), self.roles)
        keep = [ROW_ID, F.col(self.roles.target).alias(LABEL)]
        train_df = _filter_population(
            with_population(prepared_df, template_df, source=loans_df), TRAIN
        )
        return checkpoint_to_parquet(encoder.encode(train_df, keep)), encoder.features

    def _derived(self, loans_df: DataFrame) -> DataFrame:
        if self.derive is with_exposure:
            log_columns = [name for name in self.roles.log if name in loans_df.columns]
            return with_exposure(
                loans_df, list(dict.fromkeys([*BASE_SUM_COLUMNS, *log_columns]))
            )
        return self.derive(loans_df) if self.derive else loans_df


class Dataset:
    """Saved raw and encoded training and scoring tables, with their vocabulary and manifest."""

    def __init__(self, snapshot: Snapshot):
        self._snapshot = snapshot
        self._schemas = read_json(snapshot.spark, snapshot.path("schemas.json"))
        self.manifest = snapshot.manifest()
        self.name = snapshot.kind
        self.save_id = snapshot.save_id
        self.roles = FeatureRoles.from_dict(self.manifest["roles"])

    @classmethod
    def build(
        cls,
        loans_df: DataFrame,
        template_df: DataFrame,
        feature_set: FeatureSet,
        root: str,
        train_on_all: bool = False,
    ) -> Self:
        """Derive and encode features, then save the dataset to ``<root>/<feature set>/<save id>``.

        Features and category levels are computed on the full loan book before it is split into
        populations. The training set contains the settled loans of borrowers who are not in the
        scoring template, or every record if ``train_on_all`` is set.
        """
        require_columns(template_df, [BORROWER], "scoring template")

        def assign_population(prepared_df: DataFrame) -> DataFrame:
            df = with_population(prepared_df, template_df, source=loans_df)
            score_population = F.when(F.col(POPULATION) == SCORE, SCORE)
            exploded_population = F.explode(F.array(F.lit(TRAIN), score_population))
            return (
                df.withColumn(POPULATION, exploded_population) if train_on_all else df
            )

        return cls.build_divided(
            loans_df, assign_population, feature_set, root, train_on_all=train_on_all
        )

    @classmethod
    def build_divided(
        cls,
        loans_df: DataFrame,
        assign_population: Callable[[DataFrame], DataFrame],
        feature_set: FeatureSet,
        root: str,
        **metadata,
    ) -> Self:
        """Like ``build``, but with a custom split into populations.

        ``assign_population`` adds the ``population`` column to the prepared loan book. Input that cannot
        be encoded is rejected before anything is written. ``metadata`` is added to the manifest.
        """
        spark = loans_df.sparkSession
        roles = feature_set.roles
        prepared_df = feature_set.prepare(loans_df)
        encoder = Encoder.learn(feature_set.level_source(loans_df, prepared_df), roles)
        raw_df = assign_population(prepared_df).filter(F.col(POPULATION).isNotNull())
        snapshot = Snapshot.begin(spark, root, feature_set.name)
        raw_df.write.partitionBy(POPULATION).parquet(snapshot.path("raw"))
        saved_df = spark.read.schema(raw_df.schema).parquet(snapshot.path("raw"))
        encoded_df = encoder.encode(
            saved_df, keep=[ROW_ID, BORROWER, roles.target, POPULATION]
        )
        tables = {
            "encoded_train": _filter_population(encoded_df, TRAIN).drop(BORROWER),
            "encoded_score": _filter_population(encoded_df, SCORE).drop(roles.target),
            "levels": encoder.vocabulary.table,
        }
        parallel_map(
            spark, lambda name: tables[name].write.parquet(snapshot.path(name)), tables
        )
        tables["raw"] = raw_df
        schemas = {name: df.schema.jsonValue() for name, df in tables.items()}
        write_json(spark, snapshot.path("schemas.json"), schemas)
        snapshot.complete(roles=asdict(roles), **metadata)
        return cls(snapshot)

    @classmethod
    def restore(cls, spark: SparkSession, root: str, save_id: str) -> Self:
        """Load a saved dataset without recomputing it. Raises if the snapshot is missing or incomplete."""
        return cls(Snapshot.find(spark, root, save_id))

    @cached_property
    def encoder(self) -> Encoder:
        """An encoder that applies this dataset's vocabulary and feature layout to new records."""
        return Encoder(self.roles, Vocabulary(self._read("levels")))

    @cached_property
    def raw(self) -> DataFrame:
        """The raw training and scoring records, distinguished by the ``population`` column."""
        return self._read("raw")

    @property
    def raw_train(self) -> DataFrame:
        """The training records with all loan columns, derived columns and the label."""
        return _filter_population(self.raw, TRAIN)

    @property
    def raw_score(self) -> DataFrame:
        """The records of borrowers in the scoring template, with the same schema as ``raw_train``."""
        return _filter_population(self.raw, SCORE)

    @cached_property
    def encoded_train(self) -> DataFrame:
        """The encoded training table: ``row_id``, the target and the features."""
        return self._read("encoded_train")

    @cached_property
    def encoded_score(self) -> DataFrame:
        """The encoded scoring table: ``row_id``, ``borrower_id`` and the features."""
        return self._read("encoded_score")

    @property
    def tables(self) -> dict[str, DataFrame]:
        """The four tables, keyed by name."""
        return {
            "raw_train": self.raw_train,
            "raw_score": self.raw_score,
            "encoded_train": self.encoded_train,
            "encoded_score": self.encoded_score,
        }

    @property
    def features(self) -> list[str]:
        """The feature columns of both encoded tables, in order."""
        return [
            name
            for name in self.encoded_score.columns
            if name not in (ROW_ID, BORROWER)
        ]

    @property
    def labelled(self) -> DataFrame:
        """The encoded training table with the target renamed to ``label``, as models expect."""
        return self.encoded_train.withColumnRenamed(self.roles.target, LABEL)

    def _read(self, name: str) -> DataFrame:
        schema = StructType.fromJson(self._schemas[name])
        return self._snapshot.spark.read.schema(schema).parquet(
            self._snapshot.path(name)
        )


def _filter_population(df: DataFrame, population: str) -> DataFrame:
    return df.filter(F.col(POPULATION) == population).drop(POPULATION)
