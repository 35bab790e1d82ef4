"""Boosted-tree models, their direct and target-encoding trainers, and versioned persistence."""

from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, field, replace
from itertools import chain
from typing import Protocol, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.values import is_string_column
from riskloom.learning.boosting import FitSpec, boost_many
from riskloom.learning.examples import Examples
from riskloom.learning.settings import LOGISTIC, STANDARD, BoostingSettings
from riskloom.operators.encoding import Encoder, FeatureRoles, Vocabulary
from riskloom.operators.level_rates import LevelRates
from riskloom.operators.splits import FOLD, SPLIT, random_fold
from riskloom.runtime import parallel_map
from riskloom.schema import BORROWER, PRED, ROW_ID, TABLE_SCHEMAS
from riskloom.sources.snapshots import Snapshot
from riskloom.trees.ensemble import MARGIN, Ensemble
from riskloom.trees.inputs import with_model_inputs


@dataclass(frozen=True)
class Model:
    """A boosted-tree ensemble and the preprocessing that turns loan records into its features.

    ``encoder`` holds the feature roles and vocabulary used in training. It is saved with the model so
    that new data is encoded consistently. Without an encoder, the trees read columns unchanged.
    ``rates`` is set when categorical features are target-encoded as default rates. ``manifest`` is empty
    until the model has been saved.
    """

    ensemble: Ensemble
    settings: BoostingSettings = STANDARD
    rates: LevelRates | None = None
    encoder: Encoder | None = None
    manifest: dict = field(default_factory=dict)

    @property
    def kind(self) -> str:
        """The model type, used as the directory name when saving."""
        return "rate_boosted_trees" if self.rates else "boosted_trees"

    @property
    def save_id(self) -> str:
        """The ID under which the model was saved."""
        return self.manifest["save_id"]

    @property
    def inputs(self) -> Sequence[str]:
        """The loan columns and derived columns that the model reads."""
        return self.encoder.roles.inputs if self.encoder else self.ensemble.features

    def encode(
        self,
        loans_df: DataFrame,
        keep: Sequence[Column | str] = (ROW_ID, BORROWER),
        only: DataFrame | None = None,
    ) -> DataFrame:
        """Return the ``keep`` columns and features for the full loan book, or the borrowers in ``only``."""
        inputs_df = with_model_inputs(loans_df, self.inputs, only)
        if self.encoder:
            return self.encoder.encode(inputs_df, keep)
        passthrough_cols = inputs_df.select(*keep).columns
        return inputs_df.select(
            *keep, *(name for name in self.inputs if name not in passthrough_cols)
        )

    def with_rates(self, rows: DataFrame) -> DataFrame:
        """Apply the model's target encoding, if any, to encoded rows."""
        return self.rates.apply(rows) if self.rates else rows

    def score(self, rows: DataFrame) -> DataFrame:
        """Add ``margin`` and ``pred`` (a probability, or the margin for squared loss) to encoded rows."""
        scored_df = self.ensemble.score(self.with_rates(rows))
        return (
            scored_df
            if self.settings.loss == LOGISTIC
            else scored_df.withColumn(PRED, F.col(MARGIN))
        )

    def save(self, spark: SparkSession, root: str, **lineage) -> Self:
        """Save to ``<root>/<kind>/<save id>``, recording the settings and ``lineage`` in the manifest."""
        snapshot = Snapshot.begin(spark, root, self.kind)
        self.ensemble.to_table(spark, snapshot.save_id).write.parquet(
            snapshot.path("nodes")
        )
        if self.rates:
            self.rates.table.write.parquet(snapshot.path("level_rates"))
            lineage["level_rates"] = {
                "columns": self.rates.columns,
                "prior": self.rates.prior,
            }
        if encoder := self.encoder:
            encoder.vocabulary.table.write.parquet(snapshot.path("levels"))
            lineage["encoding"] = {
                "roles": asdict(encoder.roles),
                "drop_first": encoder.drop_first,
            }
        return replace(
            self, manifest=snapshot.complete(settings=asdict(self.settings), **lineage)
        )

    @classmethod
    def restore(cls, spark: SparkSession, root: str, save_id: str) -> Self:
        """Load a saved model and its manifest. Raises if the snapshot is missing or incomplete."""
        snapshot = Snapshot.find(spark, root, save_id)
        manifest = snapshot.manifest()
        rates = None
        encoder = None
        if encoding := manifest.get("encoding"):
            vocabulary = Vocabulary(spark.read.parquet(snapshot.path("levels")))
            encoder = Encoder(
                FeatureRoles.from_dict(encoding["roles"]),
                vocabulary,
                encoding["drop_first"],
            )
        if rates_config := manifest.get("level_rates"):
            rates = LevelRates(
                spark.read.parquet(snapshot.path("level_rates")), **rates_config
            )
        nodes_df = spark.read.schema(TABLE_SCHEMAS["tree_nodes"]).parquet(
            snapshot.path("nodes")
        )
        ensemble = Ensemble.from_table(nodes_df, save_id)
        return cls(
            ensemble, BoostingSettings(**manifest["settings"]), rates, encoder, manifest
        )


class Trainer(Protocol):
    """Interface used by validation and search to fit models on subsets of one labelled table."""

    def __init__(self, rows: DataFrame, features: Sequence[str]): ...

    def fit_all(self, fits: Sequence[FitSpec]) -> Iterator[tuple[int, Model]]:
        """Yield ``(index, model)`` as each fit completes. Filters may reference ``side`` and ``fold``."""

    def fit(self, settings: BoostingSettings, condition: Column) -> Model:
        """Fit one model on the rows matching ``condition``."""
        ((_, model),) = self.fit_all([FitSpec(settings, condition)])
        return model


class DirectTrainer(Trainer):
    """Trains boosted trees directly on the features, splitting nominal features on subsets of levels."""

    def __init__(self, rows: DataFrame, features: Sequence[str]):
        keep = [name for name in (SPLIT, FOLD) if name in rows.columns]
        self._examples = Examples.assemble(rows, features, keep)

    def fit_all(self, fits: Sequence[FitSpec]) -> Iterator[tuple[int, Model]]:
        """Fit all models, sharing one table of feature vectors and the passes that compute leaf values."""
        trees_by_fit = [[] for _ in fits]
        for index, tree in boost_many(self._examples, fits):
            trees_by_fit[index].append(tree)
            if len(trees_by_fit[index]) == fits[index].settings.trees:
                yield index, Model(
                    Ensemble(tuple(trees_by_fit[index])), fits[index].settings
                )


class RateTrainer(Trainer):
    """Trains boosted trees with categorical features target-encoded as per-level default rates.

    Each fit computes out-of-fold rates from its own training rows. This prevents target leakage
    from a row's own label or from the labels of validation rows.
    """

    def __init__(self, rows: DataFrame, features: Sequence[str]):
        self._rows = rows
        self._features = features

    def fit_all(self, fits: Sequence[FitSpec]) -> Iterator[tuple[int, Model]]:
        """Fit all models, grouped by seed and by the identity of their filter object.

        Fits within a group share rates and data passes. Separate groups run concurrently.
        """
        groups: dict[tuple[int, int], dict[int, FitSpec]] = {}
        for index, fit in enumerate(fits):
            groups.setdefault((id(fit.where), fit.settings.seed), {})[index] = fit
        return iter(
            sorted(
                chain(
                    *parallel_map(
                        self._rows.sparkSession, self._fit_alike, groups.values()
                    )
                )
            )
        )

    def _fit_alike(self, fits: dict[int, FitSpec]) -> list[tuple[int, Model]]:
        fit_indices = list(fits)
        settings, condition = fits[fit_indices[0]]
        df = self._rows.filter(condition).withColumn(
            FOLD, random_fold("rates", seed=settings.seed)
        )
        rates = LevelRates.learn(
            df, [name for name in self._features if is_string_column(df, name)]
        )
        trainer = DirectTrainer(rates.out_of_fold(df), self._features)
        fitted = trainer.fit_all(
            [FitSpec(fit.settings, F.lit(True)) for fit in fits.values()]
        )
        return [
            (fit_indices[index], replace(model, rates=rates)) for index, model in fitted
        ]
