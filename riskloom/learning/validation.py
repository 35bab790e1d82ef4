"""Holdout validation and cross-validation of model settings."""

from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.learning.boosting import FitSpec
from riskloom.learning.models import DirectTrainer, Model, Trainer
from riskloom.learning.settings import BoostingSettings
from riskloom.operators.metrics import compute_score_metrics, summarise_folds
from riskloom.operators.splits import (
    FIT,
    FOLD,
    HOLDOUT,
    SPLIT,
    with_holdout_split,
    with_stratified_fold,
)
from riskloom.runtime import checkpoint
from riskloom.schema import LABEL, PRED, ROW_ID

METRICS = ("accuracy", "f1", "log_loss", "class_error", "mae", "rmse")


@dataclass(frozen=True)
class Split:
    """Configuration for a random holdout and optional stratified folds over the remaining rows."""

    holdout_share: float = 0.1
    folds: int = 5
    seed: int = 42

    def __post_init__(self):
        if not 0 <= self.holdout_share < 1 or self.folds < 0 or self.folds == 1:
            raise ValueError(f"{self} leaves no rows to train on")


HOLDOUT_AND_FOLDS = Split()
FOLDS_ONLY = Split(holdout_share=0.0)
HOLDOUT_ONLY = Split(folds=0)
NO_VALIDATION = Split(holdout_share=0.0, folds=0)


class Experiment:
    """Labelled data, split once so that all settings are evaluated on the same rows.

    Methods return *held-out predictions*: ``row_id``, ``label``, ``side``, ``fold`` and a ``pred``
    from a model not trained on that row. The input is read many times, so pass a materialised table.
    """

    def __init__(
        self,
        rows: DataFrame,
        features: Sequence[str],
        split: Split = HOLDOUT_AND_FOLDS,
        trainer: type[Trainer] = DirectTrainer,
    ):
        split_df = with_holdout_split(
            rows.select(ROW_ID, LABEL, *features), split.holdout_share, split.seed
        )
        folds_df = split_df.withColumn(FOLD, F.lit(0))
        if split.folds:
            folds_df = with_stratified_fold(
                split_df, split.folds, split.seed, strata=[SPLIT, LABEL]
            )
        self.features = list(features)
        self.split = split
        self.rows = folds_df.withColumn(FOLD, F.when(F.col(SPLIT) == FIT, F.col(FOLD)))
        self._trainer = trainer(self.rows, features)

    @property
    def holdout(self) -> DataFrame:
        """The rows excluded from all training."""
        return self.rows.filter(F.col(SPLIT) == HOLDOUT)

    @cached_property
    def identity(self) -> dict:
        """A fingerprint of what determines the scores for given settings: data, split and trainer."""
        n_rows, checksum = self.rows.agg(
            F.count("*"), F.bit_xor(F.xxhash64(*self.rows.columns))
        ).first()
        metadata = {"features": self.features, "trainer": type(self._trainer).__name__}
        return {
            "n_rows": n_rows,
            "checksum": checksum,
            **asdict(self.split),
            **metadata,
        }

    def fit(self, settings: BoostingSettings, exclude_fold: int | None = None) -> Model:
        """Fit a model on all rows except the holdout and, if given, ``exclude_fold``."""
        return self._trainer.fit(settings, _in_training_split(exclude_fold))

    def fit_and_test(
        self, settings: BoostingSettings, fold: int | None
    ) -> tuple[Model, DataFrame]:
        """Return a model fitted without ``fold`` and its predictions on it. None selects the holdout."""
        model = self.fit(settings, fold)
        return model, self._held_out({fold: model})

    def validate(self, settings: BoostingSettings) -> tuple[Model, DataFrame]:
        """Return the model fitted on all non-holdout rows, and held-out predictions for folds and holdout."""
        folds = [None, *range(self.split.folds)]
        fitted = self._trainer.fit_all(
            [FitSpec(settings, _in_training_split(fold)) for fold in folds]
        )
        models = {folds[index]: model for index, model in fitted}
        return models[None], self._held_out(models)

    def cross_validate(self, settings: BoostingSettings) -> DataFrame:
        """Fit the models for all folds together and return their out-of-fold predictions."""
        ((_, predictions),) = self.cross_validate_all([settings])
        return predictions

    def cross_validate_all(
        self, candidates: Sequence[BoostingSettings]
    ) -> Iterator[tuple[int, DataFrame]]:
        """Cross-validate all candidates together, yielding each one's index and predictions on completion."""
        n_folds = self.split.folds
        models = [{} for _ in candidates]
        train_filters = [_in_training_split(fold) for fold in range(n_folds)]
        specs = [
            FitSpec(settings, train_filter)
            for settings in candidates
            for train_filter in train_filters
        ]
        for index, model in self._trainer.fit_all(specs):
            candidate, fold = divmod(index, n_folds)
            models[candidate][fold] = model
            if len(models[candidate]) == n_folds:
                yield candidate, self._held_out(models[candidate])

    def _held_out(self, models: dict[int | None, Model]) -> DataFrame:
        fold_predictions = (
            model.score(self.rows.filter(_in_fold(fold))).select(
                ROW_ID, LABEL, SPLIT, FOLD, PRED
            )
            for fold, model in models.items()
        )
        return checkpoint(reduce(DataFrame.union, fold_predictions))


def _in_training_split(fold: int | None) -> Column:
    return (F.col(SPLIT) == FIT) & ~_in_fold(fold)


def _in_fold(fold: int | None) -> Column:
    return F.col(FOLD).eqNullSafe(F.lit(fold))


def validation_scores(predictions: DataFrame) -> dict:
    """Compute all ``METRICS`` on held-out predictions, for a report or a manifest.

    ``fold_mean`` and ``fold_std`` hold the unweighted mean and population standard deviation across folds.
    ``holdout`` holds the holdout metrics, or None if there is no holdout.
    """
    metrics_df = checkpoint(
        compute_score_metrics(predictions, by=[FOLD]).select(FOLD, *METRICS)
    )
    fold_stats = summarise_folds(
        metrics_df.filter(F.col(FOLD).isNotNull()), METRICS
    ).collect()
    holdout = metrics_df.filter(F.col(FOLD).isNull()).drop(FOLD).first()
    return {
        "fold_mean": {row.metric: row.mean_value for row in sorted(fold_stats)},
        "fold_std": {row.metric: row.std_value for row in sorted(fold_stats)},
        "holdout": holdout.asDict() if holdout else None,
    }
