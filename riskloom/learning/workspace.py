"""Pipeline steps from a loan book to published predictions, each saving its result under an id."""

from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession

from riskloom.learning.datasets import Dataset, FeatureSet
from riskloom.learning.models import DirectTrainer, Model, Trainer
from riskloom.learning.search import SearchPlan, SearchResult, Setup, run_search
from riskloom.learning.settings import BoostingSettings
from riskloom.learning.validation import (
    HOLDOUT_AND_FOLDS,
    Experiment,
    Split,
    validation_scores,
)
from riskloom.operators.predictions import aggregate_borrower_risk
from riskloom.schema import BORROWER
from riskloom.sources.outputs import JobOutput


class Workspace(JobOutput):
    """An output folder that also stores ``datasets`` and ``models``.

    Each new save id is reported immediately, so an interrupted job can resume from it.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self._datasets, self._models = self.path("datasets"), self.path("models")

    def build_dataset(
        self, records: DataFrame, template: DataFrame, feature_set: FeatureSet
    ) -> Dataset:
        """Build and save a dataset, then return it reloaded from storage."""
        save_id = Dataset.build(records, template, feature_set, self._datasets).save_id
        self.report(f"{feature_set.name}_dataset", {"save_id": save_id})
        return self.dataset(save_id)

    def dataset(self, save_id: str) -> Dataset:
        """Load a dataset saved in this workspace."""
        return Dataset.restore(self.spark, self._datasets, save_id)

    def save_model(self, model: Model, name: str, **lineage) -> Model:
        """Save a model, with ``lineage`` in its manifest, and report its id under ``name``."""
        saved = model.save(self.spark, self._models, **lineage)
        self.report(f"{name}_model", {"save_id": saved.save_id})
        return saved

    def save_trained(self, model: Model, dataset: Dataset, **lineage) -> Model:
        """Save a model with the encoder and manifest of its training dataset."""
        model_with_encoder = replace(model, encoder=dataset.encoder)
        return self.save_model(
            model_with_encoder, dataset.name, dataset=dataset.manifest, **lineage
        )

    def model(self, save_id: str) -> Model:
        """Load a model saved in this workspace."""
        return Model.restore(self.spark, self._models, save_id)

    def train(
        self,
        dataset: Dataset,
        settings: BoostingSettings,
        split: Split = HOLDOUT_AND_FOLDS,
        trainer: type[Trainer] = DirectTrainer,
    ) -> Model:
        """Fit, validate and save a model, and report its scores on the folds and the holdout."""
        experiment = Experiment(dataset.labelled, dataset.features, split, trainer)
        model, predictions = experiment.validate(settings)
        return self.save_validated(
            model, dataset, split, validation_scores(predictions)
        )

    def save_validated(
        self, model: Model, dataset: Dataset, split: Split, scores: dict
    ) -> Model:
        """Report validation scores and save the model with its scores, dataset manifest and split."""
        self.report(f"{dataset.name}_validation", scores)
        return self.save_trained(model, dataset, training=asdict(split), scores=scores)

    def search(self, experiment: Experiment, plan: SearchPlan) -> SearchResult:
        """Run a hyperparameter search on a single experiment. See ``search_over``."""
        return self.search_over(
            lambda params: (experiment, replace(plan.base, **params)), plan
        )

    def search_over(self, setup: Setup, plan: SearchPlan) -> SearchResult:
        """Run or resume a search, write the ``trials`` table with the plan, and report the best trial."""
        result = run_search(self.spark, plan, setup, self.path("trial_log"))
        self.write_table("trials", result.to_table(self.spark), plan=asdict(plan))
        best = result.best
        self.report(
            "best_trial",
            {
                "trial": best.number,
                plan.metric: result.score_of(best),
                **asdict(best.settings),
            },
        )
        return result

    def publish_forecast(
        self, dataset: Dataset, model: Model, name: str = "predictions"
    ) -> DataFrame:
        """Score the listed borrowers' records and publish each borrower's probability of any default.

        Records are encoded with the model's encoder, so ``dataset`` need not be the training dataset.
        """
        encoder = (
            model.encoder or self.dataset(model.manifest["dataset"]["save_id"]).encoder
        )
        scored = model.score(encoder.encode(dataset.raw_score, keep=[BORROWER]))
        return self.write_predictions(aggregate_borrower_risk(scored), name)
