"""Jobs that explain model scores with feature importance and SHAP values.

Saved models are loaded from the ``tree_nodes`` table, or from ``output_dir`` if ``model_id`` is given.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.learning.datasets import FeatureSet
from riskloom.learning.feature_sets import UNTRANSFORMED
from riskloom.learning.settings import STANDARD, BoostingSettings
from riskloom.learning.validation import HOLDOUT_ONLY, Experiment
from riskloom.learning.workspace import Workspace
from riskloom.operators.reshape import reindex_by_names
from riskloom.plans.inputs import Inputs
from riskloom.sources.outputs import JobOutput
from riskloom.trees.explanation import (
    compute_shap_values,
    mean_abs_attributions,
    rank_features,
    split_importance,
)


def feature_importance(
    spark: SparkSession,
    data_dir: str,
    top_by_gain: int = 10,
    top_by_splits: int = 20,
    output_dir: str | None = None,
    model_id: str | None = None,
) -> DataFrame:
    """Return each saved model's top features by mean gain and by split count."""
    if model_id:
        nodes_df = (
            Workspace(spark, output_dir)
            .model(model_id)
            .ensemble.to_table(spark, model_id)
        )
    else:
        nodes_df = Inputs(spark, data_dir).table("tree_nodes")
    is_top_feature = (F.col("gain_rank") <= top_by_gain) | (
        F.col("split_rank") <= top_by_splits
    )
    return split_importance(nodes_df).filter(is_top_feature)


def feature_attributions(
    spark: SparkSession,
    data_dir: str,
    model_name: str = "basic",
    output_dir: str | None = None,
    model_id: str | None = None,
) -> DataFrame:
    """Compute a saved model's SHAP values (feature contributions to the log-odds) for every record."""
    inputs = Inputs(spark, data_dir)
    model = inputs.chosen_model(model_name, output_dir, model_id)
    return compute_shap_values(
        model.with_rates(model.encode(inputs.records)), model.ensemble
    )


def attribution_summary(
    spark: SparkSession,
    data_dir: str,
    model_name: str = "history",
    top: int = 20,
    output_dir: str | None = None,
    model_id: str | None = None,
) -> DataFrame:
    """Return a saved model's top features by mean absolute SHAP value over the whole loan book."""
    attributions_df = feature_attributions(
        spark, data_dir, model_name, output_dir, model_id
    )
    return rank_features(mean_abs_attributions(attributions_df), top)


def explain_trained_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feature_set: FeatureSet = UNTRANSFORMED,
    settings: BoostingSettings = STANDARD,
) -> DataFrame:
    """Train a model and rank all its features by mean absolute SHAP value on the holdout set.

    Each holdout record's SHAP values are written to the ``attributions`` table, and its
    log-odds to ``holdout_scores``.
    """
    inputs = Inputs(spark, data_dir)
    output = JobOutput(spark, output_dir)
    experiment = Experiment(
        *feature_set.training_table(inputs.records, inputs.template), HOLDOUT_ONLY
    )
    model = experiment.fit(settings)
    holdout_df = experiment.holdout
    features = experiment.features
    output.write_table("holdout_scores", model.score(holdout_df).drop(*features))
    attributions_df = output.write_table(
        "attributions", compute_shap_values(holdout_df, model.ensemble, features)
    )
    split_stats_df = split_importance(model.ensemble.to_table(spark, feature_set.name))
    importance_df = split_stats_df.select("feature", "n_splits", "importance")
    importance_df = importance_df.join(
        mean_abs_attributions(attributions_df), "feature", "full"
    )
    return rank_features(
        reindex_by_names(importance_df, features, key="feature").fillna(0),
        len(features),
    )
