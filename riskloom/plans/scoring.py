"""Jobs that score records with the models saved in the ``tree_nodes`` table.

If ``model_id`` is given, they use the trained model stored under that ID in ``output_dir`` instead.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.scores import predicted_class, margin_to_probability
from riskloom.learning.models import Model
from riskloom.learning.settings import LOGISTIC
from riskloom.learning.workspace import Workspace
from riskloom.operators.metrics import (
    CONFUSION_CELLS,
    class_report,
    compute_score_metrics,
)
from riskloom.operators.populations import (
    POPULATION,
    SCORE,
    TRAIN,
    listed_borrowers,
    with_label,
    with_population,
)
from riskloom.operators.predictions import aggregate_borrower_risk, flagged_shares
from riskloom.operators.profiling import compute_histogram
from riskloom.operators.reshape import reindex_by_names
from riskloom.operators.roc import roc_area, roc_points
from riskloom.plans.inputs import Inputs
from riskloom.plans.predictions import FLAG_THRESHOLDS
from riskloom.runtime import checkpoint, parallel_map, checkpoint_to_parquet
from riskloom.schema import BORROWER, LABEL, OUTCOME, PRED, ROW_ID
from riskloom.sources.outputs import JobOutput
from riskloom.trees.ensemble import MARGIN
from riskloom.trees.inputs import with_model_inputs

_MODEL = "model_name"


def score_records(
    spark: SparkSession,
    data_dir: str,
    model_name: str = "basic",
    output_dir: str | None = None,
    model_id: str | None = None,
) -> DataFrame:
    """Compute each record's margin, default probability and predicted class with a saved model."""
    inputs = Inputs(spark, data_dir)
    model = inputs.chosen_model(model_name, output_dir, model_id)
    margin_threshold = 0.0 if model.settings.loss == LOGISTIC else 0.5
    is_default = predicted_class(F.col(MARGIN), threshold=margin_threshold).alias(
        "predicted_class"
    )
    return model.score(model.encode(inputs.records)).select(
        ROW_ID, BORROWER, MARGIN, PRED, is_default
    )


def score_listed_borrowers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_name: str = "history",
    model_id: str | None = None,
) -> DataFrame:
    """Publish each listed borrower's probability of at least one default, using a saved model."""
    inputs = Inputs(spark, data_dir)
    model = inputs.chosen_model(model_name, output_dir, model_id)
    encoded = model.encode(inputs.records, only=listed_borrowers(inputs.template))
    return JobOutput(spark, output_dir).write_predictions(
        aggregate_borrower_risk(model.score(encoded))
    )


def saved_model_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_names: tuple[str, ...] = ("basic", "history"),
    model_id: str | None = None,
) -> DataFrame:
    """Report each saved model's training metrics and the fraction of listed borrowers it flags.

    Detailed results are written to ``class_report``, ``roc_points``, ``roc_area`` and
    ``borrower_histogram``.
    """
    inputs = Inputs(spark, data_dir)
    output = Workspace(spark, output_dir)
    if model_id:
        model_names = (model_id,)
        scored = _score_with_trained_model(inputs, output.model(model_id))
    else:
        scored = _score_populations(inputs, model_names)
    labelled = scored.filter(F.col(POPULATION) == TRAIN)
    borrowers = checkpoint(
        aggregate_borrower_risk(scored.filter(F.col(POPULATION) == SCORE), _MODEL)
    )
    metrics = reindex_by_names(
        compute_score_metrics(labelled, by=[_MODEL]), model_names, _MODEL
    )
    metrics = checkpoint(metrics.fillna(0, list(CONFUSION_CELLS)))
    table_builders = {
        "class_report": lambda: class_report(metrics, by=[_MODEL]),
        "roc_points": lambda: roc_points(labelled, by=[_MODEL]),
        "roc_area": lambda: roc_area(labelled, MARGIN, by=[_MODEL], threshold=0.0),
        "borrower_histogram": lambda: compute_histogram(borrowers, PRED, by=[_MODEL]),
    }
    parallel_map(
        spark,
        lambda name: output.write_table(name, table_builders[name]()),
        table_builders,
    )
    flagged_columns = [
        F.col(f"share_over_{name}").alias(f"flagged_{name}") for name in FLAG_THRESHOLDS
    ]
    return (
        metrics.join(output.read_table("roc_area"), _MODEL, "left")
        .join(flagged_shares(borrowers, _MODEL, FLAG_THRESHOLDS), _MODEL, "left")
        .select(
            _MODEL,
            *CONFUSION_CELLS,
            "default_rate",
            "predicted_rate",
            "log_loss",
            "auc",
            *flagged_columns,
        )
    )


def _score_with_trained_model(inputs: Inputs, model: Model) -> DataFrame:
    """Like ``_score_populations``, but for a single model with its own feature encoding."""
    scored = model.score(model.encode(inputs.records, keep=[BORROWER, OUTCOME]))
    scored = with_label(
        scored.select(
            F.lit(model.save_id).alias(_MODEL), BORROWER, OUTCOME, MARGIN, PRED
        )
    )
    return checkpoint_to_parquet(
        with_population(scored, inputs.template, inputs.records).dropna(
            subset=POPULATION
        )
    )


def _score_populations(inputs: Inputs, model_names: tuple[str, ...]) -> DataFrame:
    """Score the training and scoring populations in one pass, with one row per model and record."""
    models = {name: inputs.saved_model(name) for name in model_names}
    features = {feature for model in models.values() for feature in model.features}
    records = with_label(with_model_inputs(inputs.records, features))
    records = with_population(records, inputs.template, inputs.records).dropna(
        subset=POPULATION
    )
    margins = [
        F.struct(F.lit(name).alias(_MODEL), model.margin(records).alias(MARGIN))
        for name, model in models.items()
    ]
    scored = checkpoint_to_parquet(
        records.select(BORROWER, POPULATION, LABEL, F.inline(F.array(*margins)))
    )
    return scored.withColumn(PRED, margin_to_probability(F.col(MARGIN)))
