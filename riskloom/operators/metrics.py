"""Binary classification metrics for the ``pred`` column against the 0/1 ``label`` column."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.scores import predicted_class, row_log_loss
from riskloom.schema import LABEL, PRED

# Maps each confusion matrix cell to its (label, predicted class) pair.
CONFUSION_CELLS = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}


def confusion_counts(threshold: float = 0.5) -> list[Column]:
    """Return ``tp``, ``fp``, ``fn`` and ``tn`` aggregates, ignoring null labels and predictions."""
    above_threshold = (F.col(PRED) > threshold).cast("int")
    return [
        F.count_if((F.col(LABEL) == label) & (above_threshold == predicted)).alias(cell)
        for cell, (label, predicted) in CONFUSION_CELLS.items()
    ]


def _ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def compute_score_metrics(
    scored_df: DataFrame, by: Sequence[str] = (), threshold: float = 0.5
) -> DataFrame:
    """Compute all metrics that need no sorting in a single aggregation, overall or per group.

    ``log_loss``, ``mae`` and ``rmse`` evaluate the probabilities. ``class_error`` and
    ``class_log_loss`` are the absolute error and log loss of the thresholded predictions.
    """
    label, pred = F.col(LABEL), F.col(PRED)
    tp, fp, fn, tn = (F.col(cell) for cell in CONFUSION_CELLS)
    n_pairs = F.col("n_pairs")
    metrics_df = scored_df.groupBy(*by).agg(
        F.count("*").alias("n_pairs"),
        *confusion_counts(threshold),
        F.avg(row_log_loss(label, pred)).alias("log_loss"),
        F.avg(row_log_loss(label, predicted_class(pred, threshold))).alias(
            "class_log_loss"
        ),
        F.avg(F.abs(pred - label)).alias("mae"),
        F.sqrt(F.avg((pred - label) * (pred - label))).alias("rmse"),
    )
    return metrics_df.withColumns(
        {
            "accuracy": F.try_divide(tp + tn, n_pairs),
            "class_error": F.try_divide(fp + fn, n_pairs),
            "f1": _ratio_or_zero(2 * tp, 2 * tp + fp + fn),
            "default_rate": F.try_divide(tp + fn, n_pairs),
            "predicted_rate": F.try_divide(tp + fp, n_pairs),
        }
    )


def build_confusion_matrix(scored_df: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Return one row per confusion matrix cell, including cells with a zero count."""
    cells = [
        F.struct(
            F.lit(label).alias(LABEL),
            F.lit(predicted).alias("predicted_class"),
            F.col(cell).alias("n_pairs"),
        )
        for cell, (label, predicted) in CONFUSION_CELLS.items()
    ]
    return scored_df.agg(*confusion_counts(threshold)).select(F.inline(F.array(*cells)))


def class_report(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute per-class precision, recall and F1, their averages and accuracy from confusion counts."""
    tp, fp, fn, tn = (F.col(cell) for cell in CONFUSION_CELLS)
    n_prepaid = tn + fp
    n_defaults = tp + fn
    n_pairs = tp + fp + fn + tn

    def compute_class_scores(
        true_pos: Column, false_pos: Column, false_neg: Column
    ) -> list[Column]:
        return [
            _ratio_or_zero(true_pos, true_pos + false_pos),
            _ratio_or_zero(true_pos, true_pos + false_neg),
            _ratio_or_zero(2 * true_pos, 2 * true_pos + false_pos + false_neg),
        ]

    def build_entry(name: str, scores: list[Column], support: Column) -> Column:
        aliased_scores = map(
            Column.alias, scores, ["precision_score", "recall_score", "f1_score"]
        )
        return F.struct(
            F.lit(name).alias("entry"), *aliased_scores, support.alias("support")
        )

    prepaid_scores = compute_class_scores(tn, fn, fp)
    defaulted_scores = compute_class_scores(tp, fp, fn)
    score_pairs = list(zip(prepaid_scores, defaulted_scores))
    weighted_scores = [
        _ratio_or_zero(a * n_prepaid + b * n_defaults, n_pairs) for a, b in score_pairs
    ]
    null_score = F.lit(None).cast("double")
    entries = F.array(
        build_entry("0", prepaid_scores, n_prepaid),
        build_entry("1", defaulted_scores, n_defaults),
        build_entry(
            "accuracy",
            [null_score, null_score, _ratio_or_zero(tp + tn, n_pairs)],
            n_pairs,
        ),
        build_entry("macro", [(a + b) / 2 for a, b in score_pairs], n_pairs),
        build_entry("weighted", weighted_scores, n_pairs),
    )
    return counts_df.select(*by, F.inline(entries))


def summarise_folds(fold_metrics_df: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Return each metric's unweighted mean and population standard deviation across folds."""
    return (
        fold_metrics_df.unpivot([], list(metrics), "metric", "value")
        .groupBy("metric")
        .agg(
            F.count("*").cast("int").alias("n_folds"),
            F.avg("value").alias("mean_value"),
            F.stddev_pop("value").alias("std_value"),
        )
    )
