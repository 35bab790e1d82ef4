"""Jobs that evaluate the ``record_scores`` table against known outcomes in the loan book."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import metrics, roc
from riskloom.operators.profiling import compute_medians
from riskloom.operators.reshape import COLUMN
from riskloom.operators.splits import FOLD, modulo_fold
from riskloom.plans.inputs import Inputs
from riskloom.schema import LABEL, PRED


def score_metrics(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Compute accuracy, F1, log loss, MAE, RMSE, and the observed and predicted default rates."""
    metrics_df = metrics.compute_score_metrics(
        Inputs(spark, data_dir).labelled_scores, threshold=threshold
    )
    return metrics_df.select(
        "n_pairs",
        "accuracy",
        "f1",
        "log_loss",
        "mae",
        "rmse",
        "default_rate",
        "predicted_rate",
    )


def hard_class_metrics(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Compute log loss and MAE for both the predicted probabilities and the thresholded classes."""
    metrics_df = metrics.compute_score_metrics(
        Inputs(spark, data_dir).labelled_scores, threshold=threshold
    )
    return metrics_df.select(
        "n_pairs", "log_loss", "class_log_loss", "mae", "class_error"
    )


def confusion_matrix(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Count the scored records by actual and predicted class."""
    return metrics.build_confusion_matrix(
        Inputs(spark, data_dir).labelled_scores, threshold
    )


def classification_report(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Report per-class precision, recall, F1 and support, macro and weighted averages, and accuracy."""
    scored_df = Inputs(spark, data_dir).labelled_scores
    return metrics.class_report(scored_df.agg(*metrics.confusion_counts(threshold)))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC curve, with a point for every distinct score."""
    return roc.roc_points(Inputs(spark, data_dir).labelled_scores)


def roc_auc(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Compute the exact ROC AUC for both the scores and the thresholded classes."""
    return roc.roc_area(Inputs(spark, data_dir).labelled_scores, threshold=threshold)


def approx_roc_auc(spark: SparkSession, data_dir: str, bins: int = 1000) -> DataFrame:
    """Approximate the ROC AUC with guaranteed bounds, without sorting the scores."""
    return roc.bounded_roc_area(Inputs(spark, data_dir).labelled_scores, bins=bins)


def fold_metric_summary(
    spark: SparkSession, data_dir: str, folds: int = 5
) -> DataFrame:
    """Summarise how metrics vary across folds. Here ``mae`` is the misclassification rate."""
    scored_df = Inputs(spark, data_dir).labelled_scores.withColumn(
        FOLD, modulo_fold(folds)
    )
    fold_metrics_df = metrics.compute_score_metrics(scored_df, by=[FOLD])
    selected_df = fold_metrics_df.selectExpr(
        "accuracy", "class_error AS mae", "f1", "log_loss"
    )
    return metrics.summarise_folds(selected_df, selected_df.columns)


def score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum and exact median of predictions and labels to check the model's output scale."""
    summary_df = compute_medians(Inputs(spark, data_dir).labelled_scores, [PRED, LABEL])
    return summary_df.withColumnsRenamed({COLUMN: "quantity", "n_present": "n_pairs"})
