"""DuckDB SQL for the evaluation metrics of record scores."""

from riskloom.plans.inputs_sql import LABELLED_SCORES, ROW_LOG_LOSS


def rank_auc(source: str, score: str, series: str = "0") -> str:
    """Return a subquery computing ``auc`` per ``series`` from the mid-rank sum of defaults (Mann-Whitney U)."""
    return f"""(
        SELECT series, (sum(mid_rank * label) - sum(label) * (sum(label) + 1) / 2)
            / nullif(sum(label) * sum(1 - label), 0) AS auc
        FROM (
            SELECT series, label, rank() OVER (PARTITION BY series ORDER BY score)
                + (count(*) OVER (PARTITION BY series, score) - 1) / 2 AS mid_rank
            FROM (SELECT {series} AS series, label, {score} AS score FROM {source})
        )
        GROUP BY series
    )"""


_CLASSIFIED_SCORES = (
    f"(SELECT *, (pred > 0.5)::INT AS predicted_class FROM {LABELLED_SCORES})"
)
_ACCURACY = "avg((label = predicted_class)::INT)"
_F1 = "coalesce(2 * sum(label * predicted_class) / nullif(sum(label + predicted_class), 0), 0)"

SCORE_METRICS = f"""
SELECT count(*) AS n_pairs, {_ACCURACY} AS accuracy, {_F1} AS f1, avg({ROW_LOG_LOSS}) AS log_loss,
    avg(abs(pred - label)) AS mae, sqrt(avg((pred - label) ** 2)) AS rmse,
    avg(label) AS default_rate, avg(predicted_class) AS predicted_rate
FROM {_CLASSIFIED_SCORES}
"""

HARD_CLASS_METRICS = f"""
SELECT count(*) AS n_pairs, avg({ROW_LOG_LOSS}) AS log_loss,
    avg(-ln(if(label = predicted_class, 1 - 2 ** -52, 2 ** -52))) AS class_log_loss,
    avg(abs(pred - label)) AS mae, avg(abs(predicted_class - label)) AS class_error
FROM {_CLASSIFIED_SCORES}
"""

CONFUSION_MATRIX = f"""
SELECT label, predicted_class, count(pred) AS n_pairs
FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) AS grid(label, predicted_class)
LEFT JOIN {_CLASSIFIED_SCORES} USING (label, predicted_class) GROUP BY ALL
"""

CLASSIFICATION_REPORT = f"""
WITH classes AS (
    SELECT class::VARCHAR AS entry,
        sum(n_pairs) FILTER (label = class AND predicted_class = class) AS hits,
        (sum(n_pairs) FILTER (label = class))::BIGINT AS support,
        coalesce(hits / nullif(sum(n_pairs) FILTER (predicted_class = class), 0), 0) AS p,
        coalesce(hits / nullif(support, 0), 0) AS r,
        coalesce(2 * p * r / nullif(p + r, 0), 0) AS f
    FROM (SELECT *, unnest([0, 1]) AS class FROM ({CONFUSION_MATRIX})) GROUP BY class
)
SELECT entry, p AS precision_score, r AS recall_score, f AS f1_score, support FROM classes
UNION ALL SELECT 'macro', avg(p), avg(r), avg(f), sum(support)::BIGINT FROM classes
UNION ALL SELECT 'accuracy', NULL, NULL, sum(hits) / greatest(sum(support), 1), sum(support)::BIGINT
    FROM classes
UNION ALL SELECT 'weighted', sum(p * support) / greatest(sum(support), 1),
    sum(r * support) / greatest(sum(support), 1), sum(f * support) / greatest(sum(support), 1),
    sum(support)::BIGINT FROM classes
"""

ROC_CURVE = f"""
SELECT *, tp / nullif(max(tp) OVER (), 0) AS tpr, fp / nullif(max(fp) OVER (), 0) AS fpr
FROM (
    SELECT row_number() OVER falling AS point_no, pred AS threshold,
        (sum(sum(label)) OVER falling)::BIGINT AS tp,
        (sum(sum(1 - label)) OVER falling)::BIGINT AS fp
    FROM {LABELLED_SCORES} GROUP BY pred WINDOW falling AS (ORDER BY pred DESC)
    UNION ALL SELECT 0, NULL, 0, 0
)
"""

ROC_AUC = f"""
SELECT count(*) FILTER (label = 1) AS n_defaults, count(*) FILTER (label = 0) AS n_prepaid,
    (SELECT auc FROM {rank_auc(_CLASSIFIED_SCORES, "pred")}) AS auc,
    (SELECT auc FROM {rank_auc(_CLASSIFIED_SCORES, "predicted_class")}) AS class_auc
FROM {LABELLED_SCORES}
"""

FOLD_METRIC_SUMMARY = f"""
WITH folds AS (
    SELECT {_ACCURACY} AS accuracy, 1 - accuracy AS mae, {_F1} AS f1,
        avg({ROW_LOG_LOSS}) AS log_loss
    FROM {_CLASSIFIED_SCORES} GROUP BY (row_id % 5 + 5) % 5
)
SELECT metric, count(*)::INT AS n_folds, avg(figure) AS mean_value, stddev_pop(figure) AS std_value
FROM folds UNPIVOT (figure FOR metric IN (accuracy, mae, f1, log_loss)) GROUP BY metric
"""

SCORE_SUMMARY = f"""
SELECT 'pred' AS quantity, count(*) AS n_pairs, max(pred) AS max_value, median(pred) AS median_value
FROM {LABELLED_SCORES}
UNION ALL SELECT 'label', count(*), max(label), median(label) FROM {LABELLED_SCORES}
"""
