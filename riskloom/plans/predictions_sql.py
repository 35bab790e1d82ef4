"""DuckDB SQL for post-processing predictions from external models."""

from riskloom.plans.profiling_sql import histogram_sql

BORROWER_ANY_DEFAULT = """
SELECT borrower_id, count(pred) AS n_scores, 1 - coalesce(product(1 - pred), 1) AS pred
FROM record_scores WHERE borrower_id IS NOT NULL GROUP BY borrower_id
"""

TEMPLATE_MEAN_SCORES = """
SELECT borrower_id,
    (SELECT coalesce(avg(s.pred), 0) FROM record_scores s WHERE s.borrower_id = t.borrower_id) AS pred
FROM scoring_template t
"""

BLENDED_PREDICTIONS = """
SELECT borrower_id, 0.5 * a.pred + 0.5 * b.pred AS pred
FROM (SELECT DISTINCT * FROM prediction_files WHERE file_name = 'run_a') a
JOIN (SELECT DISTINCT * FROM prediction_files WHERE file_name = 'run_b') b USING (borrower_id)
"""

SNAPPED_PREDICTIONS = """
SELECT *, CASE WHEN pred < 0.01 THEN 0 WHEN pred > 0.95 THEN 1 ELSE pred END AS snapped,
    coalesce(pred > 0.5, false)::INT AS flagged
FROM prediction_files
"""

PREDICTION_FILE_SHAPES = """
SELECT file_name, count(*) AS n_rows, count(*) - count(pred) AS n_null_pred,
    count(DISTINCT borrower_id) AS n_borrowers,
    (SELECT count(DISTINCT borrower_id) FROM scoring_template)
        - count(DISTINCT borrower_id) FILTER (is_listed) AS n_absent,
    count(DISTINCT borrower_id) FILTER (is_listed IS NOT TRUE) AS n_unlisted,
    count(*) - (SELECT count(*) FROM prediction_files WHERE file_name = 'best') AS rows_over_best
FROM (
    SELECT *, borrower_id IN (SELECT borrower_id FROM scoring_template) AS is_listed
    FROM prediction_files
)
GROUP BY file_name
"""

PREDICTION_HISTOGRAM = f"""
SELECT * RENAME (series AS file_name)
FROM {histogram_sql("(SELECT file_name AS series, pred AS x FROM prediction_files)")}
"""

FLAGGED_BORROWER_SHARES = """
SELECT file_name, count(*) AS n_rows, count(*) FILTER (pred > 0.5) AS n_over_half,
    count(*) FILTER (pred > 0.1) AS n_over_tenth,
    n_over_half / n_rows AS share_over_half, n_over_tenth / n_rows AS share_over_tenth
FROM prediction_files GROUP BY file_name
"""
