"""DuckDB SQL for the expected contents of each streaming table after all input is processed."""

from riskloom.plans.inputs_sql import (
    CONFUSION_COUNTS,
    CURRENT_VERSIONS,
    LABELLED_SCORES,
    ROW_LOG_LOSS,
    UPDATES,
    format_each,
)
from riskloom.plans.scoring_sql import scoring_sql
from riskloom.streaming.updates import EXPOSURE_AMOUNTS

UPDATE_SCORES = f"""
SELECT update_id, row_id, borrower_id, updated_at, pred, (margin > 0)::INT AS predicted_class
FROM {scoring_sql(UPDATES, "basic", key="update_id")}
"""

BORROWER_EXPOSURE = f"""
SELECT borrower_id, count(contract_id) AS num_contracts,
    {format_each("coalesce(sum({0}), 0) AS sum_{0}", EXPOSURE_AMOUNTS)}
FROM {CURRENT_VERSIONS} WHERE borrower_id IS NOT NULL GROUP BY borrower_id
"""

BORROWER_RISK = """
SELECT borrower_id, count(*) AS n_scores, 1 - product(1 - pred) AS any_default,
    avg(pred) AS mean_score, max(scored_at) AS last_scored_at
FROM record_scores
WHERE pred IS NOT NULL AND borrower_id IN (SELECT borrower_id FROM scoring_template)
GROUP BY borrower_id
"""

DAILY_SCORE_QUALITY = f"""
SELECT scored_at::DATE AS score_day, count(*) AS n_scores, {CONFUSION_COUNTS},
    avg({ROW_LOG_LOSS}) FILTER (label IS NOT NULL) AS log_loss
FROM record_scores LEFT JOIN (SELECT row_id, label FROM {LABELLED_SCORES}) USING (row_id)
GROUP BY score_day
"""
