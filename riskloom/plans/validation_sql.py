"""DuckDB SQL for replaying early stopping on a saved model, one boosting round at a time."""

from riskloom.plans.evaluation_sql import rank_auc
from riskloom.plans.inputs_sql import TRAINING
from riskloom.plans.scoring_sql import leaf_values_sql

EARLY_STOPPING_REPLAY = f"""
WITH training AS MATERIALIZED {TRAINING},
staged AS (
    SELECT (tree_no + 1)::INT AS round_no, label,
        sum(leaf_value) OVER (PARTITION BY row_id ORDER BY tree_no) AS margin
    FROM {leaf_values_sql("training", "long_run")} JOIN training USING (row_id)
), curve AS (
    SELECT series AS round_no, auc,
        arg_max(series, (auc, -series)) OVER (ORDER BY series) AS best_so_far
    FROM {rank_auc("staged", "margin", series="round_no")} WHERE auc IS NOT NULL
)
SELECT round_no, auc, round_no = max(best_so_far) OVER () AS is_best
FROM curve
WHERE round_no <= ALL (SELECT round_no FROM curve WHERE round_no - best_so_far = 50)
"""
