"""DuckDB SQL for scoring with saved models, using recursive CTEs to traverse their trees."""

from collections.abc import Sequence

from riskloom.operators.history import HISTORY_NUMBERS
from riskloom.plans.evaluation_sql import rank_auc
from riskloom.plans.features_sql import with_history
from riskloom.plans.inputs_sql import (
    LOAN_BOOK,
    CONFUSION_COUNTS,
    LOG_AMOUNTS,
    ROW_LOG_LOSS,
    TRAINING,
    unpivot_sql,
    names_table_sql,
)
from riskloom.schema import AMOUNTS, LOAN_COLUMNS

_DERIVED_FEATURES = (*HISTORY_NUMBERS, *(f"log_{name}" for name in AMOUNTS))


def leaf_values_sql(
    source: str,
    model_name: str,
    key: str = "row_id",
    columns: Sequence[str] = LOAN_COLUMNS,
) -> str:
    """Build a subquery that returns the ``leaf_value`` for each ``key`` and ``tree_no``."""
    return f"""(
        WITH RECURSIVE nodes AS (FROM tree_nodes WHERE model_name = '{model_name}'),
        features AS MATERIALIZED {unpivot_sql(source, columns, keep=key)},
        walk AS (
            SELECT {key}, unnest((SELECT list(DISTINCT tree_no) FROM nodes)) AS tree_no,
                0::BIGINT AS node_no
            FROM {source}
            UNION ALL
            SELECT walk.{key}, tree_no, if(CASE
                WHEN level_text IS NULL THEN missing_left
                WHEN node_kind = 'number' THEN number_value < threshold
                ELSE list_contains(left_levels, level_text) END, left_no, right_no)
            FROM walk JOIN nodes USING (tree_no, node_no)
            JOIN features ON features.{key} = walk.{key} AND column_name = feature
        )
        SELECT {key}, tree_no, leaf_value
        FROM walk JOIN nodes USING (tree_no, node_no) WHERE node_kind = 'leaf'
    )"""


def scoring_sql(
    source: str,
    model_name: str,
    key: str = "row_id",
    columns: Sequence[str] = LOAN_COLUMNS,
) -> str:
    """Build a subquery that adds ``margin`` and ``pred`` columns to ``source``."""
    return f"""(
        FROM {source} JOIN (
            SELECT {key}, sum(leaf_value) AS margin, 1 / (1 + exp(-margin)) AS pred
            FROM {leaf_values_sql(source, model_name, key, columns)} GROUP BY {key}
        ) USING ({key})
    )"""


def listed_borrower_risk_sql(scores: str) -> str:
    """Build a subquery for each listed borrower's record count and probability of any default."""
    return f"""(
        SELECT borrower_id, count(*) AS n_records, 1 - product(1 - pred) AS pred
        FROM {scores} WHERE borrower_id IN (SELECT borrower_id FROM scoring_template)
        GROUP BY borrower_id
    )"""


def history_scores_sql(source: str) -> str:
    """Build a subquery adding history features and the history model's ``margin`` and ``pred``."""
    with_features = f"(SELECT *, {LOG_AMOUNTS} FROM {with_history(source)})"
    return scoring_sql(
        with_features, "history", columns=[*LOAN_COLUMNS, *_DERIVED_FEATURES]
    )


BASIC_SCORES = scoring_sql(LOAN_BOOK, "basic")
_HISTORY_SCORES = history_scores_sql(LOAN_BOOK)

RECORD_MARGINS = f"""
SELECT row_id, borrower_id, margin, pred, (margin > 0)::INT AS predicted_class FROM {BASIC_SCORES}
"""

LISTED_BORROWER_RISK = f"SELECT * FROM {listed_borrower_risk_sql(_HISTORY_SCORES)}"

SAVED_MODEL_REPORT = f"""
WITH basic AS MATERIALIZED {BASIC_SCORES}, history AS MATERIALIZED {_HISTORY_SCORES},
labelled AS (
    FROM (
        SELECT 'basic' AS model_name, row_id, margin, pred FROM basic
        UNION ALL SELECT 'history', row_id, margin, pred FROM history
    ) JOIN (SELECT row_id, label FROM {TRAINING}) USING (row_id)
), fits AS (
    SELECT model_name, {CONFUSION_COUNTS}, avg(label) AS default_rate,
        avg((pred > 0.5)::INT) AS predicted_rate,
        avg({ROW_LOG_LOSS}) FILTER (label IS NOT NULL) AS log_loss
    FROM {names_table_sql(["basic", "history"], "model_name")} LEFT JOIN labelled USING (model_name)
    GROUP BY model_name
), flags AS (
    SELECT model_name, avg((pred > 0.5)::INT) AS flagged_half, avg((pred > 0.1)::INT) AS flagged_tenth
    FROM (
        SELECT 'basic' AS model_name, pred FROM {listed_borrower_risk_sql("basic")}
        UNION ALL SELECT 'history', pred FROM {listed_borrower_risk_sql("history")}
    )
    GROUP BY model_name
)
SELECT fits.*, auc, flagged_half, flagged_tenth
FROM fits LEFT JOIN flags USING (model_name)
LEFT JOIN {rank_auc("labelled", "margin", series="model_name")} ON series = model_name
"""
