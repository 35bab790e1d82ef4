"""DuckDB SQL that fully recomputes the incremental tables from each record's latest version."""

from riskloom.operators.history import HISTORY_COLUMNS
from riskloom.plans.features_sql import with_history
from riskloom.plans.inputs_sql import CURRENT_VERSIONS
from riskloom.plans.scoring_sql import (
    BASIC_SCORES,
    listed_borrower_risk_sql,
    scoring_sql,
)
from riskloom.schema import LOAN_COLUMNS

CURRENT_BOOK = f"""
SELECT row_id, update_id,
    CASE WHEN update_id IS NULL THEN 'kept'
        WHEN row_id IN (SELECT row_id FROM loan_records) THEN 'replaced'
        ELSE 'inserted' END AS origin,
    {", ".join(LOAN_COLUMNS)}
FROM {CURRENT_VERSIONS}
"""

CURRENT_HISTORY_FEATURES = f"""
SELECT row_id, borrower_id, {", ".join(HISTORY_COLUMNS)} FROM {with_history(CURRENT_VERSIONS)}
"""

PREDICTIONS_BEFORE_AND_AFTER = f"""
SELECT borrower_id, coalesce(b.n_records, 0) AS n_before, coalesce(b.pred, 0) AS pred_before,
    coalesce(a.n_records, 0) AS n_after, coalesce(a.pred, 0) AS pred_after
FROM {listed_borrower_risk_sql(BASIC_SCORES)} b
FULL JOIN {listed_borrower_risk_sql(scoring_sql(CURRENT_VERSIONS, "basic"))} a USING (borrower_id)
"""
