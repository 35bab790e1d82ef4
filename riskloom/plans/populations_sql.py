"""DuckDB SQL for the populations of the loan book."""

from riskloom.plans.inputs_sql import (
    LOAN_BOOK,
    IS_LISTED,
    SOFT_LABELLED,
    TRAINING,
    julian_to_timestamp_sql,
)

LOANS_AGREED_BEFORE_CUTOFF = f"""
SELECT row_id, contract_id, borrower_id, target_event,
    {julian_to_timestamp_sql("contract_date_of_loan_agreement")} AS agreed_at
FROM {LOAN_BOOK} WHERE agreed_at < TIMESTAMP '2016-01-01'
"""

ACTIVE_LOANS_MATURING_ON_DAY = f"""
SELECT row_id, contract_id, borrower_id, contract_bank_id,
    {julian_to_timestamp_sql("contract_maturity_date")} AS matures_at
FROM {LOAN_BOOK} WHERE target_event = '-' AND matures_at::DATE = DATE '2015-01-06'
"""

UNKNOWN_BORROWER_RECORDS = f"SELECT * FROM {LOAN_BOOK} WHERE borrower_id = 'xNullx'"

LISTED_BORROWER_RECORDS = f"""
SELECT * EXCLUDE (target_event, target_event_day) FROM {LOAN_BOOK} r WHERE {IS_LISTED}
"""

WEIGHTED_TRAINING_ROWS = f"""
SELECT row_id, borrower_id, label, if(label = 1, 1.5, 1)::DOUBLE AS weight FROM {TRAINING}
"""

SOFT_LABELLED_ROWS = (
    f"SELECT row_id, borrower_id, target_event, label FROM {SOFT_LABELLED}"
)

SOFT_LABEL_DISTRIBUTION = f"""
SELECT row_number() OVER (ORDER BY label) AS label_rank, label, count(*) AS n_rows
FROM {SOFT_LABELLED} GROUP BY label
"""

BORROWER_OUTCOME_SHARES = f"""
SELECT borrower_id, target_event, count(*) AS n_rows,
    (sum(count(*)) OVER (PARTITION BY borrower_id))::BIGINT AS n_outcomes,
    n_rows / n_outcomes AS share
FROM {SOFT_LABELLED}
WHERE borrower_id IS NOT NULL AND target_event IS NOT NULL
GROUP BY borrower_id, target_event
"""

BORROWER_ROW_COUNTS = """
SELECT borrower_id, count(*) AS n_rows, count(target_event) AS n_outcomes,
    row_number() OVER (ORDER BY count(*) DESC, borrower_id) AS borrower_rank
FROM loan_records WHERE borrower_id IS NOT NULL GROUP BY borrower_id
"""

OUTCOME_MIX_BY_POPULATION = f"""
SELECT population, target_event, count(*) AS n_rows,
    count(*) / sum(count(*)) OVER (PARTITION BY population) AS share
FROM (
    SELECT 'all' AS population, target_event FROM loan_records
    UNION ALL SELECT 'unknown', target_event FROM loan_records WHERE borrower_id = 'xNullx'
    UNION ALL SELECT 'unlisted', target_event FROM loan_records r WHERE NOT {IS_LISTED}
)
GROUP BY population, target_event
QUALIFY target_event IS NOT NULL
"""

_SIZES = """
    count(*) AS n_rows, count(DISTINCT borrower_id) AS n_borrowers,
    count(DISTINCT contract_id) AS n_contracts, count(*) FILTER (target_event = 'K') AS n_defaults
"""

POPULATION_SIZES = f"""
SELECT 'all' AS population, {_SIZES} FROM loan_records
UNION ALL SELECT 'score', {_SIZES} FROM loan_records r WHERE {IS_LISTED}
UNION ALL SELECT 'train', {_SIZES} FROM {TRAINING}
UNION ALL SELECT 'soft_label', {_SIZES} FROM {SOFT_LABELLED}
"""
