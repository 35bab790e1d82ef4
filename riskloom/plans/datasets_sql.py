"""DuckDB SQL for the compact views of the standard datasets."""

from riskloom.learning.feature_sets import BURDEN_ROLES, CATEGORICAL, HISTORY
from riskloom.operators.history import HISTORY_NUMBERS
from riskloom.plans.encoding_sql import CODES, encoding_sql, levels
from riskloom.plans.features_sql import BORROWER_TOTAL, EXPOSURE_FEATURES, with_history
from riskloom.plans.inputs_sql import (
    LOAN_BOOK,
    IS_LISTED,
    LOG_AMOUNTS,
    format_each,
    names_table_sql,
    julian_to_timestamp_sql,
)
from riskloom.schema import MEASURES, SMALL_CATEGORIES

_SELECTED_ROWS_CTE = f"""
WITH history AS {with_history(LOAN_BOOK)},
chosen AS (
    SELECT *, if(population = 'train', (target_event = 'K')::INT, NULL) AS label
    FROM (
        SELECT *, CASE WHEN {IS_LISTED} THEN 'score'
            WHEN target_event IN ('K', 'E') THEN 'train' END AS population
        FROM history r
    )
    WHERE population IS NOT NULL
)
"""
_LEADING_COLUMNS = "row_id, chosen.borrower_id, population, label"
_CROSSED_ENCODING = encoding_sql("history", "history", HISTORY.roles.one_hot)
_HISTORY_NUMBERS = format_each("{0}::DOUBLE AS {0}", HISTORY_NUMBERS)

BASIC_DATASET = f"""{_SELECTED_ROWS_CTE}
SELECT {_LEADING_COLUMNS}, n_indicators, hot, {CODES}, {LOG_AMOUNTS}
FROM chosen JOIN {encoding_sql(LOAN_BOOK, LOAN_BOOK, SMALL_CATEGORIES)} USING (row_id)
"""

HISTORY_DATASET = f"""{_SELECTED_ROWS_CTE}
SELECT {_LEADING_COLUMNS}, n_indicators, hot, {CODES}, {LOG_AMOUNTS}, {_HISTORY_NUMBERS}
FROM chosen JOIN {_CROSSED_ENCODING} USING (row_id)
"""

EXPOSURE_DATASET = f"""{_SELECTED_ROWS_CTE}
SELECT {_LEADING_COLUMNS}, n_indicators, hot, {CODES}, {LOG_AMOUNTS}, {", ".join(MEASURES)},
    num_contracts, sum_contract_loan_amount
FROM chosen JOIN {_CROSSED_ENCODING} USING (row_id) JOIN ({EXPOSURE_FEATURES}) USING (row_id)
"""

CATEGORICAL_DATASET = f"""{_SELECTED_ROWS_CTE}
SELECT {_LEADING_COLUMNS}, {format_each("coalesce({0}::VARCHAR, 'nan') AS {0}", CATEGORICAL.roles.categorical)},
    {LOG_AMOUNTS}, {_HISTORY_NUMBERS}
FROM chosen
"""

BURDEN_DATASET = f"""{_SELECTED_ROWS_CTE},
totals AS (
    SELECT row_id, if(borrower_id IS NULL, NULL, count(contract_id) OVER borrower)::DOUBLE AS num_contracts,
        {format_each(BORROWER_TOTAL, BURDEN_ROLES.log)}
    FROM {LOAN_BOOK} WINDOW borrower AS (PARTITION BY borrower_id)
)
SELECT {_LEADING_COLUMNS}, n_indicators, hot, level_code AS contract_loan_type_code,
    coalesce(contract_bank_id, 'nan') AS contract_bank_id,
    {format_each("CASE WHEN {0} > 0 THEN ln(1 + {0}) ELSE 0 END AS log_{0}", BURDEN_ROLES.log)},
    {", ".join(BURDEN_ROLES.numeric)},
    'sum_contract_dept_service_to_income|sum_contract_instalment_amount|sum_contract_instalment_amount_2|'
        || 'sum_contract_lgd|sum_contract_loan_amount|sum_contract_risk_weighted_assets' AS totalled
FROM chosen JOIN {encoding_sql(LOAN_BOOK, LOAN_BOOK, BURDEN_ROLES.one_hot)} USING (row_id) JOIN totals USING (row_id)
JOIN {levels(LOAN_BOOK, BURDEN_ROLES.ordinal)} ON level_text IS NOT DISTINCT FROM contract_loan_type
"""

HISTORY_DATASET_CONTROL_TOTALS = f"""{_SELECTED_ROWS_CTE}
SELECT table_name, count(row_id) AS n_rows,
    if(table_name = 'encoded_score', NULL, count(*) FILTER (target_event = 'K')) AS n_defaults,
    if(table_name = 'encoded_train', NULL, count(DISTINCT borrower_id)) AS n_borrowers,
    coalesce(sum(contract_count), 0)::BIGINT AS contract_count_total,
    count(row_id) - count(contract_loan_type_unique_count) AS n_type_gaps,
    if(table_name LIKE 'raw%', max({julian_to_timestamp_sql("contract_date_of_loan_agreement")}), NULL)
        AS last_agreement
FROM {names_table_sql(["raw_train", "raw_score", "encoded_train", "encoded_score"], "table_name")}
LEFT JOIN chosen ON population = split_part(table_name, '_', 2)
GROUP BY table_name
"""
