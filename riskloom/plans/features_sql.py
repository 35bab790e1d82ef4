"""DuckDB SQL for the derived features."""

from riskloom.operators.history import (
    EXPOSURE_COLUMNS,
    HISTORY_COLUMNS,
    RUNNING_AMOUNTS,
    SUM_COLUMNS,
)
from riskloom.plans.inputs_sql import (
    LOAN_BOOK,
    TRAINING,
    format_each,
    julian_to_timestamp_sql,
)
from riskloom.schema import DAYS

_ORDER = "ORDER BY contract_date_of_loan_agreement NULLS LAST, row_id"

CROSSED_CATEGORY = """
    coalesce(contract_credit_intermediary::VARCHAR, 'nan') || '_'
    || coalesce(contract_refinanced::VARCHAR, 'nan') AS credit_intermediary_and_refinanced
"""


def _mask_unknown_borrower(expr: str, alias: str) -> str:
    return (
        "CASE WHEN borrower_id = 'xNullx' THEN 0 "
        f"WHEN borrower_id IS NOT NULL THEN {expr} END AS {alias}"
    )


def with_history(source: str) -> str:
    """Return a subquery that adds the history columns to ``source`` using standard window functions."""
    running_totals = ", ".join(
        _mask_unknown_borrower(
            f"if({amount} IS NULL, NULL, sum({amount}) OVER so_far)", name
        )
        for name, amount in RUNNING_AMOUNTS.items()
    )
    prior_type_count = (
        "if(is_new_type, count(*) FILTER (is_new_type) OVER so_far - 1, NULL)"
    )
    return f"""(
        SELECT *, {CROSSED_CATEGORY}, {running_totals},
            if(contract_id IS NULL, NULL, count(borrower_id) OVER (PARTITION BY contract_id))
                AS num_borrowers,
            {_mask_unknown_borrower("row_number() OVER so_far - 1", "contract_count")},
            {_mask_unknown_borrower(prior_type_count, "contract_loan_type_unique_count")}
        FROM (
            SELECT *, row_number() OVER (PARTITION BY borrower_id, contract_loan_type {_ORDER}) = 1
                AS is_new_type
            FROM {source}
        )
        WINDOW so_far AS (PARTITION BY borrower_id {_ORDER})
    )"""


BASIC_FEATURES = f"""
SELECT row_id, borrower_id, {", ".join(f"{julian_to_timestamp_sql(day)} AS {day}" for day in DAYS)},
    (target_event IS NOT DISTINCT FROM 'K')::INT AS label
FROM {LOAN_BOOK}
"""

HISTORY_FEATURES = f"""
SELECT row_id, borrower_id, {", ".join(HISTORY_COLUMNS)} FROM {with_history(LOAN_BOOK)}
"""

BORROWER_TOTAL = (
    "if(borrower_id IS NULL, NULL, coalesce(sum({0}) OVER borrower, 0)) AS sum_{0}"
)

EXPOSURE_FEATURES = f"""
SELECT row_id, borrower_id, {", ".join(EXPOSURE_COLUMNS)}
FROM (
    SELECT *, {format_each(BORROWER_TOTAL, SUM_COLUMNS)},
        if(borrower_id IS NULL, NULL, count(contract_id) OVER borrower) AS num_contracts
    FROM {with_history(LOAN_BOOK)}
    WINDOW borrower AS (PARTITION BY borrower_id)
)
"""

LOAN_TYPES_SO_FAR = f"""
SELECT row_id, borrower_id,
    {_mask_unknown_borrower("count(DISTINCT [contract_loan_type]) OVER so_far - 1", "further_types")}
FROM {LOAN_BOOK}
WINDOW so_far AS (PARTITION BY borrower_id {_ORDER})
"""

FIRST_LOAN_PER_TYPE = f"""
SELECT row_id, borrower_id, contract_loan_type, contract_id, contract_date_of_loan_agreement,
    contract_loan_amount
FROM {LOAN_BOOK}
QUALIFY row_number() OVER (PARTITION BY borrower_id, contract_loan_type {_ORDER}) = 1
"""

RECORDS_IN_AGREEMENT_ORDER = f"""
SELECT row_id, borrower_id, row_number() OVER ({_ORDER}) AS overall_no,
    if(borrower_id IS NULL, NULL, row_number() OVER (PARTITION BY borrower_id {_ORDER}) - 1)
        AS earlier_rows
FROM {TRAINING}
"""

PRIOR_LOAN_COUNT_DISTRIBUTION = f"""
SELECT contract_count, count(*) AS n_rows
FROM {with_history(TRAINING)} WHERE borrower_id IS NOT NULL GROUP BY ALL
"""

CONTRACT_TIME_FEATURES = f"""
WITH contracts AS (
    SELECT contract_id, count(*) AS n_records,
        min(contract_date_of_loan_agreement) AS agreed, max(contract_maturity_date) AS due,
        min(target_event_day) AS ended,
        max((target_event IS NOT DISTINCT FROM 'K')::INT) AS defaulted,
        {format_each("count(DISTINCT {0}) > 1", DAYS, " OR ")} AS days_disagree
    FROM {LOAN_BOOK} WHERE contract_id IS NOT NULL GROUP BY contract_id
)
SELECT contract_id, n_records, {julian_to_timestamp_sql("agreed")} AS agreed_at,
    {julian_to_timestamp_sql("due")} AS matures_at, {julian_to_timestamp_sql("ended")} AS outcome_at,
    year(agreed_at)::INT AS agreement_year, month(agreed_at)::INT AS agreement_month,
    if(due > agreed, due - agreed, NULL) AS term_days, ended - agreed AS days_to_outcome,
    term_days - days_to_outcome AS days_left_at_outcome,
    days_to_outcome / term_days AS term_share_at_outcome, defaulted, days_disagree
FROM contracts
"""
