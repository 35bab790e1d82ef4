"""Column names, table schemas and sentinel values for the loan book."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

ROW_ID = "row_id"
CONTRACT = "contract_id"
BORROWER = "borrower_id"
OUTCOME = "target_event"
LABEL = "label"
PRED = "pred"

AGREEMENT_DAY = "contract_date_of_loan_agreement"
MATURITY_DAY = "contract_maturity_date"
OUTCOME_DAY = "target_event_day"
LOAN_TYPE = "contract_loan_type"
LOAN_AMOUNT = "contract_loan_amount"
INTERMEDIARY = "contract_credit_intermediary"
REFINANCED = "contract_refinanced"

# Sentinel ID for an unknown borrower, and the three loan outcome codes.
UNKNOWN_BORROWER = "xNullx"
DEFAULTED = "K"
PREPAID = "E"
ACTIVE = "-"

# Loan columns grouped by type, in loan book order.
SMALL_CATEGORIES = (
    INTERMEDIARY,
    "contract_currency",
    "contract_frequency_type",
    "contract_loan_contract_type",
    LOAN_TYPE,
    "contract_mortgage_type",
    REFINANCED,
    "contract_type_of_interest_repayment",
    "borrower_type_of_customer",
    "borrower_type_of_settlement",
)
LARGE_CATEGORIES = (
    "contract_bank_id",
    "borrower_citizenship",
    "borrower_country",
    "borrower_county",
)
AMOUNTS = (
    "contract_credit_loss",
    "contract_income",
    LOAN_AMOUNT,
    "contract_market_value",
    "contract_mortgage_lending_value",
)
MEASURES = (
    "contract_risk_weighted_assets",
    "contract_dept_service_to_income",
    "contract_instalment_amount",
    "contract_instalment_amount_2",
    "contract_interest_period",
    "contract_interest_rate",
    "contract_lgd",
    "contract_loan_to_value_ratio",
    "borrower_birth_year",
)
DAYS = (AGREEMENT_DAY, MATURITY_DAY, OUTCOME_DAY)

CATEGORIES = SMALL_CATEGORIES + LARGE_CATEGORIES
LOAN_COLUMNS = (CONTRACT, BORROWER, *CATEGORIES, *AMOUNTS, *MEASURES, *DAYS, OUTCOME)
TEXT_COLUMNS = (
    CONTRACT,
    BORROWER,
    "contract_frequency_type",
    LOAN_TYPE,
    "borrower_type_of_customer",
    "contract_bank_id",
    OUTCOME,
)
NUMBER_COLUMNS = tuple(name for name in LOAN_COLUMNS if name not in TEXT_COLUMNS)
LOAN_COLUMN_TYPES = {
    name: "string" if name in TEXT_COLUMNS else "double" for name in LOAN_COLUMNS
}

_LOAN_FIELDS = ", ".join(f"{name} {dtype}" for name, dtype in LOAN_COLUMN_TYPES.items())

TABLE_SCHEMAS = {
    "loan_records": f"row_id bigint, {_LOAN_FIELDS}",
    "loan_updates": f"update_id bigint, updated_at timestamp_ntz, row_id bigint, {_LOAN_FIELDS}",
    "loan_file_lines": "file_name string, line_no bigint, line_text string",
    "scoring_template": "borrower_id string, pred double",
    "record_scores": "row_id bigint, borrower_id string, pred double, scored_at timestamp_ntz",
    "prediction_files": "file_name string, borrower_id string, pred double",
    "tree_nodes": (
        "model_name string, tree_no bigint, node_no bigint, node_kind string, feature string, "
        "threshold double, left_levels array<string>, missing_left boolean, left_no bigint, "
        "right_no bigint, leaf_value double, gain double, cover double"
    ),
}


def without(names: Iterable[str], *excluded: str) -> tuple[str, ...]:
    """Return the ``names`` that are not in ``excluded``, preserving order."""
    return tuple(name for name in names if name not in excluded)


def require_columns(
    df: DataFrame, required: Iterable[str], table_name: str = "input"
) -> None:
    """Raise a ``ValueError`` listing any required columns that are missing from ``df``."""
    present = {name.lower() for name in df.columns}
    missing = sorted({name for name in required if name.lower() not in present})
    if missing:
        raise ValueError(f"The {table_name} lacks the columns: {', '.join(missing)}")
