"""Standard feature sets for the loan book."""

from dataclasses import replace

from riskloom.learning.datasets import FeatureSet
from riskloom.operators.encoding import FeatureRoles
from riskloom.operators.history import (
    TOTAL_CONTRACT_COUNT,
    CROSS,
    HISTORY_NUMBERS,
    with_exposure,
    with_history,
)
from riskloom.schema import (
    AMOUNTS,
    CATEGORIES,
    INTERMEDIARY,
    LARGE_CATEGORIES,
    LOAN_AMOUNT,
    LOAN_TYPE,
    MATURITY_DAY,
    MEASURES,
    NUMBER_COLUMNS,
    OUTCOME_DAY,
    REFINANCED,
    SMALL_CATEGORIES,
    without,
)

_BASE_ROLES = FeatureRoles(
    one_hot=SMALL_CATEGORIES, ordinal=LARGE_CATEGORIES, log=AMOUNTS
)
_CROSSED_ROLES = replace(
    _BASE_ROLES, one_hot=(*without(SMALL_CATEGORIES, INTERMEDIARY, REFINANCED), CROSS)
)

BASIC = FeatureSet("basic", _BASE_ROLES)
HISTORY = FeatureSet(
    "history", replace(_CROSSED_ROLES, numeric=HISTORY_NUMBERS), with_history
)
EXPOSURE = FeatureSet(
    "exposure", replace(_CROSSED_ROLES, numeric=MEASURES), with_exposure
)

# History features, using the refinancing type instead of its feature cross with the intermediary.
UNCROSSED_HISTORY = FeatureSet(
    "uncrossed_history",
    replace(HISTORY.roles, one_hot=without(SMALL_CATEGORIES, INTERMEDIARY)),
    with_history,
)

# History features, with categorical columns kept as nominal features.
CATEGORICAL = FeatureSet(
    "categorical",
    FeatureRoles(
        categorical=without(CATEGORIES, INTERMEDIARY),
        log=AMOUNTS,
        numeric=HISTORY_NUMBERS,
    ),
    with_history,
)

# Raw loan columns: all categorical columns as nominal features, plus eight numeric columns.
UNTRANSFORMED = FeatureSet(
    "untransformed",
    FeatureRoles(
        categorical=CATEGORIES,
        numeric=(
            "contract_credit_loss",
            "contract_loan_amount",
            "contract_risk_weighted_assets",
            "contract_instalment_amount_2",
            "contract_interest_period",
            "contract_interest_rate",
            "contract_loan_to_value_ratio",
            "borrower_birth_year",
        ),
    ),
)

FEATURE_SETS = {
    feature_set.name: feature_set
    for feature_set in (
        BASIC,
        HISTORY,
        EXPOSURE,
        UNCROSSED_HISTORY,
        CATEGORICAL,
        UNTRANSFORMED,
    )
}

# Example of custom feature roles: debt burden columns and their per-borrower totals.
_BURDEN_COLUMNS = (
    LOAN_AMOUNT,
    "contract_instalment_amount",
    "contract_dept_service_to_income",
)
BURDEN_ROLES = FeatureRoles(
    one_hot=("borrower_type_of_customer",),
    ordinal=(LOAN_TYPE,),
    categorical=("contract_bank_id",),
    log=_BURDEN_COLUMNS,
    numeric=(TOTAL_CONTRACT_COUNT, *(f"sum_{name}" for name in _BURDEN_COLUMNS)),
)

# Inputs to the soft-label model. The agreement date is kept as a Julian day number.
SOFT_LABEL_ROLES = FeatureRoles(
    one_hot=("contract_bank_id", LOAN_TYPE, "borrower_type_of_customer"),
    numeric=without(
        NUMBER_COLUMNS,
        MATURITY_DAY,
        OUTCOME_DAY,
        "contract_dept_service_to_income",
        "contract_type_of_interest_repayment",
        "borrower_type_of_settlement",
    ),
)
