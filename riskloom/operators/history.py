"""Window and aggregate features computed per borrower and per contract."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.days import julian_to_timestamp, missing_last_sort_key
from riskloom.functions.values import cross_categories, flag, number
from riskloom.operators.ordering import RUNNING_DISTINCT_COUNT, IS_FIRST, GroupWindows
from riskloom.operators.populations import is_default, with_label
from riskloom.operators.skew import lookup_join
from riskloom.runtime import run_concurrently
from riskloom.schema import (
    AGREEMENT_DAY,
    AMOUNTS,
    BORROWER,
    CONTRACT,
    DAYS,
    INTERMEDIARY,
    LOAN_AMOUNT,
    LOAN_TYPE,
    MATURITY_DAY,
    OUTCOME_DAY,
    REFINANCED,
    ROW_ID,
    UNKNOWN_BORROWER,
    require_columns,
)

CROSS = "credit_intermediary_and_refinanced"
CO_BORROWERS = "num_borrowers"
PRIOR_LOAN_COUNT = "contract_count"
CUMULATIVE_CREDIT = "contract_cumulative_credit_amount"
PRIOR_LOAN_TYPE_COUNT = "contract_loan_type_unique_count"
FURTHER_TYPES = "further_types"
TOTAL_CONTRACT_COUNT = "num_contracts"
_APART = "_apart"

# Maps each running total column to its source amount column.
RUNNING_AMOUNTS = {
    CUMULATIVE_CREDIT: LOAN_AMOUNT,
    "contract_instalment_amount_sum": "contract_instalment_amount",
    "contract_instalment_amount_sum_2": "contract_instalment_amount_2",
}
BORROWER_HISTORY = (
    PRIOR_LOAN_COUNT,
    CUMULATIVE_CREDIT,
    PRIOR_LOAN_TYPE_COUNT,
    "contract_instalment_amount_sum",
    "contract_instalment_amount_sum_2",
)
HISTORY_NUMBERS = (CO_BORROWERS, *BORROWER_HISTORY)
HISTORY_COLUMNS = (CO_BORROWERS, CROSS, *BORROWER_HISTORY)
HISTORY_INPUTS = (
    ROW_ID,
    CONTRACT,
    BORROWER,
    AGREEMENT_DAY,
    LOAN_TYPE,
    INTERMEDIARY,
    REFINANCED,
    *RUNNING_AMOUNTS.values(),
)

BASE_SUM_COLUMNS = (
    "contract_risk_weighted_assets",
    "contract_instalment_amount",
    "contract_instalment_amount_2",
    "contract_lgd",
)
SUM_COLUMNS = (*BASE_SUM_COLUMNS, *AMOUNTS)
_EXPOSURE_BASE_COLUMNS = (
    TOTAL_CONTRACT_COUNT,
    CO_BORROWERS,
    CROSS,
    PRIOR_LOAN_COUNT,
    CUMULATIVE_CREDIT,
    PRIOR_LOAN_TYPE_COUNT,
)
EXPOSURE_COLUMNS = (*_EXPOSURE_BASE_COLUMNS, *(f"sum_{name}" for name in SUM_COLUMNS))


def agreement_order() -> list[Column]:
    """Return the sort keys for loan history: agreement day (missing last), then row id."""
    return [missing_last_sort_key(AGREEMENT_DAY), F.col(ROW_ID)]


def is_known_borrower() -> Column:
    """Return whether the borrower id is neither null nor the unknown-borrower sentinel."""
    return F.col(BORROWER).isNotNull() & (F.col(BORROWER) != UNKNOWN_BORROWER)


def mask_unknown_borrower(value: Column) -> Column:
    """Return ``value`` for known borrowers, 0 for the unknown borrower and null for null ids."""
    return F.when(is_known_borrower(), value).when(F.col(BORROWER).isNotNull(), 0)


def with_timestamps_and_label(records: DataFrame) -> DataFrame:
    """Convert the three Julian day columns to timestamps and add the default label."""
    return with_label(records).withColumns(
        {day: julian_to_timestamp(day) for day in DAYS}
    )


def with_crossed_category(records: DataFrame) -> DataFrame:
    """Add the feature cross of intermediary and refinancing type."""
    return records.withColumn(
        CROSS, cross_categories(records, [INTERMEDIARY, REFINANCED])
    )


def with_history(records: DataFrame, only: DataFrame | None = None) -> DataFrame:
    """Add ``HISTORY_COLUMNS``: the borrower count per contract and cumulative borrower features.

    Requires one shuffle by contract and one by borrower. If ``only``, a table of distinct ids, is
    given, other borrowers are filtered out between the shuffles, so their records still count
    towards their contracts.
    """
    require_columns(records, HISTORY_INPUTS, "loan book")
    features_df = _with_window_features(
        _salt_unknown_borrowers(records), [BORROWER, _APART], RUNNING_AMOUNTS, {}, only
    )
    return features_df.select(*records.columns, *HISTORY_COLUMNS)


def with_exposure(
    records: DataFrame, totalled: Sequence[str] = SUM_COLUMNS
) -> DataFrame:
    """Add ``EXPOSURE_COLUMNS``: all-time borrower totals and a subset of the history features.

    The totals include later loans, so they are not point-in-time features. All records of the
    unknown borrower are aggregated as one group.
    """
    require_columns(records, [*HISTORY_INPUTS, *totalled], "loan book")
    totals = {TOTAL_CONTRACT_COUNT: flag(F.col(CONTRACT).isNotNull())}
    totals |= {f"sum_{name}": number(name) for name in totalled}
    features_df = _with_window_features(
        records, [BORROWER], {CUMULATIVE_CREDIT: LOAN_AMOUNT}, totals
    )
    return features_df.select(
        *records.columns, *_EXPOSURE_BASE_COLUMNS, *(f"sum_{name}" for name in totalled)
    )


def with_additional_loan_type_count(records: DataFrame) -> DataFrame:
    """Add ``further_types``: the borrower's running count of distinct loan types, minus one.

    The count is also populated on rows that repeat a loan type.
    """
    df = _salt_unknown_borrowers(records)
    df = GroupWindows(
        df, [BORROWER, _APART], agreement_order(), distinct=LOAN_TYPE
    ).attach(df)
    additional_type_count = mask_unknown_borrower(F.col(RUNNING_DISTINCT_COUNT) - 1)
    return df.select(*records.columns, additional_type_count.alias(FURTHER_TYPES))


def _salt_unknown_borrowers(records: DataFrame) -> DataFrame:
    """Salt null and unknown borrowers by row id, since they have no history to sort."""
    return records.withColumn(_APART, F.when(~is_known_borrower(), F.col(ROW_ID)))


def _with_window_features(
    records: DataFrame,
    borrower_keys: list[str],
    amounts: Mapping[str, str],
    totals: Mapping[str, Column],
    only: DataFrame | None = None,
) -> DataFrame:
    """Add contract and borrower window features, partitioning borrowers by ``borrower_keys``.

    Running totals of ``amounts`` are null on rows where the amount is missing. The prior loan type
    count is null on rows that repeat a type.
    """
    has_id = F.col(BORROWER).isNotNull()
    running = {PRIOR_LOAN_COUNT: F.lit(1)} | {
        name: number(amount) for name, amount in amounts.items()
    }
    contract_windows, borrower_windows = run_concurrently(
        records.sparkSession,
        lambda: GroupWindows(
            records, [CONTRACT], [ROW_ID], totals={CO_BORROWERS: flag(has_id)}
        ),
        lambda: GroupWindows(
            records, borrower_keys, agreement_order(), running, totals, LOAN_TYPE
        ),
    )
    cumulative_exprs = {
        PRIOR_LOAN_COUNT: F.col(PRIOR_LOAN_COUNT) - 1,
        PRIOR_LOAN_TYPE_COUNT: F.when(
            F.col(IS_FIRST), F.col(RUNNING_DISTINCT_COUNT) - 1
        ),
    }
    cumulative_exprs |= {
        name: F.when(running[name].isNotNull(), F.col(name)) for name in amounts
    }
    features = {
        name: mask_unknown_borrower(expr) for name, expr in cumulative_exprs.items()
    }
    features |= {name: F.when(has_id, F.col(name)) for name in totals}
    features[CO_BORROWERS] = F.when(F.col(CONTRACT).isNotNull(), F.col(CO_BORROWERS))
    df = contract_windows.attach(records)
    if only is not None:
        df = lookup_join(df, only, [BORROWER], "left_semi", source=records)
    return with_crossed_category(borrower_windows.attach(df).withColumns(features))


def borrower_totals(records: DataFrame, totalled: Sequence[str]) -> DataFrame:
    """Return the contract count and a ``sum_`` of each ``totalled`` column per borrower id."""
    sums = [
        F.coalesce(F.sum(number(name)), F.lit(0.0)).alias(f"sum_{name}")
        for name in totalled
    ]
    return (
        records.filter(F.col(BORROWER).isNotNull())
        .groupBy(BORROWER)
        .agg(F.count(CONTRACT).alias(TOTAL_CONTRACT_COUNT), *sums)
    )


def contract_timelines(records: DataFrame) -> DataFrame:
    """Return each contract's agreement, maturity and outcome dates and the days between them.

    If a contract's records conflict, the earliest agreement, latest maturity and earliest outcome
    are used, and ``days_disagree`` is set. A maturity on or before the agreement is treated as a
    placeholder, so the term and all columns derived from it are null.
    """
    agreement_day, maturity_day, outcome_day = (F.col(day) for day in DAYS)
    date_conflicts = [F.min(number(day)) < F.max(number(day)) for day in DAYS]
    contracts_df = (
        records.filter(F.col(CONTRACT).isNotNull())
        .groupBy(CONTRACT)
        .agg(
            F.count("*").alias("n_records"),
            F.max(flag(is_default())).alias("defaulted"),
            F.greatest(*date_conflicts, F.lit(False)).alias("days_disagree"),
            F.min(number(AGREEMENT_DAY)).alias(AGREEMENT_DAY),
            F.max(number(MATURITY_DAY)).alias(MATURITY_DAY),
            F.min(number(OUTCOME_DAY)).alias(OUTCOME_DAY),
        )
    )
    agreed_at = julian_to_timestamp(AGREEMENT_DAY)
    term_days = F.when(maturity_day > agreement_day, maturity_day - agreement_day)
    days_to_outcome = outcome_day - agreement_day
    return contracts_df.select(
        CONTRACT,
        "n_records",
        agreed_at.alias("agreed_at"),
        julian_to_timestamp(MATURITY_DAY).alias("matures_at"),
        julian_to_timestamp(OUTCOME_DAY).alias("outcome_at"),
        F.year(agreed_at).alias("agreement_year"),
        F.month(agreed_at).alias("agreement_month"),
        term_days.alias("term_days"),
        days_to_outcome.alias("days_to_outcome"),
        (term_days - days_to_outcome).alias("days_left_at_outcome"),
        (days_to_outcome / term_days).alias("term_share_at_outcome"),
        "defaulted",
        "days_disagree",
    )
