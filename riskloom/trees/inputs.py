"""Derive the features that a saved model requires but the loan records do not contain."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from riskloom.functions.values import positive_log1p
from riskloom.operators.history import (
    TOTAL_CONTRACT_COUNT,
    CROSS,
    HISTORY_COLUMNS,
    HISTORY_NUMBERS,
    with_crossed_category,
    with_exposure,
    with_history,
)
from riskloom.operators.skew import lookup_join
from riskloom.schema import BORROWER, require_columns


def with_model_inputs(
    records: DataFrame, features: Iterable[str], borrower_ids: DataFrame | None = None
) -> DataFrame:
    """Add the history, exposure and ``log_<column>`` columns in ``features``; raise if any others are missing.

    Pass the full loan book, since history features need every record of a borrower and of a contract. To
    filter the result to specific borrowers, pass their distinct IDs as ``borrower_ids``.
    """
    missing = set(features) - set(records.columns)
    log_features = {
        f"log_{name}": name for name in records.columns if f"log_{name}" in missing
    }
    sum_features = {
        f"sum_{name}": name for name in records.columns if f"sum_{name}" in missing
    }
    derivable = {*log_features, *sum_features, TOTAL_CONTRACT_COUNT, *HISTORY_COLUMNS}
    require_columns(records, missing - derivable, "input of the model")
    if sum_features or TOTAL_CONTRACT_COUNT in missing:
        records = with_exposure(records, list(sum_features.values()))
    if (missing - set(records.columns)) & set(HISTORY_NUMBERS):
        records = with_history(records.drop(*HISTORY_COLUMNS), borrower_ids)
    elif borrower_ids is not None:
        records = lookup_join(records, borrower_ids, [BORROWER], "left_semi")
    if CROSS in missing - set(records.columns):
        records = with_crossed_category(records)
    return records.withColumns(
        {log_name: positive_log1p(name) for log_name, name in log_features.items()}
    )
