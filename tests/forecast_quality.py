"""Evaluate a forecast against the actual outcomes of the borrowers in the scoring template."""

from pyspark.sql import DataFrame

from tests.support import assert_same_rows, run_sql

_LISTED_BORROWERS_SQL = """
    SELECT borrower_id, count(*) AS n_records, bool_or(target_event = 'K') IS TRUE AS defaulted
    FROM loan_records WHERE borrower_id IN (SELECT borrower_id FROM scoring_template) GROUP BY ALL
"""

_CONCORDANCE_SQL = f"""
    WITH judged AS (FROM forecast JOIN ({_LISTED_BORROWERS_SQL}) USING (borrower_id, n_records))
    SELECT avg((sign(bad.pred - good.pred) + 1) / 2)
    FROM judged bad JOIN judged good USING (n_records) WHERE bad.defaulted AND NOT good.defaulted
"""


def assert_ranks_defaulters(
    forecast: DataFrame, data_dir: str, min_concordance: float
) -> None:
    """Assert that all template borrowers are scored and pairs with equal record counts reach ``min_concordance``."""
    forecast = forecast.toArrow()
    columns = ["borrower_id", "n_records"]
    assert_same_rows(
        forecast.select(columns),
        run_sql(_LISTED_BORROWERS_SQL, data_dir).select(columns),
    )
    assert all(0 <= pred <= 1 for pred in forecast["pred"].to_pylist())
    assert (
        run_sql(_CONCORDANCE_SQL, data_dir, forecast=forecast)[0][0].as_py()
        >= min_concordance
    )
