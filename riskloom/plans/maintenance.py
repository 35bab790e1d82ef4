"""Jobs that incrementally refresh stored tables from ``loan_updates``.

The first run for an ``output_dir`` does a full load from the loan book. Later runs with the same
directory, including restarts, write only the changes from newer updates.
"""

from pyspark.sql import DataFrame, SparkSession

from riskloom.incremental.borrower_summary import BorrowerSummary
from riskloom.incremental.history import StoredHistory
from riskloom.incremental.loan_book import StoredBook
from riskloom.operators.history import HISTORY_COLUMNS
from riskloom.operators.populations import scoring_rows
from riskloom.operators.predictions import aggregate_borrower_risk
from riskloom.plans.inputs import Inputs
from riskloom.schema import BORROWER, LOAN_COLUMNS, PRED, ROW_ID
from riskloom.sources.outputs import JobOutput


def merge_loan_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert updates into the stored loan book and return the latest version of each record."""
    inputs = Inputs(spark, data_dir)
    loan_book = StoredBook(
        JobOutput(spark, output_dir).path("loan_book"), inputs.records
    )
    loan_book.merge(inputs.updates)
    return loan_book.table.read().select(ROW_ID, "update_id", "origin", *LOAN_COLUMNS)


def refresh_history_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recompute history features for updated borrowers and contracts and return the full table."""
    inputs = Inputs(spark, data_dir)
    history = StoredHistory(
        JobOutput(spark, output_dir).path("history_features"), inputs.records
    )
    history.refresh(inputs.updates)
    return history.table.read().select(ROW_ID, BORROWER, *HISTORY_COLUMNS)


def refresh_borrower_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_name: str = "basic",
) -> DataFrame:
    """Refresh predictions and return each listed borrower's initial and current prediction.

    Record scores are also stored, so only incoming records are rescored. This requires a model
    that uses only a record's own columns. Use a new ``output_dir`` if the scoring template changes.
    """
    inputs = Inputs(spark, data_dir)
    model = inputs.saved_model(model_name)
    predictions = BorrowerSummary(
        JobOutput(spark, output_dir).path(f"borrower_predictions/{model_name}"),
        model.score(scoring_rows(inputs.records, inputs.template)).select(
            ROW_ID, BORROWER, PRED
        ),
        lambda scored: scoring_rows(aggregate_borrower_risk(scored), inputs.template),
    )
    predictions.refresh(model.score(inputs.updates))
    before = predictions.table.read(version=1).toDF(BORROWER, "n_before", "pred_before")
    after = predictions.table.read().toDF(BORROWER, "n_after", "pred_after")
    return before.join(after, BORROWER, "full").fillna(0)
