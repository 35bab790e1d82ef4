"""Streaming tables maintained from a stream of new and corrected loan records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.scores import predicted_class
from riskloom.incremental.borrower_summary import BorrowerSummary
from riskloom.operators.history import borrower_totals
from riskloom.runtime import scratch_scope, checkpoint_to_parquet
from riskloom.schema import BORROWER, CONTRACT, LOAN_AMOUNT, PRED, ROW_ID
from riskloom.streaming.runner import StreamingTable, open_result_table
from riskloom.trees.ensemble import MARGIN, Ensemble

EXPOSURE_AMOUNTS = (
    LOAN_AMOUNT,
    "contract_instalment_amount",
    "contract_instalment_amount_2",
    "contract_credit_loss",
)


def streaming_update_scores(
    updates: DataFrame, model: Ensemble, path: str
) -> StreamingTable:
    """Score every incoming record version and append the result exactly once.

    A row can be redelivered any number of times and after any delay, so a watermark cannot bound the
    deduplication state. Instead, each micro-batch is deduplicated and anti-joined against the target table.
    """
    is_default = predicted_class(F.col(MARGIN), threshold=0.0).alias("predicted_class")
    scores = model.score(updates).select(
        "update_id", ROW_ID, BORROWER, "updated_at", PRED, is_default
    )
    table = open_result_table(scores, path, ["update_id"], found_by=["update_id"])

    def append_new_scores(batch: DataFrame, _batch_id: int) -> None:
        with scratch_scope(table.spark):
            batch = checkpoint_to_parquet(batch.dropDuplicates(["update_id"]))
            table.upsert(
                batch.join(
                    table.find(batch.select("update_id")), "update_id", "left_anti"
                )
            )

    return StreamingTable(
        scores.writeStream.foreachBatch(append_new_scores), path, table
    )


def streaming_borrower_exposure(
    updates: DataFrame, records: DataFrame, path: str
) -> StreamingTable:
    """Maintain each borrower's contract count and exposure totals, initialized from ``records``.

    A correction retracts a record from its previous borrower, so the current version of every
    record is needed. That state is as large as the loan book and is stored in a separate table.
    """
    summary = BorrowerSummary(
        path,
        records.select(ROW_ID, BORROWER, CONTRACT, *EXPOSURE_AMOUNTS),
        lambda current_records: borrower_totals(current_records, EXPOSURE_AMOUNTS),
    )
    writer = updates.writeStream.foreachBatch(lambda batch, _: summary.refresh(batch))
    return StreamingTable(writer, path, summary.table)
