"""Streaming tables maintained from a stream of record scores.

Scores can arrive arbitrarily late and must still be counted, so there is no watermark. State is one
small row per borrower or per day, and rows are partially aggregated before the shuffle.
"""

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.scores import any_default_probability, row_log_loss
from riskloom.operators.metrics import CONFUSION_CELLS, confusion_counts
from riskloom.operators.populations import known_labels, listed_borrowers, scoring_rows
from riskloom.runtime import (
    estimated_bytes,
    fits_broadcast,
    empty_dataframe,
    scratch_scope,
    checkpoint_to_parquet,
)
from riskloom.schema import BORROWER, LABEL, PRED, ROW_ID
from riskloom.sources.keyed_table import KeyedTable
from riskloom.streaming.runner import StreamingTable, open_result_table, upsert_stream

_DAY, _LAST_BATCH = "score_day", "last_batch"
_DAILY_COUNTS = ("n_scores", *CONFUSION_CELLS)


def streaming_borrower_risk(
    scores: DataFrame, template: DataFrame, path: str
) -> StreamingTable:
    """Maintain the probability of any default, mean score and latest score time per borrower in ``template``.

    If the borrower list is small enough to broadcast, it filters the stream first, so no state is kept for
    other borrowers. Otherwise the filter runs after the aggregation, on at most one row per borrower.
    Changing the list requires a new ``path``.
    """
    borrowers = listed_borrowers(template)
    if fits_broadcast(borrowers):
        return upsert_stream(
            _aggregate_risk(scores.join(F.broadcast(borrowers), BORROWER, "left_semi")),
            path,
            [BORROWER],
        )
    return upsert_stream(
        _aggregate_risk(scores),
        path,
        [BORROWER],
        keep=lambda updates: scoring_rows(updates, template),
    )


def streaming_daily_quality(
    scores: DataFrame, records: DataFrame, path: str
) -> StreamingTable:
    """Maintain the score count per scoring day, plus confusion counts and log loss for settled loans.

    Each micro-batch looks up labels for its own records only and adds its aggregates to the daily totals.
    Each day stores the last batch ID applied to it, which makes replays idempotent.
    """
    spark = records.sparkSession
    labels = _get_or_build_label_table(records, path)
    counts_ddl = ", ".join(f"{name} bigint" for name in _DAILY_COUNTS)
    empty_df = empty_dataframe(
        spark, f"{_DAY} date, {counts_ddl}, loss double, {_LAST_BATCH} bigint"
    )
    table = open_result_table(empty_df, path, [_DAY])

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            batch = checkpoint_to_parquet(
                batch.select(ROW_ID, PRED, F.col("scored_at").cast("date").alias(_DAY))
            )
            loss = F.sum(row_log_loss(F.col(LABEL), F.col(PRED))).alias("loss")
            batch_totals = (
                batch.join(labels.find(batch.select(ROW_ID)), ROW_ID, "left")
                .groupBy(_DAY)
                .agg(F.count("*").alias("n_scores"), *confusion_counts(), loss)
            )
            is_new = F.bool_or(F.col(_LAST_BATCH).isNull()) & ~F.max(
                _LAST_BATCH
            ).eqNullSafe(batch_id)
            totals = (
                table.read()
                .unionByName(batch_totals, allowMissingColumns=True)
                .groupBy(_DAY)
                .agg(
                    *(F.sum(name).alias(name) for name in (*_DAILY_COUNTS, "loss")),
                    is_new.alias("is_new"),
                )
            )
            updates = totals.filter("is_new").drop("is_new")
            table.upsert(
                updates.withColumn(_LAST_BATCH, F.lit(batch_id).cast("bigint"))
            )

    def with_log_loss(daily_totals: DataFrame) -> DataFrame:
        n_labeled = F.expr(" + ".join(CONFUSION_CELLS))
        return daily_totals.select(
            _DAY, *_DAILY_COUNTS, F.try_divide("loss", n_labeled).alias("log_loss")
        )

    return StreamingTable(
        scores.writeStream.foreachBatch(merge_batch), path, table, with_log_loss
    )


def _aggregate_risk(scores: DataFrame) -> DataFrame:
    return (
        scores.filter(F.col(PRED).isNotNull() & F.col(BORROWER).isNotNull())
        .groupBy(BORROWER)
        .agg(
            F.count("*").alias("n_scores"),
            any_default_probability(F.col(PRED)).alias("any_default"),
            F.avg(PRED).alias("mean_score"),
            F.max("scored_at").alias("last_scored_at"),
        )
    )


def _get_or_build_label_table(records: DataFrame, path: str) -> KeyedTable:
    """Return the label table keyed by row ID. It is persisted once and rebuilt only if the input files change."""
    fingerprint = hashlib.sha256(
        repr((sorted(records.inputFiles()), estimated_bytes(records))).encode()
    )
    labels_path = f"{path}/labels-{fingerprint.hexdigest()[:16]}"
    labels = KeyedTable(records.sparkSession, labels_path, [ROW_ID], found_by=[ROW_ID])
    if not labels.exists():
        labels.store(known_labels(records))
    return labels
