"""Run streaming queries and manage their result tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from riskloom.runtime import empty_dataframe, scratch_scope, checkpoint_to_parquet
from riskloom.sources.keyed_table import KeyedTable


@dataclass(frozen=True)
class StreamingTable:
    """A streaming query's result table, stored alongside its checkpoint so the query can resume.

    ``view`` optionally transforms the stored table on read.
    """

    writer: DataStreamWriter
    path: str
    table: KeyedTable
    view: Callable[[DataFrame], DataFrame] | None = None

    def read(self) -> DataFrame:
        """Return the current result."""
        return self.view(self.table.read()) if self.view else self.table.read()

    def start(self, **trigger) -> StreamingQuery:
        """Start the stream with a trigger, such as ``processingTime="1 minute"``."""
        checkpoint_dir = f"{self.path}/progress"
        return (
            self.writer.option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process all available input, stop the query and return the result."""
        query = self.start(availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.read()


def open_result_table(
    results: DataFrame, path: str, key: Sequence[str], found_by: Sequence[str] = ()
) -> KeyedTable:
    """Open a stream's result table, creating an empty one if it does not exist."""
    table = KeyedTable(results.sparkSession, f"{path}/table", key, found_by=found_by)
    if not table.exists():
        table.store(empty_dataframe(results.sparkSession, results.schema))
    return table


def upsert_stream(
    aggregates: DataFrame,
    path: str,
    key: Sequence[str],
    keep: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingTable:
    """Upsert a streaming aggregation into a keyed table. ``keep`` optionally filters each micro-batch."""
    table = open_result_table(aggregates, path, key)

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        # Spark requires each micro-batch to be fully consumed exactly once, regardless of later processing.
        with scratch_scope(table.spark):
            table.upsert(keep(checkpoint_to_parquet(batch_df)) if keep else batch_df)

    writer = aggregates.writeStream.outputMode("update").foreachBatch(upsert_batch)
    return StreamingTable(writer, path, table)
