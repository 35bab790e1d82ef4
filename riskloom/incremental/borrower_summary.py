"""Materialise any per-borrower summary and update it incrementally from new and corrected records."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from riskloom.incremental.versions import (
    as_first_versions,
    newer_versions,
    touched_ids,
    with_changes,
)
from riskloom.runtime import scratch_scope, checkpoint_to_parquet
from riskloom.schema import BORROWER, ROW_ID
from riskloom.sources.keyed_table import KeyedTable


class BorrowerSummary:
    """A per-borrower summary table, stored alongside the latest versions of its source records.

    Affected borrowers are recomputed in full rather than adjusted by deltas. This avoids accumulating
    rounding error and supports non-invertible aggregates, such as a product with a zero factor.
    """

    def __init__(
        self, path: str, records: DataFrame, summarise: Callable[[DataFrame], DataFrame]
    ):
        """Open the tables at ``path``, initialising them from ``records`` if they do not exist.

        ``records`` should contain only ``row_id``, ``borrower_id`` and the columns ``summarise`` reads.
        """
        self._summarise = summarise
        spark = records.sparkSession
        self._columns = as_first_versions(records).columns
        self._records = KeyedTable(
            spark, f"{path}/records", [ROW_ID], found_by=[ROW_ID, BORROWER]
        )
        self.table = KeyedTable(spark, f"{path}/summary", [BORROWER])
        if not self._records.exists():
            self._records.store(as_first_versions(records))
        if not self.table.exists():
            self.table.store(summarise(self._records.read()))

    def refresh(self, updates: DataFrame) -> None:
        """Upsert summaries for affected borrowers and delete those with no remaining records.

        The source records are written last. Until then the same updates still count as new, so it is
        safe to retry after a failure at any point.
        """
        with scratch_scope(self.table.spark):
            changes = checkpoint_to_parquet(
                newer_versions(
                    self._records, updates.select(self._columns), recall=[BORROWER]
                )
            )
            if changes.isEmpty():
                return
            affected_ids, changes = checkpoint_to_parquet(
                touched_ids(changes, BORROWER)
            ), changes.select(self._columns)
            affected_records = with_changes(
                self._records.find(affected_ids), changes
            ).dropna(subset=BORROWER)
            recomputed = checkpoint_to_parquet(self._summarise(affected_records))
            self.table.upsert(
                recomputed, removed=affected_ids.join(recomputed, BORROWER, "left_anti")
            )
            self._records.upsert(changes)
