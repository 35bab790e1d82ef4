"""Materialise history features and update them incrementally from late-arriving and corrected records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.incremental.versions import (
    VERSION,
    as_first_versions,
    newer_versions,
    touched_ids,
    with_changes,
)
from riskloom.operators.history import (
    BORROWER_HISTORY,
    CO_BORROWERS,
    HISTORY_COLUMNS,
    HISTORY_INPUTS,
    is_known_borrower,
    with_history,
)
from riskloom.runtime import scratch_scope, checkpoint_to_parquet
from riskloom.schema import BORROWER, CONTRACT, ROW_ID
from riskloom.sources.keyed_table import KeyedTable


class StoredHistory:
    """A table of history features for each record, stored with its input columns and version."""

    def __init__(self, path: str, records: DataFrame):
        """Open the table at ``path``, initialising it with the features of ``records`` if it does not exist."""
        self.table = KeyedTable(
            records.sparkSession,
            path,
            [ROW_ID],
            found_by=[ROW_ID],
            indexed_by=[BORROWER, CONTRACT],
        )
        if not self.table.exists():
            self.table.store(
                as_first_versions(with_history(records.select(*HISTORY_INPUTS)))
            )

    def refresh(self, updates: DataFrame) -> None:
        """Upsert changed records and any rows of the same borrower or contract whose features change.

        A reassigned record affects both its old and its new borrower or contract. The unknown
        borrower has no history, so its other rows are not recomputed.
        """
        with scratch_scope(self.table.spark):
            updates = updates.select(*HISTORY_INPUTS, *VERSION)
            changes = checkpoint_to_parquet(
                newer_versions(self.table, updates, recall=[BORROWER, CONTRACT])
            )
            if not changes.isEmpty():
                self.table.upsert(self._altered_rows(changes))

    def _altered_rows(self, changes: DataFrame) -> DataFrame:
        affected_ids = {
            BORROWER: checkpoint_to_parquet(
                touched_ids(changes, BORROWER).filter(is_known_borrower())
            ),
            CONTRACT: checkpoint_to_parquet(touched_ids(changes, CONTRACT)),
        }
        by_borrower, by_contract = (
            self.table.find(ids).select(ROW_ID, F.lit(True).alias(f"_touched_{key}"))
            for key, ids in affected_ids.items()
        )
        affected_flags = checkpoint_to_parquet(
            by_borrower.join(by_contract, ROW_ID, "full")
        )
        stored = self.table.find(affected_flags.select(ROW_ID))
        changes = changes.withColumn("_changed", F.lit(True))
        affected_records = checkpoint_to_parquet(
            with_changes(stored.join(affected_flags, ROW_ID), changes)
        )
        is_stale = {
            key: F.col("_changed") | F.col(f"_touched_{key}") for key in affected_ids
        }

        # A row may be selected by its contract only, without its borrower's other rows, or vice
        # versa. In that case, keep the stored values of features that depend on the incomplete group.
        stored_cols = {name: f"_stored_{name}" for name in HISTORY_COLUMNS}
        key_by_feature = {CO_BORROWERS: CONTRACT} | dict.fromkeys(
            BORROWER_HISTORY, BORROWER
        )
        recomputed = with_history(
            affected_records.withColumnsRenamed(stored_cols)
        ).withColumns(
            {
                name: F.when(is_stale[key], F.col(name)).otherwise(
                    F.col(stored_cols[name])
                )
                for name, key in key_by_feature.items()
            }
        )
        features_changed = F.greatest(
            *(~F.col(name).eqNullSafe(F.col(old)) for name, old in stored_cols.items())
        )
        return recomputed.filter(F.col("_changed") | features_changed).select(
            stored.columns
        )
