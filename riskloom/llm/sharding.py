"""Partition a corpus into shards of nearly equal byte size using fixed virtual slots.

A document's id always hashes to the same virtual slot. A small versioned map assigns each slot to a
shard. Rebalancing updates that map, so only documents in the moved slots change shard, and any earlier
layout can still be looked up.

A document's size is the UTF-8 byte length of its text plus one for a separator. Null text counts as
empty, and long texts are never split. Rows with equal ids, including null, share a slot; rows with equal
texts need not. If ids or whole rows may be heavily duplicated, shard by the key from ``with_record_key``.
"""

import heapq
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.values import array_literal
from riskloom.llm.columns import DOC_ID, TEXT, column, text_or_empty
from riskloom.llm.ranks import with_rank
from riskloom.operators.ordering import with_row_number
from riskloom.runtime import checkpoint_to_parquet
from riskloom.sources.versions import VersionedFolder

SHARD = "shard"
VIRTUAL_SLOT = "virtual_slot"
POSITION = "position"
RECORD_KEY = "record_key"


def record_size(text_col: str = TEXT) -> Column:
    """Return a document's size in bytes, including its separator."""
    return F.octet_length(text_or_empty(text_col)).cast("long") + 1


def with_record_key(df: DataFrame, key_cols: Sequence[str] = (DOC_ID,)) -> DataFrame:
    """Add or replace a unique ``record_key``, made of ``key_cols`` and a one-based row number.

    Rows with equal ``key_cols``, including nulls, are numbered in input order, in slices for large
    groups. All columns are shuffled once and checkpointed, so drop unneeded text columns first.
    """
    group_key = F.struct(*map(column, key_cols)).alias("shared")
    indexed = df.select(
        F.struct("*").alias("row"),
        group_key,
        F.monotonically_increasing_id().alias("at"),
    )
    numbered = with_row_number(
        checkpoint_to_parquet(indexed), "copy", ["at"], by=["shared"]
    )
    original_cols = [
        F.col("row")[name].alias(name) for name in df.drop(RECORD_KEY).columns
    ]
    return checkpoint_to_parquet(
        numbered.select(*original_cols, F.struct("shared", "copy").alias(RECORD_KEY))
    )


@dataclass(frozen=True)
class SlotMap:
    """A mapping from virtual slot to shard, with -1 for unassigned slots. Version 0 is not persisted."""

    shards: tuple[int, ...]
    n_shards: int = 0
    version: int = 0

    def slot(self, id_col: str = DOC_ID) -> Column:
        """Hash a row's id to its virtual slot."""
        return F.pmod(
            F.xxhash64(column(id_col).cast("string")), F.lit(len(self.shards))
        ).cast("int")

    def assign(self, df: DataFrame, id_col: str = DOC_ID) -> DataFrame:
        """Add or replace ``virtual_slot`` and ``shard`` without a shuffle."""
        with_slots = df.withColumn(VIRTUAL_SLOT, self.slot(id_col))
        return with_slots.withColumn(
            SHARD, array_literal(self.shards, "int")[F.col(VIRTUAL_SLOT)]
        )

    def locate(self, df: DataFrame, id_col: str = DOC_ID) -> DataFrame:
        """Apply ``assign`` and add each row's zero-based ``position`` in its shard, by slot and then id.

        Duplicate rows get consecutive positions. Rows are sorted per slot rather than per shard.
        """
        assigned = self.assign(df, id_col)
        return with_rank(
            assigned, POSITION, F.col(SHARD), F.col(VIRTUAL_SLOT), [column(id_col)]
        )

    def write(self, df: DataFrame, path: str, id_col: str = DOC_ID) -> None:
        """Write a new Parquet table partitioned by shard. No slot is split across files."""
        by_slot = self.assign(df, id_col).repartition(VIRTUAL_SLOT)
        ordered = by_slot.sortWithinPartitions(SHARD, VIRTUAL_SLOT, column(id_col))
        ordered.write.partitionBy(SHARD).parquet(path)

    def moved_since(self, previous: Self) -> list[int]:
        """Return the slots whose shard has changed since ``previous``."""
        return [
            slot
            for slot, shard in enumerate(self.shards)
            if shard != previous.shards[slot]
        ]

    def edited(
        self, slot_bytes: Sequence[int], n_shards: int, tolerance: float
    ) -> Self:
        """Return a rebalanced map, using a greedy search to limit the number of slot moves.

        Unassigned slots go to the least-loaded shard, largest first. Slots then move from larger
        shards to the least-loaded one, until all loads differ by at most ``tolerance`` times the mean
        or no move would reduce the imbalance between two shards.
        """
        shard_slots = [set() for _ in range(n_shards)]
        unassigned = []
        for slot, shard in enumerate(self.shards):
            (shard_slots[shard].add if 0 <= shard < n_shards else unassigned.append)(
                slot
            )
        _assign_slots(unassigned, shard_slots, slot_bytes)
        _rebalance_shards(shard_slots, slot_bytes, tolerance)
        slot_to_shard = {
            slot: shard for shard, slots in enumerate(shard_slots) for slot in slots
        }
        return replace(
            self,
            shards=tuple(slot_to_shard[slot] for slot in sorted(slot_to_shard)),
            n_shards=n_shards,
        )


class SlotMapStore:
    """A directory that stores all versions of one corpus's slot map.

    Args:
        n_slots: The number of virtual slots for a new map; ignored if a map is already stored. It
            should be many times the largest expected number of shards.
    """

    def __init__(self, spark: SparkSession, path: str, n_slots: int = 4096):
        self._folder = VersionedFolder(spark, path)
        self._n_slots = n_slots

    def read(self, version: int | None = None) -> SlotMap:
        """Read a stored version of the map, defaulting to the current one."""
        record = self._folder.record(version)
        return SlotMap(tuple(record["shards"]), record["n_shards"], record["version"])

    def rebalance(
        self,
        df: DataFrame,
        n_shards: int,
        size: Column | None = None,
        tolerance: float = 0.01,
        id_col: str = DOC_ID,
    ) -> SlotMap:
        """Sum row sizes per slot, rebalance the map, and publish a new version if it changed.

        ``size`` defaults to ``record_size()``. With empty input, unassigned slots are spread evenly.
        """
        current = (
            self.read() if self._folder.numbers() else SlotMap((-1,) * self._n_slots)
        )
        if not 1 <= n_shards <= len(current.shards):
            raise ValueError(
                f"n_shards must be from 1 to {len(current.shards)}, the number of slots"
            )
        total_size = F.sum(record_size() if size is None else size)
        size_by_slot = dict(df.groupBy(current.slot(id_col)).agg(total_size).collect())
        slot_bytes = [
            size_by_slot.get(slot) or 0 for slot in range(len(current.shards))
        ]
        updated = current.edited(slot_bytes, n_shards, tolerance)
        if updated == current:
            return current
        moved_bytes = sum(slot_bytes[slot] for slot in updated.moved_since(current))
        version = self._folder.publish(
            n_shards=n_shards,
            moved_bytes=moved_bytes,
            shards=updated.shards,
            slot_bytes=slot_bytes,
        )
        return replace(updated, version=version)


def _loads(shard_slots: list[set[int]], slot_bytes: Sequence[int]) -> list[int]:
    return [sum(slot_bytes[slot] for slot in slots) for slots in shard_slots]


def _assign_slots(
    unassigned: list[int], shard_slots: list[set[int]], slot_bytes: Sequence[int]
) -> None:
    """Assign each unassigned slot to the least-loaded shard, largest slot first.

    Empty slots are balanced by count instead of bytes, so that future documents spread evenly too.
    """
    load_heap = sorted(
        (load, shard) for shard, load in enumerate(_loads(shard_slots, slot_bytes))
    )
    for slot in sorted(unassigned, key=lambda slot: -slot_bytes[slot]):
        if slot_bytes[slot]:
            load, shard = load_heap[0]
            heapq.heapreplace(load_heap, (load + slot_bytes[slot], shard))
            shard_slots[shard].add(slot)
        else:
            min(shard_slots, key=len).add(slot)


def _rebalance_shards(
    shard_slots: list[set[int]], slot_bytes: Sequence[int], tolerance: float
) -> None:
    """Move slots to the least-loaded shard until loads are within tolerance or no move helps.

    Each move aims to bring one of its two shards to the mean without overshooting, so few bytes move twice.
    """
    loads = _loads(shard_slots, slot_bytes)
    mean = sum(loads) / len(loads)
    while max(loads) - min(loads) > tolerance * mean:
        target, *sources = sorted(range(len(loads)), key=loads.__getitem__)
        for source in reversed(sources):
            imbalance = loads[source] - loads[target]
            if candidates := [
                slot for slot in shard_slots[source] if 0 < slot_bytes[slot] < imbalance
            ]:
                break
        else:
            return
        ideal_bytes = min(loads[source] - mean, mean - loads[target])
        *_, slot = min(
            (slot_bytes[i] > ideal_bytes, abs(slot_bytes[i] - ideal_bytes), i)
            for i in candidates
        )
        shard_slots[source].remove(slot)
        shard_slots[target].add(slot)
        loads[source] -= slot_bytes[slot]
        loads[target] += slot_bytes[slot]
