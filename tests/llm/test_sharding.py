"""Shards are balanced by byte size, and rebalancing limits data movement."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.llm.sharding import SlotMap, SlotMapStore, record_size, with_record_key
from tests.llm.corpora import EDGE_CASE_ROWS, documents
from tests.support import assert_same_rows


@pytest.fixture
def store(spark, tmp_path):
    return SlotMapStore(spark, f"{tmp_path}/map", n_slots=512)


@pytest.fixture(scope="module")
def docs(spark):
    """Documents where a third share one text and a few are about 50 times the typical length."""
    rng = random.Random(0)
    sizes = [
        40 if n % 3 == 0 else rng.choice([rng.randint(0, 100)] * 99 + [2500])
        for n in range(3000)
    ]
    return documents(spark, [(n, "é" * size) for n, size in enumerate(sizes)])


def compute_shard_bytes(slot_map: SlotMap, docs) -> np.ndarray:
    totals = dict(
        slot_map.assign(docs).groupBy("shard").agg(F.sum(record_size())).collect()
    )
    return np.array([totals[shard] for shard in range(slot_map.n_shards)])


def test_shards_have_balanced_sizes_and_contiguous_positions(store, docs):
    slot_map = store.rebalance(docs, 8)
    shard_bytes = compute_shard_bytes(slot_map, docs)
    assert shard_bytes.sum() == sum(
        len(row.text.encode()) + 1 for row in docs.collect()
    )
    assert np.ptp(shard_bytes) <= 0.01 * shard_bytes.mean()
    for _, shard in slot_map.locate(docs).toPandas().groupby("shard"):
        assert list(shard.sort_values(["virtual_slot", "doc_id"]).position) == list(
            range(len(shard))
        )


def test_adding_shard_limits_data_movement_and_retains_old_versions(store, docs):
    before = store.rebalance(docs, 8)
    assert store.rebalance(docs.repartition(5), 8) == before
    after = store.rebalance(docs, 9)
    assert (before.version, after.version, store.read(1), store.read()) == (
        1,
        2,
        before,
        after,
    )
    shard_bytes = compute_shard_bytes(after, docs)
    moved_bytes = (
        docs.where(after.slot().isin(after.moved_since(before)))
        .agg(F.sum(record_size()))
        .first()[0]
    )
    assert (
        np.ptp(shard_bytes) <= 0.01 * shard_bytes.mean()
        and moved_bytes <= 1.3 * shard_bytes.mean()
    )


def test_removing_shard_reassigns_only_its_slots():
    slot_bytes = np.random.default_rng(0).integers(900, 1100, 4096).tolist()
    before = SlotMap((-1,) * 4096).edited(slot_bytes, 8, tolerance=0.01)
    after = before.edited(slot_bytes, 7, tolerance=0.01)
    assert after.moved_since(before) == [
        slot for slot, shard in enumerate(before.shards) if shard == 7
    ]


def test_written_shards_contain_assigned_rows(spark, store, docs, tmp_path):
    slot_map = store.rebalance(docs, 3)
    slot_map.write(docs, f"{tmp_path}/shards")
    written_df = spark.read.parquet(f"{tmp_path}/shards")
    assert_same_rows(written_df, slot_map.assign(docs))
    slot_files_df = written_df.select("virtual_slot", F.input_file_name()).distinct()
    assert (
        slot_files_df.count() == slot_files_df.select("virtual_slot").distinct().count()
    )


def test_handles_edge_case_rows(store, awkward):
    sharded_df = store.rebalance(awkward, 4).locate(awkward)
    assert_same_rows(
        sharded_df.select("doc_id", "text", "_group"),
        [(*row, "_group") for row in EDGE_CASE_ROWS],
    )
    rows = sharded_df.toPandas()
    assert (rows.groupby("doc_id", dropna=False).shard.nunique() == 1).all()
    assert all(
        sorted(positions) == list(range(len(positions)))
        for _, positions in rows.groupby("shard").position
    )


def test_record_keys_balance_duplicate_rows_across_shards(spark, store, either_size):
    rows = [
        ((None, None), (7, "the same"), (n, f"text {n}"))[n % 3] for n in range(3000)
    ]
    keyed_df = with_record_key(documents(spark, rows))
    sharded_df = store.rebalance(keyed_df, 8, id_col="record_key").locate(
        keyed_df, "record_key"
    )
    assert_same_rows(sharded_df.select("doc_id", "text"), rows)
    shard_bytes = np.array(
        sharded_df.groupBy("shard").agg(F.sum(record_size())).collect()
    )[:, 1]
    assert len(shard_bytes) == 8 and np.ptp(shard_bytes) <= 0.01 * shard_bytes.mean()


def test_record_keys_are_unique_for_edge_case_rows(awkward):
    keyed_df = with_record_key(awkward)
    assert keyed_df.select("record_key").distinct().count() == len(EDGE_CASE_ROWS)
    assert_same_rows(keyed_df.drop("record_key"), awkward.drop("record_key"))
    assert with_record_key(awkward.limit(0)).isEmpty()


def test_distributes_slots_evenly_for_empty_input(store, awkward):
    slot_map = store.rebalance(awkward.limit(0), 8)
    assert (
        list(np.bincount(slot_map.shards)) == [64] * 8
        and slot_map.locate(awkward.limit(0)).isEmpty()
    )
    with pytest.raises(ValueError, match="from 1 to 512"):
        store.rebalance(awkward, 513)
