"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002) and Golay-code blocking keys.

Texts are split into words on spaces and control characters 0x09 to 0x0D, with A to Z lowercased. A
fingerprint bit is set if it is set in more than half of the XXH64 hashes (seed 42) of the text's word
shingles. A text shorter than the shingle size forms a single shingle. A null text or one with no words
has fingerprint 0, which is matched like any other. Long texts are not truncated.

Fingerprints within the maximum Hamming distance share an edge, and each connected component is a group.
Fingerprints are deduplicated first. Candidate pairs are then generated from shared blocking keys and
verified, so the groups are identical to those from an all-pairs comparison.
"""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from riskloom.llm.batches import map_texts
from riskloom.llm.columns import DOC_ID, TEXT, column, select_texts
from riskloom.llm.components import (
    COMPONENT,
    EDGE_SCHEMA,
    NODE,
    connected_components,
    spanning_stars,
)
from riskloom.llm.golay import MAX_DISTANCE, fuzzy_keys
from riskloom.operators.skew import lookup_join
from riskloom.runtime import checkpoint_to_parquet

FINGERPRINT = "fingerprint"
COMPONENT_ID = "component_id"

_SEED = 42
_SHINGLE_BATCH_SIZE = 2**16 - 1
_SAMPLED_PER_PART = 32


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = 3, id_col: str = DOC_ID, text_col: str = TEXT
) -> DataFrame:
    """Return ``doc_id`` and its SimHash ``fingerprint``, as a signed long, for each input row."""

    def fingerprint_texts(ids: pa.Array, texts: pa.Array) -> dict:
        digests = b"".join(
            _compute_simhash(text.as_py(), shingle_words) for text in texts
        )
        return {DOC_ID: ids, FINGERPRINT: np.frombuffer(digests, np.int64)}

    return map_texts(
        select_texts(docs, id_col, text_col), fingerprint_texts, f"{FINGERPRINT} long"
    )


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = MAX_DISTANCE,
    id_col: str = DOC_ID,
    text_col: str = TEXT,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` (the group's smallest id) for each input row.

    Duplicate rows are preserved. ``component_id`` is null only if every id in the group is null. Empty
    input returns no rows, and other columns are ignored. Texts are read once and never shuffled.
    """
    fingerprints = checkpoint_to_parquet(
        compute_fingerprints(docs, shingle_words, id_col, text_col)
    )
    components = connected_components(link_fingerprints(fingerprints, max_distance))
    labelled = lookup_join(
        fingerprints, components.withColumnRenamed(NODE, FINGERPRINT), [FINGERPRINT]
    )
    labelled = checkpoint_to_parquet(
        labelled.withColumn(COMPONENT, F.coalesce(COMPONENT, FINGERPRINT))
    )
    groups = labelled.groupBy(COMPONENT).agg(
        F.min(DOC_ID).alias(COMPONENT_ID), F.count("*").alias("size")
    )
    joined = lookup_join(
        labelled,
        checkpoint_to_parquet(groups.filter(F.col("size") > 1).drop("size")),
        [COMPONENT],
    )
    return joined.select(
        DOC_ID, FINGERPRINT, F.coalesce(COMPONENT_ID, DOC_ID).alias(COMPONENT_ID)
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = MAX_DISTANCE,
    id_col: str = DOC_ID,
    text_col: str = TEXT,
) -> DataFrame:
    """Keep only the row with the smallest id in each near-duplicate group, with all columns unchanged.

    Null ids sort last, and ties are broken by text hash. Exact duplicates are reduced to one row. Empty
    input returns no rows. If the keys to remove are small enough to broadcast, the documents are
    filtered without a shuffle. Otherwise they are shuffled, with hot keys salted. Any retained rows
    that have exact duplicates are fetched in a second pass with the same join strategy.
    """
    doc_id = column(id_col)
    text_hash = F.xxhash64(column(text_col))
    row_key = F.struct(
        doc_id.isNull().alias("is_last"),
        doc_id.alias("id"),
        text_hash.alias("text_hash"),
    )
    keyed = docs.select(
        row_key.alias(DOC_ID), column(text_col).alias(TEXT), F.struct("*").alias("row")
    )
    groups = group_near_duplicates(keyed, shingle_words, max_distance)
    key_counts = groups.groupBy(
        DOC_ID, (F.col(DOC_ID) == F.col(COMPONENT_ID)).alias("wins")
    ).count()
    duplicate_keys = checkpoint_to_parquet(
        key_counts.filter(~F.col("wins") | (F.col("count") > 1))
    )
    deduped = lookup_join(
        keyed, duplicate_keys.select(DOC_ID), [DOC_ID], "left_anti", source=groups
    )
    keys_to_restore = duplicate_keys.filter("wins").select(DOC_ID)
    if not keys_to_restore.isEmpty():
        duplicates = lookup_join(
            keyed, keys_to_restore, [DOC_ID], "left_semi", source=groups
        )
        row_num = F.row_number().over(W.partitionBy(DOC_ID).orderBy(DOC_ID))
        deduped = deduped.union(
            duplicates.withColumn("place", row_num)
            .filter(F.col("place") == 1)
            .drop("place")
        )
    return deduped.select("row.*")


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE, rows_per_part: int = 1024
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connected components as all pairs within ``max_distance``.

    A hot key shared by more than about ``rows_per_part`` fingerprints is split into parts, and each pair
    of parts is compared separately. No pair is missed, and a bucket never emits more edges than it has rows.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {MAX_DISTANCE}")
    distinct = checkpoint_to_parquet(fingerprints.select(FINGERPRINT).distinct())
    # The sample only affects how the work is partitioned, not the resulting components.
    stride = max(rows_per_part // _SAMPLED_PER_PART, 1)
    sample = distinct.filter(F.pmod(F.xxhash64(FINGERPRINT), F.lit(stride)) == 0)
    n_parts = F.ceil(F.count("*") * stride / rows_per_part).cast("int").alias("n_parts")
    hot_keys = checkpoint_to_parquet(
        _keys(sample, max_distance)
        .groupBy("key")
        .agg(n_parts)
        .filter(F.col("n_parts") > 2)
    )

    part = F.pmod(F.hash(FINGERPRINT), F.col("n_parts"))
    other_parts = F.array_remove(F.sequence(F.lit(0), F.col("n_parts") - 1), part)
    salted_keys = F.transform(
        other_parts,
        lambda other: F.xxhash64("key", F.least(part, other), F.greatest(part, other)),
    )
    # Each fingerprint expands to about 40 rows, so partitions sized for the scan would be too large.
    n_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    repartitioned = distinct.repartition(n_partitions, FINGERPRINT)
    buckets = lookup_join(_keys(repartitioned, max_distance), hot_keys, ["key"]).select(
        F.explode(F.coalesce(salted_keys, F.array("key"))).alias("bucket"), FINGERPRINT
    )

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in _iter_complete_buckets(batches):
            a, b = _find_close_pairs(*rows, max_distance)
            yield pa.record_batch({"a": a, "b": b})

    return (
        buckets.repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(verify_candidates, EDGE_SCHEMA)
    )


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def _keys(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    def generate_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy()
            keys, row_indices = fuzzy_keys(values, max_distance)
            yield pa.record_batch({"key": keys, FINGERPRINT: values[row_indices]})

    return fingerprints.mapInArrow(generate_keys, f"key long, {FINGERPRINT} long")


def _iter_complete_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield sorted rows as [bucket, fingerprint] arrays, never splitting a bucket across chunks."""
    pending = np.empty((2, 0), np.int64)
    for batch in batches:
        rows = np.hstack([pending, [values.to_numpy() for values in batch.columns]])
        complete, pending = np.hsplit(rows, [np.searchsorted(rows[0], rows[0, -1])])
        yield complete
    yield pending


def _find_close_pairs(
    buckets: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> np.ndarray:
    """Compare all pairs in each bucket by increasing row offset, and return the matches as star edges."""
    pairs, n_pairs = [np.empty((2, 0), np.int64)], 0
    rows, offset = np.arange(len(fingerprints)), 1
    bucket_ends = np.searchsorted(buckets, buckets, "right")
    while len(rows := rows[rows + offset < bucket_ends[rows]]):
        distances = np.bitwise_count(
            (fingerprints[rows] ^ fingerprints[rows + offset]).view(np.uint64)
        )
        matches = rows[distances <= max_distance]
        pairs.append(np.array([fingerprints[matches], fingerprints[matches + offset]]))
        n_pairs = n_pairs + len(matches)
        offset = offset + 1
        if n_pairs > 16 * len(fingerprints):
            pairs, n_pairs = [_to_star_edges(pairs)], 0
    return _to_star_edges(pairs)


def _to_star_edges(pairs: list[np.ndarray]) -> np.ndarray:
    endpoints = np.hstack(pairs)
    return endpoints.ravel()[np.array(spanning_stars(*endpoints))]
