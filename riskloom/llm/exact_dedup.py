"""Exact document deduplication, ignoring whitespace.

A Misra-Gries summary finds candidate heavy-hitter digests. An exact pass verifies them and selects a
canonical document for each. This small set is broadcast, so frequent duplicates are resolved without a
shuffle. Only the other rows are shuffled, and none of their groups exceeds ``1 / counters`` of the rows.

Texts are duplicates if their SHA-256 digests match after removing spaces and control characters 09 to 0D.
The canonical document has the most code points, with ties broken by smallest id, nulls last. Null text
is treated as empty, so all blank texts form one group. Long texts are not truncated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from riskloom.llm.columns import (
    DOC_ID,
    TEXT,
    column,
    text_or_empty,
    unique_column_names,
)
from riskloom.runtime import checkpoint_to_parquet

# Maximum number of counters supported by Spark's Misra-Gries summary.
MAX_COUNTERS = 10_000

# Rare characters come first: a text that lacks the character passes through without being copied.
_WHITE_SPACE = "\t\x0b\x0c\r\n "
_MAX_SUMMARIES = 2_000


def mark_duplicates(
    docs: DataFrame,
    counters: int = MAX_COUNTERS,
    id_col: str = DOC_ID,
    text_col: str = TEXT,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each input row.

    Identical rows each count towards ``group_size``, and all rows with the canonical id are ``kept``.
    Empty input returns no rows, and other columns are ignored. Texts are read once and never shuffled.
    """
    digests = _hash_documents(docs, id_col, text_col)
    heavy_hitters = F.broadcast(find_heavy_hitters(digests, counters))
    window = W.partitionBy("digest").orderBy(
        _dedup_sort_key(F.col("n_chars"), F.col(DOC_ID))
    )
    unbounded_window = window.rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    infrequent_docs = digests.join(heavy_hitters, "digest", "left_anti").withColumns(
        {
            "keep_id": F.first(DOC_ID).over(unbounded_window),
            "group_size": F.count("*").over(unbounded_window),
        }
    )
    return infrequent_docs.unionByName(digests.join(heavy_hitters, "digest")).select(
        DOC_ID,
        "keep_id",
        "group_size",
        F.col(DOC_ID).eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_duplicates(
    docs: DataFrame,
    counters: int = MAX_COUNTERS,
    id_col: str = DOC_ID,
    text_col: str = TEXT,
) -> DataFrame:
    """Keep one canonical row per duplicate group, even among identical rows, with all columns unchanged.

    Duplicates of frequent texts are removed before the shuffle. Empty input returns no rows.
    """
    digest_col, hot_digest_col, keep_id_col, rank_col = unique_column_names(
        docs, "digest", "frequent", "keep_id", "place"
    )
    text = text_or_empty(text_col)
    doc_id = column(id_col)
    heavy_hitters = find_heavy_hitters(
        _hash_documents(docs, id_col, text_col), counters
    )
    heavy_hitters = F.broadcast(
        heavy_hitters.select("digest", "keep_id").toDF(hot_digest_col, keep_id_col)
    )
    is_duplicate = (F.col(digest_col) == F.col(hot_digest_col)) & ~doc_id.eqNullSafe(
        F.col(keep_id_col)
    )
    # An anti-join would be pushed below the projection and hash every text again.
    joined = docs.withColumn(digest_col, _hash_text(text)).join(
        heavy_hitters, is_duplicate, "left"
    )
    window = W.partitionBy(digest_col).orderBy(
        _dedup_sort_key(F.length(text), doc_id), text
    )
    ranked = joined.filter(F.col(hot_digest_col).isNull()).withColumn(
        rank_col, F.row_number().over(window)
    )
    return ranked.filter(F.col(rank_col) == 1).drop(
        digest_col, hot_digest_col, keep_id_col, rank_col
    )


def find_heavy_hitters(digests: DataFrame, counters: int) -> DataFrame:
    """Return ``keep_id`` and ``group_size`` for each duplicated ``digest`` in over ``1 / counters`` of rows.

    The result has fewer than ``counters`` rows, regardless of the corpus.
    """
    if not 1 <= counters <= MAX_COUNTERS:
        raise ValueError(f"counters must be from 1 to {MAX_COUNTERS}")
    keyed = digests.withColumn("key", F.xxhash64("digest"))
    # A single task merges the summaries, so their number must not grow with the table size.
    summary = (
        keyed.select("key").coalesce(_MAX_SUMMARIES).freqItems(["key"], 1 / counters)
    )
    candidates = summary.select(F.explode("key_freqItems").alias("key"))
    canonical_id = F.min_by(DOC_ID, _dedup_sort_key(F.col("n_chars"), F.col(DOC_ID)))
    heavy_hitters = (
        keyed.join(F.broadcast(candidates), "key", "left_semi")
        .groupBy("digest")
        .agg(canonical_id.alias("keep_id"), F.count("*").alias("group_size"))
        .filter(F.col("group_size") > max(digests.count() / counters, 1))
    )
    return checkpoint_to_parquet(heavy_hitters)


def _hash_documents(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    text = text_or_empty(text_col)
    digests = docs.select(column(id_col), F.length(text), _hash_text(text))
    return checkpoint_to_parquet(digests.toDF(DOC_ID, "n_chars", "digest"))


def _hash_text(text: Column) -> Column:
    for character in _WHITE_SPACE:
        text = F.replace(text, F.lit(character))
    return F.unhex(F.sha2(text, 256))


def _dedup_sort_key(n_chars: Column, doc_id: Column) -> Column:
    return F.struct(-n_chars, doc_id.isNull(), doc_id)
