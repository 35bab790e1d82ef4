"""Pack documents into fixed-capacity training sequences, splitting only those that exceed the capacity.

Pieces above a third of the capacity are paired by greedy matching, and smaller ones then fill the
gaps by best fit. Packing is global and independent of partitioning: it is planned on the histogram of
lengths, and each piece's position follows from its rank among pieces of the same length.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.values import array_literal
from riskloom.llm.batches import split_at_offsets, flatten, map_texts, sizes_to_offsets
from riskloom.llm.columns import DOC_ID, TEXT, unique_column_names
from riskloom.llm.packing_plan import Run, plan_runs
from riskloom.llm.ranks import with_rank
from riskloom.llm.tokens import ID_TYPE, TOKEN_IDS, ByteBpe, sanitise_texts
from riskloom.runtime import checkpoint_to_parquet

CAPACITY = 2048

_SLICES_PER_PARTITION = 4


def split_documents(
    docs: DataFrame,
    tokenizer: ByteBpe,
    capacity: int = CAPACITY,
    end_id: int = 0,
    id_col: str = DOC_ID,
    text_col: str = TEXT,
) -> DataFrame:
    """Encode each document, append ``end_id``, and split it only if it exceeds the capacity.

    Returns ``doc_id``, zero-based ``piece``, ``start`` in the document, ``length`` and ``token_ids``.
    All pieces except a document's first are full. A null or empty text yields one piece containing
    only ``end_id``. Every row is a separate document, even if its id is null or duplicated. Empty
    input returns no rows, and other columns are ignored.
    """

    def encode_and_split(doc_ids: pa.Array, texts: pa.Array) -> dict:
        data, offsets = flatten(tokenizer.encode(texts))
        offsets //= ID_TYPE.itemsize
        doc_lengths = np.diff(offsets) + 1
        n_pieces = -(-doc_lengths // capacity)
        doc_idx = np.repeat(np.arange(len(doc_lengths)), n_pieces)
        piece_idx = np.arange(len(doc_idx)) - sizes_to_offsets(n_pieces)[doc_idx]
        piece_lengths = np.where(
            piece_idx == 0, (doc_lengths[doc_idx] - 1) % capacity + 1, capacity
        )
        piece_offsets = sizes_to_offsets(piece_lengths)
        return {
            DOC_ID: doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": piece_offsets[:-1] - sizes_to_offsets(doc_lengths)[doc_idx],
            "length": piece_lengths,
            TOKEN_IDS: split_at_offsets(
                np.insert(data.view(ID_TYPE), offsets[1:], end_id), piece_offsets
            ),
        }

    schema = f"piece int, start long, length long, {TOKEN_IDS} binary"
    return map_texts(sanitise_texts(docs, id_col, text_col), encode_and_split, schema)


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add each piece's ``sequence_id`` (consecutive from 0) and its ``offset`` in that sequence.

    Requires ``doc_id``, ``piece`` and ``length``. All input columns are shuffled once and returned, so
    drop ``token_ids`` first if only the layout is needed. Existing ``sequence_id`` and ``offset``
    columns are overwritten. Pieces of equal length are assigned in hash order of their ids, and
    duplicates each get their own position. Empty input returns no rows.
    """
    pieces = checkpoint_to_parquet(pieces)
    length = F.col("length")
    counts = dict(
        pieces.groupBy(F.when(length.between(1, capacity), length)).count().collect()
    )
    if None in counts:
        raise ValueError(
            f"{counts[None]} pieces do not have a length from 1 to {capacity}"
        )
    rank_col, run_col = unique_column_names(pieces, "rank", "run")
    piece_hash = F.shiftrightunsigned(F.xxhash64(DOC_ID, "piece"), 32)
    slice_id = F.shiftright(piece_hash * _slice_count_for_length(pieces, counts), 32)
    ranked = with_rank(
        pieces, rank_col, length, slice_id, [piece_hash, F.col(DOC_ID), F.col("piece")]
    )

    plan = np.array(plan_runs(counts, capacity), np.int64).reshape(-1, len(Run._fields))
    runs = pieces.sparkSession.createDataFrame(
        pa.table(list(plan.T), names=Run._fields)
    )
    run = Run(*(F.col(run_col)[field] for field in Run._fields))
    rank_in_run = F.col(rank_col) - run.first_rank
    join_condition = (
        (length == run.length) & (rank_in_run >= 0) & (rank_in_run < run.n_pieces)
    )
    position_cols = {
        "sequence_id": run.first_sequence
        + F.call_function("div", rank_in_run, run.per_sequence),
        "offset": run.first_offset + rank_in_run % run.per_sequence * length,
    }
    runs = F.broadcast(runs.select(F.struct(*Run._fields).alias(run_col)))
    return (
        ranked.join(runs, join_condition)
        .withColumns(position_cols)
        .drop(rank_col, run_col)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its ``token_ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", DOC_ID, TOKEN_IDS)))
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    token_ids = F.aggregate(
        f"pieces.{TOKEN_IDS}", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return sequences.select(
        "sequence_id",
        token_ids.alias(TOKEN_IDS),
        F.col(f"pieces.{DOC_ID}").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def _slice_count_for_length(pieces: DataFrame, counts: dict[int, int]) -> Column:
    """Return the number of slices used to rank pieces of each length. It does not affect the layout."""
    n_partitions = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows_per_slice = max(
        sum(counts.values()) / (_SLICES_PER_PARTITION * n_partitions), 1
    )
    max_length = max(counts, default=0)
    slice_counts = [
        math.ceil(counts.get(length, 0) / rows_per_slice)
        for length in range(max_length + 1)
    ]
    return array_literal(slice_counts, "bigint")[F.col("length").cast("int")]
