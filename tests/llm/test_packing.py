"""Histogram-based sequence packing matches a sequential reference implementation."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskloom.llm.packing import assemble_sequences, split_documents, pack_pieces
from riskloom.llm.packing_plan import plan_runs
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_same_rows, make_dataframe, settings_of

CHUNK_SCHEMA = "doc_id long, piece int, length long"


def pack_sequentially(lengths: list[int], capacity: int) -> list[list[int]]:
    large = sorted(
        (length for length in lengths if 3 * length > capacity), reverse=True
    )
    sequences = []
    while large:
        sequences.append([large.pop(0)])
        if fitting_lengths := [
            length for length in large if length + sequences[-1][0] <= capacity
        ]:
            large.remove(fitting_lengths[0])
            sequences[-1].append(fitting_lengths[0])
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if candidates := [
            sequence for sequence in sequences if sum(sequence) + length <= capacity
        ]:
            max(candidates, key=sum).append(length)
        else:
            sequences.append([length])
    return sequences


def get_validated_sequence_sizes(placements, capacity: int) -> list[int]:
    """Return sorted sequence sizes, asserting that sequence IDs and offsets have no gaps or overlaps."""
    sizes = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sizes[sequence_id] and offset + length <= capacity
        sizes[sequence_id] += length
    assert sorted(sizes) == list(range(len(sizes)))
    return sorted(sizes.values())


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.integers(1, 40).flatmap(
        lambda n: st.tuples(st.just(n), st.lists(st.integers(1, n), max_size=80))
    )
)
def test_plan_matches_sequential_pairing_and_best_fit(case):
    capacity, lengths = case
    placements = [
        (
            run.first_sequence + sequence,
            run.first_offset + position * run.length,
            run.length,
        )
        for run in plan_runs(Counter(lengths), capacity)
        for sequence, position in (
            divmod(i, run.per_sequence) for i in range(run.n_pieces)
        )
    ]
    assert Counter(length for _, _, length in placements) == Counter(lengths)
    assert get_validated_sequence_sizes(placements, capacity) == sorted(
        map(sum, pack_sequentially(lengths, capacity))
    )


def test_plan_stays_small_for_a_trillion_chunks():
    rng = random.Random(0)
    counts = {length: rng.randint(1, 10**9) for length in range(1, 2049)}
    runs = plan_runs(counts, 2048)
    assert len(runs) < 20_000 and sum(run.n_pieces for run in runs) == sum(
        counts.values()
    )


def test_packing_skewed_lengths_is_independent_of_partitioning(spark):
    rng = random.Random(1)
    lengths = [rng.choice([17, 17, rng.randint(1, 100)]) for _ in range(900)]
    chunks_df = make_dataframe(
        spark,
        CHUNK_SCHEMA,
        [(doc_id, 0, length) for doc_id, length in enumerate(lengths)],
    )
    packed = pack_pieces(chunks_df, 100).collect()
    placements = [(row.sequence_id, row.offset, row.length) for row in packed]
    assert get_validated_sequence_sizes(placements, 100) == sorted(
        map(sum, pack_sequentially(lengths, 100))
    )
    with settings_of(spark, {"spark.sql.shuffle.partitions": "37"}):
        assert_same_rows(pack_pieces(chunks_df.repartition(5), 100), packed)


def test_splits_only_oversized_documents_and_preserves_tokens(
    spark, tokenizer, plain_tokenizer
):
    texts = ["a" + " a" * (n_tokens - 1) for n_tokens in (30, 31, 32, 63, 64)] + [
        generate_text(1),
        generate_text(2, 5),
    ]
    packed_df = pack_pieces(
        split_documents(documents(spark, enumerate(texts)), tokenizer, 32, end_id=7), 32
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    rebuilt_ids = defaultdict(list)
    lengths = defaultdict(list)
    for chunk in packed_df.orderBy("doc_id", "piece").collect():
        sequence = sequences[chunk.sequence_id]
        assert (chunk.piece, chunk.start) == (
            len(lengths[chunk.doc_id]),
            len(rebuilt_ids[chunk.doc_id]),
        )
        assert sequence.doc_ids[sequence.offsets.index(chunk.offset)] == chunk.doc_id
        rebuilt_ids[chunk.doc_id].extend(
            np.frombuffer(sequence.token_ids, "<u4", chunk.length, 4 * chunk.offset)
        )
        lengths[chunk.doc_id].append(chunk.length)
    assert list(rebuilt_ids.values()) == [
        [*plain_tokenizer.encode(text).ids, 7] for text in texts
    ]
    assert list(lengths.values())[:5] == [[31], [32], [1, 32], [32, 32], [1, 32, 32]]


def test_packs_all_edge_case_rows(awkward, tokenizer, plain_tokenizer):
    extra_columns = {
        name: F.lit(name)
        for name in ("_rank", "_RUN", "_group", "count", "n_pieces", "offset")
    }
    packed = pack_pieces(
        split_documents(awkward, tokenizer).withColumns(extra_columns)
    ).collect()
    n_tokens = sum(
        len(plain_tokenizer.encode(text or "")) + 1 for _, text in EDGE_CASE_ROWS
    )
    assert (
        sum(
            get_validated_sequence_sizes(
                [(row.sequence_id, row.offset, row.length) for row in packed], 2048
            )
        )
        == n_tokens
    )
    assert Counter(row.doc_id for row in packed if row.piece == 0) == Counter(
        row[0] for row in EDGE_CASE_ROWS
    )
    assert [bytes(row.token_ids) for row in packed if row.doc_id in (1, 2)] == [
        bytes(4)
    ] * 2
    assert all(
        row[name] == name
        for row in packed
        for name in extra_columns
        if name != "offset"
    )
    assert pack_pieces(split_documents(awkward.limit(0), tokenizer)).isEmpty()


@pytest.mark.parametrize("length", [0, 11, None])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="1 pieces do not have a length from 1 to 10"):
        pack_pieces(
            make_dataframe(spark, CHUNK_SCHEMA, [(1, 0, 10), (2, 0, length)]),
            capacity=10,
        )
