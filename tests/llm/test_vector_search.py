"""Tests that vector search matches brute-force search while reading few exact vectors."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.llm.vector_search import ApproximationFile, quantise_vectors
from tests.support import assert_same_rows, make_dataframe

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_top_k(rows, queries, k: int, skip_own: bool = True) -> list[tuple]:
    def score(a, b) -> int:
        return sum(math.floor(1024 * x) * math.floor(1024 * y) for x, y in zip(a, b))

    results = []
    for query_id, query in queries:
        scored = sorted(
            (-score(query, vector), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id or not skip_own
        )
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(scored[:k], start=1)
        ]
    return results


def make_integer_vectors(spark, rows):
    conflicting_columns = {
        name: F.lit(name)
        for name in ("vector", "cells", "file", "batch", "score", "rank", "pos")
    }
    return quantise_vectors(
        make_dataframe(spark, EMBEDDING_SCHEMA, rows).withColumns(conflicting_columns)
    )


@pytest.mark.parametrize("bits, block_values", [(8, 2**22), (3, 200), (1, 2**22)])
def test_search_is_exact_with_ties_and_duplicate_vectors(spark, bits, block_values):
    embeddings = np.random.default_rng(0).normal(size=(450, 8)).round(1)
    embeddings[::3] = embeddings[0]
    rows = list(enumerate(embeddings.tolist()))
    index = ApproximationFile.build(make_integer_vectors(spark, rows), bits)
    result_df = index.search(
        make_integer_vectors(spark, rows[::10]), k=7, block_values=block_values
    )
    assert_same_rows(result_df.drop("n_read"), brute_force_top_k(rows, rows[::10], k=7))


def test_search_reads_few_exact_vectors(spark):
    rows = list(enumerate(np.random.default_rng(1).normal(size=(8000, 16)).tolist()))
    index = ApproximationFile.build(make_integer_vectors(spark, rows))
    result_df = index.search(make_integer_vectors(spark, rows[:4]), k=5, skip_own=False)
    assert_same_rows(
        result_df.drop("n_read"), brute_force_top_k(rows, rows[:4], k=5, skip_own=False)
    )
    assert 5 <= result_df.agg(F.avg("n_read")).first()[0] < 25


@pytest.mark.parametrize("spare", [0, 3])
def test_search_is_exact_when_candidate_list_overflows(spark, as_if_large, spare):
    embeddings = np.random.default_rng(2).normal(size=(300, 6))
    embeddings[7] *= 20
    rows = [*enumerate(embeddings.tolist()), *[(11, embeddings[11].tolist())] * 150]
    index = ApproximationFile.build(make_integer_vectors(spark, rows), bits=6)
    result_df = index.search(
        make_integer_vectors(spark, rows[:60]), k=4, block_values=600, spare=spare
    )
    assert_same_rows(result_df.drop("n_read"), brute_force_top_k(rows, rows[:60], k=4))


def test_vectors_pruned_by_cell_bounds_are_not_read(spark):
    rows = list(enumerate(np.random.default_rng(3).normal(size=(2000, 8)).tolist()))
    neighbour_ids = [
        vec_id for _, _, vec_id, _ in brute_force_top_k(rows, rows[:3], k=200)
    ]
    index = ApproximationFile.build(make_integer_vectors(spark, rows))
    masked_df = index.rows.withColumn(
        "vector", F.when(F.col("vec_id").isin(neighbour_ids), F.col("vector"))
    )
    result_df = ApproximationFile(masked_df, index.edges).search(
        make_integer_vectors(spark, rows[:3]), k=3
    )
    assert_same_rows(result_df.drop("n_read"), brute_force_top_k(rows, rows[:3], k=3))


def test_search_handles_invalid_ragged_and_empty_inputs(spark, tmp_path):
    valid = [
        (1, [1.0, 2.0]),
        (2, [0.5]),
        (2, [0.5]),
        (3, []),
        (4, [-1.0, 0.0, 3.0]),
        (5, [1e6, -1e-9]),
    ]
    invalid = [
        (6, None),
        (7, [1.0, None]),
        (8, [math.nan]),
        (9, [-math.inf, 1.0]),
        (None, [1.0]),
    ]
    make_dataframe(spark, EMBEDDING_SCHEMA, valid + invalid).write.parquet(
        f"{tmp_path}/embeddings"
    )
    vectors_df = quantise_vectors(spark.read.parquet(f"{tmp_path}/embeddings"))
    index = ApproximationFile.build(vectors_df)
    assert_same_rows(
        index.search(vectors_df).drop("n_read"),
        brute_force_top_k(valid, dict(valid).items(), k=10),
    )
    higher_dim_queries = [(0, [1.0, 1.0, 1.0, 9.0])]
    result_df = index.search(make_integer_vectors(spark, higher_dim_queries), k=2)
    assert_same_rows(
        result_df.drop("n_read"), brute_force_top_k(valid, higher_dim_queries, k=2)
    )
    assert index.search(vectors_df.limit(0)).isEmpty()
    assert ApproximationFile.build(vectors_df.limit(0)).search(vectors_df).isEmpty()


def test_rejects_vectors_whose_scores_could_overflow(spark):
    with pytest.raises(Exception, match="too long for exact 64-bit scores"):
        make_integer_vectors(spark, [(1, [1e7, 1e7])]).collect()
