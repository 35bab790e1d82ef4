"""Exact top-k inner product search using vector-approximation files (Weber, Schek and Blott, 1998).

Each dimension is quantised into equal-frequency cells, and each vector is approximated by a one-byte
cell ID per dimension. Scanning the cell IDs gives a lower and an upper bound for every score. Exact
vectors are then read in descending order of upper bound until the top k are final. Distance here is
the negated score, so the highest upper bound on a score is the smallest lower bound on a distance.

Cell IDs and queries are hash-partitioned into blocks of bounded size, and each task scans one index
block against one query batch. The scan produces a shortlist per query, and only the shortlisted
vectors are fetched. If the bounds prune too few rows, as with duplicate vectors, the query falls back
to a block-by-block scan of the vectors. Neither side is collected to the driver, so both can be
arbitrarily large.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from riskloom.llm.batches import split_at_offsets, flatten
from riskloom.llm.columns import column
from riskloom.operators.sketches import MAX_SKETCHES
from riskloom.operators.skew import lookup_join
from riskloom.runtime import checkpoint_to_parquet

VEC_ID = "vec_id"
VECTOR = "vector"
QUERY_ID = "query_id"

_BOUNDS_SCHEMA = {
    QUERY_ID: "long",
    "address": "long",
    "at_least": "double",
    "at_most": "double",
}
_RESULT_SCHEMA = {QUERY_ID: "long", VEC_ID: "long", "score": "long", "n_read": "long"}
_BOUNDS_BATCH_SIZE = 2**21
# Bounds are computed in floating point, so widen them by far more than the worst-case rounding error.
_ROUNDING_TOLERANCE = 1e-9


def quantise_vectors(
    df: DataFrame,
    scale: int = 1024,
    id_col: str = VEC_ID,
    vector_col: str = "embedding",
) -> DataFrame:
    """Return ``vec_id`` and ``vector``, quantising each component to ``floor(scale * x)`` for exact scoring.

    Rows with a null ID, a null vector, or a null or non-finite component are dropped. Other columns are
    ignored. Raises an error if a vector's norm is so large that its scores could overflow 64 bits.
    """
    values = column(vector_col).cast("array<double>")
    is_finite = F.forall(
        values, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    squared_norm_bound = F.aggregate(
        values, F.lit(0.0), lambda acc, x: acc + F.pow(F.abs(scale * x) + 1, 2)
    )
    overflow_error = F.raise_error(
        "A vector is too long for exact 64-bit scores; lower the scale"
    )
    scaled = F.transform(values, lambda x: F.floor(scale * x))
    # Spark may evaluate this before the filter below, so it must not fail on rows the filter drops.
    quantised = F.when(
        is_finite & (squared_norm_bound >= 2.0**62), overflow_error
    ).when(is_finite, scaled)
    valid_df = df.filter(column(id_col).isNotNull() & is_finite)
    return valid_df.select(
        column(id_col).cast("long").alias(VEC_ID), quantised.alias(VECTOR)
    )


@dataclass(frozen=True)
class ApproximationFile:
    """A vector-approximation file (VA-file) index.

    Attributes:
        rows: Materialised DataFrame of ``vec_id``, ``vector``, ``cells`` and a unique row ID, ``address``.
        edges: Cell edges, with one row per dimension.
    """

    rows: DataFrame
    edges: np.ndarray

    @classmethod
    def build(cls, vectors_df: DataFrame, bits: int = 8) -> Self:
        """Index the output of ``quantise_vectors``, with ``2 ** bits`` cells per dimension.

        Shorter vectors are treated as zero-padded.
        """
        if not 1 <= bits <= 8:
            raise ValueError("bits must be from 1 to 8")
        edges = _cell_edges(vectors_df, 2**bits)

        @F.arrow_udf("binary")
        def assign_cells(batch: pa.Array) -> pa.Array:
            values = _to_matrix(batch, len(edges))
            cells = np.empty(values.shape, np.uint8)
            for dim, dim_edges in enumerate(edges):
                cells[:, dim] = np.searchsorted(dim_edges[1:-1], values[:, dim])
            return split_at_offsets(
                cells.ravel(), np.arange(len(cells) + 1) * len(edges)
            ).cast(pa.binary())

        index_cols = {
            "cells": assign_cells(VECTOR),
            "address": F.monotonically_increasing_id(),
        }
        return cls(checkpoint_to_parquet(vectors_df.withColumns(index_cols)), edges)

    def search(
        self,
        queries_df: DataFrame,
        k: int = 10,
        skip_own: bool = True,
        block_values: int = 2**22,
        spare: int = 50,
    ) -> DataFrame:
        """Return up to ``k`` top matches per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

        Ties are broken by ascending ID. Duplicate index rows are separate candidates, while queries are
        deduplicated by ID, keeping the lexicographically smallest vector. The result is empty if either
        side is empty. ``n_read`` is the number of exact vectors the query read from its shortlist or,
        in a fallback scan, from the block containing the match.

        Args:
            queries_df: Query vectors from ``quantise_vectors``.
            skip_own: Whether to exclude index rows with the same ID as the query.
            block_values: Approximate maximum number of components per index block or query batch.
            spare: Shortlist capacity beyond ``k``. Queries with more candidates fall back to scanning
                all blocks, so this does not affect which matches are returned.
        """
        if k < 1 or spare < 0:
            raise ValueError("k must be at least 1, and spare at least 0")
        queries_df = checkpoint_to_parquet(
            queries_df.groupBy(F.col(VEC_ID).alias(QUERY_ID)).agg(
                F.min(VECTOR).alias(VECTOR)
            )
        )
        search = _Search(
            self.edges, k, skip_own, k + spare, max(block_values // len(self.edges), 1)
        )
        candidates_df = checkpoint_to_parquet(
            search.shortlists(self.rows.drop(VECTOR), queries_df)
        )
        shortlists_df = candidates_df.filter("is_complete").select(
            QUERY_ID, "address", "at_most"
        )
        fetched_df = lookup_join(
            shortlists_df, self.rows.drop("cells"), ["address"], "inner"
        )
        matches_df = search.read_shortlists(fetched_df, queries_df)
        truncated_df = candidates_df.filter(~F.col("is_complete"))
        if not truncated_df.isEmpty():
            fallback_queries_df = checkpoint_to_parquet(
                queries_df.join(truncated_df, QUERY_ID, "left_semi")
            )
            matches_df = matches_df.union(
                search.read_blocks(self.rows, fallback_queries_df)
            )
        rank = F.row_number().over(
            W.partitionBy(QUERY_ID).orderBy(F.desc("score"), VEC_ID)
        )
        ranked_df = matches_df.select(
            QUERY_ID, rank.alias("rank"), VEC_ID, "score", "n_read"
        )
        return ranked_df.filter(F.col("rank") <= k)


class _Candidates(NamedTuple):
    """A query with its candidates' row indices in a block and score upper bounds, highest bound first."""

    query_id: int
    query: np.ndarray
    places: np.ndarray
    at_most: np.ndarray


@dataclass(frozen=True)
class _Search:
    """Parameters and stages of one search. Holds no DataFrames, so it can be serialised to executors."""

    edges: np.ndarray
    k: int
    skip_own: bool
    most_listed: int
    block_rows: int

    def shortlists(self, cells_df: DataFrame, queries_df: DataFrame) -> DataFrame:
        """Shortlist each query's top candidates by score bounds. ``is_complete`` is false on overflow.

        One row beyond the shortlist capacity is retained to detect overflow. If the k-th highest lower
        bound prunes that row, it also prunes every row that was not retained.
        """

        def scan_bounds(block: pa.Table, batch: pa.Table) -> Iterator[tuple]:
            addresses = block["address"].to_numpy()
            top = slice(self.most_listed + 1)
            for candidates, lower in self._candidates(block, batch):
                yield candidates.query_id, addresses[candidates.places[top]], lower[
                    top
                ], candidates.at_most[top]

        query_window = W.partitionBy(QUERY_ID)
        rank = F.row_number().over(query_window.orderBy(F.desc("at_most"), "address"))
        full_window = query_window.orderBy(F.desc("at_least")).rowsBetween(
            W.unboundedPreceding, W.unboundedFollowing
        )
        return (
            _apply_cogrouped(
                *self._tiles(cells_df, queries_df), scan_bounds, _BOUNDS_SCHEMA
            )
            .withColumn("place", rank)
            .filter(F.col("place") <= self.most_listed + 1)
            .withColumn("assured", F.nth_value("at_least", self.k).over(full_window))
            .filter(F.col("assured").isNull() | (F.col("at_most") >= F.col("assured")))
            .withColumn(
                "is_complete", F.count("*").over(query_window) <= self.most_listed
            )
            .select(QUERY_ID, "address", "at_most", "is_complete")
        )

    def read_shortlists(
        self, fetched_df: DataFrame, queries_df: DataFrame
    ) -> DataFrame:
        """Return each query's top-k matches among its shortlisted vectors."""

        def score_shortlists(shortlists: pa.Table, batch: pa.Table) -> Iterator[tuple]:
            shortlists = shortlists.sort_by(
                [(QUERY_ID, "ascending"), ("at_most", "descending")]
            )
            query_ids = shortlists[QUERY_ID].to_numpy()
            upper = shortlists["at_most"].to_numpy()
            ids = shortlists[VEC_ID].to_numpy()
            vectors = self._vectors(shortlists)
            for query_id, query in zip(
                batch[QUERY_ID].to_numpy(), self._vectors(batch)
            ):
                indices = np.arange(
                    *(
                        np.searchsorted(query_ids, query_id, side)
                        for side in ("left", "right")
                    )
                )
                candidates = _Candidates(query_id, query, indices, upper[indices])
                yield _refine_top_k(candidates, ids, vectors, self.k)

        n_batches = self._n_blocks(
            queries_df.count() * self.most_listed, _default_parallelism(queries_df)
        )
        sides = (
            df.withColumn("batch", _hash_bucket(QUERY_ID, n_batches))
            for df in (fetched_df, queries_df)
        )
        return _apply_cogrouped(
            *(side.groupBy("batch") for side in sides), score_shortlists, _RESULT_SCHEMA
        )

    def read_blocks(self, index_df: DataFrame, queries_df: DataFrame) -> DataFrame:
        """Return each query's top-k matches per index block, without shuffling candidates."""

        def score_block(block: pa.Table, batch: pa.Table) -> Iterator[tuple]:
            ids = block[VEC_ID].to_numpy()
            vectors = self._vectors(block)
            for candidates, _ in self._candidates(block, batch):
                yield _refine_top_k(candidates, ids, vectors, self.k)

        return _apply_cogrouped(
            *self._tiles(index_df, queries_df), score_block, _RESULT_SCHEMA
        )

    def _tiles(
        self, index_df: DataFrame, queries_df: DataFrame
    ) -> tuple[GroupedData, GroupedData]:
        """Replicate and group both sides to pair each index block with each query batch exactly once."""
        n_blocks = self._n_blocks(index_df.count(), _default_parallelism(index_df))
        n_batches = self._n_blocks(queries_df.count(), 1)
        blocks_df = index_df.withColumns(
            {
                "block": _hash_bucket("address", n_blocks),
                "batch": _explode_range(n_batches),
            }
        )
        batches_df = queries_df.withColumns(
            {
                "block": _explode_range(n_blocks),
                "batch": _hash_bucket(QUERY_ID, n_batches),
            }
        )
        return blocks_df.groupBy("block", "batch"), batches_df.groupBy("block", "batch")

    def _n_blocks(self, n_rows: int, min_blocks: int) -> int:
        return max(math.ceil(n_rows / self.block_rows), min_blocks)

    def _vectors(self, table: pa.Table) -> np.ndarray:
        return _to_matrix(table[VECTOR].combine_chunks(), len(self.edges))

    def _candidates(
        self, block: pa.Table, batch: pa.Table
    ) -> Iterator[tuple[_Candidates, np.ndarray]]:
        """Yield each query's candidates in a block and their score lower bounds, using only cell IDs."""
        edges, n_dims = self.edges, len(self.edges)
        ids = block[VEC_ID].to_numpy()
        query_ids = batch[QUERY_ID].to_numpy()
        queries = self._vectors(batch)
        cells = flatten(block["cells"].cast(pa.large_binary()).combine_chunks())[
            0
        ].reshape(-1, n_dims)
        tolerance = _ROUNDING_TOLERANCE * np.abs(edges).max()
        centres = ((edges[:, 1:] + edges[:, :-1]) / 2)[np.arange(n_dims), cells]
        radii = (np.diff(edges) / 2 + tolerance)[np.arange(n_dims), cells]
        chunk_size = max(_BOUNDS_BATCH_SIZE // len(ids), 1)
        kth = min(self.k, len(ids))
        for start in range(0, len(queries), chunk_size):
            chunk_ids = query_ids[start : start + chunk_size]
            chunk = queries[start : start + chunk_size]
            estimate = chunk.astype(float) @ centres.T
            max_error = np.abs(chunk).astype(float) @ radii.T
            if self.skip_own:
                estimate[chunk_ids[:, None] == ids] = -np.inf
            for query_id, query, lower, upper in zip(
                chunk_ids, chunk, estimate - max_error, estimate + max_error
            ):
                threshold = max(np.partition(lower, -kth)[-kth], np.finfo(float).min)
                unpruned = np.flatnonzero(upper >= threshold)
                indices = unpruned[np.argsort(-upper[unpruned], kind="stable")]
                yield _Candidates(query_id, query, indices, upper[indices]), lower[
                    indices
                ]


def _apply_cogrouped(
    left: GroupedData,
    right: GroupedData,
    func: Callable[[pa.Table, pa.Table], Iterator[tuple]],
    column_types: dict[str, str],
) -> DataFrame:
    """Apply ``func`` to cogroups with rows on both sides. It yields column tuples; scalars are repeated."""

    def process_cogroup(left_table: pa.Table, right_table: pa.Table) -> pa.Table:
        parts = [[np.empty(0, dtype) for dtype in column_types.values()]]
        if left_table.num_rows and right_table.num_rows:
            parts += (
                list(map(np.copy, np.broadcast_arrays(*part)))
                for part in func(left_table, right_table)
            )
        return pa.table(
            [np.concatenate(values) for values in zip(*parts)], list(column_types)
        )

    schema = ", ".join(f"{name} {dtype}" for name, dtype in column_types.items())
    return left.cogroup(right).applyInArrow(process_cogroup, schema)


def _default_parallelism(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism


def _hash_bucket(key: str, n_buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(n_buckets)).cast("int")


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))


def _cell_edges(vectors_df: DataFrame, n_cells: int) -> np.ndarray:
    """Compute quantile edges per dimension. Only the outer edges must be exact; they also enclose zero."""
    probabilities = F.expr(
        f"array({', '.join(f'{cell / n_cells}D' for cell in range(1, n_cells))})"
    )
    components_df = vectors_df.coalesce(MAX_SKETCHES).select(F.posexplode(VECTOR))
    stats_df = components_df.groupBy("pos").agg(
        F.min("col"),
        F.percentile_approx("col", probabilities, 2 * n_cells),
        F.max("col"),
    )
    edges = [
        [min(low, 0), *quantiles, max(high, 0)]
        for _, low, quantiles, high in sorted(stats_df.collect())
    ]
    return np.array(edges or [[0] * (n_cells + 1)], np.int64)


def _to_matrix(vectors: pa.Array, n_dims: int) -> np.ndarray:
    """Zero-pad or truncate vectors to ``n_dims`` columns. Extra components would only multiply zeros."""
    lengths = vectors.value_lengths().to_numpy()
    mask = np.arange(lengths.max(initial=n_dims)) < lengths[:, None]
    matrix = np.zeros(mask.shape, np.int64)
    matrix[mask] = vectors.flatten().to_numpy()
    return matrix[:, :n_dims]


def _refine_top_k(
    candidates: _Candidates, ids: np.ndarray, vectors: np.ndarray, k: int
) -> tuple:
    """Score candidates in order until the k-th highest score exceeds every remaining upper bound.

    Returns the query ID, the top-k IDs, their scores, and the number of vectors read.
    """
    scores = vectors[candidates.places[:k]] @ candidates.query
    while (
        len(scores) < len(candidates.places)
        and candidates.at_most[len(scores)] >= np.partition(scores, -k)[-k]
    ):
        next_indices = candidates.places[
            len(scores) : len(scores) + len(scores) // 4 + 1
        ]
        scores = np.append(scores, vectors[next_indices] @ candidates.query)
    scored_ids = ids[candidates.places[: len(scores)]]
    top_k = np.lexsort((scored_ids, -scores))[:k]
    return candidates.query_id, scored_ids[top_k], scores[top_k], len(scores)
