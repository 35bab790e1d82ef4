"""Connected components of a graph of any size, by randomised contraction (Bögeholz et al., 2020).

Each round ranks the nodes by a new hash and merges every node into its first-ranked neighbour, itself
included. This removes at least a quarter of the nodes on average, regardless of graph topology, so
the number of rounds is logarithmic and each is smaller than the last. Neighbourhoods are only ever
aggregated, so even a node with a third of all edges does not become a hot key.
"""

import math
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.runtime import empty_dataframe, checkpoint_to_parquet

NODE, COMPONENT = "node", "component"
EDGE_SCHEMA = "a long, b long"

_BATCHES_AT_ONCE = 50


def connected_components(edges: DataFrame, links_per_task: int = 500_000) -> DataFrame:
    """Return the ``component`` of each non-isolated ``node``, identified by one of its member nodes.

    ``edges`` has non-null long columns ``a`` and ``b``. Edge order, direction and duplicates do not matter.
    Each task processes about ``links_per_task`` edges, so the task count shrinks with the graph.
    """
    mappings, edges = [], checkpoint_to_parquet(edges)
    while n_edges := edges.count():
        round_no = len(mappings)
        n_tasks = math.ceil(n_edges / links_per_task)
        edges = checkpoint_to_parquet(_sparsify_edges(edges, round_no, n_tasks))
        preferred_node = F.when(
            _rank("a", round_no) < _rank("b", round_no), F.col("a")
        ).otherwise(F.col("b"))
        candidates = edges.select(
            F.explode(F.array("a", "b")).alias(NODE), preferred_node.alias(COMPONENT)
        )
        representative = F.min_by(COMPONENT, _rank(COMPONENT, round_no)).alias(
            COMPONENT
        )
        mappings.append(
            checkpoint_to_parquet(
                candidates.groupBy(NODE).agg(representative).coalesce(n_tasks)
            )
        )
        contracted = _relabel_nodes(
            _relabel_nodes(edges, "a", mappings[-1]), "b", mappings[-1]
        )
        edges = checkpoint_to_parquet(contracted.filter(F.col("a") != F.col("b")))
    if not mappings:
        return empty_dataframe(edges.sparkSession, f"{NODE} long, {COMPONENT} long")
    components = mappings.pop()
    while mappings:
        components = checkpoint_to_parquet(
            _relabel_nodes(mappings.pop(), COMPONENT, components)
        )
    return components


def spanning_stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce each component to a star, with an edge to its smallest node from each of the others.

    Endpoints of the new edges are returned as indices into the concatenation of ``a`` and ``b``.
    """
    _, indices, endpoints = np.unique(
        np.concatenate([a, b]), return_index=True, return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(indices))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    is_leaf = roots != np.arange(len(indices))
    return indices[is_leaf], indices[roots[is_leaf]]


def _rank(node_col: str, round_no: int) -> Column:
    return F.xxhash64(F.lit(round_no), node_col)


def _sparsify_edges(edges: DataFrame, round_no: int, n_tasks: int) -> DataFrame:
    """Drop self-loops and duplicates, and reduce each task's edges to stars, which contract in one round."""

    def to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_group in batched(batches, _BATCHES_AT_ONCE):
            a, b, a_ranks, b_ranks = (
                values.to_numpy()
                for values in pa.Table.from_batches(batch_group).columns
            )
            leaves, roots = spanning_stars(a_ranks, b_ranks)
            nodes = np.concatenate([a, b])
            yield pa.record_batch({"a": nodes[leaves], "b": nodes[roots]})

    canonical_edges = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    distinct_edges = (
        canonical_edges.filter(F.col("a") != F.col("b")).distinct().coalesce(n_tasks)
    )
    return distinct_edges.select(
        "a", "b", _rank("a", round_no), _rank("b", round_no)
    ).mapInArrow(to_stars, EDGE_SCHEMA)


def _relabel_nodes(df: DataFrame, node_col: str, components: DataFrame) -> DataFrame:
    """Replace each node in ``node_col`` with its component, leaving unmatched nodes unchanged."""
    joined = df.join(
        components.select(NODE, COMPONENT).toDF(node_col, "joined"), node_col, "left"
    )
    return joined.withColumn(node_col, F.coalesce("joined", node_col)).select(
        df.columns
    )
