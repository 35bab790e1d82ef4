"""Distributed split search for a least-squares forest, using one aggregation per level across all trees.

Tasks build gradient and Hessian histograms per node and bin from their blocks. A shuffle merges each
node's histograms, and only its best split is collected to the driver.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.values import MISSING_TEXT
from riskloom.learning.binning import Bins, Block, read_blocks
from riskloom.runtime import register_pickle_by_value
from riskloom.trees.batch import Node, to_list_array

register_pickle_by_value(__name__)

# Nodes of a wide level are aggregated in groups, each with at most this many bins in total.
_MOST_BINS_PER_GROUP = 400_000
# Histograms are shuffled in single precision, so means within this relative tolerance count as equal.
_ROUNDING_TOLERANCE = 1e-6
_ROW_DRAW, _FEATURE_DRAW = range(2)


class SplitRules(NamedTuple):
    """Forest hyperparameters. ``min_gain`` is per unit of a node's Hessian; the rest match the settings."""

    trees: int
    depth: int
    row_share: float
    column_share: float
    min_child: float
    min_gain: float
    seed: int


class _Level(NamedTuple):
    """The split nodes of one tree level. The k-th split has nodes 2k and 2k + 1 as its children.

    ``goes_right`` is indexed by [split, bin].
    """

    nodes: np.ndarray
    features: np.ndarray
    goes_right: np.ndarray


def search_splits(
    blocks: DataFrame,
    feature_levels: Mapping[str, list[str] | None],
    bins: Bins,
    rules: SplitRules,
    n_blocks: int,
    on_nodes_added: Callable[[int], None],
) -> list[Node]:
    """Fit trees, without node values, to the Hessian-weighted Newton steps from ``build_binned_blocks``.

    ``on_nodes_added`` receives each count of new nodes, so it can reject a forest before it grows too large.
    """
    on_nodes_added(rules.trees)
    trees: dict[int, list[_Level]] = {tree: [] for tree in range(rules.trees)}
    blocks.persist()
    try:
        for depth in range(rules.depth):
            if active_trees := {
                tree: levels for tree, levels in trees.items() if len(levels) == depth
            }:
                for tree, level in _grow_next_levels(
                    blocks, active_trees, bins, rules, n_blocks
                ).items():
                    trees[tree].append(level)
                    on_nodes_added(2 * len(level.nodes))
    finally:
        blocks.unpersist()
    return [
        _build_tree(tree_levels, feature_levels, bins) for tree_levels in trees.values()
    ]


def _grow_next_levels(
    blocks: DataFrame,
    trees: Mapping[int, Sequence[_Level]],
    bins: Bins,
    rules: SplitRules,
    n_blocks: int,
) -> dict[int, _Level]:
    """Compute the next level of each tree that can grow. Blocks are summed in order for determinism."""
    group_size = max(_MOST_BINS_PER_GROUP // int(bins.sizes.sum()), 1)

    def sample_bin_mask(tree: int, first_node: int) -> np.ndarray:
        """Sample candidate features for each node in a group and return their [node, bin] mask."""
        rng = np.random.default_rng(
            [rules.seed, _FEATURE_DRAW, tree, len(trees[tree]), first_node]
        )
        feature_mask = np.arange(len(bins.sizes)) < math.ceil(
            rules.column_share * len(bins.sizes)
        )
        n_nodes = min(group_size, _next_level_width(trees[tree]) - first_node)
        return rng.permuted(np.tile(feature_mask, (n_nodes, 1)), axis=1).repeat(
            bins.sizes, axis=1
        )

    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in read_blocks(batches):
            builder = _HistogramBuilder(block, bins.sizes)
            for tree, tree_levels in trees.items():
                rng = np.random.default_rng([rules.seed, _ROW_DRAW, tree, block.number])
                rows = np.flatnonzero(
                    rng.random(len(block.terms), np.float32) < rules.row_share
                )
                row_nodes = builder.nodes_reached(rows, tree_levels)
                for first_node in range(0, _next_level_width(tree_levels), group_size):
                    mask = sample_bin_mask(tree, first_node)
                    histograms = builder.by_bin(
                        rows, row_nodes - first_node, len(mask)
                    )[mask]
                    keys = {
                        "tree": [tree],
                        "first": [first_node],
                        "block": [block.number],
                    }
                    yield pa.record_batch(keys | {"sums": [histograms.tobytes()]})

    def select_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partials = (
            row
            for batch in batches
            for row in zip(batch["tree"], batch["first"], batch["sums"])
        )
        for (tree, first_node), group in groupby(
            partials, key=lambda row: (row[0].as_py(), row[1].as_py())
        ):
            mask = sample_bin_mask(tree, first_node)
            histograms = np.zeros(mask.shape, complex)
            histograms[mask] = sum(
                np.frombuffer(row[2].as_buffer(), np.complex64).astype(complex)
                for row in group
            )
            nodes, features, goes_right = _find_best_splits(histograms, bins, rules)
            if len(nodes):
                keys = {"tree": np.full(len(nodes), tree), "node": first_node + nodes}
                yield pa.record_batch(
                    keys
                    | {"feature": features, "goes_right": to_list_array(goes_right)}
                )

    n_tasks = min(len(trees), n_blocks)
    best_splits = (
        blocks.mapInArrow(
            build_histograms, "tree long, first long, block long, sums binary"
        )
        .repartitionById(
            n_tasks, F.expr(f"int((tree + first div {group_size}) % {n_tasks})")
        )
        .sortWithinPartitions("tree", "first", "block")
        .mapInArrow(
            select_splits,
            "tree long, node long, feature long, goes_right array<boolean>",
        )
        .toArrow()
        .sort_by("node")
    )
    tree_ids, nodes, features = (
        best_splits[name].to_numpy() for name in ("tree", "node", "feature")
    )
    directions = (
        best_splits["goes_right"]
        .combine_chunks()
        .flatten()
        .to_numpy(zero_copy_only=False)
    )
    columns = (nodes, features, directions.reshape(-1, bins.sizes.max()))
    return {
        tree: _Level(*(values[tree_ids == tree] for values in columns))
        for tree in set(tree_ids.tolist())
    }


def _next_level_width(tree_levels: Sequence[_Level]) -> int:
    """Return the number of nodes in the next level."""
    return 2 * len(tree_levels[-1].nodes) if tree_levels else 1


class _HistogramBuilder:
    """Routes a subset of a block's rows through a tree and aggregates them per node and bin."""

    def __init__(self, block: Block, sizes: np.ndarray):
        self._block = block
        n_features = list(map(len, block.tables))
        self._n_codes = max(table.shape[1] for table in block.tables)
        padded = [
            np.pad(table, [(0, 0), (0, self._n_codes - table.shape[1])])
            for table in block.tables
        ]
        self._bin_of_code = np.vstack(padded)
        self._starts = np.repeat(np.arange(len(padded)) * len(block.terms), n_features)
        self._in_bin = list(
            map(
                _bin_membership_matrix,
                block.tables,
                np.split(sizes, np.cumsum(n_features)),
            )
        )

    def nodes_reached(
        self, rows: np.ndarray, tree_levels: Sequence[_Level]
    ) -> np.ndarray:
        """Return each row's node index in the next level, or one past the last for rows already in a leaf."""
        row_nodes = np.zeros(len(rows), np.intp)
        for depth, (nodes, features, goes_right) in enumerate(tree_levels):
            offsets = np.zeros(_next_level_width(tree_levels[:depth]) + 1, np.intp)
            children = np.full((len(offsets), self._n_codes), 2 * len(nodes))
            goes_right_by_code = np.take_along_axis(
                goes_right, self._bin_of_code[features], axis=1
            )
            offsets[nodes] = self._starts[features]
            children[nodes] = 2 * np.arange(len(nodes))[:, None] + goes_right_by_code
            code_indices = offsets.take(row_nodes)
            code_indices += rows
            row_nodes *= self._n_codes
            row_nodes += self._block.codes.take(code_indices)
            row_nodes = children.take(row_nodes)
        return row_nodes

    def by_bin(self, rows: np.ndarray, nodes: np.ndarray, n_nodes: int) -> np.ndarray:
        """Sum the rows' terms into [node, bin] histograms of all features, for nodes in [0, ``n_nodes``)."""
        in_range = (nodes >= 0) & (nodes < n_nodes)
        rows = rows[in_range]
        nodes = nodes[in_range].astype(np.min_scalar_type(n_nodes * self._n_codes))
        # Use a view because ``add.at`` is 20x slower on the dtype copy created by unpickling.
        terms = self._block.terms.view(complex).take(rows)
        histograms = []
        for codes, table, membership in zip(
            self._block.codes, self._block.tables, self._in_bin
        ):
            code_sums = np.zeros((table.shape[1], n_nodes), complex)
            flat_indices = codes.take(rows).astype(nodes.dtype) * n_nodes + nodes
            np.add.at(code_sums.ravel(), flat_indices.astype(np.intp), terms)
            histograms.append(
                code_sums.view(float)
                if membership is None
                else membership @ code_sums.view(float)
            )
        return np.vstack(histograms, dtype=np.float32).view(np.complex64).T


def _bin_membership_matrix(table: np.ndarray, sizes: np.ndarray) -> np.ndarray | None:
    """Return a bundle's [bin, code] indicator matrix, or None for a single feature, whose codes are bins."""
    if len(table) == 1:
        return None
    return np.vstack(
        [bin_ids == np.arange(size)[:, None] for bin_ids, size in zip(table, sizes)],
        dtype=float,
    )


def _find_best_splits(histograms: np.ndarray, bins: Bins, rules: SplitRules) -> _Level:
    """Find each node's highest-gain valid split, if any. Ties go to the first candidate."""
    feature_groups = defaultdict(list)
    offsets = bins.sizes.cumsum() - bins.sizes
    for feature, (size, cuts) in enumerate(zip(*bins)):
        if size > 1:
            feature_groups[size, cuts is None].append(feature)
    gains = np.zeros((len(histograms), len(offsets)))
    last_left = np.zeros(gains.shape, np.intp)
    for (size, is_categorical), features in feature_groups.items():
        subset = histograms[:, offsets[features, None] + np.arange(size)]
        subset = _compute_split_gains(
            (
                np.take_along_axis(subset, _order_levels_by_mean(subset), axis=-1)
                if is_categorical
                else subset
            ),
            rules,
        )
        gains[:, features], last_left[:, features] = subset.max(axis=-1), subset.argmax(
            axis=-1
        )
    nodes = np.flatnonzero(gains.max(axis=1) > 0)
    features = gains[nodes].argmax(axis=1)
    ranks = np.tile(np.arange(bins.sizes.max()), (len(nodes), 1))
    for feature in np.unique(features):
        if bins.cuts[feature] is None:
            subset = features == feature
            start = offsets[feature]
            size = bins.sizes[feature]
            ranks[subset, :size] = _order_levels_by_mean(
                histograms[nodes[subset], start : start + size]
            ).argsort()
    return _Level(nodes, features, ranks > last_left[nodes, features, None])


def _order_levels_by_mean(histograms: np.ndarray) -> np.ndarray:
    """Order categorical levels by mean step, absent ones last. The best subset is a prefix of this order."""
    means = np.divide(
        histograms.real,
        histograms.imag,
        out=np.full(histograms.shape, math.inf),
        where=histograms.imag > 0,
    )
    return means.argsort(kind="stable")


def _compute_split_gains(histograms: np.ndarray, rules: SplitRules) -> np.ndarray:
    """Compute the reduction in step variance from splitting after each bin, or 0 for invalid splits."""
    left = histograms[..., :-1].cumsum(axis=-1)
    right = histograms[..., :0:-1].cumsum(axis=-1)[..., ::-1]
    with np.errstate(divide="ignore", invalid="ignore"):
        left_mean = left.real / left.imag
        right_mean = right.real / right.imag
        mean_diff = abs(left_mean - right_mean)
        gains = mean_diff**2 * left.imag * right.imag / (left.imag + right.imag) ** 2
    means_differ = mean_diff > _ROUNDING_TOLERANCE * (abs(left_mean) + abs(right_mean))
    meets_min_child = np.minimum(left.imag, right.imag) >= rules.min_child
    return np.where(
        means_differ & meets_min_child & (gains >= rules.min_gain), gains, 0.0
    )


def _build_tree(
    tree_levels: Sequence[_Level],
    feature_levels: Mapping[str, list[str] | None],
    bins: Bins,
) -> Node:
    root, feature_names = Node(), list(feature_levels)
    frontier = [root]
    for nodes, features, goes_right in tree_levels:
        splits = [frontier[node] for node in nodes.tolist()]
        for split, feature, directions in zip(
            splits, features.tolist(), goes_right.tolist()
        ):
            split.feature, split.children = feature_names[feature], (Node(), Node())
            if categories := feature_levels[split.feature]:
                split.left_levels = tuple(
                    category
                    for category, is_right in zip(categories, directions)
                    if not is_right
                )
            else:
                split.threshold = float(bins.cuts[feature][directions.index(True) - 1])
            split.missing_left = (
                split.left_levels is None or MISSING_TEXT in split.left_levels
            )
        frontier = [child for split in splits for child in split.children]
    return root
