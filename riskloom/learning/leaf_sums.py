"""Aggregate residuals and Hessians per leaf for multiple fits in a single pass over the data."""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.runtime import register_pickle_by_value
from riskloom.schema import LABEL

register_pickle_by_value(__name__)

MIN_CURVATURE = 1e-12

# Collect partial sums directly for up to this many partitions; above that, aggregate with a shuffle first.
_FEW_PARTITIONS = 32
_MAX_PARTITIONS_PER_TASK = 8

_ORIGIN = "origin"


class NextTree(NamedTuple):
    """The next tree in a stage to compute leaf values for.

    Attributes:
        leaves: The fit's column in the output of ``pack_batches``.
        earlier_values: The leaf values of the preceding trees in the stage.
    """

    leaves: str
    earlier_values: Sequence[np.ndarray]
    n_leaves: int
    is_logistic: bool
    default_weight: float


class _Block(NamedTuple):
    """One fit's rows from a batch.

    ``origin`` is the source partition ID. ``reached`` holds leaf indices with shape [tree, row].
    """

    origin: int
    labels: np.ndarray
    margins: np.ndarray
    reached: np.ndarray


def pack_batches(
    df: DataFrame,
    margin_cols: Mapping[str, str],
    with_leaves: Callable[[pa.RecordBatch], pa.RecordBatch] = lambda batch: batch,
) -> DataFrame:
    """Pack each Arrow batch into one row, with a binary column of labels, margins and leaves per fit.

    This avoids per-value conversion when Spark supplies the input to later passes. ``margin_cols`` maps
    each fit's leaf index column to its margin column, which is null for rows excluded from the fit.
    If ``df`` lacks the leaf index columns, ``with_leaves`` adds them to each batch.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in map(with_leaves, batches):
            yield pa.record_batch(
                {name: [_pack(batch, margin_cols[name], name)] for name in margin_cols}
            )

    tagged_df = df.withColumn(_ORIGIN, F.spark_partition_id())
    return tagged_df.mapInArrow(
        pack_partition, ", ".join(f"{name} binary" for name in margin_cols)
    )


def coalesce_blocks(blocks_df: DataFrame, n_partitions: int) -> DataFrame:
    """Coalesce partitions, since task startup can cost more than summing one partition's blocks."""
    n_cores = blocks_df.sparkSession.sparkContext.defaultParallelism
    return blocks_df.coalesce(
        n_cores * math.ceil(n_partitions / (n_cores * _MAX_PARTITIONS_PER_TASK))
    )


def leaf_sums(
    blocks_df: DataFrame, trees: Sequence[NextTree], n_partitions: int
) -> list[np.ndarray]:
    """Return each tree's residual and Hessian sums, one row per leaf, after applying all earlier trees.

    Partial sums are added in source partition order, so the results are bitwise reproducible
    regardless of how partitions are assigned to tasks.
    """

    def sum_partitions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpacked = (
            list(map(_unpack, row)) for batch in batches for row in zip(*batch.columns)
        )
        for partition_id, partition_rows in groupby(
            unpacked, key=lambda fit_blocks: fit_blocks[0].origin
        ):
            sums = np.zeros((2, sum(tree.n_leaves for tree in trees)))
            for fit_blocks in partition_rows:
                sums += np.hstack(
                    [_sum_block(block, tree) for block, tree in zip(fit_blocks, trees)]
                )
            keys = {
                _ORIGIN: np.full(sums.shape[1], partition_id, np.int32),
                "leaf": np.arange(sums.shape[1]),
            }
            yield pa.record_batch(keys | {"error": sums[0], "curvature": sums[1]})

    df = blocks_df.select(*(tree.leaves for tree in trees))
    partial_df = df.mapInArrow(
        sum_partitions, f"{_ORIGIN} int, leaf long, error double, curvature double"
    )
    if n_partitions > _FEW_PARTITIONS:
        sorted_df = partial_df.repartition("leaf").sortWithinPartitions(_ORIGIN)
        sums = sorted_df.groupBy("leaf").sum("error", "curvature").toArrow()
    else:
        sums = partial_df.toArrow().sort_by(_ORIGIN).drop_columns(_ORIGIN)
    leaves, *stats = (values.to_numpy() for values in sums.columns)
    sums_by_leaf = np.column_stack([np.bincount(leaves, values) for values in stats])
    return np.split(sums_by_leaf, np.cumsum([tree.n_leaves for tree in trees])[:-1])


def _pack(batch: pa.RecordBatch, margin_col: str, leaves_col: str) -> bytes:
    margins = batch[margin_col].to_numpy(zero_copy_only=False)
    fit_mask = ~np.isnan(margins)
    leaf_indices = (
        batch[leaves_col].flatten().to_numpy().reshape(len(batch), -1)[fit_mask].T
    )
    leaf_matrix = np.ascontiguousarray(
        leaf_indices, np.min_scalar_type(leaf_indices.max(initial=0))
    )
    header = np.array(
        [batch[_ORIGIN][0].as_py(), *leaf_matrix.shape, leaf_matrix.itemsize], np.int64
    )
    labels_and_margins = np.array(
        [batch[LABEL].to_numpy()[fit_mask], margins[fit_mask]], np.float64
    )
    return b"".join(
        part.tobytes() for part in (header, labels_and_margins, leaf_matrix)
    )


def _unpack(block: pa.BinaryScalar) -> _Block:
    """Deserialize a block into zero-copy views of its buffer."""
    buffer = block.as_buffer()
    header = np.frombuffer(buffer, np.int64, 4)
    partition_id, n_trees, n_rows, width = header.tolist()
    labels_and_margins = np.frombuffer(buffer, np.float64, 2 * n_rows, header.nbytes)
    leaves = np.frombuffer(
        buffer, f"u{width}", n_trees * n_rows, header.nbytes + labels_and_margins.nbytes
    )
    return _Block(
        partition_id,
        *labels_and_margins.reshape(2, n_rows),
        leaves.reshape(n_trees, n_rows),
    )


def _sum_block(block: _Block, tree: NextTree) -> list[np.ndarray]:
    labels = block.labels
    preds = block.margins.copy()
    leaf_matrix = block.reached
    for leaf_values, leaves in zip(tree.earlier_values, leaf_matrix):
        preds += leaf_values.take(leaves)
    # Labels may be fractional, so the class weight applies only to the row's default fraction.
    weights = hessians = labels * tree.default_weight + (1 - labels)
    if tree.is_logistic:
        preds = np.exp(-np.logaddexp(0, -preds))
        hessians = weights * np.maximum(preds * (1 - preds), MIN_CURVATURE)
    residuals, leaves = (
        labels * tree.default_weight - weights * preds,
        leaf_matrix[len(tree.earlier_values)],
    )
    return [
        np.bincount(leaves, values, tree.n_leaves) for values in (residuals, hessians)
    ]
