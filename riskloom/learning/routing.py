"""Route examples through the trees of a boosting stage for all fits in a single pass."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.learning.examples import VECTOR, Examples
from riskloom.learning.leaf_sums import pack_batches
from riskloom.runtime import register_pickle_by_value
from riskloom.schema import LABEL
from riskloom.trees.batch import FeatureBatch, to_list_array
from riskloom.trees.flat import FlatTrees

register_pickle_by_value(__name__)


class StageTrees(NamedTuple):
    """One fit's trees in a boosting stage.

    Attributes:
        margin: The fit's margin column in the examples, null for rows excluded from the fit.
        leaves: The fit's column in the output of ``pack_batches``.
        values: The leaf values computed so far, one array per tree.
    """

    margin: str
    leaves: str
    splits: FlatTrees
    values: Sequence[np.ndarray]


def compute_packed_leaves(
    examples: Examples, stages: Sequence[StageTrees]
) -> DataFrame:
    """Compute each row's leaf indices and pack them with ``pack_batches`` in the same task."""
    levels = examples.levels

    def with_leaves(batch: pa.RecordBatch) -> pa.RecordBatch:
        features = _features(batch[VECTOR], levels)
        for stage in stages:
            leaf_indices = np.array(list(stage.splits.leaves(features)), np.int32)
            batch = batch.append_column(stage.leaves, to_list_array(leaf_indices.T))
        return batch

    df = examples.rows.withColumn(VECTOR, stored_vectors())
    return pack_batches(
        df, {stage.leaves: stage.margin for stage in stages}, with_leaves
    )


def with_updated_margins(examples: Examples, stages: Sequence[StageTrees]) -> DataFrame:
    """Return labels, vectors and each given fit's margin after adding its stage's tree outputs in order."""
    levels = examples.levels

    def update_margins(*columns: pa.Array) -> pa.Array:
        features = _features(columns[0], levels)
        updated_margins = []
        for stage, previous_margins in zip(stages, columns[1:]):
            tree_outputs = map(np.take, stage.values, stage.splits.leaves(features))
            updated_margins.append(
                sum(tree_outputs, previous_margins.to_numpy(zero_copy_only=False))
            )
        return to_list_array(np.column_stack(updated_margins))

    margin_cols = [stage.margin for stage in stages]
    margins = F.arrow_udf(update_margins, "array<double>")(
        stored_vectors(), *margin_cols
    )
    margin_exprs = (
        f"nanvl(margins[{index}], NULL) AS {name}"
        for index, name in enumerate(margin_cols)
    )
    return examples.rows.withColumn("margins", margins).selectExpr(
        LABEL, VECTOR, *margin_exprs
    )


def stored_vectors() -> Column:
    """Unwrap the vector UDT for Python workers. Dense vectors have a null ``size`` and empty ``indices``.

    Null ``indices`` would be slow, as the Arrow writer rescans the whole run of null lists after each row.
    """
    vectors = F.unwrap_udt(VECTOR)
    return vectors.withField(
        "indices", F.coalesce(vectors["indices"], F.array().cast("array<int>"))
    )


def feature_matrix(vectors: pa.StructArray, n_features: int) -> np.ndarray:
    """Convert vectors from their storage format to a dense [feature, row] matrix.

    Sparse vectors, the usual case with one-hot features, are zero-filled.
    """
    indices = vectors.field("indices")
    values = vectors.field("values")
    is_dense = vectors.field("size").is_null().to_numpy(zero_copy_only=False)
    dense, sparse = (
        values.filter(mask).flatten().to_numpy() for mask in (is_dense, ~is_dense)
    )
    matrix = np.zeros((n_features, len(vectors)))
    matrix[:, is_dense] = dense.reshape(-1, n_features).T
    matrix[indices.flatten().to_numpy(), indices.value_parent_indices().to_numpy()] = (
        sparse
    )
    return matrix


def _features(
    vectors: pa.StructArray, levels: Mapping[str, list[str] | None]
) -> FeatureBatch:
    matrix = feature_matrix(vectors, len(levels))
    columns = [
        (
            pa.DictionaryArray.from_arrays(
                values.astype(np.int32), feature_levels, mask=values < 0
            )
            if feature_levels
            else pa.array(values)
        )
        for values, feature_levels in zip(matrix, levels.values())
    ]
    return FeatureBatch(list(levels), columns)
