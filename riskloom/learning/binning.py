"""Compact feature binning for split search, using about one byte per categorical or numeric value."""

import math
import pickle
from collections.abc import Iterator, Mapping
from itertools import groupby
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.learning.examples import VECTOR
from riskloom.learning.routing import feature_matrix, stored_vectors
from riskloom.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

_MIN_SAMPLE_SIZE = 10_000
_SAMPLE_PER_BIN = 40
# Each block emits sums for every node, so make blocks as large as comfortably fits in a task's memory.
_MIN_BLOCKS = 4
_MAX_ROWS_PER_BLOCK = 500_000
_MAX_VALUES_PER_BLOCK = 64_000_000
_MAX_CODES_PER_BUNDLE = 128


class Bins(NamedTuple):
    """The bin count and cut points of each feature. Cuts are the lower bounds of all bins but the first.

    An unordered categorical feature has one bin per level, and its ``cuts`` entry is None.
    """

    sizes: np.ndarray
    cuts: list[np.ndarray | None]

    @classmethod
    def learn(
        cls,
        steps: DataFrame,
        levels: Mapping[str, list[str] | None],
        n_rows: int,
        max_bins: int,
        seed: int,
    ) -> Self:
        """Fit cut points for numeric features from the Hessian-weighted quantiles of a bounded sample."""
        fraction = min(max(_MIN_SAMPLE_SIZE, _SAMPLE_PER_BIN * max_bins) / n_rows, 1.0)
        sample = (
            steps.sample(fraction, seed)
            .select(stored_vectors().alias(VECTOR), "curvature")
            .toArrow()
        )
        matrix = feature_matrix(sample[VECTOR].combine_chunks(), len(levels))
        cuts = [
            (
                None
                if categories
                else _quantile_cuts(values, sample["curvature"].to_numpy(), max_bins)
            )
            for values, categories in zip(matrix, levels.values())
        ]
        sizes = [
            len(categories) if categories else len(edges) + 1
            for edges, categories in zip(cuts, levels.values())
        ]
        return cls(np.array(sizes), cuts)

    def of(self, matrix: np.ndarray) -> np.ndarray:
        """Map feature values to bin indices. Input and output are both indexed by [feature, row]."""
        bin_indices = np.empty(matrix.shape, np.min_scalar_type(self.sizes.max() - 1))
        for feature_idx, (values, cuts) in enumerate(zip(matrix, self.cuts)):
            if cuts is not None:
                bin_indices[feature_idx] = (
                    values >= cuts[0]
                    if len(cuts) == 1
                    else cuts.searchsorted(values, "right")
                )
            elif (values < 0).any():
                raise ValueError(
                    f"Feature {feature_idx} holds a level that it does not declare"
                )
            else:
                bin_indices[feature_idx] = values
        return bin_indices


class Block(NamedTuple):
    """A block of binned rows. Adjacent features with few distinct combinations are bundled into one code.

    For example, a category's one-hot indicators are bundled, so one aggregation covers all of them.

    Attributes:
        terms: Each row's residual and Hessian, packed as the real and imaginary parts of a complex number.
        codes: Bundle codes, indexed by [bundle, row].
        tables: One lookup table of bin indices per bundle, indexed by [feature, code].
    """

    number: int
    terms: np.ndarray
    codes: np.ndarray
    tables: list[np.ndarray]


def binned_batches(
    rows: DataFrame, fits: Mapping[str, tuple[Bins, Column, Column]]
) -> DataFrame:
    """Return one row per Arrow batch, with a binary column of terms and bin indices for each fit.

    Transferring vectors to Python costs more than binning them, so all fits share this pass. ``fits`` maps
    each output column name to that fit's bins, Newton step and Hessian. Rows with a null step are excluded.
    """
    bins, terms = {}, {}
    for name, fit in fits.items():
        bins[name], terms[f"{name}_step"], terms[f"{name}_curvature"] = fit

    def assign_bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_features = max(len(fit_bins.cuts) for fit_bins in bins.values())
        for batch_idx, batch in enumerate(batches):
            matrix = feature_matrix(batch[VECTOR], n_features)
            columns = {
                "origin": batch["origin"][:1],
                "place": pa.array([batch_idx], pa.int32()),
            }
            for name, fit_bins in bins.items():
                mask = batch[f"{name}_step"].is_valid().to_numpy(zero_copy_only=False)
                step, hessian = (
                    batch.select([f"{name}_step", f"{name}_curvature"])
                    .filter(mask)
                    .columns
                )
                payload = (step.to_numpy() + 1j) * hessian.to_numpy(), fit_bins.of(
                    matrix.compress(mask, axis=1)
                )
                columns[name] = [pickle.dumps(payload)]
            yield pa.record_batch(columns)

    prepared = rows.withColumns(
        terms | {VECTOR: stored_vectors(), "origin": F.spark_partition_id()}
    )
    schema = ", ".join(
        ["origin int", "place int", *(f"{name} binary" for name in bins)]
    )
    return prepared.select(VECTOR, "origin", *terms).mapInArrow(assign_bins, schema)


def build_binned_blocks(
    binned: DataFrame, fit_col: str, bins: Bins, n_blocks: int
) -> DataFrame:
    """Repartition one fit's column of the ``binned_batches`` output and build one block per partition."""

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keyed_payloads = (
            row
            for batch in batches
            for row in zip(batch["block"].to_pylist(), batch[fit_col])
        )
        for block_id, group in groupby(keyed_payloads, key=lambda row: row[0]):
            terms, bin_indices = zip(
                *(pickle.loads(payload.as_buffer()) for _, payload in group)
            )
            if any(map(len, terms)):
                codes, tables = zip(
                    *_bundle_features(
                        map(np.concatenate, zip(*bin_indices)), bins.sizes
                    )
                )
                block = (block_id, np.concatenate(terms), np.array(codes), list(tables))
                yield pa.record_batch({"block": [pickle.dumps(block)]})

    return (
        binned.selectExpr(
            f"(origin + place) % {n_blocks} AS block", "origin", "place", fit_col
        )
        .repartitionById(n_blocks, "block")
        .sortWithinPartitions("block", "origin", "place")
        .mapInArrow(build_blocks, "block binary")
    )


def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    """Deserialise the blocks in one task's partition of the ``build_binned_blocks`` output."""
    return (
        Block(*pickle.loads(block.as_buffer()))
        for batch in batches
        for block in batch["block"]
    )


def block_count(n_rows: int, n_features: int) -> int:
    """Return the number of blocks needed to stay within the per-block row and value limits."""
    rows_per_block = min(_MAX_ROWS_PER_BLOCK, _MAX_VALUES_PER_BLOCK / n_features)
    return max(math.ceil(n_rows / rows_per_block), _MIN_BLOCKS)


def _quantile_cuts(values: np.ndarray, weights: np.ndarray, n_bins: int) -> np.ndarray:
    """Return weighted quantile cut points, placed midway between adjacent distinct values.

    When several cuts fall on the same frequent value, the extra ones shift to the following values.
    """
    distinct, inverse = np.unique(values, return_inverse=True)
    cut_indices = np.arange(len(distinct) - 1)
    if len(distinct) > n_bins:
        cum_weights = np.bincount(inverse, weights).cumsum()
        ranks = np.arange(1, n_bins)
        nearest = np.searchsorted(
            (cum_weights[:-1] + cum_weights[1:]) / 2,
            cum_weights[-1] * ranks / n_bins,
            "right",
        )
        cut_indices = np.intersect1d(
            cut_indices, np.maximum.accumulate(nearest - ranks) + ranks
        )
    lower = distinct[cut_indices]
    upper = distinct[cut_indices + 1]
    return np.minimum(np.nextafter(lower / 2 + upper / 2, math.inf), upper)


def _bundle_features(
    features: Iterator[np.ndarray], sizes: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Greedily bundle adjacent features, yielding each bundle's codes and lookup table."""
    codes = next(features)
    table = np.arange(sizes[0])[None]
    for bin_indices, size in zip(features, sizes[1:]):
        pair_codes = codes.astype(np.intp) * size + bin_indices
        is_observed = np.bincount(pair_codes) > 0
        if is_observed.sum() > _MAX_CODES_PER_BUNDLE:
            yield codes, table
            codes, table = bin_indices, np.arange(size)[None]
        else:
            prev_codes, feature_bins = np.divmod(np.flatnonzero(is_observed), size)
            codes = (is_observed.cumsum() - 1).astype(np.uint8).take(pair_codes)
            table = np.vstack([table[:, prev_codes], feature_bins])
    yield codes, table
