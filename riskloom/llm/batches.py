"""Helpers for processing texts within tasks as Arrow binary arrays backed by flat NumPy buffers."""

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.columns import DOC_ID, TEXT

# Process texts in slices of about this many bytes to keep intermediate arrays small.
_SLICE_BYTES = 2 * 2**20

TextBatchFn = Callable[[pa.Array, pa.Array], Mapping[str, pa.Array | np.ndarray]]


def map_texts(texts: DataFrame, batch_fn: TextBatchFn, schema: str) -> DataFrame:
    """Apply ``batch_fn`` to slices of a DataFrame from ``select_texts``.

    ``batch_fn`` receives the ids and UTF-8 bytes of whole texts, and returns ``doc_id`` and the columns of
    ``schema``, with any number of rows. Task memory scales with the longest text, not the partition size.
    """

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            strings = batch.column(1).cast(pa.large_binary())
            _, slice_starts = np.unique(
                flatten(strings)[1][:-1] // _SLICE_BYTES, return_index=True
            )
            for start, end in pairwise([*slice_starts, len(batch)]):
                yield pa.record_batch(batch_fn(ids[start:end], strings[start:end]))
                # Arrow retains freed pages for reuse, and worker memory counts against the executor's limit.
                pa.default_memory_pool().release_unused()

    id_type = texts.schema[DOC_ID].dataType.simpleString()
    binary_df = texts.select(DOC_ID, F.col(TEXT).cast("binary"))
    return binary_df.mapInArrow(process_batches, f"{DOC_ID} {id_type}, {schema}")


def flatten(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the strings' concatenated bytes, and their start offsets followed by the final end offset."""
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_at_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``data`` at ascending offsets into a binary array, without copying it."""
    byte_offsets = np.asarray(offsets, np.int64) * data.itemsize
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def concat_parts(parts: pa.Array, group_offsets: np.ndarray) -> pa.Array:
    """Concatenate each ``parts[group_offsets[i] : group_offsets[i + 1]]`` into one string."""
    data, offsets = flatten(parts)
    return split_at_offsets(data, offsets[group_offsets])


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
