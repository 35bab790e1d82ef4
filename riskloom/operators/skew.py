"""Hot key detection and skew-aware joins.

A key is *hot* when it has more rows than a quarter of an evenly sized shuffle partition. Hot keys
are detected from a sample whose size scales with the partition count, not the data volume. The
sample only affects how work is partitioned, never the results.
"""

import json
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from riskloom.functions.values import array_literal, quoted
from riskloom.runtime import fits_broadcast

# Session config: groups with fewer rows than this are not worth splitting.
MIN_SLICE_ROWS_CONF = "spark.riskloom.minSliceRows"
_DEFAULT_MIN_SLICE_ROWS = 10_000
_INITIAL_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_SLICES_PER_PARTITION = 4
_SAMPLED_ROWS_PER_SLICE = 32


def compute_slice_boundaries(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> list[dict]:
    """Return the boundaries that split hot keys into roughly equal slices, in ascending order.

    Each boundary contains its key's ``_key_hash`` and a value for each ``order_by`` column. There
    are at most about four boundaries per shuffle partition, and none for keys that fit in one slice.
    """
    conf = df.sparkSession.conf
    n_rows = df.count()
    n_partitions = conf.get(_INITIAL_PARTITIONS_CONF, None) or conf.get(
        "spark.sql.shuffle.partitions"
    )
    n_slices = _SLICES_PER_PARTITION * int(n_partitions)
    rows_per_slice = max(
        n_rows / n_slices,
        int(conf.get(MIN_SLICE_ROWS_CONF, str(_DEFAULT_MIN_SLICE_ROWS))),
    )
    if n_rows <= rows_per_slice:
        return []
    stride = min(_SAMPLED_ROWS_PER_SLICE, int(rows_per_slice))
    fields = ["_key_hash", *order_by]
    boundaries_df = (
        df.select(key_hash(keys).alias("_key_hash"), *order_by)
        .sample(fraction=stride / rows_per_slice, seed=0)
        .withColumn(
            "_place", F.row_number().over(W.partitionBy("_key_hash").orderBy(*fields))
        )
        .filter(F.col("_place") % stride == 0)
        .select("_key_hash", "_place", F.to_json(F.struct(*fields)))
    )
    return [json.loads(boundary) for _, _, boundary in sorted(boundaries_df.collect())]


def _key_hash_sql(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(map(quoted, keys)) or 0})"


def key_hash(keys: Sequence[str]) -> Column:
    """Hash the key columns. Collisions are harmless: at worst, both keys are treated as hot."""
    return F.expr(_key_hash_sql(keys))


def key_hash_in(keys: Sequence[str], hashes: Iterable[int]) -> Column:
    """Return a predicate that is true when the row's key hash is in ``hashes``."""
    return F.expr(
        f"{_key_hash_sql(keys)} IN ({', '.join(f'{h}L' for h in sorted(set(hashes)))})"
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    bounded: bool = False,
    source: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per join key, using null-safe equality.

    The lookup table is broadcast if it is within the broadcast threshold, or if its size is
    ``bounded`` regardless of data volume. Otherwise a shuffle join is used: each hot key is salted
    in proportion to its row count, and only those keys' lookup rows are replicated. If ``df`` is
    expensive to compute, pass its upstream DataFrame as ``source`` to detect hot keys there.
    """
    lookup_keys = [f"_table_{key}" for key in keys]
    lookup_df = lookup_df.withColumnsRenamed(dict(zip(keys, lookup_keys)))
    join_conditions = [
        F.col(left).eqNullSafe(F.col(right)) for left, right in zip(keys, lookup_keys)
    ]
    if bounded or fits_broadcast(lookup_df):
        lookup_df = F.broadcast(lookup_df)
    elif boundary_counts := Counter(
        b["_key_hash"] for b in compute_slice_boundaries(source or df, keys)
    ):
        salt_values = F.sequence(
            F.lit(0), _salt_count(lookup_keys, boundary_counts) - 1
        )
        lookup_df = lookup_df.withColumn("_table_salt", F.explode(salt_values))
        df = df.withColumn(
            "_salt", F.spark_partition_id() % _salt_count(keys, boundary_counts)
        )
        join_conditions.append(F.col("_salt") == F.col("_table_salt"))
    return df.join(lookup_df, join_conditions, how).drop(
        "_salt", "_table_salt", *lookup_keys
    )


def _salt_count(keys: Sequence[str], boundary_counts: Counter) -> Column:
    count_by_hash = F.map_from_arrays(
        array_literal(list(boundary_counts), "bigint"),
        array_literal(list(boundary_counts.values()), "int"),
    )
    return F.when(
        key_hash_in(keys, boundary_counts), count_by_hash[key_hash(keys)] + 1
    ).otherwise(1)
