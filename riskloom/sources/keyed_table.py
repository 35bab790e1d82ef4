"""A merge-on-read Parquet table supporting upserts without rewrites and lookups without full scans."""

import math
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.membership import rows_among, rows_not_among
from riskloom.operators.ordering import deduplicate_by_key
from riskloom.runtime import estimated_bytes, write_table
from riskloom.sources.files import exists
from riskloom.sources.versions import VersionedFolder

# Session config for the target bucket size: roughly the bytes read to look up one value.
BUCKET_BYTES_CONF = "spark.riskloom.bucketBytes"
_DEFAULT_BUCKET_BYTES = 128 * 2**20
_MAX_BUCKETS = 2**16

_BUCKET = "bucket"
_TOMBSTONE = "_removed"
# Compaction rewrites the base only when the deltas reach this fraction of its size.
_REWRITE_THRESHOLD = 0.25


class KeyedTable:
    """A table with one row per non-null key, stored as a base version plus subsequent deltas.

    An upsert writes only a delta. After ``max_changes`` upserts, the deltas are compacted to keep
    reads fast. Each version's metadata lists the versions it depends on in ``builds_on``.

    Args:
        found_by: Lookup columns to optimize ``find`` for. A version larger than one bucket gets an
            extra copy per column, partitioned by a hash of that column.
        found_columns: Columns stored in those copies and returned by ``find``. Defaults to all columns.
        indexed_by: Like ``found_by``, but only the lookup column and the key are stored and returned.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        max_changes: int = 20,
        found_by: Sequence[str] = (),
        found_columns: Sequence[str] | None = None,
        indexed_by: Sequence[str] = (),
    ):
        self.spark = spark
        self._folder = VersionedFolder(spark, path)
        self._key = list(key)
        self._max_changes = max_changes
        self._found_by = [*found_by, *indexed_by]
        self._found_columns = found_columns
        self._indexed_by = list(indexed_by)

    def exists(self) -> bool:
        """Return whether any version has been published."""
        return bool(self._folder.numbers())

    def store(self, df: DataFrame) -> None:
        """Replace the table's contents with ``df``."""
        self._publish(df, builds_on=[])

    def upsert(self, df: DataFrame, removed: DataFrame | None = None) -> None:
        """Atomically upsert the rows in ``df`` and delete the ``removed`` keys.

        The operation is idempotent, so a stream can safely replay a batch.
        """
        delta = df.withColumn(_TOMBSTONE, F.lit(False))
        if removed is not None:
            tombstones = removed.select(*self._key, F.lit(True).alias(_TOMBSTONE))
            delta = delta.unionByName(tombstones, allowMissingColumns=True)
        previous_versions = self._parts()
        self._publish(delta, builds_on=previous_versions)
        if len(previous_versions) >= self._max_changes:
            self._compact()

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version`` (latest by default). Later upserts do not affect the result."""
        base, *deltas = map(self._folder.read_table, self._parts(version))
        return self._merged(base, deltas, keep=lambda df: df)

    def find(self, values: DataFrame) -> DataFrame:
        """Return the current rows matching ``values``, a single-column DataFrame.

        Only matching buckets are read, so cost scales with the number of values rather than table size.
        """
        (column,) = values.columns
        values, versions = values.distinct(), self._parts()
        base, *deltas = (self._buckets_of(version, values) for version in versions)
        if column not in self._key:
            # An update may have changed the lookup column, so read all deltas for the matching keys.
            keys = reduce(
                DataFrame.union,
                (df.select(self._key[0], column) for df in (base, *deltas)),
            )
            keys = rows_among(keys, values).select(self._key[0])
            deltas = [self._buckets_of(version, keys) for version in versions[1:]]
        return self._merged(base, deltas, keep=lambda df: rows_among(df, values))

    def _parts(self, version: int | None = None) -> list[int]:
        metadata = self._folder.record(version)
        return [*metadata["builds_on"], metadata["version"]]

    def _publish(self, df: DataFrame, builds_on: list[int]) -> None:
        def write_version(path: str) -> dict:
            written = write_table(df, path)
            bucket_bytes = int(
                self.spark.conf.get(BUCKET_BYTES_CONF, str(_DEFAULT_BUCKET_BYTES))
            )
            n_buckets = min(
                math.ceil(estimated_bytes(written) / bucket_bytes), _MAX_BUCKETS
            )
            bucket_counts = dict.fromkeys(
                self._found_by if n_buckets > 1 else (), n_buckets
            )
            for column in bucket_counts:
                bucketed = self._found(written, column).withColumn(
                    _BUCKET, _bucket_id(column, n_buckets)
                )
                # Rebalancing splits a skewed bucket across multiple tasks.
                bucketed.hint("rebalance", _BUCKET).write.partitionBy(_BUCKET).parquet(
                    f"{path}-by-{column}"
                )
            return {"buckets": bucket_counts}

        self._folder.publish(
            write_version, schema=df.schema.jsonValue(), builds_on=builds_on
        )

    def _found(self, df: DataFrame, column: str) -> DataFrame:
        selected_columns = {*self._key, column, _TOMBSTONE}
        if column not in self._indexed_by:
            selected_columns |= {*(self._found_columns or df.columns), *self._found_by}
        return df.select([name for name in df.columns if name in selected_columns])

    def _buckets_of(self, version: int, values: DataFrame) -> DataFrame:
        """Read the buckets of a version that may contain ``values``. Non-matching rows may be included."""
        (column,) = values.columns
        df = self._found(self._folder.read_table(version), column)
        n_buckets = self._folder.record(version).get("buckets", {}).get(column)
        if not n_buckets:
            return df
        root = f"{self._folder.data_path(version)}-by-{column}"
        bucket_ids = values.select(_bucket_id(column, n_buckets)).distinct().collect()
        bucket_dirs = [f"{root}/{_BUCKET}={bucket}" for (bucket,) in bucket_ids]
        existing_dirs = [
            bucket_dir for bucket_dir in bucket_dirs if exists(self.spark, bucket_dir)
        ]
        return (
            self.spark.read.schema(df.schema).parquet(*existing_dirs)
            if existing_dirs
            else df.limit(0)
        )

    def _merged(
        self,
        base: DataFrame,
        deltas: list[DataFrame],
        keep: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        if not deltas:
            return keep(base).select(base.columns)
        changed_keys = reduce(DataFrame.union, (df.select(self._key) for df in deltas))
        unchanged = rows_not_among(keep(base), changed_keys).select(base.columns)
        return unchanged.union(
            keep(self._folded(deltas).filter(~F.col(_TOMBSTONE))).select(base.columns)
        )

    def _folded(self, deltas: list[DataFrame]) -> DataFrame:
        if len(deltas) == 1:
            return deltas[0]
        with_age = (
            df.withColumn("_age", F.lit(-index)) for index, df in enumerate(deltas)
        )
        return deduplicate_by_key(
            reduce(DataFrame.unionByName, with_age), self._key, ["_age"]
        ).drop("_age")

    def _compact(self) -> None:
        versions = self._parts()
        base, *deltas = map(self._folder.read_table, versions)
        if sum(map(estimated_bytes, deltas)) >= _REWRITE_THRESHOLD * estimated_bytes(
            base
        ):
            self.store(self.read())
        else:
            self._publish(self._folded(deltas), builds_on=versions[:1])


def _bucket_id(column: str, n_buckets: int) -> Column:
    return F.pmod(F.xxhash64(F.col(column).cast("string")), F.lit(n_buckets))
