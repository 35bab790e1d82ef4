"""Versioned directories whose contents are replaced atomically by publishing a new version.

Each version's data is written to a unique path and committed by writing its metadata to
``_versions``, so an interrupted write leaves the previous version current. Nothing is ever
deleted or overwritten. Assumes a single writer per directory at a time.
"""

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskloom.sources.files import list_names, read_json, write_json


@dataclass(frozen=True)
class VersionedFolder:
    """A directory of numbered versions, where the highest number is the current version."""

    spark: SparkSession
    path: str

    def numbers(self) -> list[int]:
        """Return the published version numbers in ascending order."""
        names = list_names(self.spark, f"{self.path}/_versions")
        return [
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        ]

    def record(self, version: int | None = None) -> dict:
        """Read the metadata for ``version`` (latest by default)."""
        version = version or max(self.numbers(), default=None)
        if version is None:
            raise FileNotFoundError(f"Nothing has been published at {self.path}")
        return read_json(self.spark, self._record_path(version))

    def publish(
        self, write_fn: Callable[[str], dict | None] | None = None, **extra_metadata
    ) -> int:
        """Call ``write_fn`` with a new data path, then commit it as the current version.

        The version's metadata includes ``extra_metadata`` and any entries returned by ``write_fn``.
        """
        version = max(self.numbers(), default=0) + 1
        metadata = {"version": version, **extra_metadata}
        if write_fn:
            metadata["data"] = f"v{version:08d}-{uuid.uuid4().hex[:8]}"
            metadata |= write_fn(f"{self.path}/{metadata['data']}") or {}
        write_json(self.spark, self._record_path(version), metadata)
        return version

    def publish_table(self, rows: DataFrame, **extra_metadata) -> int:
        """Publish ``rows`` as Parquet."""
        return self.publish(
            rows.write.parquet, schema=rows.schema.jsonValue(), **extra_metadata
        )

    def read_table(self, version: int | None = None) -> DataFrame:
        """Read a version written by ``publish_table`` (latest by default)."""
        metadata = self.record(version)
        schema = StructType.fromJson(metadata["schema"])
        return self.spark.read.schema(schema).parquet(f"{self.path}/{metadata['data']}")

    def data_path(self, version: int | None = None) -> str:
        """Return the data path for ``version`` (latest by default)."""
        return f"{self.path}/{self.record(version)['data']}"

    def _record_path(self, version: int) -> str:
        return f"{self.path}/_versions/{version:08d}.json"
