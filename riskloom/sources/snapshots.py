"""Dataset and model snapshots, stored by kind and save ID and committed by writing a manifest."""

import uuid
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Self

from pyspark.sql import SparkSession

from riskloom.sources.files import exists, list_names, read_json, write_json


@dataclass(frozen=True)
class Snapshot:
    """A snapshot at ``<root>/<kind>/<save_id>``, discoverable only after its manifest is written."""

    spark: SparkSession
    root: str
    kind: str
    save_id: str

    @classmethod
    def begin(cls, spark: SparkSession, root: str, kind: str) -> Self:
        """Start a snapshot whose ID is a UTC timestamp (to the minute) plus five random hex digits."""
        return cls(
            spark,
            root,
            kind,
            f"{datetime.now(UTC):%Y-%m-%d-%H-%M}-{uuid.uuid4().hex[:5]}",
        )

    @classmethod
    def find(cls, spark: SparkSession, root: str, save_id: str) -> Self:
        """Find the completed snapshot with this ID, searching all kinds."""
        for kind in list_names(spark, root):
            snapshot = cls(spark, root, kind, save_id)
            if exists(spark, snapshot.path("manifest.json")):
                return snapshot
        raise ValueError(f"No completed save has the id {save_id!r} in {root}")

    def path(self, name: str) -> str:
        """Return the path of the named artifact in this snapshot."""
        return f"{self.root}/{self.kind}/{self.save_id}/{name}"

    def complete(self, **description) -> dict:
        """Write and return the manifest. Call this after all other artifacts are written."""
        manifest = {"save_id": self.save_id, "kind": self.kind, **description}
        write_json(self.spark, self.path("manifest.json"), manifest)
        return self.manifest()

    def manifest(self) -> dict:
        """Read the stored manifest."""
        return read_json(self.spark, self.path("manifest.json"))
