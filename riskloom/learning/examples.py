"""MLlib adapter: assemble encoded rows into vectors and map fitted trees back to their features."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from riskloom.functions.values import (
    MISSING_TEXT,
    array_literal,
    is_string_column,
    number_sql,
    quoted,
)
from riskloom.runtime import checkpoint
from riskloom.schema import LABEL, ROW_ID, require_columns
from riskloom.trees.batch import Node
from riskloom.trees.mllib import read_trees

VECTOR = "_features"

# MLlib trees reject NaN. A sentinel below all other values still lets a split isolate missing values.
_MISSING_SENTINEL = -1e300
_VALUES_WORTH_A_TASK = 150_000
_MAX_VALUES_PER_TASK = 50_000_000


@dataclass(frozen=True)
class Examples:
    """Labelled feature vectors, checkpointed once and reused across fits.

    ``levels`` has one entry per feature, in vector order: the levels of a nominal feature,
    each encoded in the vector as its list index, or None for a numeric feature.
    """

    rows: DataFrame
    levels: Mapping[str, list[str] | None]
    n_partitions: int

    @classmethod
    def assemble(
        cls, df: DataFrame, features: Sequence[str], keep: Sequence[str] = ()
    ) -> Self:
        """Assemble ``features`` into a vector column, retaining the label and the ``keep`` columns.

        Rows are partitioned and sorted by ``row_id`` only, so sampling is deterministic regardless
        of input partitioning, cluster size or executor loss.
        """
        require_columns(df, [ROW_ID, LABEL, *features], "training table")
        levels = {
            name: (
                _declared_levels(df.schema[name])
                if is_string_column(df, name)
                else None
            )
            for name in features
        }
        numeric_df = df.select(
            ROW_ID, LABEL, *keep, *(_as_number(*item) for item in levels.items())
        )
        nominal = [
            {"idx": index, "num_vals": len(feature_levels)}
            for index, feature_levels in enumerate(levels.values())
            if feature_levels
        ]
        attributes = {"nominal": nominal} if nominal else {}
        metadata = {"ml_attr": {"attrs": attributes, "num_attrs": len(levels)}}
        n_partitions = _partition_count(df, len(features))
        vectors_df = (
            VectorAssembler(inputCols=list(levels), outputCol=VECTOR)
            .transform(numeric_df)
            .select(
                ROW_ID, LABEL, *keep, F.col(VECTOR).alias(VECTOR, metadata=metadata)
            )
            .repartition(n_partitions, ROW_ID)
            .sortWithinPartitions(ROW_ID)
        )
        return cls(checkpoint(vectors_df.drop(ROW_ID)), levels, n_partitions)

    @property
    def most_levels(self) -> int:
        """The highest cardinality among the nominal features."""
        return max(
            (len(levels) for levels in self.levels.values() if levels), default=0
        )

    def read_trees(self, forest: RandomForestRegressionModel) -> list[Node]:
        """Extract the trees of a forest fitted to these examples and set their missing-value directions."""
        trees = read_trees(self.rows.sparkSession, forest, self.levels)
        for split in (node for tree in trees for node in tree.walk() if node.children):
            split.missing_left = (
                split.left_levels is None or MISSING_TEXT in split.left_levels
            )
        return trees


def _partition_count(df: DataFrame, n_features: int) -> int:
    """Choose a partition count, kept low for small tables as each partition sends per-node statistics."""
    n_values = df.count() * n_features
    target_partitions = math.isqrt(n_values // _VALUES_WORTH_A_TASK)
    return max(target_partitions, math.ceil(n_values / _MAX_VALUES_PER_TASK), 2)


def _declared_levels(field: StructField) -> list[str]:
    levels = field.metadata.get("ml_attr", {}).get("vals")
    if not levels:
        raise ValueError(
            f"{field.name} is text without declared levels; give it a code or a rate"
        )
    return levels


def _as_number(name: str, levels: list[str] | None) -> Column:
    if levels:
        return (
            F.array_position(array_literal(levels, "string"), F.col(name)) - 1
        ).alias(name)
    return F.expr(
        f"greatest({number_sql(name)}, {_MISSING_SENTINEL}D) AS {quoted(name)}"
    )
