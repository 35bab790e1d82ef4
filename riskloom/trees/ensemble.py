"""A boosted-tree model and its storage format, a table with one row per node.

Models trained here and models exported from other tools share this format, so the same code scores
and explains both. Models are size-checked and sent to the executors, so input rows are never shuffled.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import batched
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.functions.scores import margin_to_probability
from riskloom.functions.values import value_sql
from riskloom.schema import PRED, TABLE_SCHEMAS, require_columns
from riskloom.trees.batch import FeatureBatch, Node, to_list_array
from riskloom.trees.flat import FlatTrees

MARGIN = "margin"
LEAF = "leaf"
# Limits the model size, since the model is sent to every executor.
MAX_NODES = 5_000_000


@dataclass(frozen=True)
class Ensemble:
    """Trees in boosting order. A row's margin is the sum of its leaf values across all trees."""

    trees: tuple[Node, ...]

    @classmethod
    def from_table(cls, nodes: DataFrame, model_name: str) -> Self:
        """Load one model from a node table."""
        model_nodes = (
            nodes.where(F.col("model_name") == model_name)
            .limit(MAX_NODES + 1)
            .toArrow()
        )
        if not model_nodes.num_rows:
            raise ValueError(f"There is no saved model named {model_name!r}")
        if model_nodes.num_rows > MAX_NODES:
            raise ValueError(
                f"The model {model_name!r} has more than {MAX_NODES} nodes"
            )
        rows_by_key = {
            (row["tree_no"], row["node_no"]): row for row in model_nodes.to_pylist()
        }

        def build_node(tree_no: int, node_no: int) -> Node:
            row = rows_by_key[tree_no, node_no]
            if row["node_kind"] == LEAF:
                return Node(row["leaf_value"], row["cover"])
            return Node(
                cover=row["cover"],
                gain=row["gain"],
                feature=row["feature"],
                threshold=row["threshold"],
                left_levels=(
                    tuple(row["left_levels"])
                    if row["node_kind"] == "category"
                    else None
                ),
                missing_left=row["missing_left"],
                children=(
                    build_node(tree_no, row["left_no"]),
                    build_node(tree_no, row["right_no"]),
                ),
            )

        return cls(
            tuple(
                build_node(*root_key)
                for root_key in sorted(key for key in rows_by_key if key[1] == 0)
            )
        )

    def to_table(self, spark: SparkSession, model_name: str) -> DataFrame:
        """Convert the model to a node table."""
        schema = StructType.fromDDL(TABLE_SCHEMAS["tree_nodes"])
        nodes = pa.Table.from_pylist(
            list(self._node_rows(model_name)), to_arrow_schema(schema)
        )
        return spark.createDataFrame(nodes, schema)

    def _node_rows(self, model_name: str) -> Iterator[dict]:
        for tree_no, tree in enumerate(self.trees):
            node_indices = {
                id(node): node_no for node_no, node in enumerate(tree.walk())
            }
            for node_no, node in enumerate(tree.walk()):
                left_no, right_no = [
                    node_indices[id(child)] for child in node.children
                ] or (-1, -1)
                split_kind = "number" if node.left_levels is None else "category"
                yield {
                    "model_name": model_name,
                    "tree_no": tree_no,
                    "node_no": node_no,
                    "node_kind": split_kind if node.children else LEAF,
                    "feature": node.feature,
                    "threshold": node.threshold,
                    "left_levels": node.left_levels or (),
                    "missing_left": node.missing_left,
                    "left_no": left_no,
                    "right_no": right_no,
                    "leaf_value": node.value,
                    "gain": node.gain,
                    "cover": node.cover,
                }

    @cached_property
    def features(self) -> list[str]:
        """Sorted names of the columns that the model splits on."""
        return sorted(
            {
                node.feature
                for tree in self.trees
                for node in tree.walk()
                if node.children
            }
        )

    @property
    def base_value(self) -> float:
        """The expected margin when no feature is known: the cover-weighted sum of all leaf values."""
        return sum(
            node.value * node.cover / tree.cover
            for tree in self.trees
            for node in tree.walk()
        )

    def first(self, n_trees: int) -> Self:
        """Return the model truncated to its first ``n_trees`` trees."""
        return type(self)(self.trees[:n_trees])

    def margin(self, df: DataFrame) -> Column:
        """Return a column with each row's margin."""
        trees = FlatTrees(self.trees)

        def compute_margins(batch: FeatureBatch) -> pa.Array:
            return pa.array(trees.margins(batch))

        return self._per_batch(df, compute_margins, "double", merge=1)

    def staged_margins(
        self, df: DataFrame, base_margin: Column | None = None
    ) -> Column:
        """Return an array column of cumulative margins after each tree, starting from ``base_margin`` (default 0)."""
        trees = self.trees

        def compute_staged_margins(batch: FeatureBatch) -> pa.Array:
            increments = [batch.numbers("_start"), *map(batch.leaf_values, trees)]
            return to_list_array(np.cumsum(increments, axis=0)[1:].T)

        base_margin = F.lit(0.0) if base_margin is None else base_margin
        return self._per_batch(
            df, compute_staged_margins, "array<double>", merge=1, _start=base_margin
        )

    def contributions(self, df: DataFrame) -> Column:
        """Return an array column of SHAP values in the order of ``features``."""
        trees, features = self.trees, self.features

        def compute_contributions(batch: FeatureBatch) -> pa.Array:
            return to_list_array(batch.contributions(trees, features))

        return self._per_batch(df, compute_contributions, "array<double>")

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``margin`` and the probability of default ``pred``, treating the margin as log-odds."""
        scored = df.withColumn(MARGIN, self.margin(df))
        return scored.withColumn(PRED, margin_to_probability(F.col(MARGIN)))

    def _per_batch(
        self,
        df: DataFrame,
        func: Callable[[FeatureBatch], pa.Array],
        return_type: str,
        merge: int = 4,
        **extra_columns: Column,
    ) -> Column:
        """Apply ``func`` to the model's features and any ``extra_columns``, ``merge`` Arrow batches at a time."""
        require_columns(df, self.features, "input of the model")
        inputs = {
            name: F.expr(value_sql(df, name)) for name in self.features
        } | extra_columns
        names = list(inputs)

        def walk_trees(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
            for group in batched(batches, merge):
                yield func(
                    FeatureBatch(
                        names, [pa.concat_arrays(chunks) for chunks in zip(*group)]
                    )
                )

        # Spark only passes tuples to a UDF with two or more inputs, so pad shorter lists with literals.
        return F.arrow_udf(walk_trees, return_type)(
            *inputs.values(), *map(F.lit, [0, 1][len(names) :])
        )
