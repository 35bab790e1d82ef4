"""Read the trees of an MLlib ensemble from the node table that MLlib saves."""

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.util import MLWritable
from pyspark.sql import SparkSession

from riskloom.runtime import scratch_folder
from riskloom.trees.batch import Node

_NODE_SCHEMA = (
    "treeID int, nodeData struct<id: int, prediction: double, leftChild: int, rightChild: int, "
    "split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>>>"
)


def read_trees(
    spark: SparkSession,
    ensemble: MLWritable,
    feature_levels: Mapping[str, Sequence[str] | None],
) -> list[Node]:
    """Read the splits and leaf values of a random forest or boosted-tree model. Cover and gain are left at 0.

    ``feature_levels`` has one entry per feature in vector order: the level strings of an unordered
    categorical feature, indexed by code, or None for a numeric feature.
    """
    with scratch_folder(spark, "trees") as temp_dir:
        ensemble.write().save(f"{temp_dir}/model")
        nodes_df = spark.read.schema(_NODE_SCHEMA).parquet(f"{temp_dir}/model/data")
        table = (
            nodes_df.select("treeID", "nodeData.*", "nodeData.split.*")
            .drop("split")
            .toArrow()
        )
    rows = zip(*(column.to_numpy().tolist() for column in table.columns))
    rows_by_key = {row[:2]: row[2:] for row in rows}
    feature_names = list(feature_levels)

    def build_node(tree_no: int, node_no: int) -> Node:
        prediction, left_no, right_no, feature_no, split_values = rows_by_key[
            tree_no, node_no
        ]
        if left_no < 0:
            return Node(value=prediction)
        children = (build_node(tree_no, left_no), build_node(tree_no, right_no))
        node = Node(feature=feature_names[feature_no], children=children)
        if levels := feature_levels[node.feature]:
            node.left_levels = tuple(levels[int(code)] for code in split_values)
        else:
            node.threshold = math.nextafter(split_values[0], math.inf)
        return node

    return [
        build_node(*root_key)
        for root_key in sorted(key for key in rows_by_key if key[1] == 0)
    ]
