"""Tests for how leaf-value aggregation is distributed across Spark tasks."""

import numpy as np
import pytest
from pyspark import SparkContext

from riskloom.learning import boosting
from riskloom.learning.examples import Examples
from riskloom.learning.leaf_sums import NextTree, leaf_sums, pack_batches
from riskloom.learning.settings import BoostingSettings


def test_small_partitions_are_coalesced_to_one_task_per_core(spark, monkeypatch):
    task_counts = []

    def leaf_sums_spy(blocks, *args):
        task_counts.append(blocks.rdd.getNumPartitions())
        return leaf_sums(blocks, *args)

    monkeypatch.setattr(boosting, "leaf_sums", leaf_sums_spy)
    monkeypatch.setattr(SparkContext, "defaultParallelism", 2)
    monkeypatch.setattr("riskloom.learning.examples._VALUES_WORTH_A_TASK", 10)
    df = spark.range(360).selectExpr("id AS row_id", "id % 2 AS x", "id % 2 AS label")
    examples = Examples.assemble(df, ["x"])
    boosting.fit_ensemble(examples, BoostingSettings(trees=2, depth=1))
    assert (examples.n_partitions, task_counts) == (6, [2, 2])


@pytest.mark.parametrize("few_partitions", [1, 32])
def test_leaf_sums_are_bitwise_identical_across_task_counts(
    spark, monkeypatch, few_partitions
):
    columns = [
        "abs(sin(id)) AS label",
        "if(id > 900, cos(id), NULL) AS margin",
        "array(id % 9) AS leaves",
    ]
    blocks = pack_batches(
        spark.range(0, 4800, 1, 6).selectExpr(*columns), {"leaves": "margin"}
    )
    trees = [NextTree("leaves", [], 9, True, 1.5)]
    (expected,) = leaf_sums(blocks, trees, 6)
    monkeypatch.setattr("riskloom.learning.leaf_sums._FEW_PARTITIONS", few_partitions)
    for repartitioned in (blocks.coalesce(2), blocks.repartition(4)):
        assert np.array_equal(leaf_sums(repartitioned, trees, 6)[0], expected)
