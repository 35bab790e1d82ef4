"""Tests for the concurrency and caching limits that bound memory use during training."""

import time
from threading import Barrier

import pytest
from pyspark import SparkContext
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F

from riskloom.learning.boosting import FitSpec, boost_many
from riskloom.learning.examples import Examples
from riskloom.learning.settings import BoostingSettings
from riskloom.runtime import ConcurrencyLimiter, parallel_map


def test_fits_that_saturate_cluster_run_sequentially(spark, monkeypatch):
    original_fit = RandomForestRegressor.fit
    active_fits = []
    concurrency_counts = []

    def spy_fit(estimator, train_df):
        active_fits.append(estimator)
        time.sleep(0.3)
        concurrency_counts.append(len(active_fits))
        forest = original_fit(estimator, train_df)
        active_fits.remove(estimator)
        return forest

    monkeypatch.setattr(RandomForestRegressor, "fit", spy_fit)
    monkeypatch.setattr(SparkContext, "defaultParallelism", 1)
    monkeypatch.setattr("riskloom.learning.examples._VALUES_WORTH_A_TASK", 10)
    df = spark.range(160).selectExpr("id AS row_id", "id % 2 AS x", "id % 2 AS label")
    fit_specs = [FitSpec(BoostingSettings(trees=1, depth=1), F.lit(True))] * 3
    assert len(list(boost_many(Examples.assemble(df, ["x"]), fit_specs))) == 3
    assert concurrency_counts == [1, 1, 1]


def test_deep_trees_cache_node_ids_unless_limit_is_exceeded(spark, monkeypatch):
    original_fit = RandomForestRegressor.fit
    cache_flags = []

    def spy_fit(estimator, train_df):
        cache_flags.append(estimator.getCacheNodeIds())
        return original_fit(estimator, train_df)

    monkeypatch.setattr(RandomForestRegressor, "fit", spy_fit)
    df = spark.range(900).selectExpr(
        "id AS row_id", "sin(id) AS x", "int(sin(id) > cos(7 * id)) AS label"
    )
    examples = Examples.assemble(df, ["x"])
    fit_specs = [FitSpec(BoostingSettings(trees=2), F.lit(True))]
    trees = list(boost_many(examples, fit_specs))
    assert cache_flags == [True]
    monkeypatch.setattr("riskloom.learning.boosting._MOST_NODE_IDS_PER_CORE", 0)
    assert list(boost_many(examples, fit_specs)) == trees
    assert cache_flags == [True, False]


def test_small_jobs_run_concurrently_after_large_job_fails(spark):
    limiter = ConcurrencyLimiter()
    barrier = Barrier(3, timeout=30)
    with pytest.raises(KeyError), limiter.take(spark, n_tasks=10**6):
        raise KeyError

    def wait_at_barrier(_) -> int:
        with limiter.take(spark, n_tasks=1):
            return barrier.wait()

    assert sorted(parallel_map(spark, wait_at_barrier, range(3))) == [0, 1, 2]
