"""Tests for the shared directory, parallel execution and the CLI."""

from datetime import date
from unittest.mock import Mock

import pytest

from riskloom.cli import main
from riskloom.learning.feature_sets import HISTORY
from riskloom.plans.populations import loans_agreed_before_cutoff
from riskloom.runtime import parallel_map, shared_dir, checkpoint_to_parquet
from riskloom.sources.outputs import JobOutput
from tests.support import assert_same_rows


def test_checkpoints_and_default_output_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert checkpoint_dir in checkpoint_to_parquet(spark.range(3)).inputFiles()[0]
    assert checkpoint_dir in JobOutput(spark).folder


def test_shared_dir_raises_on_cluster_without_checkpoint_dir():
    cluster_session = Mock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_dir(cluster_session)


def test_parallel_map_preserves_order_and_propagates_exceptions(spark):
    assert parallel_map(spark, lambda n: spark.range(n).count(), [5, 1, 3]) == [5, 1, 3]
    with pytest.raises(ZeroDivisionError):
        parallel_map(spark, lambda n: 1 / n, [1, 0])


def test_cli_publishes_job_result(spark, tiny_dir, tmp_path):
    main(
        [
            "loans_agreed_before_cutoff",
            tiny_dir,
            str(tmp_path),
            "--cutoff",
            "2014-06-01",
        ]
    )
    expected = loans_agreed_before_cutoff(spark, tiny_dir, date(2014, 6, 1))
    assert_same_rows(JobOutput(spark, str(tmp_path)).read_table("result"), expected)
