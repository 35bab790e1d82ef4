"""Tests for computation reuse and concurrency across hyperparameter search trials."""

from threading import Barrier
from unittest.mock import patch

import pytest

from riskloom.learning.models import RateTrainer
from riskloom.learning.search import Choice, SearchPlan, run_search
from riskloom.learning.settings import BoostingSettings
from riskloom.learning.validation import Experiment, Split
from riskloom.operators.level_rates import LevelRates
from tests.support import assert_same_rows

TWO_FOLDS = Split(holdout_share=0, folds=2)


@pytest.fixture
def rows(spark):
    columns = [
        "id % 5 AS x",
        "id % 11 AS z",
        "string(id % 3) AS kind",
        "int(id % 5 > id % 3) AS label",
    ]
    return spark.range(0, 300, 1, 2).selectExpr("id AS row_id", *columns)


def test_target_encoding_is_fitted_once_per_fold_and_seed(rows):
    experiment = Experiment(rows, ["x", "kind"], TWO_FOLDS, RateTrainer)
    overrides = [{}, {"seed": 7}, {"default_weight": 1.5}]
    candidates = [
        BoostingSettings(trees=2, depth=2, **override) for override in overrides
    ]
    with patch.object(LevelRates, "learn", wraps=LevelRates.learn) as learn_spy:
        cv_results = dict(experiment.cross_validate_all(candidates))
    assert learn_spy.call_count == 4
    assert_same_rows(cv_results[2], experiment.cross_validate(candidates[2]))


def test_trials_of_different_experiments_run_concurrently(
    spark, rows, tmp_path, monkeypatch
):
    original_cross_validate_all = Experiment.cross_validate_all
    barrier = Barrier(2, timeout=20)

    def cross_validate_after_barrier(experiment, candidates):
        barrier.wait()
        return original_cross_validate_all(experiment, candidates)

    def build_trial(params):
        return Experiment(rows, [params["feature"]], TWO_FOLDS), BoostingSettings(
            trees=1, depth=2, rate=1.0
        )

    monkeypatch.setattr(Experiment, "cross_validate_all", cross_validate_after_barrier)
    plan = SearchPlan(None, {"feature": Choice(("x", "z"))}, "log_loss")
    result = run_search(spark, plan, build_trial, str(tmp_path))
    informative_loss, uninformative_loss = map(result.score_of, result.trials)
    assert informative_loss < uninformative_loss
