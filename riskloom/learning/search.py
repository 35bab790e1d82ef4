"""Cross-validated hyperparameter tuning by random search (Bergstra and Bengio, 2012) or grid search.

Each trial is saved when it completes. Rerunning a search on the same data skips completed trials,
so a search can be resumed after an interruption or extended with more trials.
"""

import hashlib
import json
import math
import random
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass, fields, replace
from itertools import batched, product, zip_longest
from typing import NamedTuple, Self

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from riskloom.learning.settings import REGRESSION, STANDARD, BoostingSettings
from riskloom.learning.validation import Experiment, validation_scores
from riskloom.runtime import parallel_map
from riskloom.sources.files import exists, read_json, write_json

_SETTING_NAMES = frozenset(setting.name for setting in fields(BoostingSettings))
_DRAWS_PER_TRIAL = 100


@dataclass(frozen=True)
class Range:
    """A numeric hyperparameter range: integers spaced by ``step`` if given, otherwise continuous."""

    low: float
    high: float
    step: int | None = None
    log: bool = False

    def draw(self, rng: random.Random) -> float:
        """Sample a value uniformly, or log-uniformly for a continuous range with ``log`` set."""
        if self.step:
            return rng.randrange(self.low, self.high + 1, self.step)
        if self.log:
            return math.exp(rng.uniform(math.log(self.low), math.log(self.high)))
        return rng.uniform(self.low, self.high)


@dataclass(frozen=True)
class Choice:
    """A discrete set of numeric or string values for a hyperparameter."""

    values: tuple

    def draw(self, rng: random.Random) -> object:
        """Sample one of the values uniformly."""
        return rng.choice(self.values)


@dataclass(frozen=True)
class SearchPlan:
    """A search space, a trial count and the objective metric, which is averaged across folds.

    If ``trials`` is None, the plan is a grid search and every range must be a ``Choice``. Ranges may
    also cover parameters other than model settings, such as the model type, for the job to handle.
    """

    trials: int | None
    ranges: Mapping[str, Range | Choice]
    metric: str
    maximise: bool = False
    base: BoostingSettings = STANDARD

    def narrowed(self, trials: int | None, **ranges: Range | Choice) -> Self:
        """Return a copy with a new trial count and the given ranges overridden."""
        return replace(self, trials=trials, ranges={**self.ranges, **ranges})

    def points(self) -> list[dict]:
        """Return a distinct parameter combination per trial. Adding trials extends the same sequence."""
        if self.trials is None:
            if not all(
                isinstance(param_range, Choice) for param_range in self.ranges.values()
            ):
                raise ValueError(
                    "Only choices can be searched in full; give a number of trials"
                )
            combinations = product(
                *(sorted(set(choice.values)) for choice in self.ranges.values())
            )
            return [dict(zip(self.ranges, values)) for values in combinations]
        rng = random.Random(self.base.seed)
        unique_samples = {}
        for _ in range(self.trials * _DRAWS_PER_TRIAL):
            unique_samples.setdefault(
                tuple(param_range.draw(rng) for param_range in self.ranges.values())
            )
            if len(unique_samples) == self.trials:
                return [dict(zip(self.ranges, values)) for values in unique_samples]
        raise ValueError(f"The ranges do not hold {self.trials} different settings")

    def candidates(self) -> list[BoostingSettings]:
        """Return the boosting settings for each trial."""
        return [settings_from_params(params, self.base) for params in self.points()]


def settings_from_params(
    params: Mapping[str, object], base: BoostingSettings
) -> BoostingSettings:
    """Return ``base`` overridden by ``params``, ignoring keys that are not model settings."""
    return replace(
        base,
        **{name: value for name, value in params.items() if name in _SETTING_NAMES},
    )


class Trial(NamedTuple):
    """One parameter combination, the resulting settings and their ``validation_scores``."""

    number: int
    point: dict
    settings: BoostingSettings
    scores: dict


@dataclass(frozen=True)
class SearchResult:
    """All trials of a search plan, in order."""

    plan: SearchPlan
    trials: list[Trial]

    def score_of(self, trial: Trial) -> float:
        """Return the trial's objective metric, averaged across folds."""
        return trial.scores["fold_mean"][self.plan.metric]

    @property
    def best(self) -> Trial:
        """The best-scoring trial. Ties go to the earliest trial."""
        return (max if self.plan.maximise else min)(self.trials, key=self.score_of)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per trial: settings, metric means and standard deviations, and ``is_best``."""
        best_number = self.best.number
        rows = [
            {"trial": number, **params, **asdict(settings), **scores["fold_mean"]}
            | {f"{metric}_std": value for metric, value in scores["fold_std"].items()}
            | {"is_best": number == best_number}
            for number, params, settings, scores in self.trials
        ]
        trials_df = spark.createDataFrame(pa.Table.from_pylist(rows))
        return trials_df.withColumns(
            {
                name: trials_df[name].cast("int")
                for name, dtype in trials_df.dtypes
                if dtype == "bigint"
            }
        )


# Maps a trial's parameters to the experiment and settings used to run it.
Setup = Callable[[dict], tuple[Experiment, BoostingSettings]]


def run_search(
    spark: SparkSession,
    plan: SearchPlan,
    setup: Setup,
    log_dir: str,
    batch_size: int = 3,
) -> SearchResult:
    """Cross-validate trials not yet logged in ``log_dir``, distributing each fit across the cluster.

    All folds of ``batch_size`` trials are fitted together and share passes over the data.
    Different experiments share no passes, so they run concurrently to use otherwise idle cores.
    """
    trial_params = plan.points()
    experiments, settings = zip(*map(setup, trial_params))
    paths = [
        f"{log_dir}/{_trial_key(*trial)}.json" for trial in zip(experiments, settings)
    ]
    pending = [index for index, path in enumerate(paths) if not exists(spark, path)]

    def run_trials(trial_indices: tuple[int, ...]) -> None:
        candidates = [settings[index] for index in trial_indices]
        for candidate_index, held_out in experiments[
            trial_indices[0]
        ].cross_validate_all(candidates):
            index = trial_indices[candidate_index]
            record = {
                "trial": index,
                "point": trial_params[index],
                "settings": asdict(settings[index]),
            }
            record |= {"scores": validation_scores(held_out), "plan": asdict(plan)}
            write_json(spark, paths[index], record)

    queues = [
        batched(
            [index for index in pending if experiments[index] is experiment], batch_size
        )
        for experiment in dict.fromkeys(experiments)
    ]
    for batches in zip_longest(*queues):
        parallel_map(spark, run_trials, filter(None, batches))
    scores = [read_json(spark, path)["scores"] for path in paths]
    return SearchResult(
        plan, list(map(Trial, range(len(trial_params)), trial_params, settings, scores))
    )


def _trial_key(experiment: Experiment, settings: BoostingSettings) -> str:
    return hashlib.sha256(
        json.dumps([experiment.identity, asdict(settings)]).encode()
    ).hexdigest()[:32]


# Trial counts and search spaces for the standard searches.
ACCURACY_SEARCH = SearchPlan(
    trials=100,
    metric="accuracy",
    maximise=True,
    ranges={
        "trees": Range(50, 500, step=1),
        "depth": Range(5, 20, step=1),
        "rate": Range(0.01, 0.2),
        "row_share": Range(0.5, 1.0),
        "column_share": Range(0.5, 1.0),
        "l1": Range(0.1, 10.0),
        "l2": Range(0.1, 10.0),
    },
)
_WIDE_RANGES = {
    "rate": Range(1e-8, 1.0, log=True),
    "row_share": Range(0.2, 1.0),
    "column_share": Range(0.2, 1.0),
    "l1": Range(1e-8, 1.0, log=True),
    "l2": Range(1e-8, 0.5, log=True),
    "min_child": Range(1, 10, step=1),
    "min_gain": Range(1e-8, 1.0, log=True),
    "bins": Range(256, 10_000, step=1),
}
LOG_LOSS_SEARCH = SearchPlan(
    trials=100,
    metric="log_loss",
    ranges={
        "trees": Range(50, 500, step=1),
        "depth": Range(5, 13, step=2),
        **_WIDE_RANGES,
        "default_weight": Range(1e-5, 100.0, log=True),
    },
)
REGRESSION_SEARCH = SearchPlan(
    trials=500,
    metric="mae",
    base=REGRESSION,
    ranges={
        "trees": Range(100, 400, step=1),
        "depth": Range(3, 11, step=2),
        **_WIDE_RANGES,
    },
)
MODEL_CHOICE_SEARCH = SearchPlan(
    trials=None,
    metric="accuracy",
    maximise=True,
    ranges={
        "model_kind": Choice(("indicators", "level_sets", "rates")),
        "default_weight": Choice((1.0, 1.5)),
    },
)
