"""Command-line interface with one subcommand per job, exposing the job's parameters as options."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, replace
from datetime import date
from types import ModuleType

from riskloom.learning.datasets import FeatureSet
from riskloom.learning.feature_sets import FEATURE_SETS
from riskloom.learning.models import DirectTrainer, RateTrainer, Trainer
from riskloom.learning.search import Choice, Range, SearchPlan
from riskloom.learning.settings import BoostingSettings
from riskloom.learning.validation import Split
from riskloom.operators.encoding import FeatureRoles
from riskloom.plans import (
    datasets,
    encoding,
    evaluation,
    explanation,
    features,
    forecasts,
    ingestion,
    maintenance,
    populations,
    predictions,
    profiling,
    relevance,
    scoring,
    streams,
    trained_models,
    tuning,
    validation,
)
from riskloom.runtime import build_session
from riskloom.sources.outputs import JobOutput

_JOB_MODULES = (
    ingestion,
    profiling,
    populations,
    relevance,
    features,
    encoding,
    datasets,
    forecasts,
    validation,
    tuning,
    scoring,
    trained_models,
    predictions,
    evaluation,
    explanation,
    maintenance,
    streams,
)


def discover_jobs(*modules: ModuleType) -> dict[str, Callable]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


JOBS = discover_jobs(*_JOB_MODULES)


def _roles(text: str, default: FeatureRoles) -> FeatureRoles:
    return FeatureRoles.from_dict(asdict(default) | json.loads(text))


def _feature_set(text: str, default: FeatureSet) -> FeatureSet:
    if text in FEATURE_SETS:
        return FEATURE_SETS[text]
    return replace(default, roles=_roles(text, default.roles))


def _search_plan(text: str, default: SearchPlan) -> SearchPlan:
    overrides = json.loads(text)
    trials = overrides.pop("trials", default.trials)
    ranges = {
        name: Choice(tuple(values)) if isinstance(values, list) else Range(**values)
        for name, values in overrides.items()
    }
    return default.narrowed(trials, **ranges)


def _trainer(text: str, _default: type[Trainer]) -> type[Trainer]:
    if text not in ("direct", "rates"):
        raise ValueError(text)
    return RateTrainer if text == "rates" else DirectTrainer


# Maps each parameter type to its metavar and a parser that takes the option text and the default value.
_OPTION_PARSERS: dict[object, tuple[str, Callable]] = {
    str: ("TEXT", lambda text, _: text),
    str | None: ("TEXT", lambda text, _: text),
    int: ("N", lambda text, _: int(text)),
    int | None: ("N", lambda text, _: int(text)),
    float: ("NUMBER", lambda text, _: float(text)),
    date: ("YYYY-MM-DD", lambda text, _: date.fromisoformat(text)),
    tuple[str, ...]: ("A,B", lambda text, _: tuple(text.split(","))),
    dict | None: ("JSON", lambda text, _: json.loads(text)),
    BoostingSettings: ("JSON", lambda text, default: default.updated(json.loads(text))),
    Split: ("JSON", lambda text, default: replace(default, **json.loads(text))),
    SearchPlan: ("JSON", _search_plan),
    FeatureRoles: ("JSON", _roles),
    FeatureSet: ("NAME|JSON", _feature_set),
    type[Trainer]: ("direct|rates", _trainer),
}


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    metavar, parse = _OPTION_PARSERS[parameter.annotation]

    def option(text: str) -> object:
        return parse(text, parameter.default)

    flag = "--" + parameter.name.replace("_", "-")
    is_required = parameter.default is parameter.empty
    subparser.add_argument(
        flag,
        type=option,
        metavar=metavar,
        default=argparse.SUPPRESS,
        required=is_required,
    )


def build_parser(jobs: Mapping[str, Callable] = JOBS) -> argparse.ArgumentParser:
    """Build the parser for all subcommands. JSON options override individual fields of the job's default."""
    parser = argparse.ArgumentParser(
        prog="riskloom", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("data_dir", help="the folder of input tables")
        subparser.add_argument(
            "output_dir", help="the folder for the table 'result' and other output"
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name not in ("spark", "data_dir", "output_dir"):
                _add_option(subparser, parameter)
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    """Run one job, write its output to the ``result`` table, and show the first rows."""
    options = vars(build_parser(jobs).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("riskloom").setLevel(logging.INFO)
    job = jobs[options.pop("job")]
    spark = build_session()
    output = JobOutput(spark, options["output_dir"])
    if "output_dir" not in inspect.signature(job).parameters:
        del options["output_dir"]
    output.write_table("result", job(spark, **options)).show()
