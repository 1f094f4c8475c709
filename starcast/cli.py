"""Command-line interface: ``python -m starcast <job> [options]``.

Options are generated from each job's function signature, so the two stay in sync.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from types import NoneType, UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from starcast.models.factors import FactorSettings
from starcast.plans import (
    effects,
    evaluation,
    exploration,
    factorization,
    features,
    ingest,
    neighbourhood,
    predictions,
    preparation,
    recommendations,
    sensitivity,
    serving,
    splits,
    study,
    tuning,
    updates,
)
from starcast.session import build_session
from starcast.sources.outputs import publish, read_output
from starcast.streaming import feed
from starcast.streaming import ingest as streaming_ingest

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    ingest,
    preparation,
    exploration,
    features,
    splits,
    effects,
    predictions,
    evaluation,
    sensitivity,
    tuning,
    factorization,
    neighbourhood,
    recommendations,
    study,
    serving,
    updates,
    streaming_ingest,
    feed,
)


def show(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Print a table that a job has published."""
    return read_output(spark, folder).table(table)


def jobs() -> dict[str, Job]:
    """Find public functions that return a DataFrame and take ``spark`` or are named ``run_*``."""
    jobs_by_name = {}
    for module in _JOB_MODULES:
        for name, member in vars(module).items():
            if (
                name.startswith("_")
                or getattr(member, "__module__", None) != module.__name__
            ):
                continue
            signature = inspect.signature(member)
            is_entry_point = "spark" in signature.parameters or name.startswith("run_")
            if is_entry_point and signature.return_annotation is DataFrame:
                jobs_by_name[name] = member
    return jobs_by_name


def _factor_settings(text: str) -> FactorSettings:
    dim, user_penalty, movie_penalty = text.split(",")
    return FactorSettings(int(dim), float(user_penalty), float(movie_penalty))


def _get_argument_options(annotation: Any) -> dict[str, Any]:
    if get_origin(annotation) is UnionType:
        (annotation,) = set(get_args(annotation)) - {NoneType}
    if get_origin(annotation) is Sequence:
        return {**_get_argument_options(get_args(annotation)[0]), "nargs": "+"}
    if annotation is DataFrame:
        return {"metavar": "PARQUET_PATH"}
    if annotation is FactorSettings:
        return {"type": _factor_settings, "metavar": "DIM,USER_PENALTY,MOVIE_PENALTY"}
    return {"type": annotation}


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    return [
        param
        for param in inspect.signature(job).parameters.values()
        if param.name != "spark"
    ]


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        "starcast", description="Rating prediction jobs on Spark."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in {**jobs(), "show": show}.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        for param in _get_job_parameters(job):
            subparser.add_argument(
                f"--{param.name.replace('_', '-')}",
                required=param.default is param.empty,
                default=param.default,
                **_get_argument_options(param.annotation),
            )
        subparser.add_argument(
            "--save-to", help="publish the result as the table 'result' here"
        )
        subparser.add_argument(
            "--print-rows", type=int, default=50, help="default: %(default)s"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job and print the first rows of its result."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("starcast").setLevel(logging.INFO)
    spark = build_session()

    job_kwargs = (
        {"spark": spark} if "spark" in inspect.signature(args.job).parameters else {}
    )
    for param in _get_job_parameters(args.job):
        value = getattr(args, param.name)
        is_dataframe = param.annotation is DataFrame
        job_kwargs[param.name] = spark.read.parquet(value) if is_dataframe else value
    result = args.job(**job_kwargs)
    if args.save_to:
        result = publish(spark, args.save_to, result=result).table("result")
    result.show(args.print_rows, truncate=60)
