"""Run any job from the command line."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from dataclasses import asdict
from types import ModuleType

from pyspark.sql import DataFrame

from newsdesk import files
from newsdesk.cluster import build_session
from newsdesk.operators.baselines import BaselineSettings
from newsdesk.plans import (
    baselines,
    corpus,
    errors,
    experiments,
    histories,
    metrics,
    preparation,
    scoring,
    training,
    upkeep,
    vocabulary,
)
from newsdesk.plans.stages import TRAINING_SETTINGS
from newsdesk.sources.tables import write_table
from newsdesk.sources.versions import VersionStore
from newsdesk.streaming import feed, learning, monitoring

JOB_MODULES = (
    experiments,
    corpus,
    preparation,
    vocabulary,
    training,
    baselines,
    upkeep,
    scoring,
    metrics,
    errors,
    histories,
    feed,
    monitoring,
    learning,
)

# Accepted setting names, keyed by the name of the job's **kwargs parameter.
JOB_KWARGS = {
    "settings": TRAINING_SETTINGS,
    "baseline_settings": tuple(asdict(BaselineSettings())),
}


def find_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Find the public functions whose only required arguments are ``spark`` and ``data_dir``."""
    return {
        name: func
        for module in modules
        for name, func in inspect.getmembers(module, inspect.isfunction)
        if func.__module__ == module.__name__
        and not name.startswith("_")
        and _required_arguments(func) == ["spark", "data_dir"]
    }


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    jobs = find_jobs(modules)
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    job, settings = jobs[args.job], dict(args.set)
    unknown_settings = sorted(settings.keys() - _get_job_settings(job))
    if unknown_settings:
        parser.error(f"{args.job} has no settings {unknown_settings}")
    if "output_dir" in inspect.signature(job).parameters:
        settings["output_dir"] = args.output

    spark = build_session(args.master)
    result_df = job(spark, args.data, **settings)
    with VersionStore(spark, files.join(args.output, "rows")).publish() as folder:
        saved_df = write_table(result_df, folder, args.job)
    saved_df.show(args.show, truncate=60)
    print(f"All rows are in {folder}.")


def _build_parser(jobs: dict[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="newsdesk", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.add_argument(
            "--data", required=True, help="folder with the input tables"
        )
        subparser.add_argument(
            "--output", required=True, help="this job's own output folder"
        )
        subparser.add_argument(
            "--master", help="Spark master, if not run by spark-submit"
        )
        subparser.add_argument("--show", type=int, default=20, help="rows to print")
        subparser.add_argument(
            "--set",
            action="append",
            default=[],
            type=_setting,
            metavar="NAME=VALUE",
            help=f"JSON or plain text; settings: {', '.join(_get_job_settings(job).values()) or 'none'}",
        )
    return parser


def _setting(text: str) -> tuple[str, object]:
    name, value = text.split("=", 1)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _required_arguments(func: Callable) -> list[str]:
    parameters = inspect.signature(func).parameters.values()
    return [
        p.name for p in parameters if p.default is p.empty and p.kind != p.VAR_KEYWORD
    ]


def _get_job_settings(job: Callable) -> dict[str, str]:
    """Map each setting name to its help text. Only training jobs accept ``**kwargs``."""
    settings = {}
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.kind == parameter.VAR_KEYWORD:
            settings |= {field: field for field in JOB_KWARGS[name]}
        elif parameter.default is not parameter.empty and name != "output_dir":
            settings[name] = f"{name}={json.dumps(parameter.default)}"
    return settings
