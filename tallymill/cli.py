"""Command-line interface: `tallymill <subject> <job> arguments...`.

A job is a plain function whose first parameter is a SparkSession. Its remaining parameters become CLI arguments, its
docstring becomes the help text, and its return value is printed to the console.
"""

import argparse
import datetime
import inspect
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from tallymill.plans.access_logs import jobs as access_log_jobs
from tallymill.plans.colours import jobs as colour_jobs
from tallymill.plans.comments import jobs as comment_jobs
from tallymill.plans.graph import jobs as graph_jobs
from tallymill.plans.pageviews import jobs as pageview_jobs
from tallymill.plans.points import jobs as point_jobs
from tallymill.plans.purchases import jobs as purchase_jobs
from tallymill.plans.tmax import jobs as tmax_jobs
from tallymill.plans.warehouse import jobs as warehouse_jobs
from tallymill.plans.weather import jobs as weather_jobs
from tallymill.plans.words import jobs as word_jobs
from tallymill.session import build_session
from tallymill.sources.filesystem import paths_overlap
from tallymill.sources.sinks import OUTPUT_FORMATS

JOB_MODULES = {
    "words": word_jobs,
    "comments": comment_jobs,
    "pageviews": pageview_jobs,
    "weather": weather_jobs,
    "logs": access_log_jobs,
    "graph": graph_jobs,
    "purchases": purchase_jobs,
    "points": point_jobs,
    "colours": colour_jobs,
    "tmax": tmax_jobs,
    "warehouse": warehouse_jobs,
}


def build_parser(
    modules: Mapping[str, ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per subject and job."""
    parser = argparse.ArgumentParser(prog="tallymill", description="Run a Spark job.")
    parser.add_argument(
        "--shown-rows",
        type=int,
        default=1000,
        help="the most rows of a report on the console",
    )
    subject_subparsers = parser.add_subparsers(required=True, metavar="subject")
    for name, module in modules.items():
        subject_parser = subject_subparsers.add_parser(
            name, help=module.__doc__, description=module.__doc__
        )
        job_subparsers = subject_parser.add_subparsers(required=True, metavar="job")
        for job in module.JOBS:
            job_parser = job_subparsers.add_parser(
                job.__name__.replace("_", "-"),
                help=job.__doc__,
                description=job.__doc__,
            )
            _add_arguments(job_parser, job)
    return parser


def _add_arguments(parser: argparse.ArgumentParser, job: Callable) -> None:
    parser.set_defaults(job=job)
    _session, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        arg_type = (
            datetime.date.fromisoformat
            if parameter.annotation is datetime.date
            else parameter.annotation
        )
        option = f"--{parameter.name.replace('_', '-')}"
        if parameter.default is parameter.empty:
            parser.add_argument(parameter.name, type=arg_type)
        elif arg_type is bool:
            parser.add_argument(option, action="store_true")
        else:
            choices = OUTPUT_FORMATS if parameter.name == "form" else None
            help_text = "default: '%(default)s'"
            parser.add_argument(
                option,
                type=arg_type,
                default=parameter.default,
                choices=choices,
                help=help_text,
            )


def main(
    argv: Sequence[str] | None = None, modules: Mapping[str, ModuleType] = JOB_MODULES
) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = build_parser(modules)
    arguments = vars(parser.parse_args(argv))
    job = arguments.pop("job")
    max_rows = arguments.pop("shown_rows")
    spark = build_session(f"{job.__module__}.{job.__name__}")
    if {"source", "output"} <= arguments.keys() and paths_overlap(
        spark, arguments["source"], arguments["output"]
    ):
        parser.error(
            "the output would replace the source or be read as part of it; choose another path"
        )
    result = job(spark, **arguments)
    for report in result if isinstance(result, tuple) else (result,):
        if isinstance(report, DataFrame):
            report.show(max_rows, truncate=False)
        elif report is not None:
            print(report)
