"""Generic CLI for running jobs, with options derived from their function signatures."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

Jobs = Mapping[str, Callable[..., DataFrame]]


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


# Job parameters with these type annotations are exposed as CLI arguments.
_ARGPARSE_OPTIONS_BY_TYPE = {
    "str": {"type": str},
    "str | None": {"type": str},
    "int": {"type": int},
    "float": {"type": float},
    "datetime": {"type": _instant},
    "Sequence[int]": {"type": int, "nargs": "+"},
}


def _build_parser(program: str, jobs: Jobs) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog=program, description="Run a job on Spark.")
    subparsers = parser.add_subparsers(title="jobs", metavar="job")
    for name, job in sorted(jobs.items()):
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        for parameter in inspect.signature(job).parameters.values():
            arg_options = _ARGPARSE_OPTIONS_BY_TYPE.get(parameter.annotation)
            if arg_options and parameter.default is parameter.empty:
                subparser.add_argument(parameter.name, **arg_options)
            elif arg_options:
                flag = f"--{parameter.name.replace('_', '-')}"
                subparser.add_argument(
                    flag,
                    default=parameter.default,
                    help="default: %(default)s",
                    **arg_options,
                )
        subparser.add_argument(
            "--result",
            help="write the result to this new Parquet folder instead of showing it",
        )
    return parser


def run_command(program: str, jobs: Jobs, argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = _build_parser(program, jobs)
    options = vars(parser.parse_args(argv))
    if "job" not in options:
        parser.print_help()
        return
    job = options.pop("job")
    result_dir = options.pop("result")
    builder = SparkSession.builder.appName(f"{program} {job.__name__}").config(
        "spark.ui.enabled", "false"
    )
    result_df = job(builder.getOrCreate(), **options)
    if result_dir:
        result_df.write.parquet(result_dir)
    else:
        result_df.show(truncate=40)
