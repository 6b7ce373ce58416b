"""Command-line interface. Each job is a subcommand, with its keyword arguments as options."""

import argparse
import inspect
import typing
from collections.abc import Collection, Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from barsieve.catalog import JOBS, Job
from barsieve.session import build_session
from barsieve.sources.inputs import SCHEMAS, InputError, Locations, resolve_input_path
from barsieve.sources.leases import LeaseHeldError
from barsieve.sources.outputs import Outputs

OPTION_PARSERS = {str: str, int: int, float: float, date: date.fromisoformat}


def read_table(
    spark: SparkSession, data: Locations, output: str, name: str
) -> DataFrame:
    """Read the current content of a table that a job has stored."""
    return Outputs(spark, output).table(name).read()


COMMANDS = {**JOBS, "read_table": read_table}


def build_parser(
    jobs: Mapping[str, Job] = COMMANDS, inputs: Collection[str] = SCHEMAS
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="barsieve", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in jobs.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.partition("\n")[0], description=doc
        )
        subparser.set_defaults(job=job)
        _add_job_options(subparser, job)
        _add_common_options(subparser, inputs)
    return parser


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Job] = COMMANDS,
    inputs: Collection[str] = SCHEMAS,
) -> None:
    parser = build_parser(jobs, inputs)
    options = vars(parser.parse_args(argv))
    job, data_dir, overrides, master, save_path, show_rows = map(
        options.pop, ("job", "data", "input", "master", "save", "show")
    )
    locations = (
        {name: resolve_input_path(data_dir, name) for name in inputs}
        if data_dir
        else {}
    )
    try:
        result = job(build_session(master), locations | dict(overrides), **options)
    except (InputError, FileNotFoundError, LeaseHeldError) as error:
        parser.exit(1, f"barsieve: {error}\n")
    if save_path:
        result.write.parquet(save_path)
    elif show_rows:
        result.show(show_rows, truncate=False)


def _add_job_options(parser: argparse.ArgumentParser, job: Job) -> None:
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        option_type, *_ = typing.get_args(parameter.annotation) or (
            parameter.annotation,
        )
        required = parameter.default is parameter.empty
        parser.add_argument(
            "--" + parameter.name.replace("_", "-"),
            type=OPTION_PARSERS[option_type],
            required=required,
            default=parameter.default,
            help=(
                None
                if required or parameter.default is None
                else "default: %(default)s"
            ),
        )


def _add_common_options(
    parser: argparse.ArgumentParser, inputs: Collection[str]
) -> None:
    group = parser.add_argument_group("options of every job")
    group.add_argument(
        "--data", metavar="FOLDER", help="holds <input>.parquet for each input"
    )
    group.add_argument(
        "--input",
        metavar="NAME=PATH",
        type=partial(_parse_named_location, inputs),
        action="append",
        default=[],
        help="where one input lies, if not in --data",
    )
    group.add_argument("--master", help="Spark master, if not started by spark-submit")
    group.add_argument(
        "--save", metavar="FOLDER", help="write the result to a new Parquet folder"
    )
    group.add_argument(
        "--show", metavar="N", type=int, default=20, help="else print N rows of it"
    )


def _parse_named_location(inputs: Collection[str], text: str) -> tuple[str, str]:
    name, _, path = text.partition("=")
    if name not in inputs or not path:
        raise argparse.ArgumentTypeError(
            f"expected NAME=PATH with one of: {', '.join(inputs)}"
        )
    return name, path
