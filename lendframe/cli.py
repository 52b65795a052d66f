"""Run any job from the command line: ``python -m lendframe JOB DATA_DIR [options]``."""

import argparse
import inspect
import sys
import typing
from collections.abc import Callable, Sequence
from datetime import date, datetime
from types import ModuleType

from pyspark.sql import DataFrame

from lendframe.errors import LendframeError
from lendframe.plans import (
    comparison,
    end_to_end,
    evaluation,
    explaining,
    feature_store,
    features,
    ingest,
    monitoring,
    portfolio,
    preparation,
    quality,
    scoring,
    training,
    versions,
)
from lendframe.session import build_session
from lendframe.streaming import bureau, repayments, scores

JOB_MODULES = (
    ingest,
    quality,
    features,
    feature_store,
    preparation,
    training,
    comparison,
    evaluation,
    monitoring,
    versions,
    scoring,
    explaining,
    portfolio,
    end_to_end,
    repayments,
    bureau,
    scores,
)


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs keyed by name. A job is a public function that takes ``data_dir`` and returns a DataFrame."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and "data_dir" in function.__annotations__
        and function.__annotations__["return"] is DataFrame
    }


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    arg_type = (typing.get_args(parameter.annotation) or [parameter.annotation])[0]
    if arg_type is bool:
        parser.add_argument(flag, action="store_true")
        return
    parser.add_argument(
        flag,
        type=arg_type.fromisoformat if arg_type in (date, datetime) else arg_type,
        nargs="+" if typing.get_origin(parameter.annotation) is Sequence else None,
        default=parameter.default,
        help=None if parameter.default is None else "default: %(default)s",
    )


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing the job's keyword arguments as options."""
    parser = argparse.ArgumentParser(
        prog="lendframe", description="Loan-default analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        subparser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--result-dir", help="write the result as Parquet to this new folder"
        )
        subparser.add_argument(
            "--result-table", help="save the result as this new catalog table"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> int:
    """Run the selected job. The result is printed unless an output directory or table is specified."""
    options = vars(build_parser(modules).parse_args(argv))
    job = discover_jobs(modules)[options.pop("job")]
    result_dir = options.pop("result_dir")
    result_table = options.pop("result_table")
    try:
        result = job(build_session(), **options)
    except LendframeError as error:
        print(f"lendframe: {error}", file=sys.stderr)
        return 1
    if result_dir:
        result.write.parquet(result_dir)
    if result_table:
        result.write.saveAsTable(result_table)
    if not (result_dir or result_table):
        result.show(truncate=40)
    return 0
