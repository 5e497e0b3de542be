"""Command-line interface: ``tillsight <job> <folder> [options]``. A job's keyword arguments become its options."""

import argparse
import inspect
import json
import logging
from collections.abc import Mapping, Sequence
from dataclasses import is_dataclass
from datetime import date
from types import NoneType, UnionType
from typing import Any, get_args, get_origin

from pyspark.errors import AnalysisException

from tillsight.jobs import JOBS, Job
from tillsight.reporting import log
from tillsight.session import build_session
from tillsight.sources.files import publish, require_path_absent


def main(argv: Sequence[str] | None = None, jobs: Sequence[Job] = JOBS) -> int:
    """Run the selected job, show or save its result, and return the exit code."""
    options = vars(build_parser(jobs).parse_args(argv))
    job, master, conf, output_path, num_rows = map(
        options.pop, ("job", "master", "conf", "save", "show")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)

    spark = build_session(master, dict(conf))
    try:
        if output_path:
            require_path_absent(spark, output_path)
            publish(spark, output_path, job(spark, **options).write.parquet)
            log.info("Wrote %s", output_path)
        else:
            job(spark, **options).show(num_rows, truncate=60)
    except (ValueError, OSError, AnalysisException) as error:
        log.error("%s stopped: %s", job.__name__, error)
        return 1
    return 0


def build_parser(jobs: Sequence[Job] = JOBS) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="tillsight", description="Analytics jobs on Apache Spark."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for job in jobs:
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        _add_arguments(
            subparsers.add_parser(job.__name__, help=summary, description=description),
            job,
        )
    return parser


def _add_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.set_defaults(job=job)
    _, input_dir_param, *keyword_params = inspect.signature(job).parameters.values()
    parser.add_argument(input_dir_param.name)
    for param in keyword_params:
        parser.add_argument(
            "--" + param.name.replace("_", "-"),
            required=param.default is param.empty,
            default=argparse.SUPPRESS,
            help=(
                None
                if param.default in (param.empty, None)
                else f"default: {param.default}"
            ),
            **_argparse_options(param.annotation),
        )
    common = parser.add_argument_group("options of every job")
    common.add_argument(
        "--save",
        metavar="PATH",
        help="write the result as Parquet instead of showing it",
    )
    common.add_argument(
        "--show",
        metavar="ROWS",
        type=int,
        default=20,
        help="how many rows to show (default: 20)",
    )
    common.add_argument(
        "--master", help="the Spark master, if spark-submit doesn't set it"
    )
    common.add_argument(
        "--conf", metavar="KEY=VALUE", type=_setting, action="append", default=[]
    )


def _argparse_options(annotation: Any) -> dict[str, Any]:
    """Return the ``add_argument`` options for a type annotation. Mappings and dataclasses are parsed from JSON."""
    if isinstance(annotation, UnionType):
        (annotation,) = set(get_args(annotation)) - {NoneType}
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    if annotation is date:
        return {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    if get_origin(annotation) is Sequence:
        return {"type": get_args(annotation)[0], "nargs": "+"}
    if get_origin(annotation) is Mapping:
        return {
            "type": lambda text: _parse_json_argument(dict, text),
            "metavar": "JSON",
        }
    if is_dataclass(annotation):
        return {
            "type": lambda text: _parse_json_argument(annotation, text),
            "metavar": "JSON",
        }
    return {"type": annotation}


def _parse_json_argument(kind: type, text: str) -> Any:
    try:
        return kind(**json.loads(text))
    except (TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form KEY=VALUE")
    return key, value
