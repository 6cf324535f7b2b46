"""Run a job from the command line. The job's keyword arguments are exposed as CLI options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from typing import get_args, get_origin

from tallyhouse.plans import find_jobs
from tallyhouse.runtime.session import build_session, temporary_settings
from tallyhouse.sources.datasets import TABLE_SETTING_PREFIX
from tallyhouse.sources.tables import open_database, save_table


def _comma_separated(text: str) -> list[str]:
    return text.split(",") if text else []


def _pairs(text: str) -> dict[str, str]:
    return dict(pair.split("=", 1) for pair in _comma_separated(text))


_CONVERTERS = {
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    Sequence: _comma_separated,
    Mapping: _pairs,
}


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] | None = None
) -> None:
    options = vars(_build_parser(jobs or find_jobs()).parse_args(argv))
    job = options.pop("job")
    input_dir = options.pop("input_dir")
    output_dir = options.pop("output_dir")
    logging.basicConfig()
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    spark = build_session(options.pop("master"))

    with temporary_settings(
        spark,
        {
            TABLE_SETTING_PREFIX + name: table
            for name, table in options.pop("read").items()
        },
    ):
        if "output_dir" in inspect.signature(job).parameters:
            result = job(spark, input_dir, output_dir=output_dir, **options)
        else:
            result = job(spark, input_dir, **options)
            if output_dir:
                result = save_table(
                    result, f"{open_database(spark, output_dir)}.{job.__name__}"
                )
        if not output_dir:
            result.show()


def _build_parser(jobs: Mapping[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyhouse", description="Data jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in sorted(jobs.items()):
        docstring = inspect.getdoc(job)
        _add_options(
            subparsers.add_parser(
                name, help=docstring.splitlines()[0], description=docstring
            ),
            job,
        )
    return parser


def _add_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    parser.set_defaults(job=job)
    _, input_param, *option_params = inspect.signature(job).parameters.values()
    parser.add_argument("input_dir", metavar=input_param.name.upper())
    parser.add_argument(
        "--output-dir",
        help="where to store tables; without it the first rows are shown",
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit has set it"
    )
    parser.add_argument(
        "--read",
        type=_pairs,
        default={},
        metavar="DATASET=TABLE,...",
        help="tables to read instead",
    )
    for param in option_params:
        if param.name != "output_dir":
            param_type = param.annotation
            required = param.default is param.empty
            param_type = (
                get_origin(param_type)
                if get_origin(param_type) in _CONVERTERS
                else (get_args(param_type) or [param_type])[0]
            )
            parser.add_argument(
                f"--{param.name.replace('_', '-')}",
                type=_CONVERTERS.get(param_type, param_type),
                required=required,
                default=param.default,
                help=None if required else "default: %(default)s",
            )
