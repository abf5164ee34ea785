"""Command-line interface with one subcommand per query or job, exposing optional parameters as flags."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from dataclasses import is_dataclass, replace
from datetime import date
from functools import partial
from typing import get_args

from weekbook.jobs.publish import WRITERS
from weekbook.operators.ordering import sort_rows
from weekbook.plans.dashboard.commentary import DEFAULT_TEMPLATES, Wording
from weekbook.registry import Query, get_commands, get_query_summary
from weekbook.session import build_session
from weekbook.sources import files

_OPTION_HELP = {
    "data_dir": "the folder that holds the input tables",
    "store_dir": "the folder that build_reporting_store wrote",
    "csv_dir": "the folder that holds ops, categories and targets as CSV",
    "first_day": "the first day of week 1, as in 2025-03-31",
    "plain_csv": "do not gzip the store's CSV files",
    "currency": "the sign to show before amounts",
    "wording": 'commentary to change, as in \'{"Cost per Order": {"observation": "An order cost {cost}."}}\'',
    "output_dir": "where to write; by default a new folder under spark.checkpoint.dir",
    "file_format": " or ".join(WRITERS),
    "limits": "limits to change, as in '{\"high_cost\": 55}'",
    "plan": "plan assumptions to change, as in '{\"weekly_growth\": 0.005}'",
    "weeks": "the last week to plan for",
    "database": "the catalog database for the tables and the view",
    "files_per_batch": "at most this many new files in one batch",
    "statement": "the Spark SQL to run",
    "strict": "fail on a region without parameters",
}


def _from_json(settings_class: type, text: str) -> object:
    try:
        return settings_class(**json.loads(text))
    except (TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(
            f"expected a JSON object with fields of {settings_class()}"
        ) from error


def _wording(text: str) -> dict[str, Wording]:
    try:
        return DEFAULT_TEMPLATES | {
            kpi: replace(DEFAULT_TEMPLATES[kpi], **overrides)
            for kpi, overrides in json.loads(text).items()
        }
    except (AttributeError, KeyError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(
            f"expected a JSON object with keys from {list(DEFAULT_TEMPLATES)}"
        ) from error


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected KEY=VALUE")
    return key, value


def _get_query_options(query: Query) -> list[inspect.Parameter]:
    return list(inspect.signature(query).parameters.values())[1:]


def _add_option(subparser: argparse.ArgumentParser, option: inspect.Parameter) -> None:
    if option.default is option.empty:
        subparser.add_argument(option.name, help=_OPTION_HELP.get(option.name))
        return
    flag = "--" + option.name.replace("_", "-")
    value_type = (get_args(option.annotation) or [option.annotation])[0]
    value_type = {"first_day": date.fromisoformat, "wording": _wording}.get(
        option.name, value_type
    )
    if value_type is bool:
        argument_kwargs = {"action": "store_true"}
    else:
        argument_kwargs = {
            "type": (
                partial(_from_json, value_type)
                if is_dataclass(value_type)
                else value_type
            )
        }
    subparser.add_argument(
        flag,
        default=option.default,
        help=_OPTION_HELP.get(option.name),
        **argument_kwargs,
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with a subcommand for each registered query and job."""
    parser = argparse.ArgumentParser(
        prog="weekbook", description="Weekly operations and finance reporting."
    )
    subparsers = parser.add_subparsers(
        title="queries and jobs", metavar="NAME", required=True
    )
    for name, query in sorted(get_commands().items()):
        subparser = subparsers.add_parser(
            name,
            help=get_query_summary(query).replace("%", "%%"),
            description=inspect.getdoc(query),
        )
        subparser.set_defaults(query=query)
        for option in _get_query_options(query):
            _add_option(subparser, option)
        subparser.add_argument(
            "--sort",
            metavar="KEYS",
            help="order of the result, as in --sort=-revenue,region",
        )
        subparser.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=20,
            help="how many rows to print",
        )
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the whole result to FOLDER/NAME instead",
        )
        subparser.add_argument("--save-as", choices=list(WRITERS), default="parquet")
        subparser.add_argument(
            "--master", help="the Spark master, if spark-submit does not name it"
        )
        subparser.add_argument(
            "--conf",
            metavar="KEY=VALUE",
            type=_setting,
            action="append",
            help="a Spark setting",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one query or job, and print or save its result."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("weekbook").setLevel(logging.INFO)

    options = {
        option.name: getattr(args, option.name)
        for option in _get_query_options(args.query)
    }
    spark = build_session(args.master, dict(args.conf or []))
    result = args.query(spark, **options)
    if args.sort:
        result = sort_rows(result, args.sort.split(","))
    if args.save:
        WRITERS[args.save_as](result, files.join(args.save, args.query.__name__))
    else:
        result.show(args.show, truncate=False)
