"""Run loads, reports and queries from the command line."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from tallyhouse.catalog import all_jobs, is_load_job
from tallyhouse.operators.quality import DataQualityError
from tallyhouse.plans.activity.gaps import repair_days
from tallyhouse.plans.activity.loads import load_days
from tallyhouse.plans.activity.receipts import load_receipts
from tallyhouse.plans.games.loads import load_games, refresh_reports
from tallyhouse.plans.graph.loads import load_edges, load_graph
from tallyhouse.plans.ingest.api import fetch_pages
from tallyhouse.plans.ingest.deliveries import ingest_delivery
from tallyhouse.plans.players.loads import load_seasons
from tallyhouse.plans.warehouse.upkeep import (
    fold_logs,
    list_gaps,
    list_retired,
    rebucket_table,
)
from tallyhouse.plans.warehouse.views import query
from tallyhouse.session import build_session
from tallyhouse.sources.raw import SourceError
from tallyhouse.sources.tables import LoadOrderError
from tallyhouse.streaming.datelist_handover import adopt_datelists

LOADERS = (
    load_seasons,
    load_days,
    load_receipts,
    load_games,
    load_edges,
    load_graph,
    ingest_delivery,
    fetch_pages,
    adopt_datelists,
)
MAINTENANCE_COMMANDS = (
    list_gaps,
    repair_days,
    refresh_reports,
    rebucket_table,
    fold_logs,
    list_retired,
)

# CLI option parser for each supported parameter type. Other types can only be passed from Python.
OPTION_TYPES = {str: str, int: int, float: float, date: date.fromisoformat}


def _argparse_kwargs(annotation: object) -> dict | None:
    """Return the ``add_argument`` kwargs for a type annotation, or None if it is unsupported."""
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    for option_type, converter in OPTION_TYPES.items():
        if annotation in (option_type, option_type | None):
            return {"type": converter}
        if annotation == tuple[option_type, ...]:
            return {"type": converter, "nargs": "+"}
    return None


def _add_options(parser: argparse.ArgumentParser, function: Callable) -> None:
    """Add a CLI option for each function parameter with a supported type.

    Load jobs require ``--warehouse`` because a scratch directory would be deleted on exit.
    """
    for parameter in inspect.signature(function).parameters.values():
        kwargs = _argparse_kwargs(parameter.annotation)
        if kwargs is None:
            continue
        is_load_target = parameter.name == "warehouse" and is_load_job(function)
        if is_load_target or parameter.default is inspect.Parameter.empty:
            kwargs["required"] = True
        else:
            kwargs |= {"default": parameter.default, "help": "default: %(default)s"}
        parser.add_argument(f"--{parameter.name.replace('_', '-')}", **kwargs)


def build_parser(functions: Sequence[Callable] = ()) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per function, using its docstring as help text.

    Defaults to the warehouse commands when ``functions`` is empty.
    """
    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    for function in functions or (
        *LOADERS,
        *MAINTENANCE_COMMANDS,
        query,
        *all_jobs().values(),
    ):
        docstring = inspect.getdoc(function).replace("``", "")
        summary = docstring.splitlines()[0]
        subparser = subparsers.add_parser(
            function.__name__, help=summary, description=docstring
        )
        subparser.set_defaults(function=function)
        _add_options(subparser, function)
        if inspect.signature(function).return_annotation is DataFrame:
            subparser.add_argument(
                "--output", help="new folder for the whole result, as Parquet"
            )
    return parser


def main(argv: Sequence[str] | None = None, functions: Sequence[Callable] = ()) -> int:
    """Run one command. Return exit code 1 on a data quality, load order or source error."""
    options = vars(build_parser(functions).parse_args(argv))
    function = options.pop("function")
    output_path = options.pop("output", None)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    try:
        result = function(build_session(options.pop("master")), **options)
    except (DataQualityError, LoadOrderError, SourceError) as error:
        print(f"refused: {error}", file=sys.stderr)
        return 1
    if not isinstance(result, DataFrame):
        print(
            "\n".join(f"wrote {table} for {period}" for table, period in result)
            or "up to date"
        )
    elif output_path:
        result.write.parquet(output_path)
    else:
        result.show(truncate=60)
    return 0
