"""Build and query a marketplace sales warehouse."""

import argparse
import inspect
import json
import logging
import os
import sys
from collections.abc import Callable, Mapping, Sequence
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame

from tillhouse.jobs.ingest import DEFAULT_MANIFEST
from tillhouse.jobs.publish import publish
from tillhouse.jobs.refresh import refresh
from tillhouse.jobs.sales_report import build_sales_report
from tillhouse.jobs.update import update_warehouse
from tillhouse.plans.layers import open_layers
from tillhouse.quality.gate import DataQualityError
from tillhouse.report.strict_times import UnreadableTimeError
from tillhouse.schemas import DWH
from tillhouse.session import build_session
from tillhouse.sources.csv_records import BrokenQuotingError
from tillhouse.sources.database import Database, NoConnectionError
from tillhouse.sources.exports import MissingColumnsError
from tillhouse.sources.warehouse import Warehouse

# A JDBC URL may hold a password, so it can come from the environment instead of the command line.
JDBC_URL_ENV_VAR = "TILLHOUSE_JDBC_URL"

_QUERY_PACKAGES = (
    "plans",
    "quality",
    "report",
    "marts",
    "sketches",
    "incremental",
    "streaming",
    "learning",
    "jobs",
)
_FATAL_ERRORS = (
    BrokenQuotingError,
    DataQualityError,
    MissingColumnsError,
    NoConnectionError,
    UnreadableTimeError,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command. Return 0 on success, or 1 on a data or configuration error."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    try:
        arguments.run(arguments)
    except _FATAL_ERRORS as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def available_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of all ``queries`` modules, keyed by name."""
    modules = [
        import_module(f"tillhouse.{package}.queries") for package in _QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _refresh(arguments: argparse.Namespace) -> None:
    """Reload all three layers from a folder of CSV exports."""
    spark = build_session()
    if arguments.target.startswith("jdbc:"):
        database = Database(spark, arguments.target, dict(arguments.option))
        refresh(
            arguments.csv_folder, database, arguments.manifest, arguments.time_format
        )
        return
    warehouse = Warehouse(spark, arguments.target)
    refresh(arguments.csv_folder, warehouse, arguments.manifest, arguments.time_format)
    if arguments.register:
        warehouse.register(DWH, arguments.register)


def _update(arguments: argparse.Namespace) -> None:
    """Apply a Parquet batch of order updates to an existing warehouse."""
    spark = build_session()
    update_warehouse(
        Warehouse(spark, arguments.target), spark.read.parquet(arguments.updates)
    )


def _report(arguments: argparse.Namespace) -> None:
    """Print KPIs, quality findings and price statistics for a folder of CSV exports."""
    metrics_df = build_sales_report(
        build_session(), arguments.csv_folder, arguments.manifest
    )
    for metric, value in metrics_df.collect():
        print(
            f"{metric:<45}{'undefined' if value is None else format(value, ',.2f'):>20}"
        )


def _publish(arguments: argparse.Namespace) -> None:
    """Replace the star schema in a relational database."""
    spark = build_session()
    database = Database(
        spark, arguments.url, dict(arguments.option), {DWH: arguments.schema}
    )
    publish(open_layers(spark, arguments.folder).clean, database).require_written()


def _query(arguments: argparse.Namespace) -> None:
    """Run one query on a warehouse or a folder of Parquet exports."""
    query = available_queries()[arguments.name]
    if arguments.target and "target" not in inspect.signature(query).parameters:
        raise SystemExit(
            f"{arguments.name} keeps no state; use --output to store its result"
        )
    query_kwargs = {"target": arguments.target} if arguments.target else {}
    result_df = query(build_session(), arguments.folder, **query_kwargs)
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        result_df.show(arguments.rows, truncate=False)


def _queries(_: argparse.Namespace) -> None:
    """List the queries."""
    for name, query in available_queries().items():
        print(f"{name:<30}{inspect.getdoc(query).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler: Callable, *parents: argparse.ArgumentParser):
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    csv_parser = argparse.ArgumentParser(add_help=False)
    csv_parser.add_argument("csv_folder")
    csv_parser.add_argument(
        "--manifest",
        type=_read_manifest,
        default=DEFAULT_MANIFEST,
        help="JSON file that maps file names to raw tables (default: TABLE.csv)",
    )
    jdbc_parser = argparse.ArgumentParser(add_help=False)
    jdbc_parser.add_argument(
        "--option",
        type=lambda text: text.partition("=")[::2],
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="an option of Spark's JDBC source",
    )

    refresh_parser = add_command("refresh", _refresh, csv_parser, jdbc_parser)
    refresh_parser.add_argument("target", help="a folder or a JDBC URL")
    refresh_parser.add_argument(
        "--time-format",
        action="append",
        default=[],
        metavar="FORMAT",
        help="a further format of times, like 'DD/MM/YYYY HH:MM'; the first that fits counts",
    )
    refresh_parser.add_argument(
        "--register",
        metavar="DATABASE",
        help="make a folder's star schema queryable by this name",
    )

    update_parser = add_command("update", _update)
    update_parser.add_argument("updates")
    update_parser.add_argument("target", help="a refreshed folder")

    add_command("report", _report, csv_parser)

    publish_parser = add_command("publish", _publish, jdbc_parser)
    publish_parser.add_argument("folder")
    publish_parser.add_argument(
        "--url",
        default=os.environ.get(JDBC_URL_ENV_VAR),
        help=f"JDBC URL (default: ${JDBC_URL_ENV_VAR})",
    )
    publish_parser.add_argument("--schema", default=DWH)

    query_parser = add_command("query", _query)
    query_parser.add_argument("name", choices=available_queries(), metavar="name")
    query_parser.add_argument("folder")
    query_parser.add_argument(
        "--target", help="where the query keeps its tables, model or checkpoint"
    )
    query_parser.add_argument("--output", help="a new Parquet folder for the result")
    query_parser.add_argument(
        "--rows", type=int, default=20, help="rows to print without --output"
    )

    add_command("queries", _queries)
    return parser


def _read_manifest(path: str) -> Mapping[str, str]:
    return json.loads(Path(path).read_text(encoding="utf-8"))
