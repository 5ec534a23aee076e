"""Load, analyse and forecast migration statistics on Spark."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from panelflow.operators.reshape import union_with_label
from panelflow.plans.analysis import analyse_database, run_analysis
from panelflow.plans.etl import AlreadyLoaded, run_etl
from panelflow.plans.forecast import run_forecast
from panelflow.plans.refresh import run_full_refresh, run_incremental_refresh
from panelflow.queries import analysis, forecasts, ingest, jobs, warehouse
from panelflow.runtime import build_session
from panelflow.schema import OBSERVED_FACTS
from panelflow.sources.jdbc import Database
from panelflow.sources.tsv import UnorderedReleases, read_published_files
from panelflow.study import DEFAULT_STUDY, Study
from panelflow.warehouse.catalog import NotAQuery
from panelflow.warehouse.constraints import ConstraintViolation
from panelflow.warehouse.inspection import row_counts
from panelflow.warehouse.loading import merge_release
from panelflow.warehouse.provisioning import provision
from panelflow.warehouse.store import Warehouse

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (ingest, warehouse, analysis, forecasts, jobs)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}

_USER_ERRORS = (
    AlreadyLoaded,
    ConstraintViolation,
    FileNotFoundError,
    NotAQuery,
    UnorderedReleases,
)
_ARGUMENTS = {
    "--input": {"required": True, "help": "folder of published .gz files"},
    "--warehouse": {"required": True, "help": "location of the warehouse"},
    "--output": {"required": True, "help": "folder for the analysis tables"},
    "--members": {"help": "Parquet table of the countries to load (default: the EU)"},
    "--url": {"required": True, "help": "JDBC address of the database"},
    "--tables": {"required": True, "help": "folder of <table>.parquet inputs"},
    "statement": {"help": "SQL over the warehouse's tables and its balance view"},
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
}


def _study_from_args(args: argparse.Namespace) -> Study:
    return Study(args.first_year, args.last_year, args.horizon)


def _members(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    return spark.read.parquet(args.members) if args.members else None


def _create(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Create the warehouse if it is absent, and list its tables."""
    return row_counts(Warehouse(spark, args.warehouse).create().base_tables())


def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load a new warehouse from published files."""
    return run_etl(
        spark, args.input, args.warehouse, _members(spark, args), _study_from_args(args)
    )


def _analyse(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write the trend, correlation and cluster tables, from a warehouse or a database."""
    if args.url:
        return analyse_database(
            Database(spark, args.url), args.output, _study_from_args(args)
        )
    return run_analysis(
        spark, Warehouse(spark, args.warehouse), args.output, _study_from_args(args)
    )


def _forecast(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Replace the stored forecasts and write the quality report."""
    return run_forecast(spark, args.input, args.warehouse, _study_from_args(args))


def _refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Create, load, analyse and forecast, resuming after a stop."""
    paths = (args.input, args.warehouse, args.output)
    return run_full_refresh(
        spark, *paths, _members(spark, args), _study_from_args(args)
    )


def _merge(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge the newest published series into both facts of a loaded warehouse."""
    study = _study_from_args(args)
    target = Warehouse(spark, args.warehouse)
    archive = read_published_files(spark, args.input, study.datasets, need_all=False)
    merge_actions = {
        f.name: merge_release(target, f, archive, study).select("action")
        for f in OBSERVED_FACTS
    }
    return (
        union_with_label(merge_actions, "table_name")
        .groupBy("table_name", "action")
        .count()
    )


def _update(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge the published files into a loaded warehouse, and renew its forecasts."""
    return run_incremental_refresh(
        spark, args.input, args.warehouse, _study_from_args(args)
    )


def _export(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Copy the warehouse to a relational database, with all its keys, lengths and indexes."""
    source = Warehouse(spark, args.warehouse).open()
    return provision(
        Database(spark, args.url), source, source.folder / "quarantine/export"
    )


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a query against the warehouse. Statements that write are refused."""
    return Warehouse(spark, args.warehouse).open().sql(args.statement)


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a ready-made query over a folder of tables."""
    return QUERIES[args.name](spark, args.tables)


_COMMANDS = {
    "create": (_create, ["--warehouse"]),
    "load": (_load, ["--input", "--warehouse", "--members"]),
    "analyse": (_analyse, [("--warehouse", "--url"), "--output"]),
    "forecast": (_forecast, ["--input", "--warehouse"]),
    "refresh": (_refresh, ["--input", "--warehouse", "--output", "--members"]),
    "merge": (_merge, ["--input", "--warehouse"]),
    "update": (_update, ["--input", "--warehouse"]),
    "export": (_export, ["--warehouse", "--url"]),
    "sql": (_sql, ["--warehouse", "statement"]),
    "query": (_query, ["--tables", "name"]),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="panelflow", description=__doc__)
    subparsers = parser.add_subparsers(title="commands", required=True)
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            if isinstance(argument, str):
                subparser.add_argument(argument, **_ARGUMENTS[argument])
            else:
                exclusive_group = subparser.add_mutually_exclusive_group(required=True)
                for option in argument:
                    exclusive_group.add_argument(
                        option, help=_ARGUMENTS[option]["help"]
                    )
        if {"--input", "--output"} & set(arguments):
            subparser.add_argument(
                "--first-year", type=int, default=DEFAULT_STUDY.first_year
            )
            subparser.add_argument(
                "--last-year", type=int, default=DEFAULT_STUDY.last_year
            )
            subparser.add_argument("--horizon", type=int, default=DEFAULT_STUDY.horizon)
        subparser.add_argument(
            "--show", type=int, default=30, help="rows of the result to print"
        )
        subparser.add_argument(
            "--save", help="new folder for the whole result, as Parquet"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("panelflow").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session("panelflow")
    try:
        result = args.run(spark, args)
    except _USER_ERRORS as error:
        raise SystemExit(f"panelflow: {error}") from error
    if args.save:
        result.write.parquet(args.save)
        result = spark.read.parquet(args.save)
    result.show(args.show, truncate=False)
