"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from starload.filesystem import FileSystem
from starload.models import queries as model_queries
from starload.plans import corrections, table_loads
from starload.plans import queries as plan_queries
from starload.plans.adopt import adopt_database
from starload.plans.chain import refresh_dashboard
from starload.plans.extract import (
    NOT_STARTED,
    export_months,
    extract_months,
    rewind_cursor,
)
from starload.plans.initial_load import load_history
from starload.plans.load import LoadReport, open_loader
from starload.plans.publish import publication_report, publish_warehouse
from starload.quality import queries as quality_queries
from starload.reports import queries as report_queries
from starload.schema import SKIPPED
from starload.session import build_session
from starload.sources.csv_files import read_feed, read_header, read_lookup
from starload.sources.database import Database
from starload.sources.landing import FEED_HEADER, LandingFolder
from starload.sources.warehouse import Warehouse
from starload.streaming import queries as stream_queries
from starload.streaming.landing import stream_into_warehouse

# Exit code for a run that completed but rejected or skipped files.
EXIT_FILES_REJECTED = 3

_ARGUMENTS = {
    "source": {"help": "the publisher's CSV file, or a folder of CSV parts"},
    "landing": {"help": "the folder in which monthly deliveries wait"},
    "files": {"help": "a folder of deliveries, which are only read"},
    "lookup": {"help": "a CSV file with the columns name, latitude and longitude"},
    "warehouse": {"help": "the warehouse folder"},
    "target": {
        "help": "the warehouse folder, or the JDBC address of a database that holds the star"
    },
    "url": {"help": "the database's JDBC address"},
    "name": {"help": "a query, as listed by the 'queries' command"},
    "folder": {"help": "a snapshot folder; for reports, a warehouse folder will do"},
    "--start": {
        "required": True,
        "metavar": "YYYY-MM",
        "help": "the first month, until one has been exported",
    },
    "--catch-up": {
        "action": "store_true",
        "help": "export all new months, not just the next",
    },
    "--skip-gaps": {
        "action": "store_true",
        "help": "go on past a month that the source lacks",
    },
    "--to": {
        "default": NOT_STARTED,
        "metavar": "YYYY-MM",
        "help": "the last month to count as exported; else none",
    },
    "--max-files": {
        "type": int,
        "metavar": "N",
        "help": "take only the N oldest deliveries",
    },
    "--by-name": {
        "action": "store_true",
        "help": "order by name, not age; use it for months exported together",
    },
    "--checkpoint": {
        "required": True,
        "metavar": "FOLDER",
        "help": "where the stream keeps its progress",
    },
    "--every": {
        "metavar": "INTERVAL",
        "help": "keep running, e.g. '10 seconds'; else stop when drained",
    },
    "--like": {
        "metavar": "CSV",
        "help": "a file with the usual header of the deliveries",
    },
    "--properties": {
        "metavar": "FILE",
        "help": "key=value lines for the connection, such as user and password",
    },
    "--verify": {
        "action": "store_true",
        "help": "read all tables back, and count what arrived and what did not",
    },
    "--output": {
        "metavar": "FOLDER",
        "help": "write the result there as Parquet instead of showing its head",
    },
}


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions that run against a snapshot directory, keyed by name."""
    modules = (
        plan_queries,
        quality_queries,
        report_queries,
        model_queries,
        stream_queries,
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and list(inspect.signature(function).parameters)[:2] == ["spark", "folder"]
    }


def _extract(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the source's next month into the landing folder."""
    max_months = None if args.catch_up else 1
    months = extract_months(
        spark, args.source, args.start, args.landing, max_months, args.skip_gaps
    )
    print("exported:", ", ".join(months) or "nothing")


def _rewind(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rewind the extract cursor so that corrected months are exported again."""
    rewind_cursor(spark, args.landing, args.to)


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export all months of the source into the landing folder."""
    export_months(_read_source(spark, args), args.landing)


def _load(spark: SparkSession, args: argparse.Namespace) -> int:
    """Load the pending deliveries into the warehouse."""
    loader = open_loader(
        spark,
        args.landing,
        args.lookup,
        _resolve_target(spark, args),
        by_name=args.by_name,
    )
    report = loader.run(args.max_files)
    return _print_load_report(report) or (EXIT_FILES_REJECTED if report.skipped else 0)


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load deliveries as they arrive."""
    header = (
        read_header(FileSystem(spark, args.like), args.like)
        if args.like
        else FEED_HEADER
    )
    loader = open_loader(spark, args.landing, args.lookup, _resolve_target(spark, args))
    stream_into_warehouse(
        loader, args.checkpoint, header, args.every
    ).awaitTermination()


def _initial_load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the warehouse from the full source, quarantining invalid rows."""
    load_history(
        _read_source(spark, args),
        read_lookup(spark, args.lookup),
        Warehouse(spark, args.warehouse),
    )


def _refresh(spark: SparkSession, args: argparse.Namespace) -> int:
    """Extract all new months, load them, and report sales per month and province."""
    result = refresh_dashboard(
        spark,
        args.source,
        args.start,
        args.landing,
        args.lookup,
        _resolve_target(spark, args),
    )
    _write_or_show(result.sales, args.output)
    return _print_load_report(result.load)


def _salvage(spark: SparkSession, args: argparse.Namespace) -> int:
    """Load the valid rows from rejected files and quarantine the rest."""
    feed_df, unreadable_files = LandingFolder(spark, args.files).rows()
    table_loads.load_valid_rows(_open_warehouse(spark, args), feed_df, args.lookup)
    return _print_unloaded_files("passed over", unreadable_files)


def _release(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append deferred facts whose dimension keys now exist."""
    print("released:", table_loads.release_deferred_facts(_open_warehouse(spark, args)))


def _restate(spark: SparkSession, args: argparse.Namespace) -> int:
    """Overwrite loaded months with their latest redelivery."""
    feed_df, unreadable_files = LandingFolder(spark, args.files).rows()
    corrections.restate_months(_open_warehouse(spark, args), feed_df)
    return _print_unloaded_files("passed over", unreadable_files)


def _add_late(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill late-arriving source rows into months that are already loaded."""
    corrections.backfill_late_rows(
        _open_warehouse(spark, args), _read_source(spark, args)
    )


def _repair(spark: SparkSession, args: argparse.Namespace) -> None:
    """Deduplicate facts that were loaded twice."""
    _write_or_show(
        corrections.repair_duplicates(_open_warehouse(spark, args).facts).filter(
            "repaired"
        ),
        args.output,
    )


def _relabel(spark: SparkSession, args: argparse.Namespace) -> None:
    """Repair months whose facts have variant ids that do not match the source."""
    _write_or_show(
        corrections.repair_variant_ids(
            _open_warehouse(spark, args), _read_source(spark, args)
        ),
        args.output,
    )


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Sync the warehouse to a relational database."""
    warehouse = Warehouse(spark, args.warehouse)
    database = _open_database(spark, args.url, args)
    print(
        "published months:", ", ".join(publish_warehouse(warehouse, database)) or "none"
    )
    if args.verify:
        publication_report(warehouse.read_tables(), database).show()


def _adopt(spark: SparkSession, args: argparse.Namespace) -> None:
    """Initialize a warehouse from the tables of a relational database."""
    adopt_database(
        _open_database(spark, args.url, args), Warehouse(spark, args.warehouse)
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a check, report, model or dry run."""
    _write_or_show(discover_queries()[args.name](spark, args.folder), args.output)


_COMMANDS = {
    "extract": (_extract, "source landing --start --catch-up --skip-gaps"),
    "rewind": (_rewind, "landing --to"),
    "backfill": (_backfill, "source landing"),
    "load": (_load, "landing lookup target --max-files --by-name --properties"),
    "watch": (_watch, "landing lookup target --checkpoint --every --like --properties"),
    "initial-load": (_initial_load, "source lookup warehouse"),
    "refresh": (_refresh, "source landing lookup target --start --output --properties"),
    "salvage": (_salvage, "files lookup warehouse"),
    "release": (_release, "warehouse"),
    "restate": (_restate, "files warehouse"),
    "add-late": (_add_late, "source warehouse"),
    "repair": (_repair, "warehouse --output"),
    "relabel": (_relabel, "source warehouse --output"),
    "publish": (_publish, "warehouse url --properties --verify"),
    "adopt": (_adopt, "url warehouse --properties"),
    "query": (_query, "name folder --output"),
}


def _read_source(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return read_feed(spark, args.source)


def _open_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse).existing()


def _resolve_target(spark: SparkSession, args: argparse.Namespace) -> str | Database:
    return (
        _open_database(spark, args.target, args)
        if args.target.startswith("jdbc:")
        else args.target
    )


def _open_database(spark: SparkSession, url: str, args: argparse.Namespace) -> Database:
    lines = (
        Path(args.properties).read_text(encoding="utf-8").splitlines()
        if args.properties
        else []
    )
    return Database(
        spark, url, dict(line.split("=", 1) for line in lines if "=" in line)
    )


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=40)


def _print_load_report(report: LoadReport) -> int:
    for file in report.files:
        if file.outcome != SKIPPED:
            counts = ", ".join(
                f"{name} {count}"
                for name, count in file._asdict().items()
                if isinstance(count, int)
            )
            print(f"{file.file_name}: {file.outcome}, {counts}")
    print("loaded:", ", ".join(report.loaded) or "nothing")
    exit_code = _print_unloaded_files("rejected", report.rejected)
    _print_unloaded_files("skipped", report.skipped)
    return exit_code


def _print_unloaded_files(outcome: str, reasons: Mapping[str, str]) -> int:
    for name, reason in reasons.items():
        print(f"{outcome}: {name} ({reason})")
    return EXIT_FILES_REJECTED if reasons else 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="starload", description="A star-schema warehouse of monthly sales."
    )
    parser.add_argument(
        "--master", help="a Spark master; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for argument in arguments.split():
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    subparsers.add_parser("queries", help="List the queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "queries":
        for name, function in discover_queries().items():
            print(f"{name:34}{inspect.getdoc(function).splitlines()[0]}")
        return 0
    if args.command == "query" and args.name not in discover_queries():
        parser.error(f"there is no query {args.name!r}; 'starload queries' lists them")
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    handler, _ = _COMMANDS[args.command]
    try:
        return handler(build_session(args.master), args) or 0
    except (FileNotFoundError, FileExistsError, ValueError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
