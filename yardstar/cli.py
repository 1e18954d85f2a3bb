"""Command-line interface. Run with `python -m yardstar COMMAND ...` or through spark-submit."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from yardstar.jobs import JOBS, STREAMS
from yardstar.model.operational import OPERATIONAL_TABLES
from yardstar.model.star import DIMENSIONS, FACTS, STAR_TABLES
from yardstar.plans import backfill, publish, run, staging
from yardstar.plans.load import StarLoader, begin_load
from yardstar.quality.constraints import check_staging
from yardstar.session import build_session
from yardstar.settings import DEFAULTS, Settings
from yardstar.sources.catalog import refresh_catalog, register_views
from yardstar.sources.database import Database
from yardstar.sources.extracts import Extracts, resolve_extracts
from yardstar.sources.warehouse import Warehouse
from yardstar.streaming.inbox import Inbox

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], DataFrame | None]

LAYERS = {"dimensions": DIMENSIONS, "facts": FACTS, "all": STAR_TABLES}


def _settings(arguments: Arguments) -> Settings:
    return Settings(
        **{field.name: getattr(arguments, field.name) for field in fields(Settings)}
    )


def _load_database_config(arguments: Arguments) -> Database | None:
    return arguments.connection and Database(
        **json.loads(arguments.connection.read_text())
    )


def run_command(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Build or update the whole warehouse: staging, dimensions, facts and reports."""
    source = arguments.source
    root = arguments.warehouse
    settings = _settings(arguments)
    if arguments.connection:
        return run.run_consolidated(
            spark, source, _load_database_config(arguments), root, settings
        )
    return run.run_warehouse(spark, source, root, settings, arguments.with_feed)


def resume_command(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Resume an interrupted run with its saved settings."""
    warehouse = Warehouse(spark, arguments.warehouse)
    run.continue_run(warehouse, _load_database_config(arguments))
    return run.row_counts(warehouse)


def extract_command(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Overwrite all 13 staging tables with the extracts and the accepted feed records."""
    return staging.extract_to_staging(spark, arguments.source, arguments.warehouse)


def extract_database_command(spark: SparkSession, arguments: Arguments) -> None:
    """Overwrite the home company's staged rows with those in its database."""
    database = _load_database_config(arguments)
    tables = [table for table in OPERATIONAL_TABLES if table.name in arguments.tables]
    staging.stage_from_database(
        Warehouse(spark, arguments.warehouse), database, tables, _settings(arguments)
    )


def load_command(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Load the dimensions, the facts or both from staging."""
    warehouse = Warehouse(spark, arguments.warehouse)
    settings = _settings(arguments)
    tables = LAYERS[arguments.tables]
    load_id = begin_load(warehouse, settings)
    StarLoader(
        warehouse,
        Extracts.in_staging(warehouse),
        settings,
        load_id,
        merge_facts=arguments.merge_facts,
    ).run(tables)
    refresh_catalog(warehouse)
    return backfill.summarize_load_changes(warehouse, tables, load_id)


def publish_command(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Rebuild the five reports from the stored star schema."""
    return publish.publish_reports(spark, Warehouse(spark, arguments.warehouse))


def check_command(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Check all staging tables against the operational constraints, and store the violations."""
    return check_staging(Warehouse(spark, arguments.warehouse))


def audit_command(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Check the keys of the stored star schema and count orphaned rows."""
    return publish.check_warehouse_references(
        spark, Warehouse(spark, arguments.warehouse)
    )


def stream_command(spark: SparkSession, arguments: Arguments) -> None:
    """Start or restart a streaming job on an inbox directory."""
    inbox = Inbox(arguments.inbox, arguments.poll_every)
    STREAMS[arguments.name](
        Warehouse(spark, arguments.warehouse), inbox
    ).awaitTermination()


def job_command(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Run one report, check, analysis or model on an extract directory or a warehouse."""
    if not (arguments.source or arguments.warehouse):
        raise SystemExit("Give the job a --source, a --warehouse or both")
    job = JOBS[arguments.name]
    settings = _settings(arguments)
    source = arguments.source or Warehouse(spark, arguments.warehouse)
    parameters = inspect.signature(job).parameters
    if "settings" not in parameters:
        source = resolve_extracts(spark, source).before(settings.extracted_before)
    optional_kwargs = {"root": arguments.warehouse, "settings": settings}
    return job(
        spark,
        source,
        **{
            name: value for name, value in optional_kwargs.items() if name in parameters
        },
    )


def sql_command(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Query the warehouse's tables by layer and name, such as dw.fato_locacao."""
    register_views(Warehouse(spark, arguments.warehouse))
    return spark.sql(arguments.query)


def catalog_command(spark: SparkSession, arguments: Arguments) -> None:
    """Register the star schema and reports in the catalog's dw schema, which each completed load then refreshes."""
    publish.create_catalog(Warehouse(spark, arguments.warehouse))


def status_command(spark: SparkSession, arguments: Arguments) -> None:
    """List each table's stored row count and locations, or the directories no longer referenced by any table."""
    warehouse = Warehouse(spark, arguments.warehouse)
    if arguments.superseded:
        print(*warehouse.superseded_folders(), sep="\n")
        return
    for name, version in sorted(warehouse.versions.items()):
        print(
            name,
            version.rows + sum(version.changes.values()),
            *warehouse.locations(version),
            sep="\t",
        )


def compact_command(spark: SparkSession, arguments: Arguments) -> None:
    """Compact a table built by many small loads into evenly sized files."""
    warehouse = Warehouse(spark, arguments.warehouse)
    warehouse.compact(arguments.table)
    refresh_catalog(warehouse, [warehouse.version(arguments.table)])


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).partition("\n")[0]


def build_parser() -> argparse.ArgumentParser:
    source_opts, warehouse_opts, settings_opts, output_opts = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    source_opts.add_argument(
        "--source",
        required=True,
        help="the folder with one <table>.parquet per extract",
    )
    warehouse_opts.add_argument(
        "--warehouse", required=True, help="the warehouse folder"
    )
    for flag, arg_type, help_text in (
        ("home-company", str, "the company whose vehicles are the own fleet"),
        (
            "as-of",
            datetime.fromisoformat,
            "the moment from which remaining days are counted",
        ),
        (
            "extracted-before",
            datetime.fromisoformat,
            "ignore rows extracted at or after this moment",
        ),
        ("first-day", date.fromisoformat, "the calendar's first day"),
        ("last-day", date.fromisoformat, "the calendar's last day"),
    ):
        default = getattr(DEFAULTS, flag.replace("-", "_"))
        settings_opts.add_argument(
            f"--{flag}",
            type=arg_type,
            default=default,
            help=f"{help_text} (default: {default})",
        )
    output_opts.add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )
    output_opts.add_argument(
        "--rows",
        type=int,
        default=100,
        help="how many rows to print if there is no --output",
    )

    parser = argparse.ArgumentParser(
        prog="yardstar", description="A Spark warehouse for car-rental companies."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Command, *parents: argparse.ArgumentParser, **kwargs
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=_get_docstring_summary(command), parents=parents, **kwargs
        )
        subparser.set_defaults(command=command)
        return subparser

    run_parser = add_command(
        "run", run_command, warehouse_opts, settings_opts, output_opts
    )
    run_parser.add_argument(
        "--source",
        help="the folder of extracts; without it the run starts from what is staged",
    )
    run_parser.add_argument(
        "--with-feed",
        action="store_true",
        help="stage all tables and load feed records too",
    )
    for command_parser in (
        run_parser,
        add_command("resume", resume_command, warehouse_opts, output_opts),
    ):
        command_parser.add_argument(
            "--connection",
            type=Path,
            help="a JSON file that names the home company's database",
        )
    add_command("extract", extract_command, source_opts, warehouse_opts, output_opts)

    table_names = [table.name for table in OPERATIONAL_TABLES]
    database_parser = add_command(
        "extract-database", extract_database_command, warehouse_opts, settings_opts
    )
    database_parser.add_argument(
        "--connection",
        type=Path,
        required=True,
        help="a JSON file: url, properties, connections",
    )
    database_parser.add_argument(
        "--tables", nargs="+", choices=table_names, default=table_names, metavar="TABLE"
    )

    load_parser = add_command(
        "load", load_command, warehouse_opts, settings_opts, output_opts
    )
    load_parser.add_argument("tables", choices=LAYERS)
    load_parser.add_argument(
        "--merge-facts",
        action="store_true",
        help="let stored facts follow later changes",
    )
    add_command("publish", publish_command, warehouse_opts, output_opts)
    add_command("check", check_command, warehouse_opts, output_opts)
    add_command("audit", audit_command, warehouse_opts, output_opts)

    stream_parser = add_command("stream", stream_command, warehouse_opts)
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument(
        "--inbox",
        required=True,
        help="the folder in which files arrive under <table>.parquet/",
    )
    stream_parser.add_argument(
        "--poll-every",
        help='such as "1 minute"; without it, take in what has arrived and stop',
    )

    jobs_help = "jobs:\n" + "\n".join(
        f"  {name}: {_get_docstring_summary(job)}" for name, job in JOBS.items()
    )
    job_parser = add_command(
        "job", job_command, settings_opts, output_opts, epilog=jobs_help
    )
    job_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    job_parser.add_argument("name", choices=JOBS, metavar="NAME")
    job_parser.add_argument(
        "--source",
        help="the folder of extracts to read; without it the job reads the warehouse",
    )
    job_parser.add_argument(
        "--warehouse",
        help="also where a load, check or model keeps the tables that it stores",
    )

    add_command("sql", sql_command, warehouse_opts, output_opts).add_argument("query")
    add_command("catalog", catalog_command, warehouse_opts)
    add_command("status", status_command, warehouse_opts).add_argument(
        "--superseded", action="store_true"
    )
    add_command("compact", compact_command, warehouse_opts).add_argument(
        "table", help="such as dw.fato_locacao"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    arguments = build_parser().parse_args(argv)
    result_df = arguments.command(build_session(arguments.master), arguments)
    if result_df is None:
        return
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        result_df.show(arguments.rows, truncate=False)
