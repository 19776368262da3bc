"""Commands for running the database, dimension, event and maintenance jobs from a scheduler.

Every command resumes from persisted state, so it is safe to rerun after any failure.
Obsolete paths written by earlier runs are printed for the caller to delete.
"""

import os
import time
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Sequence
from contextlib import suppress
from dataclasses import fields, replace
from datetime import timedelta

from pyspark.sql import SparkSession

from laketier.operators.aggregates import MeasureSummary
from laketier.operators.file_listing import RETENTION
from laketier.operators.history import DimensionSpec
from laketier.plans.database_load import DatabaseLoad, LayerPaths, LoadSpec
from laketier.plans.dimension_load import CUSTOMERS, CUSTOMER_SCHEMA, DimensionLoad
from laketier.plans.event_job import EventJob, EventSpec
from laketier.plans.maintenance import maintain
from laketier.session import build_session
from laketier.sources.origins import DatabaseSource, FrameSource, Source
from laketier.sources.schemas import read_schema
from laketier.sources.table import Table
from laketier.streaming.feed import LIVE_TRIGGER_INTERVAL
from laketier.streaming.ingest import FILE_FORMATS, IngestSource, SchemaDriftPolicy

_EVENT_JOB_TASKS = {
    "all": EventJob.run,
    "ingest": EventJob.ingest,
    "deduplicate": EventJob.deduplicate,
    "resynchronize": EventJob.resynchronize,
    "history": EventJob.update_history,
    "summary": EventJob.publish_summary,
}
_LAYERS = [layer.name for layer in fields(LayerPaths)]


def main(arguments: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="laketier", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    for name, command, add_arguments in (
        ("database", _load_database, _add_database_arguments),
        ("dimension", _load_dimension, _add_dimension_arguments),
        ("events", _run_event_job, _add_event_arguments),
        ("maintain", _maintain, _add_maintenance_arguments),
    ):
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        subparser.add_argument(
            "--retention",
            type=_parse_hours,
            default=RETENTION,
            help="hours to keep superseded versions",
        )
        add_arguments(subparser)
    options = parser.parse_args(arguments)
    options.command(SparkSession.getActiveSession() or build_session(), options)


def _add_database_arguments(parser: ArgumentParser) -> None:
    add = parser.add_argument
    add("source", help="a JDBC address, or a folder of Parquet files")
    add("target", help="the folder for the layers, the control table and the log")
    add("--table", required=True, help="the name of the source table")
    add("--key", required=True, nargs="+", help="the columns that identify a record")
    add(
        "--watermark", required=True, help="the column with the time of the last change"
    )
    add(
        "--tie-breaker",
        nargs="+",
        default=(),
        help="columns that order versions of equal time",
    )
    add(
        "--rule",
        type=_parse_key_value,
        action="append",
        default=[],
        help="NAME=CONDITION for valid rows",
    )
    add(
        "--gold",
        nargs=3,
        metavar=("GROUP", "AVERAGED", "TOTALLED"),
        help="the gold aggregate",
    )
    add(
        "--lookback",
        type=_parse_hours,
        default=timedelta(),
        help="hours to read behind the mark",
    )
    add(
        "--capture-changes",
        action="store_true",
        help="publish bronze's and silver's changes",
    )
    add(
        "--rebuild",
        action="store_true",
        help="rebuild the layers from raw instead of loading",
    )
    add(
        "--jdbc-option",
        type=_parse_key_value,
        action="append",
        default=[],
        help="NAME=VALUE, such as user",
    )
    add(
        "--password-variable",
        help="the environment variable that holds the database password",
    )
    add(
        "--split-by",
        help="a numeric or time column by which connections share the read",
    )
    add("--connections", type=int, default=DatabaseSource.connections)
    for layer in _LAYERS:
        add(f"--{layer}-path", help=f"in place of TARGET/{layer}")


def _load_database(spark: SparkSession, options: Namespace) -> None:
    """Load a table's changed rows through raw, bronze and silver to gold."""
    spec = LoadSpec(
        keys=options.key,
        watermark=options.watermark,
        tie_breakers=options.tie_breaker,
        rules=dict(options.rule),
        lookback=options.lookback,
        retention=options.retention,
        capture_changes=options.capture_changes,
    )
    if options.gold:
        group_col, avg_col, sum_col = options.gold
        spec = replace(spec, summarize=MeasureSummary([group_col], avg_col, sum_col).of)
    path_overrides = {
        layer: path for layer in _LAYERS if (path := getattr(options, f"{layer}_path"))
    }
    paths = replace(LayerPaths.under(options.target), **path_overrides)
    load = DatabaseLoad(spark, paths, spec)
    if options.rebuild:
        load.rebuild()
    else:
        _print_paths(load.run(_build_source(spark, options)).expired)


def _build_source(spark: SparkSession, options: Namespace) -> Source:
    if not options.source.startswith("jdbc:"):
        return FrameSource.from_folder(spark, options.source, options.table)
    jdbc_options = dict(options.jdbc_option)
    if options.password_variable:
        jdbc_options["password"] = os.environ[options.password_variable]
    source = DatabaseSource(spark, options.source, options.table, jdbc_options)
    return replace(source, split_by=options.split_by, connections=options.connections)


def _add_dimension_arguments(parser: ArgumentParser) -> None:
    add = parser.add_argument
    add("source", help="the folder in which files land")
    add("target", help="the folder for the history, malformed lines and checkpoints")
    add("--format", choices=FILE_FORMATS, default="parquet")
    add(
        "--schema",
        help="a JSON document with the declared columns; by default a customer's",
    )
    add(
        "--key",
        nargs="+",
        default=CUSTOMERS.keys,
        help="the columns of the business key",
    )
    add(
        "--on-drift",
        type=SchemaDriftPolicy,
        choices=list(SchemaDriftPolicy),
        default=SchemaDriftPolicy.RESCUE,
    )
    add("--live", action="store_true", help="keep looking for new files until stopped")


def _load_dimension(spark: SparkSession, options: Namespace) -> None:
    """Stream newly landed files into a type 2 dimension."""
    schema = read_schema(spark, options.schema) if options.schema else CUSTOMER_SCHEMA
    source = IngestSource.from_folder(
        spark, options.source, options.format, schema, options.on_drift
    )
    load = DimensionLoad(
        spark, options.target, DimensionSpec(options.key), retention=options.retention
    )
    if options.live:
        load.start(source, LIVE_TRIGGER_INTERVAL, options.format).awaitTermination()
    else:
        _print_paths(load.run(source, options.format))


def _add_event_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "source", help="the folder in which Parquet files of events land"
    )
    parser.add_argument(
        "target", help="the folder for the job's tables and checkpoints"
    )
    parser.add_argument(
        "--on-drift",
        type=SchemaDriftPolicy,
        choices=list(SchemaDriftPolicy),
        default=SchemaDriftPolicy.RESCUE,
    )
    mode = parser.add_mutually_exclusive_group()
    mode.add_argument("--task", choices=_EVENT_JOB_TASKS, default="all")
    mode.add_argument(
        "--live", action="store_true", help="ingest and deduplicate until stopped"
    )


def _run_event_job(spark: SparkSession, options: Namespace) -> None:
    """Ingest and deduplicate event files, merge their history and publish daily counts."""
    spec = EventSpec(on_drift=options.on_drift, retention=options.retention)
    job = EventJob(spark, options.source, options.target, spec)
    if not options.live:
        _print_paths(_EVENT_JOB_TASKS[options.task](job) or ())
        return
    with job.live() as process_available, suppress(KeyboardInterrupt):
        while True:
            # Raises if either stream has failed.
            process_available()
            time.sleep(LIVE_TRIGGER_INTERVAL.total_seconds())


def _add_maintenance_arguments(parser: ArgumentParser) -> None:
    parser.add_argument("table", help="the folder of a table that no job is writing to")


def _maintain(spark: SparkSession, options: Namespace) -> None:
    """Compact a table, and print the paths that no retained version needs."""
    _print_paths(maintain(Table(spark, options.table), options.retention))


def _print_paths(paths: Sequence[str]) -> None:
    for path in paths:
        print(path)


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError("expected NAME=VALUE")
    return key, value


def _parse_hours(text: str) -> timedelta:
    return timedelta(hours=float(text))
