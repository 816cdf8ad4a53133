"""Load and analyse solar readings and weather forecasts. Folders may be on any Hadoop file system.

A scheduler calls ``fetch`` and then ``run`` once an hour, with the same ``--output`` folder.
"""

from __future__ import annotations

import inspect
import json
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from heliospark import tables
from heliospark.catalog import QUERIES, run_on_store
from heliospark.feeds import FEEDS
from heliospark.operators.responses import filter_by_feeds
from heliospark.operators.spans import Span
from heliospark.operators.weather import Histories
from heliospark.plans import combined, extracts, maintenance, recovery
from heliospark.plans.csv_load import ALL_LOADS, ALL_TARGETS, load_csv_folders
from heliospark.plans.feed_run import SCHEDULED_LOADS, open_archive, run_feeds
from heliospark.plans.loads import ENERGY_UPSERT, POWER_UPSERT
from heliospark.session import build_session
from heliospark.sources.addresses import read_site_registry
from heliospark.sources.http_client import Endpoint, HttpClient
from heliospark.sources.jdbc_store import JdbcStore
from heliospark.sources.requests import build_run_requests
from heliospark.sources.services import HttpSource
from heliospark.sources.stores import Stores, publish
from heliospark.streaming import feeds, monitors, production, weather
from heliospark.streaming.jobs import read_parquet_stream

# Each stream's job, given a function that opens a table's arrivals, and the stores.
_STREAMS = {
    "readings": lambda read, stores: feeds.current_state_job(
        read(tables.PAYLOADS), stores
    ),
    "production-log": lambda read, stores: feeds.production_log_job(
        read(tables.PAYLOADS), stores
    ),
    "forecasts": lambda read, stores: feeds.forecasts_job(
        read(tables.PAYLOADS), stores
    ),
    "daily-production": lambda read, stores: production.daily_production_job(
        read(tables.SOLAR_PRODUCTION), stores.warehouse
    ),
    "forecast-changes": lambda read, stores: weather.forecast_changes_job(
        read(tables.FIVE_DAY_HISTORY), stores.warehouse
    ),
    "provider-pairs": lambda read, stores: weather.build_provider_pairs_job(
        Histories(read(tables.FIVE_DAY_HISTORY), read(tables.DAILY_HISTORY)),
        stores.warehouse,
    ),
    "feed-health": lambda read, stores: monitors.feed_health_job(
        read(tables.PAYLOADS), stores.warehouse
    ),
    "silent-sites": lambda read, stores: monitors.silent_sites_job(
        read(tables.PAYLOADS), stores.warehouse
    ),
}


def main(arguments: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(arguments)
    options.command(SparkSession.getActiveSession() or build_session(), options)


def fetch(spark: SparkSession, options: Namespace) -> None:
    """Call the services for every registered site and land the responses."""
    sites = read_site_registry(spark, options.input)
    archive = open_archive(spark, options.output)
    extracts.fetch_feeds(
        sites,
        _build_http_source(options),
        archive,
        options.as_of,
        _get_path_patterns(options),
    )


def run(spark: SparkSession, options: Namespace) -> None:
    """Load all landed responses that are not loaded yet, finishing an interrupted run first."""
    loads = ALL_LOADS if options.merge_power else SCHEDULED_LOADS
    run_feeds(
        spark,
        options.input,
        options.output,
        fallback=_build_jdbc_store(spark, options),
        loads=loads,
    )


def extract(spark: SparkSession, options: Namespace) -> None:
    """Call the services for every registered site and write one CSV folder per feed."""
    requests = build_run_requests(
        read_site_registry(spark, options.input),
        options.as_of,
        _get_path_patterns(options),
    )
    for feed in FEEDS:
        extracts.extract_to_csv(
            feed,
            filter_by_feeds(requests, feed),
            _build_http_source(options),
            options.output,
        )


def load_csv(spark: SparkSession, options: Namespace) -> None:
    """Load the four CSV folders of an extract into all eight targets."""
    folders = {feed.name: f"{options.input}/{feed.staging.name}" for feed in FEEDS}
    load_csv_folders(_build_stores(spark, options), **folders)


def import_tables(spark: SparkSession, options: Namespace) -> None:
    """Start targets as copies of existing Parquet tables, replacing what they hold."""
    targets = (target for target in ALL_TARGETS if target.name in options.targets)
    _build_stores(spark, options).import_tables(options.input, *targets)


def compact_log(spark: SparkSession, options: Namespace) -> None:
    """Drop the versions in the production log that changed nothing."""
    maintenance.compact_log(_build_stores(spark, options).warehouse)


def merge_batches(spark: SparkSession, options: Namespace) -> None:
    """Gather the hourly folders of the warehouse's four targets into one batch each."""
    warehouse = _build_stores(spark, options).warehouse
    for target in ALL_TARGETS:
        maintenance.compact_batches(warehouse, target)


def backfill_log(spark: SparkSession, options: Namespace) -> None:
    """Add to the production log the late and corrected readings that it missed."""
    stores = _build_stores(spark, options)
    maintenance.backfill_log(stores.warehouse, stores.read(tables.SOLAR_VALUES))


def salvage(spark: SparkSession, options: Namespace) -> None:
    """Load the sound lines of rejected readings pulls into the current-state tables."""
    stores = _build_stores(spark, options)
    for load in (ENERGY_UPSERT, POWER_UPSERT):
        maintenance.salvage_readings(
            stores, load.feed, load.target, Span.since(options.since)
        )


def rebuild_combined(spark: SparkSession, options: Namespace) -> None:
    """Make the combined weather table anew from the two forecast histories."""
    combined.rebuild(_build_stores(spark, options).warehouse)


def promote(spark: SparkSession, options: Namespace) -> None:
    """Fill a new warehouse from the fallback store alone."""
    stores = _build_stores(spark, options)
    recovery.promote_fallback(stores.fallback, stores.warehouse, options.as_of)


def sync_forecasts(spark: SparkSession, options: Namespace) -> None:
    """Copy the forecast snapshots that one store missed from the other, and count the outcomes."""
    recovery.sync_forecasts(_build_stores(spark, options)).groupBy(
        "feed", "outcome"
    ).count().show()


def stream(spark: SparkSession, options: Namespace) -> None:
    """Follow the files that arrive in the input's tables, resuming from a checkpoint."""

    def read(table: tables.Table) -> DataFrame:
        folder = table.find(spark, options.input).path
        return read_parquet_stream(spark, table, folder, options.files_per_batch)

    job = _STREAMS[options.name](read, _build_stores(spark, options))
    if options.every:
        job.start(options.checkpoint, options.every).awaitTermination()
    else:
        job.catch_up(options.checkpoint, options.more_to_come)


def query(spark: SparkSession, options: Namespace) -> None:
    """Run a report, an audit, a model or the trial of a load, and show or store its result."""
    function = QUERIES[options.name]
    settings = {name: getattr(options, name) for name in _get_optional_params(function)}
    if database := _build_jdbc_store(spark, options):
        result = run_on_store(spark, options.name, database, options.input, **settings)
    else:
        result = function(spark, options.input, **settings)
    if options.save_in:
        publish(result, options.name, options.save_in)
    else:
        result.show(truncate=False)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="heliospark", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Callable, *parents: ArgumentParser) -> ArgumentParser:
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        added = commands.add_parser(
            name, parents=parents, help=summary, description=summary
        )
        added.set_defaults(command=command)
        return added

    reads, writes, stamps, calls, database = (
        ArgumentParser(add_help=False) for _ in range(5)
    )
    reads.add_argument(
        "--input", required=True, help="the folder that holds the input tables"
    )
    writes.add_argument("--output", required=True, help="the folder to write into")
    calls.add_argument(
        "--endpoints", required=True, type=_json_file, help="JSON file, by feed"
    )
    stamps.add_argument(
        "--as-of", type=_utc_time, default=datetime.now(UTC).isoformat()
    )
    calls.add_argument("--tasks", type=int, default=HttpSource.tasks)
    calls.add_argument(
        "--connections-per-task", type=int, default=HttpSource.connections_per_task
    )
    calls.add_argument("--timeout", type=float, default=HttpClient.timeout_seconds)
    database.add_argument("--jdbc-url", help="keep the fallback store in this database")
    database.add_argument(
        "--jdbc-properties", type=_json_file, help="JSON file: user, password"
    )

    add(fetch, reads, writes, stamps, calls)
    runs = add(run, writes, database)
    runs.add_argument("--input", help="a folder with payloads.parquet, to land first")
    runs.add_argument(
        "--merge-power", action="store_true", help="keep the power table current too"
    )
    add(extract, reads, writes, stamps, calls)
    add(load_csv, reads, writes, database)
    imports = add(import_tables, reads, writes, database)
    imports.add_argument(
        "targets", nargs="+", choices=[target.name for target in ALL_TARGETS]
    )
    for upkeep in (
        compact_log,
        merge_batches,
        backfill_log,
        rebuild_combined,
        sync_forecasts,
    ):
        add(upkeep, writes, database)
    add(promote, writes, stamps, database)
    salvages = add(salvage, writes, database)
    salvages.add_argument(
        "--since", required=True, type=date.fromisoformat, help="a day of pulls"
    )
    streams = add(stream, reads, writes, database)
    streams.add_argument("name", choices=_STREAMS)
    streams.add_argument(
        "--checkpoint", required=True, help="a folder for this stream alone"
    )
    streams.add_argument(
        "--every", help="such as '5 minutes'; without it, stop when caught up"
    )
    streams.add_argument(
        "--files-per-batch", type=int, help="the most files in one micro-batch"
    )
    streams.add_argument(
        "--more-to-come", action="store_true", help="the input may end mid-load"
    )

    queries = add(query).add_subparsers(dest="name", required=True, metavar="name")
    for name, function in QUERIES.items():
        summary = function.__doc__
        options = queries.add_parser(
            name, parents=[reads, database], help=summary, description=summary
        )
        options.add_argument(
            "--save-in", help="a folder in which to replace <name>.parquet"
        )
        for setting, default in _get_optional_params(function).items():
            flag = f"--{setting.replace('_', '-')}"
            options.add_argument(flag, type=partial(_like, default), default=default)
    return parser


def _get_optional_params(function: Callable) -> dict[str, object]:
    """A query's optional parameters, with their defaults."""
    parameters = inspect.signature(function).parameters.values()
    return {one.name: one.default for one in parameters if one.default is not one.empty}


def _like(default: object, text: str) -> object:
    if isinstance(default, date):
        return default.fromisoformat(text)
    return text if default is None else type(default)(text)


def _utc_time(text: str) -> datetime:
    time = datetime.fromisoformat(text)
    return time.astimezone(UTC).replace(tzinfo=None) if time.tzinfo else time


def _json_file(path: str) -> dict:
    return json.loads(Path(path).read_text(encoding="utf-8"))


def _get_path_patterns(options: Namespace) -> dict[str, str]:
    return {
        feed: fields["path"]
        for feed, fields in options.endpoints.items()
        if "path" in fields
    }


def _build_http_source(options: Namespace) -> HttpSource:
    endpoints = {
        feed: Endpoint(fields["url"], fields.get("key_variable"))
        for feed, fields in options.endpoints.items()
    }
    client = HttpClient(endpoints, timeout_seconds=options.timeout)
    return HttpSource(client, options.tasks, options.connections_per_task)


def _build_jdbc_store(spark: SparkSession, options: Namespace) -> JdbcStore | None:
    return (
        JdbcStore(spark, options.jdbc_url, options.jdbc_properties)
        if options.jdbc_url
        else None
    )


def _build_stores(spark: SparkSession, options: Namespace) -> Stores:
    return Stores.under(spark, options.output, _build_jdbc_store(spark, options))
