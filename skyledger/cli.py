"""CLI with one subcommand per job. Paths, connections, dates and the time zone are all passed as arguments."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions.clock import DEFAULT_ZONE, DateRange
from skyledger.ingest import collector
from skyledger.ingest.observations import FILL_VALUES
from skyledger.lake import maintenance
from skyledger.plans.catalog import PLANS
from skyledger.quality.control import publish_checked
from skyledger.retry import Retry
from skyledger.schemas import RESPONSE, to_ddl
from skyledger.session import build_session
from skyledger.sources.channels import (
    Channel,
    KafkaTopic,
    LandingFolder,
    MessageFolder,
    stream_parquet,
)
from skyledger.sources.lake import BY_DATE, read_lake, stream_lake
from skyledger.sources.quarantine import Quarantine
from skyledger.streaming import to_lake, to_warehouse
from skyledger.streaming.delivery_audit import DeliveryAudit
from skyledger.streaming.live_tables import (
    CurrentConditions,
    DailyAggregates,
    SlidingStatistics,
)
from skyledger.streaming.partitions import FirstArrivals
from skyledger.streaming.running import WATERMARK_SECONDS, StreamSettings, await_queries
from skyledger.streaming.sessions import ReportingSessions
from skyledger.streaming.wind_alerts import WindAlerts
from skyledger.warehouse import export, load, repair, salvage, twin_cities
from skyledger.warehouse.database import (
    DatabaseWarehouse,
    create_statement,
    index_statements,
)
from skyledger.warehouse.model import MEASUREMENTS, TABLES
from skyledger.warehouse.store import FolderWarehouse, Warehouse

_LAKE_STREAMS = {
    "city": to_lake.start_lake_stream,
    "date": partial(to_lake.start_lake_stream, layout=BY_DATE),
    "hour": to_lake.start_hourly_lake_stream,
}
_LIVE_TABLES = {
    "daily-aggregates": DailyAggregates,
    "first-arrivals": FirstArrivals,
    "sliding-statistics": SlidingStatistics,
    "wind-alerts": WindAlerts,
    "sessions": ReportingSessions,
}
_DATE_ARG_KWARGS = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_OPTIONS: dict[str, dict[str, Any]] = {
    "plan": {
        "choices": PLANS,
        "metavar": "plan",
        "help": "one of those that `plans` lists",
    },
    "table": {"choices": _LIVE_TABLES, "help": "the table to keep current"},
    "--data": {"required": True, "help": "folder with one <name>.parquet per table"},
    "--output": {
        "help": "new folder for the result; without it, the first rows are shown"
    },
    "--responses": {
        "required": True,
        "help": "Parquet table of the collector's requests",
    },
    "--topic": {
        "required": True,
        "help": "kafka://SERVERS/TOPIC, lines:FOLDER for JSON lines, or a Parquet folder",
    },
    "--topic-options": {
        "type": Path,
        "help": "file of key=value options for Spark's Kafka or file source",
    },
    "--start": {
        "default": "latest",
        "help": "where a Kafka stream without checkpoint begins (%(default)s)",
    },
    "--lake": {"required": True, "help": "folder of the lake"},
    "--source": {"required": True, "help": "Parquet folder of flat observations"},
    "--rename": {
        "nargs": 2,
        "action": "append",
        "default": [],
        "metavar": ("OLD", "NEW"),
        "help": "rename a column",
    },
    "--layout": {
        "choices": _LAKE_STREAMS,
        "default": "city",
        "help": "folders within a date (%(default)s); hour also keeps repeats, late rows and full precision",
    },
    "--no-fill": {
        "action": "store_true",
        "help": "leave missing values null instead of 0 or Unknown",
    },
    "--warehouse": {"required": True, "help": "a folder, or a JDBC URL"},
    "--jdbc-options": {
        "type": Path,
        "help": "file of key=value options, such as user and password",
    },
    "--column": {
        "nargs": 2,
        "action": "append",
        "default": [],
        "metavar": ("OURS", "STORED"),
        "help": "the name that a column has in an existing warehouse",
    },
    "--clock-column": {
        "action": "append",
        "default": [],
        "metavar": "OURS",
        "help": "a timestamp that a folder warehouse holds as clock time without a zone, as a database holds all",
    },
    "--database-ids": {
        "action": "store_true",
        "help": "let the database assign serial ids and load times",
    },
    "--quarantine": {"required": True, "help": "folder for rejected rows"},
    "--checkpoint": {
        "required": True,
        "help": "folder from which a restarted stream resumes",
    },
    "--trigger": {
        "help": "interval such as '30 seconds'; without it, the backlog is worked off and the job ends"
    },
    "--delay": {
        "type": int,
        "default": WATERMARK_SECONDS,
        "help": "watermark delay in seconds (%(default)s)",
    },
    "--attempts": {
        "type": int,
        "default": Retry.attempts,
        "help": "attempts before the job fails (%(default)s)",
    },
    "--date": {**_DATE_ARG_KWARGS, "help": "the date to load (today)"},
    "--first": {
        **_DATE_ARG_KWARGS,
        "default": date.min,
        "help": "the first date to load (the lake's first)",
    },
    "--last": {
        **_DATE_ARG_KWARGS,
        "default": date.max,
        "help": "the last date to load (the lake's last)",
    },
    "--keep-from": {
        **_DATE_ARG_KWARGS,
        "required": True,
        "help": "the first date that stays in full",
    },
    "--summaries": {"required": True, "help": "new folder for the hourly summaries"},
    "--target": {"required": True, "help": "folder to write"},
    "--rows-per-file": {
        "type": int,
        "default": maintenance.ROWS_PER_FILE,
        "help": "size of a file (%(default)s)",
    },
    "--radius": {
        "type": float,
        "default": 3,
        "help": "km within which two cities are one place (%(default)s)",
    },
    "--id-map": {
        "required": True,
        "help": "folder that gains the pairs of removed and surviving city ids",
    },
    "--zone": {
        "default": DEFAULT_ZONE,
        "help": "time zone in which days are counted (%(default)s)",
    },
}
_TOPIC_OPTIONS = ("--topic", "--topic-options")
_WAREHOUSE_OPTIONS = (
    "--warehouse",
    "--jdbc-options",
    "--column",
    "--clock-column",
    "--database-ids",
)
_LAKE_OPTIONS = ("--lake", "--quarantine")
_STREAM_OPTIONS = ("--checkpoint", "--trigger", "--attempts")
_LIVE_OPTIONS = (
    *_TOPIC_OPTIONS,
    "--start",
    "--target",
    *_STREAM_OPTIONS,
    "--delay",
    "--zone",
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand. Job exceptions propagate so that schedulers see a non-zero exit status."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("skyledger").setLevel(logging.INFO)
    options = _build_parser().parse_args(argv)
    options.run(options)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="skyledger", description="Weather observations from messages to warehouse."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[Namespace], None], *options: str
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])

    add_command("publish", _publish, "--responses", *_TOPIC_OPTIONS, "--zone")
    add_command(
        "stream",
        _stream,
        *_TOPIC_OPTIONS,
        "--start",
        *_LAKE_OPTIONS,
        "--layout",
        "--no-fill",
        *_STREAM_OPTIONS,
        "--delay",
        "--zone",
    )
    add_command(
        "load",
        _load,
        *_LAKE_OPTIONS,
        *_WAREHOUSE_OPTIONS,
        "--date",
        "--attempts",
        "--zone",
    )
    add_command(
        "backfill",
        _backfill,
        *_LAKE_OPTIONS,
        *_WAREHOUSE_OPTIONS,
        "--first",
        "--last",
        "--attempts",
        "--zone",
    )
    add_command(
        "follow",
        _load_continuously,
        *_LAKE_OPTIONS,
        *_WAREHOUSE_OPTIONS,
        *_STREAM_OPTIONS,
        "--zone",
    )
    add_command("live", _stream_live_table, "table", *_LIVE_OPTIONS)
    add_command(
        "conditions", _stream_current_conditions, *_LIVE_OPTIONS, *_WAREHOUSE_OPTIONS
    )
    add_command("audit", _audit, *_LIVE_OPTIONS, "--responses")
    add_command("adopt", _import_observations, "--source", "--rename", "--target")
    add_command("replay", _replay, *_TOPIC_OPTIONS, *_LAKE_OPTIONS, "--zone")
    add_command(
        "compact", _compact, *_LAKE_OPTIONS, "--target", "--rows-per-file", "--zone"
    )
    add_command(
        "expire",
        _expire,
        *_LAKE_OPTIONS,
        "--keep-from",
        "--summaries",
        "--target",
        "--zone",
    )
    add_command("check", _check_quality, *_LAKE_OPTIONS, "--target", "--zone")
    add_command(
        "reload", _reload_rejected, *_LAKE_OPTIONS, *_WAREHOUSE_OPTIONS, "--zone"
    )
    add_command(
        "unite-cities",
        _merge_duplicate_cities,
        *_WAREHOUSE_OPTIONS,
        "--quarantine",
        "--id-map",
        "--radius",
        "--zone",
    )
    add_command("remove-repeats", _deduplicate_facts, *_WAREHOUSE_OPTIONS, "--zone")
    add_command(
        "rebuild", _rebuild_aggregates, *_WAREHOUSE_OPTIONS, "--quarantine", "--zone"
    )
    add_command(
        "consolidate",
        _compact_warehouse,
        "--warehouse",
        "--column",
        "--clock-column",
        "--zone",
    )
    add_command("export", _export, *_WAREHOUSE_OPTIONS, "--target", "--zone")
    add_command("ddl", _print_ddl)
    add_command("plans", _list_plans)
    add_command("run", _run_plan, "plan", "--data", "--output")
    return parser


def _publish(options: Namespace) -> None:
    """Publish each successful response as a timestamped JSON message."""
    responses = _spark().read.schema(to_ddl(RESPONSE)).parquet(options.responses)
    collector.publish(responses, _create_channel(options), options.zone)


def _stream(options: Namespace) -> None:
    """Clean messages from the topic and stream them into the lake."""
    settings = StreamSettings(
        options.checkpoint, options.trigger, options.zone, options.delay
    )
    start_stream = partial(
        _LAKE_STREAMS[options.layout], fill={} if options.no_fill else FILL_VALUES
    )
    messages = _read_message_stream(options)
    quarantine = Quarantine(options.quarantine)
    to_lake.run_lake_job(
        messages,
        options.lake,
        quarantine,
        settings,
        start_stream,
        Retry(options.attempts),
    )


def _load(options: Namespace) -> None:
    """Load one day of lake data into the city, fact and daily aggregate tables."""
    warehouse = _warehouse(options, create=True)
    quarantine = Quarantine(options.quarantine)
    load.load_day(
        options.lake, warehouse, quarantine, options.date, Retry(options.attempts)
    ).by_date().show()


def _backfill(options: Namespace) -> None:
    """Backfill a date range to load any data the daily runs missed."""
    warehouse = _warehouse(options, create=True)
    quarantine = Quarantine(options.quarantine)
    date_range = DateRange(options.first, options.last)
    result = load.backfill(
        options.lake, warehouse, quarantine, date_range, Retry(options.attempts)
    )
    result.by_date().orderBy("local_date", ascending=False).show()


def _load_continuously(options: Namespace) -> None:
    """Stream new lake data into the city and fact tables."""
    warehouse = _warehouse(options, create=True)
    quarantine = Quarantine(options.quarantine)
    settings = StreamSettings(options.checkpoint, options.trigger, options.zone)

    def run_stream() -> None:
        lake = stream_lake(_spark(), options.lake)
        await_queries(
            to_warehouse.start_warehouse_stream(lake, warehouse, quarantine, settings)
        )

    Retry(options.attempts).run("the warehouse stream", run_stream)


def _stream_live_table(options: Namespace) -> None:
    """Continuously update a live table from the topic. Show its first rows if the job completes."""
    _run_live_table(_LIVE_TABLES[options.table], options, _read_message_stream(options))


def _stream_current_conditions(options: Namespace) -> None:
    """Maintain the latest weather for each city, enriched with city names from the warehouse."""
    _run_live_table(
        CurrentConditions, options, _read_message_stream(options), _warehouse(options)
    )


def _audit(options: Namespace) -> None:
    """Continuously reconcile collector responses with the topic to detect late or missing deliveries."""
    responses = stream_parquet(_spark(), options.responses, RESPONSE)
    _run_live_table(DeliveryAudit, options, responses, _read_message_stream(options))


def _run_live_table(table_cls: type, options: Namespace, *sources: object) -> None:
    settings = StreamSettings(
        options.checkpoint, options.trigger, options.zone, options.delay
    )
    table = table_cls(_spark(), options.target, settings)
    Retry(options.attempts).run(
        f"the stream to {options.target}", lambda: await_queries(table.start(*sources))
    )
    table.read().show()


def _import_observations(options: Namespace) -> None:
    """Bootstrap a lake from flat observations written by an external system."""
    maintenance.import_observations(
        _spark().read.parquet(options.source), options.target, dict(options.rename)
    )


def _replay(options: Namespace) -> None:
    """Replay retained messages and append any observations missing from the lake."""
    maintenance.replay(
        _create_channel(options).read(_spark()),
        options.lake,
        Quarantine(options.quarantine),
        options.zone,
    )


def _compact(options: Namespace) -> None:
    """Write a compacted copy of the lake, excluding duplicates and rows with missing keys."""
    lake = read_lake(_spark(), options.lake)
    quarantine = Quarantine(options.quarantine)
    maintenance.compact(
        lake, options.target, quarantine, options.rows_per_file, options.zone
    )


def _expire(options: Namespace) -> None:
    """Roll up expired observations into hourly summaries and write a new lake without those observations."""
    lake = read_lake(_spark(), options.lake)
    quarantine = Quarantine(options.quarantine)
    maintenance.expire(
        lake,
        options.keep_from,
        options.summaries,
        options.target,
        quarantine,
        options.zone,
    )


def _check_quality(options: Namespace) -> None:
    """Write a copy of the lake with invalid, stuck and outlier values flagged and set to null."""
    publish_checked(
        read_lake(_spark(), options.lake),
        options.target,
        Quarantine(options.quarantine),
        options.zone,
    )


def _reload_rejected(options: Namespace) -> None:
    """Repair and reload observations that failed warehouse validation."""
    lake = read_lake(_spark(), options.lake)
    quarantine = Quarantine(options.quarantine)
    salvage.reload_rejected(lake, _warehouse(options), quarantine).groupBy(
        "status"
    ).count().show()


def _merge_duplicate_cities(options: Namespace) -> None:
    """Merge duplicate cities stored under different IDs."""
    twin_cities.consolidate_cities(
        _warehouse(options),
        options.id_map,
        Quarantine(options.quarantine),
        options.radius,
    )


def _deduplicate_facts(options: Namespace) -> None:
    """Remove duplicate rows from the fact table."""
    print(f"removed {repair.remove_duplicate_facts(_warehouse(options)).count()} facts")


def _rebuild_aggregates(options: Namespace) -> None:
    """Recompute and overwrite the daily aggregates from the fact table."""
    warehouse = _warehouse(options)
    repair.rebuild_aggregates(
        warehouse.read(MEASUREMENTS), warehouse, Quarantine(options.quarantine)
    )


def _compact_warehouse(options: Namespace) -> None:
    """Compact each table of a file-based warehouse into a single version with large files."""
    _open_folder_warehouse(options).consolidate()


def _export(options: Namespace) -> None:
    """Export facts joined with their cities and daily aggregates as one denormalized table."""
    export.export_star(_warehouse(options), options.target, options.zone)


def _print_ddl(_: Namespace) -> None:
    """Print the DDL for the warehouse tables and indexes."""
    print(
        "\n\n".join(
            f"{sql};"
            for table in TABLES
            for sql in (create_statement(table), *index_statements(table))
        )
    )


def _list_plans(_: Namespace) -> None:
    """List the predefined jobs and reports."""
    for name, plan in PLANS.items():
        print(f"{name:36} {plan.__doc__.splitlines()[0]}")


def _run_plan(options: Namespace) -> None:
    """Run a plan against a data directory."""
    result = PLANS[options.plan](_spark(), options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.printSchema()
        result.show(truncate=False)


def _spark() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _create_channel(options: Namespace, starting_offsets: str = "latest") -> Channel:
    channel_options = _read_options_file(options.topic_options)
    if options.topic.startswith("kafka://"):
        bootstrap_servers, _, topic = options.topic.removeprefix("kafka://").partition(
            "/"
        )
        return KafkaTopic(bootstrap_servers, topic, starting_offsets, channel_options)
    if options.topic.startswith("lines:"):
        return LandingFolder(options.topic.removeprefix("lines:"), channel_options)
    return MessageFolder(options.topic, channel_options)


def _read_message_stream(options: Namespace) -> DataFrame:
    return _create_channel(options, options.start).stream(_spark())


def _warehouse(options: Namespace, create: bool = False) -> Warehouse:
    if options.warehouse.startswith("jdbc:"):
        warehouse = DatabaseWarehouse(
            _spark(),
            options.warehouse,
            _read_options_file(options.jdbc_options),
            options.zone,
            column_names=dict(options.column),
            assigns_ids=options.database_ids,
        )
    else:
        warehouse = _open_folder_warehouse(options)
    if create:
        Retry(options.attempts).run("creating the warehouse", warehouse.create)
    return warehouse


def _open_folder_warehouse(options: Namespace) -> FolderWarehouse:
    return FolderWarehouse(
        _spark(),
        options.warehouse,
        options.zone,
        dict(options.column),
        options.clock_column,
    )


def _read_options_file(path: Path | None) -> dict[str, str]:
    """Parse a file of key=value options. Using a file keeps passwords out of the process list."""
    lines = (
        (line.strip() for line in path.read_text(encoding="utf-8").splitlines())
        if path
        else ()
    )
    pairs = (line.partition("=") for line in lines if line and not line.startswith("#"))
    return {key.strip(): value.strip() for key, _, value in pairs}
