"""The command line: one sub-command per job, for a scheduler to call."""

import argparse
import json
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from pulsehouse.plans.corrections import backfill_days, merge_reloads, find_stale_days
from pulsehouse.plans.database_sync import sync_fact, sync_responses
from pulsehouse.plans.export import export_hourly_activity
from pulsehouse.plans.landing import compact_payloads, land_payloads
from pulsehouse.plans.purge import purge_trial_data
from pulsehouse.plans.questionnaire import (
    merge_listings,
    replay_listings,
    run_daily_questionnaire,
)
from pulsehouse.plans.screen_time import build_screen_time
from pulsehouse.plans.warehouse import Warehouse
from pulsehouse.plans.wearable import load_facts_incrementally, run_daily_load
from pulsehouse.plans.weather import load_weather
from pulsehouse.queries.catalog import QUERIES
from pulsehouse.session import build_session
from pulsehouse.sources import folders
from pulsehouse.sources.database import Database
from pulsehouse.sources.inputs import (
    APP_SESSIONS,
    LISTINGS,
    PAYLOADS,
    RAW_DOCUMENTS_FORMAT,
    SUBJECTS,
    WEATHER,
)
from pulsehouse.sources.payloads import Loads
from pulsehouse.staging.facts import DEFAULT_RULES, FACTS, FactRules
from pulsehouse.staging.questionnaire import FormRules
from pulsehouse.staging.sleep import Logs, Split
from pulsehouse.streaming.days import DailyTotals, DayCompleteness, SleepAndMood
from pulsehouse.streaming.loads import stream_questionnaire, stream_wearable
from pulsehouse.streaming.monitors import CatchUpBursts, LoadMonitor

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], None]

_FACTS = {fact.name: fact for fact in FACTS}
_LIVE_TABLES = {
    "daily-totals": DailyTotals,
    "day-completeness": DayCompleteness,
    "sleep-and-mood": SleepAndMood,
    "load-monitor": LoadMonitor,
    "catch-up-bursts": CatchUpBursts,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command in the active session, or in a new one with the recommended settings."""
    args = _build_parser().parse_args(argv)
    args.run(SparkSession.getActiveSession() or build_session(), args)


def _load_wearable(spark: SparkSession, args: Arguments) -> None:
    """Land one day of saved payloads and extend the seven facts."""
    strict = args.strict or args.strict_landing
    day = run_daily_load(
        args.input,
        _create_warehouse(spark, args),
        args.now,
        args.date,
        args.format,
        strict,
    )
    print(f"Loaded {day}")


def _ingest(spark: SparkSession, args: Arguments) -> None:
    """Land all saved payloads without touching the facts."""
    land_payloads(
        _read_payloads(spark, args),
        Warehouse(spark, args.warehouse).create(),
        args.strict,
    )


def _build_facts(spark: SparkSession, args: Arguments) -> None:
    """Extend the facts with what has been landed, or rebuild them."""
    load_facts_incrementally(
        _require_existing_warehouse(_create_warehouse(spark, args)),
        full_refresh=args.full_refresh,
    )


def _find_stale_days(spark: SparkSession, args: Arguments) -> None:
    """Save the list of days that a backfill would change."""
    find_stale_days(
        _require_existing_warehouse(_create_warehouse(spark, args))
    ).write.parquet(args.output)


def _backfill(spark: SparkSession, args: Arguments) -> None:
    """Replace a range of days in the activity facts by their latest landed loads."""
    backfill_days(_create_warehouse(spark, args), args.first_day, args.last_day)


def _merge_reloads(spark: SparkSession, args: Arguments) -> None:
    """Merge saved payloads into the hourly facts that show only each day's latest load."""
    merge_reloads(_read_payloads(spark, args), _create_warehouse(spark, args))


def _compact(spark: SparkSession, args: Arguments) -> None:
    """Store the current payload of each subject, type and day."""
    warehouse = _require_existing_warehouse(Warehouse(spark, args.warehouse))
    compact_payloads(warehouse.landing.read(), warehouse)


def _export(spark: SparkSession, args: Arguments) -> None:
    """Export all hourly activity measures as CSV files."""
    export_hourly_activity(
        _require_existing_warehouse(Warehouse(spark, args.warehouse)).landing.read(),
        args.output,
    )


def _purge_trial(spark: SparkSession, args: Arguments) -> None:
    """Delete all rows dated before go-live or their subject's enrolment, and save an account of them."""
    if folders.exists(spark, args.output):
        raise SystemExit(f"{args.output} exists already")
    warehouse = _require_existing_warehouse(
        Warehouse(spark, args.warehouse, response_buckets=args.buckets)
    )
    purge_trial_data(
        warehouse, SUBJECTS.read(spark, args.subjects), args.go_live
    ).write.parquet(args.output)


def _register(spark: SparkSession, args: Arguments) -> None:
    """Register the warehouse's layers, tables and staging views in the catalog."""
    Warehouse(
        spark, args.warehouse, response_buckets=args.buckets
    ).create().register_in_catalog(args.prefix)


def _sync_database(spark: SparkSession, args: Arguments) -> None:
    """Append the new rows of a fact to a relational database."""
    warehouse = _require_existing_warehouse(_create_warehouse(spark, args))
    fact = _FACTS[args.fact]
    sync_fact(
        warehouse.landing.read(),
        _create_database(spark, args),
        args.table or fact.name,
        fact,
        warehouse.landing_rules,
    )


def _sync_questionnaire(spark: SparkSession, args: Arguments) -> None:
    """Append the new responses of each subject's newest listing to a relational database."""
    listings = LISTINGS.read(spark, args.input, args.format)
    sync_responses(
        listings,
        _create_database(spark, args),
        args.table or "survey_responses",
        _build_form_rules(args),
    )


def _load_weather(spark: SparkSession, args: Arguments) -> None:
    """Land saved weather reports and bring the daily weather up to date."""
    load_weather(
        WEATHER.read(spark, args.input, args.format), Warehouse(spark, args.warehouse)
    )


def _build_screen_time(spark: SparkSession, args: Arguments) -> None:
    """Build the hourly screen time fact from saved app sessions."""
    sessions = APP_SESSIONS.read(spark, args.input, args.format)
    build_screen_time(
        sessions, SUBJECTS.read(spark, args.subjects), Warehouse(spark, args.warehouse)
    )


def _load_questionnaire(spark: SparkSession, args: Arguments) -> None:
    """Append the new responses of each subject's newest listing."""
    run_daily_questionnaire(
        args.input,
        Warehouse(spark, args.warehouse),
        _build_form_rules(args),
        args.format,
    )


def _replay_questionnaire(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the questionnaire table from an archive of listings."""
    replay_listings(
        LISTINGS.read(spark, args.input, args.format),
        Warehouse(spark, args.warehouse),
        _build_form_rules(args),
    )


def _merge_questionnaire(spark: SparkSession, args: Arguments) -> None:
    """Merge listings into one row per response, applying edits and flagging deletions."""
    warehouse = Warehouse(spark, args.warehouse, response_buckets=args.buckets)
    merge_listings(
        LISTINGS.read(spark, args.input, args.format),
        warehouse,
        _build_form_rules(args),
    )


def _stream_wearable(spark: SparkSession, args: Arguments) -> None:
    """Keep the landing layer and the facts current from arriving payload files."""
    payloads = PAYLOADS.stream(spark, args.input, args.format)
    progress = f"{args.warehouse}/progress/wearable"
    stream_wearable(
        payloads, _create_warehouse(spark, args), progress, args.every
    ).awaitTermination()


def _stream_questionnaire(spark: SparkSession, args: Arguments) -> None:
    """Keep the questionnaire table current from arriving listing files."""
    listings = LISTINGS.stream(spark, args.input, args.format)
    progress = f"{args.warehouse}/progress/questionnaire"
    warehouse = Warehouse(spark, args.warehouse)
    stream_questionnaire(
        listings, warehouse, progress, args.every, _build_form_rules(args)
    ).awaitTermination()


def _stream_table(spark: SparkSession, args: Arguments) -> None:
    """Keep a live table current from arriving files."""
    table = _LIVE_TABLES[args.table](spark, args.output)
    streams = [
        source.stream(spark, path)
        for source, path in zip(table.inputs, args.inputs, strict=True)
    ]
    table.start(*streams, interval=args.every).awaitTermination()


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query over a data folder, and show the result or save it as Parquet."""
    result = QUERIES[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _create_warehouse(spark: SparkSession, args: Arguments) -> Warehouse:
    rules = FactRules(
        Loads(args.loads), Logs(args.logs), Split(args.split), strict=args.strict
    )
    return Warehouse(spark, args.warehouse, rules)


def _require_existing_warehouse(warehouse: Warehouse) -> Warehouse:
    """A mistyped folder must not pass for an empty warehouse."""
    if not warehouse.landing.exists():
        raise SystemExit(f"Nothing has been landed in {warehouse.root}")
    return warehouse


def _create_database(spark: SparkSession, args: Arguments) -> Database:
    properties = json.loads(args.properties.read_text()) if args.properties else {}
    return Database(spark, args.url, properties, args.connections)


def _read_payloads(spark: SparkSession, args: Arguments) -> DataFrame:
    return PAYLOADS.read(spark, args.input, args.format)


def _build_form_rules(args: Arguments) -> FormRules:
    return FormRules(carry_forward=args.carry_forward, strict=args.strict)


def _build_parser() -> argparse.ArgumentParser:
    warehouse, source, facts, form, polling = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    database, subjects, buckets = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )
    warehouse.add_argument(
        "--warehouse", required=True, help="root folder of the warehouse"
    )
    source.add_argument("--input", required=True, help="folder of saved files")
    source.add_argument(
        "--format",
        default="parquet",
        choices=["parquet", "orc", "json", RAW_DOCUMENTS_FORMAT],
    )
    facts.add_argument(
        "--loads",
        default=DEFAULT_RULES.loads.value,
        choices=[Loads.EVERY.value, Loads.CURRENT.value],
    )
    facts.add_argument(
        "--logs",
        default=DEFAULT_RULES.logs.value,
        choices=[logs.value for logs in Logs],
    )
    facts.add_argument(
        "--split",
        default=DEFAULT_RULES.split.value,
        choices=[split.value for split in Split],
    )
    facts.add_argument(
        "--strict",
        action="store_true",
        help="fail on an unreadable value; a daily load on a refusal too",
    )
    form.add_argument(
        "--carry-forward", default=True, action=argparse.BooleanOptionalAction
    )
    form.add_argument(
        "--strict", action="store_true", help="fail on an unreadable answer"
    )
    polling.add_argument(
        "--every", help="keep running and poll at this interval, such as '5 minutes'"
    )
    database.add_argument("--url", required=True, help="JDBC address")
    database.add_argument("--table", help="named as in the warehouse by default")
    database.add_argument(
        "--properties",
        type=Path,
        help="JSON file of connection properties, such as the user",
    )
    database.add_argument("--connections", type=int, default=Database.connections)
    subjects.add_argument(
        "--subjects", required=True, help="the Parquet table of subjects"
    )
    buckets.add_argument(
        "--buckets",
        type=int,
        default=Warehouse.response_buckets,
        help="of the merged responses",
    )

    parser = argparse.ArgumentParser(prog="pulsehouse", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(run: Command, *parents: argparse.ArgumentParser) -> argparse.ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        command = commands.add_parser(
            name, parents=parents, help=run.__doc__, description=run.__doc__
        )
        command.set_defaults(run=run)
        return command

    daily = add(_load_wearable, source, warehouse, facts)
    daily.add_argument(
        "--date", type=date.fromisoformat, help="the day to load instead of yesterday"
    )
    daily.add_argument(
        "--now", type=datetime.fromisoformat, help="the clock, with its offset"
    )
    daily.add_argument(
        "--strict-landing", action="store_true", help="fail on a refused payload only"
    )
    add(_ingest, source, warehouse).add_argument(
        "--strict", action="store_true", help="fail on a refused payload"
    )
    add(_build_facts, warehouse, facts).add_argument(
        "--full-refresh", action="store_true"
    )
    add(_find_stale_days, warehouse, facts).add_argument(
        "--output", required=True, help="a new folder for the list"
    )
    backfill = add(_backfill, warehouse, facts)
    backfill.add_argument("first_day", type=date.fromisoformat)
    backfill.add_argument("last_day", type=date.fromisoformat)
    add(_merge_reloads, source, warehouse, facts)
    add(_compact, warehouse)
    add(_export, warehouse).add_argument("--output", required=True)
    purge = add(_purge_trial, warehouse, subjects, buckets)
    purge.add_argument("go_live", type=date.fromisoformat)
    purge.add_argument("--output", required=True, help="a new folder for the account")
    add(_register, warehouse, buckets).add_argument(
        "--prefix", default="", help="put before the three databases' names"
    )
    add(_sync_database, warehouse, facts, database).add_argument("fact", choices=_FACTS)
    add(_sync_questionnaire, source, form, database)
    add(_load_weather, source, warehouse)
    add(_build_screen_time, source, warehouse, subjects)
    add(_load_questionnaire, source, warehouse, form)
    add(_replay_questionnaire, source, warehouse, form)
    add(_merge_questionnaire, source, warehouse, form, buckets)
    add(_stream_wearable, source, warehouse, facts, polling)
    add(_stream_questionnaire, source, warehouse, form, polling)
    live = add(_stream_table, polling)
    live.add_argument("table", choices=_LIVE_TABLES)
    live.add_argument(
        "--inputs",
        nargs="+",
        required=True,
        help="a folder of Parquet files per stream of the table",
    )
    live.add_argument("--output", required=True)
    query = add(_query)
    query.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of: %(choices)s"
    )
    query.add_argument("--data", required=True, help="folder with the input tables")
    query.add_argument("--output", help="a new folder for the result")
    return parser
