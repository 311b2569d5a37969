"""Warehouse layout: raw payloads in `landing`, views in `staging` and published tables in `prod`."""

from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pulsehouse.session import run_concurrently
from pulsehouse.settings import SLEEP
from pulsehouse.sources import folders
from pulsehouse.sources.inputs import APP_SESSIONS, LISTINGS, PAYLOADS, WEATHER
from pulsehouse.sources.journal import RunJournal
from pulsehouse.sources.payloads import Loads
from pulsehouse.sources.tables import DerivedPartition, Table, weekly_partition
from pulsehouse.staging.catalog_views import build_view_statements
from pulsehouse.staging.facts import (
    DEFAULT_RULES,
    FACTS,
    HOURLY_FACTS,
    Fact,
    FactRules,
    union_fact_rows,
)
from pulsehouse.staging.questionnaire import ANSWERS_DDL
from pulsehouse.staging.views import register_staging_views

LAYERS = ("landing", "staging", "prod")


@dataclass(frozen=True)
class Warehouse:
    """The tables stored under `root`. All state is persisted there, so any session can resume processing."""

    spark: SparkSession
    root: str
    rules: FactRules = DEFAULT_RULES
    response_buckets: int = 16
    """Partition count of `merged_responses`. A merge rewrites its subjects' partitions, so large studies need more."""

    @property
    def journal(self) -> RunJournal:
        return RunJournal(self.spark, f"{self.root}/journal")

    @property
    def landing(self) -> Table:
        """Valid, deduplicated payloads with their raw bodies. Each load adds one `landing_run` partition."""
        ddl = f"{PAYLOADS.schema}, copies bigint, landing_run int"
        return self._table(
            "landing", "payloads", ddl, "landing_run", "record_date", "record_type"
        )

    @property
    def quarantine(self) -> Table:
        """Rejected payloads with the rejection reason."""
        ddl = f"{PAYLOADS.schema}, copies bigint, reason string"
        return self._table(
            "landing", "refused_payloads", ddl, weekly_partition("record_date")
        )

    @property
    def compacted_landing(self) -> Table:
        """The current payload per subject, record type and date, as of the last compaction."""
        ddl = f"{PAYLOADS.schema}, usable_loads bigint, distinct_bodies bigint"
        return self._table(
            "landing", "current_payloads", ddl, "record_date", "record_type"
        )

    @property
    def refused_listings(self) -> Table:
        """Invalid form listings with the rejection reason."""
        return self._table(
            "landing", "refused_listings", f"{LISTINGS.schema}, reason string", "reason"
        )

    @property
    def checked_listings(self) -> Table:
        """Cached validation results for each processed listing, to avoid parsing it again for validation."""
        ddl = "subject_id bigint, exported_at timestamp, reason string, last_submit timestamp"
        return self._table("landing", "checked_listings", ddl)

    @property
    def weather_reports(self) -> Table:
        """Deduplicated weather reports, partitioned by UTC observation week."""
        utc_date = (
            "date_from_unix_date(CAST(floor(unix_seconds(observed_at) / 86400) AS int))"
        )
        table = self._table(
            "landing", "weather_reports", WEATHER.schema, weekly_partition(utc_date)
        )
        return replace(table, sort_by=("station_id", "observed_at"))

    @property
    def refused_weather(self) -> Table:
        """Weather reports with an unknown time zone or a missing or out-of-range reading, with the reasons."""
        return replace(
            self.weather_reports,
            name="refused_weather",
            ddl=f"{WEATHER.schema}, reason string",
        )

    @property
    def daily_weather(self) -> Table:
        """Weather aggregates per location and local date."""
        ddl = (
            "time_zone string, local_date date, stations bigint, reports bigint, "
            "temperature_c double, rain_mm double, cloud_share double"
        )
        return replace(
            self._table("prod", "daily_weather", ddl, weekly_partition("local_date")),
            sort_by=("time_zone",),
        )

    @property
    def refused_sessions(self) -> Table:
        """Invalid app sessions with the rejection reason."""
        return self._table(
            "landing",
            "refused_sessions",
            f"{APP_SESSIONS.schema}, reason string",
            "reason",
        )

    @property
    def screen_time(self) -> Table:
        """The hourly app usage fact table."""
        ddl = "subject_id bigint, recorded_time timestamp_ntz, screen_minutes double, sessions bigint, top_app string"
        table = self._table(
            "prod",
            "screen_time",
            ddl,
            weekly_partition("CAST(recorded_time - INTERVAL 1 SECOND AS date)"),
        )
        return replace(table, sort_by=("subject_id", "recorded_time"))

    @property
    def responses(self) -> Table:
        """The append-only questionnaire table."""
        ddl = f"subject_id bigint, load_timestamp timestamp, response_pos int, recorded_date date, {ANSWERS_DDL}"
        return self._table("prod", "survey_responses", ddl)

    @property
    def merged_responses(self) -> Table:
        """One row per response ID, with updates applied and soft deletes flagged."""
        ddl = (
            f"subject_id bigint, response_id string, submitted_at timestamp, recorded_date date, {ANSWERS_DDL}, "
            "first_seen_at timestamp, last_seen_at timestamp, deleted boolean, response_pos int"
        )
        bucket_partition = DerivedPartition(
            f"bucket_of_{self.response_buckets}",
            "int",
            f"pmod(hash(subject_id), {self.response_buckets})",
        )
        return self._table("prod", "merged_responses", ddl, bucket_partition)

    def fact_table(self, fact: Fact) -> Table:
        """Return the append-only table for a fact. `backfilled` flags rows written by a backfill."""
        table = self._table(
            "prod",
            fact.name,
            f"{fact.ddl}, backfilled boolean",
            weekly_partition(fact.day_sql),
        )
        return replace(table, sort_by=("subject_id", fact.cursor))

    def current_fact_table(self, fact: Fact) -> Table:
        """Return the variant of an hourly fact table that holds only the latest usable load for each day."""
        ddl = f"{fact.ddl}, load_timestamp timestamp, record_date date"
        table = self._table(
            "prod", f"current_{fact.name}", ddl, weekly_partition("record_date")
        )
        return replace(table, sort_by=("subject_id", fact.cursor))

    def read_fact(self, fact: Fact) -> DataFrame:
        """Read the published columns of a fact table."""
        return self.fact_table(fact).read().select(*fact.columns)

    def read_all_facts(self) -> DataFrame:
        """Read and union all seven fact tables; see `union_fact_rows`."""
        return union_fact_rows(
            dict(zip(FACTS, run_concurrently(self.spark, self.read_fact, FACTS)))
        )

    @property
    def landing_rules(self) -> FactRules:
        """The rules for reading the landing layer, which is already deduplicated and so needs no shuffle."""
        return (
            replace(self.rules, loads=Loads.AS_GIVEN)
            if self.rules.loads is Loads.EVERY
            else self.rules
        )

    def create(self) -> "Warehouse":
        """Create the layers, landing tables and questionnaire table. Fact tables are created on their first run."""
        for layer in LAYERS:
            folders.make_dirs(self.spark, f"{self.root}/{layer}")
        for table in (
            self.landing,
            self.quarantine,
            self.refused_listings,
            self.responses,
        ):
            table.create()
        return self

    def register_views(self) -> None:
        """Register the eight staging views as session-scoped views over the data landed so far. Supports any rules."""
        register_staging_views(self.landing.read(), self.landing_rules)

    def define_catalog_views(self, prefix: str = "") -> None:
        """Create the eight staging views in the catalog database `<prefix>staging`, using the default rules.

        The views read the landing directory at query time and are available to any session that shares the catalog.
        """
        if not folders.glob_paths(self.spark, self.landing.path, "landing_run=*"):
            # An empty directory has no schema to define a view on. Run 0 precedes the first real landing run.
            self.landing.empty_partition(0, date(1970, 1, 1), SLEEP)
        database = self._create_database(prefix, "staging")
        statements = build_view_statements(
            f"parquet.`{folders.qualify_path(self.spark, self.landing.path).replace('`', '``')}`"
        )

        def create_view(name: str) -> None:
            self.spark.sql(
                f"CREATE OR REPLACE VIEW `{database}`.{name} AS {statements[name]}"
            )

        run_concurrently(self.spark, create_view, statements)

    def register_in_catalog(self, prefix: str = "") -> None:
        """Register each layer as a catalog database `<prefix><layer>` so its tables and views are queryable in SQL."""
        tables_by_layer = {
            "landing": [
                self.landing,
                self.quarantine,
                self.compacted_landing,
                self.refused_listings,
                self.weather_reports,
                self.refused_weather,
                self.refused_sessions,
            ],
            "prod": [
                self.responses,
                self.merged_responses,
                self.daily_weather,
                self.screen_time,
                *map(self.fact_table, FACTS),
                *map(self.current_fact_table, HOURLY_FACTS),
            ],
        }
        for layer, layer_tables in tables_by_layer.items():
            database = self._create_database(prefix, layer)
            for table in filter(Table.exists, layer_tables):
                table.register(database)
        self.define_catalog_views(prefix)

    def _create_database(self, prefix: str, layer: str) -> str:
        location = folders.to_sql_literal(self.spark, f"{self.root}/{layer}")
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{prefix}{layer}` LOCATION {location}"
        )
        return f"{prefix}{layer}"

    def _table(
        self, layer: str, name: str, ddl: str, *partition_by: str | DerivedPartition
    ) -> Table:
        return Table(self.spark, f"{self.root}/{layer}", name, ddl, partition_by)
