"""Live tables that monitor ingestion."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsehouse.functions.clock import MINUTE, local_date, week_start
from pulsehouse.operators.ordered import group_overlapping_spans
from pulsehouse.settings import RECORD_TYPES
from pulsehouse.sources.inputs import LOAD_RUNS, PAYLOADS
from pulsehouse.sources.payloads import PAYLOAD_KEY, parse_bodies
from pulsehouse.sources.tables import Table
from pulsehouse.streaming.live_table import LiveTable
from pulsehouse.streaming.sinks import merge_into

BURST_GAP_SECONDS = 10 * MINUTE


class LoadMonitor(LiveTable):
    """Total, failed and late payload counts per record type, in 24-hour windows that slide every 6 hours.

    Incrementing the counts would double-count redelivered payloads, so the job keeps a deduplicated ledger
    of payload keys and recomputes the windows affected by each micro-batch.
    """

    inputs = (PAYLOADS,)

    @property
    def ledger(self) -> Table:
        ddl = (
            "subject_id bigint, record_type string, record_date date, load_timestamp timestamp, "
            "failed boolean, late boolean, load_day date"
        )
        return self._table("payloads_seen", ddl, "load_day")

    @property
    def windows(self) -> Table:
        ddl = "window_start timestamp, record_type string, payloads bigint, failed bigint, late bigint, start_day date"
        return self._table("load_windows", ddl, "start_day", sort_by="window_start")

    def digest(self, payloads: DataFrame) -> DataFrame:
        loaded_at = F.col("load_timestamp")
        return parse_bodies(payloads).rows.select(
            *PAYLOAD_KEY,
            (~F.col("usable")).alias("failed"),
            (F.datediff(local_date(loaded_at), "record_date") > 1).alias("late"),
            local_date(loaded_at, "UTC").alias("load_day"),
        )

    def merge(self, batch_df: DataFrame) -> None:
        affected_weeks = merge_into(self.ledger, batch_df, lambda df: df.distinct())
        # A window that starts on a Sunday can end in the next week, so adjacent partitions are needed too.
        weeks_to_recompute = affected_weeks | {
            week - timedelta(weeks=1) for week in affected_weeks
        }
        weeks_to_read = weeks_to_recompute | {
            week + timedelta(weeks=1) for week in affected_weeks
        }
        record_type = F.when(
            F.col("record_type").isin(*RECORD_TYPES), F.col("record_type")
        ).otherwise("other")
        counts_df = (
            self.ledger.read_partitions(weeks_to_read)
            .withColumn(
                "window_start", F.window("load_timestamp", "24 hours", "6 hours").start
            )
            .groupBy("window_start", record_type.alias("record_type"))
            .agg(
                F.count("*").alias("payloads"),
                F.count_if("failed").alias("failed"),
                F.count_if("late").alias("late"),
            )
            .withColumn("start_day", local_date(F.col("window_start"), "UTC"))
        )
        self.windows.replace_partitions(
            counts_df.where(week_start(F.col("start_day")).isin(*weeks_to_recompute))
        )

    def read(self) -> DataFrame:
        return self.windows.read().drop("start_day")


class CatchUpBursts(LiveTable):
    """Sessions of two or more load runs per subject, with a maximum gap of ten minutes between runs.

    Sessions are partitioned by UTC week, and each micro-batch rebuilds only the affected weeks. The few sessions
    within ten minutes of a week boundary, including single runs, are stored as open and merged at read time.
    """

    inputs = (LOAD_RUNS,)

    _SESSION_DDL = "subject_id bigint, burst_start timestamp, burst_end timestamp, runs bigint, manual_runs bigint"

    @property
    def ledger(self) -> Table:
        ddl = "subject_id bigint, run_id bigint, started_at timestamp, manual boolean, day date"
        return self._table("runs_seen", ddl, "day")

    @property
    def bursts(self) -> Table:
        return self._table(
            "bursts", f"{self._SESSION_DDL}, is_open boolean, monday date", "monday"
        )

    def digest(self, runs: DataFrame) -> DataFrame:
        is_manual = F.col("manual_date_to_load").isNotNull().alias("manual")
        run_date = local_date(F.col("started_at"), "UTC").alias("day")
        return runs.select("subject_id", "run_id", "started_at", is_manual, run_date)

    def merge(self, batch_df: DataFrame) -> None:
        affected_weeks = merge_into(self.ledger, batch_df, lambda df: df.distinct())
        self.bursts.replace_partitions(
            self._sessions_per_week(self.ledger.read_partitions(affected_weeks))
        )

    def read(self) -> DataFrame:
        stored_df = self.bursts.read()
        merged_df = self._join_sessions(
            stored_df.where("is_open"), ["subject_id"]
        ).drop("chain")
        return (
            stored_df.where("NOT is_open")
            .select(*merged_df.columns)
            .union(merged_df)
            .where(F.col("runs") > 1)
        )

    def _sessions_per_week(self, runs: DataFrame) -> DataFrame:
        """Sessionize runs per subject and week.

        Runs in the same gap-sized time bucket always share a session, so they are pre-aggregated to keep the
        sort small during spikes.
        """
        bucket = F.floor(F.unix_seconds("started_at") / BURST_GAP_SECONDS)
        buckets_df = runs.groupBy(
            "subject_id", week_start(F.col("day")).alias("monday"), bucket
        ).agg(
            F.min("started_at").alias("burst_start"),
            F.max("started_at").alias("burst_end"),
            F.count("*").alias("runs"),
            F.count_if("manual").alias("manual_runs"),
        )
        gap = timedelta(seconds=BURST_GAP_SECONDS)
        first_week, last_week = (
            week_start(local_date(bound, "UTC"))
            for bound in (F.col("burst_start") - gap, F.col("burst_end") + gap)
        )
        sessions = self._join_sessions(buckets_df, ["subject_id", "monday"]).withColumn(
            "is_open", first_week != last_week
        )
        return sessions.where("runs > 1 OR is_open")

    @staticmethod
    def _join_sessions(sessions: DataFrame, keys: list[str]) -> DataFrame:
        padded_end = F.col("burst_end") + timedelta(seconds=BURST_GAP_SECONDS)
        return group_overlapping_spans(
            sessions, keys, F.col("burst_start"), padded_end
        ).agg(
            F.min("burst_start").alias("burst_start"),
            F.max("burst_end").alias("burst_end"),
            F.sum("runs").alias("runs"),
            F.sum("manual_runs").alias("manual_runs"),
        )
