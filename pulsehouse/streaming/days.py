"""Live tables with one row per subject and day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsehouse.analytics.daily import sample_totals
from pulsehouse.functions.arrays import struct_of
from pulsehouse.operators.joins import union_all
from pulsehouse.operators.ordered import keep_latest_per_key
from pulsehouse.settings import ADDITIVE_TYPES, RECORD_TYPES
from pulsehouse.sources.inputs import LISTINGS, PAYLOADS
from pulsehouse.sources.listings import read_responses
from pulsehouse.sources.payloads import DAY_KEY, Loads, parse_bodies
from pulsehouse.sources.tables import Table
from pulsehouse.staging.activity import parse_samples
from pulsehouse.staging.questionnaire import decode_answers
from pulsehouse.staging.sleep import log_field, main_log, parse_sleep
from pulsehouse.streaming.live_table import LiveTable
from pulsehouse.streaming.sinks import merge_into


class DailyTotals(LiveTable):
    """Sample count and sum per subject, additive activity type and day, from the latest usable load."""

    inputs = (PAYLOADS,)

    @property
    def totals(self) -> Table:
        ddl = (
            "subject_id bigint, record_type string, record_date date, load_timestamp timestamp, "
            "samples bigint, total decimal(38,18), last_sample_time timestamp_ntz"
        )
        return self._table("daily_totals", ddl, "record_date")

    def digest(self, payloads: DataFrame) -> DataFrame:
        return (
            parse_samples(payloads, ADDITIVE_TYPES)
            .usable()
            .digest(sample_totals(), Loads.AS_GIVEN)
        )

    def merge(self, batch_df: DataFrame) -> None:
        merge_into(
            self.totals,
            batch_df,
            lambda df: keep_latest_per_key(df, DAY_KEY, ["load_timestamp"]),
        )

    def read(self) -> DataFrame:
        return self.totals.read()


class DayCompleteness(LiveTable):
    """Missing record types per subject and day, and the time at which the last of the six types arrived."""

    inputs = (PAYLOADS,)

    # Maps each record type to the column that stores its earliest usable load timestamp.
    _ARRIVALS = {
        record_type: f"{record_type}_received_at"
        for record_type in sorted(RECORD_TYPES)
    }

    @property
    def days(self) -> Table:
        ddl = (
            "subject_id bigint, record_date date, first_load_at timestamp, types_received int, missing_types string, "
            "completed_at timestamp, "
            + ", ".join(f"{name} timestamp" for name in self._ARRIVALS.values())
        )
        return self._table("day_completeness", ddl, "record_date")

    def digest(self, payloads: DataFrame) -> DataFrame:
        loaded_at = F.col("load_timestamp")
        arrival_cols = [
            F.when(
                F.col("usable") & (F.col("record_type") == record_type), loaded_at
            ).alias(name)
            for record_type, name in self._ARRIVALS.items()
        ]
        parsed_df = parse_bodies(payloads).rows
        return parsed_df.select(
            "subject_id", "record_date", loaded_at.alias("first_load_at"), *arrival_cols
        )

    def merge(self, batch_df: DataFrame) -> None:
        merge_into(self.days, batch_df, self._combine)

    def read(self) -> DataFrame:
        return self.days.read().drop(*self._ARRIVALS.values())

    def _combine(self, df: DataFrame) -> DataFrame:
        arrival_cols = list(self._ARRIVALS.values())
        min_exprs = [
            F.min(name).alias(name) for name in ("first_load_at", *arrival_cols)
        ]
        missing = F.array_compact(
            F.array(
                *[F.when(F.isnull(name), kind) for kind, name in self._ARRIVALS.items()]
            )
        )
        return (
            df.groupBy("subject_id", "record_date")
            .agg(*min_exprs)
            .withColumns(
                {
                    "types_received": len(arrival_cols) - F.size(missing),
                    "missing_types": F.array_join(missing, ","),
                    "completed_at": F.when(
                        F.size(missing) == 0, F.greatest(*arrival_cols)
                    ),
                }
            )
        )


class SleepAndMood(LiveTable):
    """Each morning's first response joined to the first main sleep log reported for that date.

    The stream-stream join is implemented by upserting both sides into one row per subject and date, so
    either side can arrive arbitrarily late.
    """

    inputs = (PAYLOADS, LISTINGS)

    @property
    def mornings(self) -> Table:
        ddl = (
            "subject_id bigint, recorded_date date, "
            "night struct<load_timestamp: timestamp, minutes_asleep: smallint, efficiency: smallint>, "
            "response struct<submitted_at: timestamp, exported_at: timestamp, response_pos: int, "
            "happiness_level: smallint, tiredness_level: smallint>, joined_at timestamp"
        )
        return self._table("sleep_and_mood", ddl, "recorded_date")

    def digest(self, payloads: DataFrame, listings: DataFrame) -> DataFrame:
        night = struct_of(
            load_timestamp=F.col("load_timestamp"),
            minutes_asleep=log_field(main_log(), "minutes_asleep"),
            efficiency=log_field(main_log(), "efficiency"),
        )
        sleep_df = parse_sleep(payloads, levels=False).rows.where(
            main_log().isNotNull()
        )
        response = F.struct(
            "submitted_at",
            "exported_at",
            "response_pos",
            "happiness_level",
            "tiredness_level",
        )
        responses_df = decode_answers(read_responses(listings))
        return union_all(
            [
                sleep_df.select(
                    "subject_id",
                    F.col("record_date").alias("recorded_date"),
                    night.alias("night"),
                ),
                responses_df.select(
                    "subject_id", "recorded_date", response.alias("response")
                ),
            ]
        )

    def merge(self, batch_df: DataFrame) -> None:
        merge_into(self.mornings, batch_df, self._combine)

    def read(self) -> DataFrame:
        joined_df = self.mornings.read().where(F.col("joined_at").isNotNull())
        night_cols = ["night.minutes_asleep", "night.efficiency"]
        response_cols = [
            "response.submitted_at",
            "response.happiness_level",
            "response.tiredness_level",
        ]
        return joined_df.select(
            "subject_id", "recorded_date", *night_cols, *response_cols, "joined_at"
        )

    @staticmethod
    def _combine(df: DataFrame) -> DataFrame:
        """Keep the earliest night and response per key. Both structs start with a timestamp, so `min` selects it."""
        has_both_sides = F.col("night").isNotNull() & F.col("response").isNotNull()
        return (
            df.groupBy("subject_id", "recorded_date")
            .agg(F.min("night").alias("night"), F.min("response").alias("response"))
            .withColumn(
                "joined_at",
                F.when(
                    has_both_sides,
                    F.greatest("night.load_timestamp", "response.exported_at"),
                ),
            )
        )
