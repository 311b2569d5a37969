"""Load weather station reports into a daily table per location. Locations are identified by time zone."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsehouse.functions.clock import (
    is_known_zone,
    local_date,
    monday_of,
    to_wall_clock,
    week_start,
)
from pulsehouse.operators.ordered import keep_latest_per_key
from pulsehouse.plans.warehouse import Warehouse
from pulsehouse.session import materialize, run_concurrently
from pulsehouse.sources.tables import Table, collect_distinct_values

# Valid range for each reading (inclusive).
PLAUSIBLE_RANGES = {
    "temperature_c": (-90, 60),
    "rain_mm": (0, 400),
    "cloud_share": (0, 1),
}

REPORT_KEY = ["station_id", "observed_at", "load_timestamp"]

# Daily aggregates with an absolute value below this are treated as floating-point error and stored as 0.
_TOLERANCE = 1e-9


def load_weather(reports: DataFrame, warehouse: Warehouse) -> None:
    """Land a batch of reports, record the invalid ones, and recompute the affected weeks of the daily table.

    The load is idempotent and independent of batch order and boundaries, so a failed batch can simply be retried.
    """
    batch_df = materialize(reports.dropDuplicates(REPORT_KEY))
    utc_dates = collect_distinct_values(
        batch_df, local_date(F.col("observed_at"), "UTC")
    )

    def append_new_rows(table_and_df: tuple[Table, DataFrame]) -> None:
        table, df = table_and_df
        table.append(
            df.join(
                table.read_partitions(map(monday_of, utc_dates)),
                REPORT_KEY,
                "left_anti",
            )
        )

    invalid_df = batch_df.withColumn("reason", _quality_issue_reasons()).where(
        F.col("reason") != ""
    )
    run_concurrently(
        warehouse.spark,
        append_new_rows,
        [
            (warehouse.weather_reports, batch_df),
            (warehouse.refused_weather, invalid_df),
        ],
    )

    # A local date differs from the UTC date by at most one day.
    affected_weeks = {
        monday_of(day + timedelta(days=offset))
        for day in utc_dates
        for offset in (-1, 1)
    }
    landed_df = warehouse.weather_reports.read_partitions(
        {
            week + timedelta(weeks=offset)
            for week in affected_weeks
            for offset in (-1, 0, 1)
        }
    )
    daily_df = daily_weather(landed_df).where(
        week_start(F.col("local_date")).isin(*affected_weeks)
    )
    warehouse.daily_weather.replace_partitions(
        materialize(daily_df), emptying=affected_weeks
    )


def daily_weather(reports: DataFrame) -> DataFrame:
    """Aggregate the latest reports to mean temperature, mean cloud share and total rain per location and local date.

    Readings are first averaged per wall-clock hour, so each hour has equal weight regardless of its report count.
    """
    group_keys = ["time_zone", "local_date"]
    readings = get_latest_readings(reports)
    hourly_df = readings.groupBy(*group_keys, "hour").agg(
        *[F.avg(name).alias(name) for name in PLAUSIBLE_RANGES]
    )
    agg_exprs = {
        name: (F.sum if name == "rain_mm" else F.avg)(name) for name in PLAUSIBLE_RANGES
    }
    daily_df = hourly_df.groupBy(*group_keys).agg(
        *[
            F.when(F.abs(expr) < _TOLERANCE, 0.0).otherwise(expr).alias(name)
            for name, expr in agg_exprs.items()
        ]
    )
    counts_df = readings.groupBy(*group_keys).agg(
        F.count_distinct("station_id").alias("stations"), F.count("*").alias("reports")
    )
    return counts_df.join(daily_df, group_keys)


def get_latest_readings(reports: DataFrame) -> DataFrame:
    """Return the most recently loaded report per station and observation time, with `local_date` and `hour`.

    Latest reports with an unknown time zone are dropped, and out-of-range readings are set to null.
    """
    latest_df = keep_latest_per_key(reports, REPORT_KEY[:2], ["load_timestamp"])
    valid_zone = F.when(is_known_zone(F.col("time_zone")), F.col("time_zone"))
    local_time = to_wall_clock(F.col("observed_at"), valid_zone)
    return latest_df.where(valid_zone.isNotNull()).select(
        "station_id",
        "time_zone",
        local_time.cast("date").alias("local_date"),
        F.hour(local_time).alias("hour"),
        *[
            F.when(F.col(name).between(*bounds), F.col(name)).alias(name)
            for name, bounds in PLAUSIBLE_RANGES.items()
        ],
    )


def _quality_issue_reasons() -> Column:
    reading_checks = [
        F.when(F.isnull(name), f"missing_{name}").when(
            ~F.col(name).between(*bounds), f"implausible_{name}"
        )
        for name, bounds in PLAUSIBLE_RANGES.items()
    ]
    return F.concat_ws(
        ",", F.when(~is_known_zone(F.col("time_zone")), "unknown_zone"), *reading_checks
    )
