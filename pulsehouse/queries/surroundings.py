"""Run the weather and screen time loads end to end on a new warehouse."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from pulsehouse.plans.screen_time import build_screen_time
from pulsehouse.plans.weather import load_weather
from pulsehouse.queries.replay import LATE_CUTOFF, deliveries, create_scratch_warehouse
from pulsehouse.sources.inputs import APP_SESSIONS, SUBJECTS, WEATHER


def weather_daily_load(
    spark: SparkSession, data_dir: str, cuts: Sequence[datetime] = (LATE_CUTOFF,)
) -> DataFrame:
    """Return daily weather per location, applying late-arriving corrections batch by batch."""
    warehouse = create_scratch_warehouse(spark)
    for batch_df in deliveries(WEATHER.load(spark, data_dir), "load_timestamp", cuts):
        load_weather(batch_df, warehouse)
    return warehouse.daily_weather.read()


def screen_time_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return app usage minutes per subject and hour, in the same local time as the wearable facts."""
    warehouse = create_scratch_warehouse(spark)
    build_screen_time(
        APP_SESSIONS.load(spark, data_dir), SUBJECTS.load(spark, data_dir), warehouse
    )
    return warehouse.screen_time.read()
