"""Run the streaming jobs over an archive replayed in batches. Each batch restarts the job from its checkpoint."""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pulsehouse.queries.replay import CUTOFFS, deliveries, create_scratch_warehouse
from pulsehouse.session import new_scratch_path
from pulsehouse.sources.inputs import LISTINGS, LOAD_RUNS, PAYLOADS, InputSource
from pulsehouse.streaming.days import DailyTotals, DayCompleteness, SleepAndMood
from pulsehouse.streaming.live_table import LiveTable
from pulsehouse.streaming.loads import stream_questionnaire, stream_wearable
from pulsehouse.streaming.monitors import CatchUpBursts, LoadMonitor

_ARRIVAL_TIME_COLUMNS = {
    PAYLOADS: "load_timestamp",
    LISTINGS: "exported_at",
    LOAD_RUNS: "started_at",
}


def wearable_stream_load(
    spark: SparkSession, data_dir: str, cuts: Sequence[datetime] = CUTOFFS
) -> DataFrame:
    """Run the streaming wearable load and return the rows of all seven fact tables."""
    warehouse = create_scratch_warehouse(spark)
    checkpoint_dir = new_scratch_path(spark, "progress")
    _replay_input_batches(
        spark,
        data_dir,
        [PAYLOADS],
        cuts,
        lambda payloads: stream_wearable(payloads, warehouse, checkpoint_dir),
    )
    return warehouse.read_all_facts()


def questionnaire_stream_load(
    spark: SparkSession, data_dir: str, cuts: Sequence[datetime] = CUTOFFS
) -> DataFrame:
    """Run the streaming questionnaire load and return the questionnaire table."""
    warehouse = create_scratch_warehouse(spark)
    checkpoint_dir = new_scratch_path(spark, "progress")
    _replay_input_batches(
        spark,
        data_dir,
        [LISTINGS],
        cuts,
        lambda listings: stream_questionnaire(listings, warehouse, checkpoint_dir),
    )
    return warehouse.responses.read().drop("response_pos")


def stream_current_daily_totals(
    spark: SparkSession, data_dir: str, cuts: Sequence[datetime] = CUTOFFS
) -> DataFrame:
    """Return streaming daily totals based on each day's latest usable load."""
    return _run_live_table(spark, data_dir, DailyTotals, cuts)


def stream_load_monitor(
    spark: SparkSession, data_dir: str, cuts: Sequence[datetime] = CUTOFFS
) -> DataFrame:
    """Return load volume, failures and late-arriving days over sliding 24-hour windows."""
    return _run_live_table(spark, data_dir, LoadMonitor, cuts)


def stream_day_completeness(
    spark: SparkSession, data_dir: str, cuts: Sequence[datetime] = CUTOFFS
) -> DataFrame:
    """Report when each subject-day had received all six record types, or which types are still missing."""
    return _run_live_table(spark, data_dir, DayCompleteness, cuts)


def stream_catchup_bursts(
    spark: SparkSession, data_dir: str, cuts: Sequence[datetime] = CUTOFFS
) -> DataFrame:
    """Detect scheduler catch-up bursts by sessionizing closely spaced runs."""
    return _run_live_table(spark, data_dir, CatchUpBursts, cuts)


def stream_sleep_mood_join(
    spark: SparkSession, data_dir: str, cuts: Sequence[datetime] = CUTOFFS
) -> DataFrame:
    """Join the sleep and questionnaire streams into one row per morning."""
    return _run_live_table(spark, data_dir, SleepAndMood, cuts)


def _run_live_table(
    spark: SparkSession, data_dir: str, kind: type[LiveTable], cuts: Sequence[datetime]
) -> DataFrame:
    table = kind(spark, new_scratch_path(spark, "live"))
    _replay_input_batches(spark, data_dir, table.inputs, cuts, table.start)
    return table.read()


def _replay_input_batches(
    spark: SparkSession,
    data_dir: str,
    inputs: Sequence[InputSource],
    cuts: Sequence[datetime],
    start: Callable[..., StreamingQuery],
) -> None:
    input_dir = new_scratch_path(spark, "inbox")
    source_batches = [
        deliveries(source.load(spark, data_dir), _ARRIVAL_TIME_COLUMNS[source], cuts)
        for source in inputs
    ]
    for batch_dfs in zip(*source_batches):
        for source, df in zip(inputs, batch_dfs):
            df.write.mode("append").parquet(source.path_in(input_dir))
        start(
            *[source.stream(spark, source.path_in(input_dir)) for source in inputs]
        ).awaitTermination()
