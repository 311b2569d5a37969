"""Shared Spark session and test data fixtures."""

import os
from collections.abc import Iterator
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from pulsehouse.plans.warehouse import Warehouse
from pulsehouse.session import CHECKPOINT_SETTING, build_session
from pulsehouse.sources.inputs import (
    APP_SESSIONS,
    FORM_QUESTIONS,
    LISTINGS,
    LOAD_RUNS,
    PAYLOADS,
    SUBJECTS,
    WEATHER,
)
from tests import builders, odd_rows
from tests.comparing import connect_duckdb

# On tiny inputs, runtime is dominated by compilation, query planning and file creation rather than data processing.
FAST_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m -XX:MetaspaceSize=1g -Xms2g"
TEST_SPARK_CONF = {
    "spark.sql.shuffle.partitions": "4",
    # A time zone with DST and a half-hour offset exposes any dependence on the session time zone.
    "spark.sql.session.timeZone": "America/St_Johns",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "10",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": FAST_JVM_OPTIONS,
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session("local[*]", TEST_SPARK_CONF)
    context = session.sparkContext
    context.setLogLevel("OFF")
    if session.conf.get(CHECKPOINT_SETTING, None) is None:
        context.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_study(data_root: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a data directory with the smallest sample study plus all edge cases from `odd_rows`."""
    data_dir = str(tmp_path_factory.mktemp("study"))
    edge_cases_by_source = {
        PAYLOADS: odd_rows.payloads(),
        LISTINGS: odd_rows.make_listing_rows(),
        LOAD_RUNS: odd_rows.make_load_run_rows(),
        SUBJECTS: odd_rows.subjects(),
        FORM_QUESTIONS: [],
        WEATHER: odd_rows.make_weather_rows(),
        APP_SESSIONS: odd_rows.make_app_session_rows(),
    }
    for source, rows in edge_cases_by_source.items():
        edge_cases = builders.table(source, rows)
        sample = pq.read_table(source.path_in(str(data_root / "sf0.001"))).cast(
            edge_cases.schema
        )
        pq.write_table(pa.concat_tables([sample, edge_cases]), source.path_in(data_dir))
    return data_dir


@pytest.fixture(scope="session")
def odd_duck(odd_study: str) -> duckdb.DuckDBPyConnection:
    return connect_duckdb(odd_study)


@pytest.fixture(scope="session")
def study(data_root: Path) -> str:
    """Return the data directory of a sample study large enough to train and evaluate models."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def duck(study: str) -> duckdb.DuckDBPyConnection:
    return connect_duckdb(study)


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
