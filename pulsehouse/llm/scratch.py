"""Materialise intermediate tables on shared storage to truncate lineage and survive executor loss."""

import itertools
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from pulsehouse.session import new_scratch_path

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(rows: DataFrame) -> DataFrame:
    """Materialise `rows` as a table that is not cleaned up, because a lazily evaluated result still depends on it."""
    return write_table(rows, new_scratch_path(rows.sparkSession, "result"))


def write_table(rows: DataFrame, path: str, mode: str = "error") -> DataFrame:
    """Write `rows` as Parquet, clean up the upstream shuffle files, and return a DataFrame that reads the table."""
    spark = rows.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        rows.write.parquet(path, mode=mode, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(rows.schema).parquet(path)


class ScratchDirectory:
    """A temporary directory for one operator's intermediate tables, deleted when the context exits."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = new_scratch_path(spark, "scratch")
        self._numbers = itertools.count()

    def new_path(self) -> str:
        """Return an unused path inside the directory."""
        return f"{self._folder}/{next(self._numbers)}"

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialise `rows` as a table in the directory."""
        return write_table(rows, self.new_path())

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        hadoop_path = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        hadoop_path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )
