"""Directory and path utilities for any Hadoop-compatible file system."""

import re

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def children(spark: SparkSession, path: str) -> list[str]:
    """List the entry names in a directory, or return an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def glob_paths(spark: SparkSession, path: str, pattern: str) -> list[str]:
    """Return the paths under a directory that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(
        spark, f"{re.sub(r'[][{}*?]', r'\\\g<0>', path)}/{pattern}"
    )
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"Cannot create {path}")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def to_sql_literal(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path as a SQL string literal for a LOCATION clause."""
    escaped = qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
