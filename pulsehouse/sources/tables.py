"""Parquet tables with an explicit schema, partitioning and sort order."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pulsehouse.session import materialize, run_concurrently
from pulsehouse.sources import folders
from pulsehouse.sources.journal import RunJournal

PartitionValue = date | int


class IncompleteTableError(RuntimeError):
    """Raised when a table may be missing rows because an overwrite was interrupted."""


class DerivedPartition(NamedTuple):
    """A partition column computed from the table's other columns."""

    name: str
    sql_type: str
    sql: str


def weekly_partition(date_sql: str) -> DerivedPartition:
    """Define a `week` partition column that truncates a date to the Monday of its week.

    Data arrives up to two weeks late, so a batch touches about as much data in three weekly partitions as
    it would in fifteen daily ones, and writes a fifth as many files.
    """
    return DerivedPartition("week", "date", f"trunc({date_sql}, 'week')")


@dataclass(frozen=True)
class Table:
    """A Parquet table stored at `<parent>/<name>`. Concurrent writers are not supported."""

    spark: SparkSession
    parent: str
    name: str
    ddl: str
    partition_by: tuple[str | DerivedPartition, ...] = ()
    sort_by: tuple[str, ...] = ("subject_id",)

    @property
    def path(self) -> str:
        return f"{self.parent}/{self.name}"

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    def exists(self) -> bool:
        return folders.exists(self.spark, self.path)

    def is_complete(self) -> bool:
        """Return False if the latest `overwrite` started writing but has not finished."""
        return self._overwrites.last_run("started") == self._overwrites.last_run(
            "finished"
        )

    def require_complete(self) -> None:
        if not self.is_complete():
            raise IncompleteTableError(
                f"A rebuild of {self.path} did not finish; run it again first"
            )

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        folders.make_dirs(self.spark, self.path)

    def register(self, database: str) -> None:
        """Register the table in the session catalog as an external table and sync its partitions."""
        qualified_name = f"`{database}`.`{self.name}`"
        partition_clause = (
            f"PARTITIONED BY ({', '.join(self._partition_names)})"
            if self.partition_by
            else ""
        )
        location = folders.to_sql_literal(self.spark, self.path)
        definition = (
            f"({self._stored_ddl}) USING parquet {partition_clause} LOCATION {location}"
        )
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {qualified_name} {definition}")
        self.spark.sql(
            f"REPAIR TABLE {qualified_name} SYNC PARTITIONS"
            if self.partition_by
            else f"REFRESH TABLE {qualified_name}"
        )

    def read(self) -> DataFrame:
        """Read the currently stored rows, or return an empty DataFrame if the table does not exist."""
        return self._scan(
            [self.path] if folders.children(self.spark, self.path) else []
        )

    def partitions_of(self, df: DataFrame) -> set[PartitionValue]:
        """Return the distinct values of the first partition column in `df`."""
        first_col = self.partition_by[0]
        return collect_distinct_values(
            df,
            (
                F.expr(first_col.sql)
                if isinstance(first_col, DerivedPartition)
                else first_col
            ),
        )

    def read_partitions(self, partitions: Iterable[PartitionValue]) -> DataFrame:
        """Read the rows with these values in the first partition column, without listing files in other partitions."""
        dir_names = {self._folder_name(partition) for partition in partitions}
        return self._scan(
            [
                f"{self.path}/{name}"
                for name in folders.children(self.spark, self.path)
                if name in dir_names
            ]
        )

    def read_from(self, start_date: date) -> DataFrame:
        """Read the rows whose first partition column is on or after `start_date`."""
        dir_names = folders.children(self.spark, self.path)
        return self._scan(
            [
                f"{self.path}/{name}"
                for name in dir_names
                if name >= self._folder_name(start_date)
            ]
        )

    def read_subpartitions(self, partitions: Iterable[PartitionValue]) -> DataFrame:
        """Read the rows with these values in the second partition column, without listing any other files."""
        glob_values = ",".join(map(str, partitions))
        first_col, second_col, *_ = self._partition_names
        return self._scan(
            folders.glob_paths(
                self.spark, self.path, f"{first_col}=*/{second_col}={{{glob_values}}}"
            )
            if glob_values
            else []
        )

    def append(self, df: DataFrame, laid_out: bool = False) -> None:
        """Append rows. Set `laid_out` to skip the shuffle when each task already writes to few table partitions."""
        self.require_complete()
        self._writer(df, laid_out).mode("append").parquet(self.path)

    def overwrite(self, df: DataFrame) -> None:
        """Replace all rows. If the table exists, `df` is materialized first so a failed query leaves it intact.

        After a failed write, the table rejects all changes except another `overwrite`, so data loss cannot be masked.
        """
        source_df = materialize(df) if self.exists() else df
        attempt = self._overwrites.begin("started")
        self._writer(source_df).mode("overwrite").option(
            "partitionOverwriteMode", "static"
        ).parquet(self.path)
        self._overwrites.record("finished", attempt)

    def replace_partitions(
        self,
        df: DataFrame,
        emptying: Iterable[PartitionValue] = (),
        laid_out: bool = False,
    ) -> None:
        """Dynamically overwrite the partitions present in `df`.

        Partitions are replaced only after all rows are written, so `df` may read from this table. Partitions
        in `emptying` that have no rows in `df` are truncated. See `append` for `laid_out`.
        """
        self.require_complete()
        partitions_to_truncate = set(emptying) and set(emptying) - self.partitions_of(
            df
        )
        self._writer(df, laid_out).mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).parquet(self.path)
        run_concurrently(self.spark, self.empty_partition, partitions_to_truncate)

    def empty_partition(self, *values: PartitionValue | str) -> None:
        """Truncate a partition, leaving a single zero-row file. Pass one value per partition column."""
        self._scan([]).drop(*self._partition_names).write.mode("overwrite").parquet(
            self._partition_path(*values)
        )

    def delete(
        self, prepare: Callable[[DataFrame], DataFrame], condition: Column, by: str
    ) -> DataFrame:
        """Delete the rows matching `condition` by rewriting the affected partitions.

        `prepare` adds any columns that `condition` needs to the stored rows. Returns `rows_deleted` for each value
        of `by` that had rows. Unaffected partitions are scanned once, for these counts. Retained rows are rewritten
        without a shuffle, since their files are already partitioned.
        """
        df = prepare(self.read())
        partition_cols = self._partition_names
        derived_cols = {column.name: F.expr(column.sql) for column in self._derived}
        counts = df.withColumns(derived_cols).groupBy(*partition_cols, by)
        counts = materialize(
            counts.agg(
                F.count_if(condition).alias("deleted"),
                F.count_if(~condition).alias("kept"),
            )
        )
        partition_counts = counts.groupBy(*partition_cols).agg(
            F.sum("deleted").alias("deleted"), F.sum("kept").alias("kept")
        )
        affected_partitions = partition_counts.where("deleted > 0").collect()
        if affected_partitions and not partition_cols:
            self.overwrite(df.where(~condition))
        elif partition_cols:
            self.require_complete()
            if paths_to_rewrite := [
                self._partition_path(*row[: len(partition_cols)])
                for row in affected_partitions
                if row.kept
            ]:
                self.replace_partitions(
                    prepare(self._scan(paths_to_rewrite)).where(~condition),
                    laid_out=True,
                )
            partitions_to_truncate = [
                row[: len(partition_cols)]
                for row in affected_partitions
                if not row.kept
            ]
            run_concurrently(
                self.spark,
                lambda values: self.empty_partition(*values),
                partitions_to_truncate,
            )
        return counts.groupBy(by).agg(F.sum("deleted").alias("rows_deleted"))

    @property
    def _overwrites(self) -> RunJournal:
        return RunJournal(self.spark, f"{self.parent}/_overwrites/{self.name}")

    @property
    def _derived(self) -> list[DerivedPartition]:
        return [
            column
            for column in self.partition_by
            if isinstance(column, DerivedPartition)
        ]

    @property
    def _partition_names(self) -> list[str]:
        return [
            column.name if isinstance(column, DerivedPartition) else column
            for column in self.partition_by
        ]

    @property
    def _stored_ddl(self) -> str:
        return ", ".join(
            [
                self.ddl,
                *(f"{column.name} {column.sql_type}" for column in self._derived),
            ]
        )

    def _folder_name(self, partition: PartitionValue) -> str:
        return f"{self._partition_names[0]}={partition}"

    def _partition_path(self, *values: PartitionValue | str) -> str:
        path_values = [
            "__HIVE_DEFAULT_PARTITION__" if value is None else value for value in values
        ]
        segments = [
            f"{name}={value}"
            for name, value in zip(self._partition_names, path_values, strict=True)
        ]
        return "/".join([self.path, *segments])

    def _scan(self, paths: list[str]) -> DataFrame:
        if not paths:
            return self.spark.sql(
                f"SELECT inline(CAST(array() AS array<{self.schema.simpleString()}>)) LIMIT 0"
            )
        reader = self.spark.read.schema(self._stored_ddl).option("basePath", self.path)
        return reader.parquet(*paths).selectExpr(*self.schema.names)

    def _writer(self, df: DataFrame, laid_out: bool = False) -> DataFrameWriter:
        """Build the writer. Rebalancing yields one file per small partition and splits large ones across tasks."""
        partition_cols = self._partition_names
        output_df = df.selectExpr(
            *self.schema.names,
            *(f"{column.sql} AS {column.name}" for column in self._derived),
        )
        balanced_df = (
            output_df
            if laid_out
            else output_df.hint("rebalance", *(partition_cols or self.sort_by))
        )
        return balanced_df.sortWithinPartitions(
            *partition_cols, *self.sort_by
        ).write.partitionBy(*partition_cols)


def collect_distinct_values(df: DataFrame, column: Column | str) -> set[PartitionValue]:
    """Collect the distinct values of a low-cardinality column, such as a date, for partition selection."""
    return set(df.agg(F.collect_set(column)).first()[0])
