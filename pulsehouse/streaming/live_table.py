"""Base class for live tables."""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pulsehouse.sources.inputs import InputSource
from pulsehouse.sources.tables import Table, weekly_partition
from pulsehouse.streaming.sinks import start_stream


@dataclass(frozen=True)
class LiveTable(ABC):
    """A result maintained incrementally by a streaming query and stored in `folder` alongside its checkpoint.

    The result is independent of arrival order, micro-batch boundaries and restarts.
    """

    spark: SparkSession
    folder: str

    inputs: ClassVar[tuple[InputSource, ...]]

    def start(self, *streams: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query with one stream per entry of `inputs`; see `start_stream`."""
        return start_stream(
            self.digest(*streams), f"{self.folder}/progress", self.merge, interval
        )

    @abstractmethod
    def digest(self, *streams: DataFrame) -> DataFrame:
        """Apply a stateless, row-wise transformation that extracts the data the result needs."""

    @abstractmethod
    def merge(self, batch_df: DataFrame) -> None:
        """Merge a micro-batch of `digest` output into the stored tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the stored result."""

    def _table(
        self,
        name: str,
        ddl: str,
        date_col: str | None = None,
        sort_by: str = "subject_id",
    ) -> Table:
        """Return a table in this job's folder, partitioned by the week of `date_col` if given."""
        return Table(
            self.spark,
            self.folder,
            name,
            ddl,
            (weekly_partition(date_col),) if date_col else (),
            (sort_by,),
        )
