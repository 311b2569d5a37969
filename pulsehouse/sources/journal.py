"""Run progress tracking that relies only on marker directories."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from pulsehouse.sources import folders


@dataclass(frozen=True)
class RunJournal:
    """Tracks the steps reached by each numbered run, using empty marker directories `<step>/<run>`."""

    spark: SparkSession
    path: str

    def steps(self) -> list[str]:
        return folders.children(self.spark, self.path)

    def runs(self, step: str) -> set[int]:
        return {
            int(name)
            for name in folders.children(self.spark, f"{self.path}/{step}")
            if name.isdigit()
        }

    def last_run(self, step: str) -> int | None:
        return max(self.runs(step), default=None)

    def record(self, step: str, run: int) -> None:
        folders.make_dirs(self.spark, f"{self.path}/{step}/{run}")

    def begin(self, step: str) -> int:
        """Record a new run at its first step and return the run number."""
        run = (self.last_run(step) or 0) + 1
        self.record(step, run)
        return run
