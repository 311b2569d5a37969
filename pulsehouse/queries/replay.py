"""Replay an archive in batches by arrival time, to test incremental jobs on historical data."""

from collections.abc import Sequence
from datetime import datetime, timezone
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsehouse.plans.warehouse import Warehouse
from pulsehouse.session import new_scratch_path
from pulsehouse.staging.facts import DEFAULT_RULES, FactRules

# Default batch boundaries for a replay: one before the facts' high-water mark floor and one after it.
EARLY_CUTOFF = datetime(2023, 2, 17, tzinfo=timezone.utc)
LATE_CUTOFF = datetime(2023, 3, 10, tzinfo=timezone.utc)
CUTOFFS = (EARLY_CUTOFF, LATE_CUTOFF)


def create_scratch_warehouse(
    spark: SparkSession, rules: FactRules = DEFAULT_RULES
) -> Warehouse:
    """Return a new, empty warehouse in the shared scratch directory."""
    return Warehouse(spark, new_scratch_path(spark, "warehouse"), rules)


def deliveries(
    df: DataFrame, arrival_col: str, cutoffs: Sequence[datetime]
) -> list[DataFrame]:
    """Split `df` into batches by arrival time: before the first cutoff, between cutoffs, and from the last onward."""
    arrival_time = F.col(arrival_col)
    middle_batches = [
        df.where((arrival_time >= start) & (arrival_time < end))
        for start, end in pairwise(cutoffs)
    ]
    return [
        df.where(arrival_time < cutoffs[0]),
        *middle_batches,
        df.where(arrival_time >= cutoffs[-1]),
    ]
