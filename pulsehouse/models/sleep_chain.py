"""Model each subject's sleep stages as a Markov chain."""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsehouse.functions.numeric import determinant
from pulsehouse.settings import STAGE_LEVELS


def compute_steady_state(transitions: DataFrame, smoothing: int = 1) -> DataFrame:
    """Compute each subject's stationary distribution over sleep stages from `compute_stage_transitions` output.

    `smoothing` is added to every count, which makes the solution unique. By the Markov chain tree theorem, a
    stage's probability is proportional to the minor of I - P that omits that stage, so no iteration is needed.
    """
    stage_pairs = [(a, b) for a in STAGE_LEVELS for b in STAGE_LEVELS]
    stage_transitions = transitions.where(
        F.col("from_level").isin(*STAGE_LEVELS) & F.col("to_level").isin(*STAGE_LEVELS)
    )
    counts = (
        stage_transitions.withColumn("move", F.concat_ws("_", "from_level", "to_level"))
        .groupBy("subject_id")
        .pivot("move", [f"{a}_{b}" for a, b in stage_pairs])
        .sum("transitions")
        .withColumns(
            {f"{a}_{b}": F.zeroifnull(f"{a}_{b}") + smoothing for a, b in stage_pairs}
        )
    )
    outgoing_totals = {
        a: reduce(add, (F.col(f"{a}_{b}") for b in STAGE_LEVELS)) for a in STAGE_LEVELS
    }
    laplacian = counts.withColumns(
        {
            f"{a}_{b}": int(a == b) - F.col(f"{a}_{b}") / outgoing_totals[a]
            for a, b in stage_pairs
        }
    )

    def compute_minor(level: str) -> Column:
        other_levels = [other for other in STAGE_LEVELS if other != level]
        return determinant(
            [[F.col(f"{a}_{b}") for b in other_levels] for a in other_levels]
        )

    weights = laplacian.select(
        "subject_id", *[compute_minor(level).alias(level) for level in STAGE_LEVELS]
    )
    total_weight = reduce(add, map(F.col, STAGE_LEVELS))
    probabilities = weights.withColumns(
        {level: F.col(level) / total_weight for level in STAGE_LEVELS}
    )
    return probabilities.unpivot(
        "subject_id", list(STAGE_LEVELS), "level", "steady_share"
    )
