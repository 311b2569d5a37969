"""Estimate which sleep or habit change (lever) would most increase each subject's rate of happy mornings.

The data are observational. Effects are estimated from within-subject variation, which removes time-invariant
confounders, while controlling for the other levers, the previous day's mood, weekends and the other subjects'
mood on the same date. An estimate is causal only if no unobserved confounder, such as an illness, affects
both the lever and the next morning; treat it as a hypothesis to test.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsehouse.analytics.mornings import MIN_HAPPY_LEVEL, MORNING_KEY
from pulsehouse.functions.arrays import struct_of
from pulsehouse.functions.clock import is_weekend
from pulsehouse.functions.numeric import clip, weighted_sum
from pulsehouse.models.logistic import add_target_encoding
from pulsehouse.operators.regression import (
    compute_pooled_scatter_matrices,
    solve_least_squares,
)
from pulsehouse.session import materialize


class Lever(NamedTuple):
    """A `change` to one morning factor, feasible ("open") when the changed value stays between `low` and `high`."""

    factor: str
    change: float
    low: float
    high: float


LEVERS = {
    "sleep_an_hour_longer": Lever("minutes_asleep", 60, 120, 600),
    "go_to_bed_an_hour_earlier": Lever("bedtime_minutes", -60, -240, 360),
    "walk_2000_steps_more": Lever("steps_yday", 2000, 0, 30_000),
    "exercise_30_minutes_more": Lever("minutes_exercises_yday", 30, 0, 120),
    "eat_breakfast": Lever("breakfast_yday", 1, 0, 1),
}

_CONFOUNDERS = ("happy_yday", "weekend", "others_happy")
_Z_95 = 1.96


def rank_levers(mornings: DataFrame) -> DataFrame:
    """Rank levers per subject, omitting those with no variation in the `morning_factors` output.

    `effect` is the change in the probability of a happy morning. It is the subject's own estimate shrunk
    towards `study_effect` according to the between-subject variance (empirical Bayes). `gain` scales it by
    the share of mornings on which the lever is feasible, and `place` is the rank by `gain`. The top lever
    is `recommended` if its 95% interval lies above zero.
    """
    terms = [*_CONFOUNDERS, *LEVERS]
    design_df = materialize(_build_design_matrix(mornings))
    pooled_fit = solve_least_squares(
        compute_pooled_scatter_matrices(design_df, [], "subject_id", [*terms, "label"]),
        terms,
        "label",
    ).first()
    inverse = np.array(pooled_fit.inverse, dtype=float)
    slopes = np.array(pooled_fit.slopes, dtype=float)
    degrees_of_freedom = (pooled_fit.rows or 0) - pooled_fit.groups - len(terms)
    residual_variance = (
        pooled_fit.residual_squares / degrees_of_freedom
        if degrees_of_freedom > 0
        else None
    )

    def build_lever_struct(lever: str) -> Column:
        """Return a lever's pooled estimate and its residual on the other terms (`surprise`), which identifies it."""
        i = terms.index(lever)
        is_identified = bool(inverse[i, i] > 0) and residual_variance is not None
        return struct_of(
            lever=F.lit(lever),
            study_effect=F.lit(float(slopes[i]) if is_identified else None).cast(
                "double"
            ),
            study_variance=F.lit(
                float(residual_variance * inverse[i, i]) if is_identified else 0.0
            ),
            surprise=(
                weighted_sum(terms, inverse[i] / inverse[i, i])
                if is_identified
                else F.lit(0.0)
            ),
            is_open=F.col(f"{lever}_is_open"),
        )

    subject_stats = materialize(
        design_df.withColumn(
            "residual", F.col("label") - weighted_sum(terms, np.nan_to_num(slopes))
        )
        .select(
            "subject_id",
            "residual",
            F.inline(F.array(*map(build_lever_struct, LEVERS))),
        )
        .dropna(subset="study_effect")
        .groupBy("subject_id", "lever", "study_effect", "study_variance")
        .agg(
            F.count("*").alias("mornings"),
            (F.var_pop("surprise") * F.count("*")).alias("information"),
            (F.covar_pop("surprise", "residual") * F.count("*")).alias("score"),
            F.avg(F.col("is_open").cast("double")).alias("open_share"),
        )
    )
    return _rank_effects(_shrink_effects(subject_stats, residual_variance or 0.0))


def _build_design_matrix(mornings: DataFrame) -> DataFrame:
    """Build the confounders and the levers, scaled by their `change`. Nulls are imputed with the subject's mean."""
    subject_window = Window.partitionBy("subject_id")
    epoch_day = F.unix_date("recorded_date")
    values = {
        name: F.col(lever.factor).cast("double") for name, lever in LEVERS.items()
    }
    changed_values = {
        name: values[name] + lever.change for name, lever in LEVERS.items()
    }
    rated_mornings = materialize(
        mornings.dropna(subset="happiness_level").select(
            *MORNING_KEY,
            (F.col("happiness_level") >= MIN_HAPPY_LEVEL).cast("double").alias("label"),
            is_weekend(F.col("recorded_date")).cast("double").alias("weekend"),
            *[
                (clip(values[name], lever.low, lever.high) / lever.change).alias(name)
                for name, lever in LEVERS.items()
            ],
            *[
                changed_values[name]
                .between(lever.low, lever.high)
                .alias(f"{name}_is_open")
                for name, lever in LEVERS.items()
            ],
        )
    )
    return (
        add_target_encoding(
            rated_mornings,
            ["recorded_date"],
            "others_happy",
            F.lit(0.5),
            prior_weight=1,
        )
        .withColumn(
            "happy_yday",
            F.max("label").over(subject_window.orderBy(epoch_day).rangeBetween(-1, -1)),
        )
        .withColumns(
            {
                name: F.coalesce(name, F.avg(name).over(subject_window), F.lit(0.0))
                for name in (*LEVERS, "happy_yday")
            }
        )
    )


def _shrink_effects(subject_stats: DataFrame, residual_variance: float) -> DataFrame:
    """Add `effect` and `std_error`, estimating between-subject variance from the scores' variance in excess of noise."""
    information = F.col("information")
    score = F.col("score")
    between_variance = F.col("between")
    excess_variance = F.sum(
        F.when(information > 1e-9, score * score / information - residual_variance)
    )
    variance_per_lever = subject_stats.groupBy("lever").agg(
        F.greatest(F.try_divide(excess_variance, F.sum(information)), F.lit(0.0)).alias(
            "between"
        )
    )
    score_weight = F.zeroifnull(
        F.try_divide(
            between_variance, between_variance * information + residual_variance
        )
    )
    shrinkage = 1 - score_weight * information
    return subject_stats.join(F.broadcast(variance_per_lever), "lever").withColumns(
        {
            "effect": F.col("study_effect") + score_weight * score,
            "std_error": F.sqrt(
                shrinkage * between_variance + shrinkage**2 * F.col("study_variance")
            ),
        }
    )


def _rank_effects(effects: DataFrame) -> DataFrame:
    estimate_columns = ["study_effect", "effect", "std_error", "gain"]
    rank_window = Window.partitionBy("subject_id").orderBy(F.desc("gain"), "lever")
    is_significant = (F.col("effect") > _Z_95 * F.col("std_error")) & (
        F.col("gain") > 0
    )
    return (
        effects.withColumn("gain", F.col("effect") * F.zeroifnull("open_share"))
        .withColumn("place", F.row_number().over(rank_window))
        .withColumn("recommended", (F.col("place") == 1) & is_significant)
        .select(
            "subject_id", "lever", "mornings", *estimate_columns, "place", "recommended"
        )
    )
