"""Linear models of the morning ratings."""

from collections.abc import Callable, Sequence
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsehouse.analytics.mornings import MORNING_KEY, OUTCOMES, unpivot_columns
from pulsehouse.functions.arrays import total
from pulsehouse.operators.joins import complete_grid
from pulsehouse.operators.regression import fit_fixed_effects
from pulsehouse.session import materialize

REGRESSION_FACTORS = (
    "minutes_asleep",
    "steps_yday",
    "bedtime_minutes",
    "breakfast_yday",
)


def regress_moods(
    mornings: DataFrame, factors: Sequence[str] = REGRESSION_FACTORS
) -> DataFrame:
    """Estimate each factor's within-subject effect on each rating, controlling for the other factors.

    Each subject has its own intercept. All coefficients for a rating are null unless the solution is unique.
    """
    ratings = mornings.select(
        "subject_id", *factors, unpivot_columns(OUTCOMES, "outcome", "rating")
    )
    coefficients = fit_fixed_effects(
        ratings, ["outcome"], "subject_id", factors, "rating"
    ).select(
        "outcome",
        "factor",
        F.col("rows").alias("mornings"),
        *[
            F.when(F.col("unique"), F.col(name)).alias(name)
            for name in ("coefficient", "std_error")
        ],
    )
    return complete_grid(coefficients, outcome=OUTCOMES, factor=factors).fillna(
        0, "mornings"
    )


def fit_subject_and_date_effects(
    responses: DataFrame, penalty: float = 5.0
) -> DataFrame:
    """Decompose happiness from `daily_responses` into the overall mean, a subject effect and a date effect.

    The effects minimise the squared error with an L2 `penalty`. Given the date effects, each subject effect
    has a closed form. That leaves one unknown per date, solved by conjugate gradient with one pass over the
    subjects per iteration, so only vectors with one element per date are collected to the driver.
    """
    happiness = F.col("happiness_level")
    date_col = F.col("recorded_date")
    subject_effect = F.col("subject_effect")
    rated_responses = responses.dropna(subset="happiness_level")
    subjects = materialize(
        rated_responses.groupBy("subject_id").agg(
            F.collect_list(F.struct(date_col, happiness)).alias("ratings")
        )
    )
    date_stats = (
        subjects.select(F.inline("ratings"))
        .groupBy(date_col)
        .agg(F.count("*"), F.sum(happiness))
        .collect()
    )
    dates = [row.recorded_date for row in date_stats]
    counts, sums = (
        np.array([row[i] for row in date_stats], dtype=float) for i in (1, 2)
    )
    mean = float(sums.sum() / max(counts.sum(), 1))

    def with_subject_effects(residual_fn: Callable[[Column], Column]) -> DataFrame:
        """Return each rating with the ridge estimate of its subject's effect, fitted to the given residuals."""
        effect = total(F.transform("ratings", residual_fn), "double") / (
            F.size("ratings") + penalty
        )
        return subjects.withColumn("subject_effect", effect).select(
            "subject_id", subject_effect, F.inline("ratings")
        )

    def sum_subject_effects(residual_fn: Callable[[Column], Column]) -> np.ndarray:
        """Return the part of each date's total residual that the subject effects explain."""
        sums_by_date = dict(
            with_subject_effects(residual_fn)
            .groupBy(date_col)
            .agg(F.sum(subject_effect))
            .collect()
        )
        return np.array([sums_by_date[day] for day in dates])

    def matvec(vector: np.ndarray) -> np.ndarray:
        return (counts + penalty) * vector - sum_subject_effects(
            lambda rating: _date_map_literal(dates, vector)[rating.recorded_date]
        )

    rhs = (
        sums
        - counts * mean
        - sum_subject_effects(lambda rating: rating.happiness_level - mean)
    )
    date_effects = _date_map_literal(
        dates, _solve_conjugate_gradient(matvec, rhs, counts + penalty)
    )
    fitted = with_subject_effects(
        lambda rating: rating.happiness_level
        - mean
        - date_effects[rating.recorded_date]
    )
    return fitted.select(
        *MORNING_KEY,
        happiness,
        (mean + subject_effect).alias("subject_level"),
        (mean + date_effects[date_col]).alias("day_level"),
        (mean + subject_effect + date_effects[date_col]).alias("expected_level"),
    )


def _date_map_literal(dates: Sequence[date], values: np.ndarray) -> Column:
    """Build a map literal from each date to its value."""
    entries = ", ".join(
        f"DATE'{day}', {float(value)!r}D" for day, value in zip(dates, values)
    )
    return F.expr(f"map({entries})").cast("map<date,double>")


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray],
    rhs: np.ndarray,
    diagonal: np.ndarray,
    tolerance: float = 1e-12,
) -> np.ndarray:
    """Solve a positive definite system given its matrix-vector product, using `diagonal` as the preconditioner."""
    solution, residual = np.zeros_like(rhs), rhs
    direction = residual / diagonal
    squared_norm = residual @ direction
    threshold = max(squared_norm, 1.0) * tolerance**2
    # Exact arithmetic would need at most one iteration per unknown; the rest allow for rounding error.
    for _ in range(2 * len(rhs) + 10):
        if squared_norm <= threshold:
            return solution
        product = matvec(direction)
        step_size = squared_norm / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        squared_norm, previous_squared_norm = (
            residual @ (residual / diagonal),
            squared_norm,
        )
        direction = (
            residual / diagonal + squared_norm / previous_squared_norm * direction
        )
    raise ArithmeticError("The date effects did not converge")
