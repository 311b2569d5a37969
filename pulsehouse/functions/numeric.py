"""Exact decimal arithmetic and simple closed-form statistics."""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from pulsehouse.functions.arrays import bind_once, total

# Leave one digit of headroom: addition at the maximum precision of 38 would drop a decimal place.
_EXACT_SUM_TYPE = "decimal(37,18)"


def exact_sum(values: Column) -> Column:
    """Sum an array to 18 decimal places."""
    return total(values, _EXACT_SUM_TYPE)


def rounded_mean(values: Column, sum_type: str = _EXACT_SUM_TYPE) -> Column:
    """Return the exact mean of an array's non-null values, rounded to 2 decimal places with ties away from zero.

    Decimal division also rounds, which could create a false tie. Real ties only arise from sums with at most three
    decimal places, so truncating the sum to three preserves the result and leaves spare precision for the quotient.
    """
    truncated_sum = bind_once(
        total(values, sum_type),
        lambda s: F.when(s < 0, F.ceil(s, 3)).otherwise(F.floor(s, 3)),
    )
    return F.round(F.try_divide(truncated_sum, F.size(F.array_compact(values))), 2)


def pearson(x: Column, y: Column) -> Column:
    """Aggregate two non-null columns to their Pearson correlation, or null if either is constant."""
    has_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(
        has_variance, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    )


def determinant(matrix: Sequence[Sequence[Column]]) -> Column:
    """Compute the determinant of a small square matrix of columns by cofactor expansion along the first row."""
    first_row, *other_rows = matrix
    if not other_rows:
        return first_row[0]
    minors = (
        [[*row[:j], *row[j + 1 :]] for row in other_rows] for j in range(len(first_row))
    )
    return reduce(
        add,
        (
            (-1) ** j * first_row[j] * determinant(minor)
            for j, minor in enumerate(minors)
        ),
    )


def weighted_sum(columns: Sequence[str], weights: Sequence[float]) -> Column:
    """Return a linear combination of columns, given as names or SQL expressions, using fitted weights."""
    return F.expr(
        " + ".join(
            f"{column} * {float(weight)!r}D"
            for column, weight in zip(columns, weights, strict=True)
        )
    )


def euclidean_distance(a: Column, b: Column) -> Column:
    """Return the Euclidean distance between two arrays of equal length."""
    return F.sqrt(total(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), "double"))


def clip(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp a value to the range [low, high], preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def logit(proportion: Column) -> Column:
    """Return the log odds of a proportion strictly between 0 and 1."""
    return F.log(proportion / (1 - proportion))
