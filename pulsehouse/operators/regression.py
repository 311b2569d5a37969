"""Fit many least-squares models at once from mergeable moments computed in a single pass.

A standard aggregation reduces each model's rows to a scatter matrix, and the small linear system is
solved within that one row. A model's input rows are never collected into a single task.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Residual variation below this fraction of a column's total variation is treated as rounding error.
_TOLERANCE = 1e-12


def scatter_entry(a: str, b: str) -> Column:
    """Return the centred cross-product sum of two columns from the output of `compute_scatter_matrices`."""
    return F.col(_scatter_column_name(a, b))


def compute_scatter_matrices(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute `rows`, each `mean_<column>` and the scatter matrix per key, skipping rows with a null in `columns`."""
    numeric_df = df.dropna(subset=list(columns)).withColumns(
        {name: F.col(name).cast("double") for name in columns}
    )
    pairs = list(combinations_with_replacement(columns, 2))
    moments = numeric_df.groupBy(*keys).agg(
        F.count("*").alias("rows"),
        *[F.avg(name).alias(f"mean_{name}") for name in columns],
        *[
            (F.min(name) < F.max(name)).cast("int").alias(f"varies_{name}")
            for name in columns
        ],
        *[F.covar_pop(a, b).alias(_scatter_column_name(a, b)) for a, b in pairs],
    )
    # A constant column must yield exactly zero, which merged floating-point moments do not guarantee.
    scatter_exprs = {
        _scatter_column_name(a, b): F.expr(
            f"{_scatter_column_name(a, b)} * rows * varies_{a} * varies_{b}"
        )
        for a, b in pairs
    }
    return moments.withColumns(scatter_exprs)


def compute_pooled_scatter_matrices(
    df: DataFrame, keys: Sequence[str], group_col: str, columns: Sequence[str]
) -> DataFrame:
    """Compute `rows`, `groups` and the pooled scatter matrix per key, centring each row on its `group_col` mean."""
    scatter_cols = [
        _scatter_column_name(a, b) for a, b in combinations_with_replacement(columns, 2)
    ]
    return (
        compute_scatter_matrices(df, [*keys, group_col], columns)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("groups"),
            *[F.sum(name).alias(name) for name in ("rows", *scatter_cols)],
        )
    )


def correlation(a: str, b: str) -> Column:
    """Return the Pearson correlation from a scatter matrix, or null if either column is constant."""
    return F.try_divide(
        scatter_entry(a, b), F.sqrt(scatter_entry(a, a) * scatter_entry(b, b))
    )


def solve_least_squares(
    matrices: DataFrame, factors: Sequence[str], outcome: str
) -> DataFrame:
    """Regress `outcome` on `factors` for each row's scatter matrix, using the sweep operator.

    Adds `slopes`, the `inverse` of the factors' scatter matrix, `residual_squares` and `unique`. A factor
    that is collinear with earlier ones is dropped: its slope and inverse entries are 0 and `unique` is false.
    """
    columns = [*factors, outcome]
    swept = matrices.withColumns(
        {f"noise_{name}": scatter_entry(name, name) * _TOLERANCE for name in columns}
    )
    for factor in factors:
        pivot = scatter_entry(factor, factor)
        swept = swept.withColumn(
            "scale", F.when(pivot > F.col(f"noise_{factor}"), 1 / pivot).otherwise(0.0)
        )
        other_cols = [name for name in columns if name != factor]
        updates = {
            _scatter_column_name(
                name, factor
            ): f"{_scatter_column_name(name, factor)} * scale"
            for name in other_cols
        }
        updates[_scatter_column_name(factor, factor)] = "-scale"
        for a, b in combinations_with_replacement(other_cols, 2):
            updates[_scatter_column_name(a, b)] = (
                f"{_scatter_column_name(a, b)} - {_scatter_column_name(a, factor)} * {_scatter_column_name(b, factor)} * scale"
            )
        swept = swept.withColumns(
            {name: F.expr(formula) for name, formula in updates.items()}
        )
    residual = scatter_entry(outcome, outcome)
    return swept.withColumns(
        {
            "slopes": F.array(*[scatter_entry(factor, outcome) for factor in factors]),
            "inverse": F.array(
                *[F.array(*[-scatter_entry(a, b) for b in factors]) for a in factors]
            ),
            "residual_squares": F.when(
                residual > F.col(f"noise_{outcome}"), residual
            ).otherwise(0.0),
            "unique": F.array_max(
                F.array(*[scatter_entry(factor, factor) for factor in factors])
            )
            < 0,
        }
    )


def fit_fixed_effects(
    df: DataFrame,
    keys: Sequence[str],
    group_col: str,
    factors: Sequence[str],
    outcome: str,
) -> DataFrame:
    """Fit a fixed-effects model per key, with common slopes and one intercept per `group_col` value.

    Returns one row per key and `factor` with `rows`, `groups`, `unique`, `coefficient` and `std_error`. The
    last two are null if `solve_least_squares` dropped the factor or no residual degrees of freedom remain.
    """
    fits = solve_least_squares(
        compute_pooled_scatter_matrices(df, keys, group_col, [*factors, outcome]),
        factors,
        outcome,
    )
    residual_dof = F.col("rows") - F.col("groups") - len(factors)
    index = F.col("index")
    inverse_diagonal = F.get(F.get("inverse", index), index)
    is_estimable = (residual_dof > 0) & (inverse_diagonal > 0)
    return fits.select(
        "*", F.posexplode(F.lit(list(factors))).alias("index", "factor")
    ).select(
        *keys,
        "factor",
        F.coalesce("rows", F.lit(0)).alias("rows"),
        "groups",
        "unique",
        F.when(is_estimable, F.get("slopes", index)).alias("coefficient"),
        F.when(
            is_estimable,
            F.sqrt(F.col("residual_squares") / residual_dof * inverse_diagonal),
        ).alias("std_error"),
    )


def _scatter_column_name(a: str, b: str) -> str:
    return "scatter_{}__{}".format(*sorted((a, b)))
