"""Per-subject linear regression of hourly calories."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsehouse.operators.regression import (
    compute_scatter_matrices,
    solve_least_squares,
)
from pulsehouse.staging.activity import current_hours


def fit_calorie_models(payloads: DataFrame, min_hours: int = 24) -> DataFrame:
    """Regress calories on steps and mean heart rate by least squares. Fit columns are null if the solution is not unique."""
    feature_cols = ["num_steps", "avg_heartrate"]
    target_col = "total_calories"
    matrices = compute_scatter_matrices(
        current_hours(payloads, [*feature_cols, target_col]),
        ["subject_id"],
        [*feature_cols, target_col],
    )
    per_step = F.get("slopes", 0)
    per_beat = F.get("slopes", 1)
    explained_mean = per_step * F.col("mean_num_steps") + per_beat * F.col(
        "mean_avg_heartrate"
    )
    fit_cols = {
        "intercept": F.col("mean_total_calories") - explained_mean,
        "per_step": per_step,
        "per_beat": per_beat,
        "rmse": F.sqrt(F.col("residual_squares") / F.col("rows")),
    }
    return solve_least_squares(
        matrices.where(F.col("rows") >= min_hours), feature_cols, target_col
    ).select(
        "subject_id",
        F.col("rows").alias("observed_hours"),
        *[
            F.when(F.col("unique"), value).alias(name)
            for name, value in fit_cols.items()
        ],
    )
