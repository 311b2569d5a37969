"""Predict whether a morning is rated happy from the previous night's sleep and the previous day's activity."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsehouse.analytics.mornings import MIN_HAPPY_LEVEL, MORNING_KEY
from pulsehouse.functions.numeric import clip
from pulsehouse.models.logistic import (
    DECIMAL_PLACES,
    fit_predict_probability,
    add_target_encoding,
)
from pulsehouse.session import materialize


class Feature(NamedTuple):
    """A feature's clipping bounds and scale. `unit` is the change that could plausibly shift the log odds by one."""

    low: float
    high: float
    unit: float


FEATURES = {
    "minutes_asleep": Feature(120, 720, 60),
    "efficiency": Feature(60, 100, 30),
    "bedtime_minutes": Feature(-360, 360, 250),
    "steps_yday": Feature(0, 30_000, 15_000),
    "sedentary_yday": Feature(300, 1440, 1000),
    "heartrate_yday": Feature(40, 120, 60),
    "minutes_exercises_yday": Feature(0, 120, 120),
    "snack_amount_yday": Feature(0, 5, 15),
    "breakfast_yday": Feature(0, 1, 3),
}

# Target encoding smoothing: the number of rated mornings at which a subject's happy rate and the global rate weigh equally.
_SUBJECT_PRIOR_WEIGHT = 5
_SUBJECT_RATE_SCALE = 1 / 3


def predict_happy_mornings(mornings: DataFrame, split_date: date) -> DataFrame:
    """Train on rated `morning_factors` rows before `split_date`, and predict `p_happy` for the remaining rated rows.

    The model is a logistic regression on `FEATURES` and the subject's target-encoded rate of happy training mornings.
    Missing features are imputed with their training mean.
    """
    is_happy = F.col("happiness_level") >= MIN_HAPPY_LEVEL
    rated = materialize(
        mornings.dropna(subset="happiness_level").select(
            *MORNING_KEY,
            *[
                clip(F.col(name).cast("double"), low, high).alias(name)
                for name, (low, high, _) in FEATURES.items()
            ],
            is_happy.alias("happy"),
            F.when(F.col("recorded_date") < split_date, is_happy.cast("double")).alias(
                "label"
            ),
        )
    )
    mean_exprs = [
        F.zeroifnull(F.round(F.avg(name), DECIMAL_PLACES)).alias(name)
        for name in ("label", *FEATURES)
    ]
    train_means = rated.dropna(subset="label").agg(*mean_exprs).first()
    features = F.array(
        (F.col("subject_share") - train_means.label) / _SUBJECT_RATE_SCALE,
        *[
            F.zeroifnull(F.col(name) - train_means[name]) / feature.unit
            for name, feature in FEATURES.items()
        ],
    )
    encoded = add_target_encoding(
        rated,
        ["subject_id"],
        "subject_share",
        F.lit(train_means.label),
        _SUBJECT_PRIOR_WEIGHT,
    )
    dataset = materialize(
        encoded.select(*MORNING_KEY, "happy", "label", features.alias("features"))
    )
    return dataset.where(F.col("label").isNull()).select(
        *MORNING_KEY, "happy", fit_predict_probability(dataset).alias("p_happy")
    )
