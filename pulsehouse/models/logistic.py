"""Shared helpers for the binary classification models."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsehouse.functions.numeric import weighted_sum
from pulsehouse.operators.joins import lookup_join

# Round fitted values well above the floating-point noise caused by the order of distributed summation.
DECIMAL_PLACES = 6


def add_target_encoding(
    df: DataFrame,
    keys: Sequence[str],
    output_col: str,
    prior: Column,
    prior_weight: float,
) -> DataFrame:
    """Add the leave-one-out mean of `label` for each key, shrunk towards `prior`.

    `label` is 1 or 0 on training rows and null elsewhere. Excluding a row's own label prevents target
    leakage, so the encoding behaves the same in training and scoring.
    """
    label_counts = df.groupBy(*keys).agg(
        F.sum("label").alias("positives"), F.count("label").alias("labelled")
    )
    positive_count = F.zeroifnull("positives") - F.zeroifnull("label")
    labelled_count = F.col("labelled") - F.col("label").isNotNull().cast("int")
    smoothed_mean = (positive_count + prior * prior_weight) / (
        labelled_count + prior_weight
    )
    return (
        lookup_join(df, label_counts, keys)
        .withColumn(output_col, smoothed_mean)
        .drop("positives", "labelled")
    )


def fit_predict_probability(df: DataFrame) -> Column:
    """Fit a logistic regression of `label` on the `features` array and return the predicted probability.

    Rows with a null label are ignored; with no labels at all, the probability is 0.5. Each coefficient has a
    standard normal prior on the unstandardised feature scale, so regularisation weakens as rows are added.
    """
    training_df = df.dropna(subset="label").select(
        "label", array_to_vector(F.col("features")).alias("features")
    )
    row_count, positive_count = training_df.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if positive_count in (0, row_count):
        return F.lit((positive_count + 1) / (row_count + 2))
    model = LogisticRegression(
        regParam=1 / row_count, standardization=False, tol=1e-8
    ).fit(training_df)
    features = [f"features[{i}]" for i in range(model.numFeatures)]
    log_odds = weighted_sum(
        features, model.coefficients.toArray().round(DECIMAL_PLACES)
    ) + round(model.intercept, DECIMAL_PLACES)
    return 1 / (1 + F.exp(-log_odds))
