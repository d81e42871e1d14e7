"""Ridge and logistic regression on hashed features.

String columns are treated as categorical and other columns as numeric. Feature hashing needs no
vocabulary, so the model size is fixed, and null or unseen categories do not contribute to a prediction.
"""

from collections.abc import Callable, Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dutyfree.operators.reuse import materialize

# Adds a `prediction` column to a DataFrame that contains the feature columns.
Predictor = Callable[[DataFrame], DataFrame]

_HASHED_FEATURES = 1 << 15
_SOLVER_PARAMS = {
    "weightCol": "weight",
    "standardization": False,
    "maxIter": 100,
    "tol": 1e-5,
}


def fit_ridge(
    train_df: DataFrame, feature_cols: Sequence[str], label_col: str, penalty: float
) -> Predictor:
    """Fit a ridge regression on one weighted row per feature combination.

    `penalty` is the L2 regularization strength, expressed as an equivalent number of rows.
    """
    weighted_df = materialize(
        train_df.groupBy(*feature_cols).agg(
            F.avg(label_col).alias("label"), F.count("*").alias("weight")
        )
    )
    row_count, constant_prediction = _summarise(weighted_df)
    if constant_prediction is not None:
        return lambda df: df.withColumn("prediction", F.lit(constant_prediction))
    hasher = _hasher(feature_cols)
    model = LinearRegression(
        regParam=penalty / row_count, solver="l-bfgs", **_SOLVER_PARAMS
    ).fit(hasher.transform(weighted_df))
    return lambda df: model.transform(hasher.transform(df)).drop("features")


def fit_logistic(
    train_df: DataFrame, feature_cols: Sequence[str], label_col: str, penalty: float
) -> Predictor:
    """Fit a logistic model of a boolean label's probability, on one weighted row per feature combination and label."""
    label = F.col(label_col).cast("double").alias("label")
    weighted_df = materialize(
        train_df.groupBy(*feature_cols, label).agg(F.count("*").alias("weight"))
    )
    row_count, constant_prediction = _summarise(weighted_df)
    if constant_prediction is not None:
        return lambda df: df.withColumn("prediction", F.lit(constant_prediction))
    hasher = _hasher(feature_cols)
    model = LogisticRegression(regParam=penalty / row_count, **_SOLVER_PARAMS).fit(
        hasher.transform(weighted_df)
    )
    probability = vector_to_array(F.col("probability"))[1].alias("prediction")
    return lambda df: model.transform(hasher.transform(df)).select(
        *df.columns, probability
    )


def _hasher(feature_cols: Sequence[str]) -> FeatureHasher:
    return FeatureHasher(
        inputCols=list(feature_cols), outputCol="features", numFeatures=_HASHED_FEATURES
    )


def _summarise(weighted_df: DataFrame) -> tuple[int, float | None]:
    """Return the training row count, and a constant prediction if the data is empty or all labels are equal."""
    row_count, min_label, max_label = weighted_df.agg(
        F.sum("weight"), F.min("label"), F.max("label")
    ).first()
    return row_count, (min_label or 0.0) if min_label == max_label else None
