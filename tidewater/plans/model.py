"""A motion model: predict the step trainer's distance reading from accelerometer motion.

Trained with Spark MLlib gradient-boosted trees on the same-owner training table,
so fitting is distributed over the cluster like the rest of the lake jobs. The
relation between x, y, z and distance is not linear, which is why trees are used.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = ("x", "y", "z")


def held_out(period_ms: int = 1000, modulus: int = 5) -> Column:
    """Test rows: reading second (``floor(time / 1000)``) divisible by ``modulus``."""
    second = (F.col("sensorreadingtime") - F.pmod(F.col("sensorreadingtime"), F.lit(period_ms))) / F.lit(period_ms)
    return F.pmod(second.cast("long"), F.lit(modulus)) == F.lit(0)


def fit_distance_model(train: DataFrame, max_iter: int = 40, max_depth: int = 5, seed: int = 7):
    """Fit features -> ``distancefromobject`` on ``train``; returns the fitted pipeline."""
    labelled = train.where(F.col("distancefromobject").isNotNull()).withColumn(
        "label", F.col("distancefromobject").cast("double")
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FEATURES), outputCol="features", handleInvalid="skip"),
            GBTRegressor(maxIter=max_iter, maxDepth=max_depth, seed=seed),
        ]
    )
    return pipeline.fit(labelled)


def predict_distance(training_table: DataFrame) -> DataFrame:
    """Train on the non-held-out rows and predict every held-out row (repeats stay).

    Returns ``sensorreadingtime``, ``serialnumber``, ``timestamp``,
    ``distancefromobject`` and ``predicted``.
    """
    test_flag = held_out()
    model = fit_distance_model(training_table.where(~test_flag))
    test = training_table.where(test_flag)
    features = VectorAssembler(inputCols=list(FEATURES), outputCol="features", handleInvalid="keep")
    regressor = model.stages[-1]
    scored = regressor.transform(features.transform(test))
    return scored.select(
        "sensorreadingtime",
        "serialnumber",
        "timestamp",
        "distancefromobject",
        F.col("prediction").cast("double").alias("predicted"),
    )
