"""Fare and duration models with Spark ML, trained and scored on distributed trips.

Both are linear models over a handful of features; Spark fits them from
distributed sufficient statistics (one tree-aggregated pass), so training
cost grows linearly with trips and the driver only holds the coefficients.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRAIN_BEFORE = "2024-05-01"
SCORE_FROM, SCORE_UNTIL = "2024-05-01", "2024-06-01"


def eligible_trips(bronze: DataFrame) -> DataFrame:
    """Standard-rate trips with a positive fare, 0-100 miles and 0-180 minutes, with features."""
    seconds = F.unix_timestamp("lpep_dropoff_datetime") - F.unix_timestamp("lpep_pickup_datetime")
    return (bronze.where((F.col("RatecodeID") == 1) & (F.col("fare_amount") > 0)
                         & (F.col("trip_distance") > 0) & (F.col("trip_distance") <= 100)
                         & (seconds > 0) & (seconds <= 180 * 60))
            .withColumns({
                "duration": (seconds / 60.0).cast("double"),
                "hour": F.hour("lpep_pickup_datetime").cast("double"),
                "weekday": (F.weekday("lpep_pickup_datetime")).cast("double"),
            }))


def split_by_time(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Training rows (pickup before May 2024) and scoring rows (pickup in May 2024)."""
    ts = F.col("lpep_pickup_datetime")
    train = df.where(ts < F.lit(TRAIN_BEFORE).cast("timestamp_ntz"))
    score = df.where((ts >= F.lit(SCORE_FROM).cast("timestamp_ntz"))
                     & (ts < F.lit(SCORE_UNTIL).cast("timestamp_ntz")))
    return train, score


def fare_pipeline() -> Pipeline:
    """Metered fare from distance and duration: the meter is time-and-distance priced."""
    assembler = VectorAssembler(inputCols=["trip_distance", "duration"], outputCol="features")
    return Pipeline(stages=[assembler, LinearRegression(
        featuresCol="features", labelCol="fare_amount", predictionCol="predicted_fare",
        solver="normal")])


def duration_pipeline() -> Pipeline:
    """Duration from distance with hour-of-day and weekday effects (one-hot)."""
    onehot = OneHotEncoder(inputCols=["hour", "weekday"], outputCols=["hour_v", "weekday_v"],
                           handleInvalid="keep")
    assembler = VectorAssembler(inputCols=["trip_distance", "hour_v", "weekday_v"],
                                outputCol="features")
    return Pipeline(stages=[onehot, assembler, LinearRegression(
        featuresCol="features", labelCol="duration", predictionCol="predicted_min",
        solver="normal")])


def fit_and_score(pipeline: Pipeline, train: DataFrame, score: DataFrame) -> tuple[PipelineModel, DataFrame]:
    model = pipeline.fit(train)
    return model, model.transform(score)
