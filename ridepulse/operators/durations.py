"""Trip durations predicted at booking, from what is known then.

A linear model of the logarithm of the duration is fitted on past trips, so errors of long
and short trips count alike.  Executors add up the model's normal equations in one pass over
the trips; only these sums, whose size is fixed, reach the driver.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridepulse.functions import day_index, hour_of_day

BOOKING_FLAGS = ("shared_request_flag", "access_a_ride_flag", "wav_request_flag")
BENDS = (1, 2, 4, 8, 16)  # miles at which the pace may change
DISTANCES = ("distance", *[f"beyond_{miles}" for miles in BENDS])
FEATURES = (*DISTANCES, "hour", "day", "pickup", "dropoff", "licensee", *BOOKING_FLAGS)


def with_booking_features(trips: DataFrame) -> DataFrame:
    """Add what is known at booking: the logarithm of the distance, bent at some miles, and categories.

    A missing value has no category and adds nothing to a prediction.
    """
    distance = F.log(F.greatest(F.coalesce("trip_miles", F.lit(0.0)), F.lit(0.0)) + 0.5)
    beyond = {f"beyond_{miles}": F.greatest(distance - math.log(miles + 0.5), F.lit(0.0)) for miles in BENDS}
    t = F.col("request_datetime")
    return trips.withColumns(
        {
            "distance": distance,
            **beyond,
            "hour": hour_of_day(t).cast("string"),
            "day": day_index(t).cast("string"),
            "pickup": F.col("PULocationID").cast("string"),
            "dropoff": F.col("DOLocationID").cast("string"),
            "licensee": F.col("hvfhs_license_num"),
        }
    )


def fit_trip_time(trips: DataFrame, slots: int = 1 << 10) -> PipelineModel:
    """Learn durations from trips that took any time.

    Categories share ``slots`` weights by hash, so the model's size doesn't depend on the data.
    """
    rows = with_booking_features(trips.where("trip_time > 0")).select(*FEATURES, F.log("trip_time").alias("log_time"))
    hashed = FeatureHasher(inputCols=list(FEATURES), outputCol="features", numFeatures=slots)
    line = LinearRegression(labelCol="log_time", predictionCol="log_time_predicted", solver="normal", regParam=0.02)
    return Pipeline(stages=[hashed, line]).fit(rows)


def predict_trip_time(trips: DataFrame, model: PipelineModel) -> DataFrame:
    """The trips with ``predicted_time`` in seconds."""
    predicted = model.transform(with_booking_features(trips))
    return predicted.select(*trips.columns, F.exp("log_time_predicted").alias("predicted_time"))
