"""Forecast free bikes per station some hours ahead, from past readings and weather.

The model is a linear regression (Spark ML, trained on the executors) on
an hourly series per station:

* the station's last free-bike count of the hour (persistence),
* the station's mean free bikes at that hour of day (daily profile, from
  the training period only),
* the weather beside the reading (temperature, humidity), with missing
  values filled and flagged,
* the hour of day as a point on the daily circle.

The last ``holdout_hours`` of the series are held out: the model is fitted
on earlier origins and every forecast is reported with the actual value, so
accuracy on unseen hours is measurable against persistence.  The latest hour
of each station is forecast too; what happens then is not known yet.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.times import utc_clock, utc_floor

FEATURES = ["free_now", "profile", "temp", "temp_missing", "humidity", "humidity_missing",
            "hour_sin", "hour_cos"]


def hourly_series(asof: DataFrame) -> DataFrame:
    """Per station and UTC hour: the hour's last reading and the weather beside it."""
    last = F.max_by(F.struct("free_bikes", "temp_c", "humidity"), F.col("timestamp_id"))
    rows = asof.where(F.col("free_bikes").isNotNull())
    hourly = rows.groupBy("station_id", utc_floor(F.col("timestamp_id"), 3600).alias("hour_start")).agg(
        F.max_by("network_id", F.col("timestamp_id")).alias("network_id"), last.alias("l"))
    return hourly.select("station_id", "network_id", "hour_start",
                         F.col("l.free_bikes").alias("free_now"),
                         F.col("l.temp_c").alias("temp_c"), F.col("l.humidity").alias("humidity_raw"))


def _examples(hourly: DataFrame, horizon_hours: int) -> DataFrame:
    target = hourly.select("station_id", F.col("hour_start").alias("target_hour"),
                           F.col("free_now").alias("actual"))
    origins = hourly.withColumn("target_hour",
                                F.col("hour_start") + F.expr(f"INTERVAL {horizon_hours} HOURS"))
    latest = hourly.groupBy("station_id").agg(F.max("hour_start").alias("latest"))
    known = origins.join(target, ["station_id", "target_hour"], "left").join(latest, "station_id")
    return known.where(F.col("actual").isNotNull() | (F.col("hour_start") == F.col("latest"))).drop("latest")


def free_bikes_forecast(asof: DataFrame, horizon_hours: int = 3, holdout_hours: int = 48) -> DataFrame:
    """Forecasts for every held-out origin hour and each station's latest one, with the persistence value and the actual.

    ``actual`` is null where the forecast hour has no reading yet.
    """
    # The regression makes several passes over its input: materialise the
    # hourly series once instead of re-parsing the feeds on every pass.
    hourly = hourly_series(asof).checkpoint()
    examples = _examples(hourly, horizon_hours)
    end = examples.select(F.max(F.when(F.col("actual").isNotNull(), F.col("target_hour")))).scalar()
    cutoff = end - F.expr(f"INTERVAL {holdout_hours} HOURS")
    is_train = F.coalesce(F.col("actual").isNotNull() & (F.col("target_hour") <= cutoff), F.lit(False))
    hour = F.hour(utc_clock(F.col("target_hour")))
    profile = (examples.where(is_train).groupBy("station_id", hour.alias("hod"))
               .agg(F.avg("actual").alias("profile")))
    feats = examples.withColumn("hod", hour).join(profile, ["station_id", "hod"], "left").select(
        "station_id", "network_id", "hour_start", "target_hour", "actual", is_train.alias("train"),
        F.col("free_now").cast("double").alias("free_now"),
        F.coalesce(F.col("profile"), F.col("free_now").cast("double")).alias("profile"),
        F.coalesce(F.col("temp_c"), F.lit(0.0)).alias("temp"),
        F.col("temp_c").isNull().cast("double").alias("temp_missing"),
        F.coalesce(F.col("humidity_raw").cast("double"), F.lit(0.0)).alias("humidity"),
        F.col("humidity_raw").isNull().cast("double").alias("humidity_missing"),
        F.sin(F.col("hod") * (2 * math.pi / 24)).alias("hour_sin"),
        F.cos(F.col("hod") * (2 * math.pi / 24)).alias("hour_cos"))
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(feats)
    train = assembled.where("train").select("features", F.col("actual").cast("double").alias("label"))
    held_out = assembled.where(~F.col("train"))
    if train.limit(1).count() == 0:
        # Too little history to fit: fall back to persistence.
        scored = held_out.withColumn("prediction", F.col("free_now")).withColumn("method", F.lit("persistence"))
    else:
        model = LinearRegression(regParam=0.01, elasticNetParam=0.0).fit(train)
        scored = model.transform(held_out).withColumn("method", F.lit("regression"))
    return scored.select(
        "station_id", "network_id", F.col("hour_start").alias("origin_hour"), "target_hour",
        F.col("free_now").cast("int").alias("free_bikes_now"),
        F.greatest(F.col("prediction"), F.lit(0.0)).alias("forecast"),
        F.col("actual").cast("int").alias("actual"), "method")


def forecast_accuracy(forecasts: DataFrame) -> DataFrame:
    """Mean absolute error of the forecasts and of persistence over the held-out hours."""
    return forecasts.where(F.col("actual").isNotNull()).agg(
        F.count(F.lit(1)).alias("forecasts"),
        F.avg(F.abs(F.col("forecast") - F.col("actual"))).alias("mae"),
        F.avg(F.abs(F.col("free_bikes_now") - F.col("actual"))).alias("persistence_mae"))
