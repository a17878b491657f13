"""Groups of stations that fill and empty at the same hours of the day."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.times import instant_in_zone


def daily_profiles(facts: DataFrame, network_weather: DataFrame) -> DataFrame:
    """``station_id, readings, profile``: the mean share of docks with a bike in each local hour.

    An hour without readings takes the mean of the station's other hours.
    """
    zones = network_weather.where(F.col("tz_name").isNotNull()).select("network_id", "tz_name")
    hour = F.hour(instant_in_zone(F.col("timestamp_id"), F.col("tz_name")))
    hours = (facts.where(F.col("free_bikes").isNotNull() & (F.col("slots") > 0)).join(zones, "network_id")
             .groupBy("station_id", hour.alias("hour"))
             .agg(F.avg(F.col("free_bikes") / F.col("slots")).alias("share"), F.count(F.lit(1)).alias("readings"))
             .where(F.col("hour").isNotNull()))
    at_hour = [F.coalesce(F.max(F.when(F.col("hour") == h, F.col("share"))), F.avg("share")) for h in range(24)]
    return hours.groupBy("station_id").agg(F.sum("readings").alias("readings"), F.array(*at_hour).alias("profile"))


def station_demand_groups(facts: DataFrame, network_weather: DataFrame, k: int = 5) -> DataFrame:
    """Each station's group of ``k`` by k-means over the profiles; fewer when fewer profiles differ."""
    profiles = daily_profiles(facts, network_weather).withColumn("features", array_to_vector("profile")).checkpoint()
    if profiles.isEmpty():
        return profiles.select("station_id", "readings", F.lit(None).cast("int").alias("group_id"))
    model = KMeans(k=k, seed=1, initSteps=10, maxIter=300, tol=1e-9).fit(profiles)
    placed = model.transform(profiles)
    # One row per group: there are at most k.
    number = F.row_number().over(Window.orderBy("prediction")).alias("group_id")
    groups = placed.select("prediction").distinct().select("prediction", number)
    return placed.join(groups, "prediction").select("station_id", "readings", "group_id")
