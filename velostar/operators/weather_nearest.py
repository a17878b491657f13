"""Station readings beside the nearest weather in space that is recent enough in time.

Readings of one place and hour have the same observations to choose from.  For each place
and hour a search around it finds the nearest point whose observations cover the whole
hour; points farther away cannot win and are left out.  Places that find no such point
nearby are searched again in a larger circle.  Each reading then picks from the few
observations of its place and hour, so readings are moved once and never multiplied.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.cells import cell, cells_around, distance_m

WEATHER = ["weather_latitude", "weather_longitude", "distance_m", "weather_at", "temp_c", "humidity", "weather_condition"]

#: Searches start in a circle smaller than the largest by this factor, which grows in steps.
STEPS = (16, 4, 1)

PLACE = ["latitude", "longitude", "hour"]


def point_hours(observations: DataFrame, max_age_minutes: int) -> DataFrame:
    """For each weather point and hour the observations that readings of that hour may take.

    ``covered`` tells that every moment of the hour has one.  Of observations of one
    point and instant the first to arrive counts.
    """
    point = ["weather_latitude", "weather_longitude"]
    values = F.struct("temp_c", "humidity", "weather_condition")
    once = observations.groupBy(*point, "weather_at").agg(F.min_by(values, F.struct("enqueued_at", "seq")).alias("values"))
    start, age = F.unix_micros("weather_at"), max_age_minutes * 60_000_000
    hours = F.sequence(F.floor(start / 3_600_000_000), F.floor((start + age) / 3_600_000_000))
    each = once.select("*", F.explode(hours).alias("hour"))
    covers = (start <= F.col("hour") * 3_600_000_000) & (start + age >= (F.col("hour") + 1) * 3_600_000_000)
    return each.groupBy(*point, "hour").agg(F.bool_or(covers).alias("covered"), F.collect_list(F.struct("weather_at", "values.*")).alias("seen"))


def _choices(places: DataFrame, points: DataFrame, km: float) -> DataFrame:
    """Per place and hour: the observations of all points within ``km`` that may be nearest, and whether one covers the hour."""
    around = places.withColumn("cell", F.explode(cells_around(F.col("latitude"), F.col("longitude"), km, km)))
    there = points.withColumn("cell", cell(F.col("weather_latitude"), F.col("weather_longitude"), km))
    away = distance_m(F.col("latitude"), F.col("longitude"), F.col("weather_latitude"), F.col("weather_longitude"))
    met = around.join(there, ["cell", "hour"]).withColumn("distance_m", away).filter(F.col("distance_m") <= km * 1000)
    nearest = met.groupBy(*PLACE).agg(
        F.min(F.when(F.col("covered"), F.col("distance_m"))).alias("reach"),
        F.collect_list(F.struct("distance_m", "weather_latitude", "weather_longitude", "seen")).alias("points"))
    near = F.filter("points", lambda p: F.col("reach").isNull() | (p["distance_m"] <= F.col("reach")))
    seen = F.flatten(F.transform(near, lambda p: F.transform(p["seen"], lambda o: F.struct(
        p["distance_m"].alias("distance_m"), (-F.unix_micros(o["weather_at"])).alias("newest"),
        p["weather_latitude"].alias("weather_latitude"), p["weather_longitude"].alias("weather_longitude"),
        *[o[c].alias(c) for c in ("weather_at", "temp_c", "humidity", "weather_condition")]))))
    return nearest.select(*PLACE, F.col("reach").isNotNull().alias("settled"), seen.alias("choices"))


def with_nearest_weather(readings: DataFrame, observations: DataFrame, max_km: float = 25.0, max_age_minutes: int = 180) -> DataFrame:
    """All columns of ``readings`` but its position, and ``WEATHER`` of the nearest recent observation.

    ``readings`` have ``timestamp_id`` and a valid ``latitude`` and ``longitude``; ``observations`` are
    those of ``operators.weather.point_observations``.  Observations may be ``max_age_minutes`` old and
    ``max_km`` away.  Of equally near ones the latest wins, then the smallest latitude and longitude.
    Readings without any keep nulls.
    """
    readings = readings.withColumn("hour", F.floor(F.unix_micros("timestamp_id") / 3_600_000_000))
    points = point_hours(observations, max_age_minutes).checkpoint()
    places, found = readings.select(*PLACE).distinct().checkpoint(), []
    for step in STEPS:
        choices = _choices(places, points, max_km / step).checkpoint()
        found.append(choices.filter("settled") if step > 1 else choices)
        if step > 1:
            places = places.join(found[-1], PLACE, "left_anti").checkpoint()
    time, age = F.unix_micros("timestamp_id"), max_age_minutes * 60_000_000
    in_time = F.filter("choices", lambda o: (-o["newest"] <= time) & (-o["newest"] >= time - age))
    chosen = readings.join(reduce(DataFrame.unionByName, found), PLACE, "left").withColumn("best", F.array_min(in_time))
    return chosen.select(*[c for c in readings.columns if c not in PLACE], *[F.col(f"best.{c}").alias(c) for c in WEATHER])
