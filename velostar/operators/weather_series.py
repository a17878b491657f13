"""Even hourly weather per place, and how rides follow it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.cells import distance_m
from ..functions.times import instant_in_zone, known_zone, local_to_instant
from .quality import weather_range_check
from .series import next_row
from .weather import FACT_KEY

HOUR = 3_600_000_000
MEASURES = ("temp_c", "humidity")


def place_observations(weather_facts: DataFrame, places: DataFrame) -> DataFrame:
    """Plausible observations with their place and instant: ``place_id, at, temp_c, humidity``.

    Of several places with the name that the feed reports, the nearest to the observed point counts.
    """
    point = ["city", "country", "weather_latitude", "weather_longitude"]
    there = places.where(known_zone(F.col("tz_name")) & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        F.col("weather_name").alias("city"), F.col("weather_country").alias("country"), "place_id", "latitude", "longitude", "tz_name")
    away = distance_m(F.col("latitude"), F.col("longitude"), F.col("weather_latitude"), F.col("weather_longitude"))
    nearest = weather_facts.select(*point).distinct().join(there, ["city", "country"]).groupBy(*point).agg(
        F.min_by(F.struct("place_id", "tz_name"), F.struct(away, "place_id")).alias("place")).select(*point, "place.*")
    plausible = weather_facts.join(weather_range_check(weather_facts), FACT_KEY, "left_anti")
    at = local_to_instant(F.col("last_updated_tz"), F.col("tz_name"))
    return plausible.join(nearest, point).select("place_id", at.alias("at"), *[F.col(m).cast("double").alias(m) for m in MEASURES]).where("at is not null")


def weather_hourly_series(weather_facts: DataFrame, places: DataFrame, max_gap_hours: float = 3) -> DataFrame:
    """Temperature and humidity at every full UTC hour, on the line between the values around it.

    Values of one instant are averaged.  A measure is null where its two values are more than
    ``max_gap_hours`` apart; hours without any measure have no row.
    """
    seen = place_observations(weather_facts, places).groupBy("place_id", "at").agg(*[F.avg(m).alias(m) for m in MEASURES])

    def hourly(measure: str) -> DataFrame:
        steps = next_row(seen.where(F.col(measure).isNotNull()), ["place_id"], ["at"], ["at", measure])
        start, end = F.unix_micros("at"), F.unix_micros("next.at")
        # A value covers the hour it falls on, and the hours before the next value if that is near enough.
        last = F.when(end - start <= max_gap_hours * HOUR, F.floor((end - 1) / HOUR)).otherwise(F.floor(start / HOUR))
        first = F.ceil(start / HOUR)
        hours = steps.where(last >= first).select("place_id", F.explode(F.sequence(first, last)).alias("hour"), start.alias("start"), end.alias("end"), measure, F.col(f"next.{measure}").alias("then"))
        share = (F.col("hour") * HOUR - F.col("start")) / (F.col("end") - F.col("start"))
        value = F.when(F.col("hour") * HOUR == F.col("start"), F.col(measure)).otherwise(F.col(measure) + (F.col("then") - F.col(measure)) * share)
        return hours.select("place_id", F.timestamp_micros(F.col("hour") * HOUR).alias("hour_start"), *[(value if m == measure else F.lit(None).cast("double")).alias(m) for m in MEASURES])

    return reduce(DataFrame.unionByName, map(hourly, MEASURES)).groupBy("place_id", "hour_start").agg(*[F.max(m).alias(m) for m in MEASURES])


def ride_weather_effect(trips: DataFrame, hourly: DataFrame, network_weather: DataFrame, places: DataFrame, lags: int = 4) -> DataFrame:
    """Per network and lag, how hourly rides correlate with the weather of up to three hours before.

    The rhythm of the day and week is taken out first: from rides and weather of each hour the mean of
    all hours with the same local hour and kind of day is subtracted.  Every such group is summed up by its
    size, variances and covariance, which add up to those of the whole, so each hour is read once.
    """
    keys = ["weather_name", "weather_country", "tz_name"]
    place = network_weather.join(places.groupBy(*keys).agg(F.min("place_id").alias("place_id")), keys).select("network_id", "tz_name", "place_id")
    hour = F.floor(F.unix_micros("started_at") / HOUR)
    rides = trips.groupBy("network_id", hour.alias("hour")).agg(F.count(F.lit(1)).alias("rides"))
    span = rides.groupBy("network_id").agg(F.min("hour").alias("first"), F.max("hour").alias("last"))
    hours = span.select("network_id", F.explode(F.sequence("first", "last")).alias("hour"))
    hours = hours.join(rides, ["network_id", "hour"], "left").join(place, "network_id")
    local = instant_in_zone(F.timestamp_micros(F.col("hour") * HOUR), F.col("tz_name"))
    rhythm = F.struct(F.hour(local), F.dayofweek(local).isin(1, 7))
    each = hours.select("network_id", "place_id", F.coalesce("rides", F.lit(0)).cast("double").alias("rides"), rhythm.alias("rhythm"), "hour",
                        F.explode(F.sequence(F.lit(0), F.lit(lags - 1))).alias("lag_hours"))
    weather = hourly.select("place_id", F.floor(F.unix_micros("hour_start") / HOUR).alias("seen"), *MEASURES)
    met = each.withColumn("seen", F.col("hour") - F.col("lag_hours")).join(weather, ["place_id", "seen"], "left")

    sums, out = [], []
    for m in MEASURES:
        x, y = F.when(F.col(m).isNotNull(), F.col("rides")), F.col(m)
        sums += [F.count(m).alias(f"n_{m}"), F.var_pop(x).alias(f"x_{m}"), F.var_pop(y).alias(f"y_{m}"), F.covar_pop(x, y).alias(f"xy_{m}")]
    groups = met.groupBy("network_id", "lag_hours", "rhythm").agg(*sums)
    for m, name in zip(MEASURES, ("temp", "humidity"), strict=True):
        n = F.sum(f"n_{m}")
        x, y, xy = (F.try_divide(F.sum(F.col(f"n_{m}") * F.col(f"{part}_{m}")), n) for part in ("x", "y", "xy"))
        out += [n.alias(f"hours_{name}"), F.when((x >= 1e-9) & (y >= 1e-9), xy / F.sqrt(x * y)).alias(f"corr_{name}")]
    return groups.groupBy("network_id", "lag_hours").agg(*out)
