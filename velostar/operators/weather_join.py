"""Station readings beside the weather of their city.

``station_weather_asof`` is an as-of join: each reading takes the latest
observation of its network's city at or before the reading time, if it is
at most ``max_age_minutes`` old.  Every observation holds from its own time
until the next one or until it is too old.  These spans are split by hour, so
that readings find theirs by network and hour, with at most one that fits.
The readings move at most once, and not through a window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.times import local_to_instant, utc_floor
from .series import next_row

OBS_FIELDS = ["weather_at", "temp_c", "humidity", "weather_condition"]


def network_observations(weather_facts: DataFrame, network_weather: DataFrame) -> DataFrame:
    """Observations per network with their UTC instant, for networks with a known zone."""
    links = (
        network_weather.where(F.col("tz_name").isNotNull())
        .select("network_id", F.col("weather_name").alias("city"),
                F.col("weather_country").alias("country"), "tz_name"))
    obs = weather_facts.where(F.col("last_updated_tz").isNotNull()).join(links, ["city", "country"])
    return obs.select(
        "network_id", local_to_instant(F.col("last_updated_tz"), F.col("tz_name")).alias("weather_at"),
        "weather_latitude", "weather_longitude", "temp_c", "humidity", "weather_condition",
    ).where(F.col("weather_at").isNotNull())


def _hour(instant: Column) -> Column:
    return F.floor(F.unix_seconds(instant) / 3600)


def weather_spans(obs: DataFrame, max_age_minutes: int) -> DataFrame:
    """Each observation once for every hour in which it is the latest of its network and not too old.

    Of observations at one instant the smallest (latitude, longitude) counts.
    """
    lat, lon = F.col("weather_latitude"), F.col("weather_longitude")
    first = F.min_by(F.struct(*OBS_FIELDS), F.struct(lat.isNull(), lat, lon.isNull(), lon))
    obs = obs.groupBy("network_id", "weather_at").agg(first.alias("obs"))
    obs = next_row(obs, ["network_id"], ["weather_at"], ["weather_at"])
    until = F.least(F.col("next.weather_at") - F.expr("INTERVAL 0.000001 SECOND"),
                    F.col("weather_at") + F.expr(f"INTERVAL {max_age_minutes} MINUTES"))
    hours = F.sequence(_hour(F.col("weather_at")), _hour(F.col("until")))
    return obs.withColumn("until", until).select(
        F.col("network_id").alias("span_network"), F.explode(hours).alias("span_hour"), "until", "obs.*")


def with_city_weather(facts: DataFrame, weather_facts: DataFrame, network_weather: DataFrame,
                      max_age_minutes: int = 180) -> DataFrame:
    """All columns of the facts, and the latest weather of their city (null when too old)."""
    spans = weather_spans(network_observations(weather_facts, network_weather), max_age_minutes)
    t = F.col("timestamp_id")
    fits = ((F.col("network_id") == F.col("span_network")) & (_hour(t) == F.col("span_hour"))
            & (t >= F.col("weather_at")) & (t <= F.col("until")))
    return facts.join(spans, fits, "left").select(*facts.columns, *OBS_FIELDS)


def station_weather_asof(facts: DataFrame, weather_facts: DataFrame, network_weather: DataFrame,
                         max_age_minutes: int = 180) -> DataFrame:
    """Each fact with the latest weather of its city at or before its time (null when too old)."""
    facts = facts.select("station_id", "timestamp_id", "network_id", "free_bikes")
    return with_city_weather(facts, weather_facts, network_weather, max_age_minutes)


def weather_correlation(asof: DataFrame) -> DataFrame:
    """Per network, Pearson correlation of free bikes with temperature and with humidity.

    Computed as covariance over the product of standard deviations on the
    complete pairs only; fewer than two pairs or a constant side give null.
    """
    def pearson(x: str, y: str):
        pair = F.col(x).isNotNull() & F.col(y).isNotNull()
        xs, ys = F.when(pair, F.col(x).cast("double")), F.when(pair, F.col(y).cast("double"))
        sx, sy = F.stddev_samp(xs), F.stddev_samp(ys)
        corr = F.try_divide(F.covar_samp(xs, ys), F.when((sx > 0) & (sy > 0), sx * sy))
        return F.count_if(pair), corr

    pt, ct = pearson("free_bikes", "temp_c")
    ph, ch = pearson("free_bikes", "humidity")
    return asof.groupBy("network_id").agg(
        pt.alias("pairs_temp"), ct.alias("corr_temp"),
        ph.alias("pairs_humidity"), ch.alias("corr_humidity"))


def availability_weather_hourly(asof: DataFrame) -> DataFrame:
    """Per network and UTC hour: readings, mean free bikes and the weather beside them."""
    return asof.groupBy("network_id", utc_floor(F.col("timestamp_id"), 3600).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("free_bikes").alias("avg_free_bikes"),
        F.count("temp_c").alias("weather_readings"),
        F.avg("temp_c").alias("avg_temp_c"),
        F.avg("humidity").alias("avg_humidity"))


def rain_effect(asof: DataFrame) -> DataFrame:
    """Mean free bikes in rainy and in dry conditions per network."""
    rows = asof.where(F.col("weather_condition").isNotNull() & F.col("free_bikes").isNotNull())
    rainy = F.lower(F.col("weather_condition")).contains("rain")
    return rows.groupBy("network_id").agg(
        F.count_if(rainy).alias("rain_readings"),
        F.avg(F.when(rainy, F.col("free_bikes"))).alias("avg_free_rain"),
        F.count_if(~rainy).alias("dry_readings"),
        F.avg(F.when(~rainy, F.col("free_bikes"))).alias("avg_free_dry"))


def weather_coverage_by_network(asof: DataFrame) -> DataFrame:
    """Per network, how many readings found weather within the age limit, and the share.

    A low share points at a missing or misspelt weather place, a missing
    time zone, or a gap in the weather feed.
    """
    return asof.groupBy("network_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count("weather_at").alias("with_weather"),
        (F.count("weather_at") / F.count(F.lit(1))).alias("weather_share"))
