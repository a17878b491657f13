"""Weather observations: from hub messages to ``fact_weather``.

One message is one current-conditions response for one queried point.
Responses repeat while conditions hold, so observations are deduplicated
on their whole payload; the fact keeps one row per place and local time.
Weather times are the city's wall clock without a zone; ``to_utc`` turns
them into instants with a caller-supplied zone per network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..functions.payload import body_text, json_text, parsed_once, reject_reason
from ..functions.times import epoch_seconds_to_timestamp, local_to_instant, wall_clock
from .common import latest_per_key

PAYLOAD_COLUMNS = ["city", "country", "weather_latitude", "weather_longitude", "localtime",
                   "last_updated", "temp_c", "wind_mph", "wind_degree", "wind_dir", "humidity",
                   "cloud", "feelslike_c", "heatindex_c"]

FLAT_COLUMNS = ["seq", "enqueued_at", *PAYLOAD_COLUMNS]

FACT_KEY = schemas.KEYS["fact_weather"]
FACT_COLUMNS = schemas.columns(schemas.FACT_WEATHER)

MEASURES = ["temp_c", "feelslike_c", "heat_index", "wind_mph", "wind_degree", "wind_dir",
            "humidity", "cloud", "weather_condition"]


def parse_messages(feed: DataFrame) -> DataFrame:
    """Decode and parse every message: ``seq, enqueued_at, obs, text``."""
    return parsed_once(feed, ["seq", "enqueued_at"], body_text(F.col("body")),
                       schemas.OBSERVATION_SCHEMA, "obs", "text")


def message_rejects(feed: DataFrame) -> DataFrame:
    """Messages whose body yields no observation, one row per ``seq`` with a reason."""
    parsed = parse_messages(feed)
    usable = F.col("obs.location").isNotNull()
    bad = parsed.where(~usable).select(
        "seq", "enqueued_at", reject_reason(F.col("text"), usable, "no_location").alias("reason"),
        F.col("text").alias("body_text"))
    return bad.dropDuplicates(["seq"])


def flatten(feed: DataFrame, distinct_messages: bool = True,
            with_condition: bool = False) -> DataFrame:
    """One flat row of location and current conditions per usable message."""
    obs = parse_messages(feed).where(F.col("obs.location").isNotNull())
    cols = [
        "seq", "enqueued_at",
        json_text(F.col("obs.location.name")).alias("city"),
        json_text(F.col("obs.location.country")).alias("country"),
        F.col("obs.location.lat").alias("weather_latitude"),
        F.col("obs.location.lon").alias("weather_longitude"),
        json_text(F.col("obs.location.localtime")).alias("localtime"),
        json_text(F.col("obs.current.last_updated")).alias("last_updated"),
        *[F.col(f"obs.current.{c}").alias(c) for c in ["temp_c", "wind_mph", "wind_degree"]],
        json_text(F.col("obs.current.wind_dir")).alias("wind_dir"),
        *[F.col(f"obs.current.{c}").alias(c) for c in ["humidity", "cloud", "feelslike_c", "heatindex_c"]],
    ]
    if with_condition:
        cols.append(json_text(F.col("obs.current.condition.text")).alias("weather_condition"))
    out = obs.select(*cols)
    return out.dropDuplicates(["seq"]) if distinct_messages else out


def point_observations(feed: DataFrame) -> DataFrame:
    """Observations with the point they were asked for and their instant, which needs no time zone.

    Messages without a valid position or update time are left out; repeated ones stay.
    """
    obs = parse_messages(feed).select(
        "seq", "enqueued_at",
        F.col("obs.location.lat").alias("weather_latitude"), F.col("obs.location.lon").alias("weather_longitude"),
        epoch_seconds_to_timestamp(F.col("obs.current.last_updated_epoch")).alias("weather_at"),
        F.col("obs.current.temp_c").alias("temp_c"), F.col("obs.current.humidity").alias("humidity"),
        json_text(F.col("obs.current.condition.text")).alias("weather_condition"))
    return obs.where(F.col("weather_latitude").between(-90, 90) & F.col("weather_longitude").between(-180, 180)
                     & F.col("weather_at").isNotNull())


def dedup(flat: DataFrame) -> DataFrame:
    """One row per distinct payload (14 columns, nulls equal), from its earliest arrival."""
    extra = [c for c in flat.columns if c not in FLAT_COLUMNS]
    return latest_per_key(flat, PAYLOAD_COLUMNS, ["enqueued_at", "seq"],
                          FLAT_COLUMNS + extra, latest=False)


def _fact_candidates(deduped: DataFrame) -> DataFrame:
    return deduped.select(
        "enqueued_at", "seq",
        "city", "country", "weather_latitude", "weather_longitude",
        wall_clock(F.col("localtime")).alias("localtime_tz"),
        wall_clock(F.col("last_updated")).alias("last_updated_tz"),
        F.lit(None).cast("string").alias("timezone"),
        "weather_condition", "temp_c", "feelslike_c",
        F.col("heatindex_c").alias("heat_index"),
        "wind_mph", "wind_degree", "wind_dir", "humidity", "cloud")


def _key_complete():
    cond = F.lit(True)
    for c in FACT_KEY:
        cond = cond & F.col(c).isNotNull()
    return cond


def observations(feed: DataFrame) -> DataFrame:
    """Feed -> deduplicated observations with their condition text."""
    return dedup(flatten(feed, distinct_messages=False, with_condition=True))


def fact_rows(deduped: DataFrame) -> DataFrame:
    """``fact_weather`` rows from deduplicated observations: per key the earliest."""
    cand = _fact_candidates(deduped).where(_key_complete())
    return latest_per_key(cand, FACT_KEY, ["enqueued_at", "seq"], FACT_COLUMNS, latest=False)


def null_key_rejects(deduped: DataFrame) -> DataFrame:
    """Deduplicated observations that lack a part of the fact key."""
    return (_fact_candidates(deduped).where(~_key_complete())
            .select("seq", "enqueued_at", *FACT_KEY, F.lit("null_key").alias("reason")))


def to_utc(weather_facts: DataFrame, network_weather: DataFrame) -> DataFrame:
    """Weather rows with their local times as UTC instants, per matching time zone.

    A row matches the networks whose weather place and country equal its
    city and country exactly; each distinct matching zone gives one row.
    """
    zones = (
        network_weather.where(F.col("tz_name").isNotNull())
        .select(F.col("weather_name").alias("city"), F.col("weather_country").alias("country"),
                "tz_name").distinct())
    joined = weather_facts.join(zones, ["city", "country"])
    return joined.select(
        "country", "city", "weather_latitude", "weather_longitude", "localtime_tz", "tz_name",
        local_to_instant(F.col("last_updated_tz"), F.col("tz_name")).alias("last_updated_utc"),
        local_to_instant(F.col("localtime_tz"), F.col("tz_name")).alias("localtime_utc"))
