"""The star schema built from deduplicated station readings.

* ``fact_stations_status`` - one row per station and update time
* ``dim_time``             - one row per reading time, with calendar parts
* ``dim_bike_stations``    - one row per station, its latest description
* ``staging_station_status`` - one row per station, its current counts

The reading time itself is the time key (no surrogate), so a replayed
message maps to the same keys and loads stay idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..functions.times import utc_clock, utc_date_text
from .stations import ARRIVAL, latest_reading_per_station

FACT_COLUMNS = schemas.columns(schemas.FACT_STATIONS_STATUS)
DIM_STATION_COLUMNS = schemas.columns(schemas.DIM_BIKE_STATIONS)


def known_networks(readings_df: DataFrame, dim_networks: DataFrame) -> DataFrame:
    """Readings whose network is in the network dimension (semi join on a checked-small side)."""
    ids = dim_networks.select("network_id").where(F.col("network_id").isNotNull())
    return readings_df.join(ids, "network_id", "left_semi")


def facts(deduped: DataFrame, dim_networks: DataFrame) -> DataFrame:
    """``fact_stations_status`` rows: readings with a time and a known network."""
    rows = known_networks(deduped.where(F.col("last_updated_tz").isNotNull()), dim_networks)
    return rows.select(
        "station_id", "network_id", F.col("last_updated_tz").alias("timestamp_id"),
        "free_bikes", "empty_slots", "ebikes", "normal_bikes", "slots",
        "is_renting", "is_returning")


def time_parts(times: DataFrame) -> DataFrame:
    """Calendar parts of each ``timestamp_id`` in UTC."""
    t = F.col("timestamp_id")
    clock = utc_clock(t)
    return times.select(
        t, utc_date_text(t).alias("date"),
        F.year(clock).alias("year_"), F.month(clock).alias("month_"), F.dayofmonth(clock).alias("day_"),
        F.hour(clock).alias("hour_"), F.minute(clock).alias("minute_"),
        F.second(clock).cast("int").alias("second_"))


def dim_time(fact_rows: DataFrame) -> DataFrame:
    """``dim_time``: one row per distinct non-null reading time."""
    times = fact_rows.select("timestamp_id").where(F.col("timestamp_id").isNotNull()).distinct()
    return time_parts(times)


def dim_stations(deduped: DataFrame, dim_networks: DataFrame) -> DataFrame:
    """``dim_bike_stations``: per station its latest reading among known networks."""
    rows = known_networks(deduped, dim_networks)
    return latest_reading_per_station(rows, DIM_STATION_COLUMNS)


def dim_stations_with_order(deduped: DataFrame, dim_networks: DataFrame) -> DataFrame:
    """Latest reading per station, keeping the arrival columns needed to merge later batches."""
    rows = known_networks(deduped, dim_networks)
    return latest_reading_per_station(rows, DIM_STATION_COLUMNS + ARRIVAL)
