"""Rides from dock events: a bike is taken out at one station and put back at another."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .series import next_row, previous_row

ORDER = ["occurred_at", "event_id"]

TRIP_COLUMNS = ["trip_id", "bike_id", "network_id", "start_station_id", "started_at", "end_station_id", "ended_at", "duration_s"]


def paired_events(events: DataFrame) -> DataFrame:
    """Every event with its ``role``: ``trip`` (a ride starts), ``end`` (it ends), ``no_return`` or ``no_start``.

    Rows of rides carry the trip's columns.  A ride is a removal whose bike is put back by its next event.
    ``events`` has one row per event.
    """
    seen = next_row(events, ["bike_id"], ORDER, ["is_return", "station_id", "occurred_at"])
    seen = previous_row(seen, ["bike_id"], ORDER, ["is_return"])
    back, taken = F.col("next.is_return"), ~F.col("prev.is_return")
    role = (F.when(~F.col("is_return"), F.when(F.coalesce(back, F.lit(False)), "trip").otherwise("no_return"))
            .otherwise(F.when(F.coalesce(taken, F.lit(False)), "end").otherwise("no_start")))
    length = F.floor((F.unix_micros("next.occurred_at") - F.unix_micros("occurred_at")) / 1_000_000)
    return seen.select(
        "event_id", role.alias("role"), F.col("event_id").alias("trip_id"), "bike_id", "network_id",
        F.col("station_id").alias("start_station_id"), F.col("occurred_at").alias("started_at"),
        F.col("next.station_id").alias("end_station_id"), F.col("next.occurred_at").alias("ended_at"), length.alias("duration_s"))


def overdue_bikes(events: DataFrame, max_hours: float = 24) -> DataFrame:
    """Bikes that were taken and not seen again within ``max_hours``, as of the latest event received."""
    now = F.unix_micros(events.select(F.max("received_at")).scalar())
    seen = next_row(events, ["bike_id"], ORDER, ["occurred_at"])
    taken, again, most = F.unix_micros("occurred_at"), F.unix_micros("next.occurred_at"), max_hours * 3_600_000_000
    overdue = ~F.col("is_return") & (now - taken > most) & (again.isNull() | (again - taken > most))
    return seen.where(overdue).select("event_id", "bike_id", "network_id", "station_id", F.col("occurred_at").alias("taken_at"),
                                      F.col("next.occurred_at").alias("seen_again_at"))
