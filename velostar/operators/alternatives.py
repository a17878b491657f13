"""Where to go instead: the nearest station with a bike, or with a free dock.

The search looks at the cells around a station and, for stations that found nothing
there, at ever larger ones.  Only stations of the same network are compared, and
only those few that share a cell.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.cells import cell, cells_around, distance_m
from .common import latest_per_key

#: Radius of the first search in km, its growth, and the distance beyond which nothing lies.
FIRST_KM = 0.5
GROWTH = 8
FARTHEST_KM = 20_020

FOUND = ["alternative_id", "available", "distance_m"]


def current_status(facts: DataFrame, dim_stations: DataFrame) -> DataFrame:
    """The latest fact of every station, at the station's position."""
    latest = latest_per_key(facts, ["station_id"], ["timestamp_id"], facts.columns)
    return latest.join(dim_stations.select("station_id", "latitude", "longitude"), "station_id")


def nearest_offers(seekers: DataFrame, offers: DataFrame, kind: list[str]) -> DataFrame:
    """For every seeker the nearest offer of the same ``kind``: ``station_id, kind, FOUND``.

    Ties go to the smallest id.  Seekers without any offer of their kind have no row.
    """
    offers = offers.select(*kind, F.col("station_id").alias("alternative_id"), "available",
                           F.col("latitude").alias("to_latitude"), F.col("longitude").alias("to_longitude")).checkpoint()
    waiting = seekers.select("station_id", *kind, "latitude", "longitude").join(offers, kind, "left_semi").checkpoint()
    found, km = [], FIRST_KM
    while not waiting.isEmpty():
        around = waiting.withColumn("cell", F.explode(cells_around(F.col("latitude"), F.col("longitude"), km, km)))
        there = offers.withColumn("cell", cell(F.col("to_latitude"), F.col("to_longitude"), km))
        away = distance_m(F.col("latitude"), F.col("longitude"), F.col("to_latitude"), F.col("to_longitude"))
        met = around.join(there, [*kind, "cell"]).withColumn("distance_m", away).filter(F.col("distance_m") <= km * 1000)
        best = F.min(F.struct("distance_m", "alternative_id", "available")).alias("best")
        found.append(met.groupBy("station_id", *kind).agg(best).select("station_id", *kind, *[f"best.{c}" for c in FOUND]).checkpoint())
        waiting = waiting.join(found[-1], ["station_id", *kind], "left_anti").checkpoint()
        km = min(km * GROWTH, FARTHEST_KM)
    return reduce(DataFrame.unionByName, found) if found else waiting.select("station_id", *kind, *[F.lit(None).alias(c) for c in FOUND])


def station_alternatives(status: DataFrame) -> DataFrame:
    """One row for each station without a bike and each without a free dock, with the nearest that has one.

    ``status`` has one row per station, see ``current_status``.  A station that rents no
    bikes offers none, and likewise for docks; unknown counts neither need nor offer.
    """
    bike = F.struct(F.lit("bike").alias("need"), F.col("free_bikes").alias("available"), (F.col("is_renting").isNull() | F.col("is_renting")).alias("open"))
    dock = F.struct(F.lit("dock").alias("need"), F.col("empty_slots").alias("available"), (F.col("is_returning").isNull() | F.col("is_returning")).alias("open"))
    each = status.select("station_id", "network_id", "latitude", "longitude", F.inline(F.array(bike, dock))).checkpoint()
    seekers = each.filter("available = 0")
    found = nearest_offers(seekers, each.filter("available > 0 and open"), ["network_id", "need"])
    return seekers.select("station_id", "need", "network_id").join(found, ["station_id", "need", "network_id"], "left").select(
        "station_id", "need", "network_id", "alternative_id", F.col("available").cast("int").alias("available"), F.col("distance_m").cast("long").alias("distance_m"))
