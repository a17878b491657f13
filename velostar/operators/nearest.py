"""Nearest weather point of every station, without comparing all pairs.

Points are indexed in a latitude/longitude grid.  A station looks only at
the 3 x 3 block of cells around its own; the best candidate there is exact
when it is no farther than the station's distance to the block's border,
since any point outside the block is at least that far.  Stations left
undecided move to a coarser grid (cells ten times wider) and so on; after
the coarsest grid the few remaining stations compare with every point,
which is exact and, by then, only concerns stations far from all points.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.geo import EARTH_RADIUS_KM, haversine_km

# Grid cell sizes in degrees, finest first; each divides 180 and 360.
CELL_DEGREES = (0.1, 1.0, 10.0)


def _cell(value: Column, size: float, wrap: int | None = None) -> Column:
    c = F.floor(value / F.lit(size)).cast("long")
    return F.pmod(c, F.lit(wrap)) if wrap else c


def _border_km(lat: Column, lon: Column, size: float) -> Column:
    """Distance from a station to the border of the 3 x 3 cell block around it."""
    lat_lo = (F.floor(lat / size) - 1) * size
    lat_hi = (F.floor(lat / size) + 2) * size
    lon_lo = (F.floor(lon / size) - 1) * size
    lon_hi = (F.floor(lon / size) + 2) * size
    km_per_rad = F.lit(EARTH_RADIUS_KM)
    south = F.when(lat_lo > -90, km_per_rad * F.radians(lat - lat_lo))
    north = F.when(lat_hi < 90, km_per_rad * F.radians(lat_hi - lat))
    # Distance to a meridian at angular offset d: asin(cos(lat) * sin(d)).
    west = km_per_rad * F.asin(F.cos(F.radians(lat)) * F.sin(F.radians(lon - lon_lo)))
    east = km_per_rad * F.asin(F.cos(F.radians(lat)) * F.sin(F.radians(lon_hi - lon)))
    return F.least(F.coalesce(south, F.lit(1e9)), F.coalesce(north, F.lit(1e9)), west, east)


def _best(pairs: DataFrame) -> DataFrame:
    d = haversine_km(F.col("latitude"), F.col("longitude"),
                     F.col("weather_latitude"), F.col("weather_longitude"))
    return pairs.withColumn("distance_km", d).groupBy("station_id", "latitude", "longitude").agg(
        F.min_by(F.struct("weather_latitude", "weather_longitude", "distance_km"),
                 F.struct("distance_km", "weather_latitude", "weather_longitude")).alias("b"))


def nearest_points(stations: DataFrame, points: DataFrame) -> DataFrame:
    """``station_id, weather_latitude, weather_longitude, distance_km`` of the nearest point.

    ``stations`` has ``station_id, latitude, longitude`` (one row per station);
    ``points`` has distinct ``weather_latitude, weather_longitude``.
    Ties go to the smallest latitude, then longitude.
    """
    # Both inputs are small (one row per station, one per point) and are read
    # once per grid level: materialise them so upstream work is not repeated.
    pending = stations.select("station_id", "latitude", "longitude").checkpoint()
    points = points.select("weather_latitude", "weather_longitude").checkpoint()
    resolved = []
    for size in CELL_DEGREES:
        n_lon = round(360 / size)
        cells = points.select(
            "weather_latitude", "weather_longitude",
            _cell(F.col("weather_latitude"), size).alias("cy"),
            _cell(F.col("weather_longitude"), size, n_lon).alias("cx"))
        offsets = F.array(*[F.struct(F.lit(dy).alias("dy"), F.lit(dx).alias("dx"))
                            for dy in (-1, 0, 1) for dx in (-1, 0, 1)])
        probes = pending.select(
            "*", F.explode(offsets).alias("o")).select(
            "station_id", "latitude", "longitude",
            (_cell(F.col("latitude"), size) + F.col("o.dy")).alias("cy"),
            F.pmod(_cell(F.col("longitude"), size) + F.col("o.dx"), F.lit(n_lon)).alias("cx"))
        best = _best(probes.join(cells, ["cy", "cx"]))
        border = _border_km(F.col("latitude"), F.col("longitude"), size)
        best = best.checkpoint()
        sure = best.where(F.col("b.distance_km") <= border)
        resolved.append(sure.select("station_id", "b.*"))
        pending = pending.join(sure.select("station_id", "latitude", "longitude"),
                               ["station_id", "latitude", "longitude"], "left_anti").checkpoint()
    # Stations with no point within the coarsest block: compare with every point.
    rest = _best(pending.crossJoin(points.select("weather_latitude", "weather_longitude")))
    resolved.append(rest.select("station_id", "b.*"))
    return reduce(DataFrame.unionByName, resolved)


def station_nearest_weather_point(dim_stations: DataFrame, weather_facts: DataFrame) -> DataFrame:
    points = (weather_facts.where(F.col("weather_latitude").isNotNull()
                                  & F.col("weather_longitude").isNotNull())
              .select("weather_latitude", "weather_longitude").distinct())
    return nearest_points(dim_stations, points)
