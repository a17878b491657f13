"""Searches around places against plain comparison of all pairs."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from helpers import UTC
from velostar.functions.cells import cell, cells_around
from velostar.functions.geo import EARTH_RADIUS_KM
from velostar.operators import alternatives, weather_nearest


def metres(a, b, c, d):
    a, b, c, d = map(math.radians, (a, b, c, d))
    h = math.sin((c - a) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((d - b) / 2) ** 2
    return math.floor(2 * EARTH_RADIUS_KM * 1000 * math.asin(min(1, math.sqrt(h))) + 0.5)


def around(rng, lat, lon, km):
    """A made-up position some km away, kept on the globe."""
    lat2 = max(-90.0, min(90.0, lat + rng.uniform(-km, km) / 111))
    lon2 = lon + rng.uniform(-km, km) / 111 / max(math.cos(math.radians(lat2)), 0.01)
    return round(lat2, 4), round((lon2 + 180) % 360 - 180, 4)


CENTRES = [(0.0, 180.0), (0.0, -180.0), (59.9, 30.3), (89.95, 10.0), (-89.99, -70.0), (45.5, -73.6), (0.0, 0.0)]


@pytest.mark.parametrize("km", [0.5, 25.0, 4000.0])
def test_cells_around_a_place_hold_everything_near(spark, km):
    rng = random.Random(1)
    rows = [(*centre, *around(rng, *centre, km * 1.2)) for centre in CENTRES for _ in range(150)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    got = df.select("*", cells_around(F.col("a"), F.col("b"), km, km).alias("cells"), cell(F.col("c"), F.col("d"), km).alias("cell")).collect()
    for r in got:
        assert len(set(r.cells)) == len(r.cells) <= 25
        assert r.cell in r.cells or metres(r.a, r.b, r.c, r.d) > km * 1000


def test_weather_of_the_nearest_recent_point(spark):
    rng = random.Random(2)
    start = dt.datetime(2026, 3, 2, tzinfo=UTC)
    points = [around(rng, *centre, 30) for centre in CENTRES[:6] for _ in range(12)]
    obs = [(i, start + dt.timedelta(minutes=i), *rng.choice(points), start + dt.timedelta(minutes=15 * rng.randrange(48)), float(i), i, None) for i in range(900)]
    obs += [(i, at, lat, lon, when, -1.0, None, "late copy") for i, at, lat, lon, when, *_ in [(o[0] + 5000, o[1] + dt.timedelta(days=1), *o[2:]) for o in obs[:200]]]
    places = [around(rng, *centre, 20) for centre in CENTRES for _ in range(8)]
    rows = [(f"s{i}", start + dt.timedelta(seconds=rng.choice([rng.randrange(54_000), 900 * rng.randrange(60)])), *rng.choice(places)) for i in range(700)]
    readings = spark.createDataFrame(rows, "station_id string, timestamp_id timestamp, latitude double, longitude double")
    seen = spark.createDataFrame(obs, "seq long, enqueued_at timestamp, weather_latitude double, weather_longitude double, weather_at timestamp, temp_c double, humidity long, weather_condition string")
    found = {r.station_id: r for r in weather_nearest.with_nearest_weather(readings, seen).collect()}
    assert len(found) == len(rows)
    assert sum(r.temp_c is not None for r in found.values()) > 300 and any(r.temp_c is None for r in found.values())
    for station, time, lat, lon in rows:
        near = [(metres(lat, lon, o[2], o[3]), -o[4].timestamp(), o[2], o[3], o[1], o[0], o[5]) for o in obs if dt.timedelta(0) <= time - o[4] <= dt.timedelta(hours=3)]
        best = min((n for n in near if n[0] <= 25_000), default=None)
        r = found[station]
        wanted = best and (best[0], -best[1], best[2], best[3], best[6])
        assert wanted == (r.temp_c is not None and (r.distance_m, r.weather_at.replace(tzinfo=UTC).timestamp(), r.weather_latitude, r.weather_longitude, r.temp_c) or None)


def test_alternatives_equal_comparison_with_every_station(spark):
    rng = random.Random(3)
    rows = []
    for number, centre in enumerate(CENTRES):
        for i in range(40):
            position = around(rng, *centre, rng.choice([0.2, 3, 900 if number == 5 else 30]))
            rows.append((f"{number}-{i}", f"n{number}", *position, rng.choice([0, 0, 0, 2, None]), rng.choice([0, 0, 4, None]), rng.choice([True, False, None]), rng.choice([True, False, None])))
    # Made-up networks with one station that offers anything, and with none; two stations in one place.
    rows += [(f"x{i}", "one", 10.0 + i, 10.0, int(i == 7), 0, None, None) for i in range(8)] + [("y", "none", 1.0, 1.0, 0, 0, True, True)]
    rows += [("z1", "tie", 5.0, 5.0, 0, 1, True, True), ("z3", "tie", 5.001, 5.0, 1, 1, True, True), ("z2", "tie", 5.001, 5.0, 1, 1, True, True)]
    status = spark.createDataFrame(rows, "station_id string, network_id string, latitude double, longitude double, free_bikes int, empty_slots int, is_renting boolean, is_returning boolean")
    got = {(r.station_id, r.need): tuple(r)[2:] for r in alternatives.station_alternatives(status).collect()}
    wanted = {}
    for sid, net, lat, lon, *state in rows:
        for need, count, is_open in (("bike", 0, 2), ("dock", 1, 3)):
            if state[count] == 0:
                offers = [(metres(lat, lon, o[2], o[3]), o[0], o[4 + count]) for o in rows if o[1] == net and (o[4 + count] or 0) > 0 and o[4 + is_open] is not False]
                best = min(offers, default=(None, None, None))
                wanted[sid, need] = (net, best[1], best[2], best[0])
    assert got == wanted
    assert alternatives.station_alternatives(status.limit(0)).count() == 0
