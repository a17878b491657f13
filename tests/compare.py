"""Multiset comparison of Spark results with DuckDB results."""

import datetime as dt
import math
from collections import Counter

import duckdb

LANDED = ["network_catalog", "network_weather", "station_feed", "weather_feed", "poll_log"]


def duck(data_dir):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    con.sql("SET enable_progress_bar = false")
    for t in LANDED:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def multiset(rows):
    return Counter(tuple(norm(v) for v in r) for r in rows)


def diff(spark_rows, duck_rows, limit=5):
    a, b = multiset(spark_rows), multiset(duck_rows)
    only_a = list((a - b).items())[:limit]
    only_b = list((b - a).items())[:limit]
    return only_a, only_b
