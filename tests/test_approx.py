"""Approximate jobs stay within their stated error against exact DuckDB answers."""

import math

from pyspark.sql import functions as F

from compare import duck
from velostar.plans import reports


def test_distinct_stations_within_five_percent(spark, sf001):
    got = {(r.network_id, r.date): (r.readings, r.approx_stations)
           for r in reports.distinct_stations_approx(spark, sf001).collect()}
    clean = reports.station_readings_clean(spark, sf001).where("last_updated_tz is not null")
    exact = {(r[0], r[1]): (r[2], r[3]) for r in clean
             .groupBy("network_id", F.date_format("last_updated_tz", "yyyy-MM-dd"))
             .agg(F.count(F.lit(1)), F.count_distinct("station_id")).collect()}
    assert set(got) == set(exact)
    for key, (readings, approx) in got.items():
        n, distinct = exact[key]
        assert readings == n
        assert abs(approx - distinct) <= max(1, 0.05 * distinct), key


def _rank_ok(values, v, q):
    values = sorted(values)
    n = len(values)
    lo = values.index(v) + 1
    hi = n - values[::-1].index(v)
    target = math.ceil(q * n)
    slack = math.ceil(0.01 * n)
    return lo - slack <= target <= hi + slack


def test_latency_quantiles_rank_error(spark, sf001):
    con = duck(sf001)
    groups = {}
    for feed, date, lat in con.sql("SELECT feed, strftime(requested_at, '%Y-%m-%d'), latency_ms "
                                   "FROM poll_log").fetchall():
        groups.setdefault((feed, date), []).append(lat)
    for r in reports.poll_latency_quantiles_approx(spark, sf001).collect():
        vals = groups[(r.feed, r.date)]
        assert r.n == len(vals)
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert _rank_ok(vals, v, q), (r, q)


def test_free_bikes_quantiles_rank_error(spark, sf001):
    facts = reports.station_facts(spark, sf001).where("free_bikes is not null")
    groups = {}
    for r in facts.select("network_id", "free_bikes").collect():
        groups.setdefault(r.network_id, []).append(r.free_bikes)
    for r in reports.free_bikes_quantiles_approx(spark, sf001).collect():
        vals = groups[r.network_id]
        assert r.n == len(vals)
        for q, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            assert _rank_ok(vals, v, q), (r, q)
