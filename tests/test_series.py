"""The day-bucketed series helpers against plain whole-series computations."""

import datetime as dt
import random

from pyspark.sql import functions as F

from velostar.operators import usage
from velostar.operators.series import fill_backward, fill_forward, next_row, previous_row
from velostar.operators.weather_join import station_weather_asof


def _facts(spark, n=400, seed=7):
    rnd = random.Random(seed)
    base = dt.datetime(2026, 3, 2)
    rows, seen = [], set()
    while len(rows) < n:
        sid = f"s{rnd.randrange(4)}"
        t = base + dt.timedelta(minutes=rnd.randrange(4 * 24 * 60))
        if (sid, t) in seen:
            continue
        seen.add((sid, t))
        free = rnd.choice([0, 0, 1, 2, None, 5])
        rows.append((sid, "n1", t, free, rnd.choice([0, 3]), None, None, 10, True, rnd.random() < 0.8))
    return spark.createDataFrame(rows, "station_id string, network_id string, timestamp_id timestamp, "
                                       "free_bikes int, empty_slots int, ebikes int, normal_bikes int, "
                                       "slots int, is_renting boolean, is_returning boolean")


def _series(df):
    out = {}
    for r in df.collect():
        out.setdefault(r.station_id, []).append(r)
    return {k: sorted(v, key=lambda r: r.timestamp_id) for k, v in out.items()}


def test_previous_and_next_match_whole_series(spark):
    facts = _facts(spark)
    got = previous_row(facts, ["station_id"], ["timestamp_id"], ["free_bikes", "timestamp_id"])
    got = next_row(got, ["station_id"], ["timestamp_id"], ["timestamp_id"])
    for sid, rows in _series(got).items():
        for i, r in enumerate(rows):
            if i == 0:
                assert r.prev is None
            else:
                assert r.prev.timestamp_id == rows[i - 1].timestamp_id
                assert r.prev.free_bikes == rows[i - 1].free_bikes
            if i == len(rows) - 1:
                assert r.next is None
            else:
                assert r.next.timestamp_id == rows[i + 1].timestamp_id


def test_fill_forward_and_backward(spark):
    facts = _facts(spark).withColumn("v", F.when(F.col("free_bikes") == 0, F.col("timestamp_id")))
    got = fill_backward(fill_forward(facts, ["station_id"], ["timestamp_id"], "v", "ff"),
                        ["station_id"], ["timestamp_id"], "v", "fb")
    for rows in _series(got).values():
        last = None
        for r in rows:
            last = r.v if r.v is not None else last
            assert r.ff == last
        nxt = None
        for r in reversed(rows):
            nxt = r.v if r.v is not None else nxt
            assert r.fb == nxt


def test_change_detection_keeps_returns(spark):
    t = [dt.datetime(2026, 3, d, 12) for d in (2, 3, 4, 5)]
    facts = spark.createDataFrame(
        [("s", "n", t[0], 1, 1, None, None, 5, True, True),
         ("s", "n", t[1], 1, 1, None, None, 5, True, True),
         ("s", "n", t[2], 2, 1, None, None, 5, True, True),
         ("s", "n", t[3], 1, 1, None, None, 5, True, True)],
        _facts(spark, 1).schema)
    got = [r.timestamp_id for r in usage.station_change_detection(facts).orderBy("timestamp_id").collect()]
    assert got == [t[0], t[2], t[3]]


def test_turnover_and_sessions_brute_force(spark):
    facts = _facts(spark)
    turnover = {(r.station_id, r.date): r.turnover for r in usage.station_turnover_daily(facts).collect()}
    expect = {}
    for sid, rows in _series(facts).items():
        for i, r in enumerate(rows):
            key = (sid, r.timestamp_id.strftime("%Y-%m-%d"))
            step = 0
            if i and r.free_bikes is not None and rows[i - 1].free_bikes is not None:
                step = abs(r.free_bikes - rows[i - 1].free_bikes)
            expect[key] = expect.get(key, 0) + step
    assert turnover == expect

    sessions = {(r.station_id, r.started_at): (r.ended_at, r.readings)
                for r in usage.station_outage_sessions(facts).collect()}
    expect = {}
    for sid, rows in _series(facts.where("free_bikes is not null")).items():
        i = 0
        while i < len(rows):
            if rows[i].free_bikes == 0:
                j = i
                while j < len(rows) and rows[j].free_bikes == 0:
                    j += 1
                end = next((r.timestamp_id for r in rows[j:] if r.free_bikes > 0), None)
                expect[(sid, rows[i].timestamp_id)] = (end, j - i)
                i = j
            else:
                i += 1
    assert sessions == expect


def test_outage_sessions_build_their_facts_once(spark, tmp_path):
    """Made-up counts, one below zero: it ends a run, but the outage lasts until there are bikes."""
    t = [dt.datetime(2026, 3, d, 12) for d in range(2, 10)]
    free = [4, 0, None, 0, -1, 3, 7, 0]
    rows = [("s", f"n{i}", t[i], f, 1, None, None, 5, True, True) for i, f in enumerate(free)]
    spark.createDataFrame(rows, _facts(spark, 1).schema).write.parquet(f"{tmp_path}/facts")
    sessions = usage.station_outage_sessions(spark.read.parquet(f"{tmp_path}/facts"))
    assert "Relation" not in sessions._jdf.queryExecution().optimizedPlan().toString()
    got = sorted((r.started_at, r.network_id, r.ended_at, r.readings, r.minutes) for r in sessions.collect())
    assert got == [(t[1], "n1", t[5], 2, 4 * 1440.0), (t[7], "n7", None, 1, None)]


def test_empty_full_minutes_split_at_midnight(spark):
    facts = spark.createDataFrame(
        [("s", "n", dt.datetime(2026, 3, 2, 23, 30), 0, 2, None, None, 5, True, True),
         ("s", "n", dt.datetime(2026, 3, 3, 0, 10), 3, 0, None, None, 5, True, True)],
        _facts(spark, 1).schema)
    got = {r.date: (r.minutes_observed, r.minutes_empty, r.minutes_full)
           for r in usage.station_empty_full_time(facts).collect()}
    assert got == {"2026-03-02": (30.0, 30.0, 0.0), "2026-03-03": (70.0, 10.0, 60.0)}


def test_asof_matches_brute_force(spark):
    rnd = random.Random(3)
    base = dt.datetime(2026, 3, 2)
    weather, keys = [], set()
    for k in range(120):
        local = base + dt.timedelta(minutes=15 * rnd.randrange(400))
        lat = rnd.choice([1.0, 2.0])
        if (local, lat) in keys:
            continue
        keys.add((local, lat))
        weather.append(("Town", "Land", lat, 5.0, local, local, None, "Rain" if k % 3 else "Sun",
                        float(k), None, None, None, None, None, k, None))
    wf = spark.createDataFrame(weather, "city string, country string, weather_latitude double, "
                               "weather_longitude double, localtime_tz timestamp_ntz, "
                               "last_updated_tz timestamp_ntz, timezone string, weather_condition string, "
                               "temp_c double, feelslike_c double, heat_index double, wind_mph double, "
                               "wind_degree long, wind_dir string, humidity long, cloud long")
    nw = spark.createDataFrame([("n1", "Town", "Land", "Europe/London"), ("n2", "Town", "Land", None)],
                               "network_id string, weather_name string, weather_country string, tz_name string")
    facts = _facts(spark, 300).withColumn("network_id", F.when(F.rand(1) < 0.8, "n1").otherwise("n2"))
    got = {(r.station_id, r.timestamp_id): r for r in station_weather_asof(facts, wf, nw).collect()}
    assert len(got) == 300
    obs = sorted(((w[5], w[2], w[3], w[8]) for w in weather), key=lambda o: (o[0], -o[1], -o[2]))
    for f in facts.collect():
        r = got[(f.station_id, f.timestamp_id)]
        if f.network_id == "n2":
            assert r.temp_c is None
            continue
        # Europe/London is UTC in early March.
        cands = [o for o in obs if o[0] <= f.timestamp_id]
        best = None
        if cands:
            top = max(o[0] for o in cands)
            best = min((o for o in cands if o[0] == top), key=lambda o: (o[1], o[2]))
        if best is None or f.timestamp_id - best[0] > dt.timedelta(minutes=180):
            assert r.temp_c is None and r.weather_at is None
        else:
            assert r.weather_at == best[0] and r.temp_c == best[3]


def test_a_series_is_shuffled_once(spark):
    """Beside the rows themselves only summaries of them are exchanged, and nothing is joined."""
    facts = _facts(spark)
    for result in (usage.station_change_detection(facts), fill_forward(facts, ["station_id"], ["timestamp_id"], "free_bikes", "last")):
        plan = result._jdf.queryExecution().optimizedPlan().toString()
        assert "Join" not in plan
        plan = result._jdf.queryExecution().executedPlan().toString()
        per_bucket = [line for line in plan.splitlines() if "Exchange hashpartitioning(station_id" in line and "_bucket" in line]
        # One for the rows, one for the partial summaries of their buckets.
        assert len(per_bucket) == 2 and "SortMergeJoin" not in plan and "BroadcastHashJoin" not in plan
