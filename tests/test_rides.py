"""Rides, overdue bikes and hourly weather against plain loops."""

import datetime as dt
import random
import zoneinfo
from collections import defaultdict

import numpy as np
import pytest

from velostar import schemas
from velostar.operators import ride_demand, trips, weather_series
from velostar.plans import loads, rides

START = dt.datetime(2026, 3, 6)


@pytest.fixture(scope="module")
def events():
    """Made-up dock events of a few bikes over twelve days, with ties, lost bikes and repeated removals."""
    rng = random.Random(8)
    rows = []
    for number in range(400):
        at = START + dt.timedelta(minutes=rng.randrange(12 * 1440))
        rows.append((number, at + dt.timedelta(minutes=rng.choice([1, 600])), at, f"n{number % 3}", rng.choice(["a", "b", "", None]), rng.randrange(9), rng.random() < 0.5))
    rows += [(400, START, START, "n0", "a", 77, False), (401, START, START, "n0", "b", 77, True)]
    return rows


def sequences(events):
    bikes = defaultdict(list)
    for e in events:
        bikes[e[5]].append(e)
    for own in bikes.values():
        own.sort(key=lambda e: (e[2], e[0]))
        yield from zip(own, [*own[1:], None], [None, *own[:-1]], strict=True)


def expected_log(events):
    rides_, aside = set(), set()
    for e, after, before in sequences(events):
        if not e[6] and after and after[6]:
            rides_.add((e[0], e[5], e[3], e[4], e[2], after[4], after[2], int((after[2] - e[2]).total_seconds())))
        elif not e[6]:
            aside.add((e[0], "no_return"))
        elif not before or before[6]:
            aside.add((e[0], "no_start"))
    return rides_, aside


def test_late_events_correct_the_trip_log(spark, events):
    log = rides.TripLog(loads.new_warehouse(spark, "trips"))
    order = random.Random(1).sample(events, len(events))
    for part, known in ((order[:250], order[:250]), (order[250:], events), (order[100:300], events)):
        log.load(spark.createDataFrame(part + part[:20], schemas.DOCK_EVENTS_SCHEMA))
        wanted, aside = expected_log(known)
        got = [tuple(r) for r in log.trips.collect()]
        assert len(got) == len(set(got)) and set(got) == wanted
        assert {(r.event_id, r.reason) for r in log.set_aside.collect()} == aside
        assert 2 * len(got) + len(aside) == len(known)


def test_overdue_alerts_are_withdrawn_by_late_events(spark, events, tmp_path):
    def wanted(known):
        now, day = max(e[1] for e in known), dt.timedelta(hours=24)
        return {(e[0], e[5], e[3], e[4], e[2], after and after[2]) for e, after, _ in sequences(known)
                if not e[6] and now - e[2] > day and (not after or after[2] - e[2] > day)}

    wh = loads.new_warehouse(spark, "alerts")
    half = [e for e in events if e[0] % 2]
    for part, known in ((half, half), ([e for e in events if not e[0] % 2], events)):
        spark.createDataFrame(part, schemas.DOCK_EVENTS_SCHEMA).write.mode("append").parquet(f"{tmp_path}/dock_events.parquet")
        got = {tuple(r) for r in rides.overdue_bike_alerts(spark, str(tmp_path), wh).collect()}
        assert got == wanted(known)
    assert wanted(half) - wanted(events)
    assert trips.overdue_bikes(spark.createDataFrame([], schemas.DOCK_EVENTS_SCHEMA)).count() == 0


def test_hourly_weather_lies_between_the_values_around_it(spark):
    rng = random.Random(5)
    zone = zoneinfo.ZoneInfo("America/New_York")
    places = [(1, "Town", "Land", 40.0, -73.0, "America/New_York"), (2, "Town", "Land", 10.0, 10.0, "America/New_York"), (3, "Town", "Land", 0.0, 0.0, "No/Zone")]
    facts = []
    for i in range(150):
        local = START + dt.timedelta(minutes=rng.choice([15, 20]) * rng.randrange(300))  # the clocks change on 2026-03-08
        facts.append(("Town", "Land", *rng.choice([(40.1, -73.2), (40.2, -73.0), (11.0, 9.0)]), START + dt.timedelta(minutes=i), local, rng.choice([None, 99.0, *range(10)]), rng.choice([None, *range(40, 60)])))
    schema = "city string, country string, weather_latitude double, weather_longitude double, localtime_tz timestamp_ntz, last_updated_tz timestamp_ntz, temp_c double, humidity long, wind_mph double"
    df = spark.createDataFrame([(*f[:6], None if f[6] is None else float(f[6]), f[7], 1.0) for f in facts], schema)
    got = {(r.place_id, r.hour_start): (r.temp_c, r.humidity) for r in weather_series.weather_hourly_series(
        df, spark.createDataFrame(places, "place_id long, weather_name string, weather_country string, latitude double, longitude double, tz_name string")).collect()}
    values = defaultdict(list)
    for f in facts:
        if f[6] != 99.0:
            at = f[5].replace(tzinfo=zone).astimezone(dt.timezone.utc).replace(tzinfo=None)
            for measure in (0, 1):
                if f[6 + measure] is not None:
                    values[2 if f[2] == 11.0 else 1, measure, at].append(f[6 + measure])
    wanted = {}
    for place in (1, 2):
        for hour in (dt.datetime(2026, 3, 5) + dt.timedelta(hours=h) for h in range(200)):
            found = []
            for measure in (0, 1):
                seen = {at: sum(v) / len(v) for (p, m, at), v in values.items() if (p, m) == (place, measure)}
                before, after = max((t for t in seen if t <= hour), default=None), min((t for t in seen if t >= hour), default=None)
                near = before and after and after - before <= dt.timedelta(hours=3)
                found.append((seen[before] if before == after else seen[before] + (seen[after] - seen[before]) * ((hour - before) / (after - before))) if near else None)
            if found != [None, None]:
                wanted[place, hour] = tuple(found)
    assert got.keys() == wanted.keys() and len(got) > 50
    for key, pair in wanted.items():
        assert all(a is b is None or abs(a - b) < 1e-9 for a, b in zip(pair, got[key], strict=True))


def test_the_lag_of_the_weather_is_found(spark):
    """Made-up rides that follow the temperature of two hours before, on top of a daily rhythm."""
    rng = np.random.default_rng(6)
    hours = 14 * 24
    temperature = rng.normal(10, 3, hours)
    ridden = [int(20 + 10 * (h % 24 > 12) + 3 * (temperature[h - 2] - 10 if h > 1 else 0)) for h in range(hours)]
    ridden[50] = 0
    log = [("n", START + dt.timedelta(hours=h, minutes=i % 60)) for h in range(hours) for i in range(max(ridden[h], 0))] + [("other", START)]
    hourly = [(1, START + dt.timedelta(hours=h), float(temperature[h]) if h % 17 else None, 50.0) for h in range(hours)]
    place = [("n", "Town", "Land", "America/New_York"), ("other", "Gone", "Land", "America/New_York")]
    found = {r.lag_hours: r for r in weather_series.ride_weather_effect(
        spark.createDataFrame(log, "network_id string, started_at timestamp"), spark.createDataFrame(hourly, "place_id long, hour_start timestamp, temp_c double, humidity double"),
        spark.createDataFrame(place, "network_id string, weather_name string, weather_country string, tz_name string"),
        spark.createDataFrame([(1, *place[0][1:]), (2, *place[0][1:])], "place_id long, weather_name string, weather_country string, tz_name string")).collect()}
    assert sorted(found) == [0, 1, 2, 3] and found[2].corr_temp > 0.9 and all(abs(found[lag].corr_temp) < 0.3 for lag in (0, 1, 3))
    zone = zoneinfo.ZoneInfo("America/New_York")
    for lag, row in found.items():
        groups = defaultdict(list)
        for h in range(lag, hours):
            if (h - lag) % 17:
                local = (START + dt.timedelta(hours=h)).replace(tzinfo=dt.timezone.utc).astimezone(zone)
                groups[local.hour, local.weekday() > 4].append((max(ridden[h], 0), temperature[h - lag]))
        apart = np.concatenate([np.array(g) - np.mean(g, axis=0) for g in groups.values()])
        assert row.hours_temp == len(apart) and abs(row.corr_temp - np.corrcoef(apart.T)[0, 1]) < 1e-9
        assert row.hours_humidity == hours - lag and row.corr_humidity is None


def test_ride_forecasts_beat_the_plain_mean(spark, data_root):
    """Squared errors of forecasts from the last seven midnights, against each network's mean for the hour of day."""
    folder = f"{data_root}/sf0.1"
    events = {r.event_id: (r.network_id, r.occurred_at) for r in spark.read.parquet(f"{folder}/dock_events.parquet").where("not is_return").collect()}
    first, last = min(t for _, t in events.values()).date(), max(t for _, t in events.values()).date()
    started = defaultdict(int)
    for network, at in events.values():
        started[network, at.replace(minute=0, second=0, microsecond=0)] += 1
    error = plain = 0.0
    for back in range(7):
        midnight = dt.datetime.combine(last - dt.timedelta(days=back), dt.time())
        days = (midnight.date() - first).days
        got = rides.ride_demand_forecast(spark, folder, midnight).collect()
        assert len(got) == 24 * len({n for n, t in events.values() if t < midnight})
        for r in got:
            actual = started[r.network_id, r.hour_start]
            error += (r.expected_rides - actual) ** 2
            plain += (sum(started[r.network_id, r.hour_start - dt.timedelta(days=d)] for d in range(1, days + 1)) / days - actual) ** 2
    assert error < 0.5 * plain


def test_ride_forecasts_of_little_history(spark):
    events = [(1, START, START, "a", "s", 1, False), (1, START, START, "a", "s", 1, False), (2, START, START + dt.timedelta(hours=1), "b", "s", 1, True)]
    zones = spark.createDataFrame([("a", "No/Zone")], "network_id string, tz_name string")
    loads.new_warehouse(spark)
    got = ride_demand.ride_demand_forecast(spark.createDataFrame(events, schemas.DOCK_EVENTS_SCHEMA), zones, hours=3).orderBy("hour_start").collect()
    assert [(r.network_id, r.hour_start) for r in got] == [("a", START + dt.timedelta(hours=h)) for h in (2, 3, 4)]
    assert all(0 < r.expected_rides < 1 for r in got)
    assert ride_demand.ride_demand_forecast(spark.createDataFrame([], schemas.DOCK_EVENTS_SCHEMA), zones).count() == 0


def test_trips_are_read_without_sorting_all_events(spark, events):
    log = rides.TripLog(loads.new_warehouse(spark, "trips"))
    log.load(spark.createDataFrame(events, schemas.DOCK_EVENTS_SCHEMA))
    assert "SortAggregate" not in log.trips._jdf.queryExecution().executedPlan().toString()
