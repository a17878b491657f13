import datetime as dt

from pyspark.sql import functions as F

from helpers import feed, snapshot, station
from velostar import schemas
from velostar.functions import times
from velostar.functions.flags import flag
from velostar.functions.geo import haversine_km, round_half_away
from velostar.functions.payload import json_text, parsed_once, reject_reason
from velostar.functions.times import epoch_seconds_to_timestamp, known_zone, local_to_instant, wall_clock
from velostar.functions.urls import percent_encode
from velostar.operators import star, stations, weather


def test_flags_and_text_go_by_json_type(spark):
    values = ["true", "1", "false", "0", "2", "null", '"true"', '"1"', "1.5", "{}", '"é"', None]
    parsed = F.try_parse_json("v")
    got = spark.createDataFrame([(v,) for v in values], "v string").select(flag(parsed), json_text(parsed)).collect()
    assert [r[0] for r in got] == [True, True, False, False] + [None] * 8
    assert [r[1] for r in got] == [None] * 6 + ["true", "1", None, None, "é", None]


def test_wrongly_typed_text_is_null_in_both_feeds(spark):
    bodies = [snapshot("n", [station("a", uid=77, address={"x": 1}), station(12)]), snapshot(5, [station("b", uid="7", renting="true", returning=1)])]
    got = stations.readings(feed(spark, [(i, "2026-03-02 10:00:00", b) for i, b in enumerate(bodies)])).orderBy("seq", "pos").collect()
    assert [(r.network_id, r.station_id, r.uid, r.address, r.is_renting, r.is_returning) for r in got] == [
        ("n", "a", None, None, True, True), ("n", None, "u", "a", True, True), (None, "b", "7", "a", None, True)]
    # A made-up observation.
    body = {"location": {"name": 3, "country": "X", "localtime": ["2026"]}, "current": {"wind_dir": True, "temp_c": "4", "last_updated": "2026-03-02 9:00"}}
    row = weather.flatten(feed(spark, [(1, "2026-03-02 10:00:00", body)])).first()
    assert (row.city, row.country, row.localtime, row.wind_dir, row.temp_c, row.last_updated) == (None, "X", None, None, None, "2026-03-02 9:00")


def test_epoch_seconds_range(spark):
    df = spark.createDataFrame([(1704067200,), (1704067200000,), (-1,), (None,), (253402300799,)], "v long")
    got = [r[0] for r in df.select(epoch_seconds_to_timestamp(F.col("v"))).collect()]
    assert got[0] == dt.datetime(2024, 1, 1, 0, 0)
    assert got[1] is None and got[2] is None and got[3] is None
    assert got[4] == dt.datetime(9999, 12, 31, 23, 59, 59)


def test_wall_clock_forms(spark):
    df = spark.createDataFrame([("2024-01-01 9:05",), ("2024-01-01 09:05",), ("2024-1-2 9:05",),
                                ("junk",), ("n/a",), ("2024/01/01 09:05",), ("2024-02-30 10:00",),
                                (None,)], "v string")
    got = [r[0] for r in df.select(wall_clock(F.col("v"))).collect()]
    assert got[0] == got[1] == dt.datetime(2024, 1, 1, 9, 5)
    assert got[2] == dt.datetime(2024, 1, 2, 9, 5)
    assert got[3:] == [None] * 5


def test_local_to_instant_across_clock_changes(spark):
    df = spark.createDataFrame([
        ("2026-03-08 02:30:00", "America/New_York"),   # skipped hour: moves forward by the gap
        ("2026-11-01 01:30:00", "America/New_York"),   # repeated hour: earlier instant
        ("2026-03-02 12:00:00", "Europe/London"),
        ("2026-03-02 12:00:00", "Not/AZone"),
        (None, "Europe/London"),
    ], "s string, z string").select(F.col("s").cast("timestamp_ntz").alias("l"), "z")
    got = [r[0] for r in df.select(local_to_instant(F.col("l"), F.col("z"))).collect()]
    assert got[0] == dt.datetime(2026, 3, 8, 7, 30)
    assert got[1] == dt.datetime(2026, 11, 1, 5, 30)
    assert got[2] == dt.datetime(2026, 3, 2, 12, 0)
    assert got[3] is None and got[4] is None
    zones = [r[0] for r in df.select(known_zone(F.col("z"))).collect()]
    assert zones == [True, True, True, False, True]


def test_percent_encoding(spark):
    df = spark.createDataFrame([("abc-1.2_3,4",), ("a b",), ("é/ü",), ("45.1,-89.3",), (None,)], "v string")
    got = [r[0] for r in df.select(percent_encode(F.col("v"))).collect()]
    assert got == ["abc-1.2_3,4", "a%20b", "%C3%A9%2F%C3%BC", "45.1,-89.3", None]


def test_rounding_on_decimal_text(spark):
    df = spark.createDataFrame([(0.25,), (-0.25,), (0.35,), (1.04,)], "v double")
    got = [r[0] for r in df.select(round_half_away(F.col("v"), 1)).collect()]
    assert got == [0.3, -0.3, 0.4, 1.0]


def test_haversine(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 1.0), (51.5, -0.12, 51.5, -0.12)], "a double, b double, c double, d double")
    got = [r[0] for r in df.select(haversine_km(*[F.col(c) for c in "abcd"])).collect()]
    assert abs(got[0] - 111.195) < 0.01
    assert got[1] == 0.0


def test_utc_parts_do_not_follow_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        t = F.timestamp_seconds(F.lit(1772150460))        # 2026-02-27 00:01 UTC
        row = spark.range(1).select(
            times.utc_date_text(t).alias("date"), F.hour(times.utc_clock(t)).alias("hour"),
            F.unix_seconds(times.utc_floor(t, 86_400)).alias("midnight"),
            F.hour(times.instant_in_zone(t, F.lit("Asia/Kolkata"))).alias("elsewhere")).first()
        times_row = star.time_parts(spark.range(1).select(t.alias("timestamp_id"))).drop("timestamp_id").first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert tuple(row) == ("2026-02-27", 0, 1772150400, 5)
    assert tuple(times_row) == ("2026-02-27", 2026, 2, 27, 0, 1, 0)


def test_a_body_is_one_json_value(spark):
    good = '{"network":{"id":"a","stations":[{"id":"x","free_bikes":"many","latitude":NaN}]}}'
    bad = {"trailing": good + " trailing", "two": good + good, "listed": good + "," + good,
           "brace": good + "}", "bracket": good + "] x", "empty": "", "null": None}
    rows = [("good", good), ("spaced", f" {good}\n"), *bad.items()]
    parsed = parsed_once(spark.createDataFrame(rows, "name string, body string"), ["name"], F.col("body"),
                         schemas.SNAPSHOT_SCHEMA, "snap", "text")
    usable = F.col("snap.network").isNotNull()
    got = {r.name: (r.usable, r.reason) for r in parsed.select(
        "name", F.coalesce(usable, F.lit(False)).alias("usable"),
        reject_reason(F.col("text"), usable, "no_network").alias("reason")).collect()}
    assert {n for n, (ok, _) in got.items() if ok} == {"good", "spaced"}
    assert {got[n][1] for n in ("trailing", "two", "brace", "bracket")} == {"not_json"}
