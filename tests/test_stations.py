import datetime as dt

from helpers import feed, snapshot, station
from velostar.operators import star, stations


def _feed(spark):
    # Snapshots and broken bodies below are made up for the test.
    good = snapshot("net-a", [
        station("s1", free=3, last_updated=1704067200),
        station("s2", lat=90.0, lon=-180.0, last_updated=1704067200),
        station("s3", lat=90.0001, last_updated=1704067200),
        station("s4", lat=float("nan"), last_updated=1704067200),
        station(None, last_updated=1704067200),
        station("", last_updated=1704067200),
        {"id": "s5", "name": "\tTabbed  ", "latitude": 10.0, "longitude": 10.0},
        station("s6", last_updated=1704067200000, renting=1, returning=0, has_ebikes="2"),
        station("s7", last_updated=None),
    ])
    # Same station and time arriving later with other counts: the first arrival wins.
    later = snapshot("net-a", [station("s1", free=4, last_updated=1704067200),
                               station("s7", last_updated=None)])
    bodies = [
        (1, "2024-01-01T00:00:00", good),
        (1, "2024-01-01T00:00:00", good),          # replayed copy, same seq
        (2, "2024-01-01T00:05:00", later),
        (3, "2024-01-01T00:06:00", "{bad"),
        (4, "2024-01-01T00:07:00", "null"),
        (5, "2024-01-01T00:08:00", ""),
        (6, "2024-01-01T00:09:00", '"{\\"network\\": {}}"'),
        (7, "2024-01-01T00:10:00", {"network": {"id": "net-b", "stations": None}}),
        (8, "2024-01-01T00:11:00", {"network": {"id": "net-b", "stations": []}}),
        (9, "2024-01-01T00:12:00", '{"network": {"id": "net-c", "stations": [{"id": "x", '
                                   '"latitude": 1.0, "longitude": 2.0, "extra": {"number": "12"}}'),
        (10, "2024-01-01T00:13:00", '{"network": {"id": "net-c", "stations": [{"id": "x", '
                                    '"latitude": NaN, "longitude": 2.0, "extra": {"number": "12", "slots": 4}}]}}'),
    ]
    return feed(spark, bodies)


def test_message_rejects_reasons(spark):
    got = {r.seq: r.reason for r in stations.message_rejects(_feed(spark)).collect()}
    assert got == {3: "not_json", 4: "no_network", 5: "empty", 6: "no_network", 9: "not_json"}


def test_flatten_by_field(spark):
    flat = stations.readings(_feed(spark))
    assert flat.count() == 9 + 2 + 1
    x = flat.where("seq = 10").first()
    assert x.number is None and x.slots == 4 and x.latitude != x.latitude   # NaN stays NaN
    s6 = flat.where("station_id = 's6'").first()
    assert (s6.is_renting, s6.is_returning, s6.has_ebikes) == (True, False, None)


def test_clean_and_dedup(spark):
    clean = stations.clean(stations.readings(_feed(spark)))
    ids = sorted(r.station_id for r in clean.where("seq = 1").collect())
    assert ids == ["", "s1", "s2", "s5", "s6", "s7"]
    s5 = clean.where("station_id = 's5'").first()
    assert s5.station_name == "\tTabbed" and s5.last_updated_tz is None
    assert clean.where("station_id = 's6'").first().last_updated_tz is None
    deduped = stations.dedup(clean)
    s1 = deduped.where("station_id = 's1'").collect()
    assert len(s1) == 1 and s1[0].free_bikes == 3 and s1[0].seq == 1
    assert deduped.where("station_id = 's7'").count() == 1
    assert stations.deduplicated_readings(_feed(spark)).count() == deduped.count()


def test_reading_rejects_first_rule(spark):
    f = _feed(spark)
    flat = stations.readings(f)
    deduped = stations.deduplicated_readings(f)
    dims = spark.createDataFrame([("net-a",)], "network_id string")
    got = {(r.seq, r.pos): r.reason for r in stations.reading_rejects(flat, deduped, dims).collect()}
    assert got[(1, 2)] == "bad_coordinates" and got[(1, 3)] == "bad_coordinates"
    assert got[(1, 4)] == "null_station_id"
    assert got[(1, 6)] == "null_time" and got[(1, 8)] == "null_time"
    assert got[(10, 0)] == "bad_coordinates"
    assert (2, 0) not in got   # dropped only as a duplicate


def test_star_tables(spark):
    f = _feed(spark)
    deduped = stations.deduplicated_readings(f)
    dims = spark.createDataFrame([("net-a",)], "network_id string")
    facts = star.facts(deduped, dims)
    keys = sorted((r.station_id, r.timestamp_id) for r in facts.collect())
    t = dt.datetime(2024, 1, 1)
    assert keys == [("", t), ("s1", t), ("s2", t)]
    times = star.dim_time(facts).collect()
    assert len(times) == 1 and times[0].date == "2024-01-01" and times[0].hour_ == 0
    dim = {r.station_id: r for r in star.dim_stations(deduped, dims).collect()}
    assert set(dim) == {"", "s1", "s2", "s5", "s6", "s7"}
    assert dim["s1"].station_name == "Dock s1"


def test_one_parse_gives_readings_and_rejects(spark):
    both = stations.readings_and_rejects(_feed(spark)).cache()
    rejects = both.where("reason is not null")
    assert {(r.seq, r.reason, r.body_text) for r in rejects.collect()} == {
        (r.seq, r.reason, r.body_text) for r in stations.message_rejects(_feed(spark)).collect()}
    found = both.where("reason is null").drop("reason", "body_text")
    expected = stations.readings(_feed(spark), distinct_messages=False)
    assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect()))
