"""Every version of the star tables equals a load of all that had arrived by its date."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import feed, snapshot, station
from velostar import schemas
from velostar.plans import loads
from velostar.sources import landed
from velostar.versions import StarVersions

FEEDS = {"network_catalog": "fetched_at", "station_feed": "enqueued_at", "weather_feed": "enqueued_at"}


@pytest.fixture(scope="module")
def feeds(spark, sf001):
    """Three dates of the feeds; a made-up catalogue of the second date lacks half of the networks."""
    catalog, stations, weather = (landed.read(spark, sf001, name) for name in FEEDS)
    first = catalog.where("status = 200").orderBy("fetched_at").limit(1)
    kept = F.concat(F.lit('{"networks":'), F.to_json(F.filter(F.from_json(F.get_json_object("body", "$.networks"), "array<struct<id string, name string, location struct<latitude double, longitude double, city string, country string>>>"), lambda n: F.crc32(n["id"]) % 2 == 0)), F.lit("}"))
    fewer = first.withColumn("body", kept).withColumn("fetched_at", F.lit(dt.datetime(2026, 3, 3, 12))).withColumn("doc_id", F.lit(900).cast("long"))
    back = first.withColumn("fetched_at", F.lit(dt.datetime(2026, 3, 4, 12))).withColumn("doc_id", F.lit(901).cast("long"))
    catalog = first.union(fewer).union(back)
    until = F.lit(dt.datetime(2026, 3, 5))
    return [catalog.checkpoint(), stations.where(F.col("enqueued_at") < until).checkpoint(), weather.where(F.col("enqueued_at") < until).checkpoint()]


def test_versions_equal_loads_of_what_had_arrived(spark, feeds, tmp_path):
    history = StarVersions(spark, str(tmp_path / "versions"))
    history.load(*feeds)
    versions = list(history.versions())
    assert versions == ["2026-03-02", "2026-03-03", "2026-03-04"]
    rows = {(r.version, r.table_name): (r.rows, r.added, r.removed) for r in history.history().collect()}
    before = {table: set() for table in schemas.STAR_TABLES}
    for version in versions:
        folder = tmp_path / version
        end = F.lit(dt.datetime.fromisoformat(version) + dt.timedelta(days=1))
        for (name, time), feed in zip(FEEDS.items(), feeds, strict=True):
            feed.where(F.col(time) < end).write.parquet(f"{folder}/{name}.parquet")
        wh = loads.load_weather(spark, str(folder), loads.load_stations(spark, str(folder)))
        for table in schemas.STAR_TABLES:
            wanted = {tuple(r) for r in wh.read(table).collect()}
            read = history.read(table, version)
            assert {tuple(r) for r in read.select(*wh.read(table).columns).collect()} == wanted
            assert rows.pop((version, table)) == (len(wanted), len(wanted - before[table]), len(before[table] - wanted))
            before[table] = wanted
    assert not rows


def test_a_stopped_load_shows_nothing_and_a_repeated_one_adds_nothing(spark, feeds, tmp_path, monkeypatch):
    history = StarVersions(spark, str(tmp_path))
    history.load_date("2026-03-02", *feeds)
    count = history.read("fact_stations_status").count()
    with monkeypatch.context() as stopped:
        stopped.setattr(history.tables, "append", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            history.load(*feeds)
    assert list(history.versions()) == ["2026-03-02"] and history.read("fact_stations_status").count() == count
    history.load(*feeds)
    once = history.history().collect()
    history.load(*feeds)
    assert len(history.versions()) == 3 and sorted(history.history().collect()) == sorted(once)
    assert history.read("fact_stations_status", "2026-03-02").count() == count


def test_stations_and_staging_share_one_scan(spark, feeds, tmp_path):
    network = feeds[0].selectExpr("explode(from_json(get_json_object(body, '$.networks'), 'array<struct<id string, location struct<country string>>>')) n").where("n.location.country = 'US'").first().n.id
    # Made-up messages: a reading that comes twice, one repeated later with another count, one without an id and one without a time.
    odd = [station("a"), station("b", last_updated=None), station(None)]
    messages = feed(spark, [(1, "2026-03-02T10:00", snapshot(network, odd)), (1, "2026-03-02T10:00", snapshot(network, odd)),
                            (2, "2026-03-03T10:00", snapshot(network, [station("a", free=0), station("b", last_updated=1772500000)]))])
    history = StarVersions(spark, str(tmp_path))
    history.load(feeds[0], messages, feeds[2].limit(0))
    result = history.history()
    rows = {(r.version, r.table_name): (r.rows, r.added, r.removed) for r in result.collect()}
    assert [rows["2026-03-02", t] for t in ("dim_time", "fact_stations_status", "dim_bike_stations", "staging_station_status")] == [(1, 1, 0), (1, 1, 0), (2, 2, 0), (1, 1, 0)]
    assert [rows["2026-03-03", t] for t in ("dim_time", "fact_stations_status", "dim_bike_stations", "staging_station_status")] == [(2, 1, 0), (2, 1, 0), (2, 1, 1), (2, 1, 0)]
    final = result._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert sum("FileScan" in line and "station_id" in line for line in final.splitlines()) == 1
