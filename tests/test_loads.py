"""Loads are idempotent and independent of how the feed is split into batches."""

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from velostar import schemas
from velostar.plans import loads
from velostar.plans.inputs import Inputs
from velostar.session import work_dir
from velostar.sources import landed
from velostar.streaming import loads as stream_loads
from velostar.warehouse import Warehouse


def _key_rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def _split_feed(spark, data_dir, name, parts, folder):
    """Copy a landed feed into ``parts`` files by arrival time, as successive landings."""
    feed = landed.read(spark, data_dir, name)
    ranked = feed.withColumn("_part", F.ntile(parts).over(Window.orderBy("enqueued_at", "seq")))
    paths = []
    for p in range(1, parts + 1):
        path = os.path.join(folder, f"{name}-{p:03d}.parquet")
        ranked.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path + ".tmp")
        paths.append(path)
    return paths


def _land(folder, path):
    """Move one landed part into the feed folder (a landing)."""
    tmp = path + ".tmp"
    part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
    os.rename(os.path.join(tmp, part), path)


def test_station_load_is_idempotent_and_batch_independent(spark, sf001):
    facts_once = loads.station_feed_load(spark, sf001)
    expected = _key_rows(facts_once, facts_once.columns)
    assert expected == _key_rows(Inputs(spark, sf001).station_facts, facts_once.columns)

    wh = loads.new_warehouse(spark)
    loads.load_stations(spark, sf001, wh)
    loads.load_stations(spark, sf001, wh)          # reload: adds nothing
    assert _key_rows(wh.read("fact_stations_status"), facts_once.columns) == expected

    # Two batches in arrival order end with the same tables.
    feed = landed.read(spark, sf001, "station_feed")
    mid = feed.select(F.percentile_approx(F.unix_micros("enqueued_at"), 0.5)).first()[0]
    split = loads.new_warehouse(spark)
    dims = loads.load_networks(spark, landed.read(spark, sf001, "network_catalog"), split)
    loads.load_station_batch(feed.where(F.unix_micros("enqueued_at") < mid), dims, split)
    loads.load_station_batch(feed.where(F.unix_micros("enqueued_at") >= mid), dims, split)
    assert _key_rows(split.read("fact_stations_status"), facts_once.columns) == expected
    for table in ("dim_time", "dim_bike_stations", "staging_station_status"):
        a, b = wh.read(table), split.read(table)
        assert _key_rows(a, a.columns) == _key_rows(b, b.columns), table
    assert split.read("fact_stations_status").join(split.read("dim_time"), "timestamp_id",
                                                   "left_anti").count() == 0


def test_station_stream_survives_restart(spark, sf001):
    folder = tempfile.mkdtemp(prefix="landing-")
    staged = _split_feed(spark, sf001, "station_feed", 3, folder)
    wh = Warehouse(spark, work_dir(spark, "stream-test"))
    loads.load_networks(spark, landed.read(spark, sf001, "network_catalog"), wh)
    _land(folder, staged[0])
    stream_loads.stream_stations(spark, folder, wh)
    for path in staged[1:]:
        _land(folder, path)
    stream_loads.stream_stations(spark, folder, wh)    # restart from the checkpoint
    stream_loads.stream_stations(spark, folder, wh)    # nothing new: adds nothing
    facts = wh.read("fact_stations_status")
    batch = Inputs(spark, sf001).station_facts
    key = ["station_id", "timestamp_id"]
    assert facts.count() == facts.select(*key).distinct().count()
    assert _key_rows(facts, key) == _key_rows(batch, key)


def test_weather_load_idempotent_and_stream(spark, sf001):
    once = loads.weather_feed_load(spark, sf001)
    cols = once.columns
    wh = loads.new_warehouse(spark)
    loads.load_weather(spark, sf001, wh)
    loads.load_weather(spark, sf001, wh)
    assert _key_rows(wh.read("fact_weather"), cols) == _key_rows(once, cols)
    streamed = stream_loads.weather_feed_stream(spark, sf001)
    key = ["country", "city", "weather_latitude", "weather_longitude", "localtime_tz"]
    assert _key_rows(streamed, key) == _key_rows(once, key)


def test_star_tables_do_not_depend_on_how_messages_are_batched(spark):
    """One station has no update times; an empty id is first seen in a network nobody knows."""
    def message(seq, network, *stations):
        body = json.dumps({"network": {"id": network, "location": {"city": "C", "country": "GB"}, "stations": [
            {"id": i, "name": i, "latitude": 1.0, "longitude": 2.0, "free_bikes": seq,
             "extra": {"last_updated": t, "renting": renting}} for i, t, renting in stations]}})
        return seq, dt.datetime(2026, 3, 1, 0, seq), bytearray(body, "utf-8")

    # Messages made up for this test.
    messages = [message(1, "unknown", ("", 1_772_000_000, True)),
                message(2, "known", ("", 1_772_000_000, True), ("timeless", None, True)),
                message(3, "known", ("timeless", None, False), ("s", 1_772_000_300, True)),
                message(4, "known", ("s", 1_772_000_300, False), ("", 1_772_000_600, True))]
    dims = spark.createDataFrame([("known",)], "network_id string")
    tables = ["fact_stations_status", "dim_time", "dim_bike_stations", "staging_station_status"]

    def load(*batches):
        wh = loads.new_warehouse(spark)
        for batch in batches:
            loads.load_station_batch(spark.createDataFrame(batch, schemas.FEED_SCHEMA), dims, wh)
        return {t: sorted(map(str, wh.read(t).collect())) for t in tables}

    whole = load(messages)
    assert len(whole["fact_stations_status"]) == 2
    assert load(*[[m] for m in messages]) == whole
    assert load(messages[:2], messages[:2], messages[2:]) == whole
