"""Stored star tables: creation, interrupted writes, extracts, export, and reports on their history."""

import datetime as dt
import os

import numpy as np
import pytest

from velostar import schemas
from velostar.operators import demand
from velostar.operators.capacity import network_capacity_history
from velostar.plans import loads, reports
from velostar.warehouse import Warehouse


@pytest.fixture(scope="module")
def loaded(spark, sf001):
    return loads.load_weather(spark, sf001, loads.load_stations(spark, sf001))


def test_interrupted_replace_keeps_the_table(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    rows = [(f"s{i}", "n") + (None,) * 13 for i in range(3)]
    full = spark.createDataFrame(rows, schemas.DIM_BIKE_STATIONS)
    for column in ("enqueued_at timestamp", "seq bigint", "pos int"):
        name, kind = column.split()
        full = full.selectExpr("*", f"CAST(NULL AS {kind}) AS {name}")
    wh.replace("dim_bike_stations", full)
    # A write that stopped half-way leaves a folder without its completion marker.
    os.makedirs(wh.path("dim_bike_stations") + "/version-000000002/_temporary")
    assert Warehouse(spark, wh.root).read("dim_bike_stations").count() == 3
    wh.replace("dim_bike_stations", wh.read_stored("dim_bike_stations").where("station_id != 's0'"))
    for _ in range(3):
        wh.replace("dim_bike_stations", wh.read_stored("dim_bike_stations"))
    assert {r.station_id for r in wh.read("dim_bike_stations").collect()} == {"s1", "s2"}


def test_create_keeps_existing_rows(spark, loaded):
    before = {name: loaded.read(name).count() for name in schemas.STAR_TABLES}
    loaded.create_star()
    assert {name: loaded.read(name).count() for name in schemas.STAR_TABLES} == before


def test_missing_tables_are_created_empty(spark, sf001):
    rows = loads.star_schema_create(spark, sf001).collect()
    assert {r.table_name for r in rows if r.table_rows} == {"dim_bike_networks"}
    assert {(r.table_name, r.column_name) for r in rows} == {(t, f.name) for t, s in schemas.STAR_TABLES.items() for f in s}


def test_extract_has_every_fact_once(spark, sf001, loaded):
    extract = loads.star_bi_extract(spark, sf001, loaded)
    facts = loaded.read("fact_stations_status")
    assert extract.select("station_id", "timestamp_id", "free_bikes").exceptAll(
        facts.select("station_id", "timestamp_id", "free_bikes")).isEmpty()
    assert extract.count() == facts.count()
    assert extract.where("date IS NULL OR network_name IS NULL").isEmpty()


def test_reports_agree_from_feeds_and_from_stored_tables(spark, sf001, loaded):
    for report in (reports.availability_by_network, reports.station_weather_asof, reports.station_turnover_daily):
        parsed, stored = report(spark, sf001), report(spark, sf001, warehouse=loaded)
        assert parsed.count() == stored.count()
        keys = [c for c, kind in parsed.dtypes if kind != "double"]
        assert parsed.select(keys).exceptAll(stored.select(keys)).isEmpty()


def test_exporting_twice_adds_nothing(spark, sf001, loaded):
    target = loads.local_database(spark)
    first = sorted(loads.star_schema_jdbc_export(spark, sf001, target, loaded).collect())
    assert sorted(loads.star_schema_jdbc_export(spark, sf001, target, loaded).collect()) == first
    rows = {r.table_name: r.rows + r.refused_rows for r in first}
    assert rows == {name: loaded.read(name).count() for name in schemas.STAR_TABLES}


def test_reconciliation_accounts_for_every_reading(spark, sf001, loaded):
    rows = reports.station_load_reconciliation(spark, sf001).collect()
    assert sum(r.readings for r in rows) == reports.station_readings_flatten(spark, sf001).count()
    assert sum(r.readings for r in rows if r.outcome == "stored") == loaded.read("fact_stations_status").count()


def test_capacity_history_fills_days_and_uses_the_last_load(spark):
    day = lambda d, h=0: dt.datetime(2026, 3, d, h)
    rows = [("n", day(1), "a", 10), ("n", day(1), "a", 12), ("n", day(1), "", None),
            ("n", day(3, 1), "a", 99), ("n", day(3, 9), "a", 12), ("n", day(3, 9), "b", 5), ("n", day(3, 9), "c", 1),
            ("m", day(2), "z", None)]
    history = spark.createDataFrame(rows + rows[:3], "network_id string, loaded_at timestamp, station_id string, slots int")
    got = sorted(tuple(r) for r in network_capacity_history(history).collect() if r.network_id == "n")
    assert got[0] == ("n", "2026-03-01", 2, 12, None, None)
    assert got[1:] == [("n", "2026-03-02", 2, 12, 0, 0), ("n", "2026-03-03", 3, 18, 1, 6)]
    assert network_capacity_history(history.where("network_id = 'm'")).collect()[0].docks == 0
    assert network_capacity_history(history.limit(0)).isEmpty()


def test_demand_groups_are_nearest_to_their_own_centre(spark, sf001, loaded):
    facts, zones = loaded.read("fact_stations_status"), spark.read.parquet(f"{sf001}/network_weather.parquet")
    group = {r.station_id: r.group_id for r in demand.station_demand_groups(facts, zones).collect()}
    rows = demand.daily_profiles(facts, zones).collect()
    assert len(group) == len(rows) and set(group.values()) == set(range(1, 6))
    profiles, own = np.array([r.profile for r in rows]), np.array([group[r.station_id] - 1 for r in rows])
    centres = np.array([profiles[own == g].mean(axis=0) for g in range(5)])
    distance = np.linalg.norm(profiles[:, None] - centres, axis=2)
    nearer = distance.min(axis=1) < distance[np.arange(len(rows)), own] - 1e-9
    assert nearer.sum() <= -(-len(rows) // 100)
