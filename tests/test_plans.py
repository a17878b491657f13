"""Physical plans keep the properties the jobs rely on at scale."""

import io
from contextlib import redirect_stdout

from pyspark.sql import functions as F

from velostar.operators.weather_join import station_weather_asof
from velostar.plans import loads, reports
from velostar.plans.inputs import Inputs


def _plan(df) -> str:
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_dedup_reduces_before_the_shuffle(spark, sf001):
    plan = _plan(reports.station_dedup(spark, sf001))
    assert "partial_min" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_network_dimension_is_broadcast_after_aggregation(spark, sf001):
    plan = _plan(reports.availability_by_network(spark, sf001))
    assert "BroadcastHashJoin" in plan
    assert plan.index("BroadcastHashJoin") < plan.rindex("HashAggregate")


def test_series_windows_are_split_by_day(spark, sf001):
    plan = _plan(reports.station_turnover_daily(spark, sf001))
    specs = [line for line in plan.splitlines() if "windowspecdefinition(station_id" in line]
    assert specs
    assert all("_bucket" in line for line in specs)


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(reports.poll_health_daily(spark, sf001))
    schema = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "request_key" not in schema and "error" not in schema


def test_duplicate_check_prunes_fact_partitions(spark, sf001):
    wh = loads.load_stations(spark, sf001)
    inputs = Inputs(spark, sf001)
    stored = spark.read.parquet(wh.path("fact_stations_status"))
    batch_dates = inputs.station_facts.select(F.to_date("timestamp_id").alias("reading_date")).distinct()
    pruned = stored.join(batch_dates, "reading_date", "left_semi")
    assert "dynamicpruning" in _plan(pruned)


def test_weather_join_moves_readings_at_most_once(spark, sf001):
    wh = loads.load_weather(spark, sf001, loads.load_stations(spark, sf001))
    inputs = Inputs(spark, sf001, wh)
    joined = station_weather_asof(inputs.station_facts, inputs.weather_facts, inputs.network_weather)
    lines = joined._jdf.queryExecution().executedPlan().toString().splitlines()
    above_readings = lines[:next(i for i, line in enumerate(lines) if "FileScan" in line and "free_bikes" in line)]
    assert not any("Window" in line for line in above_readings)
    assert sum("Exchange" in line for line in above_readings) <= 1
