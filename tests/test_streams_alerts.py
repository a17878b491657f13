"""Alert streams end with the same result as the batch computation over the whole feed."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from velostar.operators import forecast
from velostar.plans import loads, reports
from velostar.sources import landed
from velostar.streaming import loads as stream_loads


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_forecast_reports_held_out_hours(spark, sf01):
    fc = reports.free_bikes_forecast(spark, sf01, horizon_hours=3, holdout_hours=48)
    acc = forecast.forecast_accuracy(fc).first()
    assert acc.forecasts > 0
    assert fc.where("forecast < 0").count() == 0
    # Every station is forecast from its latest hour, most of them beyond the last reading.
    assert fc.where("actual is null").select("station_id").distinct().count() > 100
    assert fc.groupBy("station_id").agg(F.max("origin_hour")).count() == reports.station_facts(spark, sf01).where("free_bikes is not null").select("station_id").distinct().count()
    # Not worse than persistence by more than a few percent on unseen hours.
    assert acc.mae <= acc.persistence_mae * 1.10


def test_station_stream_keeps_late_files_of_a_part_folder(spark, sf001, tmp_path):
    """A feed stored as a folder of parts, its older half landing second, loads like the batch."""
    feed = landed.read(spark, sf001, "station_feed")
    middle = feed.approxQuantile("seq", [0.5], 0.01)[0]
    folder = str(tmp_path)
    wh = loads.new_warehouse(spark)
    loads.load_networks(spark, landed.read(spark, sf001, "network_catalog"), wh)
    for half in (feed.where(feed.seq > middle), feed.where(feed.seq <= middle)):
        half.write.mode("append").parquet(f"{folder}/station_feed.parquet")
        stream_loads.stream_stations(spark, folder, wh)
    keys = ["station_id", "timestamp_id"]
    expected = loads.station_feed_load(spark, sf001).select(*keys)
    found = wh.read("fact_stations_status").select(*keys)
    assert found.count() == expected.count() and found.exceptAll(expected).count() == 0


@pytest.fixture
def older_half_last(spark, sf001, tmp_path):
    """Writes the newer half of a feed to a folder, and the older half when called again."""
    def land(name, order):
        feed = spark.read.parquet(f"{sf001}/{name}.parquet")
        middle = feed.approxQuantile(order, [0.5], 0.01)[0]
        for half in (feed.where(feed[order] > middle), feed.where(feed[order] <= middle)):
            half.coalesce(1).write.mode("append").parquet(f"{tmp_path}/{name}.parquet")
            yield str(tmp_path)
    return land
