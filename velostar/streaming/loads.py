"""The star loads run as streams over the hubs.

Each micro-batch goes through the same batch functions as the batch loads
(``plans.loads``): quarantine, time dimension, station dimension merge,
then facts, appending only keys not yet stored.  That key check also settles
replayed copies of a message, so the stream keeps no state of its own and no
message is too late to be loaded, however old its arrival or its readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..plans import loads
from ..sources import landed
from ..warehouse import Warehouse
from .runner import foreach_batch, run_available

def stream_stations(spark: SparkSession, folder: str, wh: Warehouse) -> Warehouse:
    """Run the station load over every message landed in ``folder`` so far."""
    dims = wh.read("dim_bike_networks")

    def handle(batch: DataFrame, batch_id: int) -> None:
        loads.load_station_batch(batch.select("seq", "enqueued_at", "body"), dims, wh)

    writer = foreach_batch(landed.read_stream(spark, folder, "station_feed"), handle)
    run_available(writer, wh.path("_checkpoints/station_feed"))
    return wh


def stream_weather(spark: SparkSession, folder: str, wh: Warehouse) -> Warehouse:
    """Run the weather load over every message landed in ``folder`` so far."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        loads.load_weather_batch(batch.select("seq", "enqueued_at", "body"), wh)

    writer = foreach_batch(landed.read_stream(spark, folder, "weather_feed"), handle)
    run_available(writer, wh.path("_checkpoints/weather_feed"))
    return wh


def station_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the station feed into the star tables; returns the stored facts."""
    wh = loads.new_warehouse(spark)
    loads.load_networks(spark, landed.read(spark, data_dir, "network_catalog"), wh)
    return stream_stations(spark, data_dir, wh).read("fact_stations_status")


def weather_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the weather feed into ``fact_weather``; returns the stored facts."""
    wh = loads.new_warehouse(spark)
    return stream_weather(spark, data_dir, wh).read("fact_weather")


