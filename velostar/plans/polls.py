"""Polling both APIs on the executors and publishing what they answer.

The transport that answers a URL is a parameter: ``fetch.HttpTransport`` for
the real APIs, or any picklable ``url -> (status, body, error)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import networks
from ..session import work_dir
from ..sources import fetch, hub
from .inputs import Inputs
from .reports import DEFAULT_STATION_BASE, DEFAULT_WEATHER_BASE


def station_fetch_fanout(spark: SparkSession, data_dir: str, transport: fetch.Transport,
                         base: str = DEFAULT_STATION_BASE) -> DataFrame:
    """Fetch the current state of every served network, one request each."""
    requests = fetch.station_requests(networks.network_ids(Inputs(spark, data_dir).dim_networks), base)
    return fetch.fan_out(requests, transport, spark.sparkContext.defaultParallelism)


def weather_fetch_fanout(spark: SparkSession, data_dir: str, transport: fetch.Transport,
                         base: str = DEFAULT_WEATHER_BASE) -> DataFrame:
    """Fetch the current weather at every distinct station coordinate."""
    requests = fetch.weather_requests(Inputs(spark, data_dir).dim_stations, base)
    return fetch.fan_out(requests, transport, spark.sparkContext.defaultParallelism)


def hub_publish(spark: SparkSession, data_dir: str, transport: fetch.Transport,
                base: str = DEFAULT_STATION_BASE) -> DataFrame:
    """Fetch every served network and publish the successes to a hub folder; returns the hub."""
    fetched = station_fetch_fanout(spark, data_dir, transport, base).checkpoint()
    attempts = fetched.withColumn("attempt_id", F.xxhash64("request_key", "requested_at"))
    folder = work_dir(spark, "hub") + "/station_hub"
    hub.publish_folder(spark, attempts, folder)
    return spark.read.parquet(folder)
