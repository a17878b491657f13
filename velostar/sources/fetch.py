"""Parallel fetching of API responses on the executors.

The request list (network ids, or distinct station coordinates) is a
DataFrame; it is spread over ``partitions`` tasks and each task fetches its
requests with a caller-supplied transport, recording status, body and error
per request.  Concurrency is bounded by the number of tasks, and no request
or response passes through the Spark driver.  A transport is any picklable
callable ``url -> (status, body, error)``; the API key is added by the
transport, so it never appears in a column.
"""

from __future__ import annotations

import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.urls import station_url, weather_url

RESULT_SCHEMA = T.StructType([
    T.StructField("request_key", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("latency_ms", T.IntegerType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
])

Transport = Callable[[str], tuple]


class HttpTransport:
    """GET over HTTP(S) with a timeout; an optional key is appended as a query parameter."""

    def __init__(self, timeout_s: float = 30.0, key_param: str | None = None, key: str | None = None):
        self.timeout_s = timeout_s
        self.key_param = key_param
        self.key = key

    def __call__(self, url: str) -> tuple:
        if self.key_param and self.key:
            url = f"{url}{'&' if '?' in url else '?'}{self.key_param}={self.key}"
        try:
            with urllib.request.urlopen(url, timeout=self.timeout_s) as resp:
                return resp.status, resp.read().decode("utf-8"), None
        except urllib.error.HTTPError as err:
            return err.code, None, f"HTTP {err.code}"
        except Exception as err:
            return None, None, str(err)


def _fetch_partitions(transport: Transport):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for key, url in zip(batch["request_key"], batch["url"]):
                started = pd.Timestamp.now(tz="UTC")
                t0 = time.monotonic()
                status, body, error = transport(url)
                latency = int((time.monotonic() - t0) * 1000)
                out.append((key, url, started, latency, status, body if status == 200 else None, error))
            frame = pd.DataFrame(out, columns=[f.name for f in RESULT_SCHEMA.fields])
            frame["status"] = frame["status"].astype("Int32")
            yield frame
    return run


def fan_out(requests: DataFrame, transport: Transport, partitions: int) -> DataFrame:
    """Fetch every ``(request_key, url)`` row in ``partitions`` parallel tasks."""
    spread = requests.select("request_key", "url").repartition(partitions)
    return spread.mapInPandas(_fetch_partitions(transport), RESULT_SCHEMA)


def station_requests(network_ids: DataFrame, base: str) -> DataFrame:
    """One request per distinct network id."""
    ids = network_ids.select(F.col("network_id").alias("request_key")).distinct()
    return ids.select("request_key", station_url(F.lit(base), F.col("request_key")).alias("url"))


def weather_requests(coordinates: DataFrame, base: str) -> DataFrame:
    """One request per distinct (latitude, longitude), keyed ``lat,lon`` with six decimals."""
    key = F.format_string("%.6f,%.6f", F.col("latitude"), F.col("longitude"))
    pts = coordinates.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    keys = pts.select(key.alias("request_key")).distinct()
    return keys.select("request_key", weather_url(F.lit(base), F.col("request_key")).alias("url"))
