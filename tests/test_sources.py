import os
import tempfile

from pyspark.sql import functions as F

from velostar.plans import polls
from velostar.sources import fetch, hub


def test_fan_out_records_every_request(spark):
    def fake_transport(url):
        # Answers made up for the test: one network is missing, one times out.
        if url.endswith("/gone"):
            return 404, None, "HTTP 404"
        if url.endswith("/slow"):
            return None, None, "timed out"
        return 200, '{"network": {"id": "%s"}}' % url.rsplit("/", 1)[-1], None

    ids = spark.createDataFrame([("a",), ("gone",), ("slow",), ("a",)], "network_id string")
    reqs = fetch.station_requests(ids, "https://bikes.test/v2/networks")
    got = {r.request_key: r for r in fetch.fan_out(reqs, fake_transport, 3).collect()}
    assert set(got) == {"a", "gone", "slow"}
    assert got["a"].status == 200 and got["a"].url == "https://bikes.test/v2/networks/a"
    assert got["gone"].status == 404 and got["gone"].body is None
    assert got["slow"].status is None and got["slow"].error == "timed out"


def test_weather_requests_are_distinct_points(spark):
    coords = spark.createDataFrame([("s1", 45.1, -89.3), ("s2", 45.1, -89.3), ("s3", None, 1.0)],
                                   "station_id string, latitude double, longitude double")
    got = [tuple(r) for r in fetch.weather_requests(coords, "https://w.test/current?x=1").collect()]
    assert got == [("45.100000,-89.300000", "https://w.test/current?x=1&q=45.100000,-89.300000")]


def test_publish_once(spark):
    folder = os.path.join(tempfile.mkdtemp(), "hub")
    fetches = spark.createDataFrame([(1, 200, '{"a": 1}'), (2, 500, None), (3, 200, '{"b": "é"}')],
                                    "attempt_id long, status int, body string")
    first = hub.publish_folder(spark, fetches, folder).count()
    second = hub.publish_folder(spark, fetches, folder).count()
    stored = spark.read.parquet(folder)
    assert (first, second, stored.count()) == (2, 0, 2)
    assert stored.where("seq = 3").select(F.col("body").cast("string")).first()[0] == '{"b": "é"}'


def test_polls_ask_the_given_transport(spark, sf001):
    def answer(url):
        return (200, "{}", None) if "q=" in url else (404, None, "HTTP 404")

    weather = polls.weather_fetch_fanout(spark, sf001, answer)
    assert [r.status for r in weather.select("status").distinct().collect()] == [200]
    networks = polls.station_fetch_fanout(spark, sf001, answer)
    assert [(r.status, r.error) for r in networks.select("status", "error").distinct().collect()] == [(404, "HTTP 404")]
