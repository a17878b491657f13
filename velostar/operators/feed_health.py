"""Health of the two fetchers and the two hubs.

Poll-log reports show how reliable and fast the APIs are; hub reports show
how often messages are delivered twice and how late they arrive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..functions.payload import body_text, parsed_once
from ..functions.times import minutes_between, utc_date_text
from ..functions.urls import station_url, weather_url
from .series import previous_row


def feed_duplicate_audit(station_feed: DataFrame, weather_feed: DataFrame) -> DataFrame:
    """Per hub and UTC day: landed rows, distinct messages and distinct payloads.

    Payloads are compared by their SHA-256 digest, so bodies are never
    shuffled; equal digests stand for equal byte strings.
    """
    def audit(feed: DataFrame, name: str) -> DataFrame:
        return feed.groupBy(F.lit(name).alias("feed"),
                            utc_date_text(F.col("enqueued_at")).alias("date")).agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("seq").alias("distinct_seq"),
            F.count_distinct(F.sha2(F.col("body"), 256)).alias("distinct_bodies"))

    return audit(station_feed, "stations").unionByName(audit(weather_feed, "weather"))


def _lag_bucket(lag_minutes: Column) -> Column:
    return (F.when(lag_minutes < 1, "<1m").when(lag_minutes < 10, "1-10m")
            .when(lag_minutes < 60, "10-60m").otherwise(">=60m"))


def feed_lateness_profile(station_feed: DataFrame, weather_feed: DataFrame) -> DataFrame:
    """Messages per hub, UTC day and poll-to-hub lag bucket."""
    st = parsed_once(station_feed, ["seq", "enqueued_at"], body_text(F.col("body")),
                     schemas.SNAPSHOT_SCHEMA, "snap")
    st_poll = F.array_min(F.transform(F.col("snap.network.stations"),
                                      lambda s: s["timestamp"].try_cast("timestamp")))
    st_rows = st.where(F.col("snap.network").isNotNull()).select(
        F.lit("stations").alias("feed"), "seq", "enqueued_at", st_poll.alias("polled_at"))
    wt = parsed_once(weather_feed, ["seq", "enqueued_at"], body_text(F.col("body")),
                     schemas.OBSERVATION_SCHEMA, "obs")
    wt_rows = wt.where(F.col("obs.location").isNotNull()).select(
        F.lit("weather").alias("feed"), "seq", "enqueued_at",
        F.timestamp_seconds(F.col("obs.location.localtime_epoch")).alias("polled_at"))
    rows = (st_rows.unionByName(wt_rows).where(F.col("polled_at").isNotNull())
            .dropDuplicates(["feed", "seq"]))
    lag = minutes_between(F.col("enqueued_at"), F.col("polled_at"))
    return rows.groupBy("feed", utc_date_text(F.col("enqueued_at")).alias("date"),
                        _lag_bucket(lag).alias("bucket")).agg(F.count(F.lit(1)).alias("messages"))


def poll_health_daily(poll_log: DataFrame) -> DataFrame:
    """Per fetcher and UTC day: attempts, successes, HTTP and transport errors, mean latency."""
    status = F.col("status")
    return poll_log.groupBy("feed", utc_date_text(F.col("requested_at")).alias("date")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(status == 200).alias("ok"),
        F.count_if(status.isNotNull() & (status != 200)).alias("http_errors"),
        F.count_if(status.isNull()).alias("transport_errors"),
        F.avg("latency_ms").alias("avg_latency_ms"))


def poll_latency_quantiles_approx(poll_log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 95th and 99th percentile latency per fetcher and UTC day."""
    q = poll_log.groupBy("feed", utc_date_text(F.col("requested_at")).alias("date")).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], accuracy).alias("q"))
    return q.select("feed", "date", "n", *[F.col("q")[i].cast("int").alias(name)
                                           for i, name in enumerate(["p50", "p95", "p99"])])


def poll_response_filter(poll_log: DataFrame) -> DataFrame:
    """Every attempt, marked publishable (status 200) or rejected with a reason."""
    status = F.col("status")
    reason = (F.when(status == 200, F.lit(None).cast("string"))
              .when(status.isNull(), F.lit("transport_error"))
              .otherwise(F.concat(F.lit("http_"), status.cast("string"))))
    return poll_log.select("attempt_id", "feed", "request_key",
                           F.coalesce(status == 200, F.lit(False)).alias("published"),
                           reason.alias("reason"))


def poll_request_urls(poll_log: DataFrame, station_base: str, weather_base: str) -> DataFrame:
    """The request URL of every logged attempt, rebuilt from its key."""
    key = F.col("request_key")
    url = (F.when(F.col("feed") == "stations", station_url(F.lit(station_base), key))
           .when(F.col("feed") == "weather", weather_url(F.lit(weather_base), key)))
    return poll_log.select("attempt_id", "feed", url.alias("url"))


def poll_gaps(poll_log: DataFrame, max_gap_minutes: float = 15.0) -> DataFrame:
    """Spans over ``max_gap_minutes`` between consecutive successful station fetches of a network."""
    ok = poll_log.where((F.col("feed") == "stations") & (F.col("status") == 200))
    with_prev = previous_row(ok, ["request_key"], ["requested_at", "attempt_id"], ["requested_at"])
    gap = minutes_between(F.col("requested_at"), F.col("prev.requested_at"))
    return with_prev.where(gap > max_gap_minutes).select(
        "request_key", F.col("prev.requested_at").alias("gap_start"),
        F.col("requested_at").alias("gap_end"), gap.alias("minutes"))
