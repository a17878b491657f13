"""Station activity from each station's ordered sequence of facts.

No trips are recorded, so changes in free bikes between consecutive
readings stand in for usage.  All sequences are evaluated with the
day-bucketed helpers of ``series`` so a busy station never becomes one
oversized window partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.times import minutes_between, utc_date_text, utc_floor
from .series import changed, fill_backward, fill_forward, next_row, previous_row
from .stations import STATE_COLUMNS
from .weather import MEASURES

FACT_KEY = ["station_id"]
FACT_ORDER = ["timestamp_id"]


def station_turnover_daily(facts: DataFrame) -> DataFrame:
    """Per station and UTC day: readings and the sum of absolute changes in free bikes."""
    with_prev = previous_row(facts, FACT_KEY, FACT_ORDER, ["free_bikes"])
    step = F.abs(F.col("free_bikes") - F.col("prev.free_bikes"))
    days = with_prev.withColumn("step", step).withColumn(
        "date", utc_date_text(F.col("timestamp_id")))
    return days.groupBy("station_id", "date").agg(
        F.min_by("network_id", F.col("timestamp_id")).alias("network_id"),
        F.count(F.lit(1)).alias("readings"),
        F.coalesce(F.sum("step"), F.lit(0)).cast("long").alias("turnover"))


def top_busiest_stations(turnover_daily: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` stations of each network with the largest total turnover (ties by id)."""
    totals = turnover_daily.groupBy("network_id", "station_id").agg(
        F.sum("turnover").cast("long").alias("turnover"))
    w = Window.partitionBy("network_id").orderBy(F.col("turnover").desc(), F.col("station_id").asc())
    ranked = totals.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select("network_id", "rank", "station_id", "turnover")


def station_change_detection(facts: DataFrame) -> DataFrame:
    """Each station's first fact and every fact whose counts or flags differ from the previous."""
    with_prev = previous_row(facts, FACT_KEY, FACT_ORDER, STATE_COLUMNS)
    state = F.struct(*[F.col(c) for c in STATE_COLUMNS])
    return with_prev.where(changed(F.col("prev"), state)).select(*facts.columns)


def station_empty_full_time(facts: DataFrame, max_hold_minutes: float = 60.0) -> DataFrame:
    """Minutes per station and UTC day spent empty (no bikes) or full (no free docks).

    Each fact holds until the station's next fact, at most ``max_hold_minutes``;
    holding intervals are split at UTC midnight.
    """
    with_next = next_row(facts, FACT_KEY, FACT_ORDER, ["timestamp_id"])
    gap = minutes_between(F.col("next.timestamp_id"), F.col("timestamp_id"))
    hold = F.least(F.coalesce(gap, F.lit(max_hold_minutes)), F.lit(max_hold_minutes))
    start = F.col("timestamp_id")
    midnight = utc_floor(start, 86_400) + F.expr("INTERVAL 24 HOURS")
    first_part = F.least(hold, minutes_between(midnight, start))
    pieces = F.array(
        F.struct(utc_date_text(start).alias("date"), first_part.alias("minutes")),
        F.struct(utc_date_text(midnight).alias("date"), (hold - first_part).alias("minutes")))
    parts = (with_next.select("station_id", "free_bikes", "empty_slots", F.explode(pieces).alias("p"))
             .where(F.col("p.minutes") > 0))
    m = F.col("p.minutes")
    return parts.groupBy("station_id", F.col("p.date").alias("date")).agg(
        F.sum(m).alias("minutes_observed"),
        F.coalesce(F.sum(F.when(F.col("free_bikes") == 0, m)), F.lit(0.0)).alias("minutes_empty"),
        F.coalesce(F.sum(F.when(F.col("empty_slots") == 0, m)), F.lit(0.0)).alias("minutes_full"))


def station_outage_sessions(facts: DataFrame) -> DataFrame:
    """Runs of consecutive readings with no bikes: start, end, readings and minutes.

    The series helpers use their rows twice each, so these are stored before, with
    only the columns needed: otherwise the facts would be built anew for every use.
    """
    rows = facts.where(F.col("free_bikes").isNotNull()).select("station_id", "network_id", "timestamp_id", "free_bikes")
    rows = previous_row(rows.checkpoint(), FACT_KEY, FACT_ORDER, ["free_bikes"])
    # A run and its end show in the readings without bikes and those right after them.
    rows = rows.where((F.col("free_bikes") <= 0) | (F.col("prev.free_bikes") <= 0)).checkpoint()
    empty = F.col("free_bikes") == 0
    starts = empty & (F.col("prev").isNull() | (F.col("prev.free_bikes") != 0))
    rows = rows.withColumn("_start", F.when(starts, F.col("timestamp_id")))
    rows = rows.withColumn("_restock", F.when(F.col("free_bikes") > 0, F.col("timestamp_id")))
    rows = fill_forward(rows, FACT_KEY, FACT_ORDER, "_start", "session_start")
    rows = fill_backward(rows, FACT_KEY, FACT_ORDER, "_restock", "next_restock")
    in_session = rows.where(empty)
    sessions = in_session.groupBy("station_id", "session_start").agg(
        F.min_by("network_id", F.col("timestamp_id")).alias("network_id"),
        F.count(F.lit(1)).alias("readings"),
        F.min_by("next_restock", F.col("timestamp_id")).alias("ended_at"))
    return sessions.select(
        "station_id", "network_id", F.col("session_start").alias("started_at"), "ended_at",
        "readings", minutes_between(F.col("ended_at"), F.col("session_start")).alias("minutes"))


def weather_change_detection(weather_facts: DataFrame) -> DataFrame:
    """Per (country, city) series, the first observation and each one whose measures changed."""
    rows = weather_facts.where(F.col("last_updated_tz").isNotNull())
    order = ["last_updated_tz", "localtime_tz", "weather_latitude", "weather_longitude"]
    with_prev = previous_row(rows, ["country", "city"], order, MEASURES)
    state = F.struct(*[F.col(c) for c in MEASURES])
    out_cols = ["country", "city", "weather_latitude", "weather_longitude", "localtime_tz",
                "last_updated_tz", *[c for c in MEASURES if c != "weather_condition"],
                "weather_condition"]
    return with_prev.where(changed(F.col("prev"), state)).select(*out_cols)
