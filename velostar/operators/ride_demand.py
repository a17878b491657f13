"""How many rides will start in each network in the hours to come.

A network's rides follow its local hour, and differ between working days and weekends.
One network alone has seen few such hours, so its own mean is drawn towards what its size
and the rhythm of all networks together lead to expect: the more hours it has seen, the less.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.times import instant_in_zone, known_zone

HOUR = 3_600_000_000

#: Hours that the rhythm of all networks counts for beside a network's own ones.
SHARED_HOURS = 30.0

#: Hours that the rhythm of all days counts for beside that of the same kind of day.
ALL_DAYS_HOURS = 0.3

SLOT = ["local_hour", "weekend"]


def _slots(hours: DataFrame) -> DataFrame:
    local = instant_in_zone(F.timestamp_micros(F.col("hour") * HOUR), F.col("zone"))
    return hours.withColumn("local_hour", F.hour(local)).withColumn("weekend", F.dayofweek(local).isin(1, 7))


def ride_demand_forecast(events: DataFrame, network_weather: DataFrame, start: Column | None = None, hours: int = 24) -> DataFrame:
    """``network_id, hour_start, expected_rides`` for ``hours`` hours from ``start`` on.

    ``start`` is a full UTC hour, by default the first after the last event; only events before it are
    used.  Networks without a known time zone keep UTC hours.  Repeated events count once.
    """
    events = events.select("event_id", "network_id", "is_return", F.floor(F.unix_micros("occurred_at") / HOUR).alias("hour")).dropDuplicates(["event_id"]).checkpoint()
    first, last = events.agg(F.min("hour"), F.max("hour")).first()
    begin = F.floor(F.unix_micros(start) / HOUR) if start is not None else F.lit(last).cast("long") + 1
    rides = events.where(~F.col("is_return") & (F.col("hour") < begin)).groupBy("network_id", "hour").agg(F.count(F.lit(1)).alias("rides")).checkpoint()
    zones = network_weather.where(known_zone(F.col("tz_name"))).groupBy("network_id").agg(F.min("tz_name").alias("zone"))
    networks = rides.select("network_id").distinct().join(zones, "network_id", "left").withColumn("zone", F.coalesce("zone", F.lit("UTC")))

    past = networks.select("*", F.explode(F.sequence(F.lit(first).cast("long"), begin - 1)).alias("hour")).join(rides, ["network_id", "hour"], "left")
    own = _slots(past).groupBy("network_id", *SLOT).agg(F.coalesce(F.sum("rides"), F.lit(0)).alias("rides"), F.count(F.lit(1)).alias("seen")).checkpoint()
    level = own.groupBy("network_id").agg((F.sum("rides") / F.sum("seen")).alias("level"))
    usual = own.join(level, "network_id").withColumn("usual", F.col("level") * F.col("seen"))
    by_slot = usual.groupBy(*SLOT).agg((F.sum("rides") / F.sum("usual")).alias("share"), F.avg("seen").alias("slot_seen"))
    by_hour = usual.groupBy("local_hour").agg((F.sum("rides") / F.sum("usual")).alias("hour_share"))

    ahead = _slots(networks.select("*", F.explode(F.sequence(begin, begin + hours - 1)).alias("hour")))
    known = ahead.join(level, "network_id").join(own, ["network_id", *SLOT], "left").join(by_slot, SLOT, "left").join(by_hour, "local_hour", "left")
    seen, rhythm = F.coalesce("slot_seen", F.lit(0.0)), F.coalesce("hour_share", F.lit(1.0))
    expected = F.col("level") * (F.coalesce("share", F.lit(0.0)) * seen + rhythm * ALL_DAYS_HOURS) / (seen + ALL_DAYS_HOURS)
    rate = (F.coalesce("rides", F.lit(0)) + expected * SHARED_HOURS) / (F.coalesce("seen", F.lit(0)) + SHARED_HOURS)
    return known.select("network_id", F.timestamp_micros(F.col("hour") * HOUR).alias("hour_start"), rate.alias("expected_rides"))
