"""Docks and stations of each network over time, from the history of the station dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.times import utc_clock


def network_capacity_history(history: DataFrame) -> DataFrame:
    """One row per network and UTC date, from its first load to its last.

    A load is all rows of a network with one ``loaded_at``.  A date shows the last
    load up to its end.  A station listed twice in a load counts once, with its most docks.
    """
    load = ["network_id", "loaded_at"]
    stations = history.groupBy(*load, "station_id").agg(F.max("slots").alias("slots"))
    loads = stations.groupBy(*load).agg(
        F.count(F.lit(1)).alias("stations"), F.coalesce(F.sum("slots"), F.lit(0)).cast("long").alias("docks"))
    days = loads.groupBy("network_id", F.to_date(utc_clock(F.col("loaded_at"))).alias("day")).agg(
        F.max_by(F.struct("stations", "docks"), "loaded_at").alias("now"))

    by_day = Window.partitionBy("network_id").orderBy("day")
    days = days.select("*", F.lag("now").over(by_day).alias("before"), F.lead("day").over(by_day).alias("next_day"))
    until = F.coalesce(F.date_sub("next_day", 1), F.col("day"))
    dates = days.withColumn("date", F.explode(F.sequence("day", until)))

    def change(column: str):
        return F.when(F.col("date") > F.col("day"), F.lit(0)).otherwise(
            F.col(f"now.{column}") - F.col(f"before.{column}")).cast("long").alias(f"{column}_change")

    return dates.select("network_id", F.date_format("date", "yyyy-MM-dd").alias("date"),
                        "now.stations", "now.docks", change("stations"), change("docks"))
