"""Jobs over the dock events: the trip log, and what follows from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import ride_demand, trips, weather_series
from ..session import checkpoint_root
from ..sources import landed
from ..streaming.runner import foreach_batch, run_available
from ..warehouse import Warehouse
from .inputs import Inputs
from .loads import new_warehouse

EVENT_DATE = ("event_date", "occurred_at")

PAIRED = ("event_id long, role string, trip_id long, bike_id long, network_id string, start_station_id string, "
          "started_at timestamp, end_station_id string, ended_at timestamp, duration_s long, load long")


class TripLog:
    """Dock events, and the rides and set-aside events they make up.

    An event that lands late can split or join rides that are stored.  So each load pairs all events
    of the bikes it touches anew and appends the result; of the rows of one bike the last load's
    count.  Nothing stored is changed, and loading an event again adds none.
    """

    def __init__(self, wh: Warehouse):
        self.wh = wh
        wh.declare("dock_events", landed.STREAM_SCHEMAS["dock_events"], EVENT_DATE)
        wh.declare("paired_events", wh.spark.createDataFrame([], PAIRED).schema)
        wh.create("dock_events")
        wh.create("paired_events")

    @property
    def events(self) -> DataFrame:
        return self.wh.read("dock_events")

    def load(self, events: DataFrame) -> None:
        # Shuffled first, so that no task sorts all events of a large file at once.
        self.wh.append_new("dock_events", events.repartition("event_id").dropDuplicates(["event_id"]), ["event_id"])
        touched = self.events.join(events.select("bike_id").distinct(), "bike_id", "left_semi").repartition("event_id")
        last = self.wh.read("paired_events").select(F.coalesce(F.max("load"), F.lit(0))).first()[0]
        self.wh.append("paired_events", trips.paired_events(touched).withColumn("load", F.lit(last + 1)))

    def _current(self) -> DataFrame:
        rows = self.wh.read("paired_events")
        last = rows.groupBy("bike_id").agg(F.max("load").alias("load"))
        return rows.join(last, ["bike_id", "load"]).select("event_id", "role", *trips.TRIP_COLUMNS)

    @property
    def trips(self) -> DataFrame:
        return self._current().where("role = 'trip'").select(*trips.TRIP_COLUMNS)

    @property
    def set_aside(self) -> DataFrame:
        """Events that belong to no complete ride, each with its reason."""
        rows = self._current().where("role in ('no_return', 'no_start')")
        return rows.select("event_id", "bike_id", "network_id", F.col("start_station_id").alias("station_id"),
                           F.col("started_at").alias("occurred_at"), F.col("role").alias("reason"))


def trip_log_load(spark: SparkSession, data_dir: str, wh: Warehouse | None = None) -> DataFrame:
    """Load all landed dock events into the trip log and return its rides."""
    log = TripLog(wh or new_warehouse(spark, "trips"))
    log.load(landed.read(spark, data_dir, "dock_events"))
    return log.trips


def weather_hourly_series(spark: SparkSession, data_dir: str, max_gap_hours: float = 3, warehouse: Warehouse | None = None) -> DataFrame:
    i = Inputs(spark, data_dir, warehouse)
    checkpoint_root(spark)
    facts = i.weather_facts if warehouse else i.weather_facts.checkpoint()
    return weather_series.weather_hourly_series(facts, i.table("weather_places"), max_gap_hours)


def ride_weather_effect(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """How rides of each network follow temperature and humidity, at once or up to three hours later."""
    i = Inputs(spark, data_dir, warehouse)
    return weather_series.ride_weather_effect(trip_log_load(spark, data_dir), weather_hourly_series(spark, data_dir, warehouse=warehouse),
                                              i.network_weather, i.table("weather_places"))


def ride_demand_forecast(spark: SparkSession, data_dir: str, start=None, hours: int = 24) -> DataFrame:
    """Rides that will start in each network in every hour of the day after the last event, or from ``start`` on."""
    checkpoint_root(spark)
    return ride_demand.ride_demand_forecast(landed.read(spark, data_dir, "dock_events"), landed.read(spark, data_dir, "network_weather"),
                                            F.lit(start).cast("timestamp") if start is not None else None, hours)


def overdue_bike_alerts(spark: SparkSession, folder: str, wh: Warehouse, max_hours: float = 24) -> DataFrame:
    """Follow the dock events as a stream and keep the table of bikes that are overdue.

    Every batch adds its events and renews the alerts, so a bike is reported as soon as any event
    shows that its time is over, and no longer once a late event tells where it was.
    """
    wh.declare("dock_events", landed.STREAM_SCHEMAS["dock_events"], EVENT_DATE)
    wh.create("dock_events")
    wh.declare("overdue_bikes", trips.overdue_bikes(wh.read("dock_events"), max_hours).schema)
    wh.create("overdue_bikes")

    def handle(batch: DataFrame, batch_id: int) -> None:
        wh.append_new("dock_events", batch.dropDuplicates(["event_id"]), ["event_id"])
        wh.replace("overdue_bikes", trips.overdue_bikes(wh.read("dock_events"), max_hours))

    run_available(foreach_batch(landed.read_stream(spark, folder, "dock_events"), handle), wh.path("_checkpoints/overdue_bikes"))
    return wh.read("overdue_bikes")


def stream_overdue_bikes(spark: SparkSession, data_dir: str) -> DataFrame:
    return overdue_bike_alerts(spark, data_dir, new_warehouse(spark, "stream"))
