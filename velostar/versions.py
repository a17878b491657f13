"""The six star tables as a history of versions, one per date, each complete and consistent.

A version is loaded from the messages of its date alone.  What only grows - deduplicated
readings and weather facts - is stored as the rows that the date added.  What changes -
networks, and the latest reading of each station in each network - is stored whole, as it is
small.  The star tables follow from these four: a network that leaves the catalogue takes its
facts with it, and they come back with it, without a row being written again.

Each load writes to a new folder and then enters it in the manifest.  Readers only see what the
manifest names, so a version shows in all six tables at once, and a load that was stopped shows
in none; the next one starts afresh.  One writer at a time is assumed.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import schemas
from .functions.times import utc_date_text
from .operators import networks, star, stations, weather
from .operators.common import latest_per_key
from .session import checkpoint_root
from .warehouse import Warehouse

READING_KEY = ["station_id", "last_updated_tz"]
STAGING_COLUMNS = schemas.columns(schemas.STAGING_STATION_STATUS)


class StarVersions:
    """Versions under ``root``, named by date (``yyyy-MM-dd``)."""

    def __init__(self, spark: SparkSession, root: str):
        checkpoint_root(spark)
        self.spark = spark
        self.tables = Warehouse(spark, root)
        self.tables.declare("manifest", spark.createDataFrame([], "version string, folder string").schema)
        self.tables.create("manifest")

    def versions(self) -> dict[str, str]:
        """The complete versions and their folders, oldest first; there is one per loaded date."""
        return {r.version: r.folder for r in self.tables.read("manifest").orderBy("version").collect()}

    def load(self, catalog: DataFrame, station_feed: DataFrame, weather_feed: DataFrame) -> None:
        """Load every date of the two feeds that is later than the last version.

        The rows of a date must have landed before it is loaded.
        """
        dates = station_feed.select("enqueued_at").union(weather_feed.select("enqueued_at")).select(utc_date_text(F.col("enqueued_at")).alias("date")).distinct()
        last = max(self.versions(), default="")
        for row in dates.where(F.col("date") > last).orderBy("date").collect():
            self.load_date(row.date, catalog, station_feed, weather_feed)

    def load_date(self, date: str, catalog: DataFrame, station_feed: DataFrame, weather_feed: DataFrame) -> None:
        start = dt.datetime.fromisoformat(date).replace(tzinfo=dt.timezone.utc)
        end = F.lit(start + dt.timedelta(days=1))
        before, folder = _Content(self.spark, list(self.versions().values())), self.tables.path(f"{date}-{uuid.uuid4().hex[:12]}")

        def of_date(feed: DataFrame) -> DataFrame:
            return feed.where((F.col("enqueued_at") >= F.lit(start)) & (F.col("enqueued_at") < end))

        def store(name: str, rows: DataFrame) -> DataFrame:
            rows.withColumn("version", F.lit(date)).write.parquet(f"{folder}/{name}")
            return self.spark.read.parquet(f"{folder}/{name}").drop("version")

        store("networks", networks.network_dimension(catalog.where(F.col("fetched_at") < end)))
        readings = stations.deduplicated_readings(of_date(station_feed))
        facts = weather.fact_rows(weather.observations(of_date(weather_feed)))
        if before.folders:
            readings, facts = _unseen(readings, before.readings, READING_KEY), _unseen(facts, before.weather, weather.FACT_KEY)
        readings = store("readings", readings)
        store("weather", facts)
        if before.folders:
            readings = readings.unionByName(_Content(self.spark, before.folders[-1:]).latest.drop("version"))
        store("latest", latest_per_key(readings, ["station_id", "network_id"], ["last_updated_tz", *stations.ARRIVAL], stations.CLEAN_COLUMNS))
        self.tables.append("manifest", self.spark.createDataFrame([(date, folder)], "version string, folder string"))

    def read(self, table: str, version: str | None = None) -> DataFrame:
        """One star table as it was at a version, by default the last one."""
        known = self.versions()
        version = version or max(known)
        content = _Content(self.spark, [folder for date, folder in known.items() if date <= version])
        now = _Content(self.spark, [known[version]])
        dims = now.networks.drop("version")
        facts = star.facts(content.readings, dims)
        return {
            "dim_bike_networks": lambda: dims,
            "dim_time": lambda: star.dim_time(facts),
            "fact_stations_status": lambda: facts,
            "dim_bike_stations": lambda: now.stations.drop("version"),
            "staging_station_status": lambda: now.staging.drop("version"),
            "fact_weather": lambda: content.weather.drop("version"),
        }[table]()

    def history(self) -> DataFrame:
        """Per version and table: ``rows``, and how many of them are new and how many of the version before are gone."""
        known = list(self.versions())
        content = _Content(self.spark, list(self.versions().values()))
        place = F.array_position(F.lit(known), F.col("version")).cast("int")
        to_come = F.sequence(place, F.lit(len(known)))
        there = content.networks.groupBy("network_id").agg(F.collect_set(place).alias("known"))
        dated = content.readings.where("last_updated_tz is not null").join(there, "network_id").select(
            "last_updated_tz", F.array_sort(F.array_intersect("known", to_come)).alias("places"))

        def whole(df: DataFrame) -> DataFrame:
            """The versions in which each row of a table that is stored whole stands."""
            return df.groupBy(*[c for c in df.columns if c != "version"]).agg(F.array_sort(F.collect_set(place)).alias("places"))

        times = dated.groupBy("last_updated_tz", "places").count().groupBy("last_updated_tz").agg(F.array_distinct(F.flatten(F.collect_list("places"))).alias("places"))
        present = {
            "dim_bike_networks": whole(content.networks), "dim_time": times, "fact_stations_status": dated,
            "dim_bike_stations": whole(content.stations), "staging_station_status": whole(content.staging),
            "fact_weather": content.weather.select(to_come.alias("places")),
        }
        sets = [rows.select(F.lit(table).alias("table_name"), "places") for table, rows in present.items()]
        counted = sets[0]
        for other in sets[1:]:
            counted = counted.unionByName(other)
        # Few different sets of versions occur, so the counts are small from here on.
        counted = counted.groupBy("table_name", "places").agg(F.count(F.lit(1)).alias("rows"))
        new = F.filter("places", lambda p: ~F.array_contains("places", p - 1))
        gone = F.filter(F.transform("places", lambda p: p + 1), lambda p: ~F.array_contains("places", p))
        each = [counted.select("table_name", F.explode(places).alias("place"), *[(F.col("rows") if kind == name else F.lit(0)).alias(name) for name in ("rows", "added", "removed")])
                for kind, places in (("rows", F.col("places")), ("added", new), ("removed", gone))]
        every = self.spark.createDataFrame([(table, i + 1, version) for table in schemas.STAR_TABLES for i, version in enumerate(known)], "table_name string, place int, version string")
        totals = each[0].union(each[1]).union(each[2]).groupBy("table_name", "place").agg(*[F.sum(c).alias(c) for c in ("rows", "added", "removed")])
        return every.join(totals, ["table_name", "place"], "left").select("version", "table_name", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("rows", "added", "removed")])


class _Content:
    """What is stored in the folders of some versions; every row names its version."""

    def __init__(self, spark: SparkSession, folders: list[str]):
        self.spark, self.folders = spark, folders

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(*[f"{folder}/{name}" for folder in self.folders])

    @cached_property
    def networks(self) -> DataFrame:
        return self._read("networks")

    @cached_property
    def readings(self) -> DataFrame:
        return self._read("readings")

    @cached_property
    def weather(self) -> DataFrame:
        return self._read("weather")

    @cached_property
    def latest(self) -> DataFrame:
        return self._read("latest")

    @cached_property
    def _current(self) -> DataFrame:
        """Per version and station its latest reading in the networks of that version; one without a time only if it has no other."""
        known = self.latest.join(self.networks.select("version", "network_id"), ["version", "network_id"], "left_semi")
        columns = dict.fromkeys(["version", "last_updated_tz", *star.DIM_STATION_COLUMNS, *[c for c in STAGING_COLUMNS if c != "timestamp_id"]])
        return latest_per_key(known, ["version", "station_id"], ["last_updated_tz", *stations.ARRIVAL], [*columns])

    @cached_property
    def stations(self) -> DataFrame:
        return self._current.select("version", *star.DIM_STATION_COLUMNS)

    @cached_property
    def staging(self) -> DataFrame:
        timed = self._current.where("last_updated_tz is not null").withColumn("timestamp_id", F.col("last_updated_tz"))
        return timed.select("version", *STAGING_COLUMNS)


def _unseen(rows: DataFrame, stored: DataFrame, keys: list[str]) -> DataFrame:
    return rows.join(stored, [rows[k].eqNullSafe(stored[k]) for k in keys], "left_anti")
