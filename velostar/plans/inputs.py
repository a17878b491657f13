"""The shared intermediate DataFrames of one data folder.

Built lazily: nothing runs until a job acts on a DataFrame, and Catalyst
prunes the columns each job does not use.  Given a ``Warehouse`` that the
loads have filled, the star tables are read from it instead of being
derived from the hub messages again, which is how reports should run at
scale: parse the feeds once in the loads, then aggregate the stored facts.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ..operators import networks, star, stations, weather
from ..sources import landed
from ..warehouse import Warehouse


class Inputs:
    def __init__(self, spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.warehouse = warehouse

    def table(self, name: str) -> DataFrame:
        return landed.read(self.spark, self.data_dir, name)

    @cached_property
    def catalog(self) -> DataFrame:
        return self.table("network_catalog")

    @cached_property
    def station_feed(self) -> DataFrame:
        return self.table("station_feed")

    @cached_property
    def weather_feed(self) -> DataFrame:
        return self.table("weather_feed")

    @cached_property
    def poll_log(self) -> DataFrame:
        return self.table("poll_log")

    @cached_property
    def network_weather(self) -> DataFrame:
        return self.table("network_weather")

    @cached_property
    def dim_networks(self) -> DataFrame:
        if self.warehouse:
            return self.warehouse.read("dim_bike_networks")
        return networks.network_dimension(self.catalog)

    @cached_property
    def station_flat(self) -> DataFrame:
        return stations.readings(self.station_feed)

    @cached_property
    def station_clean(self) -> DataFrame:
        return stations.clean(self.station_flat)

    @cached_property
    def station_dedup(self) -> DataFrame:
        return stations.deduplicated_readings(self.station_feed)

    @cached_property
    def station_facts(self) -> DataFrame:
        if self.warehouse:
            return self.warehouse.read("fact_stations_status")
        return star.facts(self.station_dedup, self.dim_networks)

    @cached_property
    def dim_stations(self) -> DataFrame:
        if self.warehouse:
            return self.warehouse.read("dim_bike_stations")
        return star.dim_stations(self.station_dedup, self.dim_networks)

    @cached_property
    def dim_time(self) -> DataFrame:
        if self.warehouse:
            return self.warehouse.read("dim_time")
        return star.dim_time(self.station_facts)

    @cached_property
    def weather_flat(self) -> DataFrame:
        return weather.flatten(self.weather_feed)

    @cached_property
    def weather_facts(self) -> DataFrame:
        if self.warehouse:
            return self.warehouse.read("fact_weather")
        return weather.fact_rows(weather.observations(self.weather_feed))
