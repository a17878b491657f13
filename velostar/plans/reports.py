"""Jobs that read a data folder of landed tables and return one report each.

They compose the operators over the shared intermediates of ``Inputs``;
none of them writes tables.  Parameters with defaults (``k``, ``as_of``,
URL bases) can be passed by keyword.  Reports over the star tables read those of
``warehouse`` if one is given, instead of parsing the feeds again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import (alternatives, analytics, capacity, demand, feed_health, forecast, networks, nearest, quality, star,
                         stations, usage, weather, weather_join, weather_nearest)
from ..session import checkpoint_root
from ..warehouse import Warehouse
from .inputs import Inputs

# Placeholder API bases for rebuilding request URLs; callers pass their own.
DEFAULT_STATION_BASE = "https://bikes.example.net/v2/networks"
DEFAULT_WEATHER_BASE = "https://weather.example.net/v1/current.json?aqi=no"


def _i(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> Inputs:
    return Inputs(spark, data_dir, warehouse)


# --- catalogue --------------------------------------------------------------------

def network_catalog_flatten(spark, data_dir) -> DataFrame:
    return networks.flatten_catalog(_i(spark, data_dir).catalog)


def network_catalog_changes(spark, data_dir) -> DataFrame:
    return networks.catalog_changes(_i(spark, data_dir).catalog)


def network_history(spark, data_dir) -> DataFrame:
    return networks.network_history(_i(spark, data_dir).catalog)


# --- stations ------------------------------------------------------------------------


def station_readings_flatten(spark, data_dir) -> DataFrame:
    return _i(spark, data_dir).station_flat


def station_readings_clean(spark, data_dir) -> DataFrame:
    return _i(spark, data_dir).station_clean


def station_dedup(spark, data_dir) -> DataFrame:
    return _i(spark, data_dir).station_dedup


def dim_time_build(spark, data_dir, warehouse: Warehouse | None = None) -> DataFrame:
    return _i(spark, data_dir, warehouse).dim_time


def station_facts(spark, data_dir, warehouse: Warehouse | None = None) -> DataFrame:
    """The rows ``station_feed_load`` writes, computed without writing."""
    return _i(spark, data_dir, warehouse).station_facts


# --- weather -------------------------------------------------------------------------


def weather_flatten(spark, data_dir) -> DataFrame:
    return _i(spark, data_dir).weather_flat


def weather_dedup(spark, data_dir) -> DataFrame:
    return weather.dedup(_i(spark, data_dir).weather_flat)


def weather_times_utc(spark, data_dir, warehouse: Warehouse | None = None) -> DataFrame:
    i = _i(spark, data_dir, warehouse)
    return weather.to_utc(i.weather_facts, i.network_weather)


# --- analytics --------------------------------------------------------------------------

def station_summary(spark, data_dir) -> DataFrame:
    return analytics.station_summary(_i(spark, data_dir).station_dedup)


def top_name_prefix(spark, data_dir, k: int = 5, warehouse: Warehouse | None = None) -> DataFrame:
    return analytics.top_name_prefix(_i(spark, data_dir, warehouse).dim_stations, k)


def availability_by_network(spark, data_dir, warehouse: Warehouse | None = None) -> DataFrame:
    i = _i(spark, data_dir, warehouse)
    return analytics.availability_by_network(i.station_facts, i.dim_networks)


def availability_trend(spark, data_dir, warehouse: Warehouse | None = None) -> DataFrame:
    return analytics.availability_trend(_i(spark, data_dir, warehouse).station_facts)


def availability_rollup(spark, data_dir, warehouse: Warehouse | None = None) -> DataFrame:
    i = _i(spark, data_dir, warehouse)
    return analytics.availability_rollup(i.station_facts, i.dim_networks)


def availability_heatmap(spark, data_dir, warehouse: Warehouse | None = None) -> DataFrame:
    i = _i(spark, data_dir, warehouse)
    return analytics.availability_heatmap(i.station_facts, i.network_weather)


def ebike_share_by_network(spark, data_dir, warehouse: Warehouse | None = None) -> DataFrame:
    i = _i(spark, data_dir, warehouse)
    return analytics.ebike_share_by_network(i.station_facts, i.dim_stations)


def network_rebalancing_snapshot(spark, data_dir, warehouse: Warehouse | None = None) -> DataFrame:
    return analytics.network_rebalancing_snapshot(_i(spark, data_dir, warehouse).station_facts)


def network_daily_report(spark, data_dir, warehouse: Warehouse | None = None) -> DataFrame:
    i = _i(spark, data_dir, warehouse)
    return analytics.network_daily_report(i.station_facts, i.dim_networks)


def rounded_coordinates(spark, data_dir, warehouse: Warehouse | None = None) -> DataFrame:
    return analytics.rounded_coordinates(_i(spark, data_dir, warehouse).dim_stations)


def station_freshness(spark, data_dir, as_of=None) -> DataFrame:
    """Freshness at ``as_of`` (default: the latest arrival on the station hub)."""
    i = _i(spark, data_dir)
    moment = F.lit(as_of).cast("timestamp") if as_of is not None else \
        i.station_feed.select(F.max("enqueued_at")).scalar()
    return analytics.station_freshness(i.station_dedup, moment)


def stuck_stations(spark, data_dir) -> DataFrame:
    return analytics.stuck_stations(_i(spark, data_dir).station_clean)


def fill_defaults(spark, data_dir) -> DataFrame:
    return analytics.fill_defaults(_i(spark, data_dir).station_dedup)


def distinct_stations_approx(spark, data_dir) -> DataFrame:
    return analytics.distinct_stations_approx(_i(spark, data_dir).station_clean)


def free_bikes_quantiles_approx(spark, data_dir, warehouse: Warehouse | None = None) -> DataFrame:
    return analytics.free_bikes_quantiles_approx(_i(spark, data_dir, warehouse).station_facts)


def station_nearest_weather_point(spark, data_dir, warehouse: Warehouse | None = None) -> DataFrame:
    i = _i(spark, data_dir, warehouse)
    return nearest.station_nearest_weather_point(i.dim_stations, i.weather_facts)


def station_alternatives(spark, data_dir, warehouse: Warehouse | None = None) -> DataFrame:
    """For every station that is now empty or full, the nearest one of its network that can serve instead."""
    i = _i(spark, data_dir, warehouse)
    checkpoint_root(spark)
    if not warehouse:
        deduped = i.station_dedup.checkpoint()
        return alternatives.station_alternatives(alternatives.current_status(
            star.facts(deduped, i.dim_networks), star.dim_stations(deduped, i.dim_networks)))
    return alternatives.station_alternatives(alternatives.current_status(i.station_facts, i.dim_stations))


def network_capacity_history(spark, data_dir) -> DataFrame:
    return capacity.network_capacity_history(_i(spark, data_dir).table("station_dim_history"))


def station_demand_groups(spark, data_dir, k: int = 5, warehouse: Warehouse | None = None) -> DataFrame:
    i = _i(spark, data_dir, warehouse)
    checkpoint_root(spark)
    return demand.station_demand_groups(i.station_facts, i.network_weather, k)


# --- station series ----------------------------------------------------------------------

def station_turnover_daily(spark, data_dir, warehouse: Warehouse | None = None) -> DataFrame:
    return usage.station_turnover_daily(_i(spark, data_dir, warehouse).station_facts)


def top_busiest_stations(spark, data_dir, k: int = 10, warehouse: Warehouse | None = None) -> DataFrame:
    return usage.top_busiest_stations(usage.station_turnover_daily(_i(spark, data_dir, warehouse).station_facts), k)


def station_change_detection(spark, data_dir, warehouse: Warehouse | None = None) -> DataFrame:
    return usage.station_change_detection(_i(spark, data_dir, warehouse).station_facts)


def weather_change_detection(spark, data_dir, warehouse: Warehouse | None = None) -> DataFrame:
    return usage.weather_change_detection(_i(spark, data_dir, warehouse).weather_facts)


def station_empty_full_time(spark, data_dir, warehouse: Warehouse | None = None) -> DataFrame:
    return usage.station_empty_full_time(_i(spark, data_dir, warehouse).station_facts)


def station_outage_sessions(spark, data_dir, warehouse: Warehouse | None = None) -> DataFrame:
    checkpoint_root(spark)
    return usage.station_outage_sessions(_i(spark, data_dir, warehouse).station_facts)


# --- weather beside readings -----------------------------------------------------------------

def station_weather_asof(spark, data_dir, warehouse: Warehouse | None = None) -> DataFrame:
    i = _i(spark, data_dir, warehouse)
    return weather_join.station_weather_asof(i.station_facts, i.weather_facts, i.network_weather)


def station_weather_nearest_asof(spark, data_dir, max_km: float = 25.0) -> DataFrame:
    """Every station fact with the weather of the nearest point reported in the three hours before it."""
    i = _i(spark, data_dir)
    checkpoint_root(spark)
    deduped = i.station_dedup.where(F.col("last_updated_tz").isNotNull())
    readings = star.known_networks(deduped, i.dim_networks).select(
        "station_id", F.col("last_updated_tz").alias("timestamp_id"), "network_id", "free_bikes", "latitude", "longitude")
    return weather_nearest.with_nearest_weather(readings.checkpoint(), weather.point_observations(i.weather_feed), max_km)


def weather_correlation(spark, data_dir, warehouse: Warehouse | None = None) -> DataFrame:
    return weather_join.weather_correlation(station_weather_asof(spark, data_dir, warehouse))


def availability_weather_hourly(spark, data_dir, warehouse: Warehouse | None = None) -> DataFrame:
    return weather_join.availability_weather_hourly(station_weather_asof(spark, data_dir, warehouse))


def free_bikes_forecast(spark, data_dir, horizon_hours: int = 3, holdout_hours: int = 48, warehouse: Warehouse | None = None) -> DataFrame:
    return forecast.free_bikes_forecast(station_weather_asof(spark, data_dir, warehouse), horizon_hours, holdout_hours)


def weather_coverage_by_network(spark, data_dir, warehouse: Warehouse | None = None) -> DataFrame:
    return weather_join.weather_coverage_by_network(station_weather_asof(spark, data_dir, warehouse))


def rain_effect(spark, data_dir, warehouse: Warehouse | None = None) -> DataFrame:
    return weather_join.rain_effect(station_weather_asof(spark, data_dir, warehouse))


# --- quality ----------------------------------------------------------------------------------

def check_string_length(spark, data_dir, warehouse: Warehouse | None = None) -> DataFrame:
    i = _i(spark, data_dir, warehouse)
    return quality.check_string_length({
        "dim_bike_networks": (i.dim_networks, "network_id"),
        "dim_bike_stations": (i.dim_stations, "station_id"),
    })


def check_fk_network(spark, data_dir, warehouse: Warehouse | None = None) -> DataFrame:
    i = _i(spark, data_dir, warehouse)
    return quality.check_fk_network(i.station_dedup, i.dim_networks)


def check_primary_key(spark, data_dir) -> DataFrame:
    return quality.check_primary_key(_i(spark, data_dir).station_clean)


def weather_range_check(spark, data_dir, warehouse: Warehouse | None = None) -> DataFrame:
    return quality.weather_range_check(_i(spark, data_dir, warehouse).weather_facts)


def station_count_consistency_check(spark, data_dir) -> DataFrame:
    return quality.station_count_consistency_check(_i(spark, data_dir).station_dedup)


def completeness_profile_stations(spark, data_dir) -> DataFrame:
    return quality.completeness_profile(_i(spark, data_dir).station_flat)


def completeness_profile_weather(spark, data_dir) -> DataFrame:
    return quality.completeness_profile(_i(spark, data_dir).weather_flat)


def station_id_conflicts(spark, data_dir) -> DataFrame:
    return quality.station_id_conflicts(_i(spark, data_dir).station_clean)


def station_load_reconciliation(spark, data_dir) -> DataFrame:
    """Account for every landed reading; the feed is parsed once."""
    i = _i(spark, data_dir)
    checkpoint_root(spark)
    flat = i.station_flat.checkpoint()
    return quality.load_reconciliation(flat, stations.dedup(stations.clean(flat)), i.dim_networks)


# --- feed health --------------------------------------------------------------------------------

def feed_duplicate_audit(spark, data_dir) -> DataFrame:
    i = _i(spark, data_dir)
    return feed_health.feed_duplicate_audit(i.station_feed, i.weather_feed)


def feed_lateness_profile(spark, data_dir) -> DataFrame:
    i = _i(spark, data_dir)
    return feed_health.feed_lateness_profile(i.station_feed, i.weather_feed)


def poll_health_daily(spark, data_dir) -> DataFrame:
    return feed_health.poll_health_daily(_i(spark, data_dir).poll_log)


def poll_latency_quantiles_approx(spark, data_dir) -> DataFrame:
    return feed_health.poll_latency_quantiles_approx(_i(spark, data_dir).poll_log)


def poll_request_urls(spark, data_dir, station_base: str = DEFAULT_STATION_BASE,
                      weather_base: str = DEFAULT_WEATHER_BASE) -> DataFrame:
    return feed_health.poll_request_urls(_i(spark, data_dir).poll_log, station_base, weather_base)


def poll_gaps(spark, data_dir) -> DataFrame:
    return feed_health.poll_gaps(_i(spark, data_dir).poll_log)
