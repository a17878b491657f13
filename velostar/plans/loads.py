"""Batch loads of the star schema.

* ``load_networks`` - latest catalogue -> ``dim_bike_networks`` and the CSV
  list of network ids the station poller reads.
* ``load_stations`` - station messages -> ``dim_time``, ``dim_bike_stations``,
  ``fact_stations_status`` (+ staging), with rejects quarantined.
* ``load_weather``  - weather messages -> ``fact_weather``, rejects quarantined.

Each load is idempotent: facts and the time dimension append only keys not
yet stored, dimensions are merged by their "latest reading" rule, so
loading the same messages again, or in several batches in arrival order,
ends with the same tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..operators import feed_health, networks, quality, star, stations, weather
from ..operators.common import latest_per_key
from ..operators.weather_join import with_city_weather
from ..session import work_dir
from ..sources import handoff, jdbc, landed
from ..versions import StarVersions
from ..warehouse import Warehouse
from .inputs import Inputs

REFUSED_KEY = ["station_id", "last_updated_tz"]
DIM_STATION_STORED = schemas.columns(schemas.DIM_BIKE_STATIONS) + stations.ARRIVAL


def new_warehouse(spark: SparkSession, name: str = "star") -> Warehouse:
    return Warehouse(spark, work_dir(spark, name))


def load_networks(spark: SparkSession, catalog: DataFrame, wh: Warehouse) -> DataFrame:
    """Replace ``dim_bike_networks`` from the latest good catalogue and export the ids.

    The id list is written as CSV to ``network_ids_path(wh)``, replacing the
    previous list, for the station poller to read.
    """
    dim = networks.network_dimension(catalog)
    wh.replace("dim_bike_networks", dim)
    stored = wh.read("dim_bike_networks")
    handoff.write_csv(networks.network_ids(stored), network_ids_path(wh), single_file=True)
    return stored


def network_ids_path(wh: Warehouse) -> str:
    return wh.path("handoff/network_ids")


def merge_station_dimension(wh: Warehouse, batch_latest: DataFrame) -> None:
    """Upsert the station dimension with the latest reading per station of a batch.

    A new station is inserted; a stored one is replaced only when the new
    reading has a later update time (null lowest).  Of equal times the earlier
    arrival stays, as in deduplication, so merging the same batch twice, or
    the feed in other batches, gives the same table.
    """
    both = batch_latest.select(*DIM_STATION_STORED)
    if wh.exists("dim_bike_stations"):
        both = wh.read_stored("dim_bike_stations").unionByName(both)
    firsts = latest_per_key(both, ["station_id", "last_updated_tz"], stations.ARRIVAL,
                            DIM_STATION_STORED, latest=False)
    merged = latest_per_key(firsts, ["station_id"], ["last_updated_tz"], DIM_STATION_STORED)
    wh.replace("dim_bike_stations", merged)


def without_refused(wh: Warehouse, deduped: DataFrame) -> DataFrame:
    """Readings of a batch less those whose key an earlier batch refused for its unknown network.

    Within one batch deduplication keeps the first reading of a key and only
    then looks at its network; this gives the same rows across batches.
    """
    if not wh.exists("refused_readings"):
        return deduped
    old = wh.read("refused_readings")
    same = [deduped[c].eqNullSafe(old[c]) for c in REFUSED_KEY]
    return deduped.join(old, same, "left_anti")


def remember_refused(wh: Warehouse, deduped: DataFrame, dim_networks: DataFrame) -> None:
    """Store the keys of a batch's readings from unknown networks, once the batch is loaded."""
    refused = deduped.join(dim_networks.select("network_id"), "network_id", "left_anti")
    wh.append_new("refused_readings", refused.select(*REFUSED_KEY), REFUSED_KEY)


def load_station_batch(feed: DataFrame, dim_networks: DataFrame, wh: Warehouse) -> None:
    """Load one batch of station messages.

    Bodies are parsed once: the flattened readings and the unusable messages
    are checkpointed and every later step (quarantine, cleaning,
    deduplication, rejects, dimensions, facts) reads them.  Order of writes: quarantine, ``dim_time``,
    ``dim_bike_stations``, then facts, so a fact never lands without its
    time row.
    """
    feed = landed.spread(feed)
    parsed = stations.readings_and_rejects(feed).checkpoint()
    flat, bad = parsed.where("reason is null"), parsed.where("reason is not null")
    wh.append_new("station_message_rejects", bad.select("seq", "enqueued_at", "reason", "body_text").dropDuplicates(["seq"]), ["seq"])
    deduped = without_refused(wh, stations.dedup(stations.clean(flat))).checkpoint()
    dims = dim_networks
    wh.append_new("station_reading_rejects",
                  stations.reading_rejects(flat, deduped, dims).dropDuplicates(["seq", "pos"]),
                  ["seq", "pos"])
    new_facts = star.facts(deduped, dims)
    wh.append_new("dim_time", star.dim_time(new_facts), ["timestamp_id"])
    merge_station_dimension(wh, star.dim_stations_with_order(deduped, dims))
    wh.append_new("fact_stations_status", new_facts, ["station_id", "timestamp_id"])
    merge_staging(wh, new_facts)
    remember_refused(wh, deduped, dims)


def merge_staging(wh: Warehouse, batch_facts: DataFrame) -> None:
    """Fold a batch's facts into ``staging_station_status`` (latest fact per station).

    Only the stored staging rows (one per station) and the batch are read,
    never the whole fact history.  On equal times the stored row wins, as
    the fact table keeps the first arrival of a key; so replaying a batch,
    even with changed counts, leaves staging equal to the facts.
    """
    cols = schemas.columns(schemas.STAGING_STATION_STATUS)
    both = batch_facts.select(*cols).withColumn("_stored", F.lit(0))
    if wh.exists("staging_station_status"):
        both = wh.read("staging_station_status").withColumn("_stored", F.lit(1)).unionByName(both)
    merged = latest_per_key(both, ["station_id"], ["timestamp_id", "_stored"], cols)
    wh.replace("staging_station_status", merged)


def load_stations(spark: SparkSession, data_dir: str, wh: Warehouse | None = None) -> Warehouse:
    wh = wh or new_warehouse(spark)
    if not wh.exists("dim_bike_networks"):
        load_networks(spark, landed.read(spark, data_dir, "network_catalog"), wh)
    load_station_batch(landed.read(spark, data_dir, "station_feed"),
                       wh.read("dim_bike_networks"), wh)
    return wh


def load_weather_batch(feed: DataFrame, wh: Warehouse) -> None:
    """Load one batch of weather messages."""
    feed = landed.spread(feed)
    wh.append_new("weather_message_rejects", weather.message_rejects(feed), ["seq"])
    deduped = weather.dedup(weather.flatten(feed, distinct_messages=False,
                                            with_condition=True)).checkpoint()
    wh.append_new("weather_rejects", weather.null_key_rejects(deduped),
                  ["seq", *schemas.KEYS["fact_weather"]])
    wh.append_new("fact_weather", weather.fact_rows(deduped), schemas.KEYS["fact_weather"])


def load_weather(spark: SparkSession, data_dir: str, wh: Warehouse | None = None) -> Warehouse:
    wh = wh or new_warehouse(spark)
    load_weather_batch(landed.read(spark, data_dir, "weather_feed"), wh)
    return wh


# --- jobs -------------------------------------------------------------------------


def network_catalog_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the network dimension from the latest good catalogue; returns it."""
    wh = new_warehouse(spark)
    return load_networks(spark, landed.read(spark, data_dir, "network_catalog"), wh)


def station_feed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the station star tables from the whole feed; returns the stored facts."""
    return load_stations(spark, data_dir).read("fact_stations_status")


def weather_feed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``fact_weather`` from the whole weather feed; returns the stored facts."""
    return load_weather(spark, data_dir).read("fact_weather")


def _store(spark: SparkSession, name: str, rows: DataFrame, keys: list[str]) -> DataFrame:
    """Write ``rows`` to their table in a new warehouse; returns what is stored."""
    wh = new_warehouse(spark)
    wh.append_new(name, rows, keys)
    return wh.read(name)


def station_message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the station messages that hold no network snapshot; returns the stored rows."""
    rows = stations.message_rejects(Inputs(spark, data_dir).station_feed)
    return _store(spark, "station_message_rejects", rows, ["seq"])


def station_reading_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the readings that cannot enter the star tables; returns the stored rows."""
    i = Inputs(spark, data_dir)
    rows = stations.reading_rejects(i.station_flat, i.station_dedup, i.dim_networks)
    return _store(spark, "station_reading_rejects", rows, ["seq", "pos"])


def weather_message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the weather messages that hold no observation; returns the stored rows."""
    rows = weather.message_rejects(Inputs(spark, data_dir).weather_feed)
    return _store(spark, "weather_message_rejects", rows, ["seq"])


def poll_response_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each attempt as publishable or rejected, and store the rejected ones in their table."""
    marked = feed_health.poll_response_filter(Inputs(spark, data_dir).poll_log)
    _store(spark, "poll_rejects", marked.where(~F.col("published")), ["attempt_id"])
    return marked


def dim_bike_stations_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the station dimension as a whole; returns the stored table."""
    i = Inputs(spark, data_dir)
    wh = new_warehouse(spark)
    wh.replace("dim_bike_stations", star.dim_stations_with_order(i.station_dedup, i.dim_networks))
    return wh.read("dim_bike_stations")


def staging_station_status_build(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_stations(spark, data_dir).read("staging_station_status")


def network_ids_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the served network ids as CSV and read the file back."""
    wh = new_warehouse(spark)
    load_networks(spark, landed.read(spark, data_dir, "network_catalog"), wh)
    return handoff.read_csv(spark, network_ids_path(wh), handoff.NETWORK_IDS_SCHEMA)


def coordinate_list_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored stations' coordinates as the weather poll list and read it back."""
    inputs = Inputs(spark, data_dir)
    coords = inputs.dim_stations.select("station_id", "latitude", "longitude").distinct()
    path = work_dir(spark, "coordinates") + "/coordinates_csv"
    handoff.write_csv(coords, path, single_file=True)
    return handoff.read_csv(spark, path, handoff.COORDINATES_SCHEMA)


def check_fk_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the station tables, then list stored facts whose time has no ``dim_time`` row."""
    wh = load_stations(spark, data_dir)
    return quality.check_fk_time(wh.read("fact_stations_status"), wh.read("dim_time"))


def star_schema_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the star tables that are missing beside the network dimension; returns all their columns."""
    wh = new_warehouse(spark)
    load_networks(spark, landed.read(spark, data_dir, "network_catalog"), wh)
    wh.create_star()
    return describe_star(wh)


def describe_star(wh: Warehouse) -> DataFrame:
    """``table_name, column_name, data_type, table_rows`` for each column of the stored star tables."""
    tables = []
    for name in schemas.STAR_TABLES:
        stored = wh.read(name)
        described = F.array(*[F.struct(F.lit(f.name).alias("column_name"),
                                       F.lit(f.dataType.simpleString().upper()).alias("data_type")) for f in stored.schema])
        tables.append(stored.agg(F.count(F.lit(1)).alias("table_rows")).select(
            F.lit(name).alias("table_name"), F.explode(described).alias("c"), "table_rows")
            .select("table_name", "c.*", "table_rows"))
    return reduce(DataFrame.unionByName, tables)


def star_bi_extract(spark: SparkSession, data_dir: str, wh: Warehouse | None = None) -> DataFrame:
    """Join the stored star tables into one flat table for BI tools; returns it as stored.

    Without a loaded warehouse the feeds are loaded first.
    """
    wh = wh or load_weather(spark, data_dir, load_stations(spark, data_dir))
    i = Inputs(spark, data_dir, wh)
    facts = i.station_facts.select("station_id", "network_id", "timestamp_id", "free_bikes", "empty_slots", "ebikes", "slots")
    flat = (with_city_weather(facts, i.weather_facts, i.network_weather)
            .join(i.dim_networks.select("network_id", "network_name", "country", "city"), "network_id", "left")
            .join(i.dim_stations.select("station_id", "station_name", "latitude", "longitude"), "station_id", "left")
            .join(i.dim_time.select("timestamp_id", "date", "hour_"), "timestamp_id", "left"))
    extract = flat.select(*facts.columns, "network_name", "country", "city", "station_name", "latitude", "longitude",
                          "date", "hour_", "temp_c", "humidity", "weather_condition")
    wh.declare("star_bi_extract", extract.schema)
    wh.replace("star_bi_extract", extract)
    return wh.read("star_bi_extract")


def station_dim_merge(spark: SparkSession, data_dir: str, cutoff=None) -> DataFrame:
    """Build the station dimension from messages before ``cutoff``, then merge the rest in.

    ``cutoff`` defaults to the middle of the feed's arrival span.  The merged
    table equals a rebuild over all messages.
    """
    feed = landed.read(spark, data_dir, "station_feed")
    if cutoff is None:
        span = feed.agg(F.min("enqueued_at").alias("lo"), F.max("enqueued_at").alias("hi"))
        mid = span.select(F.timestamp_micros(
            ((F.unix_micros("lo") + F.unix_micros("hi")) / 2).cast("long"))).scalar()
    else:
        mid = F.lit(cutoff).cast("timestamp")
    wh = new_warehouse(spark)
    dims = load_networks(spark, landed.read(spark, data_dir, "network_catalog"), wh)
    for part in (feed.where(F.col("enqueued_at") < mid), feed.where(F.col("enqueued_at") >= mid)):
        deduped = without_refused(wh, stations.deduplicated_readings(part)).checkpoint()
        merge_station_dimension(wh, star.dim_stations_with_order(deduped, dims))
        remember_refused(wh, deduped, dims)
    return wh.read("dim_bike_stations")


def export_star_tables(spark: SparkSession, data_dir: str, target) -> DataFrame:
    """Export ``dim_bike_networks`` (truncate and write) and facts (append new keys) over JDBC.

    Returns the refused rows (text over 255 characters) of both tables;
    the fact table can then be read back with ``jdbc.read``.
    """
    inputs = Inputs(spark, data_dir)
    refused_dims = jdbc.replace_by_truncate(inputs.dim_networks, target, "dim_bike_networks")
    refused_facts = jdbc.append_new_keys(inputs.station_facts, target, "fact_stations_status",
                                         schemas.KEYS["fact_stations_status"])
    return refused_dims.select(F.lit("dim_bike_networks").alias("table_name"),
                               F.col("network_id").alias("key_value")).unionByName(
        refused_facts.select(F.lit("fact_stations_status").alias("table_name"),
                             F.col("station_id").alias("key_value")))


def local_database(spark: SparkSession) -> jdbc.JdbcTarget:
    """A new in-process Derby database."""
    name = work_dir(spark, "derby").rstrip("/").rsplit("/", 1)[-1].replace("-", "_")
    return jdbc.JdbcTarget(url=f"jdbc:derby:memory:{name};create=true",
                           properties={"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"})


def star_tables_jdbc_export(spark: SparkSession, data_dir: str, target=None) -> DataFrame:
    """Export the star tables over JDBC, store the refused rows' keys and read the fact table back.

    Without a target, an in-process Derby database is used, which only
    this Spark application can see (local mode).
    """
    target = target or local_database(spark)
    _store(spark, "export_rejects", export_star_tables(spark, data_dir, target), ["table_name", "key_value"])
    back = jdbc.read(spark, target, "fact_stations_status")
    return back.select(*[F.col(f.name.upper() if f.name.upper() in back.columns else f.name)
                         .cast(f.dataType).alias(f.name) for f in schemas.FACT_STATIONS_STATUS.fields])


def export_star_schema(wh: Warehouse, target: jdbc.JdbcTarget) -> DataFrame:
    """Export all star tables, dimensions first; returns ``table_name, key_value`` of the refused rows.

    Rows with too long a text are refused, and so are all rows of a refused network.
    Facts are appended by key, the other tables replaced, so exporting again changes nothing.
    """
    networks_ = wh.read("dim_bike_networks")
    lost = networks_.where(jdbc.too_long(networks_)).select("network_id")
    refused = []
    for name in ("dim_bike_networks", "dim_time", "dim_bike_stations", "staging_station_status",
                 "fact_stations_status", "fact_weather"):
        rows, keys = wh.read(name), schemas.KEYS[name]
        out = []
        if "network_id" in rows.columns and name != "dim_bike_networks":
            out.append(rows.join(lost, "network_id", "left_semi").select(*keys))
            rows = rows.join(lost, "network_id", "left_anti").select(*rows.columns)
        if name.startswith("fact_"):
            out.append(jdbc.append_new_keys(rows, target, name, keys).select(*keys))
        else:
            out.append(jdbc.replace_by_truncate(rows, target, name).select(*keys))
        refused += [o.select(F.lit(name).alias("table_name"), F.to_json(F.struct(*keys)).alias("key_value")) for o in out]
    return reduce(DataFrame.unionByName, refused)


def profile_database(spark: SparkSession, target: jdbc.JdbcTarget, refused: DataFrame) -> DataFrame:
    """Rows, nulls and distinct values of every exported column as the database holds them."""
    profiles = []
    for name, schema in schemas.STAR_TABLES.items():
        back = jdbc.read(spark, target, name)
        counts = [F.struct(F.lit(f.name).alias("column_name"), F.count(F.lit(1)).alias("rows"),
                           F.count_if(F.col(f.name).isNull()).alias("nulls"),
                           F.count_distinct(F.col(f.name)).alias("distinct_values")) for f in schema]
        profiles.append(back.agg(F.array(*counts).alias("c")).select(F.lit(name).alias("table_name"), F.inline("c")))
    per_table = refused.groupBy("table_name").agg(F.count(F.lit(1)).alias("refused_rows"))
    return reduce(DataFrame.unionByName, profiles).join(per_table, "table_name", "left").fillna(0, ["refused_rows"])


def star_schema_jdbc_export(spark: SparkSession, data_dir: str, target: jdbc.JdbcTarget | None = None,
                            wh: Warehouse | None = None) -> DataFrame:
    """Export all six star tables over JDBC and profile what the database then holds.

    Without a target, an in-process Derby database is used, which only
    this Spark application can see (local mode).
    """
    target = target or local_database(spark)
    wh = wh or load_weather(spark, data_dir, load_stations(spark, data_dir))
    wh.replace("export_rejects", export_star_schema(wh, target))
    return profile_database(spark, target, wh.read("export_rejects"))


def star_version_history(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load all feeds date by date into versions of the star tables, and tell what each version changed.

    Dates that ``root`` already holds are not loaded again; by default a new history is started.
    """
    history = StarVersions(spark, root or work_dir(spark, "versions"))
    history.load(*[landed.read(spark, data_dir, name) for name in ("network_catalog", "station_feed", "weather_feed")])
    return history.history()
