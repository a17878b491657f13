"""The landed tables: feeds and logs as they arrive, before any job runs.

* ``network_catalog`` - one row per fetch of the worldwide network catalogue
* ``network_weather`` - caller-supplied link from a network to its weather place and time zone
* ``station_feed`` / ``weather_feed`` - one row per message on the two hubs
* ``poll_log`` - one row per HTTP request of the two fetchers
* ``dock_events`` - one row per bike taken out of a dock or put back
* ``weather_places`` - the places that the weather feed reports, with their time zone

Each is stored as Parquet named ``<table>.parquet`` inside a data folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import schemas

STREAM_SCHEMAS = {
    "station_feed": schemas.FEED_SCHEMA,
    "weather_feed": schemas.FEED_SCHEMA,
    "poll_log": schemas.POLL_LOG_SCHEMA,
    "network_catalog": schemas.CATALOG_TABLE_SCHEMA,
    "dock_events": schemas.DOCK_EVENTS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


# Feeds whose rows are whole JSON documents: parsing dominates their cost.
DOCUMENT_TABLES = ("station_feed", "weather_feed")


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of one landed table.

    Document feeds that arrive in fewer splits than the cluster has cores
    (one small file, say) are spread round-robin first, so JSON parsing
    uses every core; a large feed already has many splits and is read as is.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    if name in DOCUMENT_TABLES:
        df = spread(df)
    return df


def spread(df: DataFrame) -> DataFrame:
    """Repartition ``df`` across all cores when it has fewer partitions than cores.

    The spread rows are checkpointed to the shared checkpoint folder: the
    checkpoint is a barrier Catalyst does not push filters through, and it
    survives the loss of an executor.  Only inputs with fewer splits than
    cores are spread, so what is written is small.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores).checkpoint()
    return df


def read_stream(spark: SparkSession, folder: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a landed feed with its declared schema.

    A feed is ``<name>.parquet`` in ``folder``, one file or a folder of part
    files, and any ``<name>-*.parquet`` beside it, so a data folder holding
    several tables can be streamed one table at a time.  New files are picked
    up by later micro-batches.
    """
    reader = spark.readStream.schema(STREAM_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{folder.rstrip('/')}/{name}{{.parquet,-*.parquet}}")
