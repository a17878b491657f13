"""Publishing fetched payloads as hub messages.

Every successful fetch becomes one message whose body is the payload's
JSON text encoded once as UTF-8.  With Kafka on the classpath the messages
go to a topic (``publish_kafka``); otherwise they are appended to a Parquet
folder with the landed feed's layout (``seq, enqueued_at, body``), which
the feed readers and streams consume unchanged.  The sequence number is
derived from the fetch's attempt id, and messages already in the folder
are skipped, so publishing the same fetches twice sends each once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas


def messages(fetches: DataFrame) -> DataFrame:
    """``seq, enqueued_at, body`` for fetches with status 200 and a body.

    ``fetches`` carries ``attempt_id``, ``status`` and ``body`` (JSON text).
    """
    ok = fetches.where((F.col("status") == 200) & F.col("body").isNotNull())
    return ok.select(F.col("attempt_id").cast("long").alias("seq"),
                     F.current_timestamp().alias("enqueued_at"),
                     F.encode(F.col("body"), "UTF-8").alias("body"))


def publish_folder(spark: SparkSession, fetches: DataFrame, folder: str) -> DataFrame:
    """Append new messages to a Parquet hub folder; returns the messages appended."""
    new = messages(fetches)
    try:
        stored = spark.read.schema(schemas.FEED_SCHEMA).parquet(folder).select("seq")
        new = new.join(stored, "seq", "left_anti")
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
    new = new.checkpoint()
    new.write.mode("append").parquet(folder)
    return new


def publish_kafka(fetches: DataFrame, bootstrap_servers: str, topic: str,
                  options: dict[str, str] | None = None) -> None:
    """Publish to a Kafka topic (needs the Spark Kafka connector), keyed by sequence number."""
    out = messages(fetches).select(F.col("seq").cast("string").alias("key"), F.col("body").alias("value"))
    (out.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
     .option("topic", topic).options(**(options or {})).save())


def read_kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                      options: dict[str, str] | None = None) -> DataFrame:
    """A hub topic as a stream with the landed feed's layout (needs the Spark Kafka connector).

    The message offset serves as ``seq`` and the broker timestamp as
    ``enqueued_at``; reading starts at the earliest retained offset so a
    first run does not miss messages published before it started.
    """
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
           .option("subscribe", topic).option("startingOffsets", "earliest")
           .options(**(options or {})).load())
    return raw.select(F.col("offset").alias("seq"), F.col("timestamp").alias("enqueued_at"),
                      F.col("value").alias("body"))
