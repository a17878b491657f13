"""Station snapshots: from hub messages to clean, deduplicated readings.

Each station message is one poll of one network with its full current
state.  The chain is::

    messages -> snapshots (parsed) -> readings (one per station)
             -> clean readings -> deduplicated readings

Copies of one message (same ``seq``) and publisher retries (same body,
new ``seq``) both collapse in deduplication, which keeps the first arrival
of every (station, update time).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..functions.flags import flag
from ..functions.payload import body_text, json_text, parsed_once, reject_reason
from ..functions.times import epoch_seconds_to_timestamp
from .common import latest_per_key

READING_COLUMNS = [
    "seq", "enqueued_at", "pos", "network_id", "city", "country", "station_id", "station_name",
    "latitude", "longitude", "free_bikes", "empty_slots", "uid", "number", "is_renting",
    "is_returning", "last_updated", "address", "slots", "normal_bikes", "ebikes", "has_ebikes",
]

CLEAN_COLUMNS = [c for c in READING_COLUMNS if c != "last_updated"] + ["last_updated_tz"]

# A reading's arrival order: hub time, then hub sequence, then position in the message.
ARRIVAL = ["enqueued_at", "seq", "pos"]

# Counts and flags that make up a station's observable state.
STATE_COLUMNS = ["free_bikes", "empty_slots", "ebikes", "normal_bikes", "slots",
                 "is_renting", "is_returning"]


def parse_messages(feed: DataFrame) -> DataFrame:
    """Decode and parse every message: ``seq, enqueued_at, snap, text``."""
    return parsed_once(feed, ["seq", "enqueued_at"], body_text(F.col("body")),
                       schemas.SNAPSHOT_SCHEMA, "snap", "text")


def _usable() -> F.Column:
    return F.col("snap.network").isNotNull()


def _reject() -> list[F.Column]:
    return [reject_reason(F.col("text"), _usable(), "no_network").alias("reason"),
            F.when(~_usable(), F.col("text")).alias("body_text")]


def message_rejects(feed: DataFrame) -> DataFrame:
    """Messages whose body yields no network snapshot, one row per ``seq`` with a reason."""
    bad = parse_messages(feed).where(~_usable()).select("seq", "enqueued_at", *_reject())
    return bad.dropDuplicates(["seq"])


def _network_fields() -> list[F.Column]:
    return [json_text(F.col("snap.network.id")).alias("network_id"),
            json_text(F.col("snap.network.location.city")).alias("city"),
            json_text(F.col("snap.network.location.country")).alias("country"),
            F.col("snap.network.stations").alias("stations")]


def readings(feed: DataFrame, distinct_messages: bool = True) -> DataFrame:
    """One row per station of every usable snapshot (``station_readings_flatten``).

    ``distinct_messages`` drops replayed copies of a message (same ``seq``);
    deduplication by station and update time makes that step unnecessary,
    so the load pipeline skips it and saves a shuffle.
    """
    snaps = parse_messages(feed).where(_usable()).select("seq", "enqueued_at", *_network_fields())
    out = _per_station(snaps.select("*", F.posexplode("stations").alias("pos", "s")))
    return out.dropDuplicates(["seq", "pos"]) if distinct_messages else out


def readings_and_rejects(feed: DataFrame) -> DataFrame:
    """The rows of ``readings`` and of ``message_rejects`` from one parse of every body.

    Rejected messages have a ``reason`` and a ``body_text``, readings have neither.  Copies of a message stay.
    """
    messages = parse_messages(feed).select("seq", "enqueued_at", *_network_fields(), *_reject())
    rows = messages.select("*", F.posexplode_outer("stations").alias("pos", "s"))
    return _per_station(rows.where(F.col("pos").isNotNull() | F.col("reason").isNotNull()), "reason", "body_text")


def _per_station(exploded: DataFrame, *more: str) -> DataFrame:
    return exploded.select(
        "seq", "enqueued_at", F.col("pos").cast("int").alias("pos"),
        "network_id", "city", "country",
        json_text(F.col("s.id")).alias("station_id"),
        json_text(F.col("s.name")).alias("station_name"),
        F.col("s.latitude").alias("latitude"),
        F.col("s.longitude").alias("longitude"),
        F.col("s.free_bikes").alias("free_bikes"),
        F.col("s.empty_slots").alias("empty_slots"),
        json_text(F.col("s.extra.uid")).alias("uid"),
        F.col("s.extra.number").alias("number"),
        flag(F.col("s.extra.renting")).alias("is_renting"),
        flag(F.col("s.extra.returning")).alias("is_returning"),
        F.col("s.extra.last_updated").alias("last_updated"),
        json_text(F.col("s.extra.address")).alias("address"),
        F.col("s.extra.slots").alias("slots"),
        F.col("s.extra.normal_bikes").alias("normal_bikes"),
        F.col("s.extra.ebikes").alias("ebikes"),
        flag(F.col("s.extra.has_ebikes")).alias("has_ebikes"),
        *more)


def valid_position() -> F.Column:
    lat, lon = F.col("latitude"), F.col("longitude")
    return (lat.isNotNull() & lon.isNotNull() & ~F.isnan(lat) & ~F.isnan(lon)
            & lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0))


def clean(readings_df: DataFrame) -> DataFrame:
    """Keep readings with an id and a valid position; trim names; time as an instant."""
    kept = readings_df.where(F.col("station_id").isNotNull() & valid_position())
    return kept.select(
        *[F.trim("station_name").alias(c) if c == "station_name" else F.col(c)
          for c in READING_COLUMNS if c != "last_updated"],
        epoch_seconds_to_timestamp(F.col("last_updated")).alias("last_updated_tz"))


def dedup(clean_df: DataFrame) -> DataFrame:
    """One reading per (station_id, last_updated_tz): the first to arrive.

    Null times count as equal.  The earliest row is taken whole; values of
    later readings with the same key are not merged in.
    """
    return latest_per_key(clean_df, ["station_id", "last_updated_tz"], ARRIVAL,
                          CLEAN_COLUMNS, latest=False)


def deduplicated_readings(feed: DataFrame) -> DataFrame:
    """Feed -> deduplicated clean readings, skipping the redundant message dedup."""
    return dedup(clean(readings(feed, distinct_messages=False)))


def latest_reading_per_station(readings_df: DataFrame, keep: list[str]) -> DataFrame:
    """Per station its most recent reading: greatest update time (null lowest), then arrival."""
    return latest_per_key(readings_df, ["station_id"], ["last_updated_tz", *ARRIVAL], keep)


def reading_rejects(flat: DataFrame, deduped: DataFrame, dim_networks: DataFrame) -> DataFrame:
    """Readings that cannot enter the star tables, with the first rule each breaks.

    Readings dropped by cleaning are listed with ``null_station_id`` or
    ``bad_coordinates``; readings kept by deduplication with ``null_time``
    or ``unknown_network``.  Readings dropped only as duplicates are not listed.
    """
    dropped = flat.where(F.col("station_id").isNull() | ~valid_position()).select(
        "seq", "pos", "network_id", "station_id",
        F.when(F.col("station_id").isNull(), F.lit("null_station_id"))
        .otherwise(F.lit("bad_coordinates")).alias("reason"))
    known = dim_networks.select("network_id", F.lit(True).alias("_known"))
    kept = (deduped.join(known, "network_id", "left")
            .where(F.col("last_updated_tz").isNull() | F.col("_known").isNull())
            .select("seq", "pos", "network_id", "station_id",
                    F.when(F.col("last_updated_tz").isNull(), F.lit("null_time"))
                    .otherwise(F.lit("unknown_network")).alias("reason")))
    return dropped.unionByName(kept)
