"""The star tables on Parquet, with replay-safe writes.

Tables live under one root folder, one sub-folder each.  Facts and the
time dimension are partitioned by date, so the duplicate check of a load
reads only the dates the new rows touch.  Two write modes are used:

* ``append_new`` - append rows whose key is not yet stored (facts, time
  dimension, quarantine tables); loading the same input twice adds nothing.
* ``replace``    - rewrite a table whole (network and station dimensions,
  staging).  The new content goes to a folder of its own, and readers take
  the newest folder whose write was completed.  So a job that stops half-way
  leaves the table as it was, and the new content may be computed from the old.

Parquet has neither keys nor MERGE; these two modes give the same end
state as the target database's primary keys for a single writer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from . import schemas
from .functions.times import utc_clock

# Partition column added to date-partitioned tables, and how it is derived.
PARTITIONS = {
    "fact_stations_status": ("reading_date", "timestamp_id"),
    "dim_time": ("reading_date", "timestamp_id"),
    "fact_weather": ("local_date", "localtime_tz"),
}


# Columns stored beside a table's declared ones but not shown by ``read``.
# The station dimension keeps the arrival of the reading that set each row,
# so a later batch can be merged by the same "latest reading" rule.
HIDDEN = {
    "dim_bike_stations": [T.StructField("enqueued_at", T.TimestampType()),
                          T.StructField("seq", T.LongType()),
                          T.StructField("pos", T.IntegerType())],
}

QUARANTINE = {
    "station_message_rejects": T.StructType([
        T.StructField("seq", T.LongType()), T.StructField("enqueued_at", T.TimestampType()),
        T.StructField("reason", T.StringType()), T.StructField("body_text", T.StringType())]),
    "station_reading_rejects": T.StructType([
        T.StructField("seq", T.LongType()), T.StructField("pos", T.IntegerType()),
        T.StructField("network_id", T.StringType()), T.StructField("station_id", T.StringType()),
        T.StructField("reason", T.StringType())]),
    "weather_message_rejects": T.StructType([
        T.StructField("seq", T.LongType()), T.StructField("enqueued_at", T.TimestampType()),
        T.StructField("reason", T.StringType()), T.StructField("body_text", T.StringType())]),
    "weather_rejects": T.StructType([
        T.StructField("seq", T.LongType()), T.StructField("enqueued_at", T.TimestampType()),
        *[T.StructField(f.name, f.dataType) for f in schemas.FACT_WEATHER.fields
          if f.name in schemas.KEYS["fact_weather"]],
        T.StructField("reason", T.StringType())]),
    # Keys whose first reading came from an unknown network; later readings of them are repeats.
    "refused_readings": T.StructType([
        T.StructField("station_id", T.StringType()), T.StructField("last_updated_tz", T.TimestampType())]),
    "poll_rejects": T.StructType([
        T.StructField("attempt_id", T.LongType()), T.StructField("feed", T.StringType()),
        T.StructField("request_key", T.StringType()), T.StructField("reason", T.StringType())]),
    "export_rejects": T.StructType([
        T.StructField("table_name", T.StringType()), T.StructField("key_value", T.StringType())]),
}


class Warehouse:
    """A folder of Parquet tables with declared schemas."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schemas: dict[str, T.StructType] = {**schemas.STAR_TABLES, **QUARANTINE}
        self.partitions = dict(PARTITIONS)
        self._versions: dict[str, list[str]] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def declare(self, name: str, schema: T.StructType, partition: tuple[str, str] | None = None) -> None:
        """Declare an extra table, such as a quarantine table; ``partition`` names a date column and its source."""
        self.schemas[name] = schema
        if partition:
            self.partitions[name] = partition

    def _stored_columns(self, name: str) -> list[T.StructField]:
        return list(self.schemas[name].fields) + HIDDEN.get(name, [])

    def _storage_schema(self, name: str) -> T.StructType:
        schema = T.StructType(self._stored_columns(name))
        if name in self.partitions:
            schema = T.StructType(schema.fields + [T.StructField(self.partitions[name][0], T.DateType())])
        return schema

    def _hadoop(self, path: str):
        """The file system that holds ``path``, and the path in its terms."""
        target = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return target.getFileSystem(self.spark._jsc.hadoopConfiguration()), target

    def _finished(self, path: str) -> bool:
        files, marker = self._hadoop(f"{path}/_SUCCESS")
        return files.exists(marker)

    def _version_names(self, name: str) -> list[str]:
        files, root = self._hadoop(self.path(name))
        names = [s.getPath().getName() for s in files.listStatus(root)] if files.exists(root) else []
        return sorted(n for n in names if n.startswith("version-"))

    def location(self, name: str) -> str | None:
        """The folder that holds the table's current content; None when it was never written."""
        folders = [f"{self.path(name)}/{v}" for v in reversed(self._version_names(name))]
        return next((f for f in [*folders, self.path(name)] if self._finished(f)), None)

    def exists(self, name: str) -> bool:
        return self.location(name) is not None

    def create(self, name: str) -> None:
        """Create the table empty if it does not exist (``CREATE TABLE IF NOT EXISTS``)."""
        if not self.exists(name):
            empty = self.spark.createDataFrame([], self._storage_schema(name))
            self._write(name, empty, self.path(name))

    def create_star(self) -> None:
        """Create those of the star tables that are missing; the others keep their rows."""
        for name in schemas.STAR_TABLES:
            self.create(name)

    def read(self, name: str) -> DataFrame:
        """The table's declared columns (partition and hidden columns left out)."""
        return self._read_stored(name).select(*schemas.columns(self.schemas[name]))

    def read_stored(self, name: str) -> DataFrame:
        """The table with its hidden columns."""
        return self._read_stored(name).select(*[f.name for f in self._stored_columns(name)])

    def _read_stored(self, name: str) -> DataFrame:
        return self.spark.read.schema(self._storage_schema(name)).parquet(self.location(name))

    def read_partitions(self, name: str, chosen) -> DataFrame:
        """The declared columns of those dates for which ``chosen(date column)`` holds; others are not read."""
        stored = self._read_stored(name)
        return stored.where(chosen(stored[self.partitions[name][0]])).select(*schemas.columns(self.schemas[name]))

    def _with_partition(self, name: str, df: DataFrame) -> DataFrame:
        cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in self._stored_columns(name)]
        if name in self.partitions:
            part, source = self.partitions[name]
            local = isinstance(self.schemas[name][source].dataType, T.TimestampNTZType)
            clock = F.col(source) if local else utc_clock(F.col(source))
            return df.select(*cols, F.to_date(clock).alias(part))
        return df.select(*cols)

    def _write(self, name: str, df: DataFrame, folder: str) -> None:
        writer = df.write.mode("append")
        if name in self.partitions:
            writer = writer.partitionBy(self.partitions[name][0])
        writer.parquet(folder)

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to an existing table; the caller has made sure that they are new."""
        self._write(name, self._with_partition(name, df), self.location(name))

    def append_new(self, name: str, df: DataFrame, keys: list[str]) -> None:
        """Append the rows whose key is not stored yet.

        Duplicate keys within ``df`` must already be resolved by the caller.
        For partitioned tables only the partitions present in ``df`` are
        scanned for existing keys.  The stored files are listed when the
        write is planned and new files become visible only at job commit,
        so a retried task sees the same stored keys.
        """
        new = self._with_partition(name, df)
        folder = self.location(name)
        if folder is None:
            self._write(name, new, self.path(name))
            return
        stored = self._read_stored(name)
        if name in self.partitions:
            part = self.partitions[name][0]
            touched = new.select(part).distinct()
            stored = stored.join(touched, part, "left_semi")
            join_keys = [part, *keys]
        else:
            join_keys = list(keys)
        existing = stored.select(*join_keys)
        fresh = new.join(existing, [new[k].eqNullSafe(existing[k]) for k in join_keys], "left_anti")
        self._write(name, fresh, folder)

    def replace(self, name: str, df: DataFrame) -> None:
        """Make ``df``, which may read the table itself, the table's whole content.

        The content before stays for jobs that still read it; older folders go
        if this object wrote them.
        """
        last = self._version_names(name)[-1:]
        number = int(last[0].removeprefix("version-")) + 1 if last else 1
        folder = f"{self.path(name)}/version-{number:09d}"
        self._write(name, self._with_partition(name, df), folder)
        written = self._versions.setdefault(name, [])
        written.append(folder)
        while len(written) > 2:
            files, old = self._hadoop(written.pop(0))
            files.delete(old, True)

    def upsert(self, name: str, df: DataFrame, keys: list[str]) -> None:
        """Insert or replace rows by key: stored rows whose key is in ``df`` are replaced."""
        self.create(name)
        stored = self.read_stored(name)
        new = self._with_partition(name, df).select(*stored.columns)
        kept = stored.join(new.select(*keys), [stored[k].eqNullSafe(new[k]) for k in keys], "left_anti")
        self.replace(name, kept.unionByName(new))
