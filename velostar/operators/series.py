"""Ordered series per key (station, city, request key) without hot partitions.

A window partitioned by the series key alone puts a whole series into one
task; one busy station or network can then dominate a stage.  These
helpers partition by (key, time bucket) instead - by default one UTC day.
What a bucket must know of those before it is a small summary, one row per key and
bucket.  It is put into the bucket as a guest row ahead of its own rows, so the window
sees it, no join is needed, and the rows are shuffled once:

* ``previous_row`` / ``next_row`` - the neighbouring row of the series (lag / lead)
* ``fill_forward`` / ``fill_backward`` - the last (next) non-null value of a
  column at or before (after) each row, across any number of buckets

They give the same results as an un-bucketed window over the whole series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

DAY_SECONDS = 86_400


def _bucket(order_first: Column, bucket_seconds: int) -> Column:
    ts = order_first
    return F.floor(F.unix_seconds(ts.cast("timestamp")) / F.lit(bucket_seconds))


def _cols(order: list) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def _buckets(keys: list[str], reverse: bool) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(F.col("_bucket").desc() if reverse else F.col("_bucket"))


def _with_guests(df: DataFrame, keys: list[str], edge: Column, carried: Column) -> DataFrame:
    """``df`` and, for each bucket that has something to learn from those before it, a row with only ``_carry``."""
    edges = df.groupBy(*keys, "_bucket").agg(edge.alias("_edge"))
    guests = edges.select(*keys, "_bucket", carried.alias("_carry"))
    return df.unionByName(guests.where(F.col("_carry").isNotNull()), allowMissingColumns=True)


def _in_bucket(keys: list[str], order_cols: list[Column], reverse: bool) -> WindowSpec:
    """The rows of a bucket in order, its guest first."""
    sort = [c.desc() for c in order_cols] if reverse else [c.asc() for c in order_cols]
    return Window.partitionBy(*keys, "_bucket").orderBy(F.col("_carry").isNull(), *sort)


def previous_row(df: DataFrame, keys: list[str], order: list, cols: list[str],
                 out: str = "prev", bucket_seconds: int = DAY_SECONDS,
                 reverse: bool = False) -> DataFrame:
    """Add ``out``: a struct of ``cols`` from the previous row of the series (null for the first).

    With ``reverse`` the next row is taken instead.  ``order`` must order
    rows within a key totally; its first column is a timestamp.
    """
    order_cols = _cols(order)
    row = F.struct(*[F.col(c) for c in cols])
    edge = F.min_by(row, F.struct(*order_cols)) if reverse else F.max_by(row, F.struct(*order_cols))
    df = df.withColumn("_bucket", _bucket(order_cols[0], bucket_seconds))
    met = _with_guests(df, keys, edge, F.lag("_edge").over(_buckets(keys, reverse)))
    before = F.lag(F.coalesce(F.col("_carry"), row)).over(_in_bucket(keys, order_cols, reverse))
    return met.withColumn(out, before).where(F.col("_carry").isNull()).drop("_carry", "_bucket")


def next_row(df: DataFrame, keys: list[str], order: list, cols: list[str],
             out: str = "next", bucket_seconds: int = DAY_SECONDS) -> DataFrame:
    return previous_row(df, keys, order, cols, out, bucket_seconds, reverse=True)


def fill_forward(df: DataFrame, keys: list[str], order: list, value: str, out: str,
                 bucket_seconds: int = DAY_SECONDS, reverse: bool = False) -> DataFrame:
    """Add ``out``: the last non-null ``value`` at or before each row of the series.

    With ``reverse`` the first non-null value at or after each row is taken.
    """
    order_cols = _cols(order)
    present = F.when(F.col(value).isNotNull(), F.struct(*order_cols))
    edge = F.min_by(F.col(value), present) if reverse else F.max_by(F.col(value), present)
    df = df.withColumn("_bucket", _bucket(order_cols[0], bucket_seconds))
    before = _buckets(keys, reverse).rowsBetween(Window.unboundedPreceding, -1)
    met = _with_guests(df, keys, edge, F.last("_edge", ignorenulls=True).over(before))
    so_far = _in_bucket(keys, order_cols, reverse).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = F.last(F.coalesce("_carry", value), ignorenulls=True).over(so_far)
    return met.withColumn(out, filled).where(F.col("_carry").isNull()).drop("_carry", "_bucket")


def fill_backward(df: DataFrame, keys: list[str], order: list, value: str, out: str,
                  bucket_seconds: int = DAY_SECONDS) -> DataFrame:
    return fill_forward(df, keys, order, value, out, bucket_seconds, reverse=True)


def changed(prev: Column, current: Column) -> Column:
    """True for the first row of a series or when the state differs (nulls equal)."""
    return prev.isNull() | ~prev.eqNullSafe(current)
