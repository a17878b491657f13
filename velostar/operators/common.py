"""Join and ordering helpers used across the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def latest_per_key(df: DataFrame, keys: list[str], order: list[Column | str],
                   keep: list[str], latest: bool = True) -> DataFrame:
    """One row per ``keys``: the row with the greatest (or least) ``order`` tuple.

    Implemented as an aggregate of ``max(struct(order..., row))`` so the map
    side pre-aggregates before the shuffle; a hot key costs one partial
    aggregate per task instead of moving all of its rows.  Nulls in the
    ordering compare lowest, as in Spark's struct ordering.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    order_struct = F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(order_cols)],
                            F.struct(*[F.col(c) for c in keep]).alias("_row"))
    agg = F.max(order_struct) if latest else F.min(order_struct)
    out = df.groupBy(*keys).agg(agg.alias("_pick"))
    return out.select(*[F.col(f"_pick._row.{c}").alias(c) for c in keep])
