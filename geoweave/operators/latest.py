"""Upsert views: the last record to arrive per key.

`max_by(struct, seq)` is an ordinary aggregate, so Spark combines it on the
map side before the shuffle: a hot key costs one row per map partition, not a
task holding all of its records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, keys: list[str], order: str = "seq", columns: list[str] | None = None,
                  count_as: str | None = None) -> DataFrame:
    """One row per `keys`: the values of `columns` from the row with the largest `order`.

    `order` must be unique within a key.  With `count_as`, also the number of
    rows of the key.
    """
    cols = columns if columns is not None else [c for c in df.columns if c not in keys]
    if order not in cols:
        cols = [order, *cols]
    aggs = [F.max_by(F.struct(*cols), F.col(order)).alias("_latest")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(*keys).agg(*aggs)
    extra = [count_as] if count_as else []
    return out.select(*keys, "_latest.*", *extra)
