"""Incremental upserts into stored tables keyed by one or more columns.

A store keeps its rows in hash buckets of its bucket columns.  A merge reads
only the buckets its changes touch, resolves old and new rows per key and
writes those buckets anew below `<store>/data/<run>`; files already there are
never changed.  Its last step adds one small file to `<store>/commits` that
says which folder holds each bucket and up to which arrival number records
are merged.  Rows and progress so become visible together: a merge stopped
before that step leaves the store as it was, and the next one starts from the
same point.  Readers keep a consistent version while a merge runs.

One merge at a time may write to a store.  Folders that the newest commit no
longer names are old versions, free to be deleted once nobody reads them.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from geoweave.session import checkpointed

BUCKET = "bucket"
MIN_BUCKETS = 16
ROWS_PER_BUCKET = 1_000_000
COMMIT = ("version bigint, up_to bigint, buckets int, row_schema string, "
          "parts array<struct<bucket: int, run: string, rows: bigint>>")


def bucket_of(cols: list[str], buckets: int) -> F.Column:
    return F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(buckets)).cast("int")


def current_version(spark: SparkSession, path: str) -> Row | None:
    """The newest commit of the store, or None before the first merge."""
    try:
        commits = spark.read.schema(COMMIT).parquet(f"{path}/commits")
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return commits.orderBy(F.col("version").desc()).first()


def merged_up_to(spark: SparkSession, path: str) -> int | None:
    """The largest arrival number merged so far, or None for an empty store."""
    version = current_version(spark, path)
    return None if version is None else version.up_to


def commit(spark: SparkSession, path: str, version: Row) -> None:
    """Make `version` the store's current one: a single file, moved into place when complete."""
    spark.createDataFrame([version], COMMIT).coalesce(1).write.mode("append").parquet(f"{path}/commits")


def _rows(spark: SparkSession, path: str, version: Row, parts: list[Row]) -> DataFrame:
    schema = T.StructType.fromJson(json.loads(version.row_schema))
    folders = [f"{path}/data/{p.run}/{BUCKET}={p.bucket}" for p in parts]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def stored(spark: SparkSession, path: str) -> DataFrame:
    """The store's current rows."""
    version = current_version(spark, path)
    if version is None:
        raise ValueError(f"no store at {path}")
    return _rows(spark, path, version, version.parts)


def upsert(
    spark: SparkSession,
    path: str,
    changes: DataFrame,
    keys: list[str],
    resolve: Callable[[DataFrame], DataFrame],
    up_to: int,
    bucket_by: list[str] | None = None,
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> None:
    """Merge `changes`, which cover the arrivals up to `up_to`, into the store at `path`.

    `resolve` gets the union of the stored rows and the changes for the
    touched keys (same columns) and returns the rows to keep for them.
    Untouched keys, and untouched buckets, stay as they are.  The number of
    buckets, and so of writing tasks, follows from the number of rows: a store
    that has outgrown its buckets four times over is dealt into more of them.
    """
    by = bucket_by or keys
    staged = checkpointed(changes)
    before = current_version(spark, path)
    held = [] if before is None else before.parts
    total = staged.count() + sum(p.rows for p in held)
    if before is None or total > 4 * before.buckets * rows_per_bucket:
        buckets, touched = max(MIN_BUCKETS, math.ceil(total / rows_per_bucket)), None
    else:
        buckets = before.buckets
        touched = {r.b for r in staged.select(bucket_of(by, buckets).alias("b")).distinct().collect()}
    replaced = [p for p in held if touched is None or p.bucket in touched]
    if before is None:
        merged = resolve(staged)
    else:
        old = _rows(spark, path, before, replaced)
        changed_keys = staged.select(*keys).distinct()
        contenders = old.join(changed_keys, keys, "left_semi").unionByName(staged)
        merged = old.join(changed_keys, keys, "left_anti").unionByName(resolve(contenders)).select(*old.columns)
    run = uuid.uuid4().hex
    spread = merged.withColumn(BUCKET, bucket_of(by, buckets)).repartition(
        buckets if touched is None else max(1, len(touched)), BUCKET)
    spread.write.partitionBy(BUCKET).parquet(f"{path}/data/{run}")
    written = spark.read.schema(spread.schema).parquet(f"{path}/data/{run}").groupBy(BUCKET).count().collect()
    parts = [p for p in held if p not in replaced] + [Row(bucket=r[BUCKET], run=run, rows=r["count"]) for r in written]
    commit(spark, path, Row(version=1 if before is None else before.version + 1, up_to=int(up_to), buckets=buckets,
                            row_schema=merged.schema.json(), parts=parts))


# ---------------------------------------------------------------- resolvers

def add_counts(keys: list[str]) -> Callable[[DataFrame], DataFrame]:
    """Resolver for (cnt, sum_c, last_seq) partial sums: add counts and sums, keep the largest seq."""
    def resolve(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*keys).agg(
            F.sum("cnt").alias("cnt"), F.sum("sum_c").alias("sum_c"), F.max("last_seq").alias("last_seq"))
    return resolve


def newest(keys: list[str], order: str = "seq", count_col: str | None = None) -> Callable[[DataFrame], DataFrame]:
    """Resolver that keeps the row with the largest `order` per key (and adds up `count_col`)."""
    def resolve(rows: DataFrame) -> DataFrame:
        others = [c for c in rows.columns if c not in keys and c != count_col]
        aggs = [F.max_by(F.struct(*others), F.col(order)).alias("_n")]
        if count_col:
            aggs.append(F.sum(count_col).alias(count_col))
        out = rows.groupBy(*keys).agg(*aggs)
        return out.select(*keys, "_n.*", *([count_col] if count_col else []))
    return resolve
