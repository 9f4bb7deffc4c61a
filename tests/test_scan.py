"""Split running aggregates equal plain windows, whatever the bucket sizes."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from geoweave.operators.scan import BUCKET_COL, plan_key_buckets, running, split_heavy_keys, with_key_buckets

OUTPUTS = {"s": ("sum", "v"), "c": ("count", "v"), "m": ("max", "v"), "l": ("last", "v")}


def _rows(seed, n=400):
    rng = random.Random(seed)
    # One hot key holds most rows; values include nulls; seq has gaps.
    return [(i * 3 + rng.randint(0, 2), "hot" if rng.random() < 0.7 else rng.choice("abc"),
             rng.choice(["d1", "d2", "d3"]), None if rng.random() < 0.2 else rng.randint(-5, 5)) for i in range(n)]


@pytest.mark.parametrize("rows_per_bucket", [5, 40, 1000])
@pytest.mark.parametrize("exclusive", [False, True])
def test_split_equals_plain(spark, rows_per_bucket, exclusive):
    df = spark.createDataFrame(_rows(rows_per_bucket), "seq bigint, k string, d string, v int")
    plain = running(df, ["k"], ["seq"], OUTPUTS, exclusive=exclusive)
    split = running(split_heavy_keys(df, ["k"], "seq", rows_per_bucket), ["k"], ["seq"], OUTPUTS, exclusive=exclusive)
    key = ["seq", "k", "v", "s", "c", "m", "l"]
    assert sorted(plain.select(*key).collect()) == sorted(split.select(*key).collect())


def test_only_heavy_keys_are_split(spark):
    df = spark.createDataFrame(_rows(1), "seq bigint, k string, d string, v int")
    heavy = plan_key_buckets(df, ["k"], "seq", rows_per_bucket=50)
    assert [r.k for r in heavy.collect()] == ["hot"]
    buckets = with_key_buckets(df, ["k"], "seq", heavy).groupBy("k").agg(F.countDistinct(BUCKET_COL).alias("n"))
    got = {r.k: r.n for r in buckets.collect()}
    assert got["hot"] > 1 and all(n == 1 for k, n in got.items() if k != "hot")
    assert plan_key_buckets(df, ["k"], "seq", rows_per_bucket=10_000) is None


@pytest.mark.parametrize("rows_per_bucket", [3, 25])
def test_scan_by_part_of_a_split_key_equals_plain(spark, rows_per_bucket):
    df = spark.createDataFrame(_rows(rows_per_bucket, 500), "seq bigint, k string, d string, v int")
    outputs = {n: OUTPUTS[n] for n in ("s", "c", "l")}
    plain = running(df, ["k", "d"], ["seq"], outputs)
    staged = split_heavy_keys(df, ["k"], "seq", rows_per_bucket)
    split = running(staged, ["k", "d"], ["seq"], outputs)
    key = ["seq", "k", "d", "v", "s", "c", "l"]
    assert sorted(plain.select(*key).collect()) == sorted(split.select(*key).collect())


def test_descending_buckets_for_reverse_scans(spark):
    df = spark.createDataFrame(_rows(9), "seq bigint, k string, d string, v int").withColumn("neg", -F.col("seq"))
    heavy = plan_key_buckets(df, ["k"], "seq", rows_per_bucket=20)
    plain = running(df, ["k"], ["neg"], {"nxt": ("last", F.col("seq"))}, exclusive=True)
    split = running(with_key_buckets(df, ["k"], "seq", heavy, descending=True), ["k"], ["neg"],
                    {"nxt": ("last", F.col("seq"))}, exclusive=True)
    assert sorted(plain.select("seq", "nxt").collect()) == sorted(split.select("seq", "nxt").collect())
