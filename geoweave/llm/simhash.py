"""Near-duplicate documents by 64-bit SimHash fingerprints and vantage-point trees.

Documents link when their fingerprints differ in few bits.  Equal fingerprints
are one point, however many documents share it.  Points are first dealt to
shards by runs of bits: with `radius + 1` runs, two close fingerprints agree
on one run at least, so they meet in a shard.  A shard then splits its points
by Hamming distance to a vantage point.  Distances obey the triangle
inequality, so only points near the border have to look on the other side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoweave.llm.clusters import merge_links
from geoweave.llm.words import words
from geoweave.operators.graph import connected_components
from geoweave.session import shared_root
from geoweave.sources.tables import read_table

LEAF_PAIRS = 1 << 20
SHARD_POINTS = 100_000
SEED = 42


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """The SimHash of a text's lower-cased shingles of `shingle` words, as a signed 64-bit number.

    A bit is 1 if more than half of the shingles' hashes have it.  A shorter
    text is one shingle; a text without words (or null) has fingerprint 0.
    """
    found = [w.lower() for w in words(text)]
    if not found:
        return 0
    joined = map(b" ".join, zip(*(found[k:] for k in range(shingle)))) if len(found) >= shingle else [b" ".join(found)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in joined), np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at:at + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def with_fingerprint(docs: DataFrame, shingle: int = 4, text: str = "text", name: str = "simhash") -> DataFrame:
    """`docs` with each text's fingerprint as a long."""
    @F.pandas_udf("long")
    def hashed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(x, shingle) for x in texts], dtype="int64")

    return docs.withColumn(name, hashed(F.col(text)))


def close_points(points: np.ndarray, a: np.ndarray, b: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs (from `a`, from `b`) of points at most `radius` bits apart, in portions.

    Large sets split at the median distance to a vantage point; each half of
    `a` meets the points of `b` on its side and those within `radius` of the
    border.  Sets that no distance splits are compared in slices.
    """
    if len(a) * len(b) <= LEAF_PAIRS:
        i, j = np.nonzero(np.bitwise_count(points[a][:, None] ^ points[b][None, :]) <= radius)
        yield a[i], b[j]
        return
    far_a, far_b = (np.bitwise_count(points[x] ^ points[a[0]]).astype(np.int64) for x in (a, b))
    border = int(np.median(far_a))
    inner = far_a <= border
    if inner.all():
        step = max(1, LEAF_PAIRS // len(b))
        for at in range(0, len(a), step):
            for to in range(0, len(b), LEAF_PAIRS):
                yield from close_points(points, a[at:at + step], b[to:to + LEAF_PAIRS], radius)
        return
    yield from close_points(points, a[inner], b[far_b <= border + radius], radius)
    yield from close_points(points, a[~inner], b[far_b > border - radius], radius)


def shard_links(shard: pd.DataFrame, radius: int) -> pd.DataFrame:
    """Links that connect a shard's close points: each point with the smallest-placed one of its component."""
    shard = shard.sort_values(["run", "bits", "point"])
    points = shard["point"].to_numpy().view(np.uint64)
    changes = np.flatnonzero((np.diff(shard["run"]) != 0) | (np.diff(shard["bits"]) != 0)) + 1
    starts, ends = np.concatenate([[0], changes]), np.append(changes, len(points))
    root = np.arange(len(points))
    key = np.repeat(np.arange(len(starts)), ends - starts)
    small = ends - starts <= 64
    for lag in range(1, int(min((ends - starts)[small].max(initial=1), 64))):
        i = np.flatnonzero((key[lag:] == key[:-lag]) & small[key[lag:]]
                           & (np.bitwise_count(points[lag:] ^ points[:-lag]) <= radius))
        merge_links(root, i, i + lag)
    for start, end in zip(starts[~small], ends[~small]):
        own = np.arange(start, end)
        for a, b in close_points(points, own, own, radius):
            merge_links(root, a, b)
    linked = np.flatnonzero(root != np.arange(len(root)))
    signed = points.view(np.int64)
    return pd.DataFrame({"src": signed[root[linked]], "dst": signed[linked]})


def near_fingerprints(points: DataFrame, radius: int = 4) -> DataFrame:
    """Components of distinct fingerprints (column `point`, long): point and root, for points with a close one."""
    width = -(-64 // (radius + 1))
    runs = F.array(*[F.struct(F.lit(k).alias("run"), F.shiftrightunsigned("point", k * width).bitwiseAND(
        F.lit((1 << min(width, 64 - k * width)) - 1)).alias("bits")) for k in range(radius + 1)])
    dealt = points.select("point", F.explode(runs).alias("r")).select("point", "r.*")
    shards = 1 + points.count() * (radius + 1) // SHARD_POINTS
    links = dealt.groupBy(F.pmod(F.xxhash64("run", "bits"), F.lit(shards)).alias("shard")).applyInPandas(
        lambda shard: shard_links(shard, radius), "src long, dst long")
    return connected_components(links)


def near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each row's key, simhash, and component_id: the smallest key among all documents linked to it.

    Rows with a null key take part; a group without any key has a null component_id.
    """
    shared_root(docs.sparkSession)
    prints = with_fingerprint(docs.select(key, text), shingle, text).drop(text).checkpoint()
    points = prints.groupBy("simhash").agg(F.min(key).alias("lowest"))
    roots = near_fingerprints(points.select(F.col("simhash").alias("point")), radius)
    named = points.join(roots.withColumnRenamed("node", "simhash"), "simhash", "left").withColumn(
        "root", F.coalesce("root", "simhash"))
    groups = named.groupBy("root").agg(F.min("lowest").alias("component_id"))
    return prints.join(named.select("simhash", "root").join(groups, "root").drop("root"), "simhash").select(
        key, "simhash", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4, key: str = "doc_id",
                         text: str = "text") -> DataFrame:
    """`docs` with one row of each group of linked documents: the one with the smallest key.

    Of rows that repeat that key one stays, and so does one of a group without keys.
    The columns of `docs` may have any names.
    """
    found = near_duplicates(docs, shingle, radius, key, text)
    keepers = found.where(F.col(key).eqNullSafe(F.col("component_id"))).groupBy(key, "component_id").agg(
        F.min("simhash").alias("_simhash"))
    keepers = keepers.select(F.col(key).alias("_key"), "_simhash")
    rows = with_fingerprint(docs.select(F.struct(*docs.columns).alias("row")), shingle, f"row.`{text}`", "_own")
    kept = rows.join(keepers, F.col("row")[key].eqNullSafe(keepers["_key"]) & (rows["_own"] == keepers["_simhash"]))
    return kept.dropDuplicates(["_key", "_own"]).select(*[F.col("row")[c].alias(c) for c in docs.columns])


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and the smallest id among the documents linked to it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return near_duplicates(docs).select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")
