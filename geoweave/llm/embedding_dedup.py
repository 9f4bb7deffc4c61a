"""Near-duplicate vectors by sorted projection passes.

Each pass projects the vectors on its own random directions, writes the signs
down as one long key and sorts by it.  Near copies share most signs, so they
tend to stand close together; each vector is compared with a bounded number of
neighbours.  What one pass misses, another finds; the more vectors there are,
the more passes it takes.  The components of all passes' verified pairs are the
groups.  Each group's links are then counted
exactly, block by block, so large groups lose none.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import acos, ceil, log, log2, pi

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoweave.llm.clusters import merge_links
from geoweave.operators.graph import connected_components
from geoweave.session import shared_root
from geoweave.sources.tables import read_table

MEMBERS_PER_BLOCK = 1000
LEAST_PASSES = 12
MISSED = 0.001


def usable(vector: str) -> F.Column:
    """Whether a vector has only finite components, at least one of them not zero."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit_rows(vectors: pd.Series) -> np.ndarray:
    """Vectors of one size as rows of length 1, in double precision."""
    x = np.stack(vectors.to_numpy()).astype(np.float64)
    x /= np.abs(x).max(1, keepdims=True)  # squares of very large or small components stay in range
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def passes_needed(points: int, threshold: float, window: int) -> int:
    """Passes after which a link at the threshold is missed with a chance of about MISSED, among so many points.

    Two vectors stand within the window if they share the signs that split the
    points into groups of its size; each sign differs with a chance of angle / pi.
    """
    same = 1 - acos(threshold) / pi
    met = min(same ** log2(max(2, points / window)), 1 - MISSED)
    return max(LEAST_PASSES, ceil(log(MISSED) / log(1 - met)))


def sort_keys(points: DataFrame, passes: int, bits: int) -> DataFrame:
    """Each point once per pass, with the signs of its projections as a binary key."""
    @F.pandas_udf("array<binary>")
    def signs(vectors: pd.Series) -> pd.Series:
        out = pd.Series([None] * len(vectors), dtype=object)
        for size, own in vectors.groupby(vectors.str.len()):
            directions = np.random.default_rng(size).normal(size=(size, passes * bits))
            keys = np.packbits(unit_rows(own) @ directions > 0, axis=1).reshape(len(own), passes, bits // 8)
            for i, rows in zip(own.index, keys):
                out[i] = [row.tobytes() for row in rows]
        return out

    return points.select("*", F.posexplode(signs("vector")).alias("pass", "signs"))


def neighbour_links(keyed: DataFrame, window: int, threshold: float) -> DataFrame:
    """Links that connect the vectors found close to each other within `window` places of a pass's order."""
    def linked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None
        for batch in batches:
            rows = batch if last is None else pd.concat([last, batch], ignore_index=True)
            last = rows.tail(window)
            for _, own in rows.groupby(["pass", "label", rows["vector"].str.len()], sort=False):
                x, ids, root = unit_rows(own["vector"]), own["id"].to_numpy(), np.arange(len(own))
                for lag in range(1, min(window, len(own) - 1) + 1):
                    i = np.flatnonzero(np.einsum("ij,ij->i", x[lag:], x[:-lag]) >= threshold)
                    merge_links(root, i, i + lag)
                moved = np.flatnonzero(root != np.arange(len(root)))
                yield pd.DataFrame({"src": ids[root[moved]], "dst": ids[moved]})

    parts = int(keyed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["pass", "label", F.size("vector"), "signs", "id"]
    return keyed.repartitionByRange(parts, *order).sortWithinPartitions(*order).mapInPandas(linked, "src long, dst long")


def count_links(members: DataFrame, threshold: float) -> DataFrame:
    """Per point (columns id, vector, copies, root): the vectors of its group that it links to, itself left out.

    A group larger than a block is split into blocks, and each pair of blocks is one piece of work.
    """
    blocks = members.groupBy("root").agg((1 + F.count("*") / MEMBERS_PER_BLOCK).cast("int").alias("blocks"))
    rows = members.join(blocks, "root").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = rows.select("*", other.alias("other")).select(
        "*", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    shards = 1 + members.count() // MEMBERS_PER_BLOCK
    small = F.pmod(F.xxhash64("root"), F.lit(shards))
    dealt = dealt.withColumn("work", F.when(F.col("blocks") == 1, small).otherwise(F.xxhash64("root", "low", "high")))

    def counted(work: pd.DataFrame) -> pd.DataFrame:
        out = []
        for (_, low, high), own in work.groupby(["root", "low", "high"]):
            x, copies = unit_rows(own["vector"]), own["copies"].to_numpy()
            near = x @ x.T >= threshold
            np.fill_diagonal(near, False)
            if low != high:
                near &= own["block"].to_numpy()[:, None] != own["block"].to_numpy()[None, :]
            out.append(pd.DataFrame({"id": own["id"], "n": near @ copies}))
        return pd.concat(out)

    return dealt.select("work", "root", "low", "high", "block", "id", "vector", "copies").groupBy("work").applyInPandas(
        counted, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def near_vectors(vectors: DataFrame, threshold: float = 0.93, bits: int = 64, window: int = 48,
                 key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """Per row: key, n_links, component_id and kept (whether it is its component's smallest key).

    Rows link when their labels are equal and not null and their cosine is `threshold` or more.  A
    vector that is null or zero or holds a null, NaN or infinity links with nothing; so does a row
    without a key.  Equal vectors are compared once and counted each.
    """
    shared_root(vectors.sparkSession)
    rows = vectors.select(F.col(key).cast("long").alias("key"), F.col(vector).alias("vector"), F.col(label).alias("label"))
    good = rows.where(usable("vector") & F.col("label").isNotNull() & F.col("key").isNotNull())
    points = good.groupBy("label", "vector").agg(F.min("key").alias("id"), F.count("*").alias("copies"))
    largest = good.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    passes = passes_needed(largest, threshold, window)
    links = neighbour_links(sort_keys(points.select("id", "label", "vector"), passes, bits), window, threshold)
    roots = connected_components(links).checkpoint()
    counts = count_links(points.join(roots.withColumnRenamed("node", "id"), "id"), threshold)
    found = points.join(roots.withColumnRenamed("node", "id"), "id", "left").join(counts, "id", "left").select(
        "label", "vector", F.coalesce("root", "id").alias("component_id"),
        (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    own = good.join(found, ["label", "vector"]).select("key", "n_links", "component_id")
    alone = rows.where(~(usable("vector") & F.col("label").isNotNull() & F.col("key").isNotNull())).select(
        "key", F.lit(0).cast("long").alias("n_links"), F.col("key").alias("component_id"))
    return own.unionByName(alone).select(F.col("key").alias(key), "n_links", "component_id",
                                         F.col("key").eqNullSafe(F.col("component_id")).alias("kept"))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's links and component among those with the same label."""
    return near_vectors(read_table(spark, data_dir, "embeddings").select("vec_id", "embedding", "label"))
