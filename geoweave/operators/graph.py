"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoweave.session import shared_root


def connected_components(edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Each node of `edges` (columns src and dst) with `root`, the smallest node of its component.

    Alternates the large-star and small-star steps of Kiveris et al.
    ("Connected Components in MapReduce and Beyond", SoCC 2014) until the
    edges stop changing.  The rounds needed grow with the logarithm of a
    component's size, not its diameter.  Each round's edges are checkpointed
    in the shared folder, so lineage stays short.
    """
    shared_root(edges.sparkSession)

    def small_to_large(pairs: DataFrame) -> DataFrame:
        return pairs.where("u != v").select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).distinct()

    def large_star(e: DataFrame) -> DataFrame:
        # Each node links its larger neighbours to the smallest node of its closed neighbourhood.
        lowest = e.groupBy("v").agg(F.min("u").alias("m"))
        j = e.join(lowest.withColumnRenamed("v", "u"), "u", "left")
        return small_to_large(j.select(F.coalesce("m", "u").alias("u"), "v"))

    def small_star(e: DataFrame) -> DataFrame:
        # Each node links itself and its smaller neighbours to the smallest of them.
        lowest = e.groupBy("v").agg(F.min("u").alias("m"))
        j = e.join(lowest, "v")
        return small_to_large(j.select(F.col("m").alias("u"), F.col("u").alias("v")).unionByName(
            lowest.select(F.col("m").alias("u"), "v")))

    def state(e: DataFrame) -> tuple:
        return tuple(e.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())

    e = small_to_large(edges.select(F.col("src").alias("u"), F.col("dst").alias("v"))).checkpoint()
    before = state(e)
    for _ in range(max_rounds):
        if before[0] == 0:
            break
        e = small_star(large_star(e)).checkpoint()
        now = state(e)
        if now == before:
            break
        before = now
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    return e.select(F.col("v").alias("node"), F.col("u").alias("root")).unionByName(
        e.select(F.col("u").alias("node"), F.col("u").alias("root"))).distinct()
