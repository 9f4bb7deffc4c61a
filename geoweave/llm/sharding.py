"""A uniform shuffle of a table into shards whose row counts differ by one at most.

Sorting a large table by random keys would move every row through one global
order.  Here the partitions that hold the rows first agree how many rows each
of them sends to each shard.  For a uniform shuffle those counts follow the
multivariate hypergeometric law with the partition and shard sizes as margins,
so they are drawn from it (`communication_matrix`).  Each partition then puts
its own rows in random order and deals them out by its counts, the rows move
once, and each shard orders what it got at random again.

Everything runs as column expressions.  Random numbers are hashes of a seed
and of the place they are for, so a repeated task draws the same again.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoweave.session import checkpointed
from geoweave.sources.tables import read_table

ROWS_PER_PIECE = 500_000
SMALL_CELLS = 4_000_000
TRIES = 200
PLACE = (1 << 33) - 1  # the bits of monotonically_increasing_id that count within a partition


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with the value worked out once."""
    return F.transform(F.array(value), use)[0]


def uniform(*place: Column | int) -> Column:
    """A random number above 0 and below 1 that belongs to `place`."""
    bits = F.shiftrightunsigned(F.xxhash64(*[p if isinstance(p, Column) else F.lit(p) for p in place]), 11)
    return (bits + 0.5) / float(1 << 53)


def log_factorial(n: Column) -> Column:
    """ln n! by Stirling's series seven places further on, where it is exact to ten digits."""
    factors = (n + 1.0) * (n + 2.0) * (n + 3.0) * (n + 4.0) * (n + 5.0) * (n + 6.0) * (n + 7.0)
    z = n + 8.0
    series = (z - 0.5) * F.log(z) - z + 0.5 * math.log(2 * math.pi) + 1 / (12 * z) - 1 / (360 * z * z * z)
    return series - F.log(factors)


def hypergeometric(total: Column, good: Column, drawn: Column, *place: Column | int) -> Column:
    """How many of `good` marked items are among `drawn` out of `total`, as a random long.

    Ratio-of-uniforms rejection (Stadlober 1989): a try is accepted in three of four cases or
    more at every size, so the cost doesn't grow with the counts.
    """
    total, good, drawn = (c.cast("double") for c in (total, good, drawn))
    share = good / total
    mean = drawn * share
    spread = F.sqrt((total - drawn) * share * (1 - share) * drawn / F.greatest(total - 1, F.lit(1.0)) + 0.5)
    width = spread * (2 * math.sqrt(2 / math.e)) + (3 - 2 * math.sqrt(3 / math.e))
    least, most = F.greatest(F.lit(0.0), drawn + good - total), F.least(good, drawn)

    def weight(k: Column) -> Column:
        return -(log_factorial(k) + log_factorial(good - k) + log_factorial(drawn - k)
                 + log_factorial(total - good - drawn + k))

    def attempt(mode: Column, top: Column, w: Column, i: Column) -> Column:
        def judge(u: Column) -> Column:
            k = F.floor(mean + 0.5 + w * (uniform(2, i, *place) - 0.5) / u).cast("double")
            return let(k, lambda k: F.when((k >= least) & (k <= most), F.when(2 * F.log(u) <= weight(k) - top, k)))
        return let(uniform(1, i, *place), judge)

    def search(state: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(1), F.lit(TRIES)), F.lit(None).cast("double"),
            lambda found, i: F.when(found.isNotNull(), found).otherwise(
                attempt(state["mode"], state["top"], state["width"], i)),
            lambda found: F.coalesce(found, state["mode"]))

    mode = F.least(most, F.greatest(least, F.floor((drawn + 1) * (good + 1) / (total + 2)).cast("double")))
    found = let(mode, lambda m: let(F.struct(m.alias("mode"), weight(m).alias("top"), width.alias("width")), search))
    return F.when(least == most, least).otherwise(found).cast("long")


def communication_matrix(sizes: DataFrame, shard_sizes: list[int], seed: int) -> DataFrame:
    """How many rows each block sends to each shard: columns block and sends, an array by shard.

    `sizes` has one row (block, n) for each partition.  The blocks are halved again and again; each
    time, the places that the shards have for them are divided by random draws.  Then every
    block's sends add up to n and every shard's to its size, and each way to deal the rows is
    equally likely.
    """
    found = sizes.orderBy("block").agg(F.array_sort(F.collect_list(F.struct("block", "n"))).alias("blocks"))
    halves = found.where(F.size("blocks") > 0).withColumn("sends", F.array(*[F.lit(n).cast("long") for n in shard_sizes]))

    def rows_of(blocks: Column) -> Column:
        return F.aggregate(blocks, F.lit(0).cast("long"), lambda n, b: n + b["n"])

    def draw(state: Column, place: Column) -> Column:
        taken = hypergeometric(state["rest"], place["n"], state["need"], seed, F.col("node"), place["shard"])
        return let(taken, lambda k: F.struct(
            (state["rest"] - place["n"]).alias("rest"), (state["need"] - k).alias("need"),
            F.concat(state["got"], F.array(k)).alias("got")))

    first = F.ceil(F.size("blocks") / 2).cast("int")
    places = F.transform("sends", lambda n, s: F.struct(n.alias("n"), s.alias("shard")))
    start = F.struct((rows_of(F.col("left")) + rows_of(F.col("right"))).alias("rest"),
                     rows_of(F.col("left")).alias("need"), F.array().cast("array<long>").alias("got"))
    got = F.aggregate(places, start, draw, lambda state: state["got"])
    parts = F.explode(F.array(
        F.struct(F.col("left").alias("blocks"), F.col("got").alias("sends")),
        F.struct(F.col("right").alias("blocks"), F.zip_with("sends", "got", lambda n, k: n - k).alias("sends"))))
    cut = [F.slice("blocks", F.lit(1), first).alias("left"), F.slice("blocks", first + 1, F.size("blocks")).alias("right")]

    depth = math.ceil(math.log2(max(2, sizes.count())))
    for level in range(depth):
        if level == depth // 2:
            halves = halves.repartition(F.col("blocks")[0]["block"])
        halves = halves.select("sends", *cut, F.xxhash64(F.lit(level), F.col("blocks")[0]["block"]).alias("node"))
        halves = halves.select("sends", "left", "right", got.alias("got")).select(parts.alias("half"))
        halves = halves.select("half.*").where(F.size("blocks") > 0)
    return halves.select(F.col("blocks")[0]["block"].alias("block"), "sends")


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 1) -> DataFrame:
    """`rows` with shard (from 0) and slot, the row's place in its shard, counted from 0 without gaps.

    Row counts of shards differ by one at most, and every order of all rows is equally likely.
    Equal rows are dealt like any others.  Nulls and empty texts don't matter, since no column is
    looked at; columns named shard or slot are replaced.  An empty table stays empty.  The result
    depends on the seed and on how the input is partitioned.

    The rows are written once to the shared folder, because a partition that was read again after
    a lost executor must hold the same rows in the same order.
    """
    held = checkpointed(rows.select(F.struct("*").alias("row")))
    sizes = checkpointed(held.groupBy(F.spark_partition_id().alias("block")).agg(F.count("*").alias("n")))
    blocks, total = sizes.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    matrix = communication_matrix(sizes, [total // shards + (s < total % shards) for s in range(shards)], seed)
    upto = F.transform(F.sequence(F.lit(1), F.size("sends")), lambda i: F.aggregate(
        F.slice("sends", F.lit(1), i), F.lit(0).cast("long"), lambda a, b: a + b))
    matrix = matrix.select("block", upto.alias("upto"))

    # The rows of a partition in random order; the first of them go to shard 0, the next to shard 1 and so on.
    placed = held.withColumns({"block": F.spark_partition_id(), "at": F.monotonically_increasing_id()})
    placed = placed.sortWithinPartitions(F.xxhash64(F.lit(seed), F.lit(3), "at"), "at")
    placed = placed.withColumn("turn", F.monotonically_increasing_id().bitwiseAND(F.lit(PLACE)))
    placed = placed.join(F.broadcast(matrix) if blocks * shards <= SMALL_CELLS else matrix, "block")
    placed = placed.select("row", "at", F.size(F.filter("upto", lambda n: n <= F.col("turn"))).alias("shard"))

    # Each shard in random order again: random pieces of bounded size, each sorted by itself.
    pieces = total // shards // ROWS_PER_PIECE + 1
    key = F.xxhash64(F.lit(seed), F.lit(4), "at")
    placed = placed.withColumns({"key": key, "piece": F.pmod(F.shiftright(key, 20), F.lit(pieces))})
    if pieces == 1:
        before = placed.withColumn("before", F.lit(0).cast("long"))
    else:
        filled = placed.groupBy("shard", "piece").agg(F.count("*").alias("n"))
        earlier = Window.partitionBy("shard").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
        filled = filled.select("shard", "piece", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
        before = placed.join(filled, ["shard", "piece"])
    order = Window.partitionBy("shard", "piece").orderBy("key", "at")
    out = before.withColumn("slot", (F.col("before") + F.row_number().over(order) - 1).cast("long"))
    kept = [F.col("row")[c].alias(c) for c in rows.columns if c not in ("shard", "slot")]
    return out.select(*kept, "shard", "slot")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard to its own folder below `path`, rows in the order of their slots.

    A shard's files follow one another by name and may be split at any slot, so no task holds a whole shard.
    """
    sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard").parquet(path)


def document_shards(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Every document's shard and slot, with the size and checksum of its text (null: like an empty one).

    Shards hold equally many documents, one more or less; copies of a text are dealt one by one.
    """
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"))
    return shuffle_into_shards(docs, shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
