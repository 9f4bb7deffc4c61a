"""Mix sources to target weights in blocks of fixed length.

Each source's words are packed, document after document, into blocks.  The
output is a row of shards, each with so many slots.  A multinomial draw says
how many slots of a shard a source fills, weighted by what the source still
has to give, so every source ends at its target.  A source's slots run through
a pseudorandom permutation of its block numbers, a new one each time all blocks
are used up, and slots meet blocks in a join on that number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoweave.llm.words import WORD, in_slices
from geoweave.session import checkpointed
from geoweave.sources.tables import read_table

BLOCK_WORDS = 128
SLOTS_PER_SHARD = 100_000
DOCS_PER_RUN = 5_000
ROUNDS = 16


def targets(sizes: list[int], weights: list[float], share: float, most: float) -> list[float]:
    """What each source gives: `share` of all words by weight, none above `most` times its size."""
    total, out = share * sum(sizes), [0.0] * len(sizes)
    free = [i for i, size in enumerate(sizes) if size]
    while free:
        each = (total - sum(out)) / sum(weights[i] for i in free)
        over = [i for i in free if each * weights[i] > most * sizes[i]]
        for i in over or free:
            out[i] = most * sizes[i] if over else each * weights[i]
        free = [i for i in free if i not in over] if over else []
    return out


def draw_shards(slots: list[int], per_shard: int, seed: int = 17) -> list[tuple[int, int, int, int]]:
    """(shard, source, first slot, number of slots): multinomial draws until all slots are dealt."""
    rng, left, used, out = np.random.default_rng(seed), np.array(slots, np.int64), np.zeros(len(slots), np.int64), []
    for shard in range(-(-int(left.sum()) // per_shard)):
        room = min(per_shard, int(left.sum()))
        drawn = np.zeros(len(left), np.int64)
        while room:
            rest = left - drawn
            more = np.minimum(rng.multinomial(room, rest / rest.sum()), rest)
            drawn += more
            room -= int(more.sum())
        out += [(shard, i, int(used[i]), int(n)) for i, n in enumerate(drawn) if n]
        left, used = left - drawn, used + drawn
    return out


def permuted(index: Column, size: Column, *key: Column) -> Column:
    """`index` through a permutation of 0 to `size` - 1 that `key` selects.

    Each round pairs every number with another and swaps the pair or not, by a
    hash of its larger member (the swap-or-not shuffle of Hoang, Morris and Rogaway, 2012).
    """
    def swap(x: Column, r: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(r, *key), size) - x, size)
        return F.when(F.xxhash64(r, *key, F.greatest(x, partner)).bitwiseAND(F.lit(1)) == 1, partner).otherwise(x)
    return F.aggregate(F.array(*[F.lit(r) for r in range(ROUNDS)]), index.cast("long"), swap)


def word_count(text: str) -> Column:
    """The number of words in a text column (null: 0)."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD.replace("\\x20", " "))), F.lit(0)).cast("long")


class Mixture:
    """A plan for mixing `docs`: what each source gives, where each document lies, and what fills each slot."""

    def __init__(self, docs: DataFrame, source: str, weights: tuple[float, ...], share: float, most: float, block: int):
        self.block, self.source, self.docs = block, source, docs
        spark = docs.sparkSession
        found = self.docs.groupBy(source).agg(F.sum("_size").alias("words"), F.count("*").alias("docs")).collect()
        # UTF-8 keeps the order of code points.
        found.sort(key=lambda r: (r[source] is None, str(r[source]).encode("utf-8", "replace")))
        sizes = [r["words"] for r in found]
        goals = targets(sizes, [weights[i % len(weights)] for i in range(len(found))], share, most)
        self.blocks = [-(-n // block) for n in sizes]
        self.slots = [round(goal * b / n) if n else 0 for goal, b, n in zip(goals, self.blocks, sizes)]
        self.runs = 1 + sum(r["docs"] for r in found) // DOCS_PER_RUN
        kind = docs.schema[source].dataType.simpleString()
        self.sources = spark.createDataFrame(
            [(i, r[source], n, goal, b) for i, (r, n, goal, b) in enumerate(zip(found, sizes, goals, self.blocks))],
            f"_rank int, _source {kind}, _source_size long, _target double, _blocks long")
        self.spark = spark

    def placed(self) -> DataFrame:
        """Each document with its source's figures and `_start`: the place of its first word in the source's row of words.

        Documents are summed in runs first, so that a large source isn't put in order by one task.
        """
        rows = self.docs.join(F.broadcast(self.sources), F.col(self.source).eqNullSafe(F.col("_source"))).drop("_source")
        rest = [c for c, kind in self.docs.dtypes if not kind.startswith("map")]
        rows = rows.withColumn("_hash", F.xxhash64(*rest)).withColumn("_run", F.pmod("_hash", F.lit(self.runs)))
        sums = rows.groupBy("_rank", "_run").agg(F.sum("_size").alias("_sum"))
        before = Window.partitionBy("_rank").orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
        sums = sums.select("_rank", "_run", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
        inside = Window.partitionBy("_rank", "_run").orderBy("_hash").rowsBetween(Window.unboundedPreceding, -1)
        rows = rows.withColumn("_inside", F.coalesce(F.sum("_size").over(inside), F.lit(0)))
        return rows.join(sums, ["_rank", "_run"]).withColumn("_start", F.col("_before") + F.col("_inside")).drop(
            "_before", "_inside", "_run", "_hash")

    def filled(self) -> DataFrame:
        """What fills each slot: shard, _rank (the source's place in order), _slot and _block."""
        shards = self.spark.createDataFrame(draw_shards(self.slots, SLOTS_PER_SHARD), "shard int, _rank int, first long, n long")
        slots = shards.join(F.broadcast(self.sources.select("_rank", "_blocks")), "_rank").select(
            "shard", "_rank", "_blocks", F.explode(F.sequence("first", F.col("first") + F.col("n") - 1)).alias("_slot"))
        turn = F.floor(F.col("_slot") / F.col("_blocks"))
        return slots.select("shard", "_rank", "_slot", permuted(
            F.pmod("_slot", "_blocks"), F.col("_blocks"), F.col("_rank"), turn).alias("_block"))

    def pieces(self) -> DataFrame:
        """The part of each document in each block, and how often the mixture takes that block."""
        first, last = F.floor(F.col("_start") / self.block), F.floor((F.col("_start") + F.col("_size") - 1) / self.block)
        light = self.placed().where("_size > 0").select("_rank", "_start", "_size", F.explode(F.sequence(first, last)).alias("_block"))
        times = self.filled().groupBy("_rank", "_block").agg(F.count("*").alias("_times"))
        begin = F.greatest(F.col("_block") * self.block, "_start")
        end = F.least((F.col("_block") + 1) * self.block, F.col("_start") + F.col("_size"))
        return light.join(times, ["_rank", "_block"]).select(
            "_rank", "_start", "_times", (begin - F.col("_start")).alias("begin"), (end - F.col("_start")).alias("end"))


def plan_mixture(docs: DataFrame, source: str = "source", weights: tuple[float, ...] = (3, 1, 2),
                 share: float = 1.5, most: float = 2.0, block: int = BLOCK_WORDS) -> Mixture:
    """Plan a mixture of `share` times all words of documents whose column `_size` counts their words.

    Sources in the order of their names (null last) weigh `weights`, over and
    over, and give at most `most` times their size; what that leaves goes to the
    others.  The sources and the shards' draws are held by the driver.
    """
    return Mixture(docs, source, weights, share, most, block)


def spans(pieces: list, turn: int) -> list[tuple[int, int]]:
    """The runs of words that a document gives the mixture for the (turn + 1)th time."""
    out: list[tuple[int, int]] = []
    for begin, end, times in sorted((p["begin"], p["end"], p["times"]) for p in pieces):
        if times > turn:
            if out and out[-1][1] == begin:
                out[-1] = (out[-1][0], end)
            else:
                out.append((begin, end))
    return out


def slices(text: str, wanted: list[tuple[int, int]]) -> list[str]:
    """Runs of a text's words with the white space behind them (and in front of the first word)."""
    data = text.encode("utf-8", "replace")
    raw = np.frombuffer(data, np.uint8)
    space = (raw == 32) | ((raw >= 9) & (raw <= 13))
    at = np.flatnonzero(~space & np.concatenate([[True], space[:-1]]))
    at = np.append(at, len(data))
    at[0] = 0
    return [data[at[a]:at[b]].decode("utf-8", "replace") for a, b in wanted]


def mix(docs: DataFrame, source: str = "source", text: str = "text", **options) -> DataFrame:
    """The mixture itself: a row for each run of neighbouring words that a document gives, with its other columns.

    A document taken whole stays whole, one taken twice comes twice, and one
    that no drawn block touches is left out, as are texts without words.  The
    columns of `docs` may have any names.

    Only hashes and sizes are put in order.  They name the texts, which move once and
    aren't sorted; of rows that are equal in every column, one stands for all.
    """
    parts = [F.map_entries(c) if kind.startswith("map") else F.col(c) for c, kind in docs.dtypes]
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.xxhash64(*parts).alias("key"),
                       F.xxhash64(F.lit(1), *parts).alias("second"), F.col(source).alias("source"), word_count(text).alias("_size"))
    rows = rows.where("_size > 0")
    key = ["key", "second"]
    plan = plan_mixture(checkpointed(rows.drop("row")), "source", **options)
    taken = plan.pieces().groupBy("_rank", "_start").agg(
        F.collect_list(F.struct("begin", "end", F.col("_times").alias("times"))).alias("pieces"))
    taken = plan.placed().select(*key, "_rank", "_start").join(taken, ["_rank", "_start"], "left")
    copies = plan.docs.groupBy(*key).count().where("count > 1").select(*key)
    wanted = checkpointed(taken.join(copies.withColumn("copy", F.lit(True)), key, "left").where("pieces IS NOT NULL").select(
        *key, "pieces", "copy"))

    @F.arrow_udf("array<string>")
    def given(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for some in in_slices(batches):
            yield pa.array([[part for turn in range(max(p["times"] for p in own)) for part in slices(t, spans(own, turn))]
                            for t, own in some], pa.list_(pa.string()))

    rows = rows.select("row", *key)
    single = rows.join(wanted.where("copy IS NULL").select(*key, "pieces").hint("shuffle_hash"), key)
    repeated = rows.join(copies, key, "left_semi").groupBy(*key).agg(F.first("row").alias("row")).join(
        wanted.where("copy").select(*key, "pieces"), key)
    out = single.unionByName(repeated).select("row", F.explode(given(F.col("row")[text], F.col("pieces"))).alias("part"))
    return out.select(*[F.col("part").alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns])


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mixture of one and a half times the corpus takes."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    # Only sizes are put in order here, not texts.
    sizes = docs.select("doc_id", "source", word_count("text").alias("_size"), F.xxhash64("text").alias("_text"))
    plan = plan_mixture(checkpointed(sizes))
    taken = plan.pieces().groupBy("_rank", "_start").agg(F.sum((F.col("end") - F.col("begin")) * F.col("_times")).alias("taken"))
    words = plan.placed()
    return words.where("_size > 0").join(taken, ["_rank", "_start"], "left").unionByName(
        words.where("_size = 0"), allowMissingColumns=True).select(
        "doc_id", F.col("_size").alias("size"), F.col("_source_size").alias("source_size"), F.col("_target").alias("target"),
        F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "source")
