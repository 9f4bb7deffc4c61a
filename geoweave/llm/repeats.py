"""Removal of long byte strings that start more than once in the corpus, by prefix-free parsing.

A rolling hash runs over each text.  Its smallest value in the strings of
`length` bytes is their trigger: neighbouring starts with the same trigger form
a phrase, and equal strings have equal triggers wherever they stand.  So:

* a phrase whose trigger occurs once in the corpus holds no repeated string;
* a phrase that occurs twice, whole, holds nothing but repeated strings;
* of the rest (the ends of shared passages) the dictionary keeps one copy of
  each phrase, and their starts are put in order by the hash of the string
  that begins there; equal neighbours in this order are repeats.

The dictionary of phrases is small when much of the text repeats.  A
trigger with very many phrases is dealt to several
tasks by its strings' hashes.

Texts can also be read as words instead of bytes: then `length` is a number of
words, and white space does not matter.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoweave.llm.words import in_slices, words
from geoweave.session import shared_root
from geoweave.sources.tables import read_table

LENGTH = 400
CHUNK = 1 << 18
PHRASES_PER_SLICE = 2_000
SHARDS_PER_PARTITION = 4
BASE = 0x9E3779B97F4A7C15
PHRASE = "h long, n long, start long, end long, trigger long, phrase long, again boolean"


@lru_cache(maxsize=2)
def tables(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random number for each byte value, and the powers of the hash's base and of its inverse."""
    values = np.random.default_rng(11).integers(0, 1 << 63, 256, dtype=np.uint64)
    return values, *(np.cumprod(np.full(size, b, np.uint64)) for b in (BASE, pow(BASE, -1, 1 << 64)))


class RollingHash:
    """Hashes of any ranges of one piece of text, given as bytes or as the hashes of its words."""

    def __init__(self, data: np.ndarray):
        values, powers, self.inverse = tables(CHUNK + 2 * LENGTH if len(data) < CHUNK + 2 * LENGTH else len(data) + 1)
        codes = values[data] if data.dtype == np.uint8 else data
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * powers[:len(data)])])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        h = (self.sums[end] - self.sums[start]) * self.inverse[start]
        h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        return h ^ (h >> np.uint64(32))


def window_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each `width` neighbouring values."""
    have = 1
    while 2 * have <= width:
        values = np.minimum(values[:-have], values[have:])
        have *= 2
    rest = width - have
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def phrases(data: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """The phrases of one text, as arrays start, end, trigger, phrase and again: starts with the same trigger.

    `phrase` is a hash of all that the phrase's strings hold.  `again` marks a
    trigger that stands twice in the phrase, as in text that repeats itself.
    """
    core = length // 2
    width = length - core + 1
    for base in range(0, len(data) - length + 1, CHUNK):
        piece = data[base:base + CHUNK + length - 1]
        rolling = RollingHash(piece)
        at = np.arange(len(piece) - core + 1)
        hashes = rolling.of(at, at + core)
        least = window_min(hashes, width)
        start = np.concatenate([[0], np.flatnonzero(least[1:] != least[:-1]) + 1])
        end = np.append(start[1:], len(least)) - 1
        inside = end - start + width
        first = np.cumsum(inside) - inside
        each = np.arange(inside.sum()) - np.repeat(first - start, inside)
        times = np.add.reduceat((hashes[each] == np.repeat(least[start], inside)).astype(np.int64), first)
        whole = rolling.of(start, end + length) + (end - start).astype(np.uint64)
        yield base + start, base + end, least[start].view(np.int64), whole.view(np.int64), times > 1


def as_bytes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-8", "replace"), np.uint8)


def as_words(text: str) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words(text)), np.uint64)


def parse(texts: DataFrame, length: int, read: Callable[[str], np.ndarray]) -> DataFrame:
    """The phrases of every text (columns h, n, text)."""
    def table(owners: list[tuple[int, int, int]], held: list[tuple[np.ndarray, ...]]) -> pd.DataFrame:
        h, n, times = np.array(owners, np.int64).reshape(-1, 3).T
        start, end, trigger, phrase, again = map(np.concatenate, zip(*held))
        return pd.DataFrame({"h": np.repeat(h, times), "n": np.repeat(n, times), "start": start, "end": end,
                             "trigger": trigger, "phrase": phrase, "again": again})

    def parsed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            owners, held, size = [], [], 0
            for h, n, text in zip(batch["h"], batch["n"], batch["text"]):
                for found in phrases(read(text), length):
                    owners.append((h, n, len(found[0])))
                    held.append(found)
                    size += len(found[0])
                if size > 50_000:
                    yield table(owners, held)
                    owners, held, size = [], [], 0
            if held:
                yield table(owners, held)

    return texts.mapInPandas(parsed, PHRASE)


def starts_in_order(wanted: DataFrame, length: int, shards: int, read: Callable[[str], np.ndarray]) -> DataFrame:
    """Repeated starts among dictionary phrases (texts with a list `wanted` of start, end, trigger and slices)."""
    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for row in batch.itertuples():
                data = read(row.text)
                for w in row.wanted:
                    at = np.arange(w["end"] - w["start"] + 1)
                    found = RollingHash(data[w["start"]:w["end"] + length]).of(at, at + length)
                    part = found % np.uint64(w["slices"])
                    for s in np.unique(part):
                        own = part == s
                        shard = ((w["trigger"] & 0x7FFFFFFF) + int(s) * 7919) % shards
                        out.append((shard, row.h, row.n, (at[own] + w["start"]).tobytes(), found[own].tobytes()))
                if len(out) > 5_000:
                    yield pd.DataFrame(out, columns=["shard", "h", "n", "starts", "hashes"])
                    out = []
            yield pd.DataFrame(out, columns=["shard", "h", "n", "starts", "hashes"])

    def repeated(shard: pd.DataFrame) -> pd.DataFrame:
        hashes = np.frombuffer(b"".join(shard["hashes"]), np.uint64)
        start = np.frombuffer(b"".join(shard["starts"]), np.int64)
        owner = np.repeat(np.arange(len(shard)), shard["hashes"].str.len() // 8)
        order = np.argsort(hashes, kind="stable")
        same = hashes[order][1:] == hashes[order][:-1]
        again = np.zeros(len(order), bool)
        again[order[1:][same]] = again[order[:-1][same]] = True
        owner, start = owner[again], start[again]
        new = np.ones(len(start), bool)
        new[1:] = (owner[1:] != owner[:-1]) | (start[1:] != start[:-1] + 1)
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(start)) - 1 if len(first) else first
        return pd.DataFrame({"h": shard["h"].to_numpy()[owner[first]], "n": shard["n"].to_numpy()[owner[first]],
                             "start": start[first], "end": start[last]})

    rows = wanted.mapInPandas(hashed, "shard long, h long, n long, starts binary, hashes binary")
    return rows.groupBy("shard").applyInPandas(repeated, "h long, n long, start long, end long")


def keyed_texts(docs: DataFrame, text: str) -> DataFrame:
    """Each row's text (null: empty) with its hash h and its number of bytes n."""
    rows = docs.select(F.coalesce(F.col(text), F.lit("")).alias("text"))
    return rows.select(F.xxhash64("text").alias("h"), F.octet_length("text").cast("long").alias("n"), "text")


def distinct_texts(keyed: DataFrame) -> DataFrame:
    """Each different text once."""
    return keyed.groupBy("h", "n").agg(F.first("text").alias("text"))


def repeated_starts(keyed: DataFrame, length: int = LENGTH, read: Callable[[str], np.ndarray] = as_bytes) -> DataFrame:
    """Per text (h, n) that has any: `spans`, ranges of starts whose `length` bytes (or words) also start elsewhere."""
    shared_root(keyed.sparkSession)
    found = parse(keyed, length, read)
    triggers = found.groupBy("trigger").agg(F.count("*").alias("held"), F.max("again").alias("any_again"))
    triggers = triggers.where("held > 1 OR any_again").select("trigger", "held")
    shared = found.join(triggers, "trigger").checkpoint()
    known = shared.groupBy("trigger", "phrase").agg(
        F.max("again").alias("again"), F.max("held").alias("held"), F.count("*").alias("times"),
        F.min(F.struct("h", "n", "start", "end")).alias("first"))
    whole = shared.join(known.where("times > 1").select("trigger", "phrase"), ["trigger", "phrase"]).select(
        "h", "n", "start", "end").distinct()
    # One copy of each phrase meets the others of its trigger, unless it is the only one there is.
    wanted = known.where("held > times OR again").select(
        "first.*", "trigger", (1 + F.col("held") / PHRASES_PER_SLICE).cast("long").alias("slices"))
    wanted = wanted.groupBy("h", "n").agg(F.collect_list(F.struct("start", "end", "trigger", "slices")).alias("wanted"))
    shards = SHARDS_PER_PARTITION * int(keyed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partly = starts_in_order(distinct_texts(keyed).join(wanted, ["h", "n"]), length, shards, read)
    return whole.unionByName(partly).groupBy("h", "n").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def byte_ranges(spans: list | None, length: int) -> list[tuple[int, int]]:
    """Start and end of the strings of `length` bytes that start in `spans`."""
    return [] if spans is None else [(s["start"], s["end"] + length) for s in spans]


def word_ranges(data: bytes, spans: list | None, length: int) -> list[tuple[int, int]]:
    """Start and end, in bytes, of the passages of `length` words that start in `spans`."""
    if spans is None:
        return []
    codes = np.frombuffer(data, np.uint8)
    inside = np.concatenate([[False], (codes != 32) & ((codes < 9) | (codes > 13)), [False]])
    start, end = np.flatnonzero(inside[1:] != inside[:-1]).reshape(-1, 2).T
    return [(int(start[s["start"]]), int(end[s["end"] + length - 1])) for s in spans]


def cut(data: bytes, ranges: list[tuple[int, int]]) -> tuple[bytes, int]:
    """What is left of a text without some ranges of its bytes, and the number of runs taken out."""
    if not ranges:
        return data, 0
    left, runs, at = [], 0, 0
    for start, end in sorted(ranges):
        if start > at or not runs:
            left.append(data[at:start])
            runs += 1
        at = max(at, end)
    return b"".join([*left, data[at:]]), runs


def text_repeats(docs: DataFrame, length: int = LENGTH, text: str = "text") -> DataFrame:
    """Per different text (h, n): n_removed, n_spans and kept_sha256 after removal of repeated strings."""
    keyed = keyed_texts(docs, text)

    def removed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for row in batch.itertuples():
                kept, runs = cut(row.text.encode("utf-8", "replace"), byte_ranges(row.spans, length))
                out.append((row.h, row.n, row.n - len(kept), runs, hashlib.sha256(kept).hexdigest()))
            yield pd.DataFrame(out, columns=["h", "n", "n_removed", "n_spans", "kept_sha256"])

    return distinct_texts(keyed).join(repeated_starts(keyed, length), ["h", "n"], "left").mapInPandas(
        removed, "h long, n long, n_removed long, n_spans long, kept_sha256 string")


def remove_repeats(docs: DataFrame, length: int = LENGTH, text: str = "text", n_words: int | None = None) -> DataFrame:
    """`docs` without the strings of `length` bytes that also start elsewhere in the column, all copies included.

    With `n_words`, passages of so many words that also start elsewhere go as
    well, however few bytes they have.  Repeats are judged on the input and may
    overlap.  A character that loses some of its bytes goes whole.  Texts
    shorter than both and nulls stay; all rows and other columns stay.
    """
    keyed = keyed_texts(docs, text)
    spans = repeated_starts(keyed, length)
    if n_words:
        passages = repeated_starts(keyed, n_words, as_words).withColumnRenamed("spans", "passages")
        spans = spans.join(passages, ["h", "n"], "full")
    else:
        spans = spans.withColumn("passages", F.lit(None).cast(spans.schema["spans"].dataType))
    spans = spans.withColumnsRenamed({"h": "_h", "n": "_n"})

    def left(text: str | None, spans: list | None, passages: list | None) -> str | None:
        if text is None or spans is None and passages is None:
            return text
        data = text.encode("utf-8", "replace")
        return cut(data, byte_ranges(spans, length) + word_ranges(data, passages, n_words))[0].decode("utf-8", "ignore")

    @F.arrow_udf("string")
    def shortened(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for some in in_slices(batches):
            yield pa.array([left(*row) for row in some], pa.string())

    joined = docs.join(spans, (F.xxhash64(docs[text]) == spans["_h"]) & (F.octet_length(docs[text]) == spans["_n"]), "left")
    return joined.select(*[shortened(docs[c], spans["spans"], spans["passages"]).alias(c) if c == text else docs[c]
                           for c in docs.columns])


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document loses when strings of 400 bytes that also start elsewhere are removed."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    whole = F.coalesce("text", F.lit(""))
    keys = docs.select("doc_id", F.xxhash64(whole).alias("h"), F.octet_length(whole).cast("long").alias("n"))
    return keys.join(text_repeats(docs), ["h", "n"]).select(
        "doc_id", F.col("n").alias("n_bytes"), "n_removed", "n_spans", "kept_sha256")
