"""Words of a text, and hashed letter groups of words, computed once for each distinct word."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def words(text: str | None) -> list[bytes]:
    """The words of a text (null: none) in UTF-8: runs without space, tab or line break characters."""
    return (text or "").encode("utf-8", "replace").split()


def in_batches(texts: Iterable[str], chars: int = 4_000_000) -> Iterator[list[str]]:
    """The texts in lists of about `chars` characters, so that memory is bounded by the longest text."""
    held, size = [], 0
    for text in texts:
        held.append(text)
        size += len(text)
        if size >= chars:
            yield held
            held, size = [], 0
    if held:
        yield held


def in_slices(batches: Iterable[tuple[pa.Array, ...]], rows: int = 500) -> Iterator[list[tuple]]:
    """The rows of Arrow batches as Python values, of which only `rows` are held at a time.

    Spark keeps its Python processes for later tasks, so at the end they return the memory that Arrow no longer uses.
    """
    for columns in batches:
        for at in range(0, len(columns[0]), rows):
            yield list(zip(*(column.slice(at, rows).to_pylist() for column in columns)))
        del columns
    pa.default_memory_pool().release_unused()


def letter_groups(found: list[bytes], buckets: int, sizes: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of distinct words: each word itself and its groups of neighbouring bytes.

    Returns the features' buckets and, for each, the position of its word in
    `found`; words come in order and each has one feature at least.
    """
    lengths = np.fromiter(map(len, found), np.int64, len(found)) + 2
    of = np.repeat(np.arange(len(found)), lengths)
    data = np.frombuffer(b"".join(b"<" + w + b">" for w in found), np.uint8).astype(np.uint64)
    hashes = [np.fromiter(map(xxhash.xxh64_intdigest, found), np.uint64, len(found))]
    owners = [np.arange(len(found))]
    for n in sizes:
        if len(data) < n:
            continue
        h = np.full(len(data) - n + 1, n, np.uint64)
        for k in range(n):
            h = h * np.uint64(0x100000001B3) + data[k:len(data) - n + 1 + k]
        whole = of[:len(h)] == of[n - 1:]
        hashes.append(h[whole] * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32))
        owners.append(of[:len(h)][whole])
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    return (np.concatenate(hashes)[order] % np.uint64(buckets)).astype(np.int64), owner[order]


class WordTable:
    """Rows of numbers for words, each computed once by `compute(words)` and kept up to a bound."""

    def __init__(self, compute: Callable[[list[bytes]], np.ndarray], limit: int = 400_000, limit_bytes: int = 32 << 20):
        self.compute, self.limit, self.limit_bytes = compute, limit, limit_bytes
        self.at: dict[bytes, int] = {}
        self.size = 0
        self.values = np.zeros((0, 0))

    def find(self, found: list[bytes]) -> np.ndarray:
        """The place in `values` of each word of `found`; valid until the next call."""
        if len(self.at) > self.limit or self.size > self.limit_bytes:
            self.at, self.size, self.values = {}, 0, self.values[:0]
        new = sorted(set(found).difference(self.at))
        if new:
            got = self.compute(new)
            self.values = np.concatenate([self.values, got]) if self.at else got
            self.at.update(zip(new, range(len(self.at), len(self.at) + len(new))))
            self.size += sum(map(len, new))
        return np.fromiter(map(self.at.__getitem__, found), np.int64, len(found))


def text_sums(rows: np.ndarray, lengths: list[int]) -> np.ndarray:
    """Sums of rows that belong to consecutive texts of so many words; zeros for a text without words."""
    out = np.zeros((len(lengths), rows.shape[1]))
    starts = np.concatenate([[0], np.cumsum(lengths)])[:-1].astype(np.int64)
    full = np.flatnonzero(np.asarray(lengths) > 0)
    if len(full):
        out[full] = np.add.reduceat(rows, starts[full], dtype=np.float64)
    return out


def held_out(key: str, part: int, of: int) -> Column:
    """Whether a row belongs to the part of the table that no model learns from (a null key: no)."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % of == part, F.lit(False))


def class_sample(rows: DataFrame, label: str, key: str, per_class: int, max_classes: int = 1000) -> pd.DataFrame:
    """About `per_class` rows of each class, on the driver; the same rows each time.

    Only columns that the driver may hold `per_class * classes` times belong in `rows`.
    """
    sizes = rows.groupBy(label).count().orderBy(F.desc("count"), label).limit(max_classes).collect()
    if not sizes:
        return rows.limit(0).toPandas()
    share = F.element_at(F.create_map(*[F.lit(x) for r in sizes for x in (r[0], per_class / r["count"])]), F.col(label))
    drawn = F.pmod(F.xxhash64(F.lit(7), key), F.lit(1 << 30)) < share * (1 << 30)
    return rows.where(drawn).toPandas().sort_values([key, label], ignore_index=True)
