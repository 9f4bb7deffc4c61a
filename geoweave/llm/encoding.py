"""Encode texts to SentencePiece ids and back, by matching all pieces at once in a suffix array.

A batch's distinct parts (see `pieces`) are joined to one text, whose positions
are put in the order of what starts there.  In that order all places of a piece
lie next to each other, so two binary searches find them.  Every place is an
edge from the piece's start to its end.  The edges, sorted by position, are then
relaxed, those of all parts side by side: an edge settles its end if its piece may
follow the one that settled its start.  Encodings of parts are kept, since most words come again.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoweave.llm.pieces import Pieces, piece_model
from geoweave.llm.words import in_batches, in_slices
from geoweave.sources.tables import read_table

KEPT_PARTS = 300_000
ANSWERS = 1_000_003
INDEX_CHARS = 100_000
BATCH_CHARS = 500_000


class Encoder:
    """Encodes and decodes with one vocabulary."""

    def __init__(self, path: str):
        self.pieces = Pieces(path)
        self.known: dict[str, bytes] = {}  # ids as packed 32-bit numbers
        names = sorted(self.pieces.id)
        self.names, self.width = names, max(map(len, names))
        self.lengths = np.array([len(name) for name in names], np.int32)
        self.first = np.array(names, f"<U{self.width}")
        self.last = np.array([name.ljust(self.width, "\U0010ffff") for name in names])
        raw = [name.encode("utf-8") for name in self.pieces.text]
        for value, i in self.pieces.byte.items():
            raw[i] = bytes([value])
        self.raw = raw
        self.ids = np.array([self.pieces.id[name] for name in names])
        # Answers of `fits`, each in the place that its question hashes to.
        self.asked, self.answers = np.full(ANSWERS, -1), np.zeros(ANSWERS, bool)

    def edges(self, joined: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All places of all pieces, and each single character, as start, end and piece (-1: the character), by end."""
        chars = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        padded = np.concatenate([chars, np.zeros(self.width, np.uint32)])
        heads = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(padded, self.width)[:len(chars)])
        heads = heads.view(f"<U{self.width}").ravel()
        order = np.argsort(heads, kind="stable").astype(np.int32)
        heads = heads[order]
        low, high = np.searchsorted(heads, self.first), np.searchsorted(heads, self.last, "right")
        del heads, padded
        times = high - low
        piece = np.repeat(np.arange(len(times), dtype=np.int32), times)
        start = order[np.arange(times.sum()) - np.repeat(np.cumsum(times) - times - low, times)]
        end = start + np.repeat(self.lengths, times)
        single = np.ones(len(chars), bool)
        single[start[end == start + 1]] = False
        alone = np.flatnonzero(single).astype(np.int32)
        start, end = np.concatenate([start, alone]), np.concatenate([end, alone + 1])
        piece = np.concatenate([piece, np.full(len(alone), -1, np.int32)])
        by_place = np.argsort(end * np.int64(len(chars) + 1) + start)
        return start[by_place], end[by_place], piece[by_place]

    def fits(self, before: np.ndarray, piece: np.ndarray) -> np.ndarray:
        """Whether each piece may follow the one before it; -1 stands for a character without a piece, or for none."""
        keys = (before.astype(np.int64) + 1) * (len(self.names) + 1) + piece + 1
        slots = keys * 0x9E3779B1 % len(self.asked)
        missing = self.asked[slots] != keys
        out = self.answers[slots]
        if missing.any():
            new, place = np.unique(keys[missing], return_inverse=True)
            names = [*self.names, ""]
            pairs = zip((new // (len(self.names) + 1) - 1).tolist(), (new % (len(self.names) + 1) - 1).tolist())
            # No piece spans a character that has none, so that one always fits.
            found = np.array([b < 0 or self.pieces.stay_apart(names[a], names[b]) for a, b in pairs])
            out[missing] = found[place]
            self.asked[slots[missing]], self.answers[slots[missing]] = keys[missing], found[place]
        return out

    def learn(self, parts: list[str]) -> None:
        """Encode parts that aren't known yet, all at once: first the places one character into a part, then two, and so on."""
        joined = "\0".join(parts)  # no piece has this character, so none reaches over it
        lengths = np.fromiter(map(len, parts), np.int64, len(parts))
        begins = np.cumsum(lengths + 1) - lengths - 1
        start, end, piece = self.edges(joined)
        inside = end - np.repeat(begins, lengths + 1)[end - 1]  # how far into its part an edge ends
        own = inside <= np.repeat(lengths, lengths + 1)[end - 1]  # the marks between parts aren't text
        depth = inside[own]
        by_depth = np.flatnonzero(own)[np.argsort(depth.astype(np.min_scalar_type(depth.max())), kind="stable")]
        start, end, piece = start[by_depth], end[by_depth], piece[by_depth]
        bounds = np.concatenate([[0], np.cumsum(np.bincount(depth)[1:])])
        del inside, own, depth, by_depth

        settled, come_from = np.full(len(joined) + 1, -2, np.int32), np.zeros(len(joined) + 1, np.int32)
        settled[begins] = -1
        for low, high in zip(bounds, bounds[1:]):
            edge = np.arange(low, high)[settled[start[low:high]] > -2]
            # Edges of one place come longest first; written last to first, the longest that fits stays.
            edge = edge[self.fits(settled[start[edge]], piece[edge])][::-1]
            settled[end[edge]], come_from[end[edge]] = piece[edge], start[edge]

        used, at, begun = np.zeros(len(joined) + 1, bool), begins + lengths, np.zeros(len(joined) + 1, bool)
        begun[begins] = True
        while len(at):
            used[at] = True
            at = come_from[at]
            at = at[~begun[at]]
        used = np.flatnonzero(used)
        ids, sizes = self.ids[settled[used]], np.ones(len(used), np.int64)
        alone = np.flatnonzero(settled[used] < 0)  # characters without a piece, an id for each byte
        if len(alone):
            spelt = [self.pieces.ids(joined[i - 1]) for i in used[alone].tolist()]
            sizes[alone] = list(map(len, spelt))
            ids = np.repeat(ids, sizes)
            ids[np.repeat(settled[used] < 0, sizes)] = list(chain.from_iterable(spelt))
        packed = ids.astype(np.int32).tobytes()
        upto = np.concatenate([[0], np.cumsum(sizes)])[np.searchsorted(used, begins + lengths, "right")] * 4
        self.known.update(zip(parts, map(packed.__getitem__, map(slice, [0, *upto[:-1].tolist()], upto.tolist()))))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, without begin or end marks."""
        split = [self.pieces.parts(text) for text in texts]
        if len(self.known) > KEPT_PARTS:
            self.known.clear()
        for some in in_batches(sorted(set(chain.from_iterable(split)).difference(self.known)), INDEX_CHARS):
            self.learn(some)
        return [np.frombuffer(b"".join(map(self.known.__getitem__, parts)), np.int32) for parts in split]

    def decode(self, ids: np.ndarray) -> str:
        """The text of a row of ids; bytes that form no character become replacement characters."""
        return b"".join(map(self.raw.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


@lru_cache(maxsize=1)
def encoder_of(model_path: str) -> Encoder:
    """The vocabulary and the parts known so far, kept while a worker process lives."""
    return Encoder(model_path)


def encoded(text: str | Column, model_path: str) -> Column:
    """The ids of a text column as array<int>; a null or empty text has none."""
    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = encoder_of(model_path)
        for some in in_batches((x or "" for rows in in_slices(zip(batches)) for x, in rows), BATCH_CHARS):
            ids = encoder.encode(some)
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            yield pa.ListArray.from_arrays(ends, np.concatenate(ids))
    return encode(text)


def decoded(ids: str | Column, model_path: str) -> Column:
    """The text of an array<int> column of ids (null: null)."""
    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = encoder_of(model_path)
        for rows in batches:
            yield pd.Series([None if ids is None else encoder.decode(ids) for ids in rows], dtype=object)
    return decode(ids)


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's ids, their number, and whether decoding them gives the text back."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    rows = docs.withColumn("ids", encoded("text", piece_model()))
    # The vocabulary writes a space as U+2581, so that character comes back as a space.
    same = decoded("ids", piece_model()) == F.translate(F.coalesce("text", F.lit("")), "▁", " ")
    return rows.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", same.alias("round_trip"))
