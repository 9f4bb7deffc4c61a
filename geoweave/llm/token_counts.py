"""Exact token counts of every prefix of a text, for budgets and cuts without encoding again.

The count at a prefix is one more than the count at the shorter prefix that
its last piece starts from (see `pieces`), so one pass over a text gives the
counts at all its prefixes.  Parts of a text that occur again (most words do)
are counted once per Python process and kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoweave.llm.pieces import Pieces, piece_model
from geoweave.llm.words import in_batches
from geoweave.sources.tables import read_table

KEPT_PARTS = 600_000


class PrefixCounter:
    """Counts tokens with one vocabulary and keeps what it has worked out for frequent parts."""

    def __init__(self, path: str):
        self.pieces = Pieces(path)
        self.tails = {text[i:] for text in self.pieces.id for i in range(len(text))}
        self.total: dict[str, int] = {}

    def walk(self, parts: list[str]) -> Iterator[tuple[str, list[int]]]:
        """Each part with the token counts at its prefixes: position i holds the count of its first i characters.

        A part goes on from the prefix that it shares with the part before it, so sorted parts cost least.
        The list is reused: copy what is to be kept.
        """
        known, tails, pairs, follows = self.pieces.id, self.tails, self.pieces.pairs, self.pieces.follows
        counts, last, done = [0], [""], ""
        for part in parts:
            same = 0
            for a, b in zip(done, part):
                if a != b:
                    break
                same += 1
            del counts[same + 1:], last[same + 1:]
            for end in range(same + 1, len(part) + 1):
                for start in range(end - 1, -1, -1):
                    piece = part[start:end]
                    if piece in known:
                        size = 1
                    elif start == end - 1:
                        size = len(piece.encode("utf-8", "replace"))
                    elif piece in tails:
                        continue
                    else:
                        raise AssertionError(f"no piece ends at {end} of {part!r}")
                    before = last[start]
                    fits = pairs.get((before, piece))
                    if fits or fits is None and follows(before, piece):
                        last.append(piece)
                        counts.append(counts[start] + size)
                        break
            done = part
            yield part, counts

    def totals(self, parts: list[str]) -> list[int]:
        """The tokens of each part."""
        total = self.total
        if len(total) > KEPT_PARTS:
            total.clear()
        for part, counts in self.walk(sorted(set(parts).difference(total))):
            total[part] = counts[-1]
        return list(map(total.__getitem__, parts))

    def count(self, text: str) -> int:
        """Tokens of the whole text."""
        return sum(self.totals(self.pieces.parts(text)))

    def prefixes(self, text: str) -> np.ndarray:
        """Tokens of every prefix: position i holds the count for the first i characters."""
        parts = self.pieces.parts(text)
        before = np.concatenate([[0], np.cumsum(self.totals(parts))]).astype(np.int64)
        inner = [np.add(counts[1:], base) for (_, counts), base in zip(self.walk(parts), before)]
        found = np.concatenate(inner) if inner else np.zeros(1, np.int64)
        return np.concatenate([[0], found[1:]])  # the space in front isn't a character of the text

    def fitting(self, texts: list[str], limit: int) -> Iterator[tuple[int, int]]:
        """The tokens of each text, and how many of its first characters hold at most `limit` tokens."""
        split = [self.pieces.parts(text) for text in texts]
        totals = iter(self.totals([part for parts in split for part in parts]))
        for text, parts in zip(texts, split):
            own = list(islice(totals, len(parts)))
            n, at, used = sum(own), len(text), 0
            if n > limit:
                at = -1  # the space in front isn't a character of the text
                for part, tokens in zip(parts, own):
                    if used + tokens > limit:
                        _, inside = next(self.walk([part]))
                        at += max(i for i, k in enumerate(inside) if used + k <= limit)
                        break
                    used, at = used + tokens, at + len(part)
            yield n, max(0, at)


def count_tokens(docs: DataFrame, model_path: str, limit: int, text: str = "text") -> DataFrame:
    """`docs` with n_tokens, and fit_chars: the length of the longest run of first characters
    whose own encoding, and that of every shorter cut in the same word, holds at most `limit` tokens.

    A null or empty text has no tokens.  Columns of these names are replaced; all rows stay.
    """
    @F.pandas_udf("n_tokens long, fit_chars long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        counter = PrefixCounter(model_path)
        for texts in batches:
            found = [x for batch in in_batches(x or "" for x in texts) for x in counter.fitting(batch, limit)]
            yield pd.DataFrame(found, columns=["n_tokens", "fit_chars"])

    rows = docs.withColumn("_counted", counted(F.col(text)))
    return rows.withColumns({c: F.col("_counted")[c] for c in ("n_tokens", "fit_chars")}).drop("_counted")


def document_token_counts(spark: SparkSession, data_dir: str, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over the context limit."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return count_tokens(docs, piece_model(), limit).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"), "fit_chars")
