"""Which tokens of two vocabularies stand for the same bytes of a text.

Each vocabulary cuts a text at its own places.  The offsets where tokens of
both end are found by a hash-set intersection of two dictionaries, from each
token's end to its place; between two such offsets lies a group, the shortest
run of tokens that both vocabularies spell with the same bytes.  Within a group,
two tokens are linked if their bytes overlap.  No token of either reaches from one
word into the next, so words are lined up once and looked up when they come again.

How telling a link is depends on the whole corpus: the documents that hold it
are counted.  Texts are read once, in blocks.  A block asks for the totals of
the distinct pairs that it holds, so messages don't grow with repeated pairs.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, count, pairwise

import numpy as np
import pandas as pd
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoweave.llm.words import in_batches
from geoweave.session import run_folder
from geoweave.sources.tables import read_table

# How the byte-level vocabulary splits a text before it joins bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A stretch that both vocabularies encode alone: it ends where a space or a line break follows a visible character.
PART = re.compile(r"[ \n]\s*\S*(?:[^\S \n]\s*\S*)*")
BLOCK_CHARS = 3_000_000
KEPT_PARTS = 400_000
KEPT_CHARS = 16_000_000
PARTS_AT_ONCE = 50_000


def byte_letters() -> dict[int, int]:
    """Code point to byte for byte-level vocabularies: visible Latin-1 letters stand for themselves, other bytes follow from 256."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {b: b for b in plain} | {256 + i: b for i, b in enumerate(rest)}


class Aligner:
    """A byte-level vocabulary (a, a tokenizers JSON file) and a SentencePiece one (b, a model file)."""

    def __init__(self, byte_path: str, piece_path: str):
        with open(byte_path, encoding="utf-8") as file:
            described = json.load(file)
        special = {t["content"] for t in described["added_tokens"]}
        letters = byte_letters()
        a_bytes = {i: bytes(letters[ord(c)] for c in token)
                   for token, i in described["model"]["vocab"].items() if token not in special}
        self.a = tiktoken.Encoding("bytes", pat_str=SPLIT, special_tokens={},
                                   mergeable_ranks={token: i for i, token in a_bytes.items()})
        self.b = sentencepiece.SentencePieceProcessor(model_file=piece_path)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(pieces)]
        self.a_size = np.zeros(max(a_bytes) + 1, np.int64)
        self.a_size[list(a_bytes)] = list(map(len, a_bytes.values()))
        self.b_size = np.array(list(map(len, self.b_bytes)))
        # Each id in decimal with each of the marks that may follow it.
        self.spelt = [b"%d%c" % (i, mark) for i in range(max(len(self.a_size), len(pieces))) for mark in b",|;"]
        self.spelt_size = np.array(list(map(len, self.spelt)))
        self.forget()

    def forget(self) -> None:
        """Start without known parts."""
        self.at: dict[str, int] = {}
        self.chars = 0
        self.groups_of: list[bytes] = []
        self.counts, self.links = np.zeros((0, 4), np.int32), np.zeros(0, np.int64)

    def find(self, parts: list[str]) -> np.ndarray:
        """The place of each part in `groups_of` and `counts` (tokens of a and b, groups, links); valid until the next call.

        `links` holds the links of all parts, one part after the other.
        """
        if len(self.at) > KEPT_PARTS or self.chars > KEPT_CHARS:
            self.forget()
        new = list(set(parts).difference(self.at))
        counts, links = [self.counts], [self.links]
        for i in range(0, len(new), PARTS_AT_ONCE):
            groups = self.groups(new[i:i + PARTS_AT_ONCE])
            found, sizes = groups.links()
            self.groups_of += self.spell(groups)
            counts.append(np.stack([groups.a_held, groups.b_held, groups.held, sizes], 1).astype(np.int32))
            links.append(found)
        self.counts, self.links = np.concatenate(counts), np.concatenate(links)
        self.at.update(zip(new, range(len(self.at), len(self.at) + len(new))))
        self.chars += sum(map(len, new))
        return np.fromiter(map(self.at.__getitem__, parts), np.int64, len(parts))

    def groups(self, parts: list[str]) -> Groups:
        """The groups of some parts in a row; a part that b doesn't spell byte by byte has none."""
        # Behind a line break a part gets no space of its own; the first two ids stand for that space and the break.
        b = [ids[2:] for ids in self.b.encode(["\n" + part for part in parts], num_threads=1)]
        same = [b"".join(map(self.b_bytes.__getitem__, ids)) == part.encode("utf-8", "replace") for part, ids in zip(parts, b)]
        a = [self.a.encode_ordinary(part) if kept else [] for part, kept in zip(parts, same)]
        b = [ids if kept else [] for ids, kept in zip(b, same)]
        a_held, b_held = (np.fromiter(map(len, x), np.int64, len(parts)) for x in (a, b))
        a, b = (np.fromiter(chain.from_iterable(x), np.int64, n.sum()) for x, n in ((a, a_held), (b, b_held)))
        a_ends, b_ends = self.a_size[a].cumsum(), self.b_size[b].cumsum()
        a_at, b_at = dict(zip(a_ends.tolist(), count(1))), dict(zip(b_ends.tolist(), count(1)))
        common = list(filter(b_at.__contains__, a_at))  # in order, as the ends of a are
        a_cuts, b_cuts = (np.fromiter(map(at.__getitem__, common), np.int64, len(common)) for at in (a_at, b_at))
        return Groups(a, b, a_ends, b_ends, a_cuts, b_cuts, a_held, b_held)

    def spell(self, g: Groups) -> list[bytes]:
        """The groups of each part as `a1,a2|b1;a3|b2,b3;`."""
        codes = np.empty(len(g.a) + len(g.b), np.int64)
        a_marks, b_marks = np.zeros(len(g.a), np.int64), np.zeros(len(g.b), np.int64)
        a_marks[g.a_cuts - 1], b_marks[g.b_cuts - 1] = 1, 2
        b_before = np.concatenate([[0], g.b_cuts])[:-1]
        codes[np.arange(len(g.a)) + np.repeat(b_before, np.diff(g.a_cuts, prepend=0))] = g.a * 3 + a_marks
        codes[np.arange(len(g.b)) + np.repeat(g.a_cuts, np.diff(g.b_cuts, prepend=0))] = g.b * 3 + b_marks
        text = b"".join(map(self.spelt.__getitem__, codes.tolist()))
        ends = before(self.spelt_size[codes])[before(g.a_held + g.b_held)].tolist()
        return [text[start:end] for start, end in pairwise(ends)]


class Groups:
    """The ids of some parts in a row, where their tokens end, and how many tokens lie before the end of each group.

    `a_held`, `b_held` and `held` are the numbers of tokens and groups of each part.
    """

    def __init__(self, a: np.ndarray, b: np.ndarray, a_ends: np.ndarray, b_ends: np.ndarray,
                 a_cuts: np.ndarray, b_cuts: np.ndarray, a_held: np.ndarray, b_held: np.ndarray):
        self.a, self.b, self.a_ends, self.b_ends, self.a_cuts, self.b_cuts = a, b, a_ends, b_ends, a_cuts, b_cuts
        self.a_held, self.b_held = a_held, b_held
        self.held = np.diff(np.searchsorted(a_cuts, a_held.cumsum(), "right"), prepend=0)

    def slices(self) -> list[list[dict[str, np.ndarray]]]:
        """The ids of each group of each part."""
        found = [{"a": x, "b": y} for x, y in zip(np.split(self.a, self.a_cuts)[:-1], np.split(self.b, self.b_cuts)[:-1])]
        return [found[start:end] for start, end in pairwise(before(self.held).tolist())]

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Every link as one number, the id of a in the upper half and that of b in the lower, and how many each part has.

        Each stretch between neighbouring ends of either vocabulary lies in one token of both, and makes their link.
        """
        ends = np.union1d(self.a_ends, self.b_ends)
        found = self.a[np.searchsorted(self.a_ends, ends)] << 32 | self.b[np.searchsorted(self.b_ends, ends)]
        part_ends = np.concatenate([[0], self.a_ends])[self.a_held.cumsum()]
        return found, np.diff(np.searchsorted(ends, part_ends, "right"), prepend=0)


def before(sizes: np.ndarray) -> np.ndarray:
    """The sum of the sizes before each place, and at last that of all."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of the ranges that start at `starts` and have `sizes` numbers."""
    return np.arange(sizes.sum()) + np.repeat(starts - before(sizes)[:-1], sizes)


@lru_cache(maxsize=1)
def aligner_of(byte_path: str, piece_path: str) -> Aligner:
    """The vocabularies and the parts known so far, kept while a worker process lives."""
    return Aligner(byte_path, piece_path)


FOUND = ("n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, block long, parts binary, "
         "pairs array<long>, holders array<long>, part_links binary, part_sizes binary")


def align_tokens(docs: DataFrame, byte_path: str, piece_path: str, text: str = "text") -> DataFrame:
    """The columns of `docs` without the text, and per row how the tokens of both vocabularies line up.

    n_a, n_b: tokens; n_groups: groups; n_links: links; groups_sha256: digest of the groups as
    `Aligner.spell` writes them.  A pair's count is the number of rows that hold it linked;
    n_best: links whose count is the highest that their first token has with any other;
    count_sum: the sum of the counts over all links.

    A null or empty text, or one that a vocabulary changes, has no tokens: zeros and an empty
    digest.  Repeated rows count as often as they occur.  Columns of the names above are replaced.
    """
    @F.pandas_udf(FOUND)
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        aligner = aligner_of(byte_path, piece_path)
        block = TaskContext.get().partitionId() << 32
        for texts in batches:
            parts = []
            for batch in in_batches((x or "" for x in texts), BLOCK_CHARS):
                parts.append(align_block(aligner, batch, block))
                block += 1
            yield pd.concat(parts)

    kept = [c for c in docs.columns if c != text]
    folder = run_folder(docs.sparkSession, "alignment")
    rows = docs.select(F.struct(*kept, F.lit(0).alias("_")).alias("row"), found(F.col(text)).alias("found"))
    rows.select("row", "found.*", F.monotonically_increasing_id().alias("at")).write.parquet(folder)
    rows = docs.sparkSession.read.parquet(folder)

    asked = rows.where("pairs IS NOT NULL").select("block", F.posexplode(F.arrays_zip("pairs", "holders")).alias("place", "pair"))
    asked = asked.select("block", "place", F.col("pair.pairs").alias("pair"), F.col("pair.holders").alias("holders"))
    totals = asked.groupBy("pair").agg(F.sum("holders").alias("total"))
    # One window holds the partners of one token, at most as many as the other vocabulary has.
    highest = F.max("total").over(Window.partitionBy(F.shiftright("pair", 32)))
    totals = totals.select("pair", "total", (F.col("total") == highest).alias("best"))
    answers = asked.join(totals, "pair").select(F.col("block").alias("asker"), "place", "total", "best")

    def add_up(texts: pd.DataFrame, answer: pd.DataFrame) -> pd.DataFrame:
        answer = answer.sort_values("place")
        first = texts.loc[texts["part_links"].notna()].iloc[0]
        links, ends = np.frombuffer(first["part_links"], np.uint32), before(np.frombuffer(first["part_sizes"], np.uint32))
        # Of each part first, then of each text.
        total, best = (np.diff(before(answer[c].to_numpy(np.int64)[links])[ends]) for c in ("total", "best"))
        parts = [np.frombuffer(x, np.uint32) for x in texts["parts"]]
        return pd.DataFrame({"at": texts["at"], "count_sum": [total[x].sum() for x in parts],
                             "n_best": [best[x].sum() for x in parts]})

    sums = rows.where("n_links > 0 OR pairs IS NOT NULL").select("block", "at", "parts", "part_links", "part_sizes")
    sums = sums.groupBy("block").cogroup(answers.groupBy("asker")).applyInPandas(
        add_up, "at long, count_sum long, n_best long")
    measured = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    out = rows.drop("parts", "pairs", "holders", "part_links", "part_sizes", "block").join(sums, "at", "left").fillna(0, ["n_best", "count_sum"])
    return out.select(*[F.col("row")[c].alias(c) for c in kept if c not in measured], *measured)


def align_block(aligner: Aligner, texts: list[str], block: int) -> pd.DataFrame:
    """The rows of one block; its distinct parts and pairs, and how many texts hold each pair, stand in the first row."""
    split = [PART.findall(" " + text) if text else [] for text in texts]
    at = aligner.find(list(chain.from_iterable(split)))
    sizes = np.array(list(map(len, split)))
    del split
    # A text with a part that isn't spelt byte by byte has no tokens.
    whole = np.diff(before(aligner.counts[at, 0] == 0)[before(sizes)]) == 0
    at, sizes = at[np.repeat(whole, sizes)], sizes * whole
    ends = before(sizes)
    counts = np.stack([np.diff(before(column)[ends]) for column in aligner.counts[at].T], 1)
    places = at.tolist()
    spelt = [b"".join(map(aligner.groups_of.__getitem__, places[start:end]))[:-1] for start, end in pairwise(ends.tolist())]

    parts, place = np.unique(at, return_inverse=True)
    part_sizes = aligner.counts[parts, 3].astype(np.int64)
    pairs, part_links = np.unique(aligner.links[ranges(before(aligner.counts[:, 3])[parts], part_sizes)], return_inverse=True)
    holders = np.zeros(len(pairs), np.int64)
    held = part_links[ranges(before(part_sizes)[place], part_sizes[place])]
    for start, end in pairwise(before(counts[:, 3]).tolist()):
        holders[held[start:end]] += 1  # once for a text, however often it holds the pair

    out = pd.DataFrame(counts, columns=["n_a", "n_b", "n_groups", "n_links"])
    out["groups_sha256"] = [hashlib.sha256(x).hexdigest() if x else "" for x in spelt]
    out["block"] = block
    place = place.astype(np.uint32)
    out["parts"] = [place[start:end].tobytes() for start, end in pairwise(ends.tolist())]
    rest = [None] * (len(texts) - 1)
    out["pairs"], out["holders"] = [pairs, *rest], [holders, *rest]
    out["part_links"], out["part_sizes"] = ([x.astype(np.uint32).tobytes(), *rest] for x in (part_links, part_sizes))
    return out


def token_groups(docs: DataFrame, byte_path: str, piece_path: str, text: str = "text") -> DataFrame:
    """`docs` with groups, the ids of both vocabularies in each group; none where `align_tokens` finds no tokens."""
    @F.pandas_udf("array<struct<a: array<int>, b: array<int>>>")
    def groups(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        aligner = aligner_of(byte_path, piece_path)
        for texts in batches:
            split = [PART.findall(" " + text) if text else [] for text in texts]
            parts = list(set(chain.from_iterable(split)))
            known = dict(zip(parts, aligner.groups(parts).slices()))
            found = [[known[part] for part in some] for some in split]
            yield pd.Series([list(chain.from_iterable(some)) if all(some) else [] for some in found])

    return docs.withColumn("groups", groups(F.col(text)))


def document_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the byte-level and the piece vocabulary in the folder that TOKENIZER_DIR names line up in every document."""
    docs, folder = read_table(spark, data_dir, "documents").select("doc_id", "text"), os.environ["TOKENIZER_DIR"]
    return align_tokens(docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
