"""Text likelihood by a word bigram model with deleted interpolation.

The chance of a word is a mixture of how often it follows the word before it
and how often it occurs at all.  How far to trust the first part depends on how
well the earlier word is known, so contexts fall into buckets by frequency and
each bucket has its own weight.  The weights come from expectation-maximisation
on held-out counts: every training token is judged by the counts without it.

Counts never meet in one place.  Documents are dealt to blocks; each block asks
for the totals of the words and word pairs that it holds, and the tasks that
own those keys answer.  From the answers each block first adds up its held-out
counts for the weights, and then scores its texts.  Keys travel as packed arrays of 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoweave.llm.mixing import word_count
from geoweave.llm.words import held_out
from geoweave.sources.tables import read_table

SMOOTHING = 0.1
START, END = np.uint64(1), np.uint64(2)
BLOCK_TOKENS = 3_000_000
STEPS = 20


def token_hashes(text: str | None) -> np.ndarray:
    """The start mark, then a hash for each lower-cased word, then the end mark."""
    found = (text or "").encode("utf-8", "replace").lower().split()
    out = np.empty(len(found) + 2, np.uint64)
    out[0], out[-1] = START, END
    out[1:-1] = np.fromiter(map(xxhash.xxh64_intdigest, found), np.uint64, len(found))
    return out


def pair_keys(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """One hash for each pair of neighbours."""
    h = before * np.uint64(0x9E3779B97F4A7C15) + word
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def bucket(context: np.ndarray) -> np.ndarray:
    """The frequency bucket of contexts seen so many times: one for each power of two."""
    return np.log2(np.maximum(context, 1)).astype(np.int64)


def mixture_weights(cells: pd.DataFrame, per_count: float, rounds: int = 100) -> np.ndarray:
    """The bigram's weight in each bucket, by expectation-maximisation.

    `cells` counts held-out tokens by bucket and `ratio`, the logarithm (base
    10, in steps) of the bigram estimate over the word's smoothed count;
    `per_count` is the chance that one count stands for.  A ratio of null
    means that the pair was not seen.
    """
    weights = np.zeros(64)
    for b, own in cells.groupby("bucket"):
        odds = np.where(own["ratio"].isna(), 0, 10 ** (own["ratio"].fillna(0) / STEPS)) / per_count
        n, weight = own["n"].to_numpy(float), 0.5
        for _ in range(rounds):
            weight = float((n * weight * odds / (weight * odds + 1 - weight)).sum() / n.sum())
        weights[int(b)] = min(weight, 0.999)
    for b in range(1, 64):  # a bucket without held-out tokens takes the one below
        if not (cells["bucket"] == b).any():
            weights[b] = weights[b - 1]
    return weights


def block_keys(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Keys of a block's tokens and of its word pairs, in order of the texts."""
    word = np.concatenate([t[1:] for t in texts])
    return word, pair_keys(np.concatenate([t[:-1] for t in texts]), word)


def packed(keys: np.ndarray) -> bytes:
    """Sorted keys as the steps between them, each in as few bytes as the largest needs."""
    steps = np.diff(keys, prepend=np.uint64(0)).astype("<u8")
    rest = int(steps[1:].max(initial=0))
    width = max(1, -(-rest.bit_length() // 8))
    return bytes([width]) + steps[:1].tobytes() + steps[1:].view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def unpacked(data: bytes) -> np.ndarray:
    """The keys that `packed` was given."""
    width = data[0]
    steps = np.zeros((1 + (len(data) - 9) // width, 8), np.uint8)
    steps[0] = np.frombuffer(data[1:9], np.uint8)
    steps[1:, :width] = np.frombuffer(data[9:], np.uint8).reshape(-1, width)
    return np.cumsum(steps.view("<u8").ravel(), dtype=np.uint64)


def packed_counts(counts: np.ndarray) -> bytes:
    """How many counts there are, each in one byte, and those of 255 or more written out at the end."""
    small = np.minimum(counts, 255).astype(np.uint8)
    return len(counts).to_bytes(8, "little") + small.tobytes() + counts[small == 255].astype("<i8").tobytes()


def unpacked_counts(data: bytes) -> np.ndarray:
    """The counts that `packed_counts` was given."""
    n = int.from_bytes(data[:8], "little")
    counts = np.frombuffer(data[8:8 + n], np.uint8).astype(np.int64)
    counts[counts == 255] = np.frombuffer(data[8 + n:], "<i8")
    return counts


def score_texts(docs: DataFrame, learn: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every row by a model of the rows whose boolean column `learn` is true.

    Returns key, learn, n_tokens (words and the end mark), n_known (tokens that
    the training rows have), train_tokens, base_score (the smoothed word
    frequencies alone) and score, both base-10 logarithms of the text's
    probability.  A null or empty text is the end mark alone.  Without training
    rows every text scores 0.
    """
    rows = docs.select(F.col(key).cast("string").alias("key"), F.col(learn).alias("learn"), F.col(text).alias("text"))
    blocks = 1 + (rows.agg(F.sum(word_count("text") + 1)).first()[0] or 0) // BLOCK_TOKENS
    rows = rows.withColumn("block", F.pmod(F.xxhash64("key", "text"), F.lit(blocks)))
    rows = rows.repartition(int(blocks), "block")

    def ask(block: pd.DataFrame) -> pd.DataFrame:
        """The block's distinct keys, dealt to their owners, with its own training counts."""
        texts = [token_hashes(x) for x in block["text"]]
        word, pair = block_keys(texts)
        taught = np.repeat(block["learn"].to_numpy(bool), [len(t) - 1 for t in texts])
        keys = np.concatenate([word, pair])
        keys, at = np.unique(keys, return_inverse=True)
        times = np.bincount(at, np.concatenate([taught, taught]), minlength=len(keys)).astype(np.int64)
        cuts = np.searchsorted(keys, owner_starts(blocks))
        return pd.DataFrame([(i, block["block"].iloc[0], packed(keys[a:b]), packed_counts(times[a:b]))
                             for i, (a, b) in enumerate(zip(cuts, np.append(cuts[1:], len(keys)))) if a < b],
                            columns=["owner", "block", "keys", "times"])

    def answer(asked: pd.DataFrame) -> pd.DataFrame:
        """The totals of the keys that each block asked for, in the order of its own keys."""
        each = list(map(unpacked, asked["keys"]))
        sizes, keys = list(map(len, each)), np.concatenate(each)
        times = np.concatenate(list(map(unpacked_counts, asked["times"])))
        _, at = np.unique(keys, return_inverse=True)
        sums = np.bincount(at, times)[at].astype(np.int64)
        parts = np.split(sums, np.cumsum(sizes)[:-1])
        return pd.DataFrame({"block": asked["block"], "owner": asked["owner"], "totals": list(map(packed_counts, parts))})

    def look_up(block: pd.DataFrame, answers: pd.DataFrame) -> tuple[np.ndarray, ...]:
        """How often the training rows have each token, its pair and its context; and the number of tokens by text."""
        texts = [token_hashes(x) for x in block["text"]]
        word, pair = block_keys(texts)
        _, at = np.unique(np.concatenate([word, pair]), return_inverse=True)
        sums = np.concatenate(list(map(unpacked_counts, answers.sort_values("owner")["totals"])))[at]
        times, together = sums[:len(word)], sums[len(word):]
        sizes = np.array([len(t) - 1 for t in texts])
        context = np.append(0, times[:-1])
        context[np.cumsum(sizes) - sizes] = times[-1]  # the end mark's count: a text starts as often as it ends
        return times, together, context, sizes

    def tally(block: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        """The block's training tokens by bucket and ratio; their number is in bucket -1, that of distinct ones in -2."""
        *found, sizes = look_up(block, answers)
        times, together, context = (x[np.repeat(block["learn"].to_numpy(bool), sizes)] for x in found)
        totals = pd.DataFrame({"bucket": [-1, -2], "ratio": np.nan, "n": [len(times), (1 / times).sum()]})
        judged = context > 1
        times, together, context = times[judged] - 1, together[judged] - 1, context[judged] - 1
        ratio = np.full(len(times), np.nan)
        again = together > 0
        ratio[again] = np.round(STEPS * np.log10(together[again] / context[again] / (times[again] + SMOOTHING)))
        cells = pd.DataFrame({"bucket": bucket(context), "ratio": ratio, "n": 1.0})
        return pd.concat([totals, cells.groupby(["bucket", "ratio"], dropna=False, as_index=False).sum()])

    def fit(cells: pd.DataFrame) -> pd.DataFrame:
        """The number of training tokens, the smoothed one, and the weight of each bucket."""
        total, distinct = (round(cells.loc[cells["bucket"] == b, "n"].sum()) for b in (-1, -2))
        everything = total + SMOOTHING * (distinct + 1)
        weights = mixture_weights(cells[cells["bucket"] >= 0], 1 / everything)
        return pd.DataFrame({"model": [np.array([total, everything, *weights]).tobytes()]})

    def score(block: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        total, everything, *weights = np.frombuffer(answers["model"].iloc[0])
        weights = np.array(weights)
        times, together, context, sizes = look_up(block, answers)
        starts = np.cumsum(sizes) - sizes
        base = (times + SMOOTHING) / everything
        weight = np.where(context > 0, weights[bucket(context)], 0)
        mixed = weight * together / np.maximum(context, 1) + (1 - weight) * base
        add = lambda x: np.add.reduceat(x, starts)
        return pd.DataFrame({
            "key": block["key"], "learn": block["learn"], "n_tokens": sizes,
            "n_known": add((times > 0).astype(np.int64)), "train_tokens": int(total),
            "base_score": add(np.log10(base)), "score": add(np.log10(mixed))})

    kind = docs.schema[key].dataType.simpleString()
    answers = rows.groupBy("block").applyInPandas(ask, "owner long, block long, keys binary, times binary").groupBy(
        "owner").applyInPandas(answer, "block long, owner long, totals binary")
    cells = rows.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(
        tally, "bucket long, ratio double, n double").groupBy("bucket", "ratio").agg(F.sum("n").alias("n"))
    # Learned within the same query, so that the texts are dealt to their blocks only once.
    model = F.broadcast(cells.groupBy().applyInPandas(fit, "model binary"))
    scored = rows.groupBy("block").cogroup(answers.crossJoin(model).groupBy("block")).applyInPandas(
        score, "key string, learn boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
    return scored.withColumn("key", F.col("key").cast(kind)).withColumnsRenamed({"key": key, "learn": learn})


def owner_starts(owners: int) -> np.ndarray:
    """The first key of each owner, when hashes are dealt out in equal ranges."""
    return np.array([(i << 64) // owners for i in range(owners)], np.uint64)


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is to a model learned from nine tenths of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", (~held_out("doc_id", 0, 10)).alias("taught"))
    return score_texts(docs, "taught").select(
        "doc_id", (~F.col("taught")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
