"""Language identification with error-correcting output codes.

Each language gets a codeword of several bits.  One linear classifier per bit,
over hashed letter groups of a text's words, learns to tell the languages with
a 1 there from those with a 0.  A text goes to the language whose codeword
costs least under the classifiers' loss, so a few wrong bits do no harm; when
the two best codewords cost nearly the same, the answer is marked ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoweave.llm.words import WordTable, class_sample, held_out, in_batches, letter_groups, text_sums, words
from geoweave.sources.tables import read_table

UNKNOWN = "und"


def codewords(n: int, bits: int = 31) -> np.ndarray:
    """A row of +1 and -1 for each of `n` classes; rows differ in many places and no column is constant.

    Up to five classes use every way to split them in two; more classes use
    the best of a fixed series of random codes.
    """
    if n < 2:
        return np.ones((n, 1))
    if n <= 5:
        return np.array([[1 if column >> i & 1 else -1 for column in range(1, 2 ** (n - 1))] for i in range(n)], float)
    rng, best, apart = np.random.default_rng(0), None, -1
    while apart < 1:
        for _ in range(200):
            code = rng.choice([-1.0, 1.0], (n, bits))
            code = code[:, np.abs(code.sum(0)) < n]
            nearest = ((code.shape[1] - code @ code.T) / 2 + np.eye(n) * bits).min()
            if nearest > apart:
                best, apart = code, nearest
        bits += 8
    return best


@dataclass
class LanguageModel:
    """Languages, their codewords, and per bit a weight for each bucket of letter groups."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    sizes: tuple[int, ...] = (1, 2, 3, 4)

    def table(self) -> WordTable:
        """Per word: the sum of its features' weights for each bit, and the number of features."""
        def compute(found: list[bytes]) -> np.ndarray:
            feature, owner = letter_groups(found, len(self.weights), self.sizes)
            starts = np.searchsorted(owner, np.arange(len(found)))
            count = np.diff(np.append(starts, len(owner)))
            return np.column_stack([np.add.reduceat(self.weights[feature], starts), count]).astype(np.float32)
        return WordTable(compute)

    def predict(self, texts: list[str], table: WordTable) -> list[tuple[str, float, bool]]:
        """Per text: language, certainty from 0 to 1, and whether the two best codewords cost nearly the same."""
        split = list(map(words, texts))
        total = text_sums(table.values[at] if len(at := table.find([w for x in split for w in x])) else np.zeros((0, 1)),
                          list(map(len, split)))
        out = []
        for text, sums in zip(texts, total):
            if not self.languages or not any(map(str.isalpha, text)):
                out.append((UNKNOWN, 0.0, False))
                continue
            cost = np.logaddexp(0, -self.code * (sums[:-1] / sums[-1] + self.bias)).sum(1)
            chance = np.exp(cost.min() - cost)
            chance /= chance.sum()
            order = np.argsort(-chance, kind="stable")
            close = len(order) > 1 and chance[order[1]] > 0.5 * chance[order[0]]
            out.append((self.languages[order[0]], float(chance[order[0]]), bool(close)))
        return out


def fit(texts: list[str], languages: list[str], buckets: int = 1 << 15, epochs: int = 8, rate: float = 30.0) -> LanguageModel:
    """Learn one logistic classifier per codeword bit from labelled texts."""
    names = sorted(set(languages))
    model = LanguageModel(names, codewords(len(names)), np.zeros((buckets, 0)), np.zeros(0))
    bits = model.code.shape[1]
    model.weights, model.bias = np.zeros((buckets, bits)), np.zeros(bits)
    rows = []
    for text in texts:
        found, times = np.unique(np.array(words(text), object), return_counts=True)
        if len(found):
            feature, owner = letter_groups(list(found), buckets, model.sizes)
            count = np.bincount(feature, times[owner])
            used = np.flatnonzero(count)
            rows.append((used, count[used] / count.sum()))
        else:
            rows.append((np.zeros(0, int), np.zeros(0)))
    target = model.code[[names.index(x) for x in languages]]
    rng = np.random.default_rng(1)
    for epoch in range(epochs):
        step = rate / (1 + epoch)
        for i in rng.permutation(len(rows)):
            used, share = rows[i]
            wrong = target[i] / (1 + np.exp(target[i] * (share @ model.weights[used] + model.bias)))
            model.weights[used] += step * share[:, None] * wrong
            model.bias += 0.001 * step * wrong
    return model


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """`docs` with lang_pred, score (0 to 1) and ambiguous, from the whole text alone.

    A text that is null or has no letter gets `und` with score 0.  Columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, ambiguous boolean")
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = shared.value
        table = model.table()
        for texts in batches:
            found = [x for batch in in_batches(x or "" for x in texts) for x in model.predict(batch, table)]
            yield pd.DataFrame(found, columns=["lang_pred", "score", "ambiguous"])

    rows = docs.withColumn("_language", predicted(F.col(text)))
    return rows.withColumns({c: F.col("_language")[c] for c in ("lang_pred", "score", "ambiguous")}).drop("_language")


def document_languages(spark: SparkSession, data_dir: str, per_language: int = 1500, longest: int = 20_000) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones.

    The classifiers learn from about `per_language` labelled texts of each of
    the 1,000 most frequent languages, none longer than `longest` characters,
    which bounds what the driver holds; all texts are classified whole.
    """
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", held_out("doc_id", 2, 4).alias("held_out"))
    labelled = docs.where(~F.col("held_out") & F.col("lang").isNotNull() & (F.length("text") <= longest)
                          & F.col("text").rlike(r"\p{L}"))
    sample = class_sample(labelled.select("doc_id", "text", "lang"), "lang", "doc_id", per_language)
    model = fit(sample["text"].tolist(), sample["lang"].tolist())
    return identify(docs.select("doc_id", "held_out", "text"), model).drop("text")
