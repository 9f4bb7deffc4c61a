"""A quality classifier: supervised embeddings of words and letter groups.

Every hashed feature has a learned vector.  A document is the mean of its
features' vectors, and a softmax over a linear layer gives its classes.
Besides each word and its letter groups, a word that repeats the one before it
counts as a feature, so text that says the same word again and again stands
out.  Vectors and layer are trained with stochastic gradient descent in numpy.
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


@dataclass
class QualityModel:
    """Feature vectors (the last is that of a repeated word), output layer and classes."""

    classes: list[int]
    vectors: np.ndarray
    layer: np.ndarray
    bias: np.ndarray
    sizes: tuple[int, ...] = (2, 3, 4)

    def features(self, found: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        return letter_groups(found, len(self.vectors) - 1, self.sizes)

    def table(self) -> WordTable:
        """Per word: the sum of its features' vectors, and the number of features."""
        def compute(found: list[bytes]) -> np.ndarray:
            feature, owner = self.features(found)
            starts = np.searchsorted(owner, np.arange(len(found)))
            count = np.diff(np.append(starts, len(owner)))
            return np.column_stack([np.add.reduceat(self.vectors[feature], starts), count]).astype(np.float32)
        return WordTable(compute)

    def chances(self, texts: list[str], table: WordTable) -> np.ndarray:
        """The chance of each class for each text; one without words gets what the bias alone says."""
        split = list(map(words, texts))
        at = table.find([w for x in split for w in x])
        lengths = list(map(len, split))
        vectors = np.zeros((len(texts), self.vectors.shape[1]))
        if len(at):
            of = np.repeat(np.arange(len(texts)), lengths)
            again = np.bincount(of[1:][(at[1:] == at[:-1]) & (of[1:] == of[:-1])], minlength=len(texts))
            total = text_sums(table.values[at], lengths)
            vectors = (total[:, :-1] + again[:, None] * self.vectors[-1]) / np.maximum(total[:, -1:] + again[:, None], 1)
        return softmax(vectors @ self.layer + self.bias)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def fit(texts: list[str], labels: list[int], buckets: int = 1 << 16, width: int = 8, epochs: int = 8,
        rate: float = 2.0) -> QualityModel:
    """Learn the vectors and the output layer from labelled texts."""
    rng = np.random.default_rng(3)
    classes = sorted(set(labels)) or [0, 1]
    model = QualityModel(classes, rng.normal(0, 0.1, (buckets + 1, width)), np.zeros((width, len(classes))),
                         np.zeros(len(classes)))
    rows = []
    for text in texts:
        own = words(text)
        found = sorted(set(own))
        if not found:
            rows.append((np.zeros(0, int), np.zeros(0)))
            continue
        place = dict(zip(found, range(len(found))))
        at = np.fromiter(map(place.__getitem__, own), np.int64, len(own))
        feature, owner = model.features(found)
        count = np.bincount(np.append(feature, buckets),
                            np.append(np.bincount(at)[owner], (at[1:] == at[:-1]).sum()), minlength=buckets + 1)
        used = np.flatnonzero(count)
        rows.append((used, count[used] / count.sum()))
    target = np.array([[float(x == c) for c in classes] for x in labels])
    for epoch in range(epochs):
        step = rate / (1 + epoch)
        for i in rng.permutation(len(rows)):
            used, share = rows[i]
            mean = share @ model.vectors[used]
            wrong = target[i] - softmax(mean @ model.layer + model.bias)
            pull = model.layer @ wrong
            model.layer += step * np.outer(mean, wrong)
            model.bias += 0.01 * step * wrong
            model.vectors[used] += 20 * step * share[:, None] * pull
    return model


def score_quality(docs: DataFrame, model: QualityModel, good: int = 1, text: str = "text") -> DataFrame:
    """`docs` with score: the chance, from 0 to 1, that the whole text is of class `good`.

    Null and empty texts get the model's chance for a text without words; a model that never saw
    `good` gives 0.  A column named score is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = shared.value
        table = model.table()
        for texts in batches:
            found = [model.chances(batch, table) for batch in in_batches(x or "" for x in texts)]
            chance = np.concatenate(found) if found else np.zeros((0, len(model.classes)))
            yield pd.Series(chance[:, model.classes.index(good)] if good in model.classes else np.zeros(len(chance)))

    return docs.withColumn("score", scored(F.col(text)))


def document_quality(spark: SparkSession, data_dir: str, per_class: int = 2500, longest: int = 20_000) -> DataFrame:
    """A quality score for every document, learned from three quarters of the labelled ones.

    Training takes about `per_class` labelled texts of each class, none longer than `longest` characters,
    which bounds the labels sent to the executors and the texts held by the driver; all texts are scored whole.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", held_out("doc_id", 2, 4).alias("held_out"))
    labels = read_table(spark, data_dir, "labels").where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
    labels = labels.where(~held_out("doc_id", 2, 4)).select("doc_id", F.col("quality").cast("int").alias("quality"))
    drawn = class_sample(labels, "quality", "doc_id", per_class).drop_duplicates("doc_id")
    known = spark.createDataFrame(drawn, "doc_id long, quality int")
    sample = docs.where(~F.col("held_out") & (F.length("text") <= longest)).join(F.broadcast(known), "doc_id").select(
        "doc_id", "text", "quality").toPandas().sort_values(["doc_id", "text"])
    model = fit(sample["text"].tolist(), sample["quality"].tolist())
    return score_quality(docs, model).select(
        "doc_id", "held_out", "score", F.when(F.col("score") >= 0.7, 1).otherwise(0).alias("predicted"))
