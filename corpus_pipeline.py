"""From raw documents to token ids: the stages of a training corpus, each written before the next one reads it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoweave.llm.encoding import encoded
from geoweave.llm.mixing import mix
from geoweave.llm.pieces import piece_model
from geoweave.llm.quality_rules import passes, quality_ledger
from geoweave.llm.repeats import remove_repeats
from geoweave.llm.simhash import drop_near_duplicates
from geoweave.session import run_folder


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that fail no rule of the full quality policy."""
    renamed = docs.select(F.struct(*docs.columns).alias("doc"), "text")
    return quality_ledger(renamed).where(passes("full")).select("doc.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose fingerprints of 4-word shingles differ by 4 bits or fewer."""
    return drop_near_duplicates(docs, shingle=4, radius=4)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of over 50 words, or 400 bytes, that also start elsewhere; those left without a word go."""
    return with_length(remove_repeats(docs, n_words=51).where(F.col("text").rlike(r"[^ \x09-\x0D]")), docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One and a half times the words, with each source near its target weight."""
    return with_length(mix(docs), docs)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, with where it comes from."""
    return docs.select("doc_id", "source", "lang", encoded("text", piece_model()).alias("ids"))


def with_length(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """`rows` with n_chars, if the documents have it, brought in line with changed texts."""
    kinds = dict(docs.dtypes)
    return rows.withColumn("n_chars", F.length("text").cast(kinds["n_chars"])) if "n_chars" in kinds else rows


STAGES = [
    ("quality rules", keep_good_quality),
    ("simhash near-dedup", keep_one_of_near_duplicates),
    ("suffix-array dedup", cut_repeated_passages),
    ("source mixing", mix_sources),
    ("piece encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below `sf_dir`; each stage's result is a table in the shared folder."""
    folder = run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
