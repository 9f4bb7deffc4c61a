"""Quality rules kept as a ledger: measure a text once, store which rules it fails as bits of one number.

A policy is a version of which rules count.  Changing it, or asking what each
of its rules costs, works on the stored bits and never reads the texts again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoweave.llm.words import words
from geoweave.sources.tables import read_table

MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_capitals", "n_letters"]

#: Each rule's name and the measurements that fail it; a rule's place is its bit, so new rules go to the end.
RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "capitals": "100 * n_capitals > 40 * n_letters",
}

#: Versions of the policy: the rules whose failure rejects a text.
POLICIES = {
    "base": ["few_words", "repeated_words"],
    "full": list(RULES),
}

SPACES, SYMBOLS = b" \t\n\r\x0b\x0c", b"#*$%&|<>"
CAPITALS, SMALL = bytes(range(65, 91)), bytes(range(97, 123))


def repeated_words(found: list[bytes], width: int = 3) -> int:
    """How many words lie in a window of `width` words that the text holds twice or more."""
    if len(found) <= width:
        return 0
    place: dict[bytes, int] = {}
    at = np.fromiter((place.setdefault(w, len(place)) for w in found), np.int64, len(found))
    window = at
    for k in range(1, width):
        _, window, times = np.unique(window[:-1] * len(place) + at[k:], return_inverse=True, return_counts=True)
    again = times[window] > 1
    covered = np.zeros(len(found), bool)
    for k in range(width):
        covered[k:len(found) - width + 1 + k] |= again
    return int(covered.sum())


def measure(text: str | None) -> tuple[int, ...]:
    """The values of MEASURES for one text; a null text has none of anything."""
    data = (text or "").encode("utf-8", "replace")
    found = words(text)
    lines = [line for line in data.split(b"\n") if line.strip()]
    without = [len(data) - len(data.translate(None, drop)) for drop in (SPACES, SYMBOLS, CAPITALS, SMALL)]
    return (len(found), len(text or "") - without[0], without[1], len(lines), len(lines) - len(set(lines)),
            repeated_words(found), without[2], without[2] + without[3])


def quality_ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """`docs` with each measurement and `failures`, one bit for each failed rule.

    Null and empty texts fail `few_words` alone.  Columns of these names are replaced; all rows stay.
    """
    @F.pandas_udf(", ".join(f"{m} long" for m in MEASURES))
    def measured(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([measure(x) for x in texts], columns=MEASURES)

    rows = docs.withColumn("_measured", measured(F.col(text)))
    rows = rows.withColumns({m: F.col("_measured")[m] for m in MEASURES}).drop("_measured")
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(0).cast("long") for i, rule in enumerate(RULES.values())]
    return rows.withColumn("failures", sum(bits[1:], bits[0]))


def mask(policy: str) -> int:
    """The bits of the rules that count in a version of the policy."""
    return sum(1 << i for i, rule in enumerate(RULES) if rule in POLICIES[policy])


def passes(policy: str) -> Column:
    """Whether a ledger row fails no rule of the policy."""
    return F.col("failures").bitwiseAND(F.lit(mask(policy))) == 0


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """Per rule of the policy: rows that fail it, and rows that would be kept if only this rule were dropped."""
    counted = F.col("failures").bitwiseAND(F.lit(mask(policy)))
    rules = [(name, 1 << i) for i, name in enumerate(RULES) if name in POLICIES[policy]]
    sums = ledger.agg(*[F.count_if(test).alias(f"{kind}_{name}") for name, bit in rules for kind, test in (
        ("failed", counted.bitwiseAND(F.lit(bit)) != 0), ("only", counted == bit))])
    return sums.select(F.explode(F.array(*[F.struct(
        F.lit(name).alias("rule"), F.col(f"failed_{name}").alias("failed"), F.col(f"only_{name}").alias("kept_without"))
        for name, _ in rules])).alias("r")).select("r.*")


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements of every document, the rules it fails, and whether the full policy keeps it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return quality_ledger(docs).select("doc_id", *MEASURES, "failures", (~passes("base")).alias("base_failed"),
                                       passes("full").alias("kept"))
