"""Rules, mixing, classifiers and text likelihood on small made-up rows; the pipeline on the odd ones among them."""

import collections
import math
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from geoweave.llm import language_model, languages, mixing, quality_classifier, quality_rules

SYLLABLES = {"en": ["the", "ing", "wh", "and"], "de": ["sch", "ung", "ein", "der"], "fr": ["eau", "que", "oi", "les"]}


def made_up(rng, lang, n):
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randint(1, 3))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(7)
    rows = [(i, made_up(rng, lang, rng.randint(60, 200)), lang, f"s{i % 3}", i) for i, lang in enumerate(list(SYLLABLES) * 20)]
    rows += [(100, None, None, None, None), (101, "", "en", "s1", 0), (102, "12 34 ?? ½ ²", "en", "s1", 8), (None, rows[0][1], "en", None, 1),
             (3, rows[3][1], "en", "s0", 3), (103, "x" * 5000, "de", "s9", 5000)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int").repartition(4)


def test_rules_measure_and_ablate(spark):
    texts = ["a b c d a b c x", "same\nsame\n \nother", "|| ## ok", None]
    got = [quality_rules.measure(t) for t in texts]
    names = quality_rules.MEASURES
    rows = [dict(zip(names, g)) for g in got]
    assert rows[0]["n_repeat_words"] == 6 and rows[0]["word_chars"] == 8
    assert rows[1]["n_dup_lines"] == 1 and rows[1]["n_words"] == 3
    assert rows[2]["n_symbols"] == 4 and sum(got[3]) == 0
    ledger = quality_rules.quality_ledger(spark.createDataFrame([(t,) for t in texts], "text string"))
    cut = {r.rule: (r.failed, r.kept_without) for r in quality_rules.ablation(ledger, "base").collect()}
    assert cut == {"few_words": (4, 3), "repeated_words": (1, 0)}


def test_mixture_meets_its_targets(docs):
    plan = mixing.plan_mixture(docs.withColumn("_size", mixing.word_count("text")), block=8)
    taken = plan.pieces().groupBy("_rank").agg(F.sum((F.col("end") - F.col("begin")) * F.col("_times")).alias("n"))
    goal = {r._rank: r._target for r in plan.sources.collect()}
    for r in taken.collect():
        assert abs(r.n - goal[r._rank]) <= 16
    mixed = mixing.mix(docs, block=8)
    assert mixed.dtypes == docs.dtypes
    assert sum(len(r.text.split()) for r in mixed.collect()) == sum(r.n for r in taken.collect())
    assert mixing.mix(docs.limit(0)).count() == 0


def test_mixture_takes_copies_and_any_column_names(spark):
    # Made-up rows: thirty equal ones, and columns named like those that the plan uses.
    names = ["key", "second", "row", "_size", "_start", "_rank", "_hash", "_run", "pieces", "_given"]
    rows = spark.createDataFrame([("a b c d e", "x")] * 30 + [(f"w{i} v{i}", "y") for i in range(30)], "text string, source string")
    rows = rows.select("text", "source", *[F.lit(i).alias(n) for i, n in enumerate(names)])
    mixed = mixing.mix(rows, block=5, weights=(1, 1), share=1.0, most=1.0)
    assert mixed.columns == rows.columns and mixed.where("_size != 3 OR _given != 9").count() == 0
    assert mixed.groupBy("source").agg(F.sum(mixing.word_count("text")).alias("n")).orderBy("source").collect() == [("x", 150), ("y", 60)]


def test_permutation_uses_every_number_once(spark):
    for size in (1, 2, 37):
        got = spark.range(size).select(mixing.permuted(F.col("id"), F.lit(size), F.lit(4)).alias("p")).collect()
        assert sorted(r.p for r in got) == list(range(size))


def test_languages_of_unseen_texts():
    rng = random.Random(1)
    labels = list(SYLLABLES) * 30
    model = languages.fit([made_up(rng, x, 40) for x in labels], labels)
    texts = [made_up(rng, x, 30) for x in labels]
    got = model.predict([*texts, "", "123 !"], model.table())
    assert sum(g[0] == x for g, x in zip(got, labels)) >= 0.95 * len(labels)
    assert got[-1][0] == got[-2][0] == languages.UNKNOWN
    code = languages.codewords(40)
    assert min((code[i] != code[j]).sum() for i in range(40) for j in range(i)) >= 3


def test_quality_of_unseen_texts(spark):
    rng = random.Random(2)
    good = [made_up(rng, "en", 60) for _ in range(80)]
    bad = [" ".join(w for w in text.split()[:12] for _ in range(6)) for text in good]
    model = quality_classifier.fit(good[:40] + bad[:40], [1] * 40 + [0] * 40)
    chance = model.chances(good[40:] + bad[40:], model.table())[:, 1]
    assert (chance[:40] > 0.5).mean() > 0.9 and (chance[40:] < 0.5).mean() > 0.9
    rows = spark.createDataFrame([(None, 1.0), ("", 2.0)], "text string, score double")
    assert all(0 <= r.score <= 1 for r in quality_classifier.score_quality(rows, model).collect())


def test_likelihood_equals_counts(docs, monkeypatch):
    monkeypatch.setattr(language_model, "BLOCK_TOKENS", 2000)
    rows = [(r.doc_id, [*(r.text or "").lower().split(), None], r.taught) for r in docs.withColumn(
        "taught", F.coalesce(F.col("doc_id") % 5 != 0, F.lit(True))).collect()]
    seen = collections.Counter(w for _, words, taught in rows if taught for w in words)
    n, scale = sum(seen.values()), sum(seen.values()) + 0.1 * (len(seen) + 1)
    want = sorted((str(i), len(w), sum(seen[x] > 0 for x in w), round(sum(math.log10((seen[x] + 0.1) / scale) for x in w), 6))
                  for i, w, _ in rows)
    got = language_model.score_texts(docs.withColumn("taught", F.coalesce(F.col("doc_id") % 5 != 0, F.lit(True))), "taught").collect()
    assert sorted((str(r.doc_id), r.n_tokens, r.n_known, round(r.base_score, 6)) for r in got) == want
    assert {r.train_tokens for r in got} == {n} and all(r.score <= 0 for r in got)
    assert sum(r.score for r in got) > sum(r.base_score for r in got)


def test_weights_come_from_all_word_pairs(spark):
    rng = random.Random(8)
    texts = [" ".join(rng.choice(["a b c", "b a", "c d", "d"]) for _ in range(n)) for n in (5, 9, 14)]
    rows = spark.createDataFrame([(i, t, True) for i, t in enumerate(texts)], "doc_id int, text string, taught boolean")
    tokens = [["<", *t.split(), ">"] for t in texts]
    pairs = [p for t in tokens for p in zip(t, t[1:])]
    n, before, word = collections.Counter(pairs), collections.Counter(a for a, _ in pairs), collections.Counter(b for _, b in pairs)
    cells = pd.DataFrame([(int(math.log2(before[a] - 1)), round(20 * math.log10(
        (n[a, b] - 1) / (before[a] - 1) / (word[b] - 0.9))) if n[a, b] > 1 else None, 1) for a, b in pairs if before[a] > 1],
        columns=["bucket", "ratio", "n"])
    scale = len(pairs) + 0.1 * (len(word) + 1)
    weights = language_model.mixture_weights(cells, 1 / scale)
    got = {r.doc_id: r.score for r in language_model.score_texts(rows, "taught").collect()}
    for i, t in enumerate(tokens):
        w = [weights[int(math.log2(before[a]))] for a in t[:-1]]
        assert got[i] == pytest.approx(sum(math.log10(x * n[a, b] / before[a] + (1 - x) * (word[b] + 0.1) / scale)
                                           for x, a, b in zip(w, t, t[1:])))


def test_repeated_passages_of_over_50_words_go(spark):
    rng = random.Random(4)
    own = [" ".join(f"{rng.getrandbits(40):x}" for _ in range(80)) for _ in range(6)]
    over, under = (" ".join(f"{c}{i}" for i in range(n)) for c, n in (("a", 51), ("b", 50)))
    assert len(over) < 400
    texts = [f"{own[0]} {over} {own[1]}", f"{own[2]}\n{over.replace(' ', '  ')}\n{own[3]}", f"{own[4]} {under}", f"{under} {own[5]}"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    left = {r.doc_id: r.text for r in corpus_pipeline.cut_repeated_passages(spark, rows, "").collect()}
    assert left == {0: f"{own[0]}  {own[1]}", 1: f"{own[2]}\n\n{own[3]}", 2: texts[2], 3: texts[3]}


def test_stages_take_odd_rows(spark, docs, tmp_path):
    rows = docs
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        for name, table in (("all", rows), ("none", rows.limit(0))):
            out = stage(spark, table, "")
            out.write.parquet(f"{tmp_path}/{i}-{name}")
            if i < len(corpus_pipeline.STAGES) - 1:
                assert out.dtypes == docs.dtypes
        rows = spark.read.parquet(f"{tmp_path}/{i}-all")
    assert rows.where(F.size("ids") > 0).count() == rows.count() > 40
