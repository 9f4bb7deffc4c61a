"""Near-duplicates and repeats against brute force on small made-up rows."""

import collections
import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from geoweave.llm import repeats, simhash
from geoweave.llm.clusters import merge_links
from geoweave.llm.embedding_dedup import near_vectors


def prose(rng, n):
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(5)
    shared, base = prose(rng, 120), prose(rng, 400)
    texts = [None, "", " \n", "one two", base, base, base.replace(" a", " b", 1), base + " end", "ab " * 900, "é" * 500,
             prose(rng, 50) + "\n" + shared + "\n" + prose(rng, 30), shared + " " + prose(rng, 90), shared[5:]]
    texts += [prose(rng, 150) for _ in range(20)]
    rows = [(i, t, "kept") for i, t in enumerate(texts)] + [(4, base, "kept"), (None, base, "kept")]
    return spark.createDataFrame(rows, "doc_id long, text string, simhash string").repartition(3)


def test_repeats_equal_brute_force(docs, monkeypatch):
    monkeypatch.setattr(repeats, "PHRASES_PER_SLICE", 2)
    length = 60
    texts = [(r.text or "").encode() for r in docs.collect()]
    seen = collections.Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    want = {}
    for t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if seen[t[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        runs = len([x for x in bytes(gone).split(b"\0") if x])
        want[len(t), hashlib.sha256(bytes(c for c, g in zip(t, gone) if not g)).hexdigest()] = (sum(gone), runs)
    got = {(r.n, r.kept_sha256): (r.n_removed, r.n_spans) for r in repeats.text_repeats(docs, length).collect()}
    assert got == want
    left = repeats.remove_repeats(docs, length)
    assert left.columns == docs.columns and left.count() == docs.count()
    assert left.where("doc_id = 4 AND text != ''").count() == 0 and left.where("text IS NULL").count() == 1
    assert repeats.text_repeats(docs.limit(0), length).count() == 0


def test_simhash_groups_equal_brute_force(docs):
    found = simhash.near_duplicates(docs).collect()
    prints = np.array([r.simhash for r in found], np.int64).view(np.uint64)
    root = np.arange(len(found))
    merge_links(root, *np.nonzero(np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 4))
    for i, r in enumerate(found):
        ids = [found[j].doc_id for j in np.flatnonzero(root == root[i]) if found[j].doc_id is not None]
        assert r.component_id == min(ids)
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({r.component_id for r in found})
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_large_shards_lose_no_link():
    rng = np.random.default_rng(2)
    centre = rng.integers(0, 1 << 63, 40, dtype=np.uint64)
    flips = np.array([sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 5), replace=False)) for _ in range(4000)], np.uint64)
    points = np.unique(centre[rng.integers(0, 40, 4000)] ^ flips)
    want, got, own = np.arange(len(points)), np.arange(len(points)), np.arange(len(points))
    for i in range(0, len(points), 500):
        a, b = np.nonzero(np.bitwise_count(points[i:i + 500, None] ^ points[None, :]) <= 4)
        merge_links(want, a + i, b)
    for a, b in simhash.close_points(points, own, own, 4):
        merge_links(got, a, b)
    assert (want == got).all()


def test_pairs_at_the_threshold_are_found_among_many_vectors(spark):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(4000, 64))
    x /= np.linalg.norm(x, axis=1)[:, None]
    aside = x[1::2] - (x[1::2] * x[::2]).sum(1)[:, None] * x[::2]
    x[1::2] = 0.935 * x[::2] + (1 - 0.935 ** 2) ** 0.5 * aside / np.linalg.norm(aside, axis=1)[:, None]
    rows = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(x)], "vec_id long, embedding array<double>, label int")
    # A narrow window stands for a large table: the share of the points that a vector is compared with is as small.
    assert near_vectors(rows, window=2).where("n_links = 1").count() >= 0.995 * len(x)


def test_vectors_link_as_in_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(30, 16))
    rows = [(i, (centres[i % 30] + rng.normal(size=16) * 0.05).tolist(), i % 3) for i in range(200)]
    rows += [(200, rows[0][1], 0), (201, [0.0] * 16, 0), (202, None, 0), (203, [float("nan")] * 16, 0), (204, rows[0][1], None),
             (205, [None] * 16, 0), (206, [1.0, 2.0], 0)]
    got = {r.vec_id: r for r in near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    good = [r for r in rows if r[0] <= 200]
    x = np.array([r[1] for r in good])
    x /= np.linalg.norm(x, axis=1)[:, None]
    label = np.array([r[2] for r in good])
    near = (x @ x.T >= 0.93) & (label[:, None] == label[None, :])
    root = np.arange(len(good))
    merge_links(root, *np.nonzero(near))
    assert len(got) == len(rows)
    for i in range(len(good)):
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (near[i].sum() - 1, root[i], root[i] == i)
    assert all((got[i].n_links, got[i].component_id) == (0, i) for i in range(201, 207))


def test_kept_documents_may_have_any_column_names(spark):
    names = ["_key", "_simhash", "_own", "row", "root", "component_id"]
    rows = spark.createDataFrame([(1, "one two three"), (2, "one two three"), (3, None)], "doc_id long, text string")
    kept = simhash.drop_near_duplicates(rows.select("*", *[F.lit(i).alias(n) for i, n in enumerate(names)]))
    assert kept.columns == ["doc_id", "text", *names]
    assert sorted(tuple(r)[::2] for r in kept.collect()) == [(1, 0, 2, 4), (3, 0, 2, 4)]
