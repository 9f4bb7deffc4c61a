"""The shuffle into shards: exact sizes, exact chances, whole rows."""

import collections
from math import comb

import pytest
from pyspark.sql import functions as F

from geoweave.llm import sharding


@pytest.mark.parametrize("total, good, drawn", [(10, 4, 5), (60, 7, 20), (3, 1, 1), (40, 20, 38), (5, 5, 2), (8, 0, 3)])
def test_draws_follow_the_hypergeometric_law(spark, total, good, drawn):
    runs = 40_000
    draw = sharding.hypergeometric(F.lit(total), F.lit(good), F.lit(drawn), 7, F.col("id"))
    seen = {r.k: r["count"] for r in spark.range(runs).groupBy(draw.alias("k")).count().collect()}
    chance = {k: comb(good, k) * comb(total - good, drawn - k) / comb(total, drawn)
              for k in range(max(0, drawn + good - total), min(good, drawn) + 1)}
    assert set(seen) <= set(chance)
    off = sum((seen.get(k, 0) - p * runs) ** 2 / (p * runs) for k, p in chance.items() if p * runs > 5)
    assert off < 40  # chi-squared; the seed is fixed, so this can't fail by chance


@pytest.mark.parametrize("blocks, shards", [(1, 3), (5, 4), (13, 16)])
def test_matrix_keeps_both_margins(spark, blocks, shards):
    sizes = [(i * 2, 3 * i % 11) for i in range(blocks)]
    total = sum(n for _, n in sizes)
    wanted = [total // shards + (s < total % shards) for s in range(shards)]
    rows = sharding.communication_matrix(spark.createDataFrame(sizes, "block int, n long"), wanted, 5).collect()
    assert {r.block: sum(r.sends) for r in rows} == dict(sizes)
    assert [sum(column) for column in zip(*(r.sends for r in rows))] == wanted
    assert min(min(r.sends) for r in rows) >= 0


@pytest.mark.parametrize("piece", [500_000, 7])
def test_shards_hold_every_row_once(spark, monkeypatch, piece):
    monkeypatch.setattr(sharding, "ROWS_PER_PIECE", piece)
    ids = [None, 1, 1, 1, *range(100)]
    rows = spark.createDataFrame([(i, "", "mine", 5) for i in ids], "id long, row string, at string, shard int").repartition(3)
    out = sharding.shuffle_into_shards(rows, 7)
    assert out.columns == ["id", "row", "at", "shard", "slot"]
    found = out.collect()
    assert collections.Counter(r.id for r in found) == collections.Counter(ids)
    slots = collections.defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
    assert sorted(map(len, slots.values())) == [14] + [15] * 6
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.shuffle_into_shards(rows.limit(0), 7).count() == 0


def test_every_place_is_equally_likely(spark):
    rows = spark.range(0, 6, numPartitions=3)
    seen = collections.Counter()
    for seed in range(20):
        seen.update((r.id, r.shard) for r in sharding.shuffle_into_shards(rows, 2, seed).collect())
    assert len(seen) == 12 and min(seen.values()) > 3


def test_written_shards_keep_their_order(spark, scratch_dir):
    out = sharding.shuffle_into_shards(spark.range(200).repartition(4), 3)
    sharding.write_shards(out, f"{scratch_dir}/shards")
    back = spark.read.parquet(f"{scratch_dir}/shards")
    assert back.exceptAll(out.select(back.columns)).count() == 0
    one = spark.read.parquet(f"{scratch_dir}/shards/shard=1")
    assert one.count() in (66, 67)
