"""Incremental merges equal a full recompute, do not depend on the cut, and are idempotent."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from geoweave.operators import incremental
from geoweave.operators.incremental import add_counts, current_version, stored, upsert
from geoweave.plans import enrichment_jobs, feed_jobs, merge_jobs, weather_jobs
from geoweave.session import run_folder


def _daily(df):
    return {(r.geohash, r.wthr_date): (r.cnt, round(r.sum_c, 6), r.last_seq) for r in df.collect()}


@pytest.mark.parametrize("fraction", [0.2, 0.8])
def test_daily_merge_equals_full(spark, odd, fraction):
    obs = spark.read.parquet(f"{odd}/weather_obs.parquet")
    lo, hi = obs.agg(F.min("seq"), F.max("seq")).first()
    cut = int(lo + (hi - lo) * fraction)
    got = _daily(merge_jobs.daily_average_merge(spark, odd, cut=cut))
    assert got == _daily(weather_jobs.daily_count_sum(spark, odd))


def test_daily_merge_rerun_changes_nothing(spark, odd):
    obs = spark.read.parquet(f"{odd}/weather_obs.parquet")
    store = run_folder(spark, "rerun")
    merge_jobs.merge_daily_counts(spark, store, obs)
    before = _daily(stored(spark, store))
    merge_jobs.merge_daily_counts(spark, store, obs)
    assert _daily(stored(spark, store)) == before


def test_snapshot_merge_equals_full(spark, odd):
    got = {r.geohash: r for r in merge_jobs.hotel_weather_snapshot_merge(spark, odd).collect()}
    want = {r.geohash: r for r in feed_jobs.hotel_weather_snapshot(spark, odd).collect()}
    assert set(got) == set(want)
    for k, w in want.items():
        g = got[k]
        assert (g.seq, g.id, g.name, g.date) == (w.seq, w.id, w.name, w.date)
        assert math.isclose(float(g.avg_temp_c), float(w.avg_temp_c), rel_tol=1e-9)


def test_hotel_master(spark, odd):
    master = {r.id: r for r in merge_jobs.hotel_master_upsert(spark, odd).collect()}
    hotels = feed_jobs.hotel_feed_ingest(spark, odd).where(F.col("id") != "")
    per_id = {}
    for r in hotels.collect():
        cur = per_id.get(r.id)
        per_id[r.id] = (max(cur[0], r.seq) if cur else r.seq, (cur[1] if cur else 0) + 1)
    assert {k: (v.seq, v.versions) for k, v in master.items()} == per_id


def test_join_snapshot_law(spark, odd):
    """The last batch changelog row per cell equals the flagship join."""
    rows = enrichment_jobs.hotel_weather_changelog(spark, odd).collect()
    last = {}
    for r in sorted(rows, key=lambda r: r.seq):
        last[r.geohash] = r
    join = {r.geohash: r for r in enrichment_jobs.hotel_weather_join(spark, odd).collect()}
    assert set(last) == set(join)
    for k, r in join.items():
        assert last[k].id == r.id and math.isclose(last[k].avg_c, r.avg_c, rel_tol=1e-9)


@pytest.mark.parametrize("fraction", [0.3, 0.7])
def test_history_merge_equals_full(spark, odd, fraction):
    from geoweave.plans import hotel_jobs

    hl = spark.read.parquet(f"{odd}/hotel_list.parquet")
    lo, hi = hl.agg(F.min("seq"), F.max("seq")).first()
    cut = int(lo + (hi - lo) * fraction)
    cols = ["id", "from_seq", "to_seq", "is_current", "name", "country", "city", "address", "latitude",
            "longitude", "geohash"]
    merged = sorted(tuple(r) for r in merge_jobs.hotel_history(spark, odd, cut=cut).select(*cols).collect())
    full = sorted(tuple(r) for r in hotel_jobs.hotel_history(spark, odd).select(*cols).collect())
    assert merged == full


def _table(spark, path):
    return sorted(map(tuple, stored(spark, path).collect()), key=repr)


def _halves(spark, odd, name):
    table = spark.read.parquet(f"{odd}/{name}.parquet")
    return table.where(F.col("seq") <= merge_jobs.median_seq(table)), table


MERGES = {
    "daily": (lambda spark, store, obs: merge_jobs.merge_daily_counts(spark, store, obs), ["weather_obs"], [""]),
    "master": (lambda spark, store, hf: merge_jobs.merge_hotel_master(spark, store, hf), ["hotel_feed"], [""]),
    "history": (lambda spark, store, hl: merge_jobs.merge_hotel_history(spark, store, hl), ["hotel_list"], [""]),
    "snapshot": (lambda spark, store, hf, wf: merge_jobs.merge_snapshot(spark, store, hf, wf),
                 ["hotel_feed", "weather_feed"], ["/daily", "/hotels", "/snapshot"]),
}


@pytest.mark.parametrize("name,commits", [("daily", 0), ("master", 0), ("history", 0), ("snapshot", 0), ("snapshot", 1),
                                          ("snapshot", 2)])
def test_stopped_merge_is_completed_by_the_next(spark, odd, monkeypatch, name, commits):
    merge, inputs, stores = MERGES[name]
    first, whole = zip(*[_halves(spark, odd, table) for table in inputs])
    straight, stopped = run_folder(spark, "straight"), run_folder(spark, "stopped")
    for store in (straight, stopped):
        merge(spark, store, *first)
    merge(spark, straight, *whole)

    commit, done = incremental.commit, []

    def stop(*args):
        if len(done) == commits:
            raise InterruptedError
        done.append(commit(*args))

    monkeypatch.setattr(incremental, "commit", stop)
    with pytest.raises(InterruptedError):
        merge(spark, stopped, *whole)
    monkeypatch.undo()
    merge(spark, stopped, *whole)
    for part in stores:
        got, want = _table(spark, stopped + part), _table(spark, straight + part)
        assert [_rounded(r) for r in got] == [_rounded(r) for r in want]


def _rounded(row):
    return tuple(round(v, 6) if isinstance(v, float) else _short(v) for v in row)


def _short(value):
    """Published temperatures are texts; sums added in another order differ in their last digits."""
    try:
        return round(float(value), 6)
    except (TypeError, ValueError):
        return value


def test_a_grown_store_gets_more_buckets(spark):
    def counts(lo, hi):
        return spark.range(lo, hi).select("id", F.lit(1).alias("cnt"), F.lit(1.0).alias("sum_c"),
                                          F.col("id").alias("last_seq")).withColumn("cnt", F.col("cnt").cast("long"))

    store = run_folder(spark, "grown")
    upsert(spark, store, counts(0, 10), ["id"], add_counts(["id"]), 10, rows_per_bucket=5)
    assert current_version(spark, store).buckets == 16
    upsert(spark, store, counts(5, 1000), ["id"], add_counts(["id"]), 1000, rows_per_bucket=5)
    assert current_version(spark, store).buckets == 201
    rows = {r.id: r.cnt for r in stored(spark, store).collect()}
    assert rows == {i: 2 if 5 <= i < 10 else 1 for i in range(1000)}


def test_an_empty_first_merge_makes_an_empty_store(spark):
    store = run_folder(spark, "empty")
    none = spark.createDataFrame([], "id bigint, cnt bigint, sum_c double, last_seq bigint")
    upsert(spark, store, none, ["id"], add_counts(["id"]), 3)
    upsert(spark, store, none, ["id"], add_counts(["id"]), 4)
    assert stored(spark, store).collect() == [] and current_version(spark, store).up_to == 4


def test_snapshot_merge_decodes_messages_once(spark, odd, monkeypatch):
    calls = []
    for name in ("feed_readings", "feed_hotels"):
        decode = getattr(merge_jobs, name)
        monkeypatch.setattr(merge_jobs, name, lambda feed, name=name, decode=decode: calls.append(name) or decode(feed))
    merge_jobs.hotel_weather_snapshot_merge(spark, odd)
    assert sorted(calls) == ["feed_hotels", "feed_hotels", "feed_readings", "feed_readings"]  # a first run and a merge
