"""Raw-topic jobs against a sequential Python model of the decoders and the enrichment."""

from __future__ import annotations

import math

import duckdb
import pytest

from geoweave.plans import feed_jobs
from models import decode_hotel, decode_weather, replay


@pytest.fixture(scope="module")
def model(odd):
    con = duckdb.connect()
    wf = con.execute(f"SELECT seq, payload FROM '{odd}/weather_feed.parquet'").fetchall()
    hf = con.execute(f"SELECT seq, payload FROM '{odd}/hotel_feed.parquet'").fetchall()
    w = {s: decode_weather(p) for s, p in wf}
    h = {s: decode_hotel(p) for s, p in hf}
    rows = replay(sorted((s, r) for s, (_, r) in h.items() if r), sorted((s, r) for s, (_, r) in w.items() if r))
    return {"w": w, "h": h, "rows": rows, "wf": dict(wf), "hf": dict(hf)}


def test_quarantine_reasons(spark, odd, model):
    got = {r.seq: (r.reason, r.payload) for r in feed_jobs.weather_feed_quarantine(spark, odd).collect()}
    want = {s: (reason, model["wf"][s]) for s, (reason, _) in model["w"].items() if reason}
    assert got == want
    got = {r.seq: r.reason for r in feed_jobs.hotel_feed_quarantine(spark, odd).collect()}
    assert got == {s: reason for s, (reason, _) in model["h"].items() if reason}


def test_ingest_partitions_the_feed(spark, odd, model):
    valid = {r.seq: r for r in feed_jobs.weather_feed_ingest(spark, odd).collect()}
    bad = {r.seq for r in feed_jobs.weather_feed_quarantine(spark, odd).collect()}
    assert not (set(valid) & bad) and set(valid) | bad == set(model["wf"])
    for s, (_, rec) in model["w"].items():
        if rec:
            assert valid[s].geohash == rec["geohash"] and valid[s].avg_tmpr_c == rec["avg_tmpr_c"]
    hotels = {r.seq: r for r in feed_jobs.hotel_feed_ingest(spark, odd).collect()}
    for s, (_, rec) in model["h"].items():
        if rec:
            assert all(getattr(hotels[s], k) == v for k, v in rec.items())


def _check_rows(got_rows, want_rows):
    got = {r.seq: r for r in got_rows}
    assert len(got) == len(want_rows)
    for seq, cell, _, hotel, wd, mean in want_rows:
        g = got[seq]
        assert (g.geohash, g.id, g.name, g.date) == (cell, hotel["id"], hotel["name"], wd.split(" ")[0])
        assert math.isclose(float(g.avg_temp_c), mean, rel_tol=1e-9, abs_tol=1e-12)
        assert math.isclose(float(g.avg_temp_f), mean + 32, rel_tol=1e-9)


def test_replay_equals_model(spark, odd, model):
    _check_rows(feed_jobs.hotel_weather_changelog_replay(spark, odd).collect(), model["rows"])


def test_snapshot_is_last_changelog_row(spark, odd, model):
    last = {}
    for row in model["rows"]:
        last[row[1]] = row
    snap = {r.geohash: r for r in feed_jobs.hotel_weather_snapshot(spark, odd).collect()}
    assert set(snap) == set(last)
    for cell, row in last.items():
        assert snap[cell].id == row[3]["id"] and math.isclose(float(snap[cell].avg_temp_c), row[5], rel_tol=1e-9)


def test_changelog_laws(spark, odd, model):
    distinct = feed_jobs.changelog_distinct_changes(spark, odd).collect()
    snap = {r.geohash: r for r in feed_jobs.hotel_weather_snapshot(spark, odd).collect()}
    last = {}
    for r in sorted(distinct, key=lambda r: r.seq):
        last[r.geohash] = r
    assert set(last) == set(snap)
    for cell, r in last.items():
        assert r.id == snap[cell].id and float(r.avg_temp_c) == pytest.approx(float(snap[cell].avg_temp_c))
    per_cell = {r.geohash: r for r in feed_jobs.changelog_rows_per_cell(spark, odd).collect()}
    assert sum(r.rows for r in per_cell.values()) == len(model["rows"])
    assert all(r.rows == r.from_hotels + r.from_weather for r in per_cell.values())
