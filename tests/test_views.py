"""Queries without reference SQL, checked against brute force over the odd tables."""

from __future__ import annotations

import datetime as dt
import json
import math
import unicodedata
from collections import Counter, defaultdict

import duckdb
import pytest

from geoweave.plans import feed_jobs, hotel_jobs, quality_jobs, weather_jobs
from models import bisect_geohash, decode_hotel, decode_weather, replay


@pytest.fixture(scope="module")
def raw(odd):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    wf = con.execute(f"SELECT seq, broker_ts, payload FROM '{odd}/weather_feed.parquet'").fetchall()
    hf = con.execute(f"SELECT seq, broker_ts, payload FROM '{odd}/hotel_feed.parquet'").fetchall()
    obs = con.execute(f"SELECT DISTINCT seq, lat, lng, avg_tmpr_c, wthr_date FROM '{odd}/weather_obs.parquet'").fetchall()
    hl = con.execute(f"SELECT DISTINCT seq, id, name, country, city, address, latitude, longitude, geohash "
                     f"FROM '{odd}/hotel_list.parquet'").fetchall()
    return {"wf": wf, "hf": hf, "obs": obs, "hl": hl}


def _readings(obs):
    out = []
    for seq, lat, lng, c, d in obs:
        if d is not None and d.split(" ")[0] != "":
            g = bisect_geohash(lat, lng)
            if g:
                out.append((seq, g, d, c))
    return out


def test_approx_distinct_within_two_percent(spark, odd, raw):
    r = _readings(raw["obs"])
    cells, cell_days = len({g for _, g, _, _ in r}), len({(g, d) for _, g, d, _ in r})
    got = quality_jobs.approx_distinct_cells(spark, odd).first()
    assert abs(got.cells - cells) <= 0.02 * cells and abs(got.cell_days - cell_days) <= 0.02 * cell_days


def test_quantile_ranks(spark, odd, raw):
    sums = defaultdict(lambda: [0, 0.0])
    for _, g, d, c in _readings(raw["obs"]):
        sums[(g, d)][0] += 1
        sums[(g, d)][1] += c
    means = defaultdict(list)
    for (g, _), (n, s) in sums.items():
        means[g].append(s / n)
    for row in quality_jobs.approx_daily_mean_quantiles(spark, odd).collect():
        vals = sorted(means[row.geohash])
        n = len(vals)
        assert row.n_days == n
        for q, v in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if math.isclose(x, v, rel_tol=1e-12, abs_tol=1e-12)]
            assert any(abs(rk - target) <= math.ceil(0.01 * n) + 1 for rk in ranks), (row, target)


def _norm(s):
    return " ".join(unicodedata.normalize("NFKC", s).casefold().split()) if s is not None else None


def test_possible_duplicates(spark, odd, raw):
    latest = {}
    for seq, id_, name, _, _, _, _, _, gh in raw["hl"]:
        if id_ and (id_ not in latest or seq > latest[id_][0]):
            latest[id_] = (seq, name, gh)
    groups = defaultdict(set)
    for id_, (_, name, gh) in latest.items():
        n = _norm(name)
        if n:
            groups[(gh, n)].add(id_)
    want = {k: (len(v), min(v)) for k, v in groups.items() if len(v) >= 2}
    got = {(r.geohash, r.norm_name): (r.ids, r.first_id) for r in hotel_jobs.possible_duplicate_hotels(spark, odd).collect()}
    assert got == want


def test_hotel_history(spark, odd, raw):
    by_id = defaultdict(list)
    for row in raw["hl"]:
        if row[1]:
            by_id[row[1]].append(row)
    want = {}
    for id_, rows in by_id.items():
        rows.sort()
        starts = []
        prev = None
        for r in rows:
            fields = (r[2], r[3], r[4], r[5], r[6], r[7], r[8])
            if prev is None or fields != prev:
                starts.append((r[0], fields))
            prev = fields
        for i, (s, f) in enumerate(starts):
            want[(id_, s)] = (starts[i + 1][0] if i + 1 < len(starts) else None, f)
    got = {(r.id, r.from_seq): (r.to_seq, (r.name, r.country, r.city, r.address, r.latitude, r.longitude, r.geohash))
           for r in hotel_jobs.hotel_history(spark, odd).collect()}
    assert got == want


def test_encodings_round_trip(spark, odd, raw):
    rows = {r[0]: r for r in raw["hl"]}
    for r in hotel_jobs.encode_hotels(spark, odd).collect():
        v = json.loads(r.value)
        src = rows[r.seq]
        for key, val in zip(["Id", "Name", "Country", "City", "Address"], src[1:6]):
            assert v.get(key) == val
        assert v["Latitude"] == src[6] and v["Geohash"] == src[8] and v["Date"] == ""
        assert len(v) == 8 + sum(1 for x in src[1:6] if x is not None) - 5 + 3
    daily = {(r.geohash, r.wthr_date): r.avg_c for r in weather_jobs.daily_average(spark, odd).collect()}
    for r in weather_jobs.encode_daily_weather(spark, odd).collect():
        v = json.loads(r.value)
        assert set(v) == {"lng", "lat", "avg_tmpr_c", "avg_tmpr_f", "wthr_date", "geoHash"}
        assert v["geoHash"] == r.geohash and v["wthr_date"] == r.wthr_date.split(" ")[0]
        assert math.isclose(v["avg_tmpr_c"], daily[(r.geohash, r.wthr_date)], rel_tol=1e-9)
        assert math.isclose(v["avg_tmpr_f"], v["avg_tmpr_c"] + 32, rel_tol=1e-9) and v["lng"] == 0.0


def _utc_day(ts):
    return ts.astimezone(dt.timezone.utc).date()


def test_monitoring_views(spark, odd, raw):
    feeds = {"weather": (raw["wf"], decode_weather), "hotel": (raw["hf"], decode_hotel)}
    errs, vol, reps = Counter(), {}, {}
    first_err = {}
    for feed, (rows, dec) in feeds.items():
        seen = {}
        groups = defaultdict(list)
        for seq, ts, p in sorted(rows):
            reason, _ = dec(p)
            day = _utc_day(ts)
            v = vol.setdefault((feed, day), [0, 0, 0, seq, seq])
            v[0] += 1
            v[3], v[4] = min(v[3], seq), max(v[4], seq)
            if reason:
                v[1] += 1
                errs[(feed, reason)] += 1
                first_err[(feed, reason)] = min(first_err.get((feed, reason), seq), seq)
            if p is not None:
                if p in seen:
                    v[2] += 1
                seen.setdefault(p, seq)
                groups[p].append(seq)
        for p, seqs in groups.items():
            if len(seqs) >= 2:
                reps[(feed, min(seqs))] = (len(seqs), max(seqs) - min(seqs))
    got = {(r.feed, r.reason): (r.messages, r.first_seq) for r in feed_jobs.decode_error_summary(spark, odd).collect()}
    assert got == {k: (n, first_err[k]) for k, n in errs.items()}
    got = {(r.feed, r.day): [r.messages, r.invalid, r.copies, r.first_seq, r.last_seq]
           for r in feed_jobs.feed_volume_by_day(spark, odd).collect()}
    assert got == vol
    got = {(r.feed, r.first_seq): (r.copies, r.span) for r in feed_jobs.repeated_messages(spark, odd).collect()}
    assert got == reps


def test_arrival_lag(spark, odd, raw):
    per = defaultdict(list)
    for seq, ts, p in raw["wf"]:
        _, rec = decode_weather(p)
        if not rec:
            continue
        try:
            day = dt.datetime.strptime(rec["wthr_date"].split(" ")[0], "%Y-%m-%d").date()
        except ValueError:
            continue
        per[day].append((_utc_day(ts) - day).days)
    want = {d: (len(v), sum(1 for x in v if x >= 2), max(v), sum(v) / len(v)) for d, v in per.items()}
    got = {r.day: (r.readings, r.late, r.max_lag, r.avg_lag) for r in feed_jobs.arrival_lag_by_day(spark, odd).collect()}
    assert got.keys() == want.keys()
    for k, w in want.items():
        assert got[k][:3] == w[:3] and math.isclose(got[k][3], w[3], rel_tol=1e-9)


def test_snapshot_as_of_and_exports(spark, odd, raw):
    w = sorted((s, r) for s, _, p in raw["wf"] for reason, r in [decode_weather(p)] if r)
    h = sorted((s, r) for s, _, p in raw["hf"] for reason, r in [decode_hotel(p)] if r)
    cut = sorted(s for s, _ in w)[len(w) // 3]
    rows = replay([x for x in h if x[0] <= cut], [x for x in w if x[0] <= cut])
    last = {}
    for row in rows:
        last[row[1]] = row
    got = {r.geohash: r for r in feed_jobs.hotel_weather_snapshot_as_of(spark, odd, as_of=cut).collect()}
    assert set(got) == set(last)
    for cell, row in last.items():
        assert got[cell].id == row[3]["id"] and math.isclose(float(got[cell].avg_temp_c), row[5], rel_tol=1e-9)
        assert got[cell].date == row[4].split(" ")[0]
    full = replay(h, w)
    msgs = {r.seq: r for r in feed_jobs.enriched_changelog_export(spark, odd).collect()}
    assert len(msgs) == len(full)
    for seq, cell, _, hotel, day, mean in full[:500]:
        v = json.loads(msgs[seq].value)
        assert msgs[seq].msg_key == cell and v["Id"] == hotel["id"] and v["Geohash"] == cell
        assert math.isclose(float(v["Average Temperature C"]), mean, rel_tol=1e-9)
        assert len(v) == 11
    snap = {r.msg_key: json.loads(r.value) for r in feed_jobs.hotel_weather_snapshot_export(spark, odd).collect()}
    final = {}
    for row in full:
        final[row[1]] = row
    assert set(snap) == set(final)


def test_operations_views(spark, odd, raw):
    from geoweave.plans import operations_jobs

    w = [(s, ts, r) for s, ts, p in raw["wf"] for _, r in [decode_weather(p)] if r]
    h = [(s, r) for s, _, p in raw["hf"] for _, r in [decode_hotel(p)] if r]
    days, reads, hotels, seqs = defaultdict(set), Counter(), Counter(), defaultdict(list)
    for s, _, r in w:
        days[r["geohash"]].add(r["wthr_date"])
        reads[r["geohash"]] += 1
        seqs[r["geohash"]].append(s)
    for s, r in h:
        hotels[r["geohash"]] += 1
        seqs[r["geohash"]].append(s)
    got = {x.geohash: x for x in operations_jobs.cell_state_size(spark, odd).collect()}
    assert set(got) == set(seqs)
    for cell, x in got.items():
        assert (x.day_entries, x.readings, x.hotel_records) == (len(days[cell]), reads[cell], hotels[cell])
        assert x.has_both == (reads[cell] > 0 and hotels[cell] > 0)
        assert (x.first_seq, x.last_seq) == (min(seqs[cell]), max(seqs[cell]))

    fresh = {x.geohash: x for x in operations_jobs.snapshot_freshness(spark, odd).collect()}
    snap = {x.geohash: x for x in feed_jobs.hotel_weather_snapshot(spark, odd).collect()}
    assert set(fresh) == set(snap)
    last_b = max(_utc_day(ts) for _, ts, _ in w)
    for cell, x in fresh.items():
        latest = max((s, ts) for s, ts, r in w if r["geohash"] == cell)
        assert x.updated_day == _utc_day(latest[1]) and x.idle_days == (last_b - x.updated_day).days
        assert x.date == snap[cell].date
