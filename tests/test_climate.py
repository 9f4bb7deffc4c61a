"""Climate and state-size jobs against plain loops over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import re
import statistics
from collections import defaultdict

import duckdb
import numpy as np
import pytest

from compare import duck, duck_rows, same_rows
from geoweave.plans import climate_jobs, operations_jobs
from models import bisect_geohash, decode_weather


def _day(text):
    day = text.split(" ")[0]
    try:
        return dt.date.fromisoformat(day) if re.fullmatch(r"\d{4}-\d\d-\d\d", day, re.ASCII) else None
    except ValueError:
        return None


def _cell(lat, lng):
    """Grid column and row by halving each axis ten times."""
    out = []
    for v, lo, hi in ((lng, -180.0, 180.0), (lat, -90.0, 90.0)):
        n = 0
        for _ in range(10):
            mid = (lo + hi) / 2
            n, lo, hi = (2 * n + 1, mid, hi) if v >= mid else (2 * n, lo, mid)
        out.append(n)
    return tuple(out)


def test_neighbour_bias(spark, odd):
    obs = duckdb.sql(f"SELECT DISTINCT seq, lat, lng, avg_tmpr_c, wthr_date FROM '{odd}/weather_obs.parquet'").fetchall()
    readings, names = defaultdict(list), {}
    for _, lat, lng, c, date in obs:
        name = bisect_geohash(lat, lng)
        if name and date and date.split(" ")[0]:
            names[_cell(lat, lng)] = name
            readings[_cell(lat, lng), date.split(" ")[0]].append(c)
    means = {k: sum(v) / len(v) for k, v in readings.items()}
    diffs = defaultdict(list)
    for ((x, y), day), c in means.items():
        near = [means[k] for dx in (-1, 0, 1) for dy in (-1, 0, 1)
                if (dx or dy) and (k := (((x + dx) % 1024, y + dy), day)) in means]
        if near:
            diffs[names[x, y]].append(c - sum(near) / len(near))
    got = {r.geohash: r for r in climate_jobs.cell_neighbour_bias(spark, odd).collect()}
    assert got and set(got) == set(diffs)
    for name, d in diffs.items():
        assert got[name].days == len(d) and math.isclose(got[name].bias_c, sum(d) / len(d), abs_tol=1e-6)
        if len(d) == 1:
            assert got[name].std_c is None
        else:
            assert math.isclose(got[name].std_c, statistics.stdev(d), abs_tol=1e-6)


def test_forecast_beats_the_last_day(spark, sf001):
    rows = climate_jobs.temperature_forecast(spark, sf001).collect()
    assert all(r.forecast_c is not None and math.isfinite(r.forecast_c) for r in rows)
    assert len(rows) == 7 * len({r.geohash for r in rows})
    known = [r for r in rows if r.actual_c is not None]
    assert len(known) >= 100
    assert sum(abs(r.forecast_c - r.actual_c) for r in known) <= 0.9 * sum(abs(r.last_c - r.actual_c) for r in known)


@pytest.mark.parametrize("scale", ["odd", "sf001"])
def test_weather_spells(spark, request, scale):
    folder = request.getfixturevalue(scale)
    want = duck_rows(duck(folder), "SELECT * REPLACE (CAST(first_day AS VARCHAR) AS first_day, CAST(last_day AS VARCHAR) "
                     f"AS last_day) FROM ({climate_jobs.HOTEL_WEATHER_SPELLS_SQL})")
    assert len(want) or scale == "odd"
    for _ in range(2):  # a second run replaces the first
        assert not same_rows(climate_jobs.hotel_weather_spells(spark, folder), want, abs_tol=1e-6)
    assert spark.table("hotel_weather_spells").count() == len(want)


def test_climate_zones(spark, sf001):
    days = defaultdict(list)
    for _, lat, lng, c, date in duckdb.sql(
            f"SELECT DISTINCT seq, lat, lng, avg_tmpr_c, wthr_date FROM '{sf001}/weather_obs.parquet'").fetchall():
        if (day := _day(date)) and (name := bisect_geohash(lat, lng)):
            days[name, day].append(c)
    by_month = defaultdict(lambda: defaultdict(list))
    for (name, day), temps in days.items():
        by_month[name][day.month].append(statistics.fmean(temps))
    profiles = {name: np.array([statistics.fmean(found[m]) for m in (8, 9, 10)])
                for name, found in by_month.items() if {8, 9, 10} <= set(found)}
    got = {r.geohash: r for r in climate_jobs.climate_zones(spark, sf001).collect()}
    assert len(got) > 8 and set(got) == set(profiles)
    assert all(math.isclose(r.avg_c, profiles[name].mean(), abs_tol=1e-9) for name, r in got.items())

    def spread(zone_of):
        groups = defaultdict(list)
        for name, zone in zone_of.items():
            groups[zone].append(profiles[name])
        return sum(((np.array(g) - np.mean(g, axis=0)) ** 2).sum() for g in groups.values())

    # Plain clustering from many random starts.
    names, points, rng = list(profiles), np.array(list(profiles.values())), np.random.default_rng(1)
    best = math.inf
    for _ in range(60):
        centres = points[rng.choice(len(points), 8, replace=False)]
        for _ in range(40):
            near = ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
            centres = np.array([points[near == k].mean(axis=0) if (near == k).any() else centres[k] for k in range(8)])
        best = min(best, spread(dict(zip(names, near.tolist()))))
    assert spread({name: r.zone for name, r in got.items()}) <= 1.1 * best
    zones = defaultdict(list)
    for r in got.values():
        zones[r.zone, r.zone_avg_c].append(r.avg_c)
    order = sorted(zones)
    assert [z for z, _ in order] == list(range(1, len(order) + 1)) and order == sorted(order, key=lambda z: z[1])
    assert all(math.isclose(mean, statistics.fmean(own), abs_tol=1e-9) for (_, mean), own in zones.items())


def test_no_zones_without_readings(spark, sf001, tmp_path):
    spark.read.parquet(f"{sf001}/weather_obs.parquet").limit(0).write.parquet(f"{tmp_path}/weather_obs.parquet")
    assert climate_jobs.climate_zones(spark, str(tmp_path)).collect() == []


def test_level_shifts(spark, sf001):
    obs = duckdb.sql(f"SELECT DISTINCT seq, lat, lng, avg_tmpr_c, wthr_date FROM '{sf001}/weather_obs.parquet'").fetchall()
    readings = defaultdict(list)
    for _, lat, lng, c, date in obs:
        if (day := _day(date)) and (name := bisect_geohash(lat, lng)):
            readings[name, day, lat + 0.0, lng + 0.0].append(c)
    cells, diffs = defaultdict(dict), defaultdict(list)
    for (name, day, *place), temps in readings.items():
        cells[name, day][tuple(place)] = sum(temps) / len(temps)
    for (_, day), places in sorted(cells.items(), key=lambda item: item[0][1]):
        for place, c in places.items():
            others = [x for other, x in places.items() if other != place]
            if others:
                diffs[place].append((day, c - sum(others) / len(others)))
    got = {(r.lat, r.lng): r for r in climate_jobs.sensor_level_shifts(spark, sf001).collect()}
    assert got and set(got) == {place for place, d in diffs.items() if len(d) >= 20}
    for place, r in got.items():
        d = [x for _, x in diffs[place]]
        rest = {k: sum((x - statistics.fmean(part)) ** 2 for part in (d[:k], d[k:]) for x in part)
                for k in range(5, len(d) - 4)}
        cut = min(k for k, left in rest.items() if left <= min(rest.values()) + 1e-6)
        assert (r.days, r.change_day) == (len(d), diffs[place][cut][0])
        assert math.isclose(r.shift_c, statistics.fmean(d[cut:]) - statistics.fmean(d[:cut]), abs_tol=1e-6)
        assert math.isclose(r.noise_c, math.sqrt(rest[cut] / len(d)), abs_tol=1e-6)


@pytest.fixture(scope="module")
def messages(odd):
    duckdb.sql("SET TimeZone='UTC'")
    out = []
    for seq, ts, payload in duckdb.sql(
            f"SELECT seq, broker_ts, payload FROM '{odd}/weather_feed.parquet' ORDER BY seq").fetchall():
        reason, m = decode_weather(payload)
        if reason is None:
            out.append((ts.astimezone(dt.timezone.utc).date(), (m["geohash"], m["wthr_date"])))
    return out


def test_state_growth(spark, odd, messages):
    seen, new = set(), defaultdict(int)
    for day, entry in messages:
        new[day] += entry not in seen
        seen.add(entry)
    total, want = 0, []
    for day in sorted(new):
        total += new[day]
        want.append((day, new[day], total))
    assert sorted(map(tuple, operations_jobs.state_growth_by_day(spark, odd).collect())) == want
    assert total == len(seen)


@pytest.mark.parametrize("rows_per_bucket", [100, 2_000_000])
def test_state_expiry(spark, odd, messages, rows_per_bucket):
    front, lags = dt.date.min, defaultdict(list)
    for _, entry in messages:
        if day := _day(entry[1]):
            front = max(front, day)
            lags[entry].append((front - day).days)
    want = []
    for d in range(31):
        late = [sum(lag > d for lag in group) for group in lags.values()]
        full = [n == len(group) for n, group in zip(late, lags.values())]
        want.append((d, sum(late), sum(0 < n for n in late) - sum(full), sum(full),
                     sum((front - _day(entry[1])).days <= d for entry in lags)))
    got = operations_jobs.state_expiry_impact(spark, odd, rows_per_bucket=rows_per_bucket)
    assert sorted(map(tuple, got.collect())) == want
