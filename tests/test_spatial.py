"""Grid operators against brute force: nearest cell by scanning, regions by breadth-first search."""

from __future__ import annotations

import random
from collections import deque

from pyspark.sql import functions as F

from geoweave.operators import spatial
from models import bisect_geohash

GRID = 1024


def _ring(a, b):
    dx = abs(a[0] - b[0])
    return max(min(dx, GRID - dx), abs(a[1] - b[1]))


def _cell_text(x, y):
    # Centre of the cell, hashed by plain bisection.
    lng = -180 + (x + 0.5) * 360 / GRID
    lat = -90 + (y + 0.5) * 180 / GRID
    return bisect_geohash(lat, lng)


def _on_earth(lat, lng):
    return lat is not None and lng is not None and abs(lat) <= 90 and abs(lng) <= 180


def _xy(lat, lng):
    return min(GRID - 1, int((lng + 180) / 360 * GRID)), min(GRID - 1, int((lat + 90) / 180 * GRID))


def _cells_df(spark, xys):
    rows = [(_cell_text(x, y), x, y) for x, y in xys]
    return spark.createDataFrame(rows, "cell string, x bigint, y bigint")


def _random_cells(seed, n=150):
    rng = random.Random(seed)
    cells = set()
    # Clusters near the longitude seam and the poles, plus scattered cells.
    for cx, cy in [(0, 500), (1020, 500), (300, 0), (700, 1023), (512, 512)]:
        for _ in range(n // 5):
            cells.add(((cx + rng.randint(-4, 4)) % GRID, min(GRID - 1, max(0, cy + rng.randint(-4, 4)))))
    for _ in range(20):
        cells.add((rng.randrange(GRID), rng.randrange(GRID)))
    return sorted(cells)


def test_nearest_cells_brute_force(spark):
    cells = _random_cells(1)
    rng = random.Random(2)
    points = [(i, rng.choice([0, 1021, 300, 700, 512, rng.randrange(GRID)]) % GRID,
               rng.choice([498, 3, 1020, 505, rng.randrange(GRID)])) for i in range(120)]
    cdf = _cells_df(spark, cells).withColumn("avg_c", F.lit(1.0))
    pdf = spark.createDataFrame(points, "id int, x bigint, y bigint")
    got = {r.id: (r.ring, r.weather_cell) for r in spatial.nearest_cells(pdf, cdf, "id", 5).collect()}
    texts = {c: _cell_text(*c) for c in cells}
    for i, x, y in points:
        cands = [(_ring((x, y), c), texts[c]) for c in cells if _ring((x, y), c) <= 5]
        want = min(cands) if cands else None
        assert got.get(i) == want, (i, x, y, got.get(i), want)


def test_regions_brute_force(spark):
    cells = _random_cells(3)
    cdf = _cells_df(spark, cells)
    labels = {r.cell: r.region for r in spatial.cell_regions(
        cdf.select("cell"), spatial.neighbour_edges(cdf)).collect()}
    texts = {c: _cell_text(*c) for c in cells}
    cellset = set(cells)
    seen, want = set(), {}
    for c in cells:
        if c in seen:
            continue
        comp, queue = [], deque([c])
        seen.add(c)
        while queue:
            a = queue.popleft()
            comp.append(a)
            for dx in (-1, 0, 1):
                for dy in (-1, 0, 1):
                    b = ((a[0] + dx) % GRID, a[1] + dy)
                    if b in cellset and b not in seen:
                        seen.add(b)
                        queue.append(b)
        root = min(texts[a] for a in comp)
        for a in comp:
            want[texts[a]] = root
    assert labels == want
    # The seam clusters at x 0 and 1020 touch across the wrap.
    assert len(set(want.values())) < len(cells)


def test_nearest_weather_cell_job(spark, odd):
    from geoweave.plans.spatial_jobs import nearest_weather_cell

    hotels = {}
    for r in spark.read.parquet(f"{odd}/hotel_list.parquet").where("id != ''").orderBy("seq").collect():
        hotels[r.id] = r
    obs = spark.read.parquet(f"{odd}/weather_obs.parquet").where("split(wthr_date, ' ')[0] != ''").collect()
    weather = {_xy(r.lat, r.lng) for r in obs if _on_earth(r.lat, r.lng)}
    want = {}
    for h in hotels.values():
        if _on_earth(h.latitude, h.longitude):
            home = _xy(h.latitude, h.longitude)
            near = min((_ring(home, c), _cell_text(*c)) for c in weather)
            if near[0] <= 5:
                want[h.id] = (_cell_text(*home), *near)
    got = {r.id: (r.cell, r.ring, r.weather_cell) for r in nearest_weather_cell(spark, odd).collect()}
    assert want and got == want


def test_gap_fill_held_out_accuracy(spark, sf001):
    """Hide a tenth of the known daily means, estimate them, and beat the naive same-day mean."""
    from geoweave.plans.spatial_jobs import daily_points
    from geoweave.sources.tables import readings

    pts = daily_points(readings(spark.read.parquet(f"{sf001}/weather_obs.parquet"))).cache()
    held = F.pmod(F.xxhash64("cell", "day"), F.lit(10)) == 0
    train, test = pts.where(~held), pts.where(held)
    est = spatial.estimate_daily_means(train, test.select("cell", "x", "y", "day"))
    scored = est.join(test.select("cell", "day", "c"), ["cell", "day"]).where(F.col("est_c").isNotNull())
    naive = test.join(train.groupBy("day").agg(F.avg("c").alias("naive")), "day")
    mae = scored.agg(F.avg(F.abs(F.col("est_c") - F.col("c")))).first()[0]
    naive_mae = naive.agg(F.avg(F.abs(F.col("naive") - F.col("c")))).first()[0]
    coverage = scored.count() / test.count()
    assert coverage > 0.9 and mae < naive_mae, (mae, naive_mae, coverage)
    pts.unpersist()
