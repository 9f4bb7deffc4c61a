"""Neighbourhood operators on the precision-4 cell grid.

A cell is addressed by its column x (longitude, 0-1023) and row y
(latitude, 0-1023).  Longitude wraps around, latitude does not.  The ring
distance between two cells is max(min(|dx|, 1024 - |dx|), |dy|).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoweave.functions.geohash import cell_x, cell_y, geohash_from_xy
from geoweave.operators.graph import connected_components

GRID = 1024


def cell_grid(df: DataFrame, lat: str, lng: str, out: str = "cell") -> DataFrame:
    """`df` with the cell's x, y and text at precision 4 (rows must have in-range coordinates)."""
    staged = df.select("*", cell_x(lng).alias("x"), cell_y(lat).alias("y"))
    return staged.withColumn(out, geohash_from_xy("x", "y"))


def ring_offsets(max_ring: int, min_ring: int = 0) -> F.Column:
    """Array of (dx, dy, ring) offsets with min_ring <= ring <= max_ring."""
    offs = [
        F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"), F.lit(max(abs(dx), abs(dy))).alias("ring"))
        for dx in range(-max_ring, max_ring + 1)
        for dy in range(-max_ring, max_ring + 1)
        if max(abs(dx), abs(dy)) >= min_ring
    ]
    return F.array(*offs)


def shifted(df: DataFrame, max_ring: int, min_ring: int = 0) -> DataFrame:
    """Each row once per neighbouring cell within the rings: adds nx, ny, ring (latitude clipped)."""
    e = df.select("*", F.explode(ring_offsets(max_ring, min_ring)).alias("_o"))
    e = e.select(
        "*",
        F.pmod(F.col("x") + F.col("_o.dx"), F.lit(GRID)).alias("nx"),
        (F.col("y") + F.col("_o.dy")).alias("ny"),
        F.col("_o.ring").alias("ring"),
    ).drop("_o")
    return e.where(F.col("ny").between(0, GRID - 1))


def nearest_cells(points: DataFrame, cells: DataFrame, key: str, max_ring: int = 5) -> DataFrame:
    """For each point (key, x, y), the nearest cell of `cells` (x, y, cell, ...) within `max_ring`.

    Every point is paired with the fixed set of (2 * max_ring + 1)^2 cells
    around it, so the work per point is a constant; the pairs meet the cell
    table in one equi-join on (x, y), and the best candidate per point is a
    `min` over (ring, cell text): nearest first, ties by smallest text.
    """
    cand = shifted(points, max_ring)
    target = cells.withColumnRenamed("x", "nx").withColumnRenamed("y", "ny")
    j = cand.join(target, ["nx", "ny"])
    payload = [c for c in cells.columns if c not in ("x", "y", "cell")]
    best = j.groupBy(key).agg(F.min(F.struct("ring", F.col("cell").alias("weather_cell"), *payload)).alias("_b"))
    return best.select(key, "_b.*")


def neighbour_edges(cells: DataFrame) -> DataFrame:
    """Pairs (src, dst) of distinct cells at ring distance 1 (8-neighbourhood, longitude wraps)."""
    cand = shifted(cells.select("cell", "x", "y"), 1, min_ring=1).select(
        F.col("cell").alias("src"), "nx", "ny")
    target = cells.select(F.col("cell").alias("dst"), F.col("x").alias("nx"), F.col("y").alias("ny"))
    return cand.join(target, ["nx", "ny"]).select("src", "dst").where(F.col("src") != F.col("dst")).distinct()


def cell_regions(cells: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each cell with the smallest cell of its connected region (a lone cell: itself)."""
    roots = connected_components(edges).withColumnRenamed("node", "cell")
    return cells.select("cell").join(roots, "cell", "left").select("cell", F.coalesce("root", "cell").alias("region"))


def estimate_daily_means(points: DataFrame, targets: DataFrame, max_ring: int = 2, day_window: int = 3,
                         band_rows: int = 8) -> DataFrame:
    """Estimate a daily mean for each target (cell, x, y, day) from known points (cell, x, y, day, c).

    In order of preference:

    * `neighbours`: the mean of the daily means of cells within `max_ring`
      rings on that day, weighted by 1 / ring;
    * `nearby_days`: the mean of the cell's own daily means within
      `day_window` days, weighted by 1 / distance in days;
    * `latitude_band`: the mean of all daily means that day in the same band
      of `band_rows` grid rows (similar latitude).

    Targets with none of these get a null estimate and method `none`.  Every
    lookup is an equi-join against the points, with a constant number of
    candidates per target.
    """
    near = shifted(targets, max_ring, min_ring=1)
    by_cells = near.join(
        points.select(F.col("x").alias("nx"), F.col("y").alias("ny"), "day", F.col("c").alias("nc")),
        ["nx", "ny", "day"],
    ).groupBy("cell", "day").agg(
        (F.sum(F.col("nc") / F.col("ring")) / F.sum(F.lit(1.0) / F.col("ring"))).alias("est_neighbours"),
        F.count(F.lit(1)).alias("n_neighbours"),
    )
    offsets = F.array(*[F.lit(k) for k in range(-day_window, day_window + 1) if k != 0])
    around = targets.select("cell", "day", F.explode(offsets).alias("k")).withColumn(
        "nday", F.date_add("day", F.col("k")))
    by_days = around.join(points.select("cell", F.col("day").alias("nday"), F.col("c").alias("dc")),
                          ["cell", "nday"]).groupBy("cell", "day").agg(
        (F.sum(F.col("dc") / F.abs("k")) / F.sum(F.lit(1.0) / F.abs("k"))).alias("est_days"),
        F.count(F.lit(1)).alias("n_days"))
    bands = points.groupBy((F.col("y") / band_rows).cast("int").alias("band"), "day").agg(
        F.avg("c").alias("est_band"), F.count(F.lit(1)).alias("n_band"))
    g = targets.withColumn("band", (F.col("y") / band_rows).cast("int"))
    j = (g.join(by_cells, ["cell", "day"], "left").join(by_days, ["cell", "day"], "left")
         .join(bands, ["band", "day"], "left"))
    method = (F.when(F.col("est_neighbours").isNotNull(), "neighbours")
              .when(F.col("est_days").isNotNull(), "nearby_days")
              .when(F.col("est_band").isNotNull(), "latitude_band").otherwise("none"))
    est = F.coalesce("est_neighbours", "est_days", "est_band")
    sources = F.coalesce("n_neighbours", "n_days", "n_band", F.lit(0))
    return j.select("cell", "x", "y", "day", est.alias("est_c"), method.alias("method"),
                    sources.cast("long").alias("sources"))
