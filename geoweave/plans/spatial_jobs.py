"""Spatial jobs on the cell grid: fallback enrichment, coverage regions and gap filling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoweave.functions.columns import date_part, parse_day
from geoweave.functions.geohash import in_range
from geoweave.operators import daily, spatial
from geoweave.operators.latest import latest_by_key
from geoweave.sources.tables import hotels_with_id, read_table, readings
from geoweave.session import checkpointed


def _weather_cells(obs: DataFrame) -> DataFrame:
    """Distinct weather cells with x, y and the current-day mean of each."""
    r = readings(obs)
    cur = daily.latest_weather_per_cell(r).select(F.col("geohash").alias("cell"), "avg_c")
    xy = spatial.cell_grid(r.select("lat", "lng"), "lat", "lng").select("cell", "x", "y").distinct()
    return xy.join(cur, "cell")


def _latest_hotels(hl: DataFrame) -> DataFrame:
    h = latest_by_key(hotels_with_id(hl), ["id"], "seq", ["seq", "latitude", "longitude"])
    return h.where(in_range("latitude", "longitude"))


def nearest_weather_cell(spark: SparkSession, data_dir: str, max_ring: int = 5) -> DataFrame:
    """For each hotel, the nearest cell with weather within `max_ring` rings of its own cell.

    Cells are searched once each, however many hotels they hold.
    """
    hotels = spatial.cell_grid(_latest_hotels(read_table(spark, data_dir, "hotel_list")), "latitude", "longitude")
    cells = _weather_cells(read_table(spark, data_dir, "weather_obs"))
    homes = hotels.select(F.col("cell").alias("home"), "x", "y").distinct()
    best = spatial.nearest_cells(homes, cells, "home", max_ring)
    return hotels.select("id", "cell").join(best, F.col("cell") == F.col("home")).select(
        "id", "cell", "weather_cell", F.col("ring").cast("int").alias("ring"), "avg_c")


def weather_coverage_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather cells grouped into connected regions of touching cells (8-neighbourhood, longitude wraps)."""
    r = readings(read_table(spark, data_dir, "weather_obs"))
    cells = checkpointed(spatial.cell_grid(r.select("lat", "lng"), "lat", "lng").select("cell", "x", "y").distinct())
    labels = spatial.cell_regions(cells.select("cell"), spatial.neighbour_edges(cells))
    sizes = labels.groupBy("region").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "region").select(F.col("cell").alias("geohash"), "region", "size")


def temperature_gap_fill(spark: SparkSession, data_dir: str, max_ring: int = 2, day_window: int = 3,
                         band_rows: int = 8) -> DataFrame:
    """Estimated daily mean Celsius for hotel cells on days without readings.

    Targets: the cells of the hotels' own coordinates, on every day that any
    cell has a reading for, where they have none themselves.  See
    `operators.spatial.estimate_daily_means` for the estimate.
    """
    obs = read_table(spark, data_dir, "weather_obs")
    pts = checkpointed(daily_points(readings(obs)))
    hotels = spatial.cell_grid(_latest_hotels(read_table(spark, data_dir, "hotel_list")), "latitude", "longitude")
    targets = hotels.select("cell", "x", "y").distinct().crossJoin(pts.select("day").distinct())
    gaps = targets.join(pts.select("cell", "day"), ["cell", "day"], "left_anti")
    est = spatial.estimate_daily_means(pts, gaps, max_ring, day_window, band_rows)
    return est.select(F.col("cell").alias("geohash"), "day", "est_c", "method", "sources")


def daily_points(readings_df: DataFrame) -> DataFrame:
    """Daily mean Celsius per cell and parsed day, with the cell's grid position."""
    r = readings_df.withColumn("day", parse_day(date_part("wthr_date"))).where(F.col("day").isNotNull())
    return spatial.cell_grid(r, "lat", "lng").groupBy("cell", "x", "y", "day").agg(F.avg("avg_tmpr_c").alias("c"))
