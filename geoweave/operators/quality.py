"""Data-quality views of the readings: mismatches, repeats, late and outlying readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoweave.functions.columns import date_part, parse_day, true_fahrenheit
from geoweave.operators.scan import ROWS_PER_BUCKET, running, split_heavy_keys
from geoweave.session import staged


def fahrenheit_mismatch(distinct_rows: DataFrame, tolerance: float = 0.15) -> DataFrame:
    """Readings whose supplied Fahrenheit is off the physical conversion of their Celsius."""
    r = distinct_rows.where(F.col("avg_tmpr_f").isNotNull()).select(
        "seq", "avg_tmpr_c", "avg_tmpr_f", true_fahrenheit("avg_tmpr_c").alias("expected_f")
    )
    r = r.withColumn("diff", F.col("avg_tmpr_f") - F.col("expected_f"))
    return r.where(F.abs("diff") > tolerance)


def repeated_readings(distinct_rows: DataFrame) -> DataFrame:
    """Groups of readings with equal place, Celsius and date text under different seq."""
    g = distinct_rows.groupBy("lng", "lat", "avg_tmpr_c", "wthr_date").agg(
        F.min("seq").alias("first_seq"), F.count(F.lit(1)).alias("copies")
    )
    return g.where(F.col("copies") >= 2)


def late_readings(readings: DataFrame, rows_per_bucket: int | None = ROWS_PER_BUCKET,
                  max_rows: int | None = None) -> DataFrame:
    """Readings that arrive after a reading of the same cell with a later day."""
    r = readings.select("seq", "geohash", date_part("wthr_date").alias("day"))
    if rows_per_bucket and (max_rows is None or max_rows > rows_per_bucket):
        # Looking for heavy cells and the scan both need the rows; without this, each would
        # read the archive and drop its copies again.
        r = split_heavy_keys(staged(r, "late_readings"), ["geohash"], "seq", rows_per_bucket)
    seen = running(r, ["geohash"], ["seq"], {"seen_max": ("max", F.col("day"))}, exclusive=True)
    late = seen.where(F.col("seen_max") > F.col("day"))
    return late.select(
        "seq", "geohash", "day", "seen_max",
        F.datediff(parse_day("seen_max"), parse_day("day")).cast("int").alias("days_behind"),
    )


def stale_day_cells(readings: DataFrame) -> DataFrame:
    """Cells whose current day (by latest arrival) is not their greatest date."""
    g = readings.groupBy("geohash").agg(
        F.max_by(date_part("wthr_date"), F.col("seq")).alias("current_date"),
        F.max(date_part("wthr_date")).alias("max_date"),
        F.max("seq").alias("current_seq"),
    )
    return g.where(F.col("current_date") != F.col("max_date"))


def outlier_readings(readings: DataFrame, min_readings: int = 5, z_limit: float = 3.0) -> DataFrame:
    """Readings more than `z_limit` sample deviations from the mean of their cell and date.

    Group statistics are an aggregate (combined before the shuffle) joined
    back to the readings; a hot cell and date does not pile up in one window.
    """
    stats = readings.groupBy("geohash", "wthr_date").agg(
        F.count(F.lit(1)).alias("n"), F.avg("avg_tmpr_c").alias("mean_c"), F.stddev_samp("avg_tmpr_c").alias("std_c")
    ).where((F.col("n") >= min_readings) & (F.col("std_c") > 0))
    j = readings.select("seq", "geohash", "wthr_date", "avg_tmpr_c").join(stats, ["geohash", "wthr_date"])
    j = j.withColumn("z", (F.col("avg_tmpr_c") - F.col("mean_c")) / F.col("std_c"))
    return j.where(F.abs(F.col("avg_tmpr_c") - F.col("mean_c")) > z_limit * F.col("std_c")).select(
        "seq", "geohash", "wthr_date", "avg_tmpr_c", "mean_c", "std_c", "z"
    )
