"""Daily temperature aggregates per geohash cell.

The input is a readings view (`geoweave.sources.tables.readings` or valid
feed readings): one row per reading with seq, geohash, wthr_date and
avg_tmpr_c.  Every reading counts, re-sent ones included; the date is the
full text, time part and all, while the published `date` is the part before
the first space.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoweave.functions.columns import date_part, plus32_fahrenheit, true_fahrenheit
from geoweave.operators.scan import ROWS_PER_BUCKET, running, split_heavy_keys


def daily_count_sum(readings: DataFrame) -> DataFrame:
    """geohash, wthr_date, cnt, sum_c, last_seq per cell and full date text."""
    return readings.groupBy("geohash", "wthr_date").agg(
        F.count(F.lit(1)).alias("cnt"),
        F.sum("avg_tmpr_c").alias("sum_c"),
        F.max("seq").alias("last_seq"),
    )


def daily_average(readings: DataFrame) -> DataFrame:
    """geohash, wthr_date, avg_c, avg_f (= avg_c + 32), cnt."""
    d = daily_count_sum(readings)
    avg = F.col("sum_c") / F.col("cnt")
    return d.select("geohash", "wthr_date", avg.alias("avg_c"), plus32_fahrenheit(avg).alias("avg_f"), "cnt")


def daily_average_true_fahrenheit(readings: DataFrame) -> DataFrame:
    """Daily means with the physical conversion and the mean of the supplied Fahrenheit."""
    d = readings.groupBy("geohash", "wthr_date").agg(
        F.avg("avg_tmpr_c").alias("avg_c"), F.avg("avg_tmpr_f").alias("supplied_avg_f")
    )
    return d.select("geohash", "wthr_date", "avg_c", true_fahrenheit("avg_c").alias("avg_f"), "supplied_avg_f")


def cell_day_stats(readings: DataFrame) -> DataFrame:
    """Count, mean, min, max and sample standard deviation of Celsius per cell and date."""
    return readings.groupBy("geohash", "wthr_date").agg(
        F.count(F.lit(1)).alias("cnt"),
        F.avg("avg_tmpr_c").alias("avg_c"),
        F.min("avg_tmpr_c").alias("min_c"),
        F.max("avg_tmpr_c").alias("max_c"),
        F.stddev_samp("avg_tmpr_c").alias("std_c"),
    )


def current_day_per_cell(daily: DataFrame) -> DataFrame:
    """Per cell, the day most recently updated (largest last_seq) with its count and sum.

    This is the job's "current weather": a late reading for an old date makes
    that date current again, even when later dates exist.
    """
    return daily.groupBy("geohash").agg(
        F.max_by(F.struct("wthr_date", "cnt", "sum_c"), F.col("last_seq")).alias("_d"),
        F.max("last_seq").alias("seq"),
    ).select("geohash", "seq", "_d.wthr_date", "_d.cnt", "_d.sum_c")


def latest_weather_per_cell(readings: DataFrame) -> DataFrame:
    """geohash, seq, wthr_date, date, avg_c, avg_f of each cell's current day."""
    cur = current_day_per_cell(daily_count_sum(readings))
    avg = F.col("sum_c") / F.col("cnt")
    return cur.select(
        "geohash", "seq", "wthr_date", date_part("wthr_date").alias("date"),
        avg.alias("avg_c"), plus32_fahrenheit(avg).alias("avg_f"),
    )


def latest_reading_per_cell_day(readings: DataFrame) -> DataFrame:
    """The last reading to arrive per cell and full date: seq and its avg_tmpr_c."""
    return readings.groupBy("geohash", "wthr_date").agg(
        F.max_by(F.struct("seq", "avg_tmpr_c"), F.col("seq")).alias("_r")
    ).select("geohash", "wthr_date", "_r.seq", "_r.avg_tmpr_c")


def running_daily_average(readings: DataFrame, rows_per_bucket: int | None = ROWS_PER_BUCKET,
                          max_rows: int | None = None) -> DataFrame:
    """After each reading, the count and mean of its cell and date so far.

    Cell-dates with more than `rows_per_bucket` readings are scanned in seq
    ranges (see `geoweave.operators.scan`); `None` never splits.
    """
    r = readings.select("seq", "geohash", "wthr_date", "avg_tmpr_c")
    if rows_per_bucket:
        r = split_heavy_keys(r, ["geohash", "wthr_date"], "seq", rows_per_bucket, max_rows=max_rows)
    r = running(
        r, ["geohash", "wthr_date"], ["seq"],
        {"run_cnt": ("count", F.col("avg_tmpr_c")), "run_sum": ("sum", F.col("avg_tmpr_c"))},
    )
    avg = F.col("run_sum") / F.col("run_cnt")
    return r.select(
        "seq", "geohash", "wthr_date", date_part("wthr_date").alias("date"),
        F.col("run_cnt").cast("long").alias("run_cnt"), avg.alias("avg_c"), plus32_fahrenheit(avg).alias("avg_f"),
    )
