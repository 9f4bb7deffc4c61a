"""Per-cell profiles: skew of the join key, sketches, hierarchy roll-ups and trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geoweave.functions.columns import date_part, parse_day
from geoweave.operators.daily import daily_count_sum


def cell_counts(readings: DataFrame) -> DataFrame:
    """geohash, readings, days (distinct date texts), sum_c per cell, in two combining aggregates."""
    d = readings.groupBy("geohash", "wthr_date").agg(F.count(F.lit(1)).alias("n"), F.sum("avg_tmpr_c").alias("s"))
    return d.groupBy("geohash").agg(
        F.sum("n").alias("readings"), F.count(F.lit(1)).alias("days"), F.sum("s").alias("sum_c")
    )


def busiest_cells(readings: DataFrame, top: int = 20) -> DataFrame:
    """The `top` cells by readings (ties by geohash) with their rank."""
    c = cell_counts(readings).orderBy(F.desc("readings"), F.asc("geohash")).limit(top)
    w = Window.orderBy(F.desc("readings"), F.asc("geohash"))
    return c.select(F.row_number().over(w).cast("int").alias("rank"), "geohash", "readings", "days")


def heavy_cells(readings: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Cells holding at least `min_share` of all readings, with their exact share."""
    per = readings.groupBy("geohash").agg(F.count(F.lit(1)).alias("n"))
    total = readings.agg(F.count(F.lit(1)))
    share = (F.col("n") / total.scalar()).alias("est_share")
    return per.select("geohash", share).where(F.col("est_share") >= min_share)


def approx_distinct(readings: DataFrame, rsd: float = 0.004) -> DataFrame:
    """HyperLogLog estimates of distinct cells and (cell, date text) pairs."""
    return readings.agg(
        F.approx_count_distinct("geohash", rsd).cast("double").alias("cells"),
        F.approx_count_distinct(F.struct("geohash", "wthr_date"), rsd).cast("double").alias("cell_days"),
    )


def daily_mean_quantiles(readings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per cell, the number of daily means and their approximate 10th, 50th and 90th percentiles."""
    d = daily_count_sum(readings).select("geohash", (F.col("sum_c") / F.col("cnt")).alias("m"))
    q = d.groupBy("geohash").agg(
        F.count(F.lit(1)).alias("n_days"), F.percentile_approx("m", [0.1, 0.5, 0.9], accuracy).alias("q")
    )
    return q.select("geohash", "n_days", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"),
                    F.col("q")[2].alias("p90"))


def prefix_rollup(readings: DataFrame, precision: int = 4) -> DataFrame:
    """Readings, mean Celsius and cells for every geohash prefix of length 1 .. `precision`."""
    per_cell = readings.groupBy("geohash").agg(F.count(F.lit(1)).alias("n"), F.sum("avg_tmpr_c").alias("s"))
    lengths = F.array(*[F.lit(i) for i in range(1, precision + 1)])
    exploded = per_cell.select("n", "s", "geohash", F.explode(lengths).alias("len"))
    exploded = exploded.withColumn("prefix", F.expr("substring(geohash, 1, len)"))
    g = exploded.groupBy("prefix", "len").agg(
        F.sum("n").alias("readings"), F.sum("s").alias("s"), F.count(F.lit(1)).alias("cells")
    )
    return g.select("prefix", F.col("len").cast("int").alias("len"), "readings",
                    (F.col("s") / F.col("readings")).alias("avg_c"), "cells")


def temperature_trend(readings: DataFrame, origin: str = "2016-01-01", min_days: int = 10) -> DataFrame:
    """Ordinary least-squares line of daily mean Celsius against days since `origin`, per cell."""
    r = readings.select("geohash", "avg_tmpr_c", parse_day(date_part("wthr_date")).alias("day"))
    r = r.where(F.col("day").isNotNull())
    pts = r.groupBy("geohash", "day").agg(F.avg("avg_tmpr_c").alias("y"))
    pts = pts.withColumn("x", F.datediff("day", F.to_date(F.lit(origin))).cast("double"))
    fit = pts.groupBy("geohash").agg(
        F.count(F.lit(1)).alias("n_days"), F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
    )
    return fit.where(F.col("n_days") >= min_days)
