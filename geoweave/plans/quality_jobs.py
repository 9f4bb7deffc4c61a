"""Quality and profile jobs over the weather archive: skew, sketches, repeats, late data and trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoweave.functions.columns import has_day
from geoweave.functions.geohash import with_geohash

from geoweave.operators import cells, quality
from geoweave.plans.sql import READINGS_CTE
from geoweave.sources.tables import distinct_readings, read_table, readings


def _obs(spark, data_dir):
    return read_table(spark, data_dir, "weather_obs")


def fahrenheit_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings whose supplied Fahrenheit disagrees with the physical conversion of their Celsius."""
    return quality.fahrenheit_mismatch(distinct_readings(_obs(spark, data_dir)))


def repeated_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings re-sent with identical content under new arrival numbers."""
    return quality.repeated_readings(distinct_readings(_obs(spark, data_dir)))


def late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings that arrive after a later-dated reading of the same cell."""
    obs = _obs(spark, data_dir)
    return quality.late_readings(readings(obs), max_rows=obs.count())


def stale_day_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells whose current day is not their greatest date."""
    return quality.stale_day_cells(readings(_obs(spark, data_dir)))


def outlier_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings more than three standard deviations from their cell and day."""
    return quality.outlier_readings(readings(_obs(spark, data_dir)))


def busiest_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty cells with the most readings."""
    return cells.busiest_cells(readings(_obs(spark, data_dir)))


def approx_heavy_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells holding at least one percent of all readings."""
    return cells.heavy_cells(readings(_obs(spark, data_dir)))


def approx_distinct_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct cells and cell-days covered by readings."""
    rows = _obs(spark, data_dir)
    r = with_geohash(rows.where(has_day("wthr_date")).select("lat", "lng", "wthr_date")).select("geohash", "wthr_date")
    return cells.approx_distinct(r.where(F.col("geohash").isNotNull()))


def approx_daily_mean_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate percentiles of each cell's daily means."""
    return cells.daily_mean_quantiles(readings(_obs(spark, data_dir)))


def cell_prefix_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reading counts and mean temperature up the geohash hierarchy."""
    return cells.prefix_rollup(readings(_obs(spark, data_dir)))


def cell_temperature_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares temperature trend per cell over its daily means."""
    return cells.temperature_trend(readings(_obs(spark, data_dir)))


FAHRENHEIT_MISMATCH_SQL = """
WITH o AS (SELECT seq, any_value(avg_tmpr_c) AS c, any_value(avg_tmpr_f) AS f FROM weather_obs GROUP BY seq)
SELECT seq, c AS avg_tmpr_c, f AS avg_tmpr_f, c * 9 / 5 + 32 AS expected_f, f - (c * 9 / 5 + 32) AS diff
FROM o WHERE f IS NOT NULL AND abs(f - (c * 9 / 5 + 32)) > 0.15
"""

REPEATED_READINGS_SQL = """
WITH o AS (SELECT seq, any_value(lng) AS lng, any_value(lat) AS lat, any_value(avg_tmpr_c) AS avg_tmpr_c,
                  any_value(wthr_date) AS wthr_date FROM weather_obs GROUP BY seq)
SELECT lng, lat, avg_tmpr_c, wthr_date, min(seq) AS first_seq, count(*) AS copies
FROM o GROUP BY lng, lat, avg_tmpr_c, wthr_date HAVING count(*) >= 2
"""

LATE_READINGS_SQL = f"""
WITH {READINGS_CTE},
s AS (SELECT seq, geohash, day,
             max(day) OVER (PARTITION BY geohash ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen_max
      FROM readings)
SELECT seq, geohash, day, seen_max,
       CAST(try_strptime(seen_max, '%Y-%m-%d')::DATE - try_strptime(day, '%Y-%m-%d')::DATE AS INTEGER) AS days_behind
FROM s WHERE seen_max > day
"""

STALE_DAY_CELLS_SQL = f"""
WITH {READINGS_CTE}
SELECT geohash, arg_max_null(day, seq) AS current_date, max(day) AS max_date, max(seq) AS current_seq
FROM readings GROUP BY geohash HAVING arg_max_null(day, seq) <> max(day)
"""

OUTLIER_READINGS_SQL = f"""
WITH {READINGS_CTE},
g AS (SELECT geohash, wthr_date, count(*) AS n, avg(avg_tmpr_c) AS mean_c, stddev_samp(avg_tmpr_c) AS std_c
      FROM readings GROUP BY geohash, wthr_date)
SELECT r.seq, r.geohash, r.wthr_date, r.avg_tmpr_c, g.mean_c, g.std_c, (r.avg_tmpr_c - g.mean_c) / g.std_c AS z
FROM readings r JOIN g USING (geohash, wthr_date)
WHERE g.n >= 5 AND g.std_c > 0 AND abs(r.avg_tmpr_c - g.mean_c) > 3 * g.std_c
"""

BUSIEST_CELLS_SQL = f"""
WITH {READINGS_CTE},
c AS (SELECT geohash, count(*) AS readings, count(DISTINCT wthr_date) AS days FROM readings GROUP BY geohash)
SELECT CAST(row_number() OVER (ORDER BY readings DESC, geohash) AS INTEGER) AS rank, geohash, readings, days
FROM c ORDER BY readings DESC, geohash LIMIT 20
"""

APPROX_HEAVY_CELLS_SQL = f"""
WITH {READINGS_CTE}
SELECT geohash, count(*) / (SELECT count(*) FROM readings) AS est_share
FROM readings GROUP BY geohash HAVING count(*) / (SELECT count(*) FROM readings) >= 0.01
"""

CELL_PREFIX_ROLLUP_SQL = f"""
WITH {READINGS_CTE},
p AS (SELECT substr(geohash, 1, l) AS prefix, l AS len, geohash, avg_tmpr_c
      FROM readings, (SELECT unnest([1, 2, 3, 4]) AS l))
SELECT prefix, CAST(len AS INTEGER) AS len, count(*) AS readings, avg(avg_tmpr_c) AS avg_c,
       count(DISTINCT geohash) AS cells
FROM p GROUP BY prefix, len
"""

CELL_TEMPERATURE_TREND_SQL = f"""
WITH {READINGS_CTE},
p AS (SELECT geohash, try_strptime(day, '%Y-%m-%d')::DATE AS d, avg(avg_tmpr_c) AS y
      FROM readings WHERE try_strptime(day, '%Y-%m-%d') IS NOT NULL GROUP BY geohash, d)
SELECT geohash, count(*) AS n_days,
       regr_slope(y, CAST(d - DATE '2016-01-01' AS DOUBLE)) AS slope,
       regr_intercept(y, CAST(d - DATE '2016-01-01' AS DOUBLE)) AS intercept
FROM p GROUP BY geohash HAVING count(*) >= 10
"""

