"""Jobs over the typed weather archive (`weather_obs`): cells, daily means and their views.

Every job takes the session and the folder holding the tables and returns a
DataFrame; nothing is collected.  Readings are counted once per `seq`
(reloaded files repeat rows), and readings without a day are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoweave.functions.codec import weather_json
from geoweave.functions.columns import date_part, plus32_fahrenheit, true_fahrenheit
from geoweave.functions.geohash import with_geohash
from geoweave.operators import daily
from geoweave.plans.sql import READINGS_CTE, geohash4_sql
from geoweave.sources.tables import distinct_readings, read_table, readings


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return readings(read_table(spark, data_dir, "weather_obs"))


def geohash_bucket(spark: SparkSession, data_dir: str, precision: int = 4) -> DataFrame:
    """seq and geohash cell of every distinct reading at `precision` (null when out of range)."""
    obs = read_table(spark, data_dir, "weather_obs").select("seq", "lat", "lng")
    return with_geohash(obs.dropDuplicates(["seq"]), precision=precision).select("seq", "geohash")


def derive_fahrenheit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct reading, the published Fahrenheit (Celsius + 32) next to the physical one."""
    obs = read_table(spark, data_dir, "weather_obs").select("seq", "avg_tmpr_c").dropDuplicates(["seq"])
    return obs.select(
        "seq", "avg_tmpr_c", plus32_fahrenheit("avg_tmpr_c").alias("derived_f"),
        true_fahrenheit("avg_tmpr_c").alias("true_f"),
    )


def daily_count_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, sum of Celsius and last arrival per cell and full date text."""
    return daily.daily_count_sum(_readings(spark, data_dir)).select(
        "geohash", "wthr_date", "cnt", "sum_c", "last_seq"
    )


def daily_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean Celsius per cell and full date text, Fahrenheit as Celsius + 32, and the count."""
    return daily.daily_average(_readings(spark, data_dir))


def daily_average_true_fahrenheit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily cell means with the physical Fahrenheit and the mean of the supplied one."""
    return daily.daily_average_true_fahrenheit(_readings(spark, data_dir))


def latest_reading_per_cell_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last reading to arrive per cell and full date text."""
    return daily.latest_reading_per_cell_day(_readings(spark, data_dir))


def running_daily_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """After each reading, the running count and mean of its cell and day."""
    obs = read_table(spark, data_dir, "weather_obs")
    return daily.running_daily_average(readings(obs), max_rows=obs.count())


def latest_weather_per_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cell's current weather: the mean of its most recently updated day."""
    return daily.latest_weather_per_cell(_readings(spark, data_dir))


def cell_day_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread of the readings behind each daily mean."""
    return daily.cell_day_stats(_readings(spark, data_dir))


def encode_daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily cell means as six-key weather JSON records (coordinates 0.0, as published)."""
    d = daily.daily_average(_readings(spark, data_dir))
    value = weather_json(
        F.lit(0.0), F.lit(0.0), F.col("avg_c"), F.col("avg_f"), date_part("wthr_date"), F.col("geohash")
    )
    return d.select("geohash", "wthr_date", value.alias("value"))


DAILY_COUNT_SUM_SQL = f"""
WITH {READINGS_CTE}
SELECT geohash, wthr_date, count(*) AS cnt, sum(avg_tmpr_c) AS sum_c, max(seq) AS last_seq
FROM readings GROUP BY geohash, wthr_date
"""

DAILY_AVERAGE_SQL = f"""
WITH {READINGS_CTE}
SELECT geohash, wthr_date, avg(avg_tmpr_c) AS avg_c, avg(avg_tmpr_c) + 32 AS avg_f, count(*) AS cnt
FROM readings GROUP BY geohash, wthr_date
"""

DAILY_AVERAGE_TRUE_FAHRENHEIT_SQL = f"""
WITH {READINGS_CTE}
SELECT geohash, wthr_date, avg(avg_tmpr_c) AS avg_c, avg(avg_tmpr_c) * 9 / 5 + 32 AS avg_f,
       avg(avg_tmpr_f) AS supplied_avg_f
FROM readings GROUP BY geohash, wthr_date
"""

LATEST_READING_PER_CELL_DAY_SQL = f"""
WITH {READINGS_CTE}
SELECT geohash, wthr_date, max(seq) AS seq, arg_max_null(avg_tmpr_c, seq) AS avg_tmpr_c
FROM readings GROUP BY geohash, wthr_date
"""

RUNNING_DAILY_AVERAGE_SQL = f"""
WITH {READINGS_CTE}
SELECT seq, geohash, wthr_date, day AS date,
       count(*) OVER w AS run_cnt, avg(avg_tmpr_c) OVER w AS avg_c, avg(avg_tmpr_c) OVER w + 32 AS avg_f
FROM readings
WINDOW w AS (PARTITION BY geohash, wthr_date ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

LATEST_WEATHER_PER_CELL_SQL = f"""
WITH {READINGS_CTE},
cur AS (SELECT geohash, max(seq) AS seq, arg_max_null(wthr_date, seq) AS wthr_date FROM readings GROUP BY geohash)
SELECT c.geohash, c.seq, c.wthr_date, split_part(c.wthr_date, ' ', 1) AS date,
       avg(r.avg_tmpr_c) AS avg_c, avg(r.avg_tmpr_c) + 32 AS avg_f
FROM cur c JOIN readings r ON r.geohash = c.geohash AND r.wthr_date = c.wthr_date
GROUP BY c.geohash, c.seq, c.wthr_date
"""

CELL_DAY_STATS_SQL = f"""
WITH {READINGS_CTE}
SELECT geohash, wthr_date, count(*) AS cnt, avg(avg_tmpr_c) AS avg_c, min(avg_tmpr_c) AS min_c,
       max(avg_tmpr_c) AS max_c, stddev_samp(avg_tmpr_c) AS std_c
FROM readings GROUP BY geohash, wthr_date
"""

DERIVE_FAHRENHEIT_SQL = """
SELECT seq, any_value(avg_tmpr_c) AS avg_tmpr_c, any_value(avg_tmpr_c) + 32 AS derived_f,
       any_value(avg_tmpr_c) * 9 / 5 + 32 AS true_f
FROM weather_obs GROUP BY seq
"""

GEOHASH_BUCKET_SQL = f"""
SELECT seq, {geohash4_sql('any_value(lat)', 'any_value(lng)')} AS geohash FROM weather_obs GROUP BY seq
"""
