"""Enrichment jobs over the typed archives: each cell's hotel with the cell's weather.

The job keys hotels by their supplied geohash text (trusted as given) and
weather by the cell of the reading's coordinates.  By default a cell keeps
only its last hotel and only its most recently updated day; the `_all_hotels`
and `_all_days` jobs are the opt-in fixes of those two rules, and
`_computed_cell` joins hotels by the cell of their own coordinates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoweave.operators import changelog, enrich
from geoweave.plans.sql import HOTELS_CTE, READINGS_CTE, geohash4_sql
from geoweave.sources.tables import hotel_records, hotels_with_id, read_table, readings


def _inputs(spark: SparkSession, data_dir: str):
    return read_table(spark, data_dir, "hotel_list"), read_table(spark, data_dir, "weather_obs")


def latest_hotel_per_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each supplied geohash text's current hotel: its record with the largest seq, fields unchanged."""
    hotels = hotel_records(read_table(spark, data_dir, "hotel_list"))
    return enrich.latest_hotel_per_cell(hotels).select(
        "geohash", "seq", "id", "name", "country", "city", "address", "latitude", "longitude"
    )


def latest_hotel_per_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each hotel id's current record and its number of distinct records."""
    return enrich.latest_hotel_per_id(hotels_with_id(read_table(spark, data_dir, "hotel_list")))


def hotel_weather_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cell's current hotel joined one-to-one with the cell's current daily mean."""
    hl, wo = _inputs(spark, data_dir)
    return enrich.hotel_weather_join(hotel_records(hl), readings(wo))


def hotel_weather_join_all_hotels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hotel id (latest record) with its supplied cell's current daily mean."""
    hl, wo = _inputs(spark, data_dir)
    return enrich.hotel_weather_join_all_hotels(hotels_with_id(hl), readings(wo))


def hotel_weather_join_all_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cell's current hotel with the mean of every day of the cell."""
    hl, wo = _inputs(spark, data_dir)
    return enrich.hotel_weather_join_all_days(hotel_records(hl), readings(wo))


def hotel_weather_join_computed_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hotel id joined by the cell of its own coordinates."""
    hl, wo = _inputs(spark, data_dir)
    return enrich.hotel_weather_join_computed_cell(hotels_with_id(hl), readings(wo))


def hotel_weather_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enrichment changelog replayed over the archives, one row per record that leaves its cell enriched."""
    hl, wo = _inputs(spark, data_dir)
    rows = changelog.enrichment_changelog(hotel_records(hl), readings(wo), max_rows=hl.count() + wo.count())
    return rows.select(
        "seq", "geohash", "id", "name", "country", "city", "address", "latitude", "longitude",
        "date", "avg_c", "avg_f",
    )


LATEST_HOTEL_PER_CELL_SQL = f"""
WITH {HOTELS_CTE},
last AS (SELECT geohash, max(seq) AS seq FROM hotels GROUP BY geohash)
SELECT h.geohash, h.seq, h.id, h.name, h.country, h.city, h.address, h.latitude, h.longitude
FROM hotels h JOIN last USING (geohash, seq)
"""

LATEST_HOTEL_PER_ID_SQL = f"""
WITH {HOTELS_CTE},
ided AS (SELECT * FROM hotels WHERE id IS NOT NULL AND id <> ''),
last AS (SELECT id, max(seq) AS seq, count(*) AS versions FROM ided GROUP BY id)
SELECT h.id, h.seq, h.name, h.country, h.city, h.address, h.latitude, h.longitude, h.geohash, last.versions
FROM ided h JOIN last USING (id, seq)
"""

_WEATHER_SIDE = f"""
{READINGS_CTE},
cur AS (SELECT geohash, max(seq) AS weather_seq, arg_max_null(wthr_date, seq) AS wthr_date FROM readings GROUP BY geohash),
wx AS (
  SELECT c.geohash, c.weather_seq, c.wthr_date, avg(r.avg_tmpr_c) AS avg_c
  FROM cur c JOIN readings r ON r.geohash = c.geohash AND r.wthr_date = c.wthr_date
  GROUP BY c.geohash, c.weather_seq, c.wthr_date
),
{HOTELS_CTE},
hot AS (
  SELECT h.* FROM hotels h JOIN (SELECT geohash, max(seq) AS seq FROM hotels GROUP BY geohash) m USING (geohash, seq)
)
"""

HOTEL_WEATHER_JOIN_SQL = f"""
WITH {_WEATHER_SIDE}
SELECT hot.geohash, hot.seq AS hotel_seq, wx.weather_seq, coalesce(hot.id, '') AS id,
       coalesce(hot.name, '') AS name, coalesce(hot.country, '') AS country, coalesce(hot.city, '') AS city,
       coalesce(hot.address, '') AS address, hot.latitude, hot.longitude,
       split_part(wx.wthr_date, ' ', 1) AS date, wx.avg_c, wx.avg_c + 32 AS avg_f
FROM hot JOIN wx ON hot.geohash = wx.geohash
"""

HOTEL_WEATHER_JOIN_ALL_HOTELS_SQL = f"""
WITH {_WEATHER_SIDE},
ided AS (SELECT * FROM hotels WHERE id IS NOT NULL AND id <> ''),
per_id AS (SELECT h.* FROM ided h JOIN (SELECT id, max(seq) AS seq FROM ided GROUP BY id) m USING (id, seq))
SELECT p.id, p.seq, p.geohash, p.name, p.country, p.city, p.address, p.latitude, p.longitude,
       split_part(wx.wthr_date, ' ', 1) AS date, wx.avg_c, wx.avg_c + 32 AS avg_f
FROM per_id p JOIN wx ON p.geohash = wx.geohash
"""

HOTEL_WEATHER_JOIN_ALL_DAYS_SQL = f"""
WITH {_WEATHER_SIDE},
d AS (SELECT geohash, wthr_date, avg(avg_tmpr_c) AS avg_c, count(*) AS cnt FROM readings GROUP BY geohash, wthr_date)
SELECT d.geohash, d.wthr_date, split_part(d.wthr_date, ' ', 1) AS date, d.avg_c, d.avg_c + 32 AS avg_f, d.cnt,
       hot.id, hot.name, hot.latitude, hot.longitude
FROM hot JOIN d ON hot.geohash = d.geohash
"""

HOTEL_WEATHER_CHANGELOG_SQL = f"""
WITH {READINGS_CTE},
{HOTELS_CTE},
day_run AS (
  SELECT seq, geohash, wthr_date,
         count(*) OVER (PARTITION BY geohash, wthr_date ORDER BY seq) AS run_cnt,
         sum(avg_tmpr_c) OVER (PARTITION BY geohash, wthr_date ORDER BY seq) AS run_sum
  FROM readings
),
events AS (
  SELECT seq, geohash, 0 AS side, seq AS hotel_seq, NULL::BIGINT AS day_seq FROM hotels
  UNION ALL
  SELECT seq, geohash, 1 AS side, NULL::BIGINT, seq FROM day_run
),
carried AS (
  SELECT seq, geohash,
         max(hotel_seq) OVER w AS cur_hotel_seq, max(day_seq) OVER w AS cur_day_seq
  FROM events
  WINDOW w AS (PARTITION BY geohash ORDER BY seq, side ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT c.seq, c.geohash, coalesce(h.id, '') AS id, coalesce(h.name, '') AS name,
       coalesce(h.country, '') AS country, coalesce(h.city, '') AS city, coalesce(h.address, '') AS address,
       h.latitude, h.longitude, split_part(d.wthr_date, ' ', 1) AS date,
       d.run_sum / d.run_cnt AS avg_c, d.run_sum / d.run_cnt + 32 AS avg_f
FROM carried c
JOIN hotels h ON h.seq = c.cur_hotel_seq
JOIN day_run d ON d.seq = c.cur_day_seq
"""

HOTEL_WEATHER_JOIN_COMPUTED_CELL_SQL = f"""
WITH {_WEATHER_SIDE},
ided AS (SELECT * FROM hotels WHERE id IS NOT NULL AND id <> ''),
per_id AS (SELECT h.* FROM ided h JOIN (SELECT id, max(seq) AS seq FROM ided GROUP BY id) m USING (id, seq)),
cells AS (SELECT id, seq, {geohash4_sql('latitude', 'longitude')} AS cell FROM per_id)
SELECT c.id, c.seq, c.cell, split_part(wx.wthr_date, ' ', 1) AS date, wx.avg_c, wx.avg_c + 32 AS avg_f
FROM cells c JOIN wx ON c.cell = wx.geohash
"""
