"""Jobs over the typed hotel archive (`hotel_list`), alone or against the weather cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoweave.functions.codec import hotel_json
from geoweave.functions.geohash import with_geohash
from geoweave.operators import hotels as ops
from geoweave.operators.latest import latest_by_key
from geoweave.plans.sql import HOTELS_CTE, READINGS_CTE, geohash4_sql
from geoweave.sources.tables import hotel_records, hotels_with_id, read_table, readings


def _hotels(spark, data_dir):
    return read_table(spark, data_dir, "hotel_list")


def _weather_cells(spark, data_dir) -> DataFrame:
    return readings(read_table(spark, data_dir, "weather_obs")).select("geohash").distinct()


def hotel_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions of every hotel id with the arrival range in which each was current."""
    hl = _hotels(spark, data_dir)
    return ops.hotel_history(hotels_with_id(hl), max_rows=hl.count())


def shared_cell_hotels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells where several hotel ids compete and all but the last are dropped."""
    return ops.shared_cells(hotels_with_id(_hotels(spark, data_dir)))


def possible_duplicate_hotels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct hotel ids in one cell whose names match after normalisation."""
    return ops.possible_duplicates(hotels_with_id(_hotels(spark, data_dir)))


def hotel_geohash_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hotel records whose supplied geohash is not the cell of their coordinates."""
    return ops.geohash_audit(hotel_records(_hotels(spark, data_dir)))


def encode_hotels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hotel records as eleven-key JSON objects (date and temperatures empty)."""
    r = hotel_records(_hotels(spark, data_dir))
    empty = F.lit("")
    value = hotel_json(
        F.col("id"), F.col("name"), F.col("country"), F.col("city"), F.col("address"),
        F.col("latitude"), F.col("longitude"), F.col("geohash"), empty, empty, empty,
    )
    return r.select("seq", value.alias("value"))


def unmatched_hotel_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supplied geohashes with no weather reading in that cell: hotels waiting forever in the join."""
    r = hotel_records(_hotels(spark, data_dir))
    g = r.groupBy("geohash").agg(F.count(F.lit(1)).alias("records"), F.max_by("id", "seq").alias("last_id"))
    return g.join(_weather_cells(spark, data_dir), "geohash", "left_anti")


def unmatched_weather_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather cells no hotel's supplied geohash names: state the join keeps without output."""
    rd = readings(read_table(spark, data_dir, "weather_obs"))
    per_day = rd.groupBy("geohash", "wthr_date").agg(F.count(F.lit(1)).alias("n"), F.max("seq").alias("s"))
    cells = per_day.groupBy("geohash").agg(
        F.sum("n").alias("readings"), F.count(F.lit(1)).alias("days"), F.max("s").alias("last_seq")
    )
    hotel_cells = hotel_records(_hotels(spark, data_dir)).select("geohash").distinct()
    return cells.join(hotel_cells, "geohash", "left_anti")


def cell_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key on either side: readings, days, hotel records, hotel ids and the cell's share of readings."""
    rd = readings(read_table(spark, data_dir, "weather_obs"))
    per_day = rd.groupBy("geohash", "wthr_date").agg(F.count(F.lit(1)).alias("n"))
    weather = per_day.groupBy("geohash").agg(F.sum("n").alias("readings"), F.count(F.lit(1)).alias("days"))
    hr = hotel_records(_hotels(spark, data_dir))
    per_id = hr.groupBy("geohash", "id").agg(F.count(F.lit(1)).alias("n"))
    hotel = per_id.groupBy("geohash").agg(
        F.sum("n").alias("hotel_records"),
        F.count(F.when(F.col("id").isNotNull() & (F.col("id") != ""), 1)).alias("hotel_ids"),
    )
    total = rd.agg(F.count(F.lit(1)))
    j = weather.join(hotel, "geohash", "full_outer")
    readings_col = F.coalesce(F.col("readings"), F.lit(0))
    return j.select(
        "geohash", readings_col.alias("readings"), F.coalesce(F.col("days"), F.lit(0)).alias("days"),
        F.coalesce(F.col("hotel_records"), F.lit(0)).alias("hotel_records"),
        F.coalesce(F.col("hotel_ids"), F.lit(0)).alias("hotel_ids"),
        (readings_col / total.scalar()).alias("share"),
    )


def hotel_match_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country: hotels, and how many get weather by their supplied cell or would by their coordinates."""
    latest = latest_by_key(hotels_with_id(_hotels(spark, data_dir)), ["id"], "seq",
                           ["seq", "country", "geohash", "latitude", "longitude"])
    cells = _weather_cells(spark, data_dir)
    by_sup = cells.select(F.col("geohash").alias("sup_cell"), F.lit(True).alias("sup_hit"))
    by_xy = cells.select(F.col("geohash").alias("xy_cell"), F.lit(True).alias("xy_hit"))
    h = with_geohash(latest, "latitude", "longitude", "computed").select("id", "country", "geohash", "computed")
    h = h.join(by_sup, h["geohash"] == by_sup["sup_cell"], "left").join(by_xy, h["computed"] == by_xy["xy_cell"], "left")
    return h.groupBy("country").agg(
        F.count(F.lit(1)).alias("hotels"),
        F.count(F.col("sup_hit")).alias("by_supplied"),
        F.count(F.col("xy_hit")).alias("by_coordinates"),
    )


SHARED_CELL_HOTELS_SQL = f"""
WITH {HOTELS_CTE},
ided AS (SELECT * FROM hotels WHERE id IS NOT NULL AND id <> '')
SELECT geohash, count(DISTINCT id) AS hotels, count(*) AS records, arg_max_null(id, seq) AS kept_id,
       count(DISTINCT id) - 1 AS dropped
FROM ided GROUP BY geohash HAVING count(DISTINCT id) >= 2
"""

UNMATCHED_HOTEL_CELLS_SQL = f"""
WITH {READINGS_CTE}, {HOTELS_CTE}
SELECT geohash, count(*) AS records, arg_max_null(id, seq) AS last_id
FROM hotels WHERE geohash NOT IN (SELECT geohash FROM readings WHERE geohash IS NOT NULL)
GROUP BY geohash
"""

UNMATCHED_WEATHER_CELLS_SQL = f"""
WITH {READINGS_CTE}, {HOTELS_CTE}
SELECT geohash, count(*) AS readings, count(DISTINCT wthr_date) AS days, max(seq) AS last_seq
FROM readings WHERE geohash NOT IN (SELECT geohash FROM hotels)
GROUP BY geohash
"""

CELL_SUMMARY_SQL = f"""
WITH {READINGS_CTE}, {HOTELS_CTE},
w AS (SELECT geohash, count(*) AS readings, count(DISTINCT wthr_date) AS days FROM readings GROUP BY geohash),
h AS (SELECT geohash, count(*) AS hotel_records,
             count(DISTINCT CASE WHEN id <> '' THEN id END) AS hotel_ids FROM hotels GROUP BY geohash)
SELECT coalesce(w.geohash, h.geohash) AS geohash, coalesce(w.readings, 0) AS readings,
       coalesce(w.days, 0) AS days, coalesce(h.hotel_records, 0) AS hotel_records,
       coalesce(h.hotel_ids, 0) AS hotel_ids,
       coalesce(w.readings, 0) / (SELECT count(*) FROM readings) AS share
FROM w FULL OUTER JOIN h ON w.geohash = h.geohash
"""

HOTEL_GEOHASH_AUDIT_SQL = f"""
WITH {HOTELS_CTE},
c AS (SELECT seq, id, geohash, {geohash4_sql('latitude', 'longitude')} AS computed FROM hotels)
SELECT seq, id, geohash, computed,
       CASE WHEN regexp_matches(geohash, '^\\s|\\s$') THEN 'spaces'
            WHEN lower(geohash) = computed THEN 'case'
            WHEN length(geohash) <> 4 THEN 'length'
            ELSE 'other' END AS issue
FROM c WHERE geohash IS DISTINCT FROM computed
"""

LATEST_PER_ID_CTE = """
ided AS (SELECT * FROM hotels WHERE id IS NOT NULL AND id <> ''),
per_id AS (SELECT h.* FROM ided h JOIN (SELECT id, max(seq) AS seq FROM ided GROUP BY id) m USING (id, seq))
"""

HOTEL_MATCH_COVERAGE_SQL = f"""
WITH {READINGS_CTE}, {HOTELS_CTE}, {LATEST_PER_ID_CTE},
cells AS (SELECT DISTINCT geohash FROM readings WHERE geohash IS NOT NULL)
SELECT country, count(*) AS hotels,
       count(*) FILTER (WHERE geohash IN (SELECT geohash FROM cells)) AS by_supplied,
       count(*) FILTER (WHERE {geohash4_sql('latitude', 'longitude')} IN (SELECT geohash FROM cells)) AS by_coordinates
FROM per_id GROUP BY country
"""
