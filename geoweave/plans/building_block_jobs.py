"""The job's building blocks, each runnable on its own over the tables.

These are the steps the enrichment is made of (read a topic, decode it, key
records by cell, enrich, encode, publish), exposed one by one so each can be
inspected, timed and tested in isolation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoweave.functions.codec import HOTEL_COLUMNS, WEATHER_COLUMNS
from geoweave.operators import changelog, daily, enrich
from geoweave.plans.sql import HOTELS_CTE, READINGS_CTE
from geoweave.plans.stream_jobs import HOTEL_TOPIC, WEATHER_TOPIC, ordered_topics, stream_session, topic_path
from geoweave.plans.weather_jobs import encode_daily_weather
from geoweave.session import run_folder
from geoweave.sources.streams import FEED_SCHEMA, feed_stream
from geoweave.sources.tables import hotel_messages, hotel_records, read_table, readings, weather_messages
from geoweave.streaming import jobs as sj


def _landed(spark: SparkSession, data_dir: str, topic: str, name: str) -> DataFrame:
    run = run_folder(spark, name)
    src = feed_stream(spark, topic_path(data_dir, topic), spread=spark.sparkContext.defaultParallelism)
    q = (src.writeStream.format("parquet").option("path", f"{run}/messages")
         .option("checkpointLocation", f"{run}/_checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.schema(FEED_SCHEMA).parquet(f"{run}/messages")


def weather_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message of the weather topic, read as a stream from the earliest record and landed."""
    return _landed(spark, data_dir, WEATHER_TOPIC, "weather_source")


def hotel_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message of the hotel topic, read as a stream from the earliest record and landed."""
    return _landed(spark, data_dir, HOTEL_TOPIC, "hotel_source")


def enriched_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enrichment stream written as output-topic messages: the cell as key, hotel JSON as value."""
    run = run_folder(spark, "enriched_sink")
    ss = stream_session(spark)
    rows = sj.enriched_changelog(sj.enrichment_events(*ordered_topics(ss, data_dir, f"{run}/ordered")))
    q = (sj.as_messages(rows).writeStream.format("parquet").option("path", f"{run}/messages")
         .option("checkpointLocation", f"{run}/_checkpoint").outputMode("append").trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.parquet(f"{run}/messages")


def decode_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every weather message decoded: the typed fields, its cell, and the reject reason (null if valid)."""
    d = weather_messages(read_table(spark, data_dir, "weather_feed"))
    return d.select("seq", *WEATHER_COLUMNS, "geohash", "reason")


def decode_hotels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hotel message decoded: the eleven hotel fields and the reject reason (null if valid)."""
    d = hotel_messages(read_table(spark, data_dir, "hotel_feed"))
    return d.select("seq", *HOTEL_COLUMNS, "reason")


def key_by_cell_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings keyed by cell and full date text ("cell date"), keeping only Celsius."""
    r = readings(read_table(spark, data_dir, "weather_obs"))
    return r.select("seq", F.concat_ws(" ", "geohash", "wthr_date").alias("key"), "geohash", "wthr_date", "avg_tmpr_c")


def rekey_by_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """After each reading, its day's mean so far re-keyed by cell alone, date cut at the first space."""
    obs = read_table(spark, data_dir, "weather_obs")
    run = daily.running_daily_average(readings(obs), max_rows=obs.count())
    return run.select("seq", F.col("geohash").alias("key"), "date", "avg_c", "avg_f")


def key_hotels_by_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hotel records keyed by their supplied geohash, exactly as given."""
    h = hotel_records(read_table(spark, data_dir, "hotel_list"))
    return h.select("seq", F.col("geohash").alias("key"), "id", "name", "country", "city", "address",
                    "latitude", "longitude", "geohash")


def enrich_hotel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cell's current hotel with the date and both temperatures copied on as text."""
    j = enrich.hotel_weather_join(hotel_records(read_table(spark, data_dir, "hotel_list")),
                                  readings(read_table(spark, data_dir, "weather_obs")))
    return changelog.as_published(j).select(
        "geohash", "id", "name", "country", "city", "address", "latitude", "longitude",
        "date", "avg_temp_c", "avg_temp_f")


def encode_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily cell means as six-key weather JSON records."""
    return encode_daily_weather(spark, data_dir)


KEY_BY_CELL_DAY_SQL = f"""
WITH {READINGS_CTE}
SELECT seq, geohash || ' ' || wthr_date AS key, geohash, wthr_date, avg_tmpr_c FROM readings
"""

REKEY_BY_CELL_SQL = f"""
WITH {READINGS_CTE}
SELECT seq, geohash AS key, day AS date, avg(avg_tmpr_c) OVER w AS avg_c, avg(avg_tmpr_c) OVER w + 32 AS avg_f
FROM readings
WINDOW w AS (PARTITION BY geohash, wthr_date ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

KEY_HOTELS_BY_CELL_SQL = f"""
WITH {HOTELS_CTE}
SELECT seq, geohash AS key, id, name, country, city, address, latitude, longitude, geohash FROM hotels
"""
