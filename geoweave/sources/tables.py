"""Batch readers for the hotel and weather tables and their cleaned views.

`weather_obs` and `hotel_list` are typed archives that may hold exact copies
of a row (same `seq`, from a reloaded file); the views here count each `seq`
once.  `weather_feed` and `hotel_feed` hold the raw topic messages and are
decoded with the fixed-schema codecs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoweave.functions.codec import decode_hotels, decode_weather
from geoweave.functions.columns import has_day
from geoweave.functions.geohash import with_geohash

READING_COLUMNS = ["seq", "lng", "lat", "avg_tmpr_f", "avg_tmpr_c", "wthr_date"]
HOTEL_LIST_COLUMNS = ["seq", "id", "name", "country", "city", "address", "latitude", "longitude", "geohash"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of the data folder, stored as `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def balanced(df: DataFrame, key: str = "seq") -> DataFrame:
    """Spread an input that arrives in fewer partitions than the cluster has cores.

    A table stored as a few large row groups is scanned by a few tasks; the
    per-message work that follows (JSON decoding) would then use a few
    cores.  Such inputs are hash-partitioned by `key` first.  Inputs
    already split wider than the cluster are returned unchanged, so at scale
    this adds no shuffle.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target, key)


def distinct_readings(weather_obs: DataFrame) -> DataFrame:
    """Weather archive rows with each `seq` once (exact copies dropped).

    Rows that share a `seq` are exact copies of each other, so a `distinct`
    over the row is the same as keeping one row per `seq`, and it runs as a
    hash aggregate (combined on the map side) instead of a sort-based one.
    """
    return weather_obs.select(*READING_COLUMNS).distinct()


def readings(weather_obs: DataFrame, precision: int = 4) -> DataFrame:
    """Readings that take part in the daily means, each `seq` once, with their cell.

    Rows without a day (empty date text, or empty before its first space) are
    left out, and so are rows whose coordinates have no cell.  The cheap date
    filter runs before the de-duplication shuffle, so only useful rows move;
    the cell is computed after it, on de-duplicated and evenly spread rows.
    """
    kept = weather_obs.select(*READING_COLUMNS).where(has_day("wthr_date")).distinct()
    return with_geohash(kept, precision=precision).where(F.col("geohash").isNotNull())


def hotel_records(hotel_list: DataFrame) -> DataFrame:
    """Hotel archive rows with each `seq` once (rows sharing a `seq` are exact copies)."""
    return hotel_list.select(*HOTEL_LIST_COLUMNS).distinct()


def hotels_with_id(hotel_list: DataFrame) -> DataFrame:
    """Hotel records that carry a usable id (non-null and non-empty)."""
    rec = hotel_list.select(*HOTEL_LIST_COLUMNS).where(F.col("id").isNotNull() & (F.col("id") != ""))
    return rec.distinct()


def weather_messages(weather_feed: DataFrame, precision: int = 4) -> DataFrame:
    """Every weather message decoded, with `reason` null for valid ones."""
    return decode_weather(balanced(weather_feed), precision=precision)


def hotel_messages(hotel_feed: DataFrame) -> DataFrame:
    """Every hotel message decoded, with `reason` null for valid ones."""
    return decode_hotels(balanced(hotel_feed))


def feed_readings(weather_feed: DataFrame, precision: int = 4) -> DataFrame:
    """Valid weather messages as readings: seq, broker_ts, the four numbers, wthr_date, geohash."""
    dec = weather_messages(weather_feed, precision)
    return dec.where(F.col("reason").isNull()).select(
        "seq", "broker_ts", "lng", "lat", "avg_tmpr_f", "avg_tmpr_c", "wthr_date", "geohash"
    )


def feed_hotels(hotel_feed: DataFrame) -> DataFrame:
    """Valid hotel messages as typed hotel rows."""
    dec = hotel_messages(hotel_feed)
    return dec.where(F.col("reason").isNull()).select(
        "seq", "broker_ts", "id", "name", "country", "city", "address", "latitude", "longitude",
        "geohash", "date", "avg_temp_c", "avg_temp_f",
    )
