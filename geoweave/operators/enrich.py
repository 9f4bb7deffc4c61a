"""Enrichment joins: hotels per cell with the cell's weather.

Both sides are reduced to at most one row per cell (or per hotel id) before
they meet, so the join is one-to-one and its input is bounded by the number
of cells, not by the number of readings.  The two aggregates are already
hash-partitioned by cell, so the join adds no shuffle of its own; adaptive
execution turns it into a broadcast join only when the runtime size of a
side is under the broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoweave.functions.columns import date_part, empty_if_null, plus32_fahrenheit
from geoweave.operators.daily import current_day_per_cell, daily_count_sum
from geoweave.operators.latest import latest_by_key

HOTEL_FIELDS = ["id", "name", "country", "city", "address", "latitude", "longitude"]
TEXT_FIELDS = ["id", "name", "country", "city", "address"]


def latest_hotel_per_cell(hotels: DataFrame) -> DataFrame:
    """One hotel per supplied geohash text (exact): the record with the largest seq."""
    return latest_by_key(hotels, ["geohash"], "seq", ["seq", *HOTEL_FIELDS])


def latest_hotel_per_id(hotels: DataFrame) -> DataFrame:
    """One record per hotel id: the largest seq, with the number of its records."""
    return latest_by_key(
        hotels, ["id"], "seq", ["seq", "name", "country", "city", "address", "latitude", "longitude", "geohash"],
        count_as="versions",
    )


def hotel_weather_join(hotels: DataFrame, readings: DataFrame) -> DataFrame:
    """Each cell's current hotel with the cell's current daily mean (one row per matching cell)."""
    h = latest_hotel_per_cell(hotels).withColumnRenamed("seq", "hotel_seq")
    w = current_day_per_cell(daily_count_sum(readings)).withColumnRenamed("seq", "weather_seq")
    j = h.join(w, "geohash", "inner")
    avg = F.col("sum_c") / F.col("cnt")
    return j.select(
        "geohash", "hotel_seq", "weather_seq",
        *[empty_if_null(c).alias(c) for c in TEXT_FIELDS], "latitude", "longitude",
        date_part("wthr_date").alias("date"), avg.alias("avg_c"), plus32_fahrenheit(avg).alias("avg_f"),
    )


def hotel_weather_join_all_hotels(hotels_with_id: DataFrame, readings: DataFrame) -> DataFrame:
    """Every hotel id, by its latest record, with its supplied cell's current daily mean."""
    h = latest_by_key(hotels_with_id, ["id"], "seq", ["seq", "geohash", "name", "country", "city", "address",
                                                      "latitude", "longitude"])
    w = current_day_per_cell(daily_count_sum(readings)).drop("seq")
    j = h.join(w, "geohash", "inner")
    avg = F.col("sum_c") / F.col("cnt")
    return j.select(
        "id", "seq", "geohash", "name", "country", "city", "address", "latitude", "longitude",
        date_part("wthr_date").alias("date"), avg.alias("avg_c"), plus32_fahrenheit(avg).alias("avg_f"),
    )


def hotel_weather_join_all_days(hotels: DataFrame, readings: DataFrame) -> DataFrame:
    """Each cell's current hotel with every day's mean temperature in that cell."""
    h = latest_hotel_per_cell(hotels)
    d = daily_count_sum(readings)
    j = h.join(d, "geohash", "inner")
    avg = F.col("sum_c") / F.col("cnt")
    return j.select(
        "geohash", "wthr_date", date_part("wthr_date").alias("date"), avg.alias("avg_c"),
        plus32_fahrenheit(avg).alias("avg_f"), "cnt", "id", "name", "latitude", "longitude",
    )


def hotel_weather_join_computed_cell(hotels_with_id: DataFrame, readings: DataFrame, precision: int = 4) -> DataFrame:
    """Every hotel id joined by the cell of its own coordinates, ignoring the supplied geohash."""
    from geoweave.functions.geohash import with_geohash

    h = latest_by_key(hotels_with_id, ["id"], "seq", ["seq", "latitude", "longitude"])
    h = with_geohash(h, "latitude", "longitude", "cell", precision).select("id", "seq", "cell")
    w = current_day_per_cell(daily_count_sum(readings)).drop("seq").withColumnRenamed("geohash", "cell")
    j = h.join(w, "cell", "inner")
    avg = F.col("sum_c") / F.col("cnt")
    return j.select(
        "id", "seq", "cell", date_part("wthr_date").alias("date"), avg.alias("avg_c"),
        plus32_fahrenheit(avg).alias("avg_f"),
    )
