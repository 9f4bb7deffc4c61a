"""Operators over raw topic messages: quarantine, repeats, volumes and arrival lag.

Input frames are the raw feeds (seq, topic_partition, broker_ts, msg_key,
payload) or their decoded form with a `reason` column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoweave.functions.columns import date_part, parse_day


def utc_day(ts) -> F.Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def quarantine(decoded: DataFrame) -> DataFrame:
    """seq, reason, payload of every message its decoder rejects."""
    return decoded.where(F.col("reason").isNotNull()).select("seq", "reason", "payload")


def error_summary(weather_decoded: DataFrame, hotel_decoded: DataFrame) -> DataFrame:
    """Rejected messages per feed and reason, with the first seq of each."""
    rejected = quarantine(weather_decoded).select(F.lit("weather").alias("feed"), "reason", "seq").unionByName(
        quarantine(hotel_decoded).select(F.lit("hotel").alias("feed"), "reason", "seq")
    )
    return rejected.groupBy("feed", "reason").agg(
        F.count(F.lit(1)).alias("messages"), F.min("seq").alias("first_seq")
    )


def payload_digest(payload: str = "payload") -> F.Column:
    """SHA-256 of the payload bytes, the grouping key for byte-identical payloads.

    Grouping by a 32-byte digest instead of the text keeps the shuffle small
    however long the payloads are; a SHA-256 collision is not a practical
    concern.
    """
    return F.sha2(F.col(payload), 256)


def repeated_payloads(feed: DataFrame, feed_name: str) -> DataFrame:
    """Groups of messages with byte-identical non-null payloads (two or more)."""
    keyed = feed.where(F.col("payload").isNotNull()).select("seq", payload_digest().alias("digest"))
    g = keyed.groupBy("digest").agg(
        F.min("seq").alias("first_seq"), F.count(F.lit(1)).alias("copies"), F.max("seq").alias("last_seq")
    )
    return g.where(F.col("copies") >= 2).select(
        F.lit(feed_name).alias("feed"), "first_seq", "copies", (F.col("last_seq") - F.col("first_seq")).alias("span")
    )


def volume_by_day(decoded: DataFrame, feed_name: str) -> DataFrame:
    """Messages, invalid ones, re-sent copies and the seq range per UTC day of broker time.

    A copy is a message whose non-null payload equals that of an earlier one.
    Each payload's first message is found with one aggregate; the copies of a
    day are its non-null messages minus the first messages falling on it, so
    no message is joined back to its payload group.
    """
    m = decoded.select("seq", "payload", "reason", utc_day(F.col("broker_ts")).alias("day"))
    per_day = m.groupBy("day").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("invalid"),
        F.count("payload").alias("with_payload"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    )
    firsts = (
        m.where(F.col("payload").isNotNull())
        .groupBy(payload_digest().alias("digest")).agg(F.min_by("day", "seq").alias("day"))
        .groupBy("day").agg(F.count(F.lit(1)).alias("firsts"))
    )
    return per_day.join(firsts, "day", "left").select(
        F.lit(feed_name).alias("feed"), "day", "messages", "invalid",
        (F.col("with_payload") - F.coalesce(F.col("firsts"), F.lit(0))).alias("copies"),
        "first_seq", "last_seq",
    )


def arrival_lag(valid_readings: DataFrame) -> DataFrame:
    """Per reported day: readings, late ones (2+ days), the largest and mean lag to broker arrival."""
    r = valid_readings.select(parse_day(date_part("wthr_date")).alias("day"), utc_day(F.col("broker_ts")).alias("arrived"))
    r = r.where(F.col("day").isNotNull()).withColumn("lag", F.datediff("arrived", "day"))
    return r.groupBy("day").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(F.col("lag") >= 2, 1)).alias("late"),
        F.max("lag").cast("int").alias("max_lag"),
        F.avg("lag").alias("avg_lag"),
    )
