"""Operational views of the enrichment: how much state it keeps, what expiring it would cost, how fresh its output is."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoweave.functions.columns import calendar_day, date_part, parse_day
from geoweave.operators import changelog
from geoweave.operators.feeds import utc_day
from geoweave.operators.scan import ROWS_PER_BUCKET, running, split_heavy_keys
from geoweave.session import checkpointed
from geoweave.sources.tables import feed_hotels, feed_readings, read_table


def cell_state_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cell key, the state the never-expiring enrichment keeps after both whole feeds.

    day_entries: (date text, count, sum) entries held for the cell; readings
    and hotel_records: valid records folded in; has_both: whether the cell
    publishes; first_seq, last_seq: the arrival range of its records.  The
    cells with the most day entries are where state grows without bound.
    """
    wf = read_table(spark, data_dir, "weather_feed")
    hf = read_table(spark, data_dir, "hotel_feed")
    r = feed_readings(wf)
    per_day = r.groupBy("geohash", "wthr_date").agg(
        F.count(F.lit(1)).alias("n"), F.min("seq").alias("lo"), F.max("seq").alias("hi"))
    weather = per_day.groupBy("geohash").agg(
        F.count(F.lit(1)).alias("day_entries"), F.sum("n").alias("readings"),
        F.min("lo").alias("w_first"), F.max("hi").alias("w_last"))
    hotels = feed_hotels(hf).groupBy("geohash").agg(
        F.count(F.lit(1)).alias("hotel_records"), F.min("seq").alias("h_first"), F.max("seq").alias("h_last"))
    j = weather.join(hotels, "geohash", "full_outer")
    return j.select(
        "geohash",
        F.coalesce("day_entries", F.lit(0)).alias("day_entries"),
        F.coalesce("readings", F.lit(0)).alias("readings"),
        F.coalesce("hotel_records", F.lit(0)).alias("hotel_records"),
        (F.col("readings").isNotNull() & F.col("hotel_records").isNotNull()).alias("has_both"),
        F.least("w_first", "h_first").alias("first_seq"),
        F.greatest("w_last", "h_last").alias("last_seq"),
    )


def snapshot_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per published cell, how stale its enrichment is.

    date: the cell's current day; days_behind: days from it to the newest
    day any valid reading reports (null when either is not a yyyy-MM-dd
    date); updated_day: the UTC broker day of the cell's latest reading;
    idle_days: days from it to the last broker day of the weather topic.
    """
    wf = read_table(spark, data_dir, "weather_feed")
    hf = read_table(spark, data_dir, "hotel_feed")
    r = feed_readings(wf)
    snap = changelog.enrichment_snapshot(feed_hotels(hf), r).select("geohash", "seq", "date")
    arrival = r.groupBy("geohash").agg(F.max_by(utc_day(F.col("broker_ts")), F.col("seq")).alias("updated_day"))
    newest = r.agg(F.max(parse_day(date_part("wthr_date"))).alias("d"), F.max(utc_day(F.col("broker_ts"))).alias("b"))
    j = snap.join(arrival, "geohash")
    return j.select(
        "geohash", "seq", "date",
        F.datediff(newest.select("d").scalar(), parse_day("date")).alias("days_behind"),
        "updated_day",
        F.datediff(newest.select("b").scalar(), F.col("updated_day")).alias("idle_days"),
    )


def state_growth_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC broker day, the (cell, date text) entries the enrichment state gains, and their running total."""
    r = feed_readings(read_table(spark, data_dir, "weather_feed"))
    entries = r.select("geohash", "wthr_date", "seq", utc_day(F.col("broker_ts")).alias("day")).groupBy(
        "geohash", "wthr_date").agg(F.min_by("day", "seq").alias("created"), F.collect_set("day").alias("days"))
    per_day = entries.select("created", F.explode("days").alias("day")).groupBy("day").agg(
        F.count(F.when(F.col("created") == F.col("day"), 1)).alias("new_entries"))
    # One row per calendar day is left by now, few enough for a single running sum.
    return per_day.withColumn("total_entries", F.sum("new_entries").over(Window.orderBy("day")))


def state_expiry_impact(spark: SparkSession, data_dir: str, max_delay: int = 30,
                        rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """What dropping readings more than 0, 1, ... `max_delay` days behind the newest day so far would cost.

    dropped: readings lost; damaged and lost: (cell, date text) groups that
    lose some or all of theirs; held: groups still kept at the end.
    """
    r = feed_readings(read_table(spark, data_dir, "weather_feed")).select(
        "seq", "geohash", "wthr_date", calendar_day("wthr_date").alias("day"), F.lit(0).alias("topic"))
    r = checkpointed(r.where(F.col("day").isNotNull()))
    # The newest day so far runs over the whole topic: one key, scanned in ranges of seq.
    fronts = running(split_heavy_keys(r, ["topic"], "seq", rows_per_bucket), ["topic"], ["seq"],
                     {"front": ("max", F.col("day"))})
    late = checkpointed(fronts.groupBy("geohash", "wthr_date", "day", F.datediff("front", "day").alias("lag")).agg(
        F.count(F.lit(1)).alias("n")))
    groups = late.groupBy("geohash", "wthr_date").agg(
        F.min("lag").alias("least"), F.max("lag").alias("most"),
        F.datediff(late.agg(F.max("day")).scalar(), F.max("day")).alias("age"))

    def passed(rows: DataFrame, days: str, n: F.Column, name: str) -> DataFrame:
        """Per delay, the sum of `n` over rows that lie more than that many days back."""
        sums = rows.groupBy(F.least(F.col(days), F.lit(max_delay + 1)).alias("d")).agg(F.sum(n).alias("n"))
        return sums.where(F.col("d") > 0).select(
            F.explode(F.sequence(F.lit(0), F.col("d") - 1)).alias("delay_days"), "n").groupBy("delay_days").agg(
            F.sum("n").alias(name))

    one = F.lit(1)
    table = spark.range(max_delay + 1).select(F.col("id").cast("int").alias("delay_days"))
    for part in (passed(late, "lag", F.col("n"), "dropped"), passed(groups, "most", one, "hit"),
                 passed(groups, "least", one, "lost"), passed(groups, "age", one, "expired")):
        table = table.join(part, "delay_days", "left")
    filled = table.na.fill(0)
    return filled.select("delay_days", "dropped", (F.col("hit") - F.col("lost")).alias("damaged"), "lost",
                         (groups.agg(F.count(one)).scalar() - F.col("expired")).alias("held"))
