"""Jobs over the raw topics (`weather_feed`, `hotel_feed`): decoding, monitoring and replay.

Payloads are decoded with fixed schemas; invalid messages are never dropped
silently but listed with the reason they were rejected.  The replay jobs
rebuild the enrichment changelog and its final snapshot from whole feeds in
one batch run, with the same rows the continuous job emits.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoweave.functions.codec import hotel_json
from geoweave.functions.columns import date_part, plus32_fahrenheit
from geoweave.operators import changelog, daily, feeds
from geoweave.operators.scan import ROWS_PER_BUCKET, running, split_heavy_keys
from geoweave.session import checkpointed, run_folder
from geoweave.sources.sinks import publish_table, write_parquet
from geoweave.sources.tables import (
    feed_hotels, feed_readings, hotel_messages, read_table, weather_messages,
)

WEATHER_INGEST_COLUMNS = ["seq", "broker_ts", "lng", "lat", "avg_tmpr_f", "avg_tmpr_c", "wthr_date", "geohash"]
HOTEL_INGEST_COLUMNS = [
    "seq", "broker_ts", "id", "name", "country", "city", "address", "latitude", "longitude",
    "geohash", "date", "avg_temp_c", "avg_temp_f",
]


def _feeds(spark: SparkSession, data_dir: str, max_seq: int | None = None):
    wf = read_table(spark, data_dir, "weather_feed")
    hf = read_table(spark, data_dir, "hotel_feed")
    if max_seq is not None:
        wf, hf = wf.where(F.col("seq") <= max_seq), hf.where(F.col("seq") <= max_seq)
    return wf, hf


# ---------------------------------------------------------------- decoding

def ingest(decoded: DataFrame, columns: list[str], out_dir: str) -> tuple[str, str]:
    """Write valid rows to `<out_dir>/valid` and rejected messages to `<out_dir>/quarantine`.

    The decoded frame is persisted so that both outputs come from one
    decoding pass; a lost executor's blocks are recomputed from the input.
    """
    keep = list(dict.fromkeys([*columns, "seq", "reason", "payload"]))
    staged = decoded.select(*keep).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        valid = write_parquet(staged.where(F.col("reason").isNull()).select(*columns), f"{out_dir}/valid")
        bad = write_parquet(feeds.quarantine(staged), f"{out_dir}/quarantine")
    finally:
        staged.unpersist()
    return valid, bad


def weather_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the weather topic into typed readings with their cell; rejected messages go to quarantine."""
    wf, _ = _feeds(spark, data_dir)
    valid, _ = ingest(weather_messages(wf), WEATHER_INGEST_COLUMNS, run_folder(spark, "weather_feed_ingest"))
    return spark.read.parquet(valid)


def hotel_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the hotel topic into typed hotel rows; rejected messages go to quarantine."""
    _, hf = _feeds(spark, data_dir)
    valid, _ = ingest(hotel_messages(hf), HOTEL_INGEST_COLUMNS, run_folder(spark, "hotel_feed_ingest"))
    return spark.read.parquet(valid)


def weather_feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every weather message the decoder rejects, with the first reason that applies."""
    wf, _ = _feeds(spark, data_dir)
    return feeds.quarantine(weather_messages(wf))


def hotel_feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hotel message the decoder rejects, with the first reason that applies."""
    _, hf = _feeds(spark, data_dir)
    return feeds.quarantine(hotel_messages(hf))


def decode_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected messages per feed and reason."""
    wf, hf = _feeds(spark, data_dir)
    return feeds.error_summary(weather_messages(wf), hotel_messages(hf))


# ---------------------------------------------------------------- monitoring

def repeated_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages re-sent with byte-identical payloads, per feed."""
    wf, hf = _feeds(spark, data_dir)
    return feeds.repeated_payloads(wf, "weather").unionByName(feeds.repeated_payloads(hf, "hotel"))


def feed_volume_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily message volume per topic with invalid and re-sent counts."""
    wf, hf = _feeds(spark, data_dir)
    return feeds.volume_by_day(weather_messages(wf), "weather").unionByName(
        feeds.volume_by_day(hotel_messages(hf), "hotel")
    )


def arrival_lag_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many days readings take to reach the broker, per reported day."""
    wf, _ = _feeds(spark, data_dir)
    return feeds.arrival_lag(feed_readings(wf))


def daily_average_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the whole weather topic and publish daily cell means partitioned by day.

    The table `daily_average_by_day` then shows this run instead of an earlier one.
    Rejected messages are written to a quarantine folder beside the table.
    """
    wf, _ = _feeds(spark, data_dir)
    out = run_folder(spark, "daily_average_publish")
    decoded = weather_messages(wf).persist(StorageLevel.MEMORY_AND_DISK)
    write_parquet(feeds.quarantine(decoded), f"{out}/quarantine")
    valid = decoded.where(F.col("reason").isNull())
    d = daily.daily_count_sum(valid)
    avg = F.col("sum_c") / F.col("cnt")
    table = d.select(
        "geohash", "wthr_date", date_part("wthr_date").alias("day"), "cnt",
        avg.alias("avg_c"), plus32_fahrenheit(avg).alias("avg_f"),
    )
    published = publish_table(spark, table.repartitionByRange("day", "geohash"), "daily_average_by_day", out, partition_by="day")
    decoded.unpersist()
    return published.select("geohash", "wthr_date", "day", "cnt", "avg_c", "avg_f")


# ---------------------------------------------------------------- replay of the enrichment

def _landed_records(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Both feeds decoded once: valid hotels and readings; the table `enrichment_quarantine` gets the rejected messages."""
    wf, hf = _feeds(spark, data_dir)
    run = run_folder(spark, "records")
    readings, bad_readings = ingest(weather_messages(wf), WEATHER_INGEST_COLUMNS, f"{run}/weather")
    hotels, bad_hotels = ingest(hotel_messages(hf), HOTEL_INGEST_COLUMNS, f"{run}/hotel")
    bad = [spark.read.parquet(path).withColumn("feed", F.lit(feed)) for path, feed in (
        (bad_readings, "weather"), (bad_hotels, "hotel"))]
    publish_table(spark, bad[0].unionByName(bad[1]), "enrichment_quarantine", run)
    return spark.read.parquet(hotels), spark.read.parquet(readings)


def _replay(spark: SparkSession, data_dir: str, max_seq: int | None = None) -> DataFrame:
    wf, hf = _feeds(spark, data_dir, max_seq)
    rows = changelog.enrichment_changelog(feed_hotels(hf), feed_readings(wf), max_rows=hf.count() + wf.count())
    return changelog.as_published(rows)


def replay_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changelog rows of a full replay, with `source` (hotel or weather) kept."""
    return _replay(spark, data_dir)


def hotel_weather_changelog_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay both feeds from the start and publish the full enrichment changelog as a table; rejected messages go to quarantine."""
    hotels, readings = _landed_records(spark, data_dir)
    rows = changelog.enrichment_changelog(hotels, readings, max_rows=hotels.count() + readings.count())
    rows = changelog.as_published(rows).select(*changelog.PUBLISHED_COLUMNS)
    return publish_table(spark, rows, "hotel_weather_changelog", run_folder(spark, "tables"))


SNAPSHOT_COLUMNS = ["geohash", *[c for c in changelog.PUBLISHED_COLUMNS if c != "geohash"]]


def _snapshot(spark: SparkSession, data_dir: str, max_seq: int | None = None) -> DataFrame:
    wf, hf = _feeds(spark, data_dir, max_seq)
    snap = changelog.enrichment_snapshot(feed_hotels(hf), feed_readings(wf))
    return changelog.as_published(snap).select(*SNAPSHOT_COLUMNS)


def hotel_weather_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current enriched hotel per cell after both whole feeds, published atomically; rejected messages go to quarantine."""
    snap = changelog.as_published(changelog.enrichment_snapshot(*_landed_records(spark, data_dir))).select(*SNAPSHOT_COLUMNS)
    return publish_table(spark, snap, "hotel_weather_snapshot", run_folder(spark, "tables"))


def _default_cut(spark: SparkSession, data_dir: str) -> int:
    """A seq near the middle of the weather topic, the default cut of the as-of and merge jobs."""
    wf, _ = _feeds(spark, data_dir)
    return int(wf.agg(F.percentile_approx("seq", 0.5, 10000).alias("m")).first()["m"])


def hotel_weather_snapshot_as_of(spark: SparkSession, data_dir: str, as_of: int | None = None) -> DataFrame:
    """The enriched snapshot as it stood after arrival `as_of` (default: mid-topic)."""
    cut = _default_cut(spark, data_dir) if as_of is None else as_of
    return _snapshot(spark, data_dir, cut)


def _export_value(df: DataFrame) -> F.Column:
    return hotel_json(
        F.col("id"), F.col("name"), F.col("country"), F.col("city"), F.col("address"),
        F.col("latitude"), F.col("longitude"), F.col("geohash"), F.col("date"),
        F.col("avg_temp_c"), F.col("avg_temp_f"),
    )


def hotel_weather_snapshot_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The snapshot as keyed JSON messages, one per cell, replacing the published set."""
    snap = _snapshot(spark, data_dir)
    msgs = snap.select(F.col("geohash").alias("msg_key"), _export_value(snap).alias("value"))
    return publish_table(spark, msgs, "hotel_weather_snapshot_messages", run_folder(spark, "tables"))


def enriched_changelog_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The replayed changelog as keyed JSON messages, appended in seq order within each cell."""
    rows = _replay(spark, data_dir)
    msgs = rows.select("seq", F.col("geohash").alias("msg_key"), _export_value(rows).alias("value"))
    out = run_folder(spark, "enriched_changelog_export")
    # Range partitions on (cell, seq) keep each cell's messages in seq order
    # across files while splitting a hot cell over several tasks.
    ordered = msgs.repartitionByRange("msg_key", "seq").sortWithinPartitions("msg_key", "seq")
    write_parquet(ordered, out, mode="append")
    return spark.read.parquet(out)


def changelog_distinct_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The replayed changelog without rows that repeat what the cell already showed."""
    wf, hf = _feeds(spark, data_dir)
    bound = wf.count() + hf.count()
    rows = _replay(spark, data_dir)
    if bound > ROWS_PER_BUCKET:
        rows = split_heavy_keys(checkpointed(rows), ["geohash"], "seq")
    texts = ["id", "name", "country", "city", "address", "latitude", "longitude", "date"]
    shown = F.struct(*texts, "avg_c", "avg_f")
    prev = running(rows, ["geohash"], ["seq"], {"prev": ("last", shown)}, exclusive=True)

    def differs(c: str) -> F.Column:
        return ~F.col(c).eqNullSafe(F.col(f"prev.{c}"))

    def temp_differs(c: str) -> F.Column:
        a, b = F.col(c), F.col(f"prev.{c}")
        return F.abs(a - b) > F.lit(1e-9) * F.greatest(F.abs(a), F.abs(b))

    changed = F.col("prev").isNull()
    for c in texts:
        changed = changed | differs(c)
    changed = changed | temp_differs("avg_c") | temp_differs("avg_f")
    return prev.where(changed).select(*changelog.PUBLISHED_COLUMNS)


def changelog_rows_per_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many changelog rows each cell emits, split by the kind of record that caused them."""
    rows = _replay(spark, data_dir)
    return rows.groupBy("geohash").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("source") == "hotel", 1)).alias("from_hotels"),
        F.count(F.when(F.col("source") == "weather", 1)).alias("from_weather"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    )
