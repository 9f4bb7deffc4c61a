"""Incremental jobs: fold newly arrived records into stored tables instead of recomputing.

Each job has a `merge_*` function that a scheduler calls on every run with
the whole (growing) input; it consumes only records after the last merged
arrival.  The registered jobs build a store from the records up to a cut and
then merge the rest, which must give the same table as one full run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoweave.functions.columns import date_part, empty_if_null, number_text, plus32_fahrenheit
from geoweave.operators import daily
from geoweave.operators import hotels as hotel_ops
from geoweave.operators.hotels import VERSION_FIELDS
from geoweave.operators.incremental import add_counts, merged_up_to, newest, stored, upsert
from geoweave.plans.sql import READINGS_CTE
from geoweave.session import checkpointed, run_folder
from geoweave.sources.tables import feed_hotels, feed_readings, hotels_with_id, read_table, readings

HOTEL_FIELDS = ["id", "name", "country", "city", "address", "latitude", "longitude"]


def _after(df: DataFrame, up_to: int | None) -> DataFrame:
    return df if up_to is None else df.where(F.col("seq") > F.lit(up_to))


def _max_seq(df: DataFrame) -> int | None:
    return df.agg(F.max("seq").alias("m")).first()["m"]


def median_seq(df: DataFrame) -> int:
    """An approximate median arrival number, the default cut between a first run and a merge."""
    return int(df.agg(F.percentile_approx("seq", 0.5, 10000).alias("m")).first()["m"])


# ---------------------------------------------------------------- daily counts

def merge_daily_counts(spark: SparkSession, store: str, weather_obs: DataFrame) -> None:
    """Fold readings of `weather_obs` that arrived after the last merge into the daily count store."""
    new = _after(weather_obs, merged_up_to(spark, store))
    up_to = _max_seq(new.select("seq"))
    if up_to is None:
        return
    changes = daily.daily_count_sum(readings(new))
    upsert(spark, store, changes, ["geohash", "wthr_date"], add_counts(["geohash", "wthr_date"]), up_to,
           bucket_by=["geohash"])


def daily_average_merge(spark: SparkSession, data_dir: str, cut: int | None = None) -> DataFrame:
    """Daily counts and sums kept incrementally: a first run up to `cut`, then a merge of the rest."""
    obs = read_table(spark, data_dir, "weather_obs")
    cut = median_seq(obs) if cut is None else cut
    store = run_folder(spark, "daily_average_merge")
    merge_daily_counts(spark, store, obs.where(F.col("seq") <= cut))
    merge_daily_counts(spark, store, obs)
    s = stored(spark, store)
    return s.select("geohash", "wthr_date", "cnt", "sum_c", (F.col("sum_c") / F.col("cnt")).alias("avg_c"),
                    "last_seq")


# ---------------------------------------------------------------- hotel master

def merge_hotel_master(spark: SparkSession, store: str, hotel_feed: DataFrame) -> None:
    """Fold valid hotel messages after the last merge into the master keyed by id (newer seq wins)."""
    new = _after(hotel_feed, merged_up_to(spark, store))
    up_to = _max_seq(new.select("seq"))
    if up_to is None:
        return
    h = feed_hotels(new).where(F.col("id") != "")
    cols = ["seq", "name", "country", "city", "address", "latitude", "longitude", "geohash"]
    changes = h.groupBy("id").agg(F.max_by(F.struct(*cols), F.col("seq")).alias("_h"),
                                  F.count(F.lit(1)).alias("versions")).select("id", "_h.*", "versions")
    upsert(spark, store, changes, ["id"], newest(["id"], "seq", count_col="versions"), up_to)


def hotel_master_upsert(spark: SparkSession, data_dir: str, cut: int | None = None) -> DataFrame:
    """The hotel master, one current record per id: built up to `cut`, then merged with later messages."""
    hf = read_table(spark, data_dir, "hotel_feed")
    cut = median_seq(hf) if cut is None else cut
    store = run_folder(spark, "hotel_master")
    merge_hotel_master(spark, store, hf.where(F.col("seq") <= cut))
    merge_hotel_master(spark, store, hf)
    return stored(spark, store).select(
        "id", "seq", "name", "country", "city", "address", "latitude", "longitude", "geohash", "versions")


# ---------------------------------------------------------------- enriched snapshot

def merge_snapshot(spark: SparkSession, root: str, hotel_feed: DataFrame, weather_feed: DataFrame) -> None:
    """Fold records of both feeds after the last merge into the per-cell state and the published snapshot.

    State between runs: daily counts and sums per (cell, date) and the last
    hotel per supplied geohash.  Only cells touched by new records are
    recomputed and upserted into the snapshot.  Each of the three stores keeps
    its own progress and the snapshot comes last, so a run that stopped
    between them is completed by the next one.
    """
    seqs = hotel_feed.select("seq").unionByName(weather_feed.select("seq"))
    published = merged_up_to(spark, f"{root}/snapshot")
    up_to = _max_seq(_after(seqs, published))
    if up_to is None:
        return
    # The snapshot is never ahead of the other two stores, so what is new to it holds what is new to them.
    weather = checkpointed(feed_readings(_after(weather_feed, published)).select(
        "seq", "geohash", "wthr_date", "avg_tmpr_c"))
    hotel_records = checkpointed(feed_hotels(_after(hotel_feed, published)).select("seq", "geohash", *HOTEL_FIELDS))
    new_readings = _after(weather, merged_up_to(spark, f"{root}/daily"))
    upsert(spark, f"{root}/daily", daily.daily_count_sum(new_readings), ["geohash", "wthr_date"],
           add_counts(["geohash", "wthr_date"]), up_to, bucket_by=["geohash"])
    hotel_changes = _after(hotel_records, merged_up_to(spark, f"{root}/hotels")).groupBy("geohash").agg(
        F.max_by(F.struct("seq", *HOTEL_FIELDS), F.col("seq")).alias("_h")).select("geohash", "_h.*")
    upsert(spark, f"{root}/hotels", hotel_changes, ["geohash"], newest(["geohash"]), up_to)

    touched = weather.select("geohash").unionByName(hotel_records.select("geohash")).distinct()
    days = stored(spark, f"{root}/daily").join(touched, "geohash", "left_semi")
    current = daily.current_day_per_cell(days).withColumnRenamed("seq", "weather_seq")
    hotels = stored(spark, f"{root}/hotels").join(touched, "geohash", "left_semi").withColumnRenamed(
        "seq", "hotel_seq")
    avg = F.col("sum_c") / F.col("cnt")
    rows = hotels.join(current, "geohash").select(
        "geohash", F.greatest("hotel_seq", "weather_seq").alias("seq"),
        *[empty_if_null(c).alias(c) if c not in ("latitude", "longitude") else F.col(c) for c in HOTEL_FIELDS],
        date_part("wthr_date").alias("date"), number_text(avg).alias("avg_temp_c"),
        number_text(plus32_fahrenheit(avg)).alias("avg_temp_f"),
    )
    upsert(spark, f"{root}/snapshot", rows, ["geohash"], newest(["geohash"]), up_to)


def hotel_weather_snapshot_merge(spark: SparkSession, data_dir: str, cut: int | None = None) -> DataFrame:
    """The enriched cell snapshot built up to `cut` (default: mid weather topic), then brought up to date."""
    wf = read_table(spark, data_dir, "weather_feed")
    hf = read_table(spark, data_dir, "hotel_feed")
    cut = median_seq(wf) if cut is None else cut
    root = run_folder(spark, "hotel_weather_snapshot_merge")
    merge_snapshot(spark, root, hf.where(F.col("seq") <= cut), wf.where(F.col("seq") <= cut))
    merge_snapshot(spark, root, hf, wf)
    return stored(spark, f"{root}/snapshot").select(
        "geohash", "seq", "id", "name", "country", "city", "address", "latitude", "longitude",
        "date", "avg_temp_c", "avg_temp_f")


# ---------------------------------------------------------------- hotel history

def _reversion(rows: DataFrame) -> DataFrame:
    """Resolver for the history store: closed versions stay; open versions and new records are re-versioned."""
    closed = rows.where(F.col("is_current") == F.lit(False))
    open_rows = rows.where(F.col("is_current").isNull() | F.col("is_current")).select(
        "id", F.col("from_seq").alias("seq"), *VERSION_FIELDS)
    return closed.unionByName(hotel_ops.hotel_history(open_rows).select(*closed.columns))


def merge_hotel_history(spark: SparkSession, store: str, hotel_list: DataFrame) -> None:
    """Fold hotel records after the last merge into the stored version history, closing replaced versions."""
    new = _after(hotel_list, merged_up_to(spark, store))
    up_to = _max_seq(new.select("seq"))
    if up_to is None:
        return
    records = hotels_with_id(new)
    as_rows = records.select(
        "id", F.col("seq").alias("from_seq"), F.lit(None).cast("bigint").alias("to_seq"),
        F.lit(None).cast("boolean").alias("is_current"), *VERSION_FIELDS)
    upsert(spark, store, as_rows, ["id"], _reversion, up_to)


def hotel_history(spark: SparkSession, data_dir: str, cut: int | None = None) -> DataFrame:
    """The version history of every hotel id, built up to `cut` and then merged with later records."""
    hl = read_table(spark, data_dir, "hotel_list")
    cut = median_seq(hl) if cut is None else cut
    store = run_folder(spark, "hotel_history")
    merge_hotel_history(spark, store, hl.where(F.col("seq") <= cut))
    merge_hotel_history(spark, store, hl)
    return stored(spark, store).select("id", "from_seq", "to_seq", "is_current", *VERSION_FIELDS)


DAILY_AVERAGE_MERGE_SQL = f"""
WITH {READINGS_CTE}
SELECT geohash, wthr_date, count(*) AS cnt, sum(avg_tmpr_c) AS sum_c, sum(avg_tmpr_c) / count(*) AS avg_c,
       max(seq) AS last_seq
FROM readings GROUP BY geohash, wthr_date
"""
