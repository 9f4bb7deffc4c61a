"""Continuous jobs on Structured Streaming.

Spark refuses the literal plan of the enrichment (an aggregate feeding an
aggregate feeding a join of two streaming tables), but every piece of state
is keyed by the cell, so the job is one keyed stateful operator: both decoded
feeds are tagged, unioned and grouped by cell into `applyInPandasWithState`.
State never expires and no watermark is used: a late reading still counts.

Exactly-once output: the changelog goes to Spark's file sink, whose commit
log makes a restarted query skip what it already wrote; the `foreachBatch`
sinks write each micro-batch to a folder named by its batch id, or merge it into
a store that knows which micro-batches it holds, so a replay adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from geoweave.functions.codec import decode_hotels, decode_weather, hotel_json
from geoweave.functions.columns import date_part, empty_if_null, number_text, plus32_fahrenheit
from geoweave.operators.daily import daily_count_sum
from geoweave.operators.enrich import TEXT_FIELDS, latest_hotel_per_cell
from geoweave.operators.incremental import merged_up_to, newest, stored, upsert
from geoweave.streaming.state import (
    CELL_STATE_SCHEMA, CELL_WEATHER_SCHEMA, ENRICHED_SCHEMA, HISTORY_COLS, HOTEL_COLS, HOTEL_SIDE, WEATHER_SIDE,
    WEATHER_STATE_SCHEMA, EnrichCellProcessor, current_weather, enrich_cell,
)

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"

OUTPUT_COLUMNS = [
    "seq", "geohash", "id", "name", "country", "city", "address", "latitude", "longitude",
    "date", "avg_temp_c", "avg_temp_f",
]


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep large keyed state in RocksDB (spills to local disk, checkpoints to shared storage)."""
    spark.conf.set(STATE_STORE_CONF, ROCKSDB_PROVIDER)


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def quarantine_rows(hotel_raw: DataFrame, weather_raw: DataFrame) -> DataFrame:
    """seq, feed, reason, payload of every invalid message of either feed."""
    h = decode_hotels(hotel_raw).where(F.col("reason").isNotNull()).select(
        "seq", F.lit("hotel").alias("feed"), "reason", "payload")
    w = decode_weather(weather_raw).where(F.col("reason").isNotNull()).select(
        "seq", F.lit("weather").alias("feed"), "reason", "payload")
    return h.unionByName(w)


def enrichment_events(hotel_raw: DataFrame, weather_raw: DataFrame) -> DataFrame:
    """Valid records of both feeds as one event stream keyed by cell (hotels by their supplied geohash)."""
    h = decode_hotels(hotel_raw).where(F.col("reason").isNull()).select(
        F.col("geohash"), "seq", F.lit(HOTEL_SIDE).alias("side"),
        "id", "name", "country", "city", "address", "latitude", "longitude",
        F.lit(None).cast("string").alias("wthr_date"), F.lit(None).cast("double").alias("avg_tmpr_c"),
    )
    w = decode_weather(weather_raw).where(F.col("reason").isNull()).select(
        F.col("geohash"), "seq", F.lit(WEATHER_SIDE).alias("side"),
        *[F.lit(None).cast(t).alias(c) for c, t in [
            ("id", "string"), ("name", "string"), ("country", "string"), ("city", "string"),
            ("address", "string"), ("latitude", "double"), ("longitude", "double")]],
        "wthr_date", "avg_tmpr_c",
    )
    return h.unionByName(w)


def cell_history(hotels: DataFrame, readings: DataFrame) -> DataFrame:
    """What archived hotels and readings leave behind in each cell, for the enrichment to start from.

    One row for the cell's last hotel, and one with count and sum for each of
    its days, of which the last reading's is `current`.
    """
    hotel = latest_hotel_per_cell(hotels).select(
        "geohash", F.lit(HOTEL_SIDE).alias("side"),
        *[empty_if_null(c).alias(c) if c in TEXT_FIELDS else F.col(c) for c in HOTEL_COLS])
    newest_seq = F.max("last_seq").over(Window.partitionBy("geohash"))
    days = daily_count_sum(readings).select(
        "geohash", F.lit(WEATHER_SIDE).alias("side"), "wthr_date", "cnt", "sum_c",
        (F.col("last_seq") == newest_seq).alias("current"))
    return hotel.unionByName(days, allowMissingColumns=True).select(*HISTORY_COLS)


def enriched_changelog(events: DataFrame, state: str = "group", history: DataFrame | None = None) -> DataFrame:
    """The enrichment changelog of an event stream, as published rows.

    `state="group"` keeps each cell's state as one value (`applyInPandasWithState`,
    any state store); `state="map"` keeps one map entry per day
    (`transformWithStateInPandas`, RocksDB state store), so a micro-batch
    writes only the days it touches.  Only the latter can start from a
    `history` (see `cell_history`); Spark reads it in the first micro-batch
    alone, so a restarted query doesn't load it again.
    """
    if history is not None and state != "map":
        raise ValueError('a history needs state="map"')
    if state == "map":
        rows = events.groupBy("geohash").transformWithStateInPandas(
            statefulProcessor=EnrichCellProcessor(), outputStructType=ENRICHED_SCHEMA,
            outputMode="Append", timeMode="None",
            initialState=None if history is None else history.groupBy("geohash"),
        )
    else:
        rows = events.groupBy("geohash").applyInPandasWithState(
            enrich_cell, ENRICHED_SCHEMA, CELL_STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
        )
    return rows.select(
        "seq", "geohash", "source", "id", "name", "country", "city", "address", "latitude", "longitude",
        date_part("wthr_date").alias("date"),
        number_text("avg_c").alias("avg_temp_c"),
        number_text(plus32_fahrenheit("avg_c")).alias("avg_temp_f"),
    )


def as_messages(rows: DataFrame) -> DataFrame:
    """Changelog rows as keyed messages: the cell as key, the enriched hotel JSON as value."""
    value = hotel_json(
        F.col("id"), F.col("name"), F.col("country"), F.col("city"), F.col("address"),
        F.col("latitude"), F.col("longitude"), F.col("geohash"), F.col("date"),
        F.col("avg_temp_c"), F.col("avg_temp_f"),
    )
    return rows.select(F.col("geohash").alias("key"), value.alias("value"))


def start_enrichment(
    spark: SparkSession,
    hotel_raw: DataFrame,
    weather_raw: DataFrame,
    output: str,
    checkpoint: str,
    quarantine: str,
    *,
    sink_format: str = "parquet",
    kafka_servers: str | None = None,
    available_now: bool = False,
    interval: str = "1 second",
    state: str = "group",
    history: DataFrame | None = None,
) -> list[StreamingQuery]:
    """Start the enrichment changelog and its quarantine as two streaming queries.

    `output` is a folder (parquet) or a topic (kafka, keyed by cell).  Each
    query keeps its own checkpoint below `checkpoint`.  `state="map"` keeps
    per-day sums as map entries (see `enriched_changelog`) and switches the
    session to the RocksDB state store, which that requires.  With a `history`,
    cells start from what archives know about them.
    """
    if state == "map":
        use_rocksdb_state(spark)
    rows = enriched_changelog(enrichment_events(hotel_raw, weather_raw), state=state, history=history)
    if sink_format == "kafka":
        w = (as_messages(rows).writeStream.format("kafka")
             .option("kafka.bootstrap.servers", kafka_servers).option("topic", output))
    else:
        w = rows.select(*OUTPUT_COLUMNS, "source").writeStream.format("parquet").option("path", output)
    w = w.outputMode("append").option("checkpointLocation", f"{checkpoint}/changelog")
    main = _trigger(w, available_now, interval).start()
    q = (quarantine_rows(hotel_raw, weather_raw).writeStream.format("parquet")
         .option("path", quarantine).option("checkpointLocation", f"{checkpoint}/quarantine")
         .outputMode("append"))
    side = _trigger(q, available_now, interval).start()
    return [main, side]


# ---------------------------------------------------------------- fail-stop gate

INVALID_RECORD = "stopped at an invalid record"


def start_strict_gate(
    spark: SparkSession, hotel_raw: DataFrame, weather_raw: DataFrame, clean_root: str, checkpoint: str,
    *, available_now: bool = False, interval: str = "1 second",
) -> StreamingQuery:
    """Pass both feeds through unchanged up to the first invalid record, then fail.

    Each micro-batch finds its smallest invalid seq F (one small aggregate),
    writes the messages with seq below F to `<clean_root>/hotel` and
    `<clean_root>/weather` (a folder per batch id, so a replay overwrites),
    and then stops the query with an error naming F.  The enrichment stream
    reads only the clean folders, so no record at or after F has any effect.
    """
    tagged = hotel_raw.withColumn("feed", F.lit("hotel")).unionByName(weather_raw.withColumn("feed", F.lit("weather")))

    def gate(batch: DataFrame, batch_id: int) -> None:
        h = decode_hotels(batch.where(F.col("feed") == "hotel"))
        w = decode_weather(batch.where(F.col("feed") == "weather"))
        bad = h.select("seq", "feed", "reason").unionByName(w.select("seq", "feed", "reason")).where(
            F.col("reason").isNotNull())
        first = bad.orderBy("seq").limit(1).collect()
        cut = first[0]["seq"] if first else None
        for feed in ("hotel", "weather"):
            part = batch.where(F.col("feed") == feed).drop("feed")
            if cut is not None:
                part = part.where(F.col("seq") < cut)
            part.write.mode("overwrite").parquet(f"{clean_root}/{feed}/batch={batch_id:012d}")
        if cut is not None:
            raise RuntimeError(
                f"{INVALID_RECORD}: {first[0]['feed']} seq {cut} ({first[0]['reason']})"
            )

    w = tagged.writeStream.foreachBatch(gate).option("checkpointLocation", f"{checkpoint}/gate")
    return _trigger(w, available_now, interval).start()


# ---------------------------------------------------------------- ingest and always-current tables

def start_ingest(decoded: DataFrame, columns: list[str], out_root: str, checkpoint: str, *,
                 available_now: bool = False, interval: str = "1 second") -> StreamingQuery:
    """Append valid rows to `<out_root>/valid` and rejected messages to `<out_root>/quarantine`."""

    def write(batch: DataFrame, batch_id: int) -> None:
        staged = batch.select(*dict.fromkeys([*columns, "seq", "reason", "payload"])).persist()
        folder = f"batch={batch_id:012d}"
        staged.where(F.col("reason").isNull()).select(*columns).write.mode("overwrite").parquet(
            f"{out_root}/valid/{folder}")
        staged.where(F.col("reason").isNotNull()).select("seq", "reason", "payload").write.mode(
            "overwrite").parquet(f"{out_root}/quarantine/{folder}")
        staged.unpersist()

    w = decoded.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(w, available_now, interval).start()


def start_upserts(changed: DataFrame, keys: list[str], table: str, checkpoint: str, *, output_mode: str = "update",
                  available_now: bool = False, interval: str = "1 second") -> StreamingQuery:
    """Merge each micro-batch's changed rows by `keys` into the store at `table`; see `current_table`.

    Only the buckets that a micro-batch touches are written anew.  Its number is stored
    with its rows, so one that is replayed after a failure changes nothing.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        merged = merged_up_to(batch.sparkSession, table)
        if merged is None or merged < batch_id:
            upsert(batch.sparkSession, table, batch.withColumn("batch", F.lit(batch_id).cast("long")), keys,
                   newest(keys, order="batch"), up_to=batch_id)

    w = changed.writeStream.outputMode(output_mode).foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(w, available_now, interval).start()


def current_table(spark: SparkSession, table: str) -> DataFrame:
    """The always-current table behind `start_upserts`: one row per key."""
    return stored(spark, table).drop("batch")


def daily_average_changes(weather_raw: DataFrame) -> DataFrame:
    """Streaming count, sum, mean and last arrival per cell and full date text (update mode)."""
    r = decode_weather(weather_raw).where(F.col("reason").isNull())
    g = r.groupBy("geohash", "wthr_date").agg(
        F.count(F.lit(1)).alias("cnt"), F.sum("avg_tmpr_c").alias("sum_c"), F.max("seq").alias("last_seq"))
    avg = F.col("sum_c") / F.col("cnt")
    return g.select("geohash", "wthr_date", "cnt", avg.alias("avg_c"), plus32_fahrenheit(avg).alias("avg_f"),
                    "last_seq")


def latest_hotel_changes(hotel_raw: DataFrame) -> DataFrame:
    """Streaming last valid hotel per supplied geohash text (update mode)."""
    h = decode_hotels(hotel_raw).where(F.col("reason").isNull())
    cols = ["seq", "id", "name", "country", "city", "address", "latitude", "longitude"]
    g = h.groupBy("geohash").agg(F.max_by(F.struct(*cols), F.col("seq")).alias("_h"))
    return g.select("geohash", "_h.*")


def current_weather_changes(weather_raw: DataFrame) -> DataFrame:
    """Streaming current day and its mean per cell, one row per touched cell and micro-batch."""
    r = decode_weather(weather_raw).where(F.col("reason").isNull()).select(
        "geohash", "seq", F.lit(WEATHER_SIDE).alias("side"), "wthr_date", "avg_tmpr_c")
    rows = r.groupBy("geohash").applyInPandasWithState(
        current_weather, CELL_WEATHER_SCHEMA, WEATHER_STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout
    )
    return rows.select(
        "geohash", "seq", "wthr_date", date_part("wthr_date").alias("date"), "avg_c",
        plus32_fahrenheit("avg_c").alias("avg_f"),
    )
