"""Hotel-side operators: version history, competing hotels per cell and data audits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoweave.functions.geohash import with_geohash
from geoweave.functions.text import normalise_name
from geoweave.operators.latest import latest_by_key
from geoweave.operators.scan import ROWS_PER_BUCKET, plan_key_buckets, running, with_key_buckets

VERSION_FIELDS = ["name", "country", "city", "address", "latitude", "longitude", "geohash"]


def hotel_history(records: DataFrame, rows_per_bucket: int | None = ROWS_PER_BUCKET,
                  max_rows: int | None = None) -> DataFrame:
    """Versions per hotel id: a record starts a version unless it repeats the id's previous record.

    records: seq, id and the version fields, one row per seq.  Output: id,
    from_seq, to_seq (the next version's from_seq, null for the current one),
    is_current and the version's fields.
    """
    fields = F.struct(*VERSION_FIELDS)
    rec = records.select("id", "seq", *VERSION_FIELDS)
    heavy = plan_key_buckets(rec, ["id"], "seq", rows_per_bucket, max_rows=max_rows) if rows_per_bucket else None
    if heavy is not None:
        rec = with_key_buckets(rec, ["id"], "seq", heavy)
    prev = running(rec, ["id"], ["seq"], {"_prev": ("last", fields)}, exclusive=True)
    same = F.lit(True)
    for c in VERSION_FIELDS:
        same = same & F.col(c).eqNullSafe(F.col(f"_prev.{c}"))
    starts = prev.where(F.col("_prev").isNull() | ~same).select(
        "id", F.col("seq").alias("from_seq"), F.negative("seq").alias("_desc"), *VERSION_FIELDS
    )
    if heavy is not None:
        # The reverse scan walks each heavy id's seq ranges from the newest down.
        starts = with_key_buckets(starts, ["id"], "from_seq", heavy, descending=True)
    nxt = running(starts, ["id"], ["_desc"], {"to_seq": ("last", F.col("from_seq"))}, exclusive=True)
    return nxt.select(
        "id", "from_seq", "to_seq", F.col("to_seq").isNull().alias("is_current"), *VERSION_FIELDS
    )


def shared_cells(hotels_with_id: DataFrame) -> DataFrame:
    """Supplied geohashes claimed by two or more hotel ids; the last record's id is the one kept."""
    per_id = hotels_with_id.groupBy("geohash", "id").agg(
        F.count(F.lit(1)).alias("records"), F.max("seq").alias("last_seq")
    )
    g = per_id.groupBy("geohash").agg(
        F.count(F.lit(1)).alias("hotels"),
        F.sum("records").alias("records"),
        F.max_by("id", "last_seq").alias("kept_id"),
    )
    return g.where(F.col("hotels") >= 2).select(
        "geohash", "hotels", "records", "kept_id", (F.col("hotels") - 1).alias("dropped")
    )


def possible_duplicates(hotels_with_id: DataFrame) -> DataFrame:
    """Distinct ids in one supplied cell whose names match after normalisation."""
    latest = latest_by_key(hotels_with_id, ["id"], "seq", ["seq", "geohash", "name"])
    named = latest.select("id", "geohash", normalise_name("name").alias("norm_name"))
    named = named.where(F.col("norm_name").isNotNull() & (F.col("norm_name") != ""))
    g = named.groupBy("geohash", "norm_name").agg(F.count(F.lit(1)).alias("ids"), F.min("id").alias("first_id"))
    return g.where(F.col("ids") >= 2)


def geohash_audit(records: DataFrame, precision: int = 4) -> DataFrame:
    """Records whose supplied geohash differs from the cell of their coordinates, with the kind of error."""
    r = with_geohash(records, "latitude", "longitude", "computed", precision).select("seq", "id", "geohash", "computed")
    bad = r.where(~F.col("geohash").eqNullSafe(F.col("computed")))
    issue = (
        F.when(F.col("geohash").rlike(r"^\s|\s$"), "spaces")
        .when(F.lower("geohash") == F.col("computed"), "case")
        .when(F.length("geohash") != precision, "length")
        .otherwise("other")
    )
    return bad.select("seq", "id", "geohash", "computed", issue.alias("issue"))
