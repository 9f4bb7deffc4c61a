"""JSON codecs for the two input topics and the enriched output.

Payloads are parsed with fixed schemas of texts: a number written bare or
quoted arrives as its text and is converted with `try_cast`, so both
spellings decode the same way.  A date has to be a JSON text; a number or
an object in its place counts as no date.  Each decoder adds a `reason` column that is
null for a valid message and otherwise names the first rule it breaks:

    empty, not_json, missing_field, bad_number, out_of_range, empty_date

The checks are plain column expressions, so decoding and validation run
inside the JVM and never leave whole-stage code generation for Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geoweave.functions.columns import date_part, empty_if_null, is_finite
from geoweave.functions.geohash import with_geohash

# JSON keys of a weather message, in the order the producer writes them.
WEATHER_KEYS = ["lng", "lat", "avg_tmpr_f", "avg_tmpr_c", "wthr_date", "geoHash"]
WEATHER_NUMBERS = ["lng", "lat", "avg_tmpr_f", "avg_tmpr_c"]

# JSON keys of a hotel message and the column each one decodes into.
HOTEL_KEYS = {
    "Id": "id",
    "Name": "name",
    "Country": "country",
    "City": "city",
    "Address": "address",
    "Latitude": "latitude",
    "Longitude": "longitude",
    "Geohash": "geohash",
    "Date": "date",
    "Average Temperature C": "avg_temp_c",
    "Average Temperature F": "avg_temp_f",
}
HOTEL_TEXTS = ["Id", "Name", "Country", "City", "Address"]
HOTEL_NUMBERS = ["Latitude", "Longitude"]
HOTEL_OPTIONAL = ["Date", "Average Temperature C", "Average Temperature F"]

END = "_end"  # key of the object that is put behind a payload to see where it stops

REASONS = ["empty", "not_json", "missing_field", "bad_number", "out_of_range", "empty_date"]

WEATHER_COLUMNS = ["lng", "lat", "avg_tmpr_f", "avg_tmpr_c", "wthr_date"]
HOTEL_COLUMNS = [
    "id", "name", "country", "city", "address", "latitude", "longitude",
    "geohash", "date", "avg_temp_c", "avg_temp_f",
]


def _is_blank(payload: Column) -> Column:
    return payload.isNull() | payload.rlike(r"^\s*$")


def _parse_once(feed: DataFrame, payload: str, keys, as_given=()) -> DataFrame:
    """`feed` plus `_j`, the payload's values as texts (those of `as_given` as variants), parsed once per message.

    The parsed struct comes out of a one-element `inline`; Catalyst cannot
    push later filters on its fields below that generator, so the validity
    checks never re-run the JSON parser.  The parser ignores text behind the
    first value, so the payload is parsed as the first of two elements of a
    list, and the second one must be found there: an object that names the
    payload's own hash.  Anything behind the payload's object hides or moves it,
    and then `_j` is null.
    """
    mark = F.xxhash64(payload).cast("string")
    both = F.concat(F.lit("["), payload, F.lit(f',{{"{END}":"'), mark, F.lit('"}]'))
    fields = [T.StructField(k, T.VariantType() if k in as_given else T.StringType()) for k in keys]
    parsed = F.from_json(both, T.ArrayType(T.StructType([*fields, T.StructField(END, T.StringType())])))
    whole = F.transform(F.array(parsed), lambda found: F.struct(F.when(
        (F.size(found) == 2) & (F.try_element_at(found, F.lit(2))[END] == mark), found[0]).alias("_j")))
    return feed.select("*", F.inline(whole))


def _worked_out(df: DataFrame, **values: Column) -> DataFrame:
    """`df` plus `values`, each worked out once per row.

    As plain columns they would be copied into every expression and filter that names
    them, and a text would be matched and converted again in each of those places.
    """
    return df.select("*", F.inline(F.array(F.struct(*[v.alias(name) for name, v in values.items()]))))


def _is_text(value: Column) -> Column:
    """Whether a value kept as a variant was a JSON text."""
    return F.schema_of_variant(value) == "STRING"


def _number(text: Column) -> Column:
    """A text as double if it is a plain decimal number, else null (a bare cast also takes `70.5F`)."""
    return F.when(text.rlike(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"), text.try_cast("double"))


def _first_reason(checks: list[tuple[str, Column]]) -> Column:
    expr = None
    for reason, failed in reversed(checks):
        expr = F.when(failed, F.lit(reason)) if expr is None else F.when(failed, F.lit(reason)).otherwise(expr)
    return expr


def decode_weather(feed: DataFrame, payload: str = "payload", precision: int = 4) -> DataFrame:
    """Decode raw weather messages.

    Adds lng, lat, avg_tmpr_f, avg_tmpr_c (double), wthr_date (text as given),
    geohash (cell of the coordinates at `precision`; the supplied geoHash is
    ignored) and reason (null when valid).  Fields of invalid rows may be null.
    """
    parsed = _worked_out(
        _parse_once(feed, payload, WEATHER_KEYS, as_given=["wthr_date"]),
        _blank=_is_blank(F.col(payload)),
        _date=F.try_variant_get(F.col("_j.wthr_date"), "$", "string"),
        _dated=_is_text(F.col("_j.wthr_date")),
        **{f"_{k}": _number(F.col(f"_j.{k}")) for k in WEATHER_NUMBERS})
    date, nums = F.col("_date"), {k: F.col(f"_{k}") for k in WEATHER_NUMBERS}
    checks = [
        ("empty", F.col("_blank")),
        ("not_json", F.col("_j").isNull()),
        ("missing_field", F.greatest(date.isNull(), *[F.col(f"_j.{k}").isNull() for k in WEATHER_NUMBERS])),
        ("bad_number", F.greatest(*[~is_finite(nums[k]) for k in WEATHER_NUMBERS])),
        ("out_of_range", ~(nums["lat"].between(-90.0, 90.0) & nums["lng"].between(-180.0, 180.0))),
        ("empty_date", ~F.col("_dated") | (date_part(date) == "")),
    ]
    out = parsed.select(
        *[F.col(c) for c in feed.columns],
        *[nums[k].alias(k) for k in WEATHER_NUMBERS],
        date.alias("wthr_date"),
        _first_reason(checks).alias("reason"),
    )
    return with_geohash(out, precision=precision, when=F.col("reason").isNull())


def decode_hotels(feed: DataFrame, payload: str = "payload") -> DataFrame:
    """Decode raw hotel messages.

    Adds the eleven hotel columns and reason (null when valid).  Optional texts
    default to empty text; the supplied Geohash is kept exactly as given, and
    missing if it isn't a JSON text.
    """
    parsed = _worked_out(
        _parse_once(feed, payload, list(HOTEL_KEYS), as_given=["Geohash"]),
        _blank=_is_blank(F.col(payload)),
        _cell=F.when(_is_text(F.col("_j.Geohash")), F.try_variant_get(F.col("_j.Geohash"), "$", "string")),
        **{f"_{k}": _number(F.col(f"_j.{k}")) for k in HOTEL_NUMBERS})
    cell, nums = F.col("_cell"), {k: F.col(f"_{k}") for k in HOTEL_NUMBERS}

    def field(k: str) -> Column:
        return F.col("_j").getField(k)

    checks = [
        ("empty", F.col("_blank")),
        ("not_json", F.col("_j").isNull()),
        ("missing_field", F.greatest(cell.isNull(), *[field(k).isNull() for k in HOTEL_NUMBERS])),
        ("bad_number", F.greatest(*[~is_finite(nums[k]) for k in HOTEL_NUMBERS])),
    ]
    cols = []
    for key, name in HOTEL_KEYS.items():
        if key in HOTEL_NUMBERS:
            cols.append(nums[key].alias(name))
        elif key == "Geohash":
            cols.append(cell.alias(name))
        else:
            cols.append(empty_if_null(field(key)).alias(name))
    return parsed.select(*[F.col(c) for c in feed.columns], *cols, _first_reason(checks).alias("reason"))


def hotel_json(
    id: Column, name: Column, country: Column, city: Column, address: Column,
    latitude: Column, longitude: Column, geohash_text: Column,
    date: Column, avg_temp_c: Column, avg_temp_f: Column,
) -> Column:
    """Hotel record as a JSON object with the eleven hotel keys.

    Null fields are left out; empty texts stay.  Latitude and Longitude are
    JSON numbers, every other value a JSON text.
    """
    return F.to_json(F.struct(
        id.alias("Id"), name.alias("Name"), country.alias("Country"), city.alias("City"),
        address.alias("Address"), latitude.alias("Latitude"), longitude.alias("Longitude"),
        geohash_text.alias("Geohash"), date.alias("Date"),
        avg_temp_c.alias("Average Temperature C"), avg_temp_f.alias("Average Temperature F"),
    ))


def weather_json(
    lng: Column, lat: Column, avg_tmpr_c: Column, avg_tmpr_f: Column,
    wthr_date: Column, geohash_text: Column,
) -> Column:
    """Weather record as a JSON object with the six weather keys."""
    return F.to_json(F.struct(
        lng.alias("lng"), lat.alias("lat"), avg_tmpr_f.alias("avg_tmpr_f"),
        avg_tmpr_c.alias("avg_tmpr_c"), wthr_date.alias("wthr_date"), geohash_text.alias("geoHash"),
    ))
