"""Small enrichment scenarios built by the tests, in batch and as landed topic files.

Hotel A with one or two days of readings are the basic cases; the others pin
the rules on late records, shared cells, hotel updates, repeats, other cells,
trusted geohashes and dates with a time part.  The hotels are invented.
"""

from __future__ import annotations

import datetime as dt
import json
import os

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

HOTEL_A = {
    "Id": "7000000000011", "Name": "Lantern Quay House", "Country": "GB", "City": "Quayside",
    "Address": "7 Lantern Quay, Quayside",
    "Latitude": "51.5215508", "Longitude": "-0.0469238", "Geohash": "gcpv",
}
HOTEL_B = {**HOTEL_A, "Id": "7000000000012"}
A_LAT, A_LNG = 51.5215508, -0.0469238

FEED_ARROW_SCHEMA = pa.schema([
    ("seq", pa.int64()), ("topic_partition", pa.int32()), ("broker_ts", pa.timestamp("us", tz="UTC")),
    ("msg_key", pa.string()), ("payload", pa.string()),
])


def W(day: int, c: float, lat: float = A_LAT, lng: float = A_LNG, date: str | None = None, f: float | None = None):
    return ("W", {"lng": lng, "lat": lat, "avg_tmpr_f": c + 32 if f is None else f, "avg_tmpr_c": c,
                  "wthr_date": date or f"2016-10-{day:02d}"})


def H(record: dict):
    return ("H", record)


# name -> (records in arrival order, expected changelog as (hotel id, date, C, F))
SCENARIOS = {
    "nothing": ([], []),
    "weather_only": ([W(1, 13.8, lng=-0.046923, f=56.8)], []),
    "hotel_only": ([H({k: HOTEL_A[k] for k in ("Latitude", "Longitude", "Geohash")})], []),
    "two_days": ([H(HOTEL_A), W(1, 10.0), W(2, 13.8)],
                    [("7000000000011", "2016-10-01", 10.0, 42.0), ("7000000000011", "2016-10-02", 13.8, 45.8)]),
    "mean_of_day": ([H(HOTEL_A), W(1, 10.0), W(1, -10.0)],
                       [("7000000000011", "2016-10-01", 10.0, 42.0), ("7000000000011", "2016-10-01", 0.0, 32.0)]),
    "late_hotel": ([W(1, 10.0), W(2, 13.8), H(HOTEL_A)], [("7000000000011", "2016-10-02", 13.8, 45.8)]),
    "shared_cell": ([H(HOTEL_A), H(HOTEL_B), W(1, 10.0)], [("7000000000012", "2016-10-01", 10.0, 42.0)]),
    "late_reading": ([H(HOTEL_A), W(1, 10.0), W(2, 13.8), W(1, -10.0)],
                        [("7000000000011", "2016-10-01", 10.0, 42.0), ("7000000000011", "2016-10-02", 13.8, 45.8),
                         ("7000000000011", "2016-10-01", 0.0, 32.0)]),
    "hotel_update": ([H(HOTEL_A), W(1, 10.0), H(HOTEL_B)],
                        [("7000000000011", "2016-10-01", 10.0, 42.0), ("7000000000012", "2016-10-01", 10.0, 42.0)]),
    "duplicates": ([H(HOTEL_A), W(1, 10.0), W(1, 10.0), W(1, -10.0)],
                      [("7000000000011", "2016-10-01", 10.0, 42.0), ("7000000000011", "2016-10-01", 10.0, 42.0),
                       ("7000000000011", "2016-10-01", 3.3333333333333335, 35.333333333333336)]),
    "other_cell": ([H(HOTEL_A), W(1, 10.0, lat=16.0477, lng=-77.5231)], []),
    "trusted_hash": ([H({**HOTEL_A, "Geohash": "GCPV"}), W(1, 10.0)], []),
    "spaced_date": ([H(HOTEL_A), W(1, 10.0, date="2016-10-01 09:00"), W(1, -10.0, date="2016-10-01 21:00")],
                       [("7000000000011", "2016-10-01", 10.0, 42.0), ("7000000000011", "2016-10-01", -10.0, 22.0)]),
}


def numbered(records):
    """Give records arrival numbers 1, 2, ... in list order."""
    return [(i + 1, kind, rec) for i, (kind, rec) in enumerate(records)]


def batch_inputs(spark, records):
    """(hotels, readings) frames for the batch operators, decoded as the job would."""
    from geoweave.functions.codec import decode_hotels, decode_weather

    rows = numbered(records)
    hp = [(s, json.dumps(r)) for s, k, r in rows if k == "H"]
    wp = [(s, json.dumps(r)) for s, k, r in rows if k == "W"]
    hdf = decode_hotels(spark.createDataFrame(hp, "seq bigint, payload string"))
    wdf = decode_weather(spark.createDataFrame(wp, "seq bigint, payload string"))
    return hdf.where("reason is null"), wdf.where("reason is null")


def land(records, root: str, pieces: int = 1):
    """Write records as raw topic files under root/hotel and root/weather, split into `pieces` by seq."""
    rows = numbered(records)
    base = dt.datetime(2016, 10, 1, tzinfo=dt.timezone.utc)
    for feed, kind in (("hotel", "H"), ("weather", "W")):
        os.makedirs(f"{root}/{feed}", exist_ok=True)
    n = len(rows)
    bounds = [round(n * i / pieces) for i in range(pieces + 1)]
    for p in range(pieces):
        chunk = rows[bounds[p]:bounds[p + 1]]
        for feed, kind in (("hotel", "H"), ("weather", "W")):
            sel = [(s, r if isinstance(r, str) else json.dumps(r)) for s, k, r in chunk if k == kind]
            pdf = pd.DataFrame({
                "seq": pd.Series([s for s, _ in sel], dtype="int64"),
                "topic_partition": pd.Series([0] * len(sel), dtype="int32"),
                "broker_ts": pd.Series([base + dt.timedelta(seconds=s) for s, _ in sel],
                                       dtype="datetime64[us, UTC]"),
                "msg_key": pd.Series([None] * len(sel), dtype="object"),
                "payload": pd.Series([p_ for _, p_ in sel], dtype="object"),
            })
            path = f"{root}/{feed}/part-{p:04d}.parquet"
            pq.write_table(pa.Table.from_pandas(pdf, schema=FEED_ARROW_SCHEMA, preserve_index=False), path)
            stamp_arrival(path, p)


def stamp_arrival(path: str, piece: int) -> None:
    """File streams pick up files in modification-time order; land piece k at time k."""
    t = 1_500_000_000 + piece * 60
    os.utime(path, (t, t))
