"""Plain-Python models of the job, written from its rules, used as brute-force oracles."""

from __future__ import annotations

import json
import math
import re

ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"


def bisect_geohash(lat, lng, precision=4):
    """Geohash by literal bisection: upper half on a split point, longitude bit first."""
    if lat is None or lng is None or lat != lat or lng != lng:
        return None
    if not (-90 <= lat <= 90 and -180 <= lng <= 180):
        return None
    total = 5 * precision
    bits = []
    lo_x, hi_x, lo_y, hi_y = -180.0, 180.0, -90.0, 90.0
    for i in range(total):
        if i % 2 == 0:
            mid = (lo_x + hi_x) / 2
            if lng >= mid:
                bits.append(1)
                lo_x = mid
            else:
                bits.append(0)
                hi_x = mid
        else:
            mid = (lo_y + hi_y) / 2
            if lat >= mid:
                bits.append(1)
                lo_y = mid
            else:
                bits.append(0)
                hi_y = mid
    out = []
    for c in range(precision):
        v = 0
        for b in bits[5 * c: 5 * c + 5]:
            v = v * 2 + b
        out.append(ALPHABET[v])
    return "".join(out)


def _num(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        f = float(v)
    elif isinstance(v, str):
        if not re.fullmatch(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", v, re.ASCII):
            return None
        f = float(v)
    else:
        return None
    return f if math.isfinite(f) else None


def _parse_object(payload):
    if payload is None or payload.strip() == "":
        return "empty", None
    try:
        o = json.loads(payload)
    except ValueError:
        return "not_json", None
    if not isinstance(o, dict):
        return "not_json", None
    return None, o


def decode_weather(payload):
    """(reason, record) for one weather payload; record is None unless valid."""
    reason, o = _parse_object(payload)
    if reason:
        return reason, None
    req = ["lng", "lat", "avg_tmpr_f", "avg_tmpr_c", "wthr_date"]
    if any(o.get(k) is None for k in req):
        return "missing_field", None
    nums = {k: _num(o[k]) for k in req[:4]}
    if any(v is None for v in nums.values()):
        return "bad_number", None
    if not (-90 <= nums["lat"] <= 90 and -180 <= nums["lng"] <= 180):
        return "out_of_range", None
    d = o["wthr_date"]
    if not isinstance(d, str) or d.split(" ")[0] == "":
        return "empty_date", None
    return None, {**nums, "wthr_date": d, "geohash": bisect_geohash(nums["lat"], nums["lng"])}


def decode_hotel(payload):
    """(reason, record) for one hotel payload; record is None unless valid."""
    reason, o = _parse_object(payload)
    if reason:
        return reason, None
    if not isinstance(o.get("Geohash"), str) or any(o.get(k) is None for k in ["Latitude", "Longitude"]):
        return "missing_field", None
    lat, lng = _num(o["Latitude"]), _num(o["Longitude"])
    if lat is None or lng is None:
        return "bad_number", None

    def text(k):
        v = o.get(k)
        if v is None:
            return ""
        return v if isinstance(v, str) else json.dumps(v)

    return None, {
        "id": text("Id"), "name": text("Name"), "country": text("Country"), "city": text("City"),
        "address": text("Address"), "latitude": lat, "longitude": lng, "geohash": o["Geohash"],
    }


def replay(hotels, readings):
    """Sequential model of the enrichment changelog.

    hotels: iterable of (seq, record) with record["geohash"] the supplied text;
    readings: iterable of (seq, record) with geohash, wthr_date, avg_tmpr_c.
    Returns rows (seq, geohash, source, hotel record, wthr_date, mean).
    """
    events = [(s, 0, r) for s, r in hotels] + [(s, 1, r) for s, r in readings]
    events.sort(key=lambda e: (e[0], e[1]))
    hotel_of, day_of, sums = {}, {}, {}
    out = []
    for seq, side, r in events:
        cell = r["geohash"]
        if side == 0:
            hotel_of[cell] = r
        else:
            key = (cell, r["wthr_date"])
            c, s = sums.get(key, (0, 0.0))
            sums[key] = (c + 1, s + r["avg_tmpr_c"])
            day_of[cell] = r["wthr_date"]
        if cell in hotel_of and cell in day_of:
            c, s = sums[(cell, day_of[cell])]
            out.append((seq, cell, "hotel" if side == 0 else "weather", hotel_of[cell], day_of[cell], s / c))
    return out
