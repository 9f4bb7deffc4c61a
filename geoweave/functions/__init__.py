"""Column-level building blocks: geohash cells, JSON codecs and shared expressions."""

from geoweave.functions.codec import decode_hotels, decode_weather, hotel_json, weather_json
from geoweave.functions.columns import (
    date_part, empty_if_null, has_day, number_text, parse_day, plus32_fahrenheit, true_fahrenheit,
)
from geoweave.functions.geohash import (
    GEOHASH_ALPHABET, axis_bits, cell_x, cell_y, geohash, geohash_from_xy, in_range, ring_distance,
    with_geohash,
)

__all__ = [
    "GEOHASH_ALPHABET", "axis_bits", "cell_x", "cell_y", "date_part", "decode_hotels",
    "decode_weather", "empty_if_null", "geohash", "geohash_from_xy", "has_day", "hotel_json",
    "in_range", "number_text", "parse_day", "plus32_fahrenheit", "ring_distance",
    "true_fahrenheit", "weather_json", "with_geohash",
]
