"""Geohash cells as native Spark column expressions.

A geohash splits longitude and latitude by repeated bisection and interleaves
the resulting bits, longitude first, five bits per base-32 character.  A value
on a split point goes to the upper half; 180 and 90 fall in the last interval.

Everything here is built from arithmetic and bit operations on columns, so the
cell of a row is computed inside whole-stage code generation with no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The standard base-32 geohash alphabet (no a, i, l, o).
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"

LNG_RANGE = (-180.0, 180.0)
LAT_RANGE = (-90.0, 90.0)


def axis_bits(precision: int) -> tuple[int, int]:
    """Bits spent on (longitude, latitude) by a geohash of `precision` characters."""
    if not 1 <= precision <= 12:
        raise ValueError(f"geohash precision must be 1-12, got {precision}")
    total = 5 * precision
    return (total + 1) // 2, total // 2


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def axis_index(value: Column | str, lo: float, hi: float, bits: int) -> Column:
    """Index (0 .. 2**bits - 1) of the bisection interval holding `value`.

    A first guess comes from one division; it can be one off next to a split
    point, so it is corrected against the interval edges, which are exact
    doubles (multiples of a power of two times the range).  The result equals
    plain bisection for every in-range double.
    """
    v = _col(value)
    n = 1 << bits
    width = (hi - lo) / n
    guess = F.least(F.greatest(F.floor((v - F.lit(lo)) / F.lit(width)), F.lit(0)), F.lit(n - 1))
    lower_edge = F.lit(lo) + guess * F.lit(width)
    upper_edge = F.lit(lo) + (guess + 1) * F.lit(width)
    step_down = F.when(v < lower_edge, 1).otherwise(0)
    step_up = F.when((guess < n - 1) & (v >= upper_edge), 1).otherwise(0)
    return (guess - step_down + step_up).cast("long")


def in_range(lat: Column | str, lng: Column | str) -> Column:
    """True where both coordinates are non-null, not NaN and within the globe."""
    la, lo = _col(lat), _col(lng)
    return (
        la.isNotNull() & lo.isNotNull() & ~F.isnan(la) & ~F.isnan(lo)
        & la.between(LAT_RANGE[0], LAT_RANGE[1]) & lo.between(LNG_RANGE[0], LNG_RANGE[1])
    )


def cell_x(lng: Column | str, precision: int = 4) -> Column:
    """Longitude column index of the cell (0 .. 2**lng_bits - 1)."""
    return axis_index(lng, *LNG_RANGE, axis_bits(precision)[0])


def cell_y(lat: Column | str, precision: int = 4) -> Column:
    """Latitude row index of the cell (0 .. 2**lat_bits - 1)."""
    return axis_index(lat, *LAT_RANGE, axis_bits(precision)[1])


def geohash_from_xy(x: Column | str, y: Column | str, precision: int = 4) -> Column:
    """Geohash text of the cell with column `x` and row `y` at `precision`."""
    xc, yc = _col(x), _col(y)
    lng_bits, lat_bits = axis_bits(precision)

    def bit(i: int) -> Column:
        # Bit i of the interleaved code, counted from the most significant end.
        if i % 2 == 0:
            return F.shiftright(xc, lng_bits - 1 - i // 2).bitwiseAND(1)
        return F.shiftright(yc, lat_bits - 1 - i // 2).bitwiseAND(1)

    chars = []
    for c in range(precision):
        idx = None
        for j in range(5):
            term = F.shiftleft(bit(5 * c + j), 4 - j)
            idx = term if idx is None else idx + term
        chars.append(F.substr(F.lit(GEOHASH_ALPHABET), (idx + 1).cast("int"), F.lit(1)))
    return F.concat(*chars)


def geohash(lat: Column | str, lng: Column | str, precision: int = 4) -> Column:
    """Geohash of (lat, lng) at `precision`; null when a coordinate is missing or out of range."""
    return F.when(
        in_range(lat, lng),
        geohash_from_xy(cell_x(lng, precision), cell_y(lat, precision), precision),
    )


def ring_distance(x1: Column, y1: Column, x2: Column, y2: Column, columns: int = 1024) -> Column:
    """Chebyshev distance between two cells, wrapping around in longitude only."""
    dx = F.abs(x1 - x2)
    return F.greatest(F.least(dx, F.lit(columns) - dx), F.abs(y1 - y2))


def with_geohash(df: DataFrame, lat: str = "lat", lng: str = "lng", out: str = "geohash",
                 precision: int = 4, when: Column | None = None) -> DataFrame:
    """`df` with column `out` holding the geohash of (lat, lng); null when out of range.

    The cell's column and row indexes are computed in a projection of their
    own and the characters are read off them in the next, so each row pays
    for the bisection once instead of once per output bit.  `when`, if
    given, limits the work to the rows where it holds (others get null).
    """
    ok = in_range(lat, lng) if when is None else (in_range(lat, lng) & when)
    staged = df.select(
        "*",
        cell_x(lng, precision).alias("_gh_x"),
        cell_y(lat, precision).alias("_gh_y"),
        ok.alias("_gh_ok"),
    )
    cell = F.when(F.col("_gh_ok"), geohash_from_xy("_gh_x", "_gh_y", precision))
    rest = [F.col(c) for c in df.columns if c != out]
    return staged.select(*rest, cell.alias(out))
