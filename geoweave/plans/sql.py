"""DuckDB SQL fragments shared by the SQL statements that check the jobs.

Each job module keeps its own reference SQL next to the job it checks; these
fragments spell the 4-character geohash and the cleaned tables once.
"""

from __future__ import annotations


def geohash4_sql(lat: str, lng: str) -> str:
    """DuckDB expression for the 4-character geohash of (lat, lng), by exact interval edges."""
    def axis(v: str, lo: float, width: float) -> str:
        g = f"least(greatest(CAST(floor(({v} - ({lo})) / {width}::DOUBLE) AS BIGINT), 0), 1023)"
        return (
            f"({g} - CASE WHEN {v} < ({lo}) + {g} * {width}::DOUBLE THEN 1 ELSE 0 END"
            f" + CASE WHEN {g} < 1023 AND {v} >= ({lo}) + ({g} + 1) * {width}::DOUBLE THEN 1 ELSE 0 END)"
        )
    x = axis(lng, -180.0, 0.3515625)
    y = axis(lat, -90.0, 0.17578125)
    terms = []
    for i in range(10):
        terms.append(f"(((({x}) >> {i}) & 1) << {2 * i + 1})")
        terms.append(f"(((({y}) >> {i}) & 1) << {2 * i})")
    code = "(" + " | ".join(terms) + ")"
    chars = [
        f"substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((({code}) >> {15 - 5 * k}) & 31) AS INTEGER) + 1, 1)"
        for k in range(4)
    ]
    valid = f"{lat} BETWEEN -90 AND 90 AND {lng} BETWEEN -180 AND 180"
    return f"CASE WHEN {valid} THEN " + " || ".join(chars) + " END"


# Weather archive readings: each seq once, with a day, with their cell.
READINGS_CTE = f"""
obs AS (
  SELECT seq, any_value(lng) AS lng, any_value(lat) AS lat, any_value(avg_tmpr_f) AS avg_tmpr_f,
         any_value(avg_tmpr_c) AS avg_tmpr_c, any_value(wthr_date) AS wthr_date
  FROM weather_obs GROUP BY seq
),
readings AS (
  SELECT seq, lng, lat, avg_tmpr_f, avg_tmpr_c, wthr_date, split_part(wthr_date, ' ', 1) AS day,
         {geohash4_sql('lat', 'lng')} AS geohash
  FROM obs WHERE split_part(wthr_date, ' ', 1) <> ''
)
"""

# Hotel archive records: each seq once.
HOTELS_CTE = """
hotels AS (
  SELECT seq, any_value(id) AS id, any_value(name) AS name, any_value(country) AS country,
         any_value(city) AS city, any_value(address) AS address, any_value(latitude) AS latitude,
         any_value(longitude) AS longitude, any_value(geohash) AS geohash
  FROM hotel_list GROUP BY seq
)
"""
