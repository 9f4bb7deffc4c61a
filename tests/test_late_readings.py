"""Late readings: the same rows however hot cells are split, from readings that are worked out once."""

from __future__ import annotations

import pytest

from geoweave.operators.quality import late_readings
from geoweave.sources.tables import READING_COLUMNS, readings

# One cell holds most readings. Some rows come twice, some have no day or no real one, and one has no place.
ROWS = [(i, 10.0, 50.0 if i % 4 else -20.0, None, 1.5, f"2016-08-{1 + i * 7 % 28:02d} 0{i % 3}:00") for i in range(1, 80)]
ROWS += ROWS[:20] + [
    (100, 10.0, 50.0, 40.0, 2.0, ""), (101, 10.0, 50.0, 40.0, 2.0, None), (102, 10.0, 50.0, 40.0, 2.0, " 2016-08-01"),
    (103, 10.0, 50.0, 40.0, 2.0, "someday"), (104, 10.0, 50.0, 40.0, None, "2016-08-02"), (105, None, 50.0, 40.0, 2.0, "2016-08-03")]
SCHEMA = ", ".join(f"{c} {t}" for c, t in zip(READING_COLUMNS, ["bigint", *["double"] * 4, "string"]))


def _expected():
    found, seen = [], {}
    for seq, lng, lat, _, _, text in sorted(set(ROWS), key=lambda r: r[0]):
        day = (text or "").split(" ")[0]
        if day and lng is not None:
            if day < seen.get(lat, ""):
                found.append((seq, day, seen[lat]))
            seen[lat] = max(day, seen.get(lat, ""))
    return found


@pytest.mark.parametrize("rows_per_bucket", [None, 7, 1000])
def test_late_readings(spark, scratch_dir, rows_per_bucket):
    archive = f"{scratch_dir}/archive"
    spark.createDataFrame(ROWS, SCHEMA).write.parquet(archive)
    late = late_readings(readings(spark.read.parquet(archive)), rows_per_bucket=rows_per_bucket)
    assert sorted((r.seq, r.day, r.seen_max) for r in late.collect()) == _expected()
    if rows_per_bucket:
        assert not [f for f in late.inputFiles() if archive in f], "the scan works the readings out again"


def test_no_readings(spark):
    none = readings(spark.createDataFrame([], SCHEMA))
    assert late_readings(none, rows_per_bucket=7).count() == 0
