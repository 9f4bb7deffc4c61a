"""Plan checks: batch jobs stay in the JVM and never sort a whole table in one task."""

from __future__ import annotations

import re

import pytest

from geoweave.plans import enrichment_jobs, feed_jobs, hotel_jobs, quality_jobs, weather_jobs

# Jobs that use a pandas UDF on purpose (Unicode normalisation has no built-in).
PYTHON_ALLOWED = {"possible_duplicate_hotels"}

JOBS = [
    (m, n) for m, names in [
        (weather_jobs, ["geohash_bucket", "daily_average", "running_daily_average", "latest_weather_per_cell",
                        "cell_day_stats", "encode_daily_weather"]),
        (enrichment_jobs, ["hotel_weather_join", "hotel_weather_changelog", "hotel_weather_join_all_hotels",
                           "hotel_weather_join_computed_cell"]),
        (feed_jobs, ["weather_feed_quarantine", "feed_volume_by_day", "arrival_lag_by_day", "replay_changelog",
                     "changelog_rows_per_cell"]),
        (hotel_jobs, ["hotel_history", "shared_cell_hotels", "hotel_geohash_audit", "cell_summary",
                      "possible_duplicate_hotels"]),
        (quality_jobs, ["late_readings", "outlier_readings", "busiest_cells", "cell_prefix_rollup",
                        "approx_daily_mean_quantiles"]),
    ] for n in names
]


def _unpartitioned_windows(plan: str) -> list[str]:
    bad = []
    for line in plan.splitlines():
        for spec in re.findall(r"windowspecdefinition\((.*?)(?: ASC| DESC)", line):
            if "," not in spec:
                bad.append(line.strip()[:160])
    return bad


@pytest.mark.parametrize("module,name", JOBS, ids=[n for _, n in JOBS])
def test_plan(spark, tiny, module, name):
    df = getattr(module, name)(spark, tiny)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan, "row-at-a-time Python UDF in a batch plan"
    if name not in PYTHON_ALLOWED:
        assert "ArrowEvalPython" not in plan and "FlatMapGroupsInPandas" not in plan
    windows = _unpartitioned_windows(plan)
    if name == "busiest_cells":
        # Ranks are numbered over the twenty rows left after the top-k limit.
        assert "TakeOrderedAndProject" in plan or "Limit" in plan
    else:
        assert not windows, windows
