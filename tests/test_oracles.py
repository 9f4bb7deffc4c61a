"""Every job that has reference SQL, compared with DuckDB over the same tables."""

from __future__ import annotations

import pytest

from compare import duck, duck_rows, same_rows
from geoweave.plans import (
    building_block_jobs, climate_jobs, enrichment_jobs, hotel_jobs, merge_jobs, quality_jobs, weather_jobs,
)

CHECKED = [
    (weather_jobs, "derive_fahrenheit"), (weather_jobs, "daily_count_sum"), (weather_jobs, "daily_average"),
    (weather_jobs, "daily_average_true_fahrenheit"), (weather_jobs, "latest_reading_per_cell_day"),
    (weather_jobs, "running_daily_average"), (weather_jobs, "latest_weather_per_cell"),
    (weather_jobs, "cell_day_stats"), (enrichment_jobs, "latest_hotel_per_cell"),
    (enrichment_jobs, "latest_hotel_per_id"), (enrichment_jobs, "hotel_weather_join"),
    (enrichment_jobs, "hotel_weather_join_all_hotels"), (enrichment_jobs, "hotel_weather_join_all_days"),
    (enrichment_jobs, "hotel_weather_changelog"), (enrichment_jobs, "hotel_weather_join_computed_cell"),
    (weather_jobs, "geohash_bucket"), (hotel_jobs, "shared_cell_hotels"),
    (hotel_jobs, "unmatched_hotel_cells"), (hotel_jobs, "unmatched_weather_cells"), (hotel_jobs, "cell_summary"),
    (hotel_jobs, "hotel_geohash_audit"), (hotel_jobs, "hotel_match_coverage"),
    (quality_jobs, "fahrenheit_mismatch"), (quality_jobs, "repeated_readings"), (quality_jobs, "late_readings"),
    (quality_jobs, "stale_day_cells"), (quality_jobs, "outlier_readings"), (quality_jobs, "busiest_cells"),
    (quality_jobs, "approx_heavy_cells"), (quality_jobs, "cell_prefix_rollup"),
    (quality_jobs, "cell_temperature_trend"), (building_block_jobs, "key_by_cell_day"),
    (building_block_jobs, "rekey_by_cell"), (building_block_jobs, "key_hotels_by_cell"),
    (merge_jobs, "daily_average_merge"), (climate_jobs, "hotel_monthly_climate"),
]


@pytest.mark.parametrize("module,name", CHECKED, ids=[n for _, n in CHECKED])
def test_job_equals_reference_sql(spark, odd, module, name):
    job = getattr(module, name)
    sql = getattr(module, f"{name.upper()}_SQL")
    problems = same_rows(job(spark, odd), duck_rows(duck(odd), sql), rel=1e-7)
    assert not problems, problems[:5]


@pytest.mark.parametrize("name", ["hotel_weather_join", "hotel_weather_changelog"])
def test_flagship_at_larger_scale(spark, sf001, name):
    job = getattr(enrichment_jobs, name)
    sql = getattr(enrichment_jobs, f"{name.upper()}_SQL")
    assert not same_rows(job(spark, sf001), duck_rows(duck(sf001), sql), rel=1e-9)


def test_geohash_bucket_matches_reference(spark, odd):
    from geoweave.plans.sql import geohash4_sql

    sql = f"SELECT seq, {geohash4_sql('any_value(lat)', 'any_value(lng)')} AS geohash FROM weather_obs GROUP BY seq"
    assert not same_rows(weather_jobs.geohash_bucket(spark, odd), duck_rows(duck(odd), sql))
