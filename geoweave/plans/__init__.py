"""Jobs: one function per query, `job(spark, data_dir) -> DataFrame`.

`JOBS` names every job for the command line (`python -m geoweave`).
"""

from __future__ import annotations

from geoweave.plans import (
    building_block_jobs, climate_jobs, enrichment_jobs, feed_jobs, hotel_jobs, merge_jobs, operations_jobs, quality_jobs,
    spatial_jobs, weather_jobs,
)
