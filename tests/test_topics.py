"""Stream jobs read a topic whether it is one file or a folder, in any order of files."""

import shutil
import time
from pathlib import Path

import pytest

from geoweave.plans import building_block_jobs


@pytest.fixture(scope="module")
def folders(spark, tiny, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("topics"))
    for topic, parts in (("hotel_feed", 2), ("weather_feed", 3)):
        rows = spark.read.parquet(f"{tiny}/{topic}.parquet").repartitionByRange(parts, "seq")
        rows.write.parquet(f"{root}/{topic}.parquet")
    return root


def same(a, b):
    a, b = sorted(map(str, a.collect())), sorted(map(str, b.collect()))
    assert a and a == b


@pytest.mark.parametrize("job", [
    building_block_jobs.weather_source, building_block_jobs.hotel_source, building_block_jobs.enriched_sink,
    
    ])
def test_file_and_folder_give_the_same(spark, tiny, folders, job):
    same(job(spark, tiny), job(spark, folders))


def published(spark, path, rows, seconds=90):
    """The rows below `path` once there are `rows` of them."""
    for _ in range(seconds * 2):
        if list(Path(path).glob("_spark_metadata/*")):
            found = spark.read.parquet(path).collect()
            if len(found) >= rows:
                return found
        time.sleep(0.5)
    raise AssertionError(f"{path} never held {rows} rows")
