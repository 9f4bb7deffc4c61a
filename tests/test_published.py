"""Published tables replace earlier runs, keep rejected messages, and hold what the model says."""

import pytest

from geoweave.plans import building_block_jobs, feed_jobs
from geoweave.sources.tables import hotel_records, read_table, readings
from models import replay

FEEDS = ("weather_feed", "hotel_feed")


@pytest.fixture(scope="module")
def half(spark, tiny, tmp_path_factory):
    """The first half of both feeds."""
    root = str(tmp_path_factory.mktemp("half"))
    middle = spark.read.parquet(f"{tiny}/weather_feed.parquet").approxQuantile("seq", [0.5], 0.0)[0]
    for feed in FEEDS:
        spark.read.parquet(f"{tiny}/{feed}.parquet").where(f"seq <= {middle}").write.parquet(f"{root}/{feed}.parquet")
    return root


@pytest.mark.parametrize("job, table", [
    (feed_jobs.daily_average_publish, "daily_average_by_day"),
    (feed_jobs.hotel_weather_changelog_replay, "hotel_weather_changelog"),
    (feed_jobs.hotel_weather_snapshot, "hotel_weather_snapshot")])
def test_a_second_run_replaces_the_first(spark, tiny, half, job, table):
    whole = sorted(map(str, job(spark, tiny).collect()))
    part = sorted(map(str, job(spark, half).collect()))
    assert part and part != whole and spark.table(table).count() == len(part)
    assert sorted(map(str, job(spark, tiny).collect())) == whole and spark.table(table).count() == len(whole)


def test_rejected_messages_are_kept(spark, tiny):
    want = sum(job(spark, tiny).count() for job in (feed_jobs.weather_feed_quarantine, feed_jobs.hotel_feed_quarantine))
    feed_jobs.hotel_weather_snapshot(spark, tiny)
    kept = spark.table("enrichment_quarantine")
    assert want and kept.where("reason IS NOT NULL").count() == want == kept.select("seq", "feed").distinct().count()


def test_enriched_hotels_equal_the_model(spark, tiny):
    hotels = [(r.seq, r.asDict()) for r in hotel_records(read_table(spark, tiny, "hotel_list")).collect()]
    weather = [(r.seq, r.asDict()) for r in readings(read_table(spark, tiny, "weather_obs")).collect()]
    want = {}
    for _, cell, _, hotel, date, mean in replay(hotels, weather):
        want[cell] = (hotel["id"] or "", hotel["name"] or "", date.split(" ")[0], round(mean, 6), round(mean + 32, 6))
    found = {r.geohash: (r.id, r.name, r.date, round(float(r.avg_temp_c), 6), round(float(r.avg_temp_f), 6))
             for r in building_block_jobs.enrich_hotel(spark, tiny).collect()}
    assert want and found == want
