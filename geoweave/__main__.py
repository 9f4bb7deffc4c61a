"""Run one job from the command line and write its result as parquet.

    python -m geoweave JOB DATA_DIR OUTPUT [--master local[8]] [--partitions N]
    python -m geoweave --list
    python -m geoweave --follow TOPICS_DIR OUTPUT [--hotel-topic NAME] [--weather-topic NAME] [--output-topic NAME]
        [--archives DATA_DIR]

`--follow` starts the hotel enrichment and keeps it running until it is stopped.

On a cluster, submit the same module with spark-submit and set
spark.checkpoint.dir to shared storage.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> int:
    from geoweave.plans import JOBS
    from geoweave.plans.stream_jobs import DEFAULT_OUTPUT_TOPIC, HOTEL_TOPIC, WEATHER_TOPIC, follow_topics

    p = argparse.ArgumentParser(prog="python -m geoweave", description="Run one geoweave job.")
    p.add_argument("job", nargs="?", help="job name (see --list)")
    p.add_argument("data_dir", nargs="?", help="folder holding the input tables")
    p.add_argument("output", nargs="?", help="new folder to write the result to (parquet)")
    p.add_argument("--master", default=None, help="Spark master when not submitted (for example local[8])")
    p.add_argument("--partitions", type=int, default=None, help="spark.sql.shuffle.partitions")
    p.add_argument("--list", action="store_true", help="list the jobs and exit")
    p.add_argument("--follow", nargs=2, metavar=("TOPICS_DIR", "OUTPUT"),
                   help="enrich the topics of a folder as they grow, until stopped")
    p.add_argument("--hotel-topic", default=HOTEL_TOPIC, help="topic of hotels to follow")
    p.add_argument("--weather-topic", default=WEATHER_TOPIC, help="topic of readings to follow")
    p.add_argument("--output-topic", default=DEFAULT_OUTPUT_TOPIC, help="where below OUTPUT the enriched rows go")
    p.add_argument("--archives", metavar="DATA_DIR",
                   help="folder of archived hotels and readings that a first --follow starts from")
    args = p.parse_args(argv)
    if args.list:
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().splitlines()[0] if JOBS[name].__doc__ else ""
            print(f"{name:34s} {doc}")
        return 0
    if not args.follow:
        if not (args.job and args.data_dir and args.output):
            p.error("JOB, DATA_DIR and OUTPUT are required")
        if args.job not in JOBS:
            p.error(f"unknown job {args.job!r}; see --list")
    builder = SparkSession.builder.appName(f"geoweave {args.job or 'enrichment'}")
    if args.master:
        builder = builder.master(args.master).config("spark.ui.enabled", "false")
    if args.partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(args.partitions))
    spark = builder.getOrCreate()
    try:
        if args.follow:
            queries = follow_topics(spark, *args.follow, args.hotel_topic, args.weather_topic, args.output_topic,
                                    archives_dir=args.archives)
            while not any(query.awaitTermination(1) for query in queries):
                pass
        else:
            JOBS[args.job](spark, args.data_dir).write.parquet(args.output)
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
