"""Session helpers: a local session for development and shared work folders.

Jobs that persist state (stream checkpoints, incremental stores, published
tables) write below the folder the cluster names in `spark.checkpoint.dir`,
which must be on shared storage.  Only a local-mode session without that
setting gets a fresh private folder, so tests and laptops work unchanged.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, shuffle_partitions: int | None = None, app: str = "geoweave") -> SparkSession:
    """A local session tuned for small data: few shuffle partitions, AQE on, UTC, no web UI."""
    parts = shuffle_partitions or cores
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(parts))
        .config("spark.default.parallelism", str(parts))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared work folder: the context's checkpoint folder, set from `spark.checkpoint.dir`.

    Only a local-mode session without that setting gets a private folder of
    its own; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage so that "
                "checkpoints and stores survive the loss of an executor"
            )
        root = tempfile.mkdtemp(prefix="geoweave-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """`df` written once to the shared work folder, so that later steps neither recompute it nor lose it."""
    shared_root(df.sparkSession)
    return df.checkpoint()


def staged(df: DataFrame, name: str) -> DataFrame:
    """`df` written once as a table of the shared work folder; each later step reads only the columns it needs."""
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared root for one run of job `name`."""
    return f"{shared_root(spark)}/{name}/{uuid.uuid4().hex}"
