"""Session settings the library relies on, and where it keeps state."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every tidemark job expects: UTC wall clock, adaptive execution with
# skew splitting, and ANSI arithmetic so decimal overflow raises instead of
# turning into NULL.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC: tidemark reads and writes all times as UTC wall clock."""
    if spark.conf.get("spark.sql.session.timeZone", "UTC") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "tidemark", **extra: str) -> SparkSession:
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    conf.update(extra)
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Stored caches and lineage cuts live below it so that every executor sees
    them.  A cluster session must name one; a local session without one gets
    a private folder.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; tidemark keeps its stored tables there")
        # Single-machine session with no shared folder named: use a private one.
        import tempfile

        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tidemark-checkpoint-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the checkpoint root for one run's stored tables."""
    return f"{checkpoint_root(spark)}/tidemark/{purpose}-{uuid.uuid4().hex[:12]}"


# Tasks for steps that sort wide rows: so many times the session's shuffle partitions, but no more than this unless it has more itself.
_FINER, _MOST_FINER = 16, 200


def finer_tasks(spark: SparkSession) -> int:
    """How many tasks share a step that keeps wide rows in memory, so that each one's part is small even if the session has few shuffle partitions."""
    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(usual, min(_FINER * usual, _MOST_FINER))


def computed_once(df: DataFrame) -> DataFrame:
    """``df`` computed now and kept as compressed columns below the checkpoint root, for plans that read it several times."""
    place = run_folder(df.sparkSession, "computed")
    df.write.option("compression", "zstd").parquet(place)
    return df.sparkSession.read.schema(df.schema).parquet(place)
