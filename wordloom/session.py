"""Spark session settings and the shared work folder.

Jobs cut lineage and write their tables under the folder the cluster names in
``spark.checkpoint.dir``.  Only when that setting is absent (a laptop or a
test) does :func:`work_dir` pick a local folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(app_name: str = "wordloom", master: str | None = None, shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session with the settings the jobs assume.

    Timestamps are handled as UTC instants, so the session time zone is UTC.
    Adaptive execution re-plans joins, coalesces small shuffle partitions and
    splits skewed ones at run time.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job tables.

    Read from ``spark.checkpoint.dir``; when unset, a local temporary folder
    is created and registered as the checkpoint folder.
    """
    conf = spark.sparkContext.getConf()
    path = conf.get(_CHECKPOINT_KEY, None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = tempfile.mkdtemp(prefix="wordloom-")
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the work folder for one run of a job."""
    return f"{work_dir(spark)}/wordloom/{name}-{uuid.uuid4().hex}"
