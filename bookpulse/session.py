"""Session settings and the shared work folder.

Jobs that must cut lineage or keep streaming progress write under the folder
the cluster names in ``spark.checkpoint.dir``.  The library never picks a
machine-local folder itself: callers that run without a cluster setting
(tests, a laptop) set one with :func:`use_checkpoint_dir` first.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job expects: UTC session time, AQE with skew handling, and splits
# small enough that decoding depth frames keeps all cores busy.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.driver.memory": "8g",
}


def build_session(master: str = "local[*]", app: str = "bookpulse", **conf: str) -> SparkSession:
    """Create or get a session with the recommended settings and the Spark UI off."""
    builder = SparkSession.builder.master(master).appName(app).config("spark.ui.enabled", "false")
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def small_reads(spark: SparkSession, size: str = "4m") -> SparkSession:
    """A session with the settings of this one that reads files in tasks of at most ``size``.

    A stream takes the size of its reads from its session for as long as it runs.
    """
    own = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if own.conf.get(name, None) != value:
            own.conf.set(name, value)
    own.conf.set("spark.sql.files.maxPartitionBytes", size)
    return own


def checkpoint_base(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, from its settings."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "this job needs a shared folder: set spark.checkpoint.dir on the session"
        )
    spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def use_checkpoint_dir(spark: SparkSession, folder: str) -> str:
    """Set the checkpoint folder only when the session has none; return the one in use."""
    current = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if current:
        return checkpoint_base(spark)
    spark.sparkContext.setCheckpointDir(folder)
    return checkpoint_base(spark)


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job under the shared checkpoint folder."""
    return f"{checkpoint_base(spark)}/bookpulse-{name}-{uuid.uuid4().hex[:12]}"
