"""Readers of the stored tables under a root folder, always with declared schemas.

A root folder holds one Parquet dataset per table, ``{root}/{name}.parquet``.
Column pruning and filter pushdown reach the Parquet scan because every reader
returns a plain scan; callers select and filter on top of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookpulse import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))


def depth_frames(spark: SparkSession, root: str) -> DataFrame:
    """Depth frames.  Decoding their books is CPU-bound, so the session's split size
    (``spark.sql.files.maxPartitionBytes``) should be small."""
    return read_table(spark, root, "depth_frames")


def tick_metrics(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tick_metrics")


def window_stats(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "window_stats")


def alert_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "alert_log")


def topic_records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "topic_records")


def watchlist(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "watchlist")


def book_updates(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "book_updates")


def watched_symbols(watch: DataFrame) -> DataFrame:
    """Distinct configured symbols: comma items trimmed, upper-cased, blanks dropped."""
    items = watch.select(F.explode(F.split(F.col("symbols"), ",")).alias("item"))
    return (
        items.select(F.upper(F.trim(F.col("item"))).alias("symbol"))
        .where(F.col("symbol") != "")
        .distinct()
    )
