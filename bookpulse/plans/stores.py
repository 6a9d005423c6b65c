"""Loading the stores with their conflict rules, retention, and row counts.

Each loader writes into a fresh folder under the session's shared checkpoint
folder (or the ``target`` given) and returns the stored table as read back.
Loading the same rows into the same ``target`` again changes nothing.
"""

from __future__ import annotations

from typing import Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookpulse.config import RETENTION_SECONDS
from bookpulse.operators import alerts as A
from bookpulse.operators import quality as Q
from bookpulse.session import work_dir
from bookpulse.sources import stores as S
from bookpulse.sources import tables as T

METRIC_STORE_COLUMNS = [
    "seq", "time", "symbol", "mid_price", "imbalance_ratio", "spread_bps", "total_volume", "update_id"
]


def _target(spark: SparkSession, name: str, target: Optional[str]) -> str:
    return target or work_dir(spark, name)


def metrics_append(spark: SparkSession, root: str, target: Optional[str] = None) -> DataFrame:
    """Metrics store, first stored row winning per (symbol, time)."""
    path = _target(spark, "metrics-append", target) + "/metrics"
    rows = T.tick_metrics(spark, root).where(F.col("time").isNotNull() & F.col("symbol").isNotNull())
    S.append_first_wins(spark, rows, path, ["symbol", "time"], ["seq"])
    return spark.read.parquet(path).select(*METRIC_STORE_COLUMNS)


def metrics_upsert(spark: SparkSession, root: str, target: Optional[str] = None) -> DataFrame:
    """Metrics store, last row winning per (symbol, time) for every value column."""
    base = _target(spark, "metrics-upsert", target)
    rows = T.tick_metrics(spark, root).where(F.col("time").isNotNull() & F.col("symbol").isNotNull())
    staging = work_dir(spark, "metrics-staging")
    S.upsert_last_wins(spark, rows, base + "/metrics", staging, ["symbol", "time"], ["seq"])
    return spark.read.parquet(base + "/metrics").select(*METRIC_STORE_COLUMNS)


def windows_append(spark: SparkSession, root: str, target: Optional[str] = None) -> DataFrame:
    """Windows store: validated rows, first row winning per (time, symbol, window_type);
    rejected rows are quarantined with reasons."""
    base = _target(spark, "windows-append", target)
    checked = Q.check_windows(T.window_stats(spark, root))
    good, bad = Q.split_valid(checked)
    bad.write.mode("overwrite").parquet(base + "/quarantine")
    S.append_first_wins(
        spark, good.drop("reasons", "is_valid"), base + "/windows",
        ["time", "symbol", "window_type"], ["seq"],
    )
    return spark.read.parquet(base + "/windows").select(
        "seq", "time", "symbol", "window_type", "window_start", "window_end",
        "window_duration_seconds", "avg_imbalance", "sample_count",
    )


def alerts_append(spark: SparkSession, root: str, target: Optional[str] = None) -> DataFrame:
    """Alerts store with ids derived from (symbol, alert_type, time): replays add nothing."""
    path = _target(spark, "alerts-append", target) + "/alerts"
    rows = T.alert_log(spark, root).withColumn(
        "new_id", A.alert_id(F.col("symbol"), F.col("alert_type"), F.col("time"))
    )
    S.append_first_wins(spark, rows, path, A.ALERT_KEY, ["id"])
    return spark.read.parquet(path).select(
        "new_id", "time", "symbol", "alert_type", "severity", "message", "metric_value"
    )


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row count of each store, repeats and invalid rows included."""
    parts = [
        T.read_table(spark, root, table).groupBy().agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("table_name"), "rows")
        for name, table in (("metrics", "tick_metrics"), ("windows", "window_stats"), ("alerts", "alert_log"))
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _usable_time(name: str) -> F.Column:
    if name == "window_stats":
        return F.coalesce(F.col("time"), F.col("window_end"))
    return F.col("time")


def retention_job(spark: SparkSession, root: str, as_of=None, target: Optional[str] = None) -> DataFrame:
    """Expire rows past their time to live at ``as_of`` and keep each table's other rows.

    ``as_of`` defaults to the maximum time over the three tables.  The tables are
    kept day by day under ``{target}/{table}``; called again with the same ``target``
    and a later ``as_of``, the job goes on from the rows it kept.  See
    :func:`bookpulse.sources.stores.expire`; ``unexpired`` there reads the kept rows.
    """
    base = _target(spark, "retention", target)
    tables = {name: T.read_table(spark, root, name) for name in RETENTION_SECONDS}
    if as_of is None:
        as_of = max((t for n, df in tables.items() if (t := df.agg(F.max(_usable_time(n))).first()[0])), default=None)
    counts = [
        (name, *S.expire(spark, df, f"{base}/{name}", RETENTION_SECONDS[name], F.lit(as_of).cast("timestamp"), _usable_time(name)))
        for name, df in tables.items()
    ]
    return spark.createDataFrame(counts, "table_name string, rows_kept long, rows_removed long")
