"""Queries over the stored alerts (``alert_log``): feeds, matrices, KPIs, cooldown.

Every public function takes ``(spark, root, **params)`` and returns a lazy DataFrame.
Newest-first order is ``time`` descending, then ``symbol``, ``alert_type`` and ``id``
ascending.  Every "newest N" cut is a ranked limit (per-partition top-N, then
an N-row merge), so no step gathers the whole table.
"""

from __future__ import annotations

from typing import Optional

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bookpulse.config import ALERT_TYPES, SEVERITIES, SLIDING_5M
from bookpulse.functions.book import norm_symbol
from bookpulse.operators import quality as Q
from bookpulse.operators import sequence, topk
from bookpulse.sources import tables as T



def newest_first() -> list[Column]:
    """Alert order for feeds: time descending, then symbol, alert_type and id."""
    return [F.col("time").desc(), F.col("symbol").asc(), F.col("alert_type").asc(), F.col("id").asc()]


WINDOWS = {"1h": 3600, "24h": 86400, "7d": 7 * 86400}


def _alerts(spark: SparkSession, root: str) -> DataFrame:
    return T.alert_log(spark, root)


def _max_or(df: DataFrame, value, column: str = "time") -> Column:
    if value is None:
        return df.select(F.max(column)).scalar()
    return F.lit(value).cast("timestamp")


def recent_alerts(
    spark: SparkSession, root: str, limit: int = 50, symbol: Optional[str] = None, since=None
) -> DataFrame:
    """Newest ``limit`` alerts, optionally for one symbol and since a cutoff."""
    df = _alerts(spark, root)
    if symbol is not None:
        df = df.where(F.col("symbol") == symbol)
    if since is not None:
        df = df.where(F.col("time") >= F.lit(since).cast("timestamp"))
    return topk.ranked_limit(df, newest_first(), limit).select(
        "rank", "id", "time", "symbol", "alert_type", "severity", "message"
    )


def _feed(
    df: DataFrame,
    limit: int,
    window: str,
    severity: str,
    alert_type: str,
    as_of,
) -> DataFrame:
    end = _max_or(df, as_of)
    first = topk.ranked_limit(df, newest_first(), limit, rank="feed_rank")
    if window not in WINDOWS:
        raise ValueError("window must be one of 1h, 24h, 7d")
    out = first.where(F.col("time") >= end - F.make_dt_interval(secs=F.lit(WINDOWS[window])))
    if severity.upper() != "ALL":
        out = out.where(F.upper(F.col("severity")) == severity.upper())
    if alert_type.upper() != "ALL":
        out = out.where(F.upper(F.col("alert_type")) == alert_type.upper())
    return out


def alert_feed(
    spark: SparkSession,
    root: str,
    symbol: Optional[str] = None,
    limit: int = 50,
    window: str = "1h",
    severity: str = "ALL",
    alert_type: str = "ALL",
    as_of=None,
) -> DataFrame:
    """Newest ``limit`` alerts first, then filtered by age, severity and type (case-insensitive)."""
    df = _alerts(spark, root)
    if symbol is not None:
        df = df.where(F.col("symbol") == symbol)
    feed = _feed(df, limit, window, severity, alert_type, as_of)
    return feed.orderBy("feed_rank").select("id", "time", "symbol", "alert_type", "severity")


def important_alerts(spark: SparkSession, root: str, max_display: int = 5) -> DataFrame:
    """The first five HIGH or CRITICAL alerts of the default feed."""
    feed = _feed(_alerts(spark, root), 50, "1h", "ALL", "ALL", None)
    hot = feed.where(F.upper(F.col("severity")).isin("HIGH", "CRITICAL"))
    return topk.ranked_limit(hot, ["feed_rank"], max_display).select(
        "rank", "id", "time", "severity"
    )


def alert_severity_counts(spark: SparkSession, root: str) -> DataFrame:
    """Zero-filled LOW/MEDIUM/HIGH/CRITICAL counts over the default feed; missing is LOW."""
    feed = _feed(_alerts(spark, root), 50, "1h", "ALL", "ALL", None)
    sev = F.upper(F.col("severity"))
    low = sev.isNull() | (sev == "") | (sev == "LOW")
    return feed.groupBy().agg(
        F.count_if(low).alias("low"),
        F.count_if(sev == "MEDIUM").alias("medium"),
        F.count_if(sev == "HIGH").alias("high"),
        F.count_if(sev == "CRITICAL").alias("critical"),
    )


def _since_cut(spark: SparkSession, root: str, since, symbol: Optional[str], cap: int) -> DataFrame:
    df = _alerts(spark, root)
    start = _max_or(df, None) - F.expr("INTERVAL 24 HOURS") if since is None else F.lit(since).cast("timestamp")
    rows = df.where(F.col("time") >= start)
    if symbol is not None:
        rows = rows.where(F.col("symbol") == symbol)
    return topk.ranked_limit(rows, newest_first(), cap)


def alert_matrix(
    spark: SparkSession, root: str, since=None, symbol: Optional[str] = None, cap: int = 1000
) -> DataFrame:
    """Type-by-severity counts of the newest ``cap`` alerts since a cutoff, zero-filled,
    with row totals and row percentages."""
    cut = _since_cut(spark, root, since, symbol, cap)
    known = cut.select(
        F.upper(F.col("alert_type")).alias("alert_type"), F.upper(F.col("severity")).alias("severity")
    ).where(F.col("alert_type").isin(*ALERT_TYPES) & F.col("severity").isin(*SEVERITIES))
    # Counts as one row of 20 cells, then unpacked to the full grid: every cell
    # exists whether or not an alert fell in it.
    cells = [(t, s) for t in ALERT_TYPES for s in SEVERITIES]
    counts = known.groupBy().agg(
        *[
            F.count_if((F.col("alert_type") == t) & (F.col("severity") == s)).alias(f"c{i}")
            for i, (t, s) in enumerate(cells)
        ]
    )
    grid = counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(t).alias("alert_type"), F.lit(s).alias("severity"), F.col(f"c{i}").alias("count"))
                    for i, (t, s) in enumerate(cells)
                ]
            )
        )
    )
    row_total = F.sum("count").over(Window.partitionBy("alert_type"))
    return grid.withColumn("row_total", row_total).withColumn(
        "pct",
        F.when(F.col("row_total") == 0, F.lit(0.0)).otherwise(F.col("count") / F.col("row_total") * 100),
    )


def alert_kpis(spark: SparkSession, root: str, since=None, symbol: Optional[str] = None, cap: int = 1000) -> DataFrame:
    """Total, CRITICAL and HIGH counts and the dominant known type (ties in declaration order)."""
    cut = _since_cut(spark, root, since, symbol, cap)
    t = F.upper(F.col("alert_type"))
    sev = F.upper(F.col("severity"))
    per_type = [F.count_if(t == name).alias(f"t{i}") for i, name in enumerate(ALERT_TYPES)]
    one = cut.groupBy().agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(sev == "CRITICAL").alias("critical"),
        F.count_if(sev == "HIGH").alias("high"),
        *per_type,
    )
    ranked = F.array(
        *[
            F.struct(F.col(f"t{i}").alias("n"), F.lit(-i).alias("o"), F.lit(name).alias("name"))
            for i, name in enumerate(ALERT_TYPES)
        ]
    )
    best = F.array_max(ranked)
    return one.select(
        "total",
        "critical",
        "high",
        F.when(best["n"] > 0, best["name"]).alias("dominant_type"),
    )


def alert_cooldown(spark: SparkSession, root: str, cooldown_seconds: float = 60) -> DataFrame:
    """Per (symbol, alert_type) as stored: keep an alert, then drop the rest for the
    cooldown counted from that kept alert."""
    kept = sequence.greedy_keep(_alerts(spark, root), ["symbol", "alert_type"], "time", ["id"], cooldown_seconds)
    return kept.select("id", "time", "symbol", "alert_type", "severity")


def validate_alerts(spark: SparkSession, root: str) -> DataFrame:
    return Q.check_alerts(_alerts(spark, root)).select(
        "id", "is_valid", "is_critical", "is_high_or_critical", "reasons"
    )


def capped_alert_feeds(spark: SparkSession, root: str, as_of=None, cap: int = 100) -> DataFrame:
    """Per-symbol and all-symbol feeds of the newest ``cap`` distinct alerts, each
    expiring an hour after its newest alert."""
    df = _alerts(spark, root)
    end = _max_or(df, as_of)
    payload = [c for c in df.columns if c != "id"]
    distinct = df.groupBy(*payload).agg(F.min("id").alias("id"))
    fed = distinct.withColumn("feed", F.explode(F.array(F.col("symbol"), F.lit("ALL"))))
    order = [F.col("time").desc(), F.col("symbol").asc(), F.col("alert_type").asc(), F.col("id").asc()]
    top = topk.top_k(fed, ["feed"], order, cap, rank="rank")
    newest = top.where(F.col("rank") == 1).select("feed", F.col("time").alias("_newest"))
    live = newest.where(F.col("_newest") + F.expr("INTERVAL 1 HOUR") > end).select("feed")
    return top.join(live, on="feed", how="left_semi").select(
        "feed", "rank", "id", "time", "symbol", "alert_type", "severity"
    )


def series_with_alerts(spark: SparkSession, root: str, as_of=None, markers: int = 100) -> DataFrame:
    """One timeline of the last hour of smoothed points and the newest alert markers."""
    windows = T.window_stats(spark, root)
    end = _max_or(windows, as_of, "window_end")
    series = windows.where(
        (F.col("window_type") == SLIDING_5M)
        & (F.col("window_end") >= end - F.expr("INTERVAL 1 HOUR"))
        & (F.col("window_end") <= end)
    ).select(
        F.lit("series").alias("kind"),
        "symbol",
        F.col("window_end").alias("time"),
        F.col("avg_imbalance").alias("value"),
        F.lit(None).cast("string").alias("alert_type"),
        F.lit(None).cast("string").alias("severity"),
    )
    newest = topk.ranked_limit(_alerts(spark, root), newest_first(), markers)
    marks = newest.select(
        F.lit("alert").alias("kind"),
        "symbol",
        "time",
        F.col("metric_value").alias("value"),
        "alert_type",
        "severity",
    )
    return series.unionByName(marks)


def alert_incidents(
    spark: SparkSession, root: str, gap_seconds: float = 120, max_bucket_rows: int = sequence.MAX_BUCKET_ROWS
) -> DataFrame:
    """Bursts of alerts: a symbol's alerts, each at most ``gap_seconds`` after the one before.

    Alerts at one time are summed up first.  Each such point learns when the one before
    it was and, if that is too long ago, opens an incident; the others take the latest
    opening.  Both look-ups run over time buckets, so an incident may span many buckets
    and a symbol many tasks.
    """
    kind, severity = norm_symbol(F.col("alert_type")), norm_symbol(F.col("severity"))
    rank = F.greatest(F.array_position(F.lit(list(SEVERITIES)), severity), F.lit(1))
    alerts = T.alert_log(spark, root).select(
        "id", "time", norm_symbol(F.col("symbol")).alias("symbol"), kind.alias("alert_type"),
        F.coalesce(rank, F.lit(1)).alias("rank"), "metric_value",
    )
    alerts = Q.earliest_per_key(alerts.where("time is not null and symbol <> ''"), ["symbol", "alert_type", "time"], ["id"])
    points = alerts.groupBy("symbol", "time").agg(
        F.count("*").alias("alerts"),
        F.collect_set("alert_type").alias("types"),
        F.max("rank").alias("rank"),
        F.max(F.when(F.col("alert_type") == "EXTREME_IMBALANCE", F.col("metric_value"))).alias("peak"),
    ).withColumn("point", F.col("time"))
    points = sequence.bucketed(points, ["symbol"], ["time"], "time", max_bucket_rows=max_bucket_rows)
    linked = sequence.carry(points, ["symbol"], ["time"], ["point"])
    joins = F.col("time") <= F.col("prev_point") + F.make_dt_interval(secs=F.lit(float(gap_seconds)))
    opened = linked.withColumn("opening", F.when(~F.coalesce(joins, F.lit(False)), F.col("time")))
    opened = sequence.carry(opened, ["symbol"], ["time"], ["opening"])
    return opened.groupBy("symbol", F.coalesce("opening", "prev_opening").alias("start_time")).agg(
        F.max("time").alias("end_time"),
        F.sum("alerts").alias("alert_count"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("types")))).alias("alert_types"),
        F.element_at(F.lit(list(SEVERITIES)), F.max("rank").cast("int")).alias("severity"),
        F.max("peak").alias("peak_imbalance"),
    )
