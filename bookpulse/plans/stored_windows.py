"""Queries over the stored window aggregates (``window_stats``).

Every public function takes ``(spark, root, **params)`` and returns a lazy DataFrame.
Symbols and window types are compared as stored unless a query says otherwise.
"""

from __future__ import annotations

from datetime import datetime
from typing import Optional

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bookpulse.config import SLIDING_5M, TUMBLING_1M, WEEKDAY_NAMES
from bookpulse.operators import quality as Q
from bookpulse.operators import topk
from bookpulse.sources import tables as T


def _windows(spark: SparkSession, root: str) -> DataFrame:
    return T.window_stats(spark, root)


def _max_or(df: DataFrame, value, column: str) -> Column:
    if value is None:
        return df.select(F.max(column)).scalar()
    return F.lit(value).cast("timestamp")


def _time_or_end() -> Column:
    return F.coalesce(F.col("time"), F.col("window_end"))


def validate_windows(spark: SparkSession, root: str) -> DataFrame:
    """Normalised window rows with their outcome and reasons."""
    return Q.check_windows(_windows(spark, root)).select(
        "seq", "symbol", "window_type", "time", "window_duration_seconds", "is_valid", "reasons"
    )


def dedup_windows(spark: SparkSession, root: str) -> DataFrame:
    return Q.dedup_windows(_windows(spark, root)).select(
        "seq", "symbol", "window_type", "window_start", "window_end", "avg_imbalance",
        "sample_count", "published_at",
    )


def latest_windows(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose time (window_end when null) is the maximum of their (symbol, type)."""
    df = _windows(spark, root).withColumn("time", _time_or_end())
    newest = df.groupBy("symbol", "window_type").agg(F.max("time").alias("time"))
    return df.join(newest, on=["symbol", "window_type", "time"], how="left_semi").select(
        "seq", "symbol", "window_type", "time", "avg_mid_price", "avg_imbalance",
        "avg_spread_bps", "avg_total_volume",
    )


def latest_smoothed_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Newest 5m_sliding window per symbol with averages named as tick metrics."""
    df = _windows(spark, root).where(F.col("window_type") == SLIDING_5M).withColumn("time", _time_or_end())
    top = topk.top_k(df, ["symbol"], [F.col("time").desc(), F.col("seq").desc()], 1)
    return top.select(
        "symbol",
        "time",
        F.col("avg_mid_price").alias("mid_price"),
        F.col("avg_imbalance").alias("imbalance_ratio"),
        F.col("avg_spread_bps").alias("spread_bps"),
        F.col("avg_bid_volume").alias("bid_volume"),
        F.col("avg_ask_volume").alias("ask_volume"),
        F.col("avg_total_volume").alias("total_volume"),
    )


def window_history(
    spark: SparkSession,
    root: str,
    window_type: str = SLIDING_5M,
    limit: int = 60,
    symbol: Optional[str] = None,
) -> DataFrame:
    """Newest ``limit`` windows of one type per symbol."""
    df = _windows(spark, root).where(F.col("window_type") == window_type)
    if symbol is not None:
        df = df.where(F.col("symbol") == symbol)
    top = topk.top_k(df, ["symbol"], [F.col("window_end").desc(), F.col("seq").desc()], limit, rank="rank")
    return top.select(
        "symbol", "rank", "seq", "window_start", "window_end", "avg_imbalance", "min_imbalance",
        "max_imbalance", "avg_spread_bps",
    )


def series_smoothed(
    spark: SparkSession,
    root: str,
    interval: str = "5m",
    start: Optional[datetime] = None,
    end: Optional[datetime] = None,
    symbol: Optional[str] = None,
) -> DataFrame:
    """The 1m and 5m series: five-minute sliding averages with window_end in [start, end]."""
    if interval not in ("1m", "5m"):
        raise ValueError("smoothed series exist for the 1m and 5m intervals; use series_raw")
    table = _windows(spark, root)
    hi = _max_or(table, end, "window_end")
    df = table.where(F.col("window_type") == SLIDING_5M)
    lo = hi - F.expr("INTERVAL 1 HOUR") if start is None else F.lit(start).cast("timestamp")
    df = df.where((F.col("window_end") >= lo) & (F.col("window_end") <= hi))
    if symbol is not None:
        df = df.where(F.col("symbol") == symbol)
    return df.select(
        "seq",
        "symbol",
        F.col("window_end").alias("time"),
        F.col("avg_mid_price").alias("mid_price"),
        F.col("avg_imbalance").alias("imbalance_ratio"),
        F.col("avg_spread_bps").alias("spread_bps"),
        F.col("avg_total_volume").alias("total_volume"),
    ).orderBy("time", "seq")


def series_rollup(
    spark: SparkSession,
    root: str,
    interval: str = "1h",
    start: Optional[datetime] = None,
    end: Optional[datetime] = None,
    symbol: Optional[str] = None,
) -> DataFrame:
    """Hourly or daily rollup of stored one-minute windows (unweighted means, summed volumes)."""
    unit = {"1h": "HOUR", "1d": "DAY"}.get(interval)
    if unit is None:
        raise ValueError("interval must be 1h or 1d")
    df = _windows(spark, root).where((F.col("window_type") == TUMBLING_1M) & F.col("time").isNotNull())
    if start is not None:
        df = df.where(F.col("time") >= F.lit(start).cast("timestamp"))
    if end is not None:
        df = df.where(F.col("time") <= F.lit(end).cast("timestamp"))
    if symbol is not None:
        df = df.where(F.col("symbol") == symbol)
    return (
        df.groupBy("symbol", F.date_trunc(unit, F.col("time")).alias("time"))
        .agg(
            F.avg("avg_mid_price").alias("mid_price"),
            F.avg("avg_imbalance").alias("imbalance_ratio"),
            F.avg("avg_spread_bps").alias("spread_bps"),
            F.sum("total_bid_volume").alias("bid_volume"),
            F.sum("total_ask_volume").alias("ask_volume"),
            F.sum("total_volume").alias("total_volume"),
        )
        .orderBy("time", "symbol")
    )


def _volatility_cells(df: DataFrame, tz: str, days: float, as_of) -> DataFrame:
    end = _max_or(df, as_of, "window_end")
    rows = df.where(F.col("window_type") == SLIDING_5M)
    rows = rows.where(F.col("window_end") >= end - F.make_dt_interval(secs=F.lit(float(days) * 86400)))
    local = F.from_utc_timestamp(F.col("window_end"), tz)
    return rows.groupBy(
        "symbol",
        (F.dayofweek(local) - 1).cast("int").alias("day_of_week"),
        F.hour(local).cast("int").alias("hour"),
    ).agg(F.avg(F.col("max_imbalance") - F.col("min_imbalance")).alias("avg_volatility"))


def volatility_profile(
    spark: SparkSession, root: str, tz: str = "America/New_York", days: float = 7, as_of=None
) -> DataFrame:
    """Mean imbalance range of sliding windows by local weekday (Sunday = 0) and hour."""
    return _volatility_cells(_windows(spark, root), tz, days, as_of)


def volatility_pivot(
    spark: SparkSession, root: str, tz: str = "America/New_York", days: float = 7, as_of=None
) -> DataFrame:
    """The volatility profile as one row per symbol and weekday with 24 hour columns."""
    cells = _volatility_cells(_windows(spark, root), tz, days, as_of)
    grid = cells.groupBy("symbol", "day_of_week").pivot("hour", list(range(24))).agg(
        F.first("avg_volatility")
    )
    names = F.element_at(F.array(*[F.lit(n) for n in WEEKDAY_NAMES]), F.col("day_of_week") + 1)
    return grid.select(
        "symbol",
        names.alias("day"),
        *[F.col(str(h)).cast("double").alias(f"h{h:02d}") for h in range(24)],
    )


def imbalance_trend(spark: SparkSession, root: str, tz: str = "UTC", limit: int = 60) -> DataFrame:
    """The newest ``limit`` sliding windows per symbol, ascending, with local times."""
    df = _windows(spark, root).where(F.col("window_type") == SLIDING_5M)
    top = topk.top_k(df, ["symbol"], [F.col("window_end").desc(), F.col("seq").asc()], limit)
    return top.select(
        "symbol",
        "window_end",
        F.from_utc_timestamp(F.col("window_end"), tz).cast("timestamp_ntz").alias("local_time"),
        "avg_imbalance",
        "min_imbalance",
        "max_imbalance",
    ).orderBy("symbol", "window_end")


def window_band_delta(spark: SparkSession, root: str) -> DataFrame:
    """Price band around each window's mid and its bid-minus-ask volume delta."""
    df = _windows(spark, root)
    half = F.col("max_spread_bps") / 10000 / 2
    return df.select(
        "seq",
        (F.col("avg_mid_price") * (1 - half)).alias("band_low"),
        (F.col("avg_mid_price") * (1 + half)).alias("band_high"),
        (F.coalesce(F.col("avg_bid_volume"), F.lit(0.0)) - F.coalesce(F.col("avg_ask_volume"), F.lit(0.0))).alias(
            "delta"
        ),
    )


def merged_window_history(
    spark: SparkSession,
    root: str,
    window_type: str = SLIDING_5M,
    limit: int = 60,
    recent_since=None,
) -> DataFrame:
    """Recent (cached) windows merged with stored ones: per window_end the recent copy
    wins, newest first, first ``limit`` per symbol."""
    df = _windows(spark, root).where(F.col("window_type") == window_type)
    since = (
        df.select(F.max("published_at")).scalar() - F.expr("INTERVAL 1 HOUR")
        if recent_since is None
        else F.lit(recent_since).cast("timestamp")
    )
    is_recent = F.col("published_at") >= since
    # Recent rows first (latest published, then greatest seq); else the lowest seq.
    pick = topk.top_k(
        df.withColumn("_recent", is_recent),
        ["symbol", "window_end"],
        [
            F.col("_recent").desc(),
            F.when(F.col("_recent"), F.col("published_at")).desc(),
            F.when(F.col("_recent"), F.col("seq")).desc(),
            F.col("seq").asc(),
        ],
        1,
    )
    top = topk.top_k(pick, ["symbol"], [F.col("window_end").desc()], limit, rank="rank")
    return top.select("symbol", "rank", "window_end", "seq", "avg_imbalance")


def capped_window_feeds(spark: SparkSession, root: str, as_of=None, cap: int = 100) -> DataFrame:
    """Per (symbol, window_type) feed of the newest ``cap`` windows, expiring an hour
    after its newest window."""
    df = _windows(spark, root)
    end = _max_or(df, as_of, "window_end")
    top = topk.top_k(
        df, ["symbol", "window_type"], [F.col("window_end").desc(), F.col("seq").asc()], cap, rank="rank"
    )
    newest = top.where(F.col("rank") == 1).select(
        "symbol", "window_type", F.col("window_end").alias("_newest")
    )
    live = newest.where(F.col("_newest") + F.expr("INTERVAL 1 HOUR") > end).drop("_newest")
    return top.join(live, on=["symbol", "window_type"], how="left_semi").select(
        "symbol", "window_type", "rank", "seq", "window_end", "avg_imbalance"
    )


def windows_schema_evolution(spark: SparkSession, root: str, cutoff: str = "2026-02-10") -> DataFrame:
    """Window rows by type and era (before or after the avg_mid_price column existed)."""
    df = _windows(spark, root)
    era = F.when(F.col("window_end") < F.lit(cutoff).cast("timestamp"), "before").otherwise("after")
    return df.groupBy("window_type", era.alias("era")).agg(
        F.count(F.lit(1)).alias("rows"), F.count("avg_mid_price").alias("rows_with_mid")
    )


def depth_heatmap(
    spark: SparkSession,
    root: str,
    n_levels: int = 60,
    band_multiplier: float = 8.0,
    limit: int = 100,
) -> DataFrame:
    """Estimated resting volume by price level and window per symbol.

    Over each symbol's newest ``limit`` sliding windows: a price grid of
    ``n_levels`` points spanning ``mean(mid) +/- R``, and each window's bid
    and ask volume spread over the grid by a Gaussian around its mid whose
    width grows with the window's spread and its imbalance.
    """
    df = (
        _windows(spark, root)
        .where((F.col("window_type") == SLIDING_5M) & F.col("avg_mid_price").isNotNull())
    )
    df = topk.top_k(df, ["symbol"], [F.col("window_end").desc(), F.col("seq").desc()], limit)
    half_total = F.col("avg_total_volume") / 2
    df = df.select(
        "symbol",
        "window_end",
        F.col("avg_mid_price").alias("mid"),
        F.coalesce("avg_imbalance", F.lit(0.0)).alias("imb"),
        F.coalesce("avg_spread_bps", F.lit(2.0)).alias("avg_sp"),
        F.coalesce("min_spread_bps", "avg_spread_bps", F.lit(2.0)).alias("min_sp"),
        F.coalesce("max_spread_bps", "avg_spread_bps", F.lit(2.0)).alias("max_sp"),
        F.coalesce("avg_bid_volume", half_total, F.lit(1.0)).alias("bid_vol"),
        F.coalesce("avg_ask_volume", half_total, F.lit(1.0)).alias("ask_vol"),
    )
    per_symbol = Window.partitionBy("symbol")
    df = (
        df.withColumn("g", F.avg("mid").over(per_symbol))
        .withColumn("g_max_sp", F.avg("max_sp").over(per_symbol))
        .withColumn("g_avg_sp", F.avg("avg_sp").over(per_symbol))
    )
    radius = F.col("g") * F.col("g_max_sp") / 1e4 * band_multiplier
    sigma = F.greatest(
        F.col("mid") * F.col("avg_sp") / 1e4
        + 0.5 * F.col("mid") * F.greatest(F.col("max_sp") - F.col("min_sp"), F.lit(0.0)) / 1e4,
        0.3 * F.col("g") * F.col("g_avg_sp") / 1e4,
    )
    step = F.when(F.lit(n_levels) > 1, 2 * radius / (n_levels - 1)).otherwise(F.lit(0.0))
    cells = df.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(n_levels - 1)))).withColumn(
        "price", F.col("g") - radius + F.col("level") * step
    )
    s_bid = F.greatest(F.col("imb"), F.lit(0.0))
    s_ask = F.greatest(-F.col("imb"), F.lit(0.0))

    def kernel(s):
        z = (F.col("price") - F.col("mid")) / (sigma * (1 + 0.4 * s))
        return F.exp(-0.5 * z * z)

    cells = cells.withColumn(
        "k_bid", F.when(F.col("price") <= F.col("mid"), kernel(s_bid)).otherwise(F.lit(0.0))
    ).withColumn("k_ask", F.when(F.col("price") >= F.col("mid"), kernel(s_ask)).otherwise(F.lit(0.0)))
    per_window = Window.partitionBy("symbol", "window_end")
    cells = cells.withColumn("sum_bid", F.sum("k_bid").over(per_window)).withColumn(
        "sum_ask", F.sum("k_ask").over(per_window)
    )

    def share(k, total, vol, s):
        return F.when(F.col(total) > 0, F.col(k) / F.col(total) * F.col(vol) * (0.5 + 0.5 * s)).otherwise(
            F.lit(0.0)
        )

    return cells.select(
        "symbol",
        "window_end",
        F.col("level").cast("int").alias("level"),
        "price",
        (share("k_bid", "sum_bid", "bid_vol", s_bid) + share("k_ask", "sum_ask", "ask_vol", s_ask)).alias(
            "volume"
        ),
    )
