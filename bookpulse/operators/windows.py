"""Event-time window aggregates of valid ticks, built from mergeable panes.

A tick is aggregated once into its ``step``-long pane (count, sums, minima,
maxima); Spark does that with a partial (map-side) aggregate before the
shuffle.  A sliding window of length ``L`` is then the merge of the
``L / step`` panes it covers, so each *pane*, not each tick, is copied
``L / step`` times.  Tumbling windows are sliding windows with ``L = step``.
Windows are epoch-aligned and half-open; a window with no tick gives no row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookpulse.config import DEFAULT, SLIDING_5M, TUMBLING_1M, Params

# Metric inputs of the window aggregates; nulls count as 0 in every aggregate.
_SUMMED = {
    "mid": "mid_price",
    "imb": "imbalance_ratio",
    "spread": "spread_bps",
    "bid": "bid_volume",
    "ask": "ask_volume",
    "total": "total_volume",
}
_RANGED = {"imb": "imbalance_ratio", "spread": "spread_bps"}


def floor_time(time_col: Column, seconds: int) -> Column:
    """Start of the epoch-aligned ``seconds``-long bucket holding ``time_col``."""
    us = int(seconds) * 1_000_000
    micros = F.unix_micros(time_col)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(us)))


def panes(ticks: DataFrame, step_seconds: int, key: str = "symbol") -> DataFrame:
    """One row per key and ``step``-long pane: count, sums, minima and maxima."""
    vals = {name: F.coalesce(F.col(src), F.lit(0.0)) for name, src in _SUMMED.items()}
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.sum(v).alias(f"s_{name}") for name, v in vals.items()]
    aggs += [F.min(vals[name]).alias(f"lo_{name}") for name in _RANGED]
    aggs += [F.max(vals[name]).alias(f"hi_{name}") for name in _RANGED]
    return ticks.groupBy(key, floor_time(F.col("time"), step_seconds).alias("pane")).agg(*aggs)


def merge_panes(pane_df: DataFrame, length_seconds: int, step_seconds: int, key: str = "symbol") -> DataFrame:
    """Windows of ``length`` sliding by ``step`` from ``step``-long panes."""
    if length_seconds % step_seconds:
        raise ValueError("window length must be a multiple of the slide")
    k = length_seconds // step_seconds
    if k == 1:
        return pane_df.withColumnRenamed("pane", "window_start")
    offsets = F.sequence(F.lit(0), F.lit(k - 1))
    starts = pane_df.withColumn("_off", F.explode(offsets)).withColumn(
        "window_start",
        F.timestamp_micros(F.unix_micros("pane") - F.col("_off") * F.lit(step_seconds * 1_000_000)),
    )
    aggs = [F.sum("n").alias("n")]
    aggs += [F.sum(f"s_{name}").alias(f"s_{name}") for name in _SUMMED]
    aggs += [F.min(f"lo_{name}").alias(f"lo_{name}") for name in _RANGED]
    aggs += [F.max(f"hi_{name}").alias(f"hi_{name}") for name in _RANGED]
    return starts.groupBy(key, "window_start").agg(*aggs)


def finish(windows: DataFrame, window_type: str, length_seconds: int) -> DataFrame:
    """Window rows in the stored windows layout."""
    n = F.col("n")
    end = F.timestamp_micros(F.unix_micros("window_start") + F.lit(length_seconds * 1_000_000))
    return windows.select(
        "symbol",
        F.lit(window_type).alias("window_type"),
        "window_start",
        end.alias("window_end"),
        end.alias("time"),
        F.lit(length_seconds).cast("bigint").alias("window_duration_seconds"),
        (F.col("s_mid") / n).alias("avg_mid_price"),
        (F.col("s_imb") / n).alias("avg_imbalance"),
        F.col("lo_imb").alias("min_imbalance"),
        F.col("hi_imb").alias("max_imbalance"),
        (F.col("s_spread") / n).alias("avg_spread_bps"),
        F.col("lo_spread").alias("min_spread_bps"),
        F.col("hi_spread").alias("max_spread_bps"),
        (F.col("s_bid") / n).alias("avg_bid_volume"),
        (F.col("s_ask") / n).alias("avg_ask_volume"),
        (F.col("s_total") / n).alias("avg_total_volume"),
        F.col("s_bid").alias("total_bid_volume"),
        F.col("s_ask").alias("total_ask_volume"),
        F.col("s_total").alias("total_volume"),
        n.cast("bigint").alias("sample_count"),
        F.lit(None).cast("double").alias("window_velocity"),
    )


def tumbling(ticks: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """One-minute tumbling windows (``1m_tumbling``)."""
    s = params.tumbling_seconds
    return finish(panes(ticks, s).withColumnRenamed("pane", "window_start"), TUMBLING_1M, s)


def sliding(ticks: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Five-minute windows sliding by one minute (``5m_sliding``)."""
    length, step = params.sliding_seconds, params.sliding_step_seconds
    return finish(merge_panes(panes(ticks, step), length, step), SLIDING_5M, length)


def tumbling_and_sliding(ticks: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Both window types from one pass over the ticks.

    When the slide equals the tumbling length, the tumbling windows *are* the
    panes of the sliding ones, so the ticks are aggregated once.
    """
    s, length, step = params.tumbling_seconds, params.sliding_seconds, params.sliding_step_seconds
    if s != step:
        return tumbling(ticks, params).unionByName(sliding(ticks, params))
    pane_df = panes(ticks, step)
    tumble = finish(pane_df.withColumnRenamed("pane", "window_start"), TUMBLING_1M, s)
    slide = finish(merge_panes(pane_df, length, step), SLIDING_5M, length)
    return tumble.unionByName(slide)


def _late_for(ticks: DataFrame, length: int, step: int, window_type: str, params: Params) -> DataFrame:
    """The ticks that came too late for a window, once for each such window."""
    offsets = F.sequence(F.lit(0), F.lit(length // step - 1))
    first = F.unix_micros(floor_time(F.col("time"), step))
    starts = F.transform(offsets, lambda back: F.timestamp_micros(first - back * F.lit(step * 1_000_000)))
    closes = F.timestamp_micros(F.unix_micros("window_start") + F.lit((length + params.watermark_seconds) * 1_000_000))
    rows = ticks.select("symbol", F.lit(window_type).alias("window_type"), "published_at", F.explode(starts).alias("window_start"))
    return rows.where(F.col("published_at") > closes).drop("published_at")


def late_minutes(ticks: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """(symbol, minute) of every slide step that shares a window with a tick that came late for one.

    ``ticks`` may hold invalid and repeated ticks; these only add minutes.
    """
    step, length = params.sliding_step_seconds, params.sliding_seconds
    closes = F.unix_micros(floor_time(F.col("time"), step)) + F.lit((step + params.watermark_seconds) * 1_000_000)
    late = ticks.where(F.unix_micros("published_at") > closes)
    around = F.sequence(F.lit(1 - length // step), F.lit(length // step - 1))
    minutes = late.select(F.upper(F.trim("symbol")).alias("symbol"), floor_time(F.col("time"), step).alias("at"), F.explode(around).alias("by"))
    minute = F.timestamp_micros(F.unix_micros("at") + F.col("by") * F.lit(step * 1_000_000))
    return minutes.select("symbol", minute.alias("minute")).distinct()


def with_late_ticks(ticks: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """The windows of both kinds that have late ticks, over all their ticks, with ``late_count``."""
    s, length, step = params.tumbling_seconds, params.sliding_seconds, params.sliding_step_seconds
    late = _late_for(ticks, s, s, TUMBLING_1M, params).unionByName(_late_for(ticks, length, step, SLIDING_5M, params))
    key = ["symbol", "window_type", "window_start"]
    return tumbling_and_sliding(ticks, params).join(late.groupBy(*key).agg(F.count("*").alias("late_count")), key)


def spread_baseline(ticks: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Mean spread_bps per symbol over 300-s windows sliding by 30 s."""
    length, step = params.spread_window_seconds, params.spread_slide_seconds
    merged = merge_panes(panes(ticks, step), length, step)
    return merged.select(
        "symbol",
        "window_start",
        F.timestamp_micros(F.unix_micros("window_start") + F.lit(length * 1_000_000)).alias("window_end"),
        (F.col("s_spread") / F.col("n")).alias("avg_spread_bps"),
        F.col("n").cast("bigint").alias("sample_count"),
    )
