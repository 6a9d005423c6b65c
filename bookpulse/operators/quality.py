"""Table-wide validation and redelivery removal for stored metrics, windows and alerts.

Each validator adds ``is_valid`` and ``reasons`` (each failed rule once,
empty when valid) in one projection, so valid rows and quarantined rows come
from the same scan.  Dedup keeps the earliest delivery per key with a
``min_by`` aggregate: each map task keeps one row per key before the shuffle,
so even a group of copies holding a large share of the table shuffles as one row
per task.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bookpulse.config import ALERT_TYPES, SEVERITIES, SIDES
from bookpulse.functions.book import finite, finite_positive, norm_symbol


def _reasons(*rules: tuple[Column, str]) -> Column:
    """Array of the labels whose failure condition is true (nulls count as failures)."""
    return F.array_compact(
        F.array(*[F.when(F.coalesce(bad, F.lit(True)), F.lit(label)) for bad, label in rules])
    )


def _optional(x: Column, ok: Column) -> Column:
    """Failure condition of a rule that applies only when ``x`` is present."""
    return x.isNotNull() & ~F.coalesce(ok, F.lit(False))


def _in_unit(x: Column, low: float) -> Column:
    return finite(x) & (x >= low) & (x <= 1.0)


def metric_reasons() -> Column:
    c = F.col
    sym = F.trim(c("symbol"))
    return _reasons(
        (c("time").isNull(), "time missing"),
        (sym.isNull() | (sym == ""), "symbol blank"),
        (~finite_positive(c("mid_price")), "mid_price not > 0"),
        (~finite_positive(c("best_bid")), "best_bid not > 0"),
        (~finite_positive(c("best_ask")), "best_ask not > 0"),
        (~_in_unit(c("imbalance_ratio"), -1.0), "imbalance_ratio outside [-1, 1]"),
        (~(finite(c("bid_volume")) & (c("bid_volume") >= 0)), "bid_volume negative"),
        (~(finite(c("ask_volume")) & (c("ask_volume") >= 0)), "ask_volume negative"),
        (~(finite(c("spread_bps")) & (c("spread_bps") >= 0)), "spread_bps negative"),
        (_optional(c("weighted_imbalance"), _in_unit(c("weighted_imbalance"), -1.0)),
         "weighted_imbalance outside [-1, 1]"),
        (_optional(c("total_volume"), finite(c("total_volume")) & (c("total_volume") >= 0)),
         "total_volume negative"),
        (_optional(c("spread_abs"), finite(c("spread_abs")) & (c("spread_abs") >= 0)),
         "spread_abs negative"),
        (_optional(c("best_bid_volume"), finite(c("best_bid_volume")) & (c("best_bid_volume") >= 0)),
         "best_bid_volume negative"),
        (_optional(c("best_ask_volume"), finite(c("best_ask_volume")) & (c("best_ask_volume") >= 0)),
         "best_ask_volume negative"),
        (_optional(c("vtob_ratio"), _in_unit(c("vtob_ratio"), 0.0)), "vtob_ratio outside [0, 1]"),
        (_optional(c("imbalance_velocity"), finite(c("imbalance_velocity"))),
         "imbalance_velocity not finite"),
        (_optional(c("depth_levels"), c("depth_levels") >= 1), "depth_levels below 1"),
    )


def check_metrics(metrics: DataFrame) -> DataFrame:
    """Add ``is_valid`` and ``reasons``; ``symbol`` is trimmed and upper-cased."""
    return (
        metrics.withColumn("reasons", metric_reasons())
        .withColumn("is_valid", F.size("reasons") == 0)
        .withColumn("symbol", norm_symbol(F.col("symbol")))
    )


def split_valid(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows, quarantined rows with reasons) from a checked DataFrame."""
    return checked.where(F.col("is_valid")), checked.where(~F.col("is_valid"))


def earliest_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str], last: bool = False) -> DataFrame:
    """One row per key: the first by the ``order`` columns (the last with ``last``).

    Nulls in key columns match each other; a null order value sorts first.  The
    pick is an aggregate, so map tasks keep one row per key before the shuffle
    and a key repeated on a large share of the rows never lands whole in one task.
    """
    pick = F.max_by if last else F.min_by
    row = F.struct(*[F.col(c) for c in df.columns])
    rank = F.struct(*[F.col(c) for c in order])
    return df.groupBy(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(key)]).agg(
        pick(row, rank).alias("_row")
    ).select("_row.*")


DELIVERY_KEY = ("symbol", "time", "update_id", "mid_price")


def valid_ticks(tick_metrics: DataFrame) -> DataFrame:
    """Valid ticks with redeliveries of (symbol, time, update_id, mid_price) counted once."""
    valid, _ = split_valid(check_metrics(tick_metrics))
    return earliest_per_key(valid, DELIVERY_KEY, ["seq"]).drop("reasons", "is_valid")


def dedup_metrics(tick_metrics: DataFrame) -> DataFrame:
    """Earliest delivery per (symbol, time, update_id, mid_price), symbol as stored."""
    return earliest_per_key(tick_metrics, DELIVERY_KEY, ["seq"])


def dedup_windows(window_stats: DataFrame) -> DataFrame:
    """Earliest delivery per (symbol, window_type, window_start, window_end) as stored."""
    key = ("symbol", "window_type", "window_start", "window_end")
    return earliest_per_key(window_stats, key, ["seq"])


# ------------------------------------------------------------------ windows


def normalize_windows(window_stats: DataFrame) -> DataFrame:
    """Symbol trimmed and upper-cased, type trimmed, time defaulted, duration resolved."""
    c = F.col
    span = F.unix_seconds(c("window_end")) - F.unix_seconds(c("window_start"))
    cols = window_stats.columns
    duration = F.coalesce(c("window_duration_seconds"), c("window_duration"), span)
    if "window_duration" not in cols:
        duration = F.coalesce(c("window_duration_seconds"), span)
    return (
        window_stats.withColumn("symbol", norm_symbol(c("symbol")))
        .withColumn("window_type", F.trim(c("window_type")))
        .withColumn("time", F.coalesce(c("time"), c("window_end")))
        .withColumn("window_duration_seconds", duration.cast("bigint"))
    )


def window_reasons() -> Column:
    c = F.col

    def nonneg(name):
        return (_optional(c(name), finite(c(name)) & (c(name) >= 0)), f"{name} negative")

    def unit(name):
        return (_optional(c(name), _in_unit(c(name), -1.0)), f"{name} outside [-1, 1]")

    return _reasons(
        (c("symbol").isNull() | (c("symbol") == ""), "symbol blank"),
        (c("window_type").isNull() | (c("window_type") == ""), "window_type blank"),
        (~(c("window_end") >= c("window_start")), "window_end before window_start"),
        (~(c("window_duration_seconds") >= 1), "duration below 1"),
        (~(c("sample_count") >= 0), "sample_count negative"),
        (_optional(c("avg_mid_price"), finite_positive(c("avg_mid_price"))), "avg_mid_price not > 0"),
        unit("avg_imbalance"),
        unit("min_imbalance"),
        unit("max_imbalance"),
        nonneg("avg_spread_bps"),
        nonneg("min_spread_bps"),
        nonneg("max_spread_bps"),
        nonneg("avg_bid_volume"),
        nonneg("avg_ask_volume"),
        nonneg("avg_total_volume"),
        nonneg("total_bid_volume"),
        nonneg("total_ask_volume"),
        nonneg("total_volume"),
    )


def check_windows(window_stats: DataFrame) -> DataFrame:
    return (
        normalize_windows(window_stats)
        .withColumn("reasons", window_reasons())
        .withColumn("is_valid", F.size("reasons") == 0)
    )


# ------------------------------------------------------------------- alerts


def alert_reasons() -> Column:
    c = F.col
    return _reasons(
        (~c("alert_type").isin(*ALERT_TYPES), "unknown alert_type"),
        (~c("severity").isin(*SEVERITIES), "unknown severity"),
        (c("message").isNull() | (F.length(c("message")) == 0), "message empty"),
        (~finite(c("metric_value")), "metric_value not finite"),
        (_optional(c("mid_price"), finite_positive(c("mid_price"))), "mid_price not > 0"),
        (_optional(c("imbalance_ratio"), _in_unit(c("imbalance_ratio"), -1.0)),
         "imbalance_ratio outside [-1, 1]"),
        (_optional(c("side"), c("side").isin(*SIDES)), "unknown side"),
    )


def check_alerts(alert_log: DataFrame) -> DataFrame:
    return (
        alert_log.withColumn("reasons", alert_reasons())
        .withColumn("is_valid", F.size("reasons") == 0)
        .withColumn(
            "is_critical",
            F.col("is_valid") & F.coalesce(F.col("severity") == "CRITICAL", F.lit(False)),
        )
        .withColumn(
            "is_high_or_critical",
            F.col("is_valid") & F.coalesce(F.col("severity").isin("HIGH", "CRITICAL"), F.lit(False)),
        )
    )
