"""Queries and jobs over the stored per-book metrics (``tick_metrics``).

Every public function takes ``(spark, root, **params)`` and returns a lazy
DataFrame; ``root`` is the folder holding the tables.  ``as_of`` defaults to
the table's maximum time as a scalar subquery, so the plan stays one query.
"""

from __future__ import annotations

from datetime import datetime
from typing import Optional

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bookpulse.config import DEFAULT, Params
from bookpulse.functions.book import norm_symbol
from bookpulse.operators import alerts as A
from bookpulse.operators import quality as Q
from bookpulse.operators import sequence
from bookpulse.operators import topk
from bookpulse.operators import windows as W
from bookpulse.sources import tables as T


def as_of_or_max(df: DataFrame, as_of, column: str = "time") -> Column:
    """``as_of`` as a literal, or the column's maximum as a scalar subquery."""
    if as_of is None:
        return df.select(F.max(column)).scalar()
    return F.lit(as_of).cast("timestamp")


def _ticks(spark: SparkSession, root: str) -> DataFrame:
    return T.tick_metrics(spark, root)


def valid(spark: SparkSession, root: str) -> DataFrame:
    return Q.valid_ticks(_ticks(spark, root))


def row_parts(spark: SparkSession, root: str, max_bucket_rows: int = sequence.MAX_BUCKET_ROWS) -> int | None:
    """Row-count buckets for the ordered passes over valid ticks when a stored
    symbol-hour holds more than ``max_bucket_rows`` rows, else None.

    Valid ticks are a subset of the stored rows under the same normalised symbol
    and time, so the stored table's counts bound theirs (the spread baselines
    joined into the pass add at most 120 rows a symbol-hour).  Counting them
    reads two columns of the stored table.
    """
    stored = _ticks(spark, root).where(F.col("time").isNotNull())
    keys = stored.select(norm_symbol(F.col("symbol")).alias("symbol"), "time")
    return sequence.row_parts_for(keys, ["symbol"], "time", sequence.DEFAULT_BUCKET_SECONDS, max_bucket_rows)


# ------------------------------------------------------------- validation


def validate_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Every stored metric row with its outcome and the reasons it failed."""
    checked = Q.check_metrics(_ticks(spark, root))
    return checked.select("seq", "time", "symbol", "is_valid", "reasons")


def quarantined_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Only the rejected metric rows, with reasons."""
    _, bad = Q.split_valid(Q.check_metrics(_ticks(spark, root)))
    return bad


def dedup_metrics(spark: SparkSession, root: str) -> DataFrame:
    return Q.dedup_metrics(_ticks(spark, root)).select(
        "seq", "time", "symbol", "mid_price", "update_id", "imbalance_ratio",
        "spread_bps", "total_volume", "published_at",
    )


# ---------------------------------------------------------------- windows


def windows_tumbling_1m(spark: SparkSession, root: str, params: Params = DEFAULT) -> DataFrame:
    """One-minute tumbling window aggregates of valid ticks per symbol."""
    return W.tumbling(valid(spark, root), params)


def windows_sliding_5m(spark: SparkSession, root: str, params: Params = DEFAULT) -> DataFrame:
    """Five-minute windows sliding by one minute over valid ticks per symbol."""
    return W.sliding(valid(spark, root), params)


def windows_union(spark: SparkSession, root: str, params: Params = DEFAULT) -> DataFrame:
    """Both window streams as one bag, told apart by ``window_type``.  The valid
    ticks are aggregated once into one-minute panes that serve as the tumbling
    windows and are merged into the sliding ones."""
    return W.tumbling_and_sliding(valid(spark, root), params)


def spread_baseline(spark: SparkSession, root: str, params: Params = DEFAULT) -> DataFrame:
    """Mean spread per symbol over 300-s windows sliding by 30 s: the spread-alert baseline."""
    return W.spread_baseline(valid(spark, root), params)


# ---------------------------------------------------------------- alerts


_ALERT_OUT = [
    "time", "symbol", "alert_type", "severity", "metric_value", "threshold_value", "imbalance_ratio", "seq",
]


def alert_extreme_imbalance(spark: SparkSession, root: str, params: Params = DEFAULT) -> DataFrame:
    """Stateless extreme-imbalance alerts on every valid tick, no cooldown."""
    return A.detect(valid(spark, root), A.extreme_alert(params)).select(*_ALERT_OUT)


def alert_imbalance_flip(
    spark: SparkSession, root: str, max_bucket_rows: int = sequence.MAX_BUCKET_ROWS
) -> DataFrame:
    """Sign flips of imbalance between consecutive valid ticks of a symbol."""
    prev = A.with_previous_tick(valid(spark, root), row_parts=row_parts(spark, root, max_bucket_rows))
    out = prev.select(A.flip_alert().alias("a"), A.flip_direction().alias("direction"))
    return out.where(F.col("a").isNotNull()).select(*[f"a.{c}" for c in _ALERT_OUT], "direction")


def alert_velocity_spike(
    spark: SparkSession, root: str, params: Params = DEFAULT, max_bucket_rows: int = sequence.MAX_BUCKET_ROWS
) -> DataFrame:
    """Imbalance moving faster than the threshold between consecutive valid ticks."""
    prev = A.with_previous_tick(valid(spark, root), row_parts=row_parts(spark, root, max_bucket_rows))
    return A.detect(prev, A.velocity_alert(params)).select(*_ALERT_OUT)


def alert_spread_widening(
    spark: SparkSession, root: str, params: Params = DEFAULT, max_bucket_rows: int = sequence.MAX_BUCKET_ROWS
) -> DataFrame:
    """Spread above the multiplier times the latest closed five-minute baseline."""
    ctx = A.with_context(valid(spark, root), params, row_parts=row_parts(spark, root, max_bucket_rows))
    out = ctx.select(A.spread_alert(params).alias("a"), F.col("baseline"))
    return out.where(F.col("a").isNotNull()).select(*[f"a.{c}" for c in _ALERT_OUT], "baseline")


def alerts_union(
    spark: SparkSession, root: str, params: Params = DEFAULT, max_bucket_rows: int = sequence.MAX_BUCKET_ROWS
) -> DataFrame:
    """All detector alerts over valid ticks as one bag, before rate limiting."""
    parts = row_parts(spark, root, max_bucket_rows)
    return A.all_alerts(valid(spark, root), params, row_parts=parts).select(
        "seq", "time", "symbol", "alert_type", "severity", "metric_value"
    )


def imbalance_velocity(
    spark: SparkSession, root: str, max_bucket_rows: int = sequence.MAX_BUCKET_ROWS
) -> DataFrame:
    """Signed change of imbalance per second from the symbol's previous valid tick."""
    prev = A.with_previous_tick(valid(spark, root), row_parts=row_parts(spark, root, max_bucket_rows))
    dt = (F.unix_micros("time") - F.unix_micros("prev_tick.time")) / F.lit(1_000_000.0)
    velocity = F.when(
        F.col("prev_tick").isNotNull() & (dt != 0),
        (F.col("imbalance_ratio") - F.col("prev_tick.imbalance_ratio")) / dt,
    )
    return prev.select("seq", "symbol", "time", velocity.alias("imbalance_velocity"))


# ------------------------------------------------------------ dashboards


def _known(df: DataFrame) -> DataFrame:
    return df.where(F.col("time").isNotNull() & F.col("symbol").isNotNull())


def latest_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Newest stored metric record per symbol (greatest time, then seq)."""
    df = _known(_ticks(spark, root))
    top = topk.top_k(df, ["symbol"], [F.col("time").desc(), F.col("seq").desc()], 1)
    return top.select(
        "symbol", "seq", "time", "mid_price", "imbalance_ratio", "spread_bps", "total_volume", "update_id"
    )


def recent_metrics(
    spark: SparkSession, root: str, limit: int = 100, symbol: Optional[str] = None
) -> DataFrame:
    """Newest ``limit`` metric records, overall or for one symbol (exact match)."""
    df = _ticks(spark, root).where(F.col("time").isNotNull())
    if symbol is not None:
        df = df.where(F.col("symbol") == symbol)
    return topk.ranked_limit(df, [F.col("time").desc(), F.col("seq").desc()], limit).select(
        "rank", "seq", "time", "symbol", "mid_price", "imbalance_ratio"
    )


def series_raw(
    spark: SparkSession,
    root: str,
    start: Optional[datetime] = None,
    end: Optional[datetime] = None,
    symbol: Optional[str] = None,
) -> DataFrame:
    """Raw ticks in an inclusive time range, ascending (the fallback series)."""
    df = _ticks(spark, root).where(F.col("time").isNotNull())
    if start is not None:
        df = df.where(F.col("time") >= F.lit(start).cast("timestamp"))
    if end is not None:
        df = df.where(F.col("time") <= F.lit(end).cast("timestamp"))
    if symbol is not None:
        df = df.where(F.col("symbol") == symbol)
    return df.select(
        "seq", "symbol", "time", "mid_price", "imbalance_ratio", "spread_bps", "total_volume"
    ).orderBy("time", "seq")


def symbol_statistics(
    spark: SparkSession, root: str, hours: float = 1, as_of=None
) -> DataFrame:
    """Per symbol over the last ``hours``: weighted-imbalance mean and deviation, means, count."""
    df = _ticks(spark, root)
    end = as_of_or_max(df, as_of)
    start = end - F.make_dt_interval(secs=F.lit(float(hours) * 3600))
    rows = df.where(F.col("symbol").isNotNull() & (F.col("time") >= start) & (F.col("time") <= end))
    return rows.groupBy("symbol").agg(
        F.avg("weighted_imbalance").alias("avg_imbalance"),
        F.stddev_samp("weighted_imbalance").alias("stddev_imbalance"),
        F.avg("spread_bps").alias("avg_spread"),
        F.avg("total_volume").alias("avg_volume"),
        F.count(F.lit(1)).alias("sample_count"),
    )


def symbol_summary(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Per symbol over the last hour: last values and time, and the update count."""
    df = _ticks(spark, root)
    end = as_of_or_max(df, as_of)
    rows = df.where(
        F.col("symbol").isNotNull()
        & (F.col("time") > end - F.expr("INTERVAL 1 HOUR"))
        & (F.col("time") <= end)
    )
    last = F.max_by(
        F.struct("mid_price", "weighted_imbalance", "spread_bps", "total_volume", "time"),
        F.struct("time", "seq"),
    )
    return rows.groupBy("symbol").agg(last.alias("l"), F.count(F.lit(1)).alias("update_count")).select(
        "symbol",
        F.col("l.time").alias("last_time"),
        F.col("l.mid_price").alias("mid_price"),
        F.col("l.weighted_imbalance").alias("weighted_imbalance"),
        F.col("l.spread_bps").alias("spread_bps"),
        F.col("l.total_volume").alias("total_volume"),
        "update_count",
    )


def ohlc_1m(spark: SparkSession, root: str) -> DataFrame:
    """Minute bars of stored metrics: mid OHLC, weighted-imbalance moments, volume, spread."""
    df = _known(_ticks(spark, root)).withColumn("bucket", W.floor_time(F.col("time"), 60))
    order = F.struct("time", "seq")
    return df.groupBy("symbol", "bucket").agg(
        F.min_by("mid_price", order).alias("open"),
        F.max("mid_price").alias("high"),
        F.min("mid_price").alias("low"),
        F.max_by("mid_price", order).alias("close"),
        F.avg("weighted_imbalance").alias("avg_weighted_imbalance"),
        F.stddev_samp("weighted_imbalance").alias("stddev_weighted_imbalance"),
        F.min("weighted_imbalance").alias("min_weighted_imbalance"),
        F.max("weighted_imbalance").alias("max_weighted_imbalance"),
        F.avg("total_volume").alias("avg_volume"),
        F.max("total_volume").alias("max_volume"),
        F.avg("spread_bps").alias("avg_spread_bps"),
        F.min("spread_bps").alias("min_spread_bps"),
        F.max("spread_bps").alias("max_spread_bps"),
        F.count(F.lit(1)).alias("sample_count"),
    )


def pressure_labels(spark: SparkSession, root: str) -> DataFrame:
    """BUY / SELL / NEUTRAL pressure label and dashboard gauge position per record."""
    x = F.col("imbalance_ratio")
    df = _ticks(spark, root).where(x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    gauge = (F.least(F.greatest(x, F.lit(-1.0)), F.lit(1.0)) + 1) / 2
    return df.select(
        "seq",
        F.when(x > 0.05, "BUY").when(x < -0.05, "SELL").otherwise("NEUTRAL").alias("label"),
        gauge.alias("gauge"),
    ).withColumn(
        "zone",
        F.when(F.col("gauge") < 0.335, "SELL").when(F.col("gauge") > 0.665, "BUY").otherwise("NEUTRAL"),
    )


def price_at_time(spark: SparkSession, root: str, instants=None) -> DataFrame:
    """Forward as-of: per symbol and instant, the first record at or after the instant.

    Instants are a short parameter list.  All of them are answered in one scan
    and one aggregate: per instant, a ``min_by`` over (time, seq) of the rows at
    or after it (partial per map task); the answers are then unpivoted into one
    row per symbol and instant.  A symbol with no record after an instant gives
    no row for it.
    """
    df = _known(_ticks(spark, root))
    if instants is None:
        inst_cols = [as_of_or_max(df, None) - F.expr("INTERVAL 24 HOURS")]
    else:
        inst_cols = [F.lit(t).cast("timestamp") for t in instants]
    value = F.struct("time", "mid_price", "best_bid", "best_ask")
    hits = [
        F.min_by(value, F.when(F.col("time") >= inst, F.struct("time", "seq"))).alias(f"_h{i}")
        for i, inst in enumerate(inst_cols)
    ]
    answers = df.groupBy("symbol").agg(*hits)
    per_instant = F.array(
        *[F.struct(inst.alias("instant"), F.col(f"_h{i}").alias("h")) for i, inst in enumerate(inst_cols)]
    )
    return (
        answers.select("symbol", F.inline(per_instant))
        .where(F.col("h").isNotNull())
        .select(
            "symbol",
            "instant",
            F.col("h.time").alias("time"),
            F.col("h.mid_price").alias("mid_price"),
            F.col("h.best_bid").alias("best_bid"),
            F.col("h.best_ask").alias("best_ask"),
        )
    )


def active_symbols(spark: SparkSession, root: str, as_of=None, ttl_seconds: int = 60) -> DataFrame:
    """Sorted symbols with a metric record still alive (``ttl_seconds``) at ``as_of``."""
    df = _ticks(spark, root).where(F.col("time").isNotNull())
    end = as_of_or_max(df, as_of)
    sym = F.upper(F.trim(F.col("symbol")))
    alive = df.where(
        (F.col("time") <= end) & (F.col("time") + F.make_dt_interval(secs=F.lit(ttl_seconds)) > end)
    ).select(sym.alias("symbol")).where(F.col("symbol") != "").distinct()
    return alive.select(
        "symbol", F.row_number().over(Window.orderBy("symbol")).cast("int").alias("rank")
    )


def latest_state(spark: SparkSession, root: str, as_of=None, ttl_seconds: int = 60) -> DataFrame:
    """Live cache view: newest record per symbol, reported while ``time + ttl > as_of``."""
    df = _ticks(spark, root).where(F.col("time").isNotNull())
    end = as_of_or_max(df, as_of)
    df = df.withColumn("symbol", F.upper(F.trim(F.col("symbol")))).where(
        (F.col("symbol") != "") & (F.col("time") <= end)
    )
    newest = F.max_by(
        F.struct("time", "mid_price", "imbalance_ratio", "weighted_imbalance", "spread_bps",
                 "total_volume", "update_id"),
        F.struct("time", "seq"),
    )
    state = df.groupBy("symbol").agg(newest.alias("s")).select("symbol", "s.*")
    state = state.withColumn("expires_at", F.col("time") + F.make_dt_interval(secs=F.lit(ttl_seconds)))
    return state.where(F.col("expires_at") > end)


def latest_with_fallback(spark: SparkSession, root: str, as_of=None, ttl_seconds: int = 60) -> DataFrame:
    """Per watched symbol: live state, else the newest stored record, else nulls."""
    ticks = _ticks(spark, root).where(F.col("time").isNotNull())
    end = as_of_or_max(ticks, as_of)
    wanted = T.watched_symbols(T.watchlist(spark, root))
    rows = ticks.withColumn("symbol", F.upper(F.trim(F.col("symbol")))).where(F.col("time") <= end)
    newest = F.max_by(F.struct("time", "mid_price", "imbalance_ratio", "spread_bps"), F.struct("time", "seq"))
    last = rows.groupBy("symbol").agg(newest.alias("n"))
    joined = wanted.join(last, on="symbol", how="left")
    live = F.col("n.time") + F.make_dt_interval(secs=F.lit(ttl_seconds)) > end
    source = F.when(F.col("n").isNull(), "none").when(live, "live").otherwise("stored")
    return joined.select(
        "symbol",
        source.alias("source"),
        F.col("n.time").alias("time"),
        F.col("n.mid_price").alias("mid_price"),
        F.col("n.imbalance_ratio").alias("imbalance_ratio"),
        F.col("n.spread_bps").alias("spread_bps"),
    )

