"""End-to-end jobs: frames to the metrics table, metrics to alerts and windows,
broker records to the three stores, live state, and the metric cards.

Jobs that write take a ``target`` folder (default: a fresh folder under the
session's shared checkpoint folder) and return the table as stored.  Every
write is keyed and idempotent, so a job re-run after a stop adds nothing.
"""

from __future__ import annotations

from typing import Optional

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bookpulse import schemas
from bookpulse.config import DEFAULT, SLIDING_5M, Params
from bookpulse.functions.book import norm_symbol
from bookpulse.operators import alerts as A
from bookpulse.operators import books as BK
from bookpulse.operators import quality as Q
from bookpulse.operators import sequence
from bookpulse.operators import windows as W
from bookpulse.operators.joins import checked_broadcast
from bookpulse.plans import frames as FP
from bookpulse.session import work_dir
from bookpulse.sources import frames as FR
from bookpulse.sources import stores as S
from bookpulse.sources import tables as T
from bookpulse.sources import topics as TP


def _target(spark: SparkSession, name: str, target: Optional[str]) -> str:
    return target or work_dir(spark, name)


def book_metrics_job(
    spark: SparkSession, root: str, params: Params = DEFAULT, target: Optional[str] = None
) -> DataFrame:
    """Depth frames of watched symbols to the stored metrics table, first frame winning
    per (symbol, time).  Running it again (after a stop) adds no duplicate rows."""
    path = _target(spark, "book-metrics", target) + "/metrics"
    frames = FR.feed_scan(T.depth_frames(spark, root), T.watchlist(spark, root))
    metrics = BK.book_metrics(frames, params)
    S.append_first_wins(spark, metrics, path, ["symbol", "time"], ["frame_id"])
    return spark.read.parquet(path).select(*BK.METRIC_OUTPUT)


def alert_job(
    spark: SparkSession,
    root: str,
    params: Params = DEFAULT,
    target: Optional[str] = None,
    max_bucket_rows: int = sequence.MAX_BUCKET_ROWS,
) -> DataFrame:
    """Validated metrics through the four detectors and the cooldown into the alerts table.

    Invalid metric rows are quarantined with reasons.  An alert is stored once for
    its (symbol, alert_type, time), so a re-run adds nothing.
    """
    base = _target(spark, "alerts", target)
    checked = Q.check_metrics(T.tick_metrics(spark, root))
    good, bad = Q.split_valid(checked)
    bad.write.mode("overwrite").parquet(base + "/quarantine")
    ticks = Q.earliest_per_key(good, Q.DELIVERY_KEY, ["seq"]).drop("reasons", "is_valid")
    # The valid ticks and the raised alerts are written once, so the ordered passes
    # can check for a hot (symbol, time bucket) with a cheap scan and cut buckets
    # by row count when one is found.
    ticks = S.written(spark, ticks, base + "/valid-ticks")
    raised = S.written(
        spark, A.all_alerts(ticks, params, max_bucket_rows=max_bucket_rows), base + "/raised"
    )
    rows = A.to_alert_rows(A.cooldown(raised, params))
    S.append_first_wins(spark, rows, base + "/alerts", A.ALERT_KEY, ["id"])
    return spark.read.parquet(base + "/alerts").select(*schemas.ALERT_COLUMNS)


def window_job(
    spark: SparkSession, root: str, params: Params = DEFAULT, target: Optional[str] = None
) -> DataFrame:
    """Validated metrics to 1m tumbling and 5m sliding windows, checked and stored
    first-wins per (time, symbol, window_type)."""
    base = _target(spark, "windows", target)
    ticks = Q.valid_ticks(T.tick_metrics(spark, root))
    out = S.written(spark, W.tumbling_and_sliding(ticks, params), base + "/computed")
    checked = Q.check_windows(out)
    good, bad = Q.split_valid(checked)
    bad.write.mode("overwrite").parquet(base + "/quarantine")
    S.append_first_wins(
        spark, good.drop("reasons", "is_valid"), base + "/windows",
        ["time", "symbol", "window_type"], ["window_start"],
    )
    return spark.read.parquet(base + "/windows").select(*schemas.WINDOW_COLUMNS)


def window_repair_job(
    spark: SparkSession, root: str, params: Params = DEFAULT, target: Optional[str] = None
) -> DataFrame:
    """Restate the windows that were closed before all their ticks had arrived.

    A tick is late for a window when it was published more than the watermark delay
    after the window's end.  Only the minutes around late ticks are aggregated again.
    The restated windows are written to ``{target}/restated`` and replace those of the
    same key in the windows store ``{target}/windows``; all others stay as they are,
    and running the job again changes nothing.
    """
    base = _target(spark, "window-repair", target)
    ticks = T.tick_metrics(spark, root)
    late = W.late_minutes(ticks, params).withColumnRenamed("symbol", "of")
    minute = W.floor_time(F.col("time"), params.sliding_step_seconds)
    near = ticks.join(
        checked_broadcast(late), (norm_symbol(F.col("symbol")) == F.col("of")) & (minute == F.col("minute")), "left_semi"
    )
    restated = W.with_late_ticks(Q.valid_ticks(near), params)
    restated = S.written(spark, restated, base + "/restated")
    S.upsert_last_wins(
        spark, restated.select(*schemas.WINDOW_COLUMNS), base + "/windows", work_dir(spark, "window-repair-staging"),
        ["symbol", "window_type", "window_start"], ["window_end"],
    )
    return restated.select(
        "symbol", "window_type", "window_start", "window_end", "late_count", "sample_count", "avg_mid_price",
        "avg_imbalance", "min_imbalance", "max_imbalance", "avg_spread_bps", "total_volume",
    )


def topic_persist_job(spark: SparkSession, root: str, target: Optional[str] = None) -> DataFrame:
    """Route broker records to the metrics, windows and alerts stores.

    Payloads are normalised, redeliveries dropped (first offset wins per key)
    and each store written with its conflict rule.  Returns rows stored per store.
    """
    base = _target(spark, "topic-persist", target)
    records = T.topic_records(spark, root)
    metrics = TP.metric_payloads(records).where(F.col("accepted")).drop("accepted")
    S.append_first_wins(spark, metrics, base + "/metrics", ["symbol", "time"], ["offset"])
    windows = Q.check_windows(S.written(spark, TP.window_payloads(records), base + "/window-payloads"))
    good, _ = Q.split_valid(windows)
    good = Q.dedup_windows(good).drop("reasons", "is_valid")
    S.append_first_wins(
        spark, good.where(F.col("time").isNotNull()), base + "/windows",
        ["time", "symbol", "window_type"], ["seq"],
    )
    alerts = TP.alert_payloads(records).where(F.col("time").isNotNull() & F.col("symbol").isNotNull())
    alerts = alerts.withColumnRenamed("id", "offset").withColumn(
        "id", A.alert_id(F.col("symbol"), F.col("alert_type"), F.col("time"))
    )
    S.append_first_wins(spark, alerts, base + "/alerts", A.ALERT_KEY, ["offset"])
    parts = [
        spark.read.parquet(f"{base}/{name}").groupBy().agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("store"), "rows")
        for name in ("metrics", "windows", "alerts")
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _as_of(df: DataFrame, as_of, column: str = "time") -> Column:
    return df.select(F.max(column)).scalar() if as_of is None else F.lit(as_of).cast("timestamp")


def latest_state_job(
    spark: SparkSession, root: str, as_of=None, ttl_seconds: int = 60, target: Optional[str] = None
) -> DataFrame:
    """Newest metrics record per symbol kept in a state table (merged by symbol, newest
    wins) and reported while unexpired at ``as_of``.

    Each run merges into a new version of the table under ``target``; earlier
    versions stay as they are."""
    current, path = S.versions(spark, _target(spark, "latest-state", target) + "/state")
    ticks = T.tick_metrics(spark, root).where(F.col("time").isNotNull())
    end = _as_of(ticks, as_of)
    rows = ticks.withColumn("symbol", F.upper(F.trim(F.col("symbol")))).where(
        (F.col("symbol") != "") & (F.col("time") <= end)
    )
    values = ["time", "mid_price", "imbalance_ratio", "weighted_imbalance", "spread_bps",
              "total_volume", "update_id", "seq"]
    newest = rows.groupBy("symbol").agg(
        F.max_by(F.struct(*values), F.struct("time", "seq")).alias("s")
    ).select("symbol", "s.*")
    merged = newest if current is None else spark.read.parquet(current).select(*newest.columns).unionByName(newest)
    state = merged.groupBy("symbol").agg(
        F.max_by(F.struct(*values), F.struct("time", "seq")).alias("s")
    ).select("symbol", "s.*")
    state = state.withColumn("expires_at", F.col("time") + F.make_dt_interval(secs=F.lit(ttl_seconds)))
    state.write.parquet(path)
    return spark.read.parquet(path).where((F.col("expires_at") > end) & (F.col("time") <= end)).select(
        "symbol", "time", "mid_price", "imbalance_ratio", "weighted_imbalance", "spread_bps",
        "total_volume", "update_id", "expires_at",
    )


# Live-state expiry per kind: metrics as configured, window statistics five
# minutes, books twice the snapshot throttle but at least thirty seconds.
STATISTICS_TTL_SECONDS = 300
BOOK_TTL_FLOOR_SECONDS = 30

LIVE_STATE_COLUMNS = [
    "kind", "symbol", "window_type", "time", "mid_price", "imbalance", "spread_bps", "total_volume",
    "expires_at",
]


def _newest_per(df: DataFrame, key: list[str], order: list[str], values: list[Column]) -> DataFrame:
    """One row per key: the values of the row that is last by ``order`` (a partial
    aggregate per map task, so a hot key never gathers its rows in one place)."""
    picked = df.groupBy(*key).agg(F.max_by(F.struct(*values), F.struct(*order)).alias("_v"))
    return picked.select(*key, "_v.*")


def _expiring(df: DataFrame, ttl_seconds: int) -> DataFrame:
    return df.withColumn("expires_at", F.col("time") + F.make_dt_interval(secs=F.lit(ttl_seconds)))


def statistics_entries(spark: SparkSession, root: str) -> DataFrame:
    """The newest stored window statistics per symbol and window type, with their expiry."""
    windows = T.window_stats(spark, root).withColumn("symbol", F.upper(F.trim(F.col("symbol")))).withColumn(
        "time", F.coalesce(F.col("time"), F.col("window_end"))
    ).where(F.col("time").isNotNull() & (F.col("symbol") != ""))
    statistics = _newest_per(
        windows, ["symbol", "window_type"], ["time", "seq"],
        [F.col("time"), F.col("avg_mid_price").alias("mid_price"), F.col("avg_imbalance").alias("imbalance"),
         F.col("avg_spread_bps").alias("spread_bps"), F.col("avg_total_volume").alias("total_volume")],
    )
    return _expiring(statistics.withColumn("kind", F.lit("statistics")), STATISTICS_TTL_SECONDS).select(
        *LIVE_STATE_COLUMNS
    )


def live_state_entries(spark: SparkSession, root: str, params: Params = DEFAULT) -> DataFrame:
    """Every entry the live cache would hold, unexpired or not: the newest metrics
    record per symbol, the newest window statistics per symbol and window type,
    and the newest throttled book per symbol, each with its ``expires_at``."""
    sym = F.upper(F.trim(F.col("symbol")))
    ticks = T.tick_metrics(spark, root).withColumn("symbol", sym).where(
        F.col("time").isNotNull() & (F.col("symbol") != "")
    )
    metrics = _newest_per(
        ticks, ["symbol"], ["time", "seq"],
        [F.col("time"), F.col("mid_price"), F.col("imbalance_ratio").alias("imbalance"),
         F.col("spread_bps"), F.col("total_volume")],
    ).select(F.lit("metrics").alias("kind"), "symbol", F.lit(None).cast("string").alias("window_type"),
             "time", "mid_price", "imbalance", "spread_bps", "total_volume")

    frames = T.depth_frames(spark, root)
    cached = FP.snapshot_throttle(spark, root, params.snapshot_interval_seconds)
    newest_book = _newest_per(cached, ["symbol"], ["time", "frame_id"], [F.col("frame_id"), F.col("time")])
    # Only the books that are shown are decoded for their metrics.
    shown = frames.join(newest_book.select("frame_id").distinct(), "frame_id", "left_semi")
    book_values = BK.book_metrics(shown, params).select(
        "frame_id", "symbol", "time", "mid_price", F.col("imbalance_ratio").alias("imbalance"), "spread_bps",
        "total_volume",
    ).dropDuplicates(["frame_id", "symbol", "time"])
    books = newest_book.join(book_values, on=["frame_id", "symbol", "time"], how="left").select(
        F.lit("books").alias("kind"), "symbol", F.lit(None).cast("string").alias("window_type"), "time",
        "mid_price", "imbalance", "spread_bps", "total_volume",
    )
    book_ttl = max(BOOK_TTL_FLOOR_SECONDS, 2 * params.snapshot_interval_seconds)
    return (
        _expiring(metrics, params.live_ttl_seconds)
        .unionByName(statistics_entries(spark, root))
        .unionByName(_expiring(books, book_ttl))
        .select(*LIVE_STATE_COLUMNS)
    )


def latest_state(spark: SparkSession, root: str, as_of=None, params: Params = DEFAULT) -> DataFrame:
    """The live cache at ``as_of`` (default: the newest entry time): every entry of
    :func:`live_state_entries` that has not expired."""
    entries = live_state_entries(spark, root, params)
    end = _as_of(entries, as_of)
    return entries.where(F.col("expires_at") > end)


def live_statistics(
    spark: SparkSession, root: str, window_type: str = SLIDING_5M, as_of=None, params: Params = DEFAULT
) -> DataFrame:
    """Per symbol, the unexpired window statistics of ``window_type``; when that type
    has none, the newest unexpired statistics of any type."""
    entries = statistics_entries(spark, root)
    stats = entries.where(F.col("expires_at") > _as_of(entries, as_of))
    preferred = F.struct((F.col("window_type") == F.lit(window_type)).alias("wanted"), F.col("time"),
                         F.col("window_type"))
    return stats.groupBy("symbol").agg(
        F.max_by(F.struct(*[c for c in LIVE_STATE_COLUMNS if c != "symbol"]), preferred).alias("s")
    ).select("symbol", "s.*")


def _pct(cur: Column, avg: Column) -> Column:
    """Percent deviation rounded to 2 places; 0 against a zero average, null if either is missing."""
    return (
        F.when(cur.isNull() | avg.isNull(), F.lit(None).cast("double"))
        .when(avg == 0, F.lit(0.0))
        .otherwise(F.round((cur - avg) / F.abs(avg) * 100, 2))
    )


def _newest_window(windows: DataFrame, window_type: str) -> DataFrame:
    rows = windows.where(F.col("window_type") == window_type).withColumn(
        "time", F.coalesce(F.col("time"), F.col("window_end"))
    )
    return rows.groupBy("symbol").agg(
        F.max_by(F.struct("avg_mid_price", "avg_imbalance", "avg_spread_bps", "avg_total_volume"),
                 F.struct("time", "seq")).alias("w")
    )


def _first_at_or_after(ticks: DataFrame, instant: Column) -> DataFrame:
    return ticks.where(F.col("time") >= instant).groupBy("symbol").agg(
        F.min_by("mid_price", F.struct("time", "seq")).alias("prev_mid")
    )


def price_change_24h(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Percent change of the smoothed price against the first tick at or after 24 h ago."""
    ticks = T.tick_metrics(spark, root).where(F.col("time").isNotNull() & F.col("symbol").isNotNull())
    end = _as_of(ticks, as_of)
    cur = _newest_window(T.window_stats(spark, root), SLIDING_5M).select(
        "symbol", F.col("w.avg_mid_price").alias("current_price")
    )
    prev = _first_at_or_after(ticks, end - F.expr("INTERVAL 24 HOURS")).withColumnRenamed(
        "prev_mid", "previous_price"
    )
    joined = cur.join(prev, on="symbol", how="inner").where(
        F.col("current_price").isNotNull() & F.col("previous_price").isNotNull() & (F.col("previous_price") != 0)
    )
    change = (F.col("current_price") - F.col("previous_price")) / F.col("previous_price") * 100
    return joined.select(
        "symbol",
        "current_price",
        "previous_price",
        F.round(change, 2).alias("change_pct"),
        F.when(change >= 0, "up").otherwise("down").alias("direction"),
    )


def metric_vs_window(
    spark: SparkSession, root: str, window_type: str = SLIDING_5M, current: Optional[DataFrame] = None
) -> DataFrame:
    """Deviation of current imbalance, spread and volume from the latest window.

    ``current`` has one row per symbol with ``imbalance_ratio``, ``spread_bps``
    and ``total_volume``; by default it is each symbol's newest tick.
    """
    values = F.struct("imbalance_ratio", "spread_bps", "total_volume")
    if current is None:
        ticks = T.tick_metrics(spark, root).where(F.col("time").isNotNull() & F.col("symbol").isNotNull())
        cur = ticks.groupBy("symbol").agg(F.max_by(values, F.struct("time", "seq")).alias("c"))
    else:
        cur = current.select("symbol", values.alias("c"))
    win = _newest_window(T.window_stats(spark, root), window_type)
    joined = cur.join(win, on="symbol", how="inner")
    return joined.select(
        "symbol",
        _pct(F.col("c.imbalance_ratio"), F.col("w.avg_imbalance")).alias("imbalance_pct"),
        _pct(F.col("c.spread_bps"), F.col("w.avg_spread_bps")).alias("spread_pct"),
        _pct(F.col("c.total_volume"), F.col("w.avg_total_volume")).alias("volume_pct"),
    )


def metric_cards_job(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Per symbol: current metrics, 24 h price change and deviations from the latest
    sliding window."""
    ticks = T.tick_metrics(spark, root).where(F.col("time").isNotNull())
    end = _as_of(ticks, as_of)
    ticks = ticks.withColumn("symbol", F.upper(F.trim(F.col("symbol")))).where(
        F.col("symbol").isNotNull() & (F.col("symbol") != "")
    )
    current = ticks.where(F.col("time") <= end).groupBy("symbol").agg(
        F.max_by(F.struct("time", "mid_price", "imbalance_ratio", "spread_bps", "total_volume"),
                 F.struct("time", "seq")).alias("c")
    ).select("symbol", "c.*")
    prev = _first_at_or_after(ticks, end - F.expr("INTERVAL 24 HOURS"))
    windows = T.window_stats(spark, root).withColumn("symbol", F.upper(F.trim(F.col("symbol"))))
    win = _newest_window(windows, SLIDING_5M)
    joined = current.join(prev, on="symbol", how="left").join(win, on="symbol", how="left")
    price = F.when(
        F.col("prev_mid").isNotNull() & (F.col("prev_mid") != 0),
        F.round((F.col("mid_price") - F.col("prev_mid")) / F.col("prev_mid") * 100, 2),
    )
    return joined.select(
        "symbol",
        "time",
        "mid_price",
        "imbalance_ratio",
        "spread_bps",
        "total_volume",
        price.alias("price_pct"),
        _pct(F.col("imbalance_ratio"), F.col("w.avg_imbalance")).alias("imbalance_pct"),
        _pct(F.col("spread_bps"), F.col("w.avg_spread_bps")).alias("spread_pct"),
        _pct(F.col("total_volume"), F.col("w.avg_total_volume")).alias("volume_pct"),
    )
