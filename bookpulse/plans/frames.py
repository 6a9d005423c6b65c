"""Queries over captured depth frames: decoding, cleaning, metrics, bars, throttle.

Every public function takes ``(spark, root, **params)`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookpulse.config import DEFAULT, Params
from bookpulse.operators import books as BK
from bookpulse.operators import downsample as D
from bookpulse.operators import sequence
from bookpulse.session import checkpoint_base
from bookpulse.sources import frames as FR
from bookpulse.sources import tables as T


def _frames(spark: SparkSession, root: str) -> DataFrame:
    return T.depth_frames(spark, root)


def feed_scan(spark: SparkSession, root: str) -> DataFrame:
    """Frames of the configured symbols whose payload is valid JSON, symbol normalised."""
    return FR.feed_scan(_frames(spark, root), T.watchlist(spark, root))


def parse_depth_frames(spark: SparkSession, root: str) -> DataFrame:
    return BK.parse_depth_frames(_frames(spark, root))


def undecodable_frame_count(spark: SparkSession, root: str) -> DataFrame:
    """How many frames are not a JSON object with both sides (counted, never fatal)."""
    flagged = BK.decode_flags(_frames(spark, root))
    return flagged.groupBy().agg(
        F.count(F.lit(1)).alias("frames"),
        F.count_if(F.col("decodable")).alias("decoded"),
        F.count_if(~F.col("decodable")).alias("undecodable"),
    )


def clean_book_levels(spark: SparkSession, root: str) -> DataFrame:
    return BK.clean_book_levels(_frames(spark, root))


def sort_book_sides(spark: SparkSession, root: str) -> DataFrame:
    return BK.sort_book_sides(_frames(spark, root))


def stamp_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return BK.stamp_snapshots(_frames(spark, root))


def validate_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return BK.validate_snapshots(_frames(spark, root))


def validate_ticks_strict(spark: SparkSession, root: str, params: Params = DEFAULT) -> DataFrame:
    return BK.validate_ticks_strict(_frames(spark, root), params)


def book_metrics(spark: SparkSession, root: str, params: Params = DEFAULT) -> DataFrame:
    """The eighteen per-book metrics for every cleaned depth frame."""
    return BK.book_metrics(_frames(spark, root), params)


def _metric_columns(spark: SparkSession, root: str, params: Params, columns: list[str]) -> DataFrame:
    """Selected per-book metrics; the unused formulas are pruned from the plan."""
    return BK.book_metrics(_frames(spark, root), params).select("frame_id", "symbol", "time", *columns)


def depth_volumes(spark: SparkSession, root: str, params: Params = DEFAULT) -> DataFrame:
    """Summed volume of the first ``depth`` levels per side and their total (books
    with no volume at all give no row)."""
    return _metric_columns(spark, root, params, ["bid_volume", "ask_volume", "total_volume"])


def imbalance_ratio(spark: SparkSession, root: str, params: Params = DEFAULT) -> DataFrame:
    """(bid volume - ask volume) / total volume of every book."""
    return _metric_columns(spark, root, params, ["bid_volume", "ask_volume", "imbalance_ratio"])


def weighted_imbalance(spark: SparkSession, root: str, params: Params = DEFAULT) -> DataFrame:
    """Imbalance with the volume of the i-th level (1-based) weighted by 1 / i."""
    return _metric_columns(spark, root, params, ["weighted_imbalance"])


def top_of_book(spark: SparkSession, root: str, params: Params = DEFAULT) -> DataFrame:
    """Best bid and ask with their volumes, and the mid price."""
    return _metric_columns(
        spark, root, params, ["best_bid", "best_ask", "best_bid_volume", "best_ask_volume", "mid_price"]
    )


def spread(spark: SparkSession, root: str, params: Params = DEFAULT) -> DataFrame:
    """Absolute spread and spread in basis points of the mid (0 when the mid is not positive)."""
    return _metric_columns(spark, root, params, ["best_bid", "best_ask", "mid_price", "spread_abs", "spread_bps"])


def vtob_ratio(spark: SparkSession, root: str, params: Params = DEFAULT) -> DataFrame:
    """Share of the book's volume resting at the touch (best bid plus best ask volume)."""
    return _metric_columns(
        spark, root, params, ["best_bid_volume", "best_ask_volume", "total_volume", "vtob_ratio"]
    )


def distance_weighted_imbalance(spark: SparkSession, root: str, params: Params = DEFAULT) -> DataFrame:
    ticks = BK.strict_ticks(_frames(spark, root), params)
    return ticks.select(
        "frame_id", "symbol", "time", F.col("weighted_imbalance").alias("distance_weighted_imbalance")
    )


def cumulative_depth(spark: SparkSession, root: str) -> DataFrame:
    return BK.cumulative_depth(_frames(spark, root))


def book_summary(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Latest cleaned book per symbol: top of book, mid, spread and age at ``as_of``."""
    books = BK.books(_frames(spark, root))
    end = books.select(F.max("time")).scalar() if as_of is None else F.lit(as_of).cast("timestamp")
    latest = books.groupBy("symbol").agg(
        F.max_by(F.struct("time", "bids", "asks"), F.struct("time", "frame_id")).alias("b")
    )
    bid = F.col("b.bids")[0]["price"]
    ask = F.col("b.asks")[0]["price"]
    mid = (bid + ask) / 2
    return latest.select(
        "symbol",
        F.col("b.time").alias("time"),
        bid.alias("best_bid"),
        ask.alias("best_ask"),
        mid.alias("mid_price"),
        (ask - bid).alias("spread_abs"),
        ((ask - bid) / mid * 10000).alias("spread_bps"),
        ((F.unix_micros(end) - F.unix_micros(F.col("b.time"))) / F.lit(1_000_000.0)).alias("age_seconds"),
    )


def snapshot_throttle(
    spark: SparkSession,
    root: str,
    interval_seconds: float = DEFAULT.snapshot_interval_seconds,
) -> DataFrame:
    """Books the latest-book cache stores: first per symbol, then each next one at
    least ``interval_seconds`` after the last kept one."""
    books = BK.cleaned(_frames(spark, root)).select("frame_id", "symbol", "time")
    if interval_seconds <= 0:
        return books
    # Repeated frames share (time, frame_id): only the first copy can be kept.
    distinct_books = books.dropDuplicates(["frame_id", "symbol", "time"])
    # The three decoded columns are written once: the passes of the throttle then
    # read them instead of decoding the payloads again.
    checkpoint_base(spark)
    decoded = distinct_books.checkpoint()
    return sequence.greedy_keep(decoded, ["symbol"], "time", ["frame_id"], interval_seconds)


def downsample_job(spark: SparkSession, root: str, params: Params = DEFAULT) -> DataFrame:
    """One-minute bars of strictly accepted ticks, rounded to 6 places."""
    return D.bars(BK.strict_ticks(_frames(spark, root), params), params)


def downsample_rejected_count(spark: SparkSession, root: str, params: Params = DEFAULT) -> DataFrame:
    """Ticks rejected by the strict check (decoded frames only)."""
    checked = BK.strict_checked(_frames(spark, root), params)
    return checked.groupBy().agg(
        F.count_if(F.col("accepted")).alias("accepted"),
        F.count_if(~F.col("accepted")).alias("rejected"),
    )


def downsample_compact(spark: SparkSession, root: str, params: Params = DEFAULT) -> DataFrame:
    return D.compact_bars(BK.strict_ticks(_frames(spark, root), params), params)


def downsample_summary(spark: SparkSession, root: str, params: Params = DEFAULT) -> DataFrame:
    return D.summary(BK.strict_ticks(_frames(spark, root), params), params)


def execution_cost_job(spark: SparkSession, root: str, sizes: tuple[int, ...] = (1_000, 10_000, 100_000)) -> DataFrame:
    """Per symbol, side and order size: how many books could fill the order, and its mean cost against the mid."""
    return BK.order_costs(_frames(spark, root), sizes).groupBy("symbol", "side", "size").agg(
        F.count("*").alias("books"),
        F.avg(F.col("filled").cast("double")).alias("filled_share"),
        F.avg("cost_bps").alias("avg_cost_bps"),
    )
