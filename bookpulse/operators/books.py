"""Depth frames to order books and per-book metrics.

Every function maps a frames DataFrame ``(frame_id, symbol, received_at,
payload)`` to another DataFrame with narrow transformations only: decoding,
cleaning, sorting and the metric formulas run inside the scan's stage, with
no exchange.  Repeated input rows stay repeated.  Only :func:`order_costs`
shuffles, to count a book once.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookpulse.config import DEFAULT, SNAPSHOT_SOURCE, Params
from bookpulse.functions import book as B
from bookpulse.operators.quality import earliest_per_key


def stage(df: DataFrame) -> DataFrame:
    """A pipeline boundary inside the same task: a one-row generator over the columns.

    Filters placed after it cannot be pushed back through it, and projections
    on either side are not merged, so an expensive column computed before it
    (a JSON parse, a level array) is evaluated once per row and only referenced
    afterwards.  It adds no shuffle and no copy of the data.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def decode(frames: DataFrame) -> DataFrame:
    """Frames whose payload is a JSON object, with both raw sides (null when missing)."""
    df = stage(frames.withColumn("_m", B.payload_map(F.col("payload")))).where(F.col("_m").isNotNull())
    m = F.col("_m")
    df = stage(
        df.withColumn("_b1", B.raw_levels(B.member(m, "bids")))
        .withColumn("_b2", B.raw_levels(B.member(m, "b")))
        .withColumn("_a1", B.raw_levels(B.member(m, "asks")))
        .withColumn("_a2", B.raw_levels(B.member(m, "a")))
    )
    return stage(
        df.withColumn("raw_bids", F.when(F.size("_b1") > 0, F.col("_b1")).otherwise(F.col("_b2")))
        .withColumn("raw_asks", F.when(F.size("_a1") > 0, F.col("_a1")).otherwise(F.col("_a2")))
        .drop("_b1", "_b2", "_a1", "_a2")
    )


def decode_flags(frames: DataFrame) -> DataFrame:
    """Every frame with ``decodable``: a JSON object carrying both sides."""
    df = stage(frames.withColumn("_m", B.payload_map(F.col("payload"))))
    sides = [B.raw_levels(B.member(F.col("_m"), k)) for k in ("bids", "b", "asks", "a")]
    df = stage(df.withColumn("_s", F.array(*sides)))
    s = F.col("_s")
    bids = F.when(F.size(s[0]) > 0, s[0]).otherwise(s[1])
    asks = F.when(F.size(s[2]) > 0, s[2]).otherwise(s[3])
    ok = F.col("_m").isNotNull() & bids.isNotNull() & asks.isNotNull()
    return df.withColumn("decodable", F.coalesce(ok, F.lit(False))).drop("_m", "_s")


def with_sides(frames: DataFrame) -> DataFrame:
    """Decoded frames that carry both sides (possibly empty lists)."""
    return decode(frames).where(F.col("raw_bids").isNotNull() & F.col("raw_asks").isNotNull())


def parse_depth_frames(frames: DataFrame) -> DataFrame:
    """Both sides as sent, every level an array of its items as text."""
    return with_sides(frames).select(
        "frame_id",
        "symbol",
        "received_at",
        F.col("raw_bids").alias("bids"),
        F.col("raw_asks").alias("asks"),
    )


def stamped(frames: DataFrame) -> DataFrame:
    """Decoded frames with event time, update id and normalised symbol; each level
    parsed once into ``_pb`` / ``_pa`` (price, volume, item count)."""
    df = with_sides(frames)
    return stage(
        df.withColumn("time", B.event_time(F.col("payload"), F.col("_m"), F.col("received_at")))
        .withColumn("update_id", B.update_id(F.col("_m")))
        .withColumn("symbol", B.norm_symbol(F.col("symbol")))
        .withColumn("_pb", B.parse_levels(F.col("raw_bids")))
        .withColumn("_pa", B.parse_levels(F.col("raw_asks")))
    )


def stamp_snapshots(frames: DataFrame) -> DataFrame:
    return stamped(frames).select(
        "frame_id",
        "symbol",
        "time",
        "update_id",
        F.lit(SNAPSHOT_SOURCE).alias("source"),
        F.current_timestamp().alias("ingested_at"),
    )


def cleaned(frames: DataFrame) -> DataFrame:
    """Books with malformed and non-positive levels dropped, sent order kept.

    Books left with an empty side are rejected.
    """
    df = stage(
        stamped(frames)
        .withColumn("bids", B.kept_levels(F.col("_pb")))
        .withColumn("asks", B.kept_levels(F.col("_pa")))
    )
    return df.where((F.size("bids") > 0) & (F.size("asks") > 0))


def clean_book_levels(frames: DataFrame) -> DataFrame:
    return cleaned(frames).select("frame_id", "bids", "asks")


def books(frames: DataFrame) -> DataFrame:
    """Cleaned books with bids by price descending and asks ascending (stable)."""
    return stage(
        cleaned(frames)
        .withColumn("bids", B.sort_side(F.col("bids"), descending=True))
        .withColumn("asks", B.sort_side(F.col("asks"), descending=False))
    )


def sort_book_sides(frames: DataFrame) -> DataFrame:
    return books(frames).select("frame_id", "bids", "asks")


METRIC_OUTPUT = [
    "time",
    "symbol",
    "mid_price",
    "best_bid",
    "best_ask",
    "imbalance_ratio",
    "weighted_imbalance",
    "bid_volume",
    "ask_volume",
    "total_volume",
    "spread_bps",
    "spread_abs",
    "vtob_ratio",
    "best_bid_volume",
    "best_ask_volume",
    "imbalance_velocity",
    "depth_levels",
    "update_id",
]


def metrics_from_books(book_df: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """The eighteen per-book liquidity metrics over the first ``depth`` levels.

    Keeps the input's other columns (such as ``frame_id``).  No row when the
    total volume is 0.
    """
    d = params.depth
    bids = F.slice(F.col("bids"), 1, d)
    asks = F.slice(F.col("asks"), 1, d)
    bid_volume = F.col("bid_volume")
    ask_volume = F.col("ask_volume")
    total = F.col("total_volume")
    wb, wa = F.col("_wb"), F.col("_wa")
    best_bid = F.coalesce(F.get(bids, 0)["price"], F.lit(0.0))
    best_ask = F.coalesce(F.get(asks, 0)["price"], F.lit(0.0))
    out = (
        book_df.withColumn("bid_volume", B.side_sum(bids))
        .withColumn("ask_volume", B.side_sum(asks))
        .withColumn("total_volume", bid_volume + ask_volume)
        .where(total != 0)
        .withColumn("_wb", B.side_sum_by_level(bids))
        .withColumn("_wa", B.side_sum_by_level(asks))
        .withColumn("best_bid", best_bid)
        .withColumn("best_ask", best_ask)
        .withColumn("best_bid_volume", F.coalesce(F.get(bids, 0)["volume"], F.lit(0.0)))
        .withColumn("best_ask_volume", F.coalesce(F.get(asks, 0)["volume"], F.lit(0.0)))
        .withColumn("imbalance_ratio", F.try_divide(bid_volume - ask_volume, total))
        .withColumn("weighted_imbalance", F.try_divide(wb - wa, wb + wa))
        .withColumn("mid_price", (F.col("best_bid") + F.col("best_ask")) / 2)
        .withColumn("spread_abs", F.col("best_ask") - F.col("best_bid"))
        .withColumn(
            "spread_bps",
            F.when(
                F.col("mid_price") > 0, F.col("spread_abs") / F.col("mid_price") * 10000
            ).otherwise(F.lit(0.0)),
        )
        .withColumn(
            "vtob_ratio",
            F.try_divide(F.col("best_bid_volume") + F.col("best_ask_volume"), total),
        )
        .withColumn("imbalance_velocity", F.lit(None).cast("double"))
        .withColumn("depth_levels", F.lit(d).cast("bigint"))
        .drop("_wb", "_wa")
    )
    return out


def book_metrics(frames: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Per-frame metrics of every cleaned, sorted book, keyed by ``frame_id``."""
    return metrics_from_books(books(frames), params).select("frame_id", *METRIC_OUTPUT)


# ---------------------------------------------------------------- validation


def validate_snapshots(frames: DataFrame) -> DataFrame:
    """Snapshot model check of every decoded book, before level cleaning.

    ``reasons`` lists each failed rule once; ``is_valid`` is true when it is empty.
    """
    df = stamped(frames)
    reasons = F.array_compact(
        F.array(
            F.when(F.coalesce(F.col("symbol"), F.lit("")) == "", F.lit("blank symbol")),
            F.when(F.size("_pb") == 0, F.lit("no bids")),
            F.when(F.size("_pa") == 0, F.lit("no asks")),
            F.when(~F.forall("_pb", B.parsed_ok), F.lit("bad bid level")),
            F.when(~F.forall("_pa", B.parsed_ok), F.lit("bad ask level")),
        )
    )
    out = df.withColumn("reasons", reasons)
    return out.select("frame_id", "symbol", (F.size("reasons") == 0).alias("is_valid"), "reasons")


def strict_checked(frames: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Strict tick check for bar building, on the first ``depth`` levels as sent.

    The whole tick is rejected when any kept level is bad, a side is empty, a
    side is out of order, or the last kept (worst) bid is at or above the
    first ask; with ``strict_best_bid`` the first bid is compared.  Adds ``accepted`` and, for accepted ticks, typed ``bids``/``asks``.
    """
    d = params.depth
    df = stage(
        stamped(frames)
        .withColumn("_kb", F.slice("_pb", 1, d))
        .withColumn("_ka", F.slice("_pa", 1, d))
    )
    kb, ka = F.col("_kb"), F.col("_ka")
    ok = F.forall(kb, B.parsed_ok) & F.forall(ka, B.parsed_ok) & (F.size(kb) > 0) & (F.size(ka) > 0)
    df = stage(
        df.withColumn("_ok", F.coalesce(ok, F.lit(False)))
        .withColumn("_bp", F.transform(kb, lambda x: x["price"]))
        .withColumn("_ap", F.transform(ka, lambda x: x["price"]))
    )
    bp, ap = F.col("_bp"), F.col("_ap")
    ordered = (bp == F.reverse(F.array_sort(bp))) & (ap == F.array_sort(ap))
    not_crossed = F.element_at(bp, 1 if params.strict_best_bid else -1) < F.element_at(ap, 1)
    accepted = F.col("_ok") & F.coalesce(ordered & not_crossed, F.lit(False))
    return stage(
        df.withColumn("accepted", accepted)
        .withColumn("bids", F.when(F.col("accepted"), B.strip_levels(kb)))
        .withColumn("asks", F.when(F.col("accepted"), B.strip_levels(ka)))
        .drop("_ok", "_bp", "_ap", "_kb", "_ka")
    )


def validate_ticks_strict(frames: DataFrame, params: Params = DEFAULT) -> DataFrame:
    return strict_checked(frames, params).select("frame_id", "symbol", "accepted")


def distance_weighted(bids, asks, mid):
    """Imbalance with each level weighted by max(0, 1 - 2d), d its relative distance from mid."""

    def weighted(side, bid: bool):
        def term(lv):
            dist = (mid - lv["price"]) / mid if bid else (lv["price"] - mid) / mid
            return lv["volume"] * F.greatest(F.lit(0.0), F.lit(1.0) - dist * 2)

        return F.aggregate(side, F.lit(0.0), lambda acc, lv: acc + term(lv))

    wb = weighted(bids, True)
    wa = weighted(asks, False)
    total = wb + wa
    return F.when((mid == 0) | ~(total > 0), F.lit(0.0)).otherwise((wb - wa) / total)


def strict_ticks(frames: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Accepted strict ticks with the per-tick bar inputs.

    Columns: frame_id, symbol, time, mid, imbalance_ratio, spread_bps,
    vtob_ratio, weighted_imbalance.
    """
    df = strict_checked(frames, params).where(F.col("accepted"))
    bids, asks = F.col("bids"), F.col("asks")
    df = stage(
        df.withColumn("_bv", B.side_sum(bids))
        .withColumn("_av", B.side_sum(asks))
        .withColumn("_bb", F.get(bids, 0)["price"])
        .withColumn("_ba", F.get(asks, 0)["price"])
        .withColumn("_top", F.get(bids, 0)["volume"] + F.get(asks, 0)["volume"])
    )
    total = F.col("_bv") + F.col("_av")
    df = stage(df.withColumn("mid", (F.col("_bb") + F.col("_ba")) / 2).withColumn("_tot", total))
    tot = F.col("_tot")
    return df.select(
        "frame_id",
        "symbol",
        "time",
        "mid",
        F.when(tot > 0, (F.col("_bv") - F.col("_av")) / tot).otherwise(0.0).alias("imbalance_ratio"),
        F.when(F.col("mid") == 0, F.lit(0.0))
        .otherwise((F.col("_ba") - F.col("_bb")) / F.col("mid") * 10000)
        .alias("spread_bps"),
        F.when(tot > 0, F.col("_top") / tot).otherwise(0.0).alias("vtob_ratio"),
        distance_weighted(bids, asks, F.col("mid")).alias("weighted_imbalance"),
    )


def cumulative_depth(frames: DataFrame, max_levels: int = 20) -> DataFrame:
    """Depth ladder: surviving levels among the first ``max_levels`` per side, outward
    from the best price, with the running volume.

    Level numbers are taken as sent, before bad levels are dropped.  The ladder
    of one book is built inside its row (array functions), so there is no
    window shuffle.
    """

    def ladder(parsed, descending: bool, name: str):
        kept = F.filter(F.slice(parsed, 1, max_levels), B.parsed_ok)
        sign = -1.0 if descending else 1.0
        keyed = F.array_sort(
            F.transform(
                kept,
                lambda x: F.struct(
                    (x["price"] * F.lit(sign)).alias("k"),
                    x["level"].alias("level"),
                    x["price"].alias("price"),
                    x["volume"].alias("volume"),
                ),
            )
        )
        empty = F.filter(
            F.array(
                F.struct(
                    F.lit(name).alias("side"),
                    F.lit(0).alias("level"),
                    F.lit(0.0).alias("price"),
                    F.lit(0.0).alias("volume"),
                    F.lit(0.0).alias("cumulative_volume"),
                )
            ),
            lambda x: F.lit(False),
        )
        start = F.struct(F.lit(0.0).alias("acc"), empty.alias("rows"))

        def step(state, x):
            acc = state["acc"] + x["volume"]
            row = F.struct(
                F.lit(name).alias("side"),
                x["level"].alias("level"),
                x["price"].alias("price"),
                x["volume"].alias("volume"),
                acc.alias("cumulative_volume"),
            )
            return F.struct(acc.alias("acc"), F.array_append(state["rows"], row).alias("rows"))

        return F.aggregate(keyed, start, step)["rows"]

    df = stamped(frames).select(
        "frame_id",
        F.concat(ladder(F.col("_pb"), True, "bid"), ladder(F.col("_pa"), False, "ask")).alias("rows"),
    )
    return df.select("frame_id", F.inline("rows")).select(
        "frame_id", "side", F.col("level").cast("int").alias("level"), "price", "volume", "cumulative_volume"
    )


def order_costs(frames: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """What market orders would have cost against every book: (symbol, time, side, size, filled, cost_bps).

    An order takes levels from the best on, the last in part, until price times volume
    adds up to its size; ``cost_bps`` is how much worse than the mid it did, null where
    the book is too thin.  Crossed books are left out; of books with the same symbol and
    time the first frame counts.
    """
    best_bid, best_ask = F.col("bids")[0]["price"], F.col("asks")[0]["price"]
    mid = (best_bid + best_ask) / 2

    def order(side: str, levels: str, size: int) -> Column:
        start = F.struct(F.lit(float(size)).alias("left"), F.lit(0.0).alias("taken"))

        def take(state: Column, level: Column) -> Column:
            whole = level["price"] * level["volume"]
            taken = F.when(state["left"] > whole, level["volume"]).otherwise(state["left"] / level["price"])
            return F.struct(F.greatest(state["left"] - whole, F.lit(0.0)).alias("left"), (state["taken"] + taken).alias("taken"))

        end = F.aggregate(levels, start, take)
        return F.struct(F.lit(side).alias("side"), F.lit(size).cast("long").alias("size"), end.alias("end"))

    orders = [order(side, levels, size) for side, levels in (("BUY", "asks"), ("SELL", "bids")) for size in sizes]
    open_books = books(frames).where((F.col("symbol") != "") & (best_bid < best_ask))
    filled = stage(open_books.select("frame_id", "symbol", "time", mid.alias("mid"), F.array(*orders).alias("orders")))
    # The first frame is chosen after the books have come down to a few numbers.
    filled = earliest_per_key(filled, ["symbol", "time"], ["frame_id"]).select("symbol", "time", "mid", F.inline("orders"))
    sign = F.when(F.col("side") == "BUY", 1).otherwise(-1)
    cost = (F.col("size") / F.col("end.taken") / F.col("mid") - 1) * 10000 * sign
    full = F.col("end.left") == 0
    return filled.select("symbol", "time", "side", "size", full.alias("filled"), F.when(full, cost).alias("cost_bps"))
