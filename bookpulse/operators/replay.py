"""Order books rebuilt from base snapshots and the numbered changes that follow them.

A snapshot opens a run: the changes after it, in the order of their ids, up to
the next snapshot or the first gap in the ids.  A busy symbol's run may be very
long, so the updates are cut into pieces of like size, whatever symbol they
belong to.  The book at the start of a piece is put together from the last
write that every price had in the earlier pieces of its run, so all pieces are
replayed at the same time.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bookpulse.functions.book import finite, norm_symbol
from bookpulse.operators.quality import earliest_per_key
from bookpulse.operators.sequence import bucketed, carry
from bookpulse.operators.windows import floor_time

# Updates that one task replays.
PIECE_ROWS = 10_000
ORDER = ["last_id", "kind"]  # a change with a snapshot's id comes before it


def distinct_updates(updates: DataFrame) -> DataFrame:
    """Updates with normalised symbols; of repeats of (symbol, kind, last_id) the first captured."""
    named = updates.withColumn("symbol", norm_symbol(F.col("symbol")))
    return earliest_per_key(named, ["symbol", "kind", "last_id"], ["update_seq"])


def chained(updates: DataFrame, piece_rows: int = PIECE_ROWS) -> DataFrame:
    """Snapshots, and the changes that have one before them, with their place in the chain of ids.

    Adds ``run`` (the id of the snapshot that a row builds on, its own for a
    snapshot), ``expected`` (the id at which a change should begin at the latest),
    ``applied`` (no gap between the snapshot and the row), ``_bkt`` (the piece) and
    ``last_piece`` (the last piece with an applied row of the run).
    """
    stored = distinct_updates(updates).checkpoint()
    pieces = max(1, -(-stored.count() // piece_rows))
    cut = bucketed(stored, ["symbol"], ORDER, "time", row_parts=pieces)
    is_snapshot = F.col("kind") == "snapshot"
    linked = carry(cut.withColumn("run", F.when(is_snapshot, F.col("last_id"))), ["symbol"], ORDER, ["run", "last_id"])
    linked = linked.withColumn("run", F.coalesce("run", "prev_run")).where("run is not null")
    linked = linked.withColumn("expected", F.when(~is_snapshot, F.col("prev_last_id") + 1)).drop("prev_run", "prev_last_id").checkpoint()
    found = linked.join(run_ends(linked), ["symbol", "run"], "left")
    return found.withColumn("applied", F.coalesce(F.col("last_id") < F.col("broken_at"), F.lit(True))).drop("broken_at")


def run_ends(linked: DataFrame) -> DataFrame:
    """For each run the id of its first gap, ``broken_at``, and ``last_piece``.

    The rows of a run are first summed up in each piece, so a long run is a few rows here.
    """
    gap = F.min(F.when(F.col("first_id") > F.col("expected"), F.col("last_id")))
    parts = linked.groupBy("symbol", "run", "_bkt").agg(F.min("last_id").alias("begin"), gap.alias("gap"))
    parts = parts.withColumn("broken_at", F.min("gap").over(Window.partitionBy("symbol", "run")))
    reached = F.col("broken_at").isNull() | (F.col("begin") < F.col("broken_at"))
    last_piece = F.max(F.when(reached, F.col("_bkt"))).alias("last_piece")
    return parts.groupBy("symbol", "run").agg(F.first("broken_at").alias("broken_at"), last_piece)


def gaps(chain: DataFrame) -> DataFrame:
    """Every gap in the ids after a snapshot: symbol, the id expected and the id received."""
    return chain.where("first_id > expected").select("symbol", "expected", F.col("first_id").alias("received"), "time")


def writes(chain: DataFrame) -> DataFrame:
    """One row per level that an applied update sets: ``side``, ``price``, ``volume`` and ``nth``,
    its place in the list.  Levels with missing or impossible numbers are left out."""
    sides = F.array(*(F.struct(F.lit(side).alias("side"), F.col(column).alias("levels")) for side, column in (("BID", "bids"), ("ASK", "asks"))))
    columns = [c for c in chain.columns if c not in ("bids", "asks")]
    rows = chain.where("applied").select(*columns, F.inline(sides))
    rows = rows.select(*columns, "side", F.posexplode("levels").alias("nth", "level")).select(*columns, "side", "nth", "level.*")
    return rows.where(usable(F.col("price"), F.col("volume")))


def usable(price: Column, volume: Column) -> Column:
    return finite(price) & (price > 0) & finite(volume) & (volume >= 0)


def last_writes(levels: DataFrame, key: list[str]) -> DataFrame:
    """The volume that each price was last set to, for every ``key``."""
    last = F.max_by("volume", F.struct("last_id", "nth")).alias("volume")
    return levels.groupBy(*key, "side", "price").agg(last)


def opening_books(chain: DataFrame) -> DataFrame:
    """The book at the start of each piece that a run enters from an earlier piece:
    (of, piece, side, price, volume), ``of`` being the symbol."""
    last = last_writes(writes(chain.where("_bkt < last_piece")), ["symbol", "run", "last_piece", "_bkt"])
    following = F.lead("_bkt").over(Window.partitionBy("symbol", "run", "side", "price").orderBy("_bkt"))
    held = last.withColumn("until", F.coalesce(following, "last_piece")).where("volume > 0")
    pieces = F.explode(F.sequence(F.col("_bkt") + 1, "until"))
    return held.select(F.col("symbol").alias("of"), pieces.alias("piece"), "side", "price", "volume")


class Ladder:
    """One side of a book, best price first."""

    def __init__(self, side: str):
        self.sign = -1.0 if side == "BID" else 1.0
        self.keys: list[float] = []
        self.volumes: dict[float, float] = {}

    def set(self, price: float, volume: float) -> None:
        key = self.sign * price
        if volume > 0:
            if key not in self.volumes:
                insort(self.keys, key)
            self.volumes[key] = volume
        elif self.volumes.pop(key, None) is not None:
            del self.keys[bisect_left(self.keys, key)]

    def best(self) -> float:
        return self.sign * self.keys[0]

    def volume(self, depth: int) -> float:
        return sum(self.volumes[key] for key in self.keys[:depth])


def changes(updates: pa.Table) -> Iterator[tuple[int, bool, list[tuple[str, float, float]]]]:
    """The updates of a piece in order: row, whether it is a snapshot, and its levels."""
    columns = ("kind", "bid_prices", "bid_volumes", "ask_prices", "ask_volumes")
    for row, (kind, *levels) in enumerate(zip(*(updates.column(c).to_pylist() for c in columns))):
        bids, asks = (zip(levels[i] or (), levels[i + 1] or ()) for i in (0, 2))
        yield row, kind == "snapshot", [*(("BID", *x) for x in bids), *(("ASK", *x) for x in asks)]


def opened(opening: pa.Table) -> Iterator[tuple[str, float, float]]:
    return zip(*(opening.column(c).to_pylist() for c in ("side", "price", "volume")))


def walk(opening: pa.Table, updates: pa.Table) -> Iterator[tuple[int, Ladder, Ladder]]:
    """Replay a piece of one symbol: after each change, its row and both sides of the book."""
    sides = {"BID": Ladder("BID"), "ASK": Ladder("ASK")}
    for side, price, volume in opened(opening):
        sides[side].set(price, volume)
    for row, is_snapshot, levels in changes(updates):
        if is_snapshot:
            sides = {"BID": Ladder("BID"), "ASK": Ladder("ASK")}
        for side, price, volume in levels:
            sides[side].set(price, volume)
        if not is_snapshot:
            yield row, sides["BID"], sides["ASK"]


def minute_sums(opening: pa.Table, updates: pa.Table) -> Iterator[tuple[int, str, float, float]]:
    """For a piece of one symbol, the volume at each price summed over the books of each minute:
    (microseconds at its start, side, price, sum).  A minute may come more than once.

    A level is added up when it changes, not for every book.
    """
    levels = {(side, price): (volume, 0) for side, price, volume in opened(opening)}
    sums: dict[tuple[str, float], float] = {}
    times = updates.column("time").cast(pa.int64()).to_pylist()
    minute, books = None, 0

    def settle(key: tuple[str, float]) -> None:
        volume, since = levels[key]
        if books > since:
            sums[key] = sums.get(key, 0.0) + volume * (books - since)

    def close() -> Iterator[tuple[int, str, float, float]]:
        for key, (volume, _) in levels.items():
            settle(key)
            levels[key] = (volume, 0)
        yield from ((minute, *key, total) for key, total in sums.items())
        sums.clear()

    for row, is_snapshot, changed in changes(updates):
        begins = times[row] - times[row] % 60_000_000
        if not is_snapshot and begins != minute:
            yield from close()
            minute, books = begins, 0
        if is_snapshot:
            for key in levels:
                settle(key)
            levels.clear()
        for side, price, volume in changed:
            key = (side, price)
            if key in levels:
                settle(key)
                del levels[key]
            if volume > 0:
                levels[key] = (volume, books)
        books += not is_snapshot
    yield from close()


def pieces(chain: DataFrame):
    """Each piece of a symbol's applied updates, with the book at its start, for ``applyInArrow``."""

    def part(side: str, field: str) -> Column:
        good = F.filter(side, lambda level: usable(level["price"], level["volume"]))
        return F.transform(good, lambda level: level[field])

    lists = [part(f"{side}s", field).alias(f"{side}_{field}s") for side in ("bid", "ask") for field in ("price", "volume")]
    updates = chain.where("applied").select("symbol", "_bkt", "kind", "last_id", "time", *lists)
    return opening_books(chain).groupBy("of", "piece").cogroup(updates.groupBy("symbol", "_bkt"))


def in_order(updates: pa.Table) -> pa.Table:
    return updates.sort_by([(column, "ascending") for column in ORDER])


def resting_volumes(chain: DataFrame) -> DataFrame:
    """The mean volume at every price over the books of each minute, a book without the price counting 0."""

    def summed(opening: pa.Table, updates: pa.Table) -> pa.Table:
        updates = in_order(updates)
        rows = list(minute_sums(opening, updates))
        minutes, sides, prices, sums = zip(*rows) if rows else ((), (), (), ())
        return pa.table({
            "symbol": pa.repeat(updates.column("symbol")[0], len(rows)),
            "minute": pa.array(minutes, pa.int64()),
            "side": pa.array(sides, pa.string()),
            "price": pa.array(prices, pa.float64()),
            "sum": pa.array(sums, pa.float64()),
        })

    minute = F.timestamp_micros("minute").alias("minute")
    sums = pieces(chain).applyInArrow(summed, "symbol string, minute long, side string, price double, sum double")
    sums = sums.groupBy("symbol", minute, "side", "price").agg(F.sum("sum").alias("sum"))
    books = chain.where("applied and kind <> 'snapshot'").groupBy("symbol", floor_time(F.col("time"), 60).alias("minute"))
    return sums.join(books.agg(F.count("*").alias("book_count")), ["symbol", "minute"]).select(
        "symbol", "minute", "side", "price", "book_count", (F.col("sum") / F.col("book_count")).alias("avg_volume")
    )


def replayed(chain: DataFrame, depth: int) -> DataFrame:
    """The metrics of the book after each applied change that leaves both sides with levels.

    Volumes are those of the ``depth`` best levels of a side.
    """
    names = ["best_bid", "best_ask", "bid_volume", "ask_volume"]

    def metrics(opening: pa.Table, updates: pa.Table) -> pa.Table:
        updates = in_order(updates)
        rows, values = [], []
        for row, bids, asks in walk(opening, updates):
            if bids.keys and asks.keys:
                rows.append(row)
                values.append((bids.best(), asks.best(), bids.volume(depth), asks.volume(depth)))
        kept = updates.select(["symbol", "last_id", "time"]).take(pa.array(rows, pa.int64()))
        for name, column in zip(names, zip(*values) if values else [()] * len(names)):
            kept = kept.append_column(name, pa.array(column, pa.float64()))
        return kept

    books = pieces(chain).applyInArrow(metrics, "symbol string, last_id long, time timestamp, " + ", ".join(f"{n} double" for n in names))
    mid = (F.col("best_bid") + F.col("best_ask")) / 2
    both = F.col("bid_volume") + F.col("ask_volume")
    return books.select(
        "symbol",
        "last_id",
        "time",
        "best_bid",
        "best_ask",
        mid.alias("mid_price"),
        ((F.col("best_ask") - F.col("best_bid")) / mid * 10000).alias("spread_bps"),
        "bid_volume",
        "ask_volume",
        ((F.col("bid_volume") - F.col("ask_volume")) / both).alias("imbalance_ratio"),
    )
