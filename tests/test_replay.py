"""Rebuilt order books against a plain loop over the updates."""

from __future__ import annotations

import math
import os
import random
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq
import pytest

from bookpulse import schemas
from bookpulse.plans import replay
from bookpulse.sources import tables as T
from tests.support import same_value


def utc(t):
    return t if t is None or t.tzinfo else t.replace(tzinfo=timezone.utc)


def by_symbol(rows):
    """Each symbol's updates in the order of their ids, the first of repeats only."""
    first = {}
    for r in sorted(rows, key=lambda r: r["update_seq"]):
        first.setdefault((r["symbol"].strip().upper(), r["kind"], r["last_id"]), r)
    found = defaultdict(list)
    for (symbol, kind, last_id), r in sorted(first.items(), key=lambda x: (x[0][0], x[0][2], x[0][1])):
        found[symbol].append(r)
    return found


def apply(book, row):
    for side in ("bids", "asks"):
        for level in row[side] or ():
            price, volume = (level or {}).get("price"), (level or {}).get("volume")
            if price is None or volume is None or not (math.isfinite(price) and math.isfinite(volume)) or price <= 0 or volume < 0:
                continue
            book[side].pop(price, None)
            if volume > 0:
                book[side][price] = volume


def slow_replay(rows):
    """Every book after an applied change, and every gap."""
    books, gaps = [], []
    for symbol, updates in by_symbol(rows).items():
        book = last = None
        broken = False
        for r in updates:
            if r["kind"] == "snapshot":
                book, last, broken = {"bids": {}, "asks": {}}, r["last_id"], False
                apply(book, r)
                continue
            if book is None:
                continue
            if r["first_id"] > last + 1:
                gaps.append((symbol, last + 1, r["first_id"]))
                broken = True
            last = r["last_id"]
            if not broken:
                apply(book, r)
                books.append((symbol, r, {side: dict(levels) for side, levels in book.items()}))
    return books, gaps


def metrics(symbol, row, book):
    bids, asks = sorted(book["bids"], reverse=True), sorted(book["asks"])
    mid = (bids[0] + asks[0]) / 2
    bid, ask = sum(book["bids"][p] for p in bids[:10]), sum(book["asks"][p] for p in asks[:10])
    return (symbol, row["last_id"], utc(row["time"]), bids[0], asks[0], mid, (asks[0] - bids[0]) / mid * 10000, bid, ask, (bid - ask) / (bid + ask))


def made_up(seed, count=600, symbols=("HOT", "HOT", "HOT", "a ", "B")):
    """Made-up updates with gaps, late snapshots, repeats and impossible levels."""
    draw, rows, last = random.Random(seed), [], defaultdict(int)
    at = datetime(2026, 3, 2, tzinfo=timezone.utc)

    def levels(most):
        volumes = [0.0, 0.0, 1.5, 2.0, 7.25, None, -1.0, math.nan]
        return [{"price": draw.choice([float(draw.randint(1, 30)), None, 0.0] if draw.random() < 0.05 else [float(draw.randint(1, 30))]), "volume": draw.choice(volumes[: 8 if draw.random() < 0.1 else 5])} for _ in range(draw.randint(0, most))]

    for seq in range(count):
        symbol, at = draw.choice(symbols), at + timedelta(seconds=draw.random() * 9)
        last[symbol] += draw.random() < 0.03
        first = last[symbol] + 1
        last[symbol] += draw.randint(1, 4)
        rows.append(dict(update_seq=seq, symbol=symbol, kind="diff", time=at, first_id=first, last_id=last[symbol], bids=levels(4), asks=levels(4)))
        if draw.random() < 0.04:
            base = max(1, last[symbol] - draw.randint(0, 5))
            rows.append(dict(rows[-1], update_seq=seq + count, kind="snapshot", first_id=base, last_id=base, bids=levels(20), asks=levels(20)))
        if draw.random() < 0.05:
            rows.append(dict(rows[-1], update_seq=seq + 2 * count, symbol=rows[-1]["symbol"].lower(), bids=[], time=at + timedelta(seconds=2)))
    return rows


@pytest.fixture(scope="module", params=["sf0.01", "odd", "made up", "one snapshot", "none"])
def updates(request, spark, data_dir, tmp_path_factory):
    """A folder with book_updates, and its rows."""
    if request.param in ("sf0.01", "odd"):
        root = os.path.join(data_dir, request.param)
        return root, pq.read_table(f"{root}/book_updates.parquet").to_pylist()
    rows = [] if request.param == "none" else made_up(3)
    if request.param == "one snapshot":
        # One symbol's whole history after one snapshot.
        rows = [r for r in made_up(4, symbols=("HOT",)) if r["kind"] == "diff"]
        for before, r in zip(rows, rows[1:]):
            r["first_id"] = min(r["first_id"], before["last_id"] + 1)
        rows[0]["kind"] = "snapshot"
    root = str(tmp_path_factory.mktemp("updates"))
    spark.createDataFrame(rows, schemas.BOOK_UPDATES).write.parquet(f"{root}/book_updates.parquet")
    return root, rows


def same(found, wanted):
    found, wanted = (sorted(rows, key=lambda r: r[:4]) for rows in (found, wanted))
    assert len(found) == len(wanted)
    for a, b in zip(found, wanted):
        assert all(same_value(x, y) for x, y in zip(a, b)), (a, b)


@pytest.mark.parametrize("piece_rows", [37, replay.R.PIECE_ROWS])
def test_books_and_gaps(spark, updates, tmp_path, piece_rows):
    root, rows = updates
    books, gaps = slow_replay(rows)
    wanted = [metrics(*b) for b in books if b[2]["bids"] and b[2]["asks"]]
    for _ in range(2):
        found = replay.book_replay_job(spark, root, target=str(tmp_path), piece_rows=piece_rows).collect()
    same([(*r[:2], utc(r[2]), *r[3:]) for r in found], wanted)
    assert sorted(tuple(r)[:3] for r in spark.read.parquet(f"{tmp_path}/gaps").collect()) == sorted(gaps)


def test_opening_books_are_found_without_a_join(spark, updates):
    # A join with the runs would shuffle every update with its levels once more.
    chain = replay.R.chained(T.book_updates(spark, updates[0]), 37).checkpoint()
    plan = replay.R.opening_books(chain)._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" in plan and "Join" not in plan


def test_rows_without_symbol_or_kind(spark, tmp_path):
    """A row without a kind is a change whose ids are not checked; a gap does not end a book without a symbol."""
    rows = []
    for symbol in (None, "A"):
        for kind, first, last in (("snapshot", 1, 1), ("diff", 2, 3), (None, 9, 9), ("diff", 10, 11), ("diff", 20, 21), (None, 22, 22), ("diff", None, 23), ("diff", 24, None)):
            levels = [dict(price=float(last or 1), volume=1.0)]
            rows.append(dict(update_seq=len(rows), symbol=symbol, kind=kind, time=datetime(2026, 3, 2), first_id=first, last_id=last, bids=levels, asks=levels))
    copies = [dict(r, update_seq=r["update_seq"] + 100, bids=[]) for r in rows]
    spark.createDataFrame(rows + rows + copies, schemas.BOOK_UPDATES).write.parquet(f"{tmp_path}/book_updates.parquet")
    found = replay.book_replay_job(spark, str(tmp_path)).collect()
    assert sorted((r.symbol or "", r.last_id, r.bid_volume) for r in found) == [
        ("", 3, 2.0), ("", 9, 3.0), ("", 11, 4.0), ("", 21, 5.0), ("", 22, 6.0), ("", 23, 7.0), ("A", 3, 2.0), ("A", 9, 3.0), ("A", 11, 4.0)
    ]


@pytest.mark.parametrize("piece_rows", [37, replay.R.PIECE_ROWS])
def test_liquidity_by_minute(spark, updates, piece_rows):
    root, rows = updates
    count, sums = defaultdict(int), defaultdict(float)
    for symbol, row, book in slow_replay(rows)[0]:
        minute = utc(row["time"]).replace(second=0, microsecond=0)
        count[symbol, minute] += 1
        for side, levels in book.items():
            for price, volume in levels.items():
                sums[symbol, minute, {"bids": "BID", "asks": "ASK"}[side], price] += volume
    found = replay.liquidity_map_job(spark, root, piece_rows=piece_rows).collect()
    same([(r[0], utc(r[1]), *r[2:]) for r in found], [(*k, count[k[:2]], v / count[k[:2]]) for k, v in sums.items()])


@pytest.mark.parametrize("share", [1.0, 0.7, 0.31, 0.0])
def test_book_at_several_instants(spark, updates, share):
    root, rows = updates
    times = sorted(utc(r["time"]) for r in rows)
    as_of = times[int(share * (len(times) - 1))] if times else None
    wanted = []
    for symbol, known in by_symbol([r for r in rows if utc(r["time"]) <= as_of]).items():
        bases = [r for r in known if r["kind"] == "snapshot"]
        if not bases:
            continue
        book, last = {"bids": {}, "asks": {}}, bases[-1]["last_id"]
        apply(book, bases[-1])
        for r in known:
            if r["kind"] == "diff" and r["last_id"] > bases[-1]["last_id"]:
                if r["first_id"] > last + 1:
                    break
                apply(book, r)
                last = r["last_id"]
        else:
            wanted += [(symbol, "BID", i + 1, p, book["bids"][p], last) for i, p in enumerate(sorted(book["bids"], reverse=True))]
            wanted += [(symbol, "ASK", i + 1, p, book["asks"][p], last) for i, p in enumerate(sorted(book["asks"]))]
    same(map(tuple, replay.book_at_time(spark, root, None if share == 1 else as_of, 41).collect()), wanted)
