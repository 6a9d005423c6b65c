"""Frame decoding and book metrics of the stored frames against a plain-Python walk."""

from __future__ import annotations

import math
import os

import pyarrow.parquet as pq
import pytest

from bookpulse.plans import frames
from tests import book_walk as R


def _frames(root):
    table = pq.read_table(os.path.join(root, "depth_frames.parquet")).to_pylist()
    return [(r["frame_id"], r["symbol"], R.as_utc_naive(r["received_at"]), r["payload"]) for r in table]


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def _key(row):
    return (row["frame_id"], row["time"], row["mid_price"], row["total_volume"])


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_book_metrics_match_walk(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    want = [m for m in (R.book_metrics(*f) for f in _frames(root)) if m is not None]
    got = [r.asDict() for r in frames.book_metrics(spark, root).collect()]
    for r in got:
        r["time"] = R.as_utc_naive(r["time"])
    assert len(got) == len(want)
    for g, w in zip(sorted(got, key=_key), sorted(want, key=_key)):
        for col, value in w.items():
            assert _same(g[col], value), (col, g, w)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_sorted_sides_match_walk(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    want = {}
    for fid, _, _, payload in _frames(root):
        book = R.sorted_book(payload)
        if book is not None:
            want.setdefault(fid, []).append((book[0], book[1]))
    got = {}
    for r in frames.sort_book_sides(spark, root).collect():
        bids = [(lv["price"], lv["volume"]) for lv in r["bids"]]
        asks = [(lv["price"], lv["volume"]) for lv in r["asks"]]
        got.setdefault(r["frame_id"], []).append((bids, asks))
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_strict_check_matches_walk(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    want = sorted(
        (fid, t[0]) for fid, _, _, p in _frames(root) if (t := R.strict_tick(p)) is not None
    )
    got = sorted((r.frame_id, r.accepted) for r in frames.validate_ticks_strict(spark, root).collect())
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_distance_weighted_imbalance_matches_walk(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    want = []
    for fid, sym, at, payload in _frames(root):
        t = R.strict_tick(payload)
        if t is not None and t[0]:
            want.append((fid, R._event_time(t[3], at), R.distance_weighted(t[1], t[2])))
    got = [
        (r.frame_id, R.as_utc_naive(r.time), r.distance_weighted_imbalance)
        for r in frames.distance_weighted_imbalance(spark, root).collect()
    ]
    assert len(got) == len(want)
    for g, w in zip(sorted(got), sorted(want)):
        assert g[:2] == w[:2] and _same(g[2], w[2]), (g, w)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_snapshot_throttle_matches_walk(spark, data_dir, folder):
    from datetime import timedelta

    root = os.path.join(data_dir, folder)
    per_symbol = {}
    for fid, sym, at, payload in _frames(root):
        book = R.sorted_book(payload)
        if book is not None:
            per_symbol.setdefault((sym or "").strip().upper(), []).append((R._event_time(book[2], at), fid))
    want = []
    for sym, rows in per_symbol.items():
        want += [(fid, sym, t) for t, fid in R.greedy_keep(sorted(rows), timedelta(seconds=60))]
    got = [(r.frame_id, r.symbol, R.as_utc_naive(r.time)) for r in frames.snapshot_throttle(spark, root).collect()]
    assert sorted(got) == sorted(want)


def _strict_ticks(root):
    return [m for m in (R.strict_metrics(*f) for f in _frames(root)) if m is not None]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_downsample_bars_match_walk(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    want = R.bars(_strict_ticks(root))
    got = {
        (r["symbol"], R.as_utc_naive(r["bucket_start"])): r.asDict()
        for r in frames.downsample_job(spark, root).collect()
    }
    assert set(got) == set(want)
    for key, w in want.items():
        for col, value in w.items():
            assert math.isclose(got[key][col], value, rel_tol=0, abs_tol=1.5e-6), (key, col, got[key][col], value)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_downsample_summary_matches_walk(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    ticks = _strict_ticks(root)
    bars = R.bars(ticks)
    times = [t["time"] for t in ticks]
    elapsed = (max(times) - min(times)).total_seconds()
    got = frames.downsample_summary(spark, root).first()
    assert got["ticks"] == len(ticks)
    assert got["bars"] == len(bars)
    assert got["active_symbols"] == len({t["symbol"] for t in ticks})
    assert math.isclose(got["elapsed_seconds"], elapsed)
    if elapsed:
        assert math.isclose(got["ticks_per_second"], len(ticks) / elapsed)
        assert math.isclose(got["bars_per_second"], len(bars) / elapsed)
    assert math.isclose(got["compression_ratio"], len(ticks) / max(1, len(bars)))


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_feed_scan_matches_walk(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    watch = pq.read_table(os.path.join(root, "watchlist.parquet")).to_pylist()
    wanted = {s.strip().upper() for w in watch for s in w["symbols"].split(",") if s.strip()}
    want = sorted(
        (fid, (sym or "").strip().upper())
        for fid, sym, _, payload in _frames(root)
        if (sym or "").strip().upper() in wanted and R.loads(payload) is not R._BAD
    )
    got = sorted((r.frame_id, r.symbol) for r in frames.feed_scan(spark, root).collect())
    assert got == want


METRIC_GROUPS = {
    "depth_volumes": ["bid_volume", "ask_volume", "total_volume"],
    "imbalance_ratio": ["bid_volume", "ask_volume", "imbalance_ratio"],
    "weighted_imbalance": ["weighted_imbalance"],
    "top_of_book": ["best_bid", "best_ask", "best_bid_volume", "best_ask_volume", "mid_price"],
    "spread": ["best_bid", "best_ask", "mid_price", "spread_abs", "spread_bps"],
    "vtob_ratio": ["best_bid_volume", "best_ask_volume", "total_volume", "vtob_ratio"],
}


@pytest.mark.parametrize("name", sorted(METRIC_GROUPS))
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_metric_groups_match_walk(spark, data_dir, folder, name):
    root = os.path.join(data_dir, folder)
    cols = METRIC_GROUPS[name]
    want = [m for m in (R.book_metrics(*f) for f in _frames(root)) if m is not None]
    df = getattr(frames, name)(spark, root)
    assert df.columns == ["frame_id", "symbol", "time", *cols]
    got = [r.asDict() for r in df.collect()]
    for r in got:
        r["time"] = R.as_utc_naive(r["time"])

    def key(row):
        return (row["frame_id"], row["time"], *[row[c] for c in cols])

    assert len(got) == len(want)
    for g, w in zip(sorted(got, key=key), sorted(want, key=key)):
        for col in ["frame_id", "symbol", "time", *cols]:
            assert _same(g[col], w[col]), (col, g, w)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_quality_counts_match_walk(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    all_frames = _frames(root)
    decoded = frames.undecodable_frame_count(spark, root).first()
    assert decoded.frames == len(all_frames)
    assert decoded.decoded + decoded.undecodable == len(all_frames)
    assert decoded.decoded == frames.parse_depth_frames(spark, root).count()
    strict = [t for t in (R.strict_tick(p) for *_, p in all_frames) if t is not None]
    counts = frames.downsample_rejected_count(spark, root).first()
    assert (counts.accepted, counts.rejected) == (
        sum(1 for t in strict if t[0]), sum(1 for t in strict if not t[0])
    )


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_execution_costs_match_walk(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    first = {}
    for frame_id, symbol, received_at, payload in sorted(_frames(root), key=lambda f: f[0]):
        book, name = R.sorted_book(payload), (symbol or "").strip().upper()
        if book and name and book[0][0][0] < book[1][0][0]:
            first.setdefault((name, R._event_time(book[2], received_at)), book[:2])
    found, groups = {tuple(r)[:3]: tuple(r)[3:] for r in frames.execution_cost_job(spark, root).collect()}, {}
    for (name, _), (bids, asks) in first.items():
        mid = (bids[0][0] + asks[0][0]) / 2
        for side, levels, sign in (("BUY", asks, 1), ("SELL", bids, -1)):
            for size in (1_000, 10_000, 100_000):
                left, taken = size, 0.0
                for price, volume in levels:
                    part = min(volume, left / price)
                    taken, left = taken + part, left - part * price
                    if part < volume:
                        left = 0
                        break
                full = left <= 1e-9 * size
                groups.setdefault((name, side, size), []).append((size / taken / mid - 1) * 10000 * sign if full else None)
    assert set(found) == set(groups)
    for key, costs in groups.items():
        full = [c for c in costs if c is not None]
        books, share, mean = found[key]
        assert books == len(costs) and math.isclose(share, len(full) / len(costs))
        assert (mean is None) == (not full) and (not full or math.isclose(mean, sum(full) / len(full), rel_tol=1e-6, abs_tol=1e-6))
