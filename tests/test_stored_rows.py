"""Loads, records, summaries and charts against plain loops over the stored rows."""

from __future__ import annotations

import json
import math
import os
from collections import defaultdict
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from bookpulse.plans import frames, stored_windows, stores
from tests import book_walk as R
from tests.support import same_value
from tests.test_frames_walk import _frames, _strict_ticks

FOLDERS = pytest.mark.parametrize("folder", ["sf0.01", "odd"])


def table(root, name):
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def same_rows(found, wanted):
    found, wanted = sorted(found, key=str), sorted(wanted, key=str)
    assert len(found) == len(wanted) > 0
    for a, b in zip(found, wanted):
        assert len(a) == len(b) and all(same_value(x, y) for x, y in zip(a, b)), (a, b)


@FOLDERS
def test_windows_are_loaded_once(spark, data_dir, folder, tmp_path):
    root = os.path.join(data_dir, folder)
    first = {}
    unit = ("avg_imbalance", "min_imbalance", "max_imbalance")
    sizes = ["avg_spread_bps", "min_spread_bps", "max_spread_bps", "avg_bid_volume", "avg_ask_volume", "avg_total_volume"]
    sizes += ["total_bid_volume", "total_ask_volume", "total_volume"]
    for r in sorted(table(root, "window_stats"), key=lambda r: r["seq"]):
        symbol, kind, time = r["symbol"].strip(" ").upper(), r["window_type"].strip(" "), r["time"] or r["window_end"]
        span = (r["window_end"] - r["window_start"]).total_seconds()
        duration = next(int(d) for d in (r["window_duration_seconds"], r["window_duration"], span) if d is not None)
        valid = symbol and kind and span >= 0 and duration >= 1 and r["sample_count"] >= 0
        valid = valid and (r["avg_mid_price"] is None or 0 < r["avg_mid_price"] < math.inf)
        valid = valid and all(r[c] is None or -1 <= r[c] <= 1 for c in unit) and all(r[c] is None or 0 <= r[c] < math.inf for c in sizes)
        if valid:
            row = (r["seq"], time, symbol, kind, r["window_start"], r["window_end"], duration, r["avg_imbalance"], r["sample_count"])
            first.setdefault((time, symbol, kind), tuple(R.as_utc_naive(x) if isinstance(x, datetime) else x for x in row))
    for _ in range(2):
        same_rows(map(tuple, stores.windows_append(spark, root, str(tmp_path)).collect()), first.values())


@FOLDERS
def test_alerts_are_loaded_once(spark, data_dir, folder, tmp_path):
    root = os.path.join(data_dir, folder)
    first = {}
    for r in sorted(table(root, "alert_log"), key=lambda r: r["id"]):
        row = (R.as_utc_naive(r["time"]), *(r[c] for c in ("symbol", "alert_type", "severity", "message", "metric_value")))
        first.setdefault(row[:3], row)
    for _ in range(2):
        found = [tuple(r) for r in stores.alerts_append(spark, root, str(tmp_path)).collect()]
        same_rows((r[1:] for r in found), first.values())
        assert len({r[0] for r in found}) == len(first)


@FOLDERS
def test_snapshots_are_judged_whole(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    wanted = []
    for frame_id, symbol, _, payload in _frames(root):
        book = R.loads(payload)
        sides = [R._side(book, *keys) for keys in (("bids", "b"), ("asks", "a"))] if isinstance(book, dict) else [None]
        if None not in sides:
            name = (symbol or "").strip(" ").upper()
            wanted.append((frame_id, name, bool(name) and all(side and len(R._clean(side)) == len(side) for side in sides)))
    found = frames.validate_snapshots(spark, root).collect()
    same_rows([(r.frame_id, r.symbol, r.is_valid) for r in found], wanted)
    assert all(r.is_valid == (r.reasons == []) and len(set(r.reasons)) == len(r.reasons) for r in found)


@FOLDERS
def test_summary_of_the_latest_books(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    latest = {}
    for m in filter(None, (R.book_metrics(*f) for f in _frames(root))):
        if m["symbol"] not in latest or (m["time"], m["frame_id"]) > (latest[m["symbol"]]["time"], latest[m["symbol"]]["frame_id"]):
            latest[m["symbol"]] = m
    newest = max(m["time"] for m in latest.values())
    columns = ("symbol", "time", "best_bid", "best_ask", "mid_price", "spread_abs", "spread_bps")
    wanted = [(*(m[c] for c in columns), (newest - m["time"]).total_seconds()) for m in latest.values()]
    same_rows([(r[0], R.as_utc_naive(r[1]), *r[2:]) for r in frames.book_summary(spark, root).collect()], wanted)


@FOLDERS
def test_compact_bars(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    columns = ("tick_count", "imbalance_ratio_mean", "spread_bps_mean", "weighted_imbalance", "price_close")
    wanted = {key: tuple(bar[c] for c in columns) for key, bar in R.bars(_strict_ticks(root)).items()}
    found = frames.downsample_compact(spark, root).collect()
    minute = 60
    same_rows([(r[0], R.as_utc_naive(r[1]).timestamp() - minute, *r[2:]) for r in found], [(s, at.timestamp(), *bar) for (s, at), bar in wanted.items()])


@FOLDERS
def test_heat_map_spreads_volume_around_the_mid(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    by_symbol = defaultdict(list)
    for r in table(root, "window_stats"):
        if r["window_type"] == "5m_sliding" and r["avg_mid_price"] is not None:
            by_symbol[r["symbol"]].append(r)
    wanted = []
    for symbol, rows in by_symbol.items():
        rows = sorted(rows, key=lambda r: (r["window_end"], r["seq"]), reverse=True)[:100]
        if len({r["window_end"] for r in rows}) < len(rows):
            continue  # two versions of one window share its volume
        widest = [next(x for x in (r["max_spread_bps"], r["avg_spread_bps"], 2.0) if x is not None) for r in rows]
        narrowest = [next(x for x in (r["min_spread_bps"], r["avg_spread_bps"], 2.0) if x is not None) for r in rows]
        mean = [2.0 if r["avg_spread_bps"] is None else r["avg_spread_bps"] for r in rows]
        centre = sum(r["avg_mid_price"] for r in rows) / len(rows)
        radius = centre * sum(widest) / len(rows) / 1e4 * 8
        prices = [centre - radius + 2 * radius * k / 59 for k in range(60)]
        for r, wide, narrow, usual in zip(rows, widest, narrowest, mean):
            mid, total = r["avg_mid_price"], [0.0] * 60
            sigma = max(mid * usual / 1e4 + mid * max(wide - narrow, 0) / 2e4, 0.3 * centre * sum(mean) / len(rows) / 1e4)
            half = 1.0 if r["avg_total_volume"] is None else r["avg_total_volume"] / 2
            for sign, column in ((-1, "avg_bid_volume"), (1, "avg_ask_volume")):
                push = max(-sign * (r["avg_imbalance"] or 0.0), 0.0)
                weights = [math.exp(-0.5 * ((p - mid) / (sigma * (1 + 0.4 * push))) ** 2) if sign * (p - mid) >= 0 else 0.0 for p in prices]
                volume = half if r[column] is None else r[column]
                for k, w in enumerate(weights if sum(weights) else []):
                    total[k] += w / sum(weights) * volume * (0.5 + 0.5 * push)
            wanted += [(symbol, R.as_utc_naive(r["window_end"]), k) + (prices[k], total[k]) for k in range(60)]
    keys = {w[:2] for w in wanted}
    found = {tuple(r)[:3]: tuple(r)[3:] for r in stored_windows.depth_heatmap(spark, root).collect() if tuple(r)[:2] in keys}
    assert len(found) == len(wanted) > 0
    for *key, price, volume in wanted:
        got = found[tuple(key)]
        assert math.isclose(got[0], price, rel_tol=1e-9) and math.isclose(got[1], volume, rel_tol=1e-6, abs_tol=1e-6)
