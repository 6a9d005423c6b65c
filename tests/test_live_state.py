"""The live cache (newest metrics, window statistics and throttled books, each with
its own expiry) against a plain-Python reading of the stored tables."""

from __future__ import annotations

import math
import os
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from bookpulse.plans import jobs
from tests import book_walk as R


def _rows(root, name):
    return pq.read_table(os.path.join(root, f"{name}.parquet")).to_pylist()


def _sym(s):
    return (s or "").strip().upper()


def _newest(rows, key, order):
    out = {}
    for r in rows:
        k = key(r)
        if k not in out or order(r) > order(out[k]):
            out[k] = r
    return out


def _entries(root):
    ticks = [r for r in _rows(root, "tick_metrics") if r["time"] is not None and _sym(r["symbol"])]
    newest_ticks = _newest(ticks, lambda r: _sym(r["symbol"]), lambda r: (r["time"], r["seq"]))
    out = [
        ("metrics", s, None, R.as_utc_naive(r["time"]), r["mid_price"], timedelta(seconds=60))
        for s, r in newest_ticks.items()
    ]
    windows = []
    for r in _rows(root, "window_stats"):
        t = r["time"] if r["time"] is not None else r["window_end"]
        if t is not None and _sym(r["symbol"]):
            windows.append({**r, "time": t})
    newest_windows = _newest(
        windows, lambda r: (_sym(r["symbol"]), r["window_type"]), lambda r: (r["time"], r["seq"])
    )
    out += [
        ("statistics", s, wt, R.as_utc_naive(r["time"]), r["avg_mid_price"], timedelta(seconds=300))
        for (s, wt), r in newest_windows.items()
    ]
    per_symbol, metrics = {}, {}
    for r in _rows(root, "depth_frames"):
        at = R.as_utc_naive(r["received_at"])
        m = R.book_metrics(r["frame_id"], r["symbol"], at, r["payload"])
        book = R.sorted_book(r["payload"])
        if book is not None:
            per_symbol.setdefault(_sym(r["symbol"]), []).append((R._event_time(book[2], at), r["frame_id"]))
        if m is not None:
            metrics[r["frame_id"]] = m
    for s, rows in per_symbol.items():
        t, fid = max(R.greedy_keep(sorted(set(rows)), timedelta(seconds=60)))
        out.append(("books", s, None, t, metrics[fid]["mid_price"], timedelta(seconds=120)))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_latest_state_matches_walk(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    entries = _entries(root)
    as_of = max(e[3] for e in entries)
    want = sorted(e[:5] for e in entries if e[3] + e[5] > as_of)
    got = sorted(
        (r.kind, r.symbol, r.window_type, R.as_utc_naive(r.time), r.mid_price)
        for r in jobs.latest_state(spark, root).collect()
    )
    assert [g[:4] for g in got] == [w[:4] for w in want]
    for g, w in zip(got, want):
        assert (g[4] is None and w[4] is None) or math.isclose(g[4], w[4], rel_tol=1e-12)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_live_statistics_prefers_named_type(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    entries = [e for e in _entries(root) if e[0] == "statistics"]
    newest = max(e[3] for e in entries)
    # by default at the newest statistics; else at the given time, here when some have expired
    for as_of in (None, newest, newest + timedelta(seconds=200), newest + timedelta(days=1)):
        want = {}
        for e in entries:
            rank = (e[2] == "5m_sliding", e[3], e[2])
            if e[3] + e[5] > (as_of or newest) and (e[1] not in want or rank > want[e[1]][0]):
                want[e[1]] = (rank, e[2], e[3])
        got = {
            r.symbol: (r.window_type, R.as_utc_naive(r.time))
            for r in jobs.live_statistics(spark, root, "5m_sliding", as_of).collect()
        }
        assert got == {s: (v[1], v[2]) for s, v in want.items()}
        assert bool(got) == (as_of != newest + timedelta(days=1))


def test_state_table_is_merged_by_a_second_run(spark, tmp_path):
    # made-up ticks: the second delivery has a newer, an older and a new symbol
    start = datetime(2026, 3, 2, 10, 0, 0)

    def deliver(name, rows):
        ticks = [(seq, start + timedelta(seconds=s), symbol, float(seq)) for seq, s, symbol in rows]
        df = spark.createDataFrame(ticks, "seq long, time timestamp, symbol string, mid_price double")
        df.write.parquet(f"{tmp_path}/{name}/tick_metrics.parquet")
        found = jobs.latest_state_job(spark, f"{tmp_path}/{name}", start + timedelta(seconds=30), target=f"{tmp_path}/kept")
        return {r.symbol: r.mid_price for r in found.collect()}

    assert deliver("first", [(1, 5, "AAA"), (2, 20, "BBB")]) == {"AAA": 1.0, "BBB": 2.0}
    assert deliver("second", [(3, 9, "aaa "), (4, 1, "BBB"), (5, 7, "CCC")]) == {"AAA": 3.0, "BBB": 2.0, "CCC": 5.0}


def test_statistics_lookup_reads_no_frames(spark, data_dir):
    plan = jobs.live_statistics(spark, os.path.join(data_dir, "sf0.001"))._jdf.queryExecution().toString()
    assert "window_stats" in plan and "depth_frames" not in plan
