"""Forward as-of lookups for several instants at once against a plain-Python scan."""

from __future__ import annotations

import os
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from bookpulse.plans import ticks
from tests import book_walk as R


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_price_at_several_instants(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    rows = [
        r for r in pq.read_table(os.path.join(root, "tick_metrics.parquet")).to_pylist()
        if r["time"] is not None and r["symbol"] is not None
    ]
    times = sorted(R.as_utc_naive(r["time"]) for r in rows)
    instants = [times[0], times[len(times) // 2], times[-1], times[-1] + timedelta(seconds=1)]
    want = set()
    for inst in instants:
        best = {}
        for r in rows:
            t = R.as_utc_naive(r["time"])
            if t >= inst and (r["symbol"] not in best or (t, r["seq"]) < best[r["symbol"]][0]):
                best[r["symbol"]] = ((t, r["seq"]), r["mid_price"])
        want |= {(s, inst, k[0], mid) for s, (k, mid) in best.items()}
    got = {
        (r.symbol, R.as_utc_naive(r.instant), R.as_utc_naive(r.time), r.mid_price)
        for r in ticks.price_at_time(spark, root, instants).collect()
    }
    assert got == want
    assert not any(g[1] == instants[-1] for g in got)  # nothing at or after the last instant
