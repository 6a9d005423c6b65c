"""Plan shapes that keep the jobs parallel when one key or one group of copies is hot."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from bookpulse.operators import quality as Q
from bookpulse.operators import sequence


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dedup_collapses_copies_before_the_shuffle(spark):
    # made-up ticks: one delivery key repeated 2,000 times plus a few distinct keys
    at = datetime(2026, 3, 2, 10, 0, 0)
    rows = [("BTCUSDT", at, 7, 100.0, i) for i in range(2000)]
    rows += [("ETHUSDT", at + timedelta(seconds=i), i, 10.0, 5000 + i) for i in range(5)]
    df = spark.createDataFrame(rows, "symbol string, time timestamp, update_id long, mid_price double, seq long")
    out = Q.earliest_per_key(df, Q.DELIVERY_KEY, ["seq"])
    plan = _plan(out)
    assert "partial_min_by" in plan
    assert plan.index("partial_min_by") > plan.index("Exchange")  # the partial step runs below the shuffle
    got = sorted((r.symbol, r.seq) for r in out.collect())
    assert got == [("BTCUSDT", 0)] + [("ETHUSDT", 5000 + i) for i in range(5)]


def test_last_wins_pick_and_null_keys(spark):
    # made-up rows: null keys match each other, a null order value sorts first
    rows = [(None, 1, "a"), (None, 3, "b"), ("X", None, "c"), ("X", 2, "d")]
    df = spark.createDataFrame(rows, "k string, seq int, v string")
    first = sorted((r.k or "", r.v) for r in Q.earliest_per_key(df, ["k"], ["seq"]).collect())
    last = sorted((r.k or "", r.v) for r in Q.earliest_per_key(df, ["k"], ["seq"], last=True).collect())
    assert first == [("", "a"), ("X", "c")]
    assert last == [("", "b"), ("X", "d")]
    assert Q.earliest_per_key(df, ["k"], ["seq"]).columns == ["k", "seq", "v"]


def test_top_k_per_key_is_limited_before_the_shuffle(spark):
    from bookpulse.operators import topk

    # made-up rows: one key ("ALL") holds every row, as the all-symbol feed does
    rows = [("ALL", i) for i in range(1000)] + [("X", i) for i in range(3)]
    df = spark.createDataFrame(rows, "feed string, n long")
    out = topk.top_k(df, ["feed"], [F.col("n").desc()], 5, rank="rank")
    plan = _plan(out)
    assert "WindowGroupLimit" in plan
    assert plan.rindex("WindowGroupLimit") > plan.index("Exchange")  # a partial limit runs below the shuffle
    got = sorted((r.feed, r.rank, r.n) for r in out.collect())
    assert got == [("ALL", k + 1, 999 - k) for k in range(5)] + [("X", k + 1, 2 - k) for k in range(3)]


def test_carry_grows_its_frames_row_by_row(spark):
    # A frame that ends at the last row but starts later is summed up anew for every row.
    df = spark.range(3).selectExpr("'A' AS key", "timestamp_seconds(id) AS time", "id")
    for reverse in (False, True):
        plan = _plan(sequence.carry(df, ["key"], ["time"], ["id"], reverse=reverse)).lower()
        assert "unboundedpreceding$(), -1" in plan
        assert "rowframe, 1, unboundedfollowing" not in plan
