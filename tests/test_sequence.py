"""Bucket-seeded carry and the cooldown fold against brute-force Python versions."""

from __future__ import annotations

import random
import time
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from bookpulse.operators import sequence

T0 = datetime(2026, 3, 2, 0, 0, 0)


def brute_keep(times, gap):
    kept, last = [], None
    for t in sorted(times):
        if last is None or t - last >= gap:
            kept.append(t)
            last = t
    return kept


def test_cooldown_golden(spark):
    secs = [0, 30, 59, 60, 100, 125, 181]
    df = spark.createDataFrame([("A", "X", T0 + timedelta(seconds=s), i) for i, s in enumerate(secs)],
                               "symbol string, alert_type string, time timestamp, id long")
    kept = sequence.greedy_keep(df, ["symbol", "alert_type"], "time", ["id"], 60)
    assert sorted((r.time - T0).total_seconds() for r in kept.collect()) == [0, 60, 125]


def _random_events(n_keys=3, n=400, seed=7):
    rnd = random.Random(seed)
    rows = []
    for k in range(n_keys):
        t = 0.0
        for i in range(n):
            # Bursts and pauses; one key is dense and never pauses for a whole gap.
            t += rnd.choice([0.5, 3, 17, 45, 61, 200]) if k else rnd.choice([0.2, 1, 5])
            rows.append((f"K{k}", T0 + timedelta(seconds=t), k * 100000 + i))
    return rows


def test_greedy_keep_matches_brute_force(spark):
    rows = _random_events()
    df = spark.createDataFrame(rows, "key string, time timestamp, id long")
    for bucket_seconds in (7, 120, 3600):  # buckets shorter and longer than the gap
        kept = sequence.greedy_keep(df, ["key"], "time", ["id"], 60, bucket_seconds=bucket_seconds)
        got = sorted((r.key, r.time) for r in kept.collect())
        want = []
        for k in sorted({r[0] for r in rows}):
            want += [(k, t) for t in brute_keep([r[1] for r in rows if r[0] == k], timedelta(seconds=60))]
        assert got == sorted(want)


def test_carry_is_lag_across_buckets(spark):
    rows = _random_events(n=200)
    df = spark.createDataFrame(rows, "key string, time timestamp, id long").withColumn("v", F.col("id"))
    out = sequence.carry(df, ["key"], ["time", "id"], ["v"], "time", bucket_seconds=30)
    got = {r.id: r.prev_v for r in out.collect()}
    for k in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == k), key=lambda r: (r[1], r[2]))
        prev = None
        for r in ordered:
            assert got[r[2]] == prev
            prev = r[2]


def test_carry_reverse_finds_next(spark):
    rows = _random_events(n=100)
    df = spark.createDataFrame(rows, "key string, time timestamp, id long").withColumn("v", F.col("id"))
    out = sequence.carry(df, ["key"], ["time", "id"], ["v"], "time", bucket_seconds=30, reverse=True, prefix="next_")
    got = {r.id: r.next_v for r in out.collect()}
    for k in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == k), key=lambda r: (r[1], r[2]))
        for a, b in zip(ordered, ordered[1:] + [None]):
            assert got[a[2]] == (b[2] if b else None)


def test_carry_reverse_with_nulls(spark):
    # Rows without a key see the later ones of their bucket only; a null order value sorts first.
    draw = random.Random(5)
    rows = [(draw.choice([None, "A", "B"]), T0 + timedelta(seconds=i // 2), i % 2 or None, draw.choice([None, i])) for i in range(300)]
    rows.append(("C", T0, 1, None))
    df = spark.createDataFrame(rows, "key string, time timestamp, tie int, v int")
    out = sequence.carry(df, ["key"], ["time", "tie"], ["v"], "time", bucket_seconds=30, reverse=True, prefix="next_")
    got = {(r.key, r.time, r.tie): r.next_v for r in out.collect()}
    want = {}
    for i, (key, at, tie, _) in enumerate(rows):
        later = (r for r in rows[i + 1 :] if r[0] == key and r[3] is not None)
        if key is None:
            later = (r for r in later if r[1].timestamp() // 30 == at.timestamp() // 30)
        want[key, at, tie] = next((r[3] for r in later), None)
    assert got == want


def test_carry_with_row_count_buckets_is_lag(spark):
    # a bound of 10 rows per bucket sends the made-up events through range partitioning
    rows = _random_events(n=200)
    df = spark.createDataFrame(rows, "key string, time timestamp, id long").withColumn("v", F.col("id"))
    out = sequence.carry(df, ["key"], ["time", "id"], ["v"], "time", bucket_seconds=3600, max_bucket_rows=10)
    got = {r.id: r.prev_v for r in out.collect()}
    assert len(got) == len(rows)
    for k in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == k), key=lambda r: (r[1], r[2]))
        prev = None
        for r in ordered:
            assert got[r[2]] == prev
            prev = r[2]


def test_greedy_keep_on_a_symbol_that_never_pauses(spark):
    # 200,000 books of one symbol, 100 ms apart
    df = spark.range(200_000).select(
        F.lit("HOT").alias("key"), F.timestamp_millis(F.lit(1_772_409_600_000) + F.col("id") * 100).alias("time"), "id"
    )
    start = time.monotonic()
    kept = sorted(r.id for r in sequence.greedy_keep(df, ["key"], "time", ["id"], 60).collect())
    assert kept == list(range(0, 200_000, 600))
    assert time.monotonic() - start < 60


def test_greedy_keep_takes_the_first_of_equal_times(spark):
    rows = [(None, T0, 2), (None, T0, 1), ("A", None, 3), ("A", T0, 4)]
    df = spark.createDataFrame(rows, "key string, time timestamp, id long")
    assert sorted(r.id for r in sequence.greedy_keep(df, ["key"], "time", ["id"], 60).collect()) == [1, 4]


def test_hot_bucket_is_split_by_row_count(spark):
    # made-up burst: 300 rows of one key inside one second
    from datetime import datetime as dt

    start = dt(2026, 3, 2, 10, 0, 0)
    rows = [("HOT", start + timedelta(microseconds=i * 1000), i) for i in range(300)]
    df = spark.createDataFrame(rows, "key string, time timestamp, id long")
    out = sequence.bucketed(df, ["key"], ["time", "id"], "time", 3600, max_bucket_rows=40)
    sizes = [r["count"] for r in out.groupBy("_bkt").count().collect()]
    assert sum(sizes) == 300 and len(sizes) > 1 and max(sizes) <= 40
    ids = sorted((r.id, r._bkt) for r in out.collect())
    assert [b for _, b in ids] == sorted(b for _, b in ids)  # buckets follow tick order
