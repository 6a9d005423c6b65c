"""Incidents, outcomes, thresholds and window repair on made-up rows with one very busy symbol."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from bookpulse import schemas
from bookpulse.operators import quality, windows
from bookpulse.plans import jobs, signals, stored_alerts
from bookpulse.plans.sql_checks import ORACLES
from tests.support import assert_same_rows, duck

START = datetime(2026, 3, 2, 10, tzinfo=timezone.utc)


def tick(seq, symbol, seconds, imbalance, mid=100.0, delay=0.1, **values):
    at = START + timedelta(seconds=seconds)
    row = dict.fromkeys(f.name for f in schemas.TICK_METRICS.fields)
    row |= dict(seq=seq, time=at, symbol=symbol, mid_price=mid, best_bid=mid - 1, best_ask=mid + 1, imbalance_ratio=imbalance)
    row |= dict(bid_volume=1.0, ask_volume=1.0, total_volume=2.0, spread_bps=abs(imbalance) * 7, published_at=at + timedelta(seconds=delay))
    return row | values


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """Three hours of ticks, nine of ten for one symbol, with late, repeated and unusable ones."""
    draw, rows = random.Random(8), []
    for seq in range(6000):
        symbol = "HOT" if draw.random() < 0.9 else draw.choice(["b ", "C"])
        delay = draw.choice([0.2] * 30 + [7.0, 70.0, 400.0])
        rows.append(tick(seq, symbol, draw.randint(0, 10_800), round(draw.uniform(-1, 1), 2), 100.0 + draw.randint(-5, 5), delay))
    rows += [dict(r, seq=r["seq"] + 6000, symbol=r["symbol"].lower(), imbalance_ratio=0.0) for r in rows[::50]]
    rows += [tick(20_000, " ", 5, 0.5), tick(20_001, "HOT", 5, float("nan")), tick(20_002, "HOT", 6, 2.0), tick(20_003, "C", 7, 0.9, -1.0)]
    folder = tmp_path_factory.mktemp("ticks")
    spark.createDataFrame(rows, schemas.TICK_METRICS).coalesce(1).write.parquet(f"{folder}/tick_metrics.parquet")
    alerts, at = [], 0.0
    for i in range(3000):
        # Some gaps are exactly as long as an incident allows; one burst lasts for hours.
        at += draw.choice([0, 1, 30, 119, 120, 120.5, 4000]) if i > 1500 else draw.choice([1, 30, 60])
        kind = draw.choice(["EXTREME_IMBALANCE", "imbalance_flip ", "test"])
        alerts.append((i, START + timedelta(seconds=at), "HOT" if i % 10 else "b", kind, draw.choice([None, "LOW", "high", "CRITICAL", "INFO"]), "m", draw.random(), 0.5, None, None, None))
    alerts.append((9000, START, "  ", "test", "HIGH", "m", 1.0, 0.5, None, None, None))
    spark.createDataFrame(alerts, schemas.ALERT_LOG).coalesce(1).write.parquet(f"{folder}/alert_log.parquet")
    return str(folder)


def views(root):
    con = duck(root + "/none")
    for table in ("tick_metrics", "alert_log"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{root}/{table}.parquet/*.parquet')")
    return con


@pytest.mark.parametrize("max_bucket_rows", [100, 2_000_000])
def test_incidents_across_buckets(spark, root, max_bucket_rows):
    found = stored_alerts.alert_incidents(spark, root, max_bucket_rows=max_bucket_rows)
    assert assert_same_rows(found, views(root), ORACLES["alert_incidents"]) > 100
    longest = found.selectExpr("max(end_time - start_time) > interval 10 hours as long").first()
    assert longest.long


@pytest.mark.parametrize("max_bucket_rows", [100, 2_000_000])
def test_outcomes_across_buckets(spark, root, max_bucket_rows):
    found = signals.signal_outcomes(spark, root, max_bucket_rows=max_bucket_rows)
    assert_same_rows(found, views(root), ORACLES["signal_outcomes"])


def test_thresholds_keep_their_rank(spark, root, data_dir):
    for folder in (root, f"{data_dir}/sf0.01", f"{data_dir}/odd"):
        used = signals.usable_ticks(spark, folder, ["imbalance_ratio", "spread_bps"], signals.is_imbalance("imbalance_ratio"))
        values = defaultdict(list)
        for r in used.where("spread_bps >= 0 and spread_bps < double('infinity')").collect():
            values[r.symbol, r.time.hour].append((abs(r.imbalance_ratio), r.spread_bps))
        for q in (0.99, 0.5):
            found = signals.adaptive_thresholds(spark, folder, q).collect()
            assert {(r.symbol, r.hour): r.sample_count for r in found} == {k: len(v) for k, v in values.items()}
            for r in found:
                for i, threshold in enumerate((r.imbalance_threshold, r.spread_threshold)):
                    of = [v[i] for v in values[r.symbol, r.hour]]
                    assert threshold in of
                    assert sum(v < threshold for v in of) <= (q + 0.005) * len(of)
                    assert sum(v <= threshold for v in of) >= (q - 0.005) * len(of)


def test_repair_replaces_only_windows_with_late_ticks(spark, root, tmp_path):
    """The store is built from the ticks that were there in time, so it lacks the late ones."""
    ticks = quality.valid_ticks(spark.read.parquet(f"{root}/tick_metrics.parquet"))
    in_time = windows.tumbling_and_sliding(ticks.where("published_at < time + interval 5 seconds"))
    stored = in_time.select(*schemas.WINDOW_COLUMNS).withColumn("date", F.to_date("time"))
    stored.write.partitionBy("date").parquet(f"{tmp_path}/windows")
    key = ["symbol", "window_type", "window_start"]
    before = spark.read.parquet(f"{tmp_path}/windows").toPandas().set_index(key).sort_index()
    for _ in range(2):
        restated = jobs.window_repair_job(spark, root, target=str(tmp_path))
        assert_same_rows(restated, views(root), ORACLES["window_repair_job"])
        after = spark.read.parquet(f"{tmp_path}/windows").toPandas().set_index(key).sort_index()
        fixed = restated.toPandas().set_index(key).sort_index()
        assert after.index.is_unique and set(after.index) == set(before.index) | set(fixed.index)
        assert after.loc[fixed.index, "sample_count"].equals(fixed["sample_count"])
        others = before.index.difference(fixed.index)
        assert len(others) and after.loc[others].equals(before.loc[others])
