"""The alert job gives the same alerts whether its ordered passes use time buckets
or buckets cut by row count (the path taken when one symbol-hour is too hot)."""

from __future__ import annotations

import os

import pytest

from bookpulse.plans import jobs


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_row_count_buckets_give_the_same_alerts(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)

    def alerts(bound):
        rows = jobs.alert_job(spark, root, max_bucket_rows=bound).collect()
        return sorted((r.id, r.symbol, r.alert_type, r.time, r.severity) for r in rows)

    by_time = alerts(10**9)
    by_rows = alerts(25)
    assert by_rows == by_time
    assert len(by_time) > 0


@pytest.mark.parametrize(
    "name",
    ["alerts_union", "alert_imbalance_flip", "alert_velocity_spike", "alert_spread_widening", "imbalance_velocity"],
)
def test_tick_passes_give_the_same_rows_with_row_count_buckets(spark, data_dir, name):
    from bookpulse.plans import ticks

    root = os.path.join(data_dir, "odd")
    fn = getattr(ticks, name)
    assert ticks.row_parts(spark, root, 25) is not None
    assert ticks.row_parts(spark, root) is None

    def rows(bound):
        return sorted(tuple(str(v) for v in r) for r in fn(spark, root, max_bucket_rows=bound).collect())

    assert rows(25) == rows(10**9)


def test_stored_cooldown_matches_a_plain_loop(spark, data_dir):
    from bookpulse.plans import stored_alerts

    root = os.path.join(data_dir, "sf0.01")
    last, want = {}, []
    stored = spark.read.parquet(f"{root}/alert_log.parquet").select("time", "id", "symbol", "alert_type").collect()
    for r in sorted(r for r in stored if r.time is not None):
        key = r.symbol, r.alert_type
        if key not in last or (r.time - last[key]).total_seconds() >= 60:
            last[key] = r.time
            want.append(r.id)
    assert sorted(r.id for r in stored_alerts.alert_cooldown(spark, root).collect()) == sorted(want)


def test_running_the_alert_job_again_adds_nothing(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.001")
    first = sorted(jobs.alert_job(spark, root, target=str(tmp_path)).collect())
    assert sorted(jobs.alert_job(spark, root, target=str(tmp_path)).collect()) == first
