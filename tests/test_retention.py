"""Expiry that goes on from the rows it kept."""

from __future__ import annotations

import os
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from bookpulse.config import RETENTION_SECONDS
from bookpulse.plans import stores as P
from bookpulse.sources import stores as S
from bookpulse.sources import tables as T


def usable_time(name, row):
    return row["time"] or (row["window_end"] if name == "window_stats" else None)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_later_runs_start_from_the_kept_rows(spark, data_dir, tmp_path, folder):
    root = os.path.join(data_dir, folder)
    left = {name: T.read_table(spark, root, name).collect() for name in RETENTION_SECONDS}
    newest = max(t for name, rows in left.items() for r in rows if (t := usable_time(name, r)))
    read = {}
    for days in (-3, -3, -2.4, 0, 6.5, 40):
        as_of = newest + timedelta(days=days)
        found = {r.table_name: (r.rows_kept, r.rows_removed) for r in P.retention_job(spark, root, as_of, str(tmp_path)).collect()}
        for name, ttl in RETENTION_SECONDS.items():
            kept = [r for r in left[name] if (t := usable_time(name, r)) and t + timedelta(seconds=ttl) > as_of]
            assert found[name] == (len(kept), len(left[name]) - len(kept))
            stored = S.unexpired(spark, f"{tmp_path}/{name}", T.read_table(spark, root, name).schema)
            assert Counter(map(str, stored.collect())) == Counter(map(str, kept))
            files = {r.f for r in stored.select(F.input_file_name().alias("f")).distinct().collect()}
            # All but the days that as_of cuts stay in their files.
            assert len(files - read.get(name, files)) <= 1
            left[name], read[name] = kept, files
    assert not any(left.values())


def test_tables_without_rows(spark, data_dir, tmp_path):
    for name in RETENTION_SECONDS:
        T.read_table(spark, os.path.join(data_dir, "sf0.001"), name).limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    for _ in range(2):
        found = P.retention_job(spark, str(tmp_path), target=f"{tmp_path}/kept").collect()
        assert sorted(map(tuple, found)) == sorted((name, 0, 0) for name in RETENTION_SECONDS)
