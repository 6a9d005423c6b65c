"""Ordered per-key operators that stay parallel when one key is hot.

``partitionBy(symbol)`` windows put a symbol's whole history in one task, and
one symbol may hold a large share of all rows.  These operators cut each
key's timeline into fixed time buckets, partition by ``(key, bucket)``, and
seed every bucket with what the rows before it left behind.  The seeds come
from a per-bucket aggregate (one row per key and bucket), so the only large
shuffle is on ``(key, bucket)`` and its size per task is bounded by the
bucket length, not by the key.  When one bucket of one key may itself be too
hot (a burst), a caller passes ``max_bucket_rows``: the bucket sizes are
checked and, above the bound, buckets are cut by row count instead, from a
range partitioning of the rows in key and tick order.

``carry``
    For every row, the latest non-null value of some columns among the rows
    strictly before it (or strictly after it, ``reverse=True``) within its
    key: ``lag`` when the column is never null, an as-of lookup when it is
    null on all but the "right side" rows of a union.

``greedy_keep``
    The cooldown / throttle fold: keep a key's first row, then each next row
    at least ``gap`` after the last kept one, for runs of any length.
"""

from __future__ import annotations

from functools import reduce
from operator import and_
from typing import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from bookpulse.session import checkpoint_base

DEFAULT_BUCKET_SECONDS = 3600
# Most rows one (key, time bucket) may hold; above it, buckets are cut by row count.
MAX_BUCKET_ROWS = 2_000_000


def bucket_of(time_col: Column, bucket_seconds: int) -> Column:
    us = int(bucket_seconds) * 1_000_000
    return F.floor(F.unix_micros(time_col) / F.lit(us)).cast("bigint")


def bucketed(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    time_col: str,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    max_bucket_rows: int | None = None,
    row_parts: int | None = None,
) -> DataFrame:
    """``df`` with ``_bkt``, a bucket id that grows with ``order`` inside each key.

    Buckets are fixed time spans.  With ``max_bucket_rows`` the spans are first
    checked with a partial count per (key, span), an extra pass over the input
    that is cheap when the input is a written table.  When a span holds more
    rows than the bound, it is too hot for one task: the rows are range-partitioned
    on ``(key, order)`` into partitions of about ``max_bucket_rows / 2`` rows, which
    splits a hot key and a hot span alike, and the partition id becomes the
    bucket.  That assignment is written once to the shared checkpoint folder so
    every later use of the rows sees the same buckets.

    A caller that has already found a hot bucket on a cheaper table (see
    :func:`row_parts_for`) passes ``row_parts`` and skips the check.
    """
    key, order = list(key), list(order)
    if row_parts is None:
        timed = df.withColumn("_bkt", bucket_of(F.col(time_col), bucket_seconds))
        if max_bucket_rows is None:
            return timed
        row_parts = row_parts_for(timed, key, time_col, bucket_seconds, max_bucket_rows)
        if row_parts is None:
            return timed
    checkpoint_base(df.sparkSession)
    ranged = df.repartitionByRange(row_parts, *[F.col(c) for c in [*key, *order]])
    return ranged.withColumn("_bkt", F.spark_partition_id().cast("bigint")).checkpoint()


def row_parts_for(
    df: DataFrame,
    key: Sequence[str],
    time_col: str,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    max_bucket_rows: int = MAX_BUCKET_ROWS,
) -> int | None:
    """How many row-count buckets to cut ``df`` into when some (key, time span)
    holds more than ``max_bucket_rows`` rows; None when no span does.

    One partial count per (key, span): cheap on a plain scan of the key and time
    columns, which also bounds any subset of its rows under the same key.
    """
    spans = df.groupBy(*key, bucket_of(F.col(time_col), bucket_seconds).alias("_span"))
    most, total = spans.agg(F.count(F.lit(1)).alias("_n")).agg(F.max("_n"), F.sum("_n")).first()
    if most is None or most <= max_bucket_rows:
        return None
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return max(parallelism, -(-2 * int(total) // max_bucket_rows))


def carry(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    time_col: str = "time",
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    reverse: bool = False,
    prefix: str = "prev_",
    max_bucket_rows: int | None = None,
    row_parts: int | None = None,
) -> DataFrame:
    """Add ``{prefix}{v}``: the nearest earlier (or later) non-null ``v`` of the key.

    ``order`` lists the columns that order rows within a key; the first is
    normally ``time_col``.  Rows with a null ``time_col`` must be removed first.
    A ``_bkt`` column already on the input (from :func:`bucketed` with the same
    key and order) is used as it is and kept; otherwise buckets are time spans,
    checked against ``max_bucket_rows`` when it is given.

    The input is shuffled once, on ``(key, bucket)`` (buckets as in
    :func:`bucketed`).  One window pass gives each row the value carried within
    its bucket and the bucket's own edge value; the edges (one row per bucket)
    are turned into seeds for the following buckets and joined back on the same
    partitioning.
    """
    key = list(key)
    order = list(order)
    # Later rows are read backwards: Spark grows a frame that starts at the first row
    # by one row at a time, but sums up one that ends at the last row anew for every row.
    along = F.desc if reverse else F.asc
    w_bucket = Window.partitionBy(*key, "_bkt").orderBy(*[along(c) for c in order])
    w_in = w_bucket.rowsBetween(Window.unboundedPreceding, -1)
    w_bucket = w_bucket.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    given = "_bkt" in df.columns
    within = df if given else bucketed(df, key, order, time_col, bucket_seconds, max_bucket_rows, row_parts)
    for v in values:
        within = within.withColumn(f"_in_{v}", F.last(F.col(v), ignorenulls=True).over(w_in))
        within = within.withColumn(f"_edge_{v}", F.last(F.col(v), ignorenulls=True).over(w_bucket))

    edges = within.groupBy(*key, "_bkt").agg(*[F.first(f"_edge_{v}").alias(f"_edge_{v}") for v in values])
    w_seed = Window.partitionBy(*key).orderBy(along("_bkt")).rowsBetween(Window.unboundedPreceding, -1)
    seeds = edges.select(
        *key,
        "_bkt",
        *[F.last(F.col(f"_edge_{v}"), ignorenulls=True).over(w_seed).alias(f"_seed_{v}") for v in values],
    )
    joined = within.drop(*[f"_edge_{v}" for v in values]).join(seeds, on=[*key, "_bkt"], how="left")
    for v in values:
        joined = joined.withColumn(f"{prefix}{v}", F.coalesce(F.col(f"_in_{v}"), F.col(f"_seed_{v}")))
    joined = joined.drop(*[f"_seed_{v}" for v in values], *[f"_in_{v}" for v in values])
    return joined if given else joined.drop("_bkt")


def _kept(times: np.ndarray, last: int | None, gap_us: int) -> list[int]:
    """Indices of the times kept after ``last``, each at least ``gap_us`` after the one before."""
    at = 0 if last is None else int(np.searchsorted(times, last + gap_us))
    kept = []
    while at < len(times):
        kept.append(at)
        at = int(np.searchsorted(times, times[at] + gap_us))
    return kept


def greedy_keep(
    df: DataFrame,
    key: Sequence[str],
    time_col: str,
    ties: Sequence[str],
    gap_seconds: float,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Rows kept by the gap rule, per key in order of ``(time_col, *ties)``.

    The first row of a key is kept; a later row is kept when its time is at
    least ``gap_seconds`` after the last kept row.  Dropped rows do not extend
    the wait.  ``(key, time_col, *ties)`` must identify a row.  Rows with a
    null time are not kept.  The result has the input's columns.

    The rule is a chain through a key's whole history, but a time bucket only
    depends on the last time kept before it.  Each bucket first works out, for
    every row that could be its first kept one, which time it would keep last.
    These short tables are chained per key, and each bucket then marks its kept
    times from where the chain enters it.
    """
    key, ties = list(key), list(ties)
    df = df.where(F.col(time_col).isNotNull())
    if gap_seconds <= 0:
        return df
    gap_us, width = int(round(gap_seconds * 1_000_000)), bucket_seconds * 1_000_000
    checkpoint_base(df.sparkSession)
    times = df.select(*key, F.unix_micros(time_col).alias("_t"), bucket_of(F.col(time_col), bucket_seconds).alias("_bkt"))
    times = times.distinct().checkpoint()
    keys = StructType(df.select(*key).schema.fields)

    def table(group: tuple, columns: dict[str, pa.Array]) -> pa.Table:
        rows = len(next(iter(columns.values())))
        return pa.table({name: pa.repeat(value, rows) for name, value in zip(key, group)} | columns)

    def passages(group: tuple, rows: pa.Table) -> pa.Table:
        t = np.sort(rows.column("_t").to_numpy())
        following = np.searchsorted(t, t + gap_us)
        last = np.arange(len(t))
        for i in range(len(t) - 1, -1, -1):
            if following[i] < len(t):
                last[i] = last[following[i]]
        # A time kept before the bucket holds back rows of its first gap only.
        entries = int(np.searchsorted(t, group[-1].as_py() * width + gap_us)) + 1
        entry, leave = t[:entries], t[last[:entries]]
        bucket = pa.repeat(group[-1], len(entry))
        return table(group[:-1], {"_bkt": bucket, "_entry": pa.array(entry), "_leave": pa.array(leave)})

    def chain(group: tuple, rows: pa.Table) -> pa.Table:
        bucket, entry, leave = (rows.column(c).to_numpy() for c in ("_bkt", "_entry", "_leave"))
        order = np.lexsort((entry, bucket))
        bucket, entry, leave = bucket[order], entry[order], leave[order]
        starts = np.flatnonzero(np.concatenate([[True], np.diff(bucket) != 0]))
        last, seeds = None, []
        for a, b in zip(starts, [*starts[1:], len(bucket)]):
            seeds.append(last)
            at = a if last is None else a + int(np.searchsorted(entry[a:b], last + gap_us))
            last = int(leave[at]) if at < b else last
        return table(group, {"_bkt": pa.array(bucket[starts]), "_last": pa.array(seeds, pa.int64())})

    def mark(group: tuple, rows: pa.Table) -> pa.Table:
        t = np.sort(rows.column("_t").to_numpy())
        return table(group[:-1], {"_kept": pa.array(t[_kept(t, rows.column("_last")[0].as_py(), gap_us)])})

    def schema(*columns: str) -> StructType:
        return StructType([*keys.fields, *(StructField(c, LongType()) for c in columns)])

    passed = times.groupBy(*key, "_bkt").applyInArrow(passages, schema("_bkt", "_entry", "_leave"))
    seeds = passed.groupBy(*key).applyInArrow(chain, schema("_bkt", "_last"))
    seeded = times.alias("t").join(seeds.alias("s"), _same([*key, "_bkt"], "t", "s")).select("t.*", "s._last")
    kept = seeded.groupBy(*key, "_bkt").applyInArrow(mark, schema("_kept"))
    # Of rows at one kept time the first by the ties is kept.
    first = df.withColumn("_kept", F.unix_micros(time_col)).groupBy(*key, "_kept").agg(
        F.min_by(F.struct(*df.columns), F.struct(*ties)).alias("_row")
    )
    return first.alias("f").join(kept.alias("k"), _same([*key, "_kept"], "f", "k"), "left_semi").select("_row.*")


def _same(columns: Sequence[str], left: str, right: str) -> Column:
    """Equality of the columns of two sides, null being equal to null."""
    return reduce(and_, (F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in columns))
