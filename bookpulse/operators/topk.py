"""Top-k per key and ranked limits.

``row_number() <= k`` over a keyed window is planned with ``WindowGroupLimit``,
which trims each partition to k rows per key before and after the shuffle,
so a hot key sends at most k rows per map task.  A global ranked limit is an
``orderBy().limit()`` (``TakeOrderedAndProject``: per-partition top-k, then a
final merge of k rows per partition).
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, key: Sequence[str], order: Sequence[Column], k: int, rank: str | None = None) -> DataFrame:
    """The first ``k`` rows per key by ``order``; optional 1-based ``rank`` column."""
    w = Window.partitionBy(*key).orderBy(*order)
    out = df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k)
    if rank:
        return out.withColumn(rank, F.col("_rn").cast("int")).drop("_rn")
    return out.drop("_rn")


def ranked_limit(df: DataFrame, order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows overall by ``order`` with a 1-based rank.

    The limit runs first (per-partition top-k and a k-row merge), then the
    rank is numbered over those k rows only.
    """
    first = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return first.withColumn(rank, F.row_number().over(w).cast("int"))
