"""Running totals over ordered rows, without putting all rows of a key in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_start(rows: DataFrame, within: list[str], order: list[str], amount: str | None = None) -> DataFrame:
    """Add ``start``, the sum of ``amount`` over the earlier rows of the same ``within`` columns,
    and ``total``, the sum over all of them.

    Rows are taken in ``order``, nulls first; equal rows in any order.  Without
    ``amount`` every row counts 1, so ``start`` numbers the rows from 0.  The rows
    are cut into ranges, each summed by itself; only the sums of the ranges are
    compared across tasks.  Null keys are one key.
    """
    keys = [*within, *order]
    amount = F.col(amount) if amount else F.lit(1)
    # The last column lets a range end between rows that are otherwise equal.
    cut = rows.repartitionByRange(*(F.col(c).asc_nulls_first() for c in keys), F.monotonically_increasing_id())
    cut = cut.withColumn("_range", F.spark_partition_id()).checkpoint()
    inside = Window.partitionBy("_range", *within).orderBy(*(F.col(c).asc_nulls_first() for c in order))
    inside = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = cut.groupBy("_range", *within).agg(F.sum(amount).cast("long").alias("_sum"))
    across = Window.partitionBy(*within)
    earlier = across.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(
        F.struct("_range", *within).alias("_key"),
        F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"),
        F.sum("_sum").over(across).alias("total"),
    )
    placed = cut.withColumn("start", (F.sum(amount).over(inside) - amount).cast("long"))
    placed = placed.withColumn("_of", F.struct("_range", *within)).join(sums, F.expr("_of <=> _key"))
    return placed.withColumn("start", F.col("start") + F.col("_before")).drop("_range", "_of", "_key", "_before")
