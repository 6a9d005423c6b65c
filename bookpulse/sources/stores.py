"""Keyed writes on plain Parquet tables: first-wins append, last-wins upsert,
idempotent alerts, expiry by day, and the JDBC transport.

Stored tables are partitioned by ``date`` (the UTC day of the event time), so
conflict checks, upserts and retention touch only the days a batch carries.
There is no transaction log: a single writer per table is assumed, and every
write is idempotent, so a job that is re-run after a failure (or replays a
batch) converges to the same table.
"""

from __future__ import annotations

import uuid
from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bookpulse.operators.quality import earliest_per_key

PARTITION = "date"


def _file_system(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def has_data(spark: SparkSession, path: str) -> bool:
    """Whether the folder holds anything but Spark's own marker files."""
    fs, p = _file_system(spark, path)
    return fs.exists(p) and any(s.getPath().getName()[0] not in "_." for s in fs.listStatus(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def read_store(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The stored table at ``path``, or None before its first write; a table that is
    there but can't be read is an error."""
    if not has_data(spark, path):
        return None
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def numbered(spark: SparkSession, path: str, prefix: str = "") -> list[int]:
    """The numbers that name files and folders under ``path``, after ``prefix``, in order."""
    fs, folder = _file_system(spark, path)
    names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
    numbers = [n.removeprefix(prefix) for n in names if n.startswith(prefix)]
    return sorted(int(n) for n in numbers if n.isdigit())


def versions(spark: SparkSession, path: str) -> tuple[str | None, str]:
    """The newest complete version of the table under ``path``, if any, and a path for the next one."""
    fs, _ = _file_system(spark, path)
    numbers = numbered(spark, path)
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    complete = [n for n in numbers if fs.exists(jvm_path(f"{path}/{n}/_SUCCESS"))]
    return (f"{path}/{complete[-1]}" if complete else None), f"{path}/{numbers[-1] + 1 if numbers else 1}"


def written(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once to ``path`` and read it back.

    Used where a job reads one result several times (quarantine, then keyed
    appends): the result is computed once, and the plans that follow start
    from a plain scan instead of the whole lineage.
    """
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def write_whole(spark: SparkSession, df: DataFrame, path: str, unfinished: str) -> None:
    """Write ``df`` to the new folder ``path``, which appears with all its files at once.

    Until then they are in a fresh folder under ``unfinished``.
    """
    made = f"{unfinished}/{uuid.uuid4().hex[:12]}"
    df.write.parquet(made)
    fs, final = _file_system(spark, path)
    fs.mkdirs(final.getParent())
    if not fs.rename(_file_system(spark, made)[1], final):
        raise OSError(f"{made} could not become {path}")


def with_partition(df: DataFrame, time_col: str = "time") -> DataFrame:
    return df.withColumn(PARTITION, F.to_date(F.col(time_col)))


def first_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str], last: bool = False) -> DataFrame:
    """One row per key, the first by ``order`` (the last with ``last``), picked by a
    partial aggregate so repeated keys collapse before the shuffle."""
    return earliest_per_key(df, key, order, last)


def first_unstored(
    spark: SparkSession,
    rows: DataFrame,
    path: str,
    key: Sequence[str],
    order: Sequence[str],
    time_col: str = "time",
) -> DataFrame:
    """The first row by the ``order`` columns of each key that is not stored yet, with its partition.

    The anti-join reads only the partitions the batch touches.
    """
    batch = first_per_key(with_partition(rows, time_col), key, order)
    stored = read_store(spark, path)
    if stored is None:
        return batch
    touched = batch.select(PARTITION).distinct()
    old_keys = stored.join(touched, on=PARTITION, how="left_semi").select(PARTITION, *key)
    return batch.join(old_keys, on=[PARTITION, *key], how="left_anti")


def append_first_wins(
    spark: SparkSession,
    rows: DataFrame,
    path: str,
    key: Sequence[str],
    order: Sequence[str],
    time_col: str = "time",
) -> None:
    """Append rows whose key is not stored yet; within the batch the first by the ``order`` columns wins.

    Rows already stored are never changed, so loading the same rows again is a no-op.
    """
    batch = first_unstored(spark, rows, path, key, order, time_col)
    batch.write.mode("append").partitionBy(PARTITION).parquet(path)


def upsert_last_wins(
    spark: SparkSession,
    rows: DataFrame,
    path: str,
    staging: str,
    key: Sequence[str],
    order: Sequence[str],
    time_col: str = "time",
) -> None:
    """Replace every value column of a stored key by the batch's last row for it
    (last by the ``order`` columns).

    Nulls in the winning row replace stored values.  Only the partitions the
    batch touches are rewritten: the merged partitions are staged first, then
    swapped in with a dynamic partition overwrite.
    """
    batch = first_per_key(with_partition(rows, time_col), key, order, last=True)
    stored = read_store(spark, path)
    if stored is None:
        batch.write.mode("overwrite").partitionBy(PARTITION).parquet(path)
        return
    touched = batch.select(PARTITION).distinct()
    old = stored.join(touched, on=PARTITION, how="left_semi")
    kept_old = old.join(batch.select(PARTITION, *key), on=[PARTITION, *key], how="left_anti")
    merged = kept_old.unionByName(batch.select(*old.columns))
    merged.write.mode("overwrite").partitionBy(PARTITION).parquet(staging)
    (
        spark.read.parquet(staging)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(PARTITION)
        .parquet(path)
    )


PARTS = "path string, rows long, first timestamp, last timestamp"


def expire(
    spark: SparkSession, rows: DataFrame, folder: str, ttl_seconds: int, as_of, time_col: Column
) -> tuple[int, int]:
    """Expire the table under ``folder`` at ``as_of``; returns the numbers of rows kept and removed.

    The table is a list of parts, one for each day.  A day that is still alive as a
    whole stays where it is, and one that is over as a whole leaves the list; neither
    is read.  Only days that ``as_of`` cuts are written anew.  Each run writes a new
    version of the list, so a stopped run changes nothing.  Files of expired days are
    no longer part of the table, but they are not deleted.

    ``rows`` is the table before the first run.  Rows without a time are removed.
    """
    current, next_version = versions(spark, f"{folder}/parts")
    kept, cut, before = [], rows, None
    if current:
        alive = F.col("first") + F.make_dt_interval(secs=F.lit(ttl_seconds)) > as_of
        over = F.col("last") + F.make_dt_interval(secs=F.lit(ttl_seconds)) <= as_of
        parts = spark.read.schema(PARTS).parquet(current).select("*", alive.alias("alive"), over.alias("over")).collect()
        kept, before = [p for p in parts if p.alive], sum(p.rows for p in parts)
        paths = [p.path for p in parts if not p.alive and not p.over]
        cut = spark.read.schema(rows.schema).parquet(*paths) if paths else None
    made = []
    if cut is not None:
        path = f"{folder}/rows-{uuid.uuid4().hex[:12]}"
        left = cut.where(time_col + F.make_dt_interval(secs=F.lit(ttl_seconds)) > as_of)
        left.withColumn(PARTITION, F.to_date(time_col)).write.partitionBy(PARTITION).parquet(path)
        # A row's day is in the name of its folder.
        written_rows = spark.read.schema(rows.schema).parquet(f"{path}/{PARTITION}=*") if has_data(spark, path) else left.limit(0)
        day = F.regexp_extract(F.input_file_name(), rf"{PARTITION}=([0-9-]+)", 1).alias("day")
        days = written_rows.select(day, time_col.alias("at")).groupBy("day").agg(F.count("*").alias("rows"), F.min("at"), F.max("at"))
        made = [(f"{path}/{PARTITION}={r[0]}", *r[1:]) for r in days.collect()]
    listed = [(p.path, p.rows, p.first, p.last) for p in kept] + made
    spark.createDataFrame(listed, PARTS).coalesce(1).write.parquet(next_version)
    left_rows = sum(p[1] for p in listed)
    return left_rows, (rows.count() if before is None else before) - left_rows


def unexpired(spark: SparkSession, folder: str, schema) -> DataFrame:
    """The rows that the last run of :func:`expire` left."""
    current, _ = versions(spark, f"{folder}/parts")
    paths = [p.path for p in spark.read.schema(PARTS).parquet(current).collect()] if current else []
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def write_jdbc(df: DataFrame, url: str, table: str, batch_rows: int = 1000, **props: str) -> None:
    """Write a whole table over JDBC in ``batch_rows``-row batches."""
    df.write.mode("append").option("batchsize", str(batch_rows)).jdbc(url, table, properties=props)


def read_jdbc_range(
    spark: SparkSession,
    url: str,
    table: str,
    symbol: str,
    start,
    end,
    partitions: int = 8,
    **props: str,
) -> DataFrame:
    """One symbol's rows with time in [start, end]: the predicates are pushed to the
    database and the time range is split into ``partitions`` parallel reads."""
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("partitionColumn", "time")
        .option("lowerBound", str(start))
        .option("upperBound", str(end))
        .option("numPartitions", str(partitions))
    )
    for k, v in props.items():
        reader = reader.option(k, v)
    df = reader.load()
    return df.where(
        (F.col("symbol") == symbol)
        & (F.col("time") >= F.lit(start).cast("timestamp"))
        & (F.col("time") <= F.lit(end).cast("timestamp"))
    )
