"""Order books rebuilt from ``book_updates``: base snapshots and the numbered changes after them."""

from __future__ import annotations

from typing import Optional

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bookpulse.config import DEFAULT, Params
from bookpulse.operators import replay as R
from bookpulse.session import work_dir
from bookpulse.sources import tables as T


def book_replay_job(
    spark: SparkSession,
    root: str,
    params: Params = DEFAULT,
    target: Optional[str] = None,
    piece_rows: int = R.PIECE_ROWS,
) -> DataFrame:
    """The metrics of every symbol's book after each change that follows a snapshot without a gap.

    Writes them to ``{target}/books`` and every gap in the ids (symbol, id expected,
    id received, time) to ``{target}/gaps``; running it again replaces both.
    ``piece_rows`` is the number of updates that one task replays.
    """
    base = target or work_dir(spark, "book-replay")
    chain = R.chained(T.book_updates(spark, root), piece_rows).checkpoint()
    R.gaps(chain).write.mode("overwrite").parquet(f"{base}/gaps")
    R.replayed(chain, params.depth).write.mode("overwrite").parquet(f"{base}/books")
    return spark.read.parquet(f"{base}/books")


def book_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Every place after a symbol's snapshot where updates were lost: the id expected and the id received."""
    return R.gaps(R.chained(T.book_updates(spark, root)))


def liquidity_map_job(
    spark: SparkSession, root: str, target: Optional[str] = None, piece_rows: int = R.PIECE_ROWS
) -> DataFrame:
    """Where orders rest: per symbol, minute, side and price the mean volume over all books of the minute.

    The map is written to ``{target}/liquidity``; running it again replaces it.
    """
    path = (target or work_dir(spark, "liquidity-map")) + "/liquidity"
    chain = R.chained(T.book_updates(spark, root), piece_rows).checkpoint()
    R.resting_volumes(chain).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def book_at_time(spark: SparkSession, root: str, as_of=None, piece_rows: int = R.PIECE_ROWS) -> DataFrame:
    """Every symbol's whole book as it stood at ``as_of`` (default: the newest update).

    A price has the volume that it was last set to since the symbol's newest
    snapshot, so the book is one aggregate and no change is replayed.  A symbol
    without a snapshot, or with a gap in the ids after it, has no rows.
    """
    updates = T.book_updates(spark, root)
    end = updates.select(F.max("time")).scalar() if as_of is None else F.lit(as_of).cast("timestamp")
    known = R.distinct_updates(updates.where(F.col("time") <= end))
    newest = known.where("kind = 'snapshot'").groupBy("symbol").agg(F.max("last_id").alias("base"))
    since = known.join(newest, "symbol").where("last_id > base or (kind = 'snapshot' and last_id = base)").drop("base")
    chain = R.chained(since, piece_rows)
    whole = chain.groupBy("symbol").agg(F.max("last_id").alias("last_id"), F.bool_and("applied").alias("whole"))
    book = R.last_writes(R.writes(chain), ["symbol"]).where("volume > 0")
    outward = F.when(F.col("side") == "BID", -F.col("price")).otherwise(F.col("price"))
    level = F.row_number().over(Window.partitionBy("symbol", "side").orderBy(outward)).cast("long")
    return book.join(whole.where("whole"), "symbol").select("symbol", "side", level.alias("level"), "price", "volume", "last_id")
