"""How well order-book signals work, from the stored metrics: what prices did after an
imbalance, and which thresholds suit each symbol.

Every query first takes the usable ticks: those with a time, a symbol and plausible
values in the columns it needs, the first delivered of those with the same symbol and time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bookpulse.config import DEFAULT, Params
from bookpulse.functions.book import finite, finite_positive, norm_symbol
from bookpulse.operators import sequence
from bookpulse.operators.quality import earliest_per_key
from bookpulse.plans.ticks import row_parts
from bookpulse.sources import tables as T

# Greatest rank error of a threshold, as a share of its ticks.
RANK_ERROR = 0.001


def is_imbalance(x: str) -> Column:
    return F.col(x).between(-1, 1)


def usable_ticks(spark: SparkSession, root: str, values: list[str], *rules: Column) -> DataFrame:
    """(symbol, time, seq, values) of the ticks that keep all ``rules``, one per symbol and time."""
    ticks = T.tick_metrics(spark, root).withColumn("symbol", norm_symbol(F.col("symbol")))
    ticks = ticks.where(F.col("time").isNotNull() & (F.col("symbol") != ""))
    for rule in rules:
        ticks = ticks.where(rule)
    return earliest_per_key(ticks.select("symbol", "time", "seq", *values), ["symbol", "time"], ["seq"])


def signal_outcomes(
    spark: SparkSession,
    root: str,
    horizon: float = 60,
    params: Params = DEFAULT,
    max_bucket_rows: int = sequence.MAX_BUCKET_ROWS,
) -> DataFrame:
    """How often and how far the price followed the imbalance, per symbol, side and strength.

    A signal's outcome is the symbol's first tick at least ``horizon`` seconds after
    it, unless that comes more than twice the horizon after it.  Each signal is laid
    among the ticks at the time it asks for and takes the next tick from there.
    """
    ticks = usable_ticks(spark, root, ["mid_price", "imbalance_ratio"], finite_positive(F.col("mid_price")), is_imbalance("imbalance_ratio"))
    wait = F.make_dt_interval(secs=F.lit(float(horizon)))
    asked = F.struct(F.struct("time", "mid_price", "imbalance_ratio").alias("signal"), (F.col("time") + wait).alias("at"))
    given = F.struct(F.lit(None).cast("struct<time:timestamp,mid_price:double,imbalance_ratio:double>").alias("signal"), F.col("time").alias("at"))
    line = ticks.select("symbol", F.struct("time", "mid_price").alias("tick"), F.explode(F.array(asked, given)).alias("of"))
    is_tick = F.col("of.signal").isNull()
    line = line.select("symbol", "of.*", is_tick.alias("is_tick"), F.when(is_tick, F.col("tick")).alias("tick"))
    parts = row_parts(spark, root, max_bucket_rows // 2)
    found = sequence.carry(line, ["symbol"], ["at", "is_tick"], ["tick"], "at", reverse=True, prefix="next_", row_parts=parts)

    strength = F.abs("signal.imbalance_ratio")
    severity = F.when(strength >= params.imbalance_critical, "CRITICAL").when(strength >= params.imbalance_high, "HIGH")
    severity = severity.when(strength >= params.imbalance_medium, "MEDIUM").otherwise("LOW")
    outcome = F.when(F.col("next_tick.time") <= F.col("signal.time") + wait + wait, F.col("next_tick.mid_price"))
    signals = found.where("signal.imbalance_ratio <> 0").select(
        "symbol",
        F.when(F.col("signal.imbalance_ratio") > 0, "BUY").otherwise("SELL").alias("side"),
        severity.alias("severity"),
        F.col("signal.mid_price").alias("price"),
        outcome.alias("outcome"),
    )
    hit = F.when(F.col("side") == "BUY", F.col("outcome") > F.col("price")).otherwise(F.col("outcome") < F.col("price"))
    return signals.groupBy("symbol", "side", "severity").agg(
        F.count("*").alias("signals"),
        F.count("outcome").alias("resolved"),
        F.avg(hit.cast("double")).alias("hit_rate"),
        F.avg((F.col("outcome") / F.col("price") - 1) * 10000).alias("avg_move_bps"),
    )


def adaptive_thresholds(spark: SparkSession, root: str, q: float = 0.99) -> DataFrame:
    """The absolute imbalance and the spread that a share ``q`` of a symbol's ticks in a UTC hour of the day keeps to.

    Each task sums its ticks up in a small quantile summary, and only summaries are
    merged, so a symbol with most of the ticks costs no more than any other.  A
    threshold is the value of a tick whose rank is within :data:`RANK_ERROR` of the exact one.
    """
    spread = F.col("spread_bps")
    ticks = usable_ticks(spark, root, ["imbalance_ratio", "spread_bps"], is_imbalance("imbalance_ratio"), finite(spread) & (spread >= 0))
    accuracy = int(1 / RANK_ERROR)
    hour = F.pmod(F.floor(F.unix_seconds("time") / 3600), F.lit(24)).cast("int")
    return ticks.groupBy("symbol", hour.alias("hour")).agg(
        F.count("*").alias("sample_count"),
        F.percentile_approx(F.abs("imbalance_ratio"), q, accuracy).alias("imbalance_threshold"),
        F.percentile_approx("spread_bps", q, accuracy).alias("spread_threshold"),
    )
