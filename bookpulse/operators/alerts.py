"""The four alert detectors over valid ticks, their union, and the cooldown.

Detectors read ticks that passed metric validation and redelivery removal
(:func:`bookpulse.operators.quality.valid_ticks`).  Tick order within a
symbol is ``(time, update_id, seq)``.  "Previous tick" and "latest closed
baseline" come from :func:`bookpulse.operators.sequence.carry`, which keeps a
hot symbol spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, DoubleType, LongType, StringType, StructField, StructType, TimestampType,
)

from bookpulse.config import DEFAULT, Params
from bookpulse.operators import sequence, windows

TICK_ORDER = ["time", "update_id", "seq"]

# The row every detector raises; all fields nullable so that any subset of
# detectors yields the same type.
ALERT_ROW = StructType([
    StructField("seq", LongType()),
    StructField("time", TimestampType()),
    StructField("symbol", StringType()),
    StructField("alert_type", StringType()),
    StructField("severity", StringType()),
    StructField("message", StringType()),
    StructField("metric_value", DoubleType()),
    StructField("threshold_value", DoubleType()),
    StructField("imbalance_ratio", DoubleType()),
    StructField("update_id", LongType()),
])


def _fmt(x: Column, pattern: str = "0.00") -> Column:
    """Fixed-point text without grouping, rounding as Python's format does."""
    return F.call_function("format_number", x, F.lit(pattern))


def _py_float(value: float) -> str:
    """A parameter as Python prints a float (2.0 -> '2.0', 0.05 -> '0.05')."""
    return repr(float(value))


def _alert(
    alert_type: str,
    severity: Column,
    message: Column,
    metric_value: Column,
    threshold_value: Column,
    imbalance_ratio: Column,
) -> Column:
    return F.struct(
        F.col("seq").alias("seq"),
        F.col("time").alias("time"),
        F.col("symbol").alias("symbol"),
        F.lit(alert_type).alias("alert_type"),
        severity.alias("severity"),
        message.alias("message"),
        metric_value.cast("double").alias("metric_value"),
        threshold_value.cast("double").alias("threshold_value"),
        imbalance_ratio.cast("double").alias("imbalance_ratio"),
        F.col("update_id").alias("update_id"),
    )


def extreme_alert(params: Params = DEFAULT) -> Column:
    """Stateless tiers on x = |imbalance_ratio|: MEDIUM, HIGH, CRITICAL (null: no alert)."""
    x = F.abs(F.col("imbalance_ratio"))
    severity = (
        F.when(x >= params.imbalance_critical, "CRITICAL")
        .when(x >= params.imbalance_high, "HIGH")
        .when(x >= params.imbalance_medium, "MEDIUM")
    )
    threshold = F.when(x >= params.imbalance_high, F.lit(params.imbalance_high)).otherwise(
        F.lit(params.imbalance_medium)
    )
    message = F.concat(F.lit("Extreme imbalance detected: "), _fmt(x * 100), F.lit("%"))
    body = _alert("EXTREME_IMBALANCE", severity, message, x, threshold, F.lit(None))
    return F.when(x >= params.imbalance_medium, body)


def flip_direction() -> Column:
    return F.when(F.col("prev_tick.imbalance_ratio") > 0, F.lit("BUY→SELL")).otherwise(F.lit("SELL→BUY"))


def flip_alert() -> Column:
    """MEDIUM when previous * current imbalance < 0; zero is no sign."""
    cur = F.col("imbalance_ratio")
    message = F.concat(F.lit("Imbalance flip detected: "), flip_direction())
    body = _alert("IMBALANCE_FLIP", F.lit("MEDIUM"), message, cur, F.lit(0.0), cur)
    return F.when(F.col("prev_tick.imbalance_ratio") * cur < 0, body)


def velocity(params: Params = DEFAULT) -> Column:
    """|change| / seconds between whole-millisecond times; null when seconds <= 0."""
    dt = (F.unix_millis("time") - F.unix_millis("prev_tick.time")) / F.lit(1000.0)
    change = F.abs(F.col("imbalance_ratio") - F.col("prev_tick.imbalance_ratio"))
    return F.when(dt > 0, change / dt)


def velocity_alert(params: Params = DEFAULT) -> Column:
    v = velocity(params)
    severity = F.when(v > params.velocity_high, "HIGH").otherwise("MEDIUM")
    message = F.concat(
        F.lit("Velocity "),
        _fmt(v, "0.000"),
        F.lit("/s exceeds threshold " + _py_float(params.velocity_threshold)),
    )
    body = _alert(
        "VELOCITY_SPIKE", severity, message, v, F.lit(params.velocity_threshold), F.col("imbalance_ratio")
    )
    return F.when(v > params.velocity_threshold, body)


def spread_alert(params: Params = DEFAULT) -> Column:
    """HIGH when baseline > 0 and spread_bps > baseline * multiplier."""
    m = params.spread_multiplier
    threshold = F.col("baseline") * F.lit(m)
    message = F.concat(
        F.lit("Spread "),
        _fmt(F.col("spread_bps")),
        F.lit(f" bps > {_py_float(m)}× avg ("),
        _fmt(F.col("baseline")),
        F.lit(")"),
    )
    body = _alert("SPREAD_WIDENING", F.lit("HIGH"), message, F.col("spread_bps"), threshold, F.lit(None))
    return F.when((F.col("baseline") > 0) & (F.col("spread_bps") > threshold), body)


def with_context(
    ticks: DataFrame,
    params: Params = DEFAULT,
    bucket_seconds: int = sequence.DEFAULT_BUCKET_SECONDS,
    baselines: DataFrame | None = None,
    max_bucket_rows: int | None = None,
    row_parts: int | None = None,
) -> DataFrame:
    """Ticks with ``prev_tick`` (time and imbalance of the symbol's preceding tick)
    and ``baseline`` (latest closed spread baseline), from one ordered pass.

    Baseline rows join the tick stream at ``window_end + watermark`` and sort
    before ticks of the same instant, so a tick sees every baseline with
    ``window_end + watermark <= time``; a baseline never expires.  Streams pass
    ``baselines`` (symbol, window_end, avg_spread_bps) computed from their state.
    """
    base = windows.spread_baseline(ticks, params) if baselines is None else baselines
    delay_us = params.watermark_seconds * 1_000_000
    base_rows = base.select(
        "symbol",
        F.timestamp_micros(F.unix_micros("window_end") + F.lit(delay_us)).alias("time"),
        F.lit(0).alias("_kind"),
        F.col("avg_spread_bps").alias("_baseline"),
    )
    tick_rows = (
        ticks.withColumn("_kind", F.lit(1))
        .withColumn("_baseline", F.lit(None).cast("double"))
        .withColumn("tick", F.struct("time", "imbalance_ratio"))
    )
    both = tick_rows.unionByName(base_rows, allowMissingColumns=True)
    carried = sequence.carry(
        both, ["symbol"], ["time", "_kind", *TICK_ORDER[1:]], ["tick", "_baseline"], "time", bucket_seconds,
        max_bucket_rows=max_bucket_rows, row_parts=row_parts,
    )
    return (
        carried.where(F.col("_kind") == 1)
        .withColumnRenamed("prev__baseline", "baseline")
        .drop("_kind", "_baseline", "tick")
    )


def with_previous_tick(
    ticks: DataFrame, bucket_seconds: int = sequence.DEFAULT_BUCKET_SECONDS, row_parts: int | None = None
) -> DataFrame:
    """Ticks with ``prev_tick``: time and imbalance of the symbol's preceding tick."""
    df = ticks.withColumn("tick", F.struct("time", "imbalance_ratio"))
    return sequence.carry(
        df, ["symbol"], TICK_ORDER, ["tick"], "time", bucket_seconds, row_parts=row_parts
    ).drop("tick")


def detect(context: DataFrame, *alerts: Column) -> DataFrame:
    """One row per raised alert of the given detectors (a tick may raise several)."""
    raised = F.array_compact(F.array(*alerts)).cast(ArrayType(ALERT_ROW))
    return context.select(F.inline(raised))


def all_alerts(
    ticks: DataFrame, params: Params = DEFAULT, max_bucket_rows: int | None = None, row_parts: int | None = None
) -> DataFrame:
    """Bag union of the four detectors, before rate limiting, in one pass.

    ``max_bucket_rows`` turns on the hot-bucket check of the ordered pass; give it
    when ``ticks`` is a written table, so the check is a cheap scan; or pass
    ``row_parts`` when a hot bucket was already found on the stored table.
    """
    ctx = with_context(ticks, params, max_bucket_rows=max_bucket_rows, row_parts=row_parts)
    return detect(ctx, extreme_alert(params), flip_alert(), velocity_alert(params), spread_alert(params))


def cooldown(
    alerts: DataFrame,
    params: Params = DEFAULT,
    ties: tuple[str, ...] = ("update_id", "seq"),
) -> DataFrame:
    """Per (symbol, alert_type): keep an alert, drop the rest for ``cooldown`` seconds."""
    return sequence.greedy_keep(alerts, ["symbol", "alert_type"], "time", list(ties), params.cooldown_seconds)


# What makes two stored alerts the same; the hashed id is a column for lookups.
ALERT_KEY = ["symbol", "alert_type", "time"]


def alert_id(symbol: Column, alert_type: Column, time: Column) -> Column:
    """Deterministic 64-bit id of an alert from its (symbol, alert_type, time) key."""
    return F.xxhash64(symbol, alert_type, F.unix_micros(time))


def to_alert_rows(alerts: DataFrame) -> DataFrame:
    """Stored alert layout with the deterministic id; side and mid_price are not set."""
    return alerts.select(
        alert_id(F.col("symbol"), F.col("alert_type"), F.col("time")).alias("id"),
        "time",
        "symbol",
        "alert_type",
        "severity",
        "message",
        "metric_value",
        "threshold_value",
        F.lit(None).cast("string").alias("side"),
        F.lit(None).cast("double").alias("mid_price"),
        "imbalance_ratio",
    )
