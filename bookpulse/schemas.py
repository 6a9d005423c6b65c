"""Declared schemas.  Tables are always read with these, never inferred."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(spec: str) -> StructType:
    """Build a nullable StructType from 'name type, ...' with the short type names below."""
    types = {
        "bigint": LongType(),
        "int": IntegerType(),
        "double": DoubleType(),
        "string": StringType(),
        "timestamp": TimestampType(),
        "boolean": BooleanType(),
    }
    fields = []
    for item in spec.split(","):
        name, kind = item.split()
        fields.append(StructField(name, types[kind], True))
    return StructType(fields)


LEVEL = StructType([StructField("price", DoubleType()), StructField("volume", DoubleType())])
LEVELS = ArrayType(LEVEL)
RAW_LEVELS = ArrayType(ArrayType(StringType()))

DEPTH_FRAMES = _schema("frame_id bigint, symbol string, received_at timestamp, payload string")

_METRIC_VALUES = (
    "mid_price double, best_bid double, best_ask double, imbalance_ratio double, "
    "weighted_imbalance double, bid_volume double, ask_volume double, total_volume double, "
    "spread_bps double, spread_abs double, vtob_ratio double, best_bid_volume double, "
    "best_ask_volume double, imbalance_velocity double, depth_levels bigint, update_id bigint"
)

TICK_METRICS = _schema(
    "seq bigint, time timestamp, symbol string, " + _METRIC_VALUES + ", published_at timestamp"
)

# The stored metrics table written by the book-metrics job.
METRICS = _schema("time timestamp, symbol string, " + _METRIC_VALUES)

METRIC_COLUMNS = [f.name for f in METRICS.fields]

_WINDOW_VALUES = (
    "avg_mid_price double, avg_imbalance double, min_imbalance double, max_imbalance double, "
    "avg_spread_bps double, min_spread_bps double, max_spread_bps double, "
    "avg_bid_volume double, avg_ask_volume double, avg_total_volume double, "
    "total_bid_volume double, total_ask_volume double, total_volume double, "
    "sample_count bigint, window_velocity double"
)

WINDOW_STATS = _schema(
    "seq bigint, time timestamp, symbol string, window_type string, window_start timestamp, "
    "window_end timestamp, window_duration_seconds bigint, window_duration bigint, "
    + _WINDOW_VALUES
    + ", published_at timestamp"
)

# Window rows written by the window job.
WINDOWS = _schema(
    "time timestamp, symbol string, window_type string, window_start timestamp, "
    "window_end timestamp, window_duration_seconds bigint, " + _WINDOW_VALUES
)

WINDOW_COLUMNS = [f.name for f in WINDOWS.fields]

ALERT_LOG = _schema(
    "id bigint, time timestamp, symbol string, alert_type string, severity string, "
    "message string, metric_value double, threshold_value double, side string, "
    "mid_price double, imbalance_ratio double"
)

ALERT_COLUMNS = [f.name for f in ALERT_LOG.fields]

TOPIC_RECORDS = _schema(
    "offset bigint, topic string, partition int, key string, value string, published_at timestamp"
)

WATCHLIST = _schema("list_id bigint, symbols string, updated_at timestamp")

BOOK_UPDATES = StructType([
    *_schema("update_seq bigint, symbol string, kind string, time timestamp, first_id bigint, last_id bigint").fields,
    StructField("bids", LEVELS),
    StructField("asks", LEVELS),
])

TABLES = {
    "depth_frames": DEPTH_FRAMES,
    "tick_metrics": TICK_METRICS,
    "window_stats": WINDOW_STATS,
    "alert_log": ALERT_LOG,
    "topic_records": TOPIC_RECORDS,
    "watchlist": WATCHLIST,
    "book_updates": BOOK_UPDATES,
}
