"""Parameters that change results, with their range checks, and the enums."""

from __future__ import annotations

from dataclasses import dataclass

# Alert types, in declaration (display and tie-break) order.
ALERT_TYPES = (
    "EXTREME_IMBALANCE",
    "IMBALANCE_FLIP",
    "SPREAD_WIDENING",
    "VELOCITY_SPIKE",
    "UNUSUAL_VOLUME",
)
# Severities, lowest first.
SEVERITIES = ("LOW", "MEDIUM", "HIGH", "CRITICAL")
# Book sides.
SIDES = ("BID", "ASK")

# Window type labels written to the windows table.
TUMBLING_1M = "1m_tumbling"
SLIDING_5M = "5m_sliding"

# Topic names of the stream broker.
TOPIC_RAW = "orderbook.raw"
TOPIC_METRICS = "orderbook.metrics"
TOPIC_ALERTS = "orderbook.alerts"
TOPIC_WINDOWED = "orderbook.metrics.windowed"

# Source label stamped on snapshots decoded from depth frames.
SNAPSHOT_SOURCE = "binance_websocket"

# Weekday names, Sunday first (day_of_week 0).
WEEKDAY_NAMES = ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")


@dataclass(frozen=True)
class Params:
    """Tunable parameters.  Defaults are the production settings."""

    # Levels per side used by the metric formulas.
    depth: int = 10
    # Extreme imbalance tiers on |imbalance_ratio|.
    imbalance_medium: float = 0.50
    imbalance_high: float = 0.70
    imbalance_critical: float = 0.85
    # Spread widening: multiplier over the baseline, baseline window and slide.
    spread_multiplier: float = 2.0
    spread_window_seconds: int = 300
    spread_slide_seconds: int = 30
    # Velocity spike threshold and HIGH cut, imbalance units per second.
    velocity_threshold: float = 0.05
    velocity_high: float = 0.1
    # Per (symbol, alert_type) cooldown.
    cooldown_seconds: int = 60
    # Event-time watermark delay of the streaming jobs.
    watermark_seconds: int = 5
    # Window aggregates.
    tumbling_seconds: int = 60
    sliding_seconds: int = 300
    sliding_step_seconds: int = 60
    # Latest-book cache throttle and bar bucket.
    snapshot_interval_seconds: int = 60
    bar_seconds: int = 60
    # Strict ticks: compare the best bid with the best ask, not the worst kept bid.
    strict_best_bid: bool = False
    # Time to live of the live metric state.
    live_ttl_seconds: int = 60

    def __post_init__(self) -> None:
        if not 1 <= self.depth <= 1000:
            raise ValueError("depth must be in [1, 1000]")
        for name in ("imbalance_medium", "imbalance_high", "imbalance_critical"):
            value = getattr(self, name)
            if not 0.0 <= value <= 1.0:
                raise ValueError(f"{name} must be in [0, 1]")
        if not self.imbalance_medium < self.imbalance_high:
            raise ValueError("imbalance_medium must be below imbalance_high")
        if self.spread_multiplier <= 0 or self.velocity_threshold <= 0:
            raise ValueError("spread_multiplier and velocity_threshold must be positive")
        if self.cooldown_seconds < 0 or self.snapshot_interval_seconds < 0:
            raise ValueError("cooldown and throttle intervals must be >= 0")


DEFAULT = Params()

# Retention time to live per stored table, in seconds.
RETENTION_SECONDS = {
    "tick_metrics": 24 * 3600,
    "alert_log": 7 * 24 * 3600,
    "window_stats": 30 * 24 * 3600,
}
