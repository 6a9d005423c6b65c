"""Plain-SQL statements of what several queries return, for checking the Spark plans.

Each constant is DuckDB SQL over views named after the stored tables
(``tick_metrics``, ``window_stats``, ``alert_log``, ``topic_records``,
``depth_frames``, ``watchlist``).  They restate the rules directly (lag,
ASOF JOIN, whole-table aggregates) rather than the partitioned plans, so a
match is evidence that the distributed plans compute the same thing.
"""

from __future__ import annotations

# Valid ticks: metric validation, symbol normalised, redeliveries counted once.
VALID_TICKS_CTE = """
checked AS (
  SELECT * EXCLUDE (symbol), upper(trim(symbol)) AS symbol FROM tick_metrics
  WHERE time IS NOT NULL AND symbol IS NOT NULL AND trim(symbol) <> ''
    AND isfinite(mid_price) AND mid_price > 0
    AND isfinite(best_bid) AND best_bid > 0
    AND isfinite(best_ask) AND best_ask > 0
    AND isfinite(imbalance_ratio) AND imbalance_ratio BETWEEN -1 AND 1
    AND isfinite(bid_volume) AND bid_volume >= 0
    AND isfinite(ask_volume) AND ask_volume >= 0
    AND isfinite(spread_bps) AND spread_bps >= 0
    AND (weighted_imbalance IS NULL OR (isfinite(weighted_imbalance) AND weighted_imbalance BETWEEN -1 AND 1))
    AND (total_volume IS NULL OR (isfinite(total_volume) AND total_volume >= 0))
    AND (spread_abs IS NULL OR (isfinite(spread_abs) AND spread_abs >= 0))
    AND (best_bid_volume IS NULL OR (isfinite(best_bid_volume) AND best_bid_volume >= 0))
    AND (best_ask_volume IS NULL OR (isfinite(best_ask_volume) AND best_ask_volume >= 0))
    AND (vtob_ratio IS NULL OR (isfinite(vtob_ratio) AND vtob_ratio BETWEEN 0 AND 1))
    AND (imbalance_velocity IS NULL OR isfinite(imbalance_velocity))
    AND (depth_levels IS NULL OR depth_levels >= 1)
),
valid AS (
  SELECT * FROM checked
  QUALIFY row_number() OVER (PARTITION BY symbol, time, update_id, mid_price ORDER BY seq) = 1
)"""

_WINDOW_AGGS = """
  avg(coalesce(mid_price, 0)) AS avg_mid_price,
  avg(coalesce(imbalance_ratio, 0)) AS avg_imbalance,
  min(coalesce(imbalance_ratio, 0)) AS min_imbalance,
  max(coalesce(imbalance_ratio, 0)) AS max_imbalance,
  avg(coalesce(spread_bps, 0)) AS avg_spread_bps,
  min(coalesce(spread_bps, 0)) AS min_spread_bps,
  max(coalesce(spread_bps, 0)) AS max_spread_bps,
  avg(coalesce(bid_volume, 0)) AS avg_bid_volume,
  avg(coalesce(ask_volume, 0)) AS avg_ask_volume,
  avg(coalesce(total_volume, 0)) AS avg_total_volume,
  sum(coalesce(bid_volume, 0)) AS total_bid_volume,
  sum(coalesce(ask_volume, 0)) AS total_ask_volume,
  sum(coalesce(total_volume, 0)) AS total_volume,
  count(*) AS sample_count,
  NULL::DOUBLE AS window_velocity"""

WINDOWS_TUMBLING_1M_SQL = f"""
WITH {VALID_TICKS_CTE},
t AS (SELECT *, (epoch_us(time) // 60000000) * 60 AS ws FROM valid)
SELECT symbol, '1m_tumbling' AS window_type, to_timestamp(ws) AS window_start,
  to_timestamp(ws + 60) AS window_end, to_timestamp(ws + 60) AS time,
  60::BIGINT AS window_duration_seconds, {_WINDOW_AGGS}
FROM t GROUP BY symbol, ws
"""

WINDOWS_SLIDING_5M_SQL = f"""
WITH {VALID_TICKS_CTE},
t AS (SELECT v.*, (epoch_us(time) // 60000000) * 60 - k * 60 AS ws FROM valid v, range(5) r(k))
SELECT symbol, '5m_sliding' AS window_type, to_timestamp(ws) AS window_start,
  to_timestamp(ws + 300) AS window_end, to_timestamp(ws + 300) AS time,
  300::BIGINT AS window_duration_seconds, {_WINDOW_AGGS}
FROM t GROUP BY symbol, ws
"""

# Both window kinds as one bag.
WINDOWS_UNION_SQL = f"""
SELECT * FROM ({WINDOWS_TUMBLING_1M_SQL})
UNION ALL
SELECT * FROM ({WINDOWS_SLIDING_5M_SQL})
"""

_BASELINE_CTE = """
bt AS (SELECT v.*, (epoch_us(time) // 30000000) * 30 - k * 30 AS ws FROM valid v, range(10) r(k)),
baseline AS (
  SELECT symbol, to_timestamp(ws) AS window_start, to_timestamp(ws + 300) AS window_end,
    avg(spread_bps) AS avg_spread_bps, count(*) AS sample_count
  FROM bt GROUP BY symbol, ws
)"""

SPREAD_BASELINE_SQL = f"""
WITH {VALID_TICKS_CTE}, {_BASELINE_CTE}
SELECT * FROM baseline
"""

_TICK_ORDER = "PARTITION BY symbol ORDER BY time, update_id NULLS FIRST, seq"

ALERT_EXTREME_IMBALANCE_SQL = f"""
WITH {VALID_TICKS_CTE}
SELECT time, symbol, 'EXTREME_IMBALANCE' AS alert_type,
  CASE WHEN abs(imbalance_ratio) >= 0.85 THEN 'CRITICAL'
       WHEN abs(imbalance_ratio) >= 0.70 THEN 'HIGH' ELSE 'MEDIUM' END AS severity,
  abs(imbalance_ratio) AS metric_value,
  CASE WHEN abs(imbalance_ratio) >= 0.70 THEN 0.70 ELSE 0.50 END AS threshold_value,
  NULL::DOUBLE AS imbalance_ratio, seq
FROM valid WHERE abs(imbalance_ratio) >= 0.50
"""

ALERT_IMBALANCE_FLIP_SQL = f"""
WITH {VALID_TICKS_CTE},
p AS (SELECT *, lag(imbalance_ratio) OVER ({_TICK_ORDER}) AS prev FROM valid)
SELECT time, symbol, 'IMBALANCE_FLIP' AS alert_type, 'MEDIUM' AS severity,
  imbalance_ratio AS metric_value, 0.0 AS threshold_value, imbalance_ratio, seq,
  CASE WHEN prev > 0 THEN 'BUY→SELL' ELSE 'SELL→BUY' END AS direction
FROM p WHERE prev * imbalance_ratio < 0
"""

ALERT_VELOCITY_SPIKE_SQL = f"""
WITH {VALID_TICKS_CTE},
p AS (
  SELECT *, lag(imbalance_ratio) OVER w AS prev, lag(epoch_us(time) // 1000) OVER w AS prev_ms
  FROM valid WINDOW w AS ({_TICK_ORDER})
),
d AS (SELECT *, (epoch_us(time) // 1000 - prev_ms) / 1000.0 AS dt FROM p WHERE prev_ms IS NOT NULL),
v AS (SELECT *, abs(imbalance_ratio - prev) / dt AS vel FROM d WHERE dt > 0)
SELECT time, symbol, 'VELOCITY_SPIKE' AS alert_type,
  CASE WHEN vel > 0.1 THEN 'HIGH' ELSE 'MEDIUM' END AS severity,
  vel AS metric_value, 0.05 AS threshold_value, imbalance_ratio, seq
FROM v WHERE vel > 0.05
"""

ALERT_SPREAD_WIDENING_SQL = f"""
WITH {VALID_TICKS_CTE}, {_BASELINE_CTE},
eff AS (SELECT symbol, window_end + INTERVAL 5 SECOND AS eff, avg_spread_bps FROM baseline),
j AS (
  SELECT v.*, e.avg_spread_bps AS baseline
  FROM valid v ASOF LEFT JOIN eff e ON v.symbol = e.symbol AND e.eff <= v.time
)
SELECT time, symbol, 'SPREAD_WIDENING' AS alert_type, 'HIGH' AS severity,
  spread_bps AS metric_value, baseline * 2.0 AS threshold_value, NULL::DOUBLE AS imbalance_ratio,
  seq, baseline
FROM j WHERE baseline > 0 AND spread_bps > baseline * 2.0
"""

ALERTS_UNION_SQL = f"""
SELECT seq, time, symbol, alert_type, severity, metric_value FROM ({ALERT_EXTREME_IMBALANCE_SQL})
UNION ALL
SELECT seq, time, symbol, alert_type, severity, metric_value FROM ({ALERT_IMBALANCE_FLIP_SQL})
UNION ALL
SELECT seq, time, symbol, alert_type, severity, metric_value FROM ({ALERT_VELOCITY_SPIKE_SQL})
UNION ALL
SELECT seq, time, symbol, alert_type, severity, metric_value FROM ({ALERT_SPREAD_WIDENING_SQL})
"""

IMBALANCE_VELOCITY_SQL = f"""
WITH {VALID_TICKS_CTE},
p AS (
  SELECT *, lag(imbalance_ratio) OVER w AS prev, lag(epoch_us(time)) OVER w AS prev_us
  FROM valid WINDOW w AS ({_TICK_ORDER})
)
SELECT seq, symbol, time,
  CASE WHEN prev_us IS NULL OR epoch_us(time) = prev_us THEN NULL
       ELSE (imbalance_ratio - prev) / ((epoch_us(time) - prev_us) / 1000000.0) END AS imbalance_velocity
FROM p
"""

LATEST_METRICS_SQL = """
SELECT symbol, seq, time, mid_price, imbalance_ratio, spread_bps, total_volume, update_id
FROM tick_metrics WHERE time IS NOT NULL AND symbol IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY time DESC, seq DESC) = 1
"""

RECENT_METRICS_SQL = """
SELECT (row_number() OVER (ORDER BY time DESC, seq DESC))::INTEGER AS rank,
  seq, time, symbol, mid_price, imbalance_ratio
FROM tick_metrics WHERE time IS NOT NULL
ORDER BY time DESC, seq DESC LIMIT 100
"""

SERIES_RAW_SQL = """
SELECT seq, symbol, time, mid_price, imbalance_ratio, spread_bps, total_volume
FROM tick_metrics WHERE time IS NOT NULL ORDER BY time, seq
"""

SYMBOL_STATISTICS_SQL = """
WITH m AS (SELECT max(time) AS as_of FROM tick_metrics)
SELECT symbol, avg(weighted_imbalance) AS avg_imbalance,
  stddev_samp(weighted_imbalance) AS stddev_imbalance, avg(spread_bps) AS avg_spread,
  avg(total_volume) AS avg_volume, count(*) AS sample_count
FROM tick_metrics, m
WHERE symbol IS NOT NULL AND time >= as_of - INTERVAL 1 HOUR AND time <= as_of
GROUP BY symbol
"""

SYMBOL_SUMMARY_SQL = """
WITH m AS (SELECT max(time) AS as_of FROM tick_metrics),
r AS (
  SELECT t.*, count(*) OVER (PARTITION BY symbol) AS update_count,
    row_number() OVER (PARTITION BY symbol ORDER BY time DESC, seq DESC) AS rn
  FROM tick_metrics t, m
  WHERE symbol IS NOT NULL AND time > as_of - INTERVAL 1 HOUR AND time <= as_of
)
SELECT symbol, time AS last_time, mid_price, weighted_imbalance, spread_bps, total_volume, update_count
FROM r WHERE rn = 1
"""

OHLC_1M_SQL = """
SELECT symbol, to_timestamp((epoch_us(time) // 60000000) * 60) AS bucket,
  first(mid_price ORDER BY time, seq) AS open, max(mid_price) AS high, min(mid_price) AS low,
  last(mid_price ORDER BY time, seq) AS close,
  avg(weighted_imbalance) AS avg_weighted_imbalance,
  stddev_samp(weighted_imbalance) AS stddev_weighted_imbalance,
  min(weighted_imbalance) AS min_weighted_imbalance, max(weighted_imbalance) AS max_weighted_imbalance,
  avg(total_volume) AS avg_volume, max(total_volume) AS max_volume,
  avg(spread_bps) AS avg_spread_bps, min(spread_bps) AS min_spread_bps, max(spread_bps) AS max_spread_bps,
  count(*) AS sample_count
FROM tick_metrics WHERE time IS NOT NULL AND symbol IS NOT NULL
GROUP BY symbol, epoch_us(time) // 60000000
"""

PRESSURE_LABELS_SQL = """
WITH g AS (
  SELECT seq, imbalance_ratio AS x, (least(greatest(imbalance_ratio, -1.0), 1.0) + 1) / 2 AS gauge
  FROM tick_metrics WHERE isfinite(imbalance_ratio)
)
SELECT seq,
  CASE WHEN x > 0.05 THEN 'BUY' WHEN x < -0.05 THEN 'SELL' ELSE 'NEUTRAL' END AS label,
  gauge,
  CASE WHEN gauge < 0.335 THEN 'SELL' WHEN gauge > 0.665 THEN 'BUY' ELSE 'NEUTRAL' END AS zone
FROM g
"""

DEDUP_METRICS_SQL = """
SELECT seq, time, symbol, mid_price, update_id, imbalance_ratio, spread_bps, total_volume, published_at
FROM tick_metrics
QUALIFY row_number() OVER (PARTITION BY symbol, time, update_id, mid_price ORDER BY seq) = 1
"""

DEDUP_WINDOWS_SQL = """
SELECT seq, symbol, window_type, window_start, window_end, avg_imbalance, sample_count, published_at
FROM window_stats
QUALIFY row_number() OVER (PARTITION BY symbol, window_type, window_start, window_end ORDER BY seq) = 1
"""

LATEST_WINDOWS_SQL = """
WITH w AS (SELECT * REPLACE (coalesce(time, window_end) AS time) FROM window_stats)
SELECT seq, symbol, window_type, time, avg_mid_price, avg_imbalance, avg_spread_bps, avg_total_volume
FROM w QUALIFY time = max(time) OVER (PARTITION BY symbol, window_type)
"""

LATEST_SMOOTHED_METRICS_SQL = """
WITH w AS (
  SELECT * REPLACE (coalesce(time, window_end) AS time) FROM window_stats WHERE window_type = '5m_sliding'
)
SELECT symbol, time, avg_mid_price AS mid_price, avg_imbalance AS imbalance_ratio,
  avg_spread_bps AS spread_bps, avg_bid_volume AS bid_volume, avg_ask_volume AS ask_volume,
  avg_total_volume AS total_volume
FROM w QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY time DESC, seq DESC) = 1
"""

WINDOW_HISTORY_SQL = """
SELECT symbol, rank, seq, window_start, window_end, avg_imbalance, min_imbalance, max_imbalance, avg_spread_bps
FROM (
  SELECT *, (row_number() OVER (PARTITION BY symbol ORDER BY window_end DESC, seq DESC))::INTEGER AS rank
  FROM window_stats WHERE window_type = '5m_sliding'
) WHERE rank <= 60
"""

SERIES_SMOOTHED_SQL = """
WITH m AS (SELECT max(window_end) AS hi FROM window_stats)
SELECT seq, symbol, window_end AS time, avg_mid_price AS mid_price, avg_imbalance AS imbalance_ratio,
  avg_spread_bps AS spread_bps, avg_total_volume AS total_volume
FROM window_stats, m
WHERE window_type = '5m_sliding' AND window_end >= hi - INTERVAL 1 HOUR AND window_end <= hi
ORDER BY time, seq
"""

SERIES_ROLLUP_SQL = """
SELECT symbol, to_timestamp((epoch_us(time) // 3600000000) * 3600) AS time,
  avg(avg_mid_price) AS mid_price, avg(avg_imbalance) AS imbalance_ratio, avg(avg_spread_bps) AS spread_bps,
  sum(total_bid_volume) AS bid_volume, sum(total_ask_volume) AS ask_volume, sum(total_volume) AS total_volume
FROM window_stats WHERE window_type = '1m_tumbling' AND time IS NOT NULL
GROUP BY symbol, epoch_us(time) // 3600000000
ORDER BY time, symbol
"""

VOLATILITY_PROFILE_SQL = """
WITH m AS (SELECT max(window_end) AS as_of FROM window_stats),
l AS (
  SELECT symbol, timezone('America/New_York', window_end) AS local, max_imbalance - min_imbalance AS r
  FROM window_stats, m
  WHERE window_type = '5m_sliding' AND window_end >= as_of - INTERVAL 7 DAY
)
SELECT symbol, dayofweek(local)::INTEGER AS day_of_week, hour(local)::INTEGER AS hour, avg(r) AS avg_volatility
FROM l GROUP BY ALL
"""

WINDOW_BAND_DELTA_SQL = """
SELECT seq, avg_mid_price * (1 - max_spread_bps / 10000 / 2) AS band_low,
  avg_mid_price * (1 + max_spread_bps / 10000 / 2) AS band_high,
  coalesce(avg_bid_volume, 0) - coalesce(avg_ask_volume, 0) AS delta
FROM window_stats
"""

WINDOWS_SCHEMA_EVOLUTION_SQL = """
SELECT window_type, CASE WHEN window_end < TIMESTAMPTZ '2026-02-10 00:00:00+00' THEN 'before' ELSE 'after' END AS era,
  count(*) AS rows, count(avg_mid_price) AS rows_with_mid
FROM window_stats GROUP BY ALL
"""

_NEWEST_ALERTS = "ORDER BY time DESC, symbol, alert_type, id"

RECENT_ALERTS_SQL = f"""
SELECT (row_number() OVER ({_NEWEST_ALERTS}))::INTEGER AS rank, id, time, symbol, alert_type, severity, message
FROM alert_log {_NEWEST_ALERTS} LIMIT 50
"""

_DEFAULT_FEED = f"""
feed AS (
  SELECT *, row_number() OVER ({_NEWEST_ALERTS}) AS feed_rank FROM alert_log
  {_NEWEST_ALERTS} LIMIT 50
),
shown AS (
  SELECT feed.* FROM feed, (SELECT max(time) AS as_of FROM alert_log) m
  WHERE time >= as_of - INTERVAL 1 HOUR
)"""

ALERT_FEED_SQL = f"""
WITH {_DEFAULT_FEED}
SELECT id, time, symbol, alert_type, severity FROM shown ORDER BY feed_rank
"""

IMPORTANT_ALERTS_SQL = f"""
WITH {_DEFAULT_FEED}
SELECT (row_number() OVER (ORDER BY feed_rank))::INTEGER AS rank, id, time, severity
FROM shown WHERE upper(severity) IN ('HIGH', 'CRITICAL') ORDER BY feed_rank LIMIT 5
"""

ALERT_SEVERITY_COUNTS_SQL = f"""
WITH {_DEFAULT_FEED}
SELECT count(*) FILTER (WHERE severity IS NULL OR severity = '' OR upper(severity) = 'LOW') AS low,
  count(*) FILTER (WHERE upper(severity) = 'MEDIUM') AS medium,
  count(*) FILTER (WHERE upper(severity) = 'HIGH') AS high,
  count(*) FILTER (WHERE upper(severity) = 'CRITICAL') AS critical
FROM shown
"""

_SINCE_CUT = f"""
cut AS (
  SELECT a.* FROM alert_log a, (SELECT max(time) AS as_of FROM alert_log) m
  WHERE time >= as_of - INTERVAL 24 HOUR {_NEWEST_ALERTS} LIMIT 1000
)"""

ALERT_MATRIX_SQL = f"""
WITH {_SINCE_CUT},
types(alert_type, o) AS (VALUES ('EXTREME_IMBALANCE', 0), ('IMBALANCE_FLIP', 1), ('SPREAD_WIDENING', 2),
  ('VELOCITY_SPIKE', 3), ('UNUSUAL_VOLUME', 4)),
sevs(severity) AS (VALUES ('LOW'), ('MEDIUM'), ('HIGH'), ('CRITICAL')),
grid AS (SELECT alert_type, severity FROM types, sevs),
c AS (SELECT upper(alert_type) AS alert_type, upper(severity) AS severity, count(*) AS n FROM cut GROUP BY ALL),
g AS (
  SELECT grid.alert_type, grid.severity, coalesce(c.n, 0) AS count
  FROM grid LEFT JOIN c ON grid.alert_type = c.alert_type AND grid.severity = c.severity
)
SELECT alert_type, severity, count, sum(count) OVER (PARTITION BY alert_type) AS row_total,
  CASE WHEN sum(count) OVER (PARTITION BY alert_type) = 0 THEN 0.0
       ELSE count / sum(count) OVER (PARTITION BY alert_type) * 100 END AS pct
FROM g
"""

ALERT_KPIS_SQL = f"""
WITH {_SINCE_CUT},
types(alert_type, o) AS (VALUES ('EXTREME_IMBALANCE', 0), ('IMBALANCE_FLIP', 1), ('SPREAD_WIDENING', 2),
  ('VELOCITY_SPIKE', 3), ('UNUSUAL_VOLUME', 4)),
per AS (
  SELECT t.alert_type, t.o, count(c.id) AS n FROM types t LEFT JOIN cut c ON upper(c.alert_type) = t.alert_type
  GROUP BY ALL
),
dom AS (SELECT alert_type FROM per WHERE n > 0 ORDER BY n DESC, o LIMIT 1)
SELECT (SELECT count(*) FROM cut) AS total,
  (SELECT count(*) FROM cut WHERE upper(severity) = 'CRITICAL') AS critical,
  (SELECT count(*) FROM cut WHERE upper(severity) = 'HIGH') AS high,
  (SELECT alert_type FROM dom) AS dominant_type
"""

TOPIC_ROUTE_SQL = """
SELECT "offset", CASE topic WHEN 'orderbook.metrics' THEN 'metrics' WHEN 'orderbook.metrics.windowed' THEN 'windows'
  WHEN 'orderbook.alerts' THEN 'alerts' ELSE 'raw' END AS dataset, value
FROM topic_records
WHERE topic IN ('orderbook.metrics', 'orderbook.metrics.windowed', 'orderbook.alerts', 'orderbook.raw')
"""

TABLE_ROW_COUNTS_SQL = """
SELECT 'metrics' AS table_name, count(*) AS rows FROM tick_metrics
UNION ALL SELECT 'windows', count(*) FROM window_stats
UNION ALL SELECT 'alerts', count(*) FROM alert_log
"""

ACTIVE_SYMBOLS_SQL = """
WITH m AS (SELECT max(time) AS as_of FROM tick_metrics),
s AS (
  SELECT DISTINCT upper(trim(symbol)) AS symbol FROM tick_metrics, m
  WHERE time <= as_of AND time + INTERVAL 60 SECOND > as_of AND trim(symbol) <> ''
)
SELECT symbol, (row_number() OVER (ORDER BY symbol))::INTEGER AS rank FROM s
"""

METRICS_APPEND_SQL = """
SELECT seq, time, symbol, mid_price, imbalance_ratio, spread_bps, total_volume, update_id
FROM tick_metrics WHERE time IS NOT NULL AND symbol IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, time ORDER BY seq) = 1
"""

METRICS_UPSERT_SQL = """
SELECT seq, time, symbol, mid_price, imbalance_ratio, spread_bps, total_volume, update_id
FROM tick_metrics WHERE time IS NOT NULL AND symbol IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, time ORDER BY seq DESC) = 1
"""

PRICE_CHANGE_24H_SQL = """
WITH m AS (SELECT max(time) AS as_of FROM tick_metrics),
cur AS (
  SELECT symbol, avg_mid_price AS current_price FROM window_stats WHERE window_type = '5m_sliding'
  QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY coalesce(time, window_end) DESC, seq DESC) = 1
),
prev AS (
  SELECT symbol, mid_price AS previous_price FROM tick_metrics, m
  WHERE time IS NOT NULL AND symbol IS NOT NULL AND time >= as_of - INTERVAL 24 HOUR
  QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY time, seq) = 1
)
SELECT symbol, current_price, previous_price,
  round((current_price - previous_price) / previous_price * 100, 2) AS change_pct,
  CASE WHEN (current_price - previous_price) / previous_price * 100 >= 0 THEN 'up' ELSE 'down' END AS direction
FROM cur JOIN prev USING (symbol)
WHERE current_price IS NOT NULL AND previous_price IS NOT NULL AND previous_price <> 0
"""

RETENTION_JOB_SQL = """
WITH m AS (
  SELECT greatest((SELECT max(time) FROM tick_metrics), (SELECT max(time) FROM alert_log),
                  (SELECT max(coalesce(time, window_end)) FROM window_stats)) AS as_of
)
SELECT 'tick_metrics' AS table_name,
  count(*) FILTER (WHERE time + INTERVAL 24 HOUR > as_of) AS rows_kept,
  count(*) FILTER (WHERE NOT coalesce(time + INTERVAL 24 HOUR > as_of, false)) AS rows_removed
FROM tick_metrics, m
UNION ALL
SELECT 'alert_log', count(*) FILTER (WHERE time + INTERVAL 7 DAY > as_of),
  count(*) FILTER (WHERE NOT coalesce(time + INTERVAL 7 DAY > as_of, false))
FROM alert_log, m
UNION ALL
SELECT 'window_stats', count(*) FILTER (WHERE coalesce(time, window_end) + INTERVAL 30 DAY > as_of),
  count(*) FILTER (WHERE NOT coalesce(coalesce(time, window_end) + INTERVAL 30 DAY > as_of, false))
FROM window_stats, m
"""

# Greedy cooldown walked row by row per (symbol, alert_type) with a recursive CTE.
ALERT_COOLDOWN_SQL = """
WITH RECURSIVE ordered AS (
  SELECT id, time, symbol, alert_type, severity,
    row_number() OVER (PARTITION BY symbol, alert_type ORDER BY time, id) AS rn
  FROM alert_log
),
walk AS (
  SELECT symbol, alert_type, rn, time AS last_kept, id, true AS kept FROM ordered WHERE rn = 1
  UNION ALL
  SELECT o.symbol, o.alert_type, o.rn,
    CASE WHEN o.time >= w.last_kept + INTERVAL 60 SECOND THEN o.time ELSE w.last_kept END,
    o.id, o.time >= w.last_kept + INTERVAL 60 SECOND
  FROM walk w JOIN ordered o
    ON o.symbol IS NOT DISTINCT FROM w.symbol AND o.alert_type IS NOT DISTINCT FROM w.alert_type AND o.rn = w.rn + 1
)
SELECT o.id, o.time, o.symbol, o.alert_type, o.severity
FROM walk w JOIN ordered o ON o.id = w.id
WHERE w.kept
"""

PRICE_AT_TIME_SQL = """
WITH known AS (SELECT * FROM tick_metrics WHERE time IS NOT NULL AND symbol IS NOT NULL),
inst AS (SELECT max(time) - INTERVAL 24 HOUR AS instant FROM known)
SELECT symbol, instant, arg_min(time, (time, seq)) AS time, arg_min(mid_price, (time, seq)) AS mid_price,
  arg_min(best_bid, (time, seq)) AS best_bid, arg_min(best_ask, (time, seq)) AS best_ask
FROM known, inst WHERE time >= instant
GROUP BY symbol, instant
"""

IMBALANCE_TREND_SQL = """
SELECT symbol, window_end, window_end::TIMESTAMP AS local_time, avg_imbalance, min_imbalance, max_imbalance
FROM window_stats WHERE window_type = '5m_sliding'
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY window_end DESC, seq) <= 60
ORDER BY symbol, window_end
"""

METRIC_VS_WINDOW_SQL = """
WITH cur AS (
  SELECT symbol, arg_max(imbalance_ratio, (time, seq)) AS imb, arg_max(spread_bps, (time, seq)) AS spr,
    arg_max(total_volume, (time, seq)) AS vol
  FROM tick_metrics WHERE time IS NOT NULL AND symbol IS NOT NULL GROUP BY symbol
),
win AS (
  SELECT symbol, avg_imbalance, avg_spread_bps, avg_total_volume FROM window_stats
  WHERE window_type = '5m_sliding'
  QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY coalesce(time, window_end) DESC, seq DESC) = 1
)
SELECT c.symbol,
  CASE WHEN imb IS NULL OR avg_imbalance IS NULL THEN NULL WHEN avg_imbalance = 0 THEN 0.0
    ELSE round((imb - avg_imbalance) / abs(avg_imbalance) * 100, 2) END AS imbalance_pct,
  CASE WHEN spr IS NULL OR avg_spread_bps IS NULL THEN NULL WHEN avg_spread_bps = 0 THEN 0.0
    ELSE round((spr - avg_spread_bps) / abs(avg_spread_bps) * 100, 2) END AS spread_pct,
  CASE WHEN vol IS NULL OR avg_total_volume IS NULL THEN NULL WHEN avg_total_volume = 0 THEN 0.0
    ELSE round((vol - avg_total_volume) / abs(avg_total_volume) * 100, 2) END AS volume_pct
FROM cur c JOIN win w ON c.symbol = w.symbol
"""

CAPPED_ALERT_FEEDS_SQL = """
WITH m AS (SELECT max(time) AS as_of FROM alert_log),
d AS (
  SELECT min(id) AS id, time, symbol, alert_type, severity
  FROM alert_log GROUP BY time, symbol, alert_type, severity, message, metric_value, threshold_value, side, mid_price, imbalance_ratio
),
fed AS (
  SELECT symbol AS feed, * FROM d UNION ALL SELECT 'ALL' AS feed, * FROM d
),
ranked AS (
  SELECT *, (row_number() OVER (PARTITION BY feed ORDER BY time DESC, symbol, alert_type, id))::INTEGER AS rank
  FROM fed
),
top AS (SELECT * FROM ranked WHERE rank <= 100),
live AS (SELECT feed FROM top, m WHERE rank = 1 AND time + INTERVAL 1 HOUR > as_of)
SELECT feed, rank, id, time, symbol, alert_type, severity FROM top WHERE feed IN (SELECT feed FROM live)
"""

VOLATILITY_PIVOT_SQL = """
WITH m AS (SELECT max(window_end) AS as_of FROM window_stats),
w AS (
  SELECT symbol, timezone('America/New_York', window_end) AS lt, max_imbalance - min_imbalance AS vol
  FROM window_stats, m
  WHERE window_type = '5m_sliding' AND window_end >= as_of - INTERVAL 7 DAY
),
cells AS (
  SELECT symbol, dayofweek(lt) AS dow, hour(lt) AS h, avg(vol) AS v FROM w GROUP BY ALL
)
SELECT symbol,
  ['Sunday','Monday','Tuesday','Wednesday','Thursday','Friday','Saturday'][dow + 1] AS day,
""" + ",\n".join(f"  max(v) FILTER (WHERE h = {h}) AS h{h:02d}" for h in range(24)) + """
FROM cells GROUP BY symbol, dow
"""


LATEST_WITH_FALLBACK_SQL = """
WITH m AS (SELECT max(time) AS as_of FROM tick_metrics WHERE time IS NOT NULL),
wanted AS (
  SELECT DISTINCT upper(trim(item)) AS symbol
  FROM (SELECT unnest(string_split(symbols, ',')) AS item FROM watchlist)
  WHERE upper(trim(item)) <> ''
),
last AS (
  SELECT upper(trim(symbol)) AS symbol, arg_max(time, (time, seq)) AS time,
    arg_max(mid_price, (time, seq)) AS mid_price, arg_max(imbalance_ratio, (time, seq)) AS imbalance_ratio,
    arg_max(spread_bps, (time, seq)) AS spread_bps
  FROM tick_metrics, m WHERE time IS NOT NULL AND time <= as_of GROUP BY 1
)
SELECT w.symbol,
  CASE WHEN l.symbol IS NULL THEN 'none' WHEN l.time + INTERVAL 60 SECOND > m.as_of THEN 'live' ELSE 'stored' END
    AS source,
  l.time, l.mid_price, l.imbalance_ratio, l.spread_bps
FROM wanted w LEFT JOIN last l ON l.symbol = w.symbol, m
"""

MERGED_WINDOW_HISTORY_SQL = """
WITH s AS (SELECT max(published_at) - INTERVAL 1 HOUR AS since FROM window_stats WHERE window_type = '5m_sliding'),
w AS (SELECT *, published_at >= since AS recent FROM window_stats, s WHERE window_type = '5m_sliding'),
pick AS (
  SELECT * FROM w
  QUALIFY row_number() OVER (
    PARTITION BY symbol, window_end
    ORDER BY recent DESC, CASE WHEN recent THEN published_at END DESC NULLS LAST,
      CASE WHEN recent THEN seq END DESC NULLS LAST, seq) = 1
)
SELECT symbol, rank, window_end, seq, avg_imbalance FROM (
  SELECT *, (row_number() OVER (PARTITION BY symbol ORDER BY window_end DESC))::INTEGER AS rank FROM pick
) WHERE rank <= 60
"""

CAPPED_WINDOW_FEEDS_SQL = """
WITH m AS (SELECT max(window_end) AS as_of FROM window_stats),
ranked AS (
  SELECT *, (row_number() OVER (PARTITION BY symbol, window_type ORDER BY window_end DESC, seq))::INTEGER AS rank
  FROM window_stats
),
live AS (
  SELECT symbol, window_type FROM ranked, m WHERE rank = 1 AND window_end + INTERVAL 1 HOUR > as_of
)
SELECT r.symbol, r.window_type, rank, seq, window_end, avg_imbalance
FROM ranked r SEMI JOIN live l
  ON r.symbol IS NOT DISTINCT FROM l.symbol AND r.window_type IS NOT DISTINCT FROM l.window_type
WHERE rank <= 100
"""

SERIES_WITH_ALERTS_SQL = """
WITH m AS (SELECT max(window_end) AS as_of FROM window_stats)
SELECT 'series' AS kind, symbol, window_end AS time, avg_imbalance AS value,
  NULL::VARCHAR AS alert_type, NULL::VARCHAR AS severity
FROM window_stats, m
WHERE window_type = '5m_sliding' AND window_end >= as_of - INTERVAL 1 HOUR AND window_end <= as_of
UNION ALL
SELECT * FROM (
  SELECT 'alert', symbol, time, metric_value, alert_type, severity FROM alert_log
  ORDER BY time DESC, symbol, alert_type, id LIMIT 100
)
"""

LATEST_STATE_JOB_SQL = """
WITH m AS (SELECT max(time) AS as_of FROM tick_metrics),
rows AS (
  SELECT upper(trim(symbol)) AS sym, * FROM tick_metrics, m
  WHERE time IS NOT NULL AND trim(symbol) <> '' AND time <= as_of
),
newest AS (
  SELECT * FROM rows QUALIFY row_number() OVER (PARTITION BY sym ORDER BY time DESC, seq DESC) = 1
)
SELECT sym AS symbol, time, mid_price, imbalance_ratio, weighted_imbalance, spread_bps, total_volume, update_id,
  time + INTERVAL 60 SECOND AS expires_at
FROM newest WHERE time + INTERVAL 60 SECOND > as_of
"""

METRIC_CARDS_JOB_SQL = """
WITH m AS (SELECT max(time) AS as_of FROM tick_metrics),
t AS (
  SELECT upper(trim(symbol)) AS sym, * FROM tick_metrics, m
  WHERE time IS NOT NULL AND symbol IS NOT NULL AND trim(symbol) <> ''
),
cur AS (
  SELECT * FROM t WHERE time <= as_of QUALIFY row_number() OVER (PARTITION BY sym ORDER BY time DESC, seq DESC) = 1
),
prev AS (
  SELECT sym, mid_price AS prev_mid FROM t WHERE time >= as_of - INTERVAL 24 HOUR
  QUALIFY row_number() OVER (PARTITION BY sym ORDER BY time, seq) = 1
),
win AS (
  SELECT upper(trim(symbol)) AS sym, avg_imbalance, avg_spread_bps, avg_total_volume FROM window_stats
  WHERE window_type = '5m_sliding'
  QUALIFY row_number() OVER (PARTITION BY upper(trim(symbol)) ORDER BY coalesce(time, window_end) DESC, seq DESC) = 1
)
SELECT c.sym AS symbol, c.time, c.mid_price, c.imbalance_ratio, c.spread_bps, c.total_volume,
  CASE WHEN p.prev_mid IS NOT NULL AND p.prev_mid <> 0
    THEN round((c.mid_price - p.prev_mid) / p.prev_mid * 100, 2) END AS price_pct,
  CASE WHEN c.imbalance_ratio IS NULL OR w.avg_imbalance IS NULL THEN NULL WHEN w.avg_imbalance = 0 THEN 0.0
    ELSE round((c.imbalance_ratio - w.avg_imbalance) / abs(w.avg_imbalance) * 100, 2) END AS imbalance_pct,
  CASE WHEN c.spread_bps IS NULL OR w.avg_spread_bps IS NULL THEN NULL WHEN w.avg_spread_bps = 0 THEN 0.0
    ELSE round((c.spread_bps - w.avg_spread_bps) / abs(w.avg_spread_bps) * 100, 2) END AS spread_pct,
  CASE WHEN c.total_volume IS NULL OR w.avg_total_volume IS NULL THEN NULL WHEN w.avg_total_volume = 0 THEN 0.0
    ELSE round((c.total_volume - w.avg_total_volume) / abs(w.avg_total_volume) * 100, 2) END AS volume_pct
FROM cur c LEFT JOIN prev p ON p.sym = c.sym LEFT JOIN win w ON w.sym = c.sym
"""

ALERT_INCIDENTS_SQL = """
WITH named AS (
  SELECT id, time, upper(trim(symbol)) AS symbol, upper(trim(alert_type)) AS alert_type, metric_value,
    coalesce(list_position(['LOW', 'MEDIUM', 'HIGH', 'CRITICAL'], upper(trim(severity))), 1) AS rank
  FROM alert_log WHERE trim(symbol) <> '' AND time IS NOT NULL
), alerts AS (
  SELECT * FROM named QUALIFY row_number() OVER (PARTITION BY symbol, alert_type, time ORDER BY id) = 1
), marked AS (
  SELECT *, time > lag(time) OVER w + INTERVAL 2 MINUTE AS apart FROM alerts WINDOW w AS (PARTITION BY symbol ORDER BY time)
), numbered AS (
  SELECT *, sum(coalesce(apart, false)::INT) OVER (PARTITION BY symbol ORDER BY time) AS incident FROM marked
)
SELECT symbol, min(time) AS start_time, max(time) AS end_time, count(*) AS alert_count,
  list_sort(list(DISTINCT alert_type)) AS alert_types,
  ['LOW', 'MEDIUM', 'HIGH', 'CRITICAL'][max(greatest(rank, 1))] AS severity,
  max(metric_value) FILTER (alert_type = 'EXTREME_IMBALANCE') AS peak_imbalance
FROM numbered GROUP BY symbol, incident
"""

SIGNAL_OUTCOMES_SQL = """
WITH usable AS (
  SELECT upper(trim(symbol)) AS symbol, time, seq, mid_price, imbalance_ratio FROM tick_metrics
  WHERE time IS NOT NULL AND trim(symbol) <> '' AND isfinite(mid_price) AND mid_price > 0
    AND isfinite(imbalance_ratio) AND imbalance_ratio BETWEEN -1 AND 1
), ticks AS (
  SELECT * FROM usable QUALIFY row_number() OVER (PARTITION BY symbol, time ORDER BY seq) = 1
), followed AS (
  SELECT s.symbol, s.mid_price, CASE WHEN s.imbalance_ratio > 0 THEN 'BUY' ELSE 'SELL' END AS side,
    CASE WHEN abs(s.imbalance_ratio) >= 0.85 THEN 'CRITICAL' WHEN abs(s.imbalance_ratio) >= 0.70 THEN 'HIGH'
      WHEN abs(s.imbalance_ratio) >= 0.50 THEN 'MEDIUM' ELSE 'LOW' END AS severity,
    CASE WHEN o.time <= s.time + INTERVAL 120 SECOND THEN o.mid_price END AS outcome
  FROM (SELECT *, time + INTERVAL 60 SECOND AS due FROM ticks WHERE imbalance_ratio <> 0) s
  ASOF LEFT JOIN ticks o ON s.symbol = o.symbol AND s.due <= o.time
)
SELECT symbol, side, severity, count(*) AS signals, count(outcome) AS resolved,
  avg(CASE WHEN outcome IS NOT NULL THEN (CASE side WHEN 'BUY' THEN outcome > mid_price ELSE outcome < mid_price END)::INT END) AS hit_rate,
  avg((outcome / mid_price - 1) * 10000) AS avg_move_bps
FROM followed GROUP BY symbol, side, severity
"""

WINDOW_REPAIR_JOB_SQL = f"""
WITH {VALID_TICKS_CTE},
placed AS (
  SELECT *, '1m_tumbling' AS window_type, time_bucket(INTERVAL 1 MINUTE, time) AS window_start, INTERVAL 1 MINUTE AS span FROM valid
  UNION ALL
  SELECT valid.*, '5m_sliding', time_bucket(INTERVAL 1 MINUTE, time) - to_minutes(back), INTERVAL 5 MINUTE
  FROM valid, (SELECT unnest(range(5))::INT AS back)
)
SELECT symbol, window_type, window_start, window_start + any_value(span) AS window_end,
  count(*) FILTER (published_at > window_start + span + INTERVAL 5 SECOND) AS late_count, count(*) AS sample_count,
  avg(mid_price) AS avg_mid_price, avg(imbalance_ratio) AS avg_imbalance, min(imbalance_ratio) AS min_imbalance,
  max(imbalance_ratio) AS max_imbalance, avg(spread_bps) AS avg_spread_bps, sum(coalesce(total_volume, 0)) AS total_volume
FROM placed GROUP BY symbol, window_type, window_start
HAVING late_count > 0
"""


ORACLES = {
    "alert_incidents": ALERT_INCIDENTS_SQL,
    "signal_outcomes": SIGNAL_OUTCOMES_SQL,
    "window_repair_job": WINDOW_REPAIR_JOB_SQL,
    "windows_tumbling_1m": WINDOWS_TUMBLING_1M_SQL,
    "windows_sliding_5m": WINDOWS_SLIDING_5M_SQL,
    "windows_union": WINDOWS_UNION_SQL,
    "spread_baseline": SPREAD_BASELINE_SQL,
    "alert_extreme_imbalance": ALERT_EXTREME_IMBALANCE_SQL,
    "alert_imbalance_flip": ALERT_IMBALANCE_FLIP_SQL,
    "alert_velocity_spike": ALERT_VELOCITY_SPIKE_SQL,
    "alert_spread_widening": ALERT_SPREAD_WIDENING_SQL,
    "alerts_union": ALERTS_UNION_SQL,
    "imbalance_velocity": IMBALANCE_VELOCITY_SQL,
    "latest_metrics": LATEST_METRICS_SQL,
    "recent_metrics": RECENT_METRICS_SQL,
    "series_raw": SERIES_RAW_SQL,
    "symbol_statistics": SYMBOL_STATISTICS_SQL,
    "symbol_summary": SYMBOL_SUMMARY_SQL,
    "ohlc_1m": OHLC_1M_SQL,
    "pressure_labels": PRESSURE_LABELS_SQL,
    "dedup_metrics": DEDUP_METRICS_SQL,
    "dedup_windows": DEDUP_WINDOWS_SQL,
    "latest_windows": LATEST_WINDOWS_SQL,
    "latest_smoothed_metrics": LATEST_SMOOTHED_METRICS_SQL,
    "window_history": WINDOW_HISTORY_SQL,
    "series_smoothed": SERIES_SMOOTHED_SQL,
    "series_rollup": SERIES_ROLLUP_SQL,
    "volatility_profile": VOLATILITY_PROFILE_SQL,
    "window_band_delta": WINDOW_BAND_DELTA_SQL,
    "windows_schema_evolution": WINDOWS_SCHEMA_EVOLUTION_SQL,
    "recent_alerts": RECENT_ALERTS_SQL,
    "alert_feed": ALERT_FEED_SQL,
    "important_alerts": IMPORTANT_ALERTS_SQL,
    "alert_severity_counts": ALERT_SEVERITY_COUNTS_SQL,
    "alert_matrix": ALERT_MATRIX_SQL,
    "alert_kpis": ALERT_KPIS_SQL,
    "table_row_counts": TABLE_ROW_COUNTS_SQL,
    "active_symbols": ACTIVE_SYMBOLS_SQL,
    "metrics_append": METRICS_APPEND_SQL,
    "metrics_upsert": METRICS_UPSERT_SQL,
    "price_change_24h": PRICE_CHANGE_24H_SQL,
    "retention_job": RETENTION_JOB_SQL,
    "alert_cooldown": ALERT_COOLDOWN_SQL,
    "price_at_time": PRICE_AT_TIME_SQL,
    "imbalance_trend": IMBALANCE_TREND_SQL,
    "metric_vs_window": METRIC_VS_WINDOW_SQL,
    "capped_alert_feeds": CAPPED_ALERT_FEEDS_SQL,
    "volatility_pivot": VOLATILITY_PIVOT_SQL,
    "latest_with_fallback": LATEST_WITH_FALLBACK_SQL,
    "merged_window_history": MERGED_WINDOW_HISTORY_SQL,
    "capped_window_feeds": CAPPED_WINDOW_FEEDS_SQL,
    "series_with_alerts": SERIES_WITH_ALERTS_SQL,
    "latest_state_job": LATEST_STATE_JOB_SQL,
    "metric_cards_job": METRIC_CARDS_JOB_SQL,
}
