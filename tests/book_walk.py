"""Plain-Python restatement of frame decoding and the per-book metrics.

It walks one frame at a time with the standard ``json`` module, so it is an
independent check of the column-expression pipeline, not a second copy of it.
"""

from __future__ import annotations

import json
import math
from datetime import datetime, timedelta, timezone

EPOCH = datetime(1970, 1, 1)


def _reject_constant(name):
    raise ValueError(name)


def loads(text):
    """The JSON value of ``text``, or a marker object when it is not JSON."""
    if text is None:
        return _BAD
    try:
        return json.loads(text, parse_constant=_reject_constant)
    except ValueError:
        return _BAD


_BAD = object()


def _side(obj, first, second):
    """The first key holding a non-empty list; an empty list if only empty lists; None if missing."""
    lists = [obj[k] for k in (first, second) if k in obj and isinstance(obj[k], list)]
    for v in lists:
        if v:
            return v
    return lists[0] if lists else None


def _number(item):
    if item is None or isinstance(item, (bool, list, dict)):
        return None
    text = item.strip() if isinstance(item, str) else json.dumps(item)
    try:
        x = float(text)
    except ValueError:
        return None
    return x if math.isfinite(x) and x > 0 else None


def _clean(levels):
    out = []
    for lv in levels:
        if not isinstance(lv, list) or len(lv) < 2:
            continue
        p, v = _number(lv[0]), _number(lv[1])
        if p is not None and v is not None:
            out.append((p, v))
    return out


def _event_time(obj, received_at):
    e = obj.get("E")
    if isinstance(e, (int, float)) and not isinstance(e, bool):
        return EPOCH + timedelta(milliseconds=int(e))
    return received_at


def _update_id(obj):
    for k in ("lastUpdatedId", "lastUpdateId", "u", "U"):
        v = obj.get(k)
        if isinstance(v, int) and not isinstance(v, bool) and v != 0:
            return v
    return None


def sorted_book(payload):
    """(bids, asks) cleaned and stably sorted, or None when the frame gives no book."""
    obj = loads(payload)
    if not isinstance(obj, dict):
        return None
    bids, asks = _side(obj, "bids", "b"), _side(obj, "asks", "a")
    if bids is None or asks is None:
        return None
    bids, asks = _clean(bids), _clean(asks)
    if not bids or not asks:
        return None
    return sorted(bids, key=lambda lv: -lv[0]), sorted(asks, key=lambda lv: lv[0]), obj


def book_metrics(frame_id, symbol, received_at, payload, depth=10):
    """The metric row of one frame, or None."""
    book = sorted_book(payload)
    if book is None:
        return None
    bids, asks, obj = book
    bids, asks = bids[:depth], asks[:depth]
    bid_v = sum(v for _, v in bids)
    ask_v = sum(v for _, v in asks)
    total = bid_v + ask_v
    if total == 0:
        return None
    wb = sum(v * (1 / i) for i, (_, v) in enumerate(bids, 1))
    wa = sum(v * (1 / i) for i, (_, v) in enumerate(asks, 1))
    best_bid, best_bid_v = bids[0]
    best_ask, best_ask_v = asks[0]
    mid = (best_bid + best_ask) / 2
    spread = best_ask - best_bid
    return {
        "frame_id": frame_id,
        "time": _event_time(obj, received_at),
        "symbol": (symbol or "").strip().upper(),
        "mid_price": mid,
        "best_bid": best_bid,
        "best_ask": best_ask,
        "imbalance_ratio": (bid_v - ask_v) / total,
        "weighted_imbalance": (wb - wa) / (wb + wa),
        "bid_volume": bid_v,
        "ask_volume": ask_v,
        "total_volume": total,
        "spread_bps": spread / mid * 10000,
        "spread_abs": spread,
        "vtob_ratio": (best_bid_v + best_ask_v) / total,
        "best_bid_volume": best_bid_v,
        "best_ask_volume": best_ask_v,
        "imbalance_velocity": None,
        "depth_levels": depth,
        "update_id": _update_id(obj),
    }


def as_utc_naive(ts):
    if ts is not None and ts.tzinfo is not None:
        return ts.astimezone(timezone.utc).replace(tzinfo=None)
    return ts


def strict_tick(payload, depth=10):
    """(accepted, bids, asks, obj) of the strict check, or None when the frame is not checked."""
    obj = loads(payload)
    if not isinstance(obj, dict):
        return None
    bids, asks = _side(obj, "bids", "b"), _side(obj, "asks", "a")
    if bids is None or asks is None:
        return None
    bids, asks = bids[:depth], asks[:depth]
    kept_b, kept_a = _clean(bids), _clean(asks)
    ok = (
        len(kept_b) == len(bids)
        and len(kept_a) == len(asks)
        and bool(bids)
        and bool(asks)
    )
    if ok:
        ok = all(kept_b[i][0] >= kept_b[i + 1][0] for i in range(len(kept_b) - 1))
        ok = ok and all(kept_a[i][0] <= kept_a[i + 1][0] for i in range(len(kept_a) - 1))
        ok = ok and kept_b[-1][0] < kept_a[0][0]
    return ok, kept_b, kept_a, obj


def distance_weighted(bids, asks):
    mid = (bids[0][0] + asks[0][0]) / 2
    if mid == 0:
        return 0.0
    wb = sum(v * max(0.0, 1 - 2 * ((mid - p) / mid)) for p, v in bids)
    wa = sum(v * max(0.0, 1 - 2 * ((p - mid) / mid)) for p, v in asks)
    return 0.0 if wb + wa == 0 else (wb - wa) / (wb + wa)


def greedy_keep(rows, gap):
    """Rows sorted by their order; keep the first, then each at least ``gap`` after the last kept."""
    kept, last = [], None
    for r in rows:
        if last is None or r[0] >= last + gap:
            kept.append(r)
            last = r[0]
    return kept


def strict_metrics(frame_id, symbol, received_at, payload):
    """Per-tick values of a strictly accepted frame, or None."""
    t = strict_tick(payload)
    if t is None or not t[0]:
        return None
    ok, bids, asks, obj = t
    bid_v, ask_v = sum(v for _, v in bids), sum(v for _, v in asks)
    total = bid_v + ask_v
    mid = (bids[0][0] + asks[0][0]) / 2
    return {
        "frame_id": frame_id,
        "symbol": (symbol or "").strip().upper(),
        "time": _event_time(obj, received_at),
        "imbalance_ratio": (bid_v - ask_v) / total,
        "spread_bps": (asks[0][0] - bids[0][0]) / mid * 10000,
        "mid": mid,
        "vtob_ratio": (bids[0][1] + asks[0][1]) / total,
        "weighted_imbalance": distance_weighted(bids, asks),
    }


def _std(xs):
    if len(xs) < 2:
        return 0.0
    m = sum(xs) / len(xs)
    return math.sqrt(sum((x - m) ** 2 for x in xs) / (len(xs) - 1))


def bars(ticks, seconds=60):
    """One-minute bars keyed by (symbol, bucket_start)."""
    groups = {}
    for t in ticks:
        us = int((t["time"] - EPOCH) / timedelta(microseconds=1))
        start = EPOCH + timedelta(microseconds=us - us % (seconds * 1_000_000))
        groups.setdefault((t["symbol"], start), []).append(t)
    out = {}
    for key, rows in groups.items():
        rows.sort(key=lambda r: (r["time"], r["frame_id"]))
        imb = [r["imbalance_ratio"] for r in rows]
        spr = [r["spread_bps"] for r in rows]
        mids = [r["mid"] for r in rows]
        out[key] = {
            "tick_count": len(rows),
            "imbalance_ratio_mean": sum(imb) / len(imb),
            "imbalance_ratio_min": min(imb),
            "imbalance_ratio_max": max(imb),
            "imbalance_ratio_std": _std(imb),
            "weighted_imbalance": rows[-1]["weighted_imbalance"],
            "spread_bps_mean": sum(spr) / len(spr),
            "spread_bps_min": min(spr),
            "spread_bps_max": max(spr),
            "spread_bps_std": _std(spr),
            "vtob_ratio": rows[-1]["vtob_ratio"],
            "price_open": mids[0],
            "price_close": mids[-1],
            "price_high": max(mids),
            "price_low": min(mids),
        }
    return out
