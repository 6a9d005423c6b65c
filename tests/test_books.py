"""Frame decoding, level cleaning, sorting and the per-book metrics."""

from __future__ import annotations

import json
import math
from datetime import datetime, timezone

import pytest

from bookpulse.config import Params
from bookpulse.operators import books as BK
from tests.conftest import frames_df

BIDS = [50000.0, 49999.0]
ASKS = [50001.0, 50002.0]


def book(bid_vols, ask_vols):
    bids = [[str(p), str(v)] for p, v in zip(BIDS, bid_vols)]
    asks = [[str(p), str(v)] for p, v in zip(ASKS, ask_vols)]
    return json.dumps({"lastUpdateId": 7, "bids": bids, "asks": asks})


# (bid volumes, ask volumes, imbalance, weighted, vtob)
GOLDEN = [
    ([1.5, 2.0], [1.2, 1.8], 0.076923, 0.086957, 0.415385),
    ([1, 1], [1, 1], 0.0, 0.0, 0.5),
    ([5, 3], [1, 1], 0.6, 0.625, 0.6),
    ([1, 1], [5, 3], -0.6, -0.625, 0.6),
    ([1], [1], 0.0, 0.0, 1.0),
    ([20, 10], [1, 1], 0.875, 0.886792, 0.65625),
]


@pytest.mark.parametrize("bid_vols,ask_vols,imb,wimb,vtob", GOLDEN)
def test_golden_book_metrics(spark, bid_vols, ask_vols, imb, wimb, vtob):
    row = BK.book_metrics(frames_df(spark, [book(bid_vols, ask_vols)])).first()
    assert math.isclose(row.imbalance_ratio, imb, abs_tol=1e-6)
    assert math.isclose(row.weighted_imbalance, wimb, abs_tol=1e-6)
    assert math.isclose(row.vtob_ratio, vtob, abs_tol=1e-6)
    assert row.mid_price == 50000.5
    assert row.spread_abs == 1.0
    assert math.isclose(row.spread_bps, 0.199998, abs_tol=1e-6)
    assert row.depth_levels == 10 and row.imbalance_velocity is None and row.update_id == 7


def test_diff_frame_decodes_as_whole_book(spark):
    # a made-up diff of three bids and one ask, out of order
    diff = {"e": "depthUpdate", "E": 1772445600250, "s": "TALUSDT", "U": 31, "u": 44,
            "b": [["7.1", "3"], ["7.3", "1"], ["7.2", "8"]], "a": [["7.4", "2"]]}
    row = BK.books(frames_df(spark, [json.dumps(diff)], symbol="talusdt")).first()
    assert (row.symbol, row.update_id) == ("TALUSDT", 44)
    assert row.time == datetime.fromtimestamp(1772445600.25, tz=timezone.utc).replace(tzinfo=None)
    assert [(lv.price, lv.volume) for lv in row.bids] == [(7.3, 1.0), (7.2, 8.0), (7.1, 3.0)]
    assert [(lv.price, lv.volume) for lv in row.asks] == [(7.4, 2.0)]


def test_partial_frame_with_misspelt_id_and_lower_case_symbol(spark):
    payload = '{"lastUpdatedId":12345,"bids":[["100.0","2.0"],["99.0","1.0"]],"asks":[["101.0","1.5"],["102.0","3.0"]]}'
    row = BK.stamp_snapshots(frames_df(spark, [payload], symbol=" btcusdt ")).first()
    assert row.symbol == "BTCUSDT" and row.update_id == 12345
    assert row.source == "binance_websocket"
    assert row.time == datetime(2026, 3, 2, 10, 0, 0)


def test_bad_levels_are_dropped_one_by_one(spark):
    good = [["100", "1"], ["99", "2"]]
    bad = [["0", "1"], ["-1", "1"], ["1", "0"], ["1", "-2"], ["abc", "1"], [None, "1"], ["2"], [], None,
           ["NaN", "1"], ["Infinity", "1"]]
    payload = json.dumps({"bids": good + bad, "asks": [["101", "1", "extra"], ["102", "1"]]})
    row = BK.clean_book_levels(frames_df(spark, [payload])).first()
    assert [(lv.price, lv.volume) for lv in row.bids] == [(100.0, 1.0), (99.0, 2.0)]
    assert [(lv.price, lv.volume) for lv in row.asks] == [(101.0, 1.0), (102.0, 1.0)]


def test_rejected_frames(spark):
    payloads = [
        "[1, 2]",  # not an object
        '{"bids": [["1", "1"]]}',  # no asks
        '{"bids": [], "asks": [["1", "1"]]}',  # empty list falls through to a missing "b"
        '{"bids": [["0", "1"]], "asks": [["1", "1"]]}',  # empty after cleaning
        '{"bids": [["1", "1"]], "asks": [["2", "1"]',  # truncated
        "",
    ]
    df = frames_df(spark, payloads)
    assert BK.clean_book_levels(df).count() == 0
    # Only the frame whose levels are merely bad still decodes with both sides.
    assert [r.frame_id for r in BK.parse_depth_frames(df).collect()] == [4]


def test_empty_list_falls_through_to_the_other_key(spark):
    payload = '{"bids": [], "b": [["5", "1"]], "asks": [["6", "1"]]}'
    row = BK.sort_book_sides(frames_df(spark, [payload])).first()
    assert [lv.price for lv in row.bids] == [5.0]


def test_sort_is_stable_and_keeps_equal_prices(spark):
    payload = json.dumps({"bids": [["9", "1"], ["10", "2"], ["10", "3"]], "asks": [["11", "4"], ["11", "5"]]})
    row = BK.sort_book_sides(frames_df(spark, [payload])).first()
    assert [(lv.price, lv.volume) for lv in row.bids] == [(10.0, 2.0), (10.0, 3.0), (9.0, 1.0)]
    assert [(lv.price, lv.volume) for lv in row.asks] == [(11.0, 4.0), (11.0, 5.0)]


def test_strict_check(spark):
    ok = json.dumps({"bids": [["10", "1"], ["9", "1"]], "asks": [["11", "1"], ["12", "1"]]})
    unsorted = json.dumps({"bids": [["9", "1"], ["10", "1"]], "asks": [["11", "1"]]})
    crossed = json.dumps({"bids": [["12", "1"], ["11.6", "1"]], "asks": [["11.5", "1"]]})
    bad_level = json.dumps({"bids": [["10", "1"], ["0", "1"]], "asks": [["11", "1"]]})
    # The crossing test uses the worst kept bid, so a best bid above the ask can pass.
    worst_bid_below_ask = json.dumps({"bids": [["12", "1"], ["11", "1"]], "asks": [["11.5", "1"]]})
    frames = frames_df(spark, [ok, unsorted, crossed, bad_level, worst_bid_below_ask])
    rows = BK.validate_ticks_strict(frames).orderBy("frame_id").collect()
    assert [r.accepted for r in rows] == [True, False, False, False, True]


def test_distance_weighted_imbalance(spark):
    payload = json.dumps({"bids": [["99", "2"], ["98", "1"]], "asks": [["101", "1"]]})
    row = BK.strict_ticks(frames_df(spark, [payload])).first()
    mid = 100.0
    wb = 2 * max(0, 1 - (mid - 99) / mid * 2) + 1 * max(0, 1 - (mid - 98) / mid * 2)
    wa = 1 * max(0, 1 - (101 - mid) / mid * 2)
    assert math.isclose(row.weighted_imbalance, (wb - wa) / (wb + wa), rel_tol=1e-12)


def test_cumulative_depth_numbers_levels_before_dropping(spark):
    payload = json.dumps({"bids": [["10", "1"], ["0", "5"], ["11", "2"]], "asks": [["12", "3"]]})
    rows = BK.cumulative_depth(frames_df(spark, [payload])).collect()
    bids = [(r.level, r.price, r.cumulative_volume) for r in rows if r.side == "bid"]
    assert bids == [(3, 11.0, 2.0), (1, 10.0, 3.0)]


def test_json_check_is_strict(spark):
    from pyspark.sql import functions as F

    from bookpulse.functions import book as B

    cases = [
        ('{"a": 1}x', False),  # trailing text after the value
        ("{'a': 1}", False),  # single quotes
        ('{"a": NaN}', False),  # bare NaN
        ('{"a": 01}', False),  # leading zero
        ('{"a": 1, "a": 2}', True),  # repeated member
        (" [1] ", True),
        ("null", True),
        ('"text"', True),
        ("", False),
        ("1, 2", False),  # two values
    ]
    df = frames_df(spark, [p for p, _ in cases])
    got = [r.ok for r in df.orderBy("frame_id").select(B.is_json(F.col("payload")).alias("ok")).collect()]
    assert got == [ok for _, ok in cases]


def test_repeated_member_is_read_at_its_first_occurrence(spark):
    payload = '{"bids": [["1", "1"]], "asks": [["3", "1"]], "asks": [["2", "1"]]}'
    row = BK.sort_book_sides(frames_df(spark, [payload])).first()
    assert [lv.price for lv in row.asks] == [3.0]


def test_strict_check_of_the_best_bid(spark):
    # A made-up book whose best bid crosses the ask while its worst bid does not.
    frames = frames_df(spark, ['{"bids": [["101", "1"], ["99", "1"]], "asks": [["100", "1"]]}'])
    assert BK.validate_ticks_strict(frames).first().accepted
    assert not BK.validate_ticks_strict(frames, Params(strict_best_bid=True)).first().accepted
