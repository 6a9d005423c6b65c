"""Members of JSON payloads keep their text, checked against a plain reading of the payload."""

from __future__ import annotations

import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from bookpulse.functions.book import payload_map
from bookpulse.operators import books
from bookpulse.plans import frames
from tests.conftest import frames_df


class Number(str):
    """A number as it was written."""


def plain(value):
    if isinstance(value, dict):
        return "{" + ",".join(f"{json.dumps(k, ensure_ascii=False)}:{plain(v)}" for k, v in value.items()) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(plain, value)) + "]"
    return str(value) if isinstance(value, Number) else json.dumps(value, ensure_ascii=False)


def read(payload):
    return json.loads(payload, parse_float=Number, parse_int=Number)


def as_text(value):
    return value if value is None or isinstance(value, str) else plain(value)


def members(payload):
    return {k: as_text(v) for k, v in read(payload).items()}


MADE_UP = [
    '{"x":{"a":1.5,"t":1772555653.260890},"a":1.50}',
    '{"a": -0, "b":1E5, "c":"1.50", "d":"say \\"1.5\\", 2", "e":[1.0,"2.0",{"f":3.00}], "g":true, "h":null}',
    '{"long":"' + "7,\\\\" * 20_000 + '","n":12345678901234567890.120}',
    '{"list":[' + ",".join(["65000.10", '"x"'] * 5_000) + "]}",
    '{"é":"→ 1.0 ×","-":-1.0e-7,"":0.10}',
]


def test_made_up_members(spark):
    rows = spark.createDataFrame([(i, p) for i, p in enumerate(MADE_UP)], "id int, payload string")
    found = {r.id: r.m for r in rows.select("id", payload_map(F.col("payload")).alias("m")).collect()}
    assert found == {i: members(p) for i, p in enumerate(MADE_UP)}


# Deliberately broken payloads, made up for the test.
@pytest.mark.parametrize("payload", ["01", '{"a":01}', '{"a":1.}', '{"a":-}', '{"a":1} 2', '[1]', '{"a":1', '{"a":.5}', "", None, '{"a":1 2}'])
def test_numbers_outside_the_grammar_stay_refused(spark, payload):
    row = spark.createDataFrame([(payload,)], "payload string").select(payload_map(F.col("payload")).alias("m")).first()
    assert row.m is None


def test_unquoted_levels(spark):
    payload = '{"bids":[[65000.10,1e3],["65000000.5", 0.50]], "a":[[65000000.5,-0,null,true]]}'
    found = books.parse_depth_frames(frames_df(spark, [payload])).first()
    assert found.bids == [["65000.10", "1e3"], ["65000000.5", "0.50"]]
    assert found.asks == [["65000000.5", "-0", None, "true"]]
