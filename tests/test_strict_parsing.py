"""Payloads that a lenient parser would take, and times without a zone."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from bookpulse.functions import book
from bookpulse.functions.book import payload_map
from bookpulse.sources import stores


# Deliberately broken payloads, made up for the test.
@pytest.mark.parametrize(
    "payload, whole",
    [
        ('{"a":1}', True),
        (' {"a":[1,{"b":"]}"}]} ', True),
        ('{"a":1}]junk', False),
        ('{"a":1}}junk', False),
        ('{"a":1},{"b":2}', False),
        ('{"a":1}],[{"b":2}', False),
        ("{'a':1}", False),
        ("", False),
    ],
)
def test_a_payload_is_one_json_value(spark, payload, whole):
    row = spark.createDataFrame([(payload,)], "p string").select(
        book.is_json(F.col("p")).alias("valid"), book.payload_map(F.col("p")).isNotNull().alias("decoded")
    ).first()
    assert (row.valid, row.decoded) == (whole, whole)


def test_levels_are_plain_decimal_numbers(spark):
    levels = [["1", " 2.5 "], ["1d", "1"], ["1", "0x1p3"], ["1f", "1"], ["1e2", "1"], ["NaN", "1"], ["Infinity", "1"]]
    kept = spark.createDataFrame([(levels,)], "side array<array<string>>").select(
        book.kept_levels(book.parse_levels(F.col("side"))).alias("k")
    ).first().k
    assert [(x.price, x.volume) for x in kept] == [(1.0, 2.5), (100.0, 1.0)]


def test_fields_keep_numbers_as_written(spark):
    value = '{"time": 1772587575.877499, "p": 1.50, "s": "1.50", "n": null, "o": {"p": 2.50}, "i": 10}'
    found = spark.createDataFrame([(value,)], "v string").select(payload_map(F.col("v")).alias("f")).first().f
    assert {k: found[k] for k in "psni"} == {"p": "1.50", "s": "1.50", "n": None, "i": "10"}
    assert found["time"] == "1772587575.877499"


def test_a_store_that_cannot_be_read_is_an_error(spark, tmp_path):
    assert stores.read_store(spark, f"{tmp_path}/none") is None
    (tmp_path / "broken").mkdir()
    (tmp_path / "broken" / "part-0.parquet").write_text("not parquet")
    with pytest.raises(Exception):
        stores.read_store(spark, f"{tmp_path}/broken").count()


def test_loading_a_store_again_adds_nothing(spark, tmp_path):
    at = datetime(2026, 3, 2)
    rows = spark.createDataFrame([(1, at, "A", 1.0), (2, at, "A", 2.0), (3, at, "B", 3.0)], "id long, time timestamp, symbol string, v double")
    for _ in range(2):
        stores.append_first_wins(spark, rows, f"{tmp_path}/s", ["symbol", "time"], ["id"])
    assert sorted(r.v for r in spark.read.parquet(f"{tmp_path}/s").collect()) == [1.0, 3.0]
