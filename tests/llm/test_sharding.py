from collections import Counter, defaultdict
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from bookpulse.llm import queries
from bookpulse.llm.sharding import shards
from tests.llm.corpora import frame


def dealt(spark, keys, count):
    docs = spark.createDataFrame([(i, k, "x") for i, k in enumerate(keys)], "doc_id long, key string, total string")
    rows = shards(docs.withColumnRenamed("total", "size"), count).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(keys)))
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(0 <= shard < count and sorted(s) == list(range(len(s))) for shard, s in slots.items())
    sizes = [len(slots[i]) for i in range(count)]
    assert max(sizes) - min(sizes) <= 1
    places = defaultdict(set)
    for r in rows:
        places[keys[r.doc_id]].add(r.shard)
    return places


def test_equal_texts_share_a_shard(spark):
    """Half of the documents have copies, up to 30; a shard takes 50."""
    keys = [f"k{i}" for i in range(30) for _ in range(1 + i)] + [f"own{i}" for i in range(535)]
    places = dealt(spark, keys, 20)
    assert all(len(shards_) == 1 for shards_ in places.values())


def test_a_third_of_all_rows_spreads_over_few_shards(spark):
    keys = ["hot"] * 400 + [f"pair{i // 2}" for i in range(200)] + [f"own{i}" for i in range(600)]
    places = dealt(spark, keys, 12)
    assert len(places["hot"]) <= 5
    assert sum(len(s) > 1 for s in places.values()) <= 5


@pytest.mark.parametrize("keys", [[], ["a"], ["a", "a", None, None], ["a"] * 50, [f"p{i // 2}" for i in range(100)], [None] * 31])
def test_few_rows_and_only_linked_rows(spark, keys):
    dealt(spark, keys, 7)


def test_shards_of_documents(spark, tmp_path):
    texts = [None, "", "é", "a b", "a b", "word " * 60_000, *(f"text {i}" for i in range(100))]
    docs = frame(spark, texts)
    docs = docs.union(docs.where("doc_id = 3")).union(docs.where("doc_id = 4").withColumn("doc_id", F.lit(None).cast("long")))
    docs.withColumns({"slot": F.lit("x"), "key": F.lit("x")}).write.parquet(f"{tmp_path}/documents.parquet")
    rows = queries.corpus_shards(spark, str(tmp_path)).collect()
    assert Counter(r.doc_id for r in rows) == Counter(r.doc_id for r in docs.collect())
    by_id = {r.doc_id: r for r in rows}
    assert [by_id[i].size for i in (0, 1, 2, 3, 5)] == [16, 16, 18, 19, 300_016]
    assert by_id[0].text_crc32 == 0 and by_id[3].text_crc32 == crc32(b"a b")
    assert {r.law for r in rows} == {"rows"} and {r.grown_shard for r in rows} == {None}
    assert len({r.shard for r in rows}) == 40
