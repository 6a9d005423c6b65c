"""Missing ids, repeated rows and clashing column names, for every operator and stage."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from bookpulse.llm import byte_pairs, mixing, near_copies, piece_counts, queries, radix_windows, suffix_trees
from bookpulse.llm.personal_data import personal_data
from bookpulse.llm.quality import quality
from bookpulse.llm.toxicity import toxicity
from tests.llm.corpora import frame, prose

# Names that the operators use for their own columns.
CLASHING = ["row", "size", "bucket", "tokens", "spans", "simhash", "component", "node", "kept", "n_words", "features", "target", "position", "copy"]


@pytest.fixture(scope="module")
def odd(spark):
    """Documents of which some have no id, some come twice and two share an id."""
    texts = prose(21, 30)
    docs = frame(spark, texts, [["a", None, "b"][i % 3] for i in range(len(texts))])
    nameless = docs.where("doc_id % 10 = 5").withColumn("doc_id", F.lit(None).cast("long"))
    again = docs.where("doc_id % 10 = 6")
    other = docs.where("doc_id = 7").withColumn("text", F.lit("another text with this id"))
    docs = docs.union(nameless).union(again).union(again).union(other)
    return docs.withColumns({name: F.lit("x") for name in CLASHING}).checkpoint()


@pytest.fixture(scope="module")
def labels(spark):
    rows = [(None, 1), (1, None), *((i, i % 2) for i in range(40)), (6, 0)]
    return spark.createDataFrame(rows, "doc_id long, label int")


OPERATORS = {
    "near copies": lambda docs, labels: near_copies.near_copies(docs, "doc_id", "text"),
    "mix": lambda docs, labels: mixing.mix(docs, "doc_id", "source", "text", [5, 2, 1], 1.5, 2),
    "mix with rows": lambda docs, labels: mixing.mix(docs, "doc_id", "source", "text", [5, 2, 1], 1.5, 2, carry=True),
    "byte pairs": lambda docs, labels: byte_pairs.byte_pairs(docs, ["doc_id"], "text"),
    "piece counts": lambda docs, labels: piece_counts.piece_counts(docs, "doc_id", "text", {b"a"}, {b"b"}),
    "suffix trees": lambda docs, labels: suffix_trees.without_repeats(docs, "doc_id", "text", 13),
    "radix windows": lambda docs, labels: radix_windows.without_repeats(docs, "doc_id", "text", 100),
    "personal data": lambda docs, labels: personal_data(docs, "doc_id", "text"),
    "quality": lambda docs, labels: quality(docs, labels, "doc_id", "text", "label", "n_words < 5"),
    "toxicity": lambda docs, labels: docs.select("doc_id", toxicity(docs, labels, "doc_id", "text", "label")("text")),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_every_row_has_its_result(odd, labels, name):
    found = OPERATORS[name](odd, labels).select("doc_id").collect()
    assert sorted(map(str, found)) == sorted(map(str, odd.select("doc_id").collect()))


def stored(docs, folder):
    docs.write.parquet(f"{folder}/documents.parquet")
    return str(folder)


def test_an_id_has_one_edited_fingerprint(spark, odd, tmp_path):
    found = queries.edited_fingerprints(spark, stored(odd, tmp_path)).collect()
    ids = {r.doc_id for r in odd.select("doc_id").collect()} - {None}
    assert sorted(r.doc_id for r in found) == sorted(ids)
    once = odd.where("doc_id is not null").groupBy("doc_id").agg(F.min(F.struct(F.length("text"), "text")).alias("least"))
    (tmp_path / "once").mkdir()
    alone = queries.edited_fingerprints(spark, stored(once.select("doc_id", "least.text"), tmp_path / "once")).collect()
    assert sorted(found) == sorted(alone)


@pytest.mark.parametrize("rows", ["odd", "none"])
def test_stages(spark, odd, labels, tmp_path, rows):
    docs = odd if rows == "odd" else odd.limit(0)
    labels.withColumnRenamed("label", "toxic").write.parquet(f"{tmp_path}/labels.parquet")
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES):
        made = stage(spark, docs, str(tmp_path))
        if i < len(corpus_pipeline.STAGES) - 1:
            assert made.columns == docs.columns, name
        made.write.parquet(f"{tmp_path}/{i}")
        docs = spark.read.parquet(f"{tmp_path}/{i}")
        assert (docs.count() > 0) == (rows == "odd"), name
