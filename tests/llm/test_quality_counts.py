"""The counts behind the quality verdicts against a plain reading of each text."""

import random
import re

import pytest
from pyspark.sql import functions as F

from bookpulse.llm import queries
from bookpulse.llm.quality import quality
from tests.llm.corpora import frame, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text: str) -> tuple[int, int, int, int, int]:
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    symbols = sum(text.count(c) for c in "#*$%&|<>")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_counts_and_verdicts(spark, tmp_path):
    draw = random.Random(14)
    texts = [t and re.sub(" ", lambda _: draw.choice([" ", " ", "\n", "\t# ", " \x1c", " é→ ", "<b> "]), t) for t in prose(14, 50)]
    line = "a line that comes again & again\n"
    texts += [line * 5, f"{line}\n \n{line}x\r\n{line}", "a b c d e f g h " * 9, "    \x85", "$" * 50, "long " * 20_000]
    frame(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, draw.randint(0, 1), 0) for i in range(0, len(texts), 2)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    found = {r.doc_id: r for r in queries.quality_verdicts(spark, str(tmp_path)).collect()}
    assert sorted(found) == list(range(len(texts)))
    for i, text in enumerate(texts[:-1]):
        r, wanted = found[i], counts(text or "")
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == wanted, text
        assert r.base_failed == (wanted[0] < 20 or 100 * wanted[4] > 30 * wanted[0])
        assert not (r.base_failed and r.kept)
    assert (found[len(texts) - 1].n_words, found[len(texts) - 1].n_repeat_words) == (20_000, 20_000)
    assert {r.base_failed for r in found.values()} == {True, False}


@pytest.mark.parametrize("text", ["", " \n", "one"])
def test_texts_with_hardly_any_word(text):
    assert counts(text)[0] == len(text.split())


def test_every_labelled_text_takes_part_in_calibration(spark):
    """Made-up texts, of which only the last few by the hash of their id are labelled bad."""
    ids = spark.range(20_400).withColumnRenamed("id", "doc_id")
    bad = ids.orderBy(F.xxhash64("doc_id").desc()).limit(300).withColumn("bad", F.lit(True))
    docs = ids.join(bad, "doc_id", "left").select(
        "doc_id", F.coalesce("bad", F.lit(False)).alias("bad"),
        F.when(F.col("bad"), F.concat(F.lit("$$$ ### "), F.col("doc_id"))).otherwise(F.concat(F.lit("a plain text "), F.col("doc_id"))).alias("text"),
    ).checkpoint()
    labels = docs.select("doc_id", F.when(F.col("bad"), 0).otherwise(1).alias("good"))
    judged = quality(docs.drop("bad"), labels, "doc_id", "text", "good", "n_words < 1").join(docs, "doc_id")
    counts = {(r.bad, r.kept): r["count"] for r in judged.groupBy("bad", "kept").count().collect()}
    assert counts == {(True, False): 300, (False, True): 20_100}
