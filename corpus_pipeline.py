"""From raw documents to training tokens: filter, deduplicate, redact, mix, encode.

``STAGES`` lists the stages in order.  Each takes the session, the documents
that the stage before it kept, and the folder of the stored tables (for labels),
and returns a table; all but the last return the columns of ``documents``.
``run`` writes each stage's result as Parquet before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookpulse.llm.byte_pairs import byte_pairs
from bookpulse.llm.mixing import mix
from bookpulse.llm.near_copies import near_copies
from bookpulse.llm.personal_data import redacted
from bookpulse.llm.queries import TOXIC, documents
from bookpulse.llm.toxicity import toxicity
from bookpulse.session import work_dir
from bookpulse.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity, learned from the stored labels, is below the threshold."""
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    score = toxicity(docs, labels, "doc_id", "text", "toxic")
    return docs.where(score("text") < TOXIC)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id.

    Rows repeated with the same id and text count once, and other texts of an id
    are judged by themselves; rows without an id stay.
    """
    digest = F.xxhash64("text")
    texts = docs.select("doc_id", "text", digest.alias("digest"))
    found = near_copies(texts, "doc_id", "text", shingle_words=4, max_bits=4, carry=("digest",))
    copies = found.where("doc_id <> component").select(F.col("doc_id").alias("copy_id"), F.col("digest").alias("copy_digest")).distinct()
    once = docs.repartition("doc_id").dropDuplicates(["doc_id", "text"])
    same = (once["doc_id"] == copies["copy_id"]) & (F.xxhash64(once["text"]) == copies["copy_digest"])
    return once.join(copies, same, "left_anti").select(*docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data in their texts replaced by its kind."""
    docs = docs.withColumn("text", redacted("text"))
    return docs.withColumn("n_chars", F.char_length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents in training order, each as often as the mix of sources takes it."""
    mixed = mix(docs, "doc_id", "source", "text", weights=[5, 2, 1], share=1.5, most=2, carry=True)
    placed = mixed.select("row", F.explode("positions").alias("position")).orderBy("position")
    return placed.select("row.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The BPE tokens of every document, and whether they decode to its text."""
    docs = docs.select("doc_id", "lang", "source", F.coalesce("text", F.lit("")).alias("text"))
    coded = byte_pairs(docs.withColumn("sent", F.crc32("text")), ["doc_id", "lang", "source", "sent"], "text")
    exact = F.crc32("decoded") == F.col("sent")
    return coded.select("doc_id", "lang", "source", F.size("tokens").alias("n_tokens"), "tokens", exact.alias("exact"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("personal data", redact_personal_data),
    ("source mix", mix_sources),
    ("byte pairs", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; the results lie in a new folder of the checkpoint folder."""
    folder, docs = work_dir(spark, "corpus"), documents(spark, sf_dir)
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
