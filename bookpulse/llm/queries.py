"""The corpus operators applied to the tables of a folder.

Each query takes (spark, root) and reads ``{root}/documents.parquet`` whole;
labels come from ``{root}/labels.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bookpulse.llm import merkle, radix_windows, suffix_trees, whitening
from bookpulse.llm.byte_pairs import byte_pairs, vocabulary
from bookpulse.llm.mixing import mix
from bookpulse.llm.near_copies import near_copies
from bookpulse.llm.personal_data import personal_data
from bookpulse.llm.piece_counts import piece_counts
from bookpulse.llm.quality import quality
from bookpulse.llm.sharding import shards
from bookpulse.llm.texts import group_count
from bookpulse.llm.toxicity import toxicity
from bookpulse.llm.weighted_samples import likeness, signatures
from bookpulse.sources.tables import table_path

# Texts whose words one task counts at a time.
TEXTS_A_PARTITION = 1_500
# Score from which a text counts as toxic.
TOXIC = 0.3


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(table_path(root, "documents"))


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near copies: fingerprints over 4-word shingles that link at 4 or fewer differing bits."""
    found = near_copies(documents(spark, root), "doc_id", "text", shingle_words=4, max_bits=4)
    return found.select(
        "doc_id",
        F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; a quarter of the ids is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = spark.read.parquet(table_path(root, "labels")).where(~held_out)
    docs = documents(spark, root)
    score = toxicity(docs, labels, "doc_id", "text", "toxic")
    scored = docs.select("doc_id", held_out.alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC).cast("int"))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of every document: counts and a digest of the strict kinds, and all spans."""
    strict = ("email", "ip", "card", "phone")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds):
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    return personal_data(documents(spark, root), "doc_id", "text").select(
        "doc_id",
        *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in strict),
        F.sha2(listed(of(*strict)), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """The documents in the order of a run over one and a half times their words, no source more than twice."""
    mixed = mix(documents(spark, root), "doc_id", "source", "text", weights=[5, 2, 1], share=1.5, most=2)
    return mixed.orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), "doc_id")


def byte_pair_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Every document's number of BPE tokens, with digests of its ids and of the text decoded from them."""
    return byte_pairs(documents(spark, root), ["doc_id"], "text").select(
        "doc_id",
        F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Rule statistics of every document, and whether it passes the rules and the isolation forest."""
    labels = spark.read.parquet(table_path(root, "labels"))
    rule = "n_words < 20 or 100 * n_repeat_words > 30 * n_words"
    judged = quality(documents(spark, root), labels, "doc_id", "text", "quality", rule)
    return judged.withColumnRenamed("failed", "base_failed")


def word_piece_counts(spark: SparkSession, root: str) -> DataFrame:
    """Words and greedy word pieces of every document, by the 50k byte vocabulary."""
    pieces = set(vocabulary())
    initial = {p[1:] for p in pieces if p.startswith(b" ")} | {bytes([i]) for i in range(256)}
    inner = {p for p in pieces if not p.startswith(b" ")}
    return piece_counts(documents(spark, root), "doc_id", "text", initial, inner)


def neighbours(ids: DataFrame) -> DataFrame:
    """Add ``next_id``, the next smaller doc_id, or the largest after the smallest.

    Each range of ids is put in order by itself; only the largest id of each
    range is compared across ranges.
    """
    ranges = ids.repartitionByRange(F.desc("doc_id")).withColumn("range", F.spark_partition_id()).checkpoint()
    firsts = ranges.groupBy("range").agg(F.max("doc_id").alias("first"))
    across = Window.orderBy("range")
    following = F.coalesce(F.lead("first").over(across), F.max("first").over(Window.partitionBy()))
    firsts = firsts.select("range", following.alias("following"))
    within = F.lead("doc_id").over(Window.partitionBy("range").orderBy(F.desc("doc_id")))
    return ranges.withColumn("within", within).join(firsts, "range").select(
        *ids.columns, F.coalesce("within", "following").alias("next_id")
    )


def edited_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every text and of an edited copy, whose last third comes from the next document.

    Each document sends the beginning of its text to the one before it, so a
    text is shuffled once, to the partition of its id, and worked on there.
    An id that comes more than once has one row, for the shortest of its texts;
    rows without an id have no next document and are left out.
    """
    docs = documents(spark, root).where("doc_id is not null")
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    n_chars = F.char_length("text").cast("long")
    sizes = neighbours(docs.groupBy("doc_id").agg(F.min(n_chars).alias("n_chars"))).checkpoint()
    placed = docs.repartition(group_count(sizes.count(), TEXTS_A_PARTITION), "doc_id")
    placed = placed.groupBy("doc_id").agg(F.min(F.struct(n_chars, "text")).alias("least")).select("doc_id", "least.text")
    third = F.floor(F.col("n_chars") / 3).cast("int")
    wanted = sizes.select(F.col("next_id").alias("doc_id"), F.col("doc_id").alias("for"), third.alias("third"))
    sent = placed.join(wanted, "doc_id").select(F.col("for").alias("doc_id"), "third", F.expr("left(text, third)").alias("end"))
    kept = F.expr("left(text, char_length(text) - third)")
    texts = placed.join(sent, "doc_id").select("doc_id", "text", F.concat(kept, "end").alias("edited"))
    found = signatures(texts, ["doc_id"], ["text", "edited"]).withColumnRenamed("text_fingerprint", "fingerprint").checkpoint()
    following = found.select(F.col("doc_id").alias("next_id"), F.col("fingerprint").alias("next_fingerprint"))
    return found.join(sizes, "doc_id").join(following, "next_id").select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        "fingerprint",
        "edited_fingerprint",
        likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
        likeness("fingerprint", "next_fingerprint").alias("near_next"),
    )


def repeated_words_removed(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the 13-word windows that a document with a smaller id has too."""
    return suffix_trees.without_repeats(documents(spark, root), "doc_id", "text", length=13).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )


def repeated_bytes_removed(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the 100-byte strings that the corpus has earlier."""
    left = radix_windows.without_repeats(documents(spark, root), "doc_id", "text", length=100)
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    return left.select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def dataset_manifest(spark: SparkSession, root: str, height: int = merkle.LEVELS) -> DataFrame:
    """The Merkle manifest of the documents, checked against a copy in which half of the texts lost their line breaks."""
    docs = documents(spark, root)
    columns = {name: F.col(name) for name in ("doc_id", "source", "lang", "n_chars", "text")}
    damaged = merkle.leaf([*(columns | {"text": F.replace("text", F.lit("\n"), F.lit(""))}).values()])
    hit = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    whole = merkle.leaf([*columns.values()])
    hashed = docs.select("doc_id", "source", whole.alias("leaf"), F.when(hit, damaged).otherwise(whole).alias("offered"))
    found = merkle.manifest(hashed, height)
    return found.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        F.sha2(F.replace(F.array_join("proof", ""), F.lit("_"), F.lit("")), 256).alias("proof_sha256"),
        F.col("refolded").alias("folded_root"),
        (F.col("refolded") == F.col("root")).alias("verified"),
    )


def corpus_shards(spark: SparkSession, root: str) -> DataFrame:
    """Forty shards with equally many documents, equal texts together as far as they fit."""
    text = F.coalesce("text", F.lit(""))
    sized = documents(spark, root).select(
        "doc_id",
        F.struct(F.xxhash64(text), F.crc32(text), F.octet_length(text)).alias("key"),
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    return shards(sized.checkpoint(), 40).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The eight strongest components of every embedding, without correlation and each with variance 1.

    Entries are taken as whole steps of 1/1024.  Rows are left out if their vector is missing, has another
    length than most, or holds entries that are missing, not finite or of 2**40 and more.  Without any
    variation there are no components, and so no rows.
    """
    vectors = whitening.complete(spark.read.parquet(table_path(root, "embeddings")), "embedding")
    vectors = vectors.where(F.forall("embedding", lambda x: F.abs(x) < 2.0**40))
    steps = F.transform("embedding", lambda x: F.try_add(F.floor(x.cast("double") * 1024), F.lit(100_000)))
    vectors = vectors.select("vec_id", steps.alias("steps"))
    found = whitening.fit(vectors, "steps", most=8)
    if found is None:
        empty = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
        return spark.createDataFrame([], empty)
    # Kept with the id, as vectors may share one.
    sums = F.lit(found.sums).cast("array<long>")
    squares = F.transform(F.zip_with("steps", sums, lambda x, s: (x * found.count - s).cast("decimal(19,0)")), lambda d: d * d)
    deviation = F.aggregate(squares, F.lit(0).cast("decimal(38,0)"), lambda total, d: (total + d).cast("decimal(38,0)"))
    rows = vectors.select(F.struct("vec_id", deviation.try_cast("long").alias("deviation")).alias("of"), "steps")
    rows = whitening.whitened(rows, "of", "steps", found).select("of.*", F.posexplode("values").alias("at", "whitened"))
    return rows.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(found.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(F.lit(found.explained), F.col("at")).alias("explained"),
        F.lit(found.identity_error).alias("identity_error"),
    )
