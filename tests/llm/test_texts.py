"""Personal data, toxicity, quality, tokens and fingerprints of single texts."""

import os
import random
import re
from collections import Counter
from hashlib import sha256

import pytest
import tiktoken
from pyspark.sql import functions as F

from bookpulse.llm import byte_pairs, quality, queries
from bookpulse.llm.personal_data import find_spans, luhn, mod97, personal_data, redacted
from bookpulse.llm.piece_counts import PieceCounter, piece_counts
from bookpulse.llm.toxicity import letter_triples, restorer, toxicity
from bookpulse.llm.weighted_samples import likeness, signatures
from tests.llm.corpora import SCHEMA, frame, prose

# The strict kinds as plain patterns, which may take long on long runs.
PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text: str) -> list[tuple]:
    found = []
    for order, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            right = {
                "email": True,
                "ip": all(int(x) <= 255 for x in m[0].split(".")) if kind == "ip" else False,
                "card": 12 <= len(digits) <= 19 and luhn(digits),
                "phone": 9 <= len(digits) <= 15,
            }
            if right[kind]:
                found.append((m.start(), order, m.end(), kind))
    return [(a, b, kind) for a, _, b, kind in sorted(found)]


def test_strict_kinds_equal_plain_patterns():
    draw = random.Random(4)
    # Made-up fragments, put together at random.
    parts = ["1", "20", "a", "@", ".", ".com", "-", " ", "+", "(", ")", "4111111111111111", "@x.y", "1.2.3.4", "é"]
    for _ in range(20_000):
        text = "".join(draw.choices(parts, k=draw.randint(0, 25)))
        assert [s[:3] for s in find_spans(text) if s[2] in PLAIN] == plain_spans(text), text


def test_context_decides_on_weak_spans():
    # Made-up values: a well-known example account number and an invented password.
    assert [s[2] for s in find_spans("IBAN GB82 WEST 1234 5698 7654 32")] == ["iban"]
    assert mod97("GB82WEST12345698765432") and not mod97("GB83WEST12345698765432")
    assert [s[2] for s in find_spans("password=1cfe32532b58a53af4")] == ["secret"]
    assert find_spans("checksum=1cfe32532b58a53af4") == []


def test_account_numbers_end_before_the_next_words():
    # Well-known example account numbers, with made-up words around them.
    german, british = "DE89 3704 0044 0532 0130 00", "GB82 WEST 1234 5698 7654 32"
    for text in (f"IBAN {german} BIC COBADEFFXXX", f"REF AB12 {german} {british} OK", f"{german.replace(' ', '')} EUR 100"):
        found = [text[a:b].replace(" ", "") for a, b, kind, _ in find_spans(text) if kind == "iban"]
        assert found == [x.replace(" ", "") for x in (german, british) if x in text or x == german], text


def test_long_runs_take_linear_time():
    assert find_spans("a" * 300_000 + " " + "7" * 300_000 + "1.x" * 100_000) == []


def test_spans_and_redaction_of_a_table(spark):
    docs = frame(spark, [None, "", "mail a@b.co now"])
    found = {r.doc_id: [(s.start, s.end, s.kind) for s in r.spans] for r in personal_data(docs, "doc_id", "text").collect()}
    assert found == {0: [], 1: [], 2: [(5, 11, "email")]}
    assert [r.t for r in docs.orderBy("doc_id").select(redacted("text").alias("t")).collect()] == [None, "", "mail <email> now"]


def test_byte_pairs_equal_the_public_tokenizer(spark):
    ranks = byte_pairs.vocabulary()
    public = tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})
    own, draw = byte_pairs.BytePairs(ranks), random.Random(6)
    for _ in range(5_000):
        text = "".join(draw.choices("aeistn '\n\t.é😀0 1中x ", k=draw.randint(0, 60)))
        assert own.encode(text) == public.encode_ordinary(text), text
        assert own.decode(own.encode(text)) == text.encode()
    assert own.encode("ab" * 50_000) == public.encode_ordinary("ab" * 50_000)
    texts = prose(7, 10)
    found = byte_pairs.byte_pairs(frame(spark, texts), ["doc_id"], "text").collect()
    assert {r.doc_id: r.tokens for r in found} == {i: public.encode_ordinary(t or "") for i, t in enumerate(texts)}


def test_piece_counts_equal_greedy_search(spark):
    draw = random.Random(8)

    def greedy(word: bytes, initial: set, inner: set) -> int:
        at = count = 0
        while at < len(word):
            ends = [end for end in range(len(word), at, -1) if word[at:end] in (inner if at else initial)]
            if not ends:
                return 1
            at, count = ends[0], count + 1
        return count

    for _ in range(200):
        initial, inner = ({bytes(draw.choices(b"abc", k=draw.randint(1, 5))) for _ in range(8)} for _ in range(2))
        counter = PieceCounter(initial, inner)
        for _ in range(100):
            word = bytes(draw.choices(b"abc", k=draw.randint(1, 12)))
            assert counter.count(word) == greedy(word, initial, inner), (initial, inner, word)
    found = piece_counts(frame(spark, [None, "ab abb c"]), "doc_id", "text", {b"a"}, {b"b"}).collect()
    assert {(r.doc_id, r.n_words, r.n_pieces) for r in found} == {(0, 0, 0), (1, 3, 6)}


def weights(text: str) -> Counter:
    found = Counter()
    for word in text.split():
        found[word] += len(word)
    return found


def test_fingerprints_estimate_the_share_of_common_text(spark):
    texts = [t for t in prose(9, 80) if t and t.strip()]
    pairs = [(a, " ".join(a.split()[: len(a.split()) * k // 4]) + " " + b) for k, (a, b) in enumerate(zip(texts, texts[1:]), 1) for k in [k % 4]]
    rows = spark.createDataFrame([*((i, *pair) for i, pair in enumerate(pairs)), (-1, "", " ")], "id long, a string, b string")
    found = signatures(rows, ["id"], ["a", "b"])
    like = {r.id: r.like for r in found.select("id", likeness("a_fingerprint", "b_fingerprint").alias("like")).collect()}
    assert like.pop(-1) == 1
    off = []
    for i, (a, b) in enumerate(pairs):
        a, b = weights(a), weights(b)
        off.append(like[i] - sum((a & b).values()) / sum((a | b).values()))
    assert abs(sum(off) / len(off)) < 0.03
    assert max(map(abs, off)) < 0.3


def test_edited_texts_and_next_documents(spark, tmp_path):
    texts = [*prose(12, 60), "word " * 40_000]
    docs = frame(spark, texts).withColumns({"size0": F.lit("x"), "next_id": F.lit("x"), "edited": F.lit("x")})
    docs.orderBy(F.xxhash64("doc_id")).write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in queries.edited_fingerprints(spark, str(tmp_path)).collect()}
    assert sorted(found) == list(range(len(texts)))
    marks = {}
    for i, text in enumerate(texts):
        own, following = text or "", texts[i - 1] or ""
        third = len(own) // 3
        edited = own[: len(own) - third] + following[:third]
        assert (found[i].n_chars, found[i].edited_sha256) == (len(own), sha256(edited.encode()).hexdigest())
        for of, mark in ((own, found[i].fingerprint), (edited, found[i].edited_fingerprint)):
            assert marks.setdefault(of, mark) == mark and len(mark) == 256
        a, b, c = weights(own), weights(edited), weights(following)
        if own.split() and c:
            assert abs(found[i].near_edited - sum((a & b).values()) / sum((a | b).values())) < 0.3
            assert abs(found[i].near_next - sum((a & c).values()) / sum((a | c).values())) < 0.3
    assert len(set(marks.values())) > 60


@pytest.mark.parametrize("texts", [[], ["a b"]])
def test_few_edited_texts(spark, tmp_path, texts):
    frame(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.edited_fingerprints(spark, str(tmp_path)).collect()
    assert [(r.near_edited > 0, r.near_next) for r in found] == [(True, 1.0)] * len(texts)


def test_repeated_words_and_quality(spark):
    assert quality.repeated_words([b"a"] * 8) == 0
    assert quality.repeated_words([b"a"] * 9) == 9
    words = [str(i).encode() for i in range(10)]
    assert quality.repeated_words([*words, b"x", *words]) == 20
    good = [t for t in prose(10, 200) if t and len(t.split()) >= 20]
    texts = [None, *good, *(" ".join(w + "###" for w in t.split()) for t in good[:40])]
    labels = spark.createDataFrame([(i, int(i <= len(good))) for i in range(len(texts))], "doc_id long, good int")
    judged = quality.quality(frame(spark, texts), labels, "doc_id", "text", "good", "n_words < 20").collect()
    kept = {r.doc_id: r.kept for r in judged}
    assert not kept[0]
    assert sum(kept[i] for i in range(1, len(good) + 1)) > 0.95 * len(good)
    assert not any(kept[i] for i in range(len(good) + 1, len(texts)))


# Made-up insults stand for a learned vocabulary; the held-out ones are spelled to hide.
@pytest.mark.parametrize("hidden", ["gr0mblex", "g r o m b l e x", "grooooomblex", "gr@mblex"])
def test_hidden_spellings_are_restored_and_scored(spark, hidden):
    word = "gramblex" if "@" in hidden else "gromblex"
    plain = [t for t in prose(11, 120) if t and t.strip()]
    texts = [f"{t} {word} {t[:9]} {word}" if i % 3 == 0 else t for i, t in enumerate(plain)]
    docs = frame(spark, [*texts, f"{plain[0]} {hidden} and {hidden}", plain[0], None])
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(len(texts))], "doc_id long, toxic int")
    restored = restorer(letter_triples(docs, "text"))
    assert restored(f"the {hidden}, 12 +1 555 $$$") == f"the {word}, 12 +1 555 $$$"
    score = toxicity(docs, labels, "doc_id", "text", "toxic")
    found = {r.doc_id: r.found for r in docs.select("doc_id", score("text").alias("found")).collect()}
    assert found[len(texts)] > 0.5 > 0.3 > found[len(texts) + 1]


# Made-up insults again, hidden by one more letter or by few letters set apart.
@pytest.mark.parametrize("word, hidden", [("gromblex", "grommblex"), ("gromblex", "ggromblex"), ("gux", "g u x")])
def test_doubled_letters_and_three_letters_apart_are_scored(spark, word, hidden):
    plain = [t for t in prose(11, 120) if t and t.strip()]
    texts = [f"{t} {word} {t[:9]} {word}" if i % 3 == 0 else t for i, t in enumerate(plain)]
    docs = frame(spark, [*texts, f"{plain[0]} {hidden} and {hidden}", plain[0]])
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(len(texts))], "doc_id long, toxic int")
    assert word in restorer(letter_triples(docs, "text"))(f"the {hidden}, you").replace(",", "").split()
    score = toxicity(docs, labels, "doc_id", "text", "toxic")
    found = {r.doc_id: r.found for r in docs.select("doc_id", score("text").alias("found")).collect()}
    assert found[len(texts)] > 0.5 > 0.3 > found[len(texts) + 1]


def test_no_documents(spark):
    empty = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert empty.select(toxicity(empty, labels, "doc_id", "text", "toxic")("text")).count() == 0
    assert personal_data(empty, "doc_id", "text").count() == 0
    assert byte_pairs.byte_pairs(empty, ["doc_id"], "text").count() == 0
    assert quality.quality(empty, labels, "doc_id", "text", "toxic", "n_words < 20").count() == 0
