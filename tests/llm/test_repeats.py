import random

import pytest

from bookpulse.llm import radix_windows, repeats, suffix_trees
from tests.llm.corpora import SCHEMA, frame, prose


@pytest.fixture(params=[repeats.CHUNK_BYTES, 3_000])
def chunk_bytes(request, monkeypatch):
    """One chunk for all documents, and many."""
    monkeypatch.setattr(repeats, "CHUNK_BYTES", request.param)
    monkeypatch.setattr(repeats, "PART_BYTES", request.param)


def test_words_of_windows_with_an_earlier_document_go(spark, chunk_bytes):
    texts = prose(1, 60)
    first, wanted = {}, {}
    split = [(t or "").split() for t in texts]
    for i, words in enumerate(split):
        for at in range(len(words) - 12):
            first.setdefault(tuple(words[at : at + 13]), i)
    for i, words in enumerate(split):
        gone = set()
        for at in range(len(words) - 12):
            if first[tuple(words[at : at + 13])] < i:
                gone.update(range(at, at + 13))
        wanted[i] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    found = suffix_trees.without_repeats(frame(spark, texts), "doc_id", "text", 13).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in found} == wanted
    assert any(n for _, n, _ in wanted.values())


def assert_earlier_strings_go(spark, texts):
    seen, wanted = set(), {}
    for i, text in enumerate(texts):
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for at in range(len(raw) - 99):
            if raw[at : at + 100] in seen:
                gone[at : at + 100] = b"\1" * 100
            seen.add(raw[at : at + 100])
        spans = sum(g and not before for g, before in zip(gone, b"\0" + gone))
        wanted[i] = (len(raw), sum(gone), spans, bytes(x for x, g in zip(raw, gone) if not g))
    found = radix_windows.without_repeats(frame(spark, texts), "doc_id", "text", 100).collect()
    got = {r.doc_id: (r.n_bytes, sum(s.end - s.start for s in r.removed), len(r.removed), bytes(r.kept)) for r in found}
    assert got == wanted
    assert any(n for _, n, _, _ in wanted.values())


@pytest.mark.parametrize("batch", [radix_windows.BATCH, 160])
def test_bytes_of_strings_that_start_earlier_go(spark, chunk_bytes, monkeypatch, batch):
    monkeypatch.setattr(radix_windows, "BATCH", batch)
    assert_earlier_strings_go(spark, prose(2, 40))


def test_a_line_in_many_surroundings_is_not_sorted_at_once(spark, monkeypatch):
    def bounded(runs, text, length, sort=radix_windows.later_windows):
        assert runs["count"].sum() <= 4_000
        return sort(runs, text, length)

    monkeypatch.setattr(repeats, "CHUNK_BYTES", 8_000)
    monkeypatch.setattr(repeats, "PART_BYTES", 8_000)
    monkeypatch.setattr(radix_windows, "BATCH", 2_000)
    monkeypatch.setattr(radix_windows, "later_windows", bounded)
    draw, line = random.Random(12), "one line that very many of the documents have in common"
    own = ["".join(draw.choices("abcdefgh ", k=240)) for _ in range(400)]
    texts = [f"{t[:120]}{line}{t[120:]}" for t in own]
    assert_earlier_strings_go(spark, [*texts, *(f"{t[60:]} again" for t in texts[:40])])


def test_a_document_longer_than_a_block(monkeypatch):
    monkeypatch.setattr(repeats, "BLOCK", 64)
    text = bytes(range(256)) * 3
    found = list(repeats.blocks([radix_windows.byte_tokens(text)], 20))
    windows = [block.tokens[a : a + 20].tobytes() for block in found for a in block.at]
    assert windows == [text[i : i + 20] for i in range(len(text) - 19)]


@pytest.mark.parametrize("operator", [suffix_trees, radix_windows])
def test_a_copy_does_not_take_another_text_of_its_id(spark, operator):
    a, b = (" ".join(f"{x}{i}" for i in range(40)) for x in ("é", "b"))
    docs = spark.createDataFrame([(1, a), (2, a), (2, b), (3, b)], "doc_id long, text string")
    found = operator.without_repeats(docs, "doc_id", "text").collect()
    kept = sorted((r.doc_id, r.kept if isinstance(r.kept, str) else bytes(r.kept).decode()) for r in found)
    assert kept == [(1, a), (2, ""), (2, b), (3, "")]


def test_no_documents(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert suffix_trees.without_repeats(empty, "doc_id", "text").count() == 0
    assert radix_windows.without_repeats(empty, "doc_id", "text").count() == 0
