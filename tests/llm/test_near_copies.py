import numpy as np
import xxhash

from bookpulse.llm import near_copies
from bookpulse.llm.components import connected_components
from tests.llm.corpora import SCHEMA, frame, prose


def slow_fingerprint(text: str, size: int) -> int:
    words = text.encode().lower().split()
    size = min(size, len(words))
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + size]), 42) for i in range(len(words) - size + 1)] if words else []
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def slow_components(prints: list[int], most: int) -> list[int]:
    group = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= most and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def test_groups_of_near_copies_equal_those_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "LEAF_ROWS", 16)
    monkeypatch.setattr(near_copies, "LARGEST_LEAF", 40)
    texts = prose(3, 150)
    prints = [slow_fingerprint(t or "", 4) for t in texts]
    found = near_copies.near_copies(frame(spark, texts), "doc_id", "text", 4, 4).orderBy("doc_id").collect()
    assert [r.simhash % (1 << 64) for r in found] == prints
    assert [r.component for r in found] == slow_components(prints, 4)


def test_every_close_pair_shares_a_leaf():
    draw = np.random.default_rng(5)
    prints = draw.integers(0, 1 << 63, 400, dtype=np.uint64)
    for i in range(200):
        flips = draw.choice(64, 4, replace=False).astype(np.uint64)
        prints[200 + i] = prints[i] ^ np.bitwise_or.reduce(np.uint64(1) << flips)
    shared = set()
    for block in range(3):
        rows, path = near_copies.leaves(prints, block, 3, 6, 4)
        leaf_of = {}
        for row, leaf in zip(rows.tolist(), path.tolist()):
            leaf_of.setdefault(row, set()).add(leaf)
        shared |= {i for i in range(200) if leaf_of[i] & leaf_of[200 + i]}
    assert len(shared) == 200


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40) if i != 20], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {i: 0 if i <= 20 else 21 for i in range(41)}


def test_no_documents(spark):
    assert near_copies.near_copies(spark.createDataFrame([], SCHEMA), "doc_id", "text").count() == 0
