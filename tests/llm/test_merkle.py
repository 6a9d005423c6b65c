from collections import defaultdict
from hashlib import sha256
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from bookpulse.llm import merkle, queries
from tests.llm.corpora import SCHEMA


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def row_hash(*values):
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes):
    """The top of a tree, and for each node the others of its run on every level."""
    others = [[] for _ in nodes]
    level, under = nodes, [[i] for i in range(len(nodes))]
    while len(level) > 1:
        runs = [range(i, min(i + 3, len(level))) for i in range(0, len(level), 3)]
        for run in runs:
            for i in run:
                for leaf in under[i]:
                    others[leaf].append(([level[k] for k in run if k < i], [level[k] for k in run if k > i]))
        level, under = [h(*(level[k] for k in run)) for run in runs], [sum((under[k] for k in run), []) for run in runs]
    return level[0], others


def slow_manifest(rows):
    """The rows of the manifest query, from (doc_id, text, lang, source, n_chars)."""
    by_source = defaultdict(list)
    for doc_id, text, lang, source, n_chars in rows:
        by_source[source].append((doc_id, row_hash(doc_id, source, lang, n_chars, text), text, lang, n_chars))
    order = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for source in order:
        by_source[source].sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
        trees[source] = climb([r[1] for r in by_source[source]])
    root, among = climb([trees[s][0] for s in order])
    found = []
    for at, source in enumerate(order):
        subroot, others = trees[source]
        for (doc_id, leaf, text, lang, n_chars), inner in zip(by_source[source], others):
            proof = inner + among[at]
            node = leaf
            if doc_id is not None and crc32(str(doc_id).encode()) % 2 == 0:
                node = row_hash(doc_id, source, lang, n_chars, text and text.replace("\n", ""))
            for before, after in proof:
                node = h(*before, node, *after)
            siblings = h(*(x for before, after in proof for x in before + after))
            found.append((doc_id, leaf, subroot, root, siblings, node, node == root))
    return found


@pytest.mark.parametrize("height", [1, 2, merkle.LEVELS])
@pytest.mark.parametrize("size", [0, 1, 4, 90])
def test_manifest_matches_plain_trees(spark, tmp_path, height, size):
    sources = [None, "", "b", "a", "é", "a", "a", "a"]
    rows = [(i * 7 % 101 + 2**60, f"text\n{i % 5}\n" * (i % 3), "en", sources[i % 8], i) for i in range(size)]
    if size > 4:
        rows += [rows[3], rows[3], (None, None, None, None, None), (None, "x", None, "a", 1), (5, "y\n" * 90_000, "de", "alone", 2)]
    docs = spark.createDataFrame([(*r, 0.5) for r in rows], SCHEMA)
    docs.withColumns({"at": F.lit("x"), "node": F.lit(1)}).write.parquet(f"{tmp_path}/documents.parquet")
    found = [tuple(r) for r in queries.dataset_manifest(spark, str(tmp_path), height).collect()]
    assert sorted(found, key=str) == sorted(slow_manifest(rows) if rows else [], key=str)
    assert size < 90 or {r[-1] for r in found} == {True, False}


def test_a_proof_leads_to_the_root(spark):
    rows = spark.range(40).selectExpr("id as doc_id", "'s' || id % 3 as source", "sha2(id || '', 256) as leaf", "'0' as offered")
    found = merkle.manifest(rows).collect()
    assert {merkle.fold(r.leaf, r.proof) for r in found} == {found[0].root}
    assert all(r.refolded != r.root for r in found)
