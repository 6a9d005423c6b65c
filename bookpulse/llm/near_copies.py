"""Near copies by SimHash fingerprints and vantage-point trees.

A document's fingerprint has a bit set where over half of its shingles' hashes
have it.  Two documents are near copies when their fingerprints differ in few
bits, and groups of near copies are the connected components of these links.

Finding the links: in 64 dimensions the distances of unrelated fingerprints
all lie close to 32, so a ball around a vantage point has almost every
fingerprint near its surface and a single tree prunes little.  The fingerprint
is therefore cut into blocks.  Two fingerprints within ``max_bits`` of each
other are within ``max_bits // blocks`` in at least one block, and each block
has a tree of its own, by the Hamming distance within the block, whose bound is
that much tighter.  Each inner node has a vantage point; fingerprints inside
its ball go to the near side, those outside to the far side, and those outside
by no more than the bound to both.  By the triangle inequality every pair
within the bound then shares a leaf, where whole fingerprints are compared.
"""

from __future__ import annotations

import math
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookpulse.llm.components import connected_components
from bookpulse.llm.texts import map_texts

BLOCKS = 3
LEAF_ROWS = 4_096
LARGEST_LEAF = 32_768


def fingerprint(text: str, shingle_words: int) -> int:
    """The 64-bit SimHash of a text's word shingles, A-Z read as a-z; 0 without words."""
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    whole = b" ".join(words)
    size = min(shingle_words, len(words))
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends]
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(whole[a : b - 1], 42) for a, b in zip(starts, ends[size - 1 :])])
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64)
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(bits)
    return int.from_bytes(np.packbits(majority).tobytes(), "big")


def fingerprints(docs: DataFrame, ids: list[str], text: str, shingle_words: int = 5) -> DataFrame:
    """The ``ids`` columns and ``simhash`` of every row; the fingerprint is a signed long."""

    def work():
        return lambda texts: [np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64)]

    return map_texts(docs, ids, text, work, "simhash long")


def _vantage(path: np.ndarray, block: int) -> np.ndarray:
    """The vantage points of tree nodes: random fingerprints drawn from the node's number."""
    x = (path + np.uint64(block << 56)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def leaves(prints: np.ndarray, block: int, blocks: int, depth: int, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and leaves of one block's tree; a row near a boundary has several."""
    low, high = 64 * block // blocks, 64 * (block + 1) // blocks
    mask = np.uint64(((1 << high) - 1) ^ ((1 << low) - 1))
    radius, bound = np.uint8((high - low) // 2), np.uint8(max_bits // blocks)
    rows, path = np.arange(len(prints)), np.ones(len(prints), np.uint64)
    for _ in range(depth):
        away = np.bitwise_count((prints[rows] ^ _vantage(path, block)) & mask)
        near, far = away <= radius + bound, away > radius
        rows = np.concatenate([rows[near], rows[far]])
        path = np.concatenate([path[near] * np.uint64(2), path[far] * np.uint64(2) + np.uint64(1)])
    return rows, path


def local_links(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what is connected among ``prints``: each row with the first of its group.

    At most one link a row: the near copies of a group are never listed in pairs.
    """
    linked = np.zeros(len(prints), bool)
    for start in range(0, len(prints), 256):
        part = prints[start : start + 256, None] ^ prints[None, :]
        linked[start : start + 256] = (np.bitwise_count(part) <= max_bits).sum(axis=1) > 1
    left = np.flatnonzero(linked)
    value = prints[left]
    froms, tos = [], []
    while len(left):
        first, queue = left[0], [value[0]]
        left, value = left[1:], value[1:]
        while queue and len(left):
            near = np.bitwise_count(value ^ queue.pop()) <= max_bits
            if near.any():
                froms.append(left[near])
                tos.append(np.full(len(froms[-1]), first))
                queue.extend(value[near])
                left, value = left[~near], value[~near]
    empty = np.zeros(0, np.int64)
    return np.concatenate([empty, *froms]), np.concatenate([empty, *tos])


def links(nodes: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) between nodes whose fingerprints differ in at most ``max_bits`` bits.

    ``nodes`` has distinct fingerprints: (simhash, node).  Not all pairs come
    out, but every pair within the bound is connected by the links.  A leaf of
    more than ``LARGEST_LEAF`` rows (a large group of near copies) is dealt
    into parts, and each task compares two of the parts.
    """
    count = nodes.count()
    overlap = 0.5 * (1 + 0.18 * min(1, max_bits // BLOCKS))
    depth = max(0, math.ceil(math.log(max(count, 1) / LEAF_ROWS) / -math.log(overlap)))

    def deal(batches):
        for batch in batches:
            prints = np.asarray(batch.column(0)).view(np.uint64)
            for block in range(BLOCKS):
                rows, path = leaves(prints, block, BLOCKS, depth, max_bits)
                leaf = ((path << np.uint64(2)) | np.uint64(block)).view(np.int64)
                arrays = [pa.array(leaf), batch.column(0).take(pa.array(rows)), batch.column(1).take(pa.array(rows))]
                yield pa.RecordBatch.from_arrays(arrays, names=["leaf", "simhash", "node"])

    dealt = nodes.select("simhash", "node").mapInArrow(deal, "leaf long, simhash long, node long")
    parts = dealt.groupBy("leaf").count().where(F.col("count") > LARGEST_LEAF)
    parts = parts.select("leaf", F.ceil(F.col("count") / LARGEST_LEAF).cast("int").alias("parts"))
    dealt = dealt.join(parts, "leaf", "left").fillna(1, ["parts"])
    own = F.pmod(F.xxhash64("simhash"), F.col("parts")).cast("int")
    dealt = dealt.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    dealt = dealt.select("leaf", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "simhash", "node")

    def compare(table: pa.Table) -> pa.Table:
        node = table.column("node").to_numpy()
        a, b = local_links(table.column("simhash").to_numpy().view(np.uint64), max_bits)
        return pa.table({"a": node[a], "b": node[b]})

    return dealt.groupBy("leaf", "i", "j").applyInArrow(compare, "a long, b long")


def near_copies(
    docs: DataFrame, doc_id: str, text: str, shingle_words: int = 5, max_bits: int = 3, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Every row's id, its ``simhash`` (long) and ``component``: the smallest id among its near copies.

    Documents are linked when their fingerprints differ in at most ``max_bits``
    bits, and a component is whatever links connect, the row itself included.
    Null and wordless texts have fingerprint 0 and are linked like any other.
    Ids are integers; repeated ids each keep their row, and a component of rows
    without an id has a null component.  An empty table gives an empty result.
    The columns named in ``carry`` come along.
    """
    prints = fingerprints(docs, [doc_id, *carry], text, shingle_words).checkpoint()
    nodes = prints.groupBy("simhash").agg(F.min(doc_id).cast("long").alias("node"))
    named = nodes.where("node is not null").checkpoint()
    groups = connected_components(links(named, max_bits))
    labelled = named.join(groups, "node", "left").select("simhash", F.coalesce("component", "node").alias("component"))
    return prints.join(labelled, "simhash", "left").select(doc_id, "simhash", "component", *carry)
