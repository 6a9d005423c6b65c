"""Finding where a corpus may repeat itself, before anything is sorted.

A window is ``length`` consecutive tokens.  Among the grams of ``gram`` tokens
inside a window, the one with the lowest hash is its anchor.  Equal windows have
equal anchors at the same place, and neighbouring windows mostly share theirs,
so only a window whose anchor occurs twice can repeat, and telling this takes a
hash for every few tokens instead of every window.

Documents are dealt into chunks by a hash of their id.  Chunks are the unit of
all exchange: they send packed arrays to parts, each a range of hashes, and get
packed answers back.  A chunk settles its own repetitions itself, so however
many documents share a passage, a part receives it a bounded number of times
from each chunk.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookpulse.llm.texts import group_count, hash_group

CHUNK_BYTES = 4 << 20
PART_BYTES = 8 << 20
BLOCK = 1 << 19
PACKED = "part long, chunk long, data binary"
# An anchor's gram by its hash, and how many stretches of text have it as their anchor.
ANCHORS = np.dtype([("gram", np.uint64), ("count", np.int32)])

_BASE = 0xD6E8FEB86659FD93


def _powers(base: int) -> np.ndarray:
    factors = np.full(2 * BLOCK + 1, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


_POWERS, _INVERSE = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


class Block(NamedTuple):
    """Tokens of some documents end to end, and the windows in them."""

    tokens: np.ndarray
    sums: np.ndarray  # running sums of tokens times powers, for the hash of any stretch
    at: np.ndarray  # where each window starts in tokens
    row: np.ndarray  # the document of each window
    start: np.ndarray  # where it starts in the document

    def hashes(self, at: np.ndarray, length: int | np.ndarray) -> np.ndarray:
        """Hashes of the stretches of ``length`` tokens that start at ``at``."""
        return mix((self.sums[at + length] - self.sums[at]) * _INVERSE[at])

    def rehashed(self) -> Block:
        """The same block with other hashes, for telling apart what the first ones do not."""
        return self._replace(sums=_sums(self.tokens, 1 << 32))

    def anchors(self, length: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
        """Where the anchor of each window is, and the hash of its gram."""
        grams = self.hashes(np.arange(len(self.tokens) - gram + 1), gram)
        low = np.uint64((1 << 21) - 1)
        least, size, among = (grams & ~low) | np.arange(len(grams), dtype=np.uint64), 1, length - gram + 1
        while 2 * size <= among:
            least, size = np.minimum(least[:-size], least[size:]), 2 * size
        least = np.minimum(least[: len(grams) - among + 1], least[among - size :])
        anchor = (least[self.at] & low).astype(np.int64)
        return anchor, grams[anchor]


def blocks(documents: Iterable[np.ndarray], length: int) -> Iterator[Block]:
    """Blocks of bounded size that hold every window of ``length`` tokens once, in order.

    A document that is longer than a block continues in the next one.
    """
    held, size = [], 0
    for row, tokens in enumerate(documents):
        for start in range(0, len(tokens) - length + 1, BLOCK):
            part = tokens[start : start + BLOCK + length - 1]
            if size + len(part) > 2 * BLOCK - length:
                yield _block(held, length)
                held, size = [], 0
            held.append((row, start, part))
            size += len(part)
    if held:
        yield _block(held, length)


def _block(held: list[tuple[int, int, np.ndarray]], length: int) -> Block:
    tokens = np.concatenate([part for _, _, part in held])
    counts = np.array([len(part) - length + 1 for _, _, part in held])
    ends = np.cumsum([len(part) for _, _, part in held])
    inside = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    at = inside + np.repeat(ends - counts - length + 1, counts)
    row = np.repeat([row for row, _, _ in held], counts)
    start = inside + np.repeat([start for _, start, _ in held], counts)
    return Block(tokens, _sums(tokens, 1), at, row, start)


def _sums(tokens: np.ndarray, salt: int) -> np.ndarray:
    sums = np.zeros(len(tokens) + 1, np.uint64)
    np.cumsum(mix(tokens.astype(np.uint64) + np.uint64(salt)) * _POWERS[: len(tokens)], out=sums[1:])
    return sums


class Chunk(NamedTuple):
    """The documents of a chunk by id, which of them are copies of an earlier document, and answers."""

    number: int
    ids: np.ndarray
    texts: list[bytes]
    copies: np.ndarray
    answers: list[bytes]


def packed(rows: list[tuple[int, int, bytes]]) -> pa.Table:
    part, chunk, data = zip(*rows) if rows else ((), (), ())
    return pa.table({"part": pa.array(part, pa.int64()), "chunk": pa.array(chunk, pa.int64()), "data": pa.array(data, pa.binary())})


def split_by(owner: np.ndarray, values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """The values of each owner, in their order."""
    order = np.argsort(owner, kind="stable")
    owner, values = owner[order], values[order]
    cuts = np.flatnonzero(np.diff(owner)) + 1
    for start, end in zip([0, *cuts], [*cuts, len(owner)]):
        if start < end:
            yield int(owner[start]), values[start:end]


class Corpus:
    """The documents (doc_id, text) in chunks, ready for rounds of questions and answers.

    A null text is empty.  Rows with the same id are told apart by their text,
    and rows without an id come last.
    """

    def __init__(self, docs: DataFrame, doc_id: str, text: str):
        docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
        known = docs.select("doc_id", F.octet_length("text").alias("size"), F.xxhash64("text").alias("h"), F.xxhash64(F.lit(1), "text").alias("i"))
        known = known.checkpoint()
        size = known.agg(F.sum("size")).first()[0] or 0
        self.chunks, self.parts = group_count(size, CHUNK_BYTES), group_count(size, PART_BYTES)
        same = ["size", "h", "i"]
        first = known.groupBy(*same).agg(F.min("doc_id").alias("first"), F.count("doc_id").alias("n")).where("n > 1")
        copies = known.join(first, same).where("doc_id > first")
        self.copies = copies.select(
            hash_group(self.chunks, "doc_id").alias("chunk"),
            F.struct("doc_id", "size", "h").alias("copy"),
            F.lit(None).cast("binary").alias("data"),
        )
        self.docs = docs.withColumn("chunk", hash_group(self.chunks, "doc_id")).repartition(self.chunks, "chunk")

    def ask(self, work: Callable[[Chunk], pa.Table], answers: DataFrame | None, schema: str) -> DataFrame:
        """Run ``work`` on every chunk, with the answers (chunk, data) that it got."""
        side = self.copies
        if answers is not None:
            side = side.union(answers.select("chunk", F.lit(None).cast(side.schema["copy"].dataType).alias("copy"), "data"))

        def run(left: pa.Table, right: pa.Table) -> pa.Table:
            ids = left.column("doc_id").to_pylist()
            texts = [t.encode("utf-8", "replace") for t in left.column("text").to_pylist()]
            last = (1 << 63) - 1
            rows = sorted(zip((last if i is None else i for i in ids), texts))
            ids = np.array([i for i, _ in rows], np.int64)
            # A chunk without answers comes with a table that has no columns.
            named = right.column("copy").drop_null().to_pylist() if right.num_rows else []
            named = {(c["doc_id"], c["size"], c["h"] % (1 << 64)) for c in named}
            copied = np.isin(ids, [i for i, _, _ in named])
            copies = [c and (i, len(t), xxhash.xxh64_intdigest(t, 42)) in named for c, (i, t) in zip(copied.tolist(), rows)]
            data = right.column("data").drop_null().to_pylist() if right.num_rows else []
            number = left.column("chunk")[0].as_py() if len(rows) else -1
            return work(Chunk(number, ids, [t for _, t in rows], np.array(copies, bool), data))

        return self.docs.groupBy("chunk").cogroup(side.groupBy("chunk")).applyInArrow(run, schema)

    def repeated_grams(self, tokens: Callable[[bytes], np.ndarray], length: int, gram: int) -> DataFrame:
        """For each chunk, its anchors that occur twice in the corpus, as ``ANCHORS``: (part, chunk, data)."""
        parts = self.parts

        def send(chunk: Chunk) -> pa.Table:
            found = [np.zeros(0, np.uint64)]
            for block in blocks(originals(chunk, tokens), length):
                anchor, grams = block.anchors(length, gram)
                found.append(grams[np.concatenate([[True], np.diff(anchor) != 0])])
            hashes, counts = np.unique(np.concatenate(found), return_counts=True)
            found = np.empty(len(hashes), ANCHORS)
            found["gram"], found["count"] = hashes, counts
            part = ((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
            return packed([(i, chunk.number, x.tobytes()) for i, x in split_by(part, found)])

        def meet(table: pa.Table) -> pa.Table:
            part, chunks = table.column("part")[0].as_py(), table.column("chunk").to_numpy()
            arrays = [np.frombuffer(x, ANCHORS) for x in table.column("data").to_pylist()]
            found, owner = np.concatenate(arrays), np.repeat(chunks, list(map(len, arrays)))
            order = np.argsort(found["gram"], kind="stable")
            found, owner = found[order], owner[order]
            new = np.concatenate([[True], found["gram"][1:] != found["gram"][:-1]])
            total = np.add.reduceat(found["count"].astype(np.int64), np.flatnonzero(new))
            found["count"] = np.minimum(total, np.iinfo(np.int32).max)[np.cumsum(new) - 1]
            twice = found["count"] > 1
            return packed([(part, c, v.tobytes()) for c, v in split_by(owner[twice], found[twice])])

        return self.ask(send, None, PACKED).groupBy("part").applyInArrow(meet, PACKED)


def originals(chunk: Chunk, tokens: Callable[[bytes], np.ndarray]) -> Iterator[np.ndarray]:
    """The tokens of each document of a chunk; none for copies of earlier documents."""
    for text, copy in zip(chunk.texts, chunk.copies):
        yield np.zeros(0, np.uint64) if copy else tokens(text)


def candidates(grams: np.ndarray, anchor: np.ndarray, repeated: np.ndarray) -> np.ndarray:
    """Which windows have an anchor among the ``repeated`` ones."""
    first = np.concatenate([[True], np.diff(anchor) != 0])
    return np.isin(grams[first], repeated)[np.cumsum(first) - 1]


def joined(data: list[bytes], kind: type | np.dtype) -> np.ndarray:
    """Packed arrays as one."""
    return np.concatenate([np.zeros(0, kind), *(np.frombuffer(x, kind) for x in data)])
