"""Removing repeated runs of words with prefix-partitioned suffix trees.

Every window of ``length`` words is a suffix of its text, cut to that depth.
The suffixes are split by a prefix of variable length: the first word, or the
first ``STEM`` words where the first word alone begins too many suffixes for one
group.  Each group's suffixes, sorted, form the leaves of a subtree with nodes
after ``STEM`` words and after ``length`` words.  An inner node at the full
depth is a repeated window, and the smallest document below it keeps it.

Words and labels of edges are compared by 64-bit hashes, a window by two of them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bookpulse.llm.repeats import ANCHORS, PACKED, Chunk, Corpus, blocks, candidates, joined, mix, originals, packed, split_by
from bookpulse.llm.texts import WORD

STEM = 5
GRAM = 4
# Documents whose words show which words are too frequent for a group of their own.
SAMPLE_DOCS = 2_000
LEAF = np.dtype([("stem", np.uint64), ("rest", np.uint64), ("doc", np.int64)])


def word_hashes(text: bytes) -> np.ndarray:
    digest = xxhash.xxh64_digest
    return np.frombuffer(b"".join([digest(w, 42) for w in text.split()]), ">u8").astype(np.uint64)


def frequent_words(docs: DataFrame, doc_id: str, text: str, parts: int) -> np.ndarray:
    """Hashes of the words that begin more suffixes than a quarter of a part should hold."""
    sample = docs.select(doc_id).orderBy(F.xxhash64(doc_id), doc_id).limit(SAMPLE_DOCS)
    words = docs.select(doc_id, text).join(F.broadcast(sample), doc_id).select(F.explode(F.regexp_extract_all(text, F.lit(WORD), F.lit(0))).alias("word"))
    counts = words.groupBy(F.xxhash64("word").alias("word")).count()
    total = F.sum("count").over(Window.partitionBy())
    found = counts.withColumn("total", total).where(F.col("count") * 4 * parts > F.col("total")).collect()
    return np.array([r.word for r in found], np.int64).view(np.uint64)


def subtree(leaves: np.ndarray) -> np.ndarray:
    """The smallest document below the deepest node of each leaf."""
    order = np.lexsort((leaves["rest"], leaves["stem"]))
    stem, rest, doc = (leaves[name][order] for name in LEAF.names)
    parted = np.concatenate([[True], (stem[1:] != stem[:-1]) | (rest[1:] != rest[:-1])])
    least = np.minimum.reduceat(doc, np.flatnonzero(parted))
    found = np.empty(len(leaves), np.int64)
    found[order] = least[np.cumsum(parted) - 1]
    return found


def without_repeats(docs: DataFrame, doc_id: str, text: str, length: int = 13) -> DataFrame:
    """Each document without the runs of words that a document with a smaller id has too.

    Removes every word that a window of ``length`` words covers whose words also
    follow each other in a document with a smaller id, all judged on the texts
    as given.  Returns doc_id, ``n_words``, ``n_removed`` and ``kept``: the other
    words, joined by single spaces.  Null texts have no words; documents with
    equal ids do not take words from each other; rows without an id come last.
    """
    corpus = Corpus(docs, doc_id, text)
    parts = corpus.parts
    frequent = frequent_words(docs, doc_id, text, parts)

    def suffixes(chunk: Chunk) -> pa.Table:
        repeated, found, prefixes = joined(chunk.answers, ANCHORS)["gram"], [np.zeros(0, LEAF)], [np.zeros(0, np.uint64)]
        for block in blocks(originals(chunk, word_hashes), length):
            anchor, grams = block.anchors(length, GRAM)
            chosen = candidates(grams, anchor, repeated)
            at = block.at[chosen]
            leaves = np.empty(len(at), LEAF)
            leaves["stem"], leaves["rest"] = block.hashes(at, STEM), block.hashes(at + STEM, length - STEM)
            leaves["doc"] = chunk.ids[block.row[chosen]]
            first = block.tokens[at]
            found.append(leaves)
            prefixes.append(np.where(np.isin(first, frequent), leaves["stem"], mix(first)))
        leaves, prefix = np.concatenate(found), np.concatenate(prefixes)
        # Documents are in the order of their ids: the first of equal windows has the smallest.
        once = np.unique(leaves["stem"] ^ mix(leaves["rest"]), return_index=True)[1]
        owner = (prefix[once] % np.uint64(parts)).astype(np.int64)
        return packed([(part, chunk.number, x.tobytes()) for part, x in split_by(owner, leaves[once])])

    def decide(table: pa.Table) -> pa.Table:
        arrays = [np.frombuffer(x, LEAF) for x in table.column("data").to_pylist()]
        leaves, owner = np.concatenate(arrays), np.repeat(table.column("chunk").to_numpy(), list(map(len, arrays)))
        later = leaves["doc"] > subtree(leaves)
        windows = (leaves["stem"] ^ mix(leaves["rest"]))[later]
        part = table.column("part")[0].as_py()
        return packed([(part, chunk, x.tobytes()) for chunk, x in split_by(owner[later], windows)])

    def remove(chunk: Chunk) -> pa.Table:
        taken = np.sort(joined(chunk.answers, np.uint64))
        windows, rows, starts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for block in blocks(originals(chunk, word_hashes), length):
            windows.append(block.hashes(block.at, STEM) ^ mix(block.hashes(block.at + STEM, length - STEM)))
            rows.append(block.row)
            starts.append(block.start)
        window, row, start = map(np.concatenate, (windows, rows, starts))
        _, first, same = np.unique(window, return_index=True, return_inverse=True)
        covered = (chunk.ids[row] > chunk.ids[row[first]][same]) | np.isin(window, taken)
        by_row = dict(split_by(row[covered], start[covered]))
        n_words, n_removed, kept = [], [], []
        for i, text in enumerate(chunk.texts):
            words = text.split()
            steps = np.zeros(len(words) + length + 1, np.int64)
            if i in by_row:
                np.add.at(steps, by_row[i], 1)
                np.add.at(steps, by_row[i] + length, -1)
            gone = np.cumsum(steps)[: len(words)] > 0
            if chunk.copies[i] and len(words) >= length:
                gone[:] = True
            n_words.append(len(words))
            n_removed.append(int(gone.sum()))
            kept.append(b" ".join([w for w, x in zip(words, gone.tolist()) if not x]).decode("utf-8"))
        last = chunk.ids == (1 << 63) - 1
        ids = pa.array(chunk.ids, pa.int64(), mask=last)
        return pa.table({"doc_id": ids, "n_words": n_words, "n_removed": n_removed, "kept": pa.array(kept, pa.string())})

    repeated = corpus.repeated_grams(word_hashes, length, GRAM)
    decided = corpus.ask(suffixes, repeated, PACKED).groupBy("part").applyInArrow(decide, PACKED)
    return corpus.ask(remove, decided, "doc_id long, n_words long, n_removed long, kept string")
