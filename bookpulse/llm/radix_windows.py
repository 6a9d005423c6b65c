"""Removing repeated stretches of bytes by a depth-limited radix sort of suffixes.

Suffixes are ordered only through their first ``length`` bytes, the window, by
passes from the most significant digit on.  The first digit is the window's
anchor and its place; it deals windows to parts, and a run of neighbouring
windows with one anchor travels as one stretch of text.  Each following digit is
eight bytes, and a pass sorts only within groups that are equal so far and still
differ.  Groups left after the last pass are exactly the repeated windows.

Where a line stands in many documents, each in other surroundings, one anchor has
more windows than a task should sort.  The windows of such frequent anchors are
dealt by a hash of their whole content instead, so that only equal ones meet, and
each chunk sends only its earliest of them.  They are compared by two 64-bit hashes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from bookpulse.llm.repeats import ANCHORS, PACKED, Chunk, Corpus, blocks, candidates, joined, mix, originals, packed, split_by
from bookpulse.llm.texts import group_count

GRAM = 24
# Windows that are sorted at a time; an anchor that may have more is frequent.
BATCH = 1 << 19
RUN = np.dtype([("gram", np.uint64), ("doc", np.int64), ("row", np.int64), ("start", np.int64), ("before", np.int32), ("count", np.int32)])
WINDOW = np.dtype([("hash", np.uint64), ("other", np.uint64), ("doc", np.int64), ("row", np.int32), ("start", np.int32)])
SPAN = np.dtype([("row", np.int64), ("start", np.int64), ("end", np.int64)])


def byte_tokens(text: bytes) -> np.ndarray:
    return np.frombuffer(text, np.uint8)


def later_windows(runs: np.ndarray, text: np.ndarray, length: int) -> np.ndarray:
    """Which windows of the runs are equal to an earlier one.

    ``text`` has the stretches of the runs end to end, each ``length`` - 1 bytes
    longer than the run has windows, and the runs are in the order of documents
    and places.  All sorting is stable, so the first of a group is the earliest.
    """
    counts = runs["count"].astype(np.int64)
    inside = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    lengths = counts + length - 1
    at = inside + np.repeat(np.cumsum(lengths) - lengths, counts)
    first = mix(np.repeat(runs["gram"], counts) + (np.repeat(runs["before"], counts) - inside).astype(np.uint64))
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    digits = np.zeros(len(text), np.uint64)
    for i in range(8):
        digits = (digits << np.uint64(8)) | padded[i : i + len(text)]

    order = np.argsort(first, kind="stable")
    order, group, starts = _groups(order, first[order], np.zeros(len(order), np.int64))
    for place in [*range(0, length - 8, 8), length - 8]:
        key = digits[at[order] + place]
        mixed = np.zeros(len(starts), bool)
        mixed[group[key != key[starts][group]]] = True
        if mixed.any():
            again = np.flatnonzero(mixed[group])
            by_digit = again[np.lexsort((key[again], group[again]))]
            order[again], key[again] = order[by_digit], key[by_digit]
            order, group, starts = _groups(order, key, group)
    later = np.zeros(len(first), bool)
    later[order] = True
    later[order[starts]] = False
    return later


def _groups(order: np.ndarray, key: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted rows with the number of their new group and where groups start, without groups of one."""
    new = np.ones(len(order) + 1, bool)
    new[1:-1] = (key[1:] != key[:-1]) | (group[1:] != group[:-1])
    alone = new[:-1] & new[1:]
    order, new = order[~alone], new[:-1][~alone]
    return order, np.cumsum(new) - 1, np.flatnonzero(new)


def later_hashes(windows: np.ndarray) -> np.ndarray:
    """Which windows are equal to one of a smaller document, or to one before them of the same document."""
    order = np.lexsort((windows["doc"], windows["other"], windows["hash"]))
    key, other = windows["hash"][order], windows["other"][order]
    later = np.zeros(len(windows), bool)
    later[order[1:]] = (key[1:] == key[:-1]) & (other[1:] == other[:-1])
    return later


def spans_of(windows: np.ndarray, length: int) -> np.ndarray:
    """The stretches that windows cover; neighbours in the order of rows and places become one."""
    windows = windows[np.lexsort((windows["start"], windows["row"]))]
    row, start = windows["row"].astype(np.int64), windows["start"].astype(np.int64)
    new = np.ones(len(windows) + 1, bool)
    new[1:-1] = (row[1:] != row[:-1]) | (start[1:] > start[:-1] + length)
    spans = np.empty(new[:-1].sum(), SPAN)
    spans["row"], spans["start"], spans["end"] = row[new[:-1]], start[new[:-1]], start[new[1:]] + length
    return spans


def runs_of(flags: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of each run of set flags with one owner."""
    parted = np.concatenate([[True], np.diff(owner) != 0])[: len(flags)]
    before = np.concatenate([[False], flags[:-1]])[: len(flags)]
    after = np.concatenate([flags[1:], [False]])[: len(flags)]
    ending = np.concatenate([parted[1:], [True]])[: len(flags)]
    return np.flatnonzero(flags & (parted | ~before)), np.flatnonzero(flags & (ending | ~after))


def without_repeats(docs: DataFrame, doc_id: str, text: str, length: int = 100) -> DataFrame:
    """Each document without the stretches of bytes that the corpus has earlier.

    Removes every byte that a string of ``length`` bytes covers which also starts
    earlier: in a document with a smaller id, or before in the same one; strings
    may overlap and are judged on the texts as given, in UTF-8.  Returns doc_id,
    ``n_bytes``, ``removed`` (array of start and end, end exclusive, apart from
    each other) and ``kept``, the other bytes.  Null texts are empty; documents
    with equal ids count in the order of their texts; rows without an id come last.
    """
    corpus = Corpus(docs, doc_id, text)
    parts = corpus.parts

    def stretches(chunk: Chunk) -> pa.Table:
        anchors, rows = joined(chunk.answers, ANCHORS), []
        many = anchors["count"] > BATCH // (length - GRAM + 1)
        repeated, frequent = anchors["gram"][~many], anchors["gram"][many]
        seen, settled, windows = set(), [], [np.zeros(0, WINDOW)]
        for block in blocks(originals(chunk, byte_tokens), length):
            anchor, grams = block.anchors(length, GRAM)
            if len(frequent):
                dealt = candidates(grams, anchor, frequent)
                at, found = block.at[dealt], np.empty(dealt.sum(), WINDOW)
                found["hash"], found["other"] = block.hashes(at, length), block.rehashed().hashes(at, length)
                found["doc"], found["row"], found["start"] = chunk.ids[block.row[dealt]], block.row[dealt], block.start[dealt]
                windows.append(found)
            first = np.flatnonzero(np.concatenate([[True], np.diff(anchor) != 0]))
            count = np.diff([*first, len(anchor)])
            chosen = np.isin(grams[first], repeated)
            first, count = first[chosen], count[chosen]
            runs = np.empty(len(first), RUN)
            runs["gram"], runs["row"], runs["start"] = grams[first], block.row[first], block.start[first]
            runs["doc"], runs["count"] = chunk.ids[block.row[first]], count
            at = block.at[first]
            runs["before"] = anchor[first] - at
            # A stretch that the chunk has had before is settled here: all its windows are later ones.
            content = block.hashes(at, count + length - 1) ^ mix((runs["before"].astype(np.uint64) << np.uint64(32)) | count.astype(np.uint64))
            fresh = np.zeros(len(runs), bool)
            fresh[np.unique(content, return_index=True)[1]] = True
            fresh &= np.array([c not in seen for c in content.tolist()], bool)
            seen.update(content[fresh].tolist())
            spans = np.empty((~fresh).sum(), SPAN)
            spans["row"], spans["start"] = runs["row"][~fresh], runs["start"][~fresh]
            spans["end"] = spans["start"] + runs["count"][~fresh] + length - 1
            settled.append(spans)
            part = (mix(runs["gram"]) % np.uint64(parts)).astype(np.int64)
            for number, mine in split_by(part[fresh], np.flatnonzero(fresh)):
                texts = [block.tokens[a : a + n + length - 1].tobytes() for a, n in zip(at[mine], count[mine])]
                rows.append((number, chunk.number, np.int64(len(mine)).tobytes() + runs[mine].tobytes() + b"".join(texts)))
        windows = np.concatenate(windows)
        later = later_hashes(windows)
        settled.append(spans_of(windows[later], length))
        windows = windows[~later]
        for number, mine in split_by((windows["hash"] % np.uint64(parts)).astype(np.int64), windows):
            rows.append((parts + number, chunk.number, mine.tobytes()))
        if sum(map(len, settled)):
            rows.append((2 * parts + chunk.number, chunk.number, np.concatenate(settled).tobytes()))
        return packed(rows)

    def decide(table: pa.Table) -> pa.Table:
        part, chunks = table.column("part")[0].as_py(), table.column("chunk").to_numpy()
        data = table.column("data").to_pylist()
        if part >= 2 * parts:
            return packed([(part, int(c), x) for c, x in zip(chunks, data)])
        if part >= parts:
            windows, owner = joined(data, WINDOW), np.repeat(chunks, [len(x) // WINDOW.itemsize for x in data])
            later = later_hashes(windows)
            return packed([(part, c, spans_of(x, length).tobytes()) for c, x in split_by(owner[later], windows[later])])
        runs, texts, owner = [], [], []
        for chunk, x in zip(chunks, data):
            count = int(np.frombuffer(x, np.int64, 1)[0])
            mine = np.frombuffer(x, RUN, count, 8)
            text = np.frombuffer(x, np.uint8, offset=8 + count * RUN.itemsize)
            runs.append(mine)
            texts += np.split(text, np.cumsum(mine["count"] + length - 1)[:-1])
            owner.append(np.full(count, chunk))
        runs, owner = np.concatenate(runs), np.concatenate(owner)
        # Windows with different anchors differ: they are sorted some anchors at a time.
        batches = group_count(int(runs["count"].sum()), BATCH)
        batch = mix(runs["gram"] + np.uint64(1)) % np.uint64(batches)
        order = np.lexsort((runs["start"], runs["row"], runs["doc"], batch))
        runs, owner, edges = runs[order], owner[order], np.searchsorted(batch[order], np.arange(batches + 1))
        later = [
            later_windows(runs[a:b], np.concatenate([texts[i] for i in order[a:b]]), length)
            for a, b in zip(edges[:-1], edges[1:])
            if a < b
        ]
        later = np.concatenate(later)
        run = np.repeat(np.arange(len(runs)), runs["count"])
        starts, ends = runs_of(later, run)
        origin = runs["start"] - (np.cumsum(runs["count"]) - runs["count"])
        spans = np.empty(len(starts), SPAN)
        spans["row"] = runs["row"][run[starts]]
        spans["start"], spans["end"] = starts + origin[run[starts]], ends + origin[run[starts]] + length
        return packed([(part, c, x.tobytes()) for c, x in split_by(owner[run[starts]], spans)])

    def remove(chunk: Chunk) -> pa.Table:
        spans = joined(chunk.answers, SPAN)
        spans = spans[np.lexsort((spans["start"], spans["row"]))]
        by_row = dict(split_by(spans["row"], spans))
        removed, kept = [], []
        for i, text in enumerate(chunk.texts):
            merged: list[list[int]] = [[0, len(text)]] if chunk.copies[i] and len(text) >= length else []
            for _, start, end in by_row.get(i, spans[:0]).tolist():
                if merged and start <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], end)
                else:
                    merged.append([start, end])
            edges = [0, *(x for span in merged for x in span), len(text)]
            removed.append([{"start": a, "end": b} for a, b in merged])
            kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
        ids = pa.array(chunk.ids, pa.int64(), mask=chunk.ids == (1 << 63) - 1)
        removed = pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
        sizes = pa.array(list(map(len, chunk.texts)), pa.int64())
        return pa.table({"doc_id": ids, "n_bytes": sizes, "removed": removed, "kept": pa.array(kept, pa.binary())})

    repeated = corpus.repeated_grams(byte_tokens, length, GRAM)
    decided = corpus.ask(stretches, repeated, PACKED).groupBy("part").applyInArrow(decide, PACKED)
    return corpus.ask(remove, decided, "doc_id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary")
