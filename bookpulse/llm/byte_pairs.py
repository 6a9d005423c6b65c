"""Byte-level BPE: encoding texts by the ranks of a public tokenizer, and decoding the ids.

A text is split by the tokenizer's pattern.  Each distinct piece is folded once
per worker: its bytes start as single parts, and the adjacent pair whose union
ranks lowest is merged until no union has a rank.  Decoding concatenates the
binary pieces of the ids.
"""

from __future__ import annotations

import base64
import heapq
import os
from itertools import chain

import regex
from pyspark.sql import DataFrame

from bookpulse.llm.texts import map_texts

# The split pattern that belongs to the rank files of this kind.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"


def read_ranks(path: str) -> dict[bytes, int]:
    """The ranks of a .tiktoken file: a line each of the piece in base 64 and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}


def vocabulary(rank_file: str | None = None) -> dict[bytes, int]:
    """The ranks of a file, by default of the 50k vocabulary in the folder that TOKENIZER_DIR names."""
    return read_ranks(rank_file or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))


def merge(piece: bytes, ranks: dict[bytes, int]) -> tuple[int, ...]:
    """Fold the ranked merges over a piece's bytes.

    Candidate pairs wait in a heap by rank, then by place, so a long piece
    takes little more time for each byte than a short one.
    """
    if piece in ranks:
        return (ranks[piece],)
    parts: list[bytes | None] = [piece[i : i + 1] for i in range(len(piece))]
    after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
    heap = [(ranks[u], i, u) for i in range(len(parts) - 1) if (u := piece[i : i + 2]) in ranks]
    heapq.heapify(heap)
    while heap:
        _, i, union = heapq.heappop(heap)
        if parts[i] is None or (j := after[i]) == len(parts) or len(parts[i]) + len(parts[j]) != len(union) or not union.startswith(parts[i]):
            continue
        parts[i], parts[j], after[i] = union, None, after[j]
        if after[j] < len(parts):
            before[after[j]] = i
            if (u := union + parts[after[j]]) in ranks:
                heapq.heappush(heap, (ranks[u], i, u))
        if before[i] >= 0 and (u := parts[before[i]] + union) in ranks:
            heapq.heappush(heap, (ranks[u], before[i], u))
    return tuple(ranks[p] for p in parts if p is not None)


class BytePairs(dict):
    """Ids of the pieces met so far, by piece; a new one is merged when asked for."""

    MOST = 400_000

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks, self.split = ranks, regex.compile(PATTERN).findall
        self.pieces = [b""] * (max(ranks.values()) + 1)
        for piece, rank in ranks.items():
            self.pieces[rank] = piece

    def __reduce__(self):
        return BytePairs, (self.ranks,)

    def __missing__(self, piece: str) -> tuple[int, ...]:
        if len(self) >= self.MOST:
            self.clear()
        self[piece] = found = merge(piece.encode("utf-8", "replace"), self.ranks)
        return found

    def encode(self, text: str) -> list[int]:
        return list(chain.from_iterable(map(self.__getitem__, self.split(text))))

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.pieces.__getitem__, ids))


def byte_pairs(docs: DataFrame, ids: list[str], text: str, rank_file: str | None = None) -> DataFrame:
    """The ``ids`` columns of each row, ``tokens`` (array of ids) and ``decoded`` (the ids' bytes).

    The ranks come from ``rank_file``, by default the 50k vocabulary in the
    folder that TOKENIZER_DIR names; only the driver reads it.  A null or empty
    text has no tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast(BytePairs(vocabulary(rank_file)))

    def work():
        pairs = shared.value

        def both(texts: list[str]) -> list:
            tokens = [pairs.encode(t) for t in texts]
            return [tokens, [pairs.decode(t) for t in tokens]]

        return both

    return map_texts(docs, ids, text, work, "tokens array<int>, decoded binary")
