"""Greedy word-piece lengths in one pass over each word.

The vocabulary is a trie over bytes.  Where a word leaves the trie, the greedy
tokenizer would cut off the longest pieces that fit and go on with the rest; a
node's failure link is where that rest lies in the trie, and its pop count is
how many pieces were cut off on the way.  Counting pieces so needs one step a
byte, without building a piece or going back.
"""

from __future__ import annotations

from collections import deque

from pyspark.sql import DataFrame

from bookpulse.llm.texts import map_texts

UNKNOWN = -1


class PieceCounter(dict):
    """Numbers of pieces of the words met so far; 1 for a word that has no pieces.

    ``initial`` are the pieces that start a word and ``inner`` those that go on.
    """

    MOST = 400_000

    def __init__(self, initial: set[bytes], inner: set[bytes]):
        super().__init__()
        self.initial, self.inner = initial, inner
        self.steps: list[dict[int, int]] = [{}, {}]
        ends = [False, False]
        for root, pieces in enumerate((initial, inner)):
            for piece in sorted(pieces - {b""}):
                node = root
                for byte in piece:
                    if byte not in self.steps[node]:
                        self.steps[node][byte] = len(self.steps)
                        self.steps.append({})
                        ends.append(False)
                    node = self.steps[node][byte]
                ends[node] = True
        # Node 1 is where a word stands after whole pieces; 0 is its beginning.
        self.fail, self.pops = [UNKNOWN] * len(ends), [0] * len(ends)
        queue = deque([0, 1])
        while queue:
            node = queue.popleft()
            for byte, child in self.steps[node].items():
                queue.append(child)
                if ends[child]:
                    self.fail[child], self.pops[child] = 1, 1
                    continue
                at, popped = self.fail[node], self.pops[node]
                while at != UNKNOWN and byte not in self.steps[at]:
                    popped += self.pops[at]
                    at = self.fail[at]
                if at != UNKNOWN:
                    self.fail[child], self.pops[child] = self.steps[at][byte], popped

    def __reduce__(self):
        return PieceCounter, (self.initial, self.inner)

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.MOST:
            self.clear()
        self[word] = found = self.count(word)
        return found

    def count(self, word: bytes) -> int:
        steps, fail, pops, node, total = self.steps, self.fail, self.pops, 0, 0
        for byte in word:
            while byte not in steps[node]:
                total += pops[node]
                node = fail[node]
                if node == UNKNOWN:
                    return 1
            node = steps[node][byte]
        while node > 1:
            total += pops[node]
            node = fail[node]
        return 1 if node == UNKNOWN else total


def piece_counts(docs: DataFrame, doc_id: str, text: str, initial: set[bytes], inner: set[bytes]) -> DataFrame:
    """Each row's id with ``n_words`` and ``n_pieces``: the greedy word pieces of its words.

    Words are separated by white space.  A word with no pieces counts as one
    unknown piece.  A null or empty text has no words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(PieceCounter(initial, inner))

    def work():
        count = shared.value.__getitem__

        def both(texts: list[str]) -> list:
            words = [t.encode("utf-8", "replace").split() for t in texts]
            return [list(map(len, words)), [sum(map(count, w)) for w in words]]

        return both

    return map_texts(docs, [doc_id], text, work, "n_words long, n_pieces long")
