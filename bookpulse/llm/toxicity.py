"""Toxicity of texts whose spelling may hide their words.

Hidden spellings are undone by a noisy channel.  A word written with digits and
signs for letters (``1d10t``), with its letters set apart (``i d i o t``) or
repeated (``idiooot``) becomes a lattice of the letters that each character may
stand for, and a Viterbi search picks the path that a character language model
finds likeliest, less the cost of each substitution.  The model counts letter
triples of all documents.  The restored text is then scored by a logistic
regression over word beginnings.

Ordinary words have doubled letters too.  A word whose only noise is a doubled
letter (``iddiot``) stays, and is followed by the likelier spelling if there is
one, so that the score sees both.  Three letters set apart are joined only where
the model finds the joined word likelier than single letters.

The regression is fitted to a sample of labelled documents of at most
``SAMPLE_DOCS`` rows; everything else covers all rows.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookpulse.llm.texts import map_texts

SAMPLE_DOCS = 6_000
FEATURES = 512
PREFIXES = (4, 5, 6, 10)

# Letters of the language model: a to z and the accented letters of Latin-1; 0 is anything else.
LETTERS = "abcdefghijklmnopqrstuvwxyz" + "".join(map(chr, range(0xDF, 0x100)))
STANDS_FOR = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t"}
SUBSTITUTION = 1.0
KEPT_SIGN = 8.0
REPETITION = 2.0

_CODE = np.zeros(0x110000, np.uint8)
for _i, _letter in enumerate(LETTERS):
    for _form in {_letter, _letter.upper()}:
        if len(_form) == 1 and (_form == _letter or ord(_form) < 0x100):
            _CODE[ord(_form)] = _i + 1
_SIGN = np.zeros(0x110000, bool)
_SIGN[[ord(x) for x in STANDS_FOR]] = True
# Signs at the end of a word that are punctuation, not letters.
_TAIL = re.compile(r"(?:[!|+]+|(\W)\1\1+)$")
_NOISE = re.compile(r"[0-9@$!|+]|([^\W\d_])\1\1")
_DOUBLED = re.compile(r"([^\W\d_])\1")


def characters(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)


def letter_triples(docs: DataFrame, text: str) -> np.ndarray:
    """Log probability of each letter after the two before it, over all texts: a table of 64 x 64 x 64."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << 18, np.int64)
        for batch in batches:
            texts = batch.column(0).to_pylist()
            for i in range(0, len(texts), 256):
                c = _CODE[characters("  ".join(["", *(t or "" for t in texts[i : i + 256]), ""]))].astype(np.int32)
                total += np.bincount((c[:-2] << 12) | (c[1:-1] << 6) | c[2:], minlength=1 << 18)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["triple", "n"])

    rows = docs.select(text).mapInArrow(count, "triple long, n long").groupBy("triple").agg(F.sum("n").alias("n"))
    counts = np.full(1 << 18, 0.01)
    for triple, n in rows.collect():
        counts[triple] += n
    counts = counts.reshape(64, 64, 64)
    pairs = counts.sum(axis=0, keepdims=True)
    smooth = counts + 2 * pairs / pairs.sum(axis=2, keepdims=True)
    return np.log(smooth / smooth.sum(axis=2, keepdims=True)).astype(np.float32)


def restore(word: str, triples: np.ndarray) -> str:
    """The likeliest word behind a noisy spelling.

    Each character is read as itself or as a letter it stands for, and is
    dropped, at a cost, when it repeats the letter before.  A state is the last
    two letters, with its score and the letters that led to it.
    """
    best: dict[tuple[int, int], tuple[float, tuple | None]] = {(0, 0): (0.0, None)}
    for char in word:
        reads = [(char, int(_CODE[ord(char)]), KEPT_SIGN if char in STANDS_FOR else 0.0)]
        reads += [(x, int(_CODE[ord(x)]), SUBSTITUTION) for x in STANDS_FOR.get(char, "")]
        following: dict[tuple[int, int], tuple[float, tuple | None]] = {}
        for (a, b), (score, path) in best.items():
            for letter, c, cost in reads:
                value = score + float(triples[a, b, c]) - cost
                if (b, c) not in following or following[b, c][0] < value:
                    following[b, c] = value, (path, letter)
                value = score - REPETITION - cost
                if c and c == b and ((a, b) not in following or following[a, b][0] < value):
                    following[a, b] = value, path
        best = following
    (_, path), letters = max(((s + float(triples[a, b, 0]), p) for (a, b), (s, p) in best.items()), key=lambda x: x[0]), []
    while path:
        path, letter = path
        letters.append(letter)
    return "".join(reversed(letters))


def likelihood(text: str, triples: np.ndarray) -> float:
    """Log probability of a text as written, from the space before it to the one after it."""
    c = _CODE[characters(f"  {text} ")]
    return float(triples[c[:-2], c[1:-1], c[2:]].sum())


def restorer(triples: np.ndarray) -> Callable[[str], str]:
    """A function that restores the noisy spellings of a text and leaves all else as it is."""
    known: dict[str, str] = {}

    def decode(word: str) -> str:
        if word not in known:
            if len(known) > 100_000:
                known.clear()
            core = _TAIL.sub("", word)
            tail, found = word[len(core) :], core
            if _NOISE.search(core):
                found = restore(core, triples)
            elif _DOUBLED.search(core) and (likelier := restore(core, triples)) != core:
                found = f"{core} {likelier}"
            known[word] = found + tail
        return known[word]

    def joined(apart: str) -> str:
        """The word behind letters set apart; three letters may also be meant as they stand."""
        if apart not in known:
            word = decode(apart[::2])
            likeliest = max(likelihood(form, triples) for form in word.split(" "))
            known[apart] = apart if len(apart) == 5 and likelihood(apart, triples) >= likeliest else word
        return known[apart]

    def restored(text: str) -> str:
        x = np.concatenate([[32], characters(text), [32]])
        letter, sign = _CODE[x] > 0, _SIGN[x]
        inside = letter | sign
        starts = np.flatnonzero(inside[1:] & ~inside[:-1])
        ends = np.flatnonzero(inside[:-1] & ~inside[1:])
        # Letters set apart: at least three words of one character, one character from each other.
        solo = np.concatenate([[False], (ends - starts == 1)[:-1] & (ends - starts == 1)[1:] & (np.diff(starts) == 2), [False]])
        first, last = np.flatnonzero(solo[1:] & ~solo[:-1]), np.flatnonzero(solo[:-1] & ~solo[1:])
        spans = [(int(starts[a]), int(ends[b])) for a, b in zip(first, last) if b - a >= 2]
        doubled = letter & (x == np.roll(x, 1))
        letters, noise = np.cumsum(letter), np.cumsum(sign | doubled)
        noisy = (letters[ends] > letters[starts]) & (noise[ends] > noise[starts])
        spans += zip(starts[noisy].tolist(), ends[noisy].tolist())
        parts, done = [], 0
        for start, end in sorted(spans):
            if start >= done:
                apart = end - start > 1 and not inside[start + 2]
                parts += [text[done:start], joined(text[start:end]) if apart else decode(text[start:end])]
                done = end
        return "".join(parts) + text[done:]

    return restored


def features(text: str) -> np.ndarray:
    """Numbers of the distinct word beginnings of ``PREFIXES`` letters; a shorter word counts whole."""
    c = np.concatenate([[0], _CODE[characters(text)], np.zeros(max(PREFIXES), np.uint8)]).astype(np.uint64)
    at = np.flatnonzero((c[1:] > 0) & (c[:-1] == 0)) + 1
    key, going, found = np.zeros(len(at), np.uint64), np.ones(len(at), np.uint64), []
    for i in range(max(PREFIXES)):
        code = c[at + i] * going
        going = (code > 0).astype(np.uint64)
        key = (key << np.uint64(6)) | code
        if i + 1 in PREFIXES:
            found.append(key | np.uint64(PREFIXES.index(i + 1) << 60))
    return np.unique(np.concatenate(found)).view(np.int64)


def fit(rows: list[tuple[int, list[int]]], size: int, ridge: float = 0.3) -> np.ndarray:
    """Weights of a logistic regression on present features, the constant last, by Newton's steps."""
    x, y = np.zeros((len(rows), size + 1)), np.array([label for label, _ in rows], float)
    x[:, -1] = 1
    for i, (_, present) in enumerate(rows):
        x[i, present] = 1
    weights, penalty = np.zeros(size + 1), np.full(size + 1, ridge)
    penalty[-1] = 1e-6
    for _ in range(12):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (y - p) - penalty * weights
        weights += np.linalg.solve((x * (p * (1 - p) + 1e-9)[:, None]).T @ x + np.diag(penalty), slope)
    return weights


def toxicity(docs: DataFrame, labels: DataFrame, doc_id: str, text: str, label: str) -> Callable[[str], Column]:
    """A function that gives, for a text column, how likely the restored text is toxic: 0 to 1.

    ``labels`` has the ids that the score may learn from, with 1 for toxic and
    0 for clean; null labels are left out, and at most ``SAMPLE_DOCS`` of the
    rest are used, chosen by the hash of their id.  Null texts count as empty.
    Without labels of both kinds every score is the share of toxic labels, or 0.
    """
    triples = letter_triples(docs, text)

    def restored_features():
        restored = restorer(triples)
        return lambda texts: [[features(restored(t)) for t in texts]]

    learn = labels.select(F.col(doc_id), F.col(label).cast("int").alias("toxic")).where("toxic is not null")
    learn = learn.where(F.col(doc_id).isNotNull()).orderBy(F.xxhash64(doc_id), doc_id).limit(SAMPLE_DOCS)
    sample = docs.select(doc_id, text).join(F.broadcast(learn), doc_id)
    sample = map_texts(sample, ["toxic"], text, restored_features, "features array<long>").checkpoint()
    toxic, rows = sample.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count("toxic")).first()
    seen = sample.select("toxic", F.explode("features").alias("feature")).groupBy("feature")
    seen = seen.agg(F.sum("toxic").alias("bad"), F.count("toxic").alias("n")).where("bad >= 2")
    lift = F.log((F.col("bad") + 0.5) / (toxic + 1) * (rows - toxic + 1) / (F.col("n") - F.col("bad") + 0.5))
    chosen = seen.withColumn("lift", lift).where("lift > 1").orderBy(F.desc(F.col("bad") * F.col("lift")), "feature")
    keys = np.sort(np.array([r.feature for r in chosen.select("feature").limit(FEATURES).collect()], np.int64))
    if toxic in (0, rows) or not len(keys):
        return lambda column: F.lit(toxic / max(rows, 1))
    present = sample.select("toxic", F.array_intersect("features", F.lit(keys)).alias("found")).collect()
    weights = fit([(r.toxic, np.searchsorted(keys, r.found).tolist()) for r in present], len(keys))

    def scores(series: Iterator[pd.Series]) -> Iterator[pd.Series]:
        restored = restorer(triples)

        def score(t: str | None) -> float:
            found = features(restored(t or ""))
            at = np.minimum(np.searchsorted(keys, found), len(keys) - 1)
            return 1 / (1 + np.exp(-(weights[at[keys[at] == found]].sum() + weights[-1])))

        for texts in series:
            yield pd.Series([score(t) for t in texts], dtype=float)

    return F.pandas_udf(scores, "double")
