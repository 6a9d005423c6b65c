"""Quality rules of texts, and an isolation forest over what they measure.

A text's rule statistics are counts of characters, symbols, repeated lines and
repeated words.  As shares, less what labelled good texts hardly ever exceed,
they place every text among the others, and a text that few random splits set
apart from the rest is an anomaly.  Tolerances, trees and threshold come from
all labelled texts: the trees share them out, and each grows in a task of its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookpulse.llm.texts import map_texts

TREES = 128
# A tree has at least so many texts, if there are as many, and is as deep as one of so many.
TREE_DOCS = 512
WINDOW = 8
# Share of good texts within the tolerance of each statistic.
TOLERATED = 0.998
# How much losing a share of the good texts weighs against keeping as large a share of the bad ones.
GOOD_WEIGHT = 10
# Decimals of shares and scores when those of all labelled texts are counted.
SHARE_DIGITS, SCORE_DIGITS = 5, 4

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SHARES = ("symbols", "capitals", "digits", "exclamations", "stops", "word_length", "dup_lines", "repeat_words")
_SYMBOLS = np.frombuffer(b"#*$%&|<>", np.uint8)


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words within windows of ``window`` words that the text has at least twice."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    each = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    mixed = np.zeros(n, np.uint64)
    for i in range(window):
        mixed = (mixed ^ each[i : i + n]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    order = np.argsort(mixed)
    same = mixed[order[1:]] == mixed[order[:-1]]
    if not same.any():
        return 0
    steps = np.zeros(len(words) + 1, np.int64)
    starts = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    np.add.at(steps, starts, 1)
    np.add.at(steps, starts + window, -1)
    return int((np.cumsum(steps) > 0).sum())


def measure(text: str) -> tuple[list[int], list[float]]:
    """The counts of ``COUNTS`` and the shares of ``SHARES``."""
    raw = text.encode("utf-8", "replace")
    words = raw.split()
    seen = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    chars = int(seen.sum() - seen[0x80:0xC0].sum() - seen[9:14].sum() - seen[32])
    symbols = int(seen[_SYMBOLS].sum())
    lines = [line for line in raw.split(b"\n") if line.split(None, 1)]
    repeated = repeated_words(words)
    counts = [len(words), chars, symbols, len(lines) - len(set(lines)), repeated]
    per_char = [symbols, int(seen[65:91].sum()), int(seen[48:58].sum()), int(seen[33]), int(seen[46] + seen[44])]
    shares = [x / max(chars, 1) for x in per_char]
    shares += [math.log1p(chars / max(len(words), 1)), counts[3] / max(len(lines), 1), repeated / max(len(words), 1)]
    return counts, shares


def _mean_depth(n: np.ndarray | int) -> np.ndarray:
    """Mean depth at which a random tree of n rows isolates one."""
    n = np.maximum(np.asarray(n, float), 1)
    return np.where(n > 2, 2 * (np.log(np.maximum(n - 1, 1)) + 0.5772156649) - 2 * (n - 1) / n, (n == 2) * 1.0)


NODES = "tree long, column array<long>, split array<double>, below array<long>, above array<long>, depth array<double>"


def grow(tree: int, rows: np.ndarray) -> tuple:
    """A random tree over rows of numbers, in the layout of ``NODES``; a leaf is its own child."""
    random, nodes = np.random.default_rng([7, tree]), []
    deepest = math.ceil(math.log2(max(min(len(rows), TREE_DOCS), 2)))

    def part(rows: np.ndarray, depth: int) -> int:
        at = len(nodes)
        nodes.append((0, 0.0, at, at, depth + float(_mean_depth(len(rows)))))
        low, high = rows.min(axis=0), rows.max(axis=0)
        wide = np.flatnonzero(high > low)
        if depth < deepest and len(wide):
            column = random.choice(wide)
            split = random.uniform(low[column], high[column])
            under = rows[:, column] < split
            if under.any() and not under.all():
                nodes[at] = (column, split, part(rows[under], depth + 1), part(rows[~under], depth + 1), 0.0)
        return at

    part(rows, 0)
    return tree, *map(list, zip(*nodes))


class Forest:
    """Random trees, kept as arrays of nodes."""

    def __init__(self, trees: list[tuple], size: float):
        sizes = [len(tree[1]) for tree in trees]
        self.roots = np.cumsum([0, *sizes[:-1]])
        self.column, self.split, below, above, self.depth = (np.concatenate(x) for x in list(zip(*trees))[1:])
        self.child = np.stack([below, above], axis=1) + np.repeat(self.roots, sizes)[:, None]
        self.scale = float(_mean_depth(size)) or 1.0

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """From 0 to 1: the shorter the mean path to a row, the higher."""
        at, every = np.tile(self.roots, (len(rows), 1)), np.arange(len(rows))[:, None]
        while True:
            right = rows[every, self.column[at]] >= self.split[at]
            below = self.child[at, right.astype(np.int64)]
            if (below == at).all():
                return 2 ** (-self.depth[at].mean(axis=1) / self.scale)
            at = below


def threshold(scores: np.ndarray, good: np.ndarray, bad: np.ndarray) -> float:
    """The score above which dropping texts costs least, by the good and bad texts at each score, in order."""
    lost, kept = 1 - np.cumsum(good) / good.sum(), np.cumsum(bad) / bad.sum()
    return float(scores[np.argmin(GOOD_WEIGHT * lost + kept)])


def dealt(known: DataFrame, doc_id: str, texts: int) -> DataFrame:
    """Each text once for every tree it goes to: one, or more where the trees would get too few."""
    times = min(TREES, math.ceil(TREES * TREE_DOCS / texts))
    first = F.xxhash64(doc_id)
    # With an odd step all trees come before the first one again.
    step = F.pmod(F.shiftright(first, 7), F.lit(TREES)) * 2 + 1
    turn = F.explode(F.sequence(F.lit(0), F.lit(times - 1)))
    placed = known.select("shares", F.pmod(first, F.lit(TREES)).alias("first"), step.alias("step"), turn.alias("turn"))
    return placed.select("shares", F.expr(f"(first + turn * step) % {TREES}").alias("tree"))


def quality(docs: DataFrame, labels: DataFrame, doc_id: str, text: str, label: str, rule: str) -> DataFrame:
    """Each row's id, its counts, ``failed`` (the hard rule), ``anomaly`` (0 to 1) and ``kept``.

    ``rule`` is an SQL condition on the counts of ``COUNTS``; texts that meet it
    are dropped and take no part in calibration.  ``labels`` has the ids with 1
    for good and 0 for bad.  Without labels of both kinds among the remaining
    texts only the rule decides, and ``anomaly`` is null.  A null or empty text
    has no words.
    """

    def work():
        def both(texts: list[str]) -> list:
            counts, shares = zip(*map(measure, texts))
            return [*np.array(counts, np.int64).T, list(shares)]

        return both

    columns = ", ".join(f"{name} long" for name in COUNTS) + ", shares array<double>"
    measured = map_texts(docs, [doc_id], text, work, columns).withColumn("failed", F.expr(rule)).checkpoint()
    known = labels.select(doc_id, (F.col(label).cast("int") != 0).alias("good")).where("good is not null")
    known = measured.where("not failed").join(known, doc_id).select(doc_id, "good", "shares").checkpoint()
    good, bad = known.agg(F.count_if("good"), F.count_if(~F.col("good"))).first()
    if not good or not bad:
        return measured.drop("shares").withColumns({"anomaly": F.lit(None).cast("double"), "kept": ~F.col("failed")})
    each = [F.round(F.col("shares")[i], SHARE_DIGITS) for i in range(len(SHARES))]
    tolerance = np.array(known.where("good").agg(*(F.percentile(x, F.lit(TOLERATED)) for x in each)).first())

    def tree(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        grown = grow(int(key[0]), np.maximum(np.array(part["shares"].tolist(), float) - tolerance, 0))
        return pd.DataFrame([grown], columns=[field.split()[0] for field in NODES.split(", ")])

    shares_out = dealt(known, doc_id, good + bad)
    trees = sorted(map(tuple, shares_out.groupBy("tree").applyInPandas(tree, NODES).collect()))
    forest = Forest(trees, max((good + bad) / TREES, min(good + bad, TREE_DOCS)))

    def anomaly(series: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for shares in series:
            rows = np.maximum(np.array(shares.tolist(), float) - tolerance, 0)
            parts = [forest.scores(rows[i : i + 1024]) for i in range(0, len(rows), 1024)]
            yield pd.Series(np.concatenate(parts).round(SCORE_DIGITS) if parts else [], dtype=float)

    score = F.pandas_udf(anomaly, "double")("shares").alias("anomaly")
    counted = known.select("good", score).groupBy("anomaly").agg(F.count_if("good"), F.count_if(~F.col("good")))
    limit = threshold(*np.array(sorted(map(tuple, counted.collect()))).T)
    scored = measured.withColumn("anomaly", score).drop("shares")
    return scored.withColumn("kept", ~F.col("failed") & (F.col("anomaly") <= limit))
