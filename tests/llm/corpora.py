"""Small made-up corpora for the tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double"


def frame(spark, texts, sources=None):
    """Documents numbered from 0, with a further column that clashes with a result's name."""
    sources = sources or ["a"] * len(texts)
    rows = [(i, t, None, s, None if t is None else len(t), 0.5) for i, (t, s) in enumerate(zip(texts, sources))]
    return spark.createDataFrame(rows, SCHEMA)


def prose(seed: int, count: int, words: int = 60) -> list[str]:
    """Texts of random words, with copies, shared passages, empty and null texts."""
    draw = random.Random(seed)
    vocabulary = ["".join(draw.choices("abcdeiou", k=draw.randint(1, 8))) for _ in range(300)]
    passage = " ".join(draw.choices(vocabulary, k=40))
    texts: list[str | None] = [None, "", " \n\t ", "é"]
    for i in range(count):
        own = draw.choices(vocabulary, k=draw.randint(1, 2 * words))
        texts.append(" ".join(own) + (f" {passage} " if i % 4 == 0 else "") + " ".join(own[:20]) * (i % 7 == 0))
    return [*texts, *texts[4:12], texts[-1] + " one more word" if texts[-1] else "x"]
