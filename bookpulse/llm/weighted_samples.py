"""Document fingerprints by consistent weighted sampling.

A document is a set of words, each with a weight: the characters that it takes
up in the text.  For each place of the fingerprint every word draws a sample
from its own random numbers, two of them gamma-distributed, and its weight; the
lowest sample wins and marks the place.  Two texts agree at a place with the
probability of their generalised Jaccard similarity: the weight they share over
the weight that either has.

All of it is DataFrame operations.  The gamma draws come from tables of the
distribution's quantiles, which a hash of word and place indexes.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PLACES = 64
# Places drawn for in one row: with many more, the generated code would be too long to be compiled.
TOGETHER = 8
QUANTILES = 256
SEPARATOR = r"[\x20\x09-\x0D]+"


def gamma_quantiles(count: int = QUANTILES) -> np.ndarray:
    """Evenly spaced quantiles of the gamma distribution with shape 2 and scale 1."""
    wanted = (np.arange(count) + 0.5) / count
    low, high = np.zeros(count), np.full(count, 64.0)
    for _ in range(60):
        middle = (low + high) / 2
        below = 1 - (1 + middle) * np.exp(-middle) < wanted
        low, high = np.where(below, middle, low), np.where(below, high, middle)
    return (low + high) / 2


def _samples(place: Column, r_of: Column, log_of: Column, weights: list[str]) -> list[Column]:
    """A word's sample at one place for each of its weights: the value above, the word and its weight's step below.

    With r and c gamma-distributed and b uniform, the weight w falls on step
    t = floor(ln w / r + b), and the value is ln c - r (t - b + 1).  All weights
    share the draws.
    """
    drawn = F.xxhash64("term", place)
    r_at = drawn.bitwiseAND(QUANTILES - 1).cast("int")
    c_at = F.shiftrightunsigned(drawn, 20).bitwiseAND(QUANTILES - 1).cast("int")
    b = F.shiftrightunsigned(drawn, 40).bitwiseAND((1 << 20) - 1) / F.lit(float(1 << 20))
    r, log_c = F.get(r_of, r_at), F.get(log_of, c_at)

    def sample(log_weight: str) -> Column:
        step = F.floor(F.col(log_weight) / r + b)
        value = ((log_c - r * (step - b + 1) + 100) * float(1 << 23)).cast("long")
        return F.shiftleft(value, 32).bitwiseOR(F.col("term").bitwiseXOR(step).bitwiseAND(0xFFFFFFFF))

    return [sample(w) for w in weights]


def signatures(rows: DataFrame, key: list[str], texts: list[str]) -> DataFrame:
    """The fingerprint and the SHA-256 of every text: ``key``, and for each column of
    ``texts`` its name with ``_fingerprint`` and ``_sha256`` added.

    Each key comes once.  When ``rows`` is partitioned by a part of the key, nothing is
    shuffled.  Texts of one row are worked on together, so versions of a text that share
    most of their words cost little more than one.  The fingerprint has four hexadecimal
    digits for each place; equal texts have equal fingerprints, and texts without words
    have that of zeros.
    """
    lists = []
    for text in texts:
        # The digest travels with the words, as one that no text can have.
        digest = F.concat(F.lit("\n"), F.sha2(text, 256))
        lists.append(F.concat(F.array_remove(F.split(text, SEPARATOR), ""), F.array(digest)))
    sizes = [F.size(words).alias(f"size{i}") for i, words in enumerate(lists)]
    # Sized before they are taken apart, so that no text is split again for each of its words.
    listed = rows.select(*key, *sizes, F.concat(*lists).alias("items"))
    items = listed.select(*key, *(f"size{i}" for i in range(len(texts))), F.posexplode("items").alias("at", "item"))
    is_digest = F.col("item").startswith("\n")
    of = [F.col("at") < F.lit(0)]
    for i in range(len(texts)):
        of.append(F.col("at") < sum((F.col(f"size{j}") for j in range(i + 1)), F.lit(0)))

    def inside(i: int) -> Column:
        return of[i + 1] & ~of[i]

    def quarter(i: int, q: int) -> Column:
        return F.when(is_digest & inside(i), F.conv(F.substring("item", 2 + 16 * q, 16), 16, -10).cast("long"))

    numbered = [(i, q) for i in range(len(texts)) for q in range(4)]
    terms = items.select(
        *key,
        F.when(~is_digest, F.xxhash64("item")).alias("term"),
        *(F.when(inside(i), F.char_length("item")).alias(f"chars{i}") for i in range(len(texts))),
        *(quarter(i, q).alias(f"sha{i}_{q}") for i, q in numbered),
    )
    weights = [f"log_weight{i}" for i in range(len(texts))]
    terms = terms.groupBy(*key, "term").agg(
        *(F.log(F.sum(f"chars{i}")).alias(w) for i, w in enumerate(weights)), *(F.max(f"sha{i}_{q}").alias(f"sha{i}_{q}") for i, q in numbered)
    )
    # Short numbers, since the plan's text repeats the tables for every place.
    gamma = gamma_quantiles()
    r_of, log_of = F.lit(gamma.round(4)), F.lit(np.log(gamma).round(4))
    terms = terms.withColumn("first", F.explode(F.sequence(F.lit(0), F.lit(PLACES - 1), F.lit(TOGETHER))))
    places = []
    for place in range(TOGETHER):
        samples = _samples(F.col("first") + place, r_of, log_of, weights)
        places += [F.min(sample).alias(f"p{i}_{place}") for i, sample in enumerate(samples)]
    found = terms.groupBy(*key, "first").agg(*places, *(F.max(f"sha{i}_{q}").alias(f"sha{i}_{q}") for i, q in numbered))

    def hexadecimal(numbers: list[Column], digits: int) -> Column:
        return F.lower(F.concat(*(F.lpad(F.hex(x), digits, "0") for x in numbers)))

    parts = []
    for i in range(len(texts)):
        marks = [F.coalesce(f"p{i}_{place}", F.lit(0)).bitwiseAND(0xFFFF) for place in range(TOGETHER)]
        parts.append(F.struct("first", hexadecimal(marks, 4).alias("marks")).alias(f"part{i}"))
    digests = [hexadecimal([F.col(f"sha{i}_{q}") for q in range(4)], 16).alias(f"sha{i}") for i in range(len(texts))]
    return found.select(*key, *parts, *digests).groupBy(*key).agg(
        *(F.array_join(F.array_sort(F.collect_list(f"part{i}"))["marks"], "").alias(f"{text}_fingerprint") for i, text in enumerate(texts)),
        *(F.first(f"sha{i}").alias(f"{text}_sha256") for i, text in enumerate(texts)),
    )


def likeness(a: str, b: str) -> Column:
    """The share of places at which two fingerprints agree, an estimate of the generalised Jaccard similarity."""
    places = F.sequence(F.lit(1), F.lit(4 * PLACES), F.lit(4))
    same = F.filter(places, lambda i: F.col(a).substr(i, F.lit(4)) == F.col(b).substr(i, F.lit(4)))
    return F.size(same) / F.lit(float(PLACES))
