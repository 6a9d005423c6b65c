"""Mixing sources to target weights over the course of a training run.

Sources get targets in words, by weight, and a weight that moves linearly from
the start of the run to its end.  The integral of a source's schedule is the
number of its words that the run has asked for by then; turned round, it tells
when the run reaches a given word.  Laying a source's documents end to end, in
an order drawn from their ids, thus gives every document its position in the
run, from 0 to 1, and once more for every repeat of the source.  Sorting by
position makes the training order.

All of it is DataFrame operations.  A source's documents are laid out in many
buckets, so that no task holds a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bookpulse.llm.texts import WORD, group_count

BUCKET_ROWS = 20_000


def word_count(text: str) -> Column:
    """Words of a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def weighted_targets(sizes: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """Add ``weight`` and ``target`` to the sources and sizes (source, source_size).

    The sources in code-point order, null last, have the ``weights`` in turn,
    again and again.  Targets add up to ``share`` of all sizes, in proportion to
    the weights, but none is above ``most`` times its source's size; what a
    source can't take goes to the others by weight.  ``share`` may not exceed ``most``.
    """
    if share > most:
        raise ValueError("share may not exceed most: no targets could add up to it")
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle = F.array(*(F.lit(float(w)) for w in weights))
    sizes = sizes.withColumn("weight", F.get(cycle, F.pmod(turn, F.lit(len(weights)))))
    # Sources reach their cap in the order of cap / weight.  The level at which the
    # rest share what is left is right from the first source that it leaves below its cap.
    cap = F.col("source_size") * most
    by_cap = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    capped = F.sum(cap).over(by_cap.rowsBetween(Window.unboundedPreceding, 0)) - cap
    rest = F.sum("weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(everything) * share
    sizes = sizes.withColumn("level", (total - capped) / rest)
    fits = F.when(F.col("level") * F.col("weight") <= cap * (1 + 1e-12), F.col("level"))
    level = F.coalesce(F.max(fits).over(everything), F.lit(0.0))
    return sizes.withColumn("target", F.least(cap.cast("double"), level * F.col("weight"))).drop("level")


def positions(docs: DataFrame, targets: DataFrame, sizes: DataFrame) -> DataFrame:
    """When, and how many words of, each document the run takes.

    ``docs`` has (doc_id, source, size) and any ``row`` to carry along;
    ``sizes`` has its first three columns again, in a form that is cheap to
    read; ``targets`` has (source, source_size, target, ramp).  A source's weight at time t of the run is in proportion to
    1 + ramp * (1 - 2 t): with a ramp above 0 it comes rather early, below 0 late.

    Adds the columns of ``targets``, ``taken`` (words, repeats counted; the
    document at which a source reaches its target is taken in part) and
    ``positions``: one for each time that the run takes the document, in
    ascending order.  A document without words has a position where it lies
    within the target.  Null sources are one source, null sizes count as 0, and
    equal rows each have their own place.
    """
    buckets = group_count(sizes.count(), BUCKET_ROWS)
    drawn = F.xxhash64("doc_id", "size")
    bucket = F.shiftright(F.shiftrightunsigned("drawn", 33) * buckets, 31)
    docs, sizes = (
        x.withColumn("size", F.coalesce("size", F.lit(0))).withColumn("drawn", drawn).withColumn("bucket", bucket)
        for x in (docs, sizes)
    )
    summed = sizes.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size"))
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    summed = summed.withColumn("base", F.coalesce(F.sum("bucket_size").over(earlier), F.lit(0)))
    starts = summed.alias("s").join(targets.alias("t"), F.expr("s.source <=> t.source"))
    starts = starts.select(F.col("s.source").alias("of"), F.col("bucket").alias("at"), "base", "source_size", "target", "ramp")

    within = Window.partitionBy("source", "bucket").orderBy("drawn", "doc_id")
    inside = F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    laid = docs.withColumn("inside", inside).join(starts, F.expr("source <=> of and bucket = at"))
    laid = laid.withColumn("start", F.col("base") + F.col("inside")).withColumn("words", F.round("target").cast("long"))
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("words") / F.col("source_size"))).otherwise(0)
    laid = laid.withColumn("passes", passes.cast("long"))
    left = F.col("words") - F.col("passes") * F.col("source_size") - F.col("start")
    taken = F.col("passes") * F.col("size") + F.greatest(F.lit(0), F.least(left, "size"))

    middles = F.transform(
        F.sequence(F.lit(0), F.col("passes")),
        lambda k: k * F.col("source_size") + F.col("start") + F.col("size") / 2,
    )
    middles = F.filter(middles, lambda x: (x < F.col("target")) | (F.col("source_size") == 0))

    def reached(middle: Column) -> Column:
        """The time at which the integral of the schedule gets to this word."""
        asked, slope = middle / F.greatest("target", F.lit(1.0)), 1 + F.col("ramp")
        return 2 * asked / (slope + F.sqrt(slope * slope - 4 * F.col("ramp") * asked))

    laid = laid.withColumn("taken", taken).withColumn("positions", F.transform(middles, reached))
    carried = [c for c in docs.columns if c == "row"]
    return laid.select("doc_id", "source", "size", "source_size", "target", "taken", "positions", *carried)


def mix(
    docs: DataFrame,
    doc_id: str,
    source: str,
    text: str,
    weights: list[float],
    share: float,
    most: float,
    carry: bool = False,
) -> DataFrame:
    """The places of all documents in a run that mixes their sources by weight.

    Sources with a heavier weight than the mean start strong and fade, the
    others grow.  See :func:`weighted_targets` and :func:`positions`.  With
    ``carry`` the result also has each document's columns, as the struct ``row``.
    """
    sized = docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), word_count(text).alias("size"))
    sizes = sized.checkpoint()
    targets = weighted_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    mean = sum(weights) / len(weights)
    targets = targets.withColumn("ramp", F.when(F.col("weight") > mean, 0.5).otherwise(-0.5))
    if carry:
        sized = docs.select(
            F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), word_count(text).alias("size"), F.struct("*").alias("row")
        )
    return positions(sized if carry else sizes, targets, sizes)
