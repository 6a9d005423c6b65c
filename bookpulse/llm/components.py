"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches, as rows (node, component).

    ``links`` has two long columns, a and b.  Each round hangs the larger
    neighbours of every node on its smallest neighbour, then the node itself
    and its smaller neighbours likewise, until nothing changes; the number of
    rounds grows with the logarithm of the longest chain.  The links of every
    round are written to the checkpoint folder, so no round repeats another.
    Nodes without a link to another node are not in the result.
    """
    links = _downward(links.select("a", "b")).checkpoint()
    state = _state(links)
    while True:
        both = links.union(links.select("b", "a"))
        low = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = _downward(large)
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a")
        small = small.select("a", F.col("low").alias("b")).union(small.select(F.col("b").alias("a"), "low"))
        links = _downward(small).checkpoint()
        before, state = state, _state(links)
        if state == before:
            break
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _downward(links: DataFrame) -> DataFrame:
    """Distinct links between different nodes, from the larger to the smaller."""
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("a"), F.bit_xor(F.xxhash64("a", "b"))).first())
