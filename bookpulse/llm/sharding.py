"""Sharding a corpus so that linked documents share a shard and all shards have the same number of rows.

Documents are linked when they have the same key, for example the same text.
Documents start in shards drawn at random.  In every round, the linked ones move
to the shards in which most of their neighbours are, as far as the quotas of
these shards allow, until no move is left.  Documents of one key are
interchangeable, so the rounds only keep how many of them each shard holds.

Documents without links fill up the shards at the end, so only linked ones
count towards a quota during the rounds.  A key with more documents than a
shard takes spreads over as few shards as it can.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bookpulse.llm.running_totals import with_start

ROUNDS = 12
# Moves into a shard are admitted in lots: by size, then by a hash with this many values.
LOTS = 1024


def quotas(rows: int, shards: int) -> list[int]:
    """The number of rows of each shard: equal but for one."""
    return [rows // shards + (i < rows % shards) for i in range(shards)]


def _longs(values: list[int]) -> Column:
    return F.array(*(F.lit(v).cast("long") for v in values))


def _settled(limit) -> Column:
    """The ``pieces`` of a key with new counts ``n`` beside the old ``was``: in order, each
    grows to its limit while the key has documents left."""
    start = F.struct(F.col("copies").alias("left"), F.array().cast("array<struct<n:long,shard:int,was:long>>").alias("done"))

    def take(state: Column, piece: Column) -> Column:
        n = F.least(state["left"], limit(piece))
        done = F.struct(n.alias("n"), piece["shard"].alias("shard"), piece["n"].alias("was"))
        return F.struct((state["left"] - n).alias("left"), F.concat(state["done"], F.array(done)).alias("done"))

    return F.inline(F.aggregate("pieces", start, take, lambda state: state["done"]))


def gathered(pieces: DataFrame, quota: list[int], rounds: int = ROUNDS) -> DataFrame:
    """Move the documents of each key together: ``pieces`` (key, shard, n) says how many of
    them each shard holds, before and after.

    A round first asks, for every key by itself, which of its shards could take its
    other documents: one that can take all, else the one with most of them.  Requests
    for a shard are then admitted, larger ones first, up to its quota; what is refused
    tries again in the next round.  No shard grows beyond its quota.  The rounds end
    when nothing moves.
    """
    for turn in range(rounds):
        load = {r.shard: r.n for r in pieces.groupBy("shard").agg(F.sum("n").alias("n")).collect()}
        room = _longs([max(0, most - load.get(i, 0)) for i, most in enumerate(quota)])

        def ranked(piece: Column) -> Column:
            takes = F.least("copies", piece["n"] + F.get(room, piece["shard"]))
            return F.struct(takes.alias("takes"), piece["n"].alias("n"), F.xxhash64("key", piece["shard"]), piece["shard"].alias("shard"))

        keys = pieces.groupBy("key").agg(F.sum("n").alias("copies"), F.collect_list(F.struct("n", "shard")).alias("pieces"))
        keys = keys.withColumn("pieces", F.reverse(F.array_sort(F.transform("pieces", ranked))))
        asked = keys.where(F.size("pieces") > 1).select("key", _settled(lambda piece: piece["takes"]))
        asked = asked.select("key", "shard", (F.col("n") - F.col("was")).alias("inflow")).where("inflow > 0")
        # Larger moves are in earlier lots; those of like size are dealt by their key, anew in each round.
        dealt = F.pmod(F.xxhash64("key", "shard", F.lit(turn)), F.lit(LOTS))
        asked = asked.withColumn("lot", ((64 - F.floor(F.log2("inflow"))) * LOTS + dealt).cast("long")).checkpoint()
        # The number of lots depends on the shards, not on the documents.
        so_far = F.sum("sum").over(Window.partitionBy("shard").orderBy("lot"))
        lots = asked.groupBy("shard", "lot").agg(F.sum("inflow").alias("sum")).withColumn("so_far", so_far)
        admitted = lots.where(F.col("so_far") <= F.get(room, F.col("shard"))).select("shard", "lot")
        moves = asked.join(admitted, ["shard", "lot"]).groupBy("key")
        moves = moves.agg(F.map_from_entries(F.collect_list(F.struct("shard", "inflow"))).alias("moves")).checkpoint()
        if moves.isEmpty():
            break

        def grown(piece: Column) -> Column:
            return piece["n"] + F.coalesce(F.try_element_at("moves", piece["shard"]), F.lit(0).cast("long"))

        pieces = keys.join(moves, "key", "left").select("key", _settled(grown)).where("n > 0")
        pieces = pieces.select("key", "shard", "n").checkpoint()
    return pieces


def shards(docs: DataFrame, count: int) -> DataFrame:
    """Deal ``docs`` (doc_id, key, ...) over ``count`` shards: adds ``shard``, from 0, and ``slot``,
    the row's place in its shard, from 0 without gaps.

    The numbers of rows differ by one at most.  Rows without a key are linked to none,
    null ids are values like any other, and repeated rows each have their own slot.
    Without rows the result is empty.
    """
    numbered = with_start(docs, ["key"], ["doc_id"]).withColumnRenamed("start", "nth").withColumnRenamed("total", "copies").checkpoint()
    quota = quotas(numbered.count(), count)
    has_link = F.col("key").isNotNull() & (F.col("copies") > 1)
    linked = numbered.where(has_link)
    first = F.pmod(F.xxhash64("doc_id", "nth"), F.lit(count)).cast("int").alias("shard")
    pieces = gathered(linked.groupBy("key", first).agg(F.count("*").alias("n")).checkpoint(), quota)

    # A piece's documents lie side by side, both among those of its key and in its shard.
    pieces = with_start(pieces, ["shard"], ["key"], "n").select("key", "shard", "n", F.col("start").alias("slot"))
    by_key = pieces.groupBy("key").agg(F.array_sort(F.collect_list(F.struct("shard", "n", "slot"))).alias("pieces"))
    start = F.struct(F.lit(0).cast("long").alias("seen"), F.lit(None).cast("int").alias("shard"), F.lit(None).cast("long").alias("slot"))

    def find(state: Column, piece: Column) -> Column:
        here = (F.col("nth") >= state["seen"]) & (F.col("nth") < state["seen"] + piece["n"])
        return F.struct(
            (state["seen"] + piece["n"]).alias("seen"),
            F.when(here, piece["shard"]).otherwise(state["shard"]).alias("shard"),
            F.when(here, piece["slot"] + F.col("nth") - state["seen"]).otherwise(state["slot"]).alias("slot"),
        )

    found = linked.join(by_key, "key").withColumn("at", F.aggregate("pieces", start, find))
    found = found.select(*docs.columns, "at.shard", "at.slot")
    # The random start can leave a shard with more linked documents than its quota.
    inside = F.col("slot") < F.get(_longs(quota), F.col("shard"))
    placed = found.where(inside).checkpoint()
    rest = numbered.where(~has_link).select(*docs.columns).union(found.where(~inside).select(*docs.columns))

    load = {r.shard: r["count"] for r in placed.groupBy("shard").count().collect()}
    free, ends = [most - load.get(i, 0) for i, most in enumerate(quota)], []
    for n in free:
        ends.append(n + (ends[-1] if ends else 0))
    rest = with_start(rest, [], ["doc_id", "key"])
    shard = F.size(F.filter(_longs(ends), lambda end: end <= F.col("start")))
    before = F.get(_longs([end - most for end, most in zip(ends, quota)]), shard)
    rest = rest.select(*docs.columns, shard.alias("shard"), (F.col("start") - before).alias("slot"))
    return placed.union(rest)
