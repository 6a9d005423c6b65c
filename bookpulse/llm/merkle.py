"""A Merkle manifest of a dataset: one hash that vouches for every row, and a proof for each.

Every row is hashed to a leaf.  The leaves of a source, in the order of their
ids, are hashed in runs of three, and the results again, until one is left: the
source's subroot.  The subroots of all sources, in the order of the sources,
are hashed to the root in the same way.  A row's proof lists the other members
of its run on every level; with them, anyone can work out the root from the
row alone.

A tree is cut into blocks of 2,187 leaves, each of which comes down to one node
after seven levels.  These nodes form the next, much smaller layer, until every
tree has one node.  On the way back, the leaves of a block meet the one outer
node that carries the proof of the whole block, and each block finishes its
proofs by itself.  So no task holds more than one block, however large a source is.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookpulse.llm.running_totals import with_start

RUN = 3
# Levels that a block finishes by itself; it has RUN**LEVELS leaves.
LEVELS = 7
# Stands for the node itself among the members of its run.
SELF = "_"

NODES = "tree string, at long, total long, node string"
PROOFS = "doc_id string, tree string, at long, node string, proof array<string>, subroot string, root string, refolded string"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf(columns: list[Column]) -> Column:
    """The hash of a row: every value with its length in bytes before it, so that no two rows read alike."""

    def part(value: Column) -> Column:
        value = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(part, columns)), 256)


def reduced(nodes: list[str], total: int, height: int) -> list[list[str]]:
    """The levels of a block, from its nodes to the one that is left.

    A block of a larger tree (of ``total`` nodes) has ``height`` levels above it,
    even if one node is left sooner; a whole tree ends with its root.
    """
    levels = [nodes]
    while len(levels[-1]) > 1 if total <= RUN**height else len(levels) <= height:
        last = levels[-1]
        levels.append([digest("".join(last[i : i + RUN])) for i in range(0, len(last), RUN)])
    return levels


def proofs_in(levels: list[list[str]]) -> list[list[str]]:
    """For each node of the lowest level its run on every level, with SELF in place of its own branch."""
    above: list[list[str]] = [[]]
    for level in reversed(levels[:-1]):
        own = []
        for i in range(len(level)):
            first = i - i % RUN
            run = level[first:i] + [SELF] + level[i + 1 : first + RUN]
            own.append(["".join(run), *above[i // RUN]])
        above = own
    return above


def fold(node: str, proof: list[str]) -> str:
    """The root that a node leads to by its proof."""
    for run in proof:
        node = digest(run.replace(SELF, node))
    return node


def _block(height: int) -> Column:
    return F.floor(F.col("at") / RUN**height).cast("long").alias("block")


def layers(nodes: DataFrame, height: int) -> list[DataFrame]:
    """The nodes, then the nodes of their blocks, and so on until every tree has one: its root."""

    def top(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("at")
        total = int(block.total.iloc[0])
        node = reduced(list(block.node), total, height)[-1][0]
        at = int(block["at"].iloc[0]) // RUN**height
        return pd.DataFrame({"tree": block.tree.iloc[:1], "at": at, "total": -(-total // RUN**height), "node": node})

    made = [nodes.select("tree", "at", "total", "node")]
    while (made[-1].agg(F.max("total")).first()[0] or 0) > 1:
        made.append(made[-1].groupBy("tree", _block(height)).applyInPandas(top, NODES).checkpoint())
    return made


def proven(nodes: DataFrame, above: DataFrame, height: int) -> DataFrame:
    """The proofs of nodes, given those of the blocks in which they lie.

    The nodes of a block and its outer node ``above`` meet in one group, which
    works out the levels inside the block, joins the two parts of each proof
    and folds each row's ``offered`` hash with it to ``refolded``.
    """

    def finish(block: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        block, outer = block.sort_values("at").reset_index(drop=True), outer.iloc[0]
        levels = reduced(list(block.node), int(block.total.iloc[0]), height)
        beyond = list(outer.proof)
        block["proof"] = [[*inner, *beyond] for inner in proofs_in(levels)]
        block["subroot"], block["root"] = outer.subroot, outer.root
        block["refolded"] = [fold(node, proof) for node, proof in zip(block.offered, block.proof)]
        return block[["doc_id", "tree", "at", "node", "proof", "subroot", "root", "refolded"]]

    outer = above.select("tree", F.col("at").alias("block"), "proof", "subroot", "root")
    return nodes.groupBy("tree", _block(height)).cogroup(outer.groupBy("tree", "block")).applyInPandas(finish, PROOFS)


def _descend(made: list[DataFrame], above: DataFrame, height: int) -> DataFrame:
    """The proofs of the second layer, from those ``above`` of the last."""
    for layer in made[-2:0:-1]:
        layer = layer.withColumns({"doc_id": F.lit(None).cast("string"), "offered": F.col("node")})
        above = proven(layer, above, height).checkpoint()
    return above


def manifest(rows: DataFrame, height: int = LEVELS) -> DataFrame:
    """The manifest of ``rows`` (doc_id, source, leaf, offered).

    Returns for each row its doc_id, ``leaf``, the ``subroot`` of its source, the
    ``root`` of all, its ``proof`` (one text for each level: the members of its
    run, with "_" in its own place) and ``refolded``, the root that its
    ``offered`` hash leads to by that proof.  It equals ``root`` only if the
    offered hash is the leaf.

    Null sources are one source, before all others; null ids come first in
    their source, and rows with the same id go by their leaves.  Repeated rows
    each have their own place.  Without rows the result is empty.  Blocks have
    ``height`` levels; that changes the work of each task but not the result.
    """
    # A null source must not equal an empty one.
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    hashed = rows.select("doc_id", tree.alias("tree"), F.col("leaf").alias("node"), "offered").checkpoint()
    leaves = with_start(hashed, ["tree"], ["doc_id", "node"]).withColumnRenamed("start", "at")
    # As text, since pandas would turn whole numbers among nulls into floating point.
    leaves = leaves.withColumn("doc_id", F.col("doc_id").cast("string")).checkpoint()
    made = layers(leaves, height)

    subroots = with_start(made[-1].select(F.col("tree").alias("of"), "node").withColumn("tree", F.lit("")), ["tree"], ["of"])
    subroots = subroots.withColumnRenamed("start", "at").checkpoint()
    summit = layers(subroots, height)
    no_proof = F.array().cast("array<string>").alias("proof")
    top = summit[-1].select("tree", "at", no_proof, F.lit("").alias("subroot"), F.col("node").alias("root"))
    named = subroots.withColumns({"doc_id": F.lit(None).cast("string"), "offered": F.col("node")})
    # A single source is its own root, as a single leaf is its own subroot.
    among = proven(named, _descend(summit, top, height), height)
    above = among.join(subroots.select("at", "of"), "at")
    above = above.select(F.col("of").alias("tree"), F.lit(0).cast("long").alias("at"), "proof", F.col("node").alias("subroot"), "root")
    found = proven(leaves, _descend(made, above.checkpoint(), height), height)
    doc_id = F.col("doc_id").cast(rows.schema["doc_id"].dataType)
    return found.select(doc_id.alias("doc_id"), F.col("node").alias("leaf"), "subroot", "root", "proof", "refolded")
