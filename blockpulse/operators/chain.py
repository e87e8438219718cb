"""Walk the parent links between received block heads.

Chain segments are found by pointer doubling: every head keeps a pointer to
the furthest ancestor found so far and the hops to it; each round replaces
the pointer with the pointer's own pointer, so the reach doubles per round
and ``ceil(log2(n)) + 1`` shuffle joins settle chains of any length.  Each
round's state is written to the shared checkpoint folder and read back,
cutting lineage so that a lost executor recomputes one round, not all of them.
Heads whose pointers never reach a root sit on or behind a loop.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockpulse.operators.blocks import earliest
from blockpulse.session import growing, materialize


def _heads(heads: DataFrame) -> DataFrame:
    return earliest(heads, ["hash"], ["number", "parent_hash"])


def walk_to_roots(nodes: DataFrame) -> DataFrame:
    """Rows ``(hash, anc, hops, done)`` for ``nodes(hash, parent_hash)``: the root of each node and the hops to it.

    A root is a node whose parent is not among the nodes.  Nodes whose parent
    chain loops have ``done`` false.
    """
    spark = nodes.sparkSession
    n = nodes.count()
    rounds = math.ceil(math.log2(max(n, 2))) + 1

    parents = growing(nodes.select(F.col("hash").alias("p_hash")))
    linked = nodes.join(parents, nodes["parent_hash"] == parents["p_hash"], "left")
    state = linked.select(
        "hash",
        F.when(F.col("p_hash").isNotNull(), F.col("p_hash")).otherwise(F.col("hash")).alias("anc"),
        F.when(F.col("p_hash").isNotNull(), F.lit(1)).otherwise(F.lit(0)).cast("bigint").alias("hops"),
        F.col("p_hash").isNull().alias("done"),
    )
    state = materialize(spark, state, "chain_round")

    settled, walking = state.where("done"), state.where(~F.col("done"))
    for _ in range(rounds):
        if walking.isEmpty():
            break
        # Only heads still walking take part in the join: settled heads all
        # point at their root, which would make the root a hot join key.
        ahead = settled.unionByName(walking).select(
            F.col("hash").alias("a_hash"),
            F.col("anc").alias("a_anc"),
            F.col("hops").alias("a_hops"),
            F.col("done").alias("a_done"),
        )
        stepped = walking.join(growing(ahead), walking["anc"] == ahead["a_hash"], "inner").select(
            "hash",
            F.col("a_anc").alias("anc"),
            (F.col("hops") + F.col("a_hops")).alias("hops"),
            F.col("a_done").alias("done"),
        )
        # A settled head is written in the round that settles it, and not again.
        stepped = materialize(spark, stepped, "chain_round")
        settled, walking = settled.unionByName(stepped.where("done")), stepped.where(~F.col("done"))

    return settled.unionByName(walking)


def chain_segments(heads: DataFrame) -> DataFrame:
    """Root, root height and hops to the root for every received head.

    A root is a head whose parent was not received.  Heads whose parent chain
    loops get null ``root_hash``, ``root_number`` and ``hops``.
    """
    nodes = materialize(heads.sparkSession, _heads(heads), "chain_nodes")
    roots = nodes.select(F.col("hash").alias("r_hash"), F.col("number").alias("root_number"))
    walked = walk_to_roots(nodes).join(nodes.select("hash", "number"), "hash", "inner")
    out = walked.join(roots, walked["anc"] == roots["r_hash"], "left")
    return out.select(
        "hash",
        "number",
        F.when(F.col("done"), F.col("anc")).alias("root_hash"),
        F.when(F.col("done"), F.col("root_number")).alias("root_number"),
        F.when(F.col("done"), F.col("hops")).alias("hops"),
    )


def childless_blocks(heads: DataFrame) -> DataFrame:
    """Heads no received head builds on, below the highest received height.

    ``has_competitor`` tells whether another head shares the height: a lost
    competing block rather than a block whose child never arrived.
    """
    nodes = materialize(heads.sparkSession, _heads(heads), "chain_nodes")
    top = nodes.agg(F.max("number")).first()[0]
    if top is None:
        return nodes.select("hash", "number", F.lit(None).cast("boolean").alias("has_competitor")).limit(0)
    children = nodes.select(F.col("parent_hash").alias("child_of")).distinct()
    childless = nodes.join(children, nodes["hash"] == children["child_of"], "left_anti").where(
        F.col("number") < F.lit(top)
    )
    per_height = nodes.groupBy("number").agg(F.count(F.lit(1)).alias("heads_at_height"))
    return childless.join(per_height, "number", "inner").select(
        "hash", "number", (F.col("heads_at_height") > 1).alias("has_competitor")
    )
