"""Iterative graph computations as repeated joins, with lineage cut every round.

Chains are followed by pointer jumping, components are found by contracting links into
stars; both run until nothing changes, in a number of rounds that grows with the logarithm
of the longest path.  Each round is stored in the shared folder, so the plan never grows
with the number of rounds and a lost executor only recomputes one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.plans.storage import discard, shared_dir, stage


def _cut(df: DataFrame) -> DataFrame:
    shared_dir(df.sparkSession)  # make sure a checkpoint folder is set
    return df.checkpoint(eager=True)


def chain_ends(nodes: DataFrame, node: str, parent: str) -> DataFrame:
    """Follow ``parent`` links from every node to the end of its chain.

    A chain ends at a node whose parent is NULL or names no node.  Returns ``node``,
    ``level`` (links followed), ``top`` (where the chain ends) and ``in_cycle`` (the chain
    runs into a cycle; level and top are then NULL).

    Each node holds a pointer ``ptr``, the distance ``dist`` to it and whether ``ptr`` is a
    chain end.  A round replaces an open node's pointer by its pointer's pointer and adds
    the distances, so the covered distance doubles.  While an acyclic open node remains,
    every round closes at least one more node; when a round closes none, the open nodes
    left are exactly those on or leading into a cycle.
    """
    ids = nodes.select(F.col(node).alias("_id")).distinct()
    edges = nodes.select(F.col(node).alias("n"), F.col(parent).alias("p"))
    valid = edges.join(ids, edges["p"] == ids["_id"], "left").select(
        "n", F.when(F.col("_id").isNotNull(), F.col("p")).alias("p"))
    state = _cut(valid.select("n", F.coalesce("p", "n").alias("ptr"),
                              F.when(F.col("p").isNull(), F.lit(0)).otherwise(F.lit(1)).cast("bigint").alias("dist"),
                              F.col("p").isNull().alias("done")))
    open_before = state.where(~F.col("done")).count()
    while open_before:
        look = state.select(F.col("n").alias("_k"), F.col("ptr").alias("_ptr"), F.col("dist").alias("_dist"),
                            F.col("done").alias("_done"))
        j = state.join(look, state["ptr"] == look["_k"], "left")
        state = _cut(j.select(
            "n",
            F.when(F.col("done"), F.col("ptr")).otherwise(F.col("_ptr")).alias("ptr"),
            F.when(F.col("done"), F.col("dist")).otherwise(F.col("dist") + F.col("_dist")).alias("dist"),
            (F.col("done") | F.col("_done")).alias("done")))
        open_after = state.where(~F.col("done")).count()
        if open_after == open_before:
            break
        open_before = open_after
    return state.select(
        F.col("n").alias(node),
        F.when(F.col("done"), F.col("dist").cast("int")).alias("level"),
        F.when(F.col("done"), F.col("ptr")).alias("top"),
        (~F.col("done")).alias("in_cycle"))


def _towards_smallest(links: DataFrame) -> DataFrame:
    """One round of star contraction on links (a, b) with a > b.

    First every vertex points its larger neighbours to the smallest vertex it knows, then
    every vertex joins its smaller neighbours to the smallest of them.  Both steps keep
    components connected, and no step makes more links than it reads.
    """
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    large = (both.where(F.col("b") > F.col("a")).join(least, "a")
             .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
    least = large.groupBy("a").agg(F.min("b").alias("m"))
    small = large.join(least, "a").select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"),
                                          F.col("m").alias("b"))
    return small.where(F.col("a") != F.col("b")).distinct()


def connected_components(vertices: DataFrame, edges: DataFrame, vertex: str = "id", src: str = "src",
                         dst: str = "dst") -> DataFrame:
    """Label every vertex with the smallest vertex id of its connected component.

    Links are contracted into stars round by round until a round changes nothing; then each
    vertex is linked to its component's smallest vertex alone.  The number of rounds grows
    with the logarithm of the longest chain.  Every round is written to the shared folder
    and read back, so plans stay short and size estimates come from files.  Returns
    ``vertex`` and ``component``; NULL vertices and links with a NULL end are left out.
    """
    spark = edges.sparkSession
    ends = edges.select(F.greatest(src, dst).alias("a"), F.least(src, dst).alias("b"),
                        (F.col(src) != F.col(dst)).alias("_apart"))
    links, path = stage(ends.where("_apart").select("a", "b").distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            break
        before = state
        contracted, new_path = stage(_towards_smallest(links), "links")
        discard(spark, path)
        links, path = contracted, new_path
    ids = vertices.select(F.col(vertex).alias("_v")).where(F.col("_v").isNotNull()).distinct()
    return ids.join(links, F.col("_v") == F.col("a"), "left").select(
        F.col("_v").alias(vertex), F.coalesce("b", "_v").alias("component"))
