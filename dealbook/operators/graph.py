"""Distributed graph walks over name links, as iterated DataFrame joins.

Two operators:

* ``resolve_chains`` follows a parent pointer from every node to the end of
  its chain by pointer doubling: each round every unresolved node jumps to
  its pointer's pointer, so a chain of length d resolves in about log2(d)
  rounds. Nodes that never resolve sit on, or lead into, a cycle.
* ``connected_components`` labels every node with the smallest name in its
  undirected component by alternating large-star and small-star steps, which
  need a number of rounds logarithmic in the number of nodes however long the
  chains are.

Each round's state is written to shared storage and read back, so lineage and
size estimates start afresh and a lost executor costs one round, not the whole
walk. The driver only receives one row per round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealbook.sources.store import materialize


def resolve_chains(parents: DataFrame, node: str = "node", parent: str = "parent") -> DataFrame:
    """Follow `parent` links from each node of `parents` (one row per node,
    parent NULL for a root) to the chain's end.

    Returns node, ultimate (the last name reached), depth (steps taken),
    known (the last name is itself a node) and in_cycle (a name would
    repeat; ultimate and depth are then NULL)."""
    nodes = parents.select(F.col(node).alias("_n")).withColumn("_is_node", F.lit(True))
    base = parents.select(F.col(node).alias("node"), F.col(parent).alias("ptr"))
    # Initial state: a root points at itself after 0 steps; a node whose parent
    # is no node ends there after 1 step; otherwise one step has been taken.
    state = materialize(base.join(nodes, base["ptr"] == nodes["_n"], "left")
                        .select("node",
                     F.coalesce("ptr", "node").alias("ptr"),
                     F.when(F.col("ptr").isNull(), 0).otherwise(1).alias("steps"),
                     (F.col("ptr").isNull() | F.col("_is_node").isNull()).alias("done"),
                     (F.col("ptr").isNull() | F.col("_is_node").isNotNull()).alias("known")))
    done_before = state.where("done").count()
    while True:
        nxt = state.select(F.col("node").alias("_k"), F.col("ptr").alias("_ptr"),
                           F.col("steps").alias("_steps"), F.col("done").alias("_done"),
                           F.col("known").alias("_known"))
        todo = state.where(~F.col("done"))
        moved = (todo.join(nxt, todo["ptr"] == nxt["_k"], "left")
                 .select("node",
                         F.col("_ptr").alias("ptr"),
                         (F.col("steps") + F.col("_steps")).alias("steps"),
                         F.col("_done").alias("done"),
                         F.col("_known").alias("known")))
        state = materialize(state.where("done").unionByName(moved))
        done_now = state.where("done").count()
        if done_now == done_before:
            break
        done_before = done_now
    return state.select(
        "node",
        F.when(F.col("done"), F.col("ptr")).alias("ultimate"),
        F.when(F.col("done"), F.col("steps")).cast("int").alias("depth"),
        F.when(F.col("done"), F.col("known")).otherwise(F.lit(False)).alias("known"),
        (~F.col("done")).alias("in_cycle"))


def connected_components(edges: DataFrame, nodes: DataFrame, src: str = "src",
                         dst: str = "dst", node: str = "node") -> DataFrame:
    """Label each node with the smallest name of its connected component.

    `edges` are undirected links (src, dst); `nodes` lists every node,
    including isolated ones. Returns node and component.

    Links are held as (hi, lo) with hi > lo. The large-star step moves each
    node's larger neighbours to its smallest neighbour, the small-star step
    its smaller ones; when neither changes the links, every node points at the
    smallest node of its component. The walk ends only then."""
    a, b = F.col(src), F.col(dst)
    links = materialize(edges.where(a.isNotNull() & b.isNotNull() & (a != b))
                        .select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct())
    state = _link_state(links)
    while state[0]:
        links = materialize(_small_star(_large_star(links)))
        new_state = _link_state(links)
        if new_state == state:
            break
        state = new_state
    names = nodes.select(F.col(node).alias("node")).distinct()
    roots = links.groupBy(F.col("hi").alias("node")).agg(F.min("lo").alias("_root"))
    return (names.join(roots, "node", "left")
            .select("node", F.coalesce("_root", "node").alias("component")))


def _link_state(links: DataFrame) -> tuple:
    """Number and order-free checksum of the links: equal before and after a
    round only when the round changed nothing."""
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("hi", "lo").cast("decimal(20,0)")))
                 .first())


def _large_star(links: DataFrame) -> DataFrame:
    smallest = (links.select(F.col("hi").alias("lo"), F.col("lo").alias("_m"))
                .unionByName(links.select("lo", F.col("lo").alias("_m")))
                .groupBy("lo").agg(F.min("_m").alias("_m")))
    return links.join(smallest, "lo").select("hi", F.col("_m").alias("lo")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    smallest = links.groupBy("hi").agg(F.min("lo").alias("_m"))
    moved = (links.join(smallest, "hi").where(F.col("lo") != F.col("_m"))
             .select(F.col("lo").alias("hi"), F.col("_m").alias("lo")))
    return moved.unionByName(smallest.select("hi", F.col("_m").alias("lo"))).distinct()
