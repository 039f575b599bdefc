"""Near-duplicate embeddings found with a forest of random-projection trees.

Vectors are compared only within their label and only where they share a leaf of
some tree. A tree splits a group by the vectors' projections on random
directions, at the median of a bounded sample of the group; the vectors nearest
the cut go to both sides, so that neighbours on either side of it still meet.
Groups are split again until every leaf fits in a task. Several trees make it
unlikely that a close pair is parted in all of them; each leaf then computes
exact cosines.

Cuts would part a large group of near copies in every tree. Such groups are
therefore looked for in the sample first. Each is taken out as a ball around one
of its vectors, together with all that can link with a vector inside, and becomes
a leaf of its own, compared in full however large it is.

Equal directions are compared as one, however often they occur. Links are
counted where they are found: a pair that shares several leaves counts in the
first only, so pairs are never written out.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealbook.llm.tiles import in_chunk_pairs, join_labels, spread
from dealbook.operators.graph import connected_components
from dealbook.sources.store import materialize

LEVELS = 4  # splits of a group in one pass: up to 16 parts
BALLS = 16  # most balls taken out of a group in one pass; later passes find the others
DENSE = 0.02  # share of links from which vectors are compared in full
BLOCK = 1_000


def _matrix(column: pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(len(column), -1) if len(column) else np.zeros((0, 0))


def _directions(tree: int, depth: int, size: int) -> np.ndarray:
    return np.random.default_rng([tree, depth, size]).standard_normal((size, LEVELS))


def unit_vectors(embeddings: DataFrame) -> DataFrame:
    """vec_id, label, unit (the vector over its length, in double precision) and
    key, equal for equal directions. unit and key are null for a vector that is
    null, zero or empty or holds null or non-finite components. Shorter vectors
    are filled up with zeros."""
    width = embeddings.agg(F.max(F.size("embedding"))).first()[0] or 0

    @F.arrow_udf("array<double>")
    def unit(vectors: pa.Array) -> pa.Array:
        result = []
        for v in vectors:
            x = np.array([np.nan if c is None else c for c in v.as_py() or ()], float)
            scale = np.abs(x).max(initial=0)
            with np.errstate(all="ignore"):
                x = x / scale
                x = x / np.sqrt((x * x).sum())
            result.append(np.r_[x, np.zeros(width - len(x))] if len(x) and np.isfinite(x).all() else None)
        return pa.array(result, pa.list_(pa.float64()))
    found = embeddings.select("vec_id", "label", unit("embedding").alias("unit"))
    rounded = F.transform("unit", lambda x: F.round(x, 12) + 0.0)  # + 0.0 makes -0.0 equal to 0.0
    return found.withColumn("key", F.when(F.col("unit").isNotNull() & F.col("label").isNotNull(),
                                          F.xxhash64("label", rounded)))


def _dense_balls(x: np.ndarray, least: float) -> list[np.ndarray]:
    """Balls around vectors of a sample that link with a share DENSE of it: the
    centre, then the cosines that bound the ball and its reach.

    A vector inside the ball has all its links within the reach, one link angle
    further out. The ball grows until its reach holds at most twice its vectors,
    and counts only if a share DENSE of the pairs within reach link."""
    cosines, angle = x @ x.T, np.arccos(np.clip(least, -1, 1))
    links, balls = (cosines >= least).sum(1) - 1, []
    left = links >= max(1, DENSE * len(x))
    while left.any() and len(balls) < BALLS:
        centre = np.argmax(np.where(left, links, -1))
        away, radius = np.arccos(np.clip(cosines[centre], -1, 1)), angle
        away[centre] = 0
        while (away <= radius + angle).sum() > 2 * (away <= radius).sum():
            radius += angle
        reach = away <= radius + angle
        if links[reach].sum() >= DENSE * reach.sum() ** 2:
            # Single precision may misplace a vector slightly, so the reach is a little wider.
            bounds = np.cos(np.minimum([radius, radius + angle + 1e-3], np.pi)) - [0, 1e-6]
            balls.append(np.r_[x[centre], bounds])
            left &= away > radius
        else:
            left &= away > angle
    return balls


def _splits(least: float, spill: float):
    """How to split a group, from a sample of it. `balls` has its dense balls.
    If there are none, `cuts` says for each node of LEVELS levels, in heap order,
    the projections between which vectors go both ways."""
    def run(table: pa.Table) -> pa.Table:
        tree, depth = table.column("tree")[0].as_py(), table.column("depth")[0].as_py()
        x, balls, cuts = _matrix(table.column("unit")), [], []
        if tree < 0 or depth:  # at depth 0 the group has just been searched
            balls = _dense_balls(x, least)
        if tree >= 0 and not balls:
            seen, node = x @ _directions(tree, depth, x.shape[1]), np.zeros(len(x), np.int64)
            for level in range(LEVELS):
                for n in range(2 ** level):
                    here = seen[node == n, level]
                    cut = np.quantile(here, [0.5 - spill, 0.5, 0.5 + spill]) if len(here) else np.zeros(3)
                    if 2 * (here == cut[1]).sum() > len(here):
                        cut[0] = np.inf  # most have one projection: they stay together on the left
                    cuts += cut.tolist()
                middle = np.array(cuts[1::3])[2 ** level - 1:]
                node = node * 2 + (seen[:, level] > middle[node])
        return pa.table({"leaf": table.column("leaf")[:1], "cuts": pa.array([cuts], pa.list_(pa.float64())),
                         "balls": pa.array([np.concatenate(balls) if balls else []], pa.list_(pa.float64()))})
    return run


def _halves(x: np.ndarray, tree: np.ndarray, depth: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows and the parts they go to by the cuts of their groups."""
    seen = np.zeros((len(x), LEVELS))
    for t, d in set(zip(tree.tolist(), depth.tolist())):
        at = (tree == t) & (depth == d)
        seen[at] = x[at] @ _directions(t, d, x.shape[1])
    row, node = np.arange(len(x)), np.zeros(len(x), np.int64)
    for level in range(LEVELS):
        place = 3 * (2 ** level - 1 + node)
        value = seen[row, level]
        low, high = cuts[row, place], cuts[row, place + 2]
        left, right = value <= high, (value > high) | (value >= low)
        row, node = np.r_[row[left], row[right]], np.r_[node[left] * 2, node[right] * 2 + 1]
    return row, node


def _parts(trees: int):
    """Send each vector to its parts of the group. Parts below zero are balls
    with their reach; vectors inside no ball stay together in part 0. A group
    without balls that is in no tree yet enters all of them."""
    def run(batches):
        for batch in batches:
            x, leaf = _matrix(batch.column("unit")), batch.column("leaf").to_numpy()
            tree, depth = batch.column("tree").to_numpy(), batch.column("depth").to_numpy()
            dense = batch.column("balls").value_lengths().to_numpy() > 0
            cut, whole = np.flatnonzero(~dense & (tree >= 0)), np.flatnonzero(~dense & (tree < 0))
            row, part = _halves(x[cut], tree[cut], depth[cut], _matrix(batch.column("cuts").take(pa.array(cut))))
            rows, parts = [cut[row], np.repeat(whole, trees)], [part, np.tile(np.arange(trees), len(whole))]
            into = [tree[cut[row]], parts[1]]
            for group in np.unique(leaf[dense]):
                here = np.flatnonzero(leaf == group)
                balls = np.array(batch.column("balls")[int(here[0])].as_py()).reshape(-1, x.shape[1] + 2)
                near = x[here] @ balls[:, :-2].T
                inside = near >= balls[:, -2]
                i, ball = np.nonzero((near >= balls[:, -1]) | inside)
                others = here[~inside.any(1)]
                rows += [here[i], others]
                parts += [-1 - ball, np.zeros(len(others), np.int64)]
                into += [tree[here[i]], tree[others]]
            row, into = np.concatenate(rows), np.concatenate(into)
            kept = batch.select(["key", "unit", "leaf"]).take(pa.array(row))
            below = np.where(tree[row] == into, depth[row] + 1, 0)
            before = pa.array(batch.column("n").to_numpy()[row], mask=dense[row] | (tree[row] < 0))
            for name, values in (("tree", into.astype(np.int32)), ("depth", below.astype(np.int32)),
                                 ("before", before), ("part", np.concatenate(parts))):
                kept = kept.append_column(name, pa.array(values) if isinstance(values, np.ndarray) else values)
            yield kept
    return run


def forest_leaves(vectors: DataFrame, least: float, trees: int, leaf_rows: int, spill: float,
                  sample_rows: int) -> DataFrame:
    """Take out the dense balls of vectors (group, key, unit) and grow the trees
    over the others: a row per vector and leaf it lies in, with key and leaf."""
    todo = vectors.select("key", F.col("unit").cast("array<float>").alias("unit"), F.xxhash64("group").alias("leaf"),
                          F.lit(-1).alias("tree"), F.lit(0).alias("depth"), F.lit(None).cast("bigint").alias("before"),
                          F.lit(False).alias("ball"))
    done = []
    while True:
        todo = materialize(todo)
        size = todo.where("not ball").groupBy("leaf").agg(F.count(F.lit(1)).alias("n"), F.first("before").alias("before"))
        # A group that a pass hardly splits is all but one direction; it stays a leaf.
        large = materialize(size.where((F.col("n") > leaf_rows) & (
            F.col("before").isNull() | (F.col("n") < 0.9 * F.col("before")))).select("leaf", "n"))
        done.append(todo.join(large, "leaf", "left_anti").select("key", "leaf"))
        if large.isEmpty():
            break
        members = todo.drop("before", "ball").join(large, "leaf")
        # A share of each group, by hash, that comes to about sample_rows vectors.
        share = F.pmod(F.xxhash64("key", "leaf"), F.lit(1 << 20)) * F.col("n") < F.lit(sample_rows << 20)
        splits = members.where(share).groupBy("leaf").applyInArrow(
            _splits(least, spill), "leaf bigint, cuts array<double>, balls array<double>")
        todo = (members.join(splits, "leaf")
                .mapInArrow(_parts(trees), "key bigint, unit array<float>, leaf bigint, tree int, depth int, "
                                           "before bigint, part bigint")
                .select("key", "unit", F.xxhash64("leaf", "part").alias("leaf"), "tree", "depth", "before",
                        (F.col("part") < 0).alias("ball")))
    result = done[0]
    for more in done[1:]:
        result = result.unionByName(more)
    return result.distinct()


def _met_before(leaf: int, first: list[list[int]], second: list[list[int]]) -> np.ndarray | bool:
    """Which vectors of two lists, given by their sorted leaves, share a leaf
    smaller than `leaf`."""
    earlier = [m[:bisect_left(m, leaf)] for m in first + second]
    names, place = np.unique(np.concatenate([np.array(m, np.int64) for m in earlier]), return_inverse=True)
    if not len(names):
        return False
    member = np.zeros((len(earlier), len(names)), np.float32)
    member[np.repeat(np.arange(len(earlier)), [len(m) for m in earlier]), place] = 1
    return member[:len(first)] @ member[len(first):].T > 0


def _compare(least: float):
    """Cosines within each leaf of a task's share. Per vector: how many vectors
    it links with that it meets in no earlier leaf, and the smallest of its set."""
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("cell", "ascending"), ("chunk", "ascending")]).combine_chunks()
        cell, leaf, chunk, alone, n, first = (table.column(c).to_numpy() for c in (
            "cell", "leaf", "chunk", "alone", "n", "first_id"))
        key, x, lists = table.column("key"), _matrix(table.column("unit")), table.column("leaves").to_pylist()
        count, label = np.zeros(len(leaf), np.int64), np.arange(len(leaf))
        edges = np.flatnonzero(np.r_[True, cell[1:] != cell[:-1], True])
        for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
            # Of two chunks, only pairs across are compared: rows of one chunk meet elsewhere.
            middle = b if alone[a] else a + int(np.searchsorted(chunk[a:b], chunk[a], "right"))
            for p in range(a, middle, BLOCK):
                q, c = min(p + BLOCK, middle), p if alone[a] else middle
                close = x[p:q] @ x[c:b].T >= least
                if alone[a]:
                    close = np.triu(close, 1)
                s, t = np.flatnonzero(close.any(1)), np.flatnonzero(close.any(0))
                if not len(s):
                    continue
                close, s, t = close[np.ix_(s, t)], s + p, t + c
                join_labels(label, s, t[close.argmax(1)])  # joins most, and leaves few pairs to the next step
                i, j = np.nonzero(close & (label[s, None] != label[None, t]))
                join_labels(label, s[i], t[j])
                met = _met_before(int(leaf[a]), [lists[k] for k in s.tolist()], [lists[k] for k in t.tolist()])
                new = (close & ~np.asarray(met)).astype(float)
                count[s] += (new @ n[t]).astype(np.int64)
                count[t] += (n[s] @ new).astype(np.int64)
        return pa.table({"key": key, "links": pa.array(count), "first_id": pa.array(first),
                         "root": pa.array(first[label])})
    return run


def near_duplicates(embeddings: DataFrame, least: float = 0.98, trees: int = 12, leaf_rows: int = 1_000,
                    spill: float = 0.05, sample_rows: int = 4_000) -> DataFrame:
    """Link vectors of one label whose cosine is at least `least`.

    Returns one row per input row: vec_id, n_links (vectors linked directly),
    component_id (the smallest vec_id reachable by links) and kept (whether that
    is the vector itself). A vector without label or direction links with none.
    Groups of near copies are compared in full; elsewhere more `trees` and more
    `spill` find more of the close pairs."""
    vectors = materialize(unit_vectors(embeddings))
    classes = materialize(vectors.where("key is not null").groupBy("key").agg(
        F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("n"), F.first("unit").alias("unit"),
        F.first("label").alias("group")))
    leaves = materialize(forest_leaves(classes, least, trees, leaf_rows, spill, sample_rows))
    lists = leaves.groupBy("key").agg(F.sort_array(F.collect_list("leaf")).alias("leaves"))
    rows = classes.drop("group").join(lists, "key").withColumn("leaf", F.explode("leaves"))
    chunk_rows = 4 * leaf_rows
    rows = in_chunk_pairs(rows, "leaf", "key", chunk_rows).withColumns({
        "cell": F.xxhash64("leaf", "pair"), "alone": F.col("pair")[0] == F.col("pair")[1]}).drop("pair")
    n = F.col("count")
    copies = leaves.groupBy("leaf").count().agg(F.sum(n * F.ceil(n / chunk_rows))).first()[0] or 0
    tasks = max(1, copies // (leaf_rows * 20))
    found = materialize(
        rows.withColumn("task", spread("cell", tasks)).groupBy("task")
        .applyInArrow(_compare(least), "key bigint, links bigint, first_id bigint, root bigint"))
    components = connected_components(found.select(F.col("first_id").alias("src"), F.col("root").alias("dst")),
                                      classes.select(F.col("first_id").alias("node")))
    named = (classes.select("key", "first_id", "n")
             .join(found.groupBy("key").agg(F.sum("links").alias("links")), "key")
             .join(components, F.col("first_id") == F.col("node"))
             .select("key", (F.col("links") + F.col("n") - 1).alias("links"), "component"))
    component = F.coalesce("component", "vec_id")
    return vectors.join(named, "key", "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        (component == F.col("vec_id")).alias("kept"))


def embedding_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of every embedding of the corpus."""
    return near_duplicates(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
