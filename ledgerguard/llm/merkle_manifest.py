"""A Merkle manifest of a dataset: one hash for all rows, and a proof for each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerguard.functions.joins import broadcast_if_small
from ledgerguard.llm.partitions import shuffle_partitions
from ledgerguard.sources.sinks import materialize

#: Neighbouring nodes hashed into one parent.
FANOUT = 16

# Number of the tree over the groups' roots; the groups' own trees are numbered from 0.
TOP = -1


def row_hash(*values: Column) -> Column:
    """SHA-256 of the values in order, each as its UTF-8 length, a colon and its text, or ``-`` for null."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
                             for text in texts)), 256)


def number_rows(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Add ``place``, each row's position from 0 within its group, without gathering a group in one task.

    Rows are range-partitioned and written once; counts by partition and group
    tell how many rows of the group stand in earlier partitions.
    """
    placed = materialize(rows.repartitionByRange(shuffle_partitions(rows), group, *order).withColumn(
        "part", F.spark_partition_id()), "ordered-rows")
    before = F.sum("n").over(Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = placed.groupBy("part", group).agg(F.count("*").alias("n")).select(
        F.col("part").alias("in_part"), F.col(group).alias("of_group"), F.coalesce(before, F.lit(0)).alias("start"))
    nth = F.row_number().over(Window.partitionBy("part", group).orderBy(*order))
    return placed.withColumn("nth", nth).join(
        broadcast_if_small(starts), (F.col("part") == F.col("in_part")) & F.col(group).eqNullSafe(F.col("of_group"))
    ).select(*rows.columns, (F.col("start") + F.col("nth") - 1).alias("place"))


def build_levels(leaves: DataFrame) -> DataFrame:
    """All nodes above the leaves (tree, place, hash) of every tree.

    A level's nodes are hashed in runs of ``FANOUT`` until each tree has one
    left. Returns tree, level (from 1), place, hash, the hashes of its children
    in order as ``run``, and how many nodes the tree has on this level as ``n``.
    """
    counts = leaves.groupBy("tree").agg(F.count("*").alias("n")).where("n > 1")
    nodes, levels, level = leaves.join(broadcast_if_small(counts), "tree"), None, 1
    in_order = F.transform(F.array_sort(F.collect_list(F.struct("place", "hash"))), lambda child: child["hash"])
    while True:
        nodes = materialize(
            nodes.groupBy("tree", F.floor(F.col("place") / FANOUT).alias("up"))
            .agg(in_order.alias("run"), F.ceil(F.first("n") / FANOUT).alias("n"))
            .select("tree", F.lit(level).alias("level"), F.col("up").alias("place"),
                    F.sha2(F.concat_ws("", "run"), 256).alias("hash"), "run", "n"), "tree-level")
        levels = nodes if levels is None else levels.unionAll(nodes)
        nodes, level = nodes.where("n > 1"), level + 1
        if nodes.isEmpty():
            return levels


def _node(tree, level, place) -> Column:
    return F.struct(tree.cast("long").alias("tree"), level.cast("int").alias("level"), place.cast("long").alias("place"))


def _siblings(run: Column, index: Column) -> Column:
    """The hashes before and after one child of a run, each side as one text."""
    return F.struct(F.concat_ws("", F.slice(run, F.lit(1), index)).alias("before"),
                    F.concat_ws("", F.slice(run, index + 2, F.lit(FANOUT))).alias("after"))


def _paths_to_root(levels: DataFrame, root: Column) -> DataFrame:
    """(node, path) of every node above the leaves: its siblings, level by level up to the root.

    Each node starts with the segment to its parent; the root of a group's tree
    has an empty segment to its leaf in the top tree. Joining every node with
    the one it points at doubles the distance and puts the two segments
    together, until all nodes point at the root.
    """
    tree, level, place = F.col("tree"), F.col("level"), F.col("place")
    inner = levels.where((level > 1) | (tree == TOP)).select(tree, level, place, "run", F.posexplode("run").alias("index", "hash"))
    steps = inner.select(_node(tree, level - 1, place * FANOUT + F.col("index")).alias("node"), _node(tree, level, place).alias("up"),
                         F.array(_siblings(F.col("run"), F.col("index"))).alias("path"))
    links = levels.where((tree != TOP) & (F.col("n") == 1)).select(
        _node(tree, level, place).alias("node"), _node(F.lit(TOP), F.lit(0), tree).alias("up"),
        F.array().cast(steps.schema["path"].dataType).alias("path"))
    paths = materialize(steps.unionAll(links), "proof-segments")
    while not paths.where(F.col("up") != root).isEmpty():
        further = paths.select(F.col("node").alias("up"), F.col("up").alias("next"), F.col("path").alias("rest"))
        paths = materialize(paths.join(further, "up", "left").select(
            "node", F.coalesce("next", "up").alias("up"),
            F.when(F.col("rest").isNull(), F.col("path")).otherwise(F.concat("path", "rest")).alias("path")), "proof-segments")
    return paths


def build_manifest(rows: DataFrame, key: str, group: str, leaf: str = "leaf") -> DataFrame:
    """Add to every row the roots above its ``leaf`` hash and the path that proves it.

    The rows of a group (a null group is one too) form a tree in ``key`` order,
    nulls first; the groups' roots, in byte order of the group, form another.
    Adds subroot (the group's root), root (the whole table's) and path (for each
    level, the hashes ``before`` and ``after`` the row's own ancestor in its
    run). Rows of equal key are ordered by hash, so the root depends only on
    what the table holds. An empty table gives no rows.

    Only nodes above the leaves take part in the joins that build the paths;
    a leaf fetches its parent's path last, so that paths are never written for
    single rows. Select what you need of ``path`` rather than storing it.
    """
    packed = rows.select(F.col(group).alias("group"), F.col(key).alias("key"), F.col(leaf).alias("hash"), F.struct("*").alias("row"))
    numbered = number_rows(packed, "group", ["key", "hash"])
    groups = number_rows(numbered.select("group").distinct().withColumn("all", F.lit(0)), "all", ["group"])
    groups = groups.select(F.col("group").alias("named"), F.col("place").alias("tree"))
    leaves = materialize(numbered.join(broadcast_if_small(groups), F.col("group").eqNullSafe(F.col("named"))).select(
        F.col("tree").cast("long").alias("tree"), "place", "hash", "row"), "leaves")
    trees = build_levels(leaves.select("tree", "place", "hash"))
    subroots = trees.where("n = 1").select("tree", "hash").unionAll(
        leaves.groupBy("tree").agg(F.first("hash").alias("hash"), F.count("*").alias("n")).where("n = 1").select("tree", "hash"))
    subroots = materialize(subroots, "subroots")
    top = build_levels(materialize(
        subroots.select(F.lit(TOP).cast("long").alias("tree"), F.col("tree").alias("place"), "hash"), "top-leaves"))
    last = top.where("n = 1").select("level", "hash").first() or subroots.select(F.lit(0).alias("level"), "hash").first()
    if last is None:
        return rows.select("*", *(F.lit(None).cast("string").alias(name) for name in ("subroot", "root")),
                           F.lit(None).cast("array<struct<before:string,after:string>>").alias("path"))
    root = _node(F.lit(TOP), F.lit(last.level), F.lit(0))
    paths = _paths_to_root(trees.unionAll(top), root)

    # What a leaf fetches: its run and its parent's path, or for a lone leaf the path of its place in the top tree.
    parents = trees.where("level = 1").select("tree", F.col("place").alias("up"), "run", _node(F.col("tree"), F.col("level"), F.col("place")).alias("node"))
    lone = subroots.join(parents.select("tree").distinct(), "tree", "left_anti").select(
        "tree", F.lit(0).cast("long").alias("up"), F.lit(None).cast("array<string>").alias("run"),
        _node(F.lit(TOP), F.lit(0), F.col("tree")).alias("node"))
    above = parents.unionAll(lone).join(paths.select("node", F.col("path").alias("rest")), "node", "left").join(
        broadcast_if_small(subroots.select("tree", F.col("hash").alias("subroot"))), "tree")
    rest = F.coalesce("rest", F.array().cast("array<struct<before:string,after:string>>"))
    own = F.array(_siblings(F.col("run"), (F.col("place") % FANOUT).cast("int")))
    return leaves.withColumn("up", F.floor(F.col("place") / FANOUT)).join(above, ["tree", "up"]).select(
        "row.*", "subroot", F.lit(last.hash).alias("root"), F.when(F.col("run").isNull(), rest).otherwise(F.concat(own, rest)).alias("path"))


def proof_hash(path: Column) -> Column:
    """SHA-256 of all sibling hashes of a path, in order."""
    return F.sha2(F.concat_ws("", F.transform(path, lambda step: F.concat(step["before"], step["after"]))), 256)


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that a leaf hash leads to along a path; it equals the manifest's root only if the row is unchanged."""
    return F.aggregate(path, leaf, lambda below, step: F.sha2(F.concat(step["before"], below, step["after"]), 256))
