"""The trie of conversation prefixes: which turns many conversations begin with, and what sharing them saves."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.workspace import stored

TASK_NODES = 50_000
TOP = ["top_conv", "top_depth"]
ADDED = ("n_leaves", "saved_tokens")


def _prefixes(turns: DataFrame) -> DataFrame:
    """Every turn with its depth from 1, its characters, and 128-bit keys of the turns up to it and up to the one before.

    A prefix's key is the exclusive or of its turns' hashes, each taken with its depth.
    The turns are sorted as a whole, and each slice of the sorted table continues
    from the slices before it, so a long conversation is shared among several tasks.
    """
    hashes = turns.filter("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    ).select("conv_id", "turn", "role", F.xxhash64("role", "text").alias("one"), F.xxhash64("text", "role").alias("two"),
             F.char_length("text").cast("long").alias("chars"))
    ordered = stored(hashes.orderBy("conv_id", "turn", "role", "one", "two").select(
        "conv_id", "one", "two", "chars", F.monotonically_increasing_id().alias("at")), "turns")
    rows = ordered.withColumn("slice", F.shiftright("at", 33))
    earlier = Window.partitionBy("conv_id").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = rows.groupBy("conv_id", "slice").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    slices = slices.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    placed = rows.join(slices, ["conv_id", "slice"]).withColumn("depth", F.col("at") - F.col("first") + F.col("before") + 1)
    placed = placed.select("conv_id", "slice", "depth", "chars", F.xxhash64("depth", "one", "two").alias("turn1"),
                           F.xxhash64("two", "depth", "one").alias("turn2"))
    so_far = Window.partitionBy("conv_id", "slice").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    totals = placed.groupBy("conv_id", "slice").agg(F.bit_xor("turn1").alias("all1"), F.bit_xor("turn2").alias("all2"))
    totals = totals.select("conv_id", "slice", *[F.coalesce(F.bit_xor(f"all{k}").over(earlier), F.lit(0)).alias(f"all{k}") for k in (1, 2)])
    keyed = placed.select("*", *[F.bit_xor(f"turn{k}").over(so_far).alias(f"here{k}") for k in (1, 2)]).join(totals, ["conv_id", "slice"])
    keys = [F.col(f"here{k}").bitwiseXOR(F.col(f"all{k}")) for k in (1, 2)]
    return keyed.select("conv_id", "depth", "chars", keys[0].alias("key1"), keys[1].alias("key2"))


def _nodes(turns: DataFrame, conversations: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """The trie's nodes, and for every conversation and depth the node that it passes and the one after."""
    prefixes = stored(_prefixes(turns), "prefixes")
    ids = turns.select(F.col("conv_id").cast("long"))
    if conversations is not None:
        ids = ids.union(conversations.select(F.col("conv_id").cast("long")))
    lengths = ids.filter("conv_id is not null").distinct().join(
        prefixes.groupBy("conv_id").agg(F.max("depth").alias("n_turns")), "conv_id", "left").fillna(0, "n_turns")
    no_turns = lengths.select("conv_id", *[F.lit(0).cast("long").alias(c) for c in ("depth", "chars", "key1", "key2")])
    steps = prefixes.union(no_turns).join(lengths, "conv_id")
    key = ["depth", "key1", "key2"]
    found = steps.groupBy(*key).agg(
        F.min("conv_id").alias("head"), F.count(F.lit(1)).alias("n_convs"), F.max("chars").alias("chars"),
        F.sum(F.col("n_turns") - F.col("depth") + 1).alias("weight"))
    found = stored(found, "nodes")
    passed = stored(steps.join(found.select(*key, "head"), key).select("conv_id", "depth", "head", "n_turns"), "passed")
    after = passed.select("conv_id", (F.col("depth") - 1).alias("depth"), F.col("head").alias("next_head"))
    passed = stored(passed.join(after, ["conv_id", "depth"], "left"), "paths")
    parents = passed.select(F.col("conv_id").alias("head"), (F.col("depth") + 1).alias("depth"), F.col("head").alias("parent_conv_id"))
    nodes = found.join(parents, ["head", "depth"], "left").withColumnRenamed("head", "conv_id")
    children = nodes.filter("depth > 0").groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(
        F.count(F.lit(1)).alias("n_children"))
    nodes = nodes.join(children, ["conv_id", "depth"], "left").fillna(0, "n_children")
    return nodes.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", (F.col("n_children") == 0).cast("long").alias("is_leaf"),
        ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"), "weight"), passed


def _split(forest: DataFrame, large: DataFrame, paths: DataFrame) -> DataFrame:
    """Take the centroid out of every large component and add what hangs on it to the nodes from there to the top.

    A node's weight is that of its subtree within the component, so the nodes that
    hold more than half of it form one path, and the deepest of them is the centroid.
    """
    heavy = forest.join(large, TOP).filter(2 * F.col("weight") > F.col("total"))
    centroids = heavy.groupBy(*TOP).agg(F.max(F.struct("depth", "conv_id", "weight")).alias("c")).select(
        *TOP, F.col("c.depth").alias("c_depth"), F.col("c.conv_id").alias("c_conv"), F.col("c.weight").alias("c_weight"))
    centroids = stored(centroids, "centroids")
    crossing = paths.select("conv_id", F.col("depth").alias("c_depth"), F.col("head").alias("via"), F.col("next_head").alias("via_next"))
    placed = forest.join(centroids, TOP, "left").join(crossing, ["conv_id", "c_depth"], "left").withColumn(
        "below", F.coalesce((F.col("via") == F.col("c_conv")) & (F.col("depth") >= F.col("c_depth")), F.lit(False)))
    placed = stored(placed, "placed")
    hanging = placed.filter("below").groupBy(*TOP).agg(F.sum("is_leaf").alias("more_n_leaves"), F.sum("saved").alias("more_saved_tokens"))
    upwards = centroids.join(hanging, TOP).join(paths.select(F.col("conv_id").alias("c_conv"), "depth", "head"), "c_conv").filter(
        "depth between top_depth and c_depth").select(
        F.col("head").alias("conv_id"), "depth", "more_n_leaves", "more_saved_tokens", F.lit(True).alias("upwards"))
    moved = placed.join(upwards, ["conv_id", "depth"], "left")
    taken, below = F.col("upwards") & F.col("below"), F.col("below")
    return moved.select(
        *[c for c in forest.columns if c not in (*TOP, *ADDED, "weight")],
        *[(F.col(c) + F.coalesce(f"more_{c}", F.lit(0))).alias(c) for c in ADDED],
        F.when(F.col("upwards") & ~below, F.col("weight") - F.col("c_weight")).otherwise(F.col("weight")).alias("weight"),
        F.when(taken, None).when(below, F.coalesce("via_next", "conv_id")).otherwise(F.col("top_conv")).alias("top_conv"),
        F.when(taken, None).when(below, F.col("c_depth") + 1).otherwise(F.col("top_depth")).alias("top_depth"))


def roll_up(nodes: pd.DataFrame) -> pd.DataFrame:
    """Add up is_leaf and saved over the subtree of every node, for whole components, onto n_leaves and saved_tokens.

    Each component is split at its centroid; the parts below are settled first, then
    their totals go to all nodes from the centroid to the top, then the rest is split on.
    """
    nodes = nodes.sort_values("depth", kind="stable").reset_index(drop=True)
    place = {key: i for i, key in enumerate(zip(nodes["conv_id"], nodes["depth"]))}
    tops = (nodes["conv_id"] == nodes["top_conv"]) & (nodes["depth"] == nodes["top_depth"])
    children: list[list[int]] = [[] for _ in range(len(nodes))]
    for i, (parent, depth, top) in enumerate(zip(nodes["parent_conv_id"], nodes["depth"], tops)):
        if not top:
            children[place[int(parent), depth - 1]].append(i)
    weight = nodes["weight"].tolist()
    leaf, saved = nodes["is_leaf"].tolist(), nodes["saved"].tolist()
    leaves, tokens = [0] * len(nodes), [0] * len(nodes)
    gone = [False] * len(nodes)
    todo = [(int(i), None) for i in tops.to_numpy().nonzero()[0]]
    while todo:
        top, path = todo.pop()
        if path is None:
            path, total = [top], weight[top]
            while heavy := [c for c in children[path[-1]] if not gone[c] and 2 * weight[c] > total]:
                path += heavy
            centroid = path[-1]
            gone[centroid] = True
            children[centroid] = below = [c for c in children[centroid] if not gone[c]]
            # What these parts add comes on top of what their tops have from parts taken out before.
            leaf[centroid] -= sum(leaves[c] for c in below)
            saved[centroid] -= sum(tokens[c] for c in below)
            todo.append((top, path))
            todo.extend((c, None) for c in below)
            continue
        centroid = path[-1]
        more_leaves = leaf[centroid] + sum(leaves[c] for c in children[centroid])
        more_tokens = saved[centroid] + sum(tokens[c] for c in children[centroid])
        for node in path:
            leaves[node] += more_leaves
            tokens[node] += more_tokens
            weight[node] -= weight[centroid] if node != centroid else 0
        if centroid != top:
            todo.append((top, None))
    nodes["n_leaves"] += leaves
    nodes["saved_tokens"] += tokens
    return nodes


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, task_nodes: int = TASK_NODES) -> tuple[DataFrame, DataFrame]:
    """The trie of all prefixes of the conversations in ``turns`` (conv_id, turn, role, text).

    A node stands for one sequence of first turns, and is named by its depth and the
    smallest conv_id that begins with it.  The first result has a row for each: conv_id,
    depth, parent_conv_id (null at the root), n_convs that begin with it, n_children,
    n_leaves (nodes without children in its subtree, itself included) and saved_tokens:
    over its subtree, the characters that need not be stored or computed again.  The
    second result names for every conversation (member) the node where it ends.

    Turns go in the order of their number, null first; equal numbers in the order of
    role and of a hash of the turn, which is fixed though arbitrary.  A null role or text counts
    as empty.  Rows without conv_id belong to no conversation and are left out.  ``conversations`` may name
    more, without turns; those end at the root.  Without any conversation there is no node.

    Sums over subtrees follow a centroid decomposition, so deep and bushy tries take
    few steps alike: components over ``task_nodes`` nodes are split by joins, all at once,
    and smaller ones within a task.
    """
    nodes, paths = _nodes(turns, conversations)
    zero = F.lit(0).cast("long")
    root = paths.agg(F.min("conv_id")).first()[0]
    forest = stored(nodes.select("*", *[zero.alias(c) for c in ADDED], F.lit(root).cast("long").alias("top_conv"), zero.alias("top_depth")), "forest")
    while True:
        sizes = forest.filter("top_conv is not null").groupBy(*TOP).agg(F.count(F.lit(1)).alias("n"), F.max("weight").alias("total"))
        large = stored(sizes.filter(F.col("n") > task_nodes).drop("n"), "large")
        if large.isEmpty():
            break
        forest = stored(_split(forest, large, paths), "forest")
    settled, rest = forest.filter("top_conv is null"), forest.filter("top_conv is not null")
    tasks = rest.count() // task_nodes + 1
    summed = rest.groupBy(F.pmod(F.xxhash64(*TOP), F.lit(tasks))).applyInPandas(roll_up, rest.schema)
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", *ADDED]
    ends = paths.filter("depth = n_turns").select(F.col("head").alias("conv_id"), "depth", F.col("conv_id").alias("member"))
    return settled.select(*columns).union(summed.select(*columns)), ends
