"""Nearest vectors by cosine, found by walking a neighbour graph.

The graph is built by NN-descent: each vector starts with the best of the few
hundred vectors on its side of some random hyperplanes, and then neighbours of
a common neighbour are compared with each other, round after round, until
hardly any list changes.  A search starts at the query's own place in the
graph, and goes on from the nearest vectors seen so far until it has been to
all of them.  All vectors stay in Spark tables.  The graph and
the walk use vectors rounded to one byte per component; the final order comes
from the original ones.
"""

from __future__ import annotations

import uuid
from math import ceil, log2

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from fleetlens.llm.workspace import stored

NEIGHBOURS = 24
TREES = 8
LEAF = 200
#: The graph is done when a round changes no more than this share of its edges.
SETTLED = 0.001
#: The walk expands so many vectors of each query at a time, and ends with the best so many all expanded.
STEP = 100
WIDTH = 400

EDGES = "node long, other long, near float"
#: A query's row in the walk: the nodes seen, nearest first, which are expanded, which come next, and how near a new one must be.
SEEN = {"query": "long", "vector": "binary", "nodes": "array<long>", "near": "array<float>", "done": "array<boolean>",
        "next": "array<long>", "limit": "float"}


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Rows (vec_id, embedding) that a cosine is defined for: finite components, not all zero, of the most common length."""
    finite = F.forall("embedding", lambda x: F.coalesce((F.abs(x) < float("inf")) & ~F.isnan(x), F.lit(False)))
    rows = vectors.select("vec_id", "embedding").filter(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    sizes = rows.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return rows.filter(F.size("embedding") == (sizes["size"] if sizes else 0)).distinct()


def _unit(column) -> np.ndarray:
    rows = np.stack([np.asarray(v, dtype=np.float64) for v in column])
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return (rows / np.linalg.norm(rows, axis=1, keepdims=True)).astype(np.float32)


def _coarse(column) -> np.ndarray:
    """Vectors from their one-byte form, scaled to length 1."""
    rows = np.frombuffer(b"".join(column), dtype=np.int8).reshape(len(column), -1).astype(np.float32)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _start(nodes: DataFrame, size: int, count: int) -> DataFrame:
    """First edges: the best of each vector's side of random hyperplanes, for several sets of them."""
    planes_per_tree = max(0, ceil(log2(max(count, 1) / LEAF)))
    planes = np.random.default_rng(7).standard_normal((size, TREES * planes_per_tree)).astype(np.float32)
    weights = (1 << np.arange(planes_per_tree)).astype(np.int64)

    def leaves(batches):
        for pdf in batches:
            sides = (_coarse(pdf["vector"]) @ planes > 0).reshape(len(pdf), TREES, planes_per_tree)
            pdf["leaves"] = list((sides * weights).sum(axis=2) if planes_per_tree else np.zeros((len(pdf), TREES), dtype=np.int64))
            yield pdf

    placed = stored(nodes.mapInPandas(leaves, "node long, vector binary, leaves array<long>").select(
        "node", "vector", F.posexplode("leaves").alias("tree", "leaf")), "vector-leaves")
    # A side with many more vectors than planned is cut at random.
    parts = placed.groupBy("tree", "leaf").agg(F.ceil(F.count(F.lit(1)) / (2 * LEAF)).alias("parts"))
    placed = placed.join(parts, ["tree", "leaf"]).withColumn("part", F.pmod(F.hash("node"), "parts"))

    def best(pdf: pd.DataFrame) -> pd.DataFrame:
        rows, ids = _coarse(pdf["vector"]), pdf["node"].to_numpy()
        near = rows @ rows.T
        np.fill_diagonal(near, -2)
        k = min(NEIGHBOURS // 2, len(ids) - 1)
        found = np.argpartition(-near, k - 1, axis=1)[:, :k] if k else np.empty((len(ids), 0), dtype=int)
        return pd.DataFrame({"node": np.repeat(ids, k), "other": ids[found.ravel()], "near": np.take_along_axis(near, found, 1).ravel()})

    return placed.select("tree", "leaf", "part", "node", "vector").groupBy("tree", "leaf", "part").applyInPandas(best, EDGES)


def _nearest(edges: DataFrame, k: int, *flags: str) -> DataFrame:
    """The k nearest distinct others of each node, with their place from 1.  A flag holds if it does for all copies of an edge."""
    order = W.partitionBy("node").orderBy(F.desc("near"), "other")
    return (edges.repartition("node").groupBy("node", "other").agg(F.max("near").alias("near"), *[F.min(c).alias(c) for c in flags])
            .withColumn("place", F.row_number().over(order)).filter(F.col("place") <= k))


def _around(graph: DataFrame, nodes: DataFrame) -> DataFrame:
    """Each node's nearest neighbours in either direction with their vectors: node, others, vectors, limits.

    A limit is how near a new neighbour of that other must be to enter its list.
    """
    both = graph.select("node", "other", "near").union(graph.select("other", "node", "near"))
    limits = graph.groupBy(F.col("node").alias("other")).agg(
        F.when(F.count(F.lit(1)) < NEIGHBOURS, F.lit(-2.0)).otherwise(F.min("near")).cast("float").alias("limit"))
    others = nodes.select(F.col("node").alias("other"), "vector").join(limits, "other")
    return _nearest(both, 2 * NEIGHBOURS).select("node", "other").join(others, "other").groupBy("node").agg(
        F.collect_list("other").alias("others"), F.collect_list("vector").alias("vectors"), F.collect_list("limit").alias("limits"))


def _introduce(batches):
    """Edges between neighbours of one node that are near enough for either's list."""
    for batch in batches:
        found = []
        for others, vectors, limits in zip(*(batch.column(c) for c in ("others", "vectors", "limits"))):
            ids, limits = others.values.to_numpy(), limits.values.to_numpy()
            rows = _coarse(vectors.as_py())
            near = rows @ rows.T
            np.fill_diagonal(near, -2)
            i, j = np.nonzero(near > limits[:, None])
            found.append((ids[i], ids[j], near[i, j]))
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], names=["node", "other", "near"])


def build_graph(nodes: DataFrame, size: int) -> DataFrame:
    """The neighbour graph (node, other, near) of distinct vectors (node, vector of ``size`` bytes)."""
    graph = stored(_nearest(_start(nodes, size, nodes.count()), NEIGHBOURS).select("node", "other", "near"), "vector-graph")
    while True:
        found = _around(graph, nodes).mapInArrow(_introduce, EDGES)
        edges = graph.select("node", "other", "near", F.lit(False).alias("new")).union(found.withColumn("new", F.lit(True)))
        graph = stored(_nearest(edges, NEIGHBOURS, "new").select("node", "other", "near", "new"), "vector-graph")
        edges, new = graph.agg(F.count(F.lit(1)), F.count_if("new")).first()
        if new <= SETTLED * edges:
            return graph.drop("new")


def _ahead(batches):
    """Merge what each query has seen: its best WIDTH nodes, and which of them to expand next."""
    for batch in batches:
        rows = []
        for parts in batch.column("parts"):
            nodes, near, done = (parts.values.field(k).flatten().to_numpy(zero_copy_only=False) for k in ("nodes", "near", "done"))
            order = np.lexsort((~done, nodes, -near))
            _, first = np.unique(nodes[order], return_index=True)
            best = order[np.sort(first)[:WIDTH]]
            nodes, near, done = nodes[best], near[best], done[best]
            following = np.flatnonzero(~done)[:STEP]
            done[following] = True
            rows.append((nodes, near, done, nodes[following], near[-1] if len(nodes) == WIDTH else -2.0))
        if rows:
            types = (pa.list_(pa.int64()), pa.list_(pa.float32()), pa.list_(pa.bool_()), pa.list_(pa.int64()), pa.float32())
            columns = [pa.array(list(column), kind) for column, kind in zip(zip(*rows), types)]
            yield pa.RecordBatch.from_arrays([batch.column("query"), batch.column("vector"), *columns], names=[*SEEN])


def _visit(batches):
    """Compare each query with the neighbours of a node that it expands."""
    for batch in batches:
        nodes, near = [], []
        for vector, limit, others, vectors in zip(*(batch.column(c) for c in ("vector", "limit", "others", "vectors"))):
            found = _coarse(vectors.as_py()) @ _coarse([vector.as_py()])[0]
            good = found > limit.as_py()
            nodes.append(others.values.to_numpy()[good])
            near.append(found[good])
        yield pa.RecordBatch.from_arrays(
            [batch.column("query"), pa.array(nodes, pa.list_(pa.int64())), pa.array(near, pa.list_(pa.float32()))], names=["query", "nodes", "near"])


def _walk(graph: DataFrame, nodes: DataFrame, queries: DataFrame) -> DataFrame:
    """The nearest nodes seen by a walk from each query node: query, node and near.

    All that a query has seen is one row, so a step deals out only the nodes to expand and what they lead to.
    """
    spark = graph.sparkSession
    table = f"neighbour_lists_{uuid.uuid4().hex}"
    # Kept in buckets by node, the lists are not shuffled again in each step.
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    _around(graph, nodes).select("node", "others", "vectors").write.bucketBy(buckets, "node").saveAsTable(table)
    try:
        lists = spark.table(table)
        start = F.array("node")
        seen = stored(queries.select(
            F.col("node").alias("query"), "vector", start.alias("nodes"), F.array(F.lit(1.0).cast("float")).alias("near"),
            F.array(F.lit(True)).alias("done"), start.alias("next"), F.lit(-2.0).cast("float").alias("limit")), "vector-walk")
        while True:
            frontier = seen.select("query", "vector", "limit", F.explode("next").alias("node"))
            found = frontier.join(lists, "node").select("query", "vector", "limit", "others", "vectors").mapInArrow(
                _visit, "query long, nodes array<long>, near array<float>")
            parts = seen.select("query", "vector", "nodes", "near", "done").unionByName(
                found.withColumn("done", F.transform("nodes", lambda _: F.lit(False))), allowMissingColumns=True)
            merged = parts.groupBy("query").agg(F.max("vector").alias("vector"), F.collect_list(F.struct("nodes", "near", "done")).alias("parts"))
            seen = stored(merged.mapInArrow(_ahead, ", ".join(f"{c} {kind}" for c, kind in SEEN.items())), "vector-walk")
            if seen.filter(F.size("next") > 0).isEmpty():
                break
        return seen.select("query", F.explode(F.arrays_zip("nodes", "near")).alias("found")).select("query", "found.nodes", "found.near").toDF("query", "node", "near")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")


def nearest_neighbours(vectors: DataFrame, is_query, k: int) -> DataFrame:
    """The k nearest other rows of every row for which the column ``is_query`` holds.

    Returns query_id, rank (from 1), vec_id and score: the cosine in double
    precision.  Nearest first, equal scores by smaller vec_id.  The search is
    approximate: it can miss some of the nearest in the graph, never misstate a
    score.  Null and zero vectors, and those with null or non-finite components,
    take no part.  Equal vectors share one place in the graph.  Repeated rows
    with one vec_id and vector count once.
    """
    rows = stored(usable_vectors(vectors), "vectors")
    first = rows.first()
    size = len(first["embedding"]) if first else 1

    def shorten(batches):
        for pdf in batches:
            units = _unit(pdf["embedding"]) if len(pdf) else np.empty((0, size))
            top = np.abs(units).max(axis=1, keepdims=True, initial=1e-9)
            pdf["vector"] = [row.tobytes() for row in np.rint(units / top * 127).astype(np.int8)]
            yield pdf[["node", "vector"]]

    places = stored(rows.groupBy("embedding").agg(F.min("vec_id").alias("node")), "vector-places")
    nodes = stored(places.select("node", "embedding").mapInPandas(shorten, "node long, vector binary"), "vector-nodes")
    # Of equal vectors only the first few can be among the k nearest.
    members = rows.join(places, "embedding").select("node", "vec_id", "embedding")
    first_members = members.withColumn("place", F.row_number().over(W.partitionBy("node").orderBy("vec_id"))).filter(F.col("place") <= k + 1)
    asked = stored(members.filter(is_query).select("node", F.col("vec_id").alias("query_id"), F.col("embedding").alias("query_embedding")), "vector-queries")
    walked = _walk(build_graph(nodes, size), nodes, nodes.join(asked.select("node").distinct(), "node"))
    order = W.partitionBy("query").orderBy(F.desc("near"), "node")
    near = walked.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= 4 * k).select("query", "node")
    pairs = (near.join(first_members.select("node", "vec_id", "embedding"), "node")
             .join(asked.withColumnRenamed("node", "query"), "query").filter("vec_id != query_id"))

    def score(batches):
        for pdf in batches:
            if len(pdf):
                a, b = (np.stack([np.asarray(v, dtype=np.float64) for v in pdf[c]]) for c in ("query_embedding", "embedding"))
                pdf["score"] = (a * b).sum(axis=1) / np.sqrt((a * a).sum(axis=1)) / np.sqrt((b * b).sum(axis=1))
                yield pdf[["query_id", "vec_id", "score"]]

    scored = pairs.select("query_id", "vec_id", "query_embedding", "embedding").mapInPandas(score, "query_id long, vec_id long, score double")
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return scored.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
