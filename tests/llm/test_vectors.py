import numpy as np

from fleetlens.llm.neighbours import _walk, nearest_neighbours
from pyspark.sql import functions as F

SCHEMA = "vec_id long, embedding array<float>, node string, query int"


def _rows(count):
    """Made-up vectors around a few centres, with equal ones, others that are multiples, and unusable ones."""
    rng = np.random.default_rng(3)
    points = (rng.standard_normal((20, 16))[rng.integers(0, 20, count)] + 0.6 * rng.standard_normal((count, 16))).astype(np.float32)
    points[100:120] = points[100]
    points[121] = 2 * points[120]
    rows = [(i, [float(x) for x in v], "a", 1) for i, v in enumerate(points)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15]
    return points, rows + rows[:3] + [(10_000 + 50 * i, v, None, None) for i, v in enumerate(odd)] + [(None, rows[0][1], "a", 1)]


def test_search_against_all_vectors(spark):
    points, rows = _rows(1500)
    found = nearest_neighbours(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 50 == 0, 5).collect()
    units = points.astype(float) / np.linalg.norm(points.astype(float), axis=1, keepdims=True)
    by_query = {}
    for row in sorted(found, key=lambda r: (r.query_id, r.rank)):
        assert abs(row.score - units[row.query_id] @ units[row.vec_id]) < 1e-9
        by_query.setdefault(row.query_id, []).append(row)
    assert set(by_query) == set(range(0, 1500, 50))
    hits = 0
    for query, rows in by_query.items():
        assert [r.rank for r in rows] == [1, 2, 3, 4, 5]
        assert [(-r.score, r.vec_id) for r in rows] == sorted((-r.score, r.vec_id) for r in rows)
        near = units @ units[query]
        near[query] = -2
        hits += sum(r.score >= np.sort(near)[-5] - 1e-9 for r in rows)
    assert hits >= 0.9 * 5 * len(by_query)
    assert [r.vec_id for r in by_query[100]] == [101, 102, 103, 104, 105]


def test_few_or_no_vectors(spark):
    rows = [(0, [1.0, 0.0], "a", 1), (1, [1.0, 1.0], "a", 1), (2, [0.0, 1.0], "a", 1)]
    found = nearest_neighbours(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0, 5)
    assert [(r.query_id, r.rank, r.vec_id) for r in found.orderBy("rank").collect()] == [(0, 1, 1), (0, 2, 2)]
    for some in ([], rows[:1]):
        assert nearest_neighbours(spark.createDataFrame(some, SCHEMA), F.col("vec_id") == 0, 5).collect() == []


def test_search_goes_on_to_the_end_of_a_chain(spark):
    angles = np.arange(12) / 8
    vectors = np.rint(127 * np.stack([np.cos(angles), np.sin(angles)], axis=1)).astype(np.int8)
    nodes = spark.createDataFrame([(i, bytearray(v.tobytes())) for i, v in enumerate(vectors)], "node long, vector binary")
    graph = spark.createDataFrame([(i, j, float(np.cos(angles[1]))) for i in range(12) for j in (i - 1, i + 1) if 0 <= j < 12],
                                  "node long, other long, near float")
    assert {r.node for r in _walk(graph, nodes, nodes.filter("node = 0")).collect()} == set(range(12))
