import math
import random

from playbill.llm.topk import top_k, whole_components

SCHEMA = "vec_id long, embedding array<float>, score string"


def test_equals_brute_force(spark):
    draw = random.Random(4)
    rows = [(i, [draw.gauss(0, 0.3) for _ in range(6)]) for i in range(300)]
    rows += [(300 + i, rows[8][1]) for i in range(30)]  # ties
    rows += [(400, None), (401, [0.1, None, 0.0]), (402, [float("nan")] * 6), (403, [math.inf] * 6), (404, [])]
    vectors = spark.createDataFrame([(i, v, "x") for i, v in rows], SCHEMA)
    vectors = vectors.select("vec_id", "score", whole_components("embedding").alias("components"))
    known = {r["vec_id"]: r["components"] for r in vectors.collect() if r["components"]}
    assert len(known) == 330
    for kwargs in ({}, {"block_rows": 40, "query_rows": 7}):
        found = top_k(vectors, vectors.where("vec_id % 10 = 0"), **kwargs).collect()
        expected = []
        for q in (i for i in known if i % 10 == 0):
            scores = sorted((-sum(a * b for a, b in zip(known[q], v)), i) for i, v in known.items() if i != q)
            expected += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:10])]
        assert sorted(map(tuple, found)) == sorted(expected)


def test_fewer_than_k_and_empty(spark):
    rows = spark.createDataFrame([(1, [1, 2]), (2, [3, 4]), (3, [5])], "vec_id long, components array<long>")
    assert [tuple(r) for r in top_k(rows, rows.where("vec_id = 1")).collect()] == [(1, 1, 2, 11)]
    assert top_k(rows.limit(0), rows).count() == 0
