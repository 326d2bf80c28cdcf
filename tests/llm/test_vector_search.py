"""Top-k search against all inner products; the vectors are made up for the test."""

import math
import random

import pytest
from pyspark.sql import functions as F

from salesmart.llm import vector_search

SCHEMA = "vec_id long, embedding array<float>, score long"


def made_up(n, width):
    rng = random.Random(n)
    centres = [[rng.gauss(0, 0.2) for _ in range(width)] for _ in range(5)]
    rows = [(i, [round(x + rng.gauss(0, 0.05), 3) for x in rng.choice(centres)]) for i in range(n)]
    rows += [(n, rows[1][1]), (n + 1, rows[1][1]), (n + 2, [0.0] * width), (n + 3, [0.5]), (2, rows[2][1])]
    odd = [(n + 4, None), (n + 5, [float("nan")] + [0.1] * 3), (n + 6, [None, 1.0]), (None, [1.0]), (n + 7, [math.inf])]
    return rows, odd


def plain(rows, k, divisor):
    vectors = {i: [math.floor(256 * float(x)) for x in v] for i, v in rows}
    out = set()
    for q in vectors:
        if q % divisor == 0:
            scores = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q)
            out |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)}
    return out


@pytest.mark.parametrize("n,width", [(400, 12), (3, 2)])
def test_matches_all_products(spark, monkeypatch, n, width):
    monkeypatch.setattr(vector_search, "BLOCK", 60)
    monkeypatch.setattr(vector_search, "GROUP", 150)
    monkeypatch.setattr(vector_search, "QUERIES", 30)
    monkeypatch.setattr(vector_search, "FEW", 6)
    rows, odd = made_up(n, width)
    frame = spark.createDataFrame([(i, v, 9) for i, v in rows + odd], SCHEMA)
    stored = [(r.vec_id, r.embedding) for r in frame.collect()][:len(rows)]
    got = vector_search.top_k(frame, F.col("vec_id") % 4 == 0).collect()
    assert {tuple(r) for r in got} == plain(stored, 5, 4)
    assert vector_search.top_k(frame.limit(0), F.col("vec_id") % 4 == 0).collect() == []
