"""Top-k results against scoring every pair."""

from __future__ import annotations

import math
import random

import pytest

import votecast.llm.vector_search as vs


def brute_force(rows, asked, k):
    def whole(v):
        if v is None or not v or any(x is None or not math.isfinite(x) for x in v):
            return None
        return [math.floor(256 * x) for x in v]

    points = [(i, w) for i, v in rows if (w := whole(v)) and i is not None]
    out = []
    for q, w in points:
        if asked(q):
            best = sorted((-sum(a * b for a, b in zip(w, v)), i) for i, v in points if i != q and len(v) == len(w))[:k]
            out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(best)]
    return sorted(out)


@pytest.mark.parametrize("shard_rows", [25_000, 300])
def test_matches_brute_force(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(vs, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(vs, "BLOCK_ROWS", 20)
    rng = random.Random(1)
    rows = [(i, [float(rng.gauss(0, 1)) for _ in range(6)]) for i in range(1000)]
    rows += [(1000 + i, rows[i % 3][1]) for i in range(200)]
    rows += [(2000, None), (2001, [1.0, None]), (2002, [float("nan")] * 6), (2003, []), (None, [1.0] * 6), (2050, [1.0, 2.0]),
             (2100, [2.0, 1.0]), (2150, [1e6] * 3), (2200, [-9e5, 1e6, 2.0])]
    vectors = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<double>, score int")
    got = sorted(map(tuple, vs.top_inner_products(vectors, vectors.where("vec_id % 50 = 0")).collect()))
    assert got == brute_force(rows, lambda i: i % 50 == 0, 5)


def test_large_components(spark):
    rows = [(0, [2.0**20, 1.0]), (50, [1.1e7, -3.0]), (51, [-8e6, 8e6]), (52, [0.5, 2.0**23]), (53, [1.0, 2.0])]
    # Their scores with themselves need more than 64 bits.
    beyond = [(100, [1e7, 1e7]), (101, [1e300, 0.0])]
    vectors = spark.createDataFrame(rows + beyond, "vec_id long, embedding array<double>")
    got = sorted(map(tuple, vs.top_inner_products(vectors, vectors.where("vec_id % 50 = 0")).collect()))
    assert got == brute_force(rows, lambda i: i % 50 == 0, 5)


def test_empty_table(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert vs.top_inner_products(none, none).count() == 0
