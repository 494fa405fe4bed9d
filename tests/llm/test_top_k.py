from __future__ import annotations

import random

import numpy as np
import pytest

from topiclinks.llm import top_k


def test_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(top_k, "CANDIDATES", 64)
    monkeypatch.setattr(top_k, "QUERIES", 8)
    rng = random.Random(3)
    rows = {i: [rng.randint(-40, 40) * (rng.random() < 0.8) for _ in range(6)] for i in range(300)}
    rows |= {i: rows[7] for i in range(300, 360)} | {400: [0] * 6, 401: [1, 2], 402: [3, 4], 403: [5]}
    table = spark.createDataFrame([*rows.items(), (7, rows[7]), (500, None), (501, [1, None]), (None, [1, 2])], "vec_id long, vector array<long>")
    got: dict = {}
    for r in top_k.top_matches(table, table.where("vec_id % 20 = 0 or vec_id > 400"), 5).collect():
        got.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    for q in [i for i in rows if i % 20 == 0 or i > 400]:
        scores = sorted((-sum(a * b for a, b in zip(rows[q], v)), i) for i, v in rows.items() if i != q and len(v) == len(rows[q]))
        want = {k + 1: (i, -s) for k, (s, i) in enumerate(scores[:5])}
        assert got.get(q, {}) == want


def test_empty(spark):
    none = spark.createDataFrame([], "vec_id long, vector array<long>")
    assert top_k.top_matches(none, none).count() == 0


@pytest.mark.parametrize("largest", [3, 1 << 29])  # many equal scores; scores too large for exact floating-point numbers
def test_block_of_queries_matches_brute_force(largest, monkeypatch):
    monkeypatch.setattr(top_k, "TOGETHER", 8)
    draw = np.random.default_rng(5)
    vectors, ids = draw.integers(-largest, largest + 1, (400, 3)), draw.permutation(400)
    at, found, scores = top_k.best_matches(vectors, ids, vectors[:20], ids[:20], 5)
    want = [(q, i, -s) for q in range(20) for s, i in sorted((-int(v @ vectors[q]), int(i)) for v, i in zip(vectors, ids) if i != ids[q])[:5]]
    assert sorted(zip(at.tolist(), found.tolist(), scores.tolist())) == sorted(want)
