from __future__ import annotations

import itertools
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from made_up import words
from topiclinks.llm import near_duplicates as module
from topiclinks.llm.components import components
from topiclinks.llm.near_duplicates import keep_one_of_each, likely_among, near_duplicates, probability_jaccard, signatures


def shingles(text: str) -> Counter:
    w = words(text)
    return Counter(tuple(w[i:i + 5]) for i in range(max(len(w) - 4, bool(w))))


def similarity(a: Counter, b: Counter) -> float:
    """The defining double sum."""
    return sum(1 / sum(max(a[e] / a[d], b[e] / b[d]) for e in a | b) for d in a & b)


def classes(links: list, nodes: list) -> dict:
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n
    for a, b in links:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {n: root(n) for n in nodes}


def test_probability_jaccard():
    rng = random.Random(2)
    for _ in range(50):
        a, b = (Counter({i: rng.randint(1, 5) for i in range(12) if rng.random() < 0.6}) for _ in range(2))
        x, y = (np.array(sorted(c.items()), np.int64).reshape(-1, 2).T for c in (a, b))
        assert probability_jaccard(x[0], x[1], y[0], y[1]) == pytest.approx(similarity(a, b))


def test_signatures_estimate_it():
    rng = random.Random(4)
    a = Counter({i: rng.randint(1, 6) for i in range(150)})
    b = Counter({i: a[i] if rng.random() < 0.8 else rng.randint(1, 6) for i in range(20, 170)})
    text = np.repeat([0, 1], [len(a), len(b)])
    item = np.array([*a, *b], np.uint64) + np.uint64(10**9)
    signature = signatures(text, item, np.array([*a.values(), *b.values()]), 2, 1 << 14)
    assert np.mean(signature[0] == signature[1]) == pytest.approx(similarity(a, b), abs=0.02)


def test_components(spark):
    rng = random.Random(5)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(150)] + [(i, i + 1) for i in range(400, 460)] + [(500, i) for i in range(501, 560)]
    want = classes(links, sorted({n for link in links if link[0] != link[1] for n in link}))
    assert {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()} == want


def test_classes_match_all_pairs(spark, documents, no_documents):
    rng = random.Random(6)
    base = [f"w{i}" for i in range(150)]
    # Each differs from the base in four places, and so from the others in eight: linked through the base alone.
    cloud = [(1000 + i, " ".join(f"c{i}x{k}" if k in spots else w for k, w in enumerate(base))) for i in range(25) for spots in [rng.sample(range(5, 145), 2)]]
    docs = {r.doc_id: r.text for r in documents.collect()} | dict(cloud) | {2000: " ".join(base)}
    table = spark.createDataFrame(list(docs.items()), "doc_id long, text string")
    sets = {i: shingles(t) for i, t in docs.items() if t is not None}
    links = [(i, j) for i, j in itertools.combinations(sets, 2) if docs[i] == docs[j] or (
        len(sets[i] & sets[j]) > 0.3 * min(len(sets[i]), len(sets[j])) and similarity(sets[i], sets[j]) >= 0.8)]
    got = {r.doc_id: r.class_id for r in near_duplicates(table).collect()}
    assert got == classes(links, list(docs))
    kept = keep_one_of_each(documents)
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.collect()} == {got[i] for i in got if i < 1000}
    assert near_duplicates(no_documents).count() == 0


def filled_in_forms(n: int, n_pairs: int) -> list[tuple[int, str]]:
    """Texts of one form, 0.78 similar to each other; the first ones are pairs of similarity 0.83."""
    form = [f"w{i}" for i in range(154)]
    return [(i, " ".join(form + [f"p{i // 2}x{k}" if i < 2 * n_pairs and k < 5 else f"t{i}x{k}" for k in range(21)])) for i in range(n)]


def test_pairs_among_many_that_just_miss(spark):
    got = near_duplicates(spark.createDataFrame(filled_in_forms(300, 20), "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in got} == {i: i - i % 2 if i < 40 else i for i in range(300)}


def test_all_blocks_of_a_large_bucket_meet(spark, monkeypatch):
    monkeypatch.setattr(module, "BLOCK_TEXTS", 4)
    got = near_duplicates(spark.createDataFrame(filled_in_forms(300, 20), "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in got} == {i: i - i % 2 if i < 40 else i for i in range(300)}


def test_missing_ids(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, "a b"), (3, "a b"), (3, "a b"), (4, "a b"), (5, None), (6, None)], "doc_id long, text string")
    assert sorted(map(tuple, near_duplicates(docs).collect()), key=str) == sorted([(None, None)] * 2 + [(3, 3)] * 2 + [(4, 3), (5, 5), (6, 6)], key=str)
    assert sorted((r.doc_id for r in keep_one_of_each(docs).collect()), key=str) == sorted([None, None, 3, 5, 6], key=str)


def test_rows_without_candidates_are_told_apart(spark):
    rows = spark.range(20000).withColumn("text", F.lit("x"))
    found = {r.id for r in likely_among(rows, rows.where("id % 10 = 3").select(F.col("id").alias("_node"))).collect()}
    assert {i for i in range(20000) if i % 10 == 3} <= found and len(found) < 2200
    assert likely_among(rows, rows.where("false").select(F.col("id").alias("_node"))).isEmpty()
