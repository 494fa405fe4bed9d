"""Invariants of the fitted models: PIC recovers planted cliques, k-means and LDA obey their laws."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from topiclinks.operators import  text, topics
from topiclinks.operators.pagerank import pagerank
from topiclinks.plans import kmeans_job


@pytest.mark.parametrize("seed", [1, 2])
def test_pagerank_matches_dense_solution(spark, seed):
    rng = np.random.default_rng(seed)
    n = 40
    edges = [(int(a), int(b)) for a, b in zip(rng.integers(0, 30, 120), rng.integers(0, n - 5, 120) ** 2 // n)]
    edges += [edges[0]] * 3 + [(7, 7)]
    walk = np.zeros((n, n))
    for a, b in edges:
        walk[b, a] += 1
    out = walk.sum(axis=0)
    walk = np.where(out > 0, walk / np.maximum(out, 1), 1 / n)
    want = np.linalg.solve(np.eye(n) - 0.85 * walk, np.full(n, 0.15 / n))
    pages = spark.range(n).select(F.col("id").alias("page_id"))
    got = {r.page_id: r.score for r in pagerank(pages.unionAll(pages), spark.createDataFrame(edges, "src long, dst long")).collect()}
    assert len(got) == n and sum(got.values()) == pytest.approx(1, abs=1e-6)
    assert [got[i] for i in range(n)] == pytest.approx(want, rel=1e-4)


def test_the_kmeans_job_returns_every_run_with_its_silhouette(spark, tmp_path):
    rng = np.random.default_rng(3)
    points = [(i, [float(x) for x in rng.normal(i % 3 * 10, 1, 2)]) for i in range(60)]
    features = spark.createDataFrame(points, "page_id long, w array<double>").select("page_id", array_to_vector("w").alias("features"))
    run = kmeans_job.run(features, str(tmp_path / "job"), ks=(3, 2))
    labels = {(r.k, r.page_id): r.cluster for r in run.labels.collect()}
    assert len(labels) == 120
    assert all(len({labels[3, i] for i in range(g, 60, 3)}) == 1 for g in range(3)) and len({labels[3, i] for i in range(3)}) == 3
    scores = {r.k: (r.points, r.silhouette) for r in run.silhouettes.collect()}
    assert set(scores) == {2, 3} and scores[3][0] == 60 and scores[3][1] > 0.9 > scores[2][1]


def _planted_corpus(spark):
    rng = np.random.default_rng(7)
    groups = [["apple", "banana", "cherry", "grape", "melon"], ["engine", "wheel", "brake", "gear", "piston"],
              ["violin", "cello", "flute", "oboe", "harp"]]
    rows = []
    for i in range(60):
        words = list(rng.choice(groups[i % 3], size=30))
        rows.append((i + 1, f"Doc {i}", words))
    return spark.createDataFrame(rows, "page_id bigint, title string, tokens array<string>")


def test_lda_laws_and_top_terms(spark):
    kept = _planted_corpus(spark)
    vocab = text.prune_vocabulary(text.build_vocabulary(kept), 60, min_df=1, max_df=1.0, size=100).persist()
    vectors = topics.tfidf_vectors(kept, vocab, 60).persist()
    model = topics.fit_topics(vectors, 60, k=3, passes=10, seed=1)
    terms = topics.topic_terms(model)
    sums = terms.groupBy("topic").agg(F.sum("weight").alias("s"), F.count(F.lit(1)).alias("n"),
                                      F.min("weight").alias("m")).collect()
    assert len(sums) == 3
    for r in sums:
        assert r.s == pytest.approx(1.0, abs=1e-6) and r.n == 15 and r.m > 0
    mix = topics.document_topics(model, vectors)
    agg = mix.groupBy("page_id").agg(F.sum("prob").alias("s"), F.min("prob").alias("m"),
                                     F.count(F.lit(1)).alias("n")).collect()
    assert all(r.s <= 1 + 1e-6 and r.m >= 0.01 for r in agg)
    top = topics.top_terms(terms, vocab, n=5).orderBy("topic", "rank").collect()
    assert len(top) == 15
    for t in range(3):
        ws = [r.weight for r in top if r.topic == t]
        assert ws == sorted(ws, reverse=True)


def test_each_pass_uses_every_document_once(spark):
    kept = _planted_corpus(spark)
    vocab = text.prune_vocabulary(text.build_vocabulary(kept), 60, min_df=1, max_df=1.0, size=100)
    vectors = topics.tfidf_vectors(kept, vocab, 60)
    for passes, batch_size in ((1, 7), (3, 25), (2, 1000)):
        assert topics.fit_topics(vectors, 60, k=3, passes=passes, batch_size=batch_size).docs_used == 60 * passes


def test_topic_weights_reach_the_driver_once(spark, monkeypatch):
    kept = _planted_corpus(spark)
    vectors = topics.tfidf_vectors(kept, text.prune_vocabulary(text.build_vocabulary(kept), 60, min_df=1, max_df=1.0, size=100), 60)
    collected, whole = [], type(vectors).toArrow
    monkeypatch.setattr(type(vectors), "toArrow", lambda df: collected.append(df.columns) or whole(df))
    topics.fit_topics(vectors, 60, k=3, batch_size=20)
    assert len(collected) == 1


def test_topics_recover_planted_groups(spark):
    """Documents are made of words of one of three groups, so each group must become one topic."""
    kept = _planted_corpus(spark)
    vocab = text.prune_vocabulary(text.build_vocabulary(kept), 60, min_df=1, max_df=1.0, size=100)
    vectors = topics.tfidf_vectors(kept, vocab, 60).persist()
    model = topics.fit_topics(vectors, 60, k=3, passes=10, seed=1, batch_size=20)
    best = {r.page_id: int(max(range(3), key=lambda t: r.weights[t])) for r in topics.topic_mixtures(model, vectors).collect()}
    assert len({(page_id - 1) % 3 * 3 + topic for page_id, topic in best.items()}) == 3 and len(set(best.values())) == 3
