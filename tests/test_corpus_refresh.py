from __future__ import annotations

import itertools
import math
import random

import pytest

from topiclinks.operators import text
from topiclinks.plans import corpus_refresh, text_corpus

ARTICLES = "page_id long, ns int, title string, redirect_title string, text string"


def _articles(seed: int, ids) -> list[tuple]:
    """Articles made up for the test, from few words."""
    return [(i, 0, f"Page {i}", None, " ".join(random.Random(seed * 1000 + i).choices(["red", "blue", "green", "grey", "pink", "teal", "gold"][i % 4:], k=60))) for i in ids]


def _entries(corpus) -> dict:
    return {(r.page_id, r.term_id): r.weight for r in corpus.tfidf.collect()}


def test_refresh_cleans_only_changes_and_equals_a_new_corpus(spark, tmp_path, monkeypatch):
    old, edited = _articles(1, range(12)), _articles(2, range(3))
    new = edited + old[3:10] + _articles(1, [20, 21]) + [(30, 0, "Short", None, "few words"), (5, 0, "Page 5", None, old[5][4])]
    tables = [spark.createDataFrame(rows, ARTICLES) for rows in (old, new)]
    limits = {"min_df": 1, "max_df": 0.9}
    corpus_refresh.refresh(tables[0], f"{tmp_path}/1", **limits)
    cleaned = []
    strip = text.strip_markup
    monkeypatch.setattr(text, "strip_markup", lambda docs: cleaned.extend(r.page_id for r in docs.select("page_id").collect()) or strip(docs))
    second = corpus_refresh.refresh(tables[1], f"{tmp_path}/2", f"{tmp_path}/1", **limits)
    assert sorted(cleaned) == [0, 1, 2, 20, 21, 30]
    changes = {r.change: r["count"] for r in spark.read.parquet(f"{tmp_path}/2/changes/attempt-*").groupBy("change").count().collect()}
    assert changes == {"new": 3, "edited": 3, "deleted": 2, "unchanged": 7}
    cleaned.clear()
    again = corpus_refresh.refresh(tables[1], f"{tmp_path}/3", f"{tmp_path}/2", **limits)
    assert cleaned == []
    monkeypatch.undo()
    whole = _entries(text_corpus.build(tables[1], f"{tmp_path}/whole", **limits))
    assert whole and _entries(second) == pytest.approx(whole) and _entries(again) == pytest.approx(whole)


def test_refresh_with_an_empty_vocabulary(spark, tmp_path):
    none = corpus_refresh.refresh(spark.createDataFrame([], ARTICLES), f"{tmp_path}/1")
    assert none.tfidf.count() == 0
    few = corpus_refresh.refresh(spark.createDataFrame(_articles(1, range(3)), ARTICLES), f"{tmp_path}/2", f"{tmp_path}/1")
    assert few.n_docs == 3 and few.tfidf.count() == 0
