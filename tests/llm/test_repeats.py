from __future__ import annotations

import hashlib

import pytest

from made_up import SCHEMA, made_up_documents, words
from topiclinks.llm.repeats import repeated_passages, without_repeats


def kept_words(docs: dict) -> dict:
    """Every window of 50 words of every document, against those of all smaller ids."""
    seen, kept = set(), {}
    for i in sorted(docs):
        w = words(docs[i])
        windows = [tuple(w[k:k + 50]) for k in range(len(w) - 49)]
        gone = {k + j for k, window in enumerate(windows) if window in seen for j in range(50)}
        kept[i] = [x for k, x in enumerate(w) if k not in gone]
        seen |= set(windows)
    return kept


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_matches_brute_force(spark, seed):
    rows = made_up_documents(seed, 120)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    want = kept_words({r[0]: r[1] for r in rows})
    every, changed = repeated_passages(docs)
    lost = {r.id: r for r in changed.collect()}
    assert every.count() == len(rows)
    for r in every.collect():
        text = words(lost[r.id].text) if r.id in lost else None
        assert (lost[r.id].n_removed if r.id in lost else 0) == r.n_words - len(want[r.id])
        assert text is None or text == want[r.id]
        if r.id not in lost:
            assert r.digest == hashlib.sha256(" ".join(want[r.id]).encode()).digest()


def test_stage(documents, no_documents):
    got = without_repeats(documents)
    assert got.columns == documents.columns
    before = {r.doc_id: r.text for r in documents.collect()}
    want = kept_words(before)
    for r in got.collect():
        assert words(r.text) == want[r.doc_id]
        if len(want[r.doc_id]) == len(words(before[r.doc_id])):
            assert r.text == before[r.doc_id]
    assert without_repeats(no_documents).count() == 0


def test_repeated_and_missing_ids(spark):
    text = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (2, "x " + text + " y")], "doc_id long, text string")
    assert sorted(((r.doc_id, r.text) for r in without_repeats(docs).collect()), key=str) == sorted(
        [(1, text), (1, text), (None, text), (2, "x  y")], key=str)
