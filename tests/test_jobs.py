"""Jobs of several stages: restarts after any stage, saved topic models, corpus files and label files as input."""

from __future__ import annotations

import numpy as np
import pytest

from topiclinks.operators import text, topics

SMALL = {"min_df": 1, "max_df": 1.0}


def _articles(spark, first=1, n=30):
    """Made-up articles of 60 words, from one of three word groups each."""
    rng = np.random.default_rng(first)
    groups = [[f"{g}word{chr(97 + i)}" for i in range(8)] for g in ("sea", "sky", "ore")]
    rows = [(i, 0, f"Doc {i}", None, " ".join(rng.choice(groups[i % 3], size=60))) for i in range(first, first + n)]
    return spark.createDataFrame(rows, "page_id long, ns int, title string, redirect_title string, text string")


class Stop(Exception):
    pass


def test_vectors_have_no_entries_without_terms(spark):
    kept = text.kept_articles(_articles(spark, n=3))
    vocab = text.prune_vocabulary(text.build_vocabulary(kept), 3, min_df=100)
    vectors = topics.tfidf_vectors(kept, vocab, 3)
    assert vectors.count() == 3 and topics.vector_entries(vectors).isEmpty()
