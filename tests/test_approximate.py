"""Approximate queries stay within their stated error against exact answers."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from topiclinks.tablequeries import linkgraph, texts


def test_distinct_linkers_within_tolerance(spark, sf001):
    approx = linkgraph.approx_distinct_linkers(spark, sf001)
    exact = linkgraph.drop_unresolved(spark, sf001).groupBy("dst").agg(F.countDistinct("src").alias("exact"))
    joined = approx.join(exact, "dst", "full")
    ok = ((F.col("exact") < 40) & (F.abs(F.col("linkers") - F.col("exact")) <= 2)) | \
        (F.abs(F.col("linkers") - F.col("exact")) <= 0.05 * F.col("exact"))
    assert joined.where(F.col("linkers").isNull() | F.col("exact").isNull() | ~ok).count() == 0


def test_inlink_quantiles_within_rank_tolerance(spark, sf001):
    degrees = sorted(r.in_degree for r in linkgraph.degree_table(spark, sf001).collect())
    n = len(degrees)
    got = {r.p: r.in_degree for r in linkgraph.approx_inlink_quantiles(spark, sf001).collect()}
    assert sorted(got) == [0.5, 0.9, 0.99, 0.999]
    for p, value in got.items():
        ranks = [i + 1 for i, v in enumerate(degrees) if v == value]
        assert ranks, value
        lo, hi = p * n - 0.01 * n, p * n + 0.01 * n
        assert ranks[0] <= hi and ranks[-1] >= lo


def test_link_suggestions_find_nearly_all_of_the_best(spark, sf001):
    """Against all pairs of articles: true similarities, no linked pair, no gap, and at least 90 percent of the ten best."""
    articles = {r.page_id for r in linkgraph.filter_pages(spark, sf001).where("page_is_redirect = 0").collect()}
    entries = [r for r in texts.tfidf(spark, sf001).collect() if r.page_id in articles]
    pages, terms = ({x: i for i, x in enumerate(sorted({getattr(r, name) for r in entries}))} for name in ("page_id", "term_id"))
    matrix = np.zeros((len(pages), len(terms)))
    for r in entries:
        matrix[pages[r.page_id], terms[r.term_id]] = r.weight
    exact = matrix @ matrix.T
    np.fill_diagonal(exact, 0)
    for r in linkgraph.drop_unresolved(spark, sf001).collect():
        if r.src in pages and r.dst in pages:
            exact[pages[r.src], pages[r.dst]] = 0

    got = defaultdict(dict)
    for r in texts.suggest_links(spark, sf001).collect():
        got[r.page_id][r.rank] = (r.similarity, r.suggestion)
        assert r.similarity == pytest.approx(exact[pages[r.page_id], pages[r.suggestion]], abs=1e-9) and r.similarity > 0
    wanted = found = 0
    for page_id, i in pages.items():
        best, mine = np.sort(exact[i][exact[i] > 0])[::-1][:10], got[page_id]
        assert sorted(mine) == list(range(1, len(mine) + 1))
        assert [mine[k] for k in sorted(mine)] == sorted(mine.values(), key=lambda x: (-x[0], x[1]))
        wanted += len(best)
        found += sum(similarity >= best[-1] - 1e-9 for similarity, _ in mine.values())
    assert wanted and found >= 0.9 * wanted
    print(f"{found / wanted:.4f} of {wanted} best suggestions found")
