from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from topiclinks.functions import wikilinks
from topiclinks.operators.anchors import anchor_dictionary
from topiclinks.operators.categories import category_agreement
from topiclinks.operators.linked_texts import link_text_similarity, linked_similarities

ARTICLES = "page_id long, ns int, title string, redirect_title string, text string"


def test_wordings_mean_articles(spark):
    # Articles made up for the test.
    rows = [(1, 0, "Red fox", None, "[[blue_ whale|The  Whale]] [[Blue whale#Size]] <!-- [[Blue whale]] --> [[Whales|the whale]] [[Nowhere]] [[Blue whale|]]"),
            (2, 0, "Blue whale", None, "[[red fox]] [[Old whales|x]] [[a|b|c]]"), (3, 0, "Whales", "blue whale#All", "#REDIRECT [[Blue whale]]"),
            (4, 0, "Old whales", "Whales", "#REDIRECT [[Whales]]"), (5, 0, "Hidden", None, None), (5, 0, "Hidden", None, None)]
    found = {(r.wording, r.page_id, r.links, r.share) for r in anchor_dictionary(spark.createDataFrame(rows + rows[:1], ARTICLES)).collect()}
    assert found == {("the whale", 2, 2, 1.0), ("blue whale#size", 2, 1, 1.0), ("red fox", 1, 1, 1.0)}
    assert anchor_dictionary(spark.createDataFrame([], ARTICLES)).count() == 0


def test_categories_of_a_text(spark):
    text = "[[Category:big_cats|Lion]] [[category: Big  cats ]] [[CATEGORY:]] <!-- [[Category:Hidden]] --> [[:Category:Linked]] [[Category:éclairs]]"
    assert spark.range(1).select(wikilinks.categories(F.lit(text))).first()[0] == ["Big cats", "Éclairs"]


def test_agreement_of_planted_categories(spark):
    members = spark.createDataFrame([(i, f"c{i % 2}") for i in range(6)] + [(0, "alone")], "page_id long, category string")
    labels = spark.createDataFrame([("same", i, i % 2) for i in range(6)] * 2 + [("one", i, 7) for i in range(6)] + [("none", 99, 0), ("single", 1, 0)],
                                   "run string, page_id long, cluster int")
    found = {r.run: tuple(r)[1:] for r in category_agreement(labels, members).collect()}
    assert found == {"same": (6, 6, 1.0, 0.4, 2.5), "one": (6, 6, 1.0, 1.0, 1.0), "none": (0, 0, None, None, None), "single": (1, 0, None, None, None)}


def test_similarity_to_linked_and_to_all(spark):
    from pyspark.ml.linalg import Vectors
    rng = np.random.default_rng(5)
    dense = rng.random((8, 12)) * (rng.random((8, 12)) < 0.5)
    dense[3] = 0
    vectors = spark.createDataFrame([(i, Vectors.sparse(12, {int(t): float(v[t]) for t in np.flatnonzero(v)})) for i, v in enumerate(dense)], ["page_id", "features"])
    links = [(0, i) for i in range(8)] + [(1, 2), (1, 2), (2, 2), (3, 1), (5, 3), (5, 6)]
    products = dense @ dense.T
    rows = link_text_similarity(vectors, spark.createDataFrame(links, "src long, dst long")).collect()
    assert len(rows) == 8
    for r in rows:
        near = sorted({b for a, b in links if a == r.page_id != b})
        assert r.neighbours == len(near)
        assert (r.linked_similarity is None) if not near else np.isclose(r.linked_similarity, products[r.page_id, near].mean())
        assert np.isclose(r.mean_similarity, np.delete(products[r.page_id], r.page_id).mean())
    only = link_text_similarity(vectors.where("page_id = 1"), spark.createDataFrame([], "src long, dst long")).first()
    assert tuple(only) == (1, 0, None, None)


def test_groups_of_articles_find_every_link(spark):
    """A text goes to each group once, however many links it has, and no link between groups is lost."""
    rng = np.random.default_rng(8)
    dense = rng.random((30, 20)) * (rng.random((30, 20)) < 0.4)
    texts = spark.createDataFrame([(i * 7, [int(t) for t in np.flatnonzero(v)], [float(w) for w in v[v > 0]]) for i, v in enumerate(dense)],
                                  "page_id long, terms array<int>, weights array<double>")
    links = [(a, b) for a in range(30) for b in range(30) if a != b and (b == 4 or rng.random() < 0.2)]
    expected = {a * 7: sum(dense[a] @ dense[b] for s, b in links if s == a) for a in {a for a, _ in links}}
    pairs = spark.createDataFrame([(a * 7, b * 7) for a, b in links], "page_id long, linked long")
    for group_size in (7, 1000):
        found = {r.page_id: r.similarity for r in linked_similarities(texts, pairs, group_size).collect()}
        assert found.keys() == expected.keys() and all(np.isclose(found[a], expected[a]) for a in expected)
