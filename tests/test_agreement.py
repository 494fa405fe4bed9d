"""Agreement scores on worked examples, against brute force, and under relabelling."""

from __future__ import annotations

import itertools
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from topiclinks.operators import agreement

GOLDEN = [
    # T, L, MI, homogeneity, completeness, V, NMI geometric, AMI max, ARI
    ([0, 0, 0, 1, 1, 1], [0, 0, 1, 1, 2, 2], 0.462098, 0.666667, 0.420620, 0.515804, 0.529541, 0.225042, 0.242424),
    ([0, 0, 1, 1], [1, 1, 0, 0], 0.693147, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0),
    ([0, 0, 1, 1], [0, 1, 0, 1], 0.0, 0.0, 0.0, 0.0, 0.0, -0.5, -0.5),
]


def labels_df(spark, t, l, text_run="t", link_run="l"):
    rows = [(text_run, i, c) for i, c in enumerate(t)] + [(link_run, i, c) for i, c in enumerate(l)]
    return spark.createDataFrame(rows, "run string, page_id bigint, cluster int")


def scores_of(spark, t, l, **kw):
    return agreement.pair_scores(labels_df(spark, t, l), "t", "l", **kw).first().asDict()


@pytest.mark.parametrize("t,l,mi,h,c,v,nmi,ami,ari", GOLDEN)
def test_golden_scores(spark, t, l, mi, h, c, v, nmi, ami, ari):
    s = scores_of(spark, t, l)
    for key, want in (("mi", mi), ("homogeneity", h), ("completeness", c), ("v_measure", v), ("nmi", nmi),
                      ("ami", ami), ("adjusted_rand", ari)):
        assert s[key] == pytest.approx(want, abs=1e-6), key
    assert s["pages"] == len(t)


def test_ami_arithmetic_mean(spark):
    s = scores_of(spark, [0, 0, 0, 1, 1, 1], [0, 0, 1, 1, 2, 2], ami_average="arithmetic")
    assert s["ami"] == pytest.approx(0.298792, abs=1e-6)


def test_no_shared_pages_gives_nulls(spark):
    labels = spark.createDataFrame([("t", 1, 0), ("l", 2, 0)], "run string, page_id bigint, cluster int")
    s = agreement.pair_scores(labels, "t", "l").first()
    assert s.pages == 0 and s.nmi is None and s.ami is None


def test_single_clusters_score_one(spark):
    s = scores_of(spark, [3, 3, 3], [7, 7, 7])
    assert s["nmi"] == 1.0 and s["ami"] == 1.0 and s["adjusted_rand"] == 1.0 and s["v_measure"] == 1.0


def _emi_brute(t, l):
    """Expected MI by averaging over all permutations of one labelling."""
    n = len(t)
    total = 0.0
    perms = list(itertools.permutations(range(n)))
    for p in perms:
        total += _mi(t, [l[i] for i in p])
    return total / len(perms)


def _mi(t, l):
    n = len(t)
    cells, a, b = {}, {}, {}
    for x, y in zip(t, l):
        cells[(x, y)] = cells.get((x, y), 0) + 1
        a[x] = a.get(x, 0) + 1
        b[y] = b.get(y, 0) + 1
    return sum(c / n * math.log(n * c / (a[x] * b[y])) for (x, y), c in cells.items())


def test_ami_matches_permutation_average(spark):
    t, l = [0, 0, 1, 1, 1, 2], [0, 1, 1, 0, 2, 2]
    emi = _emi_brute(t, l)
    mi = _mi(t, l)

    def h(x):
        n = len(x)
        return -sum(x.count(v) / n * math.log(x.count(v) / n) for v in set(x))

    want = (mi - emi) / (max(h(t), h(l)) - emi)
    assert scores_of(spark, t, l)["ami"] == pytest.approx(want, abs=1e-9)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 4)), min_size=2, max_size=25),
       st.permutations(list(range(5))))
def test_scores_ignore_relabelling(spark, pairs, perm):
    t = [p[0] for p in pairs]
    l = [p[1] for p in pairs]
    a = scores_of(spark, t, l)
    b = scores_of(spark, [perm[x] for x in t], [perm[y] for y in l])
    for key in ("mi", "nmi", "ami", "v_measure", "adjusted_rand", "homogeneity", "completeness"):
        if a[key] is None:
            assert b[key] is None
        else:
            assert b[key] == pytest.approx(a[key], abs=1e-9)


def test_all_pairs_equal_single_pairs(spark):
    rows = [("a", i, i % 3) for i in range(12)] + [("b", i, i % 4) for i in range(12)] + \
           [("c", i, (i * 7) % 5) for i in range(2, 12)]
    labels = spark.createDataFrame(rows, "run string, page_id bigint, cluster int")
    matrix = {(r.run_a, r.run_b): r for r in agreement.scores(agreement.all_run_pairs(labels)).collect()}
    assert set(matrix) == {("a", "b"), ("a", "c"), ("b", "c")}
    for (x, y), r in matrix.items():
        single = agreement.pair_scores(labels, x, y).first()
        assert single.pages == r.pages
        assert single.ami == pytest.approx(r.ami, abs=1e-12)


def test_emi_chunks_sum_to_the_unchunked_value(spark):
    t = [i % 3 for i in range(40)]
    l = [(i * 7) % 4 for i in range(40)]
    labels = labels_df(spark, t, l)
    pairs = agreement.labelled_pairs(labels, "t", "l")
    cells = agreement.contingency(pairs, agreement.KEYS)
    a = cells.groupBy(*agreement.KEYS, "text_cluster").agg(F.sum("n").alias("a")).select(*agreement.KEYS, "a")
    b = cells.groupBy(*agreement.KEYS, "link_cluster").agg(F.sum("n").alias("b")).select(*agreement.KEYS, "b")
    tot = cells.groupBy(*agreement.KEYS).agg(F.sum("n").alias("total"))
    whole = agreement.expected_mutual_information(a, b, tot, agreement.KEYS).first().emi
    small = agreement.expected_mutual_information(a, b, tot, agreement.KEYS, chunk=3).first().emi
    assert small == pytest.approx(whole, abs=1e-12)


def _emi_of_sizes(spark, a, b):
    """Expected mutual information from the sizes of both sides' clusters."""
    sides = [spark.createDataFrame([("t", size) for size in sizes], f"run string, {name} long") for name, sizes in (("a", a), ("b", b))]
    return agreement.expected_mutual_information(*sides, spark.createDataFrame([("t", sum(a))], "run string, total long"), ["run"]).first().emi


def test_emi_of_large_clusters_equals_the_whole_sum(spark):
    a, b, n = (12_000, 8_000), (5_000, 14_990, 10), 20_000

    def ln_choose(x, y):
        return math.lgamma(x + 1) - math.lgamma(y + 1) - math.lgamma(x - y + 1)

    want = math.fsum(m / n * math.log(n * m / (x * y)) * math.exp(ln_choose(x, m) + ln_choose(n - x, y - m) - ln_choose(n, y))
                     for x in a for y in b for m in range(max(1, x + y - n), min(x, y) + 1))
    assert _emi_of_sizes(spark, a, b) == pytest.approx(want, abs=1e-11)


def test_emi_does_not_visit_every_size_of_an_overlap(spark):
    # All overlaps of such clusters, 10 billion for each pair, could not be summed here.
    assert _emi_of_sizes(spark, (10**10, 10**10), (10**10, 10**10)) == pytest.approx(0, abs=1e-4)
