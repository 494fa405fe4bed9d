from __future__ import annotations

import numpy as np
import pytest

from topiclinks.llm.url_filter import host_links, judge_urls, spread_trust

RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"), ("block", "net", "/es/")]
URLS = {
    1: ("http://WWW.Example.com/en/1?x=/es/", "www.example.com", "/en/1", "www.example.com/en/", "allow"),
    2: ("http://a.example.com/en/", "a.example.com", "/en/", "example.com/en/", "block"),
    3: ("http://myexample.com/en/", "myexample.com", "/en/", "com/", "allow"),
    4: ("http://a.com", "a.com", "", None, None),
    5: ("https://b.net?q=://c.com/", "b.net", "", None, None),
    6: ("b.net/es/", "", "", None, None),
    7: (None, "", "", None, None),
    8: ("x://b.net/es/#/en/", "b.net", "/es/", "net/es/", "block"),
    9: ("://É.com/\n/en", "É.com", "/\n/en", "com/", "allow"),
}


def test_hosts_paths_and_rules(spark):
    rows = [(i, u[0], '<a href="http://b.net/x">', 1, "r") for i, u in URLS.items()] + [(8, URLS[8][0], None, 1, "r")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host int, rule string")
    got = judge_urls(pages, RULES).collect()
    assert len(got) == len(rows)
    for r in got:
        _, host, path, rule, verdict = URLS[r.page_id]
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == (verdict or ("block" if r.distrust > r.trust else "allow"))
    assert judge_urls(pages.limit(0), RULES).count() == 0


def test_links(spark):
    pages = spark.createDataFrame([("a.b.example.org", "<a href='HTTP://C.org/x'><a href=\"/own\"><a href=https://a.b.example.org/>"), ("", "<a href='http://d.org'>"), ("d.org", None)],
                                  "host string, html string")
    got = {tuple(r) for r in host_links(pages).collect()}
    assert got == {("a.b.example.org", "c.org"), ("a.b.example.org", "b.example.org"), ("b.example.org", "a.b.example.org"),
                   ("b.example.org", "example.org"), ("example.org", "b.example.org")}


def test_ranks_match_a_dense_iteration(spark):
    rng = np.random.default_rng(1)
    edges = sorted({(int(a), int(b)) for a, b in rng.integers(0, 12, (40, 2)) if a != b})
    seeds = {0: (3, 0), 1: (1, 0), 2: (0, 2), 20: (0, 1)}
    table = spark.createDataFrame([(str(a), str(b)) for a, b in edges], "src string, dst string")
    start = spark.createDataFrame([(str(h), *w) for h, w in seeds.items()], "host string, trusted long, blocked long")
    got = {int(r.host): (r.trust, r.distrust) for r in spread_trust(table, start, tolerance=1e-6).collect()}
    for side, links in enumerate((edges, [(b, a) for a, b in edges])):
        first = np.zeros(21)
        for h, w in seeds.items():
            first[h] = w[side]
        first /= first.sum()
        way = np.zeros((21, 21))
        for a, b in links:
            way[b, a] = 1
        way /= np.maximum(way.sum(0), 1)
        rank = first
        for _ in range(200):
            passed = 0.7 * way @ rank
            rank = passed + first * (1 - passed.sum())
        for host, value in enumerate(rank):
            assert got.get(host, (0, 0))[side] == pytest.approx(value, abs=1e-5)


def test_distrust_reaches_hosts_far_away(spark):
    edges = spark.createDataFrame([(f"h{i}", f"h{i + 1}") for i in range(25)], "src string, dst string")
    ranks = {r.host: r for r in spread_trust(edges, spark.createDataFrame([("h25", 0, 1)], "host string, trusted long, blocked long")).collect()}
    assert len(ranks) == 26 and all(r.distrust > r.trust == 0 for r in ranks.values())
