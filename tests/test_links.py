"""Link resolution on a hand-made page and link table covering every rule."""

from __future__ import annotations

from pyspark.sql import functions as F

from topiclinks.operators import graph, links, maintenance

PAGE_SCHEMA = "page_id bigint, page_namespace int, page_title string, page_is_redirect int, page_len bigint"
LINK_SCHEMA = "pl_from bigint, pl_namespace int, pl_title string, pl_from_namespace int"

PAGES = [
    (1, 0, "Alpha", 0), (2, 0, "Beta", 0), (3, 0, "Gamma,_Ohio", 0), (4, 0, "O'Neil", 0), (5, 0, '"Heroes"', 0),
    (6, 0, "Stub", 0), (7, 0, "Island", 0), (10, 0, "B", 1), (11, 0, "Bee", 1), (12, 0, "Multi", 1),
    (13, 0, "Broken", 1), (20, 1, "Alpha", 0),
]
LINKS = [
    (1, 0, "Beta", 0), (1, 0, "B", 0), (2, 0, "Alpha", 0), (2, 0, "B", 0), (2, 0, "Gamma,_Ohio", 0),
    (3, 0, "O'Neil", 0), (4, 0, '"Heroes"', 0), (4, 0, "Stub", 0),
    (3, 0, "Bee", 0), (3, 0, "Multi", 0), (3, 0, "Broken", 0), (3, 0, "alpha", 0),
    (1, 14, "Beta", 0), (20, 0, "Beta", 1), (99, 0, "Beta", 0),
    (10, 0, "Beta", 0), (11, 0, "B", 0), (12, 0, "Alpha", 0), (12, 0, "Beta", 0), (13, 0, "Nowhere", 0),
]


def _tables(spark, pages=PAGES, repeat_pages=True):
    rows = [(i, ns, t, r, 100) for i, ns, t, r in pages]
    if repeat_pages:
        rows = rows + rows[:3]
    return spark.createDataFrame(rows, PAGE_SCHEMA), spark.createDataFrame(LINKS, LINK_SCHEMA)


def edges_of(spark, **kw):
    page, pagelinks = _tables(spark, **kw)
    return sorted(tuple(r) for r in links.link_graph(page, pagelinks).collect())


def test_golden_graph(spark):
    assert edges_of(spark) == [(1, 2), (1, 2), (2, 1), (2, 2), (2, 3), (3, 4), (4, 5), (4, 6)]


def test_quoted_title_fallback(spark):
    # Page 5 stored with its title in CSV-quoted form; the link still resolves.
    pages = [p if p[0] != 5 else (5, 0, '"""Heroes"""', 0) for p in PAGES]
    assert (4, 5) in edges_of(spark, pages=pages)


def test_audit_classes(spark):
    page, pagelinks = _tables(spark)
    g = links.LinkGraph(page, pagelinks)
    got = {r.outcome: r.links for r in links.link_resolution_audit(g.article_links, g.catalog).collect()}
    assert got == {"direct": 6, "redirect": 2, "quoted": 0, "double_redirect": 1, "ambiguous_redirect": 1,
                   "broken_redirect": 1, "missing": 1}
    health = {r.page_title: r.status for r in
              links.redirect_health(g.redirect_pages, g.catalog, g.article_links, g.links).collect()}
    assert health == {"B": "ok", "Bee": "double", "Multi": "ambiguous", "Broken": "broken"}


def test_repeated_pages_do_not_multiply_links(spark):
    page, pagelinks = _tables(spark, repeat_pages=True)
    g = links.LinkGraph(page, pagelinks)
    assert g.article_links.count() == 12
    assert g.pages.count() == 11


def test_plan_has_no_python_udf_or_cartesian_product(spark):
    page, pagelinks = _tables(spark)
    plan = links.link_graph(page, pagelinks)._jdf.queryExecution().executedPlan().toString()
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan


def test_degrees_and_reciprocal_pairs(spark):
    page, pagelinks = _tables(spark)
    g = links.LinkGraph(page, pagelinks)
    deg = {r.page_id: (r.in_degree, r.out_degree, r.self_loops) for r in graph.degree_table(g.article_ids,
                                                                                               g.edges).collect()}
    assert deg[2] == (3, 3, 1) and deg[7] == (0, 0, 0)
    pairs = [tuple(r) for r in graph.reciprocal_links(g.edges).collect()]
    assert pairs == [(1, 2, 3)]
    top = graph.most_linked(g.edges, g.article_pages, 2).orderBy("rank").collect()
    assert [(r["rank"], r.page_id, r.inlinks) for r in top] == [(1, 2, 3), (2, 1, 1)]


def test_inlink_lists_keep_repeats(spark):
    page, pagelinks = _tables(spark)
    g = links.LinkGraph(page, pagelinks)
    lists = {r.pl_title: r.srcs for r in graph.inlink_lists(g.article_links).collect()}
    assert lists["B"] == [1, 2]
    total = graph.inlink_lists(g.article_links).select(F.sum(F.size("srcs"))).first()[0]
    assert total == g.article_links.count()


def test_chunked_inlink_lists_concatenate_to_full_lists(spark):
    rows = [(i, "Hub") for i in range(1, 40)] + [(i, "Hub") for i in range(5, 9)] + [(3, "Other")]
    df = spark.createDataFrame(rows, "pl_from bigint, pl_title string")
    full = {r.pl_title: r.srcs for r in graph.inlink_lists(df).collect()}
    chunks = {}
    for r in graph.inlink_lists(df, id_span=10).orderBy("pl_title", "chunk").collect():
        assert len(set(r.srcs)) <= 10
        chunks.setdefault(r.pl_title, []).extend(r.srcs)
    assert chunks == full


def test_links_to_a_hub_title_are_split_over_tasks(spark):
    # Four in five links name one title.
    pages = spark.range(1, 2001).select(F.col("id").alias("page_id"), F.lit(0).alias("page_namespace"), F.concat(F.lit("T"), "id").alias("page_title"),
                                        F.lit(0).alias("page_is_redirect"), F.lit(1).alias("page_len"))
    target = F.when(F.col("n") % 5 > 0, 7).otherwise(F.pmod(F.xxhash64("n"), F.lit(2000)) + 1)
    pagelinks = spark.range(200_000).withColumnRenamed("id", "n").select(
        (F.col("n") % 2000 + 1).alias("pl_from"), F.lit(0).alias("pl_namespace"), F.concat(F.lit("T"), target).alias("pl_title"), F.lit(0).alias("pl_from_namespace"))
    # So small a table would otherwise pass through one task before the join, which leaves nothing to split.
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "5k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        edges = links.LinkGraph(pages, pagelinks).edges
        rows = edges.collect()
        plan = edges._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len(rows) == 200_000 and sum(r.dst == 7 for r in rows) >= 160_000
    assert "skew=true" in plan


def test_maintenance_reports(spark):
    page, pagelinks = _tables(spark)
    g = links.LinkGraph(page, pagelinks)
    deg = graph.degree_table(g.article_ids, g.edges)
    assert [(r.page_id, r.out_degree) for r in maintenance.orphan_articles(deg, g.article_pages).collect()] == \
        [(7, 0)]
    assert sorted(r.page_id for r in maintenance.dead_end_articles(deg, g.article_pages).collect()) == [5, 6, 7]
    chains = [tuple(r) for r in maintenance.redirect_chains(g.catalog, g.redirect_pages).collect()]
    assert chains == [(11, "Bee", 2, 2)]
    wanted = graph.wanted_titles(g.article_links, g.pages)
    assert [(r.pl_title, r.page_id) for r in maintenance.case_variant_links(wanted, g.article_pages).collect()] == \
        [("alpha", 1)]


def test_redirect_chains_have_no_longest_length(spark):
    """Redirects R1 to R40 lead to an article, C1 to C3 run in circles and D leads into them, B1 and B2 end nowhere."""
    targets = {f"R{i}": f"R{i + 1}" for i in range(1, 40)} | {"R40": "Goal", "C1": "C2", "C2": "C3", "C3": "C1", "D": "C1",
                                                              "B1": "B2", "B2": "Missing"}
    ids = {title: i for i, title in enumerate([*targets, "Goal"], 1)}
    pages = spark.createDataFrame([(i, t, int(t != "Goal"), 9) for t, i in ids.items()],
                                  "page_id bigint, page_title string, page_is_redirect int, page_len bigint")
    rows = spark.createDataFrame([(ids[t], to) for t, to in targets.items()], "pl_from bigint, pl_title string")
    found = maintenance.redirect_chains(links.title_catalog(pages, rows), pages.where("page_is_redirect = 1"))
    want = {(f"R{i}", 41 - i, ids["Goal"]) for i in range(1, 40)} | {(t, None, None) for t in ("C1", "C2", "C3", "D")}
    assert {(r.page_title, r.hops, r.final_page_id) for r in found.collect()} == want | {("B1", 2, None)}


def test_link_changes(spark):
    before = spark.createDataFrame([(1, 2), (1, 2), (3, 3), (4, 1)], "src bigint, dst bigint")
    after = spark.createDataFrame([(1, 2), (3, 3), (5, 1), (5, 1)], "src bigint, dst bigint")
    assert {tuple(r) for r in maintenance.link_changes(before, after).collect()} == {(4, 1, "removed"), (5, 1, "added")}
    assert maintenance.link_changes(before, before).isEmpty()
