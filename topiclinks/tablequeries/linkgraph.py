"""Named queries over the ``page`` and ``pagelinks`` tables of a folder.

Each function takes ``(spark, tables_dir)`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topiclinks.operators import graph, links, maintenance
from topiclinks.operators.pagerank import pagerank
from topiclinks.plans import link_history as history
from topiclinks.session import new_work_dir, read_table, store_table
from topiclinks.sources.csv_tables import read_csv_table, write_csv_table


def _graph(spark: SparkSession, tables_dir: str) -> links.LinkGraph:
    return links.LinkGraph(read_table(spark, tables_dir, "page"), read_table(spark, tables_dir, "pagelinks"))


def filter_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Namespace-0 pages with id, title, redirect flag and length."""
    return links.filter_pages(read_table(spark, tables_dir, "page"))


def split_redirects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Namespace-0 pages labelled 'article' or 'redirect'; both kinds are also written as headed CSV."""
    pages = store_table(links.filter_pages(read_table(spark, tables_dir, "page")), "pages")
    articles, redirects = links.split_redirects(pages)
    work = new_work_dir(spark, "split-redirects")
    write_csv_table(articles, f"{work}/article_pages")
    write_csv_table(redirects, f"{work}/redirect_pages")
    return links.pages_with_kind(pages)


def filter_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link rows with source and target in namespace 0."""
    return links.filter_links(read_table(spark, tables_dir, "pagelinks"))


def redirect_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each redirect page's link targets; the map is also written as headed CSV."""
    red_map = _graph(spark, tables_dir).redirect_map
    path = f"{new_work_dir(spark, 'redirect-map')}/redirect_map"
    write_csv_table(red_map, path)
    return read_csv_table(spark, path, "page_id bigint, page_title string, target_title string")


def links_from_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Namespace-0 links whose source is an article page."""
    return _graph(spark, tables_dir).article_links


def resolve_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Article links with the id of the article of exactly that title, or null."""
    return _graph(spark, tables_dir).resolved(("direct",))


def resolve_redirects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Article links resolved directly or through one redirect hop."""
    return _graph(spark, tables_dir).resolved(("direct", "redirect"))


def resolve_quoted_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Article links resolved with all three lookups, the quoted-title fallback last."""
    return _graph(spark, tables_dir).resolved()


def drop_unresolved(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The resolved link graph: ``src, dst`` of every resolvable article link."""
    return _graph(spark, tables_dir).edges


def adjacency_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Out-neighbour list of every article with out-edges."""
    return graph.adjacency_lists(_graph(spark, tables_dir).edges)


def adjacency_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edge multiplicity per ordered page pair."""
    return graph.adjacency_matrix(_graph(spark, tables_dir).edges)


def vertex_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ids at an end of some resolved edge."""
    return graph.vertex_set(_graph(spark, tables_dir).edges)


def drop_isolated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every article flagged isolated when it has no resolved edge at either end."""
    g = _graph(spark, tables_dir)
    return graph.isolation_flags(g.article_ids, g.edges)


def explode_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Adjacency lists written as comma-joined id strings, expanded back to one row per edge."""
    lists = graph.adjacency_lists(_graph(spark, tables_dir).edges)
    joined = lists.select("src", F.array_join(F.col("dsts").cast("array<string>"), ",").alias("dsts"))
    return graph.explode_edges(joined)


def inlink_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each target title, the ids of all article pages linking to it."""
    return graph.inlink_lists(_graph(spark, tables_dir).article_links)


def most_linked_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten articles with the most incoming resolved links."""
    g = _graph(spark, tables_dir)
    return graph.most_linked(g.edges, g.article_pages, 10)


def degree_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In-degree, out-degree and self-loops of every article."""
    g = _graph(spark, tables_dir)
    return graph.degree_table(g.article_ids, g.edges)


def inlink_degree_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Histogram of in-degree over all articles."""
    return graph.inlink_degree_distribution(degree_table(spark, tables_dir))


def reciprocal_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of distinct articles linking to each other."""
    return graph.reciprocal_links(_graph(spark, tables_dir).edges)


def approx_inlink_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 50/90/99/99.9 percent quantiles of article in-degree."""
    return graph.inlink_quantiles(degree_table(spark, tables_dir))


def approx_distinct_linkers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct linking pages per resolved target."""
    return graph.approx_distinct_linkers(_graph(spark, tables_dir).edges)


def wanted_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Red links: titles linked from articles that no namespace-0 page has."""
    g = _graph(spark, tables_dir)
    return graph.wanted_titles(g.article_links, g.pages)


def redirect_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status and use of every redirect page."""
    g = _graph(spark, tables_dir)
    return links.redirect_health(g.redirect_pages, g.catalog, g.article_links, g.links)


def link_resolution_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Article links counted by how their target resolves or why it fails."""
    g = _graph(spark, tables_dir)
    return links.link_resolution_audit(g.article_links, g.catalog)


def orphan_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Articles that no resolved link points to."""
    g = _graph(spark, tables_dir)
    return maintenance.orphan_articles(graph.degree_table(g.article_ids, g.edges), g.article_pages)


def dead_end_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Articles with no resolved outgoing link."""
    g = _graph(spark, tables_dir)
    return maintenance.dead_end_articles(graph.degree_table(g.article_ids, g.edges), g.article_pages)


def redirect_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Double redirects followed to the article they finally reach."""
    g = _graph(spark, tables_dir)
    return maintenance.redirect_chains(g.catalog, g.redirect_pages)


def case_variant_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Red links that match one article title when case is ignored."""
    g = _graph(spark, tables_dir)
    return maintenance.case_variant_links(graph.wanted_titles(g.article_links, g.pages), g.article_pages)


def cluster_link_density(spark: SparkSession, tables_dir: str, run: str = "kmeans_k100_pass1") -> DataFrame:
    """Share of each stored text cluster's resolved links that stay inside the cluster."""
    g = _graph(spark, tables_dir)
    labels = read_table(spark, tables_dir, "cluster_labels").where(F.col("run") == run)
    return maintenance.cluster_link_density(g.edges, labels)


def link_graph_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolved links that came or went between the two latest link snapshots."""
    page, snapshots = read_table(spark, tables_dir, "page"), read_table(spark, tables_dir, "link_snapshots")
    dates = snapshots.select("snapshot_date").distinct().orderBy(F.desc("snapshot_date")).limit(2).collect()
    if len(dates) < 2:
        return spark.createDataFrame([], "src bigint, dst bigint, change string")
    after, before = (links.link_graph(page, snapshots.where(F.col("snapshot_date") == day)) for day, in dates)
    return maintenance.link_changes(before, after)


def reconcile_dumps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages about which the page snapshot and the article dump disagree."""
    return maintenance.dump_differences(read_table(spark, tables_dir, "page"), read_table(spark, tables_dir, "articles"))


def link_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every resolved link with the periods in which the dated link snapshots have it; the history is written as a table."""
    page, snapshots = read_table(spark, tables_dir, "page"), read_table(spark, tables_dir, "link_snapshots")
    return history.extend(page, snapshots, new_work_dir(spark, "link-history"))


def article_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Importance of every article in the resolved link graph."""
    g = _graph(spark, tables_dir)
    return pagerank(g.article_ids, g.edges)
