"""Link-graph maintenance reports: orphans, dead ends, redirect chains, case-variant red links,
changes between two dates, disagreements of page table and article dump, and how much of each text cluster's linking stays inside the cluster."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topiclinks.session import cut_lineage, store_table

log = logging.getLogger(__name__)


def orphan_articles(degrees: DataFrame, article_pages: DataFrame) -> DataFrame:
    """``page_id, page_title, out_degree``: articles no resolved link points to."""
    return (degrees.where(F.col("in_degree") == 0)
            .join(article_pages.select("page_id", "page_title"), "page_id")
            .select("page_id", "page_title", "out_degree"))


def dead_end_articles(degrees: DataFrame, article_pages: DataFrame) -> DataFrame:
    """``page_id, page_title, in_degree``: articles with no resolved outgoing link."""
    return (degrees.where(F.col("out_degree") == 0)
            .join(article_pages.select("page_id", "page_title"), "page_id")
            .select("page_id", "page_title", "in_degree"))


def redirect_chains(catalog: DataFrame, redirect_pages: DataFrame) -> DataFrame:
    """``page_id, page_title, hops, final_page_id`` for redirects whose single target is a redirect.

    The chain goes on through redirects with exactly one target, however long it is.
    ``hops`` counts the redirects passed, the first included, and is null for a chain
    that runs in circles.  ``final_page_id`` is the article reached, or null for a
    circle or a chain that ends at a broken or ambiguous redirect.
    """
    step = (catalog.where(F.col("is_redirect") & (F.col("redirect_targets") == 1) & F.col("target_title").isNotNull()))
    start = (redirect_pages.select("page_id", F.col("page_title").alias("title"))
             .join(step.where(F.col("target_is_redirect") & F.col("target_article_id").isNull())
                   .select("title", F.col("target_title").alias("at")), "title"))
    jumps = _chain_ends(step.where(F.col("article_id").isNull()).select("title", F.col("target_title").alias("to")))
    articles = catalog.where(F.col("article_id").isNotNull()).select(F.col("title").alias("end"), "article_id")
    return (start.join(jumps.withColumnRenamed("title", "at"), "at", "left")
            .withColumn("end", F.coalesce("to", "at"))
            .join(articles, "end", "left")
            .select("page_id", F.col("title").alias("page_title"),
                    F.when(~F.coalesce("circular", F.lit(False)), F.coalesce("n", F.lit(0)) + 1).cast("int").alias("hops"),
                    F.when(~F.coalesce("circular", F.lit(False)), F.col("article_id")).alias("final_page_id")))


def _chain_ends(steps: DataFrame) -> DataFrame:
    """``title, to, n, circular``: where the ``title, to`` steps from each title end, after how many of them.

    Every round doubles the length of all jumps.  As each title of a chain is a start
    too, some jumps reach their end in every round until only circles are left.
    """
    jumps = cut_lineage(steps.select("title", "to", F.lit(1).cast("long").alias("n"), F.lit(True).alias("circular")))
    unfinished = None
    while True:
        further = jumps.select(F.col("title").alias("to"), F.col("to").alias("_to"), F.col("n").alias("_n"))
        jumps = cut_lineage(jumps.join(further, "to", "left").select(
            "title", F.coalesce("_to", "to").alias("to"), (F.col("n") + F.coalesce("_n", F.lit(0))).alias("n"),
            F.col("_to").isNotNull().alias("circular")))
        before, unfinished = unfinished, jumps.where("circular").count()
        if unfinished in (0, before):
            return jumps


def link_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """``src, dst, change`` for each link that only one of two edge tables has: ``removed`` or ``added``.

    Repeated links count once.  The numbers of links before and after, and of both kinds of change, are logged.
    """
    sides = (before.select("src", "dst", F.lit(False).alias("late"))
             .unionAll(after.select("src", "dst", F.lit(True).alias("late"))))
    pairs = cut_lineage(sides.groupBy("src", "dst").agg(F.bool_or("late").alias("after"), F.bool_or(~F.col("late")).alias("before")))
    counts = pairs.agg(F.count_if("before"), F.count_if("after"), F.count_if(~F.col("before")), F.count_if(~F.col("after"))).first()
    log.info("links before: %d, after: %d, added: %d, removed: %d", *counts)
    return (pairs.where(F.col("before") != F.col("after"))
            .select("src", "dst", F.when(F.col("after"), "added").otherwise("removed").alias("change")))


def dump_differences(page: DataFrame, articles: DataFrame) -> DataFrame:
    """``page_id, issue``: where the page table and the article dump disagree about a page.

    Issues: ``not_in_articles``, ``not_in_page``, and for pages in both ``namespace``, ``title``, ``redirect`` and
    ``revision``.  Pages outside namespace 0 in both tables are left out.  Pages per issue are logged.
    """
    c = F.col
    marked = F.col("text").rlike("(?i)^\\s*#redirect")
    dump = articles.select("page_id", "ns", "title", "revision_id", (
        c("redirect_title").isNotNull() | F.coalesce(marked, F.lit(False))).alias("redirects")).dropDuplicates(["page_id"])
    snapshot = page.select("page_id", "page_namespace", "page_title", "page_is_redirect", "page_latest").dropDuplicates(["page_id"])
    both = snapshot.join(dump, "page_id", "full").where((c("page_namespace") == 0) | (c("ns") == 0))
    title = F.translate("page_title", "_", " ")
    issues = F.array(
        F.when(c("ns").isNull(), "not_in_articles"),
        F.when(c("page_namespace").isNull(), "not_in_page"),
        F.when(c("page_namespace") != c("ns"), "namespace"),
        F.when((c("page_namespace") == 0) & (c("ns") == 0) & (title != c("title")), "title"),
        F.when((c("page_is_redirect") == 1) != c("redirects"), "redirect"),
        F.when(c("page_latest") != c("revision_id"), "revision"))
    found = cut_lineage(both.select("page_id", F.explode(F.array_compact(issues)).alias("issue")))
    for issue, pages in found.groupBy("issue").count().collect():
        log.info("%s: %d pages", issue, pages)
    return found


def case_variant_links(wanted: DataFrame, article_pages: DataFrame) -> DataFrame:
    """``pl_title, links, page_id, page_title``: red links matching exactly one article title when case is ignored."""
    folded = (article_pages.groupBy(F.lower("page_title").alias("key"))
              .agg(F.count(F.lit(1)).alias("n"), F.min("page_id").alias("page_id"),
                   F.min("page_title").alias("page_title"))
              .where(F.col("n") == 1).drop("n"))
    return (wanted.withColumn("key", F.lower("pl_title")).join(folded, "key")
            .select("pl_title", "links", "page_id", "page_title"))


def cluster_link_density(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """``cluster, pages, links, internal_links, internal_share`` per cluster of ``labels``.

    Edges whose both ends are labelled count; self-loops are left out.  Edges meet
    the labels twice (by source, then by target); the labels are stored first, so
    that Spark can split a hub target's partition.
    """
    lab = store_table(labels.select("page_id", "cluster").dropDuplicates(["page_id"]), "labels")
    e = edges.where(F.col("src") != F.col("dst"))
    by_src = e.join(lab.select(F.col("page_id").alias("src"), F.col("cluster").alias("c_src")), "src")
    both = by_src.join(lab.select(F.col("page_id").alias("dst"), F.col("cluster").alias("c_dst")), "dst")
    per = both.groupBy(F.col("c_src").alias("cluster")).agg(
        F.count(F.lit(1)).alias("links"), F.sum((F.col("c_src") == F.col("c_dst")).cast("long")).alias("internal_links"))
    sizes = lab.groupBy("cluster").agg(F.count(F.lit(1)).alias("pages"))
    return (sizes.join(per, "cluster", "left")
            .select("cluster", "pages", F.coalesce("links", F.lit(0)).cast("long").alias("links"),
                    F.coalesce("internal_links", F.lit(0)).cast("long").alias("internal_links"),
                    (F.col("internal_links") / F.col("links")).alias("internal_share")))
