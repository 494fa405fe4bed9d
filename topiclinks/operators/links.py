"""From page and link tables to the resolved article-to-article link graph.

A link row names its source by id and its target by title.  A target title
resolves, in this order of preference, to

1. the article (namespace-0 page that is not a redirect) with exactly that title;
2. through exactly one redirect hop: a namespace-0 redirect page with that title
   whose namespace-0 link rows name exactly one distinct title, which is an
   article's title (a redirect to a redirect, to a missing title, with two or more
   targets or with none resolves to nothing);
3. for titles containing a double quote, the article titled with the CSV-quoted
   form of the title (quote, title with every quote doubled, quote).

Matching is byte-exact.  Unresolved links are dropped; repeated links and
self-loops are kept.

Scale notes.  All lookups are built on the page side into one *title catalog*
(one row per title, a few million rows for a full wiki) and joined to the link
rows with a single equi-join on the title, so the large link table is shuffled
once.  A hub title can receive a large share of all links.  The catalog is
therefore stored before the join: both sides are then plain shuffles, in which
adaptive execution splits a hub's partition over several tasks.  The catalog gets
no broadcast hint; Spark broadcasts it only when its measured size is under the
threshold.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topiclinks.session import store_table

ARTICLE = "article"
REDIRECT = "redirect"


def namespace_pages(page: DataFrame, namespace: int = 0) -> DataFrame:
    """Pages of one namespace, ``page_id, page_title, page_is_redirect, page_len``, repeats not removed.

    Enough for lookups: semi-joins, ``min`` and distinct counts give the same
    answer whether or not a page row is repeated, so no shuffle is spent on it.
    """
    return (page.where(F.col("page_namespace") == namespace)
            .select("page_id", "page_title", "page_is_redirect", "page_len"))


def filter_pages(page: DataFrame, namespace: int = 0) -> DataFrame:
    """Pages of one namespace: ``page_id, page_title, page_is_redirect, page_len``.

    Identical repeated page rows count once (rows with the same id are copies).
    """
    return namespace_pages(page, namespace).distinct()


def split_redirects(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split filtered pages into ``(article_pages, redirect_pages)``.

    Both carry ``page_id, page_title, page_len``; flags other than 0 and 1 fall in neither.
    """
    articles = pages.where(F.col("page_is_redirect") == 0).drop("page_is_redirect")
    redirects = pages.where(F.col("page_is_redirect") == 1).drop("page_is_redirect")
    return articles, redirects


def pages_with_kind(pages: DataFrame) -> DataFrame:
    """Filtered pages with ``kind`` = 'article' or 'redirect' instead of the flag."""
    kind = (F.when(F.col("page_is_redirect") == 0, F.lit(ARTICLE))
            .when(F.col("page_is_redirect") == 1, F.lit(REDIRECT)))
    return (pages.withColumn("kind", kind).where(F.col("kind").isNotNull())
            .select("page_id", "page_title", "page_len", "kind"))


def filter_links(pagelinks: DataFrame, namespace: int = 0) -> DataFrame:
    """Link rows with both source and target in ``namespace``: ``pl_from, pl_title`` (repeats kept).

    The not-null conditions hold for every well-formed row; stating them here makes
    every use of the link rows the same plan, so the shuffle of the link table by
    source id is computed once and reused by the article filter and the redirect map.
    """
    return (pagelinks
            .where((F.col("pl_namespace") == namespace) & (F.col("pl_from_namespace") == namespace)
                   & F.col("pl_from").isNotNull() & F.col("pl_title").isNotNull())
            .select("pl_from", "pl_title"))


def links_from_articles(links: DataFrame, article_pages: DataFrame) -> DataFrame:
    """Links whose source is an article; links from redirects and unknown ids are dropped."""
    ids = article_pages.select(F.col("page_id").alias("pl_from"))
    return links.join(ids, "pl_from", "left_semi")


def redirect_map(links: DataFrame, redirect_pages: DataFrame) -> DataFrame:
    """Each redirect's outgoing links: ``page_id, page_title, target_title`` (one row per link row)."""
    red = redirect_pages.select(F.col("page_id").alias("pl_from"), "page_title")
    return (links.join(red, "pl_from", "inner")
            .select(F.col("pl_from").alias("page_id"), "page_title",
                    F.col("pl_title").alias("target_title")))


def quoted_form(title: Column) -> Column:
    """The CSV-quoted form of a title: quote, title with quotes doubled, quote."""
    return F.concat(F.lit('"'), F.replace(title, F.lit('"'), F.lit('""')), F.lit('"'))


def _unquoted_key(page_title: Column) -> Column:
    """Inverse of :func:`quoted_form` for article titles, or null when the title is no quoted form.

    Lets the quoted-title fallback run as the same equi-join on the link title as
    the other lookups: an article titled ``"a""b"`` answers links to ``a"b``.
    """
    inner = F.expr("substring(page_title, 2, char_length(page_title) - 2)")
    key = F.replace(inner, F.lit('""'), F.lit('"'))
    ok = (page_title.startswith('"') & page_title.endswith('"') & (F.char_length(page_title) >= 2)
          & (F.replace(key, F.lit('"'), F.lit('""')) == inner) & key.contains('"'))
    return F.when(ok, key)


def title_catalog(pages: DataFrame, links: DataFrame) -> DataFrame:
    """One row per title known on the page side, with everything the lookups need.

    ``pages`` are filtered namespace-0 pages (:func:`filter_pages`), ``links`` the
    namespace-0 link rows (:func:`filter_links`).  See :func:`title_catalog_from_map`.
    """
    _, redirects = split_redirects(pages)
    return title_catalog_from_map(pages, redirect_map(links, redirects))


def title_catalog_from_map(pages: DataFrame, red_map: DataFrame) -> DataFrame:
    """The title catalog from pages and a redirect link map (:func:`redirect_map`).

    Columns:

    * ``title``
    * ``article_id`` -- id of the article with this title (smallest id if several)
    * ``is_redirect`` -- a redirect page has this title
    * ``redirect_targets`` -- distinct target titles of the redirects with this title
    * ``target_title`` -- the single target title, when there is exactly one
    * ``target_article_id`` -- the article the single target names, if any
    * ``target_is_redirect`` -- the single target is a redirect's title
    * ``target_exists`` -- some namespace-0 page has the single target title
    * ``quoted_id`` -- article whose title is this title's quoted form (titles with a quote)
    """
    articles, redirects = split_redirects(pages)
    art = articles.select(F.col("page_title").alias("title"), F.col("page_id").alias("article_id"))
    red_titles = redirects.select(F.col("page_title").alias("title")).distinct()

    targets = (red_map
               .groupBy(F.col("page_title").alias("title"))
               .agg(F.count_distinct("target_title").alias("redirect_targets"),
                    F.min("target_title").alias("target_title")))
    art_by_title = art.groupBy("title").agg(F.min("article_id").alias("article_id"))
    red_flag = red_titles.select(F.col("title").alias("target_title"), F.lit(True).alias("target_is_redirect"))
    single = (red_titles
              .join(targets, "title", "left")
              .withColumn("redirect_targets", F.coalesce("redirect_targets", F.lit(0)).cast("long"))
              .join(art_by_title.select(F.col("title").alias("target_title"),
                                        F.col("article_id").alias("target_article_id")),
                    "target_title", "left")
              .join(red_flag, "target_title", "left")
              .select("title", "redirect_targets",
                      F.when(F.col("redirect_targets") == 1, F.col("target_title")).alias("target_title"),
                      F.when(F.col("redirect_targets") == 1, F.col("target_article_id")).alias("target_article_id"),
                      ((F.col("redirect_targets") == 1) & F.coalesce("target_is_redirect", F.lit(False)))
                      .alias("target_is_redirect"),
                      ((F.col("redirect_targets") == 1)
                       & (F.col("target_article_id").isNotNull() | F.col("target_is_redirect").isNotNull()))
                      .alias("target_exists"),
                      F.lit(True).alias("is_redirect")))

    quoted = (articles.select(_unquoted_key(F.col("page_title")).alias("title"),
                              F.col("page_id").alias("quoted_id"))
              .where(F.col("title").isNotNull()))

    parts = [
        art.select("title", "article_id"),
        single,
        quoted,
    ]
    union = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
    return (union.groupBy("title")
            .agg(F.min("article_id").alias("article_id"),
                 F.coalesce(F.max("is_redirect"), F.lit(False)).alias("is_redirect"),
                 F.max("redirect_targets").alias("redirect_targets"),
                 F.min("target_title").alias("target_title"),
                 F.min("target_article_id").alias("target_article_id"),
                 F.coalesce(F.max("target_is_redirect"), F.lit(False)).alias("target_is_redirect"),
                 F.coalesce(F.max("target_exists"), F.lit(False)).alias("target_exists"),
                 F.min("quoted_id").alias("quoted_id")))


LEVELS = ("direct", "redirect", "quoted")


def resolver(catalog: DataFrame, levels: tuple[str, ...] = LEVELS) -> DataFrame:
    """``title, dst``: the id a link title resolves to using the given lookup levels in order."""
    picks = []
    if "direct" in levels:
        picks.append(F.col("article_id"))
    if "redirect" in levels:
        picks.append(F.col("target_article_id"))
    if "quoted" in levels:
        picks.append(F.col("quoted_id"))
    dst = F.coalesce(*picks) if len(picks) > 1 else picks[0]
    return catalog.select("title", dst.alias("dst")).where(F.col("dst").isNotNull())


def resolve(article_links: DataFrame, catalog: DataFrame, levels: tuple[str, ...] = LEVELS) -> DataFrame:
    """``pl_from, pl_title, dst``: every article link with its resolved target id, or null.

    The row count equals that of ``article_links``: the catalog has one row per
    title.  Pass a stored catalog if some titles have very many links.
    """
    res = resolver(catalog, levels).withColumnRenamed("title", "pl_title")
    return article_links.join(res, "pl_title", "left").select("pl_from", "pl_title", "dst")


def drop_unresolved(resolved: DataFrame) -> DataFrame:
    """The edge multiset ``src, dst`` (both bigint) of the resolved links."""
    return (resolved.where(F.col("dst").isNotNull())
            .select(F.col("pl_from").cast("long").alias("src"), F.col("dst").cast("long").alias("dst")))


class LinkGraph:
    """The stages of link resolution for one page table and one link table.

    Attributes are lazy DataFrames, except that the title catalog is stored when it is first used.
    """

    def __init__(self, page: DataFrame, pagelinks: DataFrame, namespace: int = 0):
        # Distinct page rows, for outputs that list pages.
        self.pages = filter_pages(page, namespace)
        self.article_pages, self.redirect_pages = split_redirects(self.pages)
        # Repeats left in, for lookups that are not affected by them.
        lookup_pages = namespace_pages(page, namespace)
        lookup_articles, _ = split_redirects(lookup_pages)
        self.links = filter_links(pagelinks, namespace)
        self.article_links = links_from_articles(self.links, lookup_articles)
        self._lookup_pages = lookup_pages

    @cached_property
    def catalog(self) -> DataFrame:
        return store_table(title_catalog(self._lookup_pages, self.links), "title-catalog")

    @property
    def redirect_map(self) -> DataFrame:
        return redirect_map(self.links, self.redirect_pages)

    def resolved(self, levels: tuple[str, ...] = LEVELS) -> DataFrame:
        return resolve(self.article_links, self.catalog, levels)

    @property
    def edges(self) -> DataFrame:
        return drop_unresolved(self.resolved())

    @property
    def article_ids(self) -> DataFrame:
        return self.article_pages.select("page_id")


def link_graph(page: DataFrame, pagelinks: DataFrame, namespace: int = 0) -> DataFrame:
    """Raw page and link tables to the resolved article graph ``src, dst``."""
    return LinkGraph(page, pagelinks, namespace).edges


AUDIT_CLASSES = ("direct", "redirect", "quoted", "double_redirect", "ambiguous_redirect", "broken_redirect",
                 "missing")


def title_outcome(catalog: DataFrame) -> DataFrame:
    """``title, outcome``: how a link to each catalogued title resolves, or why it fails.

    Classes, first match wins: direct, redirect, quoted, double_redirect,
    ambiguous_redirect, broken_redirect.  Titles not in the catalog are 'missing'.
    """
    c = F.col
    outcome = (F.when(c("article_id").isNotNull(), "direct")
               .when(c("is_redirect") & (c("redirect_targets") == 1) & c("target_article_id").isNotNull(), "redirect")
               .when(c("quoted_id").isNotNull() & c("title").contains('"'), "quoted")
               .when(c("is_redirect") & (c("redirect_targets") == 1) & c("target_is_redirect"), "double_redirect")
               .when(c("is_redirect") & (c("redirect_targets") >= 2), "ambiguous_redirect")
               .when(c("is_redirect"), "broken_redirect")
               .otherwise("missing"))
    return catalog.select("title", outcome.alias("outcome"))


def link_resolution_audit(article_links: DataFrame, catalog: DataFrame) -> DataFrame:
    """``outcome, links``: article links counted by resolution class; all seven classes listed.

    Links are first counted per title (partial aggregation absorbs hub titles), so
    only one row per distinct title meets the catalog.
    """
    per_title = article_links.groupBy("pl_title").agg(F.count(F.lit(1)).alias("links"))
    classes = (per_title.join(title_outcome(catalog).withColumnRenamed("title", "pl_title"), "pl_title", "left")
               .select(F.coalesce("outcome", F.lit("missing")).alias("outcome"), "links")
               .groupBy("outcome").agg(F.sum("links").alias("links")))
    names = F.explode(F.array(*[F.lit(x) for x in AUDIT_CLASSES])).alias("outcome")
    all_classes = classes.sparkSession.range(1).select(names)
    return (all_classes.join(classes, "outcome", "left")
            .select("outcome", F.coalesce("links", F.lit(0)).cast("long").alias("links")))


def redirect_health(redirect_pages: DataFrame, catalog: DataFrame, article_links: DataFrame,
                    links: DataFrame) -> DataFrame:
    """``page_id, page_title, targets, status, inlinks`` for every redirect page.

    status: 'ok' (one target, an article's title), 'double' (one target, a
    redirect's title), 'broken' (one target no namespace-0 page has), 'ambiguous'
    (two or more targets), 'none' (no targets).  inlinks counts article links to
    the redirect's title.
    """
    per_page = (redirect_map(links, redirect_pages)
                .groupBy("page_id").agg(F.count_distinct("target_title").alias("n"),
                                        F.min("target_title").alias("target_title")))
    kinds = (catalog.select(F.col("title").alias("target_title"),
                            F.col("article_id").isNotNull().alias("t_article"),
                            F.col("is_redirect").alias("t_redirect")))
    uses = (article_links.groupBy(F.col("pl_title").alias("page_title"))
            .agg(F.count(F.lit(1)).alias("inlinks")))
    c = F.col
    status = (F.when(c("targets") == 0, "none")
              .when(c("targets") >= 2, "ambiguous")
              .when(F.coalesce(c("t_article"), F.lit(False)), "ok")
              .when(F.coalesce(c("t_redirect"), F.lit(False)), "double")
              .otherwise("broken"))
    return (redirect_pages.select("page_id", "page_title")
            .join(per_page, "page_id", "left")
            .withColumn("targets", F.coalesce("n", F.lit(0)).cast("long"))
            .join(kinds, "target_title", "left")
            .join(uses, "page_title", "left")
            .select("page_id", "page_title", "targets", status.alias("status"),
                    F.coalesce("inlinks", F.lit(0)).cast("long").alias("inlinks")))
