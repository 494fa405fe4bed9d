"""Aggregates and set operations over the resolved edge multiset ``E = (src, dst)``.

Every aggregate here is either keyed by a single page (bounded by that page's
links) or is a count with map-side partial aggregation, so a hub target with a
large share of all links costs one partial count per task rather than one huge
group.  The exception is :func:`inlink_lists`, whose output row for a hub title
is itself as large as the hub's in-link set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def with_weight(edges: DataFrame, weight: float = 1.0, src: str = "src", dst: str = "dst") -> DataFrame:
    """Add a constant similarity column ``sims`` to each edge."""
    return edges.select(F.col(src), F.col(dst), F.lit(float(weight)).alias("sims"))


def induced_subgraph(edges: DataFrame, vertices: DataFrame, id_col: str = "page_id") -> DataFrame:
    """Edges whose both ends are in ``vertices`` (repeats and self-loops kept)."""
    # No distinct(): repeats on the right of a semi-join change nothing, and a plain
    # shuffle there lets adaptive execution split a hub target's partition.
    v = vertices.select(F.col(id_col))
    return (edges.join(v.withColumnRenamed(id_col, "src"), "src", "left_semi")
            .join(v.withColumnRenamed(id_col, "dst"), "dst", "left_semi")
            .select("src", "dst"))


def inlink_lists(article_links: DataFrame, id_span: int | None = None) -> DataFrame:
    """``pl_title, srcs``: all linking article ids per target title, ascending, repeats kept.

    One row per title puts a hub title's whole in-link list in one row.  With
    ``id_span`` the lists are cut by source-id range instead -- ``pl_title, chunk,
    srcs`` with ``chunk = pl_from div id_span`` -- so no row holds more than
    ``id_span`` distinct ids; concatenating a title's chunks in chunk order gives
    the full list.
    """
    if id_span is None:
        return (article_links.groupBy("pl_title")
                .agg(F.sort_array(F.collect_list("pl_from")).alias("srcs")))
    return (article_links.groupBy("pl_title", F.floor(F.col("pl_from") / id_span).alias("chunk"))
            .agg(F.sort_array(F.collect_list("pl_from")).alias("srcs")))


def adjacency_lists(edges: DataFrame) -> DataFrame:
    """``src, dsts``: all targets per source, ascending, repeats kept; no row without out-edges."""
    return edges.groupBy("src").agg(F.sort_array(F.collect_list("dst")).alias("dsts"))


def adjacency_matrix(edges: DataFrame) -> DataFrame:
    """Sparse adjacency matrix ``src, dst, n``: edge multiplicity per ordered pair."""
    return edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))


def explode_edges(lists: DataFrame, src: str = "src", dsts: str = "dsts") -> DataFrame:
    """Grouped id lists back to one row per edge.

    ``dsts`` may be an array of ids or a comma-joined string of ids.
    """
    field = dict((f.name, f.dataType.typeName()) for f in lists.schema.fields)[dsts]
    items = F.col(dsts) if field == "array" else F.split(F.col(dsts), ",")
    return lists.select(F.col(src).cast("long").alias("src"),
                        F.explode(items).alias("dst")).select("src", F.col("dst").cast("long").alias("dst"))


def vertex_set(edges: DataFrame) -> DataFrame:
    """``page_id``: every id that is an end of some edge."""
    return edges.select(F.explode(F.array("src", "dst")).alias("page_id")).distinct()


def isolation_flags(article_ids: DataFrame, edges: DataFrame) -> DataFrame:
    """``page_id, isolated``: true when an article has no edge at either end (a self-loop counts)."""
    v = vertex_set(edges).withColumn("touched", F.lit(True))
    return (article_ids.select("page_id").distinct().join(v, "page_id", "left")
            .select("page_id", F.col("touched").isNull().alias("isolated")))


def drop_isolated(vertices: DataFrame, edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``vertices`` into ``(kept, isolated)`` by whether they touch an edge."""
    flags = isolation_flags(vertices, edges)
    return (flags.where(~F.col("isolated")).select("page_id"),
            flags.where(F.col("isolated")).select("page_id"))


def degree_table(article_ids: DataFrame, edges: DataFrame) -> DataFrame:
    """``page_id, in_degree, out_degree, self_loops`` for every article (0 where none).

    One pass over the edges: each edge contributes an out-count to its source and an
    in-count to its target, summed with partial aggregation before the shuffle.
    """
    loop = (F.col("src") == F.col("dst")).cast("long")
    ends = edges.select(F.explode(F.array(
        F.struct(F.col("src").alias("page_id"), F.lit(0).cast("long").alias("i"),
                 F.lit(1).cast("long").alias("o"), loop.alias("s")),
        F.struct(F.col("dst").alias("page_id"), F.lit(1).cast("long").alias("i"),
                 F.lit(0).cast("long").alias("o"), F.lit(0).cast("long").alias("s")))).alias("e")).select("e.*")
    deg = ends.groupBy("page_id").agg(F.sum("i").alias("in_degree"), F.sum("o").alias("out_degree"),
                                      F.sum("s").alias("self_loops"))
    zero = F.lit(0).cast("long")
    return (article_ids.select("page_id").distinct().join(deg, "page_id", "left")
            .select("page_id", F.coalesce("in_degree", zero).alias("in_degree"),
                    F.coalesce("out_degree", zero).alias("out_degree"),
                    F.coalesce("self_loops", zero).alias("self_loops")))


def inlink_degree_distribution(degrees: DataFrame) -> DataFrame:
    """``in_degree, articles``: how many articles have each in-degree (0 included)."""
    return degrees.groupBy("in_degree").agg(F.count(F.lit(1)).alias("articles"))


def reciprocal_links(edges: DataFrame) -> DataFrame:
    """``page_a < page_b, links``: distinct pages linked both ways; links counts both directions.

    Grouping by the unordered pair finds both directions in one aggregation, without
    a self-join of the edge table.
    """
    a = F.least("src", "dst")
    b = F.greatest("src", "dst")
    return (edges.where(F.col("src") != F.col("dst"))
            .groupBy(a.alias("page_a"), b.alias("page_b"))
            .agg(F.sum((F.col("src") < F.col("dst")).cast("long")).alias("fwd"),
                 F.sum((F.col("src") > F.col("dst")).cast("long")).alias("back"))
            .where((F.col("fwd") > 0) & (F.col("back") > 0))
            .select("page_a", "page_b", (F.col("fwd") + F.col("back")).alias("links")))


def inlink_counts(edges: DataFrame) -> DataFrame:
    """``dst, inlinks``: edge rows per target (repeats and self-loops count)."""
    return edges.groupBy("dst").agg(F.count(F.lit(1)).alias("inlinks"))


def most_linked(edges: DataFrame, article_pages: DataFrame, n: int = 10) -> DataFrame:
    """``rank, page_id, page_title, inlinks``: the ``n`` targets with most in-links, ties by smaller id.

    The top-n cut runs per partition before a single merge of at most
    ``n x partitions`` rows; only ``n`` rows meet the title lookup.
    """
    top = (inlink_counts(edges)
           .orderBy(F.desc("inlinks"), F.asc("dst")).limit(n)
           .withColumnRenamed("dst", "page_id"))
    titles = article_pages.select("page_id", "page_title")
    w = Window.orderBy(F.desc("inlinks"), F.asc("page_id"))
    return (top.join(titles, "page_id", "left")
            .select(F.row_number().over(w).alias("rank"), "page_id", "page_title", "inlinks"))


def inlink_quantiles(degrees: DataFrame, probs=(0.5, 0.9, 0.99, 0.999), accuracy: int = 10000) -> DataFrame:
    """``p, in_degree``: approximate quantiles of article in-degree (rank error about 1/accuracy)."""
    q = degrees.agg(F.percentile_approx("in_degree", list(probs), accuracy).alias("q"))
    ps = F.array(*[F.lit(float(p)) for p in probs])
    return (q.select(F.posexplode("q").alias("i", "in_degree"))
            .select(F.element_at(ps, F.col("i") + 1).alias("p"), F.col("in_degree").cast("long").alias("in_degree")))


def approx_distinct_linkers(edges: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``dst, linkers``: HyperLogLog++ estimate of distinct sources per target."""
    return edges.groupBy("dst").agg(F.approx_count_distinct("src", rsd).alias("linkers"))


def wanted_titles(article_links: DataFrame, pages: DataFrame) -> DataFrame:
    """Red links: ``pl_title, links, linking_pages`` for titles no namespace-0 page has."""
    # Count per title first (partial aggregation absorbs hub titles), then drop known titles:
    # the anti-join meets one row per title.
    per_title = (article_links.groupBy("pl_title")
                 .agg(F.count(F.lit(1)).alias("links"), F.count_distinct("pl_from").alias("linking_pages")))
    known = pages.select(F.col("page_title").alias("pl_title"))
    return per_title.join(known, "pl_title", "left_anti")
