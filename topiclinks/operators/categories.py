"""Categories that editors gave the articles, as a yardstick for clusterings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topiclinks.functions import wikilinks
from topiclinks.operators.text import content_rows
from topiclinks.session import store_table


def category_members(articles: DataFrame) -> DataFrame:
    """``page_id, category``: every category of every article once."""
    named = content_rows(articles).select("page_id", wikilinks.categories(F.col("text")).alias("names"))
    return named.where(F.size("names") > 0).dropDuplicates(["page_id"]).select("page_id", F.explode("names").alias("category"))


def category_agreement(labels: DataFrame, members: DataFrame) -> DataFrame:
    """``run, pages, memberships, together, chance, lift``: how far the clusters of each run keep categories together.

    ``labels`` holds ``run, page_id, cluster``, repeats allowed, ``members`` the distinct ``page_id, category``. Only labelled pages with a category
    count. ``together`` is the mean share of a category's other pages that are in a page's own cluster, over all memberships
    in categories of at least two such pages; ``chance`` is the same share of all other pages, over all pages. Means over nothing are null.

    All figures come from the sizes of categories, clusters and their overlaps, so no pairs of pages are made.
    """
    labels = store_table(labels.select("run", "page_id", "cluster").distinct(), "labels")
    members = store_table(members, "category-members")
    overlaps = store_table(labels.join(members, "page_id").groupBy("run", "category", "cluster").agg(F.count("*").alias("n")), "overlaps")
    n, inside = F.col("n"), F.sum(F.col("n") * (F.col("n") - 1))
    categories = overlaps.groupBy("run", "category").agg(F.sum("n").alias("n"), inside.alias("pairs")).where(n > 1)
    together = categories.groupBy("run").agg(F.sum("n").alias("memberships"), F.sum(F.col("pairs") / (n - 1)).alias("_together"))
    clusters = labels.join(members.select("page_id").distinct(), "page_id", "left_semi").groupBy("run", "cluster").agg(F.count("*").alias("n"))
    chance = clusters.groupBy("run").agg(F.sum("n").alias("pages"), inside.alias("_pairs"))
    found = labels.select("run").distinct().join(chance, "run", "left").join(together, "run", "left")
    pages, memberships = (F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("pages", "memberships"))
    scores = found.select("run", pages, memberships, F.try_divide("_together", "memberships").alias("together"),
                          F.try_divide("_pairs", F.col("pages") * (F.col("pages") - 1)).alias("chance"))
    return scores.withColumn("lift", F.try_divide("together", "chance"))
