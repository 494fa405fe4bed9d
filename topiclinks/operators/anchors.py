"""The wordings under which articles link to each other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topiclinks.functions import markup, wikilinks
from topiclinks.session import store_table


def page_meanings(pages: DataFrame) -> DataFrame:
    """``title, page_id``: the article that each title means, from ``page_id, title, redirect, redirect_title``.

    An article's own title comes before a redirect's, which is followed once. Of several articles, the smallest id counts.
    """
    own = pages.where(~F.col("redirect")).groupBy("title").agg(F.min("page_id").alias("page_id"))
    named = pages.where(F.col("redirect_title").isNotNull()).select("title", wikilinks.page_title(F.col("redirect_title")).alias("_target")).distinct()
    followed = named.join(own.withColumnRenamed("title", "_target"), "_target").select("title", "page_id", F.lit(1).alias("hops"))
    ways = own.withColumn("hops", F.lit(0)).unionByName(followed)
    return ways.groupBy("title").agg(F.min(F.struct("hops", "page_id"))["page_id"].alias("page_id"))


def anchor_dictionary(articles: DataFrame) -> DataFrame:
    """``wording, page_id, links, share``: how often each wording links to each article, and its share of the wording's links.

    Links to anything but an article, directly or over one redirect, are left out, and so are links without visible text.
    Repeated article rows count once, repeated links within an article each time.
    """
    text = F.col("text")
    redirect = F.col("redirect_title").isNotNull() | F.coalesce(markup.is_redirect_text(text), F.lit(False))
    # One scan of the texts leaves what both the titles and the links need.
    pages = store_table(articles.where("ns = 0").select(
        "page_id", "title", "redirect_title", redirect.alias("redirect"), F.when(~redirect, wikilinks.links(text)).alias("links")), "page-links")
    links = pages.where("links is not null").select("page_id", "links").dropDuplicates(["page_id"]).select(F.explode("links").alias("link")).select("link.*")
    # Counted and stored before they meet the titles, so that a title of very many wordings can be split.
    counted = store_table(links.where("wording != ''").groupBy("title", "wording").agg(F.count("*").alias("links")), "wordings")
    meanings = store_table(page_meanings(pages), "page-meanings")
    meant = store_table(counted.join(meanings, "title").groupBy("wording", "page_id").agg(F.sum("links").alias("links")), "anchors")
    totals = store_table(meant.groupBy("wording").agg(F.sum("links").alias("_all")), "wording-totals")
    return meant.join(totals, "wording").select("wording", "page_id", "links", (F.col("links") / F.col("_all")).alias("share"))
