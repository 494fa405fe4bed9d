"""Keep a text corpus up to date with new article dumps, cleaning only what changed.

Each refresh writes a folder of its own, ``out_dir``: ``changes/`` (what became of each article), ``documents/`` (the tokens of every
article with a digest of its title and text), and the corpus files of :mod:`topiclinks.plans.text_corpus`. The next refresh reads
``documents/`` of the one before. Document frequencies, pruning and term ids are always those of the newest dump.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topiclinks.operators import text
from topiclinks.plans import text_corpus
from topiclinks.sources.stages import complete_attempt, materialize

log = logging.getLogger(__name__)


def article_changes(digests: DataFrame, before: DataFrame) -> DataFrame:
    """``page_id, digest, change``: whether each article is ``new``, ``edited``, ``unchanged`` or ``deleted`` (``digest`` is null then).

    Both tables hold one ``digest`` for each ``page_id``.
    """
    change = (F.when(F.col("_before").isNull(), "new").when(F.col("digest").isNull(), "deleted")
              .when(F.col("digest") == F.col("_before"), "unchanged").otherwise("edited"))
    return digests.join(before.select("page_id", F.col("digest").alias("_before")), "page_id", "full").select("page_id", "digest", change.alias("change"))


def refresh(articles: DataFrame, out_dir: str, previous: str | None = None, min_df: int = 20, max_df: float = 0.1, size: int = 100000,
            min_tokens: int = 50) -> text_corpus.Corpus:
    """The corpus of ``articles``, which reuses the tokens that the refresh in the folder ``previous`` stored.

    ``articles`` is read twice, so pass a stored table. The numbers of new, edited, deleted and unchanged articles are logged. An empty
    vocabulary is logged too, and gives a corpus without entries.
    """
    spark = articles.sparkSession
    schema = "page_id long, title string, digest string, tokens array<string>"
    before = spark.read.parquet(complete_attempt(spark, f"{previous}/documents")) if previous else spark.createDataFrame([], schema)
    rows = text.content_rows(articles).withColumn("digest", F.sha2(F.to_json(F.struct("title", "text")), 256))
    # Of several versions of an article, one is chosen by its digest, so that reruns agree.
    changes = materialize(spark, f"{out_dir}/changes", lambda: article_changes(rows.groupBy("page_id").agg(F.min("digest").alias("digest")), before))
    counts = {r["change"]: r["count"] for r in changes.groupBy("change").count().collect()}
    log.info("articles: %s", ", ".join(f"{counts.get(c, 0)} {c}" for c in ("new", "edited", "deleted", "unchanged")))

    def documents() -> DataFrame:
        due = rows.join(changes.where("change in ('new', 'edited')"), ["page_id", "digest"], "left_semi").dropDuplicates(["page_id"])
        cleaned = text.tokenize(text.strip_markup(due)).join(changes.select("page_id", "digest"), "page_id")
        same = before.join(changes.where("change = 'unchanged'"), "page_id", "left_semi")
        return same.unionByName(cleaned)

    tokens = materialize(spark, f"{out_dir}/documents", documents).drop("digest")
    corpus = text_corpus.build_from_tokens(spark, lambda: text.filter_articles(tokens, min_tokens), out_dir, min_df, max_df, size)
    if corpus.vocab.isEmpty():
        log.warning("the pruned vocabulary of %s is empty", out_dir)
    text_corpus.write_corpus(corpus, out_dir)
    return corpus
