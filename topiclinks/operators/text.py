"""Article text to vocabulary, bag of words and TF-IDF, all as DataFrame operations.

Scale notes.  Cleaning and tokenising are row-local expressions.  Document
frequencies and term counts are explode + group-by with partial aggregation, so
common terms are pre-counted in every task before the shuffle.  The pruned
vocabulary is bounded by its ``size`` parameter, which is what makes broadcasting
it to the token join safe.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from topiclinks.functions import markup
from topiclinks.operators.ordinals import number_rows
from topiclinks.session import store_table

log = logging.getLogger(__name__)


class EmptyVocabularyError(ValueError):
    """Raised when pruning leaves no term, so no corpus can be built."""


def content_rows(articles: DataFrame) -> DataFrame:
    """Namespace-0, non-redirect article rows with text: ``page_id, title, text`` (repeats not removed)."""
    return (articles
            .where((F.col("ns") == 0) & F.col("text").isNotNull() & F.col("redirect_title").isNull()
                   & ~markup.is_redirect_text(F.col("text")))
            .select("page_id", "title", "text"))


def text_documents(articles: DataFrame) -> DataFrame:
    """Distinct namespace-0, non-redirect article rows with text: ``page_id, title, text``."""
    return content_rows(articles).dropDuplicates(["page_id"])


def strip_markup(docs: DataFrame) -> DataFrame:
    """``page_id, title, text`` with wiki markup removed from the text."""
    return docs.select("page_id", "title", markup.strip_markup(F.col("text")).alias("text"))


def tokenize(docs: DataFrame, min_len: int = 2, max_len: int = 15) -> DataFrame:
    """``page_id, title, tokens`` from cleaned text."""
    return docs.select("page_id", "title", markup.tokenize(F.col("text"), min_len, max_len).alias("tokens"))


def filter_articles(tokens: DataFrame, min_tokens: int = 50, prefixes=markup.NAMESPACE_PREFIXES) -> DataFrame:
    """Documents with at least ``min_tokens`` tokens and no namespace prefix in the title.

    Keeps ``page_id, title, tokens, n_tokens``.
    """
    return (tokens.withColumn("n_tokens", F.size("tokens"))
            .where((F.col("n_tokens") >= min_tokens) & ~markup.has_namespace_prefix(F.col("title"), prefixes)))


def kept_articles(articles: DataFrame, min_tokens: int = 50) -> DataFrame:
    """The corpus: raw article rows to kept documents with their tokens.

    Repeated article rows are dropped after cleaning and tokenising: the shuffle
    then moves token arrays rather than raw wikitext, and the token-count filter
    sits above the de-duplication, so the cleaning expressions run once per row
    instead of being copied into the filter.
    """
    tokens = tokenize(strip_markup(content_rows(articles))).dropDuplicates(["page_id"])
    return filter_articles(tokens, min_tokens)


def article_index(kept: DataFrame, start: int = 0) -> DataFrame:
    """``doc_no, page_id, title``: gap-free numbers in page-id order (0-based unless ``start``).

    The id/title projection is stored: the numbering reads it twice (cut points,
    then numbers), and recomputing it would clean and tokenise the texts again.
    """
    ids = store_table(kept.select("page_id", "title"), "article-ids")
    return number_rows(ids, "page_id", "doc_no", start).select("doc_no", "page_id", "title")


def build_vocabulary(kept: DataFrame) -> DataFrame:
    """``term, df``: every distinct token with the number of documents containing it."""
    return (kept.select(F.explode(F.array_distinct("tokens")).alias("term"))
            .groupBy("term").agg(F.count(F.lit(1)).alias("df")))


def prune_vocabulary(vocab: DataFrame, n_docs: int, min_df: int = 20, max_df: float = 0.1,
                     size: int = 100000) -> DataFrame:
    """``term_id, term, df``: terms with ``min_df <= df <= max_df * N``, the ``size`` most frequent.

    Order is df descending, then term in code-point order; ``term_id`` follows it.
    Instead of a global sort, a histogram of df values finds the cut-off df; only
    ties at the cut-off are ordered by term, and only the kept terms (at most
    ``size``) are numbered in one ordered window.
    """
    kept = vocab.where((F.col("df") >= min_df) & (F.col("df") <= F.lit(max_df) * F.lit(n_docs)))
    hist = kept.groupBy("df").agg(F.count(F.lit(1)).alias("terms"))
    cum = hist.select("df", "terms", F.sum("terms").over(Window.orderBy(F.desc("df"))).alias("cum"))
    cut = cum.where(F.col("cum") >= size).orderBy("cum").limit(1).collect()
    if cut:
        d_star, terms_at, cum_at = cut[0]["df"], cut[0]["terms"], cut[0]["cum"]
        above = kept.where(F.col("df") > d_star)
        room = size - (cum_at - terms_at)
        ties = kept.where(F.col("df") == d_star).orderBy("term").limit(room)
        kept = above.unionByName(ties)
    numbered = kept.select(
        (F.row_number().over(Window.orderBy(F.desc("df"), F.asc("term"))) - 1).cast("int").alias("term_id"),
        "term", F.col("df").cast("long").alias("df"))
    return numbered


def require_terms(vocab: DataFrame) -> DataFrame:
    """Raise :class:`EmptyVocabularyError` when the pruned vocabulary is empty."""
    if vocab.limit(1).count() == 0:
        raise EmptyVocabularyError("the pruned vocabulary is empty: lower min_df or raise max_df for small corpora")
    return vocab


def bag_of_words(kept: DataFrame, vocab: DataFrame) -> DataFrame:
    """``page_id, term_id, tf``: vocabulary term counts per document; other tokens dropped."""
    terms = F.broadcast(vocab.select("term", "term_id"))
    return (kept.select("page_id", F.explode("tokens").alias("term"))
            .join(terms, "term")
            .groupBy("page_id", "term_id").agg(F.count(F.lit(1)).alias("tf")))


def tfidf(bow: DataFrame, vocab: DataFrame, n_docs: int) -> DataFrame:
    """``page_id, term_id, weight``: ``tf * log2(N / df)``, L2-normalised per document, zeros dropped."""
    dfs = F.broadcast(vocab.select("term_id", "df"))
    w = (bow.join(dfs, "term_id")
         .select("page_id", "term_id",
                 (F.col("tf") * F.log2(F.lit(float(n_docs)) / F.col("df"))).alias("w"))
         .where(F.col("w") != 0))
    norm = F.sqrt(F.sum(F.col("w") * F.col("w")).over(Window.partitionBy("page_id")))
    return w.select("page_id", "term_id", (F.col("w") / norm).alias("weight"))


_SECTION_HEADING = r"(?md)^==(?!=)(.+?)(?<!=)==[ \t]*$"
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def _strip(c):
    return F.regexp_replace(c, _EDGE_SPACE, "")


def segment_sections(docs: DataFrame, min_chars: int = 200) -> DataFrame:
    """``page_id, title, pos, heading, text``: articles split at level-2 heading lines.

    The text before the first heading is section 0, headed 'Introduction', kept even
    when empty.  Deeper headings stay inside their section.
    """
    long_docs = docs.where(F.char_length("text") >= min_chars)
    headings = F.concat(F.array(F.lit("Introduction")),
                        F.transform(F.regexp_extract_all(F.col("text"), F.lit(_SECTION_HEADING), 1), _strip))
    pieces = F.transform(F.split(F.col("text"), _SECTION_HEADING, -1), _strip)
    return (long_docs.select("page_id", "title",
                             F.posexplode(F.arrays_zip(headings.alias("heading"), pieces.alias("body")))
                             .alias("pos", "s"))
            .select("page_id", "title", F.col("pos").cast("int").alias("pos"),
                    F.col("s.heading").alias("heading"), F.col("s.body").alias("text")))


def sections_by_article(sections: DataFrame) -> DataFrame:
    """One row per article: ``title, section_titles, section_texts`` in section order."""
    grouped = sections.groupBy("page_id", "title").agg(
        F.sort_array(F.collect_list(F.struct("pos", "heading", "text"))).alias("s"))
    return grouped.select("title", F.col("s.heading").alias("section_titles"), F.col("s.text").alias("section_texts"))
