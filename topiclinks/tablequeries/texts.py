"""Named queries over the ``articles`` table: cleaning, tokenising, vocabulary and TF-IDF."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topiclinks.operators import anchors, categories, graph, linked_texts, links, suggestions, text, topics
from topiclinks.session import new_work_dir, read_table, store_table


def _articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "articles")


def _kept(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text.kept_articles(_articles(spark, tables_dir))


def strip_markup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Article text with wiki markup removed."""
    return text.strip_markup(text.text_documents(_articles(spark, tables_dir))).select("page_id", "text")


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-case word tokens of each cleaned article."""
    docs = text.strip_markup(text.text_documents(_articles(spark, tables_dir)))
    return text.tokenize(docs).select("page_id", "tokens")


def filter_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Content articles with at least 50 tokens."""
    return _kept(spark, tables_dir).select("page_id", "title", "n_tokens")


def article_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap-free document numbers of the kept articles in page-id order."""
    return text.article_index(_kept(spark, tables_dir))


def build_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct terms of the kept articles with document frequencies."""
    return text.build_vocabulary(_kept(spark, tables_dir))


def pruned_vocabulary(spark: SparkSession, tables_dir: str, min_df: int = 20, max_df: float = 0.1,
                      size: int = 100000) -> tuple[DataFrame, DataFrame, int]:
    """``(kept articles, pruned vocabulary, N)`` with the kept articles stored for reuse."""
    kept = store_table(_kept(spark, tables_dir), "kept-articles")
    n_docs = kept.count()
    vocab = text.prune_vocabulary(text.build_vocabulary(kept), n_docs, min_df, max_df, size)
    return kept, vocab, n_docs


def prune_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Terms kept by the default document-frequency thresholds, numbered by frequency."""
    return pruned_vocabulary(spark, tables_dir)[1]


def bag_of_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Term counts per kept article over the pruned vocabulary."""
    kept, vocab, _ = pruned_vocabulary(spark, tables_dir)
    return text.bag_of_words(kept, vocab)


def tfidf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """L2-normalised TF-IDF weights per kept article and term."""
    return topics.vector_entries(topics.tfidf_vectors(*pruned_vocabulary(spark, tables_dir)))


def segment_sections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Articles split into level-2 sections; one gzipped JSON object per article is also written."""
    sections = store_table(text.segment_sections(text.text_documents(_articles(spark, tables_dir))), "sections")
    path = f"{new_work_dir(spark, 'sections')}/sections"
    text.sections_by_article(sections).write.option("compression", "gzip").json(path)
    return sections


def suggest_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every article, the ten articles closest to it in text that it does not link to yet."""
    g = links.LinkGraph(read_table(spark, tables_dir, "page"), read_table(spark, tables_dir, "pagelinks"))
    vectors = topics.tfidf_vectors(*pruned_vocabulary(spark, tables_dir))
    return suggestions.suggest_links(vectors.join(g.article_ids.distinct(), "page_id", "left_semi"), g.edges)


def describe_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most typical words of every cluster of every stored run."""
    kept, vocab, n_docs = pruned_vocabulary(spark, tables_dir)
    labels = read_table(spark, tables_dir, "cluster_labels").join(kept.select("page_id"), "page_id", "left_semi")
    return topics.describe_clusters(labels, topics.vector_entries(topics.tfidf_vectors(kept, vocab, n_docs)), vocab)


def anchor_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wordings under which articles link to each article, and how often each wording means it."""
    return anchors.anchor_dictionary(_articles(spark, tables_dir))


def category_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well every stored clustering keeps the articles of a category together."""
    return categories.category_agreement(read_table(spark, tables_dir, "cluster_labels"), categories.category_members(_articles(spark, tables_dir)))


def link_text_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every indexed article, how close in text the articles it links to are, and all others."""
    kept, vocab, n_docs = pruned_vocabulary(spark, tables_dir)
    edges = links.link_graph(read_table(spark, tables_dir, "page"), read_table(spark, tables_dir, "pagelinks"))
    return linked_texts.link_text_similarity(topics.tfidf_vectors(kept, vocab, n_docs), graph.induced_subgraph(edges, kept.select("page_id")))
