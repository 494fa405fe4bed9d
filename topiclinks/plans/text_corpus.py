"""The text preprocessing and index jobs: article rows to vocabulary, corpora and index files.

``vectorize`` writes into an attempt folder under ``out_dir`` (marked complete
when done, and not written again by a resumed run):

* ``wordids/`` -- the vocabulary file (document count, then ``id<TAB>word<TAB>df``)
* ``bow/`` and ``tfidf/`` -- Matrix Market corpora, rows = ``doc_no + 1``
* ``docs_metadata/`` -- ``doc_no, page_id, title`` (Parquet) linking rows to pages

Kept articles, index and vocabulary are stages under ``out_dir/stages``, which a
resumed run reads instead of cleaning the texts again.

``export_index`` writes ``index/`` ('page_id, title ' lines in doc_no order),
``bow/`` and ``docs_metadata/``.
"""

from __future__ import annotations

import functools
import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from topiclinks.operators import text, topics
from topiclinks.sources.corpus_files import write_article_index, write_matrix_market, write_vocabulary
from topiclinks.sources.stages import is_complete, mark_complete, materialize, new_attempt

log = logging.getLogger(__name__)


@dataclass
class Corpus:
    kept: DataFrame     # page_id, title, tokens, n_tokens
    n_docs: int
    vocab: DataFrame    # term_id, term, df
    bow: DataFrame      # page_id, term_id, tf
    stages: str         # folder of the stored parts

    @functools.cached_property
    def index(self) -> DataFrame:
        """``doc_no, page_id, title``, built when first asked for."""
        return materialize(self.kept.sparkSession, f"{self.stages}/index", lambda: text.article_index(self.kept))

    @property
    def tfidf(self) -> DataFrame:
        """``page_id, term_id, weight``; needs a vocabulary that is not empty."""
        return topics.vector_entries(topics.tfidf_vectors(self.kept, self.vocab, self.n_docs))


def build(articles: DataFrame, out_dir: str, min_df: int = 20, max_df: float = 0.1, size: int = 100000,
          min_tokens: int = 50) -> Corpus:
    """Clean the articles and choose the vocabulary, each as a stage under ``out_dir/stages``."""
    return build_from_tokens(articles.sparkSession, lambda: text.kept_articles(articles, min_tokens), out_dir, min_df, max_df, size)


def build_from_tokens(spark: SparkSession, kept_articles: Callable[[], DataFrame], out_dir: str, min_df: int = 20, max_df: float = 0.1,
                      size: int = 100000) -> Corpus:
    """``build`` for articles that are cleaned elsewhere: ``kept_articles`` is called unless its stage is complete."""
    stages = f"{out_dir}/stages"
    kept = materialize(spark, f"{stages}/kept", kept_articles)
    n_docs = kept.count()
    vocab = materialize(spark, f"{stages}/vocabulary", lambda: text.prune_vocabulary(
        text.build_vocabulary(kept), n_docs, min_df, max_df, size))
    return Corpus(kept, n_docs, vocab, text.bag_of_words(kept, vocab), stages)


def _by_doc_no(matrix: DataFrame, index: DataFrame) -> DataFrame:
    return matrix.join(index.select("page_id", "doc_no"), "page_id")


def vectorize(articles: DataFrame, out_dir: str, min_df: int = 20, max_df: float = 0.1,
              size: int = 100000) -> Corpus:
    """Build and write the corpus; raises ``EmptyVocabularyError`` when pruning leaves no term."""
    corpus = build(articles, out_dir, min_df, max_df, size)
    text.require_terms(corpus.vocab)
    write_corpus(corpus, out_dir)
    return corpus


def write_corpus(corpus: Corpus, out_dir: str) -> None:
    """Write the vocabulary, both corpora and their metadata, unless ``out_dir`` has them."""
    spark = corpus.kept.sparkSession
    if is_complete(spark, out_dir):
        log.info("corpus files in %s are complete; not written again", out_dir)
        return
    target = new_attempt(out_dir)
    n_terms = corpus.vocab.count()
    write_vocabulary(corpus.vocab, corpus.n_docs, f"{target}/wordids")
    write_matrix_market(_by_doc_no(corpus.bow, corpus.index), corpus.n_docs, n_terms, f"{target}/bow",
                        value_col="tf")
    write_matrix_market(_by_doc_no(corpus.tfidf, corpus.index), corpus.n_docs, n_terms, f"{target}/tfidf")
    corpus.index.write.parquet(f"{target}/docs_metadata")
    mark_complete(spark, target)
    log.info("corpus: %d documents, %d terms, files in %s", corpus.n_docs, n_terms, target)


def export_index(articles: DataFrame, out_dir: str, min_df: int = 20, max_df: float = 0.1,
                 size: int = 100000) -> Corpus:
    """Number the kept articles, write the index file and the bag-of-words corpus with its metadata.

    An empty vocabulary still gives an index; the corpus then has no entries.
    """
    corpus = build(articles, out_dir, min_df, max_df, size)
    spark = articles.sparkSession
    if is_complete(spark, out_dir):
        log.info("index files in %s are complete; not written again", out_dir)
        return corpus
    target = new_attempt(out_dir)
    write_article_index(corpus.index, f"{target}/index")
    n_terms = corpus.vocab.count()
    write_matrix_market(_by_doc_no(corpus.bow, corpus.index), corpus.n_docs, n_terms, f"{target}/bow",
                        value_col="tf")
    corpus.index.write.parquet(f"{target}/docs_metadata")
    mark_complete(spark, target)
    return corpus
