"""Online variational LDA on TF-IDF vectors, document-topic mixtures and top terms.

Sparse document vectors are built on the JVM: a ``CountVectorizerModel`` over the
pruned vocabulary (term index = ``term_id``) counts tokens, an element-wise
product applies ``log2(N / df)``, and a ``Normalizer`` scales each document to
unit length -- the same numbers as the long-form TF-IDF table, without a Python
UDF.  Only the vocabulary (at most ``size`` terms) and the fitted topic matrix
(``k x terms``) live on the driver; :mod:`topiclinks.operators.online_lda` fits it.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from topiclinks.operators import online_lda
from topiclinks.operators.online_lda import TopicWeights


def tfidf_vectors(kept: DataFrame, vocab: DataFrame, n_docs: int) -> DataFrame:
    """``page_id, known_tokens, features``: sparse L2-normalised TF-IDF vectors indexed by ``term_id``.

    ``known_tokens`` counts the tokens that are in the vocabulary, repeats included.  Documents
    whose terms were all pruned get an all-zero vector.
    """
    rows = vocab.select("term_id", "term", "df").orderBy("term_id").collect()
    # Spark refuses an empty vocabulary; no token is an empty string.
    terms = [r["term"] for r in rows] or [""]
    idf = [math.log2(n_docs / r["df"]) for r in rows] or [0.0]
    counts = CountVectorizerModel.from_vocabulary(terms, inputCol="tokens", outputCol="_tf")
    scaled = ElementwiseProduct(scalingVec=Vectors.dense(idf), inputCol="_tf", outputCol="_w")
    unit = Normalizer(p=2.0, inputCol="_w", outputCol="features")
    known = F.aggregate(F.unwrap_udt("_tf")["values"], F.lit(0.0), lambda total, n: total + n).cast("long")
    return unit.transform(scaled.transform(counts.transform(kept.select("page_id", "tokens")))).select(
        "page_id", known.alias("known_tokens"), "features")


def vector_entries(vectors: DataFrame) -> DataFrame:
    """``page_id, term_id, weight``: the entries of sparse vectors other than 0, without a shuffle."""
    sparse = F.unwrap_udt("features")
    return (vectors.select("page_id", F.explode(F.arrays_zip(sparse["indices"].alias("term_id"),
                                                             sparse["values"].alias("weight"))).alias("e"))
            .select("page_id", "e.term_id", "e.weight").where(F.col("weight") != 0))


def fit_topics(vectors: DataFrame, n_docs: int, k: int = 100, passes: int = 1, seed: int = 999,
               batch_size: int = 2000) -> TopicWeights:
    """Fit online LDA on TF-IDF weights (fractional weights, not counts); each pass uses every document once."""
    return online_lda.fit(vectors, n_docs, k, passes, seed, batch_size)


def topic_terms(model: TopicWeights) -> DataFrame:
    """``topic, term_id, weight``: every term's weight in every topic; weights sum to 1 per topic."""
    by_term = model.by_term(model.weights / model.weights.sum(axis=1, keepdims=True))
    return by_term.select("term_id", F.posexplode("weights").alias("topic", "weight")).select("topic", "term_id", "weight")


def document_topics(model: TopicWeights, vectors: DataFrame, min_prob: float = 0.01) -> DataFrame:
    """``page_id, topic, prob``: each document's topic mixture, weights under ``min_prob`` dropped."""
    return (vectors.select("page_id", F.posexplode(model.mixture(F.col("features"))).alias("topic", "prob"))
            .where(F.col("prob") >= min_prob))


def topic_mixtures(model: TopicWeights, vectors: DataFrame, min_prob: float = 0.0) -> DataFrame:
    """``vectors`` with ``weights``, one per topic, in place of ``features``; those under ``min_prob`` are 0.

    A document without known words has only zeros.
    """
    weights = F.transform(model.mixture(F.col("features")), lambda p: F.when(p >= min_prob, p).otherwise(F.lit(0.0)))
    return vectors.withColumn("weights", weights).drop("features")


def top_terms(terms_by_topic: DataFrame, vocab: DataFrame, n: int = 10) -> DataFrame:
    """``topic, rank, term, weight``: the ``n`` heaviest terms per topic, ties by smaller term id."""
    w = Window.partitionBy("topic").orderBy(F.desc("weight"), F.asc("term_id"))
    ranked = terms_by_topic.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return (ranked.join(F.broadcast(vocab.select("term_id", "term")), "term_id")
            .select("topic", F.col("rank").cast("int").alias("rank"), "term", "weight"))


def describe_clusters(labels: DataFrame, entries: DataFrame, vocab: DataFrame, n: int = 10) -> DataFrame:
    """``run, cluster, rank, term, weight, members``: the ``n`` terms of greatest mean TF-IDF weight in each cluster.

    ``labels`` holds ``run, page_id, cluster`` of articles in the corpus, repeats allowed; ``members`` counts them. Weights
    that agree to 9 decimals are ties and go by term.
    """
    labels = labels.select("run", "page_id", "cluster").distinct()
    sizes = labels.groupBy("run", "cluster").agg(F.count("*").alias("members"))
    sums = labels.join(entries, "page_id").groupBy("run", "cluster", "term_id").agg(F.sum("weight").alias("total"))
    # No more rows than the vocabulary has terms, and than the runs have clusters.
    weights = (sums.join(F.broadcast(vocab.select("term_id", "term")), "term_id").join(F.broadcast(sizes), ["run", "cluster"])
               .withColumn("weight", F.col("total") / F.col("members")).where(F.col("weight") > 0))
    order = Window.partitionBy("run", "cluster").orderBy(F.desc(F.round("weight", 9)), "term")
    return (weights.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
            .select("run", "cluster", "rank", "term", "weight", "members"))
