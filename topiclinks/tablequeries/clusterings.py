"""Named queries over stored clusterings (``cluster_labels``) and topic weights (``topic_mixtures``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topiclinks.operators import agreement, clustering, topicvectors
from topiclinks.session import read_table

TEXT_RUN = "kmeans_k100_pass1"
LINK_RUN = "pic_k100_iter25"
TOPIC_RUN = "lda_k100_pass1"


def _labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "cluster_labels")


def _one_score(spark, tables_dir, name, text_run=TEXT_RUN, link_run=LINK_RUN, **kw) -> DataFrame:
    return agreement.pair_scores(_labels(spark, tables_dir), text_run, link_run, **kw).select("pages", name)


def align_clusterings(spark: SparkSession, tables_dir: str, text_run: str = TEXT_RUN,
                      link_run: str = LINK_RUN) -> DataFrame:
    """Each page's text cluster beside its link cluster, matched by page id."""
    return agreement.align_clusterings(_labels(spark, tables_dir), text_run, link_run)


def contingency(spark: SparkSession, tables_dir: str, text_run: str = TEXT_RUN, link_run: str = LINK_RUN) -> DataFrame:
    """Pages per (text cluster, link cluster) cell."""
    return agreement.contingency(align_clusterings(spark, tables_dir, text_run, link_run))


def mutual_information(spark: SparkSession, tables_dir: str, text_run: str = TEXT_RUN,
                       link_run: str = LINK_RUN) -> DataFrame:
    """Mutual information and both entropies of two clusterings."""
    return agreement.pair_scores(_labels(spark, tables_dir), text_run, link_run).select(
        "pages", "mi", "h_text", "h_link")


def homogeneity(spark: SparkSession, tables_dir: str, text_run: str = TEXT_RUN, link_run: str = LINK_RUN) -> DataFrame:
    """Homogeneity of the link clustering, text clustering as truth."""
    return _one_score(spark, tables_dir, "homogeneity", text_run, link_run)


def completeness(spark: SparkSession, tables_dir: str, text_run: str = TEXT_RUN,
                 link_run: str = LINK_RUN) -> DataFrame:
    """Completeness of the link clustering, text clustering as truth."""
    return _one_score(spark, tables_dir, "completeness", text_run, link_run)


def v_measure(spark: SparkSession, tables_dir: str, text_run: str = TEXT_RUN, link_run: str = LINK_RUN) -> DataFrame:
    """Harmonic mean of homogeneity and completeness."""
    return _one_score(spark, tables_dir, "v_measure", text_run, link_run)


def nmi(spark: SparkSession, tables_dir: str, text_run: str = TEXT_RUN, link_run: str = LINK_RUN,
        average: str = "geometric") -> DataFrame:
    """Normalised mutual information (geometric mean by default)."""
    return _one_score(spark, tables_dir, "nmi", text_run, link_run, nmi_average=average)


def ami(spark: SparkSession, tables_dir: str, text_run: str = TEXT_RUN, link_run: str = LINK_RUN,
        average: str = "max") -> DataFrame:
    """Adjusted mutual information (max normalisation by default)."""
    return _one_score(spark, tables_dir, "ami", text_run, link_run, ami_average=average)


def adjusted_rand(spark: SparkSession, tables_dir: str, text_run: str = TEXT_RUN,
                  link_run: str = LINK_RUN) -> DataFrame:
    """Adjusted Rand index of two clusterings."""
    return _one_score(spark, tables_dir, "adjusted_rand", text_run, link_run)


def clustering_comparison(spark: SparkSession, tables_dir: str, text_run: str = TEXT_RUN,
                          link_run: str = LINK_RUN) -> DataFrame:
    """The evaluation job: every agreement score of a text and a link clustering in one row."""
    return agreement.pair_scores(_labels(spark, tables_dir), text_run, link_run).select(
        "pages", "homogeneity", "completeness", "v_measure", "nmi", "ami", "adjusted_rand")


def agreement_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Agreement scores between every pair of stored runs."""
    pairs = agreement.all_run_pairs(_labels(spark, tables_dir))
    return agreement.scores(pairs).select("run_a", "run_b", "pages", "nmi", "ami", "v_measure", "adjusted_rand")


def cluster_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages per cluster of every stored run."""
    return agreement.cluster_sizes(_labels(spark, tables_dir))


def topic_matrix(spark: SparkSession, tables_dir: str, run: str = TOPIC_RUN, k: int = 100) -> DataFrame:
    """Dense k-topic weight vector per page of one stored topic run."""
    return topicvectors.topic_matrix(
        topicvectors.topic_weights(read_table(spark, tables_dir, "topic_mixtures"), run), k)


def cluster_topic_profile(spark: SparkSession, tables_dir: str, label_run: str = TEXT_RUN,
                          topic_run: str = TOPIC_RUN) -> DataFrame:
    """Heaviest mean topic of each stored k-means cluster."""
    weights = topicvectors.topic_weights(read_table(spark, tables_dir, "topic_mixtures"), topic_run)
    labels = agreement.dedup_labels(_labels(spark, tables_dir)).where(F.col("run") == label_run)
    return topicvectors.cluster_topic_profile(weights, labels)


def silhouette(spark: SparkSession, tables_dir: str, label_run: str = TEXT_RUN, topic_run: str = TOPIC_RUN,
               k: int = 100) -> DataFrame:
    """Mean silhouette of stored k-means labels over stored topic vectors."""
    vectors = topicvectors.with_features(topic_matrix(spark, tables_dir, topic_run, k))
    labels = (agreement.dedup_labels(_labels(spark, tables_dir)).where(F.col("run") == label_run)
              .select("page_id", "cluster"))
    return clustering.silhouette_table(spark, vectors.join(labels, "page_id"))
