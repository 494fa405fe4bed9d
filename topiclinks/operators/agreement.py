"""How far two clusterings of the same pages agree.

The text clustering ``T`` is taken as the truth and the link clustering ``L`` as
the prediction.  With cell counts ``n``, cluster sizes ``a`` (T) and ``b`` (L),
``N`` pages and natural logs::

    H(T) = -sum (a/N) ln(a/N)        MI = sum (n/N) ln(N n / (a b))
    EMI  = sum_a sum_b sum_{m=max(1,a+b-N)}^{min(a,b)} (m/N) ln(N m/(a b)) C(a,m) C(N-a,b-m) / C(N,b)
    ARI  = (sum C(n,2) - e) / ((sum C(a,2) + sum C(b,2))/2 - e),  e = sum C(a,2) sum C(b,2) / C(N,2)

Everything is a grouped aggregate over the contingency table, keyed by the pair
of runs, so one code path scores a single pair or every pair of runs.  The only
data-sized step is the page-id join that pairs the labels; the contingency table
has at most ``k_T x k_L`` rows per pair.  The expected mutual information sums
over pairs of *distinct cluster sizes* (at most ``sqrt(2N)`` of them per side),
weighted by how many clusters share each size.  The inner sum over ``m`` leaves out
only terms too small to change a double, so its length grows with the root of
the sizes; it is cut into bounded chunks that are spread over tasks before being expanded.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topiclinks.functions.mathx import log_factorial, mean_of, pairs_of
from topiclinks.session import store_table

KEYS = ("run_a", "run_b")
SCORE_COLUMNS = ("pages", "mi", "h_text", "h_link", "homogeneity", "completeness", "v_measure", "nmi", "ami",
                 "adjusted_rand")


def dedup_labels(labels: DataFrame) -> DataFrame:
    """One label per (run, page): identical repeated rows count once."""
    return labels.select("run", "page_id", "cluster").dropDuplicates(["run", "page_id"])


def cluster_sizes(labels: DataFrame) -> DataFrame:
    """``run, cluster, pages``: distinct pages per cluster of every run."""
    return (dedup_labels(labels).groupBy("run", "cluster")
            .agg(F.count(F.lit(1)).alias("pages")))


def labelled_pairs(labels: DataFrame, text_run: str, link_run: str) -> DataFrame:
    """``run_a, run_b, page_id, text_cluster, link_cluster`` for pages labelled in both runs.

    Pages are matched by page id only.
    """
    d = dedup_labels(labels)
    t = d.where(F.col("run") == text_run).select(F.col("run").alias("run_a"), "page_id",
                                                  F.col("cluster").alias("text_cluster"))
    lk = d.where(F.col("run") == link_run).select(F.col("run").alias("run_b"), "page_id",
                                                   F.col("cluster").alias("link_cluster"))
    return t.join(lk, "page_id").select("run_a", "run_b", "page_id", "text_cluster", "link_cluster")


def all_run_pairs(labels: DataFrame) -> DataFrame:
    """Labelled pairs for every pair of distinct runs ``run_a < run_b``.

    A page carries one label per run, so the page-id join emits at most
    ``runs x runs`` rows per page.
    """
    d = dedup_labels(labels)
    a = d.select(F.col("run").alias("run_a"), "page_id", F.col("cluster").alias("text_cluster"))
    b = d.select(F.col("run").alias("run_b"), "page_id", F.col("cluster").alias("link_cluster"))
    return (a.join(b, "page_id").where(F.col("run_a") < F.col("run_b"))
            .select("run_a", "run_b", "page_id", "text_cluster", "link_cluster"))


def align_clusterings(labels: DataFrame, text_run: str, link_run: str) -> DataFrame:
    """``page_id, text_cluster, link_cluster`` for pages labelled in both runs."""
    return labelled_pairs(labels, text_run, link_run).select("page_id", "text_cluster", "link_cluster")


def contingency(pairs: DataFrame, keys=()) -> DataFrame:
    """``keys..., text_cluster, link_cluster, n``: pages per occurring cell."""
    return (pairs.groupBy(*keys, "text_cluster", "link_cluster")
            .agg(F.count(F.lit(1)).alias("n")))


EMI_CHUNK = 100_000
# Values of ``m`` this improbable (1e-35, as a natural logarithm) are left out.
NEGLIGIBLE = 80.0


def expected_mutual_information(a_sizes: DataFrame, b_sizes: DataFrame, totals: DataFrame, keys,
                                 chunk: int = EMI_CHUNK) -> DataFrame:
    """``keys..., emi`` from the cluster sizes of both sides.

    The sum over ``m`` for one pair of sizes runs over the values near the mean ``a b / N`` of the
    hypergeometric distribution.  By Bernstein's inequality, ``m`` is further than ``t`` from it with a
    probability below ``2 exp(-t^2 / (2 (v + t / 3)))``, where ``v = a b (N - a) / N^2``; ``t`` makes that negligible.  The sum
    is cut into chunks of at most ``chunk`` values, and the chunks are spread over
    tasks before being expanded, so no row or task holds a whole range.
    """
    ah = a_sizes.groupBy(*keys, "a").agg(F.count(F.lit(1)).alias("ca"))
    bh = b_sizes.groupBy(*keys, "b").agg(F.count(F.lit(1)).alias("cb"))
    a, b, n = F.col("a"), F.col("b"), F.col("total")
    mean = a.cast("double") * b / n
    far = NEGLIGIBLE / 3 + F.sqrt(NEGLIGIBLE**2 / 9 + 2 * NEGLIGIBLE * mean * (1 - a / n))
    lo = F.greatest(F.lit(1).cast("long"), a + b - n, F.floor(mean - far))
    hi = F.least(a, b, F.ceil(mean + far)).cast("long")
    # The part of the logarithm of the probability that is the same for all m.
    fixed = log_factorial(a) + log_factorial(b) + log_factorial(n - a) + log_factorial(n - b) - log_factorial(n)
    # An explicit number of tasks, as Spark would merge them by the few bytes of the chunks.
    starts = (ah.join(bh, list(keys)).join(totals, list(keys))
              .select(*keys, "a", "b", "total", (F.col("ca") * F.col("cb")).alias("times"), fixed.alias("fixed"), hi.alias("hi"),
                      F.explode(F.sequence(lo, hi, F.lit(chunk).cast("long"))).alias("s"))
              .repartition(int(a_sizes.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys, "a", "b", "s"))
    m = F.col("m")
    prob = F.exp(F.col("fixed") - log_factorial(m) - log_factorial(a - m) - log_factorial(b - m) - log_factorial(n - a - b + m))
    term = (m.cast("double") / n) * F.log(n.cast("double") * m / (a.cast("double") * b)) * prob
    return (starts
            .select(*keys, "a", "b", "total", "times", "fixed",
                    F.explode(F.sequence(F.col("s"), F.least(F.col("s") + chunk - 1, F.col("hi")))).alias("m"))
            .groupBy(*keys)
            .agg(F.sum(term * F.col("times")).alias("emi")))


def scores(pairs: DataFrame, keys=KEYS, nmi_average: str = "geometric", ami_average: str = "max") -> DataFrame:
    """All agreement scores per group of ``keys`` (one row per group with shared pages).

    ``keys`` must name columns of ``pairs`` that come from the data (for instance
    the run names), so that every join below is an equi-join.
    """
    keys = list(keys)
    # Stored, so that the labels are read and paired once.
    cells = store_table(contingency(pairs, keys), "contingency")
    a_sizes = cells.groupBy(*keys, "text_cluster").agg(F.sum("n").alias("a"))
    b_sizes = cells.groupBy(*keys, "link_cluster").agg(F.sum("n").alias("b"))
    totals = cells.groupBy(*keys).agg(F.sum("n").alias("total"))

    n_tot = F.col("total").cast("double")
    h_t = (a_sizes.join(totals, keys).groupBy(*keys)
           .agg((-F.sum((F.col("a") / n_tot) * F.log(F.col("a") / n_tot))).alias("h_text"),
                F.count(F.lit(1)).alias("k_text"), F.sum(pairs_of(F.col("a"))).alias("pairs_a")))
    h_l = (b_sizes.join(totals, keys).groupBy(*keys)
           .agg((-F.sum((F.col("b") / n_tot) * F.log(F.col("b") / n_tot))).alias("h_link"),
                F.count(F.lit(1)).alias("k_link"), F.sum(pairs_of(F.col("b"))).alias("pairs_b")))
    mi = (cells.join(a_sizes, keys + ["text_cluster"]).join(b_sizes, keys + ["link_cluster"]).join(totals, keys)
          .groupBy(*keys, "total")
          .agg(F.greatest(F.lit(0.0), F.sum((F.col("n") / n_tot)
                                            * F.log(n_tot * F.col("n") / (F.col("a").cast("double") * F.col("b")))))
               .alias("mi"),
               F.sum(pairs_of(F.col("n"))).alias("pairs_n")))
    emi = expected_mutual_information(
        a_sizes.select(*keys, "a"), b_sizes.select(*keys, "b"), totals, keys)

    c = F.col
    both_single = (c("k_text") == 1) & (c("k_link") == 1)
    h = F.when(c("h_text") == 0, 1.0).otherwise(c("mi") / c("h_text"))
    comp = F.when(c("h_link") == 0, 1.0).otherwise(c("mi") / c("h_link"))
    v = F.when(c("homogeneity") + c("completeness") == 0, 0.0).otherwise(
        2.0 * c("homogeneity") * c("completeness") / (c("homogeneity") + c("completeness")))
    nmi = (F.when(both_single, 1.0).when(c("mi") == 0, 0.0)
           .otherwise(c("mi") / mean_of(c("h_text"), c("h_link"), nmi_average)))
    eps = sys.float_info.epsilon
    denom = mean_of(c("h_text"), c("h_link"), ami_average) - c("emi")
    denom = F.when(denom < 0, F.least(denom, F.lit(-eps))).otherwise(F.greatest(denom, F.lit(eps)))
    ami = F.when(both_single, 1.0).otherwise((c("mi") - c("emi")) / denom)
    expected = c("pairs_a") * c("pairs_b") / pairs_of(c("total"))
    ari_special = both_single | ((c("k_text") == c("total")) & (c("k_link") == c("total")))
    ari = F.when(ari_special, 1.0).otherwise(
        (c("pairs_n") - expected) / ((c("pairs_a") + c("pairs_b")) / 2.0 - expected))

    return (mi.join(h_t, keys).join(h_l, keys).join(emi, keys)
            .withColumn("homogeneity", h).withColumn("completeness", comp)
            .select(*keys, c("total").alias("pages"), "mi", "h_text", "h_link", "homogeneity", "completeness",
                    v.alias("v_measure"), nmi.alias("nmi"), ami.alias("ami"), ari.alias("adjusted_rand")))


def pair_scores(labels: DataFrame, text_run: str, link_run: str, nmi_average: str = "geometric",
                ami_average: str = "max") -> DataFrame:
    """Exactly one row of scores for two runs; ``pages`` = 0 and null scores when no page is shared."""
    grouped = scores(labelled_pairs(labels, text_run, link_run), KEYS, nmi_average, ami_average)
    aggs = [F.coalesce(F.max("pages"), F.lit(0).cast("long")).alias("pages")]
    aggs += [F.max(name).alias(name) for name in SCORE_COLUMNS if name != "pages"]
    return grouped.agg(*aggs)

