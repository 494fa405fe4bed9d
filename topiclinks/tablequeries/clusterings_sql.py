"""Reference SQL (DuckDB dialect) stating what the clustering queries return.

The agreement scores are written with ``lgamma`` and direct sums over clusters,
an independent route from the Spark implementation.
"""

_LABELS = "d AS (SELECT DISTINCT run, page_id, cluster FROM cluster_labels)"

_DEFAULT_PAIR = """
pr AS (
  SELECT t.run AS run_a, l.run AS run_b, t.page_id, t.cluster AS text_cluster, l.cluster AS link_cluster
  FROM d t JOIN d l ON t.page_id = l.page_id
  WHERE t.run = 'kmeans_k100_pass1' AND l.run = 'pic_k100_iter25')"""

_ALL_PAIRS = """
pr AS (
  SELECT t.run AS run_a, l.run AS run_b, t.page_id, t.cluster AS text_cluster, l.cluster AS link_cluster
  FROM d t JOIN d l ON t.page_id = l.page_id WHERE t.run < l.run)"""

# Scores per (run_a, run_b) from the labelled pairs ``pr``.
_SCORES = """
cells AS (SELECT run_a, run_b, text_cluster, link_cluster, count(*) AS n FROM pr GROUP BY ALL),
ma AS (SELECT run_a, run_b, text_cluster, sum(n)::BIGINT AS a FROM cells GROUP BY ALL),
mb AS (SELECT run_a, run_b, link_cluster, sum(n)::BIGINT AS b FROM cells GROUP BY ALL),
tot AS (SELECT run_a, run_b, sum(n)::DOUBLE AS tn FROM cells GROUP BY ALL),
ht AS (SELECT run_a, run_b, -sum(a / tn * ln(a / tn)) AS h_text, count(*) AS kt, sum(a * (a - 1) / 2.0) AS sa
       FROM ma JOIN tot USING (run_a, run_b) GROUP BY ALL),
hl AS (SELECT run_a, run_b, -sum(b / tn * ln(b / tn)) AS h_link, count(*) AS kl, sum(b * (b - 1) / 2.0) AS sb
       FROM mb JOIN tot USING (run_a, run_b) GROUP BY ALL),
mi AS (SELECT run_a, run_b, greatest(0.0, sum(n / tn * ln(tn * n / (a * b)))) AS mi, sum(n * (n - 1) / 2.0) AS sn
       FROM cells JOIN ma USING (run_a, run_b, text_cluster) JOIN mb USING (run_a, run_b, link_cluster)
       JOIN tot USING (run_a, run_b) GROUP BY ALL),
terms AS (
  SELECT run_a, run_b, a, b, tn, unnest(generate_series(greatest(1, a + b - tn::BIGINT), least(a, b))) AS m
  FROM ma JOIN mb USING (run_a, run_b) JOIN tot USING (run_a, run_b)),
emi AS (
  SELECT run_a, run_b,
         sum(m / tn * ln(tn * m / (a * b))
             * exp(lgamma(a + 1) - lgamma(m + 1) - lgamma(a - m + 1)
                   + lgamma(tn - a + 1) - lgamma(b - m + 1) - lgamma(tn - a - b + m + 1)
                   - lgamma(tn + 1) + lgamma(b + 1) + lgamma(tn - b + 1))) AS emi
  FROM terms GROUP BY ALL),
base AS (
  SELECT run_a, run_b, tn, mi, h_text, h_link, kt, kl, sa, sb, sn, emi,
         CASE WHEN h_text = 0 THEN 1.0 ELSE mi / h_text END AS homogeneity,
         CASE WHEN h_link = 0 THEN 1.0 ELSE mi / h_link END AS completeness
  FROM mi JOIN ht USING (run_a, run_b) JOIN hl USING (run_a, run_b) JOIN emi USING (run_a, run_b)
  JOIN tot USING (run_a, run_b)),
sc AS (
  SELECT run_a, run_b, CAST(tn AS BIGINT) AS pages, mi, h_text, h_link, homogeneity, completeness,
         CASE WHEN homogeneity + completeness = 0 THEN 0.0
              ELSE 2 * homogeneity * completeness / (homogeneity + completeness) END AS v_measure,
         CASE WHEN kt = 1 AND kl = 1 THEN 1.0 WHEN mi = 0 THEN 0.0 ELSE mi / sqrt(h_text * h_link) END AS nmi,
         CASE WHEN kt = 1 AND kl = 1 THEN 1.0 ELSE (mi - emi) / (greatest(h_text, h_link) - emi) END AS ami,
         CASE WHEN (kt = 1 AND kl = 1) OR (kt = tn AND kl = tn) THEN 1.0
              ELSE (sn - sa * sb / (tn * (tn - 1) / 2)) / ((sa + sb) / 2 - sa * sb / (tn * (tn - 1) / 2)) END
           AS adjusted_rand
  FROM base)
"""

_SINGLE = "WITH " + _LABELS + "," + _DEFAULT_PAIR + "," + _SCORES + """
SELECT coalesce(sc.pages, 0) AS pages, {cols}
FROM (SELECT 1 AS one) o LEFT JOIN sc ON true"""

ALIGN_CLUSTERINGS_SQL = "WITH " + _LABELS + "," + _DEFAULT_PAIR + """
SELECT page_id, text_cluster, link_cluster FROM pr"""

CONTINGENCY_SQL = "WITH " + _LABELS + "," + _DEFAULT_PAIR + """
SELECT text_cluster, link_cluster, count(*) AS n FROM pr GROUP BY ALL"""

MUTUAL_INFORMATION_SQL = _SINGLE.format(cols="sc.mi, sc.h_text, sc.h_link")
HOMOGENEITY_SQL = _SINGLE.format(cols="sc.homogeneity")
COMPLETENESS_SQL = _SINGLE.format(cols="sc.completeness")
V_MEASURE_SQL = _SINGLE.format(cols="sc.v_measure")
NMI_SQL = _SINGLE.format(cols="sc.nmi")
AMI_SQL = _SINGLE.format(cols="sc.ami")
ADJUSTED_RAND_SQL = _SINGLE.format(cols="sc.adjusted_rand")
CLUSTERING_COMPARISON_SQL = _SINGLE.format(
    cols="sc.homogeneity, sc.completeness, sc.v_measure, sc.nmi, sc.ami, sc.adjusted_rand")

AGREEMENT_MATRIX_SQL = "WITH " + _LABELS + "," + _ALL_PAIRS + "," + _SCORES + """
SELECT run_a, run_b, pages, nmi, ami, v_measure, adjusted_rand FROM sc"""

CLUSTER_SIZES_SQL = "WITH " + _LABELS + """
SELECT run, cluster, count(*) AS pages FROM d GROUP BY ALL"""

_TOPICS = """
w AS (SELECT DISTINCT page_id, topic, prob FROM topic_mixtures WHERE run = 'lda_k100_pass1')"""

TOPIC_MATRIX_SQL = "WITH " + _TOPICS + """
SELECT page_id,
       list_transform(range(100), lambda t: coalesce(list_max(list_transform(
           list_filter(ws, lambda x: x.topic = t), lambda x: x.prob)), 0.0)) AS weights
FROM (SELECT page_id, list({'topic': topic, 'prob': prob}) AS ws FROM w GROUP BY page_id)"""

CLUSTER_TOPIC_PROFILE_SQL = "WITH " + _LABELS + "," + _TOPICS + """,
mem AS (SELECT page_id, cluster FROM d WHERE run = 'kmeans_k100_pass1'
        AND page_id IN (SELECT page_id FROM w)),
sz AS (SELECT cluster, count(*) AS pages FROM mem GROUP BY ALL),
means AS (SELECT m.cluster, w.topic, sum(w.prob) / any_value(sz.pages) AS mean
          FROM mem m JOIN w USING (page_id) JOIN sz USING (cluster) GROUP BY ALL),
ranked AS (SELECT cluster, topic, mean,
                  row_number() OVER (PARTITION BY cluster ORDER BY mean DESC, topic) AS r FROM means)
SELECT sz.cluster, sz.pages, CAST(ranked.topic AS INTEGER) AS top_topic, ranked.mean AS top_weight
FROM sz JOIN ranked ON ranked.cluster = sz.cluster AND ranked.r = 1"""

SILHOUETTE_SQL = "WITH " + _LABELS + "," + _TOPICS + """,
lab AS (SELECT page_id, cluster FROM d WHERE run = 'kmeans_k100_pass1' AND page_id IN (SELECT page_id FROM w)),
pw AS (SELECT w.page_id, w.topic, w.prob FROM w JOIN lab USING (page_id)),
nrm AS (SELECT page_id, sum(prob * prob) AS sq FROM pw GROUP BY ALL),
dots AS (SELECT x.page_id AS i, y.page_id AS j, sum(x.prob * y.prob) AS dot
         FROM pw x JOIN pw y ON x.topic = y.topic GROUP BY ALL),
dist AS (SELECT li.page_id AS i, lj.page_id AS j, li.cluster AS ci, lj.cluster AS cj,
                ni.sq + nj.sq - 2 * coalesce(dots.dot, 0) AS dd
         FROM lab li JOIN lab lj ON li.page_id <> lj.page_id
         JOIN nrm ni ON ni.page_id = li.page_id JOIN nrm nj ON nj.page_id = lj.page_id
         LEFT JOIN dots ON dots.i = li.page_id AND dots.j = lj.page_id),
per AS (SELECT i, ci, cj, avg(dd) AS md FROM dist GROUP BY ALL),
sizes AS (SELECT cluster, count(*) AS c FROM lab GROUP BY ALL),
ab AS (SELECT l.page_id AS i, s.c,
              (SELECT md FROM per WHERE per.i = l.page_id AND per.cj = l.cluster) AS a,
              (SELECT min(md) FROM per WHERE per.i = l.page_id AND per.cj <> l.cluster) AS b
       FROM lab l JOIN sizes s ON s.cluster = l.cluster),
s AS (SELECT CASE WHEN c = 1 THEN 0.0 ELSE (b - a) / greatest(a, b) END AS s FROM ab)
SELECT (SELECT count(*) FROM lab) AS points,
       CASE WHEN (SELECT count(*) FROM sizes) < 2 THEN NULL ELSE (SELECT avg(s) FROM s) END AS silhouette"""

# The XML dump reader returns the articles unchanged, revision times cut to the second.
READ_ARTICLE_DUMP_SQL = """
SELECT page_id, ns, title, redirect_title, revision_id,
       CAST(date_trunc('second', rev_timestamp) AS TIMESTAMP) AS rev_timestamp, text
FROM articles"""

UNION_RESULT_PARTS_SQL = "SELECT run, page_id, cluster FROM cluster_labels"
