"""Reference SQL (DuckDB dialect) stating what the link-graph queries return.

Each constant is a complete query over tables registered under their own names
(``page``, ``pagelinks``).  Tests run them in DuckDB and compare with the Spark
results row for row.
"""

# Shared definitions: namespace-0 pages, article and redirect pages, namespace-0
# links, article links, the three title lookups and the resolved links.
LINK_RESOLUTION_CTES = """
WITH p AS (
  SELECT DISTINCT page_id, page_title, page_is_redirect, page_len FROM page WHERE page_namespace = 0),
art AS (SELECT page_id, page_title, page_len FROM p WHERE page_is_redirect = 0),
red AS (SELECT page_id, page_title, page_len FROM p WHERE page_is_redirect = 1),
l AS (SELECT pl_from, pl_title FROM pagelinks WHERE pl_namespace = 0 AND pl_from_namespace = 0),
al AS (SELECT pl_from, pl_title FROM l WHERE pl_from IN (SELECT page_id FROM art)),
rt AS (
  SELECT r.page_title AS title, count(DISTINCT l.pl_title) AS n, min(l.pl_title) AS target
  FROM red r JOIN l ON l.pl_from = r.page_id GROUP BY r.page_title),
direct AS (SELECT page_title AS title, min(page_id) AS dst FROM art GROUP BY page_title),
viared AS (SELECT rt.title, d.dst FROM rt JOIN direct d ON d.title = rt.target WHERE rt.n = 1),
res AS (
  SELECT al.pl_from, al.pl_title, d.dst AS d1, v.dst AS d2,
         CASE WHEN contains(al.pl_title, '"') THEN q.dst END AS d3
  FROM al
  LEFT JOIN direct d ON d.title = al.pl_title
  LEFT JOIN viared v ON v.title = al.pl_title
  LEFT JOIN direct q ON q.title = '"' || replace(al.pl_title, '"', '""') || '"'),
e AS (SELECT pl_from AS src, coalesce(d1, d2, d3) AS dst FROM res WHERE coalesce(d1, d2, d3) IS NOT NULL),
deg AS (
  SELECT a.page_id,
         (SELECT count(*) FROM e WHERE e.dst = a.page_id) AS in_degree,
         (SELECT count(*) FROM e WHERE e.src = a.page_id) AS out_degree,
         (SELECT count(*) FROM e WHERE e.src = a.page_id AND e.dst = a.page_id) AS self_loops
  FROM (SELECT DISTINCT page_id FROM art) a)
"""

FILTER_PAGES_SQL = LINK_RESOLUTION_CTES + "SELECT page_id, page_title, page_is_redirect, page_len FROM p"

SPLIT_REDIRECTS_SQL = LINK_RESOLUTION_CTES + """
SELECT page_id, page_title, page_len, CASE page_is_redirect WHEN 0 THEN 'article' ELSE 'redirect' END AS kind
FROM p WHERE page_is_redirect IN (0, 1)"""

FILTER_LINKS_SQL = LINK_RESOLUTION_CTES + "SELECT pl_from, pl_title FROM l"

REDIRECT_MAP_SQL = LINK_RESOLUTION_CTES + """
SELECT r.page_id, r.page_title, l.pl_title AS target_title FROM red r JOIN l ON l.pl_from = r.page_id"""

LINKS_FROM_ARTICLES_SQL = LINK_RESOLUTION_CTES + "SELECT pl_from, pl_title FROM al"

RESOLVE_TITLES_SQL = LINK_RESOLUTION_CTES + "SELECT pl_from, pl_title, d1 AS dst FROM res"

RESOLVE_REDIRECTS_SQL = LINK_RESOLUTION_CTES + "SELECT pl_from, pl_title, coalesce(d1, d2) AS dst FROM res"

RESOLVE_QUOTED_TITLES_SQL = LINK_RESOLUTION_CTES + "SELECT pl_from, pl_title, coalesce(d1, d2, d3) AS dst FROM res"

DROP_UNRESOLVED_SQL = LINK_RESOLUTION_CTES + "SELECT src, dst FROM e"

EXPLODE_EDGES_SQL = DROP_UNRESOLVED_SQL

ADJACENCY_LISTS_SQL = LINK_RESOLUTION_CTES + "SELECT src, list_sort(list(dst)) AS dsts FROM e GROUP BY src"

ADJACENCY_MATRIX_SQL = LINK_RESOLUTION_CTES + "SELECT src, dst, count(*) AS n FROM e GROUP BY src, dst"

ADJACENCY_EXPORT_SQL = ADJACENCY_MATRIX_SQL

VERTEX_SET_SQL = LINK_RESOLUTION_CTES + "SELECT src AS page_id FROM e UNION SELECT dst FROM e"

DROP_ISOLATED_SQL = LINK_RESOLUTION_CTES + """
SELECT a.page_id,
       a.page_id NOT IN (SELECT src FROM e UNION SELECT dst FROM e) AS isolated
FROM (SELECT DISTINCT page_id FROM art) a"""

INLINK_LISTS_SQL = LINK_RESOLUTION_CTES + """
SELECT pl_title, list_sort(list(pl_from)) AS srcs FROM al GROUP BY pl_title"""

MOST_LINKED_ARTICLES_SQL = LINK_RESOLUTION_CTES + """
SELECT CAST(row_number() OVER (ORDER BY c.inlinks DESC, c.dst) AS INTEGER) AS rank,
       c.dst AS page_id, a.page_title, c.inlinks
FROM (SELECT dst, count(*) AS inlinks FROM e GROUP BY dst ORDER BY inlinks DESC, dst LIMIT 10) c
LEFT JOIN art a ON a.page_id = c.dst
ORDER BY rank"""

DEGREE_TABLE_SQL = LINK_RESOLUTION_CTES + "SELECT page_id, in_degree, out_degree, self_loops FROM deg"

INLINK_DEGREE_DISTRIBUTION_SQL = LINK_RESOLUTION_CTES + """
SELECT in_degree, count(*) AS articles FROM deg GROUP BY in_degree"""

RECIPROCAL_LINKS_SQL = LINK_RESOLUTION_CTES + """
SELECT least(src, dst) AS page_a, greatest(src, dst) AS page_b, count(*) AS links
FROM e WHERE src <> dst
GROUP BY 1, 2
HAVING sum(CASE WHEN src < dst THEN 1 ELSE 0 END) > 0 AND sum(CASE WHEN src > dst THEN 1 ELSE 0 END) > 0"""

WANTED_TITLES_SQL = LINK_RESOLUTION_CTES + """
SELECT pl_title, count(*) AS links, count(DISTINCT pl_from) AS linking_pages
FROM al WHERE pl_title NOT IN (SELECT page_title FROM p)
GROUP BY pl_title"""

REDIRECT_HEALTH_SQL = LINK_RESOLUTION_CTES + """,
per AS (
  SELECT r.page_id, r.page_title, count(DISTINCT l.pl_title) AS targets, min(l.pl_title) AS target
  FROM red r LEFT JOIN l ON l.pl_from = r.page_id GROUP BY r.page_id, r.page_title)
SELECT page_id, page_title, targets,
       CASE WHEN targets = 0 THEN 'none'
            WHEN targets >= 2 THEN 'ambiguous'
            WHEN target IN (SELECT page_title FROM art) THEN 'ok'
            WHEN target IN (SELECT page_title FROM red) THEN 'double'
            ELSE 'broken' END AS status,
       (SELECT count(*) FROM al WHERE al.pl_title = per.page_title) AS inlinks
FROM per"""

LINK_RESOLUTION_AUDIT_SQL = LINK_RESOLUTION_CTES + """,
cls AS (
  SELECT CASE
    WHEN d1 IS NOT NULL THEN 'direct'
    WHEN d2 IS NOT NULL THEN 'redirect'
    WHEN d3 IS NOT NULL THEN 'quoted'
    WHEN rt.title IS NOT NULL AND rt.n = 1 AND rt.target IN (SELECT page_title FROM red) THEN 'double_redirect'
    WHEN rt.title IS NOT NULL AND rt.n >= 2 THEN 'ambiguous_redirect'
    WHEN res.pl_title IN (SELECT page_title FROM red) THEN 'broken_redirect'
    ELSE 'missing' END AS outcome
  FROM res LEFT JOIN rt ON rt.title = res.pl_title),
names(outcome) AS (VALUES ('direct'), ('redirect'), ('quoted'), ('double_redirect'), ('ambiguous_redirect'),
                          ('broken_redirect'), ('missing'))
SELECT names.outcome, (SELECT count(*) FROM cls WHERE cls.outcome = names.outcome) AS links FROM names"""

STREAM_INLINK_COUNTS_SQL = LINK_RESOLUTION_CTES + "SELECT dst, count(*) AS inlinks FROM e GROUP BY dst"

# The dump readers return the dumped table unchanged, as a multiset.
READ_PAGE_DUMP_SQL = """
SELECT page_id, page_namespace, page_title, page_restrictions, page_is_redirect, page_is_new, page_random,
       page_touched, page_links_updated, page_latest, page_len, page_content_model, page_lang
FROM page"""

READ_PAGELINKS_DUMP_SQL = "SELECT pl_from, pl_namespace, pl_title, pl_from_namespace FROM pagelinks"

ORPHAN_ARTICLES_SQL = LINK_RESOLUTION_CTES + """
SELECT d.page_id, a.page_title, d.out_degree
FROM deg d JOIN (SELECT DISTINCT page_id, page_title FROM art) a USING (page_id) WHERE d.in_degree = 0"""

DEAD_END_ARTICLES_SQL = LINK_RESOLUTION_CTES + """
SELECT d.page_id, a.page_title, d.in_degree
FROM deg d JOIN (SELECT DISTINCT page_id, page_title FROM art) a USING (page_id) WHERE d.out_degree = 0"""

CASE_VARIANT_LINKS_SQL = LINK_RESOLUTION_CTES + """,
wanted AS (SELECT pl_title, count(*) AS links FROM al WHERE pl_title NOT IN (SELECT page_title FROM p)
           GROUP BY pl_title),
folded AS (SELECT lower(page_title) AS k, min(page_id) AS page_id, min(page_title) AS page_title
           FROM (SELECT DISTINCT page_id, page_title FROM art) GROUP BY lower(page_title) HAVING count(*) = 1)
SELECT w.pl_title, w.links, f.page_id, f.page_title FROM wanted w JOIN folded f ON f.k = lower(w.pl_title)"""

# Redirect titles with exactly one target, followed hop by hop (at most ten hops).
REDIRECT_CHAINS_SQL = LINK_RESOLUTION_CTES.replace("WITH p AS", "WITH RECURSIVE p AS", 1) + """,
step AS (SELECT title, target FROM rt WHERE n = 1),
starts AS (
  SELECT DISTINCT r.page_id, r.page_title, s.target AS cur
  FROM red r JOIN step s ON s.title = r.page_title
  WHERE s.target IN (SELECT page_title FROM red) AND s.target NOT IN (SELECT page_title FROM art)),
walk AS (
  SELECT page_id, page_title, cur, 1 AS hops, [cur] AS seen, false AS circular FROM starts
  UNION ALL
  SELECT w.page_id, w.page_title, s.target, w.hops + 1, list_append(w.seen, s.target), list_contains(w.seen, s.target)
  FROM walk w JOIN step s ON s.title = w.cur
  WHERE w.cur NOT IN (SELECT page_title FROM art) AND NOT w.circular),
ends AS (
  SELECT page_id, page_title, max(hops) AS hops, arg_max(cur, hops) AS cur, bool_or(circular) AS circular
  FROM walk GROUP BY page_id, page_title)
SELECT e.page_id, e.page_title, CASE WHEN NOT circular THEN CAST(e.hops AS INTEGER) END AS hops,
       CASE WHEN NOT circular THEN d.dst END AS final_page_id
FROM ends e LEFT JOIN direct d ON d.title = e.cur"""

CLUSTER_LINK_DENSITY_SQL = LINK_RESOLUTION_CTES + """,
lab AS (SELECT DISTINCT page_id, cluster FROM cluster_labels WHERE run = 'kmeans_k100_pass1'),
per AS (SELECT a.cluster, count(*) AS links, sum(CASE WHEN a.cluster = b.cluster THEN 1 ELSE 0 END) AS internal_links
        FROM e JOIN lab a ON a.page_id = e.src JOIN lab b ON b.page_id = e.dst WHERE e.src <> e.dst
        GROUP BY a.cluster),
sizes AS (SELECT cluster, count(*) AS pages FROM lab GROUP BY cluster)
SELECT s.cluster, s.pages, coalesce(p.links, 0) AS links, coalesce(p.internal_links, 0) AS internal_links,
       p.internal_links / p.links AS internal_share
FROM sizes s LEFT JOIN per p USING (cluster)"""


def _edges_at(day: str) -> str:
    rows = f"FROM link_snapshots WHERE snapshot_date = ({day}) AND"
    return LINK_RESOLUTION_CTES.replace("FROM pagelinks WHERE", rows) + "SELECT DISTINCT src, dst FROM e"


_LAST_DAY = "SELECT max(snapshot_date) FROM link_snapshots"
LINK_GRAPH_GROWTH_SQL = f"""
WITH later AS ({_edges_at(_LAST_DAY)}),
earlier AS ({_edges_at(f"{_LAST_DAY} WHERE snapshot_date < ({_LAST_DAY})")})
SELECT src, dst, 'added' AS change FROM (FROM later EXCEPT FROM earlier)
UNION ALL
SELECT src, dst, 'removed' FROM (FROM earlier EXCEPT FROM later)"""

RECONCILE_DUMPS_SQL = """
WITH p AS (SELECT DISTINCT page_id, page_namespace, page_title, page_is_redirect, page_latest FROM page),
a AS (SELECT DISTINCT page_id, ns, title, revision_id,
             redirect_title IS NOT NULL OR coalesce(regexp_matches(text, '^\\s*#redirect', 'i'), false) AS redirects
      FROM articles),
b AS (SELECT * FROM p FULL JOIN a USING (page_id) WHERE page_namespace = 0 OR ns = 0)
SELECT page_id, 'not_in_articles' AS issue FROM b WHERE ns IS NULL
UNION ALL SELECT page_id, 'not_in_page' FROM b WHERE page_namespace IS NULL
UNION ALL SELECT page_id, 'namespace' FROM b WHERE page_namespace <> ns
UNION ALL SELECT page_id, 'title' FROM b WHERE page_namespace = 0 AND ns = 0 AND replace(page_title, '_', ' ') <> title
UNION ALL SELECT page_id, 'redirect' FROM b WHERE (page_is_redirect = 1) <> redirects
UNION ALL SELECT page_id, 'revision' FROM b WHERE page_latest <> revision_id"""


# Neighbouring dates have neighbouring numbers, so a link's dates without a break share the difference of number and rank.
LINK_HISTORY_SQL = """
WITH d AS (SELECT snapshot_date AS day, row_number() OVER (ORDER BY snapshot_date) AS n FROM (SELECT DISTINCT snapshot_date FROM link_snapshots)),
p AS (SELECT DISTINCT page_id, page_title, page_is_redirect FROM page WHERE page_namespace = 0),
art AS (FROM p WHERE page_is_redirect = 0),
l AS (SELECT DISTINCT snapshot_date AS day, pl_from, pl_title FROM link_snapshots WHERE pl_namespace = 0 AND pl_from_namespace = 0),
direct AS (SELECT page_title AS title, min(page_id) AS dst FROM art GROUP BY page_title),
rt AS (SELECT day, page_title AS title, count(DISTINCT pl_title) AS targets, min(pl_title) AS target
       FROM p JOIN l ON pl_from = page_id WHERE page_is_redirect = 1 GROUP BY day, page_title),
viared AS (SELECT day, rt.title, dst FROM rt JOIN direct ON direct.title = target WHERE targets = 1),
e AS (SELECT DISTINCT l.day, pl_from AS src, coalesce(a.dst, v.dst, CASE WHEN contains(pl_title, '"') THEN q.dst END) AS dst
      FROM l LEFT JOIN direct a ON a.title = pl_title
      LEFT JOIN viared v ON v.title = pl_title AND v.day = l.day
      LEFT JOIN direct q ON q.title = '"' || replace(pl_title, '"', '""') || '"'
      WHERE pl_from IN (SELECT page_id FROM art)),
runs AS (SELECT src, dst, day, n, n - row_number() OVER (PARTITION BY src, dst ORDER BY n) AS run FROM e JOIN d USING (day) WHERE dst IS NOT NULL)
SELECT src, dst, min(day) AS first_date, CASE WHEN max(n) < (SELECT max(n) FROM d) THEN max(day) END AS last_date
FROM runs GROUP BY src, dst, run"""
