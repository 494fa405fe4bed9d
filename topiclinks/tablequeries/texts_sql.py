"""Reference SQL (DuckDB dialect) stating what some queries over article texts return."""

_DOCUMENTS = r"""
documents AS (
  SELECT DISTINCT page_id, regexp_replace(text, '<!--.*?-->', '', 'gs') AS text FROM articles
  WHERE ns = 0 AND text IS NOT NULL AND redirect_title IS NULL AND NOT regexp_matches(text, '^\s*#redirect', 'i'))"""


def _tidy(text: str) -> str:
    return rf"trim(regexp_replace({text}, '[\s_]+', ' ', 'g'))"


def _title(text: str) -> str:
    name = _tidy(text)
    return f"upper(left({name}, 1)) || substr({name}, 2)"


ANCHOR_DICTIONARY_SQL = rf"""
WITH {_DOCUMENTS},
found AS (SELECT unnest(regexp_extract_all(text, '\[\[([^\[\]|]*(\|[^\[\]|]*)?)\]\]', 1)) AS link FROM documents),
links AS (
  SELECT {_title("split_part(split_part(link, '|', 1), '#', 1)")} AS title,
         lower({_tidy("CASE WHEN contains(link, '|') THEN split_part(link, '|', 2) ELSE link END")}) AS wording
  FROM found),
own AS (
  SELECT title, min(page_id) AS page_id FROM articles
  WHERE ns = 0 AND redirect_title IS NULL AND NOT coalesce(regexp_matches(text, '^\s*#redirect', 'i'), false) GROUP BY title),
via AS (
  SELECT r.title, min(own.page_id) AS page_id FROM articles r JOIN own ON own.title = {_title("split_part(r.redirect_title, '#', 1)")}
  WHERE r.ns = 0 GROUP BY r.title),
kept AS (
  SELECT wording, coalesce(own.page_id, via.page_id) AS page_id FROM links LEFT JOIN own USING (title) LEFT JOIN via USING (title)
  WHERE wording <> '' AND coalesce(own.page_id, via.page_id) IS NOT NULL),
counted AS (SELECT wording, page_id, count(*) AS links FROM kept GROUP BY wording, page_id)
SELECT wording, page_id, links, links / sum(links) OVER (PARTITION BY wording) AS share FROM counted
"""

# Counts every pair of pages, unlike the query.
CATEGORY_AGREEMENT_SQL = rf"""
WITH {_DOCUMENTS},
names AS (
  SELECT page_id, unnest(regexp_extract_all(text, '\[\[\s*(?i:category)\s*:([^\[\]|]*)(\|[^\[\]]*)?\]\]', 1)) AS name FROM documents),
members AS (SELECT DISTINCT page_id, {_title("name")} AS category FROM names WHERE {_tidy("name")} <> ''),
labels AS (SELECT DISTINCT run, page_id, cluster FROM cluster_labels),
p AS (SELECT * FROM labels WHERE page_id IN (SELECT page_id FROM members)),
shares AS (
  SELECT a.run, a.page_id, m.category, avg((a.cluster = b.cluster)::INT) AS share
  FROM p a JOIN members m USING (page_id) JOIN members o ON o.category = m.category AND o.page_id <> m.page_id
  JOIN p b ON b.page_id = o.page_id AND b.run = a.run GROUP BY ALL),
together AS (SELECT run, count(*) AS memberships, avg(share) AS together FROM shares GROUP BY run),
sizes AS (SELECT run, cluster, count(*) AS n FROM p GROUP BY ALL),
chance AS (SELECT run, sum(n)::BIGINT AS pages, sum(n * (n - 1)) / nullif(sum(n) * (sum(n) - 1), 0) AS chance FROM sizes GROUP BY run)
SELECT run, coalesce(pages, 0) AS pages, coalesce(memberships, 0) AS memberships, together, chance, together / nullif(chance, 0) AS lift
FROM (SELECT DISTINCT run FROM labels) LEFT JOIN chance USING (run) LEFT JOIN together USING (run)
"""
