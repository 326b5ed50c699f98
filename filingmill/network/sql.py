"""DuckDB reference SQL for this package's queries. Tests run it on views named after the tables."""

from filingmill.plans.sql import parse_date_sql

_EDGE_CTES = r"""
listings AS (
  SELECT *, regexp_extract(filename, '/(\d{10}-\d\d-\d{6})\.txt$', 1) AS accession FROM raw_filings
  WHERE regexp_full_match(cik, '[0-9]+') AND accession <> ''),
members AS (SELECT DISTINCT cik, accession FROM listings),
links AS (
  SELECT x.cik AS a, y.cik AS b, count(*) AS shared
  FROM members AS x JOIN members AS y ON x.accession = y.accession AND x.cik <> y.cik GROUP BY ALL),
degrees AS (SELECT a AS cik, count(*) AS n_partners FROM links GROUP BY a)
"""

# Connected components: seed with every CIK in "members" and propagate the minimum along "links" until convergence.
_GROUP_CTES = """
labels(cik, group_cik) USING KEY (cik) AS (
  SELECT DISTINCT cik, cik FROM members
  UNION ALL
  SELECT b, min(sender.group_cik) FROM labels AS sender JOIN links ON a = sender.cik
  JOIN recurring.labels AS known ON known.cik = b WHERE sender.group_cik < known.group_cik GROUP BY b),
grouped AS (SELECT *, count(*) OVER (PARTITION BY group_cik) AS group_size FROM labels)
"""

_NAME_KEY = "upper(regexp_replace(company_name, '[^A-Za-z0-9]', '', 'g'))"

SUBMITTER_SHARES = f"""
WITH {_EDGE_CTES}
SELECT accession[1:10] AS submitter, count(DISTINCT accession) AS n_submissions, count(DISTINCT cik) AS n_filers,
       count(DISTINCT accession) FILTER (ltrim(cik, '0') = ltrim(accession[1:10], '0')) AS n_own,
       count(DISTINCT accession) / (SELECT count(DISTINCT accession) FROM members) AS share
FROM members GROUP BY submitter
"""

JOINT_FILER_PAIRS = f"""
WITH {_EDGE_CTES}, totals AS (SELECT cik, count(*) AS n FROM members GROUP BY cik)
SELECT a AS cik_a, b AS cik_b, shared AS shared_submissions, shared / (x.n + y.n - shared) AS overlap
FROM links JOIN totals AS x ON x.cik = a JOIN totals AS y ON y.cik = b WHERE a < b
"""

JOINT_FILER_GROUPS = f"""
WITH RECURSIVE {_EDGE_CTES}, {_GROUP_CTES}
SELECT grouped.*, coalesce(n_partners, 0) AS n_partners FROM grouped LEFT JOIN degrees USING (cik)
"""

PAGE_RANK = f"""
WITH RECURSIVE {_EDGE_CTES},
scores(step, cik, score) AS (
  SELECT 0, cik, 1 / (SELECT count(*) FROM degrees) FROM degrees
  UNION ALL
  SELECT step + 1, b, 0.15 / (SELECT count(*) FROM degrees) + 0.85 * sum(score / n_partners)
  FROM scores JOIN degrees USING (cik) JOIN links ON a = cik WHERE step < 20 GROUP BY step, b)
SELECT cik, n_partners, score FROM scores JOIN degrees USING (cik) WHERE step = 20
"""

LATE_FILER_DISTANCES = f"""
WITH RECURSIVE {_EDGE_CTES},
reached(cik, hops, nearest_late_cik) USING KEY (cik) AS (
  SELECT DISTINCT cik, 0, cik FROM listings WHERE form_type IN ('NT 10-K', 'NT 10-Q')
  UNION ALL
  SELECT b, min(hops) + 1, min(nearest_late_cik) FROM reached JOIN links ON a = cik
  WHERE b NOT IN (SELECT cik FROM recurring.reached) GROUP BY b)
SELECT * FROM reached
"""

IDENTITY_GROUPS = f"""
WITH RECURSIVE
members AS (SELECT DISTINCT cik, {_NAME_KEY} AS name FROM raw_filings WHERE regexp_full_match(cik, '[0-9]+')),
links AS (
  SELECT x.cik AS a, y.cik AS b FROM members AS x JOIN members AS y ON x.name = y.name AND x.name <> ''
  UNION SELECT x.cik, y.cik FROM members AS x JOIN members AS y ON ltrim(x.cik, '0') = ltrim(y.cik, '0')),
{_GROUP_CTES}
SELECT * FROM grouped
"""

SIMILAR_NAMES = f"""
WITH names AS (SELECT DISTINCT {_NAME_KEY} AS name FROM raw_filings),
grams AS (
  SELECT name, unnest(own) AS gram, len(own) AS n
  FROM (SELECT name, list_distinct([name[i:i + 2] FOR i IN range(1, length(name) - 1)]) AS own FROM names))
SELECT x.name AS name_a, y.name AS name_b, count(*) / (x.n + y.n - count(*)) AS similarity
FROM grams AS x JOIN grams AS y ON x.gram = y.gram AND x.name < y.name
GROUP BY x.name, y.name, x.n, y.n HAVING similarity >= 0.8
"""

SUBMISSION_CATALOG = f"""
WITH {_EDGE_CTES}
SELECT accession, array_to_string(list_sort(list(DISTINCT cik) OVER w), ',') AS ciks,
       count(DISTINCT cik) OVER w AS n_filers, count(DISTINCT filename) OVER w AS n_filenames,
       filename, form_type, date_filed, min({parse_date_sql("index_file_date")}) OVER w AS first_listed
FROM listings WINDOW w AS (PARTITION BY accession)
QUALIFY row_number() OVER (PARTITION BY accession ORDER BY loaded_at DESC NULLS LAST, index_file_date DESC NULLS LAST,
                           filename DESC, form_type DESC NULLS LAST, date_filed DESC NULLS LAST) = 1
"""
