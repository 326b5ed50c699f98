"""DuckDB reference SQL that tests compare with this package's queries. Expects views named after the input tables."""

DEDUPLICATED_LINES = r"""
WITH lines AS (
  SELECT doc_id, generate_subscripts(parts, 1) - 1 AS line_no, unnest(parts) AS line
  FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents WHERE text <> '')),
windows AS (
  SELECT doc_id, line_no, lead(line_no, 2) OVER w AS last_no, [line, lead(line) OVER w, lead(line, 2) OVER w] AS content
  FROM lines WHERE regexp_matches(line, '[^\x20\x09-\x0D]') WINDOW w AS (PARTITION BY doc_id ORDER BY line_no)),
later AS (
  SELECT * FROM windows WHERE last_no IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, line_no) > 1),
removed AS (SELECT DISTINCT doc_id, unnest(generate_series(line_no, last_no)) AS line_no FROM later),
runs AS (
  SELECT doc_id, min(line_no) AS first_no, count(*) AS n
  FROM (SELECT *, line_no - row_number() OVER (PARTITION BY doc_id ORDER BY line_no) AS run FROM removed)
  GROUP BY doc_id, run),
losses AS (
  SELECT doc_id, sum(n)::BIGINT AS n, string_agg(first_no || ':' || first_no + n, ',' ORDER BY first_no) AS listed
  FROM runs GROUP BY doc_id),
rests AS (
  SELECT doc_id, count(*) AS n, string_agg(line, chr(10) ORDER BY line_no) AS rest
  FROM lines ANTI JOIN removed USING (doc_id, line_no) GROUP BY doc_id)
SELECT doc_id, coalesce(losses.n, 0) + coalesce(rests.n, 0) AS n_lines, coalesce(losses.n, 0) AS n_removed_lines,
       coalesce(listed, '') AS removed, coalesce(rest, left(text, 0)) AS text
FROM documents LEFT JOIN losses USING (doc_id) LEFT JOIN rests USING (doc_id)
"""
