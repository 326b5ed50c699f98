"""DuckDB reference SQL for the observed values in model outputs. Tests run it on views named after the tables."""

from filingmill.plans.sql import FILINGS, parse_date_sql

ACTUAL_AND_BASELINE_ROWS = f"""
WITH dated AS (
  SELECT {parse_date_sql("index_file_date")} AS day, form_type, day < DATE '2023-10-01' AS training FROM raw_filings
  WHERE form_type IS NOT NULL AND day IS NOT NULL),
forms AS (
  SELECT form_type, count(*) / (SELECT count(DISTINCT day) FROM dated WHERE training) AS baseline_rows,
         unnest((SELECT list(DISTINCT day) FROM dated WHERE NOT training)) AS index_day
  FROM dated WHERE training GROUP BY form_type)
SELECT index_day, form_type,
       (SELECT count(*) FROM dated WHERE day = index_day AND form_type = forms.form_type) AS actual_rows, baseline_rows
FROM forms
"""

AMENDMENT_OUTCOMES = f"""
WITH {FILINGS}
SELECT filename, cik, form_type, day AS filed_on,
       EXISTS (SELECT 1 FROM filings WHERE cik = f.cik AND form_type = f.form_type || '/A'
               AND day BETWEEN f.day + 1 AND f.day + 30) AS amended
FROM filings AS f WHERE NOT ends_with(form_type, '/A') AND day BETWEEN DATE '2023-10-01' AND DATE '2023-11-30'
"""

PROFILE_COUNTS = """
WITH combinations AS (
  SELECT DISTINCT cik, form_type, filename FROM raw_filings
  WHERE regexp_full_match(cik, '[0-9]+') AND form_type IS NOT NULL AND filename IS NOT NULL),
slots AS (
  SELECT form_type, least(row_number() OVER (ORDER BY count(*) DESC, form_type), 21) AS slot
  FROM combinations GROUP BY form_type)
SELECT cik, slot, count(*) FROM combinations JOIN slots USING (form_type) GROUP BY ALL
"""
