"""Exact DuckDB reference SQL for testing this package's estimates. Expects a view named after each table."""

from filingmill.plans.sql import parse_date_sql
from filingmill.sources.sql import INDEX_RECORDS

DISTINCT_COUNTS = """
SELECT period, count(*) AS n_rows, count(DISTINCT cik) AS n_filers, count(DISTINCT filename) AS n_filings
FROM (SELECT *, unnest([index_file_date, index_file_date[1:6], 'all']) AS period FROM raw_filings
      WHERE regexp_full_match(index_file_date, '[0-9]{8}'))
GROUP BY period
"""

VALUE_COUNTS = """
SELECT name, value, count(*) AS n_rows, sum(count(*)) OVER (PARTITION BY name) AS n_values
FROM raw_filings UNPIVOT (value FOR name IN (cik, company_name, form_type, filename)) GROUP BY name, value
"""

SORTED_DELAYS = f"""
WITH delays AS (
  SELECT form_type, date_diff('second', ({parse_date_sql("date_filed")})::TIMESTAMP, date_trunc('second', loaded_at)) AS delay
  FROM raw_filings WHERE form_type IS NOT NULL AND delay IS NOT NULL)
SELECT form_type, list(delay ORDER BY delay) AS delays FROM delays GROUP BY form_type
"""

LOADED_FILENAMES = f"""
WITH {INDEX_RECORDS}
SELECT filename, count(*) AS n_records, EXISTS (SELECT 1 FROM raw_filings WHERE filename = records.filename) AS loaded
FROM records WHERE filename <> '' GROUP BY filename
"""
