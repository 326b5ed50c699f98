"""DuckDB reference SQL used to test this package's queries. Expects views named after the source tables."""

from filingmill.plans.sql import RULE_VIOLATIONS, DEDUP_ORDER
from filingmill.roster.sql import POLLS
from filingmill.sources.sql import INDEX_RECORDS

ARRIVED_RECORDS = (
    f"WITH {INDEX_RECORDS} SELECT * EXCLUDE (loaded_at, line_no) FROM records"
)

# Returns all candidate records; the streaming job emits only one alert per filename.
NEW_FILING_ALERTS = f"""
WITH {INDEX_RECORDS}
SELECT filename, cik, form_type, index_file_date FROM records ANTI JOIN raw_filings USING (filename)
WHERE filename <> ''
"""

DATES_AFTER_REQUESTS = f"""
WITH {INDEX_RECORDS},
served AS (SELECT ds, max(requested_at) AS requested_at FROM run_requests JOIN files USING (ds) GROUP BY ds)
SELECT index_file_date, count(*) AS n_rows, count(DISTINCT filename) AS n_filenames,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM (SELECT index_file_date, filename, loaded_at FROM raw_filings ANTI JOIN served ON ds = index_file_date
      UNION ALL SELECT index_file_date, filename, requested_at FROM records JOIN served ON ds = index_file_date)
GROUP BY index_file_date
"""

LATEST_FILINGS = f"""
SELECT *, count(*) OVER (PARTITION BY filename) AS n_seen FROM raw_filings
QUALIFY row_number() OVER (PARTITION BY filename ORDER BY {DEDUP_ORDER}) = 1
"""

FORM_COUNTS = """
SELECT loaded_at::DATE AS load_day, form_type, count(*) AS n_rows, max(loaded_at) AS last_loaded_at
FROM raw_filings WHERE loaded_at IS NOT NULL GROUP BY ALL
"""

LOAD_RUNS = """
WITH moments AS (
  SELECT index_file_date, loaded_at, count(*) AS n,
         loaded_at - INTERVAL 30 MINUTE > lag(loaded_at) OVER (PARTITION BY index_file_date ORDER BY loaded_at) AS opens
  FROM raw_filings WHERE index_file_date IS NOT NULL AND loaded_at IS NOT NULL GROUP BY 1, 2)
SELECT index_file_date, min(loaded_at) AS started_at, max(loaded_at) AS ended_at, sum(n)::BIGINT AS n_rows
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY index_file_date ORDER BY loaded_at) AS run_no FROM moments)
GROUP BY index_file_date, run_no
"""

ROUTED_ROWS = f"""
SELECT index_file_date, count(*) FILTER (NOT is_bad) AS n_accepted, count(*) FILTER (is_bad) AS n_rejected
FROM (SELECT index_file_date, list_contains(map_values({RULE_VIOLATIONS}), true) AS is_bad FROM raw_filings) GROUP BY ALL
"""

ROSTER_HEALTH = f"""
WITH {POLLS}
SELECT fetched_at::DATE AS poll_day, count(*) AS n_polls, count(*) FILTER (failed) AS n_failed_requests,
       count(*) FILTER (used_fallback) AS n_fallbacks, max(fetched_at) FILTER (NOT used_fallback) AS last_usable_at
FROM polls GROUP BY ALL
"""
