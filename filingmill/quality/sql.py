"""DuckDB reference SQL that tests compare with this package's queries. Runs on views named after the tables."""

from filingmill.plans.sql import OBJECTS, RULE_VIOLATIONS, STAGED, parse_date_sql
from filingmill.sources.sql import INDEX_RECORDS

_STATUS = "CASE WHEN failures > 0 THEN 'fail' ELSE 'pass' END AS status"

# Evaluate every row rule on both tables. An all-null placeholder row keeps the rules listed for empty tables.
_ROW_RULE_RESULTS = f"""
{STAGED},
judged AS (
  SELECT target, is_real, unnest(map_entries({RULE_VIOLATIONS})) AS verdict
  FROM (SELECT 'raw' AS target, true AS is_real, * FROM raw_filings UNION ALL SELECT 'staging', true, * FROM staged
        UNION ALL BY NAME SELECT unnest(['raw', 'staging']) AS target, false AS is_real)),
results AS (
  SELECT target, split_part(verdict.key, ':', 1) AS column_name, split_part(verdict.key, ':', 2) AS rule,
         count(*) FILTER (is_real AND verdict.value) AS failures
  FROM judged GROUP BY ALL)
"""

_LOADED_DAYS = f"""
dated AS (SELECT {parse_date_sql("index_file_date")} AS index_day, form_type FROM raw_filings WHERE index_day IS NOT NULL),
days AS (SELECT index_day, count(*) AS n_rows, row_number() OVER (ORDER BY index_day) AS day_no FROM dated GROUP BY 1)
"""

ROW_COUNT = "SELECT count(*) AS total_rows FROM raw_filings"

DUPLICATE_SURPLUS = (
    "SELECT count(*) - count(DISTINCT filename) AS duplicate_surplus FROM raw_filings"
)

ROWS_PER_RUN_DATE = """
SELECT DISTINCT ds,
       CASE WHEN ds <> '' THEN (SELECT count(*) FROM raw_filings WHERE index_file_date = ds) END AS date_rows
FROM run_requests
"""

GATE_RESULTS = f"""
SELECT *, CASE WHEN total_rows = 0 THEN 'fail_empty' WHEN date_rows = 0 THEN 'fail_no_rows'
               WHEN total_rows < 100 THEN 'warn_low' ELSE 'pass' END AS status
FROM (SELECT ds, ({ROW_COUNT}) AS total_rows, date_rows, ({DUPLICATE_SURPLUS}) AS duplicate_surplus
      FROM ({ROWS_PER_RUN_DATE}))
"""

COLUMN_TYPE_CHECKS = """
SELECT column_name, CASE column_name WHEN 'loaded_at' THEN 'timestamp' ELSE 'text' END AS expected_kind,
       CASE column_type WHEN 'TIMESTAMP' THEN 'timestamp' WHEN 'VARCHAR' THEN 'text' END AS actual_kind,
       CASE WHEN actual_kind = expected_kind THEN 'ok' ELSE 'wrong_type' END AS status
FROM (DESCRIBE raw_filings)
"""

TOP_RAW_FORM_TYPES = """
SELECT (row_number() OVER (ORDER BY count(*) DESC, form_type NULLS LAST))::INTEGER AS position, form_type, count(*) AS c
FROM raw_filings GROUP BY form_type QUALIFY position <= 10
"""

_RAW_RESULTS = (
    f"WITH {_ROW_RULE_RESULTS} SELECT *, {_STATUS} FROM results WHERE target = 'raw'"
)
RAW_NULLS = f"{_RAW_RESULTS} AND rule = 'not_null'"
RAW_BLANKS = f"{_RAW_RESULTS} AND rule = 'not_empty'"
RAW_MALFORMED_VALUES = f"{_RAW_RESULTS} AND rule IN ('format', 'not_future')"

RAW_DUPLICATES = f"""
SELECT 'raw' AS target, 'filename' AS column_name, 'unique' AS rule, count(filename) AS failures, {_STATUS}
FROM (SELECT filename FROM raw_filings GROUP BY filename HAVING count(*) > 1)
"""

STAGING_ROW_COUNT_CHECK = f"""
WITH {STAGED}
SELECT *, {_STATUS}
FROM (SELECT 'staging' AS target, '*' AS column_name, 'row_count' AS rule,
             greatest(count(*) - ({ROW_COUNT}) + 1, 0) AS failures FROM staged)
"""

RULE_SUITE_REPORT = f"""
WITH {_ROW_RULE_RESULTS}
SELECT *, {_STATUS} FROM (
  SELECT * FROM results WHERE target = 'staging' OR rule = 'not_null'
  UNION ALL SELECT 'staging', 'filename', 'unique', count(filename)
            FROM (SELECT filename FROM staged GROUP BY filename HAVING count(*) > 1)
  UNION ALL SELECT 'staging', '*', 'row_count', greatest(count(*) - ({ROW_COUNT}), 0) FROM staged)
"""

FAILURES_BY_DATE = f"""
SELECT index_file_date, split_part(verdict.key, ':', 1) AS column_name, split_part(verdict.key, ':', 2) AS rule,
       count(*) FILTER (verdict.value) AS failures, count(*) AS date_rows, failures / date_rows AS failure_rate
FROM (SELECT index_file_date, unnest(map_entries({RULE_VIOLATIONS})) AS verdict FROM raw_filings)
GROUP BY 1, 2, 3 HAVING failures > 0
"""

FRESHNESS_HISTORY = """
SELECT moment::DATE AS as_of, newest_load, (epoch_us(moment) - epoch_us(newest_load)) // 1000000 AS age_seconds,
       CASE WHEN newest_load >= moment - INTERVAL 7 DAY THEN 'pass' ELSE 'warn' END AS status
FROM (SELECT moment, (SELECT max(loaded_at) FROM raw_filings WHERE loaded_at <= moment) AS newest_load
      FROM generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2024-05-01', INTERVAL 1 DAY) t(moment))
"""

MISSING_DATE_RANGES = f"""
WITH {_LOADED_DAYS},
span AS (SELECT unnest(generate_series(min(index_day), max(index_day), INTERVAL 1 DAY))::DATE AS day FROM days),
weekdays AS (
  SELECT day, index_day, count(index_day) OVER (ORDER BY day) AS loaded_so_far,
         'raw/master_index/' || strftime(day, '%Y%m%d') || '.idx' IN (SELECT object_key FROM index_blocks) AS archived
  FROM span LEFT JOIN days ON index_day = day WHERE isodow(day) <= 5)
SELECT min(day) AS first_day, max(day) AS last_day, count(*) AS n_weekdays, count(*) FILTER (archived) AS n_archived
FROM weekdays WHERE index_day IS NULL GROUP BY loaded_so_far
"""

VOLUME_ALERTS = f"""
WITH {_LOADED_DAYS}
SELECT index_day, n_rows, n_rows < 100 AS under_100,
       median(n_rows) OVER (ORDER BY index_day ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS usual_rows,
       CASE WHEN n_rows * 2 < usual_rows THEN 'low' WHEN n_rows > usual_rows * 2 THEN 'high' ELSE 'ok' END AS status
FROM days
"""

FORM_TYPE_DRIFT = f"""
WITH {_LOADED_DAYS},
forms AS (
  SELECT judged.index_day, form_type, count(*) FILTER (source.day_no = judged.day_no) AS own,
         count(*) FILTER (source.day_no < judged.day_no) AS usual
  FROM days AS judged JOIN days AS source ON source.day_no BETWEEN judged.day_no - 20 AND judged.day_no
  JOIN dated ON dated.index_day = source.index_day WHERE judged.day_no > 1 GROUP BY ALL),
totals AS (SELECT index_day, sum(own)::BIGINT AS n_rows, sum(usual)::BIGINT AS baseline_rows FROM forms GROUP BY ALL)
SELECT index_day, n_rows, baseline_rows, sum(abs(own / n_rows - usual / baseline_rows)) / 2 AS drift,
       count(*) FILTER (usual = 0) AS unseen_forms
FROM forms JOIN totals USING (index_day) GROUP BY ALL
"""

COLUMN_PROFILE = r"""
WITH names AS (SELECT column_name FROM (DESCRIBE raw_filings) WHERE column_type = 'VARCHAR'),
cells AS (
  SELECT *, count(value) OVER (PARTITION BY name, value) AS n FROM raw_filings
  UNPIVOT INCLUDE NULLS (value FOR name IN (cik, company_name, form_type, date_filed, filename, index_file_date)))
SELECT column_name, count(name) AS n_rows, count(name) - count(value) AS n_null,
       count(*) FILTER (regexp_full_match(value, '\p{Zs}*')) AS n_blank, count(DISTINCT value) AS n_distinct,
       min(length(value))::INTEGER AS min_length, max(length(value))::INTEGER AS max_length,
       first(value ORDER BY n DESC, value) AS top_value, nullif(max(n), 0) AS top_count
FROM names LEFT JOIN cells ON name = column_name GROUP BY column_name
"""

DEDUP_RECONCILIATION = f"""
WITH {STAGED}
SELECT *, staged_rows < raw_rows AS strictly_fewer FROM (
  SELECT count(*) AS raw_rows, count(*) - count(filename) AS null_filenames,
         count(DISTINCT filename) AS distinct_filenames, count(*) - count(DISTINCT filename) AS duplicate_surplus,
         (SELECT failures FROM ({RAW_DUPLICATES})) AS repeated_filenames, (SELECT count(*) FROM staged) AS staged_rows
  FROM raw_filings)
"""

DUPLICATE_FILENAMES = """
SELECT filename, count(*) AS n_rows, count(DISTINCT index_file_date) AS n_index_dates, count(DISTINCT cik) AS n_ciks,
       count(DISTINCT [cik, company_name, form_type, date_filed]) AS n_variants, n_variants > 1 AS conflicting
FROM raw_filings WHERE filename IS NOT NULL GROUP BY filename HAVING n_rows > 1
"""

LOAD_LINEAGE = f"""
WITH {STAGED},
loads AS (
  SELECT index_file_date, count(*) AS raw_rows, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
         CASE WHEN regexp_full_match(index_file_date, '[0-9]{{8}}')
              THEN 'raw/master_index/' || index_file_date || '.idx' END AS source_key,
         (SELECT count(*) FROM staged WHERE index_file_date IS NOT DISTINCT FROM r.index_file_date) AS staged_rows
  FROM raw_filings AS r GROUP BY index_file_date)
SELECT index_file_date, source_key, EXISTS (SELECT 1 FROM index_blocks WHERE object_key = source_key) AS archived,
       raw_rows, staged_rows, raw_rows - staged_rows AS superseded_rows, first_loaded_at, last_loaded_at
FROM loads
"""

FILE_AUDIT = f"""
WITH {INDEX_RECORDS}
SELECT ds, n_bytes, n_bytes - strlen(text) AS invalid_bytes, count(line) AS n_lines,
       count(*) FILTER (n_fields = 1) AS no_pipe_lines, count(*) FILTER (n_fields BETWEEN 2 AND 4) AS short_lines,
       count(*) FILTER (is_header) AS header_lines, count(*) FILTER (n_fields >= 5 AND NOT is_header) AS n_records,
       count(*) FILTER (n_fields > 5 AND NOT is_header) AS surplus_records
FROM files LEFT JOIN fields USING (ds) GROUP BY ALL
"""

SUSPECT_LINES = f"""
WITH {INDEX_RECORDS}
SELECT ds, line_no, CASE WHEN n_fields < 5 THEN 'short' ELSE 'surplus' END AS reason,
       n_fields::INTEGER AS n_fields, line
FROM fields WHERE n_fields NOT IN (1, 5) AND NOT is_header
"""

DUPLICATE_OBJECTS = f"""
WITH {OBJECTS}
SELECT object_key, octet_length(body) AS n_bytes, count(*) OVER copies AS n_copies,
       min(object_key) OVER copies AS first_key
FROM objects WINDOW copies AS (PARTITION BY body)
"""

RECONCILIATION = f"""
WITH {INDEX_RECORDS},
listed AS (SELECT * EXCLUDE (loaded_at, line_no) FROM records),
stored AS (SELECT * EXCLUDE (loaded_at) FROM raw_filings WHERE index_file_date IS NOT NULL),
counts AS (
  SELECT ds, (SELECT count(*) FROM listed WHERE index_file_date = ds) AS file_records,
         (SELECT count(*) FROM stored WHERE index_file_date = ds) AS raw_rows,
         (SELECT count(*) FROM (FROM listed EXCEPT ALL FROM stored) WHERE index_file_date = ds) AS missing_rows,
         (SELECT count(*) FROM (FROM stored EXCEPT ALL FROM listed) WHERE index_file_date = ds) AS extra_rows
  FROM (SELECT ds FROM files UNION SELECT index_file_date FROM stored))
SELECT *, CASE WHEN ds NOT IN (SELECT ds FROM files) THEN 'no_file' WHEN missing_rows + extra_rows = 0 THEN 'match'
               WHEN raw_rows = 0 THEN 'not_loaded' ELSE 'differs' END AS status
FROM counts
"""
