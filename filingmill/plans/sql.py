"""DuckDB reference SQL that tests compare with this package's queries. Runs against views named after the tables."""

from filingmill.sources.sql import INDEX_RECORDS


def parse_date_sql(expr: str) -> str:
    """Return a SQL expression that parses a YYYYMMDD string to a date, or null if it is invalid."""
    return (
        f"CASE WHEN regexp_full_match({expr}, '[0-9]{{8}}') AND {expr} >= '0001' "
        f"THEN try_cast({expr}[1:4] || '-' || {expr}[5:6] || '-' || {expr}[7:8] AS DATE) END"
    )


_ORDER_BY_LOAD = "loaded_at DESC NULLS LAST, index_file_date DESC NULLS LAST"
_ORDER_BY_VALUE = "cik DESC NULLS LAST, company_name DESC NULLS LAST, form_type DESC NULLS LAST, date_filed DESC NULLS LAST"
DEDUP_ORDER = f"{_ORDER_BY_LOAD}, {_ORDER_BY_VALUE}"

# Shared CTEs and expressions, used by the queries below and by other packages.
STAGED = f"""
staged AS (SELECT * FROM raw_filings QUALIFY row_number() OVER (PARTITION BY filename ORDER BY {DEDUP_ORDER}) = 1)
"""

FILINGS = f"""
{STAGED},
filings AS (
  SELECT *, {parse_date_sql("date_filed")} AS day FROM staged
  WHERE filename IS NOT NULL AND regexp_full_match(cik, '[0-9]+') AND form_type IS NOT NULL AND day IS NOT NULL)
"""

# Maps each row-level rule to whether the row violates it.
RULE_VIOLATIONS = r"""
MAP {
  'cik:format': NOT regexp_full_match(cik, '[0-9]+'),
  'cik:not_null': cik IS NULL,
  'company_name:not_empty': regexp_full_match(company_name, '\p{Zs}*'),
  'company_name:not_null': company_name IS NULL,
  'date_filed:format': NOT regexp_full_match(date_filed, '[0-9]{8}'),
  'date_filed:not_null': date_filed IS NULL,
  'filename:format': NOT starts_with(filename, 'filings/data/'),
  'filename:not_null': filename IS NULL,
  'form_type:not_empty': regexp_full_match(form_type, '\p{Zs}*'),
  'form_type:not_null': form_type IS NULL,
  'index_file_date:format': NOT regexp_full_match(index_file_date, '[0-9]{8}'),
  'index_file_date:not_null': index_file_date IS NULL,
  'loaded_at:not_future': loaded_at > TIMESTAMP '2024-05-01',
  'loaded_at:not_null': loaded_at IS NULL}
"""

_RELOADED = f"""
{INDEX_RECORDS},
requested AS (SELECT ds FROM files WHERE ds IN (SELECT ds FROM run_requests)),
reloaded AS (
  SELECT *, NULL AS line_no FROM raw_filings ANTI JOIN requested ON ds = index_file_date
  UNION ALL SELECT * FROM records SEMI JOIN requested ON ds = index_file_date),
restaged AS (
  SELECT * EXCLUDE (line_no) FROM reloaded
  QUALIFY row_number() OVER (PARTITION BY filename ORDER BY {_ORDER_BY_LOAD}, line_no DESC, {_ORDER_BY_VALUE}) = 1)
"""

_DIGITS = [digit for digit in map(chr, range(0x20000)) if digit.isdecimal()]
_MONTH_TEXT = f"translate(ds[5:6], '{''.join(_DIGITS)}', '{''.join(str(int(digit)) for digit in _DIGITS)}')"
_TYPED_MONTH = rf"""
CASE WHEN regexp_full_match({_MONTH_TEXT}, '[\d+\t-\r\x{{85}}\pZ]\d|\d[\t-\r\x{{85}}\pZ]')
     THEN try_cast(regexp_extract({_MONTH_TEXT}, '\d+') AS INTEGER) END
"""
_PADDED_MONTH = r"try_cast(regexp_extract(ds[5:6], '\d\d') AS INTEGER)"


def _date_error_sql(month_expr: str) -> str:
    return f"""
CASE WHEN ds IS NULL THEN 'missing' WHEN length(ds) <> 8 THEN 'bad_length'
     WHEN coalesce({month_expr}, 0) NOT BETWEEN 1 AND 12 THEN 'bad_month' END
"""


def _manifest_cte(month_expr: str, requests_table: str = "run_requests") -> str:
    return f"""
manifest AS (
  SELECT *, {_date_error_sql(month_expr)} AS error, CASE WHEN error IS NULL THEN ({month_expr} + 2) // 3 END AS quarter,
         'https://index.example/daily-index/' || ds[1:4] || '/QTR' || quarter || '/master.' || ds || '.idx' AS url,
         CASE WHEN error IS NULL THEN 'raw/master_index/' || ds || '.idx' END AS object_key
  FROM {requests_table})
"""


_RESPONSES = """
answers AS (SELECT *, row_number() OVER (PARTITION BY url ORDER BY response_id) AS n FROM fetch_responses),
successes AS (SELECT url, min(n) AS n FROM answers WHERE n <= 5 AND status_code NOT BETWEEN 400 AND 599 GROUP BY url)
"""

OBJECTS = """
objects AS (
  SELECT object_key, unhex(string_agg(hex(content), '0A' ORDER BY block_id)) AS body FROM index_blocks GROUP BY ALL)
"""

REQUEST_MANIFEST = (
    f"WITH {_manifest_cte(_TYPED_MONTH)} SELECT * EXCLUDE (requested_at) FROM manifest"
)

RUN_DATE_ERRORS = f"""
SELECT ds, (SELECT count(*) FROM raw_filings WHERE index_file_date IS NOT DISTINCT FROM ds) AS raw_rows,
       {_date_error_sql(_TYPED_MONTH)} AS error
FROM (SELECT ds FROM run_requests UNION SELECT index_file_date FROM raw_filings)
"""

ARCHIVE_PRESENCE = f"""
WITH {_manifest_cte(_PADDED_MONTH)}, {OBJECTS}
SELECT DISTINCT ds, object_key, body IS NOT NULL AS present, octet_length(body) AS n_bytes
FROM manifest LEFT JOIN objects USING (object_key) WHERE error IS NULL
"""

FETCH_OUTCOMES = f"""
WITH {_manifest_cte(_PADDED_MONTH)}, {OBJECTS}, {_RESPONSES}
SELECT DISTINCT ds,
       CASE WHEN error IS NOT NULL THEN 'invalid' WHEN n IS NULL THEN 'failed' ELSE 'fetched' END AS status,
       (CASE WHEN error IS NOT NULL THEN 0 ELSE coalesce(n, 5) END)::INTEGER AS attempts,
       CASE WHEN n IS NOT NULL THEN coalesce(octet_length(body), 0) END AS n_bytes,
       CASE WHEN n IS NOT NULL THEN sha256(coalesce(body, ''::BLOB)) END AS sha256
FROM manifest LEFT JOIN successes USING (url) LEFT JOIN objects USING (object_key)
"""

FETCH_ATTEMPTS = f"""
WITH {_manifest_cte(_TYPED_MONTH)}, {_RESPONSES},
made AS (
  SELECT DISTINCT ds, url, unnest(generate_series(1, coalesce(n, 5))) AS n
  FROM manifest LEFT JOIN successes USING (url) WHERE error IS NULL)
SELECT ds, n::INTEGER AS attempt_no, url, status_code,
       CASE WHEN response_id IS NULL THEN 'no_answer' WHEN status_code IS NULL THEN 'timeout'
            WHEN status_code // 100 = 4 THEN 'client_error' WHEN status_code // 100 = 5 THEN 'server_error'
            ELSE 'ok' END AS outcome,
       (CASE WHEN outcome = 'ok' THEN 0.2 ELSE [0.5, 1, 2, 4, 5][n] END)::DOUBLE AS wait_seconds,
       n = 5 AND outcome <> 'ok' AS gave_up
FROM made LEFT JOIN answers USING (url, n)
"""

RELOADED_TABLE = f"WITH {_RELOADED} SELECT * EXCLUDE (line_no) FROM reloaded"

GATED_LOAD_VERDICTS = f"""
WITH {INDEX_RECORDS},
judged AS (
  SELECT ds, count(filename) AS n_records,
         count(*) FILTER (NOT (regexp_full_match(cik, '[0-9]+') AND company_name <> '' AND form_type <> ''
           AND regexp_full_match(date_filed, '[0-9]{{8}}') AND starts_with(filename, 'filings/data/'))) AS bad_records
  FROM files LEFT JOIN records ON index_file_date = ds GROUP BY ds)
SELECT *,
       CASE WHEN n_records = 0 THEN 'held_empty' WHEN bad_records > 0 THEN 'held_bad' ELSE 'published' END AS verdict,
       CASE WHEN n_records > 0 AND bad_records = 0 THEN n_records
            ELSE (SELECT count(*) FROM raw_filings WHERE index_file_date = ds) END AS rows_after
FROM judged
"""

BACKFILL_REPORT = f"""
WITH {INDEX_RECORDS},
days AS (
  SELECT strftime(day, '%Y%m%d') AS ds
  FROM generate_series(DATE '2023-12-01', DATE '2024-03-31', INTERVAL 1 DAY) t(day)),
stored AS (
  SELECT index_file_date, filename FROM raw_filings ANTI JOIN files ON ds = index_file_date
  UNION ALL SELECT index_file_date, filename FROM records)
SELECT ds, CASE WHEN ds NOT IN (SELECT ds FROM files) THEN 'no_file'
                WHEN ds IN (SELECT index_file_date FROM records) THEN 'loaded' ELSE 'emptied' END AS status,
       (SELECT count(*) FROM raw_filings WHERE index_file_date = ds) AS rows_before,
       (SELECT count(*) FROM stored WHERE index_file_date = ds) AS rows_after,
       (SELECT count(DISTINCT filename) FROM stored WHERE index_file_date = ds) AS filenames_after
FROM days
"""

RECORDS_OF_MISSING_DATES = f"""
WITH {INDEX_RECORDS}
SELECT * EXCLUDE (line_no) FROM records ANTI JOIN raw_filings USING (index_file_date)
WHERE {parse_date_sql("index_file_date")} BETWEEN DATE '2023-01-01' AND DATE '2024-04-30'
"""

DAILY_RUN_REPORT = f"""
WITH {INDEX_RECORDS},
stores AS (SELECT unnest(['new', 'existing']) AS store),
loaded AS (SELECT * FROM records WHERE index_file_date = '20240131'),
stored AS (
  SELECT unnest(['new', 'existing']) AS place, * FROM loaded
  UNION ALL SELECT 'existing', *, NULL FROM raw_filings WHERE index_file_date IS DISTINCT FROM '20240131'),
latest AS (
  SELECT * FROM stored
  QUALIFY row_number() OVER (PARTITION BY place, filename ORDER BY {_ORDER_BY_LOAD}, line_no DESC, {_ORDER_BY_VALUE}) = 1),
verdicts AS (
  SELECT place, target, unnest(map_entries({RULE_VIOLATIONS})) AS verdict
  FROM (SELECT 'raw' AS target, * FROM stored UNION ALL SELECT 'staging', * FROM latest)),
failing AS (SELECT DISTINCT * FROM verdicts WHERE verdict.value AND (target = 'staging' OR verdict.key LIKE '%null')),
attempts AS (
  SELECT status_code FROM fetch_responses WHERE url = 'https://index.example/daily-index/2024/QTR1/master.20240131.idx'
  ORDER BY response_id LIMIT 5),
runs AS (
  SELECT store, EXISTS (SELECT 1 FROM attempts WHERE status_code NOT BETWEEN 400 AND 599) AS fetched,
         [coalesce((SELECT n_bytes FROM files WHERE ds = '20240131'), 0), (SELECT count(*) FROM loaded),
          (SELECT count(*) FROM stored WHERE place = store), (SELECT count(*) FROM latest WHERE place = store),
          (SELECT count(*) FROM failing WHERE place = store),
          least(10, (SELECT count(DISTINCT [form_type]) FROM stored WHERE place = store))] AS figures
  FROM stores),
tasks AS (
  SELECT *, unnest([1, 2, 3, 4, 5, 6]) AS task_no,
         CASE WHEN NOT fetched THEN 1 WHEN figures[2] = 0 THEN 3 WHEN figures[5] > 0 THEN 5 ELSE 7 END AS failed_no
  FROM runs)
SELECT store, task_no, ['fetch', 'load', 'gate', 'stage', 'test', 'smoke'][task_no] AS task,
       CASE WHEN task_no < failed_no THEN 'success' WHEN task_no = failed_no THEN 'failed' ELSE 'skipped' END AS status,
       CASE WHEN fetched AND task_no <= failed_no THEN figures[task_no] END AS observed
FROM tasks
"""

CATCH_UP_REPORT = f"""
WITH {INDEX_RECORDS}, {_RESPONSES},
days AS (
  SELECT strftime(day, '%Y%m%d') AS ds
  FROM generate_series(DATE '2023-01-01', DATE '2024-04-30', INTERVAL 1 DAY) t(day)),
{_manifest_cte(_PADDED_MONTH, "days")},
fetched AS (SELECT ds, n FROM manifest JOIN successes USING (url)),
stored AS (
  SELECT *, row_number() OVER (PARTITION BY ds, filename ORDER BY index_file_date DESC, line_no DESC) = 1 AS is_staged
  FROM fetched JOIN (
    SELECT *, [rule.key FOR rule IN map_entries({RULE_VIOLATIONS}) IF rule.value] AS broken
    FROM records WHERE index_file_date IN (SELECT ds FROM fetched)) ON index_file_date <= ds),
counts AS (
  SELECT ds, n, count(*) FILTER (index_file_date = ds) AS date_rows, count(filename) AS total_rows,
         count(*) FILTER (is_staged) AS n_staged, coalesce(flatten(list(broken) FILTER (is_staged)), []) AS failures
  FROM fetched LEFT JOIN stored USING (ds, n) GROUP BY ALL)
SELECT ds, CASE WHEN n IS NULL THEN 'fetch' WHEN date_rows = 0 THEN 'gate' WHEN failures <> [] THEN 'test'
           END AS failed_task,
       coalesce(n, 5)::INTEGER AS attempts, date_rows, total_rows,
       CASE WHEN date_rows > 0 THEN n_staged END AS staged_rows,
       CASE WHEN date_rows > 0 THEN list_unique(failures)::INTEGER END AS failing_rules,
       CASE WHEN date_rows > 0 THEN len(failures) END AS rule_failures
FROM days LEFT JOIN counts USING (ds)
"""

STAGED_ARCHIVE = f"""
WITH {INDEX_RECORDS}
SELECT * EXCLUDE (loaded_at, line_no) FROM records
QUALIFY row_number() OVER (PARTITION BY filename ORDER BY index_file_date DESC, line_no DESC) = 1
"""

STAGED_ROWS = f"WITH {STAGED} SELECT * FROM staged"

STAGED_AFTER_RELOAD = f"WITH {_RELOADED} SELECT * FROM restaged"

STAGING_CHANGES = f"""
WITH {_RELOADED}, {STAGED},
earlier AS (SELECT filename, struct_pack(cik, company_name, form_type, date_filed) AS state FROM staged),
later AS (SELECT filename, struct_pack(cik, company_name, form_type, date_filed) AS state FROM restaged)
SELECT coalesce(later.filename, earlier.filename) AS filename,
       CASE WHEN earlier.state IS NULL THEN 'insert' WHEN later.state IS NULL THEN 'delete' ELSE 'update' END AS change,
       unnest(coalesce(later.state, earlier.state))
FROM earlier FULL JOIN later ON earlier.filename IS NOT DISTINCT FROM later.filename
WHERE earlier.state IS DISTINCT FROM later.state
"""

QUARANTINED_ROWS = f"""
WITH {STAGED}
SELECT *, array_to_string([rule.key FOR rule IN map_entries({RULE_VIOLATIONS}) IF rule.value], ',') AS broken_rules
FROM staged WHERE broken_rules <> ''
"""

TYPED_FILINGS = rf"""
WITH {STAGED},
undashed AS (SELECT *, regexp_replace(date_filed, '^(\d{{4}})-(\d\d)-(\d\d)$', '\1\2\3') AS compact FROM staged)
SELECT filename, CASE WHEN regexp_full_match(cik, '[0-9]{{1,18}}') THEN cik::BIGINT END AS cik_number, company_name,
       regexp_replace(form_type, '/A$', '') AS base_form, ends_with(form_type, '/A') AS is_amendment,
       {parse_date_sql("compact")} AS filed_on, year(filed_on)::INTEGER AS filed_year,
       nullif(regexp_extract(filename, '/(\d{{10}}-\d\d-\d{{6}})\.txt$', 1), '') AS accession
FROM undashed WHERE filename IS NOT NULL
"""

EXPORTED_LINES = rf"""
WITH {STAGED},
kept AS (
  SELECT index_file_date AS ds, 1 + row_number() OVER (PARTITION BY index_file_date ORDER BY filename) AS line_no,
         concat_ws('|', cik, company_name, form_type, date_filed, filename) AS line
  FROM staged
  WHERE regexp_full_match(index_file_date, '[0-9]{{8}}') AND NOT regexp_matches(
    cik || company_name || form_type || date_filed || filename, '[|\x0A-\x0D\x1C-\x1E\x{{85}}\x{{2028}}\x{{2029}}]'))
SELECT * FROM kept UNION SELECT ds, 1, 'CIK|Company Name|Form Type|Date Filed|Filename' FROM kept
"""
