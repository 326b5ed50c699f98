"""DuckDB reference SQL for testing this package's queries. Expects a view named after each table."""

from filingmill.plans.sql import FILINGS, STAGED, DEDUP_ORDER, parse_date_sql
from filingmill.sources.sql import INDEX_RECORDS

TOP_ARCHIVED_FORM_TYPES = f"""
WITH {INDEX_RECORDS}
SELECT (row_number() OVER (ORDER BY count(*) DESC, form_type))::INTEGER AS position, form_type, count(*) AS c
FROM records GROUP BY form_type QUALIFY position <= 10
"""

FORM_TYPE_COUNTS = f"""
WITH {STAGED}
SELECT *, staged_rows / (SELECT count(*) FROM staged) AS staged_share FROM (
  SELECT form_type, count(*) AS raw_rows,
         (SELECT count(*) FROM staged WHERE form_type IS NOT DISTINCT FROM r.form_type) AS staged_rows
  FROM raw_filings AS r GROUP BY form_type)
"""

LISTING_LAG = f"""
WITH listings AS (
  SELECT form_type, min({parse_date_sql("index_file_date")}) - {parse_date_sql("date_filed")} AS lag FROM raw_filings
  WHERE filename IS NOT NULL AND form_type IS NOT NULL GROUP BY filename, form_type, date_filed)
SELECT form_type, count(*) AS n_listings, count(*) FILTER (lag < 0) AS n_negative,
       count(*) FILTER (lag = 0) AS n_same_day, count(*) FILTER (lag BETWEEN 1 AND 7) AS n_within_week,
       count(*) FILTER (lag > 7) AS n_later, max(lag)::INTEGER AS max_lag, avg(lag) AS mean_lag
FROM listings WHERE lag IS NOT NULL GROUP BY form_type
"""

ACTIVITY_ROLLUP = f"""
WITH {FILINGS},
periods AS (
  SELECT *, unnest([date_filed[1:4] || '-' || date_filed[5:6], date_filed[1:4] || '-Q' || quarter(day),
                    date_filed[1:4], 'all']) AS period
  FROM filings)
SELECT period, form_type, count(*) AS n_filings, count(DISTINCT cik) AS n_filers,
       count(*) FILTER (ends_with(form_type, '/A')) AS n_amendments
FROM periods GROUP BY period, ROLLUP (form_type)
"""

MONTHLY_TOP_FORM_TYPES = f"""
WITH {FILINGS},
ranked AS (
  SELECT date_trunc('month', day)::DATE AS month_start,
         (row_number() OVER (PARTITION BY month_start ORDER BY count(*) DESC, form_type))::INTEGER AS position,
         form_type, count(*) AS n_filings
  FROM filings GROUP BY month_start, form_type)
SELECT this.*, coalesce(previous.n_filings, 0) AS previous_filings, previous.position AS previous_position
FROM ranked AS this LEFT JOIN ranked AS previous
  ON previous.form_type = this.form_type AND previous.month_start + INTERVAL 1 MONTH = this.month_start
WHERE this.position <= 10
"""

TOP_FILERS = f"""
WITH {FILINGS}
SELECT form_type, (row_number() OVER (PARTITION BY form_type ORDER BY count(*) DESC, cik))::INTEGER AS position, cik,
       count(*) AS n_filings, count(*) / sum(count(*)) OVER (PARTITION BY form_type) AS share
FROM filings GROUP BY form_type, cik QUALIFY position <= 10
"""

FILER_DIRECTORY = f"""
WITH {FILINGS}
SELECT cik, first(company_name ORDER BY day DESC, filename DESC) FILTER (company_name <> '') AS company_name,
       count(*) AS n_filings, count(DISTINCT form_type) AS n_form_types, min(day) AS first_day, max(day) AS last_day,
       first(form_type ORDER BY n DESC, form_type) AS main_form
FROM (SELECT *, count(*) OVER (PARTITION BY cik, form_type) AS n FROM filings) GROUP BY cik
"""

NAME_HISTORY = f"""
WITH daily AS (
  SELECT cik, {parse_date_sql("index_file_date")} AS day, company_name FROM raw_filings
  WHERE regexp_full_match(cik, '[0-9]+') AND company_name <> '' AND day IS NOT NULL GROUP BY 1, 2, 3
  QUALIFY row_number() OVER (PARTITION BY cik, day ORDER BY count(*) DESC, company_name) = 1),
starts AS (
  SELECT * FROM daily QUALIFY company_name IS DISTINCT FROM lag(company_name) OVER (PARTITION BY cik ORDER BY day))
SELECT cik, (row_number() OVER w)::INTEGER AS period_no, company_name, day AS valid_from, lead(day) OVER w AS valid_to
FROM starts WINDOW w AS (PARTITION BY cik ORDER BY day)
"""

LATEST_PER_FORM = f"""
WITH {FILINGS}
SELECT cik, form_type, count(*) AS n_filings, last_day, max(filename) FILTER (day = last_day) AS filename,
       max(day) FILTER (day < last_day) AS previous_day, (last_day - previous_day)::INTEGER AS days_between
FROM (SELECT *, max(day) OVER (PARTITION BY cik, form_type) AS last_day FROM filings) GROUP BY cik, form_type, last_day
"""

ROLLING_ACTIVE_FILERS = f"""
WITH {FILINGS}
SELECT day AS filed_on, count(*) AS n_filings, count(DISTINCT cik) AS n_filers,
       count(DISTINCT cik) FILTER (day = first_day) AS new_filers,
       (SELECT count(DISTINCT cik) FROM filings WHERE day BETWEEN f.day - 29 AND f.day) AS active_30d
FROM (SELECT *, min(day) OVER (PARTITION BY cik) AS first_day FROM filings) AS f GROUP BY day
"""

ACTIVITY_SPIKES = f"""
WITH {FILINGS}
SELECT * FROM (
  SELECT cik, day AS filed_on, count(*) AS n_filings, count(DISTINCT form_type) AS n_form_types,
         (SELECT count(*) FROM filings WHERE cik = f.cik AND day BETWEEN f.day - 30 AND f.day - 1) AS prior_30d
  FROM filings AS f GROUP BY cik, day HAVING count(*) >= 5)
WHERE n_filings > prior_30d
"""

AMENDMENT_LINKS = f"""
WITH {FILINGS}
SELECT a.filename, a.cik, a.form_type, a.day AS amended_on, o.filename AS original_filename, o.day AS original_day,
       (a.day - o.day)::INTEGER AS days_after
FROM filings AS a LEFT JOIN filings AS o ON o.cik = a.cik AND o.form_type || '/A' = a.form_type AND o.day <= a.day
WHERE ends_with(a.form_type, '/A')
QUALIFY row_number() OVER (PARTITION BY a.filename ORDER BY o.day DESC, o.filename DESC) = 1
"""

REPORT_GAPS = f"""
WITH {FILINGS},
gaps AS (
  SELECT cik, day AS last_report, lead(day) OVER (PARTITION BY cik ORDER BY day) AS next_report,
         (coalesce(next_report, DATE '2023-12-31') - day)::INTEGER AS gap_days
  FROM filings WHERE form_type IN ('10-K', '10-Q') AND day <= DATE '2023-12-31' GROUP BY cik, day)
SELECT *, (SELECT count(*) FROM filings WHERE cik = gaps.cik AND form_type IN ('NT 10-K', 'NT 10-Q')
           AND day > last_report AND day <= last_report + gap_days) AS n_notices
FROM gaps WHERE gap_days > 150
"""

OWNERSHIP_AROUND_EVENTS = f"""
WITH {FILINGS}
SELECT e.filename, e.cik, e.day AS event_day, count(*) FILTER (o.day < e.day) AS n_before,
       count(*) FILTER (o.day = e.day) AS n_same_day, count(*) FILTER (o.day > e.day) AS n_after
FROM filings AS e LEFT JOIN (FROM filings WHERE form_type = '4') AS o
  ON o.cik = e.cik AND o.day BETWEEN e.day - 7 AND e.day + 7
WHERE e.form_type = '8-K' GROUP BY ALL
"""

FILING_VERSIONS = f"""
WITH loads AS (
  SELECT *, [cik, company_name, form_type, date_filed] AS state FROM raw_filings
  WHERE filename IS NOT NULL AND loaded_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY filename, loaded_at ORDER BY {DEDUP_ORDER}) = 1),
starts AS (
  SELECT * FROM loads QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY filename ORDER BY loaded_at))
SELECT filename, (row_number() OVER w)::INTEGER AS version_no, cik, company_name, form_type, date_filed,
       loaded_at AS valid_from, lead(loaded_at) OVER w AS valid_to
FROM starts WINDOW w AS (PARTITION BY filename ORDER BY loaded_at)
"""

STAGING_SNAPSHOTS = f"""
SELECT cutoff::DATE AS as_of, form_type, count(*) AS n_filings FROM (
  SELECT * FROM generate_series(TIMESTAMP '2023-02-01', TIMESTAMP '2024-02-01', INTERVAL 1 MONTH) t(cutoff)
  JOIN raw_filings ON loaded_at <= cutoff
  QUALIFY row_number() OVER (PARTITION BY cutoff, filename ORDER BY {DEDUP_ORDER}) = 1)
GROUP BY ALL
"""
