"""DuckDB reference SQL used to test this package's queries. Runs against views named after the tables."""

# Common table expressions: the archive's files, their numbered lines, and their records.
INDEX_RECORDS = r"""
files AS (
  SELECT object_key[18:25] AS ds, (sum(octet_length(content)) + count(*) - 1)::BIGINT AS n_bytes,
         string_agg(decode(content, 'ignore'), chr(10) ORDER BY block_id) AS text
  FROM index_blocks WHERE regexp_full_match(object_key, 'raw/master_index/[0-9]{8}\.idx') GROUP BY object_key),
lines AS (
  SELECT ds, generate_subscripts(pieces, 1) AS line_no, unnest(pieces) AS line
  FROM (SELECT ds, regexp_extract_all(text, '[^\x0A-\x0D\x1C-\x1E\x{85}\x{2028}\x{2029}]+') AS pieces FROM files)),
fields AS (
  SELECT *, string_split(line, '|') AS padded, len(padded) AS n_fields,
         [regexp_replace(field, '^[\t\x1F\p{Zs}]+|[\t\x1F\p{Zs}]+$', '', 'g') FOR field IN padded] AS f,
         n_fields >= 5 AND translate(f[1], 'CIK' || chr(8490), 'cikk') = 'cik'
           AND lower(f[2]) = 'company name' AS is_header
  FROM lines),
records AS (
  SELECT f[1] AS cik, f[2] AS company_name, f[3] AS form_type, f[4] AS date_filed, f[5] AS filename,
         TIMESTAMP '2024-05-01' AS loaded_at, ds AS index_file_date, line_no
  FROM fields WHERE n_fields >= 5 AND NOT is_header)
"""

NUMBERED_LINES = f"WITH {INDEX_RECORDS} SELECT * FROM lines"

COMPLETE_LINES = f"WITH {INDEX_RECORDS} SELECT ds, line FROM fields WHERE n_fields >= 5"

RECORD_LINES = f"{COMPLETE_LINES} AND NOT is_header"

PADDED_FIELDS = f"""
WITH {INDEX_RECORDS}
SELECT ds, padded[1] AS cik, padded[2] AS company_name, padded[3] AS form_type, padded[4] AS date_filed,
       padded[5] AS filename
FROM fields WHERE n_fields >= 5 AND NOT is_header
"""

TRIMMED_FIELDS = f"""
WITH {INDEX_RECORDS} SELECT index_file_date AS ds, cik, company_name, form_type, date_filed, filename FROM records
"""

LOADED_RECORDS = f"WITH {INDEX_RECORDS} SELECT * EXCLUDE (line_no) FROM records"

RAW_ROWS = "SELECT * FROM raw_filings"
