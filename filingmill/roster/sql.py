"""DuckDB reference SQL for testing this package's queries. Expects a view named after each table."""

# CTE of deduplicated polls, with the parsed body and a fallback flag for failed or invalid responses.
POLLS = """
polls AS (
  SELECT *, coalesce(status_code BETWEEN 400 AND 599, true) AS failed,
         CASE WHEN json_valid(body) THEN body::JSON END AS roster,
         failed OR NOT coalesce(list_has_all(json_keys(roster), ['number', 'people']), false) AS used_fallback
  FROM (SELECT DISTINCT * FROM roster_payloads))
"""

HEAD_COUNTS = f"""
WITH {POLLS}
SELECT payload_id, fetched_at, used_fallback,
       CASE WHEN used_fallback THEN (SELECT count(*) FROM default_roster)
            WHEN json_type(roster, '$.number') LIKE '%BIGINT' THEN try_cast(roster ->> '$.number' AS BIGINT)
       END AS head_count,
       CASE WHEN used_fallback THEN (SELECT count(*) FROM default_roster)
            WHEN json_type(roster, '$.people') = 'ARRAY' THEN json_array_length(roster, '$.people')::BIGINT
       END AS n_people
FROM polls
"""

MESSAGES = f"""
WITH {POLLS},
lists AS (
  SELECT payload_id, used_fallback,
         CASE WHEN used_fallback
              THEN (SELECT list(json_object('name', person_name, 'craft', craft) ORDER BY seat_id) FROM default_roster)
              ELSE json_extract(roster, '$.people[*]') END AS people
  FROM polls)
SELECT payload_id, position::INTEGER AS position,
       CASE WHEN json_type(person, '$.name') = 'VARCHAR' THEN person ->> '$.name' END AS person_name,
       CASE WHEN json_type(person, '$.craft') = 'VARCHAR' THEN person ->> '$.craft' END AS craft,
       person_name || ' is currently in space flying on the ' || craft || '! Hello! :)' AS message, used_fallback
FROM (SELECT *, unnest(people) AS person, generate_subscripts(people, 1) AS position FROM lists)
"""
