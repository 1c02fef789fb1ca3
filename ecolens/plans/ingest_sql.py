"""Reference SQL (DuckDB dialect) for the archive jobs of :mod:`ecolens.plans.ingest`.

``archive_lines`` and ``archive_files`` are registered as views under their
own names.
"""

_PARSED = r"""
WITH src AS (
  SELECT file_path, line_no, line,
    coalesce(CASE WHEN json_valid(line) THEN json_type(line) END = 'OBJECT', false) AS is_object,
    make_timestamptz(CAST(regexp_extract(file_path, '(\d{4})-(\d{2})-(\d{2})-(\d{1,2})\.json', 1) AS INT),
                     CAST(regexp_extract(file_path, '(\d{4})-(\d{2})-(\d{2})-(\d{1,2})\.json', 2) AS INT),
                     CAST(regexp_extract(file_path, '(\d{4})-(\d{2})-(\d{2})-(\d{1,2})\.json', 3) AS INT),
                     CAST(regexp_extract(file_path, '(\d{4})-(\d{2})-(\d{2})-(\d{1,2})\.json', 4) AS INT),
                     0, 0.0, 'UTC') AS source_hour
  FROM archive_lines
),
objects AS (SELECT * FROM src WHERE is_object),
verdict AS (
  SELECT file_path, line_no,
    coalesce(json_type(line, '$.actor') = 'OBJECT', false)
    AND coalesce(json_type(line, '$.actor.login') <> 'NULL', false)
    AND coalesce(json_type(line, '$.repo') = 'OBJECT', false)
    AND coalesce(list_contains(json_keys(line, '$.repo'), 'name'), false)
    AND (coalesce(json_extract_string(line, '$.type'), '') <> 'PushEvent'
         OR coalesce(json_type(line, '$.payload.commits') = 'ARRAY'
                     AND json_array_length(line, '$.payload.commits') > 0, false)) AS kept
  FROM objects
),
judged AS (
  SELECT s.*, coalesce(v.kept, false) AS kept
  FROM src s LEFT JOIN verdict v USING (file_path, line_no)
),
kept AS (
  SELECT file_path, line_no, source_hour,
    TRY_CAST(json_extract_string(line, '$.id') AS BIGINT) AS id,
    json_extract_string(line, '$.type') AS event_type,
    TRY_CAST(json_extract_string(line, '$.actor.id') AS BIGINT) AS actor_id,
    json_extract_string(line, '$.actor.login') AS actor_login,
    nullif(json_extract_string(line, '$.actor.gravatar_id'), '') AS gravatar_id,
    TRY_CAST(json_extract_string(line, '$.repo.id') AS BIGINT) AS repo_id,
    json_extract_string(line, '$.repo.name') AS repo_name,
    TRY_CAST(json_extract_string(line, '$.org.id') AS BIGINT) AS org_id,
    json_extract_string(line, '$.org.login') AS org_login,
    TRY_CAST(json_extract_string(line, '$.created_at') AS TIMESTAMPTZ) AS created_at,
    CASE WHEN json_type(line, '$.payload') = 'NULL' THEN NULL
         WHEN json_type(line, '$.payload') = 'VARCHAR' THEN json_extract_string(line, '$.payload')
         ELSE CAST(json_extract(line, '$.payload') AS VARCHAR) END AS payload,
    coalesce(json_extract_string(line, '$.payload.comment.body'),
             json_extract_string(line, '$.payload.issue.body'),
             json_extract_string(line, '$.payload.pull_request.body'),
             json_extract_string(line, '$.payload.commits[0].message')) AS body
  FROM judged WHERE kept AND is_object
)
"""

CLEAN_EVENTS = _PARSED + """
SELECT file_path, line_no, id, event_type, actor_id, actor_login, gravatar_id, repo_id, repo_name,
       org_id, created_at, payload FROM kept
"""

EVENT_FACT = _PARSED + """
SELECT file_path, line_no, id, actor_id, actor_login, repo_id, repo_name, org_id, org_login,
       event_type, payload, body, CAST(0 AS INTEGER) AS abnormal, created_at FROM kept
"""

ARCHIVE_INGEST = _PARSED + """
SELECT id, actor_id, actor_login, repo_id, repo_name, org_id, org_login, event_type, payload, body,
       CAST(0 AS INTEGER) AS abnormal, created_at
FROM kept WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY source_hour, line_no) = 1
"""

EXTRACT_ACTORS = _PARSED + """
SELECT actor_id, arg_max(actor_login, (coalesce(epoch_us(created_at), -9223372036854775807), id))
       AS actor_login
FROM kept WHERE actor_id IS NOT NULL AND actor_id <> 0 AND actor_login IS NOT NULL AND actor_login <> ''
GROUP BY actor_id
"""

EXTRACT_REPOS = _PARSED + """
SELECT repo_id, arg_max(repo_name, (coalesce(epoch_us(created_at), -9223372036854775807), id))
       AS repo_name
FROM kept WHERE repo_id IS NOT NULL AND repo_id <> 0 AND repo_name IS NOT NULL AND repo_name <> ''
GROUP BY repo_id
"""

EXTRACT_INTERACTIONS = _PARSED + """
SELECT actor_id, repo_id, event_type, created_at FROM kept
WHERE actor_id IS NOT NULL AND actor_id <> 0 AND repo_id IS NOT NULL AND repo_id <> 0
  AND event_type IS NOT NULL AND event_type <> '' AND created_at IS NOT NULL
"""

ARCHIVE_FILE_AUDIT = _PARSED + """,
per_file AS (
  SELECT file_path, count(*) AS lines_read, count(*) FILTER (WHERE NOT is_object) AS malformed,
         count(*) FILTER (WHERE kept) AS kept
  FROM judged GROUP BY file_path
),
paths AS (SELECT file_path FROM archive_files UNION SELECT file_path FROM archive_lines)
SELECT p.file_path, coalesce(lines_read, 0) AS lines_read, coalesce(malformed, 0) AS malformed,
       coalesce(kept, 0) AS kept,
       coalesce(lines_read, 0) - coalesce(malformed, 0) - coalesce(kept, 0) AS dropped,
       CASE WHEN coalesce(lines_read, 0) = 0 THEN 'unreadable'
            WHEN coalesce(kept, 0) = 0 THEN 'no valid data' ELSE 'ok' END AS status
FROM paths p LEFT JOIN per_file USING (file_path)
"""

ARCHIVE_SCAN = _PARSED + """
SELECT file_path, line_no, line, source_hour FROM src
WHERE source_hour >= TIMESTAMPTZ '2025-01-01 00:00:00+00'
  AND source_hour < TIMESTAMPTZ '2025-01-03 00:00:00+00'
"""

ARCHIVE_MISSING_HOURS = """
WITH hours AS (
  SELECT h AS hour_start FROM generate_series(TIMESTAMPTZ '2025-01-01 00:00:00+00',
                                              TIMESTAMPTZ '2025-01-02 23:00:00+00',
                                              INTERVAL 1 HOUR) AS t(h)
),
named AS (
  SELECT hour_start,
    strftime(hour_start AT TIME ZONE 'UTC', '%Y/%m/%d/%Y-%m-%d-') || CAST(hour(hour_start AT TIME ZONE 'UTC') AS VARCHAR) || '.json.gz' AS rel_path
  FROM hours
)
SELECT hour_start, rel_path, regexp_extract(rel_path, '[^/]+$') AS url FROM named
WHERE rel_path NOT IN (SELECT file_path FROM archive_files)
"""

EVENT_FACT_MERGE = _PARSED + """,
stored AS (SELECT DISTINCT * FROM repo_events),
fresh AS (
  SELECT id, actor_id, actor_login, repo_id, repo_name, org_id, org_login, event_type, payload, body,
         CAST(0 AS INTEGER) AS abnormal, created_at
  FROM kept WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM stored)
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY source_hour, line_no) = 1
)
SELECT * FROM stored UNION ALL SELECT * FROM fresh
"""

_NEW_ACTORS = EXTRACT_ACTORS.replace("SELECT actor_id, arg_max", "SELECT actor_id AS nid, arg_max", 1) \
    .replace("AS actor_login\nFROM kept", "AS nlogin\nFROM kept", 1)

ACTOR_DIMENSION_UPSERT = "WITH new AS (SELECT * FROM (" + _NEW_ACTORS + """))
SELECT coalesce(a.actor_id, n.nid) AS actor_id,
       CASE WHEN n.nid IS NOT NULL THEN n.nlogin ELSE a.actor_login END AS actor_login,
       coalesce(a.created_at, TIMESTAMPTZ '2025-01-03 00:00:00+00') AS created_at
FROM actors a FULL JOIN new n ON a.actor_id = n.nid
"""

_NEW_REPOS = EXTRACT_REPOS.replace("SELECT repo_id, arg_max", "SELECT repo_id AS nid, arg_max", 1) \
    .replace("AS repo_name\nFROM kept", "AS nname\nFROM kept", 1)

REPO_DIMENSION_UPSERT = "WITH new AS (SELECT * FROM (" + _NEW_REPOS + """))
SELECT coalesce(r.repo_id, n.nid) AS repo_id,
       CASE WHEN n.nid IS NOT NULL THEN n.nname ELSE r.repo_name END AS repo_name,
       r.upstream_marks, r.custom_marks,
       CASE WHEN r.repo_id IS NOT NULL THEN r.indexed ELSE false END AS indexed,
       CASE WHEN r.repo_id IS NOT NULL THEN r.created_at
            ELSE TIMESTAMPTZ '2025-01-03 00:00:00+00' END AS created_at,
       r.api_updated_at, r.api
FROM repos r FULL JOIN new n ON r.repo_id = n.nid
"""

MONTHLY_EVENT_EXPORT = """
SELECT strftime(created_at AT TIME ZONE 'UTC', '%Y-%m') AS ym, count(*) AS row_count,
       count(DISTINCT id) AS distinct_ids
FROM repo_events
WHERE created_at >= TIMESTAMPTZ '2015-01-01 00:00:00+00' AND created_at < TIMESTAMPTZ '2026-01-01 00:00:00+00'
GROUP BY 1
"""

MONTH_RANGE_SCAN = """
SELECT * FROM repo_events
WHERE created_at >= TIMESTAMPTZ '2024-03-01 00:00:00+00' AND created_at < TIMESTAMPTZ '2024-07-01 00:00:00+00'
"""

DIMENSION_CSV_EXPORT = "SELECT * FROM repos"
