"""Reference SQL (DuckDB dialect) for :mod:`ecolens.plans.ecosystems`.

Tables are registered as views under their own names; as_of is
2025-01-01 00:00:00 UTC.
"""

_MEMBERS = """
WITH eco AS (SELECT DISTINCT name FROM ecosystems WHERE name IS NOT NULL),
members AS (
  SELECT DISTINCT k AS ecosystem_name, repo_id FROM (
    SELECT r.repo_id, unnest(json_keys(r.upstream_marks)) AS k FROM repos r
    WHERE r.repo_id IS NOT NULL AND json_valid(r.upstream_marks)
      AND json_type(r.upstream_marks) = 'OBJECT'
    UNION ALL
    SELECT r.repo_id, unnest(from_json(r.upstream_marks, '["VARCHAR"]')) AS k FROM repos r
    WHERE r.repo_id IS NOT NULL AND json_valid(r.upstream_marks)
      AND json_type(r.upstream_marks) = 'ARRAY'
  ) WHERE k IN (SELECT name FROM eco)
),
per_actor AS (
  SELECT m.ecosystem_name, e.actor_id, min(e.created_at) AS first_activity_time,
    bool_or(e.event_type = 'PullRequestEvent' AND e.created_at >= TIMESTAMPTZ '2022-01-01 00:00:00+00')
    AND bool_or(e.event_type = 'PushEvent' AND e.created_at >= TIMESTAMPTZ '2022-01-01 00:00:00+00') AS active
  FROM repo_events e JOIN members m ON m.repo_id = e.repo_id
  WHERE e.actor_id IS NOT NULL
  GROUP BY m.ecosystem_name, e.actor_id
),
counts AS (
  SELECT eco.name AS ecosystem,
    CAST(count(p.actor_id) AS BIGINT) AS total_actors,
    CAST(count(p.actor_id) FILTER (WHERE p.active) AS BIGINT) AS recent_active_actors,
    CAST(count(p.actor_id) FILTER (WHERE p.first_activity_time >= TIMESTAMPTZ '2025-01-01 00:00:00+00' - INTERVAL 90 DAY) AS BIGINT) AS new_developers_90days
  FROM eco LEFT JOIN per_actor p ON p.ecosystem_name = eco.name
  GROUP BY eco.name
)
"""

ECOSYSTEM_REPOS = _MEMBERS + "SELECT ecosystem_name, repo_id FROM members"

ACTOR_FIRST_ACTIVITY = _MEMBERS + \
    "SELECT ecosystem_name, actor_id, first_activity_time FROM per_actor"

ECOSYSTEM_ACTIVE_DEVELOPERS = _MEMBERS + \
    "SELECT ecosystem_name, actor_id FROM per_actor WHERE active"

ECOSYSTEM_DEVELOPER_COUNTS = _MEMBERS + "SELECT * FROM counts"

ECOSYSTEM_WEIGHTED_RANK = _MEMBERS + """
SELECT *, CAST(0.5 * total_actors + 0.2 * recent_active_actors + 0.3 * new_developers_90days
               AS DECIMAL(38, 1)) AS weighted_score
FROM counts ORDER BY weighted_score DESC, ecosystem ASC LIMIT 5
"""

ECOSYSTEM_TOP_ACTORS = _MEMBERS + """
SELECT actor_login, count(DISTINCT id) AS event_count FROM repo_events
WHERE repo_id IN (SELECT repo_id FROM members WHERE ecosystem_name = 'Aurora')
GROUP BY actor_login ORDER BY event_count DESC, actor_login ASC NULLS LAST LIMIT 10
"""

EVENT_TYPE_COUNTS = """
SELECT event_type, count(DISTINCT id) AS event_count FROM repo_events GROUP BY event_type
"""

LATEST_EVENTS = """
SELECT DISTINCT id, actor_login, repo_name, event_type, created_at FROM repo_events
ORDER BY created_at DESC NULLS FIRST, id ASC LIMIT 5
"""

REPO_LATEST_EVENTS = """
WITH target AS (
  SELECT repo_name FROM repo_events WHERE repo_name IS NOT NULL
  GROUP BY repo_name ORDER BY count(DISTINCT id) DESC, repo_name ASC LIMIT 1
)
SELECT DISTINCT id, actor_login, event_type, created_at FROM repo_events
WHERE repo_name = (SELECT repo_name FROM target)
ORDER BY created_at DESC NULLS FIRST, id ASC LIMIT 20
"""

TABLE_PREVIEW = "SELECT repo_id, repo_name, upstream_marks FROM repos ORDER BY repo_id LIMIT 500"

EVENT_DEDUPLICATION = "SELECT DISTINCT * FROM repo_events"

EXCLUDE_BOTS = """
SELECT * FROM repo_events
WHERE actor_id IS NULL OR actor_id NOT IN (SELECT actor_id FROM bot_list WHERE actor_id IS NOT NULL)
"""

EXCLUDE_BOTS_BY_LOGIN = """
SELECT * FROM repo_events WHERE actor_login IS NOT NULL AND NOT contains(actor_login, '[bot]')
"""

TABLE_CONSTRAINT_CHECK = """
SELECT 'repo_events' AS table_name, 'duplicate_key' AS check_name, 'id' AS column_name,
  (SELECT count(*) FROM (SELECT id FROM repo_events WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS violations
UNION ALL SELECT 'repo_events', 'null_key', 'id', (SELECT count(*) FROM repo_events WHERE id IS NULL)
UNION ALL SELECT 'actors', 'duplicate_key', 'actor_id',
  (SELECT count(*) FROM (SELECT actor_id FROM actors WHERE actor_id IS NOT NULL GROUP BY actor_id HAVING count(*) > 1))
UNION ALL SELECT 'actors', 'null_key', 'actor_id', (SELECT count(*) FROM actors WHERE actor_id IS NULL)
UNION ALL SELECT 'actors', 'null_required', 'created_at', (SELECT count(*) FROM actors WHERE created_at IS NULL)
UNION ALL SELECT 'repos', 'duplicate_key', 'repo_id',
  (SELECT count(*) FROM (SELECT repo_id FROM repos WHERE repo_id IS NOT NULL GROUP BY repo_id HAVING count(*) > 1))
UNION ALL SELECT 'repos', 'null_key', 'repo_id', (SELECT count(*) FROM repos WHERE repo_id IS NULL)
UNION ALL SELECT 'ecosystems', 'duplicate_key', 'id',
  (SELECT count(*) FROM (SELECT id FROM ecosystems WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))
UNION ALL SELECT 'ecosystems', 'null_key', 'id', (SELECT count(*) FROM ecosystems WHERE id IS NULL)
"""

ECOSYSTEM_RETENTION = _MEMBERS + """,
seen AS (
  SELECT DISTINCT m.ecosystem_name, e.actor_id, CAST(date_trunc('month', e.created_at) AS DATE) AS month
  FROM repo_events e JOIN members m ON m.repo_id = e.repo_id
  WHERE e.actor_id IS NOT NULL AND e.created_at IS NOT NULL
),
arrived AS (SELECT ecosystem_name, actor_id, min(month) AS cohort_month FROM seen GROUP BY ALL),
sizes AS (SELECT ecosystem_name, cohort_month, count(*) AS cohort_size FROM arrived GROUP BY ALL)
SELECT ecosystem_name, cohort_month, CAST(date_diff('month', cohort_month, month) AS INT) AS months_since,
  cohort_size, count(*) AS active_actors, count(*) / cohort_size AS retention
FROM seen JOIN arrived USING (ecosystem_name, actor_id) JOIN sizes USING (ecosystem_name, cohort_month)
GROUP BY ecosystem_name, cohort_month, month, cohort_size
"""

BOT_LIST_REVIEW = """
WITH signs AS (
  SELECT actor_id, count(DISTINCT id) AS events,
    coalesce(bool_or(contains(actor_login, '[bot]')), false) AS marked,
    coalesce(bool_or(event_type = 'PullRequestEvent' AND CASE WHEN json_valid(payload) THEN
      payload ->> '$.action' = 'opened' AND payload ->> '$.pull_request.user.type' = 'Bot' END), false) AS typed
  FROM repo_events WHERE actor_id IS NOT NULL GROUP BY actor_id
),
listed AS (SELECT DISTINCT actor_id, true AS listed FROM bot_list WHERE actor_id IS NOT NULL)
SELECT actor_id, coalesce(listed, false) AS listed, coalesce(marked, false) AS marked,
  coalesce(typed, false) AS typed, coalesce(events, 0) AS events
FROM signs FULL JOIN listed USING (actor_id)
WHERE listed OR marked OR typed
"""

ECOSYSTEM_MIGRATION = _MEMBERS + """,
activity AS (
  SELECT e.actor_id, CAST(date_trunc('quarter', e.created_at) AS DATE) AS quarter, m.ecosystem_name,
    count(DISTINCT e.id) AS events
  FROM repo_events e JOIN members m ON m.repo_id = e.repo_id
  WHERE e.actor_id IS NOT NULL AND e.created_at IS NOT NULL GROUP BY ALL
),
homes AS (
  SELECT actor_id, quarter, ecosystem_name AS home FROM activity
  QUALIFY row_number() OVER (PARTITION BY actor_id, quarter ORDER BY events DESC, ecosystem_name) = 1
),
before AS (SELECT actor_id, CAST(quarter + INTERVAL 3 MONTH AS DATE) AS quarter, home FROM homes)
SELECT quarter, before.home AS from_ecosystem, homes.home AS to_ecosystem, count(*) AS developers
FROM homes FULL JOIN before USING (actor_id, quarter)
WHERE quarter IN (SELECT quarter FROM homes) GROUP BY ALL
"""

UNMARKED_REPO_ECOSYSTEMS = _MEMBERS + """,
authors AS (
  SELECT DISTINCT repo_id, actor_id FROM repo_events
  WHERE repo_id IS NOT NULL AND actor_id IS NOT NULL AND event_type = 'PullRequestEvent'
    AND CASE WHEN json_valid(payload) THEN payload ->> '$.action' = 'opened'
      AND payload ->> '$.pull_request.user.type' = 'User' END
    AND actor_id NOT IN (SELECT actor_id FROM bot_list WHERE actor_id IS NOT NULL)
),
joined AS (SELECT DISTINCT ecosystem_name, actor_id FROM authors JOIN members USING (repo_id)),
overall AS (
  SELECT ecosystem_name, count(*) / (SELECT count(DISTINCT actor_id) FROM authors) AS part FROM joined GROUP BY ALL
),
unmarked AS (
  SELECT * FROM authors WHERE repo_id IN (SELECT repo_id FROM repos WHERE repo_id IS NOT NULL)
    AND repo_id NOT IN (SELECT repo_id FROM members)
),
sizes AS (SELECT repo_id, count(*) AS contributors FROM unmarked GROUP BY ALL)
SELECT repo_id, ecosystem_name, contributors, count(*) AS shared, count(*) / contributors AS share,
  count(*) / contributors / part AS lift
FROM unmarked JOIN joined USING (actor_id) JOIN sizes USING (repo_id) JOIN overall USING (ecosystem_name)
GROUP BY repo_id, ecosystem_name, contributors, part
"""

NAME_HISTORY = """
WITH told AS (
  SELECT DISTINCT id, actor_id, actor_login, repo_id, repo_name, created_at FROM repo_events
  WHERE created_at IS NOT NULL
),
names AS (
  SELECT 'actor' AS kind, actor_id AS entity_id, actor_login AS name, created_at, id FROM told
  UNION ALL SELECT 'repo', repo_id, repo_name, created_at, id FROM told
),
islands AS (
  SELECT *, row_number() OVER (PARTITION BY kind, entity_id ORDER BY created_at, id)
    - row_number() OVER (PARTITION BY kind, entity_id, name ORDER BY created_at, id) AS island
  FROM names WHERE entity_id <> 0 AND name <> ''
),
periods AS (
  SELECT kind, entity_id, name, min({'t': created_at, 'id': id}) AS start, count(*) AS events
  FROM islands GROUP BY kind, entity_id, name, island
)
SELECT kind, entity_id, CAST(row_number() OVER w AS INT) AS period, name, start.t AS valid_from,
  lead(start.t) OVER w AS valid_to, events
FROM periods WINDOW w AS (PARTITION BY kind, entity_id ORDER BY start)
"""

COMMIT_TABLE = """
WITH pushes AS (
  SELECT DISTINCT id, actor_id, repo_id, created_at, CAST(payload AS JSON) -> '$.commits' AS commits FROM repo_events
  WHERE event_type = 'PushEvent' AND CASE WHEN json_valid(payload) THEN json_type(payload, '$.commits') = 'ARRAY' END
),
numbered AS (SELECT *, unnest(range(CAST(json_array_length(commits) AS BIGINT))) AS position FROM pushes),
elements AS (SELECT *, json_extract(commits, '$[' || position || ']') AS c FROM numbered),
listed AS (
  SELECT id, actor_id, repo_id, created_at, position,
    CASE WHEN json_type(c, '$.sha') = 'VARCHAR' THEN c ->> '$.sha' END AS sha,
    CASE WHEN json_type(c, '$.author.name') = 'VARCHAR' THEN c ->> '$.author.name' END AS author_name,
    CASE WHEN json_type(c, '$.author.email') = 'VARCHAR' THEN c ->> '$.author.email' END AS author_email,
    CASE WHEN json_type(c, '$.message') = 'VARCHAR' THEN c ->> '$.message' END AS message
  FROM elements
),
counts AS (SELECT sha, count(DISTINCT id) AS pushes, count(DISTINCT repo_id) AS repos FROM listed GROUP BY sha)
SELECT sha, author_name, author_email, message, actor_id, repo_id, created_at AS pushed_at, pushes, repos
FROM listed JOIN counts USING (sha) WHERE sha <> ''
QUALIFY row_number() OVER (PARTITION BY sha ORDER BY created_at NULLS LAST, id, position) = 1
"""
