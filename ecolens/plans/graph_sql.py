"""Reference SQL (DuckDB dialect) for the deterministic jobs of :mod:`ecolens.plans.graph`.

Tables are registered as views under their own names. ``_GRAPH`` states the
consistent graph: trimmed names, one vertex per id, one edge per distinct
event id whose ends are both vertices.
"""

_GRAPH = """
WITH av AS (SELECT actor_id, min(trim(actor_login)) AS actor_login FROM actors
            WHERE actor_id IS NOT NULL GROUP BY actor_id),
rv AS (SELECT repo_id, min(trim(repo_name)) AS repo_name FROM repos
       WHERE repo_id IS NOT NULL GROUP BY repo_id),
edges AS (
  SELECT DISTINCT id AS event_id, actor_id, repo_id, event_type, created_at, payload
  FROM repo_events
  WHERE actor_id IN (SELECT actor_id FROM av) AND repo_id IN (SELECT repo_id FROM rv)
),
nar AS (SELECT actor_id, repo_id, count(*) AS n FROM edges GROUP BY actor_id, repo_id)
"""

ACTOR_NODES = "SELECT actor_id, actor_login FROM actors"

REPO_NODES = "SELECT repo_id, repo_name, upstream_marks, created_at, indexed FROM repos"

INTERACTION_EDGES = """
SELECT id AS event_id, actor_id, repo_id, org_id, org_login, event_type, abnormal, created_at,
       'INTERACTS_WITH' AS edge_type
FROM repo_events
"""

DROP_DANGLING_EDGES = INTERACTION_EDGES + """
WHERE actor_id IN (SELECT actor_id FROM actors) AND repo_id IN (SELECT repo_id FROM repos)
"""

_UNKNOWN = """
WITH ev AS (SELECT DISTINCT id, actor_id, repo_id, created_at FROM repo_events
            WHERE created_at IS NOT NULL),
unknown AS (
  SELECT strftime(created_at AT TIME ZONE 'UTC', '%Y-%m') AS month, 'actor' AS side,
         actor_id AS node_id, id
  FROM ev WHERE actor_id IS NOT NULL AND actor_id NOT IN (SELECT actor_id FROM actors
                                                          WHERE actor_id IS NOT NULL)
  UNION ALL
  SELECT strftime(created_at AT TIME ZONE 'UTC', '%Y-%m'), 'repo', repo_id, id
  FROM ev WHERE repo_id IS NOT NULL AND repo_id NOT IN (SELECT repo_id FROM repos
                                                        WHERE repo_id IS NOT NULL)
)
"""

DANGLING_REPORT = _UNKNOWN + """,
per_id AS (SELECT month, side, node_id, count(DISTINCT id) AS events FROM unknown
           GROUP BY month, side, node_id)
SELECT month, side, count(*) AS missing_ids, CAST(sum(events) AS BIGINT) AS affected_edges,
       list(node_id ORDER BY events DESC, node_id ASC)[1:5] AS top_ids
FROM per_id GROUP BY month, side
"""

MISSING_NODE_IDS = _UNKNOWN + "SELECT DISTINCT side, node_id AS id FROM unknown"

BUILD_GRAPH = _GRAPH + "SELECT event_id, actor_id, repo_id, event_type, created_at FROM edges"

NEIGHBORHOOD_SAMPLE = _GRAPH + """
SELECT actor_id, event_id, repo_id, event_type FROM edges
WHERE actor_id IN (SELECT actor_id FROM av ORDER BY actor_id LIMIT 10)
"""

TOP_ACTORS = _GRAPH + """
SELECT a.actor_login, count(*) AS repo_count FROM edges e JOIN av a USING (actor_id)
WHERE a.actor_login IS NOT NULL AND NOT contains(a.actor_login, '[bot]')
GROUP BY a.actor_login ORDER BY repo_count DESC, a.actor_login LIMIT 15
"""

TOP_REPOS = _GRAPH + """
SELECT r.repo_name, count(*) AS actor_count FROM edges e JOIN rv r USING (repo_id)
WHERE r.repo_name IS NOT NULL AND NOT contains(r.repo_name, '[bot]')
GROUP BY r.repo_name ORDER BY actor_count DESC, r.repo_name LIMIT 15
"""

TOP_REPOS_DISTINCT_ACTORS = _GRAPH + """
SELECT r.repo_id, r.repo_name, count(DISTINCT e.actor_id) AS actor_count
FROM edges e JOIN rv r USING (repo_id)
WHERE r.repo_name IS NOT NULL AND NOT contains(r.repo_name, '[bot]')
GROUP BY r.repo_id, r.repo_name ORDER BY actor_count DESC, r.repo_id LIMIT 15
"""

ACTOR_TOP_REPOS = _GRAPH + """,
target AS (
  SELECT a.actor_login FROM edges e JOIN av a USING (actor_id)
  WHERE a.actor_login IS NOT NULL AND NOT contains(a.actor_login, '[bot]')
  GROUP BY a.actor_login ORDER BY count(*) DESC, a.actor_login LIMIT 1
)
SELECT r.repo_name, count(*) AS event_count
FROM edges e JOIN av a USING (actor_id) JOIN rv r USING (repo_id)
WHERE a.actor_login = (SELECT actor_login FROM target)
GROUP BY r.repo_name ORDER BY event_count DESC, r.repo_name LIMIT 10
"""

REPO_TOP_ACTORS = _GRAPH + """,
target AS (
  SELECT r.repo_name FROM edges e JOIN rv r USING (repo_id)
  WHERE r.repo_name IS NOT NULL AND NOT contains(r.repo_name, '[bot]')
  GROUP BY r.repo_name ORDER BY count(*) DESC, r.repo_name LIMIT 1
)
SELECT a.actor_login, count(*) AS event_count
FROM edges e JOIN av a USING (actor_id) JOIN rv r USING (repo_id)
WHERE r.repo_name = (SELECT repo_name FROM target)
  AND a.actor_login IS NOT NULL AND NOT contains(a.actor_login, '[bot]')
GROUP BY a.actor_login ORDER BY event_count DESC, a.actor_login LIMIT 15
"""

TOP_SUSTAINED_CONTRIBUTORS = _GRAPH + """
SELECT e.actor_id, count(DISTINCT strftime(e.created_at AT TIME ZONE 'UTC', '%Y-%m')) AS active_months
FROM edges e JOIN av a USING (actor_id)
WHERE e.event_type = 'PullRequestEvent'
  AND e.created_at >= TIMESTAMPTZ '2025-01-01 00:00:00+00' - INTERVAL 1 YEAR
  AND contains(e.payload, '"action":"opened"') AND contains(e.payload, '"type":"User"')
  AND a.actor_login IS NOT NULL AND NOT contains(a.actor_login, '[bot]')
GROUP BY e.actor_id HAVING count(DISTINCT strftime(e.created_at AT TIME ZONE 'UTC', '%Y-%m')) >= 9
ORDER BY active_months DESC, e.actor_id LIMIT 15
"""

CO_INTERACTION_EDGES = _GRAPH + """
SELECT x.repo_id AS src, y.repo_id AS dst, CAST(sum(x.n * y.n) AS BIGINT) AS weight
FROM nar x JOIN nar y ON x.actor_id = y.actor_id AND x.repo_id < y.repo_id
GROUP BY x.repo_id, y.repo_id
"""

CO_DEVELOPED_EDGES = _GRAPH + """
SELECT x.repo_id AS src, y.repo_id AS dst, count(*) AS weight
FROM nar x JOIN nar y ON x.actor_id = y.actor_id AND x.repo_id < y.repo_id
GROUP BY x.repo_id, y.repo_id HAVING count(*) > 10
"""

REPO_GRAPH_COMPONENTS = _GRAPH.replace("WITH av", "WITH RECURSIVE av", 1) + """,
cde AS (
  SELECT x.repo_id AS src, y.repo_id AS dst
  FROM nar x JOIN nar y ON x.actor_id = y.actor_id AND x.repo_id < y.repo_id
  GROUP BY x.repo_id, y.repo_id HAVING count(*) > 10
),
und AS (SELECT src AS a, dst AS b FROM cde UNION SELECT dst, src FROM cde),
reach(a, b) AS (
  SELECT a, a FROM und
  UNION
  SELECT r.a, u.b FROM reach r JOIN und u ON u.a = r.b
)
SELECT a AS repo_id, min(b) AS component FROM reach GROUP BY a
"""

RELATED_REPOS = """
WITH stars AS (
  SELECT DISTINCT repo_id, actor_id FROM repo_events
  WHERE event_type = 'WatchEvent' AND repo_id IS NOT NULL AND actor_id IS NOT NULL
    AND actor_id NOT IN (SELECT actor_id FROM bot_list WHERE actor_id IS NOT NULL)
),
sizes AS (SELECT repo_id, count(*) AS size FROM stars GROUP BY repo_id),
pairs AS (
  SELECT a.repo_id, b.repo_id AS related_repo_id, count(*) AS shared
  FROM stars a JOIN stars b ON a.actor_id = b.actor_id AND a.repo_id <> b.repo_id GROUP BY ALL
),
scored AS (
  SELECT p.*, shared / (s.size + t.size - shared) AS similarity
  FROM pairs p JOIN sizes s ON s.repo_id = p.repo_id JOIN sizes t ON t.repo_id = p.related_repo_id
)
SELECT repo_id, CAST(row_number() OVER (PARTITION BY repo_id ORDER BY similarity DESC, related_repo_id) AS INT) AS position,
  related_repo_id, shared, similarity
FROM scored QUALIFY position <= 10
"""

STAR_CAMPAIGNS = """
WITH RECURSIVE stars AS (
  SELECT actor_id, repo_id, min(created_at) AS at FROM repo_events
  WHERE event_type = 'WatchEvent' AND actor_id IS NOT NULL AND repo_id IS NOT NULL AND created_at IS NOT NULL
    AND actor_id NOT IN (SELECT actor_id FROM bot_list WHERE actor_id IS NOT NULL)
  GROUP BY actor_id, repo_id
),
met AS (
  SELECT a.actor_id, b.actor_id AS partner, a.repo_id
  FROM stars a JOIN stars b ON a.repo_id = b.repo_id AND a.actor_id <> b.actor_id
    AND abs(epoch_us(a.at) - epoch_us(b.at)) <= 7 * 86400000000
),
links AS (SELECT actor_id, partner FROM met GROUP BY ALL HAVING count(*) >= 2),
reach(actor_id, other) AS (
  SELECT actor_id, actor_id FROM links
  UNION
  SELECT r.actor_id, l.partner FROM reach r JOIN links l ON l.actor_id = r.other
),
groups AS (SELECT actor_id, min(other) AS group_id, count(*) AS accounts FROM reach GROUP BY actor_id)
SELECT g.actor_id, g.group_id, g.accounts, count(DISTINCT m.partner) AS partners, count(DISTINCT m.repo_id) AS repos
FROM groups g JOIN links l ON l.actor_id = g.actor_id
JOIN met m ON m.actor_id = l.actor_id AND m.partner = l.partner
GROUP BY ALL
"""
