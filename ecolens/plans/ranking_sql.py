"""Reference SQL (DuckDB dialect) for the ranking jobs in :mod:`ecolens.plans.ranking`.

Each constant states, independently of the Spark plan, what one job
returns over the warehouse tables registered as views under their own names
(``repo_events``, ``repos``, ``ecosystems``, ``bot_list``). The tests run
both and compare. They share the CTE fragments below; ``as_of`` is
2025-01-01 00:00:00 UTC.
"""

_BASE = """
WITH params AS (SELECT TIMESTAMPTZ '2025-01-01 00:00:00+00' AS as_of),
eco AS (SELECT DISTINCT name FROM ecosystems WHERE name IS NOT NULL),
bots AS (SELECT DISTINCT actor_id FROM bot_list WHERE actor_id IS NOT NULL),
win AS (
  SELECT DISTINCT e.id, e.repo_id, e.actor_id,
    CASE WHEN e.event_type = 'WatchEvent' THEN 'star'
         WHEN e.event_type = 'ForkEvent' THEN 'fork'
         WHEN json_valid(e.payload)
              AND json_extract_string(e.payload, '$.action') = 'opened'
              AND json_extract_string(e.payload, '$.pull_request.user.type') = 'User' THEN 'pr'
         ELSE 'other_pr' END AS kind,
    strftime(e.created_at AT TIME ZONE 'UTC', '%Y-%m') AS month
  FROM repo_events e
  WHERE e.created_at >= (SELECT as_of FROM params) - INTERVAL 1 YEAR
    AND e.event_type IN ('WatchEvent', 'ForkEvent', 'PullRequestEvent')
    AND (e.actor_id IS NULL OR e.actor_id NOT IN (SELECT actor_id FROM bots))
),
sus AS (
  SELECT actor_id, count(DISTINCT month) AS active_months FROM win
  WHERE kind = 'pr' AND actor_id IS NOT NULL
  GROUP BY actor_id HAVING count(DISTINCT month) >= 9
),
metrics AS (
  SELECT w.repo_id,
    count(DISTINCT CASE WHEN kind = 'pr' AND s.actor_id IS NOT NULL THEN w.actor_id END) AS active_actor_count,
    count(DISTINCT CASE WHEN kind = 'pr' AND s.actor_id IS NULL THEN w.actor_id END) AS none_active_actor_count,
    count(DISTINCT CASE WHEN kind = 'pr' AND s.actor_id IS NOT NULL THEN w.id END) AS active_actor_pr_count,
    count(DISTINCT CASE WHEN kind = 'pr' AND s.actor_id IS NULL THEN w.id END) AS none_active_actor_pr_count,
    count(DISTINCT CASE WHEN kind = 'star' THEN w.id END) AS star_count,
    count(DISTINCT CASE WHEN kind = 'fork' THEN w.id END) AS fork_count
  FROM win w LEFT JOIN sus s ON w.actor_id = s.actor_id
  WHERE w.repo_id IS NOT NULL
  GROUP BY w.repo_id
),
mark_kv AS (
  SELECT r.repo_id, r.repo_name, k, r.upstream_marks::JSON -> k AS v
  FROM repos r, unnest(json_keys(r.upstream_marks)) AS t(k)
  WHERE r.repo_id IS NOT NULL AND json_valid(r.upstream_marks)
    AND json_type(r.upstream_marks) = 'OBJECT'
),
roots_all AS (
  SELECT repo_id, repo_name, list_sort(list_distinct(list(k))) AS eco_names
  FROM mark_kv
  WHERE k <> 'ALL' AND json_type(v) = 'OBJECT' AND json_type(v, '$.branch') = 'ARRAY'
    AND json_array_length(v, '$.branch') = 0
  GROUP BY repo_id, repo_name
),
roots AS (
  SELECT repo_id, repo_name, eco_names, CAST(len(eco_names) AS INTEGER) AS eco_count
  FROM roots_all r
  WHERE EXISTS (SELECT 1 FROM unnest(r.eco_names) AS u(n) WHERE n IN (SELECT name FROM eco))
),
cand AS (
  SELECT n AS eco_name, r.repo_id, r.repo_name, r.eco_count, m.* EXCLUDE (repo_id)
  FROM roots r, unnest(r.eco_names) AS u(n), metrics m
  WHERE n IN (SELECT name FROM eco) AND m.repo_id = r.repo_id
),
selected AS (
  SELECT repo_id, repo_name, list_sort(list_distinct(list(k))) AS eco_names,
         CAST(count(DISTINCT k) AS INTEGER) AS eco_count
  FROM mark_kv WHERE k IN (SELECT name FROM eco)
  GROUP BY repo_id, repo_name
),
contributors AS (
  SELECT DISTINCT e.repo_id, e.actor_id, n AS eco_name
  FROM repo_events e, selected s, unnest(s.eco_names) AS u(n)
  WHERE s.repo_id = e.repo_id AND e.actor_id IS NOT NULL
    AND e.actor_id NOT IN (SELECT actor_id FROM bots)
    AND e.created_at >= (SELECT as_of FROM params) - INTERVAL 1 YEAR
    AND e.event_type = 'PullRequestEvent' AND json_valid(e.payload)
    AND json_extract_string(e.payload, '$.action') = 'opened'
    AND json_extract_string(e.payload, '$.pull_request.user.type') = 'User'
),
connections AS (
  SELECT c.eco_name, c.repo_id, CAST(sum(d.cnt - 1) AS BIGINT) AS connection_cnt
  FROM contributors c JOIN (SELECT eco_name, actor_id, count(*) AS cnt FROM contributors
                            GROUP BY eco_name, actor_id) d
    ON c.eco_name = d.eco_name AND c.actor_id = d.actor_id
  GROUP BY c.eco_name, c.repo_id
),
moments AS (
  SELECT
    avg(log10(active_actor_count + 1)) AS mean1, stddev_samp(log10(active_actor_count + 1)) AS std1,
    avg(log10(none_active_actor_count + 1)) AS mean2, stddev_samp(log10(none_active_actor_count + 1)) AS std2,
    avg(log10(active_actor_pr_count + 1)) AS mean3, stddev_samp(log10(active_actor_pr_count + 1)) AS std3,
    avg(log10(none_active_actor_pr_count + 1)) AS mean4, stddev_samp(log10(none_active_actor_pr_count + 1)) AS std4,
    avg(log10(star_count + 1)) AS mean5, stddev_samp(log10(star_count + 1)) AS std5,
    avg(log10(fork_count + 1)) AS mean6, stddev_samp(log10(fork_count + 1)) AS std6
  FROM metrics
),
quantiles AS (
  SELECT
    quantile_disc(active_actor_count, 0.05) AS lo1, quantile_disc(active_actor_count, 0.95) AS hi1,
    quantile_disc(none_active_actor_count, 0.05) AS lo2, quantile_disc(none_active_actor_count, 0.95) AS hi2,
    quantile_disc(active_actor_pr_count, 0.05) AS lo3, quantile_disc(active_actor_pr_count, 0.95) AS hi3,
    quantile_disc(none_active_actor_pr_count, 0.05) AS lo4, quantile_disc(none_active_actor_pr_count, 0.95) AS hi4,
    quantile_disc(star_count, 0.05) AS lo5, quantile_disc(star_count, 0.95) AS hi5,
    quantile_disc(fork_count, 0.05) AS lo6, quantile_disc(fork_count, 0.95) AS hi6
  FROM metrics
),
minmax AS (
  SELECT m.repo_id,
    log10(active_actor_count + 1) AS raw1, log10(none_active_actor_count + 1) AS raw2,
    log10(active_actor_pr_count + 1) AS raw3, log10(none_active_actor_pr_count + 1) AS raw4,
    log10(star_count + 1) AS raw5, log10(fork_count + 1) AS raw6
  FROM metrics m
),
bounds AS (
  SELECT min(raw1) a1, max(raw1) b1, min(raw2) a2, max(raw2) b2, min(raw3) a3, max(raw3) b3,
         min(raw4) a4, max(raw4) b4, min(raw5) a5, max(raw5) b5, min(raw6) a6, max(raw6) b6
  FROM minmax
),
normed AS (
  SELECT repo_id,
    raw1, (raw1 - a1) / NULLIF(b1 - a1, 0) AS norm1, raw2, (raw2 - a2) / NULLIF(b2 - a2, 0) AS norm2,
    raw3, (raw3 - a3) / NULLIF(b3 - a3, 0) AS norm3, raw4, (raw4 - a4) / NULLIF(b4 - a4, 0) AS norm4,
    raw5, (raw5 - a5) / NULLIF(b5 - a5, 0) AS norm5, raw6, (raw6 - a6) / NULLIF(b6 - a6, 0) AS norm6
  FROM minmax, bounds
)
"""

_DECAY = "exp(-0.1 * (eco_count - 1))"


def _ranked(score_sql: str, source: str = "cand", final_score: str = "score",
            order: str = "round(score, 9)") -> str:
    return _BASE + f""",
scored AS (SELECT eco_name, repo_id, repo_name, {score_sql} AS score FROM {source}),
ranked AS (
  SELECT eco_name, repo_id, repo_name,
         CAST(rank() OVER (PARTITION BY eco_name ORDER BY {order} DESC NULLS LAST) AS BIGINT) AS rn,
         score
  FROM scored
)
SELECT eco_name, repo_id, repo_name, rn, {final_score} AS score FROM ranked WHERE rn <= 10
"""


def _clip(m: str, lo: str, hi: str) -> str:
    return (f"(CASE WHEN {m} <= {lo} THEN 0.0 WHEN {m} >= {hi} THEN 1.0 "
            f"ELSE ({m} - {lo})::DOUBLE / ({hi} - {lo}) END)")


_M = ["active_actor_count", "none_active_actor_count", "active_actor_pr_count",
      "none_active_actor_pr_count", "star_count", "fork_count"]
_W = ["0.4", "0.3", "0.3", "0.2", "0.1", "0.1"]


def _sum(terms: list[str]) -> str:
    return " + ".join(f"{w} * {t}" for w, t in zip(_W, terms))


SCORING_EVENTS = """
SELECT DISTINCT id, repo_id, actor_id, event_type, created_at FROM repo_events
WHERE created_at >= TIMESTAMPTZ '2025-01-01 00:00:00+00' - INTERVAL 1 YEAR
  AND (event_type IN ('WatchEvent', 'ForkEvent')
       OR (event_type = 'PullRequestEvent' AND json_valid(payload)
           AND json_extract_string(payload, '$.action') = 'opened'
           AND json_extract_string(payload, '$.pull_request.user.type') = 'User'))
"""

SUSTAINED_CONTRIBUTORS = _BASE + "SELECT actor_id, CAST(active_months AS INTEGER) AS active_months FROM sus"

REPO_METRICS = _BASE + "SELECT * FROM metrics"

ROOT_ECOSYSTEMS = _BASE + "SELECT * FROM roots"

SELECTED_ECOSYSTEMS = _BASE + "SELECT * FROM selected"

ECOSYSTEM_CONTRIBUTORS = _BASE + "SELECT * FROM contributors"

REPO_CONNECTIONS = _BASE + "SELECT * FROM connections"

METRIC_MOMENTS = _BASE + "SELECT " + ", ".join(
    f"mean{i + 1} AS mean_{m}, std{i + 1} AS std_{m}" for i, m in enumerate(_M)) + " FROM moments"

METRIC_QUANTILES = _BASE + "SELECT " + ", ".join(
    f"lo{i + 1} AS p5_{m}, hi{i + 1} AS p95_{m}" for i, m in enumerate(_M)) + " FROM quantiles"

METRIC_MINMAX = _BASE + "SELECT repo_id, " + ", ".join(
    f"raw{i + 1} AS raw_{m}, norm{i + 1} AS norm_{m}" for i, m in enumerate(_M)) + " FROM normed"

REPO_RANK_LOG = _ranked(f"{_DECAY} * ({_sum([f'log10({m} + 1)' for m in _M])})")

REPO_RANK_MINMAX = _ranked(
    f"{_DECAY} * ({_sum([f'norm{i + 1}' for i in range(6)])})",
    source="cand JOIN normed USING (repo_id)")

REPO_RANK_ZSCORE = _ranked(
    f"{_DECAY} * ({_sum([f'(log10({m} + 1) - mean{i + 1}) / NULLIF(std{i + 1}, 0)' for i, m in enumerate(_M)])})",
    source="cand, moments")

# Fixed bounds: every P5 is 0; P95 per metric in _M order.
_P95 = ["3", "5", "25", "19", "21", "12"]

REPO_RANK_QUANTILE = _ranked(
    f"{_DECAY} * ({_sum([_clip(m, '0', hi) for m, hi in zip(_M, _P95)])})",
    final_score="round(score, 4)")

REPO_RANK_QUANTILE_DATA_BOUNDS = _ranked(
    f"{_DECAY} * ({_sum([_clip(m, f'lo{i + 1}', f'hi{i + 1}') for i, m in enumerate(_M)])})",
    source="cand, quantiles", final_score="round(score, 4)")

_SATURATION = (
    "exp(-0.1 * (eco_count - 1)) * (0.9 * (0.6 * (1 - exp(-0.01 * connection_cnt))"
    " + 0.25 * (1 - exp(-0.1 * active_actor_count)) + 0.15 * (1 - exp(-0.1 * none_active_actor_count)))"
    " + 0.1 * (0.4 * (1 - exp(-0.001 * active_actor_pr_count)) + 0.3 * (1 - exp(-0.001 * none_active_actor_pr_count))"
    " + 0.15 * (1 - exp(-0.001 * star_count)) + 0.15 * (1 - exp(-0.001 * fork_count))))")

REPO_RANK_SATURATION = _ranked(
    _SATURATION,
    source="(SELECT c.eco_name, c.repo_id, s.repo_name, s.eco_count, c.connection_cnt, "
           "m.* EXCLUDE (repo_id) FROM connections c JOIN metrics m ON m.repo_id = c.repo_id "
           "JOIN selected s ON s.repo_id = c.repo_id)")

RANK_WITHIN_ECOSYSTEM = _ranked("star_count", order="score")
