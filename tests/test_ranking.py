"""Ranking jobs against their reference SQL, and hand-computed edge cases."""

from __future__ import annotations

import math

import pytest
from helpers import duck, same_rows
from pyspark.sql import functions as F

from ecolens.operators import membership as M
from ecolens.operators import metrics as X
from ecolens.operators import ranking as R
from ecolens.plans import ranking as P
from ecolens.plans import ranking_sql as S

CASES = [
    ("scoring_events", S.SCORING_EVENTS),
    ("sustained_contributors", S.SUSTAINED_CONTRIBUTORS),
    ("repo_metrics", S.REPO_METRICS),
    ("root_ecosystems", S.ROOT_ECOSYSTEMS),
    ("selected_ecosystems", S.SELECTED_ECOSYSTEMS),
    ("ecosystem_contributors", S.ECOSYSTEM_CONTRIBUTORS),
    ("repo_connections", S.REPO_CONNECTIONS),
    ("metric_moments", S.METRIC_MOMENTS),
    ("metric_quantiles", S.METRIC_QUANTILES),
    ("metric_minmax", S.METRIC_MINMAX),
    ("repo_rank_log", S.REPO_RANK_LOG),
    ("repo_rank_saturation", S.REPO_RANK_SATURATION),
    ("repo_rank_minmax", S.REPO_RANK_MINMAX),
    ("repo_rank_zscore", S.REPO_RANK_ZSCORE),
    ("repo_rank_quantile", S.REPO_RANK_QUANTILE),
    ("repo_rank_quantile_data_bounds", S.REPO_RANK_QUANTILE_DATA_BOUNDS),
    ("rank_within_ecosystem", S.RANK_WITHIN_ECOSYSTEM),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, name, sql, folder):
    from helpers import data_root
    root = f"{data_root()}/{folder}"
    df = getattr(P, name)(spark, root)
    want = duck(root).sql(sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in want.columns]
    same_rows(df.collect(), want.fetchall())


def test_comparison_covers_every_method(spark, sf001):
    cmp = P.ranking_method_comparison(spark, sf001).collect()
    log = {(r.eco_name, r.repo_id): r.rn for r in P.repo_rank_log(spark, sf001).collect()}
    got = {(r.eco_name, r.repo_id): r for r in cmp}
    for k, rn in log.items():
        assert got[k].rn_log == rn
    for r in cmp:
        ranks = [r.rn_log, r.rn_saturation, r.rn_minmax, r.rn_zscore, r.rn_quantile]
        assert r.methods == sum(x is not None for x in ranks) >= 1


def test_known_scores(spark):
    row = spark.createDataFrame(
        [(2, 3, 10, 4, 20, 5, 2, 7)],
        "active_actor_count long, none_active_actor_count long, active_actor_pr_count long, "
        "none_active_actor_pr_count long, star_count long, fork_count long, eco_count int, "
        "connection_cnt long")
    got = row.select(R.log_score().alias("log"), R.saturation_score().alias("sat"),
                     R.quantile_score().alias("q")).first()
    assert math.isclose(got.log, 0.935344338, abs_tol=1e-9)
    assert math.isclose(got.sat, 0.102402312, abs_tol=1e-9)
    assert math.isclose(got.q, 0.674716172, abs_tol=1e-9)


def test_ties_keep_gaps(spark):
    rows = [("E", i, f"r{i}", float(20 - i)) for i in range(1, 10)]
    rows += [("E", 100 + i, f"t{i}", 1.0) for i in range(4)]
    df = spark.createDataFrame(rows, "eco_name string, repo_id long, repo_name string, score double")
    ranked = R.rank_within_ecosystem(df, 10).collect()
    assert len(ranked) == 13
    assert sorted(r.rn for r in ranked)[-4:] == [10, 10, 10, 10]


def test_constant_metric_nulls_every_minmax_score(spark):
    metrics = spark.createDataFrame(
        [(1, 1, 0, 0, 0, 3, 0), (2, 1, 1, 1, 1, 1, 1)],
        "repo_id long, active_actor_count long, none_active_actor_count long, "
        "active_actor_pr_count long, none_active_actor_pr_count long, star_count long, "
        "fork_count long")
    norms = X.metric_minmax(metrics).orderBy("repo_id").collect()
    assert all(r.norm_active_actor_count is None for r in norms)
    assert norms[0].norm_star_count == 1.0 and norms[1].norm_star_count == 0.0


def test_percentiles_of_one_to_twenty(spark):
    cols = ["active_actor_count", "none_active_actor_count", "active_actor_pr_count",
            "none_active_actor_pr_count", "star_count", "fork_count"]
    df = spark.range(1, 21).select(F.col("id").alias("repo_id"),
                                   *[F.col("id").alias(c) for c in cols])
    q = X.metric_quantiles(df).first()
    assert q.p5_star_count == 1 and q.p95_star_count == 19


def test_membership_roots_and_selection(spark):
    marks = ('{"A":{"branch":[]},"B":{"branch":[]},"C":{"branch":["x"]},"ALL":{"branch":[]}}')
    repos = spark.createDataFrame([(1, "o/r", marks), (2, "o/s", '["A","C"]'), (3, "o/t", None),
                                   (4, "o/u", "not json")],
                                  "repo_id long, repo_name string, upstream_marks string")
    names = M.name_list(spark, ["A", "C"])
    pairs = sorted((r.ecosystem_name, r.repo_id) for r in M.ecosystem_repos(repos, names).collect())
    assert pairs == [("A", 1), ("A", 2), ("C", 1), ("C", 2)]
    roots = M.root_ecosystems(repos, names).collect()
    assert [(r.repo_id, r.eco_names, r.eco_count) for r in roots] == [(1, ["A", "B"], 2)]
    by_eco = M.listed_roots(M.root_ecosystems(repos, names), names).collect()
    assert [(r.eco_name, r.repo_id) for r in by_eco] == [("A", 1)]
    sel = M.selected_ecosystems(repos, names).collect()
    assert [(r.repo_id, r.eco_names, r.eco_count) for r in sel] == [(1, ["A", "C"], 2)]


def test_connections_example(spark):
    rows = [(1, 10, "E"), (2, 10, "E"), (3, 10, "E"), (1, 11, "E"), (2, 11, "E")]
    c = spark.createDataFrame(rows, "repo_id long, actor_id long, eco_name string")
    got = {r.repo_id: r.connection_cnt for r in X.repo_connections(c).collect()}
    assert got == {1: 3, 2: 3, 3: 2}


def test_sustained_counts_prs_without_a_repo(spark):
    # Eight months of opened PRs with no repo id and one on repo 9: nine months in all.
    pr = '{"action":"opened","pull_request":{"user":{"type":"User"}}}'
    rows = [(i, 5, None if m < 8 else 9, "PullRequestEvent", pr, f"2024-{m + 1:02d}-10 00:00:00")
            for i, m in enumerate(range(9))]
    ev = (spark.createDataFrame(rows, "id long, actor_id long, repo_id long, event_type string, "
                                      "payload string, created_at string")
          .withColumn("created_at", F.col("created_at").cast("timestamp")))
    bots = spark.createDataFrame([(1,)], "actor_id long")
    got = X.repo_metrics(ev, bots).collect()
    assert [(r.repo_id, r.active_actor_count, r.active_actor_pr_count) for r in got] == [(9, 1, 1)]
