"""Ecosystem counts and exploration queries against their reference SQL."""

from __future__ import annotations

import pytest
from helpers import data_root, duck, same_rows
from pyspark.sql import functions as F
from ecolens.plans import ecosystems as P
from ecolens.plans import ecosystems_sql as S
from ecolens.plans import ranking as R
from ecolens.plans import ranking_sql as RS

CASES = [
    ("ecosystem_repos", S.ECOSYSTEM_REPOS, False),
    ("actor_first_activity", S.ACTOR_FIRST_ACTIVITY, False),
    ("ecosystem_active_developers", S.ECOSYSTEM_ACTIVE_DEVELOPERS, False),
    ("ecosystem_developer_counts", S.ECOSYSTEM_DEVELOPER_COUNTS, False),
    ("ecosystem_weighted_rank", S.ECOSYSTEM_WEIGHTED_RANK, True),
    ("ecosystem_top_actors", S.ECOSYSTEM_TOP_ACTORS, True),
    ("ecosystem_retention", S.ECOSYSTEM_RETENTION, False),
    ("bot_list_review", S.BOT_LIST_REVIEW, False),
    ("ecosystem_migration", S.ECOSYSTEM_MIGRATION, False),
    ("unmarked_repo_ecosystems", S.UNMARKED_REPO_ECOSYSTEMS, False),
    ("name_history", S.NAME_HISTORY, False),
    ("commit_table", S.COMMIT_TABLE, False),
    ("event_type_counts", S.EVENT_TYPE_COUNTS, False),
    ("latest_events", S.LATEST_EVENTS, True),
    ("repo_latest_events", S.REPO_LATEST_EVENTS, True),
    ("table_preview", S.TABLE_PREVIEW, True),
    ("event_deduplication", S.EVENT_DEDUPLICATION, False),
    ("table_constraint_check", S.TABLE_CONSTRAINT_CHECK, False),
]


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, name, sql, ordered, folder):
    root = f"{data_root()}/{folder}"
    df = getattr(P, name)(spark, root)
    want = duck(root).sql(sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in want.columns]
    same_rows(df.collect(), want.fetchall(), ordered=ordered)


@pytest.mark.parametrize("name,sql", [("exclude_bots", S.EXCLUDE_BOTS),
                                      ("exclude_bots_by_login", S.EXCLUDE_BOTS_BY_LOGIN)])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_bot_filters(spark, name, sql, folder):
    root = f"{data_root()}/{folder}"
    same_rows(getattr(R, name)(spark, root).collect(), duck(root).sql(sql).fetchall())


def test_approx_distinct_within_five_percent(spark, sf001):
    est = {r.ecosystem: r for r in P.approx_ecosystem_distinct_actors(spark, sf001).collect()}
    exact = {r.ecosystem: r.total_actors for r in P.ecosystem_developer_counts(spark, sf001).collect()}
    assert set(est) == set(exact)
    for eco, n in exact.items():
        if n == 0:
            assert est[eco].total_actors_est == 0
        else:
            assert abs(est[eco].total_actors_est - n) <= 0.05 * n


def test_approx_quantiles_are_data_values(spark, sf001):
    approx = R.approx_metric_quantiles(spark, sf001).first().asDict()
    metrics = R.repo_metrics(spark, sf001).collect()
    for col, v in approx.items():
        m = col.split("_", 1)[1]
        assert v in {r[m] for r in metrics}
    assert RS.METRIC_QUANTILES  # exact bounds are covered by the ranking tests


def test_latest_events_with_many_copies(spark):
    from pyspark.sql import functions as F

    from ecolens.operators.explore import latest_events
    rows = [(1, "a", "o/r", "PushEvent", "2024-05-01 00:00:00")] * 60
    rows += [(i, "b", "o/r", "PushEvent", f"2024-04-{i:02d} 00:00:00") for i in range(2, 12)]
    rows += [(99, "c", "o/r", "PushEvent", None)]
    df = (spark.createDataFrame(rows, "id long, actor_login string, repo_name string, "
                                      "event_type string, created_at string")
          .withColumn("created_at", F.col("created_at").cast("timestamp")))
    assert [r.id for r in latest_events(df, 5).collect()] == [99, 1, 11, 10, 9]


def test_only_objects_with_an_empty_branch_are_roots(spark):
    marks = '{"A":{"branch":[]},"B":"{\\"branch\\":[]}","C":{"branch":["x"]},"D":null,"ALL":{"branch":[]}}'
    from ecolens.functions.columns import root_names
    df = spark.createDataFrame([(marks,), (marks + " x",), (None,)], "upstream_marks string")
    assert [r[0] for r in df.select(root_names()).collect()] == [["A"], None, None]
