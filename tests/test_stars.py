"""Star campaigns against reference SQL, and recommendations against held-out months."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from helpers import data_root, duck, same_rows
from ecolens.plans import graph as P
from ecolens.plans import graph_sql as S


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_star_campaigns_match_reference_sql(spark, folder):
    root = f"{data_root()}/{folder}"
    got, want = P.star_campaigns(spark, root), duck(root).sql(S.STAR_CAMPAIGNS)
    assert got.columns == want.columns
    assert got.count() > 0
    same_rows(got.collect(), want.fetchall())


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_recommendations_find_the_repos_that_developers_join_later(spark, folder):
    root = f"{data_root()}/{folder}"
    rows = P.repo_recommendations(spark, root).collect()
    pairs = duck(root).sql(f"""
        SELECT DISTINCT actor_id, repo_id, created_at < TIMESTAMPTZ '2024-07-01 00:00:00+00'
        FROM read_parquet('{root}/team_events.parquet')
        WHERE actor_id IS NOT NULL AND repo_id IS NOT NULL AND created_at IS NOT NULL""").fetchall()
    known = {(a, r) for a, r, early in pairs if early}
    actors, repos = {a for a, _ in known}, {r for _, r in known}
    later = {(a, r) for a, r, early in pairs if not early and a in actors} - known
    found = {(r.actor_id, r.repo_id) for r in rows}
    assert len(found) == len(rows) and not found & known and {r for _, r in found} <= repos
    own, positions = Counter(a for a, _ in known), defaultdict(list)
    for r in rows:
        positions[r.actor_id].append(r.position)
    assert all(sorted(positions[a]) == list(range(1, min(10, len(repos) - own[a]) + 1)) for a in actors)
    assert len(found & later) >= 0.5 * len(later)
