"""Pair sums by blocks of repos equal those of a plain loop, and finished pairs are not moved."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import pytest

from ecolens.operators import graph as G
from ecolens.operators import graph_algorithms as A
from ecolens.operators.shared_actors import actor_pairs

# Actor 0 works in all 60 repos, the others in fewer and fewer.
ROWS = [(a, r, 1 + (a + r) % 3, 1 << r % 5 if r % 2 else 0) for a in range(20) for r in range(60) if (r * 7 + a * a) % (a + 1) < 2]


@pytest.fixture(scope="module")
def actor_repo(spark):
    return spark.createDataFrame([*ROWS, (None, 1, 1, 0), (None, 2, 1, 0), (3, None, 1, 0)],
                                 "actor_id long, repo_id long, n long, bits int")


def _expected(value):
    by_actor = {}
    for a, r, n, _ in ROWS:
        by_actor.setdefault(a, []).append((r, n))
    sums = Counter()
    for repos in by_actor.values():
        for (src, n), (dst, m) in combinations(sorted(repos), 2):
            sums[src, dst] += value(n, m)
    return sums


@pytest.mark.parametrize("block_size", [5, 4096])
def test_sums_equal_a_plain_loop(actor_repo, block_size):
    rows = lambda **kw: sorted(tuple(r) for r in actor_pairs(actor_repo, block_size=block_size, **kw).collect())
    shared = _expected(lambda n, m: 1)
    bits = {r: b for _, r, _, b in ROWS}
    assert rows() == sorted((*pair, w) for pair, w in shared.items())
    assert rows(above=2) == sorted((*pair, w) for pair, w in shared.items() if w > 2)
    assert rows(times="n") == sorted((*pair, w) for pair, w in _expected(lambda n, m: n * m).items())
    assert rows(apart="bits") == sorted((*pair, w) for pair, w in shared.items() if not bits[pair[0]] & bits[pair[1]])


def test_finished_pairs_are_not_moved(actor_repo):
    for pairs in (G.co_interaction_edges(actor_repo), G.co_developed_edges(actor_repo, 1)):
        assert pairs.count() > 0
        assert "hashpartitioning(src" not in pairs._jdf.queryExecution().executedPlan().toString()


def test_repos_that_rarely_meet(spark):
    # Each actor works in two or three of 300 repos, so hardly any two repos meet.
    members = {a: {a * 2 % 300, (a * 2 + 1) % 300, a * a % 300} for a in range(170)}
    bits = {r: r % 4 for r in range(300)}
    rows = [(a, r, 1 + r % 3, bits[r]) for a, repos in members.items() for r in repos]
    actor_repo = spark.createDataFrame(rows, "actor_id long, repo_id long, n long, bits int")
    shared, product = Counter(), Counter()
    for repos in members.values():
        for src, dst in combinations(sorted(repos), 2):
            shared[src, dst] += 1
            product[src, dst] += (1 + src % 3) * (1 + dst % 3)
    found = lambda **kw: sorted(tuple(r) for r in actor_pairs(actor_repo, **kw).collect())
    assert found() == sorted((*pair, w) for pair, w in shared.items())
    assert found(above=1) == sorted((*pair, w) for pair, w in shared.items() if w > 1) != []
    assert found(times="n") == sorted((*pair, w) for pair, w in product.items())
    assert found(apart="bits") == sorted((*pair, w) for pair, w in shared.items() if not bits[pair[0]] & bits[pair[1]])


def test_related_repos_are_found_without_a_row_for_each_common_stargazer(actor_repo):
    stars = actor_repo.where("actor_id IS NOT NULL AND repo_id IS NOT NULL").select("actor_id", "repo_id")
    plan = G.related_repos(stars)._jdf.queryExecution().executedPlan().toString()
    assert "FlatMapGroupsInArrow" in plan and "hashpartitioning(src#" not in plan.split("FlatMapGroupsInArrow")[1]


def test_components_start_from_one_link_for_each_vertex(spark):
    # Two groups in which all are linked: 0, 2, .. 78 and 1, 3, .. 79.
    pairs = [(a, b) for a, b in combinations(range(80), 2) if (a - b) % 2 == 0]
    table = spark.createDataFrame(pairs, "u long, v long").coalesce(1)
    assert {tuple(r) for r in table.mapInArrow(A._local_components, "u long, v long").collect()} == {
        (r, r % 2) for r in range(80)}
    assert {tuple(r) for r in A.connected_components(table.toDF("src", "dst")).collect()} == {(r, r % 2) for r in range(80)}
