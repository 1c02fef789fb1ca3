"""Graph jobs against reference SQL, and algorithm checks on small graphs."""

from __future__ import annotations

import heapq
import math
from collections import Counter, defaultdict

import pytest
from helpers import data_root, duck, same_rows

from ecolens.operators import graph as G
from ecolens.operators import graph_algorithms as A
from ecolens.operators.warehouse import read_events
from ecolens.plans import graph as P
from ecolens.plans import graph_sql as S
from ecolens.plans import ingest_sql as I
from ecolens.session import materialize_by_key
from ecolens.sources.versions import VersionedTable

CASES = [
    ("actor_nodes", S.ACTOR_NODES, False),
    ("repo_nodes", S.REPO_NODES, False),
    ("interaction_edges", S.INTERACTION_EDGES, False),
    ("drop_dangling_edges", S.DROP_DANGLING_EDGES, False),
    ("dangling_report", S.DANGLING_REPORT, False),
    ("missing_node_ids", S.MISSING_NODE_IDS, False),
    ("build_graph", S.BUILD_GRAPH, False),
    ("neighborhood_sample", S.NEIGHBORHOOD_SAMPLE, False),
    ("top_actors", S.TOP_ACTORS, True),
    ("top_repos", S.TOP_REPOS, True),
    ("top_repos_distinct_actors", S.TOP_REPOS_DISTINCT_ACTORS, True),
    ("actor_top_repos", S.ACTOR_TOP_REPOS, True),
    ("repo_top_actors", S.REPO_TOP_ACTORS, True),
    ("top_sustained_contributors", S.TOP_SUSTAINED_CONTRIBUTORS, True),
    ("co_interaction_edges", S.CO_INTERACTION_EDGES, False),
    ("co_developed_edges", S.CO_DEVELOPED_EDGES, False),
    ("repo_graph_components", S.REPO_GRAPH_COMPONENTS, False),
    ("related_repos", S.RELATED_REPOS, False),
]


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, name, sql, ordered, folder):
    root = f"{data_root()}/{folder}"
    df = getattr(P, name)(spark, root)
    want = duck(root).sql(sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in want.columns]
    same_rows(df.collect(), want.fetchall(), ordered=ordered)


def test_blocked_pairs_equal_unblocked(spark):
    # One actor in 40 repos, split into blocks of 7: every pair exactly once.
    rows = [(1, r, r % 3 + 1) for r in range(40)] + [(2, 5, 2), (2, 6, 3)]
    ar = spark.createDataFrame(rows, "actor_id long, repo_id long, n long")
    blocked = {(r.src, r.dst, r.actor_id): r.v_src * r.v_dst
               for r in G.repo_pairs(ar, "n", block_size=7).collect()}
    plain = {(r.src, r.dst, r.actor_id): r.v_src * r.v_dst
             for r in G.repo_pairs(ar, "n", block_size=10_000).collect()}
    assert blocked == plain and len(plain) == 40 * 39 // 2 + 1


def test_co_interaction_weight_counts_event_pairs(spark):
    edges = spark.createDataFrame(
        [(1, 10, 1), (2, 10, 1), (3, 10, 2), (4, 10, 2), (5, 10, 2)],
        "event_id long, actor_id long, repo_id long")
    got = [tuple(r) for r in G.co_interaction_edges(edges).collect()]
    assert got == [(1, 2, 6)]


def test_co_developed_threshold_is_strict(spark):
    ten = [(i, a, r) for a in range(10) for i, r in ((a * 2, 1), (a * 2 + 1, 2))]
    edges = spark.createDataFrame(ten, "event_id long, actor_id long, repo_id long")
    assert G.co_developed_edges(edges).count() == 0
    eleven = ten + [(100, 99, 1), (101, 99, 2)]
    edges = spark.createDataFrame(eleven, "event_id long, actor_id long, repo_id long")
    assert [tuple(r) for r in G.co_developed_edges(edges).collect()] == [(1, 2, 11)]


@pytest.mark.parametrize("threshold", [0, 1, 3])
def test_co_developed_edges_count_busy_accounts_in_full(spark, threshold):
    # Actors 0 and 1 are in every repo, the others in fewer and fewer; repeats and missing ends do not count.
    members = {repo: {a for a in range(12) if a < 2 or (repo * 7 + a * a) % (a + 1) < 2} for repo in range(15)}
    rows = [(a, repo) for repo, actors in members.items() for a in actors for _ in range(1 + a % 2)]
    edges = spark.createDataFrame(rows + [(None, 1), (None, 2), (3, None)], "actor_id long, repo_id long")
    want = {(a, b, len(members[a] & members[b])) for a in members for b in members
            if a < b and len(members[a] & members[b]) > threshold}
    found = [tuple(r) for r in G.co_developed_edges(edges, threshold, block_size=4).collect()]
    assert set(found) == want and len(found) == len(want) > 0


def test_pagerank_rounds_leave_the_edges_in_place(spark):
    edges = spark.createDataFrame([(i % 9, i % 7, 1.0) for i in range(60)], "src long, dst long, share double")
    tables = spark.catalog.listTables()
    links = materialize_by_key(edges, "src", "links")
    ranks = spark.range(9).withColumnRenamed("id", "src").repartition(3)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = links.join(ranks, "src")
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert joined.count() == 60
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert plan.count("Exchange hashpartitioning") == 1 and "Bucketed: true" in plan
    assert spark.catalog.listTables() == tables


def _ranks(nodes, links):
    """PageRank by plain loops, with the defaults of the jobs."""
    out, rank = Counter(src for src, _ in links), dict.fromkeys(nodes, 0.15)
    for _ in range(20):
        got = Counter()
        for src, dst in links:
            got[dst] += rank[src] / out[src]
        new = {n: 0.15 + 0.85 * got[n] for n in nodes}
        change, rank = max(abs(new[n] - rank[n]) for n in nodes), new
        if change < 1e-7:
            break
    return rank


def test_pagerank_of_the_whole_graph(spark, sf001):
    links = [pair[:2] for pair in duck(sf001).sql(S.CO_INTERACTION_EDGES).fetchall()]
    nodes = [n for n, in duck(sf001).sql("SELECT DISTINCT repo_id FROM repos WHERE repo_id IS NOT NULL").fetchall()]
    same_rows(P.repo_pagerank(spark, sf001).collect(), list(_ranks(nodes, links).items()))


def test_shortest_path_costs_of_the_whole_graph(spark, sf001):
    links, ends = defaultdict(list), Counter()
    for src, dst, weight in duck(sf001).sql(S.CO_DEVELOPED_EDGES).fetchall():
        links[src].append((dst, 1 / weight))
        ends.update((src, dst))
    source = min(ends, key=lambda n: (-ends[n], n))
    cost, queue = {}, [(0.0, source)]
    while queue:
        so_far, node = heapq.heappop(queue)
        if node not in cost:
            cost[node] = so_far
            for dst, step in links[node]:
                heapq.heappush(queue, (so_far + step, dst))
    del cost[source]
    assert cost
    same_rows(P.shortest_path_cost(spark, sf001).collect(), list(cost.items()))


def test_pagerank_single_edge(spark):
    verts = spark.createDataFrame([(1,), (2,), (3,)], "repo_id long")
    edges = spark.createDataFrame([(1, 2)], "src long, dst long")
    got = {r.repo_id: r.score for r in A.pagerank(verts, edges).collect()}
    assert math.isclose(got[1], 0.15) and math.isclose(got[3], 0.15)
    assert math.isclose(got[2], 0.2775)


def test_shortest_paths_directed(spark):
    edges = spark.createDataFrame([(1, 2, 1.0), (2, 3, 1.0), (1, 3, 5.0)],
                                  "src long, dst long, cost double")
    got = {r.target_repo_id: r.total_cost for r in A.shortest_paths(edges, 1).collect()}
    assert got == {2: 1.0, 3: 2.0}
    assert A.shortest_paths(edges, 3).count() == 0


def test_shortest_paths_round_limit(spark):
    chain = spark.createDataFrame([(i, i + 1, 1.0) for i in range(6)],
                                  "src long, dst long, cost double")
    with pytest.raises(A.NotConverged):
        A.shortest_paths(chain, 0, max_rounds=2)


def test_louvain_two_triangles(spark):
    pairs = [(1, 2), (1, 3), (2, 3), (4, 5), (4, 6), (5, 6), (3, 4)]
    edges = spark.createDataFrame(pairs, "src long, dst long")
    verts = spark.createDataFrame([(i,) for i in range(1, 8)], "repo_id long")
    labels = {r.repo_id: r.community for r in A.louvain(verts, edges).collect()}
    assert labels == {1: 1, 2: 1, 3: 1, 4: 4, 5: 4, 6: 4, 7: 7}
    lab = spark.createDataFrame(list(labels.items()), "repo_id long, community long")
    q = A.modularity(A._symmetric(edges, False), lab).first()[0]
    assert math.isclose(q, 5 / 14)


def test_components_smallest_label(spark):
    edges = spark.createDataFrame([(5, 7), (7, 9), (2, 3)], "src long, dst long")
    got = {r.repo_id: r.component for r in A.connected_components(edges).collect()}
    assert got == {5: 5, 7: 5, 9: 5, 2: 2, 3: 2}


def test_graph_csv_export_headers_and_counts(spark, odd, tmp_path):
    out = str(tmp_path / "g")
    got = {r.kind: r.row_count for r in P.graph_csv_export(spark, odd, out).collect()}
    con = duck(odd)
    assert got["actors"] == con.sql("SELECT count(*) FROM actors").fetchall()[0][0]
    assert got["repos"] == con.sql("SELECT count(*) FROM repos").fetchall()[0][0]
    assert got["edges"] == con.sql(
        "SELECT count(*) FROM (" + S.DROP_DANGLING_EDGES + ")").fetchall()[0][0]
    header = spark.read.text(f"{out}/edges_header").collect()
    assert [r.value for r in header] == [
        "event_id,:START_ID(Actor),:END_ID(Repo),org_id,org_login,event_type,abnormal,created_at,:TYPE"]
    actors_header = spark.read.text(f"{out}/actors").first().value
    assert actors_header == "actor_id:ID(Actor),actor_login"


def test_undirected_options(spark):
    edges = spark.createDataFrame([(1, 2, 1.0), (2, 3, 1.0), (1, 3, 5.0)],
                                  "src long, dst long, cost double")
    back = {r.target_repo_id: r.total_cost for r in A.shortest_paths(edges, 3, directed=False).collect()}
    assert back == {2: 1.0, 1: 2.0}
    verts = spark.createDataFrame([(1,), (2,)], "repo_id long")
    pr = {r.repo_id: r.score for r in
          A.pagerank(verts, edges.select("src", "dst").limit(1), directed=False).collect()}
    assert math.isclose(pr[1], pr[2])


def test_cheapest_routes_go_both_ways_and_list_the_repos_passed(spark):
    edges = spark.createDataFrame([(1, 2, 1.0), (2, 3, 1.0), (1, 3, 5.0), (4, 3, 0.5), (8, 9, 1.0)],
                                  "src long, dst long, cost double")
    sources = spark.createDataFrame([(1,), (4,)], "repo_id long")
    found = {(r.source, r.target): (r.total_cost, r.route) for r in A.cheapest_routes(edges, sources).collect()}
    assert found[1, 4] == (2.5, [1, 2, 3, 4]) and found[4, 1] == (2.5, [4, 3, 2, 1])
    assert found[1, 1] == (0.0, [1]) and (1, 9) not in found and len(found) == 8
    with pytest.raises(A.NotConverged):
        A.cheapest_routes(edges, sources, max_rounds=2)


def test_routes_to_chosen_targets_follow_later_improvements(spark):
    # The direct edge to 5 is found first; the route of five edges is cheaper.
    edges = spark.createDataFrame([(0, 5, 9.0), (5, 6, 1.0)] + [(i, i + 1, 1.0) for i in range(5)],
                                  "src long, dst long, cost double")
    one = lambda repo_id: spark.createDataFrame([(repo_id,)], "repo_id long")
    found = A.cheapest_routes(edges, one(0), targets=one(6)).collect()
    assert [tuple(r) for r in found] == [(0, 6, 6.0, [0, 1, 2, 3, 4, 5, 6])]


def test_default_route_has_the_cost_of_its_edges(spark, sf001):
    route = P.repo_route(spark, sf001).first()
    weights = {frozenset(e[:2]): e[2] for e in duck(sf001).sql(S.CO_DEVELOPED_EDGES).fetchall()}
    cost = sum(1 / weights[frozenset(pair)] for pair in zip(route.route, route.route[1:]))
    assert (route.route[0], route.route[-1]) == (route.source_repo_id, route.target_repo_id)
    assert math.isclose(cost, route.total_cost)


def _modularity(links, label):
    inside, degree = Counter(), Counter()
    for a, b in links:
        inside[label[a]] += label[a] == label[b]
        degree[label[a]] += 1
        degree[label[b]] += 1
    return sum(inside[c] / len(links) - (degree[c] / 2 / len(links)) ** 2 for c in degree)


def _one_node_at_a_time(nodes, links):
    """Louvain communities found by moving single nodes, then merging, until nothing gains."""
    weight, two_m, label = defaultdict(Counter), 2 * len(links), {n: n for n in nodes}
    for a, b in links:
        weight[a][b] += 1
        weight[b][a] += 1
    while True:
        degree = {n: sum(weight[n].values()) for n in weight}
        community, total, moved = {n: n for n in weight}, Counter(degree), True
        merged = False
        while moved:
            moved = False
            for n in sorted(weight):
                near = Counter()
                for other, w in weight[n].items():
                    if other != n:
                        near[community[other]] += w
                total[community[n]] -= degree[n]
                gain = lambda c: near[c] - degree[n] * total[c] / two_m
                best = max(sorted(near), key=gain, default=community[n])
                if gain(best) > gain(community[n]) + 1e-9:
                    community[n], moved, merged = best, True, True
                total[community[n]] += degree[n]
        label = {n: community.get(c, c) for n, c in label.items()}
        if not merged:
            return label
        joined = defaultdict(Counter)
        for a in weight:
            for b, w in weight[a].items():
                joined[community[a]][community[b]] += w
        weight = joined


def test_stored_communities_are_as_good_as_moving_one_node_at_a_time(spark, sf001, tmp_path):
    rows = P.community_label_store(spark, sf001, str(tmp_path)).collect()
    label = {r.repo_id: r.community for r in rows}
    events = f"read_parquet('{sf001}/team_events.parquet')"
    links = duck(sf001).sql(f"SELECT DISTINCT a.repo_id, b.repo_id FROM {events} a JOIN {events} b "
                            "ON a.actor_id = b.actor_id AND a.repo_id < b.repo_id").fetchall()
    nodes = {n for n, in duck(sf001).sql(f"SELECT DISTINCT repo_id FROM {events} WHERE repo_id IS NOT NULL").fetchall()}
    quality = _modularity(links, label)
    assert set(label) == nodes and len(rows) == len(nodes)
    assert all(r.repo_count == Counter(label.values())[r.community] for r in rows)
    assert quality >= 0.95 * _modularity(links, _one_node_at_a_time(nodes, links))
    report = spark.read.parquet(f"{tmp_path}/report").first()
    assert math.isclose(report.modularity, quality) and report.community_count == len(set(label.values()))


def test_community_reports_agree_with_the_labels(spark, sf001, monkeypatch):
    stored = P._communities(spark, sf001)
    monkeypatch.setattr(P, "_communities", lambda *_args, **_options: stored)
    label = {r.repo_id: r.community for r in stored[2].collect()}
    name = {r.repo_id: r.repo_name for r in stored[0].repos.collect()}
    links = [pair[:2] for pair in duck(sf001).sql(S.CO_INTERACTION_EDGES).fetchall()]
    quality, sizes = _modularity(links, label), Counter(label.values())
    assert set(label) == set(name) and quality >= 0.95 * _modularity(links, _one_node_at_a_time(name, links))

    largest = sorted(sizes.items(), key=lambda c: (-c[1], c[0]))[:20]
    same_rows(P.community_summary(spark, sf001).collect(), [(len(sizes), quality)])
    same_rows(P.community_sizes(spark, sf001).collect(), largest, ordered=True)
    same_rows(P.community_detection_job(spark, sf001).collect(), [(*c, len(sizes), quality) for c in largest])
    members = sorted(((label[n], n, name[n]) for n in name), key=lambda r: (r[0], r[2] is not None, r[2] or "", r[1]))
    same_rows(P.community_members(spark, sf001).collect(), members, ordered=True)

    best = lambda rank: sorted(rank, key=lambda n: (-round(rank[n], 9), n))
    rank = _ranks(name, links)
    same_rows(P.community_central_repos(spark, sf001).collect(),
              [(label[n], n, name[n], rank[n]) for n in best(rank)[:50]])
    inner = _ranks(name, [(a, b) for a, b in links if label[a] == label[b]])
    want = [(c, i + 1, n, name[n], inner[n]) for c in sizes
            for i, n in enumerate([n for n in best(inner) if label[n] == c][:5])]
    same_rows(P.community_pagerank_top(spark, sf001).collect(), want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_archive_to_graph_counts_pairs_before_and_after_the_load(spark, folder, tmp_path):
    root = f"{data_root()}/{folder}"
    con = duck(root)
    before = {(s, d): w for s, d, w in con.sql(S.CO_DEVELOPED_EDGES).fetchall()}
    loaded = {"repo_events": I.EVENT_FACT_MERGE, "actors": I.ACTOR_DIMENSION_UPSERT, "repos": I.REPO_DIMENSION_UPSERT}
    for name, sql in loaded.items():
        con.execute(f"CREATE TABLE new_{name} AS {sql}")
    for name in loaded:
        con.execute(f"DROP VIEW {name}; CREATE VIEW {name} AS SELECT * FROM new_{name}")
    want = [(s, d, before.get((s, d)), w) for s, d, w in con.sql(S.CO_DEVELOPED_EDGES).fetchall()]
    got = P.archive_to_graph(spark, root, out=str(tmp_path))
    assert got.columns == ["src", "dst", "old_weight", "weight"]
    same_rows(got.collect(), want)
    # Refreshing from the stored warehouse again leaves the stored graph as it is.
    stored = {name: VersionedTable(spark, f"{tmp_path}/{name}", t.schema).read()
              for name, t in (("actors", spark.read.parquet(f"{root}/actors.parquet")),
                              ("repos", spark.read.parquet(f"{root}/repos.parquet")))}
    again = P.refresh_graph(spark, read_events(spark, f"{tmp_path}/events"), stored["actors"], stored["repos"],
                            str(tmp_path))
    same_rows(again.collect(), [(s, d, w) for s, d, _, w in want])
