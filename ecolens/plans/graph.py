"""Graph jobs: the actor-repo interaction graph, repo projections and algorithms.

Vertices and edges come from :func:`ecolens.operators.graph.build_graph`;
repo pairs from the blocked self-join in the same module; the algorithms
from :mod:`ecolens.operators.graph_algorithms`. Jobs that reuse a
projection several times persist it once in the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ecolens.functions.columns import DEFAULT_AS_OF, STAR, ts
from ecolens.operators import graph as G
from ecolens.operators import graph_algorithms as A
from ecolens.operators import repo_links as L
from ecolens.operators import stars as R
from ecolens.operators import warehouse as W
from ecolens.operators.metrics import exclude_bots
from ecolens.plans import ingest
from ecolens.session import materialize, work_dir
from ecolens.sources import sinks as S
from ecolens.sources.tables import Warehouse


def _graph(spark: SparkSession, root: str, extra_columns=()) -> G.Graph:
    w = Warehouse(spark, root)
    return G.build_graph(w.repo_events, w.actors, w.repos, extra_columns)


def actor_nodes(spark: SparkSession, root: str) -> DataFrame:
    """Actor vertices: id and login as stored."""
    return G.actor_nodes(Warehouse(spark, root).actors)


def repo_nodes(spark: SparkSession, root: str) -> DataFrame:
    """Repo vertices with name, marks, creation time and index flag."""
    return G.repo_nodes(Warehouse(spark, root).repos)


def interaction_edges(spark: SparkSession, root: str) -> DataFrame:
    """Actor-to-repo edges, one per event row."""
    return G.interaction_edges(Warehouse(spark, root).repo_events)


def dangling_report(spark: SparkSession, root: str) -> DataFrame:
    """Per month and side, event endpoints with no actor or repo row."""
    w = Warehouse(spark, root)
    return G.dangling_report(w.repo_events, w.actors, w.repos)


def missing_node_ids(spark: SparkSession, root: str) -> DataFrame:
    """Actor and repo ids that events reference but the dimensions lack."""
    w = Warehouse(spark, root)
    return G.missing_node_ids(w.repo_events, w.actors, w.repos)


def drop_dangling_edges(spark: SparkSession, root: str) -> DataFrame:
    """Interaction edges with both ends present as vertices."""
    w = Warehouse(spark, root)
    return G.drop_dangling_edges(G.interaction_edges(w.repo_events), w.actors, w.repos)


def build_graph(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write actor vertices, repo vertices and edges as tables; return the edges.

    ``out`` defaults to a new folder under the shared checkpoint folder.
    """
    g = _graph(spark, root)
    out = out or work_dir(spark, "graph")
    g.actors.write.mode("overwrite").parquet(f"{out}/actors")
    g.repos.write.mode("overwrite").parquet(f"{out}/repos")
    g.edges.write.mode("overwrite").partitionBy().parquet(f"{out}/edges")
    return spark.read.parquet(f"{out}/edges")


def neighborhood_sample(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """All edges of the ten lowest actor vertices."""
    return G.neighborhood_sample(_graph(spark, root), n)


def top_actors(spark: SparkSession, root: str, n: int = 15) -> DataFrame:
    """The non-bot logins with the most edges."""
    return G.top_actors(_graph(spark, root), n)


def top_repos(spark: SparkSession, root: str, n: int = 15) -> DataFrame:
    """The repo names with the most edges."""
    return G.top_repos(_graph(spark, root), n)


def top_repos_distinct_actors(spark: SparkSession, root: str, n: int = 15) -> DataFrame:
    """The repos reached by the most distinct actors."""
    return G.top_repos_distinct_actors(_graph(spark, root), n)


def actor_top_repos(spark: SparkSession, root: str, login: str | None = None,
                    n: int = 10) -> DataFrame:
    """One actor's repos by edge count; by default the busiest non-bot login's."""
    g = _graph(spark, root)
    target = login if login is not None else G.top_actors(g, 1).select("actor_login").scalar()
    return G.actor_top_repos(g, target, n)


def repo_top_actors(spark: SparkSession, root: str, repo_name: str | None = None,
                    n: int = 15) -> DataFrame:
    """One repo's non-bot logins by edge count; by default the busiest repo's."""
    g = _graph(spark, root)
    target = repo_name if repo_name is not None else G.top_repos(g, 1).select("repo_name").scalar()
    return G.repo_top_actors(g, target, n)


def top_sustained_contributors(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                               min_months: int = 9, n: int = 15) -> DataFrame:
    """Graph-side sustained contributors: substring-matched opened PRs, bots by login."""
    return G.top_sustained_contributors(_graph(spark, root, ["payload"]), as_of, min_months, n)


def co_interaction_edges(spark: SparkSession, root: str) -> DataFrame:
    """Repo pairs sharing an actor, weighted by event pairs."""
    return G.co_interaction_edges(_graph(spark, root).edges)


def co_developed_edges(spark: SparkSession, root: str, threshold: int = 10,
                       out: str | None = None) -> DataFrame:
    """Repo pairs with more than ``threshold`` shared actors, written as a table.

    The table at ``out`` is overwritten, so a rerun replaces its edges.
    """
    out = out or work_dir(spark, "co_developed")
    G.co_developed_edges(_graph(spark, root).edges, threshold) \
        .write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def _scores(spark: SparkSession, root: str, **kw) -> tuple[G.Graph, DataFrame]:
    g = _graph(spark, root)
    return g, L.pagerank(L.co_interaction_links(g.repos, g.edges), **kw)


def repo_pagerank(spark: SparkSession, root: str, damping: float = 0.85, max_iter: int = 20,
                  tol: float = 1e-7) -> DataFrame:
    """PageRank of every repo over directed co-interaction pairs (src -> dst)."""
    return _scores(spark, root, damping=damping, max_iter=max_iter, tol=tol)[1]


def pagerank_top_repos(spark: SparkSession, root: str, n: int = 50,
                       out: str | None = None) -> DataFrame:
    """Whole centrality job: graph, pair projection (persisted once), PageRank
    scores written as a table, and the ``n`` most central repos."""
    g, scores = _scores(spark, root)
    out = out or work_dir(spark, "pagerank")
    scores.write.mode("overwrite").parquet(out)
    written = spark.read.parquet(out)
    return (written.join(g.repos, "repo_id")
            .select("repo_id", "repo_name", "score")
            .orderBy(F.desc("score"), F.asc("repo_id")).limit(n))


def _co_developed_costs(g: G.Graph, threshold: int = 10) -> DataFrame:
    return materialize(G.co_developed_edges(g.edges, threshold)
                       .withColumn("cost", 1.0 / F.col("weight")), "co_developed")


def shortest_path_cost(spark: SparkSession, root: str, source: int | None = None,
                       threshold: int = 10, max_rounds: int = 1000) -> DataFrame:
    """Cheapest path cost from ``source`` to every reachable repo.

    Costs are ``1 / weight`` over directed co-developed edges. The default
    source is the repo with the most co-developed edges (ties: smaller id).
    """
    edges = _co_developed_costs(_graph(spark, root), threshold)
    if source is None:
        ends = edges.select(F.col("src").alias("r")).unionByName(edges.select(F.col("dst").alias("r")))
        source = (ends.groupBy("r").count().orderBy(F.desc("count"), F.asc("r")).limit(1)
                  .select("r").scalar())
    return A.shortest_paths(edges, source, max_rounds)


def repo_route(spark: SparkSession, root: str, source_name: str | None = None,
               target_name: str | None = None, threshold: int = 10, max_rounds: int = 1000) -> DataFrame:
    """The cheapest route between repos named ``source_name`` and ``target_name``.

    Costs are ``1 / weight`` over co-developed edges, usable both ways. Names can
    repeat: each connected pair of such repos gets a row. Without names the two
    least connected named repos are taken (ties: smaller id first, then greater id).
    """
    g = _graph(spark, root)
    edges = _co_developed_costs(g, threshold)
    if source_name is None or target_name is None:
        degrees = (edges.select(F.explode(F.array("src", "dst")).alias("repo_id")).groupBy("repo_id").count()
                   .join(g.repos.where(F.col("repo_name").isNotNull()), "repo_id"))
        first = degrees.orderBy("count", "repo_id").first()
        last = first and (degrees.where(F.col("repo_id") != first["repo_id"])
                          .orderBy("count", F.desc("repo_id")).first())
        source_name = source_name if source_name is not None or not first else first["repo_name"]
        target_name = target_name if target_name is not None or not last else last["repo_name"]
    named = lambda name: g.repos.where(F.col("repo_name") == F.lit(name)).select("repo_id")
    return (A.cheapest_routes(edges, named(source_name), max_rounds, named(target_name))
            .select(F.col("source").alias("source_repo_id"), F.col("target").alias("target_repo_id"),
                    "total_cost", "route"))


def related_repos(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """For every repo the ten repos whose stargazers, bots aside, overlap most with its own."""
    w = Warehouse(spark, root)
    stars = (exclude_bots(w.repo_events, w.bot_list)
             .where((F.col("event_type") == STAR) & F.col("actor_id").isNotNull() & F.col("repo_id").isNotNull())
             .select("actor_id", "repo_id").distinct())
    return G.related_repos(stars, n)


def star_campaigns(spark: SparkSession, root: str, min_repos: int = 2, window_days: float = 7) -> DataFrame:
    """Groups of accounts that starred the same repos at nearly the same time, the mark of bought stars."""
    w = Warehouse(spark, root)
    return R.star_campaigns(R.first_stars(w.repo_events, w.bot_list), min_repos, window_days)


def repo_recommendations(spark: SparkSession, root: str, before: str = "2024-07-01 00:00:00",
                         n: int = 10) -> DataFrame:
    """For every developer the repos they are likely to join next, learned from events earlier than ``before``."""
    known = (Warehouse(spark, root).team_events
             .where((F.col("created_at") < ts(before)) & F.col("actor_id").isNotNull() & F.col("repo_id").isNotNull())
             .select("actor_id", "repo_id").distinct())
    return R.repo_recommendations(known, n)


def refresh_graph(spark: SparkSession, events: DataFrame, actors: DataFrame, repos: DataFrame, out: str,
                  threshold: int = 10) -> DataFrame:
    """Bring the graph stored under ``out`` up to date; returns its co-developed repo pairs.

    Actor vertices, repo vertices, edges and pairs are versioned tables: readers of an earlier
    state keep it, and a refresh that stops midway can be run again.
    """
    g = G.build_graph(events, actors, repos)
    W.rewrite_table(spark, g.actors, f"{out}/actor_vertices")
    W.rewrite_table(spark, g.repos, f"{out}/repo_vertices")
    edges = W.rewrite_table(spark, g.edges, f"{out}/edges")
    return W.rewrite_table(spark, G.co_developed_edges(edges, threshold), f"{out}/co_developed")


def archive_to_graph(spark: SparkSession, root: str, load_time: str = ingest.LOAD_TIME, threshold: int = 10,
                     out: str | None = None) -> DataFrame:
    """End to end: merge new archive hours into the warehouse, then refresh the graph.

    Returns the co-developed repo pairs with their weights before and after the load. A stored
    event whose actor or repo had no row counts as soon as the load brings that row.
    """
    w = Warehouse(spark, root)
    out = out or work_dir(spark, "graph-refresh")
    before = refresh_graph(spark, w.repo_events, w.actors, w.repos, out, threshold)
    events = ingest.event_fact_merge(spark, root, f"{out}/events")
    actors = ingest.actor_dimension_upsert(spark, root, load_time, f"{out}/actors")
    repos = ingest.repo_dimension_upsert(spark, root, load_time, f"{out}/repos")
    after = refresh_graph(spark, events, actors, repos, out, threshold)
    return (after.join(before.withColumnRenamed("weight", "old_weight"), ["src", "dst"], "left")
            .select("src", "dst", "old_weight", "weight"))


def store_communities(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Detect the communities of repos that share team members, and write a label per repo to ``out``.

    Returns the links between repos, which :func:`stored_community_report` can read.
    """
    present = (Warehouse(spark, root).team_events.where(F.col("repo_id").isNotNull())
               .select("actor_id", "repo_id").distinct())
    shared = present.where(F.col("actor_id").isNotNull()).withColumn("one", F.lit(1))
    links = materialize(G.repo_pairs(shared, "one").select("src", "dst").distinct(), "team-links")
    A.louvain(present.select("repo_id"), links, tol=1e-9).write.mode("overwrite").parquet(out)
    return links


def stored_community_report(labels: DataFrame, links: DataFrame, n: int = 20) -> DataFrame:
    """The largest communities of stored labels, with the overall count and modularity."""
    sizes = (labels.groupBy("community").agg(F.count("*").alias("repo_count"))
             .orderBy(F.desc("repo_count"), F.asc("community")).limit(n))
    return sizes.join(_summary(links, labels), how="inner")


def community_label_store(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Communities of repos that share team members, detected once and stored.

    Writes ``labels`` and a ``report`` on them under ``out``; returns each repo's
    stored label with the size of its community.
    """
    out = out or work_dir(spark, "community-labels")
    links = store_communities(spark, root, f"{out}/labels")
    labels = spark.read.parquet(f"{out}/labels")
    stored_community_report(labels, links).write.mode("overwrite").parquet(f"{out}/report")
    sizes = labels.groupBy("community").agg(F.count("*").alias("repo_count"))
    return labels.join(sizes, "community").select("repo_id", "community", "repo_count")


def repo_graph_components(spark: SparkSession, root: str, threshold: int = 10) -> DataFrame:
    """Connected groups of co-developed repos, labelled by their smallest id."""
    return A.connected_components(_co_developed_costs(_graph(spark, root), threshold))


def _communities(spark: SparkSession, root: str, weighted: bool = False):
    g = _graph(spark, root)
    links = L.co_interaction_links(g.repos, g.edges)
    if weighted:
        found = A.louvain(g.repos, materialize(G.co_interaction_edges(g.edges), "pairs"), weighted=True)
    else:
        found = L.louvain(links)
    return g, links, materialize(found, "communities")


def louvain_communities(spark: SparkSession, root: str, weighted: bool = False) -> DataFrame:
    """A community for every repo by modularity optimisation over co-interaction pairs."""
    return _communities(spark, root, weighted)[2]


def _summary(links: DataFrame | L.RepoLinks, labels: DataFrame) -> DataFrame:
    if isinstance(links, L.RepoLinks):
        q = L.modularity(links, labels)
    else:
        q = A.modularity(A._symmetric(links, False), labels)
    return (labels.agg(F.countDistinct("community").alias("community_count"))
            .join(q, how="inner"))


def community_summary(spark: SparkSession, root: str) -> DataFrame:
    """Number of communities and the modularity of the assignment."""
    _, links, labels = _communities(spark, root)
    return _summary(links, labels)


def community_sizes(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The largest communities with their repo counts."""
    labels = _communities(spark, root)[2]
    return (labels.groupBy("community").agg(F.count("*").alias("repo_count"))
            .orderBy(F.desc("repo_count"), F.asc("community")).limit(n))


def community_members(spark: SparkSession, root: str) -> DataFrame:
    """Every repo with its community, ordered by community then name."""
    g, _, labels = _communities(spark, root)
    return (labels.join(g.repos, "repo_id")
            .select("community", "repo_id", "repo_name")
            .orderBy("community", "repo_name", "repo_id"))


def community_central_repos(spark: SparkSession, root: str, n: int = 50,
                            per_community: int | None = None) -> DataFrame:
    """The most central repos by PageRank, with their community labels.

    By default the ``n`` highest scores overall; with ``per_community=k``
    the ``k`` highest of each community instead (a map-side limited window).
    """
    g, links, labels = _communities(spark, root)
    scores = L.pagerank(links)
    rows = (scores.join(labels, "repo_id").join(g.repos, "repo_id")
            .select("community", "repo_id", "repo_name", "score"))
    if per_community:
        w = Window.partitionBy("community").orderBy(F.desc("score"), F.asc("repo_id"))
        return (rows.withColumn("rn", F.row_number().over(w))
                .where(F.col("rn") <= per_community).drop("rn")
                .orderBy("community", F.desc("score"), "repo_id"))
    return rows.orderBy(F.desc("score"), F.asc("repo_id")).limit(n)


def community_pagerank_top(spark: SparkSession, root: str, per_community: int = 5) -> DataFrame:
    """Per community, the most central repos of that community's own subgraph.

    PageRank runs once over the union of the communities' induced subgraphs
    (only intra-community pairs), which equals separate runs per community.
    """
    g, links, labels = _communities(spark, root)
    lab = labels.select("repo_id", "community")
    scores = L.pagerank(links, parts=lab.withColumnRenamed("community", "part"))
    w = Window.partitionBy("community").orderBy(F.desc("score"), F.asc("repo_id"))
    return (scores.join(lab, "repo_id").join(g.repos, "repo_id")
            .withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= per_community)
            .select("community", "rn", "repo_id", "repo_name", "score"))


def community_detection_job(spark: SparkSession, root: str, out: str | None = None,
                            n: int = 20) -> DataFrame:
    """Whole community job: graph, pairs, Louvain, labels written as a table,
    then the largest communities with the overall count and modularity."""
    _, links, labels = _communities(spark, root)
    out = out or work_dir(spark, "communities")
    labels.write.mode("overwrite").parquet(out)
    written = spark.read.parquet(out)
    sizes = (written.groupBy("community").agg(F.count("*").alias("repo_count"))
             .orderBy(F.desc("repo_count"), F.asc("community")).limit(n))
    return sizes.join(_summary(links, written), how="inner")


def graph_csv_export(spark: SparkSession, root: str, out: str | None = None,
                     full: bool = False) -> DataFrame:
    """Export actor and repo vertices and interaction edges as bulk-import CSV.

    Edges are the event rows with both ends present. Returns the rows read
    back per file kind: ``(kind, row_count)``.
    """
    w = Warehouse(spark, root)
    out = out or work_dir(spark, "graph-csv")
    edges = G.drop_dangling_edges(G.interaction_edges(w.repo_events), w.actors, w.repos)
    S.graph_csv_export(spark, G.actor_nodes(w.actors), G.repo_nodes(w.repos), edges, out, full)
    parts = []
    for kind, header in (("actors", True), ("repos", True), ("edges", False)):
        back = spark.read.options(**{**S.CSV_READ, "header": str(header).lower()}).csv(f"{out}/{kind}")
        parts.append(back.groupBy().count().select(F.lit(kind).alias("kind"),
                                                   F.col("count").alias("row_count")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
