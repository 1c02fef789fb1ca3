"""The actor-to-repo interaction graph and its repo-to-repo projections.

Vertices are DataFrames of actors and repos, edges one row per event. The
projections that pair repositories through shared actors are the costly
part: an actor active in ``d`` repositories yields ``d * (d - 1) / 2``
pairs. Sums over all actors come from
:func:`ecolens.operators.shared_actors.actor_pairs`, which never moves pairs.
Where each actor's own pairs are needed, the plan

* reduces events to one ``(actor, repo, n)`` row before any self-join, and
* splits each actor's repositories into blocks of at most ``block_size``
  and joins block against block, so that an automation account active in
  a huge number of repositories is spread over many tasks instead of one.

Pairs are summed with map-side partial aggregation right after the join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ecolens.functions import columns as C
from ecolens.operators.shared_actors import actor_pairs
from ecolens.session import materialize

EDGE_TYPE = "INTERACTS_WITH"
EDGE_COLUMNS = ["event_id", "actor_id", "repo_id", "org_id", "org_login", "event_type",
                "abnormal", "created_at", "edge_type"]


def actor_nodes(actors: DataFrame) -> DataFrame:
    return actors.select("actor_id", "actor_login")


def repo_nodes(repos: DataFrame) -> DataFrame:
    return repos.select("repo_id", "repo_name", "upstream_marks", "created_at", "indexed")


def interaction_edges(events: DataFrame) -> DataFrame:
    """One edge per event row, repeats and nulls kept; absent columns are skipped."""
    cols = [F.col("id").alias("event_id")]
    cols += [F.col(c) for c in EDGE_COLUMNS[1:-1] if c in events.columns]
    return events.select(*cols, F.lit(EDGE_TYPE).alias("edge_type"))


def drop_dangling_edges(edges: DataFrame, actors: DataFrame, repos: DataFrame) -> DataFrame:
    """Edges whose actor and repo both exist as vertices (null ends dropped)."""
    return (edges.join(actors.select("actor_id"), "actor_id", "left_semi")
            .join(repos.select("repo_id"), "repo_id", "left_semi")
            .select(*edges.columns))


def _unknown(events: DataFrame, actors: DataFrame, repos: DataFrame) -> DataFrame:
    """``(month, side, id, event_id)`` for every event end that has no vertex."""
    dated = events.where(F.col("created_at").isNotNull())
    sides = []
    for side, col, dim in (("actor", "actor_id", actors), ("repo", "repo_id", repos)):
        sides.append(dated.where(F.col(col).isNotNull())
                     .join(dim.select(col), col, "left_anti")
                     .select(C.month_of("created_at").alias("month"), F.lit(side).alias("side"),
                             F.col(col).alias("node_id"), F.col("id").alias("event_id")))
    return sides[0].unionByName(sides[1])


def dangling_report(events: DataFrame, actors: DataFrame, repos: DataFrame,
                    top: int = 5) -> DataFrame:
    """Per month and side: distinct unknown ids, events affected, the top unknown ids.

    The top ids come from a ranked window whose ``rn <= top`` filter is
    applied map-side, so no month's full list of unknown ids is gathered.
    """
    per_id = (_unknown(events, actors, repos)
              .groupBy("month", "side", "node_id")
              .agg(F.countDistinct("event_id").alias("events")))
    totals = (per_id.groupBy("month", "side")
              .agg(F.count("*").alias("missing_ids"),
                   F.sum("events").cast("bigint").alias("affected_edges")))
    w = Window.partitionBy("month", "side").orderBy(F.desc("events"), F.asc("node_id"))
    leaders = (per_id.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= top)
               .groupBy("month", "side")
               .agg(F.sort_array(F.collect_list(F.struct("rn", "node_id"))).alias("top")))
    return (totals.join(leaders, ["month", "side"])
            .select("month", "side", "missing_ids", "affected_edges",
                    F.transform("top", lambda s: s["node_id"]).alias("top_ids")))


def missing_node_ids(events: DataFrame, actors: DataFrame, repos: DataFrame) -> DataFrame:
    """Distinct ``(side, id)`` referenced by dated events but absent from the dimensions."""
    return (_unknown(events, actors, repos).select("side", F.col("node_id").alias("id"))
            .distinct())


@dataclass
class Graph:
    """Actor vertices, repo vertices and edges (one per distinct event id)."""

    actors: DataFrame
    repos: DataFrame
    edges: DataFrame


SPACE = " \t\n\r\x0b\f"


def build_graph(events: DataFrame, actors: DataFrame, repos: DataFrame,
                extra_columns=()) -> Graph:
    """A consistent graph: trimmed names, one vertex per id, no dangling edge.

    White space around names is removed. When an id repeats in a dimension the
    smallest trimmed text wins. Edges are the distinct events whose two ends are
    vertices: rows with one id are copies, so removing equal rows leaves one for
    each id, and filters on the edges still reach the event scan.
    ``extra_columns`` carries further event columns (for example ``payload``).
    """
    a = (actors.where(F.col("actor_id").isNotNull()).groupBy("actor_id")
         .agg(F.min(F.btrim("actor_login", F.lit(SPACE))).alias("actor_login")))
    r = (repos.where(F.col("repo_id").isNotNull()).groupBy("repo_id")
         .agg(F.min(F.btrim("repo_name", F.lit(SPACE))).alias("repo_name")))
    cols = ["id", "actor_id", "repo_id", "event_type", "created_at", *extra_columns]
    edges = (events.select(*cols)
             .join(a.select("actor_id"), "actor_id", "left_semi")
             .join(r.select("repo_id"), "repo_id", "left_semi")
             .distinct()
             .select(F.col("id").alias("event_id"), "actor_id", "repo_id", "event_type",
                     "created_at", *extra_columns))
    return Graph(a, r, edges)


def neighborhood_sample(g: Graph, n: int = 10) -> DataFrame:
    """All edges leaving the ``n`` actor vertices with the smallest ids."""
    first = g.actors.orderBy("actor_id").limit(n).select("actor_id")
    return (g.edges.join(F.broadcast(first), "actor_id", "left_semi")
            .select("actor_id", "event_id", "repo_id", "event_type"))


def top_actors(g: Graph, n: int = 15, marker: str = C.BOT_LOGIN_MARKER) -> DataFrame:
    """Non-bot logins by number of edges (``repo_count`` counts edges)."""
    per_actor = g.edges.groupBy("actor_id").agg(F.count("*").alias("c"))
    return (per_actor.join(g.actors, "actor_id")
            .where(C.not_bot_login("actor_login", marker))
            .groupBy("actor_login").agg(F.sum("c").cast("bigint").alias("repo_count"))
            .orderBy(F.desc("repo_count"), F.asc("actor_login")).limit(n))


def top_repos(g: Graph, n: int = 15, marker: str = C.BOT_LOGIN_MARKER) -> DataFrame:
    """Repo names by number of edges; bot actors' edges count."""
    per_repo = g.edges.groupBy("repo_id").agg(F.count("*").alias("c"))
    return (per_repo.join(g.repos, "repo_id")
            .where(C.not_bot_login("repo_name", marker))
            .groupBy("repo_name").agg(F.sum("c").cast("bigint").alias("actor_count"))
            .orderBy(F.desc("actor_count"), F.asc("repo_name")).limit(n))


def top_repos_distinct_actors(g: Graph, n: int = 15,
                              marker: str = C.BOT_LOGIN_MARKER) -> DataFrame:
    """Repos by number of distinct actors with an edge to them."""
    per_repo = (g.edges.select("repo_id", "actor_id").distinct()
                .groupBy("repo_id").agg(F.count("*").alias("actor_count")))
    return (per_repo.join(g.repos, "repo_id")
            .where(C.not_bot_login("repo_name", marker))
            .select("repo_id", "repo_name", "actor_count")
            .orderBy(F.desc("actor_count"), F.asc("repo_id")).limit(n))


def actor_top_repos(g: Graph, login, n: int = 10) -> DataFrame:
    """For one (trimmed) login, the repos where it has the most edges."""
    target = F.lit(login) if isinstance(login, str) else login
    who = g.actors.where(F.col("actor_login") == target).select("actor_id")
    per_repo = (g.edges.join(who, "actor_id", "left_semi")
                .groupBy("repo_id").agg(F.count("*").alias("c")))
    return (per_repo.join(g.repos, "repo_id")
            .groupBy("repo_name").agg(F.sum("c").cast("bigint").alias("event_count"))
            .orderBy(F.desc("event_count"), F.asc("repo_name")).limit(n))


def repo_top_actors(g: Graph, repo_name, n: int = 15,
                    marker: str = C.BOT_LOGIN_MARKER) -> DataFrame:
    """For one (trimmed) repo name, the non-bot logins with the most edges there."""
    target = F.lit(repo_name) if isinstance(repo_name, str) else repo_name
    which = g.repos.where(F.col("repo_name") == target).select("repo_id")
    per_actor = (g.edges.join(which, "repo_id", "left_semi")
                 .groupBy("actor_id").agg(F.count("*").alias("c")))
    return (per_actor.join(g.actors, "actor_id")
            .where(C.not_bot_login("actor_login", marker))
            .groupBy("actor_login").agg(F.sum("c").cast("bigint").alias("event_count"))
            .orderBy(F.desc("event_count"), F.asc("actor_login")).limit(n))


def top_sustained_contributors(g: Graph, as_of: str = C.DEFAULT_AS_OF, min_months: int = 9,
                               n: int = 15, marker: str = C.BOT_LOGIN_MARKER) -> DataFrame:
    """Actors with substring-matched opened PRs in at least ``min_months`` months.

    ``g.edges`` must carry ``payload``. Bots are recognised by login only.
    """
    prs = (g.edges.where(F.col("created_at") >= C.years_before(as_of, 1))
           .where(C.is_opened_pr_text())
           .select("actor_id", C.month_of("created_at").alias("month")))
    humans = g.actors.where(C.not_bot_login("actor_login", marker)).select("actor_id")
    return (prs.join(humans, "actor_id", "left_semi")
            .groupBy("actor_id").agg(F.countDistinct("month").alias("active_months"))
            .where(F.col("active_months") >= min_months)
            .orderBy(F.desc("active_months"), F.asc("actor_id")).limit(n))


# --- repo-to-repo projections ---------------------------------------------

def repo_pairs(actor_repo: DataFrame, value: str, block_size: int = 1000) -> DataFrame:
    """``(actor_id, src, dst, v_src, v_dst)`` for repo pairs ``src < dst`` of each actor.

    ``actor_repo`` has one row per (actor_id, repo_id) and a ``value``
    column. An actor with degree ``d`` has its repositories hashed into
    ``ceil(d / block_size)`` blocks; every block pair becomes its own join
    key, so no single task receives more than ``block_size ** 2`` pairs of
    one actor. Actors below ``block_size`` repositories use one block and
    are not replicated.
    """
    deg = actor_repo.groupBy("actor_id").agg(
        F.ceil(F.count("*") / F.lit(block_size)).cast("int").alias("nb"))
    blocked = (actor_repo.join(deg, "actor_id")
               .withColumn("blk", F.pmod(F.xxhash64("repo_id"), F.col("nb")).cast("int")))
    partners = F.sequence(F.lit(0), F.col("nb") - 1)
    left = blocked.select("actor_id", F.col("repo_id").alias("src"),
                          F.col(value).alias("v_src"), F.col("blk").alias("b1"),
                          F.explode(partners).alias("b2"))
    right = blocked.select("actor_id", F.col("repo_id").alias("dst"),
                           F.col(value).alias("v_dst"), F.col("blk").alias("b2"),
                           F.explode(partners).alias("b1"))
    return (left.join(right, ["actor_id", "b1", "b2"])
            .where(F.col("src") < F.col("dst"))
            .select("actor_id", "src", "dst", "v_src", "v_dst"))


def co_interaction_edges(edges: DataFrame, block_size: int = 4096) -> DataFrame:
    """Repo pairs sharing an actor; weight = sum over actors of n(a, src) * n(a, dst)."""
    n = edges.groupBy("actor_id", "repo_id").agg(F.count("*").alias("n"))
    return actor_pairs(n, times="n", block_size=block_size)


def co_developed_edges(edges: DataFrame, threshold: int = 10,
                       block_size: int = 4096) -> DataFrame:
    """Repo pairs with more than ``threshold`` distinct shared actors; weight = that count.

    Repos with no more actors than the threshold drop out first.
    """
    present = materialize(edges.where(F.col("actor_id").isNotNull() & F.col("repo_id").isNotNull())
                          .select("actor_id", "repo_id").distinct(), "repo-actors")
    large = present.groupBy("repo_id").agg(F.count("*").alias("n")).where(F.col("n") > threshold)
    return actor_pairs(present.join(large.select("repo_id"), "repo_id", "left_semi"), above=threshold,
                       block_size=block_size)


def related_repos(stars: DataFrame, n: int = 10, block_size: int = 4096) -> DataFrame:
    """For every repo the ``n`` others whose stargazers overlap most with its own.

    ``stars`` has distinct ``(actor_id, repo_id)`` rows. Similarity is the number of
    stargazers of both repos over those of at least one; ties go to the smaller id.
    """
    sizes = stars.groupBy("repo_id").agg(F.count("*").alias("size"))
    shared = actor_pairs(stars, block_size=block_size).withColumnRenamed("weight", "shared")
    pairs = (shared.join(sizes.select(F.col("repo_id").alias("src"), F.col("size").alias("src_size")), "src")
             .join(sizes.select(F.col("repo_id").alias("dst"), F.col("size").alias("dst_size")), "dst")
             .withColumn("similarity", F.col("shared") / (F.col("src_size") + F.col("dst_size") - F.col("shared"))))
    ends = F.array(F.struct(F.col("src").alias("repo_id"), F.col("dst").alias("related_repo_id")),
                   F.struct(F.col("dst").alias("repo_id"), F.col("src").alias("related_repo_id")))
    best = Window.partitionBy("repo_id").orderBy(F.desc("similarity"), "related_repo_id")
    return (pairs.select(F.inline(ends), "shared", "similarity")
            .withColumn("position", F.row_number().over(best)).where(F.col("position") <= n)
            .select("repo_id", "position", "related_repo_id", "shared", "similarity"))
