"""Iterative graph algorithms written as DataFrame jobs.

PageRank, connected components, single-source shortest paths and Louvain
community detection all follow one pattern: a small per-vertex state
DataFrame is joined to an edge DataFrame, aggregated per vertex, and
checkpointed to the shared checkpoint folder every other round to cut
lineage (checkpointed data survives executor loss). Edge tables are
written once as Parquet in the same folder, for PageRank bucketed by source,
so that no round shuffles them. The per-vertex state is small
next to the edges, so adaptive execution broadcasts it into the edge scan
when it fits under the broadcast threshold and falls back to a shuffle join
when it does not. The driver only ever sees one convergence number per
round.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ecolens.session import RoundState, cut_lineage, materialize, materialize_by_key, ship_package


def _parts(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def both_ways(edges: DataFrame) -> DataFrame:
    """Each edge also in the reverse direction (for undirected use)."""
    rev = edges.withColumnRenamed("src", "_s").withColumnRenamed("dst", "src") \
        .withColumnRenamed("_s", "dst").select(*edges.columns)
    return edges.unionByName(rev)


def pagerank(vertices: DataFrame, edges: DataFrame, damping: float = 0.85,
             max_iter: int = 20, tol: float = 1e-7, weighted: bool = False,
             directed: bool = True) -> DataFrame:
    """Unnormalised PageRank: ``r(v) = (1 - d) + d * sum r(u) * share(u -> v)``.

    ``vertices`` has ``repo_id``; ``edges`` has directed ``src``, ``dst`` and,
    when ``weighted``, ``weight``. Every vertex starts at ``1 - d``; dangling
    mass is not redistributed. Stops after the first round whose largest
    change is below ``tol`` or after ``max_iter`` rounds. ``directed=False``
    follows every edge both ways.
    """
    if not directed:
        edges = both_ways(edges)
    n = _parts(edges)
    w = F.col("weight").cast("double") if weighted else F.lit(1.0)
    e = edges.select("src", "dst", w.alias("w"))
    out = e.groupBy("src").agg(F.sum("w").alias("out_w"))
    links = materialize_by_key(e.join(out, "src")
                               .select("src", "dst", (F.col("w") / F.col("out_w")).alias("share")), "src", "links")
    verts = cut_lineage(vertices.select(F.col("repo_id")).distinct().repartition(n, "repo_id"))
    base = 1.0 - damping
    state = RoundState()
    ranks = state.keep(verts.select("repo_id", F.lit(base).alias("score")))
    for _ in range(max_iter):
        contrib = (links.join(ranks.withColumnRenamed("repo_id", "src"), "src")
                   .groupBy("dst").agg(F.sum(F.col("score") * F.col("share")).alias("s")))
        new = state.keep(
            verts.join(contrib.withColumnRenamed("dst", "repo_id"), "repo_id", "left")
            .join(ranks.withColumnRenamed("score", "old"), "repo_id")
            .select("repo_id", (F.lit(base) + damping * F.coalesce("s", F.lit(0.0))).alias("score"),
                    "old"))
        delta = new.agg(F.max(F.abs(F.col("score") - F.col("old")))).first()[0]
        ranks = new.select("repo_id", "score")
        if delta is None or delta < tol:
            break
    return ranks


def _smallest_linked(u: np.ndarray, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each end of the links ``u - v`` with the smallest one that it is connected to."""
    ids, at = np.unique(np.concatenate([u, v]), return_inverse=True)
    a, b = np.split(at, 2)
    root = np.arange(len(ids))
    while len(a):
        least = np.minimum(root[a], root[b])
        np.minimum.at(root, np.maximum(root[a], root[b]), least)
        while (root[root] != root).any():
            root = root[root]
        apart = root[a] != root[b]
        a, b = a[apart], b[apart]
    return ids, ids[root]


def _local_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replaces the links of one partition by one link for each vertex, to the smallest it is connected to."""
    parts, rows, known = [], 0, 0
    for batch in batches:
        parts.append([column.to_numpy() for column in batch.columns])
        rows += batch.num_rows
        if rows > 2 * known + 1_000_000:
            parts = [_smallest_linked(*map(np.concatenate, zip(*parts)))]
            rows = known = len(parts[0][0])
    if parts:
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in _smallest_linked(*map(np.concatenate, zip(*parts)))],
                                         ["u", "v"])


def connected_components(edges: DataFrame) -> DataFrame:
    """``(repo_id, component)``: the smallest id reachable over undirected edges.

    Each task first reduces its own edges to one for each vertex. Then the job
    alternates two rewrites of the edge list (Kiveris et al., 2014) until it no
    longer changes. The first ties every larger neighbour of a vertex to the
    smallest one, the second ties the smaller neighbours to it. Rounds grow with
    the logarithm of the longest path, and no vertex gathers its neighbours.
    """
    ship_package(edges.sparkSession)
    ends = (edges.select(F.greatest("src", "dst").cast("bigint").alias("u"), F.least("src", "dst").cast("bigint").alias("v"))
            .where("u IS NOT NULL").mapInArrow(_local_components, "u long, v long"))
    ends = materialize(ends.distinct(), "component-links")
    vertices = ends.select(F.explode(F.array("u", "v")).alias("repo_id")).distinct()
    links, state = ends.where("u != v"), None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m"))
        large = (both.join(least, "u").where("v > u")
                 .select(F.col("v").alias("u"), F.least("m", "u").alias("v")).distinct())
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(least.select("u", F.col("m").alias("v"))).distinct())
        links = materialize(small, "component-links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return (vertices.join(links.select(F.col("u").alias("repo_id"), "v"), "repo_id", "left")
            .select("repo_id", F.coalesce("v", "repo_id").alias("component")))


class NotConverged(RuntimeError):
    """An iterative job reached its round limit before converging."""


def shortest_paths(edges: DataFrame, source, max_rounds: int = 1000,
                   directed: bool = True) -> DataFrame:
    """``(target_repo_id, total_cost)`` from ``source`` over directed ``(src, dst, cost)``.

    Bellman-Ford relaxation: each round extends the improved frontier by one
    edge. ``source`` is an id or a one-value column (for example a scalar
    subquery). Raises :class:`NotConverged` at ``max_rounds``.
    ``directed=False`` follows every edge both ways.
    """
    if not directed:
        edges = both_ways(edges)
    n = _parts(edges)
    links = materialize(edges.select("src", "dst", F.col("cost").cast("double")), "links")
    start = F.lit(source) if isinstance(source, int) else source
    dist = cut_lineage(links.sparkSession.range(1)
                       .select(start.cast("bigint").alias("repo_id"), F.lit(0.0).alias("d"))
                       .repartition(n, "repo_id"))
    frontier = dist
    for _ in range(max_rounds):
        offers = (links.join(frontier.withColumnRenamed("repo_id", "src"), "src")
                  .groupBy("dst").agg(F.min(F.col("d") + F.col("cost")).alias("nd"))
                  .withColumnRenamed("dst", "repo_id"))
        better = cut_lineage(
            offers.join(dist, "repo_id", "left")
            .where(F.col("d").isNull() | (F.col("nd") < F.col("d")))
            .select("repo_id", F.col("nd").alias("d")))
        if better.limit(1).count() == 0:
            return (dist.where(F.col("repo_id") != start.cast("bigint"))
                    .select(F.col("repo_id").alias("target_repo_id"),
                            F.col("d").alias("total_cost")))
        dist = cut_lineage(
            dist.join(better.withColumnRenamed("d", "nd"), "repo_id", "full")
            .select("repo_id", F.least("d", "nd").alias("d")))
        frontier = better
    raise NotConverged(f"shortest paths did not converge in {max_rounds} rounds")


def cheapest_routes(edges: DataFrame, sources: DataFrame, max_rounds: int = 1000,
                    targets: DataFrame | None = None) -> DataFrame:
    """``(source, target, total_cost, route)`` from every ``repo_id`` of ``sources``.

    Edges ``(src, dst, cost)`` are followed both ways, and their costs must be
    positive. ``route`` lists the ids passed, both ends included; with ``targets``,
    only routes to its ``repo_id`` are returned. Like :func:`shortest_paths`, each
    round extends the improved routes by one edge; raises :class:`NotConverged` at
    ``max_rounds``. Rounds keep only the repo before each target. The routes are
    read back from that at the end, one repo a step. Each round reads ``edges``
    anew, so they should be a stored table.
    """
    links = both_ways(edges.select("src", "dst", F.col("cost").cast("double")))
    best = materialize(sources.select(F.col("repo_id").alias("source"), F.col("repo_id").alias("target")).distinct()
                       .select("source", "target", F.lit(0.0).alias("total_cost"),
                               F.lit(None).cast("bigint").alias("previous")), "routes")
    frontier = best
    for _ in range(max_rounds):
        offers = (frontier.select("source", F.col("target").alias("src"), "total_cost").join(links, "src")
                  .groupBy("source", F.col("dst").alias("target"))
                  .agg(F.min(F.struct((F.col("total_cost") + F.col("cost")).alias("total_cost"),
                                      F.col("src").alias("previous"))).alias("offer")))
        known = best.select("source", "target", F.col("total_cost").alias("known_cost"))
        frontier = materialize(offers.join(known, ["source", "target"], "left")
                               .where(F.col("known_cost").isNull() | (F.col("offer.total_cost") < F.col("known_cost")))
                               .select("source", "target", "offer.total_cost", "offer.previous"), "routes")
        if frontier.isEmpty():
            return _traced(best, targets)
        best = materialize(best.join(frontier, ["source", "target"], "left_anti").unionByName(frontier), "routes")
    raise NotConverged(f"routes did not converge in {max_rounds} rounds")


def _traced(best: DataFrame, targets: DataFrame | None) -> DataFrame:
    """The routes to ``targets``, or to all, followed back from each target to its source."""
    wanted = best if targets is None else best.join(targets.select(F.col("repo_id").alias("target")), "target", "left_semi")
    step = best.select("source", F.col("target").alias("at"), F.col("previous").alias("before"))
    open_routes = materialize(wanted.select("source", "target", "total_cost", F.col("previous").alias("at"),
                                            F.array("target").alias("route")), "routes")
    done = []
    while True:
        done.append(open_routes.where("at IS NULL").drop("at"))
        rest = open_routes.where("at IS NOT NULL")
        if rest.isEmpty():
            return reduce(DataFrame.unionByName, done)
        open_routes = materialize(rest.join(step, ["source", "at"])
                                  .select("source", "target", "total_cost", F.col("before").alias("at"),
                                          F.concat(F.array("at"), "route").alias("route")), "routes")


def modularity(adjacency: DataFrame, labels: DataFrame) -> DataFrame:
    """One row ``modularity`` of a labelling over a symmetric ``(i, j, w)`` adjacency.

    ``Q = sum over communities of in_C / 2m - (tot_C / 2m) ** 2``.
    """
    lab = labels.select(F.col("repo_id").alias("i"), F.col("community").alias("ci"))
    a = (adjacency.join(lab, "i")
         .join(lab.select(F.col("i").alias("j"), F.col("ci").alias("cj")), "j"))
    per_c = a.groupBy("ci").agg(F.sum(F.when(F.col("ci") == F.col("cj"), F.col("w"))
                                      .otherwise(0.0)).alias("inside"),
                                F.sum("w").alias("tot"))
    two_m = adjacency.select(F.sum("w")).scalar()
    return per_c.agg(F.sum(F.col("inside") / two_m - F.pow(F.col("tot") / two_m, 2))
                     .alias("modularity"))


def _symmetric(edges: DataFrame, weighted: bool) -> DataFrame:
    w = F.col("weight").cast("double") if weighted else F.lit(1.0)
    e = edges.where(F.col("src") != F.col("dst")).select("src", "dst", w.alias("w"))
    return (e.select(F.col("src").alias("i"), F.col("dst").alias("j"), "w")
            .unionByName(e.select(F.col("dst").alias("i"), F.col("src").alias("j"), "w"))
            .groupBy("i", "j").agg(F.sum("w").alias("w")))


def louvain(vertices: DataFrame, edges: DataFrame, max_levels: int | None = None, max_iter: int | None = None,
            tol: float = 1e-4, weighted: bool = False, seed: int = 7,
            movers: int = 2) -> DataFrame:
    """Louvain community detection (Blondel et al., 2008) as DataFrame rounds.

    Each round every node computes the modularity gain of joining each
    neighbouring community and moves to the best one; only a hash-chosen
    half of the nodes may move in a round, which prevents the oscillation
    of simultaneous moves, and a round is kept only if modularity rises.
    The weight between each node and its neighbouring communities is stored,
    and a round corrects it by the edges of the nodes that moved, so late
    rounds touch few edges.

    A level stops when a round raises modularity by less than ``tol``
    (0.0001, the customary default); with ``max_iter`` or ``max_levels``,
    reaching that limit first raises :class:`NotConverged`. When a level
    stops improving, communities are collapsed into nodes (edge weights
    summed, internal weight kept as a self-loop) and the next level starts.
    Returns ``(repo_id, community)`` for every vertex, each community
    labelled by its smallest ``repo_id``; isolated vertices form their own
    community.
    """
    adj = materialize_by_key(_symmetric(edges, weighted), "j", "adjacency")
    two_m = adj.agg(F.sum("w")).first()[0] or 0.0
    verts = vertices.select("repo_id").distinct()
    mapping = cut_lineage(verts.select("repo_id", F.col("repo_id").alias("node")))
    if two_m == 0:
        return mapping.select("repo_id", F.col("repo_id").alias("community"))
    return merge_communities(adj, mapping, two_m, max_levels, max_iter, tol, seed, movers)


def merge_communities(adj: DataFrame, mapping: DataFrame, two_m: float, max_levels: int | None = None,
                      max_iter: int | None = None, tol: float = 1e-4, seed: int = 7, movers: int = 2,
                      first_level: int = 0) -> DataFrame:
    """The levels of :func:`louvain` from ``first_level`` on, over the symmetric ``(i, j, w)`` adjacency of nodes.

    ``mapping`` has the node of each ``repo_id``.
    """
    for level in count(first_level):
        if level == max_levels:
            raise NotConverged(f"communities still merge after {max_levels} levels")
        # At first each node is a community of its own.
        comm = (adj.groupBy(F.col("j").alias("node")).agg(F.sum("w").alias("k"))
                .select("node", "k", F.col("node").alias("comm")))
        between = adj.where(F.col("i") != F.col("j"))
        links = between.select("i", F.col("j").alias("comm"), F.col("w").alias("kic"))
        choices = cut_lineage(_choices(_options(links, comm, two_m)))
        q_old = _gained(choices, two_m)
        moved_any = False
        for it in count():
            if it == max_iter:
                raise NotConverged(f"nodes still move after {max_iter} rounds")
            proposal = _moved(choices, seed + 31 * level + it, movers)
            proposed_links = cut_lineage(_relinked(links, between, proposal))
            proposed = cut_lineage(_choices(_options(proposed_links, proposal, two_m)))
            q_new = _gained(proposed, two_m)
            if q_new > q_old + tol:
                choices, links, q_old, moved_any = proposed, proposed_links, q_new, True
            elif it > 0:
                break
        if not moved_any:
            break
        # Collapse communities into nodes for the next level.
        cmap = choices.select("node", "comm")
        adj = materialize_by_key(
            links.join(cmap.select(F.col("node").alias("i"), F.col("comm").alias("ci")), "i")
            .select(F.col("ci").alias("i"), F.col("comm").alias("j"), F.col("kic").alias("w"))
            .unionByName(adj.where(F.col("i") == F.col("j"))
                         .join(cmap.withColumnRenamed("node", "i"), "i")
                         .select(F.col("comm").alias("i"), F.col("comm").alias("j"), "w"))
            .groupBy("i", "j").agg(F.sum("w").alias("w")), "j", "adjacency")
        mapping = cut_lineage(mapping.join(cmap, "node", "left")
                              .select("repo_id", F.coalesce("comm", "node").alias("node")))
    label = mapping.groupBy("node").agg(F.min("repo_id").alias("community"))
    return mapping.join(label, "node").select("repo_id", "community")


def _relinked(links: DataFrame, between: DataFrame, comm: DataFrame) -> DataFrame:
    """``links`` after the moves of ``comm``: the edges of each moved node leave its old
    community and join the new one."""
    moved = comm.where(F.col("comm") != F.col("was")).select(F.col("node").alias("j"), "comm", "was")
    change = F.array(F.struct(F.col("was").alias("comm"), (-F.col("w")).alias("kic")),
                     F.struct(F.col("comm").alias("comm"), F.col("w").alias("kic")))
    return (links.unionByName(between.join(moved, "j").select("i", F.inline(change)))
            .groupBy("i", "comm").agg(F.sum("kic").alias("kic")).where(F.col("kic") > 1e-9))


def _options(links: DataFrame, comm: DataFrame, two_m: float) -> DataFrame:
    """Per node and neighbouring (or own) community the modularity gain of joining it, ``g``."""
    own = comm.select(F.col("node").alias("i"), F.col("k").alias("ki"), F.col("comm").alias("own"))
    tot = comm.groupBy("comm").agg(F.sum("k").alias("tot"))
    stay = own.select("i", F.col("own").alias("comm"), F.lit(0.0).alias("kic"))
    options = (links.unionByName(stay).groupBy("i", "comm").agg(F.sum("kic").alias("kic"))
               .join(own, "i").join(tot, "comm"))
    gain = F.col("kic") - F.col("ki") * (
        F.col("tot") - F.when(F.col("comm") == F.col("own"), F.col("ki")).otherwise(0.0)) / two_m
    return options.select("i", "comm", "own", F.col("ki").alias("k"), F.round(gain, 12).alias("g"))


def _choices(options: DataFrame, *keep: str) -> DataFrame:
    """Per node its community ``comm``, the gain ``g`` of staying there, and the best one, ``want``.

    A node wants to leave only if that beats staying; ties go to the smallest community id.
    ``keep`` names further columns of the node.
    """
    best = options.groupBy(F.col("i").alias("node")).agg(
        F.max(F.struct(F.col("g"), (-F.col("comm")).alias("neg"))).alias("b"),
        F.max(F.when(F.col("comm") == F.col("own"), F.col("g"))).alias("g"),
        F.first("own").alias("comm"), *[F.first(c).alias(c) for c in ("k", *keep)])
    return best.select("node", *keep, "k", "comm", "g",
                       F.when(F.col("b.g") > F.col("g"), -F.col("b.neg")).otherwise(F.col("comm")).alias("want"))


def _gained(choices: DataFrame, two_m: float) -> float:
    """Modularity of the communities ``comm`` less the share of self-loops.

    The gains of staying add up to the links inside communities less the products of degrees
    there, so no links have to be read again.
    """
    return choices.agg(F.sum(F.col("g") / two_m - F.pow(F.col("k") / two_m, 2))).first()[0]


def _moved(choices: DataFrame, salt: int, movers: int = 2) -> DataFrame:
    """The nodes after one in ``movers`` of them, chosen by hash, went where it wants; ``was`` is the community before."""
    may_move = F.pmod(F.xxhash64("node", F.lit(salt)), F.lit(movers)) == 0
    return (choices.withColumnRenamed("comm", "was")
            .withColumn("comm", F.when(may_move, F.col("want")).otherwise(F.col("was"))).drop("g", "want"))
