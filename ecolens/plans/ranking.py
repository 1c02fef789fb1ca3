"""Repository ranking jobs: metrics, ecosystem membership and five scores.

The flagship question is "what are the top ten repositories in each
ecosystem?". It is one lazy plan: events are reduced to distinct activity
rows, aggregated per (repo, actor) and per repo, joined to the listed root
ecosystems of each repo, scored with built-in expressions and ranked with a
map-side limited window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ecolens.functions.columns import DEFAULT_AS_OF
from ecolens.operators import membership as M
from ecolens.operators import metrics as X
from ecolens.operators import ranking as R
from ecolens.session import materialize
from ecolens.sources.tables import Warehouse

METHODS = ("log", "saturation", "minmax", "zscore", "quantile")


def rank_repos(events: DataFrame, repos: DataFrame, names: DataFrame, bot_list: DataFrame,
               method: str = "log", as_of: str = DEFAULT_AS_OF, n: int = 10,
               bounds=None, metrics: DataFrame | None = None) -> DataFrame:
    """Top ``n`` repos per listed ecosystem under one scoring ``method``.

    Returns ``(eco_name, repo_id, repo_name, rn, score)``. ``bounds`` applies
    to the quantile method: a dict of (P5, P95) per metric, or a
    :func:`metric_quantiles` row; the default is the fixed bounds. ``metrics``
    may pass :func:`repo_metrics` output already computed for the same inputs.
    """
    if metrics is None:
        metrics = X.repo_metrics(events, bot_list, as_of)
    if method == "saturation":
        selected = M.selected_ecosystems(repos, names)
        contributors = X.ecosystem_contributors(events, selected, bot_list, as_of)
        links = X.repo_connections(contributors)
        scored = (links.join(metrics, "repo_id")
                  .join(selected.select("repo_id", "repo_name", "eco_count"), "repo_id")
                  .withColumn("score", R.saturation_score()))
        return R.rank_within_ecosystem(scored, n).select(*R.RANK_COLUMNS)

    by_eco = M.listed_roots(M.root_ecosystems(repos, names), names)
    cand = R.candidates(by_eco, metrics)
    if method == "log":
        scored = cand.withColumn("score", R.log_score())
    elif method == "minmax":
        norms = X.metric_minmax(metrics).select("repo_id", *[f"norm_{m}" for m in X.METRICS])
        scored = (cand.join(norms, "repo_id")
                  .withColumn("score", R.decay() * R.weighted(
                      {m: F.col(f"norm_{m}") for m in X.METRICS})))
    elif method == "zscore":
        scored = cand.withColumn("score", R.zscore_score(X.metric_moments(metrics)))
    elif method == "quantile":
        scored = cand.withColumn("score", R.quantile_score(bounds))
        ranked = R.rank_within_ecosystem(scored, n)
        return ranked.withColumn("score", F.round("score", 4)).select(*R.RANK_COLUMNS)
    else:
        raise ValueError(f"unknown ranking method {method!r}")
    return R.rank_within_ecosystem(scored, n).select(*R.RANK_COLUMNS)


def _inputs(spark: SparkSession, root: str):
    w = Warehouse(spark, root)
    return w.repo_events, w.repos, M.name_list(spark, w.ecosystems), w.bot_list


def repo_rank_log(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                  n: int = 10) -> DataFrame:
    """Flagship: top ten repos per ecosystem by decayed weighted log counts."""
    events, repos, names, bots = _inputs(spark, root)
    return rank_repos(events, repos, names, bots, "log", as_of, n)


def repo_rank_saturation(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                         n: int = 10) -> DataFrame:
    """Top ten repos per ecosystem by a saturating, contributor-led score."""
    events, repos, names, bots = _inputs(spark, root)
    return rank_repos(events, repos, names, bots, "saturation", as_of, n)


def repo_rank_minmax(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                     n: int = 10) -> DataFrame:
    """Top ten repos per ecosystem by decayed weighted min-max scaled logs."""
    events, repos, names, bots = _inputs(spark, root)
    return rank_repos(events, repos, names, bots, "minmax", as_of, n)


def repo_rank_zscore(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                     n: int = 10) -> DataFrame:
    """Top ten repos per ecosystem by decayed weighted z-scores of logs."""
    events, repos, names, bots = _inputs(spark, root)
    return rank_repos(events, repos, names, bots, "zscore", as_of, n)


def repo_rank_quantile(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                       n: int = 10) -> DataFrame:
    """Top ten repos per ecosystem by raw counts clipped to fixed percentile bounds."""
    events, repos, names, bots = _inputs(spark, root)
    return rank_repos(events, repos, names, bots, "quantile", as_of, n)


def repo_rank_quantile_data_bounds(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                                   n: int = 10) -> DataFrame:
    """The quantile ranking with bounds from the data's own P5 and P95."""
    events, repos, names, bots = _inputs(spark, root)
    bounds = X.metric_quantiles(X.repo_metrics(events, bots, as_of))
    return rank_repos(events, repos, names, bots, "quantile", as_of, n, bounds=bounds)


def ranking_method_comparison(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                              n: int = 10) -> DataFrame:
    """Side-by-side ranks of every top repo under the five methods.

    The per-repo metrics are computed once and written as a table in the
    shared checkpoint folder, so the event table is scanned once, not five
    times.
    """
    events, repos, names, bots = _inputs(spark, root)
    metrics = materialize(X.repo_metrics(events, bots, as_of), "metrics")
    parts = [rank_repos(events, repos, names, bots, m, as_of, n, metrics=metrics)
             .select("eco_name", "repo_id", F.lit(m).alias("method"), "rn")
             for m in METHODS]
    allr = parts[0]
    for p in parts[1:]:
        allr = allr.unionByName(p)
    ranks = [F.max(F.when(F.col("method") == m, F.col("rn"))).alias(f"rn_{m}") for m in METHODS]
    out = allr.groupBy("eco_name", "repo_id").agg(*ranks)
    methods = sum(F.when(F.col(f"rn_{m}").isNotNull(), 1).otherwise(0) for m in METHODS)
    return out.withColumn("methods", methods.cast("int"))


def rank_within_ecosystem(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                          n: int = 10) -> DataFrame:
    """Top ten repos by star count within each ecosystem, ties kept with gaps."""
    events, repos, names, bots = _inputs(spark, root)
    by_eco = M.listed_roots(M.root_ecosystems(repos, names), names)
    cand = R.candidates(by_eco, X.repo_metrics(events, bots, as_of))
    ranked = R.rank_within_ecosystem(cand.withColumn("score", F.col("star_count")), n,
                                     order_digits=None)
    return ranked.select("eco_name", "repo_id", "repo_name", "rn", "score")


def scoring_events(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Last year's stars, forks and human-opened pull requests."""
    return X.scoring_events(Warehouse(spark, root).repo_events, as_of)


def sustained_contributors(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                           min_months: int = 9) -> DataFrame:
    """Non-bot actors with human-opened PRs in at least nine months of the year."""
    w = Warehouse(spark, root)
    return X.sustained_contributors(w.repo_events, w.bot_list, as_of, min_months)


def repo_metrics(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Six activity counts per repository over the last year's non-bot events."""
    w = Warehouse(spark, root)
    return X.repo_metrics(w.repo_events, w.bot_list, as_of)


def metric_moments(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Mean and sample standard deviation of each log-scaled metric."""
    return X.metric_moments(repo_metrics(spark, root, as_of))


def metric_quantiles(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Exact discrete P5 and P95 of each raw metric."""
    return X.metric_quantiles(repo_metrics(spark, root, as_of))


def approx_metric_quantiles(spark: SparkSession, root: str,
                            as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Approximate P5 and P95 of each raw metric, for very large inputs."""
    return X.approx_metric_quantiles(repo_metrics(spark, root, as_of))


def metric_minmax(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Log-scaled metrics and their min-max normalised values."""
    return X.metric_minmax(repo_metrics(spark, root, as_of))


def root_ecosystems(spark: SparkSession, root: str) -> DataFrame:
    """Repos with their root ecosystems, kept when a root is listed."""
    w = Warehouse(spark, root)
    return M.root_ecosystems(w.repos, M.name_list(spark, w.ecosystems))


def selected_ecosystems(spark: SparkSession, root: str) -> DataFrame:
    """Repos with listed ecosystems among their mark keys, root or not."""
    w = Warehouse(spark, root)
    return M.selected_ecosystems(w.repos, M.name_list(spark, w.ecosystems))


def ecosystem_contributors(spark: SparkSession, root: str,
                           as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Distinct non-bot human-opened PR authors per repo and listed ecosystem."""
    w = Warehouse(spark, root)
    selected = M.selected_ecosystems(w.repos, M.name_list(spark, w.ecosystems))
    return X.ecosystem_contributors(w.repo_events, selected, w.bot_list, as_of)


def repo_connections(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per ecosystem and repo, how many other ecosystem repos its contributors share."""
    return X.repo_connections(ecosystem_contributors(spark, root, as_of))


def exclude_bots(spark: SparkSession, root: str) -> DataFrame:
    """Event rows whose actor is not on the bot id list."""
    w = Warehouse(spark, root)
    return X.exclude_bots(w.repo_events, w.bot_list)


def exclude_bots_by_login(spark: SparkSession, root: str) -> DataFrame:
    """Event rows whose login lacks the bot marker."""
    return X.exclude_bots_by_login(Warehouse(spark, root).repo_events)
