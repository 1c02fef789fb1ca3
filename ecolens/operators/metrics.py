"""Repository activity metrics that every ranking scores.

Over the last year's non-bot events, each repository gets six counts:

    active_actor_count          distinct sustained contributors with human-opened PRs
    none_active_actor_count     distinct other (non-null) authors of human-opened PRs
    active_actor_pr_count       human-opened PRs by sustained contributors
    none_active_actor_pr_count  human-opened PRs by everyone else, null actor included
    star_count                  stars (WatchEvent)
    fork_count                  forks

A *sustained contributor* opened human pull requests in at least nine
calendar months of the year, across all repositories.

The event table may hold exact copies of a row, so everything counts
distinct event ids. Instead of six filtered distinct counts (which Spark
expands into six copies of every row), the plan first reduces events to
distinct ``(repo, actor, id, kind)`` rows, then aggregates per
``(repo, actor)`` and finally per repo. Every step is a hash aggregate with
a map-side partial stage, so a hot repository or an automation account that
writes a tenth of all events is combined before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ecolens.functions import columns as C

METRICS = ["active_actor_count", "none_active_actor_count", "active_actor_pr_count",
           "none_active_actor_pr_count", "star_count", "fork_count"]

# Weights of the six metrics in the log, min-max, z-score and quantile scores.
WEIGHTS = {"active_actor_count": 0.4, "none_active_actor_count": 0.3,
           "active_actor_pr_count": 0.3, "none_active_actor_pr_count": 0.2,
           "star_count": 0.1, "fork_count": 0.1}


def bot_ids(bot_list: DataFrame) -> DataFrame:
    """Distinct, non-null bot ids from a hand-kept list with repeats."""
    return bot_list.select("actor_id").where(F.col("actor_id").isNotNull()).distinct()


def exclude_bots(events: DataFrame, bot_list: DataFrame) -> DataFrame:
    """Events whose actor is not on the bot id list; a null actor is kept.

    A list under the broadcast threshold is sent to the tasks, and the event side is
    not shuffled.
    """
    return events.join(bot_ids(bot_list), "actor_id", "left_anti").select(*events.columns)


def exclude_bots_by_login(events: DataFrame, marker: str = C.BOT_LOGIN_MARKER) -> DataFrame:
    """Events whose login is non-null and lacks the bot marker substring."""
    return events.where(C.not_bot_login("actor_login", marker))


def _window(events: DataFrame, as_of: str) -> DataFrame:
    return C.since(events, C.years_before(as_of, 1), C.month_start_text(as_of, years=1))


def scoring_events(events: DataFrame, as_of: str = C.DEFAULT_AS_OF) -> DataFrame:
    """Last year's stars, forks and human-opened pull requests, one row per id."""
    kept = (_window(events, as_of)
            .where(F.col("event_type").isin(C.STAR, C.FORK, C.PULL_REQUEST))
            .where((F.col("event_type") != C.PULL_REQUEST) | C.is_human_opened_pr()))
    return (kept.select("id", "repo_id", "actor_id", "event_type", "created_at")
            .dropDuplicates(["id"]))


def _kind() -> Column:
    return (F.when(F.col("event_type") == C.STAR, "star")
            .when(F.col("event_type") == C.FORK, "fork")
            .when(C.is_human_opened_pr(), "pr")
            .otherwise("other_pr"))


def window_activity(events: DataFrame, bot_list: DataFrame,
                    as_of: str = C.DEFAULT_AS_OF) -> DataFrame:
    """Distinct non-bot ``(repo_id, actor_id, id, kind, month)`` rows of the window.

    ``kind`` is star, fork, pr (human-opened) or other_pr. Copies of an event
    collapse here, before any wider shuffle.
    """
    scored = (_window(events, as_of)
              .where(F.col("event_type").isin(C.STAR, C.FORK, C.PULL_REQUEST))
              .select("id", "repo_id", "actor_id", "event_type", "payload", "created_at"))
    return (exclude_bots(scored, bot_list)
            .select("repo_id", "actor_id", "id", _kind().alias("kind"),
                    C.month_of("created_at").alias("month"))
            .distinct())


def sustained_from_activity(activity: DataFrame, min_months: int = 9) -> DataFrame:
    return (activity.where((F.col("kind") == "pr") & F.col("actor_id").isNotNull())
            .groupBy("actor_id")
            .agg(F.countDistinct("month").cast("int").alias("active_months"))
            .where(F.col("active_months") >= min_months))


def sustained_contributors(events: DataFrame, bot_list: DataFrame,
                           as_of: str = C.DEFAULT_AS_OF, min_months: int = 9) -> DataFrame:
    """Non-bot actors with human-opened PRs in at least ``min_months`` months of the year."""
    return sustained_from_activity(window_activity(events, bot_list, as_of), min_months)


def repo_metrics(events: DataFrame, bot_list: DataFrame, as_of: str = C.DEFAULT_AS_OF,
                 min_months: int = 9) -> DataFrame:
    """The six counts per repository (see the module docstring).

    Every repo with any non-bot pull request (any action), star or fork in
    the window gets a row, so a repo with only closed PRs scores six zeros.
    """
    everything = window_activity(events, bot_list, as_of)
    sustained = sustained_from_activity(everything, min_months).select(
        "actor_id", F.lit(True).alias("sustained"))
    activity = everything.where(F.col("repo_id").isNotNull())
    per_actor = (activity.groupBy("repo_id", "actor_id")
                 .agg(F.count_if(F.col("kind") == "pr").alias("prs"),
                      F.count_if(F.col("kind") == "star").alias("stars"),
                      F.count_if(F.col("kind") == "fork").alias("forks")))
    flagged = per_actor.join(sustained, "actor_id", "left")
    is_sus = F.coalesce(F.col("sustained"), F.lit(False))
    author = F.col("prs") > 0
    return (flagged.groupBy("repo_id").agg(
        F.count_if(author & is_sus).alias("active_actor_count"),
        F.count_if(author & ~is_sus & F.col("actor_id").isNotNull()).alias("none_active_actor_count"),
        F.sum(F.when(is_sus, F.col("prs")).otherwise(0)).alias("active_actor_pr_count"),
        F.sum(F.when(~is_sus, F.col("prs")).otherwise(0)).alias("none_active_actor_pr_count"),
        F.sum("stars").alias("star_count"),
        F.sum("forks").alias("fork_count"))
        .select("repo_id", *[F.col(m).cast("bigint").alias(m) for m in METRICS]))


def log_metric(m: str) -> Column:
    return F.log10(F.col(m).cast("double") + 1.0)


def metric_moments(metrics: DataFrame) -> DataFrame:
    """One row: mean and sample standard deviation of ``log10(m + 1)`` per metric."""
    aggs = []
    for m in METRICS:
        aggs += [F.avg(log_metric(m)).alias(f"mean_{m}"),
                 F.stddev_samp(log_metric(m)).alias(f"std_{m}")]
    return metrics.agg(*aggs)


def metric_quantiles(metrics: DataFrame, lo: float = 0.05, hi: float = 0.95) -> DataFrame:
    """One row: exact discrete percentiles ``p5_<m>``, ``p95_<m>`` of the raw counts.

    ``percentile_disc`` keeps a count per distinct value, and counts take few
    distinct values, so the aggregation buffer stays small at any scale.
    """
    aggs = []
    for m in METRICS:
        for p, tag in ((lo, "p5"), (hi, "p95")):
            aggs.append(F.expr(f"percentile_disc({p}) within group (order by {m})")
                        .cast("bigint").alias(f"{tag}_{m}"))
    return metrics.agg(*aggs)


def approx_metric_quantiles(metrics: DataFrame, lo: float = 0.05, hi: float = 0.95,
                            accuracy: int = 10000) -> DataFrame:
    """One row of approximate percentiles (relative rank error about 1/accuracy)."""
    aggs = []
    for m in METRICS:
        for p, tag in ((lo, "p5"), (hi, "p95")):
            aggs.append(F.percentile_approx(m, p, accuracy).cast("bigint").alias(f"{tag}_{m}"))
    return metrics.agg(*aggs)


def metric_minmax(metrics: DataFrame) -> DataFrame:
    """``raw_<m> = log10(m + 1)`` and its min-max scaled ``norm_<m>`` per repo.

    The global minimum and maximum are scalar subqueries (merged by the
    optimizer into one aggregate), not a window over the whole table, so no
    single task holds every row. A zero range gives a null norm.
    """
    raw = metrics.select("repo_id", *[log_metric(m).alias(f"raw_{m}") for m in METRICS])
    bounds = raw.agg(*[F.min(f"raw_{m}").alias(f"min_{m}") for m in METRICS],
                     *[F.max(f"raw_{m}").alias(f"max_{m}") for m in METRICS])
    cols = ["repo_id"]
    for m in METRICS:
        lo = bounds.select(f"min_{m}").scalar()
        hi = bounds.select(f"max_{m}").scalar()
        cols += [F.col(f"raw_{m}"),
                 F.try_divide(F.col(f"raw_{m}") - lo,
                              F.when(hi != lo, hi - lo)).alias(f"norm_{m}")]
    return raw.select(*cols)


def ecosystem_contributors(events: DataFrame, selected: DataFrame, bot_list: DataFrame,
                           as_of: str = C.DEFAULT_AS_OF) -> DataFrame:
    """Distinct ``(repo_id, actor_id, eco_name)``: non-bot human-opened PR authors.

    ``selected`` is :func:`ecolens.operators.membership.selected_ecosystems`.
    Authors are reduced to distinct (repo, actor) pairs before the join.
    """
    prs = (_window(events, as_of).where(F.col("event_type") == C.PULL_REQUEST)
           .where(F.col("actor_id").isNotNull() & F.col("repo_id").isNotNull())
           .where(C.is_human_opened_pr())
           .select("repo_id", "actor_id"))
    authors = exclude_bots(prs, bot_list).distinct()
    repo_ecos = selected.select("repo_id", F.explode("eco_names").alias("eco_name"))
    return authors.join(repo_ecos, "repo_id").select("repo_id", "actor_id", "eco_name")


def repo_connections(contributors: DataFrame) -> DataFrame:
    """``connection_cnt`` per (ecosystem, repo).

    The sum, over the repo's contributors, of the other repos each of them
    contributes to in the same ecosystem. Per-actor degrees are aggregated
    first and joined back, one row per (ecosystem, actor), so a prolific
    account adds one row to the join rather than a long window partition.
    """
    degree = (contributors.groupBy("eco_name", "actor_id")
              .agg(F.count("*").alias("repos_in_eco")))
    return (contributors.join(degree, ["eco_name", "actor_id"])
            .groupBy("eco_name", "repo_id")
            .agg(F.sum(F.col("repos_in_eco") - 1).cast("bigint").alias("connection_cnt")))
