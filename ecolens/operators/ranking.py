"""Scoring and top-k ranking of repositories within each ecosystem.

Five scores share one metrics stage (:mod:`ecolens.operators.metrics`) and
one ranking stage. A repository scores in each listed root ecosystem it
belongs to; a repository in several roots is damped by
``exp(-0.1 * (eco_count - 1))``.

Ranking is ``RANK()`` over descending score within an ecosystem: ties share
a rank and leave a gap, so four repos tied at 10 return 13 rows. Scores are
compared rounded to nine places, so that sums taken in a different order
still tie. The ``rn <= n`` filter becomes a ``WindowGroupLimit`` that keeps
the top rows of each ecosystem on the map side, before the shuffle, so an
ecosystem holding a third of all repositories never reaches one task whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ecolens.operators.metrics import METRICS, WEIGHTS, log_metric

# Default percentile bounds of the quantile score: every P5 is 0, and these
# are the P95 values for the six metrics, in METRICS order.
DEFAULT_P95 = {"active_actor_count": 3, "none_active_actor_count": 5,
               "active_actor_pr_count": 25, "none_active_actor_pr_count": 19,
               "star_count": 21, "fork_count": 12}
DEFAULT_BOUNDS = {m: (0, p95) for m, p95 in DEFAULT_P95.items()}

RANK_COLUMNS = ["eco_name", "repo_id", "repo_name", "rn", "score"]


def decay(eco_count: str = "eco_count", rate: float = 0.1) -> Column:
    return F.exp(-rate * (F.col(eco_count).cast("double") - 1.0))


def weighted(terms: dict[str, Column]) -> Column:
    """``sum(w_m * term_m)`` in the fixed metric order (same order everywhere)."""
    total = None
    for m in METRICS:
        part = F.lit(WEIGHTS[m]) * terms[m]
        total = part if total is None else total + part
    return total


def log_score() -> Column:
    return decay() * weighted({m: log_metric(m) for m in METRICS})


def minmax_score(minmax: DataFrame) -> tuple[DataFrame, Column]:
    """Score column over :func:`metric_minmax` output joined on ``repo_id``."""
    return minmax, decay() * weighted({m: F.col(f"norm_{m}") for m in METRICS})


def zscore_terms(moments: DataFrame) -> dict[str, Column]:
    terms = {}
    for m in METRICS:
        mean = moments.select(f"mean_{m}").scalar()
        std = moments.select(f"std_{m}").scalar()
        terms[m] = F.try_divide(log_metric(m) - mean, F.when(std != 0, std))
    return terms


def zscore_score(moments: DataFrame) -> Column:
    return decay() * weighted(zscore_terms(moments))


def clip_term(m: str, lo: Column, hi: Column) -> Column:
    """0 at or below P5, 1 at or above P95, linear between."""
    x = F.col(m).cast("double")
    return (F.when(F.col(m) <= lo, F.lit(0.0))
            .when(F.col(m) >= hi, F.lit(1.0))
            .otherwise((x - lo) / (hi - lo)))


def quantile_score(bounds: dict[str, tuple] | DataFrame | None = None) -> Column:
    """Quantile score with fixed bounds, or bounds from a :func:`metric_quantiles` row."""
    terms = {}
    for m in METRICS:
        if isinstance(bounds, DataFrame):
            lo = bounds.select(F.col(f"p5_{m}").cast("double")).scalar()
            hi = bounds.select(F.col(f"p95_{m}").cast("double")).scalar()
        else:
            b = (bounds or DEFAULT_BOUNDS)[m]
            lo, hi = F.lit(float(b[0])), F.lit(float(b[1]))
        terms[m] = clip_term(m, lo, hi)
    return decay() * weighted(terms)


def saturation_score(rate: float = 0.1) -> Column:
    """Saturating score led by shared contributors (``connection_cnt``)."""
    def s(r: float, col: str) -> Column:
        return 1.0 - F.exp(-r * F.col(col).cast("double"))
    people = (0.6 * s(0.01, "connection_cnt") + 0.25 * s(0.1, "active_actor_count")
              + 0.15 * s(0.1, "none_active_actor_count"))
    actions = (0.4 * s(0.001, "active_actor_pr_count") + 0.3 * s(0.001, "none_active_actor_pr_count")
               + 0.15 * s(0.001, "star_count") + 0.15 * s(0.001, "fork_count"))
    return decay(rate=rate) * (0.9 * people + 0.1 * actions)


def rank_within_ecosystem(scored: DataFrame, n: int = 10, score: str = "score",
                          order_digits: int | None = 9) -> DataFrame:
    """``rn = RANK()`` by descending score within ``eco_name``, keeping ``rn <= n``.

    Null scores sort last; when every score is null all candidates rank 1.
    """
    key = F.round(F.col(score), order_digits) if order_digits is not None else F.col(score)
    w = Window.partitionBy("eco_name").orderBy(key.desc_nulls_last())
    return (scored.withColumn("rn", F.rank().over(w).cast("bigint"))
            .where(F.col("rn") <= n))


def candidates(roots_by_eco: DataFrame, metrics: DataFrame) -> DataFrame:
    """(listed root ecosystem, repo) rows that have a metrics row."""
    return roots_by_eco.join(metrics, "repo_id")
