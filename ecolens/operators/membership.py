"""Which repositories belong to which ecosystems.

A repository's ``upstream_marks`` is JSON text. The usual shape is an object
keyed by ecosystem name, ``{"<name>": {"branch": [...]}, "ALL": {...}}``; an
empty ``branch`` marks a root ecosystem and a non-empty one a sub-ecosystem.
Older rows hold a plain array of names. Names compare exactly.

The requested list of ecosystems is a small DataFrame with a ``name``
column, normally the ``ecosystems`` dimension itself.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ecolens.functions import columns as C


def name_list(spark: SparkSession, names: DataFrame | Iterable[str]) -> DataFrame:
    """The requested ecosystem names as a one-column DataFrame ``name``."""
    if isinstance(names, DataFrame):
        return names.select(F.col("name")).where(F.col("name").isNotNull()).distinct()
    return spark.createDataFrame([(n,) for n in names], "name string").distinct()


def ecosystem_repos(repos: DataFrame, names: DataFrame) -> DataFrame:
    """Every distinct ``(ecosystem_name, repo_id)`` whose marks name the ecosystem.

    Object marks match on their keys and array marks on their string
    elements, root or not. 'ALL' is an ordinary key here.
    """
    keys = F.coalesce(F.map_keys(C.mark_map()), C.mark_array())
    pairs = (repos.where(F.col("repo_id").isNotNull())
             .select("repo_id", F.explode(keys).alias("ecosystem_name")))
    return (pairs.join(names.withColumnRenamed("name", "ecosystem_name"),
                       "ecosystem_name", "left_semi")
            .select("ecosystem_name", "repo_id").distinct())


def root_ecosystems(repos: DataFrame, names: DataFrame) -> DataFrame:
    """Repos with at least one listed root ecosystem.

    ``eco_names`` holds all of the repo's roots, listed or not, and
    ``eco_count`` their number, which drives the multi-ecosystem decay.
    """
    with_roots = (repos.where(F.col("repo_id").isNotNull())
                  .select("repo_id", "repo_name", C.root_names().alias("eco_names"))
                  .where(F.size("eco_names") > 0))
    listed = (with_roots.select("repo_id", F.explode("eco_names").alias("name"))
              .join(names, "name", "left_semi")
              .select("repo_id").distinct())
    return (with_roots.join(listed, "repo_id", "left_semi")
            .select("repo_id", "repo_name", "eco_names",
                    F.size("eco_names").cast("int").alias("eco_count")))


def listed_roots(roots: DataFrame, names: DataFrame) -> DataFrame:
    """One row per (listed root ecosystem, repo) of :func:`root_ecosystems`."""
    return (roots.select("repo_id", "repo_name", "eco_count",
                         F.explode("eco_names").alias("eco_name"))
            .join(names.withColumnRenamed("name", "eco_name"),
                  "eco_name", "left_semi"))


def selected_ecosystems(repos: DataFrame, names: DataFrame) -> DataFrame:
    """Repos whose object marks have listed ecosystems among their keys.

    ``eco_names`` keeps only listed names, any branch; ``eco_count`` counts them.
    """
    exploded = (repos.where(F.col("repo_id").isNotNull())
                .select("repo_id", "repo_name", F.explode(C.mark_keys()).alias("name"))
                .join(names, "name", "left_semi"))
    return (exploded.groupBy("repo_id", "repo_name")
            .agg(F.array_sort(F.collect_set("name")).alias("eco_names"))
            .select("repo_id", "repo_name", "eco_names",
                    F.size("eco_names").cast("int").alias("eco_count")))
