"""Developer counts per ecosystem and exploration queries over the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ecolens.functions.columns import DEFAULT_AS_OF
from ecolens.operators import bots as B
from ecolens.operators import ecosystems as E
from ecolens.operators import explore as X
from ecolens.operators import history as H
from ecolens.operators import membership as M
from ecolens.operators.metrics import exclude_bots
from ecolens.session import work_dir
from ecolens.sources.tables import Warehouse


def _membership(spark: SparkSession, root: str):
    w = Warehouse(spark, root)
    names = M.name_list(spark, w.ecosystems)
    return w, names, M.ecosystem_repos(w.repos, names)


def ecosystem_repos(spark: SparkSession, root: str) -> DataFrame:
    """Every (ecosystem, repo) pair whose upstream marks name the ecosystem."""
    return _membership(spark, root)[2]


def actor_first_activity(spark: SparkSession, root: str) -> DataFrame:
    """First activity time of each actor in each ecosystem."""
    w, _, eco_repos = _membership(spark, root)
    return E.actor_first_activity(w.repo_events, eco_repos)


def ecosystem_active_developers(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                                years: int = 3) -> DataFrame:
    """Actors with a pull request and a push in an ecosystem in the last three years."""
    w, _, eco_repos = _membership(spark, root)
    return E.ecosystem_active_developers(w.repo_events, eco_repos, as_of, years)


def ecosystem_developer_counts(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                               new_days: int = 90) -> DataFrame:
    """Total, recently active and new developers per ecosystem."""
    w, names, eco_repos = _membership(spark, root)
    return E.ecosystem_developer_counts(w.repo_events, eco_repos, names, as_of, new_days)


def ecosystem_weighted_rank(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                            n: int = 5) -> DataFrame:
    """Top five ecosystems by weighted developer counts."""
    return E.ecosystem_weighted_rank(ecosystem_developer_counts(spark, root, as_of), n=n)


def ecosystem_top_actors(spark: SparkSession, root: str, ecosystem: str = "Aurora",
                         n: int = 10) -> DataFrame:
    """The ten logins with the most events within one ecosystem."""
    w, _, eco_repos = _membership(spark, root)
    return E.ecosystem_top_actors(w.repo_events, eco_repos, ecosystem, n)


def approx_ecosystem_distinct_actors(spark: SparkSession, root: str,
                                     as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Sketch-based distinct developers per ecosystem, all time and last year."""
    w, names, eco_repos = _membership(spark, root)
    return E.approx_ecosystem_distinct_actors(w.repo_events, eco_repos, names, as_of)


def ecosystem_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many developers of each ecosystem and month of arrival came back in later months."""
    w, _, eco_repos = _membership(spark, root)
    return E.ecosystem_retention(w.repo_events, eco_repos)


def bot_list_review(spark: SparkSession, root: str) -> DataFrame:
    """Listed bots never seen in the events, and accounts that look like bots but are not listed."""
    w = Warehouse(spark, root)
    return B.bot_list_review(w.repo_events, w.bot_list)


def event_type_counts(spark: SparkSession, root: str) -> DataFrame:
    """Events per type, most frequent first."""
    return X.event_type_counts(Warehouse(spark, root).repo_events)


def latest_events(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The newest events with actor, repo and type."""
    return X.latest_events(Warehouse(spark, root).repo_events, n)


def repo_latest_events(spark: SparkSession, root: str, repo_name: str | None = None,
                       n: int = 20) -> DataFrame:
    """The newest events of one repository; by default its busiest repository."""
    events = Warehouse(spark, root).repo_events
    target = repo_name if repo_name is not None else X.most_frequent_repo_name(events).scalar()
    return X.repo_latest_events(events, target, n)


def table_preview(spark: SparkSession, root: str, n: int = 500) -> DataFrame:
    """The first repos by id, projected to name and marks."""
    return X.table_preview(Warehouse(spark, root).repos, "repo_id",
                           ["repo_id", "repo_name", "upstream_marks"], n)


def event_deduplication(spark: SparkSession, root: str) -> DataFrame:
    """The event table with one row per id."""
    return X.event_deduplication(Warehouse(spark, root).repo_events)


def table_constraint_check(spark: SparkSession, root: str) -> DataFrame:
    """Duplicate keys, null keys and missing required values of the warehouse tables."""
    w = Warehouse(spark, root)
    parts = [X.constraint_report("repo_events", w.repo_events, "id"),
             X.constraint_report("actors", w.actors, "actor_id", ["created_at"]),
             X.constraint_report("repos", w.repos, "repo_id"),
             X.constraint_report("ecosystems", w.ecosystems, "id")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ecosystem_migration(spark: SparkSession, root: str) -> DataFrame:
    """Developers who stayed in their ecosystem, moved to another, arrived or left, per quarter."""
    w, _, eco_repos = _membership(spark, root)
    return E.ecosystem_migration(w.repo_events, eco_repos)


def unmarked_repo_ecosystems(spark: SparkSession, root: str) -> DataFrame:
    """Ecosystems proposed for each unmarked repo, from where its contributors otherwise work."""
    w, _, eco_repos = _membership(spark, root)
    return E.unmarked_repo_ecosystems(exclude_bots(w.repo_events, w.bot_list), w.repos, eco_repos)


def name_history(spark: SparkSession, root: str) -> DataFrame:
    """Every name that each actor and repo has carried, with its period."""
    return H.name_history(Warehouse(spark, root).repo_events)


def commit_table(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every pushed commit once, written as a table at ``out``."""
    out = out or work_dir(spark, "commits")
    H.commits(Warehouse(spark, root).repo_events).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)
