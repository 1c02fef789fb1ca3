"""Merging newly ingested archive data into the warehouse tables.

Tables change by versions (:mod:`ecolens.sources.versions`), so a merge that stops midway
leaves them as they were, and one that runs twice gives the same table. Dimensions are full
outer joins keyed by id. The event table, partitioned by event month, only gains the events
whose ids it lacks; nothing stored is rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ecolens import schemas
from ecolens.functions.columns import ts
from ecolens.sources.versions import VersionedTable


def upsert_actors(actors: DataFrame, new: DataFrame, load_time: str) -> DataFrame:
    """New logins win; stored ``created_at`` stays; new ids get ``load_time``."""
    n = new.select("actor_id", F.col("actor_login").alias("new_login"))
    return (actors.join(n, "actor_id", "full")
            .select("actor_id",
                    F.when(F.col("new_login").isNotNull(), F.col("new_login"))
                    .otherwise(F.col("actor_login")).alias("actor_login"),
                    F.coalesce("created_at", ts(load_time)).alias("created_at")))


def upsert_repos(repos: DataFrame, new: DataFrame, load_time: str) -> DataFrame:
    """New names win; other stored columns stay; new ids get ``load_time``, not indexed."""
    n = new.select("repo_id", F.col("repo_name").alias("new_name"), F.lit(True).alias("seen"))
    j = repos.withColumn("stored", F.lit(True)).join(n, "repo_id", "full")
    known = F.col("stored").isNotNull()
    return j.select(
        "repo_id",
        F.when(F.col("seen").isNotNull(), F.col("new_name")).otherwise(F.col("repo_name")).alias("repo_name"),
        "upstream_marks", "custom_marks",
        F.when(known, F.col("indexed")).otherwise(F.lit(False)).alias("indexed"),
        F.when(known, F.col("created_at")).otherwise(ts(load_time)).alias("created_at"),
        "api_updated_at", "api")


def rewrite_table(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` with ``df``, which may read it."""
    table = VersionedTable(spark, path, df.schema)
    table.replace(df)
    return table.read()


def with_month(events: DataFrame) -> DataFrame:
    return events.withColumn("event_month", F.date_format("created_at", "yyyy-MM"))


def event_table(spark: SparkSession, path: str) -> VersionedTable:
    """The event table at ``path``, partitioned by event month (``event_month``)."""
    return VersionedTable(spark, path, schemas.REPO_EVENTS, "event_month")


def write_events(events: DataFrame, path: str) -> None:
    """Make ``events`` the content of the event table at ``path``."""
    event_table(events.sparkSession, path).replace(with_month(events))


def read_events(spark: SparkSession, path: str, keep_month: bool = False) -> DataFrame:
    """The event table at ``path``; ``keep_month`` keeps the partition column so
    that time-window filters also prune months."""
    cols = schemas.EVENT_COLUMNS + (["event_month"] if keep_month else [])
    return event_table(spark, path).read().select(*cols)


def merge_events(spark: SparkSession, path: str, new: DataFrame) -> DataFrame:
    """Add the ``new`` events whose ids the event table at ``path`` lacks."""
    table = event_table(spark, path)
    table.change(with_month(new.join(table.read().select("id"), "id", "left_anti").dropDuplicates(["id"])))
    return read_events(spark, path)
