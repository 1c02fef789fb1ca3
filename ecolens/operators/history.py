"""What the event table tells about the past: names once carried, and commits pushed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ecolens.functions import columns as C


def _runs(rows: DataFrame, group: list[str]) -> DataFrame:
    """Join neighbours with the same name, in the order of ``at``, within each group."""
    order = Window.partitionBy(*group).orderBy("at")
    changes = F.when(F.lag("name").over(order) == F.col("name"), 0).otherwise(1)
    return (rows.withColumn("changes", changes).withColumn("run", F.sum("changes").over(order))
            .groupBy(*group, "run", "name").agg(F.min("at").alias("at"), F.sum("events").alias("events"))
            .drop("run"))


def name_history(events: DataFrame) -> DataFrame:
    """Every name of each actor and repo with its period, so that old names lead to the right id.

    A name that returns after another one starts a new period; the last period has no end.
    Events without a time, an id or a name tell nothing. Each day of an account is reduced
    to its names first, so a busy account does not sort all its events in one task.
    """
    told = (events.where(F.col("created_at").isNotNull())
            .select("id", "actor_id", "actor_login", "repo_id", "repo_name", "created_at").distinct())
    who = lambda kind, key, name: F.struct(F.lit(kind).alias("kind"), F.col(key).alias("entity_id"),
                                           F.col(name).alias("name"))
    names = (told.select(F.struct("created_at", "id").alias("at"), F.to_date("created_at").alias("day"),
                         F.lit(1).alias("events"),
                         F.inline(F.array(who("actor", "actor_id", "actor_login"), who("repo", "repo_id", "repo_name"))))
             .where(C.truthy_id("entity_id") & C.truthy_text("name")))
    periods = _runs(_runs(names, ["kind", "entity_id", "day"]), ["kind", "entity_id"])
    order = Window.partitionBy("kind", "entity_id").orderBy("at")
    return periods.select("kind", "entity_id", F.row_number().over(order).alias("period"), "name",
                          F.col("at.created_at").alias("valid_from"),
                          F.lead("at.created_at").over(order).alias("valid_to"), "events")


def _text(value: str, path: str) -> Column:
    """The text at ``path`` of a variant; null for anything but text."""
    found = F.try_variant_get(F.col(value), path, "variant")
    return F.when(F.schema_of_variant(found) == "STRING", F.try_variant_get(F.col(value), path, "string"))


def commits(events: DataFrame) -> DataFrame:
    """Every pushed commit once: author, message, first push, and how many pushes and repos hold it.

    Payloads that are no JSON or list no commits, and commits without a hash, give nothing.
    Pushes without a time count as the latest ones.
    """
    listed = F.try_variant_get(F.try_parse_json("payload"), "$.commits", "array<variant>")
    pushed = (events.where(F.col("event_type") == C.PUSH)
              .select("id", "actor_id", "repo_id", "created_at", F.posexplode(listed).alias("position", "commit"))
              .withColumn("sha", _text("commit", "$.sha")).where(C.truthy_text("sha")))
    first = F.min(F.struct(F.col("created_at").isNull().alias("undated"), "created_at", "id", "position",
                           "actor_id", "repo_id", _text("commit", "$.author.name").alias("author_name"),
                           _text("commit", "$.author.email").alias("author_email"),
                           _text("commit", "$.message").alias("message")))
    per_push = pushed.groupBy("sha", "id").agg(first.alias("first"))
    return (per_push.groupBy("sha")
            .agg(F.min("first").alias("first"), F.count("*").alias("pushes"),
                 F.countDistinct("first.repo_id").alias("repos"))
            .select("sha", "first.author_name", "first.author_email", "first.message", "first.actor_id",
                    "first.repo_id", F.col("first.created_at").alias("pushed_at"), "pushes", "repos"))
