"""Cleaning raw archive lines into events, and extracting dimensions from them.

A raw line is one JSON event. Parsing uses a declared envelope schema
(:data:`ecolens.schemas.RAW_EVENT`), never inference. A line is dropped when

1. it is not valid JSON, or not a JSON object;
2. ``actor`` is missing, null or not an object, or ``actor.login`` is missing or null
   (an empty login is kept);
3. it is a ``PushEvent`` whose ``payload.commits`` is missing, null or empty;
4. ``repo`` is missing or null, or has no ``name`` key (an explicit null name is kept).

These rules are column expressions over the parsed envelope, evaluated inside whole-stage
code generation. Only events that are passed on as JSON text are edited in Python tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ecolens import schemas
from ecolens.functions import columns as C
from ecolens.functions import json_text
from ecolens.session import ship_package

CLEAN_COLUMNS = ["file_path", "line_no", "id", "event_type", "actor_id", "actor_login",
                 "gravatar_id", "repo_id", "repo_name", "org_id", "created_at", "payload"]


def source_hour(path: str | Column = "file_path") -> Column:
    """The UTC hour a ``YYYY/MM/DD/YYYY-MM-DD-H.json.gz`` path names (hour unpadded)."""
    p = F.col(path) if isinstance(path, str) else path
    m = r"(\d{4})-(\d{2})-(\d{2})-(\d{1,2})\.json"
    part = [F.regexp_extract(p, m, i).cast("int") for i in range(1, 5)]
    return F.make_timestamp(part[0], part[1], part[2], part[3], F.lit(0), F.lit(0))


def _bigint(col: Column) -> Column:
    return col.try_cast("bigint")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Adds ``is_object`` (the line is one valid JSON object) and the parsed envelope ``e``."""
    return lines.select(
        "*",
        (F.json_object_keys("line").isNotNull() & C.is_one_json_value("line")).alias("is_object"),
        F.from_json("line", schemas.RAW_EVENT).alias("e"))


def keep_rule() -> Column:
    """True for a parsed line that survives cleaning (see the module docstring)."""
    e = F.col("e")
    commits = F.from_json(e["payload"], "struct<commits: array<string>>")["commits"]
    push_ok = (e["type"] != C.PUSH) | e["type"].isNull() | F.coalesce(F.size(commits) > 0, F.lit(False))
    return (F.col("is_object")
            & e["actor"]["login"].isNotNull()
            & F.coalesce(F.map_contains_key(e["repo"], "name"), F.lit(False))
            & F.coalesce(push_ok, F.lit(False)))


def _body() -> Column:
    p = F.from_json(F.col("e")["payload"], schemas.PAYLOAD_FIELDS)
    return F.coalesce(p["comment"]["body"], p["issue"]["body"], p["pull_request"]["body"],
                      F.get(p["commits"], 0)["message"])


def clean_events(lines: DataFrame) -> DataFrame:
    """Kept lines as ``CLEAN_COLUMNS``; repeated lines stay repeated."""
    e = F.col("e")
    gravatar = e["actor"]["gravatar_id"]
    return (parse_lines(lines).where(keep_rule())
            .select("file_path", "line_no",
                    _bigint(e["id"]).alias("id"),
                    e["type"].alias("event_type"),
                    _bigint(e["actor"]["id"]).alias("actor_id"),
                    e["actor"]["login"].alias("actor_login"),
                    F.when(gravatar != "", gravatar).alias("gravatar_id"),
                    _bigint(e["repo"]["id"]).alias("repo_id"),
                    e["repo"]["name"].alias("repo_name"),
                    _bigint(e["org"]["id"]).alias("org_id"),
                    e["created_at"].try_cast("timestamp").alias("created_at"),
                    e["payload"].alias("payload")))


def event_fact(lines: DataFrame) -> DataFrame:
    """Kept lines flattened to the twelve event columns, with source position."""
    e = F.col("e")
    return (parse_lines(lines).where(keep_rule())
            .select("file_path", "line_no",
                    _bigint(e["id"]).alias("id"),
                    _bigint(e["actor"]["id"]).alias("actor_id"),
                    e["actor"]["login"].alias("actor_login"),
                    _bigint(e["repo"]["id"]).alias("repo_id"),
                    e["repo"]["name"].alias("repo_name"),
                    _bigint(e["org"]["id"]).alias("org_id"),
                    e["org"]["login"].alias("org_login"),
                    e["type"].alias("event_type"),
                    e["payload"].alias("payload"),
                    _body().alias("body"),
                    F.lit(0).cast("int").alias("abnormal"),
                    e["created_at"].try_cast("timestamp").alias("created_at")))


def first_copy_per_id(facts: DataFrame) -> DataFrame:
    """One row per non-null id: the copy from the smallest (file hour, line_no).

    ``min_by`` is a declarative aggregate with a map-side partial stage, so
    repeated events are reduced before the shuffle on ``id``.
    """
    order = F.struct(source_hour("file_path").alias("h"), F.col("line_no"))
    cols = [c for c in schemas.EVENT_COLUMNS if c != "id"]
    picked = (facts.where(F.col("id").isNotNull()).groupBy("id")
              .agg(F.min_by(F.struct(*cols), order).alias("r")))
    return picked.select("id", *[F.col("r")[c].alias(c) for c in cols])


def _latest(df: DataFrame, key: str, value: str, by=()) -> DataFrame:
    """Per key: ``value`` of the row with the greatest (created_at, id), null time lowest."""
    order = F.struct(F.col("created_at"), F.col("id"))
    return (df.where(C.truthy_id(key) & C.truthy_text(value))
            .groupBy(*by, key).agg(F.max_by(value, order).alias(value)))


def extract_actors(cleaned: DataFrame, per_file: bool = False) -> DataFrame:
    """One ``(actor_id, actor_login)`` per id with the latest login."""
    by = ("file_path",) if per_file else ()
    return _latest(cleaned, "actor_id", "actor_login", by)


def extract_repos(cleaned: DataFrame, per_file: bool = False) -> DataFrame:
    """One ``(repo_id, repo_name)`` per id with the latest name."""
    by = ("file_path",) if per_file else ()
    return _latest(cleaned, "repo_id", "repo_name", by)


def extract_interactions(cleaned: DataFrame) -> DataFrame:
    """``(actor_id, repo_id, event_type, created_at)`` with all four truthy; repeats kept."""
    return (cleaned.where(C.truthy_id("actor_id") & C.truthy_id("repo_id")
                          & C.truthy_text("event_type") & F.col("created_at").isNotNull())
            .select("actor_id", "repo_id", "event_type", "created_at"))


def file_audit(lines: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Per file: lines read, malformed (not a JSON object), kept, dropped and a status."""
    parsed = parse_lines(lines)
    per_file = parsed.groupBy("file_path").agg(
        F.count("*").alias("lines_read"),
        F.count_if(~F.col("is_object")).alias("malformed"),
        F.count_if(keep_rule()).alias("kept"))
    if files is not None:
        listed = files.select("file_path").distinct()
        per_file = listed.join(per_file, "file_path", "full")
    counts = [F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
              for c in ("lines_read", "malformed", "kept")]
    out = per_file.select("file_path", *counts)
    return out.select(
        "*", (F.col("lines_read") - F.col("malformed") - F.col("kept")).alias("dropped"),
        F.when(F.col("lines_read") == 0, "unreadable")
        .when(F.col("kept") == 0, "no valid data").otherwise("ok").alias("status"))


def whole_events(lines: DataFrame) -> DataFrame:
    """Kept lines as ``(file_path, event)``, where ``event`` is the JSON text of the line.

    ``actor_login`` and ``repo_name`` are added at its top, and an empty or null ``gravatar_id``
    of the actor is removed. All other keys, repeated ones too, and values keep their text.
    """
    ship_package(lines.sparkSession)
    return (parse_lines(lines).where(keep_rule()).select("file_path", "line")
            .mapInArrow(json_text.clean_batches, "file_path string, event string"))


def event_fields(events: DataFrame, event: str = "event") -> DataFrame:
    """Which fields JSON events hold, by event type, at their top and one level below.

    One row per ``(event_type, parent, field)`` with the number of events, of events where the
    value is null, and the JSON kinds of the values.
    """
    ship_package(events.sparkSession)
    counts = events.select(event).mapInArrow(
        json_text.count_batches,
        "event_type string, parent string, field string, events bigint, nulls bigint, kinds array<string>")
    return (counts.groupBy("event_type", "parent", "field")
            .agg(F.sum("events").alias("events"), F.sum("nulls").alias("nulls"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_set("kinds")))).alias("kinds")))
