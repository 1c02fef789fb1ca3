"""Declared schemas for every table and raw record the jobs read.

Nothing is inferred: each reader passes one of these.
"""

from pyspark.sql.types import (BinaryType, BooleanType, DecimalType, IntegerType, LongType,
                               MapType, StringType, StructField, StructType,
                               TimestampType)


def _struct(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


REPO_EVENTS = _struct(
    ("id", LongType()), ("actor_id", LongType()), ("actor_login", StringType()),
    ("repo_id", LongType()), ("repo_name", StringType()), ("org_id", LongType()),
    ("org_login", StringType()), ("event_type", StringType()), ("payload", StringType()),
    ("body", StringType()), ("abnormal", IntegerType()), ("created_at", TimestampType()))

EVENT_COLUMNS = [f.name for f in REPO_EVENTS.fields]

ACTORS = _struct(("actor_id", LongType()), ("actor_login", StringType()),
                 ("created_at", TimestampType()))

REPOS = _struct(
    ("repo_id", LongType()), ("repo_name", StringType()), ("upstream_marks", StringType()),
    ("custom_marks", StringType()), ("indexed", BooleanType()), ("created_at", TimestampType()),
    ("api_updated_at", TimestampType()), ("api", StringType()))

ECOSYSTEMS = _struct(
    ("id", LongType()), ("name", StringType()), ("icon", StringType()),
    ("description", StringType()), ("active", BooleanType()), ("created_at", TimestampType()),
    ("updated_at", TimestampType()), ("score", DecimalType(38, 18)), ("kind", StringType()))

BOT_LIST = _struct(("actor_id", LongType()))

ARCHIVE_LINES = _struct(("file_path", StringType()), ("line_no", LongType()),
                        ("line", StringType()))

ARCHIVE_FILES = _struct(("file_path", StringType()), ("size_bytes", LongType()),
                        ("modified_at", TimestampType()))

ARCHIVE_BLOBS = _struct(("file_path", StringType()), ("content", BinaryType()))

TEAM_EVENTS = _struct(("id", LongType()), ("actor_id", LongType()), ("repo_id", LongType()),
                      ("event_type", StringType()), ("created_at", TimestampType()))

TABLES = {
    "repo_events": REPO_EVENTS,
    "actors": ACTORS,
    "repos": REPOS,
    "ecosystems": ECOSYSTEMS,
    "bot_list": BOT_LIST,
    "archive_lines": ARCHIVE_LINES,
    "archive_files": ARCHIVE_FILES,
    "archive_blobs": ARCHIVE_BLOBS,
    "team_events": TEAM_EVENTS,
}

# The envelope of one raw archive event. Ids are read as text and cast, since
# the archive writes them quoted or bare. `repo` is a map so that a present
# "name": null can be told apart from a missing name key. `payload` as text
# keeps the payload object as compact JSON.
RAW_EVENT = StructType([
    StructField("id", StringType()),
    StructField("type", StringType()),
    StructField("actor", _struct(
        ("id", StringType()), ("login", StringType()), ("display_login", StringType()),
        ("gravatar_id", StringType()), ("url", StringType()), ("avatar_url", StringType()))),
    StructField("repo", MapType(StringType(), StringType())),
    StructField("payload", StringType()),
    StructField("public", StringType()),
    StructField("created_at", StringType()),
    StructField("org", _struct(
        ("id", StringType()), ("login", StringType()), ("gravatar_id", StringType()),
        ("url", StringType()), ("avatar_url", StringType()))),
])

# The few payload fields the jobs read, parsed once per event.
PAYLOAD_FIELDS = "struct<action: string, " \
    "pull_request: struct<body: string, user: struct<type: string>>, " \
    "comment: struct<body: string>, issue: struct<body: string>, " \
    "commits: array<struct<message: string>>>"
