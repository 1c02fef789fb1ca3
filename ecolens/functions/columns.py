"""Column expressions shared by the jobs.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation; nothing calls back into Python per row.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The moment the rankings and developer counts are measured at, unless a
# caller gives another one. Times are UTC.
DEFAULT_AS_OF = "2025-01-01 00:00:00"

# Event types the repository scores read.
PULL_REQUEST = "PullRequestEvent"
PUSH = "PushEvent"
STAR = "WatchEvent"
FORK = "ForkEvent"

# The marker the graph queries use to recognise bot logins (a plain substring).
BOT_LOGIN_MARKER = "[bot]"


def ts(value: str | _dt.datetime) -> Column:
    """A timestamp literal read in the session time zone (UTC)."""
    if isinstance(value, _dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(value).cast("timestamp")


def _parse(value: str | _dt.datetime) -> _dt.datetime:
    if isinstance(value, _dt.datetime):
        return value
    return _dt.datetime.fromisoformat(value)


def years_before(as_of: str | _dt.datetime, years: int) -> Column:
    """``as_of`` minus whole calendar years (29 February falls back to the 28th)."""
    moment = _parse(as_of)
    try:
        start = moment.replace(year=moment.year - years)
    except ValueError:
        start = moment.replace(year=moment.year - years, day=28)
    return ts(start)


def days_before(as_of: str | _dt.datetime, days: int) -> Column:
    return ts(_parse(as_of) - _dt.timedelta(days=days))


def since(events, start: Column, start_text: str):
    """Rows with ``created_at >= start``; on a month-partitioned event table
    (column ``event_month``) the same bound also prunes whole partitions."""
    out = events.where(F.col("created_at") >= start)
    if "event_month" in events.columns:
        out = out.where(F.col("event_month") >= start_text[:7])
    return out


def month_start_text(as_of: str | _dt.datetime, years: int = 0, days: int = 0) -> str:
    moment = _parse(as_of)
    try:
        moment = moment.replace(year=moment.year - years)
    except ValueError:
        moment = moment.replace(year=moment.year - years, day=28)
    return (moment - _dt.timedelta(days=days)).strftime("%Y-%m")


def month_of(col: str | Column) -> Column:
    """UTC calendar month as ``yyyy-MM``."""
    return F.date_format(col, "yyyy-MM")


# Only the payload fields the scoring reads, parsed once per row.
_PR_FIELDS = "struct<action: string, pull_request: struct<user: struct<type: string>>>"


def is_human_opened_pr(event_type: str = "event_type", payload: str = "payload") -> Column:
    """A pull request opened by a human: action 'opened' and author type 'User'.

    The payload is parsed as JSON, so compact and spaced text behave the same;
    a null or unparsable payload does not qualify.
    """
    parsed = F.from_json(F.col(payload), _PR_FIELDS)
    return ((F.col(event_type) == PULL_REQUEST)
            & F.coalesce((parsed["action"] == "opened")
                         & (parsed["pull_request"]["user"]["type"] == "User"), F.lit(False)))


def is_opened_pr_text(event_type: str = "event_type", payload: str = "payload") -> Column:
    """The graph queries' looser test: plain substrings of compact payload text."""
    return ((F.col(event_type) == PULL_REQUEST)
            & F.coalesce(F.col(payload).contains('"action":"opened"')
                         & F.col(payload).contains('"type":"User"'), F.lit(False)))


def not_bot_login(login: str | Column = "actor_login", marker: str = BOT_LOGIN_MARKER) -> Column:
    """Non-null logins that do not carry the bot marker as a literal substring."""
    col = F.col(login) if isinstance(login, str) else login
    return col.isNotNull() & ~col.contains(marker)


# --- ecosystem marks -------------------------------------------------------

def is_one_json_value(text: str) -> Column:
    """Whether a text is exactly one valid JSON value.

    The parser stops after the first value and takes single quotes; inside an array of one
    element, neither trailing text nor a second value passes.
    """
    inside = F.from_json(F.concat(F.lit("["), F.col(text), F.lit("]")), "array<string>",
                         {"allowSingleQuotes": "false"})
    return F.coalesce(F.size(inside) == 1, F.lit(False))


def mark_map(marks: str = "upstream_marks") -> Column:
    """Object-shaped marks as ``map<name, raw JSON value>``; null for other shapes."""
    return F.when(is_one_json_value(marks), F.from_json(F.col(marks), "map<string,string>"))


def mark_array(marks: str = "upstream_marks") -> Column:
    """Array-shaped marks as ``array<string>``; null for other shapes."""
    return F.when(is_one_json_value(marks), F.from_json(F.col(marks), "array<string>"))


def is_root_value(value: Column) -> Column:
    """A mark value (a variant) is a root when it is an object whose ``branch`` is an empty array."""
    branch = F.try_variant_get(value, "$.branch", "array<variant>")
    return F.coalesce(F.size(branch) == 0, F.lit(False))


def root_names(marks: str = "upstream_marks") -> Column:
    """Distinct, sorted root ecosystem names of object marks, without 'ALL'."""
    values = F.when(is_one_json_value(marks), F.from_json(F.col(marks), "map<string,variant>"))
    m = F.map_filter(values, lambda k, v: (k != "ALL") & is_root_value(v))
    return F.array_sort(F.array_distinct(F.map_keys(m)))


def mark_keys(marks: str = "upstream_marks") -> Column:
    """Distinct keys of object marks (null for arrays and invalid text)."""
    return F.array_distinct(F.map_keys(mark_map(marks)))


def truthy_id(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & (c != 0)


def truthy_text(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & (c != "")
