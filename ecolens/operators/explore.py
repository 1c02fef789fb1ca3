"""Exploration and warehouse-hygiene queries over the event table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def event_type_counts(events: DataFrame) -> DataFrame:
    """``(event_type, event_count)`` over distinct ids, most frequent first."""
    return (events.groupBy("event_type").agg(F.countDistinct("id").alias("event_count"))
            .orderBy(F.desc("event_count"), F.asc("event_type")))


def top_distinct(df: DataFrame, order: list, key: str, n: int) -> DataFrame:
    """The first ``n`` rows in ``order`` after dropping copies (rows equal in ``key``).

    Copies of a row are identical, so the answer lies within the first
    ``k`` rows as soon as those hold ``n`` distinct keys. Each attempt is a
    per-partition top-``k`` (no full shuffle); ``k`` grows only when copies
    crowd out distinct rows, so the result is exact.
    """
    k = max(2 * n, 16)
    while True:
        head = df.orderBy(*order).limit(k)
        counts = head.agg(F.count("*").alias("rows"), F.countDistinct(key).alias("keys")).first()
        if counts["keys"] >= n or counts["rows"] < k:
            return head.dropDuplicates([key]).orderBy(*order).limit(n)
        k *= 4


def latest_events(events: DataFrame, n: int = 5,
                  columns=("id", "actor_login", "repo_name", "event_type", "created_at")) -> DataFrame:
    """The ``n`` newest distinct events, null times first (as the source database sorts)."""
    return top_distinct(events.select(*columns),
                        [F.desc_nulls_first("created_at"), F.asc("id")], "id", n)


def most_frequent_repo_name(events: DataFrame) -> DataFrame:
    """One row: the non-null repo name with the most distinct events (ties: smallest)."""
    return (events.where(F.col("repo_name").isNotNull())
            .groupBy("repo_name").agg(F.countDistinct("id").alias("n"))
            .orderBy(F.desc("n"), F.asc("repo_name")).limit(1).select("repo_name"))


def repo_latest_events(events: DataFrame, repo_name, n: int = 20) -> DataFrame:
    """The ``n`` newest distinct events of one repository name (exact match).

    ``repo_name`` is a string or a one-value column (for example a scalar
    subquery), so the parameter can be derived from data without a driver
    round trip.
    """
    target = F.lit(repo_name) if isinstance(repo_name, str) else repo_name
    return latest_events(events.where(F.col("repo_name") == target), n,
                         ("id", "actor_login", "event_type", "created_at"))


def table_preview(df: DataFrame, key: str, columns=None, n: int = 500) -> DataFrame:
    """The first ``n`` rows by ``key``, optionally projected."""
    out = df.orderBy(F.asc(key)).limit(n)
    return out.select(*columns) if columns else out


def event_deduplication(events: DataFrame) -> DataFrame:
    """One row per event id; rows sharing an id are copies, so any one stands."""
    return events.dropDuplicates(["id"])


def constraint_report(table: str, df: DataFrame, key: str, required=()) -> DataFrame:
    """Duplicate keys, null keys and nulls in required columns of one table."""
    dup = (df.where(F.col(key).isNotNull()).groupBy(key).count()
           .agg(F.count_if(F.col("count") > 1).alias("violations"))
           .select(F.lit(table).alias("table_name"), F.lit("duplicate_key").alias("check_name"),
                   F.lit(key).alias("column_name"), F.col("violations").cast("bigint")))
    nulls = df.agg(F.count_if(F.col(key).isNull()).alias("k"),
                   *[F.count_if(F.col(c).isNull()).alias(f"r_{c}") for c in required])
    rows = [nulls.select(F.lit(table).alias("table_name"), F.lit("null_key").alias("check_name"),
                         F.lit(key).alias("column_name"), F.col("k").cast("bigint").alias("violations"))]
    for c in required:
        rows.append(nulls.select(F.lit(table).alias("table_name"),
                                 F.lit("null_required").alias("check_name"),
                                 F.lit(c).alias("column_name"),
                                 F.col(f"r_{c}").cast("bigint").alias("violations")))
    out = dup
    for r in rows:
        out = out.unionByName(r)
    return out
