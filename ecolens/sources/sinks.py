"""File sinks and readers: cleaned JSON lines, per-hour CSV extracts, CSV exports.

CSV options are chosen for exact round trips: whitespace is never trimmed,
quotes are escaped by doubling, records may span lines, and null is an empty
field, which stays distinct from the quoted empty string.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ecolens import schemas
from ecolens.operators.cleaning import source_hour

NULL_FIELD = "\x01null\x01"  # what the reader puts for an unquoted empty field; no text
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

CSV_WRITE = {"header": "true", "quote": '"', "escape": '"', "nullValue": "",
             "emptyValue": '""', "ignoreLeadingWhiteSpace": "false",
             "ignoreTrailingWhiteSpace": "false", "timestampFormat": TIMESTAMP_FORMAT}
CSV_READ = {"header": "true", "quote": '"', "escape": '"', "nullValue": NULL_FIELD,
            "emptyValue": "", "multiLine": "true", "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false", "timestampFormat": TIMESTAMP_FORMAT,
            "mode": "FAILFAST"}


def hour_partitions(df: DataFrame, path_col: str = "file_path") -> DataFrame:
    """Adds ``year``, ``month``, ``day`` and ``hour`` of the source file's hour."""
    h = source_hour(path_col)
    return df.select("*", F.year(h).alias("year"), F.month(h).alias("month"),
                     F.dayofmonth(h).alias("day"), F.hour(h).alias("hour"))


def cleaned_json_sink(events: DataFrame, path: str) -> None:
    """Write cleaned events as JSON lines, one folder per source hour.

    ``events`` has ``file_path`` and the JSON text ``event``. An hour without an event gets no folder.
    """
    (hour_partitions(events).select("year", "month", "day", "hour", F.col("event").alias("value"))
     .write.mode("overwrite").partitionBy("year", "month", "day", "hour").text(path))


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", partition_by=()) -> None:
    w = df.write.mode(mode).options(**CSV_WRITE)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.csv(path)


def files_by_header(spark: SparkSession, path: str) -> list[list[str]]:
    """The CSV files under ``path``, one list of paths for each distinct header line."""
    lines = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv").text(path)
             .select("value", F.col("_metadata.file_path").alias("path"),
                     F.col("_metadata.file_block_start").alias("start"),
                     F.monotonically_increasing_id().alias("at"))
             .where(F.col("start") == 0))
    headers = lines.groupBy("path").agg(F.min_by("value", "at").alias("header"))
    return [r.paths for r in headers.groupBy("header").agg(F.sort_array(F.collect_list("path")).alias("paths"))
            .orderBy("header").collect()]


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None,
             recursive: bool = False) -> DataFrame:
    r = spark.read.options(**CSV_READ)
    if recursive:
        r = r.option("recursiveFileLookup", "true")
    if schema is not None:
        r = r.schema(schema)
    return r.csv(path)


def dimension_csv_export(actors: DataFrame, repos: DataFrame, path: str) -> None:
    """Write the whole actor and repo dimensions as CSV with a header."""
    write_csv(actors, f"{path}/actors")
    write_csv(repos, f"{path}/repos")


def monthly_event_export(events: DataFrame, path: str, start: str = "2015-01",
                         end: str = "2025-12") -> None:
    """One CSV shard (folder ``ym=yyyy-MM``) per month of ``[start, end]``.

    One scan and one range filter; rows without a time are left out.
    """
    lo = F.lit(f"{start}-01 00:00:00").cast("timestamp")
    hi = F.add_months(F.lit(f"{end}-01").cast("date"), 1).cast("timestamp")
    shards = (events.where((F.col("created_at") >= lo) & (F.col("created_at") < hi))
              .withColumn("ym", F.date_format("created_at", "yyyy-MM")))
    write_csv(shards, path, partition_by=("ym",))


def month_range_scan(spark: SparkSession, path: str, start: str | None = None,
                     end: str | None = None) -> DataFrame:
    """Rows of the monthly shards within an inclusive month range (open when None).

    The month is the partition column, so the bounds prune whole folders.
    """
    schema = StructType(schemas.REPO_EVENTS.fields + [StructField("ym", StringType())])
    df = read_csv(spark, path, schema)
    if start:
        df = df.where(F.col("ym") >= start)
    if end:
        df = df.where(F.col("ym") <= end)
    return df.select(*schemas.EVENT_COLUMNS)


# Headers of the graph bulk-import format: typed id columns and start/end/type markers.
ACTOR_ID_HEADER = "actor_id:ID(Actor)"
REPO_ID_HEADER = "repo_id:ID(Repo)"
EDGE_START_HEADER = ":START_ID(Actor)"
EDGE_END_HEADER = ":END_ID(Repo)"
EDGE_TYPE_HEADER = ":TYPE"


def graph_csv_export(spark: SparkSession, actors: DataFrame, repos: DataFrame, edges: DataFrame,
                     path: str, full: bool = False) -> None:
    """Write vertices and edges as bulk-import CSV under ``path``.

    ``actors/`` and ``repos/`` carry their own header. Edges are written as
    headerless parts under ``edges/`` with the header alone in
    ``edges_header/``, so a rerun of part of the export never leaves a stray
    header inside the data. ``full`` keeps every edge column, with start,
    end and type first.
    """
    write_csv(actors.select(F.col("actor_id").alias(ACTOR_ID_HEADER), "actor_login"), f"{path}/actors")
    write_csv(repos.select(F.col("repo_id").alias(REPO_ID_HEADER), "repo_name", "upstream_marks",
                           "created_at", "indexed"), f"{path}/repos")
    start, end = F.col("actor_id").alias(EDGE_START_HEADER), F.col("repo_id").alias(EDGE_END_HEADER)
    kind = F.col("edge_type").alias(EDGE_TYPE_HEADER)
    if full:
        rest = [c for c in edges.columns if c not in ("actor_id", "repo_id", "edge_type")]
        shaped = edges.select(start, end, kind, *rest)
    else:
        shaped = edges.select("event_id", start, end, "org_id", "org_login", "event_type",
                              "abnormal", "created_at", kind)
    shaped.write.mode("overwrite").options(**{**CSV_WRITE, "header": "false"}).csv(f"{path}/edges")
    header = ",".join(shaped.columns)
    spark.createDataFrame([(header,)], "value string").coalesce(1) \
        .write.mode("overwrite").text(f"{path}/edges_header")
