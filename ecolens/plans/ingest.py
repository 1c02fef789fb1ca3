"""Archive ingest and warehouse maintenance jobs.

Raw archive lines become cleaned events, the twelve-column event fact table
and actor and repo dimensions; file sinks write cleaned JSON, per-hour CSV
extracts and CSV exports; merges fold new archive hours into the warehouse.
Jobs that write take an output folder; when none is given they use a new
folder under the shared checkpoint folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ecolens import schemas
from ecolens.functions import columns as C
from ecolens.operators import cleaning as K
from ecolens.operators import membership as M
from ecolens.operators import warehouse as W
from ecolens.plans.ranking import rank_repos
from ecolens.session import work_dir
from ecolens.sources import archive as A
from ecolens.sources import sinks as S
from ecolens.sources.tables import Warehouse

LOAD_TIME = "2025-01-03 00:00:00"


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).archive_lines


def archive_scan(spark: SparkSession, root: str, start: str = "2025-01-01",
                 end: str = "2025-01-02") -> DataFrame:
    """Archive lines of an inclusive date range with their source hour."""
    return A.archive_scan(_lines(spark, root), start, end)


def archive_text_scan(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The lines of all sound compressed archive files.

    Writes the opened files under ``out``: ``broken=false`` holds the lines, and
    ``broken=true`` the path and error of each file that could not be read.
    """
    out = out or work_dir(spark, "archive-text")
    opened = A.open_archive_files(Warehouse(spark, root).archive_blobs)
    (opened.withColumn("broken", F.col("error").isNotNull())
     .write.mode("overwrite").partitionBy("broken").parquet(out))
    stored = spark.read.schema("file_path string, line_no bigint, line string, error string, broken boolean")
    return stored.parquet(out).where(~F.col("broken")).select("file_path", "line_no", "line")


def compressed_archive_cleaning(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Clean the compressed archive into JSON lines that keep every field; report the fields written.

    Events go to ``out/events`` with one folder per source hour, the opened archive
    and its broken files to ``out/text``.
    """
    out = out or work_dir(spark, "cleaned-archive")
    S.cleaned_json_sink(K.whole_events(archive_text_scan(spark, root, f"{out}/text")), f"{out}/events")
    written = spark.read.schema("value string").option("lineSep", "\n").text(f"{out}/events")
    return K.event_fields(written, "value")


def archive_missing_hours(spark: SparkSession, root: str, start: str = "2025-01-01",
                          end: str = "2025-01-02", base_url: str = "") -> DataFrame:
    """Hours of a date range that the archive does not hold."""
    return A.archive_missing_hours(spark, Warehouse(spark, root).archive_files, start, end, base_url)


def archive_file_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per archive file: lines read, malformed, kept and dropped, with a status."""
    w = Warehouse(spark, root)
    return K.file_audit(w.archive_lines, w.archive_files)


def clean_events(spark: SparkSession, root: str) -> DataFrame:
    """Valid archive events with actor login and repo name lifted."""
    return K.clean_events(_lines(spark, root))


def event_fact(spark: SparkSession, root: str) -> DataFrame:
    """Kept archive events flattened to the event fact layout."""
    return K.event_fact(_lines(spark, root))


def extract_actors(spark: SparkSession, root: str) -> DataFrame:
    """One actor per id with its latest login."""
    return K.extract_actors(K.clean_events(_lines(spark, root)))


def extract_repos(spark: SparkSession, root: str) -> DataFrame:
    """One repo per id with its latest name."""
    return K.extract_repos(K.clean_events(_lines(spark, root)))


def extract_interactions(spark: SparkSession, root: str) -> DataFrame:
    """Actor-repo interactions, duplicates kept."""
    return K.extract_interactions(K.clean_events(_lines(spark, root)))


def ingest_lines(spark: SparkSession, lines: DataFrame, out: str) -> DataFrame:
    """Batch ingest: events partitioned by month, actor and repo dimensions and the
    per-file audit, all under ``out``. Overwrites, so a rerun changes nothing."""
    cleaned = K.clean_events(lines)
    W.write_events(K.first_copy_per_id(K.event_fact(lines)), f"{out}/events")
    K.extract_actors(cleaned).write.mode("overwrite").parquet(f"{out}/actors")
    K.extract_repos(cleaned).write.mode("overwrite").parquet(f"{out}/repos")
    K.file_audit(lines).write.mode("overwrite").parquet(f"{out}/audit")
    return W.read_events(spark, f"{out}/events")


def archive_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Archive lines to the event table (one row per id) plus dimensions."""
    return ingest_lines(spark, _lines(spark, root), out or work_dir(spark, "ingest"))


def cleaned_json_sink(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Cleaned events as JSON lines per source hour; returns counts read back per hour."""
    out = out or work_dir(spark, "cleaned")
    S.cleaned_json_sink(K.whole_events(_lines(spark, root)), out)
    back = spark.read.schema("id string, year int, month int, day int, hour int").json(out)
    hour = F.make_timestamp("year", "month", "day", "hour", F.lit(0), F.lit(0))
    return (back.groupBy(hour.alias("source_hour"))
            .agg(F.count("*").alias("events"), F.countDistinct("id").alias("distinct_ids")))


def structured_csv(spark: SparkSession, lines: DataFrame, out: str) -> None:
    """Per source hour: actors, repos and interactions as CSV under ``out``.

    Partitioned by ``date`` and ``hour``; dynamic partition overwrite
    replaces only the hours being written.
    """
    cleaned = K.clean_events(lines).withColumn("src", K.source_hour("file_path"))
    interactions = (cleaned.where(C.truthy_id("actor_id") & C.truthy_id("repo_id")
                                  & C.truthy_text("event_type") & F.col("created_at").isNotNull())
                    .select("src", "actor_id", "repo_id", "event_type", "created_at"))
    parts = {"actors": K._latest(cleaned, "actor_id", "actor_login", ("src",)),
             "repos": K._latest(cleaned, "repo_id", "repo_name", ("src",)),
             "events": interactions}
    for kind, df in parts.items():
        shaped = df.select(F.date_format("src", "yyyy-MM-dd").alias("date"),
                           F.hour("src").alias("hour"), *[c for c in df.columns if c != "src"])
        (shaped.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .options(**S.CSV_WRITE).partitionBy("date", "hour").csv(f"{out}/{kind}"))


def structured_csv_sink(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per-hour CSV extracts; returns ``(kind, source_hour, row_count)`` read back."""
    out = out or work_dir(spark, "extracts")
    structured_csv(spark, _lines(spark, root), out)
    counts = []
    for kind in ("actors", "repos", "events"):
        back = S.read_csv(spark, f"{out}/{kind}").select("date", "hour")
        hour = (F.col("date").cast("timestamp") + F.make_interval(hours=F.col("hour").cast("int")))
        counts.append(back.groupBy(hour.alias("source_hour")).count()
                      .select(F.lit(kind).alias("kind"), "source_hour",
                              F.col("count").alias("row_count")))
    return counts[0].unionByName(counts[1]).unionByName(counts[2])


def load_event_csv(spark: SparkSession, csv_root: str, target: str, mode: str = "append",
                   dry_run: bool = False) -> DataFrame:
    """Load every CSV under ``csv_root`` into the typed event table at ``target``.

    Columns are matched by header name; event columns the files lack are
    null. ``mode`` is 'append' or 'overwrite'. A dry run returns the files
    and loads nothing.
    """
    if dry_run:
        files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
                 .option("pathGlobFilter", "*.csv").load(csv_root).select("path"))
        return files.orderBy("path")
    loaded = None
    for paths in S.files_by_header(spark, csv_root):
        raw = S.read_csv(spark, paths)
        cols = [(F.col(f.name) if f.name in raw.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                for f in schemas.REPO_EVENTS.fields]
        if "created_at" in raw.columns:
            cols[-1] = F.to_timestamp("created_at", S.TIMESTAMP_FORMAT).alias("created_at")
        part = raw.select(*cols)
        loaded = part if loaded is None else loaded.unionByName(part)
    if loaded is None:
        loaded = spark.createDataFrame([], schemas.REPO_EVENTS)
    loaded.write.mode(mode).parquet(target)
    return spark.read.parquet(target)


def table_bulk_load(spark: SparkSession, root: str, mode: str = "overwrite",
                    dry_run: bool = False) -> DataFrame:
    """Write the per-hour extracts, then load their ``events/`` CSVs into a typed table."""
    extracts = work_dir(spark, "extracts")
    structured_csv(spark, _lines(spark, root), extracts)
    return load_event_csv(spark, f"{extracts}/events", work_dir(spark, "loaded"), mode, dry_run)


def actor_dimension_upsert(spark: SparkSession, root: str, load_time: str = LOAD_TIME,
                           table: str | None = None) -> DataFrame:
    """Merge archive actors into the actor dimension, rewritten in place at ``table``."""
    w = Warehouse(spark, root)
    table = table or work_dir(spark, "actors")
    W.rewrite_table(spark, w.actors, table)
    new = K.extract_actors(K.clean_events(w.archive_lines))
    return W.rewrite_table(spark, W.upsert_actors(spark.read.parquet(table), new, load_time), table)


def repo_dimension_upsert(spark: SparkSession, root: str, load_time: str = LOAD_TIME,
                          table: str | None = None) -> DataFrame:
    """Merge archive repos into the repo dimension, rewritten in place at ``table``."""
    w = Warehouse(spark, root)
    table = table or work_dir(spark, "repos")
    W.rewrite_table(spark, w.repos, table)
    new = K.extract_repos(K.clean_events(w.archive_lines))
    return W.rewrite_table(spark, W.upsert_repos(spark.read.parquet(table), new, load_time), table)


def event_fact_merge(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Stored events plus newly ingested archive events, one row per id."""
    w = Warehouse(spark, root)
    table = table or work_dir(spark, "events")
    W.write_events(w.repo_events.dropDuplicates(["id"]), table)
    new = K.first_copy_per_id(K.event_fact(w.archive_lines))
    return W.merge_events(spark, table, new)


def dimension_csv_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Export actors and repos as CSV; returns repos read back from the files."""
    w = Warehouse(spark, root)
    out = out or work_dir(spark, "dimensions")
    S.dimension_csv_export(w.actors, w.repos, out)
    return S.read_csv(spark, f"{out}/repos", schemas.REPOS)


def monthly_event_export(spark: SparkSession, root: str, start: str = "2015-01",
                         end: str = "2025-12", out: str | None = None) -> DataFrame:
    """One CSV shard per month; returns ``(ym, row_count, distinct_ids)`` read back."""
    out = out or work_dir(spark, "months")
    S.monthly_event_export(Warehouse(spark, root).repo_events, out, start, end)
    shards = S.read_csv(spark, out, StructType(schemas.REPO_EVENTS.fields
                                               + [StructField("ym", StringType())]))
    return shards.groupBy("ym").agg(F.count("*").alias("row_count"),
                                    F.countDistinct("id").alias("distinct_ids"))


def month_range_scan(spark: SparkSession, root: str, start: str | None = "2024-03",
                     end: str | None = "2024-06") -> DataFrame:
    """Export the monthly shards, then read those of an inclusive month range."""
    out = work_dir(spark, "months")
    S.monthly_event_export(Warehouse(spark, root).repo_events, out)
    return S.month_range_scan(spark, out, start, end)


def archive_to_ranking(spark: SparkSession, root: str, as_of: str = LOAD_TIME,
                       out: str | None = None) -> DataFrame:
    """End to end: merge new archive hours into events and repos, then rank.

    The merged event table, the upserted repo dimension and the ranking are
    each written as tables under ``out``.
    """
    w = Warehouse(spark, root)
    out = out or work_dir(spark, "refresh")
    event_fact_merge(spark, root, f"{out}/events")
    events = W.read_events(spark, f"{out}/events", keep_month=True)
    repos = repo_dimension_upsert(spark, root, as_of, f"{out}/repos")
    ranking = rank_repos(events, repos, M.name_list(spark, w.ecosystems), w.bot_list, "log", as_of)
    ranking.write.mode("overwrite").parquet(f"{out}/ranking")
    return spark.read.parquet(f"{out}/ranking")
