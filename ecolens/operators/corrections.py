"""Archive hours that are published again: take back what the old file brought, add what the new one holds.

Two versioned tables lie under one folder. ``copies`` holds every valid event of every file, in
partitions by source hour, so that an event of a withdrawn file can still be taken from another
one. ``events`` is the event table: one row per id, the copy from the earliest line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ecolens import schemas
from ecolens.operators import cleaning as K
from ecolens.operators.warehouse import event_table, read_events, with_month
from ecolens.session import materialize
from ecolens.sources.versions import VersionedTable


def _with_hour(files: DataFrame) -> DataFrame:
    hour = F.date_format(K.source_hour("file_path"), "yyyy-MM-dd-HH")
    return files.withColumn("source_hour", F.coalesce(hour, F.lit("unknown")))


def _folders(table: VersionedTable, rows: DataFrame) -> list[str]:
    """The folders that hold ``rows``, which were read with their part."""
    return [table.folder(r) for r in rows.select(table.by, "part").distinct().collect()]


def replace_files(spark: SparkSession, lines: DataFrame, files: DataFrame, out: str) -> DataFrame:
    """Make ``lines`` the whole content of the archive ``files``; returns the event table.

    ``files`` lists paths in ``file_path``; a file without lines is withdrawn. Other files stay
    as they are. Only folders with events that change are written anew, and doing the same again
    changes nothing. Each table changes in one step, the events first: a job that stops
    in between finds the same work when it runs again.
    """
    files = _with_hour(files.select("file_path").distinct())
    facts = _with_hour(K.event_fact(lines.join(files, "file_path", "left_semi")).where(F.col("id").isNotNull()))
    new = materialize(facts, "new-copies")
    copies, events = VersionedTable(spark, f"{out}/copies", facts.schema, "source_hour"), event_table(spark, f"{out}/events")
    keys = ["source_hour", "file_path"]
    old = copies.read(with_part=True).join(files, keys, "left_semi")

    touched = materialize(old.select("id").unionByName(new.select("id")).distinct(), "touched-ids")
    others = copies.read().join(touched, "id", "left_semi").join(files, keys, "left_anti")
    winners = with_month(K.first_copy_per_id(others.unionByName(new)))
    row = lambda name: F.struct(*schemas.EVENT_COLUMNS).alias(name)
    stored = (events.read(with_part=True).join(touched, "id", "left_semi")
              .select("id", "event_month", "part", row("was")))
    changed = materialize(winners.select("id", row("now")).join(stored, "id", "full")
                          .where(~F.col("now").eqNullSafe(F.col("was"))), "changed-events")
    if not changed.isEmpty():
        rewritten = _folders(events, changed.where(F.col("was").isNotNull()))
        kept = events.read(rewritten).join(changed.select("id"), "id", "left_anti")
        events.change(kept.unionByName(with_month(changed.where(F.col("now").isNotNull()).select("now.*"))), rewritten)

    place = [*keys, "line_no", "id"]
    same = old.select(*copies.columns).exceptAll(new.select(*copies.columns)).isEmpty() and old.count() == new.count()
    if not same:
        replaced = _folders(copies, old)
        copies.change(copies.read(replaced).join(files, keys, "left_anti").unionByName(new).sortWithinPartitions(*place),
                      replaced)
    return read_events(spark, f"{out}/events")
