"""Parquet tables that change in one step.

New rows go to folders of their own. A small version file then names all folders that make
up the table, so readers see either the state before a change or the one after it, and a job
that stops midway leaves the table as it was. A version also records which stream batches it
holds, so a batch that is replayed is not added again.

A table may be partitioned by a column. Its folders are then
``<path>/<column>=<value>/part=<id>``, else ``<path>/part=<id>``. Folders that no version
needs any more stay on disk; delete old versions and their folders once nobody reads them.
One job at a time may change a table.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


class VersionedTable:
    """The table at ``path`` with the columns of ``schema``; ``by`` is a string column among them."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, by: str | None = None):
        self.spark, self.path, self.by = spark, path.rstrip("/"), by
        fields = [StructField(f.name, f.dataType) for f in schema.fields if f.name not in (by, "part")]
        self.columns = [*(f.name for f in fields), *([by] if by else [])]
        self.schema = StructType([*fields, *([StructField(by, StringType())] if by else []),
                                  StructField("part", StringType())])
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(self.path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _names(self, pattern: str) -> list[str]:
        """Paths below the table that match a pattern, relative to it."""
        found = self._files.globStatus(self._path(f"{self.path}/{pattern}")) or []
        depth = pattern.count("/") + 1
        return sorted("/".join(str(f.getPath().toString()).split("/")[-depth:]) for f in found)

    def version(self) -> dict:
        """The current version: its ``number``, its ``folders``, and the last batch of each stream."""
        names = self._names("_versions/*.json")
        if not names:
            return {"number": 0, "folders": [], "batches": {}}
        return json.loads("".join(r.value for r in self.spark.read.text(f"{self.path}/{names[-1]}").collect()))

    def _switch(self, old: dict, folders: list[str], batches: dict) -> None:
        new = {"number": old["number"] + 1, "folders": sorted(folders), "batches": batches}
        name = f"{self.path}/_versions/{new['number']:012d}.json"
        draft = self._path(f"{self.path}/_versions/{uuid.uuid4().hex}.draft")
        out = self._files.create(draft)
        out.write(json.dumps(new).encode())
        out.close()
        if self._files.exists(self._path(name)) or not self._files.rename(draft, self._path(name)):
            raise RuntimeError(f"another job has changed {self.path}")

    def read(self, folders: list[str] | None = None, with_part: bool = False) -> DataFrame:
        """The rows of the current version, or of some folders of it."""
        folders = self.version()["folders"] if folders is None else folders
        columns = [*self.columns, *(["part"] if with_part else [])]
        if not folders:
            return self.spark.createDataFrame([], self.schema).select(*columns)
        return (self.spark.read.schema(self.schema).option("basePath", self.path)
                .parquet(*(f"{self.path}/{f}" for f in folders)).select(*columns))

    def change(self, rows: DataFrame, remove: list[str] | None = None, batch: tuple[str, int] | None = None) -> None:
        """Add rows and take folders away, by default none, in one step.

        ``rows`` may read the table. ``batch`` names a stream and one of its batches.
        """
        old, part = self.version(), uuid.uuid4().hex[:16]
        (rows.select(*self.columns).withColumn("part", F.lit(part)).write.mode("append")
         .partitionBy(*([self.by] if self.by else []), "part").parquet(self.path))
        added = self._names(f"{self.by}=*/part={part}" if self.by else f"part={part}")
        kept = [f for f in old["folders"] if f not in set(remove or [])]
        self._switch(old, kept + added, old["batches"] | ({batch[0]: batch[1]} if batch else {}))

    def replace(self, rows: DataFrame) -> None:
        """Make ``rows`` the content of the table."""
        self.change(rows, self.version()["folders"])

    def holds(self, stream: str, batch: int) -> bool:
        """Whether the table has a batch of a stream already."""
        return self.version()["batches"].get(stream, -1) >= batch

    def folder(self, row) -> str:
        """The folder of a row that was read with its ``part``."""
        if not self.by:
            return f"part={row['part']}"
        value = "__HIVE_DEFAULT_PARTITION__" if row[self.by] is None else row[self.by]
        return f"{self.by}={value}/part={row['part']}"

    def compact(self, most: int = 8) -> None:
        """Join the folders of each partition that has more than ``most`` of them."""
        groups: dict[str, list[str]] = {}
        for f in self.version()["folders"]:
            groups.setdefault(f.rpartition("/")[0], []).append(f)
        scattered = [f for folders in groups.values() if len(folders) > most for f in folders]
        if scattered:
            rows = self.read(scattered)
            self.change(rows.repartition(self.by) if self.by else rows, scattered)
