"""The hourly event archive: scanning lines by date range and finding absent hours.

Archive files are named ``YYYY/MM/DD/YYYY-MM-DD-H.json.gz`` with an unpadded
hour. Lines are held as ``(file_path, line_no, line)`` rows; raw gzip text
files can be brought to that shape with :func:`read_archive_folder`.
"""

from __future__ import annotations

import datetime as _dt
import gzip
import io
import zlib

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ecolens.operators.cleaning import source_hour
from ecolens.session import ship_package


def _day(value: str | _dt.date) -> _dt.date:
    return value if isinstance(value, _dt.date) else _dt.date.fromisoformat(value)


def archive_scan(lines: DataFrame, start: str, end: str) -> DataFrame:
    """Lines whose file names an hour within the inclusive date range.

    Nothing is parsed or dropped. The range is also stated on the path
    text, which sorts by date, so the Parquet scan can skip row groups by
    their ``file_path`` statistics before the exact hour test.
    """
    lo, hi = _day(start), _day(end) + _dt.timedelta(days=1)
    return (lines.where((F.col("file_path") >= lo.strftime("%Y/%m/%d/"))
                        & (F.col("file_path") < hi.strftime("%Y/%m/%d/")))
            .select("file_path", "line_no", "line", source_hour("file_path").alias("source_hour"))
            .where((F.col("source_hour") >= F.lit(lo.isoformat()).cast("timestamp"))
                   & (F.col("source_hour") < F.lit(hi.isoformat()).cast("timestamp"))))


def hour_path(hour) -> F.Column:
    """Relative archive path of an hour: ``YYYY/MM/DD/YYYY-MM-DD-H.json.gz``."""
    return F.concat(F.date_format(hour, "yyyy/MM/dd/yyyy-MM-dd-"),
                    F.hour(hour).cast("string"), F.lit(".json.gz"))


def archive_missing_hours(spark: SparkSession, files: DataFrame, start: str, end: str,
                          base_url: str = "") -> DataFrame:
    """Hours of the inclusive date range that the archive listing lacks.

    ``url`` is ``base_url`` followed by the file name, for a downloader.
    """
    lo, hi = _day(start), _day(end)
    hours = spark.range(1).select(F.explode(F.sequence(
        F.lit(f"{lo.isoformat()} 00:00:00").cast("timestamp"),
        F.lit(f"{hi.isoformat()} 23:00:00").cast("timestamp"),
        F.expr("INTERVAL 1 HOUR"))).alias("hour_start"))
    named = hours.select("hour_start", hour_path("hour_start").alias("rel_path"))
    return (named.join(files.select(F.col("file_path").alias("rel_path")), "rel_path", "left_anti")
            .select("hour_start", "rel_path",
                    F.concat(F.lit(base_url), F.element_at(F.split("rel_path", "/"), -1)).alias("url")))


def _open_files(max_chars: int = 1 << 21):
    """A task function that turns gzip files into lines, or one row with the error of a broken file."""
    def lines_of(content: bytes):
        if not content:
            raise EOFError("the file is empty")
        with gzip.open(io.BytesIO(content)) as whole:       # reads to the end, so that checksums are tested
            while whole.read(1 << 20):
                pass
        with gzip.open(io.BytesIO(content)) as text:
            for number, line in enumerate(text, 1):
                yield number, line.removesuffix(b"\n").decode("utf-8", "replace")

    def run(batches):
        columns = ["file_path", "line_no", "line", "error"]
        for pdf in batches:
            for path, content in zip(pdf["file_path"], pdf["content"]):
                rows, chars = [], 0
                try:
                    for number, line in lines_of(content):
                        rows.append((path, number, line, None))
                        chars += len(line) + 50
                        if chars > max_chars:
                            yield pd.DataFrame(rows, columns=columns)
                            rows, chars = [], 0
                except (OSError, EOFError, zlib.error) as error:
                    rows = [(path, 0, None, str(error) or type(error).__name__)]
                if rows:
                    yield pd.DataFrame(rows, columns=columns)
    return run


def open_archive_files(files: DataFrame) -> DataFrame:
    """``(file_path, line_no, line, error)`` of gzip files held as ``(file_path, content)`` rows.

    A sound file gives one row per line, split at line feeds only. A file that is
    empty, not gzip, cut short or fails a checksum gives a single row with its
    ``error`` and no line. Spark has no expression that unpacks gzip, so tasks do it
    in Python; a file is tested whole before its first line leaves the task, and
    lines are passed on a few megabytes at a time.
    """
    ship_package(files.sparkSession)
    files.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "16m")
    return (files.select("file_path", "content")
            .mapInPandas(_open_files(), "file_path string, line_no bigint, line string, error string"))


def _hours(period: str) -> tuple[str, str]:
    """First and last hour of a year, month, day or hour such as ``2025``, ``2025-01``, ``2025-01-31`` or ``2025-01-31-7``."""
    parts = [int(p) for p in period.split("-")]
    first = _dt.datetime(*(parts + [1, 1, 0][len(parts) - 1:]))
    if len(parts) == 1:
        following = first.replace(year=first.year + 1)
    elif len(parts) == 2:
        following = (first + _dt.timedelta(days=31)).replace(day=1)
    else:
        following = first + (_dt.timedelta(days=1) if len(parts) == 3 else _dt.timedelta(hours=1))
    return first.isoformat(), (following - _dt.timedelta(hours=1)).isoformat()


def read_archive_folder(spark: SparkSession, root: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """``(file_path, line_no, line, error)`` of the gzip files in an archive folder.

    ``start`` and ``end`` each name a year, month, day or hour; both are included. With ``start`` alone
    that period is read, and without either the whole folder. Files outside are listed but
    never opened. Paths are relative to ``root``. A broken file gives one row with its error, while
    the others load, as in :func:`open_archive_files`. A gzip file cannot be split, so one task
    reads it, and numbering its lines needs no shuffle.
    """
    name = F.col("_metadata.file_path")
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.json.gz").load(root))
    if start or end:
        hour = source_hour(name)
        if start:
            files = files.where(hour >= F.lit(_hours(start)[0]).cast("timestamp"))
        files = files.where(hour <= F.lit(_hours(end or start)[1]).cast("timestamp"))
    return open_archive_files(files.select(
        F.regexp_extract(name, r"(\d{4}/\d{2}/\d{2}/[^/]+)$", 1).alias("file_path"), "content"))
