"""Tables that change by versions: a stop midway loses nothing, and replays add nothing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ecolens.sources.versions import VersionedTable

SCHEMA = "id long, created_at timestamp, _hour timestamp, _line long"


def batch(spark, *rows):
    """Events as (id, month of the event, hour of the file)."""
    df = spark.createDataFrame(rows, "id long, month string, hour int")
    return df.select("id", F.to_timestamp(F.concat("month", F.lit("-05"))).alias("created_at"),
                     F.make_timestamp(F.lit(2025), F.lit(1), F.lit(1), "hour", F.lit(0), F.lit(0)).alias("_hour"),
                     F.lit(1).cast("long").alias("_line"))


def rows(t):
    return sorted((r.id, r.event_month, r._hour.hour) for r in t.read().collect())


def test_two_jobs_cannot_both_change_a_version(spark, tmp_path):
    t = VersionedTable(spark, str(tmp_path / "t"), spark.range(1).schema)
    assert t.read().count() == 0
    old = t.version()
    t.replace(spark.range(3))
    with pytest.raises(RuntimeError, match="another job"):
        t._switch(old, [], {})
    t.replace(t.read().where("id > 0"))
    assert sorted(r.id for r in t.read().collect()) == [1, 2]
