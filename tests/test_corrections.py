"""Archive files that are published again, and stars that arrive in any order."""

from __future__ import annotations

import json

import pytest
from pyspark.sql.types import StructType

from ecolens import schemas
from ecolens.operators.corrections import replace_files
from ecolens.operators.warehouse import event_table
from ecolens.sources.versions import VersionedTable


def path(hour):
    return f"2025/01/01/2025-01-01-{hour}.json.gz"


def lines(spark, *events):
    """Archive lines made up for these tests, from (hour, line number, event id, login)."""
    rows = [(path(h), n, json.dumps({
        "id": str(i), "type": "WatchEvent", "actor": {"id": 7, "login": login}, "repo": {"id": 8, "name": "a/b"},
        "payload": {}, "created_at": "2025-01-01T00:30:00Z"})) for h, n, i, login in events]
    return spark.createDataFrame(rows, schemas.ARCHIVE_LINES)


def files(spark, *hours):
    return spark.createDataFrame([(path(h),) for h in hours], "file_path string")


def logins(table):
    return {r.id: r.actor_login for r in table.collect()}


def test_a_new_file_version_takes_back_what_only_the_old_one_held(spark, tmp_path, monkeypatch):
    out = str(tmp_path)
    first = lines(spark, (1, 1, 100, "old"), (1, 2, 101, "old"), (1, 3, 102, "old"), (2, 1, 101, "other"), (2, 2, 103, "other"))
    assert logins(replace_files(spark, first, files(spark, 1, 2), out)) == {
        100: "old", 101: "old", 102: "old", 103: "other"}
    again = lines(spark, (1, 1, 102, "new"), (1, 2, 104, "new"))
    want = {101: "other", 102: "new", 103: "other", 104: "new"}

    change, stopped = VersionedTable.change, []

    def stop_at_copies(self, *args, **kw):
        if self.path.endswith("copies"):
            stopped.append(self.path)
            raise KeyboardInterrupt
        return change(self, *args, **kw)

    with monkeypatch.context() as m:
        m.setattr(VersionedTable, "change", stop_at_copies)
        with pytest.raises(KeyboardInterrupt):
            replace_files(spark, again, files(spark, 1), out)
    assert stopped
    events = event_table(spark, f"{out}/events")
    assert logins(events.read()) == want                       # the event table had changed in one step
    for _ in range(2):                                         # finishing the work, then doing it once more
        assert logins(replace_files(spark, again, files(spark, 1), out)) == want
    assert events.version()["number"] == 2
    empty = lines(spark, (1, 1, 1, "x")).limit(0)
    assert logins(replace_files(spark, empty, files(spark, 1), out)) == {101: "other", 103: "other"}
    assert logins(replace_files(spark, empty, files(spark, 2), out)) == {}
