"""Archive cleaning, sinks and warehouse merges against reference SQL and round trips."""

from __future__ import annotations

import gzip
import json
import zlib

import pytest
from helpers import data_root, duck, same_rows

from ecolens.operators import cleaning as K
from ecolens.plans import ingest as P
from ecolens.plans import ingest_sql as S
from ecolens.sources.archive import open_archive_files, read_archive_folder
from ecolens.sources.tables import Warehouse


def _json_norm(rows, idx):
    """Payload text compared as parsed JSON (escapes may be kept or decoded)."""
    if idx is None:
        return rows
    return [tuple(json.dumps(json.loads(v), sort_keys=True) if i == idx and v is not None else v
                  for i, v in enumerate(r)) for r in rows]


CASES = [
    ("archive_scan", S.ARCHIVE_SCAN, None),
    ("archive_missing_hours", S.ARCHIVE_MISSING_HOURS, None),
    ("archive_file_audit", S.ARCHIVE_FILE_AUDIT, None),
    ("clean_events", S.CLEAN_EVENTS, 11),
    ("event_fact", S.EVENT_FACT, 10),
    ("archive_ingest", S.ARCHIVE_INGEST, 8),
    ("extract_actors", S.EXTRACT_ACTORS, None),
    ("extract_repos", S.EXTRACT_REPOS, None),
    ("extract_interactions", S.EXTRACT_INTERACTIONS, None),
    ("event_fact_merge", S.EVENT_FACT_MERGE, 8),
    ("actor_dimension_upsert", S.ACTOR_DIMENSION_UPSERT, None),
    ("repo_dimension_upsert", S.REPO_DIMENSION_UPSERT, None),
    ("monthly_event_export", S.MONTHLY_EVENT_EXPORT, None),
    ("month_range_scan", S.MONTH_RANGE_SCAN, None),
    ("dimension_csv_export", S.DIMENSION_CSV_EXPORT, None),
]


@pytest.mark.parametrize("name,sql,payload", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, name, sql, payload, folder):
    root = f"{data_root()}/{folder}"
    df = getattr(P, name)(spark, root)
    want = duck(root).sql(sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in want.columns]
    same_rows(_json_norm(df.collect(), payload), _json_norm(want.fetchall(), payload))


def test_cleaned_json_sink_counts_per_hour(spark, odd):
    got = {r.source_hour: (r.events, r.distinct_ids) for r in P.cleaned_json_sink(spark, odd).collect()}
    want = duck(odd).sql(S._PARSED + """
        SELECT source_hour AT TIME ZONE 'UTC', count(*), count(DISTINCT id) FROM kept GROUP BY 1""")
    assert got == {h: (a, b) for h, a, b in want.fetchall()}


def test_structured_csv_rows_per_hour(spark, odd):
    got = {(r.kind, r.source_hour): r.row_count for r in P.structured_csv_sink(spark, odd).collect()}
    events = duck(odd).sql(S._PARSED + """
        SELECT source_hour AT TIME ZONE 'UTC', count(*) FROM kept
        WHERE actor_id IS NOT NULL AND actor_id <> 0 AND repo_id IS NOT NULL AND repo_id <> 0
          AND event_type IS NOT NULL AND event_type <> '' AND created_at IS NOT NULL GROUP BY 1""")
    for h, n in events.fetchall():
        assert got[("events", h)] == n


def test_bulk_load_fills_absent_columns(spark, odd):
    loaded = P.table_bulk_load(spark, odd)
    assert loaded.where("id IS NOT NULL OR payload IS NOT NULL").count() == 0
    assert loaded.count() == P.extract_interactions(spark, odd).count()
    files = P.table_bulk_load(spark, odd, dry_run=True).collect()
    assert files and all(r.path.endswith(".csv") for r in files)


def test_ingest_rerun_is_unchanged(spark, odd, tmp_path):
    out = str(tmp_path / "ingest")
    first = sorted(P.archive_ingest(spark, odd, out).collect())
    assert sorted(P.archive_ingest(spark, odd, out).collect()) == first


def test_dimension_export_round_trips_exactly(spark, odd):
    back = P.dimension_csv_export(spark, odd)
    stored = Warehouse(spark, odd).repos
    assert back.exceptAll(stored).count() == 0 and stored.exceptAll(back).count() == 0


def test_ranking_after_refresh(spark, odd):
    ranked = P.archive_to_ranking(spark, odd).collect()
    assert ranked and all(r.rn <= 10 and r.score >= 0 for r in ranked)


def test_read_raw_gzip_archive(spark, tmp_path):
    from ecolens.operators.cleaning import clean_events
    day = tmp_path / "2025" / "01" / "01"
    day.mkdir(parents=True)
    # Made-up events for the test: one valid, one truncated, one blank line.
    good = ('{"id":"7","type":"WatchEvent","actor":{"id":1,"login":"a"},'
            '"repo":{"id":2,"name":"o/r"},"payload":{},"created_at":"2025-01-01T10:00:00Z"}')
    with gzip.open(day / "2025-01-01-10.json.gz", "wt") as f:
        f.write(good + "\n" + good[:30] + "\n\n")
    with open(day / "2025-01-01-2.json.gz", "wb") as f:
        f.write(gzip.compress((good.replace('"7"', '"8"') + "\n").encode()))
    lines = read_archive_folder(spark, str(tmp_path)).drop("error")
    got = sorted((r.file_path, r.line_no) for r in lines.collect())
    assert got == [("2025/01/01/2025-01-01-10.json.gz", 1), ("2025/01/01/2025-01-01-10.json.gz", 2),
                   ("2025/01/01/2025-01-01-10.json.gz", 3), ("2025/01/01/2025-01-01-2.json.gz", 1)]
    assert sorted(r.id for r in clean_events(lines).collect()) == [7, 8]


def test_rewriting_an_hour_replaces_only_that_hour(spark, odd, tmp_path):
    from pyspark.sql import functions as F

    from ecolens.sources import sinks as SK
    out = str(tmp_path / "x")
    lines = Warehouse(spark, odd).archive_lines
    P.structured_csv(spark, lines, out)
    before = {(r.date, r.hour): r["count"] for r in
              SK.read_csv(spark, f"{out}/events").groupBy("date", "hour").count().collect()}
    one = "2025/01/01/2025-01-01-0.json.gz"
    P.structured_csv(spark, lines.where(F.col("file_path") == one).limit(5), out)
    after = {(r.date, r.hour): r["count"] for r in
             SK.read_csv(spark, f"{out}/events").groupBy("date", "hour").count().collect()}
    changed = {k for k in before if before[k] != after.get(k)}
    import datetime
    hour0 = (datetime.date(2025, 1, 1), 0)
    assert changed == {hour0} and after[hour0] <= 5


def test_compressed_files_give_lines_and_broken_ones_are_reported(spark):
    text = b'{"a":1}\r\n\n  x\xe2\x80\xa8y\nlast'
    packed = gzip.compress(text)
    wrong_sum = packed[:-8] + bytes(4) + packed[-4:]
    files = {"sound": packed, "joined": gzip.compress(b"one\ntw") + gzip.compress(b"o\n"), "no text": gzip.compress(b""),
             "empty": b"", "plain": text, "short": gzip.compress(text * 50)[:-20], "checksum": wrong_sum}
    rows = open_archive_files(spark.createDataFrame([(k, bytearray(v)) for k, v in files.items()],
                                                    "file_path string, content binary")).collect()
    assert {r.file_path for r in rows if r.error} == {"empty", "plain", "short", "checksum"}
    lines = {(r.file_path, r.line_no): r.line for r in rows if not r.error}
    assert lines == {("sound", 1): '{"a":1}\r', ("sound", 2): "", ("sound", 3): "  x\u2028y", ("sound", 4): "last",
                     ("joined", 1): "one", ("joined", 2): "two"}


def test_archive_text_equals_plain_unpacking(spark, odd, tmp_path):
    got = {(r.file_path, r.line_no, r.line) for r in P.archive_text_scan(spark, odd, str(tmp_path)).collect()}
    want, broken = set(), set()
    for path, content in duck(odd).sql(f"FROM read_parquet('{odd}/archive_blobs.parquet')").fetchall():
        try:
            lines = gzip.decompress(content).decode().split("\n") if content else 1 / 0
            want |= {(path, i, line) for i, line in enumerate(lines, 1) if i < len(lines) or line}
        except (OSError, EOFError, zlib.error, ZeroDivisionError):
            broken.add(path)
    assert got == want
    assert {r.file_path for r in spark.read.parquet(str(tmp_path)).where("broken = 'true'").collect()} == broken


def test_whole_events_keep_every_field(spark):
    # A made-up event with keys that the event tables do not know.
    event = {"id": "7", "type": "WatchEvent", "actor": {"login": "ann", "gravatar_id": "", "new": [1, None]},
             "repo": {"id": 1, "name": None}, "payload": {}, "extra": {"deep": {"x": None}}, "n": 1.25, "none": None}
    lines = spark.createDataFrame([("f", 1, json.dumps(event)), ("f", 2, "{broken")],
                                  "file_path string, line_no long, line string")
    written = K.whole_events(lines)
    del event["actor"]["gravatar_id"]
    assert [json.loads(r.event) for r in written.collect()] == [event | {"actor_login": "ann", "repo_name": None}]
    fields = {(r.parent, r.field): (r.event_type, r.events, r.nulls, r.kinds) for r in K.event_fields(written).collect()}
    assert fields["", "none"] == ("WatchEvent", 1, 1, ["null"])
    assert fields["actor", "new"] == ("WatchEvent", 1, 0, ["array"])
    assert fields["", "n"][3] == ["number"] and ("deep", "x") not in fields and len(fields) == 15


def test_cleaning_keeps_repeated_keys_and_long_numbers(spark):
    # Made-up lines: repeated keys at every level, numbers beyond 64 bits, and one in single quotes.
    digits = "1234567890" * 5
    line = ('{"id":"1","type":"WatchEvent","type":"ForkEvent", "actor":{"gravatar_id" : null,"login":"a","x":"gravatar_id",'
            '"y":{"gravatar_id":""}},"repo":{"name":"r\\u0041","name":"b\\"c"},"payload":{"k":1,"k":' + digits
            + ',"e":1e400,"d":0.10000000000000000000001},"via":1,"via":null}')
    lines = spark.createDataFrame([("f", 1, line), ("f", 2, line.replace('"', "'"))], "file_path string, line_no long, line string")
    written = K.whole_events(lines)
    assert [r.event for r in written.where("event like '%ForkEvent%'").collect()] == [
        line.replace(", \"actor", ",\"actor").replace('"gravatar_id" : null,', "")[:-1]
        + ',"actor_login":"a","repo_name":"b\\"c"}']
    fields = {(r.parent, r.field): (r.event_type, r.events, r.nulls, r.kinds) for r in K.event_fields(written).collect()}
    assert fields["", "via"] == ("ForkEvent", 1, 1, ["null", "number"])
    assert fields["payload", "k"] == ("ForkEvent", 1, 0, ["number"]) and fields["payload", "e"][3] == ["number"]


def test_bulk_load_matches_columns_by_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text("actor_id,repo_id\n1,2\n")
    (tmp_path / "b.csv").write_text("repo_id,event_type,actor_id\n2,PushEvent,1\n")
    loaded = P.load_event_csv(spark, str(tmp_path), str(tmp_path / "table"))
    assert {(r.actor_id, r.repo_id, r.event_type) for r in loaded.collect()} == {(1, 2, None), (1, 2, "PushEvent")}


def test_an_archive_folder_is_read_by_year_month_day_hour_or_range(spark, tmp_path):
    hours = ["2023-12-31-23", "2024-01-31-7", "2024-02-01-0", "2024-02-01-13", "2024-02-29-5", "2025-01-01-0"]
    for hour in hours:
        day = tmp_path / hour[:10].replace("-", "/")
        day.mkdir(parents=True, exist_ok=True)
        (day / f"{hour}.json.gz").write_bytes(b"broken" if hour == "2024-02-01-13" else gzip.compress(b"a\nb\n"))

    def read(*period):
        rows = read_archive_folder(spark, str(tmp_path), *period).collect()
        assert {r.file_path[11:-8] for r in rows if r.error} <= {"2024-02-01-13"}
        assert {(r.line_no, r.line) for r in rows if not r.error} <= {(1, "a"), (2, "b")}
        return sorted({r.file_path[11:-8] for r in rows})

    assert read() == sorted(hours)
    assert read("2024") == sorted(hours[1:5])
    assert read("2024-02") == sorted(hours[2:5])
    assert read("2024-02-01") == sorted(hours[2:4])
    assert read("2024-02-01-13") == ["2024-02-01-13"]
    assert read("2024-01-31-8", "2024-02-29") == sorted(hours[2:5])
    assert read("2023-12", "2024-01") == sorted(hours[:2])
    assert read(None, "2024-01") == sorted(hours[:2])
    assert read("2022") == []
