"""Web archives: what is written is read back, and broken archives are read as far as possible."""

from __future__ import annotations

import gzip
import io
import os
from urllib.parse import urlparse

from ecolens.llm import warc
from ecolens.session import work_dir

# Pages made up for the test, with equal, empty and missing payloads.
PAGES = [(5, "http://a.example/ü", "<p>same</p>"), (2, None, "<p>same</p>"), (9, "http://b.example/\r\nx", "<p>same</p>"),
         (1, "u", None), (3, "u", ""), (4, "u", "\r\n\r\nWARC/1.1\r\n\r\n"), (6, "u", "é🙂\x00" * 500_000),
         (7, "u", "one"), (7, "u", "two"), (None, "u", "one"), (None, "u", "three")]


def pages(spark):
    return spark.createDataFrame([(*p, 1) for p in PAGES], "page_id int, url string, html string, payload int")


def test_pages_come_back_with_each_payload_once(spark):
    path = work_dir(spark, "warc")
    warc.write_warc(pages(spark).repartition(3), path)
    rows = [r for r in warc.read_warc(spark, path).collect() if r.record_type != "warcinfo"]
    assert not [r for r in rows if r.problem] and len(rows) == len(PAGES)
    found = {(r.record_id, r.payload_digest): r for r in rows}
    for page, url, html in PAGES:
        content = (html or "").encode()
        r = found[f"urn:page:{'' if page is None else page}", warc.sha1(content)]
        first = min((p for p, _, h in PAGES if (h or "") == (html or "") and p is not None), default=page)
        again = page is not None and page != first
        assert r.record_type == ("revisit" if again else "response") and r.payload_bytes == len(content)
        assert r.refers_to == (f"urn:page:{first}" if again else None)
        assert r.payload == (None if again else content)
        assert r.target_uri == (url and " ".join(url.split()))


def test_short_payloads_stay_responses_and_no_pages_give_no_records(spark):
    path = work_dir(spark, "warc")
    warc.write_warc(pages(spark), path, least_revisit=12)
    assert {r.record_type for r in warc.read_warc(spark, path, payloads=False).collect()} == {"warcinfo", "response"}
    path = work_dir(spark, "warc")
    warc.write_warc(pages(spark).where("false"), path)
    assert warc.read_warc(spark, path).where("record_type != 'warcinfo'").count() == 0


def test_members_are_standard_gzip(spark):
    path = work_dir(spark, "warc")
    warc.write_warc(pages(spark).coalesce(1), path, date="2025-01-31T00:00:00Z")
    folder = urlparse(path).path
    [name] = os.listdir(folder)
    with gzip.open(f"{folder}/{name}") as f:
        text = f.read()
    assert text.count(b"WARC-Date: 2025-01-31T00:00:00Z") == len(PAGES) + 1


def test_broken_records_are_reported_and_the_others_read():
    good = [warc.page_record(f"urn:{i}", "u", b"text %d" % i * 50, None, "2025-01-31T00:00:00Z") for i in range(4)]
    read = lambda content: [(r[2], r[8]) for r in warc.records(io.BytesIO(content))]
    names = [f"urn:{i}" for i in range(4)]
    assert read(b"".join(good)) == [(n, None) for n in names]
    assert read(gzip.compress(b"".join(map(gzip.decompress, good)))) == [(n, None) for n in names]  # a single member
    damaged = good[1][:60] + bytes([good[1][60] ^ 255]) + good[1][61:]
    found = read(good[0] + damaged + good[2] + good[3][:-20])
    assert [f for f in found if not f[1]] == [(names[0], None), (names[2], None)]
    assert len([f for f in found if f[1]]) >= 2
    plain = gzip.decompress(good[1])
    assert read(good[0] + gzip.compress(plain.replace(b"text 1", b"text 7", 1)))[1][1] == "the payload digest differs"
    assert read(b"") == [] and read(b"no archive")[0][1]
