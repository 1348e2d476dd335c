import base64
import gzip
import hashlib
import os
import tempfile

from sheetforge.llm.archives import archive_pages, normalise_archives, revisits, write_archives


def test_round_trip_with_revisits(spark):
    rows = [
        (3, "http://a.example/x y\r\n", "<p>é</p>"), (1, None, "<p>é</p>"), (7, "http://b.example", None), (9, "u", ""), (4, "u", "a\r\n\r\nWARC/1.0\r\n"),
        (4, "u", "a\r\n\r\nWARC/1.0\r\n"), (4, "u", "other"), (None, "u", "other"), (None, "u", "alone"), (8, "u", "z" * 100_000),
    ]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, payload string")
    out = archive_pages(pages, tempfile.mkdtemp(prefix="run-", dir="/tmp"), payloads=True).collect()
    want = []
    for page_id, _, html in rows:
        data = (html or "").encode()
        first = min((i for i, _, h in rows if (h or "") == (html or "") and i is not None), default=None)
        other = first is not None and page_id != first
        want.append((page_id, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), "revisit" if other else "response", first if other else None, None if other else data))
    key = lambda r: tuple(str(x) for x in r)
    got = [(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, None if r.payload is None else bytes(r.payload)) for r in out]
    assert sorted(got, key=key) == sorted(want, key=key)
    assert {r.url for r in out if r.page_id == 3} == {"http://a.example/x%20y%0D%0A"}


def test_small_payloads_are_never_replaced(spark):
    pages = spark.createDataFrame([(1, "u", "abc"), (2, "u", "abc")], "page_id long, url string, html string")
    out = archive_pages(pages, tempfile.mkdtemp(prefix="run-", dir="/tmp"), min_bytes=4).collect()
    assert {r.record_type for r in out} == {"response"}


def test_every_record_is_a_member_of_its_own(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    pages = spark.range(20).selectExpr("id as page_id", "'u' as url", "repeat('a', int(id)) as html").coalesce(1)
    log = write_archives(pages, folder, archive_bytes=2000)
    assert log.select("archive").distinct().count() > 1
    for r in normalise_archives(revisits(log), folder).collect():
        data = open(os.path.join(folder, r.archive), "rb").read()
        lines = open(os.path.join(folder, r.archive + ".idx")).read().splitlines()
        assert len(lines) == r.n_records
        for line in lines:
            offset, size, name = line.split("\t")
            member = gzip.decompress(data[int(offset):int(offset) + int(size)])
            assert member.startswith(b"WARC/1.0\r\n") and name.encode() in member and member.count(b"WARC-Type") == 1


def test_empty_table(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert archive_pages(pages, tempfile.mkdtemp(prefix="run-", dir="/tmp")).collect() == []
