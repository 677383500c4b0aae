"""WARC archives: exact round trips of pages made up for the tests, some of which hold archives themselves."""

import base64
import gzip
import hashlib
import random

import pytest
from roadlake.llm import warc
from roadlake.llm.warc import archived_pages, reachable, read_archives, write_archives

INNER = "WARC/1.0\r\nWARC-Type: response\r\nContent-Length: {}\r\n\r\n{}\r\n\r\n"
HTML = ["", None, "<p>Été</p>\r\n", "same", "same", "same", "\r\n\r\n", "\n", "WARC/1.1\r\n", "x\nWARC/1.1\r\nContent-Length: 3\r\n\r\nabc",
        INNER.format(3, "abc") * 5, "\n" + INNER.format(3, "abc") * 5, "\n" + INNER.format(0, "") + INNER.format(99999, "long"),
        "y\nWARC/1.", "\nWARC/1.\nWARC/1.", "z\n" + INNER.format("9" * 30, "") + "\x00\x01", "long " * 60_000 + "\nWARC/1.1\r\n" + "end " * 600_000]
# A payload whose inner record claims to end where the outer one does.
HTML.append("\nWARC/1.1\r\nContent-Length: 7\r\n\r\n" + "trick")
URLS = ["http://a.example/", None, "http://a.example/WARC/1.1", "http://a.example/\r\nContent-Length: 5\r\n\r\nWARC/1.1"]


def pages(spark, rows):
    return spark.createDataFrame([(*r, "x", 1) for r in rows], "page_id long, url string, html string, record_type string, size int").repartition(3)


def digest(data):
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


@pytest.mark.parametrize("compression, split", [("none", "3000"), ("none", "134217728"), ("gzip", "3000")])
def test_pages_come_back_whole(spark, tmp_path, monkeypatch, compression, split):
    rows = [(i, URLS[i % 4], h) for i, h in enumerate(HTML * 2 + [f"page {i}" * 40 for i in range(150)])]
    random.Random(1).shuffle(rows)
    monkeypatch.setattr(warc, "STRETCH", 5000)
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    try:
        write_archives(pages(spark, rows), str(tmp_path / "a"), compression=compression)
        found = {r.page_id: r for r in archived_pages(spark, str(tmp_path / "a")).collect()}
        payloads = [bytes(r.payload) for r in read_archives(spark, str(tmp_path / "a")).where("record_type = 'response'").collect()]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    firsts = {}
    for i, _, html in sorted(rows):
        data = (html or "").encode()
        first = firsts.setdefault(data, i)
        assert (found[i].payload_bytes, found[i].payload_digest) == (len(data), digest(data))
        assert (found[i].record_type, found[i].refers_to) == (("response", None) if i == first else ("revisit", first))
    assert len(found) == len(rows) and sorted(payloads) == sorted(firsts)


def test_short_payloads_are_never_revisits(spark, tmp_path):
    write_archives(pages(spark, [(i, None, h) for i, h in enumerate(["ab", "ab", "abc", "abc"])]), str(tmp_path / "a"), revisit_bytes=3)
    found = archived_pages(spark, str(tmp_path / "a")).collect()
    assert sorted((r.page_id, r.refers_to or -1) for r in found) == [(0, -1), (1, -1), (2, -1), (3, 2)]


def test_repeated_and_missing_ids_keep_their_rows(spark, tmp_path):
    rows = [(5, None, "a"), (5, None, "a"), (5, None, "b"), (7, None, "a"), (None, None, "a"), (8, None, "b")]
    write_archives(pages(spark, rows), str(tmp_path / "a"))
    found = archived_pages(spark, str(tmp_path / "a")).collect()
    assert sorted((r.page_id or 0, r.payload_digest, r.refers_to or 0) for r in found) == sorted(
        [(5, digest(b"a"), 0)] * 2 + [(5, digest(b"b"), 0), (7, digest(b"a"), 5), (0, digest(b"a"), 0), (8, digest(b"b"), 5)])


def test_archives_of_others_are_read(spark, tmp_path):
    records = [f"WARC/1.0\r\nwarc-type: resource\r\nContent-Length:  {len(b)}\r\nWARC-Record-ID: <urn:x:{i}>\r\n\r\n{b}\r\n\r\n" for i, b in enumerate(["one", "", "three"])]
    with open(tmp_path / "a.warc.gz", "wb") as out:
        out.writelines(gzip.compress(r.encode()) for r in records)
    found = read_archives(spark, str(tmp_path)).collect()
    assert sorted((r.record_id, bytes(r.payload)) for r in found) == [("<urn:x:0>", b"one"), ("<urn:x:1>", b""), ("<urn:x:2>", b"three")]


def test_reachable_equals_a_walk(spark):
    rng, rows, expected = random.Random(2), [], []
    for file in range(6):
        starts = [0] + sorted(rng.sample(range(1, 900), 120))
        links = {s: rng.choice([t for t in starts if t > s][:3] or [2000]) for s in starts}
        rows += [(str(file), s // 100, s, t) for s, t in links.items()]
        at = 0
        while at in links:
            expected.append((str(file), at))
            at = links[at]
    found = reachable(spark.createDataFrame(rows, "file string, block long, start long, next long")).collect()
    assert sorted(map(tuple, found)) == sorted(expected)


def test_no_pages_give_no_records(spark, tmp_path):
    write_archives(pages(spark, []), str(tmp_path / "a"))
    assert archived_pages(spark, str(tmp_path / "a")).count() == 0
