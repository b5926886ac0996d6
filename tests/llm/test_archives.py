"""WARC round trips, and salvage of archives the tests damage on purpose."""

import base64
import gzip
import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from quizlens.config import run_folder
from quizlens.llm import jobs, warc
from tests.llm.rows import read


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_archived_pages_come_back(spark, data_root, sf):
    pages = read(data_root, sf, "pages")
    last = defaultdict(list)
    for p in pages:
        last[p["html"] or ""].append(p["page_id"])
    want = []
    for p in pages:
        body, owner = (p["html"] or "").encode(), max(last[p["html"] or ""])
        sha = base64.b32encode(hashlib.sha1(body).digest()).decode()
        want.append((p["page_id"], len(body), sha, *(("response", -1) if p["page_id"] == owner else ("revisit", owner))))
    got = jobs.archive_pages_job(spark, f"{data_root}/{sf}").fillna({"refers_to": -1}).collect()
    assert sorted(map(tuple, got)) == sorted(want)


def test_odd_pages(spark):
    rows = [(1, "http://a/\r\nb c", "<p>é</p>"), (2, None, "<p>é</p>"), (None, "u", None), (None, "u", ""), (3, "u", ""),
            (4, "u", "\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n"), (5, "u", "solo"), (5, "u", "solo")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    path = run_folder(spark, "test")
    warc.write_archives(pages, path)
    got = warc.read_archives(spark, path).collect()
    assert len(got) == len(rows) and {r.problem for r in got} == {None}
    kinds = sorted((r.record_id, r.type, r.refers_to or "", r.payload_bytes) for r in got)
    assert kinds == sorted([
        ("<urn:page:1>", "revisit", "<urn:page:2>", 9), ("<urn:page:2>", "response", "", 9),
        ("<urn:page:none>", "revisit", "<urn:page:3>", 0), ("<urn:page:none>", "revisit", "<urn:page:3>", 0),
        ("<urn:page:3>", "response", "", 0), ("<urn:page:4>", "response", "", len(rows[5][2])),
        ("<urn:page:5>", "response", "", 4), ("<urn:page:5>", "response", "", 4)])
    empty = run_folder(spark, "test")
    warc.write_archives(pages.limit(0), empty)
    assert warc.read_archives(spark, empty).count() == 0


def record(name, body):
    sha = base64.b32encode(hashlib.sha1(body).digest())
    return (b"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: %s\r\nWARC-Payload-Digest: sha1:%s\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n"
            % (name, sha, len(body), body))


def told(content):
    return [(r.get("record_id") or "gap", r["offset"], r["length"]) for r in warc.salvage(content)]


def test_salvage_skips_damage_in_plain_archives():
    a, b, c = (record(n, n * 50) for n in (b"a", b"b", b"c"))
    assert told(a + b + c) == [("a", 0, len(a)), ("b", len(a), len(b)), ("c", len(a + b), len(c))]
    broken = b.replace(b"bbb", b"bxb", 1)  # damaged on purpose
    assert told(a + broken + c) == [("a", 0, len(a)), ("gap", len(a), len(b)), ("c", len(a + b), len(c))]
    assert told(a + b[:70] + c) == [("a", 0, len(a)), ("gap", len(a), 70), ("c", len(a) + 70, len(c))]
    assert told(b"junk\r\n" + c) == [("gap", 0, 6), ("c", 6, len(c))]
    assert told(a + c[:-30]) == [("a", 0, len(a)), ("gap", len(a), len(c) - 30)]
    assert told(b"") == []


def test_salvage_goes_on_at_the_next_gzip_member():
    a, b, c = (record(n, n * 50) for n in (b"a", b"b", b"c"))
    packed = [gzip.compress(x, mtime=0) for x in (a, b, c)]
    assert [r[0] for r in told(b"".join(packed))] == ["a", "b", "c"]
    damaged = bytearray(packed[1])
    damaged[len(damaged) // 2] ^= 0xFF  # damaged on purpose
    names = [r[0] for r in told(packed[0] + bytes(damaged) + packed[2])]
    assert names[0] == "a" and names[-1] == "c" and set(names[1:-1]) <= {"gap", "b"} and "gap" in names
    assert [r[0] for r in told(packed[0] + b"noise" + packed[2])] == ["a", "gap", "c"]
    assert [r[0] for r in told(packed[0] + packed[2][:40])][0] == "a"


def test_a_damaged_archive_loses_one_record(spark):
    pages = spark.createDataFrame([(i, "u", f"page {i} " * 20) for i in range(50)], "page_id long, url string, html string")
    path = run_folder(spark, "test")
    warc.write_archives(pages.coalesce(1), path)
    [content] = [bytes(r.content) for r in spark.read.format("binaryFile").load(path).collect()]
    assert len([r for r in warc.salvage(content) if not r["problem"]]) == 50
    at = content.index(b"\x1f\x8b\x08", len(content) // 2)
    damaged = content[:at + 30] + bytes(20) + content[at + 50:]  # damaged on purpose
    assert len({r["record_id"] for r in warc.salvage(damaged) if not r["problem"]}) == 49


def test_archives_are_bounded_by_bytes_and_records(spark):
    rows = [(i, "u", random.Random(i).randbytes(5_000).hex()) for i in range(40)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    for limits in ({"archive_bytes": 20_000}, {"records_per_file": 3}):
        path = run_folder(spark, "test")
        warc.write_archives(pages, path, **limits)
        files = spark.read.format("binaryFile").load(path).collect()
        assert len(files) >= 13 and all(r.path.endswith(".warc.gz") and r.length <= 20_000 for r in files)
        assert sum(gzip.decompress(r.content).count(b"WARC/1.1\r\n") for r in files) == 40
    # A record of 16 MB or more has a size whose last byte isn't zero.
    large = run_folder(spark, "test")
    warc.write_archives(spark.createDataFrame([(1, "u", "x" * (17 << 20))], pages.schema), large)
    assert [(r.payload_bytes, r.problem) for r in warc.read_archives(spark, large, payloads=False).collect()] == [(17 << 20, None)]


def names(content):
    return [r[0] for r in told(content)]


@pytest.mark.parametrize("level", [0, 6])
def test_all_records_before_damage_in_a_member_are_kept(level):
    made = [record(b"r%d" % i, random.Random(i).randbytes(300).hex().encode()) for i in range(60)]
    whole = gzip.compress(b"".join(made), level, mtime=0)
    every = [f"r{i}" for i in range(60)]
    # Damaged on purpose, here and below.
    assert names(whole[:-8] + b"\0" * 8) == [*every, "gap"]
    assert names(whole[:-8] + b"\0" * 8 + gzip.compress(record(b"z", b"z"))) == [*every, "gap", "z"]
    half = len(whole) // 2
    got = names(whole[:half] + b"\xff" * 40 + whole[half + 40:])
    assert got[:29] == every[:29] and "gap" in got and max(map(got.count, every)) == 1


def test_damaged_first_bytes_do_not_decide_how_an_archive_is_read():
    big = record(b"big", random.Random(1).randbytes(100_000))
    rest = [record(n, n * 50) for n in (b"a", b"b", b"c")]
    packed = [gzip.compress(x, mtime=0) for x in (big, *rest)]
    assert names(b"\0\0\0" + packed[0][3:] + b"".join(packed[1:])) == ["gap", "a", "b", "c"]
    zipped = record(b"zipped", gzip.compress(b"a page" * 50))
    assert names(b"\0" + rest[0][1:] + zipped + rest[1] + rest[2]) == ["gap", "zipped", "b", "c"]
    assert names(b"\0" + zipped[1:] + rest[1] + rest[2]) == ["gap", "b", "c"]


def test_payload_digests_are_read_as_their_header_names_them():
    body = b"a page"
    sha1, sha256, md5 = (hashlib.new(n, body).digest() for n in ("sha1", "sha256", "md5"))
    made = lambda digest: b"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Payload-Digest: %s\r\nContent-Length: 6\r\n\r\n%s\r\n\r\n" % (
        digest.encode(), body)
    state = lambda digest: [(r["problem"], r.get("checked")) for r in warc.salvage(made(digest))]
    for good in ("sha1:" + sha1.hex(), "SHA-1:" + sha1.hex().upper(), "sha1:" + base64.b32encode(sha1).decode(), "sha256:" + sha256.hex(),
                 "sha-256:" + base64.b32encode(sha256).decode(), "sha256:" + base64.b64encode(sha256).decode(),
                 "md5:" + base64.b32encode(md5).decode().lower(), base64.b32encode(sha1).decode()):
        assert state(good) == [(None, True)], good
    assert state("blake3:00ff") == [(None, False)]
    for bad in ("sha1:" + sha256.hex(), "sha256:" + "0" * 64, "md5:x"):
        assert state(bad) == [("payload digest differs", None)]


def test_damaged_archives_are_read_in_spark(spark):
    path = run_folder(spark, "test")
    a, b = record(b"a", b"a page"), record(b"b", b"b page")
    # Damaged on purpose: junk in the middle, a cut-off last record, junk alone.
    files = {"middle": a + b"junk" * 9 + b, "cut": a + b[:-9], "junk": b"junk"}
    rows = spark.createDataFrame([(name, bytes(data)) for name, data in files.items()], "name string, value binary")
    rows.select("name", F.col("value").cast("string").alias("value")).write.partitionBy("name").option("lineSep", "\0").text(path)
    got = {}
    for r in warc.read_archives(spark, path).collect():
        got.setdefault(r.archive.split("name=")[1].split("/")[0], []).append((r.offset, r.record_id, r.payload and bytes(r.payload), bool(r.problem)))
    assert sorted(got["middle"])[:3] == [(0, "a", b"a page", False), (len(a), None, None, True), (len(a) + 36, "b", b"b page", False)]
    assert sorted(got["cut"]) == [(0, "a", b"a page", False), (len(a), None, None, True)]
    assert got["junk"] == [(0, None, None, True)]


def test_addresses_may_hold_header_names(spark):
    pages = spark.createDataFrame([(1, "http://x/?q=WARC-Type:response", "a")], "page_id long, url string, html string")
    path = run_folder(spark, "test")
    warc.write_archives(pages, path)
    assert [(r.target_uri, r.problem) for r in warc.read_archives(spark, path).collect()] == [("http://x/?q=WARC-Type:response", None)]
