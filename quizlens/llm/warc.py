"""WARC archives: a writer that stores equal payloads once, and a reader that salvages damaged files."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Callable, Iterator
from datetime import UTC, datetime

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quizlens.llm.common import stored

RECORDS_PER_FILE = 10_000
ARCHIVE_BYTES = 32 << 20
VERSION = b"WARC/1."
DIGESTS = ("md5", "sha1", "sha224", "sha256", "sha384", "sha512")
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_URL_SAFE = str.maketrans("-_", "+/")
_GZIP = b"\x1f\x8b\x08"
_START = re.compile(re.escape(_GZIP) + b"|" + re.escape(VERSION))
_HEAD = re.compile(rb"WARC/1\.[01]\r\n((?:[^\r\n:]+:[^\r\n]*\r\n)+)\r\n")
_TYPE = re.compile(rb"^WARC-Type:", re.I | re.M)
_HTTP = re.compile(rb"HTTP/[^\r\n]*\r\n((?:[^\r\n]+\r\n)*)\r\n")
RECORDS = ("archive string, offset long, length long, problem string, type string, record_id string, refers_to string, "
           "target_uri string, payload_bytes long, payload_digest string, payload binary, checked boolean")


def base32_sha1(value: str) -> Column:
    """The SHA-1 of a column in upper-case base 32, as WARC headers have it."""
    digits = F.concat(*[F.lpad(F.conv(F.substring(F.sha1(value), 1 + 10 * i, 10), 16, 32), 8, "0") for i in range(4)])
    return F.translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _pack(records_per_file: int, archive_bytes: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Packs records into archives, one row each, without the zero byte that ends them."""

    def archive(members: list[bytes]) -> pd.DataFrame:
        # A gzip member ends with the high byte of its size, which is zero below 16 MB.
        if members[-1][-1]:
            members.append(gzip.compress(b"", mtime=0))
        return pd.DataFrame({"value": [b"".join(members)[:-1]]})

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        members, size = [], 0
        for batch in batches:
            for head, body in zip(batch["head"], batch["body"]):
                member = gzip.compress(b"".join((head, body, b"\r\n\r\n")), 6, mtime=0)
                if members and (len(members) >= records_per_file or size + len(member) > archive_bytes):
                    yield archive(members)
                    members, size = [], 0
                members.append(member)
                size += len(member)
        if members:
            yield archive(members)

    return pack


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = 0, records_per_file: int = RECORDS_PER_FILE,
                   archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write one WARC record per page into archives under path, each record a gzip member of its own.

    An archive ends before it exceeds records_per_file or archive_bytes (packed); a
    record larger than that has one to itself.

    pages needs `page_id`, `url` and `html`; the payload is the html in UTF-8, empty if
    null. Of pages with equal payloads of min_revisit_bytes or more, that with the
    largest page_id becomes a `response` with the payload, and the others are
    `revisit` records that refer to it. Pages that share that id are all responses; null
    ids come before all others. URLs lose control characters and blanks.
    """
    html = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", html.alias("payload")).select(
        "*", F.octet_length("payload").alias("size"), base32_sha1("payload").alias("digest"))
    last = stored(rows.where(F.col("size") >= min_revisit_bytes).groupBy("digest").agg(F.max("page_id").alias("last"),
                                                                                       F.count("*").alias("n")), "payload-owners")
    # Payloads that come once need no look-up, so only repeated ones are joined.
    repeated = last.where("n > 1").select("digest", "last", F.lit(True).alias("repeated"))
    rows = rows.join(repeated, "digest", "left")
    revisit = F.coalesce("repeated", F.lit(False)) & (F.col("size") >= min_revisit_bytes) & ~F.col("page_id").eqNullSafe(F.col("last"))
    name = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("none")), F.lit(">"))
    line = lambda key, value: F.concat(F.lit(f"{key}: "), value, F.lit("\r\n"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
                    line("Content-Length", F.col("size").cast("string")), F.lit("\r\n"))
    uri = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20\x7F]", "")
    head = F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", name("page_id")), line("WARC-Date", F.lit(datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))),
        F.when(uri != "", line("WARC-Target-URI", uri)).otherwise(""),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.when(revisit, F.concat(line("WARC-Refers-To", name("last")), line("WARC-Profile", F.lit(REVISIT_PROFILE)))).otherwise(""),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        line("Content-Length", (F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("size"))).cast("string")), F.lit("\r\n"))
    body = F.when(revisit, F.lit(b"")).otherwise(F.col("payload"))
    archives = rows.select(F.concat(head, http).cast("binary").alias("head"), body.alias("body")).mapInPandas(
        _pack(records_per_file, archive_bytes), "value binary")
    # Spark's text writer puts the bytes as they are, on any file system, and adds the zero byte.
    archives.select(F.col("value").cast("string")).write.option("lineSep", "\0").option("compression", "none").option(
        "maxRecordsPerFile", 1).text(path)
    _name_archives(pages.sparkSession, path)


def _name_archives(spark: SparkSession, path: str) -> None:
    """Name the files just written as what they are, since many tools go by the name."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for file in files.listStatus(folder):
        old = file.getPath()
        if old.getName().endswith(".txt") and not files.rename(old, old.suffix(".warc.gz")):
            raise OSError(f"can't rename {old}")


def _unpack(content: bytes, start: int) -> tuple[bytes, int, str | None]:
    """The unpacked bytes of the gzip member at a place, where its reading ended, and what is wrong with it.

    Of a damaged member these are all bytes up to the damage.
    """
    unpack, parts, used = zlib.decompressobj(wbits=31), [], start
    while not unpack.eof and used < len(content):
        piece, before = content[used:used + (1 << 16)], unpack.copy()
        try:
            parts.append(unpack.decompress(piece))
        except zlib.error as e:
            parts += _up_to_damage(before, piece)
            return b"".join(parts), used + len(piece), f"damaged gzip member: {e}"
        used += len(piece) - len(unpack.unused_data)
    return b"".join(parts), used, None if unpack.eof else "cut off gzip member"


def _up_to_damage(unpack, piece: bytes) -> Iterator[bytes]:
    """What a piece that fails as a whole gives before its damage: in steps of 4 KB, then byte by byte."""
    while True:
        before = unpack.copy()
        try:
            out = unpack.decompress(piece, 4096)
        except zlib.error:
            break
        yield out
        piece = unpack.unconsumed_tail
        if not out and not piece:
            return
    try:
        for i in range(len(piece)):
            rest = piece[i:i + 1]
            while (out := before.decompress(rest, 1)) or before.unconsumed_tail:
                yield out
                rest = before.unconsumed_tail
    except zlib.error:
        return


def _packed_end(content: bytes, start: int, used: int, size: int) -> int:
    """The place up to which a member must be read for its first `size` bytes, less one that may touch the damage."""
    unpack = zlib.decompressobj(wbits=31)
    unpack.decompress(memoryview(content)[start:used], size - 1)
    return used - len(unpack.unconsumed_tail)


def _headers(block: bytes) -> dict[str, str]:
    pairs = (x.split(b":", 1) for x in block.split(b"\r\n") if b":" in x)
    return {k.strip().lower().decode("latin-1"): v.strip().decode("utf-8", "replace") for k, v in pairs}


def _agrees(payload: bytes, told: str) -> bool | None:
    """Whether a payload has the digest its header tells, or None if the algorithm isn't known.

    Values are hexadecimal, base 32 or base 64, which their lengths tell apart. One
    without an algorithm is a SHA-1.
    """
    name, _, value = told.rpartition(":")
    name = (name.strip() or "sha1").lower().replace("-", "")
    if name not in DIGESTS:
        return None
    digest, value = hashlib.new(name, payload, usedforsecurity=False).digest(), value.strip().rstrip("=")
    if len(value) == 2 * len(digest):
        return value.lower() == digest.hex()
    if len(value) == -(-len(digest) * 8 // 5):
        return value.upper() == base64.b32encode(digest).decode().rstrip("=")
    return value.translate(_URL_SAFE) == base64.b64encode(digest).decode().rstrip("=")


def _record(data: bytes, at: int) -> tuple[int, dict] | str:
    """The record that begins at a place: its end and fields; or what is wrong with it."""
    head = _HEAD.match(data, at)
    if not head or len(_TYPE.findall(head[1])) != 1:
        return "no record header"
    fields = _headers(head[1])
    if not fields.get("content-length", "").isdecimal():
        return "no content length"
    end = head.end() + int(fields["content-length"])
    if data[end:end + 4] != b"\r\n\r\n":
        return "content length does not fit"
    block = memoryview(data)[head.end():end]
    http = _HTTP.match(data, head.end(), end) if fields.get("content-type", "").startswith("application/http") else None
    payload = bytes(block[http.end() - head.end():] if http else block)
    size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
    told, checked = fields.get("warc-payload-digest", ""), None
    if fields.get("warc-type") == "revisit":
        length = _headers(http[1]).get("content-length", "") if http else ""
        size, digest, payload = int(length) if length.isdecimal() else None, told.removeprefix("sha1:") or None, None
    elif told and (checked := _agrees(payload, told)) is False:
        return "payload digest differs"
    return end + 4, {"type": fields.get("warc-type"), "record_id": fields.get("warc-record-id"),
                     "refers_to": fields.get("warc-refers-to"), "target_uri": fields.get("warc-target-uri"),
                     "payload_bytes": size, "payload_digest": digest, "payload": payload, "checked": bool(checked)}


def _records(data: bytes) -> Iterator[dict]:
    """The sound records of a member's unpacked bytes, and the gaps between them."""
    at, gap, why = 0, None, None
    while at < len(data):
        read = _record(data, at)
        if isinstance(read, str):
            if gap is None:
                gap, why = at, read
            # A version line opens the next record that may be sound. After a
            # record that was cut off it may follow without a line break.
            at = data.find(VERSION, at + 1)
            at = len(data) if at < 0 else at
            continue
        if gap is not None:
            yield {"offset": gap, "length": at - gap, "problem": why}
            gap = None
        yield {"offset": at, "length": read[0] - at, "problem": None, **read[1]}
        at = read[0]
    if gap is not None:
        yield {"offset": gap, "length": len(data) - gap, "problem": why}


def salvage(content: bytes) -> Iterator[dict]:
    """Every sound record of an archive, and a row with `problem` for each gap between them.

    From any damage on, all of the rest is searched for gzip members and for plain
    records, and reading goes on at the first that gives a sound record. Offsets of
    plain records, and of gaps outside sound members, count the file's bytes; those
    within members count the unpacked bytes of the members read.
    """
    at, base, gap, why = 0, 0, None, None
    while at < len(content):
        if content.startswith(_GZIP, at):
            data, used, problem = _unpack(content, at)
            held, sound = [], 0
            for row in _records(data):
                row["offset"] += base
                if row["problem"]:
                    held.append(row)
                    continue
                if gap is not None:
                    yield {"offset": gap, "length": at - gap, "problem": why}
                    gap = None
                yield from held
                yield row
                held, sound = [], row["offset"] + row["length"] - base
            if problem is None:
                if gap is None:
                    yield from held
                    base += len(data)
                at = used
                continue
            if sound:
                # The member's sound part must not be found again, as it may be stored unpacked.
                base += sound
                gap, why = _packed_end(content, at, used, sound), problem
                at = gap - 1
        elif isinstance(read := _record(content, at), str):
            problem = read
        else:
            if gap is not None:
                yield {"offset": gap, "length": at - gap, "problem": why}
                gap = None
            yield {"offset": at, "length": read[0] - at, "problem": None, **read[1]}
            at = read[0]
            continue
        if gap is None:
            gap, why = at, problem
        start = _START.search(content, at + 1)
        at = start.start() if start else len(content)
    if gap is not None:
        yield {"offset": gap, "length": len(content) - gap, "problem": why}


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Records and gaps of all archives under path, plain or gzip, one row each.

    Sound records have a null `problem`; gaps have a reason and their place, so that
    nothing is lost unseen. `checked` tells that the payload has the digest its header
    gives; it is false where there is none or its algorithm isn't known. payload_bytes and payload_digest of a response are
    those of the payload read, the digest as base 32 SHA-1; a revisit has those it was written with. With payloads
    off the payload itself isn't returned. One task holds an archive as it is stored,
    and unpacks one gzip member of it at a time.
    """
    names = [f.split()[0] for f in RECORDS.split(", ")]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive, content in zip(batch["path"], batch["content"]):
                rows, size = [], 0
                for r in salvage(bytes(content)):
                    if not payloads:
                        r["payload"] = None
                    rows.append(r | {"archive": archive})
                    size += len(r.get("payload") or b"") + 500
                    if size > 8 << 20:
                        yield _frame(rows, names)
                        rows, size = [], 0
                if rows:
                    yield _frame(rows, names)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInPandas(read, RECORDS)


def _frame(rows: list[dict], names: list[str]) -> pd.DataFrame:
    # Gaps lack most fields. As objects, columns without any value keep their None.
    return pd.DataFrame([[r.get(name) for name in names] for r in rows], columns=names, dtype=object)
