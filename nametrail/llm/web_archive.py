"""Web archives packaged as ZIP files, written and read by ranges.

A package is a ZIP file of stored members: ``archive/data.warc.gz`` with the
WARC records, each a gzip member of its own, and ``indexes/index.cdxj`` with one
line per record that tells its offset and length.  A reader parses the ZIP directory (also the
ZIP64 one), finds both members in the file, reads the index, and then reads
each record by its byte range; nothing is extracted.

Pages with the same payload are stored once: the one with the smallest id is a
``response``, the others are ``revisit`` records that refer to it.

A null html counts as an empty payload and a null url as an empty one.
Repeated rows give repeated records of the same kind.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import io
import json
import struct
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nametrail.llm.storage import materialize
from nametrail.session import new_work_dir

WARC_MEMBER = "archive/data.warc.gz"
INDEX_MEMBER = "indexes/index.cdxj"
PACKAGE_BYTES = 32 << 20
RECORD = "page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long"


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page_id: int | None, url: str, payload: bytes, refers_to: int | None) -> bytes:
    kind = "response" if refers_to is None else "revisit"
    headers = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"),
        "WARC-Target-URI": quote(url, safe="/:?&=#%+,;@!$'()*[]~"),
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
        "X-Payload-Length": len(payload),
    }
    if refers_to is not None:
        headers["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
        headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    body = payload if refers_to is None else b""
    headers["Content-Length"] = len(body)
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in headers.items()) + "\r\n"
    return head.encode() + body + b"\r\n\r\n"


def write_packages(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (page_id, url, html, refers_to) as packages; returns ``package``, their paths.

    Each finished task reports the packages it wrote, under names of their
    own, so files of failed or repeated attempts are never read.
    """

    def store(records: io.BytesIO, index: list[dict]) -> pa.RecordBatch:
        path = f"{folder}/{uuid.uuid4().hex}.wacz"
        system, name = fs.FileSystem.from_uri(path)
        system.create_dir(name.rpartition("/")[0], recursive=True)
        with system.open_output_stream(name) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
            package.writestr(WARC_MEMBER, records.getbuffer())
            package.writestr(INDEX_MEMBER, "".join(json.dumps(line) + "\n" for line in index))
        return pa.record_batch([pa.array([path])], ["package"])

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, index = io.BytesIO(), []
        for batch in batches:
            for page_id, url, html, refers_to in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                start = records.tell()
                record = _record(page_id, url or "", (html or "").encode(), refers_to)
                records.write(gzip.compress(record, compresslevel=1))
                index.append({"page_id": page_id, "url": url, "offset": start, "length": records.tell() - start})
                if records.tell() >= PACKAGE_BYTES:
                    yield store(records, index)
                    records, index = io.BytesIO(), []
        if index:
            yield store(records, index)

    return pages.select("page_id", "url", "html", "refers_to").mapInArrow(write, "package string")


@dataclass
class Member:
    """A stored member of a ZIP file: where its bytes start and how many there are."""

    start: int
    size: int


def zip_members(file: pa.NativeFile) -> dict[str, Member]:
    """The stored members of a ZIP file, from its central directory."""
    size = file.size()
    tail_at = max(0, size - 66_000)
    tail = file.read_at(size - tail_at, tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file: it has no end of central directory")
    length, start = struct.unpack_from("<II", tail, end + 12)
    locator = end - 20
    if locator >= 0 and tail[locator : locator + 4] == b"PK\x06\x07":
        (at,) = struct.unpack_from("<Q", tail, locator + 8)
        length, start = struct.unpack_from("<QQ", file.read_at(56, at), 40)
    directory, at, members = file.read_at(length, start), 0, {}
    while at < len(directory):
        method, packed, full = struct.unpack_from("<10xH8xII", directory, at)
        name_length, extra_length, note_length, offset = struct.unpack_from("<28xHHH8xI", directory, at)
        at += 46
        name = directory[at : at + name_length].decode()
        extra = directory[at + name_length : at + name_length + extra_length]
        at += name_length + extra_length + note_length
        packed, offset = _zip64_sizes(extra, full, packed, offset)
        if method == zipfile.ZIP_STORED:
            name_length, extra_length = struct.unpack_from("<26xHH", file.read_at(30, offset))
            members[name] = Member(offset + 30 + name_length + extra_length, packed)
    return members


def _zip64_sizes(extra: bytes, full: int, packed: int, offset: int) -> tuple[int, int]:
    """Size and offset of a member; values beyond 32 bits stand in its ZIP64 field, in fixed order."""
    at = 0
    while at + 4 <= len(extra):
        kind, length = struct.unpack_from("<HH", extra, at)
        if kind == 1:
            wide = iter(struct.unpack_from(f"<{length // 8}Q", extra, at + 4))
            full, packed, offset = (next(wide) if value == 0xFFFFFFFF else value for value in (full, packed, offset))
        at += 4 + length
    return packed, offset


def read_record(data: bytes) -> dict:
    """Headers and payload of one WARC record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return headers | {"payload": rest[: int(headers["Content-Length"])]}


def read_packages(packages: DataFrame) -> DataFrame:
    """Every record of the packages at the paths in column ``package``.

    A revisit has no payload of its own; its length and digest are those of
    the full payload.
    """

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                system, name = fs.FileSystem.from_uri(path)
                with system.open_input_file(name) as file:
                    members = zip_members(file)
                    archive, index = members[WARC_MEMBER], members[INDEX_MEMBER]
                    lines = file.read_at(index.size, index.start).decode().splitlines()
                    for start in range(0, len(lines), 256):
                        yield rows(file, archive, [json.loads(line) for line in lines[start : start + 256]])

    def rows(file: pa.NativeFile, archive: Member, lines: list[dict]) -> pa.RecordBatch:
        out = []
        for line in lines:
            record = read_record(gzip.decompress(file.read_at(line["length"], archive.start + line["offset"])))
            revisit = record["WARC-Type"] == "revisit"
            digest = record["WARC-Payload-Digest"].removeprefix("sha1:")
            if not revisit and sha1_base32(record["payload"]) != digest:
                raise ValueError(f"record {record['WARC-Record-ID']} does not match its digest")
            out.append(
                {
                    "page_id": line["page_id"],
                    "url": line["url"],
                    "payload": None if revisit else record["payload"],
                    "payload_bytes": int(record["X-Payload-Length"]),
                    "payload_digest": digest,
                    "record_type": record["WARC-Type"],
                    "refers_to": int(record["WARC-Refers-To"][10:-1]) if revisit else None,
                }
            )
        return pa.RecordBatch.from_pylist(out, schema=_RECORD_SCHEMA)

    # With a number given, Spark doesn't put the short list of paths back into one task.
    tasks = int(packages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return packages.select("package").repartition(tasks).mapInArrow(read, RECORD)


_RECORD_SCHEMA = pa.schema(
    [
        ("page_id", pa.int64()),
        ("url", pa.string()),
        ("payload", pa.binary()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("record_type", pa.string()),
        ("refers_to", pa.int64()),
    ]
)


def with_first_copy(pages: DataFrame) -> DataFrame:
    """``pages`` with ``refers_to``: the smallest page id of the same payload, null for that page itself."""
    digest = F.sha1(F.encode(F.coalesce("html", F.lit("")), "UTF-8"))
    digested = pages.select("page_id", "url", "html", digest.alias("digest"))
    first = digested.groupBy("digest").agg(F.min("page_id").alias("first")).withColumnRenamed("digest", "same")
    return digested.join(first, F.col("digest") == F.col("same"), "left").select(
        "page_id", "url", "html", F.expr("nullif(first, page_id)").alias("refers_to")
    )


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, then read the archives back and describe each record."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")
    packages = write_packages(with_first_copy(pages), new_work_dir(spark, "web-archive"))
    return read_packages(materialize(packages, "web-archive-list")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
