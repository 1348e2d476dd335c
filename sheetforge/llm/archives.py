"""Web archives: written as one compressed stream, normalised to one member per record.

Crawlers often compress a whole archive as a single gzip stream. Nothing in it
can be read without inflating all that comes before. The normaliser inflates
such a stream once, rewrites every record as a gzip member of its own, and
writes an index of their offsets beside the archive, so that any record can be
read alone. On the way, records whose payload was stored elsewhere already
become revisits, which only refer to the first.

Each archive is one task's work, read and written as a stream through the file
system that its path names. Every attempt writes files of its own, and only
files that a finished task has returned are ever read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetforge.session import stored

LEVEL = 1
LOGGED = pa.schema([("archive", pa.string()), ("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())])
READ = pa.schema([
    ("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()),
    ("refers_to", pa.int64()), ("url", pa.string()), ("payload", pa.binary()),
])


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def urn(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def page_of(name: str | None) -> int | None:
    number = (name or "")[len("<urn:page:"):-1]
    return int(number) if number else None


def record(fields: dict[str, str | None], block: bytes) -> bytes:
    lines = [f"{k}: {v}" for k, v in fields.items() if v is not None]
    return "\r\n".join(["WARC/1.0", *lines, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def read_record(stream) -> tuple[dict[str, str], bytes] | None:
    """The next record's header fields and block; None at the end."""
    line = stream.readline()
    while line == b"\r\n":
        line = stream.readline()
    if not line:
        return None
    fields = {}
    while (line := stream.readline()) not in (b"\r\n", b""):
        name, _, value = line.decode().partition(":")
        fields[name] = value.strip()
    return fields, stream.read(int(fields["Content-Length"]))


def write_archives(pages: DataFrame, folder: str, archive_bytes: int = 1 << 30) -> DataFrame:
    """Write ``pages(page_id, url, html)`` as response records; returns a log of ``archive, page_id, payload_bytes, payload_digest``.

    Each archive is one gzip stream and ends after the record that brings it
    to ``archive_bytes``. A null html has an empty payload. Characters that
    would break a header line are percent-encoded in the address.
    """
    files, root = fs.FileSystem.from_uri(folder)
    files.create_dir(root, recursive=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = fs.FileSystem.from_uri(folder)
        out = None
        for b in batches:
            log = []
            for page_id, url, html in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), b.column(2)):
                payload = html.as_py() or b""
                if out is None:
                    name, size, packed = f"crawl-{uuid.uuid4().hex}.warc.gz", 0, zlib.compressobj(LEVEL, wbits=31)
                    out = files.open_output_stream(f"{root}/{name}", compression=None)
                http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
                data = record({
                    "WARC-Type": "response", "WARC-Record-ID": urn(page_id),
                    "WARC-Target-URI": url and re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url),
                    "WARC-Payload-Digest": f"sha1:{digest(payload)}", "Content-Type": "application/http; msgtype=response",
                }, http + payload)
                out.write(packed.compress(data))
                size += len(data)
                log.append({"archive": name, "page_id": page_id, "payload_bytes": len(payload), "payload_digest": digest(payload)})
                if size >= archive_bytes:
                    out.write(packed.flush())
                    out.close()
                    out = None
            yield pa.RecordBatch.from_pylist(log, LOGGED)
        if out is not None:
            out.write(packed.flush())
            out.close()

    rows = pages.select(F.col("page_id").cast("long"), "url", F.col("html").cast("binary").alias("html"))
    return stored(rows.mapInArrow(run, "archive string, page_id long, payload_bytes long, payload_digest string"), "archive-log")


def revisits(log: DataFrame, min_bytes: int = 0) -> DataFrame:
    """``archive, page_id, payload_digest, refers_to``: the smallest page with the same payload, null for that page itself.

    Payloads under ``min_bytes`` are never replaced.
    """
    first = log.groupBy("payload_digest").agg(F.min("page_id").alias("first"))
    other = (F.col("page_id").isNull() | (F.col("page_id") > F.col("first"))) & (F.col("payload_bytes") >= min_bytes)
    return log.join(first, "payload_digest").select("archive", "page_id", "payload_digest", F.when(other, F.col("first")).alias("refers_to"))


def normalise_archives(records: DataFrame, folder: str) -> DataFrame:
    """Rewrite every archive that ``records``, as ``revisits`` returns them, names; returns ``archive, n_records``.

    The new archive has one gzip member per record, and beside it lies
    ``<archive>.idx`` with offset, length and record id of each.
    """

    def run(key: tuple, rows: pa.Table) -> pa.Table:
        files, root = fs.FileSystem.from_uri(folder)
        refers = dict(zip(zip(rows["page_id"].to_pylist(), rows["payload_digest"].to_pylist()), rows["refers_to"].to_pylist()))
        name, offset, n = f"pages-{uuid.uuid4().hex}.warc.gz", 0, 0
        with (
            files.open_input_stream(f"{root}/{key[0].as_py()}", compression=None, buffer_size=1 << 20) as packed,
            gzip.open(packed) as stream,
            files.open_output_stream(f"{root}/{name}", compression=None, buffer_size=1 << 20) as out,
            files.open_output_stream(f"{root}/{name}.idx", compression=None, buffer_size=1 << 16) as index,
        ):
            while found := read_record(stream):
                fields, block = found
                del fields["Content-Length"]
                first = refers.get((page_of(fields["WARC-Record-ID"]), fields["WARC-Payload-Digest"].removeprefix("sha1:")))
                if first is not None:
                    fields |= {
                        "WARC-Type": "revisit", "WARC-Refers-To": urn(first),
                        "WARC-Profile": "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest",
                    }
                    block = block[:block.index(b"\r\n\r\n") + 4]
                member = zlib.compressobj(LEVEL, wbits=31)
                data = member.compress(record(fields, block)) + member.flush()
                out.write(data)
                index.write(f"{offset}\t{len(data)}\t{fields['WARC-Record-ID']}\n".encode())
                offset, n = offset + len(data), n + 1
        return pa.table({"archive": [name], "n_records": pa.array([n], pa.int64())})

    # Rows are small but archives are not, so each gets a partition however few bytes its rows have.
    spread = records.repartition(max(records.select("archive").distinct().count(), 1), "archive")
    return stored(spread.groupBy("archive").applyInArrow(run, "archive string, n_records long"), "archives")


def read_archives(archives: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """Every record of normalised archives, each read alone at the offset its index gives.

    ``payload_bytes`` and ``payload_digest`` describe the full payload, which a
    revisit does not hold; ``payload`` is null there, and everywhere without
    ``payloads``. A response whose payload does not match its digest is an error.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = fs.FileSystem.from_uri(folder)
        for name in (n for b in batches for n in b.column(0).to_pylist()):
            with files.open_input_stream(f"{root}/{name}.idx", compression=None) as index, files.open_input_file(f"{root}/{name}") as archive:
                rows, size = [], 0
                for line in index.read().splitlines():
                    offset, length, _ = line.split(b"\t")
                    data = zlib.decompress(archive.read_at(int(length), int(offset)), wbits=31)
                    rows.append(parsed(data, payloads))
                    size += len(data)
                    if size > 1 << 24:
                        yield pa.RecordBatch.from_pylist(rows, READ)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, READ)

    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string, payload binary"
    return archives.select("archive").repartition(max(archives.count(), 1)).mapInArrow(run, schema)


def parsed(data: bytes, payloads: bool) -> dict:
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    stated, kind = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"]
    if kind == "response" and digest(payload) != stated:
        raise ValueError(f"payload of {fields['WARC-Record-ID']} does not match its digest")
    return {
        "page_id": page_of(fields["WARC-Record-ID"]), "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
        "payload_digest": stated, "record_type": kind, "refers_to": page_of(fields.get("WARC-Refers-To")),
        "url": fields.get("WARC-Target-URI"), "payload": payload if payloads and kind == "response" else None,
    }


def archive_pages(pages: DataFrame, folder: str, min_bytes: int = 0, payloads: bool = True) -> DataFrame:
    """Archive ``pages`` in ``folder`` with equal payloads stored once, and read the archives back.

    One row per row of ``pages``, as ``read_archives`` describes. Of pages
    with equal payloads of at least ``min_bytes`` bytes, the one with the
    smallest page_id holds the payload and the others refer to it; rows that
    repeat that page_id hold it too, and so do all where no page has an id.
    Pages without an id refer to one that has. Null urls stay null. Other
    columns are not archived. An empty table makes no archive.
    """
    log = write_archives(pages, folder)
    return read_archives(normalise_archives(revisits(log, min_bytes), folder), folder, payloads)
