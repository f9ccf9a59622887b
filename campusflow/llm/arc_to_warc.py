"""Legacy web archives (ARC, versions 1 and 2) converted to WARC.

An ARC file opens with a version block that names the fields of its header
lines; each record is such a line, whose last field declares the length, and
the response as it was received.  The converter reads both versions and
writes WARC 1.1 records with the identifiers, dates, types and digests that
the old format lacks.  A payload that was captured before is written as a
``revisit`` record, without repeating its bytes.

Each record is a gzip member of its own, so a reader that knows its offset
can fetch it alone.  Tasks write the WARC files themselves, under names that no
other attempt uses; a manifest beside them lists the files that count.
"""

from __future__ import annotations

import gzip
import zlib
from base64 import b32encode
from collections.abc import Iterator
from datetime import datetime
from hashlib import sha1
from typing import BinaryIO
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.llm.base import cut, scratch

#: Response header with the number of a capture; the first of equal payloads is that with the smallest.
CAPTURE_HEADER = b"X-Page-Id"
#: A WARC file ends with the record that brings it to this size.
FILE_BYTES = 256 << 20
_READ_BYTES = 64 << 10
_BATCH_RECORDS = 1000
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD = "record_id string, capture long, url string, ip string, date string, digest string, http binary, payload binary"
_ENTRY = "capture long, record_type string, payload_bytes long, payload_digest string, refers_to long, url string, date string, record_id string, file string, offset long, length long"


def arc_records(archive: bytes) -> Iterator[tuple[dict[str, bytes], bytes]]:
    """Header fields and content of each record after the version block.

    A cut-off last record yields what there is of it.
    """
    end = archive.index(b"\n")
    declared = int(archive[:end].rsplit(b" ", 1)[1])
    block = archive[end + 1 : end + 1 + declared]
    version, names = block.split(b"\n")[:2]
    if version.split(b" ")[0] not in (b"1", b"2"):
        raise ValueError(f"unknown ARC version: {version!r}")
    fields = names.decode("ascii").split(" ")
    at = end + 1 + declared
    while at < len(archive):
        if archive[at : at + 1] in b"\r\n":  # records are set apart by blank lines
            at += 1
            continue
        end = archive.index(b"\n", at)
        # The address comes first and may hold spaces, so the line is split from its end.
        header = dict(zip(fields, archive[at:end].rsplit(b" ", len(fields) - 1)))
        length = int(header["Archive-length"])
        yield header, archive[end + 1 : end + 1 + length]
        at = end + 1 + length


def http_fields(head: bytes) -> dict[bytes, bytes]:
    pairs = (line.split(b":", 1) for line in head.split(b"\r\n")[1:] if b":" in line)
    return {name.strip().lower(): value.strip() for name, value in pairs}


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([
        ("record_id", pa.string()), ("capture", pa.int64()), ("url", pa.string()), ("ip", pa.string()),
        ("date", pa.string()), ("digest", pa.string()), ("http", pa.binary()), ("payload", pa.binary()),
    ])
    for batch in batches:
        for archive in batch.column("content").to_pylist():
            rows, source = [], sha1(archive).hexdigest()
            for number, (header, content) in enumerate(arc_records(archive)):
                head, gap, payload = content.partition(b"\r\n\r\n")
                if not head.startswith(b"HTTP/"):
                    head, gap, payload = b"", b"", content
                capture = http_fields(head).get(CAPTURE_HEADER.lower())
                date = datetime.strptime(header["Archive-date"].decode(), "%Y%m%d%H%M%S").strftime("%Y-%m-%dT%H:%M:%SZ")
                digest, url = b32encode(sha1(payload).digest()).decode(), header["URL"].decode("utf-8", "replace")
                rows.append({
                    "record_id": f"<urn:uuid:{uuid5(NAMESPACE_URL, f'{source} {number}')}>", "capture": int(capture) if capture else None,
                    "url": url, "ip": header["IP-address"].decode(), "date": date, "digest": digest, "http": head + gap, "payload": payload,
                })
            yield pa.RecordBatch.from_pylist(rows, schema)


def warc_record(row: dict) -> bytes:
    """One WARC record."""
    revisit = row["first_id"] is not None
    http = row["http"] or b""
    block = http if revisit else http + row["payload"]
    fields = [
        ("WARC-Type", "revisit" if revisit else "response"),
        ("WARC-Record-ID", row["record_id"]),
        ("WARC-Date", row["date"]),
        ("WARC-Target-URI", row["url"]),
        ("WARC-IP-Address", row["ip"]),
        ("WARC-Payload-Digest", f"sha1:{row['digest']}"),
        ("WARC-Block-Digest", f"sha1:{b32encode(sha1(block).digest()).decode()}"),
        ("X-Capture", row["capture"]),
        ("X-Payload-Length", len(row["payload"])),
    ]
    if revisit:
        fields += [("WARC-Profile", _REVISIT), ("WARC-Refers-To", row["first_id"]), ("X-Refers-To-Capture", row["first"])]
    fields += [("Content-Type", "application/http; msgtype=response" if http else "text/html"), ("Content-Length", len(block))]
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields if value is not None)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def _storage(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))


def convert(archives: DataFrame, folder: str, file_bytes: int = FILE_BYTES) -> None:
    """Write the records of ARC files (column ``content``) as gzipped WARC files to ``folder``.

    ``folder`` is new and on storage that all executors reach: a shared path,
    or an address that Arrow can write to (S3, GCS, Azure, HDFS).  A task that
    is lost or run twice may leave a file that the manifest doesn't list.

    Of equal payloads, the capture with the smallest number is the response; one
    without a number comes after all numbered ones.  Records alike in everything
    are kept each, with IDs of their own.  An archive without records adds
    nothing; one that is listed twice is written twice, with the same IDs.
    """
    records = archives.select("content").mapInArrow(_parse, _RECORD)
    small = cut(records.select("record_id", "capture", "digest"))  # read twice below
    order = F.struct(F.col("capture").isNull().alias("none"), "capture", "record_id")
    firsts = small.groupBy("digest").agg(F.min(order).alias("f"), F.count("*").alias("n")).filter("n > 1")
    again = small.join(firsts, "digest").filter("record_id <> f.record_id")
    again = again.select("record_id", F.col("f.record_id").alias("first_id"), F.col("f.capture").alias("first")).distinct()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _storage(folder)
        rows = (row for batch in batches for row in batch.to_pylist())
        row = next(rows, None)
        while row:
            name, records, size = f"{uuid4().hex}.warc.gz", 0, 0
            with store.open_output_stream(f"{path}/{name}", compression=None) as out:
                while row and size < file_bytes:
                    size += out.write(gzip.compress(warc_record(row), 6, mtime=0))
                    records, row = records + 1, next(rows, None)
            yield pa.RecordBatch.from_pylist([{"file": name, "records": records, "bytes": size}])

    store, path = _storage(folder)
    store.create_dir(path)
    # Joined by record and not by digest: one payload may make up much of the archive.
    written = records.join(again, "record_id", "left").mapInArrow(write, "file string, records long, bytes long")
    written.write.parquet(f"{folder}/manifest")


def members(stream: BinaryIO) -> Iterator[tuple[int, int, bytes]]:
    """Offset, length and content of each gzip member; holds one member at a time."""
    data, at = stream.read(_READ_BYTES), 0
    while data:
        member, parts, length = zlib.decompressobj(31), [], 0
        while not member.eof:
            if not data:
                raise ValueError(f"the gzip member at {at} is cut off")
            parts.append(member.decompress(data))
            length += len(data)
            data = member.unused_data or (b"" if member.eof else stream.read(_READ_BYTES))
        yield at, length - len(data), b"".join(parts)
        at += length - len(data)
        data = data or stream.read(_READ_BYTES)


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Named fields and block of a WARC record, by its declared length."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    length = int(fields["Content-Length"])
    if rest[length:] != b"\r\n\r\n":
        raise ValueError(f"record {fields.get('WARC-Record-ID')} doesn't end where its length says")
    return fields, rest[:length]


def _entry(record: bytes) -> dict:
    """What the index says of a record, whose payload must match its digest."""
    fields, block = parse_record(record)
    number = lambda name: int(fields[name]) if name in fields else None
    digest, size = fields["WARC-Payload-Digest"].removeprefix("sha1:"), int(fields["X-Payload-Length"])
    if fields["WARC-Type"] == "response" and b32encode(sha1(block[len(block) - size :]).digest()).decode() != digest:
        raise ValueError(f"record {fields['WARC-Record-ID']} doesn't match its digest")
    return {
        "capture": number("X-Capture"), "record_type": fields["WARC-Type"], "payload_bytes": size,
        "payload_digest": digest, "refers_to": number("X-Refers-To-Capture"),
        "url": fields["WARC-Target-URI"], "date": fields["WARC-Date"], "record_id": fields["WARC-Record-ID"],
    }


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each record of the WARC files that :func:`convert` wrote to ``folder``.

    ``file``, ``offset`` and ``length`` say where the record's gzip member is.
    """
    schema = pa.schema([
        ("capture", pa.int64()), ("record_type", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
        ("refers_to", pa.int64()), ("url", pa.string()), ("date", pa.string()), ("record_id", pa.string()),
        ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64()),
    ])

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _storage(folder)
        for name, records in ((r["file"], r["records"]) for batch in batches for r in batch.to_pylist()):
            rows, seen = [], 0
            with store.open_input_stream(f"{path}/{name}", compression=None) as stream:
                for offset, length, record in members(stream):
                    rows.append(_entry(record) | {"file": name, "offset": offset, "length": length})
                    seen += 1
                    if len(rows) == _BATCH_RECORDS:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
            if seen != records:
                raise ValueError(f"{name} holds {seen} records, not {records}")
            yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.parquet(f"{folder}/manifest")
    each = max(1, files.count())  # a task for each file
    return files.repartitionByRange(each, "file").mapInArrow(entries, _ENTRY)


def convert_and_index(archives: DataFrame) -> DataFrame:
    """Convert ARC files into a fresh folder on shared storage and list what the WARC files hold."""
    folder = f"{scratch(archives.sparkSession, 'arc_to_warc')}/warc"
    convert(archives, folder)
    return read_index(archives.sparkSession, folder)
