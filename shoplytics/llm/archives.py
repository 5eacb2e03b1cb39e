"""Web archives in ZIP packages: written from pages, read record by record without unpacking.

A package holds two stored (not compressed) members: ``archive/data.warc.gz``, WARC
records of one gzip member each, and ``indexes/index.cdxj``, one line per
record with its place in the archive.  The reader finds both members through the
ZIP directory (ZIP64 included), reads the index, and then only the byte ranges of
the records, in groups spread over the cluster.

Records whose payload another record has are *revisits*: they name that
record and hold no payload.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.session import new_run_dir, written
from shoplytics.sources.tables import read_table

ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
# Archive bytes after which a task starts another package, and bytes that one read covers.
PACKAGE_BYTES = 256 << 20
READ_BYTES = 1 << 20
# Smaller payloads are always stored; a revisit record would not be shorter.
MIN_REVISIT_BYTES = 1000


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system (local, HDFS or object store) and path of a URI or a plain path."""
    uri = re.sub("^file:/+", "file:///", uri)
    return fs.FileSystem.from_uri(uri) if "://" in uri else (fs.LocalFileSystem(), uri)


# Writing

def warc_record(page_id: int | None, url: str | None, payload: bytes | None, size: int, sha1: str,
                refers_to: int | None) -> bytes:
    """One WARC record; ``payload`` is None for a revisit."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + (payload or b"")
    name = "" if page_id is None else page_id
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{name}>", "WARC-Date: 1970-01-01T00:00:00Z",
            f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(sha1)).decode()}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(r"\s", "%20", url))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _write_packages(folder: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for part in range(0, len(batch), 200)
                for row in batch.slice(part, 200).to_pylist())
        row = next(rows, None)
        store, root = open_store(folder)
        while row is not None:
            # A name of its own: the files of a task that ran twice are listed once.
            name = f"{uuid.uuid4().hex}.wacz"
            store.create_dir(root, recursive=True)
            index, at = [], 0
            with store.open_output_stream(f"{root}/{name}") as out, zipfile.ZipFile(out, "w") as package:
                with package.open(zipfile.ZipInfo(ARCHIVE), "w", force_zip64=True) as archive:
                    while row is not None and at < PACKAGE_BYTES:
                        payload = None if row["refers_to"] is not None else (row["html"] or "").encode()
                        data = gzip.compress(warc_record(row["page_id"], row["url"], payload, row["size"], row["sha1"],
                                                         row["refers_to"]), 1, mtime=0)
                        archive.write(data)
                        index.append(json.dumps({"url": row["url"], "offset": at, "length": len(data)}))
                        at += len(data)
                        row = next(rows, None)
                package.writestr(zipfile.ZipInfo(INDEX), "\n".join(index))
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [len(index)]})

    return write


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record per row of ``pages`` (``page_id``, ``url``, ``html``) to packages in ``folder``.

    Of pages with equal html of 1,000 bytes or more, the one with the largest
    ``page_id`` is stored and the others revisit it.  A null html is an empty
    payload.  Returns ``path`` and ``records`` of every package.
    """
    html = F.coalesce("html", F.lit(""))
    sized = pages.select("page_id", "url", "html", F.octet_length(html).cast("bigint").alias("size"),
                         F.sha1(html.cast("binary")).alias("sha1"))
    stored = (sized.where(F.col("size") >= MIN_REVISIT_BYTES).groupBy("sha1")
              .agg(F.max("page_id").alias("stored"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    refers_to = F.when((F.col("size") >= MIN_REVISIT_BYTES) & (F.col("stored") != F.col("page_id")), F.col("stored"))
    # A payload that a revisit replaces need not travel to the writer.
    rows = (sized.join(stored, "sha1", "left").withColumn("refers_to", refers_to)
            .select("page_id", "url", F.when(F.col("refers_to").isNull(), F.col("html")).alias("html"), "size", "sha1",
                    "refers_to"))
    return written(rows.mapInArrow(_write_packages(folder), "path string, records bigint"), "archive-lists")


# Reading

def zip_members(file: pa.NativeFile) -> dict[str, tuple[int, int, int]]:
    """Compression method, first data byte and stored size of every member, from a ZIP file's central directory."""
    total = file.size()
    tail_at = max(0, total - 65_535 - 22 - 20)
    tail = file.read_at(total - tail_at, tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file")
    count, size, start = struct.unpack("<HII", tail[end + 10:end + 20])
    locator = tail[end - 20:end] if end >= 20 else b""
    if locator[:4] == b"PK\x06\x07":
        record = file.read_at(56, struct.unpack("<Q", locator[8:16])[0])
        count, size, start = struct.unpack("<QQQ", record[32:56])
    directory, members, at = file.read_at(size, start), {}, 0
    for _ in range(count):
        method, = struct.unpack("<H", directory[at + 10:at + 12])
        stored, whole, n_name, n_extra, n_comment = struct.unpack("<IIHHH", directory[at + 20:at + 34])
        header, = struct.unpack("<I", directory[at + 42:at + 46])
        name = directory[at + 46:at + 46 + n_name].decode()
        extra = directory[at + 46 + n_name:at + 46 + n_name + n_extra]
        while len(extra) >= 4:
            kind, length = struct.unpack("<HH", extra[:4])
            if kind == 1:
                # 64-bit values stand for the fields that are full, in this order.
                wide = iter(struct.unpack(f"<{length // 8}Q", extra[4:4 + length // 8 * 8]))
                whole = next(wide) if whole == 0xFFFFFFFF else whole
                stored = next(wide) if stored == 0xFFFFFFFF else stored
                header = next(wide) if header == 0xFFFFFFFF else header
            extra = extra[4 + length:]
        local = file.read_at(30, header)
        members[name] = method, header + 30 + sum(struct.unpack("<HH", local[26:30])), stored
        at += 46 + n_name + n_extra + n_comment
    return members


def _locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Byte ranges of consecutive records, ``READ_BYTES`` or one record long, from each package's index."""
    for batch in batches:
        for path in batch["path"].to_pylist():
            store, name = open_store(path)
            with store.open_input_file(name) as file:
                members = zip_members(file)
                (packed, index_at, index_size), (method, archive_at, _) = members[INDEX], members[ARCHIVE]
                if packed or method:
                    raise ValueError(f"{path}: members must be stored, not compressed")
                lines = file.read_at(index_size, index_at).splitlines()
            starts, lengths, begin = [], [], None
            for entry in map(json.loads, lines):
                if begin is None or entry["offset"] + entry["length"] - begin > READ_BYTES:
                    begin = entry["offset"]
                    starts.append(archive_at + begin)
                    lengths.append(0)
                lengths[-1] = entry["offset"] + entry["length"] - begin
            yield pa.RecordBatch.from_pydict({"path": pa.array([path] * len(starts), pa.string()),
                                              "start": pa.array(starts, pa.int64()),
                                              "length": pa.array(lengths, pa.int64())})


def parse_record(data: bytes) -> dict:
    """The parts of one WARC record of a page."""
    head, _, block = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
        raise ValueError(f"{fields['WARC-Record-ID']}: the payload does not match its digest")
    number = {k: re.search(r":(-?\d+)>", fields.get(k, "")) for k in ("WARC-Record-ID", "WARC-Refers-To")}
    page_id, refers_to = (m and int(m[1]) for m in number.values())
    return {"page_id": page_id, "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"],
            "refers_to": refers_to, "payload": None if revisit else payload, "payload_bytes": size,
            "payload_digest": digest}


RECORD = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                    ("refers_to", pa.int64()), ("payload", pa.binary()), ("payload_bytes", pa.int64()),
                    ("payload_digest", pa.string())])


def _read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for place in batch.to_pylist():
            store, name = open_store(place["path"])
            with store.open_input_file(name) as file:
                data = file.read_at(place["length"], place["start"])
            records = []
            while data:
                member = zlib.decompressobj(wbits=31)
                records.append(parse_record(member.decompress(data)))
                data = member.unused_data
            yield pa.RecordBatch.from_pylist(records, RECORD)


def read_archives(packages: DataFrame) -> DataFrame:
    """Every record of the packages listed in ``path``.

    Returns ``page_id``, ``url``, ``record_type`` (response or revisit), ``refers_to`` (the page whose record has
    a revisit's payload), ``payload`` (null for a revisit), and ``payload_bytes`` and
    ``payload_digest`` (SHA-1 in hex) of the whole payload, checked against the stored one.
    """
    ranges = packages.select("path").mapInArrow(_locate, "path string, start bigint, length bigint")
    return ranges.repartition("path", "start").mapInArrow(
        _read_ranges, "page_id bigint, url string, record_type string, refers_to bigint, payload binary, "
                      "payload_bytes bigint, payload_digest string")


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the ``pages`` table in the shared folder and list its records as read back from the packages."""
    packages = write_archives(read_table(spark, tables_dir, "pages"), new_run_dir(spark, "archives"))
    return read_archives(packages).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
