"""Web pages as WARC archives that can be read record by record.

Archives are often delivered as one gzip stream over a whole file, which can only
be read from its start. ``normalise_archives`` inflates such a stream once and
writes each record as a gzip member of its own, with a sidecar file that lists
where every record begins; any record can then be read alone, and many tasks can
read one archive. ``write_archives`` writes pages as such one-stream files, and
``read_records`` reads records by the index.

Tasks write below a shared folder under names of their own and return them. A
task that runs again after a lost executor writes new files; only those named in
the stored result count.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.session import sub_dir, work_dir

#: Text of records after which a writer begins a new archive.
ARCHIVE_BYTES = 256 << 20
_CHUNK = 1 << 20
_GZIP = 31  # zlib's window bits for the gzip format
_ID = "<urn:page:{}>"
INDEX = "archive string, offset long, length long, record_id string, record_type string"
RECORDS = ("page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string, "
           "payload binary")


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder given as a path or URI."""
    uri = re.sub(r"^s3[an]:", "s3:", re.sub(r"^file:/+", "/", uri))
    return fs.FileSystem.from_uri(uri)


def digest_of(payload: bytes) -> str:
    """SHA-1 in base32, as WARC headers carry it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode("ascii")


def record_bytes(page_id: int, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """A response record with the page, or a revisit record that names the record with the same payload."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
            .encode("ascii"))
    block = http if refers_to is not None else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: {_ID.format(page_id)}"]
    if url is not None:
        lines.append("WARC-Target-URI: " + re.sub(r"\s+", "%20", url.strip()))
    lines.append(f"WARC-Payload-Digest: sha1:{digest_of(payload)}")
    if refers_to is not None:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"WARC-Refers-To: {_ID.format(refers_to)}"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode("utf-8", "replace") + b"\r\n\r\n" + block + b"\r\n\r\n"


def headers_of(head: bytes) -> dict[str, str]:
    """Header fields by lower-case name."""
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def split_records(chunks: Iterator[bytes]) -> Iterator[tuple[bytes, dict[str, str]]]:
    """Whole records with their headers from a stream of bytes; holds one record at a time."""
    held = bytearray()
    need, fields = None, {}
    for chunk in chunks:
        held += chunk
        at = 0
        while True:
            if need is None:
                end = held.find(b"\r\n\r\n", at)
                if end < 0:
                    break
                fields = headers_of(bytes(held[at:end]))
                need = end - at + 4 + int(fields["content-length"]) + 4
            if len(held) - at < need:
                break
            yield bytes(held[at:at + need]), fields
            at, need = at + need, None
        del held[:at]
    if held.strip():
        raise ValueError(f"the archive ends inside a record, {len(held)} bytes after the last whole one")


def inflate(stream) -> Iterator[bytes]:
    """The bytes of a gzip file, whether it has one member or many."""
    engine = zlib.decompressobj(_GZIP)
    while chunk := stream.read(_CHUNK):
        while chunk:
            yield engine.decompress(chunk)
            chunk = engine.unused_data
            if engine.eof:
                engine = zlib.decompressobj(_GZIP)


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write rows of (page_id, url, payload, refers_to) as one-stream archives; returns their paths."""

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = open_store(folder)
        out, engine, size, paths = None, None, 0, []
        for batch in batches:
            for row in zip(batch["page_id"], batch["url"], batch["payload"], batch["refers_to"]):
                if out is None:
                    paths.append(f"{root}/{uuid.uuid4().hex}.whole.warc.gz")
                    out, engine, size = store.open_output_stream(paths[-1], compression=None), None, 0
                    engine = zlib.compressobj(5, zlib.DEFLATED, _GZIP)
                record = record_bytes(row[0], row[1], row[2], None if pd.isna(row[3]) else int(row[3]))
                out.write(engine.compress(record))
                size += len(record)
                if size >= ARCHIVE_BYTES:
                    out.write(engine.flush())
                    out.close()
                    out = None
        if out is not None:
            out.write(engine.flush())
            out.close()
        yield pd.DataFrame({"archive": paths}, dtype=object)

    store, root = open_store(folder)
    store.create_dir(root)
    return pages.select("page_id", "url", "payload", "refers_to").mapInPandas(write, "archive string").checkpoint()


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite each archive with one gzip member a record; returns the index, also kept beside each file."""

    def rewrite(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = open_store(folder)
        for whole in (path for batch in batches for path in batch["archive"]):
            path, rows, at = f"{root}/{uuid.uuid4().hex}.warc.gz", [], 0
            with store.open_input_stream(whole, compression=None) as source, \
                    store.open_output_stream(path, compression=None) as out:
                for record, fields in split_records(inflate(source)):
                    engine = zlib.compressobj(6, zlib.DEFLATED, _GZIP)
                    member = engine.compress(record) + engine.flush()
                    out.write(member)
                    rows.append((path, at, len(member), fields.get("warc-record-id"), fields.get("warc-type")))
                    at += len(member)
            index = pd.DataFrame(rows, columns=[c.split()[0] for c in INDEX.split(", ")])
            with store.open_output_stream(path + ".index", compression=None) as out:
                for row in rows:
                    out.write(json.dumps(row[1:]).encode("utf-8") + b"\n")
            yield index

    return archives.select("archive").mapInPandas(rewrite, INDEX).checkpoint()


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Read the records that the index names, each by its own place: RECORDS."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, _ = open_store(folder)
        for batch in batches:
            rows = []
            for archive, own in batch.groupby("archive", sort=False):
                with store.open_input_file(archive) as source:
                    for offset, length in zip(own["offset"], own["length"]):
                        source.seek(offset)
                        head, _, block = zlib.decompress(source.read(length), _GZIP).partition(b"\r\n\r\n")
                        fields = headers_of(head)
                        http, _, payload = block[:int(fields["content-length"])].partition(b"\r\n\r\n")
                        number = lambda name: int(fields[name].rstrip(">").rpartition(":")[2])
                        revisit = fields["warc-type"] == "revisit"
                        rows.append((number("warc-record-id"), int(headers_of(http)["content-length"]),
                                     fields["warc-payload-digest"].partition(":")[2] if revisit else digest_of(payload),
                                     fields["warc-type"], number("warc-refers-to") if revisit else None,
                                     fields.get("warc-target-uri"), None if revisit else payload))
            out = pd.DataFrame(rows, columns=[c.split()[0] for c in RECORDS.split(", ")])
            yield out.astype({"refers_to": "Int64"})

    return index.select("archive", "offset", "length").mapInPandas(read, RECORDS)


def archive_pages(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Archive every page and read the archives back: RECORDS, one row per page.

    Of pages with the same payload of at least ``least_bytes`` bytes, the one with the largest page_id is
    a response and the others are revisits that refer to it; shorter payloads are all responses. A null
    page is an empty payload, a null url is left out. Rows that repeat the largest id are all responses.
    """
    spark = pages.sparkSession
    work_dir(spark)
    folder = sub_dir(spark, f"archives-{uuid.uuid4().hex}")
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    rows = pages.select("page_id", F.col("url").cast("string").alias("url"), payload.alias("payload"))
    key = F.when(F.length("payload") >= least_bytes, F.sha1("payload"))
    same = (rows.select("page_id", key.alias("_same")).where(F.col("_same").isNotNull()).groupBy("_same")
            .agg(F.max("page_id").alias("_last"), F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n"))
    marked = (rows.withColumn("_key", key).join(same, F.col("_key") == F.col("_same"), "left")
              .withColumn("refers_to", F.when(F.col("page_id") != F.col("_last"), F.col("_last"))))
    return read_records(normalise_archives(write_archives(marked, folder), folder), folder)
