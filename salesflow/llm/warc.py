"""Write web pages as WARC archives and read them back record by record.

Every record is a gzip member of its own. The reader walks an archive from front
to back: it inflates a bounded piece at a time, frames each record by its
Content-Length and checks the payload against its SHA-1 digest, so memory does not
depend on the size of an archive.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.llm.common import slices, utf8, written
from salesflow.session import new_run_dir

PIECE = 1 << 16
VERSION = b"WARC/1.1"
READABLE = {b"WARC/1.0", VERSION}
HTTP = "application/http; msgtype=response"
# Spark's names of storage systems, and those that pyarrow knows them by.
STORES = {"s3": "s3", "s3a": "s3", "s3n": "s3", "gs": "gs", "hdfs": "hdfs", "viewfs": "viewfs",
          "abfs": "abfs", "abfss": "abfss"}
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class DamagedArchive(ValueError):
    """An archive that breaks off, is not framed as it says, or fails a digest."""


def base32_sha1(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def file_system(address: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system of an address and the path in it; a bare path is local.

    Addresses of other storage than ``STORES`` has are refused.
    """
    scheme = re.match(r"([A-Za-z][A-Za-z0-9+.-]*):/", address)
    if scheme is None or scheme[1] == "file":
        return pyarrow.fs.LocalFileSystem(), re.sub("^file:(//)?", "", address)
    if scheme[1] not in STORES:
        raise ValueError(f"archives can't be kept on {scheme[1]}: storage")
    return pyarrow.fs.FileSystem.from_uri(STORES[scheme[1]] + address[len(scheme[1]):])


def record_id(page: int | None, sha1: str) -> str:
    """The same for equal pages, so that revisits can name the record they refer to."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, f'{page} {sha1}')}>"


def http_response(html: bytes) -> bytes:
    """A page as the answer of a web server."""
    return (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            b"Content-Length: %d\r\n\r\n" % len(html)) + html


def payload_of(headers: dict[str, str], block: bytes) -> bytes:
    """What a record is about: its block without the web server's own headers."""
    if headers.get("content-type", "").startswith("application/http"):
        return block.partition(b"\r\n\r\n")[2]
    return block


def record_bytes(headers: dict[str, str], block: bytes) -> bytes:
    """One record as a gzip member."""
    head = "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v is not None)
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    return (pack.compress(VERSION + b"\r\n" + head.encode()
                          + f"Content-Length: {len(block)}\r\n\r\n".encode())
            + pack.compress(block) + pack.compress(b"\r\n\r\n") + pack.flush())


def _inflated(archive: BinaryIO) -> Iterator[Iterator[bytes]]:
    """For each gzip member, its content in pieces of bounded size."""
    rest = archive.read(PIECE)

    def member() -> Iterator[bytes]:
        nonlocal rest
        unpack = zlib.decompressobj(31)
        while not unpack.eof:
            if not rest and not (rest := archive.read(PIECE)):
                raise DamagedArchive("the archive ends within a record")
            try:
                piece = unpack.decompress(rest, PIECE)
            except zlib.error as error:
                raise DamagedArchive(str(error)) from error
            rest = unpack.unused_data if unpack.eof else unpack.unconsumed_tail
            if piece:
                yield piece
        rest = rest or archive.read(PIECE)

    while rest:
        yield member()


def read_records(archive: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (lower-case names) and block of each record, checked against its digest."""
    for pieces in _inflated(archive):
        data = bytearray()
        while (end := data.find(b"\r\n\r\n")) < 0:
            if not (piece := next(pieces, b"")):
                raise DamagedArchive("a record has no end of headers")
            data += piece
        version, *lines = bytes(data[:end]).split(b"\r\n")
        if version not in READABLE:
            raise DamagedArchive(f"not a record of this version: {version[:20]!r}")
        headers = {k.strip().lower(): v.strip() for k, _, v in
                   (x.decode("utf-8").partition(":") for x in lines)}
        size, block = int(headers["content-length"]), data[end + 4:]
        for piece in pieces:
            block += piece
            if len(block) > size + 4:
                break
        if len(block) != size + 4 or block[size:] != b"\r\n\r\n":
            raise DamagedArchive("a record's length is not its Content-Length")
        block = bytes(memoryview(block)[:size])
        kind, _, digest = headers.get("warc-block-digest", "").partition(":")
        if kind == "sha1" and digest.upper() not in (
                base32_sha1(hashlib.sha1(block).digest()), hashlib.sha1(block).hexdigest().upper()):
            raise DamagedArchive("a record fails its digest")
        yield headers, block


def write_archives(pages: DataFrame, archive_rows: int = 20_000) -> DataFrame:
    """Write ``pages`` as archives on shared storage; returns ``path, records``.

    ``pages`` has ``page_id, url, html``. Of pages with equal payloads, the one with
    the largest id becomes a response record and the others revisit records that
    refer to it. Archives of lost or repeated tasks are left unlisted. A null page is
    an empty payload; a page without an id is a response unless a page with an id has
    its payload; rows equal in id and payload have equal records.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    digests = written(pages.select(F.col("page_id").cast("long"), F.sha1(html).alias("sha1"))
                      .distinct(), "warc-digests")
    latest = digests.groupBy("sha1").agg(F.max("page_id").alias("latest"),
                                         F.count("*").alias("n")).where("n > 1").drop("n")
    repeats = (digests.join(latest, "sha1").where("not page_id <=> latest")
               .select(F.col("page_id").alias("id"), F.col("sha1").alias("digest"), "latest"))
    rows = (pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"),
                         html.alias("html"), F.sha1(html).alias("sha1"))
            .join(repeats, F.expr("page_id <=> id and sha1 = digest"), "left")
            .select("page_id", "url", "sha1", "latest",
                    F.when(F.col("latest").isNull(), F.col("html")).alias("html"),
                    F.octet_length("html").alias("size")))
    folder = new_run_dir(pages.sparkSession, "warc")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = file_system(folder)
        store.create_dir(base, recursive=True)
        out, name, count = None, "", 0

        def listed() -> pa.RecordBatch:
            out.close()
            return pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [count]})

        for batch in slices(batches, "html"):
            columns = [batch.column(c).to_pylist() for c in ("page_id", "url", "sha1", "latest")]
            sizes = batch.column("size").to_pylist()
            for page, url, sha1, latest, size, block in zip(
                    *columns, sizes, utf8(batch.column("html")), strict=True):
                if out is None:
                    name, count = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{base}/{name}", compression=None)
                digest = "sha1:" + base32_sha1(bytes.fromhex(sha1))
                block = http_response(block or b"") if latest is None else b""
                out.write(record_bytes({
                    "WARC-Type": "response" if latest is None else "revisit",
                    "WARC-Record-ID": record_id(page, sha1),
                    "WARC-Date": datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"),
                    "Content-Type": HTTP if latest is None else None,
                    "WARC-Target-URI": url and " ".join(url.split()),
                    "X-Page-ID": page, "X-Payload-Length": size,
                    "WARC-Payload-Digest": digest,
                    "WARC-Block-Digest": "sha1:" + base32_sha1(hashlib.sha1(block).digest()),
                    "WARC-Profile": None if latest is None else REVISIT,
                    "WARC-Refers-To": None if latest is None else record_id(latest, sha1),
                    "X-Refers-To-Page-ID": latest}, block))
                count += 1
                if count >= archive_rows:
                    yield listed()
                    out = None
        if out is not None:
            yield listed()

    return written(rows.mapInArrow(write, "path string, records long"), "warc-archives")


def read_archives(archives: DataFrame) -> DataFrame:
    """Records of the archives whose addresses are listed in ``path``.

    Returns ``page_id, url, record_type, payload_bytes, payload_digest, refers_to`` and
    ``payload`` (null but for responses). Archives of other programs are read too: what
    their records don't say about the payload is taken from it, and page ids are null. A
    damaged archive fails the job.
    """
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()),
                        ("record_type", pa.string()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("refers_to", pa.int64()),
                        ("payload", pa.binary())])

    def number(text: str | None) -> int | None:
        return None if text is None else int(text)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for address in (p for b in batches for p in b.column("path").to_pylist()):
            store, path = file_system(address)
            rows, held = [], 0
            with store.open_input_stream(path, compression=None) as archive:
                for headers, block in read_records(archive):
                    kind, payload = headers["warc-type"], payload_of(headers, block)
                    said = headers.get("warc-payload-digest", "")
                    rows.append((number(headers.get("x-page-id")), headers.get("warc-target-uri"),
                                 kind, int(headers.get("x-payload-length", len(payload))),
                                 said.removeprefix("sha1:") if said.startswith("sha1:")
                                 else base32_sha1(hashlib.sha1(payload).digest()),
                                 number(headers.get("x-refers-to-page-id")),
                                 payload if kind == "response" else None))
                    held += len(block)
                    if held > 4 << 20 or len(rows) >= 5000:
                        yield _batch(rows, schema)
                        rows, held = [], 0
            if rows:
                yield _batch(rows, schema)

    return archives.select("path").repartition(max(1, archives.count())).mapInArrow(
        read, "page_id long, url string, record_type string, payload_bytes long, "
              "payload_digest string, refers_to long, payload binary")


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), schema.types, strict=True)],
        schema=schema)
