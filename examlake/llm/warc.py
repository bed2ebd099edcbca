"""Write web pages as WARC archives and read archives back record by record.

Every record is a gzip member of its own. A page whose payload an archived page
already has becomes a revisit record, which refers to that page and holds the HTTP
headers only. The reader streams an archive: it inflates piece by piece, frames records
by their content length and checks their digests.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examlake.sources.workspace import fresh_folder

REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
READ_BYTES = 1 << 16


def digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(page: str, url: str, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One WARC record as a gzip member; a revisit if it refers to another page."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\x00-\x20]", lambda c: f"%{ord(c[0]):02X}", url),
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        fields |= {"WARC-Profile": REVISIT, "WARC-Refers-To": f"<urn:page:{refers_to}>"}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    zipped = zlib.compressobj(6, wbits=31)
    return zipped.compress(head.encode() + block + b"\r\n\r\n") + zipped.flush()


def write_archives(
    pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
    date: str = "1970-01-01T00:00:00Z", least_bytes: int = 0,
) -> None:
    """Write one record per page to new archives in ``folder``.

    Of pages with equal payloads of at least ``least_bytes`` bytes, that with the largest id is
    a response and the others revisit it (repeated rows of that id are responses too). A null
    payload is empty, a null URL too. Spark's own writer commits the files, so a task that is
    run again leaves no half-written archive.
    """
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id_col).alias("page"), F.col(url_col).alias("url"), payload.alias("payload"))
    rows = rows.withColumn("sha1", F.sha1("payload"))
    last = rows.where(F.octet_length("payload") >= least_bytes).groupBy("sha1").agg(
        F.max("page").alias("last"), F.count("*").alias("n")).where("n > 1").select("sha1", "last")
    found = rows.join(last, "sha1", "left").withColumn("last", F.when(F.col("page") < F.col("last"), F.col("last")))
    found = found.select(*[F.col(c).cast("string") for c in ("page", "url", "last")], "payload")

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for page, url, last, payload in zip(*(c.to_pylist() for c in batch.columns)):
                member = record(page or "", url or "", payload, last, date)
                if member[-1]:  # its size needs the highest byte: an empty member ends in zero again
                    member += zlib.compressobj(wbits=31).flush()
                yield pa.RecordBatch.from_arrays([pa.array([member[:-1]], pa.binary())], ["member"])

    # A gzip member ends in the high byte of its size, zero below 16 MB: the line separator writes it.
    found.mapInArrow(records, "member binary").select(F.col("member").cast("string")).write.option(
        "lineSep", "\0").option("compression", "none").text(folder)


class Inflated:
    """Reads a stream of gzip members a piece at a time."""

    def __init__(self, source: BinaryIO):
        self._source, self._member, self._held = source, zlib.decompressobj(31), bytearray()

    def _fill(self) -> bool:
        data = self._member.unused_data if self._member.eof else b""
        if self._member.eof:
            self._member = zlib.decompressobj(31)
        data = data or self._member.unconsumed_tail or self._source.read(READ_BYTES)
        if not data:
            return False
        self._held += self._member.decompress(data, READ_BYTES)
        return True

    def line(self) -> bytes:
        """Up to and with the next line feed; what is left at the end."""
        at = 0
        while (end := self._held.find(b"\n", at)) < 0:
            at = len(self._held)
            if not self._fill():
                end = at - 1
                break
        return self._take(end + 1)

    def read(self, size: int) -> bytes:
        while len(self._held) < size:
            if not self._fill():
                raise EOFError("archive ends inside a record")
        return self._take(size)

    def _take(self, size: int) -> bytes:
        out = bytes(self._held[:size])
        del self._held[:size]
        return out


def fields(source: Inflated) -> dict[str, str]:
    """Header fields up to the empty line, by lower-case name."""
    out = {}
    while (line := source.line().decode("utf-8", "replace").strip("\r\n")):
        name, _, value = line.partition(":")
        out[name.lower()] = value.strip()
    return out


def read_records(stream: BinaryIO) -> Iterator[dict]:
    """The records of one archive in order; raises ValueError where a digest does not match."""
    source = Inflated(stream)
    while line := source.line():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record begins with {line[:40]!r}")
        head = fields(source)
        block = source.read(int(head["content-length"]))
        if (want := head.get("warc-block-digest")) and want != f"sha1:{digest(block)}":
            raise ValueError(f"wrong block digest in {head.get('warc-record-id')}")
        kind, http, payload = head.get("warc-type"), {}, block
        if head.get("content-type", "").startswith("application/http"):
            top, _, payload = block.partition(b"\r\n\r\n")
            http = dict(x.lower().split(": ", 1) for x in top.decode("latin-1").split("\r\n")[1:] if ": " in x)
        want = head.get("warc-payload-digest", "")
        if kind == "response" and want.startswith("sha1:") and want != f"sha1:{digest(payload)}":
            raise ValueError(f"wrong payload digest in {head.get('warc-record-id')}")
        yield {
            "record_id": head.get("warc-record-id"), "record_type": kind, "url": head.get("warc-target-uri"),
            "refers_to": head.get("warc-refers-to"), "payload_digest": want.removeprefix("sha1:") or None,
            "payload_bytes": int(http.get("content-length", len(payload))),
            "payload": None if kind == "revisit" else payload,
        }


def opened(path: str) -> BinaryIO:
    """A stream of a file on a mounted disk or in a store that Arrow knows."""
    if path.startswith("file:") or "://" not in path:
        return open(re.sub("^file:/*", "/", path), "rb")
    from pyarrow import fs

    store, name = fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))
    return store.open_input_stream(name, compression=None)


RECORDS = (
    "record_id string, record_type string, url string, refers_to string, payload_digest string, "
    "payload_bytes bigint, payload binary"
)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the archives in ``folder``; ``payload`` is null for revisits.

    ``payload_bytes`` and ``payload_digest`` are those of the full payload for revisits too.
    A task reads an archive in sequence and holds one record at a time.
    """
    files = spark.read.format("binaryFile").load(folder).select("path")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = pa.schema([(n, pa.int64() if t == "bigint" else pa.binary() if t == "binary" else pa.string())
                           for n, t in (x.split() for x in RECORDS.split(", "))])
        for batch in batches:
            for path in batch.column(0).to_pylist():
                with opened(path) as stream:
                    for row in read_records(stream):
                        yield pa.RecordBatch.from_pylist([row], types)

    return files.mapInArrow(read, RECORDS)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """All pages written to archives in the work folder and read back, one row per record."""
    folder = fresh_folder(spark, "archives")
    write_archives(spark.read.parquet(f"{root}/pages.parquet"), folder)

    def page(column: str) -> F.Column:
        return F.regexp_extract(column, "^<urn:page:(.*)>$", 1).try_cast("long")

    return read_archives(spark, folder).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))
