"""WARC archives: a writer that stores equal payloads once, and a splittable reader.

Each record is a gzip member of its own, so an archive can be read from any
offset. A task gets a byte range, looks for the gzip magic number, and owns every
record that starts inside its range, also one that ends beyond it. A candidate
counts only if it decodes to a record with others right behind it: a page can
be an archive itself, whose records look real but lead nowhere.
"""

from __future__ import annotations

import hashlib
import io
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.shared_files import create, open_input
from tradelens.llm.staging import read_table, prepare_workers, stage
from tradelens.session import run_folder

#: Payloads from this size on are stored once; later copies refer to the first.
MIN_REVISIT_BYTES = 100
#: Bytes of an archive that one task scans.
SPLIT_BYTES = 64 << 20
GZIP_MAGIC = b"\x1f\x8b\x08"
VERSION = b"WARC/"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNK = 1 << 14
#: How far records must follow each other behind a candidate, or to the archive's end.
CONFIRM_BYTES = 16 << 20
READ_BATCH = 16 << 20

RECORD_SCHEMA = ("record_id string, record_type string, target_uri string, refers_to string, "
                 "payload binary, payload_bytes long, payload_digest string")


def record(record_type: str, record_id: str, uri: str | None, payload: bytes, digest: str,
           refers_to: str | None, date: str) -> bytes:
    """One compressed record; a revisit keeps the payload's size and digest but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if record_type == "response" else b"")
    head = [("WARC-Type", record_type), ("WARC-Record-ID", record_id), ("WARC-Date", date),
            ("WARC-Target-URI", uri), ("WARC-Payload-Digest", f"sha256:{digest}"),
            ("WARC-Refers-To", refers_to), ("WARC-Profile", refers_to and IDENTICAL),
            ("Content-Type", "application/http; msgtype=response"), ("Content-Length", len(block))]
    lines = "".join(f"{name}: {_one_line(str(value))}\r\n" for name, value in head if value is not None)
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


def _one_line(value: str) -> str:
    return " ".join(value.split("\n")).replace("\r", " ")


def parse(data: bytes) -> dict:
    """Fields of one uncompressed record; checks a response's payload against its digest."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = _fields(head)
    http, _, payload = rest[:int(fields["content-length"])].partition(b"\r\n\r\n")
    digest = fields.get("warc-payload-digest", "").removeprefix("sha256:") or None
    out = {"record_id": fields.get("warc-record-id"), "record_type": fields.get("warc-type"),
           "target_uri": fields.get("warc-target-uri"), "refers_to": fields.get("warc-refers-to"),
           "payload": None, "payload_bytes": int(_fields(http).get("content-length", len(payload))),
           "payload_digest": digest}
    if out["record_type"] != "revisit":
        found = hashlib.sha256(payload).hexdigest()
        if digest and digest != found:
            raise ValueError(f"{out['record_id']}: the payload doesn't match its digest")
        out |= {"payload": payload, "payload_bytes": len(payload), "payload_digest": found}
    return out


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def _unpacked(file, place: int) -> Iterator[tuple[bytes, int]]:
    """Pieces of the gzip member at ``place``, each with the place that reading has reached."""
    file.seek(place)
    unpacker = zlib.decompressobj(31)
    while not unpacker.eof:
        chunk = file.read(CHUNK)
        if not chunk:
            raise EOFError("the archive ends inside a record")
        place += len(chunk)
        piece = unpacker.decompress(chunk)
        yield piece, place - len(unpacker.unused_data)


def records(file, start: int, stop: int) -> Iterator[bytes]:
    """Uncompressed records whose gzip member starts in ``[start, stop)`` of ``file``."""
    place = _next_record(file, start, stop, known=start == 0)
    while place is not None:
        parts = []
        for piece, place in _unpacked(file, place):
            parts.append(piece)
        yield b"".join(parts)
        place = _next_record(file, place, stop, known=True)


def _next_record(file, start: int, stop: int, known: bool) -> int | None:
    """Offset of the first record at or after ``start`` and before ``stop``.

    ``known`` says that a record may be taken for real if it is right there.
    """
    if known and start < stop and _record_end(file, start, whole=False):
        return start
    while start < stop:
        file.seek(start)
        chunk = file.read(CHUNK)
        found = chunk.find(GZIP_MAGIC)
        if found < 0:
            if len(chunk) < len(GZIP_MAGIC):
                return None
            start += len(chunk) - len(GZIP_MAGIC) + 1
            continue
        start += found
        if start < stop and _leads_on(file, start):
            return start
        start += 1
    return None


def _record_end(file, place: int, whole: bool = True) -> int | None:
    """Where the record at ``place`` ends, or how far its beginning reaches; null if none is there."""
    head = b""
    try:
        for piece, end in _unpacked(file, place):
            head = head if len(head) >= len(VERSION) else head + piece
            if len(head) >= len(VERSION) and not (whole and head.startswith(VERSION)):
                break
    except (zlib.error, EOFError):
        return None
    return end if head.startswith(VERSION) else None


def _leads_on(file, place: int) -> bool:
    """Whether records follow each other from ``place`` on."""
    far = place + CONFIRM_BYTES
    while place is not None and place < far:
        place = _record_end(file, place)
        if place is not None:
            file.seek(place)
            if not file.read(1):
                return True
    return place is not None


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages (page_id, url, html)`` as records; ``(path, length)`` of each archive.

    Of pages with equal payloads of at least ``MIN_REVISIT_BYTES`` that with
    the smallest ``page_id`` is a response and the others revisit it. A null
    ``html`` is an empty payload. Rows that repeat a ``page_id`` are each
    written; a page without an id gets a response of its own, without number.
    """
    prepare_workers()
    digested = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn(
        "digest", F.sha2("html", 256))
    repeated = stage(digested.where(F.octet_length("html") >= MIN_REVISIT_BYTES)
                     .groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
                     .where("n > 1").select("digest", "first"), "repeated-payloads")
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        path, file = None, None
        for batch in batches:
            for row in batch.itertuples(index=False):
                if file is None:
                    path, file = create(folder, ".warc.gz")
                first = None if pd.isna(row.first) or pd.isna(row.page_id) or row.first == row.page_id else row.first
                file.write(record("response" if first is None else "revisit", page_urn(row.page_id), row.url,
                                  row.html.encode(), row.digest, first and page_urn(first), date))
        if file is not None:
            length = file.tell()
            file.close()
            yield pd.DataFrame({"path": [path], "length": [length]})

    joined = digested.join(repeated, "digest", "left").select(
        F.col("page_id").cast("string"), "url", "html", "digest", F.col("first").cast("string"))
    return stage(joined.mapInPandas(write, "path string, length long"), "archives")


def page_urn(page_id: str | None) -> str:
    return f"<urn:page:{'' if pd.isna(page_id) else page_id}>"


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """``(path, length)`` of the archives in a folder."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(folder)
            .select("path", "length"))


def read_archives(archives: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Every record of ``archives (path, length)``, see ``RECORD_SCHEMA``.

    Revisits have no payload, but its size and digest. Pages that are archives
    themselves may have up to ``CONFIRM_BYTES``, if a range starts inside them.
    """
    prepare_workers()

    def read(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, start in zip(batch.path, batch.start):
                rows, size = [], 0
                with io.BufferedReader(open_input(path), 1 << 20) as file:
                    for data in records(file, start, start + split_bytes):
                        rows.append(parse(data))
                        size += len(data)
                        if size > READ_BATCH:
                            yield pd.DataFrame(rows)
                            rows, size = [], 0
                if rows:
                    yield pd.DataFrame(rows)

    ranges = archives.where("length > 0").select(
        "path", F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(split_bytes).cast("long")))
        .alias("start"))
    return ranges.repartition(max(1, ranges.count())).mapInPandas(read, RECORD_SCHEMA)


def archive_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, read the archives back and list what they hold of each page."""
    archives = write_archives(read_table(spark, data_dir, "pages"), run_folder(spark, "warc"))
    number = lambda urn: F.regexp_extract(urn, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    return read_archives(archives).select(
        number(F.col("record_id")).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        number(F.col("refers_to")).alias("refers_to"))
