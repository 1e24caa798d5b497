"""Writing pages as WARC archives, and normalising archives that were compressed as a whole.

A record of a WARC file can be read alone only if it is a gzip member of its own. Many archives are
one gzip stream instead. The normaliser inflates such a stream once, from beginning to end, writes
every record as its own member and keeps an index of their places beside the archive, through which
single records can be read.

A page whose payload equals that of another page becomes a revisit record: it carries the digest
and length of the payload and names the page that has it.

Archives are written by the tasks into a folder that all machines share, each under a new name.
The table of archives that a step returns is written before the next step reads it and lists only
what finished tasks wrote, so a task that ran twice leaves an unlisted file and no double records.

Defined results: a NULL payload is empty, a NULL URL is left out, and a record without a page id
has an empty one. Of rows that repeat the largest page id, each is a response.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.llm.corpus import read_corpus_table
from lendwise.session import materialize, new_run_dir

_ARCHIVE_BYTES = 64 << 20
_READ_BYTES = 1 << 20
_ID = "urn:x-page:"
_ARCHIVES = "path string, index string, records long"
_RECORDS = (
    "record_id string, record_type string, url string, refers_to string, payload_bytes long, "
    "payload_digest string, payload binary"
)


def _storage(place: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", place))


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case Base32, as WARC headers carry it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(page_id: str, url: str | None, payload: bytes, response: str | None, date: str) -> bytes:
    """A response record, or a revisit of page ``response``, of an HTML page."""
    body = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    headers = {
        "WARC-Type": "response" if response is None else "revisit",
        "WARC-Record-ID": f"<{_ID}{page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": url and re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    if response is None:
        body += payload
    else:
        headers["WARC-Refers-To"] = f"<{_ID}{response}>"
        headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    headers["Content-Length"] = len(body)
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value is not None)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + body + b"\r\n\r\n"


def _headers(block: bytes) -> dict[str, str]:
    lines = block.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def split_records(stream: Iterator[bytes]) -> Iterator[bytes]:
    """The records of an uncompressed WARC stream, one at a time."""
    held = bytearray()
    end = None
    for part in stream:
        held += part
        while True:
            if end is None and (head := held.find(b"\r\n\r\n")) >= 0:
                end = head + 8 + int(_headers(bytes(held[:head]))["content-length"])
            if end is None or len(held) < end:
                break
            yield bytes(held[:end])
            del held[:end]
            end = None
    if held:
        raise ValueError(f"the archive ends within a record, {len(held)} bytes after the last whole one")


def inflated(stream: Iterator[bytes]) -> Iterator[bytes]:
    """The contents of a gzip stream of one or more members; one that is cut short is an error."""
    member, begun = zlib.decompressobj(31), False
    for part in stream:
        while part:
            begun = True
            yield member.decompress(part)
            part = member.unused_data
            if member.eof:
                member, begun = zlib.decompressobj(31), False
    if begun:
        raise ValueError("the archive's gzip stream ends early, so records may be missing")


def _parts(file: pa.NativeFile) -> Iterator[bytes]:
    while part := file.read(_READ_BYTES):
        yield part


def _new_archive(folder: str) -> tuple[pa.NativeFile, str]:
    storage, path = _storage(folder)
    storage.create_dir(path, recursive=True)
    name = f"{uuid.uuid4().hex}.warc.gz"
    return storage.open_output_stream(f"{path}/{name}", compression=None), f"{folder}/{name}"


def _listed(rows: list[tuple[str, str | None, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(
        [dict(zip(("path", "index", "records"), row, strict=True)) for row in rows],
        pa.schema([("path", pa.string()), ("index", pa.string()), ("records", pa.int64())]),
    )


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as archives of one gzip stream each.

    Returns the table of archives. A new archive begins after 64 MB of records.
    """
    pages = pages.select("page_id", "url", "html")
    digest = F.sha1(F.coalesce("html", F.lit("")).cast("binary"))
    payloads = materialize(pages.select("page_id", digest.alias("digest")))
    shared = payloads.groupBy("digest").agg(F.max("page_id").alias("response"), F.count(F.lit(1)).alias("pages"))
    revisits = materialize(
        payloads.join(materialize(shared.filter("pages > 1 AND response IS NOT NULL")), "digest")
        .filter(~F.col("page_id").eqNullSafe(F.col("response")))
        .select(F.col("page_id").alias("revisiting"), "digest", "response")
        .distinct()
    )
    marked = pages.withColumn("digest", digest)
    same = marked["page_id"].eqNullSafe(revisits["revisiting"]) & (marked["digest"] == revisits["digest"])
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file = None
        for batch in batches:
            for page_id, url, html, response in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if file is None:
                    file, path = _new_archive(folder)
                    packer, size, records = zlib.compressobj(1, zlib.DEFLATED, 31), 0, 0
                record = format_record("" if page_id is None else str(page_id), url, (html or "").encode(), response, date)
                file.write(packer.compress(record))
                size, records = size + len(record), records + 1
                if size >= _ARCHIVE_BYTES:
                    file.write(packer.flush())
                    file.close()
                    file = None
                    yield _listed([(path, None, records)])
        if file is not None:
            file.write(packer.flush())
            file.close()
            yield _listed([(path, None, records)])

    rows = marked.join(revisits, same, "left").select("page_id", "url", "html", F.col("response").cast("string"))
    return materialize(rows.mapInArrow(written, _ARCHIVES))


def _spread(archives: DataFrame) -> DataFrame:
    """One archive per task as far as possible; a gzip stream can't be shared between tasks."""
    return archives.repartition(max(archives.count(), 1), "path")


def normalise_archives(archives: DataFrame, folder: str, level: int = 6) -> DataFrame:
    """Rewrite ``archives`` (``path``) into ``folder`` with every record as its own gzip member.

    Beside each new archive lies its index, a text file with offset, length and record id per line.
    Returns the table of new archives.
    """

    def normalised(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for source in batch.column(0).to_pylist():
                storage, path = _storage(source)
                target, new_path = _new_archive(folder)
                offset, lines = 0, []
                with storage.open_input_stream(path, compression=None) as stream, target:
                    for record in split_records(inflated(_parts(stream))):
                        packer = zlib.compressobj(level, zlib.DEFLATED, 31)
                        member = packer.compress(record) + packer.flush()
                        record_id = _headers(record[: record.find(b"\r\n\r\n")]).get("warc-record-id", "")
                        lines.append(f"{offset}\t{len(member)}\t{record_id}\n")
                        target.write(member)
                        offset += len(member)
                index_storage, index_path = _storage(f"{new_path}.idx")
                with index_storage.open_output_stream(index_path, compression=None) as index:
                    index.write("".join(lines).encode())
                yield _listed([(new_path, f"{new_path}.idx", len(lines))])

    return materialize(_spread(archives.select("path")).mapInArrow(normalised, _ARCHIVES))


def _page_in(headers: dict[str, str], name: str) -> str | None:
    return headers.get(name, "").removeprefix(f"<{_ID}").removesuffix(">") or None


def parse_record(record: bytes, with_payload: bool = True) -> dict:
    """Headers and payload of a record; a revisit has no payload but tells its length and digest."""
    head = record.find(b"\r\n\r\n")
    headers = _headers(record[:head])
    body = record[head + 4 : head + 4 + int(headers["content-length"])]
    http, _, payload = body.partition(b"\r\n\r\n")
    full = headers["warc-type"] != "revisit"
    return {
        "record_id": _page_in(headers, "warc-record-id"),
        "record_type": headers["warc-type"],
        "url": headers.get("warc-target-uri"),
        "refers_to": _page_in(headers, "warc-refers-to"),
        "payload_bytes": len(payload) if full else int(_headers(http)["content-length"]),
        "payload_digest": payload_digest(payload) if full else headers["warc-payload-digest"].removeprefix("sha1:"),
        "payload": payload if full and with_payload else None,
    }


def read_archives(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """The records of normalised ``archives``, each read from the place that the index gives."""
    schema = pa.schema(
        [(name, {"long": pa.int64(), "binary": pa.binary()}.get(kind, pa.string())) for name, kind in map(str.split, _RECORDS.split(", "))]
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, index in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                storage, index_path = _storage(index)
                with storage.open_input_stream(index_path, compression=None) as lines:
                    places = [line.split("\t")[:2] for line in lines.read().decode().splitlines()]
                with storage.open_input_file(_storage(path)[1]) as archive:
                    for at in range(0, len(places), 256):
                        members = (archive.read_at(int(length), int(offset)) for offset, length in places[at : at + 256])
                        records = [parse_record(zlib.decompress(member, 31), with_payload) for member in members]
                        yield pa.RecordBatch.from_pylist(records, schema)

    return _spread(archives.select("path", "index")).mapInArrow(read, _RECORDS)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as archives, normalise these and read every record back."""
    run = new_run_dir(spark, "archives")
    written = write_archives(read_corpus_table(spark, folder, "pages"), f"{run}/streams")
    records = read_archives(normalise_archives(written, f"{run}/records"), with_payload=False)
    return records.select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
    )
