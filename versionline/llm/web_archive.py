"""Web archives (WARC) compressed with Zstandard: a writer and a reader.

An archive starts with a skippable frame that holds the compression dictionary;
after it comes one Zstandard frame per record.  The reader loads the dictionary,
decodes frame by frame, so memory holds one record at a time, and checks each
record's headers, lengths and payload digest.

Tasks write archives to a shared folder.  Every attempt of a task takes a new
file name, and only the names that a finished attempt returns are used, so a
lost or repeated attempt neither loses nor doubles records.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from versionline.llm.common import read_table
from versionline.sources.sinks import materialize, new_folder

DICTIONARY_FRAME = 0x184D2A5D
_ZSTD_MAGIC = b"\x28\xb5\x2f\xfd"
#: Payloads of at least so many bytes are stored once and then revisited.
REVISIT_BYTES = 0
#: An archive's dictionary is trained on its first records, up to these bounds.
_SAMPLE_RECORDS, _SAMPLE_BYTES, _DICTIONARY_BYTES = 200, 4 << 20, 32 << 10
_CHUNK = 1 << 20
_IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD_FIELDS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, problem string"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record.  With `refers_to` it is a revisit without the payload,
    whose length stays in the HTTP header.  Without a page_id, the record gets an
    id of its own."""
    record_id = uuid.uuid4().urn if page_id is None else f"urn:x-page:{page_id}"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", f"<{record_id}>"), ("WARC-Date", date)]
    if url is not None:
        fields.append(("WARC-Target-URI", re.sub(r"[\x00-\x20]", lambda c: f"%{ord(c[0]):02X}", url)))
    if refers_to is not None:
        fields += [("WARC-Refers-To", f"<urn:x-page:{refers_to}>"), ("WARC-Profile", _IDENTICAL)]
    fields += [("WARC-Payload-Digest", f"sha1:{payload_digest(payload)}"), ("Content-Type", "application/http;msgtype=response"), ("Content-Length", str(len(block)))]
    head = "".join(f"{name}: {value}\r\n" for name, value in fields)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def _headers(lines: bytes) -> dict[str, str]:
    pairs = (line.split(":", 1) for line in lines.decode("utf-8", "replace").split("\r\n") if ":" in line)
    return {name.strip().lower(): value.strip() for name, value in pairs}


def parse_record(record: bytes) -> dict:
    """The fields of one record; `problem` names the first check it fails."""
    head, _, rest = record.partition(b"\r\n\r\n")
    version, _, lines = head.partition(b"\r\n")
    fields = _headers(lines)
    page = re.fullmatch(r"<urn:x-page:(-?\d+)>", fields.get("warc-record-id", ""))
    refers = re.fullmatch(r"<urn:x-page:(-?\d+)>", fields.get("warc-refers-to", ""))
    kind, size = fields.get("warc-type"), fields.get("content-length", "")
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    http, _, payload = rest[:-4].partition(b"\r\n\r\n")
    declared = _headers(http).get("content-length", "")
    problem = None
    if not version.startswith(b"WARC/1."):
        problem = "version"
    elif "warc-record-id" not in fields or kind not in ("response", "revisit") or "warc-date" not in fields or (kind == "revisit") != (refers is not None):
        problem = "headers"
    elif not size.isdigit() or int(size) != len(rest) - 4 or not rest.endswith(b"\r\n\r\n"):
        problem = "record length"
    elif not declared.isdigit() or len(payload) != (int(declared) if kind == "response" else 0):
        problem = "payload length"
    elif kind == "response" and payload_digest(payload) != digest:
        problem = "payload digest"
    return {
        "page_id": page and int(page[1]),
        "url": fields.get("warc-target-uri"),
        "record_type": kind,
        "refers_to": refers and int(refers[1]),
        "payload_bytes": int(declared) if declared.isdigit() else None,
        "payload_digest": digest,
        "problem": problem,
        "payload": payload,
    }


def write_archive(out: BinaryIO, records: Iterator[bytes]) -> int:
    """Write records to an open file; returns their number."""
    sample, size = [], 0
    for record in records:
        sample.append(record)
        size += len(record)
        if len(sample) >= _SAMPLE_RECORDS or size >= _SAMPLE_BYTES:
            break
    try:
        dictionary = zstandard.train_dictionary(_DICTIONARY_BYTES, [s[: _SAMPLE_BYTES // _SAMPLE_RECORDS] for s in sample])
    except (zstandard.ZstdError, ValueError):  # too few records, or too alike
        dictionary = None
    content = dictionary.as_bytes() if dictionary else b""
    out.write(struct.pack("<II", DICTIONARY_FRAME, len(content)) + content)
    packer = zstandard.ZstdCompressor(level=3, dict_data=dictionary) if dictionary else zstandard.ZstdCompressor(level=3)
    count = 0
    for part in (sample, records):
        for record in part:
            out.write(packer.compress(record))
            count += 1
    return count


def read_archive(source: BinaryIO) -> Iterator[bytes]:
    """The decoded records of an open archive."""
    start = source.read(8)
    dictionary = None
    if len(start) == 8 and struct.unpack("<I", start[:4])[0] == DICTIONARY_FRAME:
        content = source.read(struct.unpack("<I", start[4:])[0])
        if content.startswith(_ZSTD_MAGIC):
            content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
        dictionary = zstandard.ZstdCompressionDict(content) if content else None
        start = b""
    opener = zstandard.ZstdDecompressor(dict_data=dictionary) if dictionary else zstandard.ZstdDecompressor()
    data = start or source.read(_CHUNK)
    while data:
        frame, parts = opener.decompressobj(), []
        while True:
            parts.append(frame.decompress(data))
            if frame.eof:
                break
            data = source.read(_CHUNK)
            if not data:
                raise ValueError("the archive ends within a record")
        yield b"".join(parts)
        data = frame.unused_data or source.read(_CHUNK)


def _open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder given as a path or URI."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", uri))


def write_archives(pages: DataFrame, folder: str, revisit_bytes: int = REVISIT_BYTES, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Archive pages (page_id, url, html) in `folder`, one file per task.

    Of equal payloads of at least `revisit_bytes` bytes the one with the largest
    page_id is stored, and the others refer to it.  NULL html is an empty
    payload.  A row without a page_id refers to others, but none refers to it.
    Returns the files written, as (path, records).
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    known = pages.select(F.col("page_id").cast("long"), "url", html.alias("html"), F.sha2(html, 256).alias("digest"))
    stored = known.where(F.octet_length("html") >= revisit_bytes).groupBy("digest").agg(F.max("page_id").alias("stored_id"))
    refers = F.when(~F.col("stored_id").eqNullSafe(F.col("page_id")), F.col("stored_id"))
    planned = known.join(stored, "digest", "left").select("page_id", "url", "html", refers.alias("refers_to"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.cast(pa.binary()) if i == 2 else column for i, column in enumerate(batch.columns)), strict=True))
        records = (build_record(page.as_py(), url.as_py(), payload.as_py(), refers.as_py(), date) for page, url, payload, refers in rows)
        store, base = _open_folder(folder)
        store.create_dir(base, recursive=True)
        path = f"{base}/{uuid.uuid4().hex}.warc.zst"
        with store.open_output_stream(path) as out:
            count = write_archive(out, records)
        yield pa.RecordBatch.from_arrays([pa.array([path.rpartition("/")[2]]), pa.array([count])], ["name", "records"])

    return materialize(planned.mapInArrow(run, "name string, records long")).select(F.concat(F.lit(folder.rstrip("/") + "/"), "name").alias("path"), "records")


def read_archives(files: DataFrame, with_payload: bool = False) -> DataFrame:
    """The records of the archives in `files` (path), each archive in a task.

    `problem` is NULL for valid records.  An archive that breaks off yields a
    last row with the reason and no record.
    """
    schema = _RECORD_FIELDS + (", payload binary" if with_payload else "")
    names = [field.split()[0] for field in schema.split(", ")]

    def records(path: str) -> Iterator[dict]:
        store, place = _open_folder(path)
        try:
            with store.open_input_stream(place) as source:
                yield from map(parse_record, read_archive(source))
        except (ValueError, zstandard.ZstdError) as error:
            yield {"problem": str(error)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
        layout = pa.schema([(field.split()[0], kinds[field.split()[1]]) for field in schema.split(", ")])
        for batch in batches:
            for path in batch.column(0):
                rows, size = [], 0
                for record in records(path.as_py()):
                    size += record.get("payload_bytes") or 0
                    rows.append({name: record.get(name) for name in names})
                    if len(rows) >= 1000 or with_payload and size >= _CHUNK:
                        yield pa.RecordBatch.from_pylist(rows, layout)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, layout)

    # File names are too small for Spark to spread them by itself.
    spread = files.select("path").repartition(max(1, files.count()), "path")
    return spread.mapInArrow(run, schema)


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and list their records."""
    files = write_archives(read_table(spark, tables_dir, "pages"), new_folder(spark, "web_archive"))
    return read_archives(files).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "problem")
