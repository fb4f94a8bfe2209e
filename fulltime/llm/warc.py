"""Web archives of compressed WARC records with a dictionary of their own.

Each archive starts with a Zstandard dictionary in a skippable frame, built from the first of
its records; every record after it is one frame compressed with that dictionary, so a reader can
start at any record. Pages are short and alike, which is where a dictionary pays.

Equal payloads are stored once: the record with the largest page id is the response, the others
revisit it.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fulltime.session import run_dir, stored

# Magic number of the skippable frame that holds an archive's dictionary.
DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 1 << 15
# Records that the dictionary is built from: the first of the archive, up to so many bytes.
SAMPLE_BYTES = 1 << 21
# What a record gives to the sample at most, so that a few long pages do not use it up.
RECORD_SAMPLE_BYTES = 1 << 15
# An empty skippable frame, which every Zstandard reader passes over. It is plain ASCII, so it
# can stand where Spark's text writer puts its line separator.
EMPTY_FRAME = struct.pack("<II", 0x184D2A50, 0).decode("ascii")
_URI_CHARACTERS = ":/?#[]@!$&'()*+,;=%~"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode("ascii")


def _record_id(page_id: int | None) -> str:
    return f"<urn:x-page:{'' if page_id is None else page_id}>"


def warc_record(page: dict, date: str) -> bytes:
    """The record of a page: an HTTP response, or only its head if the page revisits another."""
    payload = (page["html"] or "").encode()
    revisit = page["refers_to"] is not None
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = head.encode() + (b"" if revisit else payload)
    fields = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: {_record_id(page['page_id'])}",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if page["url"] is not None:
        fields.append(f"WARC-Target-URI: {quote(page['url'], safe=_URI_CHARACTERS)}")
    if revisit:
        fields.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        fields.append(f"WARC-Refers-To: {_record_id(page['refers_to'])}")
    return "\r\n".join(fields).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def build_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """A dictionary from sample records; None where they are too few or too short for one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records, k=512, d=8)
    except zstandard.ZstdError:
        return None


def _archive_frames(date: str):
    """Function for ``mapInArrow`` that turns a partition of pages into an archive's frames."""

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (warc_record(page, date) for batch in batches for at in range(0, len(batch), 100)
                   for page in batch.slice(at, 100).to_pylist())
        sample, size = [], 0
        for record in records:
            sample.append(record)
            size += min(len(record), RECORD_SAMPLE_BYTES)
            if size >= SAMPLE_BYTES:
                break
        dictionary = build_dictionary([record[:RECORD_SAMPLE_BYTES] for record in sample])
        writer = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
        out, size = [], 0
        if dictionary:
            content = dictionary.as_bytes()
            out.append(struct.pack("<II", DICTIONARY_FRAME, len(content)) + content)
        for record in chain(sample, records):
            out.append(writer.compress(record))
            size += len(out[-1])
            if size >= SAMPLE_BYTES:
                yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["frame"])
                out, size = [], 0
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["frame"])

    return frames


def with_revisits(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``html`` and ``refers_to``: for a page whose payload a page with a
    larger id has too, the largest such id; else null.

    A null html is an empty payload. Repeated rows of the largest id are all responses; a page
    without an id revisits any page that has its payload and an id.
    """
    digest = F.sha1(F.coalesce("html", F.lit("")).cast("binary"))
    rows = pages.select("page_id", "url", "html", digest.alias("digest"))
    shared = (rows.groupBy("digest").agg(F.max("page_id").alias("response"), F.count("*").alias("n"))
              .where("n > 1").drop("n"))
    # Stored, the table's real size decides whether the join broadcasts it or moves the pages.
    found = rows.join(stored(shared, "shared-payloads"), "digest", "left")
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("response")), F.col("response"))
    return found.select("page_id", "url", "html", refers.alias("refers_to"))


def write_archives(pages: DataFrame, path: str, date: str | None = None) -> None:
    """Write one archive per partition of ``pages`` below ``path``, on any store Spark writes to.

    ``date`` is the records' WARC-Date, by default now. Spark's file commit decides which
    archives count, so a task that is run again leaves no second copy.
    """
    date = date or datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    frames = with_revisits(pages).mapInArrow(_archive_frames(date), "frame binary")
    frames.select(F.col("frame").cast("string")).write.option("lineSep", EMPTY_FRAME).text(path)


def _fields(stream: io.BufferedReader) -> dict[str, str]:
    """Header fields up to the empty line, by lower-case name; the first line is under ''."""
    fields = {"": stream.readline().decode().strip()}
    while line := stream.readline().strip():
        name, _, value = line.decode().partition(":")
        fields[name.lower()] = value.strip()
    return fields


def read_records(archive: bytes) -> Iterator[dict]:
    """The records of one archive, decompressed one after another."""
    dictionary, start = None, 0
    if len(archive) >= 8:
        magic, size = struct.unpack_from("<II", archive)
        if magic == DICTIONARY_FRAME:
            start = 8 + size
            dictionary = zstandard.ZstdCompressionDict(archive[8:start])
    frames = io.BytesIO(archive)
    frames.seek(start)
    reader = zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(frames, read_across_frames=True)
    stream = io.BufferedReader(reader, 1 << 16)
    while stream.peek(1):
        warc = _fields(stream)
        block = io.BufferedReader(io.BytesIO(stream.read(int(warc["content-length"]))))
        stream.read(4)
        http = _fields(block)
        revisit = warc["warc-type"] == "revisit"
        payload = None if revisit else block.read()
        page, refers = (warc.get(f, "").removeprefix("<urn:x-page:").removesuffix(">")
                        for f in ("warc-record-id", "warc-refers-to"))
        yield {
            "page_id": int(page) if page else None,
            "payload_bytes": int(http["content-length"]) if revisit else len(payload),
            "payload_digest": warc["warc-payload-digest"].removeprefix("sha1:") if revisit else payload_digest(payload),
            "record_type": warc["warc-type"],
            "refers_to": int(refers) if refers else None,
            "url": warc.get("warc-target-uri"),
            "payload": payload,
        }


_RECORD_TYPE = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                          ("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string()),
                          ("payload", pa.binary())])


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row per record of the archives below ``path``; ``payloads=False`` leaves those null.

    Archives are read whole, one at a time in a task; their records are passed on in small
    batches.
    """

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column(0):
                out, size = [], 0
                for record in read_records(archive.as_py()):
                    out.append(record if payloads else record | {"payload": None})
                    size += record["payload_bytes"] if payloads else 100
                    if size >= SAMPLE_BYTES:
                        yield pa.RecordBatch.from_pylist(out, _RECORD_TYPE)
                        out, size = [], 0
                yield pa.RecordBatch.from_pylist(out, _RECORD_TYPE)

    archives = spark.read.format("binaryFile").load(path).select("content")
    return archives.mapInArrow(records, "page_id bigint, payload_bytes bigint, payload_digest string, "
                                        "record_type string, refers_to bigint, url string, payload binary")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page and read the archives back: size, digest and kind of each record."""
    path = run_dir(spark, "archives")
    write_archives(spark.read.parquet(f"{root.rstrip('/')}/pages.parquet"), path)
    return read_archives(spark, path, payloads=False).drop("url", "payload")
