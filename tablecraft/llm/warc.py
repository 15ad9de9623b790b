"""Web pages as WARC records in Zstandard files that can be read at any record."""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablecraft.llm import files
from tablecraft.sources.tables import materialize

FRAME_BYTES = 1 << 20  # records that are compressed together, unless one is larger
BUNDLE_BYTES = 1 << 28  # uncompressed size after which a new file begins
# The seekable format of Zstandard: a skippable frame with each frame's compressed and full size.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
ID_PREFIX = "urn:page:"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A WARC record of a page: a response with its payload, or a revisit that names the response."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    body = http.encode() + (payload if refers_to is None else b"")
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{ID_PREFIX}{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(body)}",
    ]
    if url is not None:
        head.append("WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <{ID_PREFIX}{refers_to}>", f"WARC-Profile: {SAME_PAYLOAD}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def parse_records(data: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Each record's offset, headers (names in lower case) and block."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode().split("\r\n")
        headers = {k.lower(): v for k, v in (line.split(": ", 1) for line in lines[1:])}
        body = end + 4
        size = int(headers["content-length"])
        yield at, headers, data[body : body + size]
        at = body + size + 4


def seek_table(sizes: list[tuple[int, int]]) -> bytes:
    """The footer for frames of these (compressed, full) sizes."""
    entries = b"".join(struct.pack("<II", *s) for s in sizes) + struct.pack("<IBI", len(sizes), 0, SEEKABLE)
    return struct.pack("<II", SKIPPABLE, len(entries)) + entries


def frame_places(source) -> list[tuple[int, int]]:
    """Where each frame of an open bundle begins and its compressed size, from the footer."""
    size = source.size()
    source.seek(size - 9)
    n, flags, magic = struct.unpack("<IBI", source.read(9))
    if magic != SEEKABLE or flags & 0x80:
        raise ValueError("not a bundle with a plain seek table")
    source.seek(size - 9 - 8 * n)
    at, places = 0, []
    for packed, _ in struct.iter_unpack("<II", source.read(8 * n)):
        places.append((at, packed))
        at += packed
    return places


def read_frame(source, place: tuple[int, int]) -> bytes:
    source.seek(place[0])
    return zstandard.ZstdDecompressor().decompress(source.read(place[1]))


def read_record(path: str, frame: int, offset: int) -> tuple[dict[str, str], bytes]:
    """One record's headers and block, by its row of the index; only its frame is unpacked."""
    with files.open_for_reading(path) as source:
        data = read_frame(source, frame_places(source)[frame])
    _, headers, block = next(parse_records(data[offset:]))
    return headers, block


def write_archives(
    df: DataFrame, key: str = "page_id", url: str = "url", payload: str = "html", least_bytes: int = 0,
    date: str | None = None,
) -> DataFrame:
    """Write a WARC record per row and return the index: ``key``, ``path``, ``frame``, ``offset``.

    Among records with equal payloads of at least ``least_bytes`` the one with the smallest key
    is a response and the others are revisits of it; rows that repeat this smallest key are
    responses too. A missing payload is an empty one, and a record without a key always a
    response. ``date`` is the crawl date (ISO, UTC), by default the current time. An empty
    table gives no files.
    """
    folder = files.new_folder(df.sparkSession, "warc")
    date = date or datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = df.select(
        F.col(f"`{key}`").alias("key"), F.col(f"`{url}`").alias("url"),
        F.coalesce(F.col(f"`{payload}`"), F.lit("")).cast("binary").alias("payload"),
    ).withColumn("digest", F.sha1("payload"))
    shared = pages.filter(F.octet_length("payload") >= least_bytes).groupBy(F.col("digest").alias("d"))
    shared = shared.agg(F.min("key").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n")
    pages = pages.join(shared, F.col("digest") == F.col("d"), "left")
    refers = F.when(F.col("key") != F.col("first"), F.col("first")).alias("refers_to")
    pages = pages.select("key", "url", "payload", refers)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=3)
        out, path, sizes, records, held, written = None, "", [], [], 0, 0
        rows: list[tuple] = []

        def end_frame() -> None:
            nonlocal held, written
            if records:
                packed = packer.compress(b"".join(records))
                out.write(packed)
                sizes.append((len(packed), held))
                records.clear()
                written, held = written + held, 0

        def end_bundle() -> pa.RecordBatch:
            end_frame()
            out.write(seek_table(sizes))
            out.close()
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64(), pa.string(), pa.int64(), pa.int64()])]
            return pa.RecordBatch.from_arrays(columns, ["key", "path", "frame", "offset"])

        for batch in batches:
            for at in range(batch.num_rows):
                page_id, link, body, refers_to = (c[at].as_py() for c in batch.columns)
                if out is None:
                    out, path = files.create(folder, ".warc.zst")
                made = record(page_id, link, body, refers_to, date)
                if held and held + len(made) > FRAME_BYTES:
                    end_frame()
                rows.append((page_id, path, len(sizes), held))
                records.append(made)
                held += len(made)
                if written + held >= BUNDLE_BYTES:
                    yield end_bundle()
                    out, sizes, rows, written = None, [], [], 0
        if out is not None:
            yield end_bundle()

    index = pages.mapInArrow(write, "key long, path string, frame long, offset long")
    return materialize(index, "warc-index").withColumnRenamed("key", key)


def read_archives(index: DataFrame) -> DataFrame:
    """All records of the archives that an index names, from the archives alone.

    Columns: ``page_id``, ``url``, ``payload`` (null for revisits), ``payload_bytes``,
    ``payload_digest``, ``record_type``, ``refers_to``. Frames are read and unpacked one by one.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = lambda urn: int(urn.strip("<>").removeprefix(ID_PREFIX) or -1) if urn != f"<{ID_PREFIX}>" else None
        for batch in batches:
            for path in batch.column(0).to_pylist():
                with files.open_for_reading(path) as source:
                    for place in frame_places(source):
                        rows = []
                        for _, head, block in parse_records(read_frame(source, place)):
                            http, _, payload = block.partition(b"\r\n\r\n")
                            size = int(http.rpartition(b"Content-Length: ")[2])
                            refers_to = head.get("warc-refers-to")
                            rows.append((
                                number(head["warc-record-id"]), head.get("warc-target-uri"),
                                payload if refers_to is None else None, size,
                                head["warc-payload-digest"].removeprefix("sha1:"), head["warc-type"],
                                None if refers_to is None else number(refers_to),
                            ))
                        kinds = [pa.int64(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.string(), pa.int64()]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(c, t) for c, t in zip(zip(*rows), kinds)],
                            ["page_id", "url", "payload", "payload_bytes", "payload_digest", "record_type", "refers_to"],
                        )

    paths = index.select("path").distinct()
    number = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy("path")) - 1  # one short row for each file
    paths = paths.withColumn("number", number).repartitionById(max(1, paths.count()), "number")
    return paths.select("path").mapInArrow(
        read,
        "page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long",
    )
