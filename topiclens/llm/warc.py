"""Web archives in Zstandard: one frame per record, with a shared dictionary in front.

Writing turns pages into WARC records.  Of pages with equal payloads the one
with the smallest id becomes a response and the others revisit it.  Reading
takes the dictionary from the leading skippable frame, decodes one frame at a
time and checks every length and digest.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topiclens.llm.arrow_text import slices
from topiclens.llm.tables import broadcast_if_few
from topiclens.session import new_run_dir

#: Magic number of the skippable frame that holds a dictionary.
DICTIONARY_FRAME = 0x184D2A5D
ZSTD_FRAME = struct.pack("<I", 0xFD2FB528)
VERSION = b"WARC/1.1"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAGE = re.compile(r"<urn:page:(-?\d+)>")


class ArchiveError(ValueError):
    """An archive that breaks the format or fails a check."""


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def encode_record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response record, or a revisit of the page ``refers_to`` that leaves the payload out."""
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if refers_to is not None else http + payload
    fields = {"WARC-Type": "response" if refers_to is None else "revisit",
              "WARC-Record-ID": f"<urn:page:{page_id}>", "WARC-Date": date,
              "WARC-Target-URI": None if url is None else quote(url, safe="!#$%&'()*+,/:;=?@[]~"),
              "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
              "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
              "WARC-Profile": None if refers_to is None else REVISIT_PROFILE,
              "Content-Type": "application/http;msgtype=response", "Content-Length": len(block)}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return VERSION + b"\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode("utf-8").split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in pairs}


def decode_record(record: bytes) -> dict:
    """The page that a record describes; raises ``ArchiveError`` if a header, length or digest is wrong."""
    head, gap, rest = record.partition(b"\r\n\r\n")
    fields = _fields(head)
    if not gap or head.split(b"\r\n")[0] != VERSION:
        raise ArchiveError("not a WARC record")
    length = int(fields.get("content-length", -1))
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ArchiveError(f"record of {len(rest) - 4} bytes says {length}")
    http, gap, payload = rest[:length].partition(b"\r\n\r\n")
    size = int(_fields(http).get("content-length", -1))
    kind, digest = fields.get("warc-type"), fields.get("warc-payload-digest", "").removeprefix("sha1:")
    page, origin = _PAGE.fullmatch(fields.get("warc-record-id", "")), _PAGE.fullmatch(fields.get("warc-refers-to", ""))
    if not gap or not page or kind not in ("response", "revisit") or (kind == "revisit") != bool(origin):
        raise ArchiveError("incomplete record")
    if kind == "response" and (len(payload) != size or payload_digest(payload) != digest):
        raise ArchiveError(f"damaged payload of page {page[1]}")
    return {"page_id": int(page[1]), "url": fields.get("warc-target-uri"), "record_type": kind,
            "payload_bytes": size, "payload_digest": digest, "refers_to": int(origin[1]) if origin else None,
            "payload": payload if kind == "response" else None}


def train_dictionary(samples: list[bytes], size: int = 32_768) -> zstandard.ZstdCompressionDict | None:
    """A dictionary for records like ``samples``; None if they are too few or too short to learn from."""
    try:
        return zstandard.train_dictionary(size, samples)
    except zstandard.ZstdError:
        return None


def read_frames(stream: BinaryIO, piece: int = 1 << 16) -> Iterator[bytes]:
    """The content of each frame of an archive, one at a time."""
    head = stream.read(8)
    dictionary = None
    if len(head) == 8 and struct.unpack("<I", head[:4])[0] == DICTIONARY_FRAME:
        raw = stream.read(struct.unpack("<I", head[4:])[0])
        if raw[:4] == ZSTD_FRAME:
            raw = zstandard.ZstdDecompressor().decompress(raw)
        dictionary = zstandard.ZstdCompressionDict(raw)
        head = b""
    reader = zstandard.ZstdDecompressor(dict_data=dictionary) if dictionary else zstandard.ZstdDecompressor()
    data = head or stream.read(piece)
    while data:
        frame, content = reader.decompressobj(), []
        while not frame.eof:
            if not data:
                raise ArchiveError("the archive ends within a record")
            content.append(frame.decompress(data))
            data = frame.unused_data if frame.eof else stream.read(piece)
        yield b"".join(content)
        data = data or stream.read(piece)


def _file_system(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^file:/+", "/", path))


def write_archives(pages: DataFrame, folder: str, least_revisit: int = 0, most_bytes: int = 1 << 30,
                   samples: int = 300) -> DataFrame:
    """Write a record for every row of ``pages(page_id, url, html)`` to archives in ``folder``.

    Returns ``(path, records)``, one row per archive that a finished task wrote;
    files of tasks that were lost are not listed.  The payload is ``html`` in
    UTF-8, null counts as empty, and payloads under ``least_revisit`` bytes are
    never revisited.  Rows that repeat a ``page_id`` are written one by one.
    ``folder`` must be on storage that all executors share.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce(F.col("html"), F.lit(""))
    hashed = pages.select("page_id", "url", html.alias("text"), F.sha1(html.cast("binary")).alias("digest"))
    first = (hashed.where(F.octet_length("text") >= least_revisit).groupBy(F.col("digest").alias("_digest"))
             .agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("n")).where("n > 1")
             .select("_digest", "first_id").checkpoint())
    rows = (hashed.join(broadcast_if_few(first), F.col("digest") == F.col("_digest"), "left")
            .select("page_id", "url", "text", F.expr("nullif(first_id, page_id)").alias("refers_to")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, path, compressor, records = None, "", None, 0
        for batch in batches:
            for part in slices(batch):
                encoded = [encode_record(r["page_id"], r["url"], r["text"].encode(), r["refers_to"], date)
                           for r in part.to_pylist()]
                if out is None:
                    path = f"{folder}/{uuid.uuid4().hex}.warc.zst"
                    system, local = _file_system(path)
                    system.create_dir(local.rpartition("/")[0])
                    out = system.open_output_stream(local)
                    dictionary = train_dictionary(encoded[:samples])
                    if dictionary:
                        raw = dictionary.as_bytes()
                        out.write(struct.pack("<II", DICTIONARY_FRAME, len(raw)) + raw)
                    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
                for record in encoded:
                    out.write(compressor.compress(record))
                records += len(encoded)
                if out.tell() >= most_bytes:
                    out.close()
                    yield pa.RecordBatch.from_pydict({"path": [path], "records": [records]})
                    out, records = None, 0
        if out:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "records": [records]})

    return rows.mapInArrow(write, "path string, records long").checkpoint()


def read_archives(archives: DataFrame) -> DataFrame:
    """The pages in the archives that ``archives(path)`` lists, one row per record.

    Returns ``(page_id, url, record_type, payload_bytes, payload_digest,
    refers_to, payload)``; a revisit has no payload but states the length and
    digest of the full one.  A damaged archive fails with ``ArchiveError``.
    """
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.int64()),
                        ("payload", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column("path").to_pylist()):
            system, local = _file_system(path)
            with system.open_input_stream(local) as stream:
                rows, held = [], 0
                for record in read_frames(stream):
                    rows.append(decode_record(record))
                    held += len(record)
                    if held > 8_000_000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return archives.select("path").mapInArrow(
        read, "page_id long, url string, record_type string, payload_bytes long, payload_digest string, "
              "refers_to long, payload binary")


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Write ``pages`` to archives in the shared state folder and read them back."""
    return read_archives(write_archives(pages, new_run_dir(pages.sparkSession, "archives")))
