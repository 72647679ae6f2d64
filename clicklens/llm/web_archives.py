"""Write web pages as Zstandard-compressed WARC archives and read such archives back.

An archive starts with a skippable frame that holds a compression dictionary;
every record after it is one frame of its own, so records can be read one by
one.  Archives are rows ``(path, content)``, the form in which Spark's
``binaryFile`` source reads files from any store.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DICTIONARY_FRAME = 0x184D2A5D
ARCHIVE_BYTES = 32 << 20
DICTIONARY_BYTES = 16 << 10
SAMPLE_BYTES = 1 << 20

RECORD_SCHEMA = ("path string, record_id string, record_type string, target_uri string, refers_to string, "
                 "payload_digest string, payload_bytes long, payload binary")


def digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as WARC headers give it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


# -- writing --------------------------------------------------------------------

def mark_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """``page_id, url, payload, refers_to``: repeated payloads point to one page that keeps it.

    Of equal payloads of at least ``min_bytes`` bytes, the page with the largest
    id keeps the payload; rows repeated under that same id keep it too.  A null
    html is an empty payload, and a page without an id never points elsewhere.
    """
    slim = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    hashed = slim.select("page_id", F.sha1("payload").alias("sha1"), F.length("payload").alias("bytes"))
    keepers = (hashed.filter(F.col("bytes") >= min_bytes).groupBy("sha1")
               .agg(F.max("page_id").alias("keeper"), F.min("page_id").alias("least"))
               .filter(F.col("least") < F.col("keeper")).select("sha1", "keeper"))
    revisits = (hashed.join(keepers, "sha1").filter(F.col("page_id") < F.col("keeper"))
                .select("page_id", F.col("keeper").alias("refers_to")).distinct())
    return slim.join(revisits, "page_id", "left")


def _record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n").encode()
    block = http + (payload if refers_to is None else b"")
    headers = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
               f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
               "WARC-Date: 2024-01-01T00:00:00Z",
               f"WARC-Payload-Digest: sha1:{digest(payload)}",
               "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if url:
        headers.insert(4, f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~' + chr(39))}")
    if refers_to is not None:
        headers += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                    "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    samples, size = [], 0
    for r in records:
        samples.append(r[:8192])
        size += len(samples[-1])
        if size > SAMPLE_BYTES:
            break
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples)
    except zstandard.ZstdError:  # too few or too uniform records to learn from
        return None


def pack_archive(records: list[bytes]) -> bytes:
    """One archive: the dictionary in a leading skippable frame, then a frame per record."""
    learned = _dictionary(records)
    packer = zstandard.ZstdCompressor(level=3, dict_data=learned, write_checksum=True)
    head = b""
    if learned:
        raw = learned.as_bytes()
        head = struct.pack("<II", DICTIONARY_FRAME, len(raw)) + raw
    return head + b"".join(map(packer.compress, records))


def write_archives(marked: DataFrame) -> DataFrame:
    """Archives ``(path, content)`` of marked pages, each of about ``ARCHIVE_BYTES`` before compression."""

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, n = TaskContext.get().partitionId(), 0
        records: list[bytes] = []

        def archive() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict(
                {"path": [f"pages-{part:05d}-{n:05d}.warc.zst"], "content": pa.array([pack_archive(records)], pa.binary())})

        size = 0
        for batch in batches:
            for row in zip(*(batch.column(c) for c in ("page_id", "url", "payload", "refers_to")), strict=True):
                records.append(_record(*(v.as_py() for v in row)))
                size += len(records[-1])
                if size >= ARCHIVE_BYTES:
                    yield archive()
                    records, size, n = [], 0, n + 1
        if records:
            yield archive()

    return marked.select("page_id", "url", "payload", "refers_to").mapInArrow(pack, "path string, content binary")


# -- reading --------------------------------------------------------------------

def _frame_end(data: memoryview, start: int) -> int:
    """Where the frame that starts at ``start`` ends, read from its block headers."""
    at = start + zstandard.frame_header_size(data[start:start + 18])
    last = 0
    while not last:
        if at + 3 > len(data):
            raise ValueError("archive ends within a frame")
        head = int.from_bytes(data[at:at + 3], "little")
        last, kind, size = head & 1, head >> 1 & 3, head >> 3
        at += 3 + (1 if kind == 1 else size)
    return at + 4 * zstandard.get_frame_parameters(data[start:start + 18]).has_checksum


def read_frames(content: bytes) -> Iterator[bytes]:
    """The decompressed records of an archive."""
    data, at, learned = memoryview(content), 0, None
    if len(data) >= 8 and struct.unpack_from("<I", data)[0] == DICTIONARY_FRAME:
        at = 8 + struct.unpack_from("<I", data, 4)[0]
        raw = bytes(data[8:at])
        if raw[:4] == zstandard.FRAME_HEADER:  # the dictionary may itself be compressed
            raw = zstandard.ZstdDecompressor().decompressobj().decompress(raw)
        learned = zstandard.ZstdCompressionDict(raw)
    reader = zstandard.ZstdDecompressor(dict_data=learned)
    while at < len(data):
        end = _frame_end(data, at)
        if end > len(data):
            raise ValueError("archive ends within a frame")
        yield reader.decompressobj().decompress(data[at:end])
        at = end


def parse_record(record: bytes) -> dict:
    """Headers and payload of one record; raises ``ValueError`` if headers, lengths or digest don't agree."""
    head, mark, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    headers = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    if not version.startswith("WARC/1.") or not mark:
        raise ValueError("not a WARC record")
    if missing := {"warc-type", "warc-record-id", "warc-date", "content-length"} - headers.keys():
        raise ValueError(f"missing header: {', '.join(sorted(missing))}")
    length = int(headers["content-length"])
    if rest[length:] != b"\r\n\r\n":
        raise ValueError("Content-Length does not match the record")
    http, _, payload = rest[:length].partition(b"\r\n\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(b":") for line in http.split(b"\r\n")[1:])}
    found = {"record_id": headers["warc-record-id"], "record_type": headers["warc-type"],
             "target_uri": headers.get("warc-target-uri"), "refers_to": headers.get("warc-refers-to"),
             "payload_digest": headers.get("warc-payload-digest", "").removeprefix("sha1:") or None,
             "payload_bytes": int(fields.get(b"content-length", len(payload))),
             "payload": None if headers["warc-type"] == "revisit" else payload}
    if found["payload"] is not None and (
            len(payload) != found["payload_bytes"] or found["payload_digest"] not in (None, digest(payload))):
        raise ValueError("payload does not match its length or digest")
    return found


def read_archives(archives: DataFrame) -> DataFrame:
    """Every record of the archives ``(path, content)``; a damaged archive fails the job and is named.

    ``payload`` is null for revisits, whose ``payload_bytes`` and digest still
    describe the full payload.
    """

    def records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(c, pa.int64() if c == "payload_bytes" else pa.binary() if c == "payload" else pa.string())
                            for c in ("path", "record_id", "record_type", "target_uri", "refers_to", "payload_digest",
                                      "payload_bytes", "payload")])
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content"), strict=True):
                rows = []
                try:
                    for record in read_frames(content.as_py()):
                        rows.append({"path": path} | parse_record(record))
                        if len(rows) == 1000:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows = []
                except (ValueError, zstandard.ZstdError) as e:
                    raise ValueError(f"{path}: {e}") from e
                yield pa.RecordBatch.from_pylist(rows, schema)

    return archives.select("path", "content").mapInArrow(records, RECORD_SCHEMA)
