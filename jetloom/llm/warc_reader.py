"""Read WARC archives sequentially, one gzip member per record, validating lengths and digests."""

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
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from jetloom.batches import Batches, map_batches
from jetloom.llm.tasks import prepare_tasks
from jetloom.llm.worksheet import LookupTable, ProjectionBuilder
from jetloom.storage.paths import get_task_filesystem
from jetloom.storage.workspace import checkpoint

SUFFIX = ".warc.gz"
BLANK_LINE = b"\r\n\r\n"
GZIP_WBITS = 16 + zlib.MAX_WBITS

RECORD_SCHEMA = (
    "path string, offset bigint, stored_bytes bigint, record_id string, record_type string,"
    " target_uri string, refers_to string, fields map<string, string>, http_header binary,"
    " payload binary, problem string"
)

_GZIP_MAGIC = b"\x1f\x8b\x08"
_CHUNK_BYTES = 16 * 1024
_READ_BYTES = 1024**2
_BATCH_BYTES = 4 * 1024**2
_ROW_BYTES = 1024


def list_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively list each archive's ``path``, partitioned by file size. No content is read."""
    files = spark.read.load(
        input_dir,
        format="binaryFile",
        pathGlobFilter=f"*{SUFFIX}",
        recursiveFileLookup=True,
    )
    return files.select(F.col("_metadata.file_path").alias("path"))


def read_archives(
    archives: DataFrame, *, strict: bool = False, max_record_bytes: int = 1024**3
) -> DataFrame:
    """Read the archives in the ``path`` column into one ``RECORD_SCHEMA`` row per record.

    Each task streams its archives and buffers one batch of records at a time. ``fields`` holds the
    WARC header with lowercased names. ``payload`` is the content block without its HTTP header.

    A record that is corrupt, truncated, malformed, larger than ``max_record_bytes`` or fails a
    digest check has ``problem`` set, and reading continues; with ``strict`` it raises an error.
    Null paths and empty files yield no records, and duplicate paths are read again.
    """
    schema = StructType.fromDDL(RECORD_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Batches) -> Batches:
        buffer, buffered_bytes = [], 0
        for uri in (uri for batch in batches for uri in batch["path"].to_pylist()):
            filesystem, path = get_task_filesystem(uri)
            with filesystem.open_input_file(path) as file:
                for record in read_records(file, max_record_bytes):
                    if strict and record["problem"]:
                        raise ValueError(
                            f"{uri}, byte {record['offset']}: {record['problem']}"
                        )
                    buffer.append({"path": uri, **record})
                    buffered_bytes += _ROW_BYTES + len(record.get("payload", b""))
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                        buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    prepare_tasks(archives.sparkSession)
    return map_batches(archives.select("path").dropna(), read_partition, schema)


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct with the given columns of the record each revisit refers to.

    It is null for other record types, and for revisits whose original is not in ``records``. The
    input is checkpointed to shared storage, so select only the required columns first.
    """
    records = checkpoint(records)
    revisits = records.where("record_type = 'revisit'")
    referenced_ids = revisits.select(F.col("refers_to").alias("record_id")).distinct()
    originals = records.join(referenced_ids, "record_id", "left_semi").groupBy(
        "record_id"
    )
    originals = LookupTable(originals.agg(F.min(F.struct(*columns)).alias("original")))
    builder = ProjectionBuilder(records)
    match = builder.look_up(
        originals, spread_by=F.col("record_id"), record_id=F.col("refers_to")
    )
    return builder.finish(
        original=F.when(F.col("record_type") == "revisit", match["original"])
    )


def read_records(file: BinaryIO, max_record_bytes: int) -> Iterator[dict]:
    """Yield the records of one archive, reporting each corrupt byte range as a single record."""
    stream, corrupt_start = _ChunkedReader(file), None
    while True:
        offset, at_eof = stream.offset, not stream.peek()
        record = None if at_eof else _read_member(stream, max_record_bytes)
        if record is None and not at_eof:
            corrupt_start = offset if corrupt_start is None else corrupt_start
            stream.skip_to(_GZIP_MAGIC, offset + 1)
            continue
        if corrupt_start is not None:
            size = offset - corrupt_start
            yield {
                "offset": corrupt_start,
                "stored_bytes": size,
                "problem": "damaged gzip member",
            }
            corrupt_start = None
        if at_eof:
            return
        yield {"offset": offset, "stored_bytes": stream.offset - offset, **record}


class _ChunkedReader:
    """Buffered file reader that fetches large blocks and returns small chunks."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._buffer = memoryview(b"")
        self._buffer_start = 0
        self.offset = 0

    def peek(self) -> memoryview:
        """Return the chunk at ``offset`` without advancing. It is partial only at end of file."""
        pos = self.offset - self._buffer_start
        if not 0 <= pos <= len(self._buffer) - _CHUNK_BYTES:
            self._file.seek(self.offset)
            self._buffer = memoryview(self._file.read(_READ_BYTES))
            self._buffer_start, pos = self.offset, 0
        return self._buffer[pos : pos + _CHUNK_BYTES]

    def skip_to(self, marker: bytes, start: int) -> None:
        """Seek to the first ``marker`` at or after ``start``, or to EOF if there is none."""
        self.offset = start
        while (pos := bytes(chunk := self.peek()).find(marker)) < 0 and len(
            chunk
        ) == _CHUNK_BYTES:
            self.offset += len(chunk) - len(marker)
        self.offset += pos if pos >= 0 else len(chunk)


def _read_member(stream: _ChunkedReader, max_record_bytes: int) -> dict | None:
    """Decompress and parse the next gzip member. Return None if it is corrupt or truncated."""
    decompressor = zlib.decompressobj(GZIP_WBITS)
    parts = []
    size = 0
    while not decompressor.eof:
        if not (chunk := stream.peek()):
            return None
        try:
            part = decompressor.decompress(chunk)
        except zlib.error:
            return None
        stream.offset += len(chunk) - len(decompressor.unused_data)
        size += len(part)
        if size <= max_record_bytes:
            parts.append(part)
    return (
        _parse_record(b"".join(parts))
        if size <= max_record_bytes
        else {"problem": "too large"}
    )


def _parse_record(member: bytes) -> dict:
    header, separator, body = member.partition(BLANK_LINE)
    if not (header.startswith(b"WARC/") and separator):
        return {"problem": "no WARC header"}
    lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split("\r\n")[
        1:
    ]
    field_parts = (line.partition(":") for line in lines)
    fields = {name.strip().lower(): value.strip() for name, _, value in field_parts}
    record = {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "target_uri": fields.get("warc-target-uri"),
        "refers_to": fields.get("warc-refers-to"),
        "fields": fields,
    }
    length = fields.get("content-length", "")
    if not re.fullmatch("[0-9]{1,18}", length) or body[int(length) :] != BLANK_LINE:
        return {**record, "problem": "wrong Content-Length"}
    payload = block = body[: int(length)]
    if fields.get("content-type", "").lower().startswith("application/http"):
        record["http_header"], _, payload = block.partition(BLANK_LINE)
    has_full_payload = (
        record["record_type"] != "revisit" and "warc-segment-number" not in fields
    )
    if not _matches_digest(block, fields.get("warc-block-digest")):
        problem = "wrong block digest"
    elif has_full_payload and not _matches_digest(
        payload, fields.get("warc-payload-digest")
    ):
        problem = "wrong payload digest"
    else:
        problem = None
    return {**record, "payload": payload, "problem": problem}


def _matches_digest(content: bytes, expected: str | None) -> bool:
    """Verify a base32 or hex ``algorithm:value`` digest. None passes; unknown algorithms fail."""
    if expected is None:
        return True
    algorithm, _, value = expected.lower().replace("-", "").partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return False
    digest = hashlib.new(algorithm, content).digest()
    base32_digest = base64.b32encode(digest).decode().lower()
    return value.rstrip("=") in (digest.hex(), base32_digest.rstrip("="))
