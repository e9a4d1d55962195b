"""Write web pages as WARC 1.1 archives with deduplicated payloads, one gzip member per record."""

from __future__ import annotations

import base64
import hashlib
import string
import uuid
import zlib
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jetloom.batches import Batches, map_batches
from jetloom.llm.tasks import prepare_tasks
from jetloom.llm.warc_reader import BLANK_LINE, GZIP_WBITS, SUFFIX
from jetloom.llm.worksheet import LookupTable, ProjectionBuilder
from jetloom.storage.paths import SharedPath, get_task_filesystem, generate_unique_token
from jetloom.storage.workspace import checkpoint

PAGE_ID_FIELD = "WARC-Page-ID"

_SAME_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_PLACEHOLDER_URL = "about:blank"
_COMPRESSION_LEVEL = 4
_BUFFER_BYTES = 1024**2


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a new or empty directory.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    id becomes the response record and the others become revisits of it. Smaller pages are always
    responses. Null ids sort lowest, ties are broken by URL, and an exact duplicate of the response
    row is another response with the same record id. Null html becomes an empty payload, and a null
    URL becomes ``about:blank``. Pages are never truncated, and other columns are ignored.

    Each task writes one archive to a temporary file and renames it on completion, so a retried task
    overwrites its own output. ``_SUCCESS`` marks a completed write. Returns each archive's ``path``
    and ``n_records``; empty input produces no archives.
    """
    spark = pages.sparkSession
    target = SharedPath(spark, output_dir)
    if target.names():
        raise FileExistsError(f"{output_dir} is not empty")
    uri = target.uri
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%FT%TZ}"

    def write_partition(batches: Batches) -> Batches:
        if (first_batch := next(batches, None)) is None:
            return
        filesystem, root = get_task_filesystem(uri)
        filesystem.create_dir(root)
        filename = f"part-{TaskContext.get().partitionId():06d}{SUFFIX}"
        temp_path = f"{root}/_{generate_unique_token()}"
        n_records = 0
        with filesystem.open_output_stream(
            temp_path, buffer_size=_BUFFER_BYTES
        ) as file:
            for batch in chain([first_batch], batches):
                for row in batch.to_pylist():
                    file.write(
                        zlib.compress(
                            _serialize_record(date, **row),
                            _COMPRESSION_LEVEL,
                            GZIP_WBITS,
                        )
                    )
                n_records += len(batch)
        filesystem.move(temp_path, f"{root}/{filename}")
        yield pa.record_batch({"path": [f"{uri}/{filename}"], "n_records": [n_records]})

    prepare_tasks(spark)
    records = _with_originals(pages, min_revisit_bytes)
    archives = checkpoint(
        map_batches(records, write_partition, "path string, n_records bigint")
    )
    (target / "_SUCCESS").write_text("")
    return archives


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each ``page`` and ``payload``, plus the ``original`` page for revisits."""
    page, payload = F.col("page"), F.col("payload")
    rows = pages.select(
        F.struct("page_id", "url").alias("page"),
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
    )
    digest = F.unhex(F.sha2(payload, 256))
    groups = rows.filter(F.length(payload) >= min_revisit_bytes).groupBy(
        digest.alias("digest")
    )
    groups = groups.agg(F.max(page).alias("page"), F.count("*").alias("n"))
    originals = LookupTable(groups.filter("n > 1").drop("n"))
    builder = ProjectionBuilder(rows)
    original = builder.look_up(originals, spread_by=page, digest=builder.let(digest))[
        "page"
    ]
    return builder.finish(original=F.when(~original.eqNullSafe(page), original))


def _serialize_record(
    date: str, page: dict, payload: bytes, original: dict | None
) -> bytes:
    digest = _compute_digest(payload)
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _serialize_header("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else payload
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(page),
        PAGE_ID_FIELD: page["page_id"],
        "WARC-Payload-Digest": digest,
        "WARC-Block-Digest": _compute_digest(block),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields["WARC-Profile"] = _SAME_PAYLOAD_PROFILE
        fields["WARC-Refers-To"] = _record_id(original, digest)
        fields["WARC-Refers-To-Target-URI"] = _encode_target_uri(original)
        fields["WARC-Refers-To-Date"] = date
    return _serialize_header("WARC/1.1", fields) + block + BLANK_LINE


def _serialize_header(start_line: str, fields: dict) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([start_line, *lines]).encode() + BLANK_LINE


def _compute_digest(content: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def _encode_target_uri(page: dict) -> str:
    """Return the page's URL with whitespace, control and non-ASCII characters percent-encoded."""
    return quote(page["url"] or _PLACEHOLDER_URL, safe=string.punctuation)


def _record_id(page: dict, digest: str) -> str:
    """Return a deterministic id, so a revisit can reference its response without waiting for it."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ascii((page['page_id'], page['url'], digest))).urn}>"
