from __future__ import annotations

import gzip
import io
import random
from hashlib import sha1, sha256

import pytest
from pyspark.errors import PythonException

from jetloom.frames import create_local_df
from jetloom.llm import queries
from jetloom.llm.warc_reader import (
    list_archives,
    read_archives,
    read_records,
    resolve_revisits,
)
from jetloom.llm.warc_writer import write_archives
from tests.comparing import assert_same_rows
from tests.llm.corpus import SCHEMAS, run_duckdb_query, with_conflicting_columns


def member(block: bytes, *fields: str, length: int | None = None) -> bytes:
    """Build a synthetic WARC record as a gzip member. Several tests deliberately corrupt it."""
    lines = [
        "WARC/1.0",
        "WARC-Type: resource",
        *fields,
        f"content-length: {length or len(block)}",
    ]
    return gzip.compress(
        "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"
    )


def parse_warc_records(content: bytes, max_record_bytes: int = 10**8) -> list[dict]:
    records = list(read_records(io.BytesIO(content), max_record_bytes))
    assert sum(record["stored_bytes"] for record in records) == len(content)
    return records


def test_archive_round_trip_matches_duckdb(spark, corpus):
    expected = run_duckdb_query(corpus, "archive_round_trip")
    assert_same_rows(queries.archive_round_trip(spark, corpus), expected)


def test_pages_round_trip_and_records_support_random_access(
    spark, tmp_path, either_size
):
    html = "<p>é</p>\r\n\r\n" * 100
    rows = [
        (1, "http://a/x y", html),
        (4, "http://b/", html),
        (None, None, html),
        (2, "", None),
    ]
    pages = with_conflicting_columns(
        create_local_df(spark, [*rows, rows[1]], SCHEMAS["pages"])
    )
    written_archives = write_archives(pages, str(tmp_path / "a b")).collect()
    assert sum(archive.n_records for archive in written_archives) == 5

    records = read_archives(list_archives(spark, str(tmp_path / "a b")), strict=True)
    records = resolve_revisits(records, "payload", "target_uri").collect()
    assert sorted(
        (r.target_uri, r.record_type, (r.original or r).payload) for r in records
    ) == [
        ("about:blank", "response", b""),
        ("about:blank", "revisit", html.encode()),
        ("http://a/x%20y", "revisit", html.encode()),
        *[("http://b/", "response", html.encode())] * 2,
    ]
    for record in records:
        archive = (tmp_path / "a b" / record.path.rpartition("/")[2]).read_bytes()
        record_bytes = gzip.decompress(archive[record.offset :][: record.stored_bytes])
        assert (
            record_bytes.startswith(b"WARC/1.1\r\n")
            and record.record_id.encode() in record_bytes
        )
    with pytest.raises(FileExistsError):
        write_archives(pages, str(tmp_path / "a b"))


def test_records_of_any_size_are_framed_by_content_length():
    rng = random.Random(0)
    blocks = [b"", b"\r\n\r\nWARC/1.0\r\n", rng.randbytes(3_000_000), b"0" * 5_000_000]
    blocks += [rng.randbytes(size) for size in range(16_250, 16_400)]
    records = parse_warc_records(b"".join(map(member, blocks)))
    assert [(record["payload"], record["problem"]) for record in records] == [
        (block, None) for block in blocks
    ]


def test_reader_reports_each_error_and_resumes_at_next_record():
    valid_member = member(
        b"ok", f"WARC-Block-Digest:\r\n sha256:{sha256(b'ok').hexdigest()}"
    )
    random_member = member(random.Random(0).randbytes(50_000))
    error_cases = {
        member(
            b"x", f"WARC-Block-Digest: sha1:{sha1(b'y').hexdigest()}"
        ): "wrong block digest",
        member(b"x", "WARC-Payload-Digest: sha1:AAAA"): "wrong payload digest",
        member(b"four", length=3): "wrong Content-Length",
        member(b"four", length=500): "wrong Content-Length",
        member(b"0" * 200_000): "too large",
        gzip.compress(b"plain text"): "no WARC header",
        random_member[:999] + b"??" + random_member[1001:]: "damaged gzip member",
        random_member[:20_000]: "damaged gzip member",
        b"junk\x1f\x8b\x08junk": "damaged gzip member",
    }
    records = parse_warc_records(
        b"".join(invalid + valid_member for invalid in error_cases) + valid_member[:-3],
        100_000,
    )
    expected = [problem for error in error_cases.values() for problem in (error, None)]
    assert [record["problem"] for record in records] == [
        *expected,
        "damaged gzip member",
    ]


def test_strict_mode_raises_on_corrupt_record(spark, tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(member(b"whole") + member(b"cut")[:-9])
    (tmp_path / "empty.warc.gz").write_bytes(b"")
    paths = [None, *(file.as_uri() for file in tmp_path.iterdir())]
    archives = create_local_df(spark, zip(paths), "path string")
    assert [row.payload for row in read_archives(archives).collect()] == [
        b"whole",
        None,
    ]
    with pytest.raises(PythonException, match="cut.warc.gz, byte .*damaged"):
        read_archives(archives, strict=True).collect()
