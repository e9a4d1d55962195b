"""Strict mode raises on invalid data and leaves results for clean data unchanged."""

from __future__ import annotations

import hashlib
import re

import pytest

from jetloom import QualityError
from jetloom.queries.catalog import QUERIES
from jetloom.queries.sql import load_statement
from tests.builders import make_small_archives, make_small_record, write_tables
from tests.comparing import assert_same_rows, run_sql

CORRUPT_FILE_MD5 = hashlib.md5(b"\x00\xff").hexdigest()
EXPECTED_ERROR_PATTERNS = {
    "verify_downloads": f"damaged.tar.gz has MD5 {CORRUPT_FILE_MD5}, not 0{{32}}",
    "raw_quality_report": "jets of archive train break rule shape",
    "record_quality_report": "21 unsound rows in split test",
    "dense_rebuild": "151 constituents",
    "prepare_features": "63 unsound rows",
}


@pytest.fixture(scope="module")
def clean_tables(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("clean"),
        **make_small_archives(),
        record_jets=make_small_record(),
        download_blocks=[
            dict(archive_file="unlisted.tar.gz", block_no=0, payload=b"x")
        ],
    )


@pytest.mark.parametrize("name", EXPECTED_ERROR_PATTERNS)
def test_invalid_data_raises_quality_error(spark, awkward_tables, name):
    with pytest.raises(QualityError, match=EXPECTED_ERROR_PATTERNS[name]):
        QUERIES[name](spark, awkward_tables, strict=True)


@pytest.mark.parametrize("name", EXPECTED_ERROR_PATTERNS)
def test_clean_data_passes(spark, clean_tables, name):
    result_df = QUERIES[name](spark, clean_tables, strict=True)
    assert_same_rows(result_df, run_sql(clean_tables, load_statement(name)))


def test_all_checksum_mismatches_are_reported(spark, tmp_path):
    archive_names = [f"{index}.tar.gz" for index in range(130)]
    tables_dir = write_tables(
        tmp_path,
        download_blocks=[
            dict(archive_file=name, block_no=0, payload=b"x") for name in archive_names
        ],
        archive_checksums=[
            dict(archive_file=name, published_md5="0" * 32) for name in archive_names
        ],
    )
    with pytest.raises(QualityError, match="^130 volumes") as exc_info:
        QUERIES["verify_downloads"](spark, tables_dir, strict=True)
    mismatches_df = spark.read.parquet(
        re.search("listed in (.*?): ", str(exc_info.value))[1]
    )
    assert sorted(
        row.archive_file for row in mismatches_df.dropna().collect()
    ) == sorted(archive_names)
