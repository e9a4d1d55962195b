from __future__ import annotations

import hashlib

import pyarrow.parquet as pq
import pytest

from jetloom.cli import main
from tests import brute_force
from tests.builders import make_small_archives, write_source_files

pytestmark = pytest.mark.usefixtures("spark")


def run(*args: object) -> int:
    return main([str(arg) for arg in args])


def test_builds_record_and_cache_from_sources_with_custom_column_names(
    tmp_path, capsys
):
    archives = make_small_archives()
    for file in archives["raw_files"]:
        file["constituent_names"][13], file["jet_names"][3] = b"j1_deltaR", b"j_tau1.b1"
    raw_dir = write_source_files(tmp_path / "raw", **archives)
    record_dir = tmp_path / "record"

    assert (
        run("sources", "--raw", raw_dir) == 0
        and capsys.readouterr().out.count("standard") == 3
    )
    assert run("export", "--raw", raw_dir, "--record", record_dir, "--strict") == 0
    assert run("shards", "--record", record_dir) == 0
    assert "validation-00000-of-00001.parquet" in capsys.readouterr().out
    assert run("reshard", "--record", record_dir, "--shard-bytes", 9000) == 0
    assert (
        run(
            "prepare", "--record", record_dir, "--cache", tmp_path, "--nconstituents", 6
        )
        == 0
    )

    assert {"`j1_deltaR`,", "`j_tau1.b1`,"} <= set(
        (record_dir / "README.md").read_text().split()
    )
    cache_dir = capsys.readouterr().out.splitlines()[-1]
    for split, x in brute_force.normalised(
        brute_force.export(archives["raw_jets"]), 6
    ).items():
        assert (
            pq.read_table(f"{cache_dir}/rows/split={split}")
            .sort_by("pos")["x"]
            .to_pylist()
            == x
        )


def test_verify_checks_downloads_against_md5sum_file(tmp_path, capsys):
    # The archive contents are synthetic.
    archives = {"train é.tar.gz": bytes(range(256)) * 5000, "val.tar.gz": b"held out"}
    checksums_path = tmp_path / "sums.txt"
    lines = (
        f"{hashlib.md5(content).hexdigest()}  {name}\n"
        for name, content in archives.items()
    )
    checksums_path.write_text("".join(lines))
    verify_args = ("verify", "--downloads", tmp_path, "--checksums", checksums_path)

    (tmp_path / "train é.tar.gz").write_bytes(archives["train é.tar.gz"])
    assert run(*verify_args) == 1 and "1 missing, 1 ok" in capsys.readouterr().out
    (tmp_path / "val.tar.gz").write_bytes(b"held")
    assert run(*verify_args) == 1 and "val.tar.gz has MD5" in capsys.readouterr().err
    (tmp_path / "val.tar.gz").write_bytes(archives["val.tar.gz"])
    assert run(*verify_args) == 0 and "2 ok" in capsys.readouterr().out


def test_runs_query_by_name(sample_tables, tmp_path, capsys):
    query_args = ("query", "column_catalog", "--tables", sample_tables)

    assert run(*query_args, "--save", tmp_path / "result") == 0
    assert pq.read_table(tmp_path / "result").num_rows == 72
    assert run(*query_args, "--strict") == 1
    assert "does not take --strict" in capsys.readouterr().err


def test_reports_missing_record_without_traceback(tmp_path, capsys):
    assert run("card", "--record", tmp_path) == 1
    assert capsys.readouterr().err.startswith("error: no shards")
