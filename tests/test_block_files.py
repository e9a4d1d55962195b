from __future__ import annotations

import io
import sys
from contextlib import nullcontext
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from jetloom import MissingDataError, QualityError, read_source_folder
from jetloom.operators.source_files import describe_files, infer_layout
from jetloom.schema import FILE_KEY, JET_KEY, STANDARD_LAYOUT, WIDTH
from jetloom.sources import block_files, containers
from tests.builders import (
    NAN,
    make_raw_file,
    make_raw_jet,
    make_small_archives,
    make_source_datasets,
    make_source_name,
    write_source_files,
)
from tests.comparing import collect_rows

HDF5_SIGNATURE = b"\x89HDF\r\n\x1a\n"


def get_expected_blocks(jets: list[dict]) -> list[dict]:
    sorted_jets = sorted(jets, key=lambda jet: [jet[column] for column in JET_KEY])
    return [
        {name: jet[name] for name in (*JET_KEY, "constituents", "jets")}
        for jet in sorted_jets
    ]


@pytest.mark.parametrize("part_bytes", [10**9, 15_000])
def test_reads_each_jet_once_with_source_row_index(spark, tmp_path, part_bytes):
    jets, files = make_small_archives().values()
    edge_case_file = ("val", "jetImage_é [1] 5%+_150p_.v2.h5")
    jets.append(
        make_raw_jet(
            *edge_case_file, 0, constituents=[[NAN, -0.0, 1e39, 1e-46] * 4] * 150
        )
    )
    ignored_files = [("old", make_source_name(1)), ("train", "jetImage_1_150p_0_1.H5")]
    files += [
        make_raw_file(*file)
        for file in (edge_case_file, ("train", make_source_name(7)), *ignored_files)
    ]
    folder = write_source_files(
        tmp_path / "raw é", jets + [make_raw_jet(*f, 0) for f in ignored_files], files
    )

    source = read_source_folder(spark, folder, part_bytes)

    np.testing.assert_equal(
        collect_rows(source.raw_jets, *JET_KEY), get_expected_blocks(jets)
    )
    assert infer_layout(source.raw_files, WIDTH) == STANDARD_LAYOUT
    file_stats = collect_rows(describe_files(*source), *FILE_KEY)
    assert [file["jets"] for file in file_stats] == [7, 7, 0, 7, 1]
    assert (file_stats[0]["n_constituents"], file_stats[0]["class_jets"]) == (
        206,
        [2, 2, 1, 1, 1],
    )


def test_large_file_is_split_across_partitions(spark, tmp_path):
    source = read_source_folder(
        spark, write_source_files(tmp_path, **make_small_archives()), 30_000
    )
    single_file_df = source.raw_jets.filter("archive_dir = 'val'")
    assert single_file_df.select(F.spark_partition_id()).distinct().count() > 1


def test_layout_inference_ignores_single_outlier_file(table):
    outlier_file = make_raw_file(
        "train", make_source_name(0), constituent_names=[b"j1_px"]
    )
    standard_files = [make_raw_file("val", make_source_name(run)) for run in (1, 2)]

    assert (
        infer_layout(table("raw_files", [outlier_file, *standard_files]), WIDTH)
        == STANDARD_LAYOUT
    )
    with pytest.raises(QualityError, match="lack j1_pt"):
        infer_layout(table("raw_files", [outlier_file]))


def test_archive_without_source_files_raises(spark, tmp_path):
    write_source_files(tmp_path, [], [make_raw_file("train", make_source_name(1))])
    with pytest.raises(MissingDataError, match="archive val"):
        read_source_folder(spark, str(tmp_path))

    write_source_files(tmp_path, [], [make_raw_file("val", "notes.h5")])
    with pytest.raises(MissingDataError, match="archive val"):
        read_source_folder(spark, str(tmp_path))


def test_reads_only_requested_rows_and_skips_images():
    class CountingFile(io.BytesIO):
        bytes_read = 0

        def read(self, size=-1):
            content = super().read(size)
            self.bytes_read += len(content)
            return content

    values = np.arange(590_000.0).reshape(-1, 59)
    file = CountingFile()
    np.savez(file, jetImage=np.ones(10**6), jets=values)
    file.seek(0)
    with containers.open_datasets(file) as datasets:
        np.testing.assert_equal(datasets["jets"][9000:9010], values[9000:9010])
    assert file.bytes_read < 50_000


def test_hdf5_files_are_opened_with_h5py(monkeypatch):
    file = io.BytesIO(HDF5_SIGNATURE)
    monkeypatch.setitem(sys.modules, "h5py", None)
    with pytest.raises(ImportError, match="needs h5py"), containers.open_datasets(file):
        pass

    fake_h5py = SimpleNamespace(
        File=lambda file_obj, mode: nullcontext((file_obj.read(), mode))
    )
    monkeypatch.setitem(sys.modules, "h5py", fake_h5py)
    with containers.open_datasets(file) as datasets:
        assert datasets == (HDF5_SIGNATURE, "r")


@pytest.mark.parametrize("name_type", [bytes, str])
def test_hdf5_tasks_read_row_ranges_and_names_without_loading_images(
    monkeypatch, tmp_path, name_type
):
    key = dict(archive_dir="train", file_name=make_source_name(1))
    jets = [make_raw_jet(*key.values(), row) for row in range(5)]
    file_metadata = make_raw_file(*key.values())
    arrays = make_source_datasets(jets, file_metadata)
    for dataset in (containers.CONSTITUENT_NAMES, containers.JET_NAMES):
        arrays[dataset] = arrays[dataset].astype(name_type).astype(object)

    class Dataset:
        """Fake h5py dataset that exposes a shape and returns values only when sliced."""

        def __init__(self, values: np.ndarray):
            self.shape, self._values = values.shape, values

        def __getitem__(self, rows: slice) -> np.ndarray:
            return self._values[rows]

    class Datasets(dict):
        def __getitem__(self, name: str) -> Dataset:
            assert "Image" not in name
            return Dataset(super().__getitem__(name))

    fake_h5py = SimpleNamespace(
        File=lambda file_obj, mode: nullcontext(Datasets(arrays))
    )
    monkeypatch.setitem(sys.modules, "h5py", fake_h5py)
    (tmp_path / "train").mkdir()
    tmp_path.joinpath(*key.values()).write_bytes(HDF5_SIGNATURE)

    def run_task(task, rows: list[dict]) -> list[dict]:
        batches = task(tmp_path.as_uri(), [pa.RecordBatch.from_pylist(rows)])
        return pa.Table.from_batches(batches).to_pylist()

    file_parts = [{**key, "part": part, "parts": 2} for part in range(2)]
    assert run_task(block_files._read_parts, file_parts) == get_expected_blocks(jets)
    (actual,) = run_task(block_files._read_names, [key])
    assert len(actual) == 4 and actual.items() <= file_metadata.items()


def test_hdf5_files_read_like_npz_files(spark, tmp_path):
    h5py = pytest.importorskip("h5py")
    jets = []
    for archive in ("train", "val"):
        jets += [make_raw_jet(archive, make_source_name(1), row) for row in range(3)]
        (tmp_path / archive).mkdir()
        with h5py.File(tmp_path / archive / make_source_name(1), "w") as file:
            file.update(
                make_source_datasets(
                    jets[-3:], make_raw_file(archive, make_source_name(1))
                )
            )

    source = read_source_folder(spark, str(tmp_path))
    assert collect_rows(source.raw_jets, *JET_KEY) == get_expected_blocks(jets)
    assert infer_layout(source.raw_files, WIDTH) == STANDARD_LAYOUT
