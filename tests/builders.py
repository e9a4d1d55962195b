"""Builders for synthetic test rows, tables and source files."""

from __future__ import annotations

import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from jetloom.schema import FEATURES, OBSERVABLES, POSITIVE_FEATURES, PT, ROW_KEY, WIDTH
from jetloom.sources import containers

NAN, INF = float("nan"), float("inf")
PT_INDEX = FEATURES.index(PT)
FLAG_NAMES = ("j_g", "j_q", "j_w", "j_z", "j_t", "j_undef")

_TEXT = pa.string()
_LONG = pa.int64()
_BYTES = pa.list_(pa.binary())
_COLUMNS = {
    "raw_jets": dict(
        file_name=_TEXT,
        archive_dir=_TEXT,
        source_row=_LONG,
        constituents=pa.list_(pa.list_(pa.float64())),
        jets=pa.list_(pa.float64()),
        landed_at=pa.timestamp("us", "UTC"),
    ),
    "raw_files": dict(
        file_name=_TEXT,
        archive_dir=_TEXT,
        archive_file=_TEXT,
        constituent_names=_BYTES,
        jet_names=_BYTES,
    ),
    "record_jets": dict(
        shard_file=_TEXT,
        shard_row=_LONG,
        **dict.fromkeys(FEATURES, pa.list_(pa.float32())),
        **dict.fromkeys(OBSERVABLES, pa.float32()),
        label=pa.int8(),
        source_file=_TEXT,
        source_row=_LONG,
    ),
    "download_blocks": dict(archive_file=_TEXT, block_no=_LONG, payload=pa.binary()),
    "archive_checksums": dict(
        archive_file=_TEXT, archive_dir=_TEXT, published_md5=_TEXT
    ),
    "loader_configs": dict(
        config_name=_TEXT,
        nconstituents=pa.int32(),
        max_constituents=pa.int32(),
        n_classes=pa.int32(),
        features=pa.list_(_TEXT),
    ),
    "saved_scales": dict(
        scale_set=_TEXT,
        feature_names=pa.list_(_TEXT),
        kinds=pa.list_(_TEXT),
        scales=pa.list_(pa.float32()),
    ),
}


def _make_rng(*key) -> np.random.Generator:
    return np.random.default_rng(zlib.crc32(repr(key).encode()))


def _make_slots(rng: np.random.Generator, size: int) -> np.ndarray:
    """Generate quantised constituent features so that ties are common. ``j1_costhetarel`` is
    offset from zero so that its scale reveals whether padding was included."""
    slots = rng.integers(-40, 40, (size, len(FEATURES))) / 8
    for i, feature in enumerate(FEATURES):
        if feature in (*POSITIVE_FEATURES, "j1_costhetarel"):
            slots[:, i] = np.abs(slots[:, i]) + 0.5
    return slots


def make_source_name(run: int, start: int = 0, end: int = 10) -> str:
    return f"jetImage_{run}_150p_{start}_{end}.h5"


def make_raw_jet(
    archive: str, file_name: str, row: int, size: int = 3, **overrides
) -> dict:
    """Build a valid raw jet; ``flags`` overrides its class flags and other keywords override columns."""
    rng = _make_rng(archive, file_name, row)
    constituents = np.zeros((WIDTH, len(FEATURES)))
    constituents[:size] = _make_slots(rng, size)
    flags = overrides.pop("flags", np.eye(5)[row % 5].tolist())
    values = [*(rng.integers(-40, 40, len(OBSERVABLES)) / 8).tolist(), *flags, 0.0]
    key = dict(archive_dir=archive, file_name=file_name, source_row=row)
    return {
        **key,
        "constituents": constituents.tolist(),
        "jets": values,
        "landed_at": None,
        **overrides,
    }


def make_raw_file(archive: str, file_name: str, **overrides) -> dict:
    return {
        "archive_dir": archive,
        "file_name": file_name,
        "archive_file": f"{archive}.tar.gz",
        "constituent_names": [name.encode() for name in (*FEATURES, "j1_pdgid")],
        "jet_names": [name.encode() for name in (*OBSERVABLES, *FLAG_NAMES)],
        **overrides,
    }


def make_record_row(shard_file: str, row: int, size: int = 3, **overrides) -> dict:
    """Build a valid record row; keyword arguments override columns."""
    rng = _make_rng(shard_file, row)
    return {
        "shard_file": shard_file,
        "shard_row": row,
        **dict(zip(FEATURES, _make_slots(rng, size).T.tolist())),
        **dict(zip(OBSERVABLES, (rng.integers(0, 200, len(OBSERVABLES)) / 2).tolist())),
        "label": row % 5,
        "source_file": f"from_{shard_file}",
        "source_row": row,
        **overrides,
    }


def make_small_record(
    train: int = 12, validation: int = 4, test: int = 5
) -> list[dict]:
    split_sizes = {"train": train, "validation": validation, "test": test}
    return [
        make_record_row(f"{split}-00000-of-00001.parquet", row, size=row * 3 % 11)
        for split, n_rows in split_sizes.items()
        for row in range(n_rows)
    ]


def make_small_archives() -> dict[str, list[dict]]:
    """Build rows for three valid source files, each including an empty and a full-width jet."""
    files = [
        ("train", make_source_name(1)),
        ("train", make_source_name(10)),
        ("val", make_source_name(2)),
    ]
    sizes = (4, 0, WIDTH, 9, 1, 40, 2)
    return {
        "raw_jets": [
            make_raw_jet(*file, row, size)
            for file in files
            for row, size in enumerate(sizes)
        ],
        "raw_files": [make_raw_file(*file) for file in files],
    }


def add_rows(tables_dir: Path | str, table_name: str, rows: list[dict]) -> None:
    """Append one Parquet file to a table atomically, so a running stream never reads a partial file."""
    table_path = Path(tables_dir) / f"{table_name}.parquet"
    table_path.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(rows, pa.schema(_COLUMNS[table_name]))
    pq.write_table(arrow_table, table_path / "_draft")
    (table_path / "_draft").rename(
        table_path / f"part-{len(list(table_path.iterdir()))}.parquet"
    )


def write_tables(output_dir: Path, files: int = 1, **tables: list[dict]) -> str:
    """Write all landing tables, empty by default, distributing rows round-robin over ``files`` files."""
    for table_name in _COLUMNS:
        for file_index in range(files):
            add_rows(
                output_dir,
                table_name,
                tables.get(table_name, [])[::-1][file_index::files],
            )
    return str(output_dir)


def write_shards(
    output_dir: Path, rows: list[dict], rows_per_group: int | None = None
) -> str:
    """Write one file per ``shard_file`` to simulate an externally produced record directory."""
    (output_dir / "data").mkdir(parents=True, exist_ok=True)
    for shard_file in {row["shard_file"] for row in rows}:
        shard_rows = [row for row in rows if row["shard_file"] == shard_file]
        shard = pa.Table.from_pylist(
            shard_rows, pa.schema(_COLUMNS["record_jets"])
        ).sort_by("shard_row")
        pq.write_table(
            shard.drop_columns(ROW_KEY),
            output_dir / "data" / shard_file,
            rows_per_group,
        )
    return str(output_dir)


def make_source_datasets(jets: list[dict], raw_file: dict) -> dict[str, np.ndarray]:
    """Build the datasets for a source file containing the given raw jets."""
    constituents, values = (
        [jet[column] for jet in jets] for column in ("constituents", "jets")
    )
    return {
        containers.CONSTITUENT_BLOCK: np.reshape(
            constituents, (len(jets), WIDTH, len(FEATURES))
        ),
        containers.JET_BLOCK: np.reshape(
            values, (len(jets), len(OBSERVABLES) + len(FLAG_NAMES))
        ),
        containers.CONSTITUENT_NAMES: np.array(raw_file["constituent_names"]),
        containers.JET_NAMES: np.array(raw_file["jet_names"]),
        "jetImage": np.ones((len(jets), 2, 2)),
    }


def write_source_files(
    output_dir: Path, raw_jets: list[dict], raw_files: list[dict]
) -> str:
    """Write one ``.npz`` source file per row of ``raw_files``."""
    for raw_file in raw_files:
        key = raw_file["archive_dir"], raw_file["file_name"]
        jets = [
            jet for jet in raw_jets if (jet["archive_dir"], jet["file_name"]) == key
        ]
        path = output_dir.joinpath(*key)
        path.parent.mkdir(parents=True, exist_ok=True)
        with path.open("wb") as file:
            np.savez(file, **make_source_datasets(jets, raw_file))
    return str(output_dir)
