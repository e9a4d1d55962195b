"""Small synthetic landing tables covering edge cases and malformed rows."""

from __future__ import annotations

import hashlib
from datetime import UTC, datetime, timedelta
from pathlib import Path

from jetloom.schema import FEATURES, OBSERVABLES, PT, get_scale_kind
from tests.builders import (
    INF,
    NAN,
    PT_INDEX,
    make_raw_file,
    make_raw_jet,
    make_record_row,
    make_source_name,
    write_tables,
)

# By code point the emoji sorts after the full-width letter; by UTF-16 unit it would sort before.
_EDGE_CASE_RUN_NAMES = (
    "",
    "Ａ",
    "\U0001f600",
    "é",
    "é (copy) 100%+'x'",
    "a.b.h5",
    "[1]",
)
_ROW_NUMBERS = (-65, -1, 0, 1, 62, 63, 64, 127, 128, 70_000, 2**40)
_MIDNIGHT = datetime(2024, 3, 1, tzinfo=UTC)


def write_edge_case_tables(output_dir: Path) -> str:
    blocks, checksums = _make_downloads()
    return write_tables(
        output_dir,
        files=3,
        raw_jets=_make_raw_jets(),
        raw_files=_make_raw_files(),
        record_jets=_make_record_rows(),
        download_blocks=blocks,
        archive_checksums=checksums,
        loader_configs=_make_configs(),
        saved_scales=_make_scale_sets(),
    )


def _make_invalid_jets(file_name: str) -> list[dict]:
    jets = []

    def add_jet(size: int = 3, **overrides) -> dict:
        jets.append(make_raw_jet("train", file_name, len(jets), size, **overrides))
        return jets[-1]

    for column in ("constituents", "jets"):
        add_jet(**{column: None})
        add_jet(**{column: []})
        add_jet()[column].pop()
        add_jet()[column][7] = None
    add_jet()["jets"].append(0.0)
    add_jet()["jets"][58] = 1.0
    add_jet()["jets"][58] = NAN
    add_jet()["constituents"][100].pop()
    add_jet()["constituents"][100][3] = None
    add_jet()["constituents"][1] = [0.0] * 16
    add_jet()["constituents"][1] = [-0.0] * 16
    add_jet()["constituents"][149] = [1e-46] * 16
    ragged_slots = add_jet()["constituents"]
    ragged_slots[0].append(ragged_slots[1].pop())
    for pt in (0.0, -0.0, -1.0, NAN, INF, 1e-46):
        add_jet()["constituents"][1][PT_INDEX] = pt
    for value in (NAN, INF, -INF, 0.1, 1e39, -1e39, 1e-46, -0.0):
        add_jet()["constituents"][0][2] = value
        add_jet()["jets"][0] = value
    for flags in (
        [0, 0, 0, 0, 0],
        [1, 1, 0, 0, 0],
        [0, 0.5, 0, 0.5, 0],
        [-1, 0, 2, 0, 0],
        [1, 1, -1, 0, 0],
        [-0.0, 1, 0, 0, 0],
        [NAN, 1, 0, 0, 0],
        [INF, -INF, 1, 0, 0],
        [None, 1, 0, 0, 0],
        [1e17, 1, -1e17, 0, 0],
        [1e17, -1e17, 1, 0, 0],
    ):
        add_jet(flags=flags)
    return jets


def _make_raw_jets() -> list[dict]:
    jets = _make_invalid_jets(make_source_name(3))
    for size, row in enumerate(_ROW_NUMBERS):
        jets.append(make_raw_jet("train", make_source_name(1), row, size * 15))
        jets.append(make_raw_jet("val", make_source_name(1), row + 1, size))
    jets += [make_raw_jet("train", make_source_name(10), row) for row in range(10)]
    jets += [
        make_raw_jet("train", make_source_name(run), 0) for run in (20, 21, 22, 99)
    ]
    jets += [
        make_raw_jet("val", f"jetImage_{run}_150p_.h5", 0)
        for run in _EDGE_CASE_RUN_NAMES
    ]
    jets += [make_raw_jet("val", make_source_name(4, 9, 2), 0, flags=[0] * 5)]
    jets += [
        make_raw_jet(
            "val", make_source_name(5, 0, 10**18), 0, constituents=[[-1.0] * 16] * 150
        )
    ]
    jets += [
        make_raw_jet("Train", make_source_name(1), 0),
        make_raw_jet("train", "jetImageX1X150pX0.h5", 0),
    ]
    jets += [
        make_raw_jet("train", make_source_name(1) + suffix, 0)
        for suffix in (".tmp", "\n")
    ]
    for i, jet in enumerate(jets):
        if i % 9:
            jet["landed_at"] = _MIDNIGHT + timedelta(
                minutes=20 * i, microseconds=-i % 2
            )
    return jets + jets[::4] + [jets[-20]] * 60


def _make_raw_files() -> list[dict]:
    default_file = make_raw_file("train", "")
    features = default_file["constituent_names"][:-1]
    observables = default_file["jet_names"]
    return [
        make_raw_file("train", make_source_name(1)),
        make_raw_file(
            "train", make_source_name(3), constituent_names=features, archive_file=None
        ),
        make_raw_file(
            "train",
            make_source_name(10),
            constituent_names=[b"j1_pdgid", *features, b"j1_pdgid"],
        ),
        make_raw_file(
            "train",
            make_source_name(11),
            jet_names=observables[:-6] + [b"\xff", None] * 3,
        ),
        make_raw_file("train", make_source_name(20), constituent_names=features[::-1]),
        make_raw_file(
            "train",
            make_source_name(21),
            constituent_names=[None, b"\xc3\x28", *features[2:]],
        ),
        make_raw_file(
            "train", make_source_name(22), constituent_names=None, jet_names=None
        ),
        make_raw_file(
            "train",
            make_source_name(23),
            constituent_names=[b"J1_PT"],
            jet_names=[b"j_pt"] * 6,
        ),
        make_raw_file(
            "train",
            make_source_name(24),
            constituent_names=[*features, b"j1_pt"],
            jet_names=[],
        ),
        make_raw_file("val", make_source_name(1), archive_file="whole.tar.gz"),
        make_raw_file("val", make_source_name(4, 9, 2)),
        make_raw_file("val", make_source_name(5, 0, 10**18)),
        *(
            make_raw_file("val", f"jetImage_{run}_150p_.h5")
            for run in _EDGE_CASE_RUN_NAMES
        ),
        make_raw_file("old", make_source_name(1), archive_file="old.tar.gz"),
        make_raw_file("train", "notes.txt", archive_file="damaged.tar.gz"),
    ]


def _make_invalid_rows(shard_file: str) -> list[dict]:
    cases = [
        *(
            {PT: pts}
            for pts in (None, [], [1, None, 1], [1, 0, 1], [1, -0.0, 1], [NAN, -1, 1])
        ),
        *({"j1_px": [1, value, 1]} for value in (None, NAN, INF, -INF)),
        {PT: [NAN] * 3},
        {"j1_eta": [NAN, None]},
        {"j1_phi": None, "j1_eta": [1.0] * 151},
        {"j1_px": [1, 1], "j1_py": [1, 1, 1, 1]},
        dict.fromkeys(FEATURES),
        {"size": 151},
        {"size": 0, "j1_e": None},
        *({"label": label} for label in (None, -1, 5, 127)),
    ]
    return [
        make_record_row(shard_file, 2 * i + 1, **overrides)
        for i, overrides in enumerate(cases)
    ]


def _make_record_rows() -> list[dict]:
    rows = []
    for split in ("train", "validation", "test"):
        mixed_shard = f"{split}-00000-of-00003.parquet"
        rows += _make_invalid_rows(mixed_shard)
        rows += [make_record_row(mixed_shard, row, size=row) for row in range(0, 44, 2)]
        rows += [
            make_record_row(f"{split}-{run}.parquet", 0) for run in _EDGE_CASE_RUN_NAMES
        ]
    train_shard = "train-00002-of-00003.parquet"
    stem = make_source_name(1).removesuffix(".h5")
    rows += [
        make_record_row(train_shard, row, 15, source_file=stem) for row in _ROW_NUMBERS
    ]
    rows += [
        make_record_row("test-00007-of-00002.parquet", row, source_file=stem)
        for row in range(4)
    ]
    rows += [
        make_record_row(train_shard, 2, 150),
        make_record_row(train_shard, 3, 40, j1_pt=[2.0] * 40),
    ]
    rows += [
        make_record_row(
            train_shard,
            4,
            33,
            j1_pt=[1.0] * 32 + [2.0],
            j1_px=[0.0] * 31 + [99.0, -0.0],
        )
    ]
    rows += [make_record_row("test-9.parquet", 0, j1_px=[500.0, -700.0, 1e-45])]
    for row, mass in enumerate(
        (None, NAN, INF, -INF, -0.0, -1e-45, 299.99997, 300.0, 3e38), 10
    ):
        rows.append(make_record_row(train_shard, row, j_mass=mass, j_pt=mass, label=4))
        rows.append(make_record_row("test-000002-of-000003.parquet", row, j_mass=mass))
    rows += [make_record_row(train_shard, 30, **dict.fromkeys(OBSERVABLES))]
    invalid_names = [
        "Test-0.parquet",
        "val-0.parquet",
        "train.parquet",
        "-.parquet",
        " train-0.parquet",
    ]
    invalid_names += [
        "train-0.parquet.tmp",
        "._train-0.parquet",
        "train-00000-of-00001.parquet\n",
    ]
    numbered_stems = [
        "train-00000-of-00000",
        "train-00001-of-999999999",
        "train-000002-of-00003",
    ]
    rows += [
        make_record_row(name, 0)
        for name in invalid_names + [f"{name}.parquet" for name in numbered_stems]
    ]
    for row in rows:
        row.update(
            j_feat50=7.0, j_feat51=None, j_feat52=row["j_eta"] and row["j_eta"] + 4e6
        )
    return rows


def _make_downloads() -> tuple[list[dict], list[dict]]:
    archives = {
        "whole.tar.gz": {
            block_no: str(block_no).encode() * 9 for block_no in _ROW_NUMBERS
        },
        "damaged.tar.gz": {0: b"\x00\xff", 1: None, 3: b""},
        "nothing.tar.gz": {5: None},
        "unlisted.tar.gz": {0: b"x"},
        "unsummed.tar.gz": {0: b"x"},
        "train.tar.gz": {0: b"x"},
        "capitals.tar.gz": {0: b"x"},
    }
    blocks = [
        dict(archive_file=archive_file, block_no=block_no, payload=payload)
        for archive_file, payloads in archives.items()
        for block_no, payload in payloads.items()
    ]
    published_md5s = {
        "whole.tar.gz": hashlib.md5(
            b"".join(archives["whole.tar.gz"].values())
        ).hexdigest(),
        "nothing.tar.gz": hashlib.md5(b"").hexdigest(),
        "absent.tar.gz": hashlib.md5(b"").hexdigest(),
        "capitals.tar.gz": hashlib.md5(b"x").hexdigest().upper(),
        "damaged.tar.gz": "0" * 32,
        "train.tar.gz": "0" * 32,
        "unsummed.tar.gz": None,
    }
    checksums = [
        dict(archive_file=archive_file, archive_dir="train", published_md5=md5)
        for archive_file, md5 in published_md5s.items()
    ]
    checksums.append(
        dict(archive_file="old.tar.gz", archive_dir="old", published_md5=None)
    )
    return blocks + blocks[::2] + blocks[:1] * 20, checksums


def _make_configs() -> list[dict]:
    configs = [
        ("usual", 32, 150, 5, FEATURES),
        ("../up it's.", None, 20, 2, ["j1_costhetarel", PT, "j1_costhetarel"]),
        ("", 12, 10, 7, [PT]),
        ("only_one", 1, 1000, 5, ["j1_costhetarel", PT]),
        ("no_width", 8, 0, 5, [PT]),
        ("no_classes", -3, 150, 0, [PT]),
        ("no_pt", 8, 150, 5, []),
        ("misspelt", 8, 150, 5, [PT, "j1_deltaR", None]),
    ]
    columns = (
        "config_name",
        "nconstituents",
        "max_constituents",
        "n_classes",
        "features",
    )
    return [dict(zip(columns, config)) for config in configs]


def _make_scale_sets() -> list[dict]:
    valid_entries = [
        (feature, get_scale_kind(feature), 1.1 + i)
        for i, feature in enumerate(FEATURES)
    ]
    scale_sets = {
        "frozen": valid_entries,
        "it's ${new}": [
            (PT, "odd", None),
            *valid_entries[::-1],
            (None, None, NAN),
            (PT, "centered", 0.0),
        ],
        "incomplete": valid_entries[1:],
        "odd_kind": [*valid_entries, (PT, "Positive", 1.0)],
        **{
            f"scale_{scale}": [*valid_entries, (PT, "positive", scale)]
            for scale in (None, NAN, INF, -1.0)
        },
    }
    rows = [
        dict(zip(("feature_names", "kinds", "scales"), zip(*entries)), scale_set=name)
        for name, entries in scale_sets.items()
    ]
    return [*rows, {**rows[0], "scale_set": "uneven", "scales": [1.0] * 17}]
