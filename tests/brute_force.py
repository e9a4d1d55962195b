"""Single-machine, row-by-row reference implementations of the export and the loader."""

from __future__ import annotations

import math

import numpy as np

from jetloom.schema import FEATURES, OBSERVABLES, POSITIVE_FEATURES, PT, SPLITS


def draw(jets: list[dict]) -> dict[str, list[dict]]:
    """Assign raw jets to ordered train, validation and test splits."""
    train, held_out = (
        sorted(
            (jet for jet in jets if jet["archive_dir"] == archive),
            key=lambda jet: (jet["file_name"], jet["source_row"]),
        )
        for archive in ("train", "val")
    )
    np.random.RandomState(42).shuffle(train)
    n_validation = math.ceil(len(train) / 5)
    return {
        "train": train[n_validation:],
        "validation": train[:n_validation],
        "test": held_out,
    }


def to_record_columns(jet: dict) -> dict:
    """Convert a valid raw jet to record columns."""
    with np.errstate(over="ignore"):
        slots = np.float32([slot for slot in jet["constituents"] if any(slot)])
        observables = np.float32(jet["jets"])
    flags = jet["jets"][len(OBSERVABLES) : -1]
    return {
        **dict(zip(FEATURES, slots.reshape(-1, len(FEATURES)).T.tolist())),
        **dict(zip(OBSERVABLES, observables.tolist())),
        "label": flags.index(max(flags)),
        "source_file": jet["file_name"].removesuffix(".h5"),
        "source_row": jet["source_row"],
    }


def export(jets: list[dict]) -> dict[str, list[dict]]:
    return {
        split: [to_record_columns(jet) for jet in split_jets]
        for split, split_jets in draw(jets).items()
    }


def group_by_split(rows: list[dict]) -> dict[str, list[dict]]:
    """Group record rows by split, sorted by shard file and row number."""
    rows = sorted(rows, key=lambda row: (row["shard_file"], row["shard_row"]))
    return {
        split: [row for row in rows if row["shard_file"].startswith(f"{split}-")]
        for split in SPLITS
    }


def leading(row: dict, count: int, features=FEATURES) -> list[list[float]]:
    top_indices = sorted(range(len(row[PT])), key=lambda i: -row[PT][i])[:count]
    slots = [[row[feature][i] for feature in features] for i in top_indices]
    return slots + [[0.0] * len(features)] * (count - len(slots))


def normalised(
    rows_by_split: dict[str, list[dict]], count: int, features=FEATURES
) -> dict[str, list]:
    """Return each jet's ``x`` by split, normalised with scales fitted on the train split."""
    x = {
        split: [leading(row, count, features) for row in rows]
        for split, rows in rows_by_split.items()
    }
    train_min = np.min(x["train"], axis=(0, 1))
    train_max = np.max(x["train"], axis=(0, 1))
    scales = np.where(
        np.isin(features, POSITIVE_FEATURES), train_max, (train_max - train_min) / 2
    )
    return {
        split: np.float32(jets / (scales + 1e-8)).tolist() for split, jets in x.items()
    }
