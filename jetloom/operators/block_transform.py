"""Apply a user-supplied NumPy function to a split's dense blocks on the executors."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from jetloom.batches import Batches, map_batches, to_list_column
from jetloom.functions import labels, ragged, sql
from jetloom.operators.ordering import RowIndex
from jetloom.operators.record import ROW_LOCATION_COLUMNS, split_rows
from jetloom.schema import DEFAULT_CONFIG, PT, LoaderConfig

BlockTransform = Callable[[np.ndarray], np.ndarray]

_BLOCK_BYTES = 16 * 1024**2


def transform_split(
    dataset: DataFrame,
    split: str,
    transform: BlockTransform,
    config: LoaderConfig = DEFAULT_CONFIG,
    x_type: str = "array<array<double>>",
) -> DataFrame:
    """Return ``pos``, transformed ``x`` and one-hot ``y`` for each valid jet in a split.

    ``transform`` receives float64 blocks of shape ``(jets, max_constituents, features)``, about
    16 MB at a time, and must return one entry per jet; ``x_type`` is the Spark type of an entry.
    Jets are padded inside the task to avoid transferring the padding.
    """
    rows = split_rows(dataset, [split]).select(
        *ROW_LOCATION_COLUMNS, "label", *map(sql.name, config.columns)
    )
    index = RowIndex(rows, ROW_LOCATION_COLUMNS, keep=ragged.is_valid_row(config))
    jets = index.numbered().filter("pos IS NOT NULL").drop(*ROW_LOCATION_COLUMNS)
    batch_fn = partial(
        _transform_batches, transform, config.features, config.max_constituents
    )
    transformed = map_batches(jets, batch_fn, f"pos bigint, label int, x {x_type}")
    return transformed.selectExpr(
        "pos", "x", f"{labels.one_hot(config.n_classes)} AS y"
    )


def to_padded_block(
    batch: pa.RecordBatch, features: Sequence[str], width: int
) -> np.ndarray:
    """Convert a batch's list columns to a zero-padded ``(jets, width, features)`` float64 array."""
    mask = np.arange(width) < batch[PT].value_lengths().to_numpy()[:, None]
    block = np.zeros((len(batch), width, len(features)))
    block[mask] = np.column_stack([batch[feature].flatten() for feature in features])
    return block


def split_batches(batches: Batches, features: Sequence[str], width: int) -> Batches:
    """Slice batches into smaller ones to limit the size of each padded block."""
    jets_per_block = max(1, _BLOCK_BYTES // (8 * width * len(features)))
    for batch in batches:
        for start in range(0, len(batch), jets_per_block):
            yield batch.slice(start, jets_per_block)


def _transform_batches(
    transform: BlockTransform, features: Sequence[str], width: int, batches: Batches
) -> Batches:
    for batch in split_batches(batches, features, width):
        x = np.asarray(transform(to_padded_block(batch, features, width)))
        if len(x) != len(batch):
            raise ValueError(
                f"the transform turned a block of {len(batch)} jets into {len(x)}"
            )
        label = batch["label"].cast(pa.int32())
        yield pa.record_batch(
            {"pos": batch["pos"], "label": label, "x": to_list_column(x)}
        )
