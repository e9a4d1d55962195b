"""Index the rows of each archive and assign them to train, validation and test splits.

Both strategies put the train archive in a seeded random order, then assign the first fifth
(rounded up) to ``validation`` and the rest to ``train``. The held-out archive becomes ``test`` and
keeps its original order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jetloom.operators.ordering import RowIndex, bucketed_running_totals
from jetloom.operators.permutation import seeded_permutation
from jetloom.operators.unpadding import source_jets
from jetloom.schema import HELD_OUT_ARCHIVE, JET_KEY, TRAIN_ARCHIVE
from jetloom.session import fits_broadcast, tasks_for

# Seed and validation ratio (one jet in five) of the published split.
SPLIT_SEED = 42
VALIDATION_ONE_IN = 5

_PLACE_BYTES = 64


def index_archives(raw_jets: DataFrame) -> RowIndex:
    """Index the jets of each archive, concatenating its source files in name order."""
    return RowIndex(source_jets(raw_jets), JET_KEY)


def legacy_split(jets: DataFrame, train_jets: int, seed: int = SPLIT_SEED) -> DataFrame:
    """Add ``split`` and ``pos`` using the published Mersenne Twister permutation of row IDs.

    ``jets`` has one row per jet with its ``row_id``; ``train_jets`` is the train archive's size.
    """
    permutation = seeded_permutation(jets.sparkSession, train_jets, seed)
    can_broadcast = fits_broadcast(jets.sparkSession, train_jets * _PLACE_BYTES)
    permutation = permutation.hint("broadcast" if can_broadcast else "merge")
    return _assign_splits(
        _archive(jets, TRAIN_ARCHIVE).join(permutation, "row_id"), jets, train_jets
    )


def hashed_split(jets: DataFrame, train_jets: int, seed: int = SPLIT_SEED) -> DataFrame:
    """Like ``legacy_split``, but order the jets by a seeded hash of their key.

    Requires one shuffle and no sequential step. The leading bits of the hash determine the bucket,
    so buckets are balanced and the result is independent of the bucket count.
    """
    bucket_bits = tasks_for(jets.sparkSession, train_jets).bit_length()
    hashed_df = (
        _archive(jets, TRAIN_ARCHIVE)
        .withColumn("_hash", F.expr(split_hash_expr(seed)))
        .withColumn("_bucket", F.expr(f"shiftright(_hash, {64 - bucket_bits})"))
    )
    ranked_df = bucketed_running_totals(
        hashed_df,
        ["archive_dir"],
        "_bucket",
        ["_hash", "file_name", "source_row"],
        {"place": "1"},
    )
    return _assign_splits(ranked_df, jets, train_jets)


SPLIT_STRATEGIES = {"legacy": legacy_split, "hashed": hashed_split}


def split_hash_expr(seed: int) -> str:
    """Build the hash expression that ``hashed_split`` sorts by; ties are broken by the jet key."""
    return f"xxhash64(bigint({seed}), file_name, bigint(source_row))"


def _archive(jets: DataFrame, archive: str) -> DataFrame:
    return jets.filter(f"archive_dir = '{archive}'")


def _assign_splits(ranked_df: DataFrame, jets: DataFrame, train_jets: int) -> DataFrame:
    n_validation = -(-train_jets // VALIDATION_ONE_IN)
    train_val_df = ranked_df.selectExpr(
        *jets.columns,
        f"if(place < {n_validation}, 'validation', 'train') AS split",
        f"if(place < {n_validation}, place, place - {n_validation}) AS pos",
    )
    test_df = _archive(jets, HELD_OUT_ARCHIVE).selectExpr(
        "*", "'test' AS split", "row_id AS pos"
    )
    return train_val_df.unionByName(test_df)
