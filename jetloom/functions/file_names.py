"""Expressions that match and parse source file (``file_name``) and shard (``shard_file``) names."""

from __future__ import annotations

from collections.abc import Sequence

from jetloom.functions import sql
from jetloom.schema import ARCHIVES, SOURCE_FILE_GLOB, SPLITS, check_splits


def matches_glob(column: str, glob: str) -> str:
    """Match a glob whose only wildcard is ``*``. Parquet scans can prune by its prefix."""
    pattern = glob.translate(str.maketrans({"!": "!!", "_": "!_", "%": "!%", "*": "%"}))
    return f"({column} LIKE {sql.string(pattern)} ESCAPE '!')"


def shard_glob(split: str) -> str:
    return f"{split}-*.parquet"


def in_splits(splits: Sequence[str] = SPLITS) -> str:
    """True if ``shard_file`` belongs to one of the splits."""
    check_splits(*splits)
    return f"({' OR '.join(matches_glob('shard_file', shard_glob(split)) for split in splits)})"


ANY_SHARD_GLOB = shard_glob("{" + ",".join(SPLITS) + "}")
HAS_SOURCE_NAME = matches_glob("file_name", SOURCE_FILE_GLOB)
IS_IN_ARCHIVE = f"archive_dir IN ({', '.join(map(sql.string, ARCHIVES))})"
IS_SOURCE_FILE = f"({IS_IN_ARCHIVE} AND {HAS_SOURCE_NAME})"

# Source file name without the ".h5" extension, as stored in the record's provenance.
SOURCE_FILE = "left(file_name, length(file_name) - 3)"

# Shard name up to the first hyphen. This is the split name if the shard belongs to a split.
SHARD_PREFIX = "substring_index(shard_file, '-', 1)"

# Format arguments: split name, shard index and number of shards in the split.
SHARD_NAME_FORMAT = "%s-%05d-of-%05d.parquet"


def file_pattern(split_col: str) -> str:
    """Build the shard glob for the split in ``split_col``, relative to the record's folder."""
    return f"concat('data/', {split_col}, '-*.parquet')"
