"""Schema definitions for the jet data in the source files and the published record."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

# Constituent features, in the order they are stored in each slot.
FEATURES = (
    "j1_px",
    "j1_py",
    "j1_pz",
    "j1_e",
    "j1_erel",
    "j1_pt",
    "j1_ptrel",
    "j1_eta",
    "j1_etarel",
    "j1_etarot",
    "j1_phi",
    "j1_phirel",
    "j1_phirot",
    "j1_deltar",
    "j1_costheta",
    "j1_costhetarel",
)
PT = "j1_pt"

# Non-negative features. Source files use both spellings of delta R (distance from the jet axis).
POSITIVE_FEATURES = ("j1_e", "j1_erel", "j1_pt", "j1_ptrel", "j1_deltar", "j1_deltaR")

# Listed among the feature names in source files, but has no corresponding value in any slot.
NAME_ONLY_FEATURE = "j1_pdgid"

# Jet-level observables, in the order they are stored for each jet.
OBSERVABLES = (
    "j_pt",
    "j_eta",
    "j_mass",
    *(f"j_feat{index:02d}" for index in range(3, 53)),
)

# Class names, indexed by label. A jet's values end with one flag per class and one for "undefined".
CLASS_NAMES = ("gluon", "light quark", "W boson", "Z boson", "top quark")
N_CLASSES = len(CLASS_NAMES)
N_FLAGS = N_CLASSES + 1
TOP_QUARK = CLASS_NAMES.index("top quark")

# Number of constituent slots in a padded block.
WIDTH = 150

# Source archives and the splits derived from them: "val" is held out and becomes "test".
TRAIN_ARCHIVE, HELD_OUT_ARCHIVE = ARCHIVES = ("train", "val")
SPLITS = ("train", "validation", "test")
SOURCE_FILE_GLOB = "jetImage_*_150p_*.h5"

# Partition value for rejected rows in a table partitioned by split.
QUARANTINE = "quarantine"

FILE_KEY = ("archive_dir", "file_name")
JET_KEY = (*FILE_KEY, "source_row")
ROW_KEY = ("shard_file", "shard_row")
PROVENANCE = ("source_file", "source_row")
EXTRA_COLUMNS = ("label", *PROVENANCE)


@dataclass(frozen=True)
class Layout:
    """Schema of a source file's constituent and jet blocks, which determines the record columns.

    ``width`` is the number of slots in a block; None allows any width.
    """

    features: tuple[str, ...] = FEATURES
    observables: tuple[str, ...] = OBSERVABLES
    width: int | None = WIDTH

    @property
    def record_columns(self) -> tuple[str, ...]:
        return (*self.features, *self.observables, *EXTRA_COLUMNS)


class ValidationRules(NamedTuple):
    """Constraints that a valid record row must meet. A ``LoaderConfig`` can be used instead."""

    columns: tuple[str, ...]
    max_constituents: int | None
    n_classes: int = N_CLASSES


@dataclass(frozen=True)
class LoaderConfig:
    """Configuration for converting record rows to model input.

    Attributes:
        features: array columns to use, in the order of the last axis of ``x``.
        nconstituents: leading constituents to keep; None, 0 or less keeps ``max_constituents``.
        max_constituents: the maximum number of constituents in a valid jet.
        n_classes: the length of the one-hot label.
    """

    features: tuple[str, ...] = FEATURES
    nconstituents: int | None = 32
    max_constituents: int = WIDTH
    n_classes: int = N_CLASSES

    def __post_init__(self) -> None:
        object.__setattr__(self, "features", tuple(self.features))
        if self.nconstituents is not None and self.nconstituents <= 0:
            object.__setattr__(self, "nconstituents", None)
        for feature in self.features:
            get_scale_kind(feature)
        if PT not in self.features:
            raise ValueError(
                f"the features must include {PT}, which orders the constituents"
            )
        if self.max_constituents <= 0 or self.n_classes <= 0:
            raise ValueError("max_constituents and n_classes must be positive")

    @property
    def slots(self) -> int:
        """The number of slots in ``x``."""
        return self.nconstituents or self.max_constituents

    @property
    def columns(self) -> tuple[str, ...]:
        """The array columns to read: the features, deduplicated in order."""
        return tuple(dict.fromkeys(self.features))

    @property
    def pt_index(self) -> int:
        """The index of pT on the last axis of ``x``; slots with zero pT are padding."""
        return self.features.index(PT)

    @property
    def cache_name(self) -> str:
        return f"nconst_{self.nconstituents}" if self.nconstituents else "full"


def get_scale_kind(feature: str) -> str:
    """Classify a feature as ``positive`` (non-negative) or ``centered`` (signed)."""
    if feature in POSITIVE_FEATURES:
        return "positive"
    if feature in FEATURES:
        return "centered"
    raise ValueError(
        f"unknown feature {feature!r}: it is neither positive nor centered"
    )


def check_splits(*splits: str) -> None:
    """Raise ``ValueError`` if no splits are given or any split name is unknown."""
    unknown = [split for split in splits if split not in SPLITS]
    if unknown or not splits:
        raise ValueError(
            f"splits must be among {', '.join(SPLITS)}; got {list(splits)}"
        )


STANDARD_LAYOUT = Layout()
DEFAULT_CONFIG = LoaderConfig()
