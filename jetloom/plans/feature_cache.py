"""Cache of a dataset's model-ready features, built once per configuration and then reused."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from jetloom.errors import MissingDataError, QualityError, require_present
from jetloom.frames import Measure, aggregate
from jetloom.functions import ragged, sql
from jetloom.operators import scales as scaling
from jetloom.operators.ordering import RowIndex
from jetloom.operators.record import ROW_LOCATION_COLUMNS, split_rows
from jetloom.schema import (
    DEFAULT_CONFIG,
    QUARANTINE,
    ROW_KEY,
    SPLITS,
    LoaderConfig,
    check_splits,
)
from jetloom.session import limit_codegen_method_size
from jetloom.storage.paths import SharedPath
from jetloom.storage.stamps import fingerprint_inputs
from jetloom.storage.versions import (
    Version,
    commit_version,
    find_latest_version,
    new_version_folder,
)

log = logging.getLogger(__name__)

_ROWS_DIR = "rows"
_SCALES_FILE = "scales.json"
_CACHE_PARTS = (*(f"{_ROWS_DIR}/split={split}" for split in SPLITS), _SCALES_FILE)
# Normalised values rarely repeat, so dictionary encoding costs a lookup per value and saves little.
_WRITE_OPTIONS = {"parquet.enable.dictionary#x.list.element.list.element": "false"}


class FeatureCache:
    """Cache of normalised ``x[slot][feature]`` and one-hot ``y`` per split, with the scales used.

    The cache is stored in ``<root>/nconst_<count>`` or ``<root>/full``, one version folder per
    build. ``x`` and ``y`` are columns of one Parquet table partitioned by split, so loading needs
    no join, and each file is sorted by ``pos``. A build's manifest lists the size of every part.
    The cache is complete only if the manifest exists, matches this configuration, and every part
    still has its recorded size.
    """

    def __init__(
        self, spark: SparkSession, root: str, config: LoaderConfig = DEFAULT_CONFIG
    ):
        self.config = config
        self.folder = SharedPath(spark, root) / config.cache_name
        self._spark = spark

    def prepare(
        self,
        record: DataFrame,
        strict: bool = False,
        carry: Sequence[str] = (),
        input_version: str | None = None,
    ) -> bool:
        """Build the cache unless a complete one already exists for the same input.

        Invalid rows go to the ``quarantine``; with ``strict`` they raise ``QualityError`` before
        anything is written. ``carry`` lists passthrough columns to keep alongside ``x`` and ``y``.
        Returns whether the cache was built.

        The input is fingerprinted by its files and the query over them. Any other DataFrame, such
        as a persisted or joined one, always triggers a rebuild unless ``input_version`` is given.
        """
        fingerprint = input_version or fingerprint_inputs(record)
        if self.is_current(fingerprint, carry) and not (strict and self.left_out):
            log.info("reusing the cache in %s", self.folder)
            return False
        index, scales = index_and_fit(record, self.config, strict, carry)
        self.write(index, scales, fingerprint, carry)
        return True

    def is_current(self, fingerprint: str | None, carry: Sequence[str] = ()) -> bool:
        """Return whether the cache is complete, matches ``fingerprint`` and includes ``carry``."""
        version = self._complete_version()
        if fingerprint is None or version is None:
            return False
        return version.manifest["input"] == fingerprint and set(carry) <= set(
            version.manifest["carry"]
        )

    def write(
        self,
        index: RowIndex,
        scales: scaling.Scales,
        fingerprint: str | None,
        carry: Sequence[str] = (),
    ) -> None:
        """Write a complete new cache version. ``index`` must include the ``unsound`` measure."""
        config = self.config
        invalid_count = index.grand_total("unsound")
        version_dir = new_version_folder(self.folder, find_latest_version(self.folder))
        cache_rows = build_cache_rows(index, scales, config, carry)
        with limit_codegen_method_size(self._spark):
            cache_rows.write.options(**_WRITE_OPTIONS).partitionBy("split").parquet(
                str(version_dir / _ROWS_DIR)
            )
        (version_dir / _SCALES_FILE).write_json(scaling.serialize_scales(scales))
        manifest = {
            "config": repr(config),
            "input": fingerprint,
            "carry": list(carry),
            "schema": cache_rows.schema.toDDL(),
            "jets": index.sizes,
            "left_out": invalid_count,
            "applied_scales": scales,
            "parts": _get_part_stats(version_dir),
        }
        commit_version(version_dir, manifest)
        level = logging.WARNING if invalid_count else logging.INFO
        log.log(
            level,
            "cached %s in %s and left out %d rows",
            index.sizes,
            version_dir,
            invalid_count,
        )

    def load(self, split: str) -> DataFrame:
        """Load ``pos``, ``x`` and ``y`` for one split. ``pos`` gives the dataset's row order."""
        check_splits(split)
        return self.load_all([split]).drop("split")

    def load_all(self, splits: Sequence[str] = SPLITS) -> DataFrame:
        """Load the given splits with a ``split`` column, reading only their partitions."""
        check_splits(*splits)
        version = self.version
        passthrough_columns = map(sql.name, version.manifest["carry"])
        return self._read(version, splits).selectExpr(
            "split", "pos", *passthrough_columns, "x", "y"
        )

    def quarantine(self) -> DataFrame:
        """Return each quarantined row's location in the dataset and its rejection reason."""
        return self._read(self.version, [QUARANTINE]).drop("split", "pos", "x", "y")

    def summary(self) -> DataFrame:
        """Return the jet count, per-feature sum of ``|x|`` and class counts for each split."""
        x_sums = (
            f"sum(abs(slot[{feature}]))" for feature in range(len(self.config.features))
        )
        y_sums = (
            f"count_if(first AND y[{label}] = 1)"
            for label in range(self.config.n_classes)
        )
        slots = self.load_all().selectExpr(
            "split", "y", "posexplode(x) AS (place, slot)"
        )
        return aggregate(
            slots.selectExpr("*", "place = 0 AS first"),
            ["split"],
            "count_if(first) AS jets",
            f"{sql.array(x_sums)} AS x_abs_sums",
            f"{sql.array(y_sums)} AS class_jets",
        )

    @property
    def version(self) -> Version:
        """The current cache version. Raises ``MissingDataError`` if missing or incomplete."""
        version = self._complete_version()
        if version is None:
            raise MissingDataError(
                f"no complete cache in {self.folder}; prepare it first"
            )
        return version

    @property
    def saved_scales(self) -> dict[str, scaling.Scale] | None:
        """The single-precision scales saved for other studies, or None before a build."""
        version = self._complete_version()
        return (
            scaling.deserialize_scales((version.folder / _SCALES_FILE).read_json())
            if version
            else None
        )

    @property
    def applied_scales(self) -> dict[str, scaling.Scale]:
        """The double-precision scales that were applied to the cached features."""
        scales = self.version.manifest["applied_scales"]
        return {feature: scaling.Scale(*scale) for feature, scale in scales.items()}

    @property
    def left_out(self) -> int:
        """The number of quarantined rows."""
        return self.version.manifest["left_out"]

    def _complete_version(self) -> Version | None:
        version = find_latest_version(self.folder)
        if version is None or version.manifest["config"] != repr(self.config):
            return None
        return (
            version
            if version.manifest["parts"] == _get_part_stats(version.folder)
            else None
        )

    def _read(self, version: Version, splits: Sequence[str]) -> DataFrame:
        reader = self._spark.read.schema(version.manifest["schema"])
        split_literals = ", ".join(map(sql.string, splits))
        return reader.parquet(str(version.folder / _ROWS_DIR)).filter(
            f"split IN ({split_literals})"
        )


def index_and_fit(
    record: DataFrame,
    config: LoaderConfig,
    strict: bool = False,
    carry: Sequence[str] = (),
) -> tuple[RowIndex, scaling.Scales]:
    """Validate and index all three splits and fit the scales on the train split in one pass."""
    columns = dict.fromkeys([*ROW_LOCATION_COLUMNS, *config.columns, "label", *carry])
    leading_expr = ragged.constituents_sorted_by_pt(config.columns, config.slots)
    validated_rows = (
        split_rows(record)
        .selectExpr(*map(sql.name, columns), f"{ragged.is_valid_row(config)} AS sound")
        .selectExpr(
            "*", f"if(sound AND split = 'train', {leading_expr}, NULL) AS leading"
        )
    )
    measures = {
        "unsound": Measure("sum", "int(NOT sound)"),
        "widest": Measure("max", ragged.MULTIPLICITY),
        **scaling.build_range_measures(config.columns, "leading", config.slots),
    }
    with limit_codegen_method_size(record.sparkSession):
        index = RowIndex(
            validated_rows, ROW_LOCATION_COLUMNS, keep="sound", measures=measures
        )
    if strict and (invalid_count := index.grand_total("unsound")):
        max_multiplicity = max(total.widest or 0 for total in index.totals.values())
        raise QualityError(
            f"{invalid_count} unsound rows; the widest has {max_multiplicity} constituents"
        )
    require_present(SPLITS, index.sizes, "usable jets in split")
    return index, scaling.scales_from_ranges(
        scaling.ranges_from_aggregates(index.totals["train"], config.columns)
    )


def build_cache_rows(
    index: RowIndex,
    scales: scaling.Scales,
    config: LoaderConfig,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Convert the indexed rows to model input, sorted by split and position within partitions."""
    passthrough_columns = ["pos", *ROW_KEY, *map(sql.name, carry)]
    return scaling.build_model_input(
        index.numbered(),
        scales,
        config,
        passthrough_columns,
        sound="pos IS NOT NULL",
        order=["split", "pos"],
    )


def _get_part_stats(version_dir: SharedPath) -> dict[str, list[int]]:
    return {part: (version_dir / part).footprint() for part in _CACHE_PARTS}
