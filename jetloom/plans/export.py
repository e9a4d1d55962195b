"""Export raw jets as a dataset: unpadded, labelled, split, ordered and sharded."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jetloom.errors import QualityError, require_present
from jetloom.frames import Measure, aggregate
from jetloom.functions import file_names
from jetloom.operators.joins import is_broadcastable, look_up
from jetloom.operators.ordering import RowIndex
from jetloom.operators.sharding import (
    SHARD_BYTES,
    ShardPlan,
    jet_bytes_expr,
    shard_number_expr,
)
from jetloom.operators.source_files import infer_layout, filter_standard_files
from jetloom.operators.splitting import SPLIT_STRATEGIES, SPLIT_SEED, split_hash_expr
from jetloom.operators.unpadding import (
    compact_jets,
    record_columns,
    with_file_rejection_reasons,
)
from jetloom.schema import (
    FILE_KEY,
    HELD_OUT_ARCHIVE,
    JET_KEY,
    SPLITS,
    TRAIN_ARCHIVE,
    Layout,
    check_splits,
)
from jetloom.session import fits_broadcast
from jetloom.sources.shards import DATA_DIR, publish_splits
from jetloom.storage.paths import SharedPath
from jetloom.storage.stamps import fingerprint_folder, fingerprint_inputs
from jetloom.storage.versions import (
    commit_version,
    get_current_version,
    find_latest_version,
    new_version_folder,
)
from jetloom.storage.workspace import checkpoint, get_shared_folder, stage_to_parquet

EXPORTS_DIR = "_exports"

_PLACE_BYTES = 64
_SORT_KEY = "struct(rank, file_name, source_row)"
_QUARANTINE_SCHEMA = (
    "archive_dir string, file_name string, source_row bigint, reason string"
)


@dataclass(frozen=True)
class ExportSettings:
    """Settings for a dataset export.

    Attributes:
        layout: the columns and block width required of every source file. Defaults to the most
            common column names, with blocks of any width.
        splits: the splits to publish; the dataset's other splits are left unchanged.
        draw: the split strategy: ``legacy`` reproduces the published split, and ``hashed`` avoids
            its sequential step.
        seed: the random seed for split assignment.
        shard_bytes: the target uncompressed shard size.
        strict: whether to fail the export on a rejected jet instead of quarantining it.
    """

    layout: Layout | None = None
    splits: Sequence[str] = SPLITS
    draw: str = "legacy"
    seed: int = SPLIT_SEED
    shard_bytes: int = SHARD_BYTES
    strict: bool = False

    def __post_init__(self) -> None:
        check_splits(*self.splits)
        if self.draw not in SPLIT_STRATEGIES:
            raise ValueError(
                f"the draw must be one of {', '.join(SPLIT_STRATEGIES)}; got {self.draw!r}"
            )


def export_record(
    raw_jets: DataFrame,
    raw_files: DataFrame,
    record_dir: str,
    settings: ExportSettings = ExportSettings(),
    resume: bool = False,
    input_version: str | None = None,
) -> list[ShardPlan]:
    """Publish the exportable jets to ``record_dir`` and return the shard plan for each split.

    The padded blocks are read once into a compact staging table. Validation results, row numbers
    and split assignments are computed on its keys alone, then the values are written to shards.

    With ``resume``, the export is skipped if the previous one completed with the same settings and
    neither the input nor the dataset files have changed since. Input that is not read directly
    from files can only be identified by an ``input_version``, such as a ``source_version``.
    """
    spark = raw_jets.sparkSession
    record = SharedPath(spark, record_dir)
    previous = find_latest_version(record / EXPORTS_DIR)
    fingerprint = input_version or fingerprint_inputs(raw_jets, raw_files)
    request = {"input": fingerprint, "settings": repr(settings)}
    if (
        resume
        and fingerprint
        and previous
        and previous.manifest["receipt"] == receipt(request, record)
    ):
        return [ShardPlan(*plan) for plan in previous.manifest["plans"]]

    layout = settings.layout or infer_layout(raw_files)
    version_dir = new_version_folder(record / EXPORTS_DIR, previous)
    with get_shared_folder(spark).temporary_folder() as staging_dir:
        staged_jets = stage_to_parquet(
            _prepare_deliveries(raw_jets, settings.splits, layout),
            staging_dir / "deliveries",
        )
        validated_jets = _validate_deliveries(staged_jets, raw_files, layout)
        positions = _assign_split_positions(validated_jets, settings)
        plans, width = _compute_plans_and_width(positions, settings)

        rejected_jets = validated_jets.filter("reason IS NOT NULL").select(
            *JET_KEY, "reason"
        )
        rejected_jets.write.parquet(str(version_dir / "quarantine"))
        assigned_jets = _join_split_positions(
            staged_jets,
            positions,
            filter_standard_files(raw_files, layout),
            plans,
            settings,
        )
        sort_key = "key" if "key" in assigned_jets.columns else None
        layout = replace(layout, width=width)
        publish_splits(
            assigned_jets,
            record_columns(layout),
            plans,
            record_dir,
            layout=layout,
            key=sort_key,
        )
    commit_version(version_dir, {"receipt": receipt(request, record), "plans": plans})
    return plans


def read_rejected_jets(spark: SparkSession, record_dir: str) -> DataFrame:
    """Read the key and rejection reason of each jet quarantined by the latest export."""
    version = get_current_version(SharedPath(spark, record_dir) / EXPORTS_DIR)
    return spark.read.schema(_QUARANTINE_SCHEMA).parquet(
        str(version.folder / "quarantine")
    )


def receipt(request: dict, record: SharedPath) -> dict:
    """Combine the export request with a fingerprint of the dataset files for change detection."""
    return {**request, "files": fingerprint_folder(record / DATA_DIR)}


def _prepare_deliveries(
    raw_jets: DataFrame, splits: Sequence[str], layout: Layout
) -> DataFrame:
    """Compact the jets in the archives needed for ``splits`` and add a unique ``delivery`` ID."""
    archives = {
        HELD_OUT_ARCHIVE if split == "test" else TRAIN_ARCHIVE for split in splits
    }
    unpadded_jets = compact_jets(
        raw_jets.filter(F.col("archive_dir").isin(archives)), layout
    )
    return unpadded_jets.withColumn("delivery", F.monotonically_increasing_id())


def _validate_deliveries(
    staged_jets: DataFrame, raw_files: DataFrame, layout: Layout
) -> DataFrame:
    """Deduplicate to one narrow row per jet, with its ``delivery`` ID, size and rejection reason."""
    metadata_columns = ["reason", "multiplicity", "block_width"]
    jets = aggregate(
        staged_jets, [*JET_KEY, *metadata_columns], "min(delivery) AS delivery"
    )
    size_expr = jet_bytes_expr(layout, "multiplicity", file_names.SOURCE_FILE)
    validated_jets = with_file_rejection_reasons(jets, raw_files, layout)
    return checkpoint(
        validated_jets.selectExpr(
            "* EXCEPT (multiplicity)", f"{size_expr} AS size_bytes"
        )
    )


def _assign_split_positions(
    validated_jets: DataFrame, settings: ExportSettings
) -> DataFrame:
    """Assign each accepted jet a split and a position within that split."""
    measures = {"refused": Measure("sum", "int(reason IS NOT NULL)")}
    index = RowIndex(validated_jets, JET_KEY, keep="reason IS NULL", measures=measures)
    if settings.strict and (rejected_count := index.grand_total("refused")):
        first_rejected = (
            validated_jets.filter("reason IS NOT NULL").orderBy(*JET_KEY).first()
        )
        raise QualityError(
            f"{rejected_count} jets can't be exported; the first is row {first_rejected.source_row}"
            f" of {first_rejected.archive_dir}/{first_rejected.file_name} ({first_rejected.reason})"
        )
    accepted_jets = index.number(
        validated_jets.filter("reason IS NULL").drop("reason"), "row_id"
    )
    positions = SPLIT_STRATEGIES[settings.draw](
        accepted_jets, index.sizes.get(TRAIN_ARCHIVE, 0), settings.seed
    )
    selected_positions = positions.filter(F.col("split").isin(*settings.splits))
    return checkpoint(selected_positions.drop("row_id"))


def _compute_plans_and_width(
    positions: DataFrame, settings: ExportSettings
) -> tuple[list[ShardPlan], int]:
    split_stats = aggregate(
        positions, ["split"], "count(*)", "sum(size_bytes)", "max(block_width)"
    )
    split_stats = {split: stats for split, *stats in split_stats.collect()}
    require_present(settings.splits, split_stats, "exportable jets for split")
    plans = [
        ShardPlan.for_target(split, *split_stats[split][:2], settings.shard_bytes)
        for split in SPLITS
        if split in split_stats
    ]
    return plans, max(width for _, _, width in split_stats.values())


def _join_split_positions(
    staged_jets: DataFrame,
    positions: DataFrame,
    files: DataFrame,
    plans: Sequence[ShardPlan],
    settings: ExportSettings,
) -> DataFrame:
    """Return accepted jets with the columns ``publish_splits`` needs, shuffling only if necessary.

    If ``positions`` is too large to broadcast, jets whose sort order can be derived from their key
    are matched to shards by key range. Only the legacy split strategy then joins to ``positions``.
    """
    jet_count = sum(plan.jets for plan in plans)

    def join_positions(predicate: str) -> DataFrame:
        return look_up(
            staged_jets.filter(predicate),
            positions.filter(predicate).select("delivery", "split", "pos"),
            ["delivery"],
            "inner",
            lookup_bytes=jet_count * _PLACE_BYTES,
            n_rows=jet_count,
            stretch=["delivery DIV 8192"],
        )

    if fits_broadcast(staged_jets.sparkSession, jet_count * _PLACE_BYTES):
        return join_positions("true")
    is_key_ordered = (
        "true" if settings.draw == "hashed" else f"archive_dir = '{HELD_OUT_ARCHIVE}'"
    )
    boundaries = _compute_shard_boundaries(
        positions.filter(is_key_ordered), plans, settings.seed
    )
    if not (is_broadcastable(files) and is_broadcastable(boundaries)):
        return join_positions("true")
    valid_jets = staged_jets.filter(f"reason IS NULL AND {is_key_ordered}")
    accepted_jets = valid_jets.join(F.broadcast(files), list(FILE_KEY), "left_semi")
    range_matched_jets = _with_sort_key_and_bucket(
        accepted_jets, plans, settings.seed
    ).join(F.broadcast(boundaries), "bucket")
    range_matched_jets = range_matched_jets.filter("key >= first AND key <= last").drop(
        "bucket", "first", "last"
    )
    if settings.draw == "hashed" or set(settings.splits) == {"test"}:
        return range_matched_jets
    legacy_split_jets = join_positions(f"NOT {is_key_ordered}").selectExpr(
        "*", "pos AS rank"
    )
    return range_matched_jets.unionByName(
        legacy_split_jets.selectExpr("*", f"{_SORT_KEY} AS key")
    )


def _with_sort_key_and_bucket(
    jets: DataFrame, plans: Sequence[ShardPlan], seed: int
) -> DataFrame:
    """Add each jet's sort ``key`` within its split and a ``bucket`` that groups adjacent keys.

    A bucket is either a held-out file or a hash range containing roughly one shard boundary.
    """
    bucket_bits = sum(plan.shards for plan in plans).bit_length()
    in_train_archive = f"archive_dir = '{TRAIN_ARCHIVE}'"
    bucket_expr = f"if({in_train_archive}, string(shiftright(rank, {64 - bucket_bits})), file_name)"
    ranked_jets = jets.selectExpr(
        "*", f"if({in_train_archive}, {split_hash_expr(seed)}, 0L) AS rank"
    )
    return ranked_jets.selectExpr(
        "*", f"{_SORT_KEY} AS key", f"{bucket_expr} AS bucket"
    )


def _compute_shard_boundaries(
    positions: DataFrame, plans: Sequence[ShardPlan], seed: int
) -> DataFrame:
    """Compute the ``first`` and ``last`` sort key and the minimum ``pos`` per shard and bucket."""
    key_ranges = aggregate(
        _with_sort_key_and_bucket(positions, plans, seed),
        ["bucket", "split", f"{shard_number_expr(plans)} AS shard"],
        "min(key) AS first",
        "max(key) AS last",
        "min(pos) AS pos",
    )
    return checkpoint(key_ranges.drop("shard"))
