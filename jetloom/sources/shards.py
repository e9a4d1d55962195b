"""Read and write a record's shards: ``<record>/data/<split>-<index>-of-<count>.parquet``.

Multiple files cannot be replaced atomically, so new shards are staged under ``_publications``
with a manifest that determines their final names. Once the manifest is committed, the swap can
always be resumed. Until it completes, ``read_record`` raises instead of returning partial data.
Replaced shards are archived in the sibling directory ``<record>.superseded``, so that they are
never uploaded with the record.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import astuple, replace
from fnmatch import fnmatchcase
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jetloom.batches import Batches, map_batches
from jetloom.errors import MissingDataError, require_present
from jetloom.frames import create_local_df
from jetloom.functions.file_names import shard_glob
from jetloom.operators.sharding import ShardPlan, shard_number_expr
from jetloom.schema import PROVENANCE, PT, ROW_KEY, SPLITS, Layout, check_splits
from jetloom.session import limit_codegen_method_size, tasks_for
from jetloom.sources.shard_files import ShardFile
from jetloom.storage.paths import SharedPath
from jetloom.storage.versions import (
    Version,
    commit_version,
    find_latest_version,
    new_version_folder,
)

log = logging.getLogger(__name__)

DATA_DIR = "data"
PUBLICATIONS_DIR = "_publications"
SUPERSEDED_DIR = ".superseded"

# Small row groups, together with the page index that Spark always writes, keep selective reads
# cheap. Only source_file has low enough cardinality to benefit from dictionary encoding.
SHARD_WRITE_OPTIONS = {
    "compression": "snappy",
    "parquet.block.row.count.limit": "10000",
    "parquet.enable.dictionary": "false",
    "parquet.enable.dictionary#source_file": "true",
}

# Derive the row key (file name and row index). Only valid on a direct scan of the shards.
ROW_KEY_EXPRS = (
    "url_decode(replace(_metadata.file_name, '+', '%2B')) AS shard_file",
    "_metadata.row_index AS shard_row",
)

_FILES_PER_TASK = 1000
_FINISHED_MARKER = "_finished"
_PART_FILE_PATTERN = re.compile(r"part-(\d+)-.*\.parquet")
_PARALLEL_MOVES = 16


def read_record(
    spark: SparkSession, record_dir: str, splits: Sequence[str] = ()
) -> DataFrame:
    """Read shards, adding each row's ``shard_file`` and ``shard_row``.

    Each of ``splits`` must have shards. If ``splits`` is empty, all available splits are read. The
    width that the record was published with is added as column metadata for ``stored_layout``.
    """
    record = SharedPath(spark, record_dir)
    if _find_unfinished_publication(record):
        raise MissingDataError(
            f"the shards of {record} are being exchanged; if that job has stopped, run it again"
            " or call finish_publication"
        )
    data_dir = record / DATA_DIR
    names = data_dir.names()
    available_splits = [
        split for split in SPLITS if _filter_split_shards([split], names)
    ]
    splits = splits or available_splits or SPLITS
    check_splits(*splits)
    require_present(splits, available_splits, f"shards in {data_dir} of split")
    reader = spark.read.option(
        "pathGlobFilter", shard_glob("{" + ",".join(splits) + "}")
    )
    df = reader.parquet(str(data_dir)).selectExpr(*ROW_KEY_EXPRS, "*")
    layout = load_saved_layout(spark, record_dir)
    return df.withMetadata(PT, {"width": layout.width}) if layout else df


def load_saved_layout(spark: SparkSession, record_dir: str) -> Layout | None:
    """Return the last published layout, or None if none was saved (e.g. an external record)."""
    latest = find_latest_version(SharedPath(spark, record_dir) / PUBLICATIONS_DIR)
    if latest is None or latest.manifest.get("layout") is None:
        return None
    features, observables, width = latest.manifest["layout"]
    return Layout(tuple(features), tuple(observables), width)


def publish_splits(
    rows: DataFrame,
    columns: Sequence[str],
    plans: Sequence[ShardPlan],
    record_dir: str,
    *,
    layout: Layout | None = None,
    key: str | None = None,
) -> None:
    """Write the planned splits as sorted shards, replacing their existing shards.

    ``rows`` must have ``split`` and ``pos``; ``columns`` are the expressions to write. If ``key``
    names a sort column, ``pos`` only needs to map to the correct shard, and each shard is
    deduplicated by that key. ``layout`` is saved with the maximum width across all splits.

    Each shard is written by one task. Existing shards are replaced only after all new ones are
    staged, so ``rows`` may be read from the same record. Other splits are left unchanged.
    """
    record = SharedPath(rows.sparkSession, record_dir)
    finish_publication(record.spark, record_dir)
    other_splits = [
        split for split in SPLITS if split not in {plan.split for plan in plans}
    ]
    if (
        layout
        and layout.width
        and _filter_split_shards(other_splits, (record / DATA_DIR).names())
    ):
        saved_layout = load_saved_layout(record.spark, record_dir)
        width = (
            max(saved_layout.width, layout.width)
            if saved_layout and saved_layout.width
            else None
        )
        layout = replace(layout, width=width)
    version_dir = new_version_folder(
        record / PUBLICATIONS_DIR, find_latest_version(record / PUBLICATIONS_DIR)
    )
    sharded_df = order_into_shards(rows, columns, plans, key)
    with limit_codegen_method_size(record.spark):
        sharded_df.write.options(**SHARD_WRITE_OPTIONS, maxRecordsPerFile=0).parquet(
            str(version_dir / DATA_DIR)
        )
    if len(_list_part_files(version_dir / DATA_DIR)) != sum(
        plan.shards for plan in plans
    ):
        raise MissingDataError(
            "some planned shards got no rows; the input changed meanwhile"
        )
    manifest = {"plans": plans, "layout": layout and astuple(layout)}
    _swap_shards(record, commit_version(version_dir, manifest))
    for plan in plans:
        log.info("split %s: %d jets in %d shards", plan.split, plan.jets, plan.shards)


def finish_publication(spark: SparkSession, record_dir: str) -> None:
    """Complete any shard swap left unfinished by an interrupted job."""
    record = SharedPath(spark, record_dir)
    if publication := _find_unfinished_publication(record):
        _swap_shards(record, publication)


def _find_unfinished_publication(record: SharedPath) -> Version | None:
    latest = find_latest_version(record / PUBLICATIONS_DIR)
    return (
        latest if latest and not (latest.folder / _FINISHED_MARKER).exists() else None
    )


def _swap_shards(record: SharedPath, publication: Version) -> None:
    """Run the pending file moves, archiving all old shards before promoting any staged shard."""
    data_dir = record / DATA_DIR
    staging_dir = publication.folder / DATA_DIR
    archive_dir = record.beside(SUPERSEDED_DIR) / publication.folder.name / DATA_DIR
    plans = [ShardPlan(*plan) for plan in publication.manifest["plans"]]
    shard_names = [name for plan in plans for name in plan.names]
    staged_files = _list_part_files(staging_dir)
    with ThreadPoolExecutor(_PARALLEL_MOVES) as pool:
        if len(staged_files) == len(shard_names):
            superseded_files = _filter_split_files(
                [plan.split for plan in plans], data_dir.names()
            )
            list(
                pool.map(
                    lambda name: (data_dir / name).move_to(archive_dir / name),
                    superseded_files,
                )
            )
        list(
            pool.map(
                lambda i: (staging_dir / staged_files[i]).move_to(
                    data_dir / shard_names[i]
                ),
                staged_files,
            )
        )
    (publication.folder / _FINISHED_MARKER).write_text("")


def _list_part_files(directory: SharedPath) -> dict[int, str]:
    """Return the names of the Spark part files in a directory, keyed by partition ID."""
    return {
        int(match[1]): match[0]
        for match in map(_PART_FILE_PATTERN.fullmatch, directory.names())
        if match
    }


def order_into_shards(
    rows: DataFrame,
    columns: Sequence[str],
    plans: Sequence[ShardPlan],
    key: str | None = None,
) -> DataFrame:
    """Repartition into one sorted partition per shard, in plan order, using a single shuffle."""
    shard_expr = f"{shard_number_expr(plans)} AS _shard"
    sharded_df = rows.selectExpr(shard_expr, f"{key or 'pos'} AS _key", *columns)
    sharded_df = sharded_df.repartitionById(
        sum(plan.shards for plan in plans), "_shard"
    )
    if key:
        is_duplicate = F.expr(
            "_key <=> lag(_key) OVER (PARTITION BY _shard ORDER BY _key)"
        )
        sharded_df = sharded_df.withColumn("_is_copy", is_duplicate).filter(
            "NOT _is_copy"
        )
    return sharded_df.sortWithinPartitions("_shard", "_key").drop(
        "_shard", "_key", "_is_copy"
    )


def data_files(spark: SparkSession, record_dir: str) -> DataFrame:
    """List a record's data directory, including hidden files, partitioned across tasks."""
    names = (SharedPath(spark, record_dir) / DATA_DIR).names()
    files_df = create_local_df(spark, zip(names), "shard_file string")
    return files_df.repartition(
        tasks_for(spark, len(names), _FILES_PER_TASK), "shard_file"
    )


def build_shard_inventory(spark: SparkSession, record_dir: str) -> DataFrame:
    """List each of a record's data files with its jet count and its first jet's provenance.

    Tasks read only the footer and the first page of two columns. Missing values are null.
    """
    return map_batches(
        data_files(spark, record_dir),
        partial(_read_file_summaries, (SharedPath(spark, record_dir) / DATA_DIR).uri),
        "shard_file string, jets bigint, first_source_file string, first_source_row bigint",
    )


def _read_file_summaries(folder_uri: str, batches: Batches) -> Batches:
    key_schema = pa.schema(zip((*ROW_KEY, *PROVENANCE), [pa.string(), pa.int64()] * 2))
    for name in (name for batch in batches for name in batch["shard_file"].to_pylist()):
        with ShardFile(folder_uri, name) as shard:
            first_batch = next(shard.rows(key_schema, size=1), None)
        first_row = first_batch.to_pylist()[0] if first_batch else {}
        yield pa.record_batch(
            {
                "shard_file": [name],
                "jets": pa.array([shard.jets], pa.int64()),
                "first_source_file": pa.array(
                    [first_row.get("source_file")], pa.string()
                ),
                "first_source_row": pa.array([first_row.get("source_row")], pa.int64()),
            }
        )


def _filter_split_shards(splits: Sequence[str], names: Iterable[str]) -> list[str]:
    return [
        name
        for name in names
        if any(fnmatchcase(name, shard_glob(split)) for split in splits)
    ]


def _filter_split_files(splits: Sequence[str], names: Sequence[str]) -> set[str]:
    """Return the names of the splits' shards and any accompanying Hadoop checksum files."""
    shards = _filter_split_shards(splits, names)
    return {*shards, *(f".{name}.crc" for name in shards)}.intersection(names)
