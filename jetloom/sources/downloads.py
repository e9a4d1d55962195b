"""Verify downloaded archive volumes against their published checksums.

MD5 processes bytes sequentially, so each volume is hashed by a single task. Volumes are
distributed across the cluster and streamed, never loaded fully into memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import batched, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from jetloom.batches import Batches, map_batches
from jetloom.errors import QualityError
from jetloom.frames import aggregate
from jetloom.functions import file_names, sql
from jetloom.operators.joins import join_by_file
from jetloom.storage.paths import SharedPath, get_task_filesystem
from jetloom.storage.workspace import (
    checkpoint,
    resolve_output_folder,
    stage_to_parquet,
)

_DIGEST_SCHEMA = (
    "archive_file string, blocks bigint, size_bytes bigint, actual_md5 string"
)
_MAX_REPORTED_MISMATCHES = 100


def compute_block_digests(blocks: DataFrame) -> DataFrame:
    """Compute each volume's block count, size and MD5 from unordered, possibly duplicated blocks.

    The payloads are shuffled once and ordered by Spark's sort, which can spill to disk. Blocks are
    deduplicated while streaming.
    """
    partitioned = blocks.select("archive_file", "block_no", "payload").repartition(
        "archive_file"
    )
    sorted_blocks = partitioned.sortWithinPartitions("archive_file", "block_no")
    return map_batches(sorted_blocks, _hash_segments, _DIGEST_SCHEMA)


def compute_file_digests(
    spark: SparkSession, folder: str, pattern: str = "*.tar.gz"
) -> DataFrame:
    """Like ``compute_block_digests``, but for volumes stored as whole files of any size."""
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
    )
    names = files.selectExpr("substring_index(path, '/', -1) AS archive_file")
    return map_batches(
        names, partial(_hash_files, SharedPath(spark, folder).uri), _DIGEST_SCHEMA
    )


def read_checksum_list(spark: SparkSession, path: str) -> DataFrame:
    """Read published checksums in ``md5sum`` format: 32 hex digits, a separator, a file name."""
    lines = spark.read.text(path).filter("value <> ''")
    return lines.selectExpr(
        "substr(value, 35) AS archive_file", "left(value, 32) AS published_md5"
    )


def verify_volumes(
    digests: DataFrame, checksums: DataFrame, strict: bool = False
) -> DataFrame:
    """Return each volume's checksum status: ``missing``, ``unlisted``, ``ok`` or ``mismatch``.

    With ``strict``, a mismatch raises ``QualityError``. The message gives the mismatch count, the
    first 100 mismatches with both checksums, and the path of the full report in the shared folder.
    """
    status_rules = {
        "missing": "actual_md5 IS NULL",
        "unlisted": "published_md5 IS NULL",
        "ok": "actual_md5 = published_md5",
        "mismatch": "true",
    }
    volumes = digests.join(checksums, "archive_file", "full")
    if strict:
        volumes = checkpoint(volumes)
        _raise_on_mismatches(volumes.filter("actual_md5 <> published_md5"))
    return volumes.selectExpr(
        "archive_file",
        "coalesce(blocks, 0) AS blocks",
        "coalesce(size_bytes, 0) AS size_bytes",
        "actual_md5",
        f"{sql.first_matching_rule(status_rules)} AS status",
    )


def build_resume_plan(
    checksums: DataFrame, blocks: DataFrame, raw_files: DataFrame
) -> DataFrame:
    """Return the next step for each listed volume: ``skip``, ``unpack`` or ``download``.

    Only the volumes whose next step depends on their checksum are hashed.
    """
    unpacked_counts = aggregate(
        raw_files.filter(file_names.HAS_SOURCE_NAME),
        ["archive_file", "archive_dir"],
        "count(*) AS unpacked_files",
    )
    volumes = checkpoint(
        checksums.join(unpacked_counts, ["archive_file", "archive_dir"], "left")
    )
    volumes_to_verify = volumes.filter(
        "unpacked_files IS NULL AND published_md5 IS NOT NULL"
    )
    blocks = join_by_file(
        blocks,
        volumes_to_verify.select("archive_file"),
        ["archive_file"],
        "block_no",
        "left_semi",
    )
    step_rules = {
        "skip": "unpacked_files > 0",
        "unpack": "actual_md5 = published_md5",
        "download": "true",
    }
    return volumes.join(
        compute_block_digests(blocks), "archive_file", "left"
    ).selectExpr(
        "archive_file",
        "archive_dir",
        "coalesce(unpacked_files, 0) AS unpacked_files",
        f"{sql.first_matching_rule(step_rules)} AS next_step",
    )


def _raise_on_mismatches(mismatches: DataFrame) -> None:
    if not (count := mismatches.count()):
        return
    spark = mismatches.sparkSession
    report_path = SharedPath(spark, resolve_output_folder(spark, None, "mismatches"))
    report = stage_to_parquet(
        mismatches.select("archive_file", "actual_md5", "published_md5"), report_path
    )
    first_rows = report.orderBy("archive_file").take(_MAX_REPORTED_MISMATCHES)
    details = "; ".join(
        "{} has MD5 {}, not {}".format(*volume) for volume in first_rows
    )
    raise QualityError(
        f"{count} volumes fail their checksums, all listed in {report_path}: {details}"
    )


def _iter_segments(batches: Batches) -> Iterator[tuple[str, int, bytes]]:
    """Yield (volume name, block count, payload) per volume and batch, skipping duplicate blocks."""
    last_block_key = None
    for batch in batches:
        volume_runs = pc.run_end_encode(batch["archive_file"])
        bounds = pairwise([0, *volume_runs.run_ends.to_pylist()])
        for volume, (start, end) in zip(volume_runs.values.to_pylist(), bounds):
            block_ids = batch["block_no"][start:end].to_numpy()
            is_new = np.append(
                (volume, block_ids[0]) != last_block_key,
                block_ids[1:] != block_ids[:-1],
            )
            last_block_key = volume, block_ids[-1]
            payloads = batch["payload"][start:end].filter(is_new)
            yield volume, len(payloads), b"".join(payloads.drop_null().to_numpy(False))


def _iter_volume_digests(batches: Batches) -> Iterator[dict]:
    for volume, segments in groupby(_iter_segments(batches), key=itemgetter(0)):
        md5 = hashlib.md5(usedforsecurity=False)
        num_blocks = 0
        size = 0
        for _, count, content in segments:
            md5.update(content)
            num_blocks += count
            size += len(content)
        yield dict(
            archive_file=volume,
            blocks=num_blocks,
            size_bytes=size,
            actual_md5=md5.hexdigest(),
        )


def _hash_segments(batches: Batches) -> Batches:
    return map(
        pa.RecordBatch.from_pylist, batched(_iter_volume_digests(batches), 10_000)
    )


def _hash_files(folder_uri: str, batches: Batches) -> Batches:
    filesystem, folder = get_task_filesystem(folder_uri)
    for batch in batches:
        for name in batch["archive_file"].to_pylist():
            with filesystem.open_input_file(f"{folder}/{name}") as file:
                md5 = hashlib.file_digest(
                    file, partial(hashlib.md5, usedforsecurity=False)
                )
                size = file.size()
            row = dict(
                archive_file=name, blocks=1, size_bytes=size, actual_md5=md5.hexdigest()
            )
            yield pa.RecordBatch.from_pylist([row])
