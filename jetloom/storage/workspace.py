"""The cluster's shared work folder, named by ``spark.checkpoint.dir``."""

from __future__ import annotations

import re
import tempfile

from pyspark.sql import DataFrame, SparkSession

from jetloom.storage.paths import SharedPath, generate_unique_token

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> SharedPath:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    configured_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or current_dir
    if not configured_dir and not re.fullmatch(r"local(-cluster)?(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONF} to a folder that all executors can reach"
        )
    folder = SharedPath(spark, configured_dir or tempfile.mkdtemp(prefix="jetloom-"))
    if not current_dir or not SharedPath(spark, current_dir).uri.startswith(folder.uri):
        sc.setCheckpointDir(str(folder))
    return folder


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the shared folder."""
    return str(
        output_dir or get_shared_folder(spark) / f"{job_name}-{generate_unique_token()}"
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared folder so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def stage_to_parquet(df: DataFrame, folder: SharedPath) -> DataFrame:
    """Materialise a DataFrame as Parquet so that downstream steps benefit from column pruning."""
    df.write.parquet(str(folder))
    return df.sparkSession.read.schema(df.schema).parquet(str(folder))
