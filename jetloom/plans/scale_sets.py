"""Register fitted scales as a named set, and normalise newly landed jets with saved scales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jetloom.frames import create_local_df
from jetloom.functions import padded
from jetloom.operators import scales as scaling
from jetloom.operators.unpadding import judged_jets
from jetloom.schema import (
    DEFAULT_CONFIG,
    JET_KEY,
    QUARANTINE,
    STANDARD_LAYOUT,
    Layout,
    LoaderConfig,
)
from jetloom.sources.tables import SCHEMAS
from jetloom.storage.paths import SharedPath
from jetloom.storage.tables import SnapshotTable
from jetloom.storage.versions import (
    commit_version,
    find_latest_version,
    new_version_folder,
)


def register_scales(
    saved_scales: DataFrame, name: str, scales: scaling.Scales, folder: str
) -> str:
    """Write a copy of ``saved_scales`` with ``scales`` upserted under ``name``, as floats.

    Returns the new version of ``folder``, from which any query can read the ``saved_scales`` table.
    """
    spark = saved_scales.sparkSession
    root = SharedPath(saved_scales.sparkSession, folder)
    column_values = scaling.serialize_scales(scales).values()
    new_scale_set = create_local_df(
        spark, [(name, *column_values)], SCHEMAS["saved_scales"]
    )
    table = saved_scales.filter(F.col("scale_set") != name).unionByName(new_scale_set)
    version = new_version_folder(root, find_latest_version(root))
    table.write.parquet(str(version / "saved_scales.parquet"))
    return str(commit_version(version, {"registered": name}).folder)


def normalise_raw_jets(
    raw_jets: DataFrame,
    raw_files: DataFrame,
    scales: scaling.Scales,
    folder: str,
    config: LoaderConfig = DEFAULT_CONFIG,
    layout: Layout = STANDARD_LAYOUT,
) -> DataFrame:
    """Write and return ``x`` for each exportable jet that is still valid after casting to float.

    The same write quarantines all other jets with their reasons, for ``read_rejected_raw_jets``.
    """
    jets = (
        judged_jets(raw_jets, raw_files, layout)
        .withColumn("slots", F.expr("if(reason IS NULL, slots, NULL)"))
        .withColumnRenamed("reason", "refusal")
        .selectExpr("*", "archive_dir AS split", *padded.feature_lists(layout))
    )
    rows = scaling.build_model_input(jets, scales, config, [*JET_KEY, "refusal"])
    table = SnapshotTable(raw_jets.sparkSession, folder)
    table.replace(
        rows.selectExpr(*JET_KEY, "x", "coalesce(refusal, reason) AS reason", "split"),
        ["split"],
    )
    return table.read().filter(f"split <> '{QUARANTINE}'").select(*JET_KEY, "x")


def read_rejected_raw_jets(spark: SparkSession, folder: str) -> DataFrame:
    rows = SnapshotTable(spark, folder).read()
    return rows.filter(f"split = '{QUARANTINE}'").select(*JET_KEY, "reason")
