"""Read landing tables, each a Parquet file or folder named ``<name>.parquet`` in a common folder.

A record folder can also be used directly as the location of ``record_jets``.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from jetloom.errors import MissingDataError, require_present
from jetloom.functions import sql
from jetloom.functions.file_names import ANY_SHARD_GLOB
from jetloom.schema import EXTRA_COLUMNS, PT, STANDARD_LAYOUT, Layout
from jetloom.sources.shards import ROW_KEY_EXPRS, DATA_DIR, read_record
from jetloom.storage.paths import SharedPath, read_first_file_columns

# A single folder for all tables, or a mapping from table name to folder.
Tables = str | Mapping[str, str]

_WILDCARD_PATTERN = r"[{}\[\]*?\\]"


def build_record_schema(layout: Layout) -> str:
    """Build the DDL schema for the row key and the columns stored in a shard."""
    return ", ".join(
        [
            "shard_file string, shard_row bigint",
            *(f"{sql.name(feature)} array<float>" for feature in layout.features),
            *(f"{sql.name(observable)} float" for observable in layout.observables),
            "label tinyint, source_file string, source_row bigint",
        ]
    )


SCHEMAS = {
    "raw_jets": (
        "file_name string, archive_dir string, source_row bigint,"
        " constituents array<array<double>>, jets array<double>, landed_at timestamp"
    ),
    "raw_files": (
        "file_name string, archive_dir string, archive_file string,"
        " constituent_names array<binary>, jet_names array<binary>"
    ),
    "record_jets": build_record_schema(STANDARD_LAYOUT),
    "download_blocks": "archive_file string, block_no bigint, payload binary",
    "archive_checksums": "archive_file string, archive_dir string, published_md5 string",
    "loader_configs": (
        "config_name string, nconstituents int, max_constituents int, n_classes int,"
        " features array<string>"
    ),
    "saved_scales": (
        "scale_set string, feature_names array<string>, kinds array<string>, scales array<float>"
    ),
}


def read_table(spark: SparkSession, tables: Tables, name: str) -> DataFrame:
    """Read a table with its declared schema, which omits unused columns such as images.

    Raises an error if a declared column is missing. A record folder is read with its stored schema.
    """
    folder = _resolve_table_folder(spark, tables, name)
    if _is_record_folder(folder, name):
        return _read_shards(folder)
    path = folder / f"{name}.parquet"
    df = spark.read.schema(SCHEMAS[name]).parquet(str(path))
    stored_columns = read_first_file_columns(df)
    if stored_columns is not None and not stored_columns.issuperset(df.columns):
        _require_columns(df.columns, spark.read.parquet(str(path)), path)
    return df


def read_table_as_stored(spark: SparkSession, tables: Tables, name: str) -> DataFrame:
    """Read a table with the schema inferred from its files."""
    folder = _resolve_table_folder(spark, tables, name)
    if _is_record_folder(folder, name):
        return _read_shards(folder)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stream_table(
    spark: SparkSession, tables: Tables, name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read a table as a streaming file source."""
    folder = _resolve_table_folder(spark, tables, name)
    schema = read_table(spark, tables, name).schema
    if _is_record_folder(folder, name):
        return stream_record(
            spark, str(folder), schema[len(ROW_KEY_EXPRS) :], files_per_batch
        )
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    if (folder / f"{name}.parquet" / "_spark_metadata").exists():
        return reader.parquet(f"{folder}/{name}.parquet")
    # The streaming source only accepts folders and globs; this glob also matches a single file.
    return reader.parquet(f"{folder}/{{{name}.parquet}}")


def stream_record(
    spark: SparkSession,
    record_dir: str,
    schema: StructType | None = None,
    files_per_batch: int = 10_000,
) -> DataFrame:
    """Stream a record's shards as they arrive, ignoring other files. See ``read_record`` for batch.

    ``schema`` defaults to that of the existing shards. Spark reads a micro-batch's files twice if
    a file name contains a wildcard character, so such a shard fails the stream. ``ingest_shards``
    supports any file name.
    """
    schema = schema or read_record(spark, record_dir).schema[len(ROW_KEY_EXPRS) :]
    reader = spark.readStream.schema(schema).options(
        maxFilesPerTrigger=files_per_batch, pathGlobFilter=ANY_SHARD_GLOB
    )
    df = reader.parquet(f"{record_dir}/{DATA_DIR}").selectExpr(*ROW_KEY_EXPRS, "*")
    no_wildcard_check = (
        f"shard_row > 0 OR NOT shard_file RLIKE {sql.string(_WILDCARD_PATTERN)}"
    )
    return df.filter(
        f"assert_true({no_wildcard_check}, shard_file || ' has a wildcard character') IS NULL"
    )


def _resolve_table_folder(spark: SparkSession, tables: Tables, name: str) -> SharedPath:
    folder = tables.get(name) if isinstance(tables, Mapping) else tables
    if folder is None:
        raise MissingDataError(f"no folder was given for the table {name}")
    return SharedPath(spark, folder)


def _is_record_folder(folder: SharedPath, name: str) -> bool:
    is_table = name != "record_jets" or (folder / f"{name}.parquet").exists()
    return not is_table and (folder / DATA_DIR).exists()


def _read_shards(folder: SharedPath) -> DataFrame:
    record_df = read_record(folder.spark, str(folder))
    _require_columns([PT, *EXTRA_COLUMNS], record_df, folder / DATA_DIR)
    return record_df


def _require_columns(required: Iterable[str], df: DataFrame, path: SharedPath) -> None:
    """Raise if a column is missing. Spark would read it as null, so filters would drop all rows."""
    require_present(
        required, {name.lower() for name in df.columns}, f"column in {path} named"
    )
