"""Incrementally ingest a record's shards into the ``record_jets`` table used by the queries."""

from __future__ import annotations

from functools import partial

import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from jetloom.batches import Batches, map_batches
from jetloom.errors import MissingDataError
from jetloom.functions.file_names import ANY_SHARD_GLOB
from jetloom.schema import ROW_KEY, STANDARD_LAYOUT, Layout
from jetloom.sources.shard_files import ShardFile
from jetloom.sources.shards import ROW_KEY_EXPRS, DATA_DIR, load_saved_layout
from jetloom.sources.tables import build_record_schema
from jetloom.storage.paths import SharedPath
from jetloom.streaming.sinks import start_append_sink

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def ingest_shards(
    spark: SparkSession,
    record_dir: str,
    folder: str,
    every: str | None = None,
    layout: Layout | None = None,
    files_per_batch: int = 10_000,
) -> StreamingQuery:
    """Append each arriving shard's rows, with their places, to ``<folder>/record_jets.parquet``.

    The stream is one of names, each taken once, and tasks open the files. Spark's own reader would
    take a missing column for nulls; here, such a shard stops the stream before its batch counts.
    """
    layout = layout or load_saved_layout(spark, record_dir) or STANDARD_LAYOUT
    data_path = SharedPath(spark, record_dir) / DATA_DIR
    schema = StructType.fromDDL(build_record_schema(layout))
    options = dict(pathGlobFilter=ANY_SHARD_GLOB, maxFilesPerTrigger=files_per_batch)
    files_df = spark.readStream.load(
        str(data_path), "binaryFile", _BINARY_FILE_SCHEMA, **options
    )
    names_df = files_df.selectExpr(ROW_KEY_EXPRS[0]).dropDuplicates()
    jets_df = map_batches(
        names_df, partial(_read_shards, data_path.uri, to_arrow_schema(schema)), schema
    )
    return start_append_sink(jets_df, f"{folder}/record_jets.parquet", folder, every)


def _read_shards(folder_uri: str, schema: pa.Schema, batches: Batches) -> Batches:
    for name in (name for batch in batches for name in batch["shard_file"].to_pylist()):
        with ShardFile(folder_uri, name) as shard:
            if missing_columns := shard.lacks(schema.names[len(ROW_KEY) :]):
                raise MissingDataError(
                    f"no column in {name} named {', '.join(missing_columns)}"
                )
            yield from shard.rows(schema)
