"""Streaming sinks that upsert or append to a table in a job's folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from jetloom.storage.tables import KeyedTable

_WATERMARK_CHECK_CONF = "spark.sql.streaming.statefulOperator.checkCorrectness.enabled"


def start_upsert_sink(
    agg_df: DataFrame, keys: Sequence[str], folder: str, trigger_interval: str | None
) -> StreamingQuery:
    """Upsert a streaming aggregation by key, writing only the changed rows in each micro-batch.

    Spark rejects an aggregation after a stateful operator because a watermark could drop that
    operator's output. These streams have no watermark, so the check is disabled during startup.
    """
    table = KeyedTable(agg_df.sparkSession, get_table_folder(folder))
    table.open(agg_df.schema, keys)
    writer = agg_df.writeStream.outputMode("update")
    conf = agg_df.sparkSession.conf
    original_value = conf.get(_WATERMARK_CHECK_CONF)
    conf.set(_WATERMARK_CHECK_CONF, False)
    try:
        return _start(
            writer.foreachBatch(lambda batch_df, _: table.upsert(batch_df)),
            folder,
            trigger_interval,
        )
    finally:
        conf.set(_WATERMARK_CHECK_CONF, original_value)


def read_current_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Read the table written by ``start_upsert_sink``, as of its last completed micro-batch."""
    return KeyedTable(spark, get_table_folder(folder)).read()


def start_append_sink(
    df: DataFrame,
    table_path: str,
    folder: str,
    trigger_interval: str | None,
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Append rows to the Parquet table at ``table_path`` with exactly-once semantics."""
    writer = df.writeStream.format("parquet").partitionBy(*partition_by)
    return _start(writer.option("path", table_path), folder, trigger_interval)


def get_table_folder(folder: str) -> str:
    return f"{folder}/table"


def _start(
    writer: DataStreamWriter, folder: str, trigger_interval: str | None
) -> StreamingQuery:
    """Start the query with a processing-time trigger, such as "1 minute".

    If ``trigger_interval`` is None, process all available data and stop.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(**trigger)
        .start()
    )
