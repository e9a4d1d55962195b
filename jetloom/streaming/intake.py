"""Streaming ingestion metrics for raw jets.

Duplicates can arrive arbitrarily late, so no watermark is used. The deduplication state has one
bit per jet, in one bitmap per bucket of consecutive rows in a file. The recommended settings use
the RocksDB state store.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from jetloom.batches import Batches, map_batches
from jetloom.frames import aggregate
from jetloom.functions import padded, sql
from jetloom.operators.unpadding import source_jets, with_slots
from jetloom.schema import FILE_KEY, JET_KEY, STANDARD_LAYOUT, Layout
from jetloom.streaming.sinks import start_upsert_sink

# Matches a full source file name: run number, start jet index and exclusive end index.
_SOURCE_FILE_PATTERN = sql.string(
    r"\AjetImage_[0-9]{1,18}_150p_([0-9]{1,18})_([0-9]{1,18})\.h5\z"
)
_HOUR_MICROS = 3600 * 10**6
_RUN_BITS = 13
# Replaces null in data passed to pandas, which would cast an integer column with nulls to float.
_NULL_SENTINEL = f"{-(2**63) + 1}L"


def track_hourly_intake(
    raw_jets: DataFrame,
    folder: str,
    every: str | None = None,
    layout: Layout = STANDARD_LAYOUT,
) -> StreamingQuery:
    """Track counts of jets, invalid jets and valid jets' constituents per archive and UTC hour."""
    rejection_reason = sql.first_matching_rule(padded.rejection_rules(layout))
    landed_micros = "unix_micros(landed_at)"
    jets_df = with_slots(raw_jets.where("landed_at IS NOT NULL"), layout).selectExpr(
        *JET_KEY,
        f"{landed_micros} - pmod({landed_micros}, {_HOUR_MICROS}) AS hour",
        f"if({rejection_reason} IS NULL, size(slots), {_NULL_SENTINEL}) AS valid_slots",
    )
    hourly_counts_df = aggregate(
        _deduplicate_jets(jets_df),
        ["archive_dir", "timestamp_micros(hour) AS hour_start"],
        "count(*) AS jets",
        "count_if(valid_slots < 0) AS invalid_jets",
        "sum(greatest(valid_slots, 0)) AS n_constituents",
    )
    return start_upsert_sink(
        hourly_counts_df, ["archive_dir", "hour_start"], folder, every
    )


def track_file_completion(
    raw_jets: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Track each source file's received jet count against the count expected from its name."""
    landed_micros = f"coalesce(unix_micros(landed_at), {_NULL_SENTINEL}) AS landed"
    file_counts_df = aggregate(
        _deduplicate_jets(source_jets(raw_jets).selectExpr(*JET_KEY, landed_micros)),
        FILE_KEY,
        "count(*) AS jets",
        f"timestamp_micros(max(nullif(landed, {_NULL_SENTINEL}))) AS last_landed_at",
    )
    start, end = (
        f"try_cast(regexp_extract(file_name, {_SOURCE_FILE_PATTERN}, {group}) AS bigint)"
        for group in (1, 2)
    )
    status_rules = {
        "short": "jets < expected_jets",
        "complete": "jets = expected_jets",
        "overfull": "jets > expected_jets",
        "unknown": "true",
    }
    progress_df = file_counts_df.selectExpr(
        "*", f"{end} - {start} AS expected_jets"
    ).selectExpr(
        *FILE_KEY,
        "jets",
        "expected_jets",
        f"{sql.first_matching_rule(status_rules)} AS status",
        "last_landed_at",
    )
    return start_upsert_sink(progress_df, FILE_KEY, folder, every)


def _deduplicate_jets(jets_df: DataFrame) -> DataFrame:
    """Deduplicate jets across micro-batches.

    Stateful operators have no map-side combine, so a heavily duplicated jet would skew one task.
    Duplicates within each Arrow batch are therefore dropped before the shuffle.
    """
    jets_df = map_batches(jets_df, _deduplicate_within_batches, jets_df.schema)
    jets_df = jets_df.selectExpr("*", f"shiftright(source_row, {_RUN_BITS}) AS run")
    return jets_df.groupBy(*FILE_KEY, "run").applyInPandasWithState(
        _filter_unseen_jets,
        jets_df.schema,
        "mask binary",
        "append",
        GroupStateTimeout.NoTimeout,
    )


def _filter_unseen_jets(
    run: tuple, deliveries: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    seen = np.zeros(2**_RUN_BITS, bool)
    if state.exists:
        saved_bits = np.unpackbits(np.frombuffer(state.get[0], np.uint8))
        seen[: len(saved_bits)] = saved_bits
    for jets_pdf in deliveries:
        offsets, first_indices = np.unique(
            jets_pdf["source_row"].to_numpy() % len(seen), return_index=True
        )
        yield jets_pdf.iloc[first_indices[~seen[offsets]]]
        seen[offsets] = True
    state.update((np.packbits(seen).tobytes().rstrip(b"\0"),))


def _deduplicate_within_batches(batches: Batches) -> Batches:
    for batch in batches:
        groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
        yield from groups.aggregate([]).to_batches()
