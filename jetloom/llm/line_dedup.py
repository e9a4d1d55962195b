"""Deduplicate lines across documents using a sharded minimal perfect hash index.

Each line is normalized into a key by trimming ASCII whitespace and lowercasing A-Z. Only the key's
128-bit hash is shuffled. Each index shard maps its hashes into three arrays: a 64-bit fingerprint,
the number of documents containing the line, and their minimum ID. The index uses 20.5 bytes per
line and has a false positive rate of one in 2 ** 64 probes.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jetloom.batches import Batches, map_batches
from jetloom.llm.perfect_hash import PerfectHash
from jetloom.llm.tasks import (
    to_list_array,
    make_arrow_udf,
    prepare_tasks,
    to_utf8_bytes,
)
from jetloom.llm.words import sanitized_text
from jetloom.llm.worksheet import LookupTable, ProjectionBuilder
from jetloom.session import fits_broadcast
from jetloom.storage.workspace import checkpoint

_NULL_ID_SENTINEL = 2**63 - 1
_MAX_BYTES_PER_CHAR = 4
_MIN_SHARDS = 8
_SHARD_ARRAY_DTYPES = {
    "words": "<u8",
    "level_words": "<i8",
    "fingerprints": "<i8",
    "counts": "<u4",
    "owners": "<i8",
}


@dataclass(frozen=True)
class LineIndex:
    """An index of corpus lines, stored in the shared folder as one row of arrays per shard."""

    shards: DataFrame
    n_shards: int
    size_bytes: int
    min_chars: int
    lines_per_task: int


def build_line_index(
    docs: DataFrame,
    min_chars: int = 10,
    min_documents: int = 2,
    lines_per_task: int = 500_000,
) -> LineIndex:
    """Build a document frequency index of line keys with at least ``min_chars`` code points.

    Only keys found in at least ``min_documents`` rows are indexed; pass 1 to index all of them.
    Keys count once per row, and map-side aggregation keeps frequent lines from causing skew. Each
    shard holds at most roughly ``lines_per_task`` keys.
    """
    lines = _build_line_hash_df(docs, min_chars).filter("is_first")
    keys = lines.groupBy("high", "low").agg(
        F.count("*").alias("count"), F.min("doc_id").alias("owner")
    )
    keys = checkpoint(keys.filter(F.col("count") >= min_documents))
    n_shards = max(_MIN_SHARDS, -(-keys.count() // lines_per_task))
    shards = checkpoint(
        keys.withColumn("shard", F.pmod("high", F.lit(n_shards)))
        .groupBy("shard")
        .applyInArrow(
            _build_shard,
            ", ".join(["shard bigint", *map("{} binary".format, _SHARD_ARRAY_DTYPES)]),
        )
    )
    size_bytes = shards.select(
        F.sum(sum(map(F.octet_length, _SHARD_ARRAY_DTYPES)))
    ).first()[0]
    return LineIndex(shards, n_shards, size_bytes or 0, min_chars, lines_per_task)


def deduplicate_lines(
    docs: DataFrame, index: LineIndex, min_documents: int = 2
) -> DataFrame:
    """Remove lines found in at least ``min_documents`` documents from all but the lowest-ID one.

    Replaces ``text`` with the remaining lines and adds ``n_lines`` (the original count) and
    ``dropped_lines`` (zero-based line numbers). A null or empty text counts as one empty line and
    is unchanged. The document that retains a line retains every occurrence of it, as do other rows
    with the same ID. Null IDs sort last. Lines and texts have no length limit, empty input returns
    no rows, and all other columns pass through.

    A small enough index is broadcast to avoid a shuffle. Otherwise, line hashes are shuffled to
    their shards and the dropped line numbers are joined back to the documents.
    """
    spark = docs.sparkSession
    builder = ProjectionBuilder(docs)
    if fits_broadcast(spark, index.size_bytes):
        shards = spark.sparkContext.broadcast(index.shards.toArrow().to_pylist())
        index_lookup = _BroadcastIndexLookup(
            shards, index.n_shards, index.min_chars, min_documents
        )
        probe_udf = make_arrow_udf(spark, index_lookup.dropped_lines, "array<int>")
        dropped_indices = builder.let(probe_udf(_doc_id_or_sentinel(), F.col("text")))
    else:
        duplicates = LookupTable(_probe_partitioned_index(docs, index, min_documents))
        doc_duplicates = builder.look_up(
            duplicates,
            doc_id=_doc_id_or_sentinel(),
            text_hash=F.xxhash64(F.col("text")),
        )
        dropped_indices = F.coalesce(doc_duplicates["lines"], F.array())
    lines = builder.let(F.split(sanitized_text(), "\n"))
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), dropped_indices
    )
    deduped_text = F.array_join(F.transform(retained_indices, lambda i: lines[i]), "\n")
    return builder.finish(
        text=F.when(F.size(dropped_indices) > 0, deduped_text).otherwise(F.col("text")),
        n_lines=F.size(lines).cast("bigint"),
        dropped_lines=dropped_indices,
    )


def _doc_id_or_sentinel() -> Column:
    return F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_NULL_ID_SENTINEL))


def _hash_lines(texts: pa.Array, min_chars: int) -> dict[str, np.ndarray]:
    """Hash each line whose key has at least ``min_chars`` code points.

    Returns each line's row index, line number, hash and whether it is the first occurrence in its
    text.
    """
    line_metadata, digests = [], []
    for row, text in enumerate(to_utf8_bytes(texts)):
        seen = set()
        for line_number, line in enumerate(text.lower().split(b"\n")):
            key = line.strip()
            if (
                len(key[: _MAX_BYTES_PER_CHAR * min_chars].decode(errors="replace"))
                >= min_chars
            ):
                digests.append(digest := xxhash.xxh3_128_digest(key))
                line_metadata.append((row, line_number, digest not in seen))
                seen.add(digest)
    row, line_number, is_first = np.array(line_metadata, np.int32).reshape(-1, 3).T
    high, low = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2).T
    return {
        "row": row,
        "line": line_number,
        "is_first": is_first == 1,
        "high": high,
        "low": low,
    }


def _build_line_hash_df(docs: DataFrame, min_chars: int) -> DataFrame:
    def hash_batches(batches: Batches) -> Batches:
        for batch in batches:
            lines = _hash_lines(batch["text"], min_chars)
            doc_keys = batch.select(["doc_id", "text_hash"]).take(lines.pop("row"))
            yield pa.record_batch(
                {**dict(zip(doc_keys.schema.names, doc_keys.columns)), **lines}
            )

    prepare_tasks(docs.sparkSession)
    return map_batches(
        docs.select(
            _doc_id_or_sentinel().alias("doc_id"),
            F.xxhash64("text").alias("text_hash"),
            "text",
        ),
        hash_batches,
        "doc_id bigint, text_hash bigint, line int, is_first boolean, high bigint, low bigint",
    )


def _build_shard(keys: pa.Table) -> pa.Table:
    hashes = np.column_stack([keys["high"], keys["low"]])
    perfect_hash = PerfectHash.build(hashes)
    keys_by_slot = keys.take(np.argsort(perfect_hash.slots(hashes)))
    counts = np.minimum(
        keys_by_slot["count"], np.iinfo(_SHARD_ARRAY_DTYPES["counts"]).max
    )
    arrays = [
        perfect_hash.words,
        perfect_hash.level_words,
        keys_by_slot["low"],
        counts,
        keys_by_slot["owner"],
    ]
    serialized = {
        name: [np.asarray(values).astype(dtype).tobytes()]
        for (name, dtype), values in zip(_SHARD_ARRAY_DTYPES.items(), arrays)
    }
    return pa.table({"shard": keys["shard"][:1], **serialized})


class _IndexShard:
    def __init__(self, row: dict):
        words, level_words, self._fingerprints, self._counts, self._owners = (
            np.frombuffer(row[name], dtype)
            for name, dtype in _SHARD_ARRAY_DTYPES.items()
        )
        self._hash = PerfectHash(words, level_words)

    def drops(
        self, keys: np.ndarray, doc_ids: np.ndarray, min_documents: int
    ) -> np.ndarray:
        """Return a mask of lines that meet ``min_documents`` and are retained by another document."""
        slots = self._hash.slots(keys)
        is_indexed = (slots >= 0) & (self._fingerprints[slots] == keys[:, 1])
        is_shared = is_indexed & (self._counts[slots] >= min_documents)
        return is_shared & (self._owners[slots] != doc_ids)


@dataclass
class _BroadcastIndexLookup:
    """Executor-side lookup against a broadcast line index."""

    rows: Broadcast
    n_shards: int
    min_chars: int
    min_documents: int

    @cached_property
    def _shards(self) -> dict[int, _IndexShard]:
        return {row["shard"]: _IndexShard(row) for row in self.rows.value}

    def dropped_lines(self, doc_ids: pa.Array, texts: pa.Array) -> pa.Array:
        lines = _hash_lines(texts, self.min_chars)
        keys = np.column_stack([lines["high"], lines["low"]])
        ids = doc_ids.to_numpy()[lines["row"]]
        shard_ids = lines["high"] % self.n_shards
        drop_mask = np.zeros(len(keys), bool)
        for shard_id, shard in self._shards.items():
            indices = np.flatnonzero(shard_ids == shard_id)
            drop_mask[indices] = shard.drops(
                keys[indices], ids[indices], self.min_documents
            )
        counts = np.bincount(lines["row"][drop_mask], minlength=len(texts))
        return to_list_array(lines["line"][drop_mask], counts)


def _probe_partitioned_index(
    docs: DataFrame, index: LineIndex, min_documents: int
) -> DataFrame:
    """Return the line numbers to drop, as ``lines``, for each document that has any.

    To handle skew, each shard is replicated once per ``index.lines_per_task`` probes it receives.
    Probes are salted across the replicas, so even very frequent lines are evenly distributed.
    """
    lines = _build_line_hash_df(docs, index.min_chars).drop("is_first")
    lines = checkpoint(lines).withColumn("shard", F.pmod("high", F.lit(index.n_shards)))
    n_copies = F.ceil(F.count("*") / index.lines_per_task).alias("n_copies")
    replica_counts = LookupTable(lines.groupBy("shard").agg(n_copies))
    salt = F.xxhash64("doc_id", "text_hash", "line")
    builder = ProjectionBuilder(lines)
    replication = builder.look_up(replica_counts, spread_by=salt, shard=F.col("shard"))
    probes = builder.finish(copy=F.pmod(salt, replication["n_copies"]))
    replicas = index.shards.join(replica_counts.frame.hint("merge"), "shard")
    replicas = replicas.withColumn(
        "copy", F.expr("explode(sequence(0L, n_copies - 1))")
    )

    def probe_shard(probe_rows: pa.Table, shard_rows: pa.Table) -> pa.Table:
        keys = np.column_stack([probe_rows["high"], probe_rows["low"]])
        ids = probe_rows["doc_id"].to_numpy()
        drop_mask = np.zeros(len(probe_rows), bool)
        for row in shard_rows.to_pylist():
            drop_mask |= _IndexShard(row).drops(keys, ids, min_documents)
        return probe_rows.select(["doc_id", "text_hash", "line"]).filter(drop_mask)

    dropped_lines = (
        probes.groupBy("shard", "copy")
        .cogroup(replicas.groupBy("shard", "copy"))
        .applyInArrow(probe_shard, "doc_id bigint, text_hash bigint, line int")
    )
    line_numbers = F.sort_array(F.collect_set("line")).alias("lines")
    return dropped_lines.groupBy("doc_id", "text_hash").agg(line_numbers)
