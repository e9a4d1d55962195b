"""Detect near-duplicates with SimHash, with no false negatives within the Hamming radius.

Fingerprints are bucketed by a covering family of bit masks (Pagh 2016, "Locality-sensitive Hashing
without False Negatives"). Buckets too large for one task are split recursively on the bits that
vary among their members, so no capping or sampling is needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import batched, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jetloom.batches import Batches, map_batches
from jetloom.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    compute_spanning_edges,
)
from jetloom.llm.tasks import make_arrow_udf, list_lengths, to_utf8_bytes
from jetloom.llm.worksheet import LookupTable, ProjectionBuilder
from jetloom.storage.workspace import checkpoint

_FINGERPRINT_BITS = 64
_SHINGLE_BATCH_SIZE = 2**15


@dataclass(frozen=True)
class SimHashSettings:
    """Settings for computing and matching SimHash fingerprints.

    Attributes:
        shingle_words: number of words per shingle.
        max_distance: maximum Hamming distance between two matching fingerprints.
        seed: XXH64 seed for hashing shingles.
        bucket_size: maximum number of fingerprints compared per bucket. Does not affect the result.
    """

    shingle_words: int = 3
    max_distance: int = 3
    seed: int = 42
    bucket_size: int = 2048

    def __post_init__(self):
        if self.bucket_size < 2**self.max_distance:
            raise ValueError(
                "no mask can split a bucket of 2 ** max_distance fingerprints"
            )


def add_fingerprints(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Add a bigint ``fingerprint`` column, the bitwise majority vote of the shingle hashes.

    Only ASCII letters are lowercased. A text shorter than a shingle is treated as a single shingle.
    Null text and text without words have fingerprint 0. Tied bits are set to 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(text, settings) for text in to_utf8_bytes(texts)],
            pa.int64(),
        )

    builder = ProjectionBuilder(docs)
    fingerprint = make_arrow_udf(docs.sparkSession, compute_fingerprints, "bigint")(
        F.col("text")
    )
    return builder.finish(fingerprint=builder.let(fingerprint))


def group_near_copies(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Group near-duplicates, returning only ``doc_id``, ``fingerprint`` and ``component_id``.

    ``component_id`` is the minimum id in each row's connected component, including its own. Equal
    fingerprints are connected, so all texts without words form one group. Rows with null or
    duplicate ids are grouped by text as usual; a group with only null ids has a null component id.
    Texts are never truncated before hashing. Empty input gives empty output.
    """
    return _group(docs, settings).select(
        "doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Deduplicate by keeping the row with the minimum id in each ``group_near_copies`` group.

    Null ids sort last, ties are broken by text hash, and rows with the same id and text are reduced
    to one. All columns are preserved, and empty input gives empty output. Texts are shuffled only
    if there are too many dropped ids to broadcast.
    """
    grouped_df = _group(docs, settings).withColumn(
        "stays", _dedup_sort_key().eqNullSafe(F.col("first"))
    )
    counts_df = grouped_df.groupBy("doc_id", "text_hash", "stays").count()
    duplicate_lookup = LookupTable(
        counts_df.filter("NOT stays OR count > 1").drop("count")
    )
    builder = ProjectionBuilder(docs)
    duplicate = builder.look_up(
        duplicate_lookup, doc_id=F.col("doc_id"), text_hash=F.xxhash64(F.col("text"))
    )
    unique_df = builder.finish(where=duplicate.isNull())
    if duplicate_lookup.frame.filter("stays").isEmpty():
        return unique_df
    return unique_df.union(
        builder.finish(where=duplicate["stays"]).dropDuplicates(["doc_id", "text"])
    )


def build_covering_masks(bits: int, max_distance: int) -> list[int]:
    """Build submasks of ``bits`` so that any set of ``max_distance`` bits is disjoint from one.

    Each bit is assigned a vector over GF(2) of dimension ``max_distance + 1``. Each non-zero vector
    defines a mask of the bits whose vectors are not orthogonal to it. Coverage holds because any
    ``max_distance`` vectors have a common non-zero orthogonal vector. Unit vectors are assigned
    first to avoid empty masks when few bits are set.
    """
    vectors = sorted(range(1, 2 ** (max_distance + 1)), key=int.bit_count)
    bit_values = [1 << pos for pos in range(_FINGERPRINT_BITS - 1)] + [
        -(1 << (_FINGERPRINT_BITS - 1))
    ]
    set_bits = [bit for bit in bit_values if bit & bits]
    assignments = [
        (bit, vectors[index % len(vectors)]) for index, bit in enumerate(set_bits)
    ]
    return [
        sum(
            bit
            for bit, bit_vector in assignments
            if (bit_vector & vector).bit_count() % 2
        )
        for vector in vectors
    ]


def build_fingerprint_edges(
    fingerprints_df: DataFrame, settings: SimHashSettings
) -> DataFrame:
    """Build spanning edges between distinct fingerprints.

    The edges give the same connected components as all pairs within the Hamming radius.
    """
    spark = fingerprints_df.sparkSession
    radius = settings.max_distance
    fingerprint = F.col("fingerprint")
    mask = F.col("mask")
    bucket_key = fingerprint.bitwiseAND(mask)
    covering_masks_udf = make_arrow_udf(
        spark,
        lambda bits: pa.array(
            [build_covering_masks(value, radius) for value in bits.to_pylist()]
        ),
        "array<bigint>",
    )
    masks = F.array(
        *(F.lit(value).cast("bigint") for value in build_covering_masks(-1, radius))
    )
    members_df = fingerprints_df.select(fingerprint, F.explode(masks).alias("mask"))
    completed_levels = []
    while True:
        buckets_df = members_df.groupBy(mask, bucket_key.alias("key")).agg(
            F.count("*").alias("size"),
            F.bit_or(fingerprint).bitwiseXOR(F.bit_and(fingerprint)).alias("varying"),
        )
        oversized = buckets_df.filter(F.col("size") > settings.bucket_size)
        oversized = LookupTable(
            oversized.select(mask, "key", covering_masks_udf("varying").alias("masks"))
        )
        if not oversized.rows:
            break
        builder = ProjectionBuilder(members_df)
        split_masks = builder.look_up(
            oversized, spread_by=fingerprint, mask=mask, key=bucket_key
        )["masks"]
        completed_levels.append(builder.finish(where=split_masks.isNull()))
        refined_mask = F.explode(
            F.transform(split_masks, lambda split_mask: split_mask.bitwiseOR(mask))
        ).alias("mask")
        members_df = checkpoint(
            builder.frame.select(fingerprint, refined_mask).distinct()
        )

    def build_level_edges(level_df: DataFrame) -> DataFrame:
        keyed_df = level_df.withColumn("key", bucket_key).repartition(mask, "key")
        grouped_df = keyed_df.groupBy(mask, "key").agg(
            F.collect_list(fingerprint).alias("members")
        )
        return map_batches(
            grouped_df.filter(F.size("members") > 1).select("members"),
            lambda batches: compute_spanning_edges(
                _find_pairs_within_radius(batches, radius)
            ),
            EDGE_SCHEMA,
        )

    return reduce(
        DataFrame.union, map(build_level_edges, [*completed_levels, members_df])
    )


def _compute_fingerprint(text: bytes, settings: SimHashSettings) -> int:
    words = text.lower().split()
    shingle_size = min(settings.shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[offset:] for offset in range(shingle_size))))
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(settings.seed))
    votes = np.zeros(_FINGERPRINT_BITS, np.int64)
    for batch in batched(hashes, _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(np.array(batch, ">u8").view(np.uint8)).reshape(
            -1, _FINGERPRINT_BITS
        )
        votes += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(batch)
    return int.from_bytes(np.packbits(votes > 0).tobytes(), signed=True)


def _find_pairs_within_radius(
    bucket_batches: Batches, radius: int
) -> Iterator[np.ndarray]:
    """Yield the fingerprint pairs in each bucket that are within the Hamming radius.

    Comparisons are vectorized across all buckets in a batch, one index offset at a time.
    """
    for batch in bucket_batches:
        sizes = list_lengths(batch["members"])
        members = batch["members"].flatten().to_numpy()
        bucket_end = np.repeat(np.cumsum(sizes), sizes)
        indices = np.arange(len(members))
        for offset in range(1, sizes.max(initial=0)):
            indices = indices[indices + offset < bucket_end[indices]]
            pairs = np.stack([members[indices], members[indices + offset]])
            yield pairs[
                :, np.bitwise_count((pairs[0] ^ pairs[1]).view(np.uint64)) <= radius
            ]


def _dedup_sort_key() -> Column:
    return F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")


def _group(docs: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Return each row's id, text hash, fingerprint and its group's minimum sort key (``first``)."""
    fingerprint = F.col("fingerprint")
    hashed_df = add_fingerprints(docs.select("doc_id", "text"), settings)
    hashed_df = checkpoint(
        hashed_df.select("doc_id", F.xxhash64("text").alias("text_hash"), fingerprint)
    )
    distinct_df = checkpoint(
        hashed_df.groupBy(fingerprint).agg(
            F.min(_dedup_sort_key()).alias("first"), F.count("*").alias("n")
        )
    )
    components_df = connected_components(
        build_fingerprint_edges(distinct_df.select(fingerprint), settings)
    )

    duplicates_df = distinct_df.join(
        components_df, fingerprint == F.col("node"), "left"
    )
    duplicates_df = checkpoint(
        duplicates_df.filter("n > 1 OR root IS NOT NULL").select(
            fingerprint, "first", F.coalesce("root", fingerprint).alias("root")
        )
    )
    builder = ProjectionBuilder(duplicates_df)
    canonical_lookup = LookupTable(
        duplicates_df.groupBy("root").agg(F.min("first").alias("first"))
    )
    canonical_key = builder.look_up(
        canonical_lookup, spread_by=fingerprint, root=F.col("root")
    )["first"]
    group_lookup = LookupTable(builder.finish(first=canonical_key).drop("root"))

    builder = ProjectionBuilder(hashed_df)
    group = builder.look_up(
        group_lookup, spread_by=F.col("doc_id"), fingerprint=fingerprint
    )
    return builder.finish(first=F.coalesce(group["first"], _dedup_sort_key()))
