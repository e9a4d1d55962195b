"""Mix data sources by target weight, with a cap on epochs per source.

Target sizes are computed by capped water-filling. Each source is repeated for a whole number of
epochs, and the remainder of its target is sampled in seeded hash order. The plan has one row per
source, so applying it never sorts or groups a source's documents.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jetloom.llm.words import WORD, sanitized_text
from jetloom.llm.worksheet import LookupTable, ProjectionBuilder
from jetloom.operators.ordering import running_totals
from jetloom.storage.workspace import checkpoint

_SAMPLE_HASH_BITS = 60
_DIGIT_BITS = 12


class Mixture(NamedTuple):
    """A sampling plan with the ``source_size``, ``target`` and full ``epochs`` per ``source``.

    A document gets one extra copy if its seeded hash is below ``cutoff`` or equal to ``filler``.
    """

    sources: LookupTable
    seed: int


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``source`` and ``size`` (word count, 0 for null), scanning the texts once."""
    size = F.regexp_count(sanitized_text(), F.lit(WORD)).cast("bigint")
    return checkpoint(docs.select("doc_id", "source", size.alias("size")))


def assign_round_robin_weights(
    rows: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Assign weights round-robin to the distinct sources, sorted by code point with nulls last."""
    sources = rows.selectExpr(
        "'all' AS whole", "source IS NULL AS is_null", "source"
    ).distinct()
    ranked_sources = running_totals(
        sources, ["whole"], ["is_null", "source"], {"place": "1"}
    )
    weight = F.lit([float(value) for value in weight_cycle])[
        F.col("place") % len(weight_cycle)
    ]
    return ranked_sources.select("source", weight.alias("weight"))


def plan_mixture(
    sizes: DataFrame,
    weights: DataFrame,
    budget_fraction: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> Mixture:
    """Allocate ``budget_fraction`` of the total size across sources by ``weights`` (source, weight).

    Each target is capped at ``max_epochs`` times the source size. Any excess is redistributed by
    weight, or left unused if every source is at capacity. A source's sampled size differs from its
    target by at most half a document. Null is treated as a regular source. Multiple weights for one
    source are summed, and sources with no positive weight or no words get no allocation.
    """
    source_weights = weights.groupBy("source").agg(
        F.sum(F.col("weight").cast("double")).alias("weight")
    )
    source_totals = sizes.groupBy("source").agg(
        F.coalesce(F.sum("size"), F.lit(0)).alias("source_size"),
        F.count("*").alias("n_docs"),
    )
    builder = ProjectionBuilder(source_totals)
    weight = builder.look_up(
        LookupTable(source_weights.filter("weight > 0")), source=F.col("source")
    )["weight"]
    sources = checkpoint(builder.finish(weight=F.coalesce(weight, F.lit(0.0))))
    total_size, max_doc_count = sources.select(
        F.sum("source_size"), F.max("n_docs")
    ).first()

    capacity = F.col("source_size") * max_epochs
    level = _solve_water_filling(sources, capacity, budget_fraction * (total_size or 0))
    target = F.least(capacity.cast("double"), F.col("weight") * level)
    epochs = F.coalesce(F.floor(F.try_divide(target, F.col("source_size"))), F.lit(0))
    sources = sources.withColumns({"target": target, "epochs": epochs}).drop(
        "weight", "n_docs"
    )

    builder = ProjectionBuilder(sources)
    cutoffs = LookupTable(
        _find_sampling_cutoffs(sizes, sources, max_doc_count or 0, seed)
    )
    partial_epoch = builder.look_up(
        LookupTable(_with_top_up_documents(sizes, cutoffs, seed)),
        source=F.col("source"),
    )
    return Mixture(
        LookupTable(
            builder.finish(
                cutoff=partial_epoch["cutoff"], filler=partial_epoch["filler"]
            )
        ),
        seed,
    )


def count_copies(rows: DataFrame, mixture: Mixture) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies``, the number of times each row is sampled.

    Only ``doc_id`` and ``source`` are read. Within a source, rows with the same ID (including null)
    get the same count. Sources missing from the mixture get zero copies. Empty input returns no
    rows, and existing columns with the output names are overwritten.
    """
    builder = ProjectionBuilder(rows)
    plan, copies = _planned_copies(builder, mixture)
    return builder.finish(
        source_size=plan["source_size"], target=plan["target"], copies=copies
    )


def mix_documents(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Apply the mixture, repeating each row unchanged the number of times ``count_copies`` reports."""
    builder = ProjectionBuilder(docs)
    _, copies = _planned_copies(builder, mixture)
    builder.repeat(copies)
    return builder.finish()


def _sample_hash(seed: int) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), F.col("doc_id")), 64 - _SAMPLE_HASH_BITS
    )


def _planned_copies(
    builder: ProjectionBuilder, mixture: Mixture
) -> tuple[Column, Column]:
    sample_hash = _sample_hash(mixture.seed)
    plan = builder.look_up(
        mixture.sources, spread_by=sample_hash, source=F.col("source")
    )
    extra_copy = F.when(
        (sample_hash < plan["cutoff"]) | (sample_hash == plan["filler"]), 1
    ).otherwise(0)
    return plan, (F.coalesce(plan["epochs"], F.lit(0)) + extra_copy).cast("int")


def _solve_water_filling(sources: DataFrame, capacity: Column, budget: float) -> float:
    """Return the level, in words per unit weight, that allocates the budget subject to capacity.

    Each iteration caps the sources that are saturated at the current level and divides the
    remaining budget among the others. The level increases until no further source saturates.
    """
    level = 0.0
    while True:
        has_capacity = F.col("weight") * level < capacity
        capped_size, uncapped_weight = sources.select(
            F.sum(F.when(~has_capacity, capacity)),
            F.sum(F.when(has_capacity, F.col("weight"))),
        ).first()
        next_level = (
            (budget - (capped_size or 0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return level
        level = next_level


def _find_sampling_cutoffs(
    sizes: DataFrame, sources: DataFrame, max_doc_count: int, seed: int
) -> DataFrame:
    """Find each source's first hash whose document would exceed the target, and the words ``left``.

    Uses radix selection: each step aggregates sizes by one more digit of the hash, so only a few
    thousand rows are sorted per source, regardless of its document count.
    """
    sample_hash = _sample_hash(seed)
    remaining = F.col("left")
    size = F.col("size")
    n_digits = max(1, (max_doc_count.bit_length() - 1) // _DIGIT_BITS)
    shifts = [_SAMPLE_HASH_BITS - _DIGIT_BITS * i for i in range(n_digits + 1)] + [0]
    candidates = sources.selectExpr(
        "source", "0L AS prefix", "target - epochs * source_size AS left"
    )
    candidates = candidates.filter(remaining > 0)
    for prev_shift, shift in zip(shifts, shifts[1:]):
        builder = ProjectionBuilder(sizes)
        join_keys = {
            "source": F.col("source"),
            "prefix": F.shiftright(sample_hash, prev_shift),
        }
        budget = builder.look_up(
            LookupTable(candidates), spread_by=sample_hash, **join_keys
        )["left"]
        buckets = builder.frame.filter(budget.isNotNull()).groupBy(
            "source",
            F.shiftright(sample_hash, shift).alias("prefix"),
            budget.alias("left"),
        )
        preceding_size = (
            F.sum(size).over(Window.partitionBy("source").orderBy("prefix")) - size
        )
        buckets = buckets.agg(F.sum(size).alias("size")).withColumn(
            "left", remaining - preceding_size
        )
        candidates = buckets.filter((remaining >= 0) & (remaining < size))
    return candidates.select("source", F.col("prefix").alias("cutoff"), remaining)


def _with_top_up_documents(
    sizes: DataFrame, cutoffs: LookupTable, seed: int
) -> DataFrame:
    """Add ``filler``, the hash of the extra document that most reduces the target error, if any."""
    sample_hash = _sample_hash(seed)
    builder = ProjectionBuilder(sizes)
    cutoff_row = builder.look_up(cutoffs, spread_by=sample_hash, source=F.col("source"))
    error = F.abs(F.col("size") - cutoff_row["left"])
    best_fit = F.min(
        F.when(error < cutoff_row["left"], F.struct(error, sample_hash.alias("draw")))
    )
    candidates = builder.frame.filter(sample_hash >= cutoff_row["cutoff"]).groupBy(
        "source", cutoff_row["cutoff"].alias("cutoff")
    )
    return candidates.agg(best_fit["draw"].alias("filler"))
