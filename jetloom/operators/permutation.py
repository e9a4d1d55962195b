"""Distributed implementation of NumPy's seeded permutation of ``0..n-1``, for any ``n``.

``RandomState(seed).permutation(n)`` is an in-place Fisher-Yates shuffle: for ``step`` from
``n - 1`` down, it swaps position ``step`` with a random ``partner <= step``. Only the random number
generation is sequential. Given the swaps, the result follows from short dependency chains (Shun et
al., "Sequential Random Permutation, List Contraction and Tree Contraction are Highly Parallel",
SODA 2015):

* position ``step`` ends up with its partner's value, which is either the value written by the
  previous swap with the same partner, or the initial value;
* the value a swap reads from its own position was written by the last swap that had that position
  as its partner, and so on back to a position that still held its initial value.

No two chains share a link, so a link can be dropped once a chain has traversed it.
"""

from __future__ import annotations

from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from jetloom.batches import Batches, map_batches
from jetloom.session import fits_one_task, tasks_for
from jetloom.storage.workspace import checkpoint

_SEGMENT_SCHEMA = "first_step bigint, steps bigint, words binary, next_word bigint"

# In a chain row (open or ended), ``other`` is the output position and ``at`` is the current or
# final node. A link row is an edge from ``at`` to ``other``.
_OPEN, _ENDED, _LINK = range(3)
_CHAIN_LINK_SCHEMA = "kind int, at bigint, other bigint"


def seeded_permutation(spark: SparkSession, n: int, seed: int) -> DataFrame:
    """Return rows ``(place, row_id)`` where ``RandomState(seed).permutation(n)[place] == row_id``.

    Each iteration co-partitions the open chains with the unused links. Both shrink by more than
    half each time, so about ``3 * n`` narrow rows are shuffled in total.

    The result is generated from a single row, so Catalyst estimates it as tiny. Every join with it
    needs a hint, or Spark will broadcast it regardless of its actual size.
    """
    size = spark.range(n, n + 1, numPartitions=1)
    n_partitions = tasks_for(spark, n)
    segments = map_batches(
        size, partial(_segment_states, seed, n // n_partitions + 1), _SEGMENT_SCHEMA
    )
    swaps = map_batches(
        segments.repartition(n_partitions),
        _generate_swaps,
        "step bigint, partner bigint",
    )
    partner_window = "OVER (PARTITION BY partner ORDER BY step DESC)"
    swaps = swaps.selectExpr(
        "*",
        f"lag(step) {partner_window} AS previous",
        f"lead(step) {partner_window} AS following",
    )
    chain_fields = (
        f"if(previous IS NULL, {_ENDED}, {_OPEN}), coalesce(previous, partner), step"
    )
    link_fields = (
        f"if(following IS NULL AND partner < step, {_LINK}, NULL), partner, step"
    )
    pending = swaps.selectExpr(
        f"stack(2, {chain_fields}, {link_fields}) AS (kind, at, other)"
    ).dropna()

    resolved, n_pending, has_links = [], 2 * n, True
    while has_links:
        n_partitions = (
            1 if fits_one_task(spark, n_pending) else tasks_for(spark, n_pending)
        )
        pending = checkpoint(
            map_batches(
                pending.repartition(n_partitions, "at"),
                _advance_chains,
                _CHAIN_LINK_SCHEMA,
            )
        )
        resolved.append(pending.filter(f"kind = {_ENDED}"))
        pending = pending.filter(f"kind <> {_ENDED}")
        n_pending, has_links = pending.selectExpr(
            "count(*)", f"some(kind = {_LINK})"
        ).first()
    return reduce(DataFrame.union, resolved, pending).selectExpr(
        "other AS place", "at AS row_id"
    )


def _advance_chains(batches: Batches) -> Batches:
    """Advance each open chain along the links in this partition.

    The input must be partitioned by ``at``, so any link from a chain's current node is local.
    """
    if not (buffered := list(batches)):
        return
    kind, at, other = (
        column.to_numpy().copy() for column in pa.Table.from_batches(buffered).columns
    )
    links = np.flatnonzero(kind == _LINK)
    active = np.flatnonzero(kind == _OPEN)
    keep_mask = np.ones(len(kind), bool)
    has_advanced = np.zeros(len(kind), bool)
    while len(active):
        match_idx = (
            pc.index_in(at[active], pa.array(at[links])).fill_null(-1).to_numpy()
        )
        active = active[match_idx >= 0]
        traversed = links[match_idx[match_idx >= 0]]
        at[active], keep_mask[traversed], has_advanced[active] = (
            other[traversed],
            False,
            True,
        )
    kind[(kind == _OPEN) & ~has_advanced] = _ENDED
    yield pa.record_batch({"kind": kind, "at": at, "other": other}).filter(keep_mask)


def _sample_swap_partners(
    rng: np.random.RandomState, first_step: int, steps: int
) -> pa.RecordBatch:
    step = np.arange(first_step, first_step - steps, -1)
    return pa.record_batch({"step": step, "partner": rng.randint(step + 1)})


def _segment_states(seed: int, length: int, size: Batches) -> Batches:
    """Advance the RNG through all draws, yielding only its state at the start of each segment."""
    rng, (batch,) = np.random.RandomState(seed), size
    for first_step in range(batch[0][0].as_py() - 1, -1, -length):
        steps = min(length, first_step + 1)
        words, next_word = rng.get_state()[1:3]
        segment = dict(
            first_step=first_step, steps=steps, words=bytes(words), next_word=next_word
        )
        yield pa.RecordBatch.from_pylist([segment])
        _sample_swap_partners(rng, first_step, steps)


def _generate_swaps(segments: Batches) -> Batches:
    rng = np.random.RandomState()
    for batch in segments:
        for segment in batch.to_pylist():
            words = np.frombuffer(segment["words"], np.uint32)
            rng.set_state(("MT19937", words, segment["next_word"]))
            yield _sample_swap_partners(rng, segment["first_step"], segment["steps"])
