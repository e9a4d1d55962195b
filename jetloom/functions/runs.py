"""Group row numbers into runs of 64, each represented by a ``bigint`` bitmask.

Aggregating by run reduces a file's row count 64-fold before any shuffle, distributes a large file
across many groups, and counts duplicate rows once.
"""

from __future__ import annotations

RUN_LENGTH = 64


def run_index(row: str) -> str:
    return f"shiftright(bigint({row}), 6)"


def bit_index(row: str) -> str:
    """Return a row's bit position within its run."""
    return f"int({row} & {RUN_LENGTH - 1})"


def row_index(run: str, bit: str) -> str:
    return f"(shiftleft({run}, 6) + {bit})"


def bitmask_agg(row: str, condition: str = "true") -> str:
    """Aggregate the rows of a run that satisfy ``condition`` into a bitmask."""
    return f"bit_or(if({condition}, shiftleft(1L, {bit_index(row)}), 0L))"


def is_bit_set(mask: str, bit: str) -> str:
    return f"(getbit({mask}, {bit}) = 1)"


def count_set_bits_before(mask: str, bit: str) -> str:
    """Count the set bits in ``mask`` below position ``bit``."""
    return f"bit_count({mask} & ~shiftleft(-1L, {bit}))"


def lowest_set_bit(mask: str) -> str:
    return f"(instr(reverse(bin({mask})), '1') - 1)"


def highest_set_bit(mask: str) -> str:
    return f"(length(bin({mask})) - 1)"
