from __future__ import annotations

from itertools import accumulate

import pytest

from jetloom.frames import evaluate_once, create_local_df
from jetloom.operators.joins import join_by_file
from jetloom.operators.ordering import Measure, RowIndex, running_totals
from tests.comparing import get_query_plan

ADDRESS_COLUMNS = ("part", "file", "line")
SCHEMA = "part string, file string, line bigint"
CONTIGUOUS_ROWS = [
    *(("a", "file_10", line) for line in range(-70, 900)),
    *(("a", "file_1", line) for line in range(5, 9)),
    *(("b", "file_1", line) for line in range(63, 65)),
]
SPARSE_ROWS = [*CONTIGUOUS_ROWS[::3], ("a", "file_1", 2**63 - 1), ("b", "", -(2**63))]


def get_expected_positions(rows: list[tuple]) -> dict[tuple, int]:
    return {
        row: position
        for part in "ab"
        for position, row in enumerate(sorted({row for row in rows if row[0] == part}))
    }


@pytest.mark.parametrize(
    ("rows", "broadcast_bytes", "join"),
    [
        (SPARSE_ROWS, 10**6, "BroadcastHashJoin"),
        (CONTIGUOUS_ROWS, 500, "BroadcastHashJoin"),
        (SPARSE_ROWS, 500, "ShuffledHashJoin"),
        (CONTIGUOUS_ROWS, 0, "ShuffledHashJoin"),
    ],
    ids=["index fits", "files fit", "gaps", "nothing fits"],
)
def test_row_numbers_match_across_join_strategies(
    spark, limits, rows, broadcast_bytes, join
):
    limits(broadcast_bytes)
    df = create_local_df(spark, rows[::-1] + rows[:5], SCHEMA)
    index = RowIndex(df, ADDRESS_COLUMNS)
    numbered_df = index.number(df)

    assert {
        tuple(row[:3]): row.pos for row in numbered_df.collect()
    } == get_expected_positions(rows)
    assert join in get_query_plan(numbered_df)
    assert sorted(map(tuple, index.addresses("pos").collect())) == sorted(
        (*row, position) for row, position in get_expected_positions(rows).items()
    )


@pytest.mark.parametrize("broadcast_bytes", [10**6, 500, 0])
def test_filtered_out_rows_get_null_position_but_are_aggregated(
    spark, limits, broadcast_bytes
):
    limits(broadcast_bytes)
    df = create_local_df(spark, CONTIGUOUS_ROWS, SCHEMA)
    index = RowIndex(
        df, ADDRESS_COLUMNS, "line > 70", {"lowest": Measure("min", "line")}
    )

    positions = {tuple(row[:3]): row.pos for row in index.number(df).collect()}
    assert positions == dict.fromkeys(CONTIGUOUS_ROWS) | get_expected_positions(
        [row for row in CONTIGUOUS_ROWS if row[2] > 70]
    )
    assert index.sizes == {"a": 829}
    assert {part: total.lowest for part, total in index.totals.items()} == {
        "a": -70,
        "b": 63,
    }


@pytest.mark.parametrize("single_task_rows", [0, 10**6])
def test_running_totals_sum_preceding_rows_per_group(spark, limits, single_task_rows):
    limits(single_task_rows=single_task_rows)
    df = create_local_df(spark, CONTIGUOUS_ROWS, SCHEMA)
    result = sorted(
        running_totals(df, ["part"], ["file", "line"], {"before": "line"}).collect()
    )

    for part in "ab":
        lines = [row[2] for row in sorted(CONTIGUOUS_ROWS) if row[0] == part]
        assert [row.before for row in result if row.part == part] == [
            0,
            *accumulate(lines[:-1]),
        ]


@pytest.mark.parametrize("broadcast_bytes", [0, 10**6])
def test_join_by_file_adds_metadata_without_duplicating_rows(
    spark, limits, broadcast_bytes
):
    limits(broadcast_bytes)
    rows = [("a", "large", line * 30_000) for line in range(9)] + [("a", "unlisted", 0)]
    metadata_df = create_local_df(
        spark, [("large", "yes"), ("empty", "no")], "file string, fact string"
    )
    joined_df = join_by_file(
        create_local_df(spark, rows, SCHEMA), metadata_df, ["file"], "line", "left"
    )

    assert sorted((row.file, row.line, row.fact) for row in joined_df.collect()) == [
        (file, line, "yes" if file == "large" else None) for _, file, line in rows
    ]
    assert ("Broadcast" in get_query_plan(joined_df)) == bool(broadcast_bytes)


def test_evaluate_once_prevents_recomputation_in_filter(spark):
    df = evaluate_once(spark.range(3), "digest", "md5(string(nullif(id, 0)))")
    filtered_df = df.filter("digest IS NULL OR digest > '' AND digest < 'z'")

    assert filtered_df.count() == 3
    assert get_query_plan(filtered_df).count("md5(") == 1
