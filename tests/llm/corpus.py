"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
from collections.abc import Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jetloom.frames import create_local_df
from jetloom.llm.sql import load_sql

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>",
    "pages": "page_id bigint, url string, html string",
}

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ka ki ko ma mi mo na ni ta te to ru".split(),
    "bb": "sch ung ber ver lich ach st ei pf zu ö ü".split(),
    "cc": "жи ля до ще ны гу за фе цы бо шу пи".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "\n\n",
    "one",
    "Two WORDS",
    "12 345 ...",
    "no\xa0break\u2003wide\u2028line\x1cfile\x85next",
    "ÉCOLE İstanbul K STRASSE ß ΟΔΟΣ",
    "it's they'll we'd  \n\n  x   y\t\tz   ",
    "漢字かな交じり文 😀👩\u200d👩\u200d👧 \x00 nul",
    "<|endoftext|> #*$%&|<> a a a a a a a a a a a a",
    "x" * 30_000,
]

# Names that collide with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = (
    "_work0 _WOR\u004b1 _salt score kept words n_words fingerprint matches terms spans size copies"
    " token_ids decoded n_lines count key mask root norm band page payload label toxic weight"
).split()


def generate_text(seed: int, n_words: int = 80, lang: str = "aa") -> str:
    rng = random.Random(seed)
    words = ("".join(rng.choices(SYLLABLES[lang], k=2 + i % 2)) for i in range(n_words))
    return " ".join(words) + "."


def documents(spark: SparkSession, texts: Sequence[str | None] | dict) -> DataFrame:
    """Create a documents DataFrame, using sequence indices or dict keys as ``doc_id``."""
    rows = texts.items() if isinstance(texts, dict) else enumerate(texts)
    return create_local_df(spark, rows, "doc_id bigint, text string")


def make_edge_case_rows() -> list[tuple]:
    """Build ``documents`` rows with unique IDs: edge cases, a very long text, duplicates and nulls."""
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 30_000),
        *(generate_text(seed % 12) for seed in range(20)),
    ]
    return [
        (
            7 * i - 20,
            text,
            None if i % 9 == 8 else "aa",
            [None, "b", "a", "é"][i % 4],
            None,
        )
        for i, text in enumerate(texts)
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys([*CONFLICTING_COLUMNS, "a.b c"], F.lit("own")))


def write_tables(
    spark: SparkSession, output_dir: Path, **tables: Sequence[tuple]
) -> str:
    """Write all four tables as Parquet; omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        table = create_local_df(spark, tables.get(name, []), schema).toArrow()
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def read_column(tables: str, table_name: str, column: str) -> dict:
    """Read one column into a dict keyed by the ID in the table's first column."""
    table = pq.read_table(f"{tables}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column].to_pylist()))


def run_duckdb_query(tables: str, query_name: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{tables}/{name}.parquet").create_view(name)
        return connection.sql(load_sql(query_name)).to_arrow_table()


def collect_by_doc_id(df: DataFrame, column: str) -> dict:
    table = df.select("doc_id", column).toArrow()
    assert len(set(table["doc_id"].to_pylist())) == len(table)
    return dict(zip(table["doc_id"].to_pylist(), table[column].to_pylist()))
