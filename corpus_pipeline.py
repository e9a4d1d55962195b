"""Convert raw documents to token ids: filter, deduplicate lines and documents, mix and tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables,
and processes all input rows. Every stage but the last returns only the columns of ``documents``.
An empty input produces an empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jetloom.llm import line_dedup, mixing, queries, simhash
from jetloom.sources.tables import read_table_as_stored
from jetloom.storage.workspace import resolve_output_folder

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

# Texts are long and expensive to process. Small row groups limit writer and reader buffer sizes,
# and let the next stage split the files into even partitions.
STAGE_WRITE_OPTIONS = {"parquet.block.row.count.limit": "1024"}


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, such as null and empty texts.

    Duplicate rows get the same result.
    """
    labels = queries.training_labels(spark, sf_dir)
    return (
        queries.evaluate_quality_with_labels(docs.select(COLUMNS), labels)
        .filter("kept")
        .select(COLUMNS)
    )


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each duplicated line only in the document with the lowest id, and recompute ``n_chars``.

    Every row is retained, even if all its lines are removed. A null text stays null.
    """
    docs = docs.select(COLUMNS)
    deduped_df = line_dedup.deduplicate_lines(docs, line_dedup.build_line_index(docs))
    return deduped_df.withColumn("n_chars", F.length("text").cast("bigint")).select(
        COLUMNS
    )


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster. Null texts and texts with no words form one cluster."""
    return simhash.drop_near_duplicates(docs.select(COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to three times, preserving its id. The null source is ordered last."""
    sizes = mixing.compute_document_sizes(docs)
    mixture = mixing.plan_mixture(
        sizes, mixing.assign_round_robin_weights(sizes, queries.SOURCE_WEIGHTS)
    )
    return mixing.mix_documents(docs.select(COLUMNS), mixture)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with its token ids and their digests. A null text has no tokens."""
    return queries.tokenize(docs.select(COLUMNS)).select(
        "doc_id",
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
        "lang",
        "source",
        "token_ids",
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", remove_shared_lines),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", mix_sources),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``. Each stage writes Parquet, which the next one reads.

    Files are written to ``output``, which must be a new path, or by default to the cluster's shared
    directory.
    """
    output_dir = resolve_output_folder(spark, output, "corpus")
    docs = read_table_as_stored(spark, sf_dir, "documents")
    for stage_number, (name, stage_func) in enumerate(STAGES, 1):
        result = stage_func(spark, docs, sf_dir)
        path = f"{output_dir}/{stage_number}-{name}"
        result.write.options(**STAGE_WRITE_OPTIONS).parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs
