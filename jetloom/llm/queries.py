"""Predefined queries that each apply one operator to a full corpus table.

``tables`` is a directory containing ``documents`` (doc_id, text, lang, source, n_chars), ``labels``
(doc_id, quality, toxic), ``embeddings`` (vec_id, embedding) and ``pages`` (page_id, url, html).
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jetloom.llm import (
    bpe,
    language,
    licenses,
    line_dedup,
    mixing,
    quality,
    simhash,
    toxicity,
)
from jetloom.llm.sampling import is_held_out, sample_per_class
from jetloom.llm.vector_search import top_inner_products
from jetloom.llm.warc_reader import list_archives, read_archives, resolve_revisits
from jetloom.llm.warc_writer import PAGE_ID_FIELD, write_archives
from jetloom.llm.words import sanitized_text
from jetloom.llm.worksheet import LookupTable, ProjectionBuilder
from jetloom.sources.tables import read_table_as_stored
from jetloom.storage.paths import SharedPath
from jetloom.storage.workspace import resolve_output_folder

log = logging.getLogger(__name__)

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
SOURCE_WEIGHTS = (5, 2, 1)


def token_round_trip(
    spark: SparkSession, tables: str, tokenizers: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of both outputs."""
    docs = tokenize(_read_texts(spark, tables), tokenizers)
    return docs.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Compute quality metrics and score each document against those labelled as high quality."""
    scored_df = evaluate_quality_with_labels(
        _read_texts(spark, tables), training_labels(spark, tables)
    )
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return scored_df.select("doc_id", *metric_cols, "base_failed", "kept", "score")


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its near-duplicate group."""
    groups_df = simhash.group_near_copies(_read_texts(spark, tables))
    return groups_df.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def license_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Return the licenses detected in each document and the positions of exact phrase matches."""
    docs = _read_texts(spark, tables)
    matches = F.col("matches")
    exact_matches = F.filter(matches, lambda match: match["exact"])

    def format_labels(match_array: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(match_array["label"])), ",")

    return licenses.scan_licenses(docs, licenses.compute_license_word_idf(docs)).select(
        "doc_id",
        "n_words",
        F.size(exact_matches).cast("bigint").alias("n_base"),
        F.array_min(exact_matches["first_word"]).alias("first_word"),
        F.array_max(exact_matches["first_word"]).alias("last_word"),
        format_labels(exact_matches).alias("base_labels"),
        format_labels(matches).alias("labels"),
        F.coalesce(F.array_max(matches["score"]), F.lit(0.0)).alias("score"),
    )


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Train a language classifier on the 80% training split and run it on all documents."""
    docs = read_table_as_stored(spark, tables, "documents")
    model = language.fit_language_model(docs.filter(~is_held_out()))
    return language.identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "lang_pred",
        "score",
        F.size("spans").cast("bigint").alias("n_spans"),
    )


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Find the top 5 neighbours by inner product for every 50th vector, quantized to 1/256."""
    quantized = F.transform(
        F.col("embedding").cast("array<double>"),
        lambda x: F.when(F.abs(x) < float("inf"), F.floor(256 * x)),
    )
    vectors_df = read_table_as_stored(spark, tables, "embeddings").withColumn(
        "embedding", quantized
    )
    return top_inner_products(
        vectors_df.filter("vec_id % 50 = 0"), vectors_df, 5, skip_own_id=True
    )


def shared_line_removal(spark: SparkSession, tables: str) -> DataFrame:
    """Deduplicate lines across documents, keeping each shared line only in its first document.

    Returns line counts and a digest of the remaining text.
    """
    docs = _read_texts(spark, tables)
    return line_dedup.deduplicate_lines(docs, line_dedup.build_line_index(docs)).select(
        "doc_id",
        "n_lines",
        F.size("dropped_lines").cast("bigint").alias("n_dropped"),
        F.sha2(sanitized_text(), 256).alias("kept_sha256"),
    )


def archive_round_trip(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives, read them back and return each page's record metadata."""
    archive_dir = resolve_output_folder(spark, output, "archives")
    write_archives(read_table_as_stored(spark, tables, "pages"), archive_dir)
    records_df = read_archives(list_archives(spark, archive_dir), strict=True).select(
        F.col("fields")[PAGE_ID_FIELD.lower()].cast("bigint").alias("page_id"),
        F.length("payload").cast("bigint").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        "record_type",
        "record_id",
        "refers_to",
    )
    return resolve_revisits(
        records_df, "page_id", "payload_bytes", "payload_digest"
    ).selectExpr(
        "page_id",
        "if(record_type = 'revisit', original.payload_bytes, payload_bytes) AS payload_bytes",
        "if(record_type = 'revisit', original.payload_digest, payload_digest) AS payload_digest",
        "record_type",
        "original.page_id AS refers_to",
    )


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Mix the sources by weight and return the number of words sampled from each document."""
    sizes_df = mixing.compute_document_sizes(
        read_table_as_stored(spark, tables, "documents")
    )
    mixture = mixing.plan_mixture(
        sizes_df, mixing.assign_round_robin_weights(sizes_df, SOURCE_WEIGHTS)
    )
    return mixing.count_copies(sizes_df, mixture).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Learn a toxicity lexicon from the 80% training split and score every document with it."""
    docs = _read_texts(spark, tables)
    lexicon = toxicity.learn_lexicon(docs, training_labels(spark, tables))
    return toxicity.score_toxicity(docs, lexicon).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def tokenize(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Add ``token_ids``, the token count, and SHA-256 digests of the ids and the decoded bytes.

    ``tokenizers`` is the directory containing the rank file. It defaults to the TOKENIZER_DIR
    environment variable.
    """
    tokenizer_dir = tokenizers or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"name the folder of {RANK_FILE}, or set TOKENIZER_DIR to it")
    vocabulary = bpe.read_vocabulary(docs.sparkSession, f"{tokenizer_dir}/{RANK_FILE}")
    summary_cols = {
        "n_tokens": F.size("token_ids").cast("bigint"),
        "ids_sha256": F.sha2(
            F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256
        ),
        "decoded_sha256": F.sha2("decoded", 256),
    }
    return (
        bpe.encode_and_decode(docs, vocabulary)
        .withColumns(summary_cols)
        .drop("decoded")
    )


def training_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Return the 80% training split of ``labels``, or an empty DataFrame if the table is missing."""
    if not (SharedPath(spark, tables) / "labels.parquet").exists():
        log.warning("%s has no labels, so nothing is learned from them", tables)
        return spark.range(0).selectExpr("id AS doc_id", "0 AS quality", "0 AS toxic")
    return read_table_as_stored(spark, tables, "labels").filter(~is_held_out())


def evaluate_quality_with_labels(
    docs: DataFrame, labels_df: DataFrame, max_trusted: int = 500_000
) -> DataFrame:
    """Apply the quality rules, using documents labelled ``quality = 1`` as the trusted corpus.

    At most ``max_trusted`` trusted ids are sampled, so they can be broadcast and no text is
    shuffled. The raw corpus is used in full.
    """
    trusted_ids = labels_df.filter("quality = 1").select("doc_id", "quality").dropna()
    trusted_ids = LookupTable(
        sample_per_class(trusted_ids, "quality", max_trusted).select("doc_id")
    )
    builder = ProjectionBuilder(docs.select("doc_id", "text"))
    is_trusted = builder.look_up(trusted_ids, doc_id=F.col("doc_id")).isNotNull()
    return quality.evaluate_quality(
        docs, quality.fit_log_ratios(builder.frame, is_trusted)
    )


def _read_texts(spark: SparkSession, tables: str) -> DataFrame:
    return read_table_as_stored(spark, tables, "documents").select("doc_id", "text")
