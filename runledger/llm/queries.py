"""Predefined corpus queries. Each applies one operator, with production settings, to a full table in a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    col,
    crc32,
    sha2,
    size,
    sort_array,
)

from runledger.llm.chat import format_chats
from runledger.llm.curriculum import (
    Budget,
    plan_curriculum,
    assign_schedules_round_robin,
)
from runledger.llm.decontamination import find_contamination
from runledger.llm.language_id import identify_languages, train_language_model
from runledger.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from runledger.llm.quality import judge_quality
from runledger.llm.repeated_text import remove_repeats
from runledger.llm.token_files import read_documents, write_token_files
from runledger.llm.url_filter import ALLOW, BLOCK, classify_urls, create_rule_table
from runledger.llm.warc_archive import read_archive, write_archive
from runledger.llm.warc_records import parse_page_records, build_page_records
from runledger.scratch import new_scratch_path
from runledger.sources.tables import table_path

# Overall weights are 5, 2 and 1: high-weight sources decay, medium ones peak midway and low ones ramp up late.
SCHEDULES = ((7, 5, 3), (1, 3, 1), (0.25, 0.75, 2.25))
BUDGET = Budget(share=1.5, max_epochs=2)
URL_RULES = (
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
)


def read_corpus_table(
    spark: SparkSession, folder: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def default_tokenizer() -> str:
    """Return the path of the byte-level BPE vocabulary, based on the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_checksums(spark: SparkSession, path: str) -> DataFrame:
    """Read token files and return each document's start offset, token count and the CRC-32 of its token ids."""
    return read_documents(spark, path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by a 10-gram from a benchmark item, and summarize the matched items."""
    contamination = find_contamination(
        read_corpus_table(spark, folder), read_corpus_table(spark, folder, "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's counts and whether it passes the base rules and its language and source thresholds."""
    quality = judge_quality(read_corpus_table(spark, folder))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return quality.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        array_join("failed_signals", ",").alias("failed"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, with a quarter of the documents (``held_out``) excluded from training."""
    documents = read_corpus_table(spark, folder)
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    predictions = identify_languages(
        documents, train_language_model(documents.where(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def formatted_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Format conversations for training, excluding any that are a prefix of a longer conversation."""
    return format_chats(read_corpus_table(spark, folder, "conversations"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using three-word shingles and an 85% similarity threshold."""
    return group_near_duplicates(
        read_corpus_table(spark, folder), SimilarityConfig(words=3, percent=85)
    )


def packed_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to token files in id order, then read them back and return per-document checksums."""
    path = new_scratch_path(spark, "tokens")
    write_token_files(read_corpus_table(spark, folder), path, default_tokenizer())
    return token_checksums(spark, path)


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each document after removing the 50-byte substrings that occur in an earlier document."""
    return remove_repeats(read_corpus_table(spark, folder), length=50).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as WARC records to a content-addressed archive, then read them back and return their metadata."""
    path = new_scratch_path(spark, "warc")
    write_archive(build_page_records(read_corpus_table(spark, folder, "pages")), path)
    pages = parse_page_records(read_archive(spark, path))
    return pages.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def source_curriculum(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's sampled word count and first and last position in a data mix 1.5 times the corpus size."""
    documents = read_corpus_table(spark, folder)
    return plan_curriculum(
        documents, assign_schedules_round_robin(documents, SCHEDULES), BUDGET
    ).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        array_min("positions").alias("first_position"),
        array_max("positions").alias("last_position"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's host, path, longest matching rule and verdict. Pages that match no rule are allowed."""
    return classify_urls(
        read_corpus_table(spark, folder, "pages"), create_rule_table(spark, URL_RULES)
    )
