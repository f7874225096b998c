"""A positional inverted index with phrase and proximity search, built with DataFrame functions only.

The index is partitioned by document, as in a search engine: each file holds the postings of one input split, sorted
by term. Building it needs no shuffle, and the posting list of a frequent term is spread over all files. Terms are
stored as 64-bit hashes, so any two distinct terms collide with a probability of 2 ** -64.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    xxhash64,
)

from runledger.llm.steps import lookup, store
from runledger.llm.text import ascii_lower

# A term is a run of ASCII letters, digits and non-ASCII characters.
_TERM_PATTERN = r"[a-z0-9\x{80}-\x{10FFFF}]+"
# Store the sorted postings with Parquet delta encoding.
_DELTA_ENCODING_OPTIONS = {
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "false",
}


def extract_terms(text: Column) -> Column:
    """Tokenize text into an ordered array of terms, lowercasing ASCII letters. Null text yields an empty array."""
    return regexp_extract_all(
        ascii_lower(coalesce(text, lit(""))), lit(_TERM_PATTERN), 0
    )


def build_index(documents: DataFrame, path: str | None = None) -> DataFrame:
    """Write and return the postings (``term``, ``doc_id``, zero-based ``position``). Document ids must be unique."""
    words = documents.select(
        "doc_id", posexplode(extract_terms(col("text"))).alias("position", "word")
    )
    postings = words.select(xxhash64("word").alias("term"), "doc_id", "position")
    return store(postings.sortWithinPartitions("term"), path, _DELTA_ENCODING_OPTIONS)


def document_lengths(index: DataFrame) -> DataFrame:
    """Return the word count (``n_words``) of each document that has at least one word."""
    return index.groupBy("doc_id").agg(count("*").alias("n_words"))


def find_phrases(index: DataFrame, phrases: DataFrame, slop: int = 0) -> DataFrame:
    """Return the ``doc_id`` and the ``first`` and ``last`` position of every phrase match.

    ``phrases`` must have a unique ``phrase_id`` and a ``terms`` array. A phrase without terms matches nothing.

    Each posting of a phrase's rarest term, minus the term's offset, gives a candidate start position. Candidates are
    intersected with the posting list of the second rarest term, and the few that remain with all other posting lists.

    With ``slop`` 0, only the exact phrase matches. Otherwise every term must be within ``slop`` words of its expected
    position relative to the rarest term, and one word may match several occurrences of a term in the phrase.
    """
    if slop < 0:
        raise ValueError("The slop must not be negative.")
    terms = _rank_terms_by_rarity(index, phrases)
    rarity = col("rarity")
    position = col("position")
    candidates = lookup(index, terms.where(rarity == 1), "term").select(
        "phrase",
        "doc_id",
        (position - col("offset")).alias("start"),
        position.alias("first"),
        position.alias("last"),
        (col("length") - 1).alias("unchecked"),
    )
    second_terms = terms.where(rarity == 2)
    remaining_terms = terms.where(rarity > 2)
    candidates = store(
        _intersect_postings(
            store(candidates), second_terms, _get_postings(index, second_terms), slop, 1
        )
    )
    candidate_doc_ids = (
        candidates.where(col("unchecked") > 0).select("doc_id").distinct()
    )
    postings = lookup(
        _get_postings(index, remaining_terms), candidate_doc_ids, "doc_id", "left_semi"
    )
    matches = _intersect_postings(
        candidates, remaining_terms, postings, slop, col("unchecked")
    )
    phrase_ids = terms.where(rarity == 1).select("phrase", "phrase_id")
    return lookup(matches, phrase_ids, "phrase").select(
        "phrase_id", "doc_id", "first", "last"
    )


def _rank_terms_by_rarity(index: DataFrame, phrases: DataFrame) -> DataFrame:
    """Return each phrase's terms with their ``offset`` and ``rarity`` rank (1 is the least frequent in the index)."""
    # A materialized surrogate key is a much smaller join key than an arbitrary id.
    keyed_phrases = store(
        phrases.select(
            "phrase_id", "terms", monotonically_increasing_id().alias("phrase")
        )
    )
    terms = keyed_phrases.select(
        "phrase_id",
        "phrase",
        size("terms").alias("length"),
        posexplode("terms").alias("offset", "term"),
    ).withColumn("term", xxhash64("term"))
    frequencies = (
        _get_postings(index, terms).groupBy("term").agg(count("*").alias("frequency"))
    )
    rarity_window = Window.partitionBy("phrase").orderBy(
        col("frequency").asc_nulls_first(), "offset"
    )
    ranked = terms.join(frequencies, "term", "left").withColumn(
        "rarity", row_number().over(rarity_window)
    )
    return store(ranked.drop("frequency"))


def _get_postings(index: DataFrame, terms: DataFrame) -> DataFrame:
    return lookup(index, terms.select("term").distinct(), "term", "left_semi")


def _intersect_postings(
    candidates: DataFrame,
    terms: DataFrame,
    postings: DataFrame,
    slop: int,
    n_required: Column | int,
) -> DataFrame:
    """Return the candidates that match all ``n_required`` of their phrase's ``terms`` or have no terms left to check.

    The join key includes the position, so neither frequent terms nor long documents cause skew.
    """
    probes = lookup(candidates, terms.select("phrase", "offset", "term"), "phrase")
    expected_pos = col("start") + col("offset")
    probes = probes.withColumn(
        "position",
        (
            explode(sequence(expected_pos - slop, expected_pos + slop))
            if slop
            else expected_pos
        ),
    )
    matches = (
        probes.join(postings, ["doc_id", "position", "term"])
        .groupBy("phrase", "doc_id", "start", "unchecked")
        .agg(
            F.min(least("first", "position")).alias("first"),
            F.max(greatest("last", "position")).alias("last"),
            (count_distinct("offset") if slop else count("*"))
            .cast("int")
            .alias("found"),
        )
        .where(col("found") == n_required)
        .withColumn("unchecked", col("unchecked") - col("found"))
    )
    return candidates.where(col("unchecked") == 0).unionByName(matches.drop("found"))
