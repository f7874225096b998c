"""Detect benchmark contamination in a training corpus with a positional inverted index. Uses only DataFrame functions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)

from runledger.llm.inverted_index import (
    build_index,
    document_lengths,
    find_phrases,
    extract_terms,
)
from runledger.llm.steps import (
    keeps_only_result,
    lookup,
    deduplicate_by_id,
    store,
    drop_rejected,
)


@keeps_only_result
def find_contamination(
    documents: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Find each document's n-gram overlap with the benchmark items, using n-grams of ``window`` words.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (matched words), the non-overlapping match ``spans`` (0-based ``first``
    and ``last`` word), the sorted matching ``item_ids`` and a ``contaminated`` flag. A positive ``slop`` also matches
    n-grams with a few words inserted or moved (see ``find_phrases``).

    An item shorter than ``window`` is a single n-gram; empty items and documents never match. Items with the same
    ``item_id`` count as one, and items with a null id still match but aren't listed. An empty benchmark flags nothing.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    documents = deduplicate_by_id(documents.select("doc_id", "text"))
    index = build_index(documents)
    ngrams = store(_build_benchmark_windows(benchmark, window))
    matches = store(
        find_phrases(index, ngrams.select("phrase_id", "terms").distinct(), slop)
    )
    matched_items = lookup(
        matches.select("doc_id", "phrase_id").distinct(),
        ngrams.drop("terms"),
        "phrase_id",
    )
    item_ids = matched_items.groupBy("doc_id").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    return (
        documents.select("doc_id")
        .join(document_lengths(index), "doc_id", "left")
        .join(_merge_match_spans(matches), "doc_id", "left")
        .join(item_ids, "doc_id", "left")
        .select(
            "doc_id",
            *(coalesce(name, lit(0)).alias(name) for name in ("n_words", "n_hit")),
            *(coalesce(name, array()).alias(name) for name in ("spans", "item_ids")),
            col("n_hit").isNotNull().alias("contaminated"),
        )
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Drop the documents flagged by ``find_contamination``, preserving all columns."""
    return drop_rejected(
        documents,
        find_contamination(documents, benchmark, window, slop).where("contaminated"),
    )


def _build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return each item's distinct n-grams. Identical n-grams across items share a ``phrase_id`` and are searched once."""
    items = benchmark.select(
        "item_id", extract_terms(col("text")).alias("words")
    ).where(size("words") > 0)
    starts = sequence(lit(1), greatest(size("words") - window + 1, lit(1)))
    terms = explode(
        transform(starts, lambda start: F.slice("words", start, window))
    ).alias("terms")
    return (
        items.select("item_id", terms)
        .distinct()
        .withColumn("phrase_id", array_join("terms", " "))
    )


def _merge_match_spans(matches: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent match spans within each document."""
    doc_window = Window.partitionBy("doc_id").orderBy("first", "last")
    prev_max_end = F.max("last").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        matches.select("doc_id", "first", "last")
        .distinct()
        .withColumn("after_gap", col("first") > prev_max_end + 1)
        .withColumn("span", count_if("after_gap").over(doc_window))
        .groupBy("doc_id", "span")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .groupBy("doc_id")
        .agg(
            F.sum(col("last") - col("first") + 1).alias("n_hit"),
            sort_array(collect_list(struct("first", "last"))).alias("spans"),
        )
    )
