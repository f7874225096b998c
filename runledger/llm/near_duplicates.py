"""Near-duplicate detection using MinHash LSH buckets and star-graph candidate edges.

1. Documents with identical shingle sets are deduplicated first, so a million copies count as one bucket member.
2. Each member of a bucket is compared only with the bucket's centre: ``m - 1`` edges rather than ``m ** 2 / 2``.
3. A star graph can miss an edge between two members that are not similar to its centre. Buckets that still span several
   groups therefore get an exact search, which only pairs documents from different groups that share a rare shingle.

Every edge is verified against the full shingle sets. Buckets are never capped or collected in a single task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    row_number,
    struct,
)

from runledger.llm.minhash import compute_shingle_sets, compute_sketches
from runledger.llm.steps import (
    keeps_only_result,
    lookup,
    deduplicate_by_id,
    store,
    drop_rejected,
)
from runledger.operators.components import connected_components


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingling, similarity threshold and LSH banding settings.

    Two documents match if their sets of ``words``-word shingles have a Jaccard similarity of at least ``percent``.
    A pair with similarity ``s`` shares no bucket with a probability of about ``(1 - s ** band_rows) ** bands``: with
    the default bands, 6e-5 at 0.8 and 3e-7 at 0.85. Lower thresholds need fewer rows per band.
    """

    words: int = 5
    percent: int = 80
    bands: int = 32
    band_rows: int = 6

    def __post_init__(self) -> None:
        if (
            min(self.words, self.bands, self.band_rows) < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError(
                f"Sizes must be positive and the percentage at most 100: {self}."
            )

    def reached(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Check, in exact arithmetic, whether two sets sharing ``overlap`` shingles meet the Jaccard threshold."""
        overlap = overlap.cast("long")
        return 100 * overlap >= self.percent * (size + other_size - overlap)


@keeps_only_result
def group_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each document's ``n_shingles``, ``component_id`` (the smallest id in its group) and ``kept`` flag.

    Text is split on ASCII whitespace, with ASCII letters lowercased. A text shorter than the shingle size yields one
    shingle. A text that is null or has no words has no shingles and matches nothing, not even other empty texts.
    """
    documents = deduplicate_by_id(documents.select("doc_id", "text"))
    sketches = store(
        compute_sketches(
            documents, similarity.words, similarity.bands, similarity.band_rows
        )
    )
    non_empty = sketches.where(col("n_shingles") > 0)
    canonical_ids = non_empty.groupBy("set_digest").agg(
        F.min("doc_id").alias("original"), count("*").alias("copies")
    )
    duplicates = lookup(
        non_empty, store(canonical_ids.where(col("copies") > 1)), "set_digest"
    ).select("doc_id", "original")
    duplicates = store(duplicates.where(col("doc_id") != col("original")))

    members = store(
        _find_shared_buckets(
            lookup(non_empty, duplicates.select("doc_id"), "doc_id", "left_anti")
        )
    )
    candidates = lookup(
        documents, store(members.select("doc_id").distinct()), "doc_id", "left_semi"
    )
    components = _find_connected_components(
        _build_star_edges(members),
        store(compute_shingle_sets(candidates, similarity.words)),
        similarity,
    )

    df = lookup(sketches.select("doc_id", "n_shingles"), duplicates, "doc_id", "left")
    df = _relabel_components(
        df.withColumn("component_id", coalesce("original", "doc_id")), *components
    )
    return df.select(
        "doc_id",
        "n_shingles",
        "component_id",
        (col("doc_id") == col("component_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, preserving all columns."""
    return drop_rejected(
        documents, group_near_duplicates(documents, similarity).where(~col("kept"))
    )


def _find_shared_buckets(sketches: DataFrame) -> DataFrame:
    """Return the members of multi-document buckets, each with its ``neighbours`` count across all of its buckets."""
    members = sketches.select(
        "doc_id", "n_shingles", explode("buckets").alias("bucket")
    )
    shared_buckets = (
        members.groupBy("bucket")
        .agg(count("*").alias("members"))
        .where(col("members") > 1)
    )
    neighbours = F.sum(col("members") - 1).over(Window.partitionBy("doc_id"))
    return lookup(members, store(shared_buckets), "bucket").withColumn(
        "neighbours", neighbours
    )


def _build_star_edges(members: DataFrame) -> DataFrame:
    """Pair each bucket's ``centre`` with all other members of the bucket.

    The centre is the member with the most neighbours. Among edited copies this is the original text, which is more
    similar to each copy than the copies are to one another.
    """
    centre = F.min(struct(-col("neighbours"), "doc_id", "n_shingles"))
    centres = members.groupBy("bucket").agg(centre.alias("centre"))
    return lookup(members, store(centres), "bucket").where(
        col("doc_id") != col("centre.doc_id")
    )


def _find_connected_components(
    star_edges: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> list[DataFrame]:
    """Return two mappings: the components of the verified star edges, then the merges found by the exact search."""
    sizes = col("n_shingles"), col("centre.n_shingles")
    star_pairs = star_edges.where(similarity.reached(least(*sizes), *sizes))
    star_pairs = star_pairs.select(
        col("doc_id").alias("a"), col("centre.doc_id").alias("b")
    ).distinct()
    components = store(
        connected_components(
            store(_verify_candidate_pairs(star_pairs, shingle_sets, similarity))
        )
    )

    star_edges = star_edges.where(col("members") > 2).select(
        "bucket", "doc_id", col("doc_id").alias("component_id")
    )
    star_edges = _relabel_components(star_edges, components)
    multi_group_buckets = store(
        star_edges.groupBy("bucket")
        .agg(_has_multiple_groups().alias("divided"))
        .where("divided")
    )
    unresolved_docs = store(
        lookup(star_edges, multi_group_buckets, "bucket")
        .select("doc_id", "component_id")
        .distinct()
    )
    pairs = _find_cross_group_candidates(
        lookup(shingle_sets, unresolved_docs, "doc_id"), similarity
    )
    group_edges = _verify_candidate_pairs(pairs, shingle_sets, similarity).select(
        col("group_a").alias("a"), col("group_b").alias("b")
    )
    return [components, store(connected_components(store(group_edges)))]


def _find_cross_group_candidates(
    shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return a superset of the similar document pairs across groups, using prefix filtering (Xiao et al., 2008).

    Shingles are ordered from rare to frequent. The overlap of two sets is bounded by the ``reach`` of their first
    shared shingle: the number of shingles from that one onwards. Only a short prefix of each set has enough reach, and
    boilerplate shared by many documents sorts last. Each document is checked against a group's similarity upper bound
    before being joined to the group's members.
    """
    size, max_overlap = col("size"), col("reach")
    shingles = shingle_sets.select(
        "doc_id",
        "component_id",
        "shingles",
        F.size("shingles").cast("long").alias("size"),
    )
    shingles = shingles.select(
        "doc_id", "component_id", "size", explode("shingles").alias("shingle")
    )
    frequencies = shingles.groupBy("shingle").agg(
        count("*").alias("frequency"), _has_multiple_groups().alias("shared")
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(
        desc("frequency"), "shingle"
    )
    shared_shingles = lookup(shingles, store(frequencies.where("shared")), "shingle")
    ranked = shared_shingles.withColumn("reach", row_number().over(frequency_window))
    prefixes = store(
        ranked.where(similarity.reached(max_overlap, max_overlap, size)).drop(
            "frequency", "shared"
        )
    )

    def rename_for_join(df: DataFrame, side: str) -> DataFrame:
        renames = {
            "doc_id": side,
            "component_id": f"group_{side}",
            "size": f"size_{side}",
            "reach": f"reach_{side}",
        }
        return df.withColumnsRenamed(renames)

    larger = rename_for_join(prefixes, "a")
    smaller = rename_for_join(
        prefixes.where(similarity.reached(max_overlap, size, size)), "b"
    )
    group_bounds = smaller.groupBy("shingle", "group_b").agg(
        F.min("size_b").alias("size_b"), F.max("reach_b").alias("reach_b")
    )
    is_candidate = (
        (col("group_a") != col("group_b"))
        & (array("size_a", "group_a") > array("size_b", "group_b"))
        & similarity.reached(least("reach_a", "reach_b"), col("size_a"), col("size_b"))
    )
    candidate_groups = (
        larger.join(group_bounds, "shingle")
        .where(is_candidate)
        .drop("size_b", "reach_b")
    )
    pairs = candidate_groups.join(smaller, ["shingle", "group_b"]).where(is_candidate)
    return pairs.select("a", "b", "group_a", "group_b").distinct()


def _verify_candidate_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep the pairs whose full shingle sets meet the similarity threshold.

    ``b`` may be a skewed key, so it is joined last, when partition sizes reflect the real size of its rows.
    """
    for side in "ab":
        pairs = pairs.join(
            shingle_sets.select(
                col("doc_id").alias(side), col("shingles").alias(f"set_{side}")
            ),
            side,
        )
    overlap = F.size(array_intersect("set_a", "set_b"))
    return pairs.where(
        similarity.reached(overlap, F.size("set_a"), F.size("set_b"))
    ).drop("set_a", "set_b")


def _relabel_components(df: DataFrame, *mappings: DataFrame) -> DataFrame:
    """Update ``component_id`` by applying each node-to-component mapping in order."""
    for mapping in mappings:
        df = lookup(
            df,
            mapping.withColumnRenamed("node", "component_id"),
            "component_id",
            "left",
        )
        df = df.withColumn("component_id", coalesce("component", "component_id")).drop(
            "component"
        )
    return df


def _has_multiple_groups() -> Column:
    return F.min("component_id") != F.max("component_id")
