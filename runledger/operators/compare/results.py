"""Differences between the results of two runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    bool_or,
    col,
    count,
    count_if,
    explode,
    lit,
    min_by,
    posexplode,
    when,
)

from runledger.functions import xmla
from runledger.operators.compare.pairs import (
    join_pairs,
    members,
    of_protocol,
    join_pair_side,
)
from runledger.operators.relational import (
    join_group_summary,
    greatest_per_key,
    union_all,
)
from runledger.schemas import REDACTED, SQL, XMLA
from runledger.scratch import stage


def _find_unmatched_hashes(paired: DataFrame, hash_column: str) -> DataFrame:
    """The hashes that only one run of a pair has, with ``in_a`` and ``in_b``. A null hash matches nothing."""
    return (
        paired.groupBy("pair_id", hash_column)
        .agg(bool_or("is_a").alias("in_a"), bool_or("is_b").alias("in_b"))
        .where((col("in_a") != col("in_b")) | col(hash_column).isNull())
    )


def find_unmatched_row_hashes(details: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per SQL pair, each ``row_hash`` that only one run has, with that ``run_id``."""
    pairs = of_protocol(pairs, SQL)
    hashes = _find_unmatched_hashes(
        join_pairs(details.select("run_id", "row_hash"), pairs), "row_hash"
    )
    holders = array(when(col("in_a"), col("run_a")), when(col("in_b"), col("run_b")))
    return hashes.join(pairs, "pair_id").select(
        "pair_id",
        explode(array_distinct(array_compact(holders))).alias("run_id"),
        "row_hash",
    )


def diff_rows(details: DataFrame, pairs: DataFrame) -> DataFrame:
    """The distinct SQL result rows whose hash occurs nowhere in the other run.

    Hashes are compared across all queries, so reordered, duplicated and moved rows go unnoticed;
    ``row_diff_strict`` finds the last two.
    """
    return (
        join_group_summary(
            details, find_unmatched_row_hashes(details, pairs), ["run_id", "row_hash"]
        )
        .withColumnRenamed("model", "model_name")
        .select(
            "pair_id",
            "model_name",
            "query_name",
            "query_hash",
            "status",
            "session_id",
            "rownumber",
            "row_hash",
        )
        .distinct()
    )


def diff_rows_strict(details: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per query, the row hashes that occur more often in one run, and the ``side`` that has more."""
    row = ("model", "query_hash", "row_hash")
    counted = details.select("run_id", "run_key", "rownumber", *row).distinct()
    return (
        join_pairs(counted, of_protocol(pairs, SQL))
        .groupBy("pair_id", *row)
        .agg(count_if("is_a").alias("count_a"), count_if("is_b").alias("count_b"))
        .where(col("count_a") != col("count_b"))
        .withColumn("side", when(col("count_a") > col("count_b"), "A").otherwise("B"))
    )


def _has_body_hash() -> Column:
    return col("body_hash") != REDACTED


def detect_redaction(responses: DataFrame, pairs: DataFrame) -> DataFrame:
    """For every stored or compared XMLA run, whether it is ``redacted``: it has no usable body hash at all."""
    stored = responses.select(
        "run_id", lit(1).alias("stored"), _has_body_hash().alias("usable")
    )
    return (
        union_all([stored, members(of_protocol(pairs, XMLA)).select("run_id")])
        .groupBy("run_id")
        .agg(count("stored").alias("responses"), count_if("usable").alias("usable"))
        .withColumn("redacted", col("usable") == 0)
    )


def diff_responses(responses: DataFrame, pairs: DataFrame) -> DataFrame:
    """The distinct XMLA responses whose hash occurs nowhere in the other run.

    Body hashes are compared unless the baseline is redacted, in which case whole-response hashes are.
    """
    pairs = of_protocol(pairs, XMLA)
    kinds = join_pair_side(detect_redaction(responses, pairs), pairs, "a").select(
        "pair_id",
        when(col("redacted"), "response").otherwise("body").alias("hash_kind"),
    )
    compared_hash = when(col("hash_kind") == "body", col("body_hash")).otherwise(
        col("response_hash")
    )
    # Staged, the few rows per pair have a known size, and the responses aren't shuffled to meet them.
    roles = stage(members(pairs).join(kinds, "pair_id"))
    paired = responses.join(roles, "run_id").withColumn("compared_hash", compared_hash)
    return (
        join_group_summary(
            paired,
            _find_unmatched_hashes(paired, "compared_hash"),
            ["pair_id", "compared_hash"],
        )
        .withColumnRenamed("model", "model_name")
        .select(
            "pair_id",
            "hash_kind",
            "model_name",
            "query_name",
            "source_query_id",
            "query_hash",
            "status",
            "compared_hash",
        )
        .distinct()
    )


def diff_response_cells(responses: DataFrame, pairs: DataFrame) -> DataFrame:
    """The cells that differ between the last unredacted responses that two runs got for a query."""
    query = ["model", "query_hash"]
    readable = responses.where(col("response") != REDACTED).dropna(subset=query)
    latest = greatest_per_key(
        readable.select("run_id", *query, "run_key", "response"),
        ["run_id", *query],
        ["run_key"],
    )
    a, b = (
        join_pair_side(
            latest.drop("run_key"), of_protocol(pairs, XMLA), side, ["response"]
        )
        for side in "ab"
    )
    cells = (
        a.join(b, ["pair_id", *query])
        .where(col("response_a") != col("response_b"))
        .unpivot(["pair_id", *query], ["response_a", "response_b"], "side", "response")
        .select(
            "pair_id",
            *query,
            "side",
            posexplode(xmla.extract_cells(col("response"))).alias("place", "cell"),
        )
    )

    def first_value(side: str) -> Column:
        place = when(col("side") == f"response_{side}", col("place"))
        return min_by(xmla.cell_value(col("cell")), place).alias(f"value_{side}")

    return (
        cells.groupBy(
            "pair_id", *query, xmla.cell_ordinal(col("cell")).alias("cell_ordinal")
        )
        .agg(first_value("a"), first_value("b"))
        .where(~col("value_a").eqNullSafe(col("value_b")))
    )
