"""Relational helpers shared by the other operators."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    inline,
    least,
    lit,
    max_by,
    octet_length,
    sequence,
    struct,
)

_COPIES_PER_CHUNK = 65_536
_PARTITION_BYTES = 48 * 2**20
_FIELD_BYTES = 12


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def join_group_summary(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join per-group aggregates back to rows. Keys are compared null-safely, as in ``groupBy``.

    Adaptive query execution splits skewed partitions only if both join inputs come directly from a shuffle,
    which is not the case in a plain join to an aggregate on the same keys. A null-safe join hashes its keys
    differently, so the summary is reshuffled and skew join optimization applies.
    """
    key_aliases = {key: f"_summary_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(
        summary.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())


def greatest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return each group's last row by ``order`` (nulls first), using partial aggregation before the shuffle."""
    value_cols = [name for name in rows.columns if name not in keys]
    max_row = max_by(struct(*value_cols), struct(*order)).alias("_winner")
    return rows.groupBy(*keys).agg(max_row).select(*keys, "_winner.*")


def repeat_rows(rows: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, splitting large counts across tasks."""
    count = col(count_col)
    chunk_starts = sequence(
        lit(1).cast("long"), count, lit(_COPIES_PER_CHUNK).cast("long")
    )
    chunks = rows.where(count > 0).withColumn("_first", explode(chunk_starts))
    copy_indices = sequence(
        "_first", least(col("_first") + (_COPIES_PER_CHUNK - 1), count)
    )
    return (
        chunks.repartition(*chunks.columns)
        .withColumn("_copy", explode(copy_indices))
        .drop("_first", "_copy", count_col)
    )


def estimate_partition_count(*dfs: DataFrame) -> int:
    """Estimate the partition count needed to use every core and fit each partition in memory.

    This scans the rows, because file and shuffle sizes are poor predictors of in-memory size.
    """

    def estimate_row_sizes(rows: DataFrame) -> DataFrame:
        string_bytes = (
            coalesce(octet_length(name), lit(0))
            for name, dtype in rows.dtypes
            if dtype == "string"
        )
        return rows.select(
            sum(string_bytes, lit(_FIELD_BYTES * len(rows.columns)).cast("long")).alias(
                "bytes"
            )
        )

    (total_bytes,) = union_all(map(estimate_row_sizes, dfs)).agg(F.sum("bytes")).first()
    return max(
        dfs[0].sparkSession.sparkContext.defaultParallelism,
        math.ceil((total_bytes or 0) / _PARTITION_BYTES),
    )


def with_columns_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, evaluating each only once per row.

    Catalyst inlines a projected expression into every downstream filter that references it. Generator output
    is never inlined, so the columns are wrapped in a single-row generator.
    """
    packed = struct(*(value.alias(name) for name, value in columns.items()))
    return rows.select(
        *(name for name in rows.columns if name not in columns), inline(array(packed))
    )


def zero_if_null(*col_names: str) -> dict[str, Column]:
    """Return a ``withColumns`` mapping that replaces nulls with 0, e.g. for counts after an outer join."""
    return {name: coalesce(name, lit(0)) for name in col_names}
