"""Row numbering and running aggregates that avoid processing a whole group in one task.

A plain window sends each group to a single task. Here each group is split into ordered *blocks*. Blocks are
scanned in parallel, and the group-level window only processes one summary row per block.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    greatest,
    monotonically_increasing_id,
    shiftright,
    sort_array,
    spark_partition_id,
    struct,
)

from runledger.schemas import INT, LONG, build_schema
from runledger.scratch import checkpoint, stage
from runledger.sources.tables import create_local_df

Order = Sequence[Column | str]

BLOCK_BITS = 16


def position_to_block(position: Column | str, bits: int = BLOCK_BITS) -> Column:
    """Map an integer position, such as a line number or timestamp, to a block of ``2 ** bits`` positions."""
    return shiftright(position, bits)


def sort_globally(rows: DataFrame, order: Order) -> DataFrame:
    """Range-partition rows into similarly sized partitions and sort within each one."""
    return rows.repartitionByRange(*order).sortWithinPartitions(*order)


def with_sorted_blocks(
    rows: DataFrame, order: Order, output_col: str = "block"
) -> DataFrame:
    """Add ascending block numbers for a sort key with no numeric position, such as a string.

    Range boundaries are sampled and vary between evaluations, so checkpoint the result if it is read twice.
    """
    return sort_globally(rows, order).withColumn(
        output_col, position_to_block(monotonically_increasing_id())
    )


def running_sum(
    rows: DataFrame,
    values: Mapping[str, Column],
    *,
    by: Sequence[str],
    order: Order,
    block: Column,
) -> DataFrame:
    """Add inclusive running sums per group. ``block`` must be non-decreasing when sorted by ``order``."""

    def null_safe_add(offset: Column, local_sum: Column) -> Column:
        return coalesce(offset + local_sum, offset, local_sum)

    return _scan(rows, values, by, order, block, F.sum, null_safe_add)


def running_max(
    rows: DataFrame,
    values: Mapping[str, Column],
    *,
    by: Sequence[str],
    order: Order,
    block: Column,
) -> DataFrame:
    """Add inclusive running maxima per group. ``block`` must be non-decreasing when sorted by ``order``."""
    return _scan(rows, values, by, order, block, F.max, greatest)


def _scan(
    rows: DataFrame,
    values: Mapping[str, Column],
    by: Sequence[str],
    order: Order,
    block: Column,
    aggregate: Callable[[Column | str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    # A single struct key makes the join null-safe and lets the join and the window share a shuffle.
    keyed = rows.withColumn("_block", struct(*by, block.alias("_number")))
    totals = keyed.groupBy("_block").agg(
        *(aggregate(value).alias(name) for name, value in values.items())
    )
    preceding_blocks = (
        Window.partitionBy(*(col("_block")[key] for key in by))
        .orderBy("_block._number")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_aggs = struct(
        *(aggregate(name).over(preceding_blocks).alias(name) for name in values)
    )
    running_window = (
        Window.partitionBy("_block")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_aggs = {
        name: combine(col("_carried")[name], aggregate(value).over(running_window))
        for name, value in values.items()
    }
    joined = keyed.join(
        totals.select("_block", prefix_aggs.alias("_carried")), "_block"
    )
    return joined.withColumns(running_aggs).drop("_block", "_carried")


def running_sum_by_group(
    rows: DataFrame, output_col: str, value: Column, by: Sequence[str], order: Order
) -> DataFrame:
    """Apply ``running_sum`` for a sort key with no numeric position. A ``value`` of 1 numbers each group's rows."""
    blocks = checkpoint(with_sorted_blocks(rows, [*by, *order], "_sorted"))
    return running_sum(
        blocks, {output_col: value}, by=by, order=order, block=col("_sorted")
    ).drop("_sorted")


def number_rows(
    rows: DataFrame, output_col: str, order: Order = (), start: int = 1
) -> DataFrame:
    """Assign consecutive row numbers by ``order``, or in the existing row order if none is given.

    The rows are materialized once, eagerly, so their numbers are stable across task retries.
    """
    ordered = sort_globally(rows, order) if order else rows
    id_columns = {
        "_partition": spark_partition_id(),
        "_id": monotonically_increasing_id(),
    }
    indexed = checkpoint(ordered.withColumns(id_columns))
    partition_stats = sorted(
        indexed.groupBy("_partition").agg(F.min("_id"), count("*")).collect()
    )
    first_numbers = accumulate((size for _, _, size in partition_stats), initial=start)
    offsets = {
        partition: number - first_id
        for (partition, first_id, _), number in zip(partition_stats, first_numbers)
    }
    return _add_partition_offsets(
        indexed.withColumnRenamed("_id", output_col), output_col, offsets
    )


def compute_block_offsets(staged: DataFrame, by: str, block: str) -> DataFrame:
    """Return each staged block's ``size`` and the offset that ``number_staged_rows`` adds to ``id``."""
    blocks = staged.groupBy(by, block).agg(
        F.min("id").alias("first_id"), count("*").alias("size")
    )
    rows_before = F.sum("size").over(Window.partitionBy(by).orderBy(block)) - col(
        "size"
    )
    # Stage the result (one row per block) so the planner knows its size when deciding whether to broadcast it.
    return stage(
        blocks.select(
            by, block, "size", (rows_before + 1 - col("first_id")).alias("_shift")
        )
    )


def number_staged_rows(
    staged: DataFrame,
    output_col: str,
    by: str,
    block: str,
    block_offsets: DataFrame | None = None,
) -> DataFrame:
    """Number each group's rows from 1 using their staged ``id``, without shuffling them.

    IDs must be consecutive within a block, as ``monotonically_increasing_id`` values are within a task.
    """
    offsets = (
        compute_block_offsets(staged, by, block)
        if block_offsets is None
        else block_offsets
    ).drop("size")
    numbered = staged.join(offsets, [by, block]).withColumn(
        output_col, col("id") + col("_shift")
    )
    return numbered.drop(block, "id", "_shift")


def global_running_sum(
    rows: DataFrame, output_col: str, value: Column, order: Order
) -> DataFrame:
    """Add a table-wide running sum of a non-null integer, using range partitions as blocks."""
    partitioned = checkpoint(
        rows.repartitionByRange(*order).withColumn("_partition", spark_partition_id())
    )
    totals = dict(sorted(partitioned.groupBy("_partition").agg(F.sum(value)).collect()))
    running_window = (
        Window.partitionBy("_partition")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offsets = dict(zip(totals, accumulate(totals.values(), initial=0)))
    return _add_partition_offsets(
        partitioned.withColumn(output_col, F.sum(value).over(running_window)),
        output_col,
        offsets,
    )


def _add_partition_offsets(
    partitioned: DataFrame, col_name: str, offsets: Mapping[int, int]
) -> DataFrame:
    """Add each partition's offset to a column. Only one row per partition is broadcast, regardless of its size."""
    offsets_df = create_local_df(
        partitioned.sparkSession,
        offsets.items(),
        build_schema(_partition=INT, _shift=LONG),
    )
    joined = partitioned.join(broadcast(offsets_df), "_partition")
    return joined.withColumn(col_name, col(col_name) + col("_shift")).drop(
        "_partition", "_shift"
    )


def concat_ordered(text: Column | str, order: Sequence[str], separator: str) -> Column:
    """Concatenate a group's strings sorted by ``order``. For large groups, aggregate per block, then across blocks."""
    value = col(text) if isinstance(text, str) else text
    return array_join(
        sort_array(collect_list(struct(*order, value.alias("_text"))))["_text"],
        separator,
    )
