"""Count concurrent intervals with a sweep-line algorithm, avoiding a self-join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct

from runledger.operators.ordered import (
    BLOCK_BITS,
    position_to_block,
    running_sum,
    global_running_sum,
)


def count_active_intervals(
    intervals: DataFrame,
    by: Sequence[str],
    probes: DataFrame | None = None,
    block_bits: int = BLOCK_BITS,
) -> DataFrame:
    """Count the ``active`` intervals per group at each time ``at`` when an interval starts or ends.

    Intervals are half-open integer ranges ``[start, end)`` and are ignored unless ``start < end``. ``probes``
    provides additional times to report. The running sum is computed in parallel over time blocks.
    """
    endpoints = array(
        struct(col("start").alias("at"), lit(1).alias("change")),
        struct(col("end").alias("at"), lit(-1).alias("change")),
    )
    deltas = intervals.where(col("start") < col("end")).select(*by, inline(endpoints))
    if probes is not None:
        deltas = deltas.unionByName(probes.select(*by, "at", lit(0).alias("change")))
    net_deltas = deltas.groupBy(*by, "at").agg(F.sum("change").alias("change"))
    if by:
        active_counts = running_sum(
            net_deltas,
            {"active": col("change")},
            by=by,
            order=["at"],
            block=position_to_block("at", block_bits),
        )
    else:
        active_counts = global_running_sum(
            net_deltas, "active", col("change"), order=["at"]
        )
    return active_counts.drop("change")
