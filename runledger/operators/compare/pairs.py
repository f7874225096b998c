"""Build comparison pairs and join run data to them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_distinct, col, explode

from runledger.schemas import PROTOCOLS, TABLES
from runledger.sources.tables import create_local_df


def create_pairs_df(spark: SparkSession, pairs: Sequence[Sequence[str]]) -> DataFrame:
    """Create a pairs DataFrame from (protocol, baseline, candidate) tuples, with IDs starting at 1."""
    if unknown_protocols := {protocol for protocol, _, _ in pairs} - set(PROTOCOLS):
        raise ValueError(
            f"The protocol must be one of {PROTOCOLS}, got {sorted(unknown_protocols)}."
        )
    return create_local_df(
        spark,
        [(pair_id, *pair) for pair_id, pair in enumerate(pairs, start=1)],
        TABLES["run_pairs"],
    )


def create_single_pair_df(
    spark: SparkSession, protocol: str, run_a: str, run_b: str
) -> DataFrame:
    return create_pairs_df(spark, [(protocol, run_a, run_b)])


def collect_compared_run_ids(pairs: DataFrame) -> list[str]:
    """Collect the distinct run IDs in ``pairs`` for scan pruning.

    Collecting is safe because pairs are configuration and don't grow with the archive.
    """
    return sorted(
        {run_id for pair in pairs.select("run_a", "run_b").collect() for run_id in pair}
    )


def of_protocol(pairs: DataFrame, protocol: str) -> DataFrame:
    return pairs.where(col("protocol") == protocol)


def members(pairs: DataFrame) -> DataFrame:
    """Return each pair's distinct runs with ``is_a`` and ``is_b`` flags. Both are true for a self-comparison."""
    runs = pairs.withColumn("run_id", explode(array_distinct(array("run_a", "run_b"))))
    return runs.select(
        "pair_id",
        "protocol",
        "run_id",
        (col("run_id") == col("run_a")).alias("is_a"),
        (col("run_id") == col("run_b")).alias("is_b"),
    )


def join_pairs(df: DataFrame, pairs: DataFrame) -> DataFrame:
    """Join each row to every pair that includes its run, adding ``pair_id``, ``is_a`` and ``is_b``."""
    return df.join(members(pairs), _get_run_join_keys(df))


def join_pair_side(
    df: DataFrame, pairs: DataFrame, side: str, columns_to_suffix: Sequence[str] = ()
) -> DataFrame:
    """Return the rows for side ``a`` or ``b`` of each pair, with ``pair_id``.

    Appends ``_a`` or ``_b`` to the names in ``columns_to_suffix``.
    """
    join_keys = _get_run_join_keys(df)
    side_runs = pairs.withColumnRenamed(f"run_{side}", "run_id").select(
        "pair_id", *join_keys
    )
    return (
        df.join(side_runs, join_keys)
        .drop(*join_keys)
        .withColumnsRenamed({name: f"{name}_{side}" for name in columns_to_suffix})
    )


def _get_run_join_keys(df: DataFrame) -> list[str]:
    """Return the run join keys. If ``df`` has no ``protocol`` column, the caller must filter the pairs by protocol."""
    return ["protocol", "run_id"] if "protocol" in df.columns else ["run_id"]
