"""Streaming comparison of an in-progress candidate run against its completed baseline.

Neither job uses a watermark, so no rows are dropped as late. The only streaming state is one key per emitted alert.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bool_or,
    call_function,
    col,
    count_distinct,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from runledger.functions.numbers import is_slower_by
from runledger.operators.compare.latency import (
    DEFAULT_THRESHOLD_PCT,
    compute_baseline_medians,
)
from runledger.operators.compare.pairs import collect_compared_run_ids, of_protocol
from runledger.operators.relational import join_group_summary
from runledger.schemas import (
    FAILED,
    BOOLEAN,
    TIMESTAMP,
    LONG,
    SQL,
    SUCCEEDED,
    TEXT,
    build_schema,
)
from runledger.scratch import scratch_scope, stage
from runledger.sources.runs import RUN_KEY_COLUMNS, read_runs
from runledger.sources.tables import table_path
from runledger.streaming.incremental_table import IncrementalTable
from runledger.streaming.lookup_table import LookupTable
from runledger.streaming.runner import (
    StreamOptions,
    read_header_stream,
    start,
    read_table_stream,
)

# Stateful streams get no AQE skew handling, so salt the join key to spread a hot query over this many tasks.
_NUM_SALT_BUCKETS = 16

_ALERT_SCHEMA = build_schema(
    pair_id=LONG,
    run_key=TEXT,
    ts=TIMESTAMP,
    model=TEXT,
    query_hash=TEXT,
    alert=TEXT,
    duration_ms=LONG,
    baseline_ms=LONG,
)
# Each execution's row numbers are stored as bitmasks, 64 per word. Masks merge by OR, so duplicate rows count once.
_DRIFT_KEY_SCHEMA = build_schema(
    pair_id=LONG, query_hash=TEXT, run_key=TEXT, word=LONG, in_baseline=BOOLEAN
)
_DRIFT_SCHEMA = build_schema(_DRIFT_KEY_SCHEMA, arrived=LONG, unseen=LONG)


def read_alerts(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.schema(_ALERT_SCHEMA).parquet(table_path(output, "alerts"))


def start_regression_alerts(
    spark: SparkSession,
    folder: str,
    pairs: DataFrame,
    output: str,
    pace: StreamOptions = StreamOptions(),
    threshold: float = DEFAULT_THRESHOLD_PCT,
) -> StreamingQuery:
    """Append an alert for each candidate execution that fails or is ``threshold`` percent slower than its baseline.

    Queries without a successful baseline execution produce no alerts.
    """
    candidates_df = pairs.select("pair_id", "protocol", col("run_b").alias("run_id"))
    medians_df = compute_baseline_medians(
        read_runs(spark, folder, collect_compared_run_ids(pairs)), pairs
    )
    salts = explode(sequence(lit(0), lit(_NUM_SALT_BUCKETS - 1)))
    baseline_df = stage(
        medians_df.join(candidates_df, "pair_id").withColumn("salt", salts)
    )

    status = col("status")
    is_slower = (status == SUCCEEDED) & is_slower_by(
        col("baseline_ms"), col("duration_ms"), threshold
    )
    alerts_df = (
        read_header_stream(
            spark,
            folder,
            replace(pace, lateness=None),
            "model",
            "query_hash",
            "status",
            "duration_ms",
        )
        .withColumn("salt", pmod(F.hash("run_key"), lit(_NUM_SALT_BUCKETS)))
        .join(baseline_df, [*RUN_KEY_COLUMNS, "model", "query_hash", "salt"])
        .withColumn("alert", when(status == FAILED, FAILED).when(is_slower, "SLOWER"))
        .where(col("alert").isNotNull())
        .select(*_ALERT_SCHEMA.names)
        .dropDuplicates(["pair_id", "run_key"])
    )
    writer = alerts_df.writeStream.format("parquet").option(
        "path", table_path(output, "alerts")
    )
    return start(spark, writer, output, "alerts", pace)


def _drift_table(spark: SparkSession, output: str) -> IncrementalTable:
    def merge_masks(masks_df: DataFrame) -> DataFrame:
        return masks_df.groupBy(*_DRIFT_KEY_SCHEMA.names).agg(
            *(bit_or(name).alias(name) for name in ("arrived", "unseen"))
        )

    return IncrementalTable(spark, f"{output}/result_drift", _DRIFT_SCHEMA, merge_masks)


def read_drift(spark: SparkSession, output: str) -> DataFrame:
    """Count rows received, rows absent from the baseline and affected executions, per pair and candidate query."""
    return (
        _drift_table(spark, output)
        .read()
        .groupBy("pair_id", "query_hash")
        .agg(
            F.sum(bit_count("arrived")).alias("rows_seen"),
            F.sum(bit_count("unseen")).alias("unseen_rows"),
            count_distinct(when(col("unseen") != 0, col("run_key"))).alias(
                "executions_hit"
            ),
            bool_or("in_baseline").alias("in_baseline"),
        )
    )


def start_result_drift(
    spark: SparkSession,
    folder: str,
    pairs: DataFrame,
    output: str,
    pace: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Start a stream that updates the ``read_drift`` table from the SQL candidates' result rows."""
    pairs = of_protocol(pairs, SQL)
    hash_cols = ["query_hash", "row_hash"]
    details_df = read_runs(spark, folder, collect_compared_run_ids(pairs)).sql_details
    baseline_df = (
        details_df.select(col("run_id").alias("run_a"), *hash_cols)
        .dropna()
        .join(pairs, "run_a", "left_semi")
    )
    baseline_lookup = LookupTable(baseline_df.distinct(), ["run_a", "query_hash"])
    table = _drift_table(spark, output)

    @scratch_scope(spark)
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Read the batch back in the caller's session so that its joins use AQE, which splits skewed keys.
        candidate_df = stage(batch_df, spark).join(pairs, "run_b")
        baseline_rows_df = baseline_lookup.near(candidate_df)
        baseline_queries_df = baseline_rows_df.drop("row_hash").distinct()
        word_index = shiftright("rownumber", 6)
        bit_offset = pmod("rownumber", lit(64)).cast("int")
        bit = call_function("shiftleft", lit(1).cast("long"), bit_offset)
        masks_df = (
            join_group_summary(
                candidate_df,
                _match_baseline_rows(baseline_rows_df, candidate_df, "seen"),
                baseline_rows_df.columns,
                "left",
            )
            .groupBy(
                "pair_id", "run_a", "query_hash", "run_key", word_index.alias("word")
            )
            .agg(
                bit_or(bit).alias("arrived"),
                bit_or(when(col("seen"), 0).otherwise(bit)).alias("unseen"),
            )
        )
        masks_df = join_group_summary(
            masks_df,
            _match_baseline_rows(baseline_queries_df, candidate_df, "in_baseline"),
            baseline_queries_df.columns,
            "left",
        )
        table.upsert(masks_df.fillna({"in_baseline": False}), batch_id)

    stream_df = (
        read_table_stream(spark, folder, "sql_details", pace)
        .select(col("run_id").alias("run_b"), "run_key", "rownumber", *hash_cols)
        .dropna()
        .join(pairs, "run_b", "left_semi")
    )
    return start(
        spark,
        stream_df.writeStream.foreachBatch(process_batch),
        output,
        "result_drift",
        pace,
    )


def _match_baseline_rows(
    baseline_df: DataFrame, batch_df: DataFrame, flag_col: str
) -> DataFrame:
    """Semi-join the baseline to the batch and set ``flag_col``. Avoids shuffling the baseline for a small batch."""
    matched_df = baseline_df.join(
        batch_df.select(*baseline_df.columns).distinct(),
        baseline_df.columns,
        "left_semi",
    )
    return matched_df.withColumn(flag_col, lit(True))
