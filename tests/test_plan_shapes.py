"""Tests for the physical plan properties that jobs need to scale to a large, skewed archive."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import col, lit, md5, when

from runledger.jobs.workloads import bucket_history
from runledger.operators.compare.latency import (
    count_latency_changes,
    find_session_latency_changes,
)
from runledger.operators.compare.pairs import create_single_pair_df
from runledger.operators.compare.statuses import diff_statuses
from runledger.operators.compare.verdict import build_regression_verdict
from runledger.operators.history import join_history
from runledger.operators.log_records import (
    format_run_logs,
    join_headers_and_details,
    parse_lines,
)
from runledger.operators.relational import join_group_summary
from runledger.plans.cube.queries import slice_measures
from runledger.plans.reports.queries import latency_stats
from runledger.plans.workload.queries import aggregate_candidates, replayable_queries
from runledger.schemas import RUN_TABLES
from runledger.session import session_settings
from runledger.sources.archive import Archive
from runledger.sources.history import read_stored_history
from runledger.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    execution,
    get_file_mtimes,
    physical_plan,
    create_runs,
    create_table_df,
    values,
)

SMALL_CLUSTER_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


def generate_run_table(spark, table_name: str, num_rows: int, **columns):
    """Generate a run table with ``num_rows`` rows from column expressions over the row ``id``."""
    df = spark.range(num_rows, numPartitions=8).withColumns(columns).drop("id")
    return (
        create_runs(spark).table(table_name).unionByName(df, allowMissingColumns=True)
    )


def uses_skew_join(df) -> bool:
    with session_settings(df.sparkSession, SMALL_CLUSTER_CONF):
        df.toArrow()
    return "skew=true" in physical_plan(df)


def test_extraction_pushes_down_filters_and_shuffles_each_table_once(spark, folders):
    settings = {
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.sql.autoBroadcastJoinThreshold": "2k",
    }
    with session_settings(spark, settings):
        plan = physical_plan(replayable_queries(spark, folders["sf0.01"]))
    pushed_filters = " ".join(re.findall(r"PushedFilters: (.*), ReadSchema", plan))
    for predicate in (
        "EqualTo(service,user-query)",
        "EqualTo(succeeded,true)",
        "GreaterThan(planning_started",
    ):
        assert predicate in pushed_filters
    assert plan.count("Exchange hashpartitioning") == 4


def test_bucketed_history_is_joined_without_a_shuffle(spark, folders):
    history = read_stored_history(spark, folders["awkward"])
    spark.sql("CREATE NAMESPACE bucketed")
    with session_settings(spark, SMALL_CLUSTER_CONF):
        joined_df = join_history(bucket_history(history, "bucketed", 4))
        assert "Exchange" not in physical_plan(joined_df)
        assert_same_rows(joined_df, join_history(history))


def test_reports_prune_unused_columns(spark, folders):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        schemas = re.findall(
            r"ReadSchema: struct<(.*?)>",
            physical_plan(latency_stats(spark, folders["sf0.01"])),
        )
    assert (
        schemas
        == [
            "run_key:string,run_id:string,query_name:string,status:string,duration_ms:bigint"
        ]
        * 2
    )


def test_top_candidates_apply_window_group_limit_before_shuffle(spark, folders):
    assert re.search(
        "WindowGroupLimit.*Partial",
        physical_plan(aggregate_candidates(spark, folders["sf0.01"])),
    )


def test_filter_does_not_duplicate_line_parsing(spark, folders):
    parsed_df = parse_lines(read_table(spark, folders["sf0.01"], "run_log_lines"))
    plan = physical_plan(
        parsed_df.where("kind = 'record' AND rownumber IS NULL AND status = 'FAILED'")
    )
    assert plan.count("regexp_extract_all") == 1 and "Exchange" not in plan


def test_partition_pruning_skips_unselected_runs(spark, tmp_path):
    archive = Archive.open(spark, str(tmp_path))
    archive.import_runs(
        create_runs(spark, sql_headers=[execution("wanted", 1), execution("other", 2)])
    )
    (other_run_path,) = (
        path
        for path in get_file_mtimes(tmp_path)
        if "=other-" in path and "sql_logs" not in path
    )
    with open(other_run_path, "wb") as file:
        file.write(b"made unreadable for this test")
    assert values(archive.runs(["wanted"]).sql_headers, "run_id") == ["wanted"]


def test_group_summary_join_uses_skew_join_for_hot_key(spark):
    df = spark.range(90_000, numPartitions=8).withColumn(
        "key", when(col("id") % 3 > 0, col("id") % 3_000)
    )
    assert uses_skew_join(join_group_summary(df, df.groupBy("key").count(), ["key"]))


def test_joined_view_uses_skew_join_for_large_result(spark):
    row_id = col("id")
    headers_df = generate_run_table(
        spark, "sql_headers", 3_000, run_key=row_id.cast("string")
    )
    run_key = when(row_id % 3 > 0, row_id % 3_000).otherwise(0).cast("string")
    details_df = generate_run_table(
        spark,
        "sql_details",
        90_000,
        run_key=run_key,
        rownumber=row_id,
        row_hash=md5(row_id.cast("string")),
    )
    assert uses_skew_join(join_headers_and_details(headers_df, details_df))


@pytest.mark.parametrize(("factor", "changes"), [(1, 0), (3, 200_000**2)])
def test_comparison_avoids_join_explosion_on_hot_query(spark, factor, changes):
    is_run_b = col("id") >= 200_000
    headers_df = generate_run_table(
        spark,
        "xmla_headers",
        400_000,
        run_id=when(is_run_b, "b").otherwise("a"),
        status=when(is_run_b, "FAILED").otherwise("SUCCEEDED"),
        duration_ms=(100_000 + col("id") % 50_000)
        * when(is_run_b, factor).otherwise(1),
        model=lit("m"),
        query_hash=lit("h"),
        session_id=lit(1),
    )
    runs = create_runs(spark).with_tables(xmla_headers=headers_df)
    pair_df = create_single_pair_df(spark, "xmla", "a", "b")
    assert values(diff_statuses(runs, pair_df), "pair_count") == [200_000**2]
    assert values(count_latency_changes(runs, pair_df, "xmla"), "violations") == [
        changes
    ]
    assert changes or find_session_latency_changes(headers_df, pair_df).isEmpty()


def test_verdict_uses_static_partition_pruning_and_scans_details_only_for_diff(
    spark, tmp_path
):
    rows = [
        execution(run_id, 1, rownumber=1, row_hash="x", duration_ms=1)
        for run_id in "abc"
    ]
    archive = Archive.open(spark, str(tmp_path))
    archive.import_runs(create_runs(spark, sql_headers=rows, sql_details=rows))
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = physical_plan(
            build_regression_verdict(
                archive.runs(["a", "b"]),
                create_single_pair_df(spark, "sql", "a", "b"),
                "sql",
            )
        )
    partition_filters = re.findall(
        r"sql_\w+\.parquet.*PartitionFilters: (.*), PushedFilters", plan
    )
    assert partition_filters and all(
        " IN (" in expr and "lambdafunction" not in expr for expr in partition_filters
    )
    # The counts were already materialized by a third scan, which is not part of this plan.
    assert plan.count("sql_details.parquet") == 2


def test_year_filter_is_pushed_down_to_fact_scan_as_date_range(spark, folders):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = physical_plan(slice_measures(spark, folders["sf0.01"]))
    assert (
        "GreaterThanOrEqual(l_shipdate,2001-01-01" in plan
        and "LessThan(l_shipdate,2002-01-01" in plan
    )


def test_export_shuffles_each_table_once(spark):
    rows = [
        execution("r", n, rownumber=1, row_text="v", response="v", duration_ms=1)
        for n in (1, 2)
    ]
    runs = create_runs(spark, **dict.fromkeys(RUN_TABLES, rows))
    settings_df = create_table_df(spark, "model_settings", [])
    with session_settings(
        spark, SMALL_CLUSTER_CONF | {"spark.sql.debug.maxToStringFields": "100"}
    ):
        plan = physical_plan(format_run_logs(runs, settings_df), "formatted")
    shuffle_inputs = " ".join(re.findall(r"\) Exchange\nInput .*", plan))
    assert [
        shuffle_inputs.count(f" {column}#")
        for column in ("row_text", "response", "duration_ms")
    ] == [1, 1, 2]
