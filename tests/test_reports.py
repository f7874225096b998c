"""Tests for edge cases in report metrics and for the job that writes the report tables."""

from __future__ import annotations

from pyspark.sql.functions import col, format_string, lit, when

from runledger.jobs.reports import write_run_reports
from runledger.operators.reports import timelines
from runledger.operators.reports.latency import BandThresholds
from runledger.operators.reports.sessions import summarize_sessions
from runledger.plans.statements import statement
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    execution,
    get_file_mtimes,
    create_runs,
    values,
)


def sessions(spark, *intervals):
    rows = [
        execution("r", n, session_id=n, start_ms=start, end_ms=end)
        for n, (start, end) in enumerate(intervals)
    ]
    return create_runs(spark, sql_headers=rows)


def test_adjacent_sessions_do_not_overlap_and_empty_buckets_are_included(spark):
    runs = sessions(
        spark, (0, 500), (500, 2_000), (1_999, 2_000), (3_000, 5_000), (9_000, 9_000)
    )
    peaks = values(
        timelines.concurrency_profile(runs), "bucket_start_ms", "peak_sessions"
    )
    assert [peak for _, peak in peaks] == [1, 2, 0, 1, 1]
    arrivals_df = timelines.build_arrival_profile(runs, min_bucket_s=3)
    assert values(arrivals_df, "bucket_start_ms", "arrived_so_far") == [
        (0, 3),
        (3_000, 4),
        (6_000, 4),
        (9_000, 5),
    ]


def test_buckets_widen_only_when_max_points_is_exceeded(spark):
    for last_end_ms, expected in ((9_999, [1] * 10), (10_000, [2] * 6)):
        throughput_df = timelines.throughput_series(
            sessions(spark, (0, 0), (0, last_end_ms)), max_points=10
        )
        assert values(throughput_df, "bucket_s") == expected


def test_summarizes_session_spanning_multiple_blocks(spark):
    num_steps, step = 150_000, col("id")
    steps_df = spark.range(num_steps).select(
        lit("r").alias("run_id"),
        lit(1).alias("session_id"),
        format_string("%06d", step).alias("run_key"),
        step.cast("string").alias("query_name"),
        when(step.isin(70_000, 140_000), "FAILED").alias("status"),
        when(step < 100_000, step * 10).alias("start_ms"),
        (step * 10 + 7).alias("end_ms"),
        lit(7).alias("duration_ms"),
    )
    runs = create_runs(spark)
    (summary,) = summarize_sessions(
        runs.with_tables(sql_headers=runs.sql_headers.unionByName(steps_df, True))
    ).collect()
    assert summary.journey.split(" > ") == [str(number) for number in range(num_steps)]
    assert (summary.num_steps, summary.busy_ms, summary.pause_ms) == (
        num_steps,
        num_steps * 7,
        99_999 * 3,
    )
    assert (
        summary.failures,
        summary.first_failed_step,
        summary.first_failed_query,
    ) == (2, 70_001, "70000")


def test_report_tables_are_complete_and_rerun_overwrites_only_selected_runs(
    spark, folders, tmp_path
):
    data_dir = folders["awkward"]
    db = connect_duckdb(folders["awkward"])
    write_run_reports(spark, data_dir, str(tmp_path))
    per_query = (
        db.sql(statement("latency_stats"))
        .filter("scope = 'query'")
        .select("* EXCLUDE (scope, min_ms, max_ms)")
    )
    for table_name, expected in {
        "per_query": per_query,
        "throughput": db.sql(statement("throughput_series")),
        "active_sessions": db.sql(statement("concurrency_profile")),
    }.items():
        assert_same_rows(
            spark.read.parquet(str(tmp_path / f"{table_name}.parquet")).select(
                *expected.columns
            ),
            expected,
        )

    other_run_mtimes = {
        path: mtime
        for path, mtime in get_file_mtimes(tmp_path).items()
        if "=007-" not in path
    }
    rerun_df = write_run_reports(
        spark, data_dir, str(tmp_path), ["007"], BandThresholds(10**6, 10**6)
    )
    assert values(rerun_df, "protocol", "run_id", "medium", "slow") == [
        ("sql", "007", 0, 0),
        ("xmla", "007", 0, 0),
    ]
    assert other_run_mtimes.items() < get_file_mtimes(tmp_path).items()
