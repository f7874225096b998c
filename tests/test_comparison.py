"""Tests for run comparison rules, using hand-written cases."""

from __future__ import annotations

import pytest

from runledger.jobs.release_gate import compare_runs
from runledger.operators.compare import latency, results, statuses
from runledger.operators.compare.differences import build_findings
from runledger.operators.compare.pairs import (
    collect_compared_run_ids,
    create_pairs_df,
    create_single_pair_df,
)
from runledger.operators.compare.verdict import build_regression_verdict
from runledger.operators.stability import build_result_history, find_unstable_results
from runledger.session import run_concurrently
from runledger.sources.archive import Archive
from runledger.sources.runs import read_runs
from runledger.sources.tables import read_table
from tests.support import append_rows, execution, create_runs, values


def pair(spark, protocol="sql"):
    return create_single_pair_df(spark, protocol, "a", "b")


def result(run_id: str, number: int, hashes, step: int = 1, **columns) -> list[dict]:
    return [
        execution(run_id, number, rownumber=n * step + 1, row_hash=value, **columns)
        for n, value in enumerate(hashes)
    ]


def test_latency_threshold_applies_after_exact_rounding(spark):
    cases = [
        (100, 170),
        (100, 169),
        (100, 30),
        (100, 31),
        (0, 50),
        (20_000, 33_999),
        (20_000, 33_998),
        (-10, 10),
        (1, None),
    ]
    headers = [
        execution(run_id, number, query_hash=str(number), duration_ms=duration)
        for number, durations in enumerate(cases)
        for run_id, duration in zip("ab", durations)
    ]
    runs = create_runs(spark, sql_headers=headers)
    changes_df = latency.sort_by_change_magnitude(
        latency.find_latency_changes(runs.sql_headers, pair(spark))
    )
    assert [
        (row.duration_b, row.pct_diff, row.perf_change) for row in changes_df.collect()
    ] == [
        (10, -200.0, "FASTER"),
        (170, 70.0, "SLOWER"),
        (30, -70.0, "FASTER"),
        (33_999, 70.0, "SLOWER"),
    ]


@pytest.mark.parametrize("threshold", [0, 14.38, 400])
def test_latency_change_counts_match_listed_changes(spark, folders, threshold):
    runs = read_runs(spark, folders["awkward"])
    pairs_df = read_table(spark, folders["awkward"], "run_pairs")
    matches_df = latency.find_session_latency_changes(runs.xmla_headers, pairs_df, 0)
    expected = values(
        matches_df.where(f"abs(pct_diff) >= {threshold}").groupBy("pair_id").count(),
        "pair_id",
        "count",
    )
    listed_df = (
        latency.find_session_latency_changes(runs.xmla_headers, pairs_df, threshold)
        .groupBy("pair_id")
        .count()
    )
    counted_df = latency.count_latency_changes(runs, pairs_df, "xmla", threshold).where(
        "violations > 0"
    )
    assert (
        values(listed_df, "pair_id", "count")
        == values(counted_df, "pair_id", "violations")
        == expected
    )


def test_status_diff_reports_failure_types_and_pair_counts(spark):
    cases = {
        "both failed": (["FAILED"], ["FAILED"]),
        "broke": (["SUCCEEDED"] * 2, ["FAILED"] * 3),
        "dropped": (["SUCCEEDED"], []),
        "mended": (["FAILED"], ["SUCCEEDED"]),
        "new": ([], ["SUCCEEDED"]),
        "unknown": (["FAILED"], [None]),
    }
    headers = [
        execution(
            run_id, 0, run_key=f"{run_id} {name} {n}", query_hash=name, status=status
        )
        for name, statuses_per_run in cases.items()
        for run_id, run_statuses in zip("ab", statuses_per_run)
        for n, status in enumerate(run_statuses)
    ]
    diff_df = statuses.diff_statuses(
        create_runs(spark, xmla_headers=headers), pair(spark, "xmla")
    )
    assert values(diff_df, "query_hash", "failure_type", "pair_count") == [
        ("broke", "Failed in B only", 6),
        ("dropped", "Failed in A only (Query missing from B)", 1),
        ("mended", "Failed in A only", 1),
        ("new", "Failed in B only (Query missing from A)", 1),
        ("unknown", "Status Mismatch", 1),
    ]


def test_only_strict_diff_detects_moved_and_duplicated_rows(spark):
    rows = [
        *result("a", 1, "xyz"),
        *result("b", 1, "yxx"),
        *result("b", 2, "z", query_hash="other"),
    ]
    details_df = create_runs(spark, sql_details=rows).sql_details
    assert results.diff_rows(details_df, pair(spark)).isEmpty()
    diff_df = results.diff_rows_strict(details_df, pair(spark))
    assert values(diff_df, "query_hash", "row_hash", "side") == [
        ("h", "x", "B"),
        ("h", "z", "A"),
        ("other", "z", "B"),
    ]


@pytest.mark.parametrize(
    ("bodies", "expected"),
    [
        (("same", "same"), []),
        (("same", "REDACTED"), ["REDACTED", "same"]),
        (("REDACTED", "same"), ["a", "b"]),
    ],
)
def test_compared_hash_column_depends_only_on_baseline(spark, bodies, expected):
    rows = [
        execution(run_id, 1, response_hash=run_id, body_hash=body)
        for run_id, body in zip("ab", bodies)
    ]
    diff_df = results.diff_responses(
        create_runs(spark, xmla_responses=rows).xmla_responses, pair(spark, "xmla")
    )
    assert values(diff_df, "compared_hash") == expected


@pytest.mark.parametrize(
    ("columns", "failing"),
    [
        ({}, []),
        ({"status": "FAILED"}, ["failed"]),
        ({"model": "second"}, ["header_counts", "response_counts"]),
    ],
)
def test_verdict_for_identical_runs(spark, columns, failing):
    rows = [
        execution(
            run_id,
            number,
            query_hash=str(number),
            duration_ms=5,
            body_hash="x",
            **overrides,
        )
        for run_id in "ab"
        for number, overrides in enumerate([{}, columns])
    ]
    runs = create_runs(spark, xmla_headers=rows, xmla_responses=rows)
    verdict = build_regression_verdict(runs, pair(spark, "xmla"), "xmla").collect()
    assert sorted(check.check_name for check in verdict if not check.passed) == failing
    assert [check.all_passed for check in verdict] == [not failing] * 6


def test_long_results_are_compared_by_row_order_not_absolute_row_number(spark):
    rows = [
        *result("a", 1, "xxy"),
        *result("a", 2, "xxy", step=70_000),
        *result("a", 3, "xyx", step=70_000),
    ]
    unstable_df = find_unstable_results(
        create_runs(
            spark, sql_details=[*rows, *result("a", 4, ["z", None])]
        ).sql_details
    )
    assert values(
        unstable_df, "executions", "ordered_variants", "content_variants", "instability"
    ) == [(3, 2, 1, "order")]


def test_sql_comparison_does_not_require_xmla_tables(spark, tmp_path):
    rows = [*result("a", 1, "x"), *result("b", 1, "x")]
    for table_name in ("sql_headers", "sql_details"):
        append_rows(tmp_path, table_name, rows)
    assert (
        values(compare_runs(spark, str(tmp_path), "sql", "a", "b"), "passed")
        == [True] * 7
    )


def test_collects_run_ids_for_pruning_from_many_pairs(spark):
    candidate_ids = [str(number) for number in range(500)]
    pairs_df = create_pairs_df(
        spark, [("sql", "a", run_id) for run_id in candidate_ids]
    )
    assert collect_compared_run_ids(pairs_df) == [*sorted(candidate_ids), "a"]


def test_concurrent_archive_verdicts_match_flat_tables_and_finding_totals(
    spark, folders, tmp_path
):
    flat_runs = read_runs(spark, folders["sf0.01"])
    pairs_df = read_table(spark, folders["sf0.01"], "run_pairs")
    archive = Archive.open(spark, str(tmp_path))
    archive.import_runs(flat_runs)

    def collect_violations(runs) -> list:
        verdicts_df = build_regression_verdict(runs, pairs_df, "sql").union(
            build_regression_verdict(runs, pairs_df, "xmla")
        )
        return values(verdicts_df, "pair_id", "check_name", "violations")

    expected = collect_violations(flat_runs)
    assert (
        run_concurrently(
            spark,
            *[
                lambda: collect_violations(
                    archive.runs(collect_compared_run_ids(pairs_df))
                )
            ]
            * 10,
        )
        == [expected] * 10
    )
    totals_df = (
        build_findings(archive.runs(collect_compared_run_ids(pairs_df)), pairs_df)
        .groupBy("pair_id", "check_name")
        .sum("violations")
    )
    assert values(totals_df, *totals_df.columns) == [row for row in expected if row[-1]]


def test_result_history_compares_multisets_and_skips_incomplete_results(spark):
    versions = {"r1": "xy", "r2": "yx", "r3": "xyy", "r4": "", "r5": "x", "r6": "xy"}
    details = [
        row
        for run_id, rows in versions.items()
        for row in result(run_id, 1, (char * 64 for char in rows))
    ]
    row_counts = {run_id: len(rows) for run_id, rows in versions.items()} | {"r5": 2}
    headers = [
        execution(run_id, 1, rows_returned=row_count)
        for run_id, row_count in row_counts.items()
    ]
    history_df = build_result_history(
        create_runs(spark, sql_headers=headers, sql_details=details * 2)
    )
    assert values(history_df, "run_id", "result_version", "change") == [
        ("r1", 1, "first"),
        ("r2", 1, "same"),
        ("r3", 2, "new"),
        ("r4", 3, "new"),
        ("r6", 1, "reverted"),
    ]
