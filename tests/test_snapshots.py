"""Tests for result row fingerprints and named query snapshots."""

from __future__ import annotations

import pytest

from runledger.jobs.release_gate import compare_runs
from runledger.jobs.snapshots import NamedQuery, diff_snapshots, take_snapshot
from runledger.operators.fingerprints import fingerprint_rows
from runledger.plans.archive.queries import (
    SMOKE_SUITE,
    hash_result_rows,
    regression_snapshot,
)
from runledger.session import session_settings
from runledger.sources.archive import Archive
from tests.support import (
    assert_same_rows,
    get_total_file_bytes,
    connect_duckdb,
    sha256,
    create_table_df,
    values,
)


@pytest.fixture
def archive(spark, tmp_path) -> Archive:
    return Archive.open(spark, str(tmp_path))


@pytest.mark.parametrize(
    "rows",
    [
        "(NULL, 'a'), ('a', NULL), ('', 'a'), ('null', 'a'), ('N', 'a'), ('ab', 'c'), ('a', 'bc'), ('a|1:b', '')",
        "(double('NaN')), (double('inf')), (double('-inf')), (NULL), (0.1D + 0.2D), (0.3D)",
        "(array()), (array(NULL)), (NULL), (array('')), (array('a', 'b')), (array('b', 'a'))",
        "(named_struct('x', 1)), (named_struct('x', NULL)), (NULL)",
        "(map('a', array(1), 'b', array())), (map('a', array(), 'b', array(1))), (map())",
        "(X''), (X'00'), (NULL)",
        "(TIMESTAMP '2024-11-03 03:45:00Z'), (TIMESTAMP '2024-11-03 04:45:00Z')",
        "(timestamp_micros(0)), (timestamp_micros(1))",
    ],
)
def test_different_rows_get_different_hashes(spark, rows):
    hashes = values(fingerprint_rows(spark.sql(f"VALUES {rows}")), "row_hash")
    assert len(set(hashes)) == len(hashes)


def test_hashes_ignore_column_names_map_order_signed_zero_and_session_time_zone(spark):
    literals = "TIMESTAMP '2024-03-10 06:00:00Z', TIMESTAMP_NTZ '2024-03-10 02:30:00', INTERVAL 1 DAY, NULL"
    baseline_hashes = values(
        fingerprint_rows(
            spark.sql(f"SELECT map(1, 2, 3, 4) AS a, 0D AS A, {literals}")
        ),
        "row_hash",
    )
    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        variant_hashes = values(
            fingerprint_rows(
                spark.sql(
                    f"SELECT map(3, 4, 1, 2) AS `x.y`, -0D AS row_hash, {literals}"
                )
            ),
            "row_hash",
        )
    assert baseline_hashes == variant_hashes


@pytest.mark.parametrize("data", ["sf0.01", "awkward", "empty"])
def test_line_items_are_numbered_in_order_and_hashed_by_value(spark, folders, data):
    hashed_df = hash_result_rows(spark, folders[data])
    db = connect_duckdb(folders[data])
    order_by = ", ".join(f"{name} NULLS FIRST" for name in db.table("lineitem").columns)
    expected = db.sql(
        f"SELECT row_number() OVER w AS rownumber, rank() OVER w AS same, * FROM lineitem "
        f"WINDOW w AS (ORDER BY {order_by})"
    )
    actual_df = hashed_df.drop("row_text", "row_hash")
    assert_same_rows(actual_df, expected.select(*actual_df.columns))

    first_row_number_by_text = {}
    rows = values(hashed_df, "rownumber", "row_text", "row_hash")
    ranks = [
        (first_row_number_by_text.setdefault(text, row_number),)
        for row_number, text, _ in rows
    ]
    assert ranks == expected.order("rownumber").select("same").fetchall()
    assert all(sha256(text) == row_hash for _, text, row_hash in rows)


@pytest.mark.parametrize("data", ["sf0.01", "awkward", "empty"])
def test_smoke_suite_snapshot_records_status_and_row_counts(spark, folders, data):
    db = connect_duckdb(folders[data])
    summary = regression_snapshot(spark, folders[data]).orderBy("position").collect()
    assert [row.status for row in summary] == [
        "SUCCEEDED",
        "SUCCEEDED",
        "FAILED",
        "SUCCEEDED",
    ]
    for position, (row, query) in enumerate(zip(summary, SMOKE_SUITE), start=1):
        expected = (
            []
            if row.error
            else db.sql(
                query.text.replace("l_quantity", "(l_quantity + 0)::VARCHAR")
            ).fetchall()
        )
        assert (row.position, row.query_name, row.query_hash) == (
            position,
            query.name,
            sha256(query.text),
        )
        assert (row.rows_returned, row.distinct_row_hashes) == (
            len(expected),
            len(set(expected)),
        )
        assert bool(row.error) == (row.status == "FAILED") and row.duration_ms >= 0


def test_mid_query_failure_stores_no_rows_and_rerun_overwrites_run(spark, archive):
    suite = [
        NamedQuery("late", "SELECT assert_true(id < 90) FROM range(100)"),
        NamedQuery("sorted", "SELECT id FROM range(0, 3, 1, 3) ORDER BY id DESC"),
    ]
    summary_df = take_snapshot(
        archive,
        suite,
        "r",
        "open",
        create_table_df(spark, "model_settings", [("open", False)]),
    )
    assert values(summary_df, "query_name", "status", "rows_returned") == [
        ("late", "FAILED", 0),
        ("sorted", "SUCCEEDED", 3),
    ]
    assert values(archive.runs().sql_details, "rownumber", "row_text") == [
        (1, "2"),
        (2, "1"),
        (3, "0"),
    ]

    take_snapshot(
        archive,
        suite[1:],
        "other",
        "unlisted",
        create_table_df(spark, "model_settings", []),
    )
    take_snapshot(archive, suite[:1], "r", "open")
    assert (
        values(archive.runs().sql_details, "run_id", "row_text")
        == [("other", "REDACTED")] * 3
    )
    assert values(archive.runs().sql_headers, "run_id", "query_name") == [
        ("other", "sorted"),
        ("r", "late"),
    ]


def test_storage_size_of_each_result_copy_is_close_to_raw_hash_size(
    spark, archive, scratch
):
    num_rows = 20_000
    summary_df = take_snapshot(
        archive, [NamedQuery("q", f"SELECT id FROM range({num_rows})")], "r", "m"
    )
    assert values(summary_df, "rows_returned", "distinct_row_hashes") == [
        (num_rows, num_rows)
    ]
    for path in (
        scratch,
        archive.table("sql_details").path,
        archive.table("sql_logs").path,
    ):
        assert 32 * num_rows < get_total_file_bytes(path) < 50 * num_rows


def test_diff_detects_changed_rows_in_redacted_snapshots(spark, archive):
    before_df = spark.sql(
        "VALUES (1, 'a'), (2, NULL), (3, 'c'), (4, NULL) AS t(id, value)"
    )
    after_df = spark.sql("VALUES (4, NULL), (2, ''), (1, 'a') AS t(id, value)")
    diff_df = diff_snapshots(archive, "t", before_df, after_df, "m")
    assert values(diff_df, "side", "row.id") == [
        ("after", 2),
        ("before", 2),
        ("before", 3),
    ]
    violations = dict(
        values(
            compare_runs(spark, archive.root, "sql", "before", "after"),
            "check_name",
            "violations",
        )
    )
    assert (
        violations["results"],
        violations["detail_counts"],
        violations["header_counts"],
    ) == (3, 1, 0)


def test_non_query_statements_are_rejected_without_executing(spark, archive, tmp_path):
    spark.range(3).createOrReplaceTempView("numbers")
    target = f"DIRECTORY '{tmp_path}/written' USING parquet"
    commands = [
        "DROP VIEW numbers",
        "SET spark.sql.ansi.enabled = false",
        f"WITH one AS (SELECT 1) INSERT OVERWRITE {target} SELECT * FROM one",
        f"FROM numbers INSERT OVERWRITE {target} SELECT id",
        "EXECUTE IMMEDIATE 'DROP VIEW numbers'",
        "BEGIN DROP VIEW numbers; END",
    ]
    suite = [
        NamedQuery("q", text)
        for text in (
            *commands,
            "WITH n AS (SELECT * FROM numbers) SELECT 'DROP' FROM n;",
        )
    ]
    summary = take_snapshot(archive, suite, "r", "m").orderBy("position").collect()
    assert all(
        row.status == "FAILED" and "Only queries" in row.error for row in summary[:-1]
    )
    assert summary[-1].rows_returned == 3 and not (tmp_path / "written").exists()
