"""Tests for loading, replacing, merging and copying archived runs. All log lines are synthetic."""

from __future__ import annotations

import shutil
from itertools import groupby

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from runledger.jobs import log_loading
from runledger.jobs.snapshots import NamedQuery, take_snapshot
from runledger.sources.archive import Archive
from runledger.sources.split_table import PartitionedTable
from runledger.sources.tables import read_table
from tests.support import (
    at,
    execution,
    get_file_mtimes,
    create_log_lines_df,
    log_line,
    md5,
    create_runs,
    sha256,
    values,
)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@pytest.fixture
def archive(spark, tmp_path) -> Archive:
    return Archive.open(spark, str(tmp_path / "archive"))


def parse_log_files(spark, **files):
    return log_loading.parse_for_loading(create_log_lines_df(spark, **files))


def record(
    run_id: str,
    run_key: str,
    fields: str = "status=SUCCEEDED",
    second: int = 0,
    logger: str = "SqlLogger",
) -> str:
    return log_line(f"run_id='{run_id}' run_key='{run_key}' {fields}", second, logger)


def stored(archive, table_name, *columns):
    return values(archive.table(table_name).read(), *columns)


def test_incremental_load_appends_new_files_and_skips_loaded_records(spark, archive):
    first_file = [
        record("0042", "k1"),
        record("0042", "k1"),
        record("0042", "k1", "rownumber=1"),
        log_line("cut o"),
    ]
    second_file = [
        record("0042", "k2"),
        record("42", "k3", "response=x", logger="XmlaLogger"),
    ]
    log_loading.insert_new_records(archive, parse_log_files(spark, a=first_file))
    report_df = log_loading.insert_new_records(
        archive, parse_log_files(spark, a=first_file, b=second_file)
    )

    assert stored(archive, "sql_headers", "run_id", "run_key") == [
        ("0042", "k1"),
        ("0042", "k1"),
        ("0042", "k2"),
    ]
    assert stored(archive, "sql_logs", "kind") == [
        "detail",
        "header",
        "header",
        "header",
    ]
    assert stored(archive, "xmla_responses", "run_id", "response_hash") == [
        ("42", sha256("x"))
    ]
    assert values(archive.quarantine().read(), "log_file", "line_no") == [("a", 4)]
    assert values(report_df, "log_file", "run_id", "records") == [
        ("a", "0042", 3),
        ("b", "0042", 1),
        ("b", "42", 1),
    ]
    log_loading.register_views(archive)
    assert values(spark.table("sql_joined"), "run_key", "rownumber") == [
        ("k1", 1),
        ("k1", 1),
        ("k2", None),
    ]


def test_retry_completes_interrupted_load(spark, archive, monkeypatch):
    logs = parse_log_files(spark, a=[record("r", "k"), record("r", "k", "rownumber=1")])
    original_append = PartitionedTable.append

    def crash_on_details(table, df):
        if "sql_details" in table.path:
            raise SimulatedCrash
        original_append(table, df)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(PartitionedTable, "append", crash_on_details)
        log_loading.insert_new_records(archive, logs)
    log_loading.insert_new_records(archive, logs)
    loaded = [
        stored(archive, name, "line_no")
        for name in ("sql_logs", "sql_headers", "sql_details")
    ]
    assert loaded == [[1, 2], [1], [2]]


def test_retry_does_not_commit_orphaned_task_output(spark, archive, tmp_path):
    logs = parse_log_files(spark, a=[record("r", "k")])
    crashed_archive = Archive.open(spark, str(tmp_path / "killed"))
    log_loading.insert_new_records(crashed_archive, logs, ["sql"])
    # Completed task output is left in this directory if the job is killed before it commits.
    pending_path = f"{archive.table('sql_headers').path}/_temporary/0/task_202403010000_0001_m_000000"
    shutil.copytree(crashed_archive.table("sql_headers").path, pending_path)

    log_loading.insert_new_records(archive, logs, ["sql"])
    assert stored(archive, "sql_headers", "run_key") == ["k"]


def test_replace_runs_clears_related_tables_and_preserves_other_runs(spark, archive):
    existing_rows = [execution("007", 1, rownumber=1), execution("7", 2, rownumber=1)]
    archive.import_runs(
        create_runs(
            spark,
            sql_headers=existing_rows,
            sql_details=existing_rows,
            xmla_headers=existing_rows,
        )
    )
    unaffected_files = {
        path: mtime
        for path, mtime in get_file_mtimes(archive.root).items()
        if "xmla" in path or "=7-" in path
    }
    for _ in range(2):
        report_df = log_loading.replace_runs(
            archive,
            parse_log_files(spark, a=[record("007", "x")], b=[record("007", "y")]),
        )
        assert values(report_df, "table_name", "run_id", "origin", "row_count") == [
            ("sql_details", "7", "kept", 1),
            ("sql_headers", "007", "replaced", 2),
            ("sql_headers", "7", "kept", 1),
            ("xmla_headers", "007", "kept", 1),
            ("xmla_headers", "7", "kept", 1),
        ]
    assert (
        len(unaffected_files) == 6
        and unaffected_files.items() <= get_file_mtimes(archive.root).items()
    )


@pytest.mark.parametrize("order", ["aba", "ba"])
def test_upsert_keeps_latest_version_regardless_of_load_order(spark, archive, order):
    existing_rows = [
        execution("left", 5, run_key="moves"),
        execution("r", 5, run_key="tie"),
        execution("calm", 5, run_key="new"),
    ]
    archive.import_runs(create_runs(spark, sql_headers=existing_rows))
    unaffected_files = {
        path: mtime
        for path, mtime in get_file_mtimes(archive.root).items()
        if "=calm-" in path
    }
    files = {
        "a": [
            record("r", "moves", second=6),
            record("r", "tie", "status=A", 5),
            record("calm", "new", "status=A", 4),
        ],
        "b": [record("r", "tie", "status=B", 5)],
    }
    for name in order:
        log_loading.upsert_executions(
            archive, parse_log_files(spark, **{name: files[name]})
        )
    assert stored(archive, "sql_headers", "run_key", "run_id", "status", "model") == [
        ("moves", "r", "SUCCEEDED", None),
        ("new", "calm", "SUCCEEDED", "m"),
        ("tie", "r", "B", None),
    ]
    assert (
        unaffected_files
        and unaffected_files.items() <= get_file_mtimes(archive.root).items()
    )


def test_interrupted_upsert_recovers_without_data_loss(spark, archive, monkeypatch):
    archive.import_runs(
        create_runs(spark, sql_headers=[execution("r", 1, run_key="archived")])
    )

    def delete_and_crash(table, *_):
        shutil.rmtree(table.path)
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(PartitionedTable, "replace", delete_and_crash)
        log_loading.upsert_executions(
            archive, parse_log_files(spark, a=[record("r", "logged")])
        )
    assert stored(Archive.open(spark, archive.root), "sql_headers", "run_key") == [
        "archived",
        "logged",
    ]

    # The completed rewrite must not be replayed over later changes.
    log_loading.insert_new_records(
        archive, parse_log_files(spark, b=[record("r", "more")])
    )
    assert stored(Archive.open(spark, archive.root), "sql_headers", "run_key") == [
        "archived",
        "logged",
        "more",
    ]


def test_compaction_merges_run_files_and_preserves_rows(spark, archive):
    for line_count in (4, 8):
        log_loading.insert_new_records(
            archive,
            parse_log_files(spark, a=[record("r", "same")] * line_count),
            ["sql"],
        )
    initial_file_count = len(get_file_mtimes(archive.table("sql_headers").path))
    archive.compact(["r", "absent"])
    assert stored(archive, "sql_headers", "line_no") == list(range(1, 9))
    assert (
        initial_file_count
        > len(get_file_mtimes(archive.table("sql_headers").path))
        == 1
    )


def test_changed_record_is_rejected_before_any_insert(spark, archive):
    log_loading.insert_new_records(
        archive, parse_log_files(spark, a=[record("r", "k")])
    )
    with pytest.raises(log_loading.ChangedRecordsError, match="a:1 in run 'r'"):
        log_loading.insert_new_records(
            archive,
            parse_log_files(
                spark, a=[record("r", "k", "status=FAILED"), record("r", "j")]
            ),
        )
    assert stored(archive, "sql_headers", "run_key", "status") == [("k", "SUCCEEDED")]


def test_sql_logs_matches_headers_and_details_after_each_load_mode(spark, archive):
    rows = [execution("r", 1, rownumber=1), execution("s", 2, rownumber=1)]
    loads = [
        lambda: archive.import_runs(
            create_runs(spark, sql_headers=rows, sql_details=rows)
        ),
        lambda: log_loading.insert_new_records(
            archive,
            parse_log_files(
                spark, a=[record("r", "k"), record("r", "k", "rownumber=1")]
            ),
        ),
        lambda: log_loading.upsert_executions(
            archive,
            parse_log_files(spark, b=[record("t", "k", "status=FAILED", second=9)]),
        ),
        lambda: log_loading.replace_runs(
            archive, parse_log_files(spark, c=[record("r", "j")])
        ),
        lambda: take_snapshot(archive, [NamedQuery("q", "VALUES 1, 2")], "s", "m"),
    ]
    columns = ("run_id", "run_key", "status", "line_no")
    for load in loads:
        load()
        expected = [
            (kind, *row)
            for kind in ("detail", "header")
            for row in stored(archive, f"sql_{kind}s", *columns)
        ]
        assert stored(archive, "sql_logs", "kind", *columns) == expected
