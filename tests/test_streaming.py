"""Tests that streaming jobs match batch results regardless of micro-batch boundaries, arrival order and restarts."""

from __future__ import annotations

import os
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from runledger.plans.statements import statement
from runledger.schemas import LONG, TABLES, build_schema
from runledger.session import session_settings
from runledger.sources.archive import Archive
from runledger.sources.tables import read_table, create_local_df
from runledger.streaming import live_comparison, live_history, live_runs
from runledger.streaming.incremental_table import IncrementalTable
from runledger.streaming.log_archive import (
    archive_log_files,
    follow_log_files,
    read_progress,
)
from runledger.streaming.lookup_table import FolderLookup
from runledger.streaming.runner import StreamOptions, await_termination
from tests.support import (
    assert_same_rows,
    at,
    connect_duckdb,
    append_rows,
    execution,
    get_file_mtimes,
    log_line,
    physical_plan,
    values,
)

HEADER_TABLES = ("sql_headers", "xmla_headers")


def with_run_pairs(start_job):
    return lambda spark, input_dir, *args: start_job(
        spark, input_dir, read_table(spark, input_dir, "run_pairs"), *args
    )


# Job name -> (streaming source tables, start function, result reader).
JOBS = {
    "stream_run_summary": (
        HEADER_TABLES,
        live_runs.start_run_summary,
        live_runs.read_run_summary,
    ),
    "stream_session_activity": (
        HEADER_TABLES,
        live_runs.start_session_activity,
        live_runs.read_session_activity,
    ),
    "stream_regression_alerts": (
        HEADER_TABLES,
        with_run_pairs(live_comparison.start_regression_alerts),
        live_comparison.read_alerts,
    ),
    "stream_result_drift": (
        ["sql_details"],
        with_run_pairs(live_comparison.start_result_drift),
        live_comparison.read_drift,
    ),
    "stream_history_completions": (
        ["queries_planned", "query_results"],
        live_history.start_completions,
        lambda spark, output_dir: live_history.read_completions(spark, output_dir).drop(
            "settled"
        ),
    ),
    "stream_workload_upsert": (
        ["queries"],
        live_history.start_workload_upsert,
        lambda spark, output_dir: live_history.read_workload(spark, output_dir).drop(
            "query_text"
        ),
    ),
}


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def delete_last_commit(output_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash after the last batch was written."""
    last_commit = max(
        output_dir.glob("_checkpoints/*/commits/[0-9]*"),
        key=lambda path: int(path.name),
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink()


@pytest.mark.parametrize("name", JOBS)
def test_out_of_order_input_with_restarts_matches_batch_result(
    spark, folders, tmp_path, name
):
    stream_tables, start_job, read_result = JOBS[name]
    input_dir = tmp_path / "data"
    output_dir = tmp_path / "output"
    tables = {
        table: pq.read_table(f"{folders['awkward']}/{table}.parquet").to_pylist()
        for table in TABLES
    }
    # The baseline run must be fully written before its comparison starts.
    tables["run_pairs"] = [pair for pair in tables["run_pairs"] if pair["run_a"] == "7"]
    for table, rows in tables.items():
        append_rows(
            input_dir,
            table,
            [
                row
                for row in rows
                if table not in stream_tables or row.get("run_id") == "7"
            ],
        )

    for batch_index in range(3):
        for table in stream_tables:
            append_rows(
                input_dir,
                table,
                [row for row in tables[table] if row.get("run_id") != "7"][
                    batch_index::3
                ],
            )
        assert (
            await_termination(
                start_job(spark, str(input_dir), str(output_dir), StreamOptions())
            )
            == 0
        )
        if batch_index == 1:
            delete_last_commit(output_dir)
    assert_same_rows(
        read_result(spark, str(output_dir)),
        connect_duckdb(str(input_dir)).sql(statement(name)),
    )


@pytest.mark.parametrize(
    "name",
    ["stream_run_summary", "stream_session_activity", "stream_history_completions"],
)
def test_no_rows_are_dropped_when_source_tables_arrive_sequentially(
    spark, folders, tmp_path, name
):
    stream_tables, start_job, read_result = JOBS[name]
    input_dir = tmp_path / "data"
    output_dir = str(tmp_path / "output")
    append_rows(input_dir, stream_tables[1], [])
    for table, options in zip(
        stream_tables, (StreamOptions(), StreamOptions(max_files=1))
    ):
        rows = pq.read_table(f"{folders['sf0.01']}/{table}.parquet")
        for chunk in (rows[len(rows) // 2 :], rows[: len(rows) // 2]):
            append_rows(input_dir, table, chunk)
        assert (
            await_termination(start_job(spark, str(input_dir), output_dir, options))
            == 0
        )
    assert_same_rows(
        read_result(spark, output_dir),
        connect_duckdb(folders["sf0.01"]).sql(statement(name)),
    )


def test_watermark_does_not_drop_rows_from_lagging_protocol(spark, tmp_path):
    output_dir = str(tmp_path / "output")
    for sql_second, xmla_seconds in ((90_000, []), (90_001, [0]), (90_002, [1])):
        append_rows(tmp_path, "sql_headers", [execution("s", sql_second)])
        append_rows(
            tmp_path,
            "xmla_headers",
            [execution("x", second) for second in xmla_seconds],
        )
        assert (
            await_termination(
                live_runs.start_run_summary(
                    spark, str(tmp_path), output_dir, StreamOptions(lateness="1 hour")
                )
            )
            == 0
        )
    assert values(
        live_runs.read_run_summary(spark, output_dir), "run_id", "executions"
    ) == [("s", 3), ("x", 2)]


def test_late_row_merges_session_windows_until_watermark_passes(spark, tmp_path):
    def process_batch(*seconds: int) -> tuple[int, list]:
        append_rows(
            tmp_path, "sql_headers", [execution("r", second) for second in seconds]
        )
        append_rows(
            tmp_path,
            "xmla_headers",
            [execution("r", max(seconds) + 9, session_id=None)] * (max(seconds) > 90),
        )
        num_dropped = await_termination(
            live_runs.start_session_activity(
                spark, str(tmp_path), output_dir, StreamOptions(lateness="1 hour")
            )
        )
        return num_dropped, values(
            live_runs.read_session_activity(spark, output_dir), "first_ts", "executions"
        )

    output_dir = str(tmp_path / "output")
    assert process_batch(0, 60, 91) == (0, [(at(0), 1), (at(60), 1), (at(91), 1)])
    assert process_batch(30, 60, 9_000) == (
        0,
        [(at(0), 3), (at(91), 1), (at(9_000), 1)],
    )
    process_batch(9_001)
    assert process_batch(61) == (1, [(at(0), 3), (at(91), 1), (at(9_000), 2)])


def test_unmatched_plan_is_finalized_after_both_watermarks_advance(spark, tmp_path):
    def process_batch(plans: dict[str, int], results: dict[str, int]) -> list:
        append_rows(
            tmp_path,
            "queries_planned",
            [
                {"query_id": query_id, "planning_started": at(second)}
                for query_id, second in plans.items()
            ],
        )
        append_rows(
            tmp_path,
            "query_results",
            [
                {"query_id": query_id, "finished": at(second)}
                for query_id, second in results.items()
            ],
        )
        await_termination(
            live_history.start_completions(
                spark, str(tmp_path), output_dir, StreamOptions(lateness="1 hour")
            )
        )
        return values(
            live_history.read_completions(spark, output_dir),
            "query_id",
            "outcome",
            "settled",
        )

    output_dir = str(tmp_path / "output")
    assert process_batch({"a": 0}, {"b": 120}) == [("a", "unanswered", False)]
    process_batch({"b": 0, "c": 9_000}, {"orphan": 9_000})
    assert process_batch({}, {}) == [
        ("a", "unanswered", True),
        ("b", "unknown", True),
        ("c", "unanswered", False),
    ]


def test_streamed_log_files_are_archived_exactly_once_and_feed_live_summary(
    spark, tmp_path
):
    log_dir = tmp_path / "logs"
    output_dir = str(tmp_path / "summary")
    archive = Archive.open(spark, str(tmp_path / "archive"))
    log_dir.mkdir()
    # Synthetic log lines; the last one is intentionally truncated.
    lines = [
        log_line("run_id=r run_key=k"),
        "",
        log_line("run_id=r run_key=k rownumber=1"),
        log_line("run_id='r"),
    ]
    for name in ("a.log", "b.log"):
        (log_dir / name).write_text("\n".join(lines))
    await_termination(
        archive_log_files(archive, str(log_dir), StreamOptions(max_files=1))
    )
    delete_last_commit(Path(archive.root))
    (log_dir / "c.log").write_text(log_line("run_id=s run_key=j", logger="XmlaLogger"))
    os.utime(log_dir / "c.log", (0, at(0).timestamp()))
    await_termination(archive_log_files(archive, str(log_dir)))

    assert values(archive.table("sql_logs").read(), "line_no") == [1, 1, 3, 3]
    assert values(archive.quarantine().read(), "line_no") == [4, 4]
    await_termination(live_runs.start_run_summary(spark, archive.root, output_dir))
    assert values(
        live_runs.read_run_summary(spark, output_dir), "run_id", "executions"
    ) == [("r", 1), ("s", 1)]


def test_appended_lines_are_archived_exactly_once_and_rewritten_files_are_reported(
    spark, tmp_path, caplog
):
    log_file = tmp_path / "logs" / "a b.log"
    archive = Archive.open(spark, str(tmp_path / "archive"))
    log_file.parent.mkdir()

    def write_and_ingest(content: bytes) -> list:
        log_file.write_bytes(content)
        await_termination(
            follow_log_files(archive, str(log_file.parent), split_bytes=50)
        )
        return values(archive.table("sql_headers").read(), "line_no", "run_key")

    # Synthetic log lines. The first write ends partway through a multi-byte character.
    line1, line2, line3, replacement_line = (
        log_line(f"run_id=r run_key={key}").encode() + b"\r\n"
        for key in ("a", "é", "c", "z")
    )
    assert write_and_ingest(line1 + line2[:-4]) == [(1, "a")]
    assert write_and_ingest(line1 + line2 + b"\n" + line1) == [
        (1, "a"),
        (2, "é"),
        (4, "a"),
    ]
    delete_last_commit(Path(archive.root))
    (tmp_path / "archive/log_progress/batch=1/_COMPLETE").unlink()
    assert write_and_ingest(line1 + line2 + b"\n" + line1 + line3) == [
        (1, "a"),
        (2, "é"),
        (4, "a"),
        (5, "c"),
    ]
    assert "overwritten" not in caplog.text
    assert write_and_ingest(line1 + replacement_line) == [
        (1, "a"),
        (2, "z"),
        (2, "é"),
        (4, "a"),
        (5, "c"),
    ]
    assert values(read_progress(archive), "log_file", "lines", "rewrites") == [
        (f"file:{log_file}", 2, 1)
    ]
    assert "overwritten" in caplog.text


def test_new_batch_does_not_read_existing_archive_files(spark, tmp_path):
    log_file = tmp_path / "logs" / "a.log"
    archive = Archive.open(spark, str(tmp_path / "archive"))
    log_file.parent.mkdir()
    for num_lines in (1, 2):
        log_file.write_text(f"{log_line('run_id=r run_key=k')}\n" * num_lines)
        await_termination(follow_log_files(archive, str(log_file.parent)))
        # Corrupt the archived files so that any attempt to read them fails.
        for path in get_file_mtimes(archive.table("sql_headers").path):
            Path(path).write_text("ruined")
    assert len(get_file_mtimes(archive.table("sql_headers").path)) == 2


def test_lookup_prunes_buckets_by_batch_keys_and_picks_up_new_files(spark, tmp_path):
    append_rows(
        tmp_path, "queries_planned", [{"query_id": str(i)} for i in range(1_000)]
    )
    lookup = FolderLookup(spark, str(tmp_path), "queries_planned", ["query_id"])
    append_rows(tmp_path, "queries_planned", [{"query_id": "late"}])
    matched_df = lookup.near(spark.sql("VALUES '7', 'late' AS batch(query_id)"))
    assert values(matched_df, "query_id") == [
        "7",
        "late",
    ] and "PushedFilters: [In(_bucket" in physical_plan(matched_df)


def test_compaction_rewrites_only_batches_in_same_tier(spark, tmp_path):
    table = IncrementalTable(
        spark, str(tmp_path), build_schema(id=LONG), lambda df: df, compact_every=3
    )
    for batch_id in range(14):
        table.upsert(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
    ids_by_batch = {
        batch_id: values(spark.read.parquet(f"{tmp_path}/batch={batch_id}"), "id")
        for batch_id in (6, 9, 12)
    }
    assert ids_by_batch == {6: [4, 5, 6], 9: [*range(1, 10)], 12: [10, 11, 12]}
    assert values(table.read(), "id") == [*range(14)]


def test_incremental_table_ignores_replayed_uncommitted_and_compacted_batches(
    spark, tmp_path
):
    schema = build_schema(key=LONG, total=LONG)

    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("total").alias("total"))

    table = IncrementalTable(spark, str(tmp_path), schema, sum_by_key, compact_every=2)
    assert table.read().isEmpty()
    for batch_id in (0, 1, 1, 2, 2, 3):
        table.upsert(create_local_df(spark, [(0, 1), (batch_id, 10)], schema), batch_id)
    create_local_df(spark, [(0, 1_000)], schema).write.parquet(
        str(tmp_path / "batch=4")
    )
    shutil.rmtree(tmp_path / "batch=1")
    assert values(table.read(), "key", "total") == [(0, 14), (1, 10), (2, 10), (3, 10)]
