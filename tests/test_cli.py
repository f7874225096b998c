"""End-to-end tests for CLI arguments, output tables and exit codes. All log lines are synthetic."""

from __future__ import annotations

import json
import shlex

import pytest

from runledger.cli import main
from runledger.cli.analysis import EXIT_CHECKS_FAILED
from runledger.sources.archive import Archive
from tests.support import get_file_mtimes, log_line, values


@pytest.fixture
def run(spark, folders, tmp_path):
    def run_command(command: str) -> int:
        return main(
            shlex.split(command.format(data=folders["sf0.001"], tmp=tmp_path)), spark
        )

    return run_command


@pytest.fixture
def log_file(tmp_path) -> str:
    lines = []
    for run_id, duration in (("base", 100), ("same", 169), ("slow", 170)):
        fields = f"testRun={run_id} run_key={run_id}:1 model=m query_name=q query_hash=h status=SUCCEEDED"
        lines += [
            log_line(f"{fields} duration_ms={duration}"),
            log_line(f"{fields} rownumber=1 row_hash=x"),
        ]
    (tmp_path / "run.log").write_text("\n".join(lines))
    return f"{tmp_path}/run.log --key run_id testRun"


@pytest.mark.parametrize(
    ("command", "table"),
    [
        ("import-history --history {data}", "subqueries"),
        (
            "extract-workload --history {data} --as-of 2024-03-10 --edition installer --models retail_orders",
            "workload",
        ),
        (
            "extract-query-files --history {data} --as-of 2024-03-10 --sql-models web_funnel --xmla-models",
            "extracted_queries",
        ),
        ("hash-queries --history {data}", "query_catalog"),
        (
            "sample-workload --history {data} --as-of 2024-03-10 --slots 10",
            "sampled_workload",
        ),
        ("cluster-workload --history {data} --clusters 3", "representative_workload"),
        (
            "train-elapsed-time --history {data} --cutoff 2024-02-25",
            "elapsed_time_model",
        ),
        (
            "train-failure-risk --history {data} --cutoff 2024-02-25",
            "failure_risk_quality",
        ),
        (
            "forecast-load --history {data} --cutoff 2024-03-03T01:00+01:00",
            "load_forecast_predictions",
        ),
        ("upgrade-hashes --archive {data} --history {data}", "sql_details"),
        ("redact --archive {data} --settings {data}", "xmla_responses"),
        (
            "export-logs --archive {data} --unredacted retail_orders --runs 007",
            "exported_logs",
        ),
        ("report --archive {data} --runs 'rc 2/hotfix' --bands 500 900", "throughput"),
        ("differences --archive {data} --pair sql 007 'nightly smoke'", "differences"),
        ("query flaky_queries --data {data}", "flaky_queries"),
        ("sql 'SELECT count(*) AS n FROM sql_joined' --archive {data}", "result"),
        ("watch-runs --data {data} --lateness ''", "run_summary"),
        ("watch-sessions --data {data}", "session_activity"),
        ("watch-completions --data {data}", "completions"),
        (
            "watch-regressions --data {data} --pairs-from {data} --threshold 10",
            "alerts",
        ),
        ("watch-results --data {data} --pair sql 007 'nightly smoke'", "result_drift"),
        ("watch-workload --data {data} --max-files 1", "live_workload"),
    ],
)
def test_command_writes_output_table(run, tmp_path, command, table):
    assert run(command + " --output {tmp}") == 0
    assert any(
        path.startswith(f"{tmp_path}/{table}") for path in get_file_mtimes(tmp_path)
    )


@pytest.mark.parametrize("command", ["import-history --history", "redact --archive"])
def test_rejects_output_path_equal_to_input_path(run, command):
    with pytest.raises(ValueError, match="must not be the folder that is read"):
        run(command + " {tmp} --output file:{tmp}/")


def test_compare_fails_on_regression_and_reports_differences(
    spark, run, log_file, tmp_path, capsys
):
    for mode in ("add", "replace", "upsert"):
        assert (
            run(f"archive-logs {log_file} --archive {{tmp}}/archive --mode {mode}") == 0
        )
    assert run("compare sql base slow --archive {tmp}/archive --threshold 70.01") == 0
    assert (
        run("compare sql base slow --archive {tmp}/archive --differences {tmp}/why")
        == EXIT_CHECKS_FAILED
    )
    assert capsys.readouterr().out.count("FAIL  latency: ") == 1
    assert values(
        spark.read.parquet(f"{tmp_path}/why/latency_changes.parquet"), "pct_diff"
    ) == [70.0]


def test_gate_is_idempotent_and_fails_on_missing_run(spark, run, log_file, tmp_path):
    gate_command = f"gate {log_file} --output {{tmp}}/gate --pair sql base same"
    assert run(gate_command) == 0
    assert run(f"{gate_command} --pair sql base misspelt") == EXIT_CHECKS_FAILED
    assert Archive(spark, f"{tmp_path}/gate").table("sql_logs").read().count() == 6
    assert (
        values(spark.read.parquet(f"{tmp_path}/gate/verdict.parquet"), "passed")
        == [True] * 7
    )


def test_gate_evaluates_rewritten_log_instead_of_stale_archive(
    spark, run, log_file, tmp_path
):
    gate_command = f"gate {log_file} --output {{tmp}}/gate --pair sql base same"
    log_path = tmp_path / "run.log"
    assert run(gate_command) == 0
    head, tail = log_path.read_text().split("testRun=same", 1)
    log_path.write_text(
        head
        + "testRun=same"
        + tail.replace("SUCCEEDED", "FAILED").replace("row_hash=x", "row_hash=y")
    )
    assert run(gate_command) == EXIT_CHECKS_FAILED
    failed_checks_df = spark.read.parquet(f"{tmp_path}/gate/verdict.parquet").where(
        "NOT passed"
    )
    assert values(failed_checks_df, "check_name", "violations") == [
        ("failed", 1),
        ("results", 2),
        ("status", 1),
    ]


def test_inspect_and_watch_logs_apply_custom_key_mapping(
    spark, run, log_file, tmp_path
):
    for view in ("health", "keys"):
        assert run(f"inspect-logs {view} {log_file} --output {{tmp}}/_out") == 0
    assert values(
        spark.read.parquet(f"{tmp_path}/_out/log_health.parquet"),
        "records",
        "malformed",
    ) == [(6, 0)]
    keys_df = spark.read.parquet(f"{tmp_path}/_out/log_keys.parquet").where(
        "log_key = 'testRun'"
    )
    assert values(keys_df, "column_name", "lines", "records") == [("run_id", 6, 6)]
    assert run("watch-logs {tmp} --key run_id testRun --archive {tmp}/_archive") == 0
    assert Archive(spark, f"{tmp_path}/_archive").table("sql_logs").read().count() == 5


def test_inspect_logs_does_not_require_archive(spark, run, tmp_path):
    (tmp_path / "a.log").write_text(
        log_line("cut o", level="ERROR") + "\n\tat somewhere"
    )
    assert run("inspect-logs errors {tmp}/a.log --output {tmp}/out") == 0
    assert values(
        spark.read.parquet(f"{tmp_path}/out/log_errors.parquet"), "trace"
    ) == ["\tat somewhere"]


def test_query_file_is_ingested_and_replayed_with_quoted_identifiers(
    spark, run, tmp_path
):
    (tmp_path / "suite.csv").write_text(
        'name,text\nregions,"SELECT \\"r\\".\\"r_name\\" FROM region \\"r\\""'
    )
    settings = {
        "file_name": "suite.csv",
        "model": "m",
        "protocol": "sql",
        "has_header": True,
        "escape_char": "\\",
    }
    (tmp_path / "files.json").write_text(json.dumps(settings))
    assert (
        run(
            "ingest-query-files {tmp} --file-settings {tmp}/files.json --output {tmp}/out"
        )
        == 0
    )
    assert values(
        spark.read.parquet(f"{tmp_path}/out/ingested_workload.parquet"), "query_name"
    ) == ["regions"]

    suite_args = "--query-file {tmp}/suite.csv --header --escape '\\' --data {data} --tables region"
    assert (
        run(
            f"snapshot {suite_args} --run-id r --model m --unredacted m --archive {{tmp}}/archive"
        )
        == 0
    )
    assert "4:ASIA" in values(
        Archive(spark, f"{tmp_path}/archive").runs().sql_details, "row_text"
    )
