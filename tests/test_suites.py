"""Tests for replay suites, retests and workloads recovered from logs. All queries and log lines are synthetic."""

from __future__ import annotations

import csv
from pathlib import Path

import pytest

from runledger.jobs import suites
from runledger.operators.compare.pairs import create_pairs_df
from runledger.operators.extraction import ReplayRules
from runledger.operators.log_inspection import key_usage
from runledger.plans.comparison.queries import retest_workload
from runledger.plans.statements import statement
from runledger.plans.workload.queries import assemble_replay_suite, ingest_query_files
from runledger.schemas import HISTORY_TABLES
from runledger.sources.history import read_stored_history
from runledger.sources.tables import create_models_df
from tests.support import (
    assert_same_rows,
    at,
    connect_duckdb,
    append_rows,
    execution,
    create_log_lines_df,
    log_line,
    md5,
    create_runs,
    sha256,
    create_table_df,
    values,
)


def read_written_texts(output_dir: Path) -> dict[str, list[str]]:
    """Read query texts from the CSV files, keyed by the human-readable prefixes of their partition values."""
    texts: dict[str, list[str]] = {}
    for path in sorted(output_dir.rglob("*.csv")):
        partition = "/".join(
            part.split("=")[1].rsplit("-", 1)[0]
            for part in path.relative_to(output_dir).parts[:-1]
        )
        with path.open(newline="") as file:
            texts.setdefault(partition, []).extend(
                record["query_text"] for record in csv.DictReader(file)
            )
    return texts


def test_suite_lists_curated_queries_first_and_applies_replay_rules(spark, tmp_path):
    common_fields = {
        "service": "user-query",
        "query_language": "sql",
        "cube_name": "m",
        "succeeded": True,
    }
    history_queries = [
        ("both", 1),
        ("both", 1),
        ("a mined", 1),
        ("skip me", 1),
        ("no rows", 0),
        ("unsized", None),
    ]
    rows = [
        {
            "query_id": str(i),
            "query_text": text,
            "result_size": size,
            "planning_started": at(0),
            **common_fields,
        }
        for i, (text, size) in enumerate(history_queries)
    ]
    for name in HISTORY_TABLES:
        append_rows(tmp_path, name, rows)
    contents = {
        "b.csv": "again,both\nlast,skip not",
        "a.csv": ",own,kept\nbroken\nfirst,own,both",
    }
    files_df = create_table_df(
        spark,
        "query_files",
        [(name, "m", "sql", False, '"', text) for name, text in contents.items()],
    )
    rules = ReplayRules(at(1), excluded_prefixes=("skip",), condition="result_size > 0")
    history = read_stored_history(spark, str(tmp_path))
    suite_df = suites.write_replay_suite(
        history, files_df, create_models_df(spark, ["m"]), rules, str(tmp_path)
    )
    assert values(
        suite_df, "position", "query_name", "source_query_id", "origin", "num_times"
    ) == [
        (1, sha256("kept"), "own", "file", 0),
        (2, "first", "1", "both", 2),
        (3, "last", None, "file", 0),
        (4, sha256("a mined"), "2", "mined", 1),
    ]
    assert read_written_texts(tmp_path / "replay_suite") == {
        "m/sql": ["kept", "both", "skip not", "a mined"]
    }
    assert values(
        spark.read.parquet(f"{tmp_path}/rejected_records.parquet"),
        "file_name",
        "position",
    ) == [("a.csv", 2)]


def test_retests_rank_queries_by_violations_and_overwrite_only_requested_pairs(
    spark, tmp_path
):
    def generate_retests(failing_hashes: list[str], *candidates: str):
        headers = [
            execution("b", i, query_hash=query_hash, status="FAILED")
            for i, query_hash in enumerate(failing_hashes)
        ]
        headers.append(execution("c", 0, query_hash=sha256("mined"), status="FAILED"))
        pairs_df = create_pairs_df(
            spark, [("sql", "a", candidate) for candidate in candidates]
        )
        return suites.write_retests(
            create_runs(spark, sql_headers=headers),
            pairs_df,
            queries_df,
            files_df,
            str(tmp_path),
        )

    queries_df = create_table_df(
        spark, "queries", [("1", None, None, "mined"), ("2", None, None, "")]
    )
    files_df = create_table_df(
        spark, "query_files", [("a.csv", "other", "xmla", False, '"', "name,kept")]
    )
    retests_df = generate_retests(
        [sha256("mined"), *[md5("kept")] * 2, *[sha256("")] * 3], "b", "c"
    ).where("pair_id = 1")
    assert values(retests_df, "violations", "position", "query_text") == [
        (1, 2, "mined"),
        (2, 1, "kept"),
        (3, None, None),
    ]
    assert read_written_texts(tmp_path / "retests") == {
        "1/m": ["kept", "mined"],
        "2/m": ["mined"],
    }
    assert values(
        spark.read.parquet(f"{tmp_path}/queries_without_text.parquet"), "query_hash"
    ) == [sha256("")]
    generate_retests([], "b")
    assert read_written_texts(tmp_path / "retests") == {"2/m": ["mined"]}


def test_logged_query_text_is_shared_across_runs_and_ignored_on_hash_mismatch(
    spark, tmp_path
):
    text = "SELECT 'é'\nFROM t"
    records = [
        f"run_id=r run_key=1 model=m query_hash={sha256(text)} error='query_text=no'",
        f"run_id=r run_key=2 model=m query_hash={sha256('right')} start_ms=5 query_text=wrong",
        rf"run_id=s run_key=3 model=m query_hash={sha256(text)} query_text='SELECT \'é\'\nFROM t' query_text=second",
    ]
    workloads_df = suites.write_logged_workloads(
        create_log_lines_df(spark, a=map(log_line, records)), str(tmp_path)
    )
    assert values(workloads_df, "run_id", "position", "query_text") == [
        ("r", 1, None),
        ("r", 2, text),
        ("s", 1, text),
    ]
    assert read_written_texts(tmp_path / "logged_workloads") == {
        "sql/r/m": [text],
        "sql/s/m": [text],
    }


def test_key_usage_applies_mapping_and_ignores_keys_inside_values(spark):
    messages = [
        "id=r run_key=k user=1 user=x",
        "id='' run_key='k user=2' run_id=r",
        "id=r run_key=k user=x",
        "id=r c",
    ]
    usage_df = key_usage(
        create_log_lines_df(spark, a=map(log_line, messages)),
        {"run_id": "id", "session_id": "user"},
    )
    assert values(usage_df, *usage_df.columns[2:]) == [
        ("id", "run_id", 3, 1, 0, 1, 0),
        ("run_id", None, 1, 0, 0, 0, 0),
        ("run_key", "run_key", 3, 1, 0, 0, 0),
        ("user", "session_id", 2, 1, 1, 0, 1),
    ]


@pytest.mark.parametrize("data", ["sf0.01", "awkward"])
@pytest.mark.parametrize(
    ("query", "name"),
    [(assemble_replay_suite, "merged_suite"), (retest_workload, "offending_queries")],
)
def test_query_matches_reference_sql_on_ingested_files(
    spark, folders, data, query, name
):
    db = connect_duckdb(folders[data])
    db.register("ingested_workload", ingest_query_files(spark, folders[data]).toArrow())
    assert_same_rows(query(spark, folders[data]), db.sql(statement(name)))
