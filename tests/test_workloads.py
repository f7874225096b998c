"""Tests for history sources, workload extraction, query files and sampling."""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, explode, format_string, least, lit

from runledger.jobs import workloads
from runledger.operators import aggregate_use, query_records, traffic
from runledger.operators.extraction import ReplayRules, extract_workload
from runledger.plans.periods import AS_OF
from runledger.plans.statements import statement
from runledger.plans.workload.queries import ingest_query_files
from runledger.schemas import (
    HISTORY_TABLES,
    QUERY_FILE_SETTINGS_SCHEMA,
    TEXT,
    build_schema,
)
from runledger.sources import query_files
from runledger.sources.history import (
    CatalogSource,
    DatabaseSource,
    FolderSource,
    SchemaMismatch,
    read_history,
    read_stored_history,
)
from runledger.sources.tables import create_models_df, read_table, create_local_df
from tests.support import (
    assert_same_rows,
    at,
    connect_duckdb,
    append_rows,
    get_file_mtimes,
    sha256,
    create_table_df,
    values,
)


def parse_csv_reference(content: str, escape_char: str) -> list[list[str]]:
    """Parse CSV character by character, as a reference implementation to test against."""
    records = []
    fields = [""]
    in_quotes = False
    is_blank = True
    index = 0
    content += "\n"
    while index < len(content):
        char = content[index]
        next_char = content[index + 1 : index + 2]
        if in_quotes and char == escape_char and next_char in ('"', escape_char):
            fields[-1] += next_char
            index += 1
        elif char == '"':
            in_quotes, is_blank = not in_quotes, False
        elif in_quotes or (char not in ",\n" and char + next_char != "\r\n"):
            fields[-1], is_blank = fields[-1] + char, False
        elif char == ",":
            fields, is_blank = [*fields, ""], False
        elif char == "\n":
            records += [] if is_blank else [fields]
            fields, is_blank = [""], True
        index += 1
    return records


@pytest.mark.parametrize("data", ["sf0.1", "awkward", "empty"])
def test_ingested_queries_match_reference_csv_parser(spark, folders, data):
    expected = []
    for file in read_table(spark, folders[data], "query_files").collect():
        records = parse_csv_reference(
            file.content, "\\" if file.escape_char == "\\" else '"'
        )[file.has_header :]
        for position, (name, *rest) in enumerate(records, start=1):
            if len(rest) in (1, 2) and rest[-1]:
                source_id = rest[0] if len(rest) == 2 else None
                row = (
                    file.model,
                    file.protocol,
                    name or None,
                    source_id or None,
                    rest[-1],
                    sha256(rest[-1]),
                )
                expected.append((file.file_name, position, *row))
    ingested_df = ingest_query_files(spark, folders[data])
    assert values(ingested_df, *ingested_df.columns) == sorted(expected)


def test_query_file_ingestion_validates_each_record(spark, tmp_path):
    # Synthetic files with intentionally malformed records.
    contents = {
        "a b+é.csv": '\ufeffone,"C:\\temp \\"x\\""\r\n\r\nlonely\r\nq,\r\na,b,c,d\r\n007,9,"two\r\nlines"',
        "open.csv": 'name,text\nok,SELECT 1\nbad,"never closed\nlost,SELECT 2',
        "unlisted.csv": "q,SELECT 3",
        "notes.txt": "q,SELECT 4",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content.encode())
    file_settings = [
        ("a b+é.csv", "m", "sql", False, "\\"),
        ("open.csv", "m", "xmla", True, '"'),
    ]
    files_df = query_files.read_query_files(
        spark,
        str(tmp_path),
        create_local_df(spark, file_settings, QUERY_FILE_SETTINGS_SCHEMA),
    )
    ingested = workloads.ingest_query_files(files_df, str(tmp_path / "out"))
    assert values(
        ingested.workload, "protocol", "position", "query_name", "query_text"
    ) == [
        ("sql", 1, "one", 'C:\\temp "x"'),
        ("sql", 5, "007", "two\r\nlines"),
        ("xmla", 1, "ok", "SELECT 1"),
    ]
    assert values(ingested.rejected, "file_name", "position", "reason") == [
        ("a b+é.csv", 2, "too_few_fields"),
        ("a b+é.csv", 3, "empty_text"),
        ("a b+é.csv", 4, "too_many_fields"),
        ("open.csv", 2, "misplaced_quote"),
        ("unlisted.csv", 1, "no_file_settings"),
    ]


def test_query_file_round_trip_preserves_order_and_content(spark, tmp_path):
    texts = [
        '"',
        '""',
        "\\",
        "a\rb",
        "a\r\nb\n",
        "\x00",
        "# no comment",
        " pad ",
        '"x",' * 100_000,
    ]
    texts = sorted(texts + [letter * 4_000 for letter in "abcdefg"])
    schema = build_schema(
        model=TEXT,
        protocol=TEXT,
        query_name=TEXT,
        source_query_id=TEXT,
        query_text=TEXT,
    )
    workload_df = create_local_df(
        spark, [("a/É", "sql", "q", "1", text) for text in texts], schema
    )
    query_files.write_query_files(workload_df, str(tmp_path), bytes_per_file=10_000)
    files_df = query_files.read_written_query_files(
        spark, str(tmp_path), workload_df.select("model", "protocol").distinct()
    )
    replay_df = query_records.with_replay_order(
        query_records.accepted_queries(query_records.parse_query_files(files_df))
    )
    sizes = sorted(map(len, values(files_df, "content")))
    assert len(sizes) > 1 and sizes[-2] < 15_000
    assert values(replay_df, "position", "query_text") == list(
        enumerate(texts, start=1)
    )


def test_extracts_are_sorted_and_overwritten_on_rerun(spark, folders, tmp_path):
    history = read_stored_history(spark, folders["sf0.01"])
    rules = ReplayRules(AS_OF)
    workloads.extract_workload(
        history, create_models_df(spark, ["retail_orders"]), rules, str(tmp_path)
    )
    models = ["plant/yield 2", "Énergie Réseau"]
    extract_df = workloads.extract_workload(
        history, create_models_df(spark, models), rules, str(tmp_path)
    )
    assert sorted(set(values(extract_df, "cube_name"))) == models
    for path in get_file_mtimes(tmp_path):
        rows = (
            spark.read.parquet(path)
            .select("cube_name", "query_language", "inbound_text")
            .collect()
        )
        assert rows == sorted(rows) and len({row[:2] for row in rows}) == 1


def test_replay_rules_filter_extracted_workload(spark, folders):
    history = read_stored_history(spark, folders["sf0.01"])
    models_df = create_models_df(spark, ["retail_orders"])
    rules = ReplayRules(AS_OF)
    full_df = extract_workload(history, models_df, rules)
    assert_same_rows(
        extract_workload(history, models_df, replace(rules, min_count=5)),
        full_df.where("num_times >= 5"),
    )
    assert (
        0
        < extract_workload(history, models_df, replace(rules, days=7)).count()
        < full_df.count()
    )


def test_import_is_idempotent_and_rejects_schema_mismatch(spark, folders, tmp_path):
    import_dir = str(tmp_path / "copy")
    for _ in range(2):
        workloads.import_history(
            spark, FolderSource(folders["awkward"]), None, import_dir
        )
    for name in HISTORY_TABLES:
        assert_same_rows(
            read_table(spark, import_dir, name),
            read_table(spark, folders["awkward"], name),
        )

    results_df = read_table(spark, folders["awkward"], "query_results")
    invalid_df = results_df.drop("finished").withColumn("result_size", lit(0.5))
    invalid_df.write.mode("overwrite").parquet(f"{import_dir}/query_results.parquet")
    with pytest.raises(
        SchemaMismatch, match="finished is missing; result_size is double"
    ):
        workloads.import_history(
            spark, FolderSource(str(tmp_path)), "copy", str(tmp_path / "second")
        )
    assert not (tmp_path / "second").exists()


def test_reads_history_from_catalog_namespace(spark, folders):
    history = read_stored_history(spark, folders["sf0.001"])
    spark.sql("CREATE NAMESPACE engine")
    for name in HISTORY_TABLES:
        getattr(history, name).withColumn("extra", lit(1)).write.saveAsTable(
            f"engine.{name}"
        )
    assert_same_rows(
        read_history(spark, CatalogSource(), "engine").query_results,
        history.query_results,
    )


def test_reads_history_over_jdbc_in_parallel(spark):
    # Derby is embedded in Spark's own process: no server is started and no port is opened.
    url = "jdbc:derby:memory:history;create=true"
    query_ids = [
        "0",
        "40000000-0000-0000-0000-000000000000",
        "9f2c0000-0000-0000-0000-000000000000",
        "not a uuid",
    ]
    connection = spark._jvm.java.sql.DriverManager.getConnection(url)
    for sql in (
        "CREATE TABLE engine.queries (query_id VARCHAR(36), service CLOB, query_language CLOB, query_text CLOB)",
        "CREATE TABLE engine.subqueries (query_id VARCHAR(36), subquery_text CLOB)",
        "CREATE TABLE engine.queries_planned "
        "(query_id VARCHAR(36), cube_name CLOB, project_id CLOB, planning_started TIMESTAMP)",
        "CREATE TABLE engine.query_results "
        "(query_id VARCHAR(36), succeeded BOOLEAN, finished TIMESTAMP, result_size INT)",
        *(
            f"INSERT INTO engine.query_results VALUES ('{query_id}', true, '2024-03-01 00:00:01.5', 7)"
            for query_id in query_ids
        ),
    ):
        connection.createStatement().execute(sql)
    connection.close()
    results_df = read_history(
        spark, DatabaseSource(url, connections=4), "engine"
    ).query_results
    assert results_df.rdd.getNumPartitions() == 4
    assert_same_rows(
        results_df,
        create_table_df(
            spark,
            "query_results",
            [(query_id, True, at(1.5), 7) for query_id in query_ids],
        ),
    )


@pytest.mark.parametrize("data", ["sf0.01", "awkward", "empty"])
def test_sample_allocates_slots_proportionally(spark, folders, data, tmp_path):
    sample_df = workloads.draw_workload_sample(
        read_stored_history(spark, folders[data]), AS_OF, str(tmp_path)
    )
    expected = (
        connect_duckdb(folders[data])
        .sql(statement("recent_text_counts"))
        .select(
            "cube_name, query_language, sha256(query_text) AS query_hash, num_queries, "
            "1000 * num_queries / total AS expected_slots"
        )
    )
    assert_same_rows(sample_df.drop("slots"), expected)
    slot_totals = Counter()
    for row in sample_df.collect():
        assert (
            math.floor(row.expected_slots) <= row.slots <= math.ceil(row.expected_slots)
        )
        slot_totals[row.cube_name, row.query_language] += row.slots
    assert set(slot_totals.values()) <= {1_000}
    written_df = spark.read.schema("query_text string, slots long").parquet(
        str(tmp_path / "sampled_workload.parquet")
    )
    assert sum(values(written_df.dropna(), "slots")) == slot_totals.total()


def test_sample_is_unbiased_and_deterministic_per_seed(spark):
    # Each of the 2,000 models is sampled independently, so their average estimates the expected slot count.
    text_col = explode(lit(["rare", "some", "some", *["most"] * 7]))
    queries_df = spark.range(2_000).select(
        col("id").cast("string").alias("cube_name"),
        lit("sql").alias("query_language"),
        text_col.alias("query_text"),
    )
    sample_df = traffic.sample_workload(queries_df, slots=3, seed=5)
    mean_slots = dict(sample_df.groupBy("query_text").avg("slots").collect())
    assert mean_slots == pytest.approx(
        {"rare": 0.3, "some": 0.6, "most": 2.1}, abs=0.04
    )
    assert_same_rows(
        traffic.sample_workload(queries_df.repartition(3), slots=3, seed=5), sample_df
    )
    assert (
        not traffic.sample_workload(queries_df, slots=3, seed=6)
        .exceptAll(sample_df)
        .isEmpty()
    )


def test_selects_core_queries_across_multiple_blocks(spark):
    text_col = format_string("%06d", least("id", lit(150_000)))
    queries_df = spark.range(200_000).select(
        lit("m").alias("cube_name"),
        lit("sql").alias("query_language"),
        text_col.alias("query_text"),
    )
    core_queries = values(
        traffic.select_core_queries(queries_df),
        "position",
        "query_text",
        "covered_share",
    )
    assert core_queries[0] == (1, "150000", 0.25) and core_queries[-1][2] == 0.8
    assert [row[:2] for row in core_queries[1:]] == [
        (n + 2, f"{n:06}") for n in range(110_000)
    ]


def test_hit_rate_drop_exactly_at_threshold_is_reported(spark, tmp_path):
    seconds_per_day, rows = 86_400, []
    for text, age_days, num_hits, num_queries in (
        ("on", 40, 7, 20),
        ("on", 1, 1, 10),
        ("off", 40, 7, 20),
        ("off", 1, 1, 9),
    ):
        for i in range(num_queries):
            execution_fields = {
                "planning_started": at(-age_days * seconds_per_day),
                "finished": at(0),
                "succeeded": True,
            }
            text_fields = {
                "query_text": text,
                "subquery_text": "FROM as_agg_1" if i < num_hits else "FROM facts",
            }
            rows.append(
                {
                    "query_id": str(len(rows)),
                    "service": "user-query",
                    **execution_fields,
                    **text_fields,
                }
            )
    for name in HISTORY_TABLES:
        append_rows(tmp_path, name, rows)
    hit_rate_drops_df = aggregate_use.find_hit_rate_drops(
        read_stored_history(spark, str(tmp_path)), at(0)
    )
    assert values(
        hit_rate_drops_df, "query_hash", "earlier_hit_rate", "recent_hit_rate"
    ) == [(sha256("on"), 0.35, 0.1)]
